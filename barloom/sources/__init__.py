"""Readers and writers: input tables, result tables and model stores."""
