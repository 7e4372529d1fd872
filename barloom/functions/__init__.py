"""Spark SQL fragments for numbers, timestamps and window frames."""
