"""Slow, row-by-row reference implementations that follow each calculation's definition."""
