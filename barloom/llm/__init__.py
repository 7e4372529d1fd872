"""Prepare text for training language models: filter, scrub, deduplicate, format and mix it.

Operators take a DataFrame with a ``text`` column and return it with their output columns added.
Existing columns with the same names are replaced, and an empty input produces an empty output.
"""
