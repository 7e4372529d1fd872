"""SQL fragments for string literals and quoted identifiers."""

from collections.abc import Iterable


def string_literal(text: str) -> str:
    """Build an escaped SQL string literal that evaluates to exactly ``text``."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def string_array_literal(values: Iterable[str]) -> str:
    """Build a SQL array of string literals."""
    return f"CAST(array({', '.join(map(string_literal, values))}) AS array<string>)"


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so special characters are safe in SQL."""
    return "`" + name.replace("`", "``") + "`"
