"""DuckDB SQL reference implementations used to test selected queries.

Each file contains one statement over the input tables and may reference other files by name.
"""

import re
from importlib.resources import files

STATEMENTS = {
    entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
    for entry in files(__package__).iterdir()
    if entry.name.endswith(".sql")
}


def _resolve_dependencies(name: str) -> list[str]:
    sources = re.findall(r"\b(?:FROM|JOIN) (\w+)", STATEMENTS[name])
    dependencies = [
        dep
        for source in sources
        if source in STATEMENTS
        for dep in _resolve_dependencies(source)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def build_sql_query(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{STATEMENTS[dep]})" for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
