"""Projections and row filters that do not depend on neighbouring rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from barloom.functions.numbers import parse_decimal, finite_or_null
from barloom.functions.text import quote_identifier


def _to_column(value: str | Column) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def with_columns(frame: DataFrame, columns: Mapping[str, str | Column]) -> DataFrame:
    """Add or replace columns, given as SQL strings or ``Column`` objects, in one projection."""
    if not all(isinstance(value, str) for value in columns.values()):
        return frame.withColumns(
            {name: _to_column(value) for name, value in columns.items()}
        )
    # SQL strings are sent to the JVM in one call, while each Column takes several.
    aliased = {
        name: f"{sql} AS {quote_identifier(name)}" for name, sql in columns.items()
    }
    if aliased.keys().isdisjoint(frame.columns):
        return frame.selectExpr("*", *aliased.values())
    return frame.selectExpr(
        *({name: quote_identifier(name) for name in frame.columns} | aliased).values()
    )


def aggregate(
    frame: DataFrame, keys: Sequence[str], columns: Mapping[str, str | Column]
) -> DataFrame:
    """Group by ``keys`` and compute named aggregates from SQL strings or ``Column`` objects."""
    aliased = (_to_column(value).alias(name) for name, value in columns.items())
    return frame.groupBy(*keys).agg(*aliased)


def stack(
    frame: DataFrame, id_columns: Sequence[str], projections: Iterable[Mapping]
) -> DataFrame:
    """Unpivot columns into rows. Each projection maps output columns to SQL expressions."""
    structs = (
        "struct("
        + ", ".join(
            f"{sql} AS {quote_identifier(name)}" for name, sql in projection.items()
        )
        + ")"
        for projection in projections
    )
    return frame.selectExpr(*id_columns, f"inline(array({', '.join(structs)}))")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with NULL."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cogroup(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> PandasCogroupedOps:
    """Cogroup two DataFrames, re-aliasing columns to avoid ambiguity from shared lineage."""
    left, right = (df.toDF(*df.columns).groupBy(*keys) for df in (left, right))
    return left.cogroup(right)


def clean_non_finite(
    frame: DataFrame, columns: Iterable[str] | None = None
) -> DataFrame:
    """Replace NaN and infinities with NULL, by default in every floating-point column."""
    if columns is None:
        columns = [name for name, dtype in frame.dtypes if dtype in ("double", "float")]
    return with_columns(
        frame, {name: finite_or_null(quote_identifier(name)) for name in columns}
    )


def parse_numbers(frame: DataFrame, sources: Mapping[str, str]) -> DataFrame:
    """Parse string columns as doubles. Values that are not finite decimals become NULL."""
    parsed = with_columns(
        frame, {name: parse_decimal(source) for name, source in sources.items()}
    )
    return clean_non_finite(parsed, sources)


def multiply(
    frame: DataFrame, left: str, right: str, name: str | None = None
) -> DataFrame:
    """Add the product of two columns, named ``<left>_times_<right>`` by default."""
    product = f"{quote_identifier(left)} * {quote_identifier(right)}"
    return with_columns(frame, {name or f"{left}_times_{right}": product})


def divide(
    frame: DataFrame, numerator: str, denominator: str, name: str | None = None
) -> DataFrame:
    """Add the quotient of two columns, named ``<numerator>_by_<denominator>`` by default.

    Division by zero returns NULL.
    """
    quotient = (
        f"try_divide({quote_identifier(numerator)}, {quote_identifier(denominator)})"
    )
    return with_columns(frame, {name or f"{numerator}_by_{denominator}": quotient})
