"""Deduplication and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.operators.columns import aggregate, with_columns


def deduplicate_by_priority(
    df: DataFrame, keys: Sequence[str], priority_cols: Sequence[str]
) -> DataFrame:
    """Return the ``priority_cols`` of each key's first row, sorted by those columns, NULLs last.

    ``dropped`` counts the removed duplicates. Uses an aggregate instead of a window so that
    duplicates of a hot key are reduced before the shuffle.
    """
    sort_key = ", ".join(f"{name} IS NULL, {name}" for name in priority_cols)
    deduplicated_df = aggregate(
        df, keys, {"kept": f"min(struct({sort_key}))", "dropped": "count(*) - 1"}
    )
    return deduplicated_df.select(
        *keys, *(f"kept.{name}" for name in priority_cols), "dropped"
    )


def get_top_rows(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their 1-based row number as ``place``.

    For limits below 1,000, Spark applies the per-key limit before the shuffle.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return with_columns(df, {"place": row_number_expr}).where(f"place <= {limit}")


def get_latest_rows(
    df: DataFrame, limit: int, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Return the latest ``limit`` rows of each series by ``ts``."""
    return get_top_rows(df, keys, "ts DESC", limit).drop("place")
