"""Exact computations on series that are too long for a single task.

Each series is numbered and split into blocks of consecutive rows. ``GROUP`` is a struct of the
series keys and the block number, which makes joins on it null-safe.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.operators.columns import aggregate, with_columns
from barloom.operators.steps import SeriesAggregate, RunningAggregate
from barloom.session import block_rows, broadcast_if_small, materialize

ROW = "row_no"
GROUP = "_group"
OWN = "_own"

# Name of the block number column in stored tables.
BLOCK = "block"


def _group(keys: Sequence[str], block_expr: str) -> str:
    return f"struct(struct({', '.join(keys)}) AS series, {block_expr} AS block)"


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add zero-based row numbers per series without moving a whole series into one task.

    Range partitioning distributes rows evenly regardless of key skew. The window function runs
    only on the per-partition row counts of each series.
    """
    id_columns = {
        "_id": "monotonically_increasing_id()",
        GROUP: _group(keys, "spark_partition_id()"),
    }
    sorted_df = materialize(with_columns(df.orderBy(*keys, *order_by), id_columns))
    partition_stats = aggregate(
        sorted_df, [GROUP], {"first_id": "min(_id)", "size": "count(*)"}
    )
    running_count = (
        f"sum(size) OVER (PARTITION BY {GROUP}.series ORDER BY {GROUP}.block)"
    )
    offsets = partition_stats.selectExpr(
        GROUP, f"{running_count} - size - first_id AS _shift"
    )
    numbered = with_columns(
        sorted_df.join(broadcast_if_small(offsets), GROUP), {ROW: "_id + _shift"}
    )
    return numbered.drop(GROUP, "_id", "_shift")


def split_into_blocks(
    df: DataFrame, keys: Sequence[str], before: int = 0, after: int = 0
) -> DataFrame:
    """Split numbered rows into overlapping blocks.

    Each block also gets copies of ``before`` preceding and ``after`` following rows. ``OWN`` is
    false on these overlap rows.
    """
    block_size = block_rows(df.sparkSession)
    target_blocks = f"sequence(greatest({ROW} - {after}, 0) div {block_size}, ({ROW} + {before}) div {block_size})"
    replicated = df.selectExpr("*", f"explode({target_blocks}) AS _block")
    block_columns = {
        GROUP: _group(keys, "_block"),
        OWN: f"{ROW} div {block_size} = _block",
    }
    return with_columns(replicated, block_columns).drop("_block")


def split_bucketed_into_blocks(
    bucketed_df: DataFrame,
    keys: Sequence[str],
    num_buckets: int,
    before: int,
    after: int,
) -> DataFrame:
    """Split a table bucketed by ``keys`` and ``BLOCK`` into blocks, shuffling only overlap rows."""
    # A union preserves partitioning only if the columns have no table qualifier.
    own_rows = with_columns(
        bucketed_df.toDF(*bucketed_df.columns),
        {GROUP: _group(keys, BLOCK), OWN: "true"},
    )
    if not before + after:
        return own_rows
    copies = split_into_blocks(bucketed_df, keys, before, after).where(f"NOT {OWN}")
    overlap_rows = materialize(with_columns(copies, {BLOCK: f"{GROUP}.block"}))
    return own_rows.unionByName(overlap_rows.repartition(num_buckets, *keys, BLOCK))


def add_running_aggregates(
    df: DataFrame,
    partition_by: Sequence[str],
    columns: dict[str, RunningAggregate],
    before: int,
    after: int,
) -> DataFrame:
    """Add running aggregates by combining per-block windows with totals carried between blocks.

    Results are also valid on the ``before`` and ``after`` overlap rows, because each block's range
    is shifted by that many rows. Only the block totals are shuffled.
    """
    block_size = block_rows(df.sparkSession)
    total_exprs = {}
    carry_exprs = {}
    local_exprs = {}
    merged_exprs = {}
    for name, agg in columns.items():
        carry_col = f"_carried_{name}"
        offset = f"({ROW} - {GROUP}.block * {block_size})"
        position = (
            f"{block_size + after - 1} - {offset}"
            if agg.backward
            else f"{offset} + {before}"
        )
        block_agg = replace(
            agg, x=f"IF({position} BETWEEN 0 AND {block_size - 1}, {agg.x}, NULL)"
        )
        total_exprs[carry_col] = _block_total(block_agg)
        carry_agg = replace(agg, x=carry_col, exclusive=True)
        carry_exprs[carry_col] = carry_agg.over([f"{GROUP}.series"], [f"{GROUP}.block"])
        local_exprs[name] = replace(agg, x=f"IF({position} >= 0, {agg.x}, NULL)").over(
            partition_by, [ROW]
        )
        combiners = {
            "sum": f"{carry_col} + {name}",
            "product": f"{carry_col} * {name}",
            "last": name,
        }
        merged_exprs[name] = f"coalesce({combiners[agg.function]}, {name}, {carry_col})"
    carry_df = broadcast_if_small(
        with_columns(aggregate(df, [GROUP], total_exprs), carry_exprs)
    )
    return with_columns(
        with_columns(df, local_exprs).join(carry_df, GROUP), merged_exprs
    ).drop(*carry_exprs)


def _block_total(agg: RunningAggregate) -> str | Column:
    if agg.function == "last":
        sql_function = "min_by" if agg.backward else "max_by"
        return f"{sql_function}({agg.x}, IF(({agg.x}) IS NULL, NULL, {ROW}))"
    return getattr(F, agg.function)(F.expr(agg.x))


def add_series_aggregates(
    df: DataFrame, columns: dict[str, SeriesAggregate]
) -> DataFrame:
    """Add whole-series aggregates to rows split into blocks, joining per block to avoid skew."""
    agg_exprs = {name: agg.call for name, agg in columns.items()}
    totals = aggregate(
        with_columns(df.where(OWN), {"_series": f"{GROUP}.series"}),
        ["_series"],
        {"_blocks": f"sequence(min({GROUP}.block), max({GROUP}.block))", **agg_exprs},
    )
    per_block = totals.selectExpr("*", "explode(_blocks) AS _block").selectExpr(
        f"struct(_series AS series, _block AS block) AS {GROUP}", *columns
    )
    return df.join(broadcast_if_small(per_block), GROUP)
