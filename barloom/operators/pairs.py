"""Build coin pairs and align their rows by time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.operators.joins import skew_join
from barloom.operators.panel import Panel
from barloom.operators.series import Series
from barloom.session import materialize

PAIR_KEY = ("coin_a", "coin_b")


def listed_pairs(panel: Panel, coin_pairs: DataFrame) -> DataFrame:
    """Return the distinct ordered pairs whose coins are both in the panel."""
    pairs = coin_pairs.select(*PAIR_KEY).distinct()
    for side in PAIR_KEY:
        pairs = pairs.join(panel.symbols.toDF(side), side, "left_semi")
    return materialize(pairs.select(*PAIR_KEY))


def watchlist_pairs(panel: Panel, watchlists: DataFrame) -> DataFrame:
    """Return the distinct pairs of panel coins that share a watchlist, with ``coin_a < coin_b``."""
    members = panel.members(watchlists)
    left, right = (members.withColumnRenamed("symbol", side) for side in PAIR_KEY)
    pairs = skew_join(left, right, "list_id", spread="coin_a")
    return pairs.where("coin_a < coin_b").select(*PAIR_KEY).distinct()


def symbols_in_pairs(pairs: DataFrame) -> DataFrame:
    """Explode each pair into one ``symbol`` row per coin."""
    return pairs.selectExpr("explode(array(coin_a, coin_b)) AS symbol")


def join_pair_rows(
    df: DataFrame,
    pairs: DataFrame,
    columns: Sequence[str],
    on: str = "ts",
    num_partitions: int = 0,
) -> DataFrame:
    """Join both coins' rows on the ``on`` column, returning ``<column>_a`` and ``<column>_b``.

    Both joins are partitioned by time as well as by coin, so a coin in many pairs does not cause
    skew. For large rows, set ``num_partitions`` to distribute the sorts in the second join.
    """
    left, right = (
        df.selectExpr(
            f"symbol AS coin_{side}", on, *(f"{c} AS {c}_{side}" for c in columns)
        )
        for side in "ab"
    )
    left = skew_join(left, pairs, "coin_a", spread=on)
    if num_partitions:
        left, right = (
            side.repartition(num_partitions, "coin_b", on) for side in (left, right)
        )
    return left.join(right, ["coin_b", on])


def build_pair_series(prices: DataFrame, pairs: DataFrame, max_rows: int) -> Series:
    """Return each pair's ``price_a`` and ``price_b`` at timestamps where both have a price."""
    return Series.of(
        join_pair_rows(prices, pairs, ["price"]), keys=PAIR_KEY, longest=max_rows
    )
