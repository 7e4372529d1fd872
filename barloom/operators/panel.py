"""Align all coins on a shared time axis, so an n-row window covers the same period for each."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.numbers import all_not_null
from barloom.functions.text import string_literal
from barloom.operators.arrays import to_float_array
from barloom.operators.bars import merge_raw_bars
from barloom.operators.columns import aggregate, with_columns
from barloom.operators.joins import skew_join
from barloom.operators.series import Series
from barloom.session import (
    block_rows,
    broadcast_if_small,
    materialize,
    get_num_partitions,
)

DOLLAR_QUOTE = "USDT"
MEASURES = ("price", "volume", "trades")

# The market's two leading coins, whose features are available to every model.
ANCHORS = ("ZORQUSDT", "VELJUSDT")

PACKED_PRICE_CODEC = "zstd"


@dataclass(frozen=True)
class Panel:
    """The coins of one quote currency, aligned on every timestamp at which any coin has a price.

    ``bars`` is sparse; :meth:`series` adds NULL rows for the missing timestamps.
    ``axis`` holds each ``ts`` with its ``row_no`` and ``basket``, the mean price of the coins.
    ``n_coins`` is only used to size partitions, so it may be an estimate.
    """

    bars: DataFrame
    symbols: DataFrame
    axis: DataFrame
    length: int
    last_ts: datetime | None
    n_coins: int = 0
    _lines: dict[str, DataFrame] = field(
        default_factory=dict, init=False, compare=False
    )

    @classmethod
    def from_raw(cls, raw_df: DataFrame, quote: str = DOLLAR_QUOTE) -> Self:
        """Build a panel by parsing, merging and aligning raw bars."""
        return cls.from_bars(merge_raw_bars(raw_df), quote)

    @classmethod
    def of_prices(cls, raw_df: DataFrame, quote: str = DOLLAR_QUOTE) -> Self:
        """Build a price-only panel without reading, parsing or storing volumes and trades."""
        null_measures = dict.fromkeys(MEASURES[1:], "double(NULL)")
        return cls.from_bars(with_columns(merge_raw_bars(raw_df), null_measures), quote)

    @classmethod
    def from_bars(
        cls,
        merged_df: DataFrame,
        quote: str = DOLLAR_QUOTE,
        persist: Callable[[DataFrame], DataFrame] = materialize,
    ) -> Self:
        """Align merged bars, using the open as the price. ``persist`` stores them for reuse."""
        bars = persist(
            merged_df.selectExpr("symbol", "ts", "open AS price", "volume", "trades")
        )
        quote_filter = f"endswith(symbol, {string_literal(quote)})"
        # Grouping sets find both the timestamps and the coins that have a price in a single scan.
        grouped = bars.where("price IS NOT NULL").groupingSets(
            [["ts"], ["symbol"]], "ts", "symbol"
        )
        aggregated_df = grouped.agg(
            F.expr(f"avg(IF({quote_filter}, price, NULL)) AS basket")
        )
        id_exprs = {
            "part": "spark_partition_id()",
            "id": "monotonically_increasing_id()",
        }
        sorted_df = materialize(
            with_columns(aggregated_df.orderBy("ts", "symbol"), id_exprs)
        )
        axis, length, last_ts = _index_time_axis(sorted_df.where("ts IS NOT NULL"))
        row_numbers_df = broadcast_if_small(axis.select("ts", "row_no"), length)
        symbols = sorted_df.where(quote_filter).select("symbol")
        aligned_df = bars.where(quote_filter).join(row_numbers_df, "ts")
        return cls(aligned_df, symbols, axis, length, last_ts, symbols.count())

    def only(self, symbols: DataFrame | Sequence[str]) -> Self:
        """Filter the panel to the given symbols, leaving the axis and basket unchanged."""
        if isinstance(symbols, DataFrame):
            distinct_df = materialize(symbols.distinct())
            symbol_filter = broadcast_if_small(
                distinct_df, max_coins := distinct_df.count()
            )
            bars, symbols_df = (
                df.join(symbol_filter, "symbol") for df in (self.bars, self.symbols)
            )
        else:
            symbol_filter, max_coins = F.col("symbol").isin(list(symbols)), len(symbols)
            bars = self.bars.where(symbol_filter)
            symbols_df = self.symbols.where(symbol_filter)
        return replace(
            self, bars=bars, symbols=symbols_df, n_coins=min(self.n_coins, max_coins)
        )

    def prices(self) -> DataFrame:
        """Return ``symbol``, ``ts``, ``row_no`` and non-NULL ``price``, without filling gaps."""
        return self.bars.where("price IS NOT NULL").select(
            "symbol", "ts", "row_no", "price"
        )

    def price_lines(self, period_filter: str) -> DataFrame:
        """Return the cached :func:`pack_prices` result for a period that fits in one block."""
        if period_filter not in self._lines:
            prices = self.prices().where(period_filter)
            self._lines[period_filter] = pack_prices(prices, self.n_coins * self.length)
        return self._lines[period_filter]

    def most_rows(self, period_filter: str) -> int:
        """Return an upper bound on the number of axis rows matching the filter.

        Rows are only counted if the axis is longer than one block.
        """
        fits_in_block = self.length <= block_rows(self.axis.sparkSession)
        return self.length if fits_in_block else self.axis.where(period_filter).count()

    def series(self) -> Series:
        """Return one row per coin and axis timestamp, with NULL measures for missing bars.

        Each bar is exploded to fill the gap up to the next one. A marker at the start of each block
        does the same for the gap before the block's first bar, which bounds the rows per task.
        """
        spark = self.bars.sparkSession
        block_size = block_rows(spark)
        n_rows = self.n_coins * self.length
        block_starts = f"explode(sequence(0L, {max(self.length - 1, 0)}L, {block_size}L)) AS row_no"
        markers_df = self.symbols.selectExpr("symbol", block_starts, "true AS marker")
        bars = self.bars.selectExpr("symbol", "row_no", *MEASURES, "false AS marker")
        events_df = bars.unionByName(markers_df, allowMissingColumns=True)

        partition_keys = ["symbol", "block"] if self.length > block_size else ["symbol"]
        events_df = with_columns(events_df, {"block": f"row_no div {block_size}"})
        window = (
            f"PARTITION BY {', '.join(partition_keys)} ORDER BY row_no, marker DESC"
        )
        block_end = f"least((block + 1) * {block_size}, {self.length})"
        spans_df = with_columns(
            events_df.repartition(get_num_partitions(spark, n_rows), *partition_keys),
            {
                "until": f"coalesce(lead(row_no) OVER ({window}), {block_end})",
                "listed": f"first(marker) OVER ({window} ROWS UNBOUNDED PRECEDING)",
            },
        ).where("listed AND until > row_no")

        dense_df = spans_df.selectExpr(
            "*", "explode(sequence(row_no, until - 1)) AS position"
        ).selectExpr(
            "symbol",
            "position AS row_no",
            *(f"IF(position = row_no, {name}, NULL) AS {name}" for name in MEASURES),
        )
        timestamped_df = dense_df.join(
            broadcast_if_small(self.axis, self.length), "row_no"
        )
        result_df = timestamped_df.select("symbol", "ts", "row_no", *MEASURES, "basket")
        layout_flags = {
            "is_numbered": True,
            "is_clustered": self.length <= block_size,
            "is_even": True,
        }
        return Series(
            result_df, ("symbol",), ("ts",), self.length, n_rows=n_rows, **layout_flags
        )

    def members(self, watchlists: DataFrame) -> DataFrame:
        """Return the distinct ``list_id`` and ``symbol`` pairs whose coin is in the panel."""
        entries_df = watchlists.selectExpr("list_id", "coin AS symbol").distinct()
        return entries_df.join(self.symbols, "symbol", "left_semi")


def pack_prices(prices: DataFrame, n_rows: int) -> DataFrame:
    """Pack each coin's prices into a single row. ``n_rows`` determines the partition count.

    The compressed ``line`` holds ``length`` doubles starting at row ``first``, with NaN for gaps.
    """

    def pack_group(table: pa.Table) -> pa.Table:
        row_numbers = table["row_no"].to_numpy()
        dense_prices = np.full(np.ptp(row_numbers) + 1, np.nan)
        dense_prices[row_numbers - row_numbers.min()] = to_float_array(table["price"])
        compressed = pa.compress(
            dense_prices.tobytes(), PACKED_PRICE_CODEC, asbytes=True
        )
        extent = {"first": [row_numbers.min()], "length": [len(dense_prices)]}
        return pa.table({"symbol": table["symbol"][:1], **extent, "line": [compressed]})

    projected_df = prices.select("symbol", "row_no", "price")
    grouped = projected_df.repartition(
        get_num_partitions(prices.sparkSession, n_rows), "symbol"
    ).groupBy("symbol")
    schema = "symbol string, first bigint, length bigint, line binary"
    return materialize(grouped.applyInArrow(pack_group, schema))


def _index_time_axis(sorted_df: DataFrame) -> tuple[DataFrame, int, datetime | None]:
    """Number sorted timestamps from 0, collecting only one summary row per partition."""
    agg_exprs = {"size": "count(*)", "first_id": "min(id)", "last_ts": "max(ts)"}
    partitions = sorted(aggregate(sorted_df, ["part"], agg_exprs).collect())
    start_rows = list(accumulate((p.size for p in partitions), initial=0))
    offsets = ", ".join(
        f"{p.part}, {start - p.first_id}L" for p, start in zip(partitions, start_rows)
    )
    row_no_expr = f"id + map({offsets})[part]" if partitions else "id"
    axis = sorted_df.selectExpr("ts", "basket", f"{row_no_expr} AS row_no")
    return axis, start_rows[-1], partitions[-1].last_ts if partitions else None


def collect_watchlist_measures(panel: Panel, watchlists: DataFrame) -> DataFrame:
    """Return one row per watchlist and timestamp, with measures as arrays sorted by symbol."""
    joined_df = skew_join(
        panel.series().table(*MEASURES), panel.members(watchlists), "symbol"
    )
    agg_exprs = {
        "coins": f"sort_array(collect_list(struct(symbol, {', '.join(MEASURES)})))",
        "complete": f"every({all_not_null(*MEASURES)})",
    }
    return aggregate(joined_df, ["list_id", "ts"], agg_exprs).selectExpr(
        "list_id",
        "ts",
        "coins.symbol AS symbols",
        "coins.price AS prices",
        "coins.volume AS volumes",
        "coins.trades AS trades",
        "complete",
    )


def pivot_coins(
    df: DataFrame, symbols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Pivot to one row per timestamp, with ``<symbol>_<column>`` for each symbol and column."""
    filtered_df = df.where(F.col("symbol").isin(list(symbols)))
    wide_df = (
        filtered_df.groupBy("ts")
        .pivot("symbol", list(symbols))
        .agg(*map(F.max, columns))
    )
    return wide_df.toDF(
        "ts", *(f"{symbol}_{column}" for symbol in symbols for column in columns)
    )


def watchlist_matrix(panel: Panel, watchlists: DataFrame, list_id: int) -> DataFrame:
    """Pivot one watchlist into a matrix with price, volume and trade columns for each coin."""
    max_pivot_values = int(watchlists.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    members = panel.members(watchlists.where(F.col("list_id") == list_id)).take(
        max_pivot_values + 1
    )
    if not 0 < len(members) <= max_pivot_values:
        raise ValueError(
            f"list {list_id} needs 1 to {max_pivot_values} panel coins to become a matrix"
        )
    symbols = sorted(member.symbol for member in members)
    return pivot_coins(panel.only(symbols).series().frame, symbols, MEASURES)
