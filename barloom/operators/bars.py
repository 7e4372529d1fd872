"""Build one OHLCV bar per coin and timestamp from raw feed records and individual trades."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.numbers import all_not_null, finite_or_null
from barloom.functions.times import bucket_start, epoch_millis, from_epoch_millis
from barloom.operators.columns import aggregate, parse_numbers, with_columns
from barloom.operators.ranking import deduplicate_by_priority
from barloom.operators.series import Series, max_group_size

# Maps each bar field to the raw text column it is parsed from.
TEXT_FIELDS = {
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "volume": "volume_text",
}
BAR_FIELDS = (*TEXT_FIELDS, "trades")
HAS_KEY = "coin IS NOT NULL AND open_time IS NOT NULL"
TIME_TYPES = ("timestamp_ntz", "timestamp")


def filter_opened_since(raw_df: DataFrame, start: date) -> DataFrame:
    """Filter to raw rows that open at or after ``start``, a timestamp or the start of a date."""
    return raw_df.where(f"open_time >= {epoch_millis(start)}")


def filter_opened_between(
    raw_df: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Filter to raw rows that open in a UTC date range; both bounds are optional and inclusive."""
    if start:
        raw_df = filter_opened_since(raw_df, start)
    return (
        raw_df.where(f"open_time < {epoch_millis(end + timedelta(days=1))}")
        if end
        else raw_df
    )


def parse_bars(raw_df: DataFrame) -> DataFrame:
    """Add ``symbol``, ``ts``, ``close_ts`` and the numeric bar fields to raw rows."""
    typed_columns = {
        "symbol": "coin",
        "ts": from_epoch_millis("open_time"),
        "close_ts": from_epoch_millis("close_time"),
        "trades": "double(number_of_trades)",
    }
    renamed_df = raw_df.withColumnRenamed("volume", TEXT_FIELDS["volume"])
    return parse_numbers(with_columns(renamed_df, typed_columns), TEXT_FIELDS)


def merge_bars(parsed_df: DataFrame) -> DataFrame:
    """Merge the parsed records of each bar by averaging every field.

    The means are pre-aggregated before the shuffle, so a coin or bar quoted by many feeds does not
    cause task skew.
    """
    means = {name: f"avg({name})" for name in BAR_FIELDS}
    merged_df = aggregate(parsed_df, ["symbol", "ts"], {**means, "copies": "count(*)"})
    return with_columns(merged_df, {"complete": all_not_null(*TEXT_FIELDS)})


def merge_raw_bars(raw_df: DataFrame) -> DataFrame:
    """Parse and merge the raw rows with a non-null ``coin`` and ``open_time``."""
    return merge_bars(parse_bars(raw_df.where(HAS_KEY)))


def build_bar_series(raw_df: DataFrame, condition: str = "complete") -> Series:
    """Build a time-ordered series of each coin's merged bars that meet ``condition``.

    The distinct timestamp count, computed in one narrow scan, bounds the number of bars per coin.
    """
    counts_df = aggregate(raw_df, ["open_time"], {"n": "count(*)"})
    n_timestamps, n_records = counts_df.selectExpr("count(*)", "nvl(sum(n), 0)").first()
    bars = merge_raw_bars(raw_df).where(condition).select("symbol", "ts", *BAR_FIELDS)
    return Series.of(bars, longest=n_timestamps, n_rows=n_records)


def keep_first_deliveries(raw_df: DataFrame) -> DataFrame:
    """Keep the earliest loaded record of each bar, counting later duplicates in ``dropped``."""
    priority = ["loaded_at", "feed_id", "open", "close", "volume"]
    return deduplicate_by_priority(
        parse_bars(raw_df.where(HAS_KEY)), ["symbol", "ts"], priority
    )


def require_time_key(
    df: DataFrame, column: str, types: Sequence[str] = TIME_TYPES
) -> None:
    """Raise ValueError if a non-empty DataFrame's time column is missing or has the wrong type."""
    actual_type = dict(df.dtypes).get(column)
    if actual_type not in types and not df.isEmpty():
        raise ValueError(
            f"time column {column} must be {' or '.join(types)}, but is {actual_type}"
        )


def require_unique_keys(df: DataFrame, keys: Sequence[str] = ("symbol", "ts")) -> None:
    """Raise ValueError if any key is null or duplicated."""
    counts_df = aggregate(df, keys, {"rows": "count(*)"})
    invalid_row = counts_df.where(f"rows > 1 OR NOT {all_not_null(*keys)}").first()
    if invalid_row:
        raise ValueError(
            f"keys must be filled and unique, but found {invalid_row.asDict()}"
        )


def audit_time_keys(raw_df: DataFrame) -> DataFrame:
    """Count each coin's null and duplicate timestamps, and those with conflicting open prices."""
    require_time_key(raw_df, "open_time", ["bigint"])
    key_stats = aggregate(
        parse_numbers(
            raw_df.withColumnRenamed("coin", "symbol"), {"open": "open_price"}
        ),
        ["symbol", "open_time"],
        {"copies": "count(*)", "conflicting": "min(open) < max(open)"},
    )
    agg_exprs = {
        "n_rows": "sum(copies)",
        "null_times": "sum(IF(open_time IS NULL, copies, 0))",
        "n_times": "count(open_time)",
        "repeated_times": "count_if(open_time IS NOT NULL AND copies > 1)",
        "conflicting_times": "count_if(open_time IS NOT NULL AND conflicting)",
        "first_ts": from_epoch_millis("min(open_time)"),
        "last_ts": from_epoch_millis("max(open_time)"),
    }
    is_usable = "symbol IS NOT NULL AND null_times = 0 AND repeated_times = 0"
    return with_columns(
        aggregate(key_stats, ["symbol"], agg_exprs), {"usable": is_usable}
    )


def aggregate_by_time(
    df: DataFrame,
    time_col: str = "ts",
    aggregates: Mapping[str, str | Column] | None = None,
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Aggregate by ``keys`` and a time column; by default, sum every double column.

    Each aggregate is a SQL expression or any aggregate ``Column``, including a pandas UDF.
    """
    require_time_key(df, time_col)
    if aggregates is None:
        aggregates = {
            name: F.sum(name) for name, dtype in df.dtypes if dtype == "double"
        }
    return aggregate(df, [*keys, time_col], aggregates)


def resample(bars: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Resample bars to each ``width`` in minutes, up to one day."""
    if not all(1 <= width <= 1440 for width in widths):
        raise ValueError("bar widths run from 1 to 1440 minutes")
    exploded_df = bars.selectExpr(
        "*", f"explode(array({', '.join(map(str, widths))})) AS width"
    )
    bucketed_df = with_columns(
        exploded_df, {"bar_ts": "ts", "ts": bucket_start("ts", "width")}
    )
    agg_exprs = {
        "open": "min_by(open, bar_ts)",
        "high": "max(high)",
        "low": "min(low)",
        "close": "max_by(close, bar_ts)",
        "volume": "sum(volume)",
        "trades": "coalesce(sum(trades), 0)",
        "n_bars": "count(*)",
    }
    return aggregate_by_time(bucketed_df, "ts", agg_exprs, keys=["symbol", "width"])


def deduplicate_trades(ticks: DataFrame) -> DataFrame:
    """Return the distinct trades with a finite price, adding the trade's minute as ``ts``.

    Rows that share a ``trade_id`` are assumed to be exact duplicates. A null or non-finite
    quantity is treated as 0.
    """
    valid_df = ticks.where(f"{finite_or_null('price')} IS NOT NULL")
    quantity_sql = f"coalesce({finite_or_null('quantity')}, 0) AS quantity"
    trades = valid_df.selectExpr(
        "trade_id", "coin AS symbol", "traded_at", "price", quantity_sql
    )
    return with_columns(trades.distinct(), {"ts": bucket_start("traded_at", 1)})


def build_trade_series(ticks: DataFrame) -> Series:
    """Build a series of each coin's trades, ordered by time and then trade ID."""
    max_length = max_group_size(ticks, ["coin"])
    return Series.of(
        deduplicate_trades(ticks), order=["traded_at", "trade_id"], longest=max_length
    )


def build_minute_bars(trades: DataFrame) -> DataFrame:
    """Build one bar per coin and minute from the output of :func:`deduplicate_trades`."""
    agg_exprs = {
        "open": "min_by(price, struct(traded_at, trade_id))",
        "high": "max(price)",
        "low": "min(price)",
        "close": "max_by(price, struct(traded_at, trade_id))",
        "volume": "sum(quantity)",
        "trades": "count(*)",
    }
    return aggregate_by_time(trades, "ts", agg_exprs)
