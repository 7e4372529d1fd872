"""Calculations over a time range that read only as much history as they need."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from barloom.functions.times import epoch_millis, timestamp_literal
from barloom.operators.bars import merge_raw_bars, filter_opened_since
from barloom.operators.columns import aggregate, union_all
from barloom.operators.ranking import get_latest_rows
from barloom.operators.series import Series
from barloom.operators.steps import Calculation, reach, combine_calculations
from barloom.session import broadcast_if_small, materialize

# Factor by which the lookback interval grows after each scan for warm-up bars.
LOOK_BACK_GROWTH = 8


def time_slice(
    df: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Filter rows to a time range. Both bounds are optional and inclusive."""
    if start:
        df = df.where(f"ts >= {timestamp_literal(start)}")
    return df.where(f"ts <= {timestamp_literal(end)}") if end else df


def day_slice(df: DataFrame, day: date) -> DataFrame:
    """Filter rows to one UTC day, using a range filter to allow predicate pushdown."""
    return time_slice(df, day).where(
        f"ts < {timestamp_literal(day + timedelta(days=1))}"
    )


def bars_for_range(
    raw_df: DataFrame, start: date, *calculations: Calculation
) -> DataFrame:
    """Return the complete bars from ``start`` onward, plus the warm-up bars the calculations need.

    History is read backward in growing intervals, each only for the coins that still need bars,
    so every scan that parses prices is bounded on ``open_time``.
    """
    warm_up_rows = reach(combine_calculations(*calculations), "back")
    if warm_up_rows is None:
        return merge_raw_bars(raw_df).where("complete")
    recent_df = filter_opened_since(raw_df, start)
    cutoff_ms = epoch_millis(start)
    lookback_ms = 86_400_000
    time_bounds_df = aggregate(
        raw_df, ["coin"], {"first": "min(open_time)", "last": "max(open_time)"}
    )
    pending_df = time_bounds_df.where(f"last >= {cutoff_ms}").selectExpr(
        "coin", "first", f"{warm_up_rows}L AS needed"
    )
    batches = [merge_raw_bars(recent_df).where("complete")]
    while True:
        pending_df = materialize(
            pending_df.where(f"needed > 0 AND first < {cutoff_ms}")
        )
        if not (n_pending := pending_df.dropna().count()):
            return union_all(batches)
        history_df = raw_df.where(
            f"open_time >= {cutoff_ms - lookback_ms} AND open_time < {cutoff_ms}"
        )
        candidates_df = history_df.join(
            broadcast_if_small(pending_df, n_pending), "coin", "left_semi"
        )
        batches.append(
            materialize(
                get_latest_rows(
                    merge_raw_bars(candidates_df).where("complete"), warm_up_rows
                )
            )
        )
        counts_df = aggregate(batches[-1], ["symbol"], {"found": "count(*)"}).toDF(
            "coin", "found"
        )
        joined_df = pending_df.join(counts_df, "coin", "left")
        pending_df = joined_df.selectExpr(
            "coin", "first", "needed - nvl(found, 0) AS needed"
        )
        cutoff_ms = cutoff_ms - lookback_ms
        lookback_ms = lookback_ms * LOOK_BACK_GROWTH


def calculate_range(
    bars: DataFrame, start: date, end: date | None, *calculations: Calculation
) -> DataFrame:
    """Run trailing calculations on a time range, matching the results of a full-history run.

    Bounded window frames read only their warm-up rows from before ``start``. Running totals and
    recurrences depend on every preceding row, so they read the full history.
    """
    warm_up_rows = reach(combine_calculations(*calculations), "back")
    history_df = bars.where(f"ts < {timestamp_literal(start)}")
    warm_up_df = (
        history_df
        if warm_up_rows is None
        else get_latest_rows(history_df, warm_up_rows)
    )
    series = Series.of(union_all([warm_up_df, time_slice(bars, start, end)]))
    return time_slice(series.add(*calculations).frame, start).drop("row_no")


def get_earliest_changes(changed_df: DataFrame) -> DataFrame:
    """Return each coin's earliest changed timestamp as ``since``, from which results may differ."""
    return broadcast_if_small(aggregate(changed_df, ["symbol"], {"since": "min(ts)"}))


def get_rows_since_change(df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return each changed coin's rows at or after its earliest change."""
    return df.join(changes_df, "symbol").where("ts >= since")


def get_warm_up_rows(df: DataFrame, changes_df: DataFrame, n_rows: int) -> DataFrame:
    """Return each changed coin's last ``n_rows`` rows before its earliest change."""
    return get_latest_rows(df.join(changes_df, "symbol").where("ts < since"), n_rows)
