"""Write an indicator table and refresh it incrementally, without recomputing its history."""

from datetime import date

from pyspark.sql import DataFrame

from barloom.functions.frames import lag
from barloom.functions.times import epoch_millis, timestamp_literal
from barloom.indicators.averages import sma
from barloom.indicators.extremes import highest
from barloom.indicators.momentum import rate_of_change
from barloom.indicators.smoothing import variable_rate_ema
from barloom.operators.bars import HAS_KEY, build_bar_series, merge_bars, parse_bars
from barloom.operators.columns import union_all
from barloom.operators.ranges import (
    get_earliest_changes,
    get_rows_since_change,
    get_warm_up_rows,
)
from barloom.operators.series import Series
from barloom.session import materialize
from barloom.sources.days import DayTable

PERIOD, MOMENTUM_PERIOD = 30, 10
TABLE_SCHEMA = (
    "symbol string, ts timestamp_ntz, close double, sma double, highest double, mom double,"
    " ema double, refreshed boolean"
)


def _build_indicator_rows(closes: Series, refreshed: str) -> DataFrame:
    """Compute the indicator rows, resuming the EMA from ``stored_ema`` where available."""
    resumed_ema = [
        *sma("close", PERIOD),
        {"_before": lag("coalesce(stored_ema, sma)"), "_rate": f"2 / {PERIOD + 1}D"},
        variable_rate_ema("_before", "close", "_rate", "ema"),
        {"ema": "coalesce(ema, sma)"},
    ]
    indicators = closes.add(
        resumed_ema,
        highest("close", PERIOD, "highest"),
        rate_of_change("close", MOMENTUM_PERIOD),
    )
    return indicators.table(
        "close", "sma", "highest", "mom", "ema", f"{refreshed} AS refreshed"
    )


def write_indicator_table(raw: DataFrame, path: str) -> DataFrame:
    """Rebuild the indicator table from all of ``raw``."""
    table = DayTable(raw.sparkSession, path, TABLE_SCHEMA)
    closes = build_bar_series(raw).select("close", "double(NULL) AS stored_ema")
    table.replace_range(_build_indicator_rows(closes, refreshed="false"), start=None)
    return table.read()


def refresh_indicator_table(raw: DataFrame, path: str, loaded_since: date) -> DataFrame:
    """Upsert indicators for new, late-arriving and revised rows loaded since ``loaded_since``.

    Each coin is recomputed from its earliest changed row. Warm-up rows come from the stored table,
    and only days with recomputed rows are rewritten. The refresh is idempotent.
    """
    table = DayTable(raw.sparkSession, path, TABLE_SCHEMA)
    incoming_df = raw.where(
        f"{HAS_KEY} AND loaded_at >= {timestamp_literal(loaded_since)}"
    )
    n_incoming, min_open_time = incoming_df.selectExpr(
        "count(*)", "min(open_time)"
    ).first()
    if not n_incoming:
        return table.read()

    changes_df = get_earliest_changes(parse_bars(incoming_df))
    affected_df = get_rows_since_change(
        parse_bars(raw.where(f"open_time >= {min_open_time}")), changes_df
    )
    merged_df = merge_bars(affected_df).where("complete")
    warm_up_df = get_warm_up_rows(table.read(), changes_df, PERIOD - 1)
    closes_df = union_all(
        [
            merged_df.selectExpr("symbol", "ts", "close", "true AS is_fresh"),
            warm_up_df.selectExpr("symbol", "ts", "close", "ema AS stored_ema"),
        ]
    )
    updates_df = _build_indicator_rows(
        Series.of(materialize(closes_df)), refreshed="is_fresh"
    )
    table.upsert(
        f"refresh-{epoch_millis(loaded_since)}-{n_incoming}",
        updates_df.where("refreshed"),
    )
    return table.read()
