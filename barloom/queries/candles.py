"""Candlestick measures and patterns on every coin's complete bars."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from barloom.indicators import candles, patterns
from barloom.indicators.outcomes import pattern_outcomes
from barloom.queries.inputs import read_bars
from barloom.session import materialize_summary

PRICE_COLUMNS = ("open", "high", "low", "close")


def _detect_patterns(
    spark: SparkSession, data_dir: str, names: Collection[str]
) -> DataFrame:
    return (
        read_bars(spark, data_dir, *PRICE_COLUMNS)
        .add(patterns.candle_patterns(names))
        .table(*names)
    )


def candle_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's body and shadows, and the rolling thresholds for pattern detection."""
    bars = read_bars(spark, data_dir, *PRICE_COLUMNS).add(candles.candle_measures())
    return bars.table(
        *("top", "bot", "body", "upper_shadow", "lower_shadow", "bar_range", "colour"),
        *(
            "long_body AS usual_body",
            "tiny_shadow AS tiny",
            "short_shadow AS usual_shadow",
        ),
        *("near", "far", "level"),
    )


def candles_single_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect thirteen single-bar patterns, including doji, marubozu and spinning tops."""
    return _detect_patterns(spark, data_dir, patterns.single_bar_patterns())


def candles_two_bar_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect twelve two-bar reversal patterns, including hammer, engulfing and harami."""
    return _detect_patterns(spark, data_dir, patterns.two_bar_reversal_patterns())


def candles_opposing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect seven patterns formed by two bars of opposite colours."""
    return _detect_patterns(spark, data_dir, patterns.opposing_line_patterns())


def candles_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect seven three-bar star patterns that signal tops and bottoms."""
    return _detect_patterns(spark, data_dir, patterns.star_patterns())


def candles_crows_and_bottoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect eight patterns based on sequences of black (bearish) bars."""
    return _detect_patterns(spark, data_dir, patterns.crow_and_bottom_patterns())


def candles_advances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect six three-bar advance, stall and confirmation patterns."""
    return _detect_patterns(spark, data_dir, patterns.advance_patterns())


def candles_gaps_and_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect six gap and five-bar patterns that signal trend continuation or reversal."""
    return _detect_patterns(spark, data_dir, patterns.gap_and_five_bar_patterns())


def candles_hikkake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect standard and modified hikkake (inside-bar false breakouts) and their confirmations."""
    return _detect_patterns(spark, data_dir, patterns.false_breakout_patterns())


def candle_pattern_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize price moves after each of the 61 patterns, aggregated across all coins."""
    return materialize_summary(
        pattern_outcomes(read_bars(spark, data_dir, *PRICE_COLUMNS))
    )
