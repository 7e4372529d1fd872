"""Candle measures and SQL predicate builders for defining candlestick patterns."""

import re
from collections.abc import Iterable, Mapping
from itertools import pairwise
from typing import NamedTuple

from barloom.functions.frames import lag, build_rolling_steps
from barloom.functions.numbers import when_not_null
from barloom.operators.steps import Calculation, Layer, combine_calculations


class CandleThreshold(NamedTuple):
    """A threshold equal to ``factor`` times a measure's mean over the previous ``rows`` bars.

    When ``rows`` is 0, the current bar's measure is used instead of the mean.
    """

    measure: str
    rows: int
    factor: float


# Standard thresholds for classifying bodies, shadows and distances as long, short or equal.
CANDLE_THRESHOLDS = {
    "long_body": CandleThreshold("body", 10, 1.0),
    "short_body": CandleThreshold("body", 10, 1.0),
    "doji_body": CandleThreshold("bar_range", 10, 0.1),
    "long_shadow": CandleThreshold("body", 0, 1.0),
    "very_long_shadow": CandleThreshold("body", 0, 2.0),
    "short_shadow": CandleThreshold("mean_shadow", 10, 1.0),
    "tiny_shadow": CandleThreshold("bar_range", 10, 0.1),
    "near": CandleThreshold("bar_range", 5, 0.2),
    "far": CandleThreshold("bar_range", 5, 0.6),
    "level": CandleThreshold("bar_range", 5, 0.05),
}

LAGGED_MEASURE_PATTERN = re.compile(r"\b_back(\d+)_(\w+)")


def candle_measures(
    thresholds: Mapping[str, CandleThreshold] | None = None, prefix: str = ""
) -> Calculation:
    """Compute each bar's body, shadows and colour, plus one column per threshold.

    ``thresholds`` overrides entries of ``CANDLE_THRESHOLDS``.
    """
    top_col = f"{prefix}top"
    bottom_col = f"{prefix}bot"
    body_bounds = {
        top_col: when_not_null("greatest(open, close)", "open", "close"),
        bottom_col: when_not_null("least(open, close)", "open", "close"),
    }
    measure_exprs = {
        f"{prefix}body": f"{top_col} - {bottom_col}",
        f"{prefix}upper_shadow": f"high - {top_col}",
        f"{prefix}lower_shadow": f"{bottom_col} - low",
        f"{prefix}mean_shadow": f"((high - {top_col}) + ({bottom_col} - low)) / 2",
        f"{prefix}bar_range": "high - low",
        f"{prefix}colour": "2 * int(close >= open) - 1",
    }
    rolling_sums, threshold_exprs = {}, {}
    for name, (measure, period, factor) in {
        **CANDLE_THRESHOLDS,
        **(thresholds or {}),
    }.items():
        measure_col = prefix + measure
        sum_col = f"_{measure}_over_{period}"
        if period:
            rolling_sums[sum_col] = build_rolling_steps(
                "sum", measure_col, period, sum_col
            )
        threshold_exprs[prefix + name] = f"{factor}D * " + (
            f"({lag(sum_col)} / {period})" if period else measure_col
        )
    return [
        body_bounds,
        measure_exprs,
        *combine_calculations(*rolling_sums.values()),
        threshold_exprs,
    ]


def lagged_measures(conditions: Iterable[str]) -> Layer:
    """Build the lagged columns referenced by ``conditions``."""
    matches = LAGGED_MEASURE_PATTERN.finditer(" ".join(conditions))
    return {match[0]: lag(match[2], int(match[1])) for match in matches}


def all_of(*conditions: str) -> str:
    return "(" + " AND ".join(conditions) + ")"


def any_of(*conditions: str) -> str:
    return "(" + " OR ".join(conditions) + ")"


def rising(*values: str) -> str:
    """Test whether the values are strictly increasing."""
    return all_of(*(f"{lower} < {higher}" for lower, higher in pairwise(values)))


def falling(*values: str) -> str:
    """Test whether the values are strictly decreasing."""
    return rising(*reversed(values))


def at_most(value: str, limit: str) -> str:
    return f"{value} <= {limit}"


def within(value: str, target: str, tolerance: str) -> str:
    return f"({target} - {tolerance} <= {value} AND {value} <= {target} + {tolerance})"


class Shadow:
    """SQL length expression and size predicates for a bar's upper or lower shadow."""

    def __init__(self, length: str, prefix: str):
        self.length = length
        self.absent = f"{length} < {prefix}tiny_shadow"
        self.present = f"{length} > {prefix}tiny_shadow"
        self.short = f"{length} < {prefix}short_shadow"
        self.marked = f"{length} > {prefix}short_shadow"
        self.long = f"{length} > {prefix}long_shadow"
        self.very_long = f"{length} > {prefix}very_long_shadow"


class Candle:
    """SQL measures and predicates for the bar ``offset`` rows before the current row."""

    def __init__(self, offset: int):
        lag_prefix = f"_back{offset}_" if offset else ""
        self.open = f"{lag_prefix}open"
        self.high = f"{lag_prefix}high"
        self.low = f"{lag_prefix}low"
        self.close = f"{lag_prefix}close"

        prefix = f"{lag_prefix}_"
        self.top = f"{prefix}top"
        self.bot = f"{prefix}bot"
        self.body = f"{prefix}body"
        self.near = f"{prefix}near"
        self.far = f"{prefix}far"
        self.level = f"{prefix}level"
        self.colour = f"{prefix}colour"
        self.doji_size = f"{prefix}doji_body"
        self.middle = f"{self.low} + {prefix}bar_range / 2"

        self.white, self.black = f"{self.colour} = 1", f"{self.colour} = -1"
        self.long = f"{self.body} > {prefix}long_body"
        self.short = f"{self.body} < {prefix}short_body"
        self.modest = f"{self.body} <= {prefix}short_body"
        self.solid = f"{self.body} > {prefix}short_body"
        self.doji = f"{self.body} <= {self.doji_size}"
        self.upper = Shadow(f"{prefix}upper_shadow", prefix)
        self.lower = Shadow(f"{prefix}lower_shadow", prefix)
        self.shaven = all_of(self.upper.absent, self.lower.absent)

    def by_colour(self, if_white: str, if_black: str) -> str:
        return f"CASE {self.colour} WHEN 1 THEN {if_white} WHEN -1 THEN {if_black} END"

    def onward(self, *values: str) -> str:
        """Test whether the values are strictly monotonic in this bar's direction."""
        return self.by_colour(rising(*values), falling(*values))

    def matches(self, *others: "Candle") -> str:
        return all_of(*(f"{self.colour} = {other.colour}" for other in others))

    def opposes(self, *others: "Candle") -> str:
        return all_of(*(f"{self.colour} != {other.colour}" for other in others))

    def body_above(self, other: "Candle") -> str:
        return rising(other.top, self.bot)

    def body_below(self, other: "Candle") -> str:
        return other.body_above(self)

    def body_beyond(self, other: "Candle") -> str:
        """Test whether this body gaps away from the body of ``other`` in that bar's direction."""
        return other.by_colour(self.body_above(other), self.body_below(other))

    def wholly_beyond(self, other: "Candle", direction: "Candle") -> str:
        """Test for a full-range gap from ``other``: up if ``direction`` is white, down if black."""
        return direction.by_colour(
            rising(other.high, self.low), rising(self.high, other.low)
        )

    def body_inside(self, other: "Candle") -> str:
        return all_of(rising(self.top, other.top), rising(other.bot, self.bot))

    def inside(self, other: "Candle") -> str:
        return all_of(rising(self.high, other.high), rising(other.low, self.low))

    def opens_up_from(self, other: "Candle") -> str:
        """Test for an open above ``other.open`` and no higher than ``other.close + other.near``."""
        max_open = f"{other.close} + {other.near}"
        return all_of(rising(other.open, self.open), at_most(self.open, max_open))

    def retraces(self, other: "Candle", share: float) -> str:
        """Test whether the close retraces more than the fraction ``share`` of the other body."""
        retracement_level = f"{other.close} - {other.colour} * {other.body} * {share}D"
        return other.onward(self.close, retracement_level)
