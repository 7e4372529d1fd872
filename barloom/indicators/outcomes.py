"""Forward return statistics for candlestick patterns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.functions.frames import lead
from barloom.functions.numbers import relative_change
from barloom.functions.text import string_array_literal
from barloom.indicators.patterns import all_patterns, candle_patterns
from barloom.operators.columns import aggregate, stack
from barloom.operators.series import Series


def pattern_outcomes(
    bars: Series, horizons: Sequence[int] = (5, 10, 60, 180)
) -> DataFrame:
    """Compute the mean forward return and directional accuracy per pattern, code and horizon.

    Matches are pre-aggregated by symbol so frequent patterns do not skew the shuffle.
    """
    pattern_names = list(all_patterns())
    forward_returns = {
        f"after_{h}": relative_change(lead("close", h), "close") for h in horizons
    }
    patterns_df = bars.add(candle_patterns(), [forward_returns]).frame
    codes_df = patterns_df.selectExpr(
        "symbol", *forward_returns, f"array({', '.join(pattern_names)}) AS codes"
    )
    # Few patterns match on any bar, so explode only the indexes of matching patterns.
    index_exprs = ", ".join(
        f"IF(codes[{i}] != 0, {i}, -1)" for i in range(len(pattern_names))
    )
    exploded_df = codes_df.selectExpr(
        "*", f"explode(array_remove(array({index_exprs}), -1)) AS slot"
    )
    matches_df = exploded_df.selectExpr(
        "symbol", *forward_returns, "slot", "codes[slot] AS code"
    )
    metric_cols = ("hits", "total", "agreeing")
    partial_aggs = {}
    for h in horizons:
        partial_aggs[f"hits_{h}"] = f"count(after_{h})"
        partial_aggs[f"total_{h}"] = f"sum(after_{h})"
        partial_aggs[f"agreeing_{h}"] = f"count_if(code * after_{h} > 0)"
    per_symbol_df = stack(
        aggregate(matches_df, ["symbol", "slot", "code"], partial_aggs),
        [f"{string_array_literal(pattern_names)}[slot] AS pattern", "code"],
        ({"horizon": h, **{c: f"{c}_{h}" for c in metric_cols}} for h in horizons),
    )
    final_aggs = {
        "n_hits": "sum(hits)",
        "n_symbols": "count(*)",
        "mean_outcome": "sum(total) / sum(hits)",
        "agree_share": "sum(agreeing) / sum(hits)",
    }
    return aggregate(
        per_symbol_df.where("hits > 0"), ["pattern", "code", "horizon"], final_aggs
    )
