"""Ordinal return classes and the forward-looking labels used as prediction targets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.functions.frames import lead
from barloom.functions.numbers import when_not_null
from barloom.models.splits import Splits
from barloom.operators.columns import aggregate, stack, with_columns
from barloom.operators.rolling import PERIODS
from barloom.operators.series import Series
from barloom.operators.steps import Calculation, SeriesAggregate
from barloom.session import broadcast_if_small

HORIZONS = (5, 10, 60, 180)
CLASSES = tuple(f"class_{n}" for n in PERIODS)
TARGETS = tuple(f"target_{h}" for h in HORIZONS)
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def nearest_class(x: str, centres: str) -> str:
    """Return SQL for the 1-based index of the nearest of ascending centres (lowest on ties)."""
    candidates_sql = f"filter({centres}, (centre, i) -> i = 0 OR {x} > ({centres}[i - 1] + centre) / 2)"
    return when_not_null(
        f"int(array_position({centres}, element_at({candidates_sql}, -1)))", x
    )


def unpivot_returns(returns: Series, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Unpivot the ``ret_<n>`` columns into rows of ``period`` and ``ret``."""
    projections = ({"period": n, "ret": f"ret_{n}"} for n in periods)
    return stack(returns.frame, ["symbol", "ts"], projections)


def classify_returns(returns: Series, centres: DataFrame) -> DataFrame:
    """Assign each return a ``class_no`` and ``centre``, for coins and periods that have centres."""
    sorted_centres = broadcast_if_small(
        with_columns(centres, {"centres": "sort_array(centres)"})
    )
    joined = unpivot_returns(returns).join(sorted_centres, ["symbol", "period"])
    classified = with_columns(joined, {"class_no": nearest_class("ret", "centres")})
    centre_sql = "try_element_at(centres, class_no) AS centre"
    return classified.selectExpr(
        "symbol", "ts", "period", "ret", "class_no", centre_sql
    )


def with_classes(features: Series, centres: DataFrame) -> Series:
    """Add ``class_<n>`` for every period; it is NULL where the coin has no centres."""
    centre_aggs = {
        f"_centres_{n}": f"sort_array(max(IF(period = {n}, centres, NULL)))"
        for n in PERIODS
    }
    centres_by_coin = broadcast_if_small(aggregate(centres, ["symbol"], centre_aggs))
    class_exprs = {
        f"class_{n}": nearest_class(f"ret_{n}", f"_centres_{n}") for n in PERIODS
    }
    classified = with_columns(
        features.frame.join(centres_by_coin, "symbol", "left"), class_exprs
    )
    return features.with_frame(classified.drop(*centre_aggs))


def future_targets(horizons: Sequence[int] = HORIZONS) -> Calculation:
    """Define ``target_<h>`` as the class of the forward return over the next h rows."""
    return [{f"target_{h}": lead(f"class_{h}", h) for h in horizons}]


def label_rows(classes: Series, splits: Splits, purge: bool = False) -> DataFrame:
    """Return the ``split`` and ``target`` for each coin, ``horizon`` and labelled timestamp.

    ``crosses_split`` flags labels that depend on data from a later split; ``purge`` drops them.
    """
    with_targets = classes.add(
        future_targets(), [{f"ts_{h}": lead("ts", h) for h in HORIZONS}]
    )
    projections = (
        {"horizon": h, "target": f"target_{h}", "target_ts": f"ts_{h}"}
        for h in HORIZONS
    )
    unpivoted = stack(
        splits.assign(with_targets.frame), ["symbol", "ts", "split"], projections
    )
    labels = unpivoted.where("target IS NOT NULL").selectExpr(
        "symbol",
        "horizon",
        "ts",
        "split",
        "target",
        "target_ts",
        f"{splits.name_of('target_ts')} != split AS crosses_split",
    )
    return labels.where("NOT crosses_split") if purge else labels


def profile_classes(classified: DataFrame, max_series_rows: int) -> DataFrame:
    """Compute the count, mean, stddev, min, max and exact quartiles of each class's returns.

    Quartiles are interpolated from ranked rows, so no task holds an entire class in memory.
    """
    keys = ["symbol", "period", "class_no"]
    returns = classified.where("class_no IS NOT NULL").select(*keys, "ret", "ts")
    ranked = Series.of(returns, keys, ["ret", "ts"], max_series_rows).numbered()
    with_last_rank = ranked.add([{"last_rank": SeriesAggregate("max(row_no)")}])

    def build_quantile_sql(q: float) -> str:
        rank_sql = f"{q}D * last_rank"
        lower_sql = f"max(IF(row_no <= {rank_sql}, ret, NULL))"
        upper_sql = f"min(IF(row_no >= {rank_sql}, ret, NULL))"
        return f"{lower_sql} + ({upper_sql} - {lower_sql}) * max({rank_sql} % 1)"

    summary_aggs = {
        "n_values": "count(*)",
        "mean": "avg(ret)",
        "std": "stddev_samp(ret)",
        "minimum": "min(ret)",
        **{name: build_quantile_sql(q) for name, q in QUARTILES.items()},
        "maximum": "max(ret)",
    }
    n_classes_sql = "int(count(*) OVER (PARTITION BY symbol, period))"
    return with_columns(
        aggregate(with_last_rank.frame, keys, summary_aggs),
        {"n_classes": n_classes_sql},
    )
