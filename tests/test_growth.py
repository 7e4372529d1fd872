"""Scalability tests for shuffles, storage and per-task memory, using synthetic prices."""

import re
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from barloom import session
from barloom.indicators.averages import (
    MovingAverageType,
    ema,
    sma,
    variable_period_average,
)
from barloom.models.inputs import assemble_source_inputs
from barloom.operators.correlation import lagged_correlations
from barloom.operators.series import Series
from barloom.operators.steps import Recurrence
from barloom.plans import sweep
from barloom.plans.features import build_feature_rows
from tests.tables import to_spark, assert_rows_equal
from tests.test_operators import make_pair_table, make_panel, make_series_table


def make_random_walks(n_coins, n_rows):
    steps = np.random.default_rng(0).normal(size=(n_coins, n_rows))
    return {
        f"C{index}USDT": 500 + walk for index, walk in enumerate(steps.cumsum(axis=1))
    }


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles_after_features(df):
    """Count the shuffles between the first Python UDF of a plan's leftmost branch and its root."""
    downstream_plan, marker, _ = physical_plan(df).partition("extend(")
    assert marker, "the features were stored on the way"
    return downstream_plan.count("Exchange hashpartitioning")


def list_checkpoints(spark):
    checkpoint_dir = session.get_checkpoint_dir(spark).removeprefix("file:")
    return set(Path(checkpoint_dir).glob("*/rdd-*"))


def test_sparse_pair_correlations_reuse_cached_compressed_prices(spark):
    prices = make_random_walks(6, 400)
    prices["C1USDT"][:250] = prices["C2USDT"][200:] = prices["C3USDT"][::7] = np.nan
    panel = make_panel(spark, **prices)
    symbols = list(prices)
    pairs = [(a, b) for a in symbols for b in [*symbols, "ABSENT"]]
    correlations_df = lagged_correlations(panel, make_pair_table(spark, *pairs), [0])
    corr_matrix = pd.DataFrame(prices).assign(ABSENT=np.nan).corr()
    expected = [(a, b, corr_matrix[a][b]) for a, b in pairs]
    keys = ["coin_a", "coin_b"]
    assert "collect_list" not in physical_plan(correlations_df)
    assert_rows_equal(
        correlations_df, pd.DataFrame(expected, columns=[*keys, "corr"]), keys
    )
    assert panel.price_lines("true") is panel.price_lines("true")
    assert panel.only(symbols[:2]).price_lines("true").count() == 2


def test_features_are_never_shuffled(spark):
    assert (
        shuffles_after_features(
            build_feature_rows(make_panel(spark, **make_random_walks(2, 200)))
        )
        == 0
    )


def test_shuffle_free_python_udf_preserves_values_and_types(spark):
    edge_cases = (
        "IF(x < 3, NULL, 9007199254740993) AS big",
        "IF(x < 2, NULL, x > 5) AS flag",
    )
    df = make_series_table(spark, A=range(9), B=[1]).selectExpr(
        "*", *edge_cases, "double('NaN') AS nan"
    )
    null_key_df = df.replace("B", None, "symbol")
    fused = Series.of(null_key_df).add([*ema("x", 2), *sma("ema", 2)])
    chained = Series.of(null_key_df).add(ema("x", 2)).add(sma("ema", 2))
    assert shuffles_after_features(fused.frame) == 0
    assert fused.frame.dtypes == chained.frame.dtypes
    assert sorted(map(repr, fused.frame.collect())) == sorted(
        map(repr, chained.frame.collect())
    )


def test_source_rows_are_shuffled_once_regardless_of_fan_out(spark):
    df = (
        Series.of(make_series_table(spark, A=[1, 2], B=[3, None], C=[5, 6]))
        .numbered()
        .frame
    )
    pairs = [("A", "A"), ("A", "C"), ("A", "GONE"), ("B", "B"), ("B", "A"), ("B", "C")]
    links_df = to_spark(spark, pd.DataFrame(pairs, columns=["symbol", "source"]))
    inputs_df = assemble_source_inputs(
        session.materialize(df), links_df, ["x", "-x"], own_values=["10 * x"]
    )
    assert physical_plan(inputs_df).count("Exchange hashpartitioning") == 1
    actual = inputs_df.orderBy("symbol", "ts").select(
        "source_symbols", "inputs", "n_inputs"
    )
    assert list(map(tuple, actual.collect())) == [
        (["A", "C"], [1, -1, 5, -5, 10], 5),
        (["A", "C"], [2, -2, 6, -6, 20], 5),
        (["A", "B", "C"], [1, -1, 3, -3, 5, -5, 30], 7),
        (["A", "B", "C"], [2, -2, None, None, 6, -6, None], 4),
    ]


@pytest.mark.parametrize(
    "kind", [MovingAverageType.EMA, MovingAverageType.KAMA, MovingAverageType.T3]
)
def test_variable_period_average_avoids_per_period_columns(kind):
    steps = variable_period_average(kind=kind)
    assert (
        sum(
            len(step.outputs if isinstance(step, Recurrence) else step)
            for step in steps
        )
        == 3
    )


def test_batch_size_decreases_with_training_data_copies(spark, monkeypatch):
    df = spark.range(60).selectExpr(
        "string(id % 6) AS symbol", "array(1D, 2D) AS inputs"
    )
    monkeypatch.setattr(
        sweep, "CELLS_PER_CORE", 120 / spark.sparkContext.defaultParallelism
    )
    for copies, sizes in ((1, [60]), (3, [20, 20, 20])):
        assert [
            batch.count() for _, batch in sweep.iter_coin_batches(df, df, copies)
        ] == sizes
