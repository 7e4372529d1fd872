"""Tests for classifiers on synthetic data with known labels."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LinearSVC, NaiveBayes, RandomForestClassifier
from pyspark.sql import Observation
from pyspark.sql import functions as F

from barloom.models import samples
from barloom.models.fitting import evaluate_models
from barloom.models.inputs import input_statistics, prepare_inputs
from barloom.plans.sweep import CANDIDATES
from barloom.session import clone_session
from tests.learning import between, blobs, fit, make_model_rows
from tests.tables import to_spark


def edge_case_coins():
    wide = np.random.default_rng(2).normal(size=(200, 300))
    uninformative = [[1.0, np.nan]] * 4
    steps = np.arange(8.0)[:, None]
    bits = np.arange(64)[:, None] >> np.arange(5, -1, -1) & 1
    # Multiplexer: two bits select which of four others sets the label, so oblivious trees
    # (one split per level) would underfit.
    mux_labels = (
        1 + 2 * (np.arange(64) // 16) + bits[np.arange(64), 2 + np.arange(64) // 16]
    )
    # Two classes with the same mean, one with six times the standard deviation.
    labels = 1 + np.arange(600) % 2
    heteroscedastic = np.random.default_rng(3).normal(size=(600, 3)) * (
        5 * labels[:, None] - 4
    )
    return {
        "SWINGS": (heteroscedastic, labels),
        "ONE_CLASS": (uninformative, [3, 3, 3, 3]),
        "USELESS": (uninformative, [2, 3, 3, 3]),
        "PERFECT": (steps, [1, 1, 1, 2, 2, 2, 2, 2]),
        "STEPS": (steps, [1, 1, 1, 2, 2, 2, 2, 3]),
        "WIDE": (wide, 1 + (wide[:, 211] > 0)),
        "BITS": (bits.astype(float), mux_labels),
    }


@pytest.fixture(scope="module")
def rows(spark):
    return make_model_rows(spark, {"BLOBS": blobs(), **edge_case_coins()})


def test_distributed_samples_aggregate_without_shuffle_and_clean_up(spark):
    columns = (
        "id % 3 sample",
        "id row_no",
        "id ts",
        "int(id % 2) target",
        "array(id / 9) x",
    )
    with samples.DistributedSamples.of(
        spark.range(60).selectExpr(*columns)
    ) as distributed:
        counts_df = distributed.totals(distributed.moments, lambda x: [len(x)])
        assert [row.cells for row in counts_df.collect()] == [[20]] * 3
        plan = counts_df._jdf.queryExecution().executedPlan().toString()
        plan_above_cache = plan[
            plan.index("FlatMapCoGroups") : plan.index("InMemoryTableScan")
        ]
        assert "Exchange" not in plan_above_cache and "Sort" not in plan_above_cache
    assert not distributed.blocks.storageLevel.useDisk
    with pytest.raises(Exception, match="does not exist"):
        distributed.moments.collect()


def test_mllib_classifiers_work_in_session_with_observed_metrics(spark):
    session = clone_session(spark, {})
    session.range(1).observe(Observation(), F.count("id")).collect()
    df = make_model_rows(session, {"BLOBS": blobs()})
    candidates = {
        "forest": RandomForestClassifier(numTrees=5, seed=1),
        "svc": LinearSVC(maxIter=5),
        "refuses_negative_inputs": NaiveBayes(),
    }
    models = fit(df, candidates)
    assert [row.model_name for row in models.dropna(subset="error").collect()] == [
        *candidates
    ][2:]
    holdout_metrics = evaluate_models(df, between(models, 400, 599)).collect()
    assert len(holdout_metrics) == 2 and all(
        row.accuracy > 0.9 for row in holdout_metrics
    )


def test_prepared_inputs_use_train_statistics_only(spark):
    values = {"x": [1, 3, np.nan, 6], "flat": 2.0, "kind": [2, 5, 5, np.nan]}
    df = to_spark(spark, pd.DataFrame({"symbol": "X", "n": range(4), **values}))
    statistics = input_statistics(df.where("n < 3"), ["x", "flat"], ["kind"])
    prepared_df, feature_order = prepare_inputs(df, statistics, list(values))
    assert feature_order.first().features == ["x", "kind=2", "kind=5"]
    inputs = [row.inputs for row in prepared_df.orderBy("n").collect()]
    assert inputs == [[-1, 1, 0], [1, 0, 1], [0, 0, 1], [4, 0, 1]]
