"""Tests for reloading and scoring saved classifiers of any type, and reporting corrupt ones."""

import json
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from barloom.models.fitting import score_rows
from barloom.models.linear import QuadraticDiscriminant, Ridge
from barloom.models.samples import Learner
from barloom.sources.models import ModelStore
from barloom.sources.storage import read_latest
from tests.learning import between, blobs, fit, make_model_rows
from tests.tables import assert_rows_equal, to_pandas, overwrite


@dataclass(frozen=True)
class NearestMean(Learner):
    """A custom classifier defined outside the library."""

    sharpness: float

    def fit(self, samples):
        scaled = (
            f"transform(means, own -> transform(own, mean -> {self.sharpness} * mean))"
        )
        return samples.moments.selectExpr(
            "sample", f"{scaled} AS weights", "transform(counts, n -> 0D) AS intercepts"
        )


def test_any_model_type_reloads_from_moved_directory(spark, tmp_path):
    learners = {"OWN": NearestMean(2.0), "MLLIB": DecisionTreeClassifier(maxDepth=2)}
    learners["QUADRATIC"] = QuadraticDiscriminant()
    df = make_model_rows(spark, dict.fromkeys(learners, blobs()))
    models = fit(df, learners).where("symbol = model_name")
    expected = to_pandas(score_rows(df, models))
    ModelStore(spark, f"{tmp_path}/saved").save(models)

    (tmp_path / "saved").rename(tmp_path / "moved")
    loaded = ModelStore(spark, f"{tmp_path}/moved").load().selectExpr("*", "0 AS fold")
    assert_rows_equal(score_rows(df, between(loaded, 0, 399)), expected, rtol=0, atol=0)
    model = spark.read.parquet(f"{tmp_path}/moved/models/coin=OWN").first().model
    assert (model.kind, json.loads(model.settings)) == (
        "NearestMean",
        {"sharpness": 2.0},
    )


def test_load_reports_reason_for_each_corrupt_model(spark, tmp_path):
    coins = ["SOUND", "LOST", "JUNK", "SWAPPED", "FOREIGN"]
    models = fit(
        make_model_rows(spark, dict.fromkeys(coins, blobs())), {"ridge": Ridge()}
    )
    files = "IF(symbol = 'FOREIGN', array(struct('made/up' AS name, binary('') AS content)), NULL)"
    store = ModelStore(spark, str(tmp_path))
    store.save(
        models.withColumn("model", models.model.withField("pipeline", F.expr(files)))
    )

    next(tmp_path.glob("models/coin=LOST/*/*/part-*")).unlink()
    overwrite(tmp_path, "models/coin=JUNK/*", b"PAR1 junk PAR1")
    valid_file = next(tmp_path.glob("models/coin=SOUND/*/*/part-*"))
    overwrite(tmp_path, "models/coin=SWAPPED/*", valid_file.read_bytes())
    loaded = {row.symbol: row for row in store.load().collect()}
    assert [coin for coin in coins if loaded[coin].model] == ["SOUND"]
    assert [loaded[coin].problem for coin in coins[:4]] == [
        None,
        "its file is missing or empty",
        "its file cannot be read as a model",
        "its file is not the one that was saved",
    ]
    assert "metadata" in loaded["FOREIGN"].problem
