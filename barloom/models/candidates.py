"""Compare any MLlib classifier with the built-in learners on the same rows and features.

MLlib fits one model at a time, so each model runs its own Spark jobs, with several models running
concurrently. Limit these candidates to the coins you want to study.
"""

import json
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import batched

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import FMClassifier, GBTClassifier, LinearSVC, OneVsRest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Params
from pyspark.sql import DataFrame, Row, SparkSession

from barloom.models.samples import Learner, DistributedSamples
from barloom.operators.columns import aggregate, union_all
from barloom.session import new_run_dir
from barloom.sources.storage import read_or_empty, write_file

Candidate = Learner | Estimator

BINARY_CLASSIFIERS = (FMClassifier, GBTClassifier, LinearSVC)


def as_learners(candidates: Mapping[str, Candidate]) -> dict[str, Learner]:
    """Return the candidates by name, wrapping MLlib estimators in the ``Learner`` interface."""
    return {
        name: c if isinstance(c, Learner) else MllibLearner(c)
        for name, c in candidates.items()
    }


@dataclass(frozen=True)
class MllibLearner(Learner):
    """Adapter for an MLlib classifier. Binary-only classifiers are trained one-vs-rest."""

    estimator: Estimator

    @property
    def kind(self) -> str:
        return type(self.estimator).__name__

    @property
    def settings(self) -> str:
        return json.dumps(self.estimator, sort_keys=True, default=_stable_settings)

    def fit(self, samples: DistributedSamples) -> DataFrame:
        """Fit one model per sample, storing its saved MLlib files in the ``pipeline`` column."""
        spark, estimator = samples.moments.sparkSession, self.estimator
        if isinstance(estimator, BINARY_CLASSIFIERS):
            estimator = OneVsRest(classifier=estimator)
        labelled = samples.rows().selectExpr("sample", "x", "double(labels) AS label")
        read_sample = _stage_samples(labelled)
        models_dir = new_run_dir(spark, "pipelines")

        def fit_sample(sample: Row) -> None:
            metadata = {
                "ml_attr": {"type": "nominal", "num_vals": max(len(sample.classes), 2)}
            }
            train_df = (
                read_sample(sample)
                .select("features", "label")
                .withMetadata("label", metadata)
            )
            # Keep the model in the JVM, because wrapping a forest for Python visits every tree.
            fitted = Pipeline(stages=[estimator.copy()])._to_java().fit(train_df._jdf)
            fitted.save(f"{models_dir}/model-{sample['sample']}")

        errors = _collect_model_errors(
            spark, fit_sample, samples.moments.select("sample", "classes")
        )
        write_file(spark, f"{models_dir}/_SUCCESS", b"")
        path_part_sql = r"regexp_extract(path, r'.*/model-(-?\d+)/(.*)', {})".format
        files = spark.read.load(
            models_dir, "binaryFile", recursiveFileLookup=True
        ).selectExpr(
            f"bigint({path_part_sql(1)}) AS sample",
            f"struct({path_part_sql(2)} AS name, content) AS file",
        )
        aggregations = {
            "pipeline": "sort_array(collect_list(file))",
            "error": "max(error)",
        }
        return aggregate(union_all([files, errors]), ["sample"], aggregations)


def predict_pipeline_scores(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Score each row with the ``pipeline`` of its ``sample``, replacing ``x`` with ``scores``."""
    spark = rows.sparkSession
    read_sample = _stage_samples(rows)
    passthrough = rows.drop("x")
    scores_dir = new_run_dir(spark, "scores")

    def score_sample(model: Row) -> None:
        scored = DataFrame(
            _load_pipeline_model(spark, model).transform(read_sample(model)._jdf), spark
        )
        score_col = (
            "probability" if "probability" in scored.columns else "rawPrediction"
        )
        output = scored.select(
            *passthrough.columns, vector_to_array(score_col).alias("scores")
        )
        output.write.parquet(f"{scores_dir}/{model['sample']}")

    _map_concurrently(spark, score_sample, models.toLocalIterator())
    return read_or_empty(
        spark, f"{scores_dir}/*", f"{passthrough.schema.toDDL()}, scores array<double>"
    )


def find_pipeline_load_errors(models: DataFrame) -> DataFrame:
    """Return the ``error`` for each ``sample`` whose ``pipeline`` MLlib cannot load."""
    spark = models.sparkSession
    return _collect_model_errors(
        spark, lambda model: _load_pipeline_model(spark, model), models
    )


def _stable_settings(value: object) -> object:
    """Serialize settings, omitting uids and hash-based default seeds, which vary by session."""
    if not isinstance(value, Params):
        return repr(value)
    explicit_params = {
        p.name: value.getOrDefault(p) for p in value.params if value.isSet(p)
    }
    return {type(value).__name__: explicit_params}


def _stage_samples(rows: DataFrame) -> Callable[[Row], DataFrame]:
    """Write rows partitioned by ``sample`` and return a function that reads one sample.

    The reader adds ``x`` as a ``features`` vector.
    """
    spark = rows.sparkSession
    staging_dir = new_run_dir(rows.sparkSession, "samples")
    sorted_rows = rows.selectExpr("*", "sample AS folder").sortWithinPartitions(
        "folder", "x"
    )
    sorted_rows.write.partitionBy("folder").parquet(staging_dir)

    def read_sample(sample: Row) -> DataFrame:
        sample_df = read_or_empty(
            spark, f"{staging_dir}/folder={sample['sample']}", rows.schema.toDDL()
        )
        return sample_df.withColumn("features", array_to_vector("x"))

    return read_sample


def _load_pipeline_model(spark: SparkSession, model: Row) -> JavaObject:
    model_dir = new_run_dir(spark, "pipeline")
    for name, content in model.pipeline:
        if ".." in name.split("/"):
            raise ValueError(f"the saved file {name} lies outside its model's folder")
        write_file(spark, f"{model_dir}/{name}", content)
    return spark._jvm.org.apache.spark.ml.PipelineModel.load(model_dir)


def _collect_model_errors(
    spark: SparkSession, action: Callable[[Row], object], models: DataFrame
) -> DataFrame:
    """Run ``action`` on every model and return the ``error`` for each ``sample`` that fails."""

    def try_action(model: Row) -> tuple[int, str] | None:
        try:
            action(model)
        except (Py4JJavaError, PySparkException, ValueError) as error:
            return model["sample"], str(error)[:300]
        return None

    errors = filter(
        None, _map_concurrently(spark, try_action, models.toLocalIterator())
    )
    return spark.createDataFrame(list(errors), "sample bigint, error string")


def _map_concurrently(
    spark: SparkSession, action: Callable, models: Iterable[Row]
) -> list:
    """Map ``action`` over models in a thread pool, holding at most one model per task slot."""
    parallelism = spark.sparkContext.defaultParallelism
    with ThreadPoolExecutor(parallelism) as pool:
        return [
            result
            for batch in batched(models, parallelism)
            for result in pool.map(action, batch)
        ]
