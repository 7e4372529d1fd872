"""Storage for final classifiers, one per coin and horizon, tolerating missing or corrupt files."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.text import string_literal
from barloom.models.candidates import find_pipeline_load_errors
from barloom.models.evaluation import EXPERIMENT_KEY
from barloom.models.parameters import MODEL_TYPE
from barloom.operators.columns import union_all, with_columns
from barloom.session import materialize
from barloom.sources.storage import (
    LENIENT_READ_OPTIONS,
    read_latest_or_empty,
    publish,
    read_or_empty,
    overwrite_coin_partitions,
)

INDEX_SCHEMA = (
    "symbol string, horizon int, model_name string, error string, n_train bigint, n_test bigint,"
    " cv_auc double, test_auc double, source_symbols array<string>, candidates string,"
    " batch string, checksum bigint"
)
PLACE_SCHEMA = "batch string, coin string, horizon int"
PLACE = ["batch", "coin", "horizon"]
CHECKSUM_EXPR = "xxhash64(symbol, to_json(model))"


@dataclass(frozen=True)
class ModelStore:
    """Stores each model as a self-describing row in its own partition.

    An index records the training result for each coin and horizon: the selected ``model_name``,
    or the ``error`` that prevented a selection. It also lists the ``candidates`` evaluated.
    """

    spark: SparkSession
    path: str

    def index(self) -> DataFrame:
        """Read the saved training results without loading their models."""
        return read_latest_or_empty(self.spark, f"{self.path}/index", INDEX_SCHEMA)

    def save(self, results_df: DataFrame) -> None:
        """Upsert training results, given as rows with a ``model`` and index columns.

        The index is written last, so the results appear atomically and an interrupted save is
        invisible to readers.
        """
        metadata_exprs = {
            "model_name": "IF(model IS NULL, NULL, model_name)",
            "batch": string_literal(uuid.uuid4().hex),
            "checksum": CHECKSUM_EXPR,
        }
        results_df = materialize(with_columns(results_df, metadata_exprs))
        index_df = self.index()
        models_df = results_df.dropna(subset="model").select(
            *EXPERIMENT_KEY, "model_name", "model", "batch"
        )
        overwrite_coin_partitions(
            models_df, f"{self.path}/models", ["horizon", "batch"]
        )
        unchanged_df = index_df.join(results_df, list(EXPERIMENT_KEY), "left_anti")
        publish(
            union_all([unchanged_df, results_df]).select(index_df.columns),
            f"{self.path}/index",
        )

    def load(self) -> DataFrame:
        """Return the index with each selected ``model``, or a ``problem`` if it failed to load."""
        models_dir = f"{self.path}/models"
        index_df = self.index()
        binary_file_schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        files_df = read_or_empty(
            self.spark,
            models_dir,
            f"{binary_file_schema}, {PLACE_SCHEMA}",
            "binaryFile",
        )
        model_schema = f"symbol string, model {MODEL_TYPE}, {PLACE_SCHEMA}"
        models_df = read_or_empty(
            self.spark, models_dir, model_schema, **LENIENT_READ_OPTIONS
        )
        models_df = models_df.selectExpr(
            *PLACE, "model", f"{CHECKSUM_EXPR} AS checksum_found"
        )
        joined_df = with_columns(index_df, {"coin": "url_encode(symbol)"})
        for right_df in (files_df.select(*PLACE, "length"), models_df):
            joined_df = joined_df.join(right_df.dropDuplicates(PLACE), PLACE, "left")
        problem_expr = """CASE
            WHEN model_name IS NULL THEN NULL
            WHEN length IS NULL THEN 'its file is missing or empty'
            WHEN model IS NULL THEN 'its file cannot be read as a model'
            WHEN checksum != checksum_found THEN 'its file is not the one that was saved'
        END"""
        sample_id_expr = "xxhash64(symbol, horizon)"
        joined_df = materialize(
            with_columns(joined_df, {"problem": problem_expr, "sample": sample_id_expr})
        )

        pipelines_df = (
            joined_df.where("problem IS NULL")
            .select("sample", "model.pipeline")
            .dropna()
        )
        load_errors_df = find_pipeline_load_errors(pipelines_df).withColumnRenamed(
            "error", "refusal"
        )
        validation_exprs = {
            "problem": "nvl(problem, refusal)",
            "model": "IF(nvl(problem, refusal) IS NULL, model, NULL)",
        }
        loaded_df = with_columns(
            joined_df.join(load_errors_df, "sample", "left"), validation_exprs
        )
        return loaded_df.select(*index_df.columns, "model", "problem")
