"""Storage for each coin's fitted centres, forest and linear classifiers.

Each save adds a file to the partition of every coin it contains. An index, written last, records
each coin's current batch and checksum. An interrupted save is therefore invisible to readers, and
a coin whose file is missing or modified is reported and skipped while all other coins load.
"""

import logging
import uuid
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.text import string_literal, string_array_literal
from barloom.models.forest import FOREST_SCHEMA, SAMPLE_ROWS
from barloom.operators.columns import aggregate, union_all, with_columns
from barloom.operators.features import FEATURE_COLUMNS
from barloom.session import materialize
from barloom.sources.generations import resolve_serving_dir
from barloom.sources.storage import (
    LENIENT_READ_OPTIONS,
    empty_table,
    read_latest_or_empty,
    glob_paths,
    publish,
    read_or_empty,
    overwrite_coin_partitions,
)
from barloom.sources.tables import TERMS_TYPE, read_table, table_path

logger = logging.getLogger(__name__)

# Columns for each component kind. All kinds share one table, so saving a coin again also drops
# any kinds that it no longer has.
COMPONENT_COLUMNS = {
    "centres": ("period", "centres"),
    "forests": ("tree_no", "nodes", "sample_size", "features"),
    "classifiers": ("horizon", "class_no", "intercept", "terms"),
}
STORE_SCHEMA = (
    f"{FOREST_SCHEMA}, period int, centres array<double>, horizon int, class_no int,"
    f" intercept double, terms {TERMS_TYPE}, kind string, coin string, batch string"
)
INDEX_SCHEMA = "symbol string, batch string, checksum decimal(38)"
PROBLEM_SCHEMA = "symbol string, problem string"

_CHECKSUM_COLUMNS = ", ".join(
    name for names in COMPONENT_COLUMNS.values() for name in names
)
CHECKSUM_EXPR = (
    f"sum(CAST(xxhash64(kind, to_json(struct({_CHECKSUM_COLUMNS}))) AS decimal(28)))"
)


def save_components(path: str, **components: DataFrame) -> None:
    """Save ``centres``, ``forests`` or ``classifiers``, replacing only the coins they contain.

    The new components of all these coins become visible to readers atomically.
    """
    batch_literal = string_literal(uuid.uuid4().hex)
    components_df = union_all(
        df.selectExpr(
            "symbol",
            *COMPONENT_COLUMNS[kind],
            f"{string_literal(kind)} AS kind",
            f"{batch_literal} AS batch",
        )
        for kind, df in components.items()
    )
    overwrite_coin_partitions(components_df, path, ["batch"])
    written_df = _read_stored_rows(components_df.sparkSession, path).where(
        f"batch = {batch_literal}"
    )
    new_entries_df = aggregate(
        written_df, ["symbol", "batch"], {"checksum": CHECKSUM_EXPR}
    )
    unchanged_df = read_store_index(components_df.sparkSession, path).join(
        new_entries_df, "symbol", "left_anti"
    )
    publish(unchanged_df.unionByName(new_entries_df), f"{path}/_index")


def read_store_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the store's index: the current ``batch`` and ``checksum`` for each ``symbol``."""
    return read_latest_or_empty(spark, f"{path}/_index", INDEX_SCHEMA)


def has_trained_models(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains training output, whose stores are in subdirectories."""
    return bool(glob_paths(spark, f"{path}/{{components,index}}"))


def _read_stored_rows(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read the rows of all batches, excluding any found in another coin's partition."""
    stored_df = read_or_empty(spark, path, STORE_SCHEMA, **options)
    return stored_df.where("nvl(coin, '') = url_encode(symbol)")


def _read_validated_rows(index: DataFrame, path: str) -> DataFrame:
    """Materialize the indexed rows, setting ``problem`` for coins that fail validation."""
    stored_df = _read_stored_rows(index.sparkSession, path, **LENIENT_READ_OPTIONS)
    problem_expr = f"""CASE
        WHEN kind IS NULL THEN 'its components are missing or cannot be read'
        WHEN checksum != {CHECKSUM_EXPR} OVER (PARTITION BY symbol)
            THEN 'its components are not those that were saved'
    END"""
    joined_df = index.join(stored_df, ["symbol", "batch"], "left")
    return materialize(with_columns(joined_df, {"problem": problem_expr}))


@dataclass(frozen=True)
class Components:
    """Three tables keyed by ``symbol``, with the columns listed in ``COMPONENT_COLUMNS``.

    ``problems`` lists each saved coin that failed to load, with the reason.
    """

    centres: DataFrame
    forests: DataFrame
    classifiers: DataFrame
    problems: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load all coins from a component store, a model location or a release's tables."""
        path = resolve_serving_dir(spark, path)
        if glob_paths(spark, table_path(path, "stored_classifiers")):
            tables = (reader(spark, path) for reader in RELEASE_READERS)
            return cls(*tables, empty_table(spark, PROBLEM_SCHEMA))
        if has_trained_models(spark, path):
            path = f"{path}/components"
        if (index_df := read_store_index(spark, path)).isEmpty():
            logger.warning("the component store at %s is empty", path)
        components_df = _read_validated_rows(index_df, path)
        valid_df = components_df.where("problem IS NULL")
        tables = (
            valid_df.where(f"kind = '{kind}'").select(
                "symbol", *COMPONENT_COLUMNS[kind]
            )
            for kind in COMPONENT_COLUMNS
        )
        return cls(
            *tables, components_df.select("symbol", "problem").dropna().distinct()
        )

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The three component tables, keyed by kind."""
        return {kind: getattr(self, kind) for kind in COMPONENT_COLUMNS}

    def save(self, path: str) -> None:
        """Write all three component tables, partitioned by coin."""
        save_components(path, **self.tables)

    def describe(self) -> DataFrame:
        """Return per-coin counts and checksums for comparing releases."""

        def abs_sum_expr(array_col: str) -> str:
            return f"aggregate({array_col}, 0D, (sum, one) -> sum + nvl(abs(one), 0))"

        metric_exprs = {
            "n_centres": "array_size(centres)",
            "n_trees": "int(nodes IS NOT NULL)",
            "n_nodes": "array_size(nodes)",
            "n_terms": "array_size(terms)",
            "centre_mass": abs_sum_expr("centres"),
            "threshold_mass": abs_sum_expr("nodes.threshold"),
            "weight_mass": abs_sum_expr("terms.weight"),
        }
        totals_df = aggregate(
            with_columns(union_all(self.tables.values()), metric_exprs),
            ["symbol"],
            {name: f"nvl(sum({name}), 0)" for name in metric_exprs}
            | {"horizons": "sort_array(collect_set(horizon))"},
        )
        split_features_df = self.forests.selectExpr(
            "symbol", "explode(nodes.feature) AS feature"
        )
        used_features_df = aggregate(
            split_features_df, ["symbol"], {"used": "sort_array(collect_set(feature))"}
        )
        return totals_df.join(used_features_df, "symbol", "left").selectExpr(
            "symbol", *metric_exprs, "nvl(used, array()) AS forest_features", "horizons"
        )


def to_centres_component(stored_centres: DataFrame) -> DataFrame:
    """Rename the columns of a release's centres table to match the component schema."""
    return stored_centres.withColumnsRenamed(
        {"coin": "symbol", "return_period": "period"}
    )


def read_release_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the centres from a release stored as plain tables."""
    return to_centres_component(read_table(spark, data_dir, "stored_centres"))


def read_release_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a release's forests, which were trained on the standard features."""
    trees_df = read_table(spark, data_dir, "stored_trees").withColumnRenamed(
        "coin", "symbol"
    )
    return with_columns(
        trees_df,
        {
            "sample_size": str(SAMPLE_ROWS),
            "features": string_array_literal(FEATURE_COLUMNS),
        },
    )


def read_release_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a release's linear classifiers."""
    return read_table(spark, data_dir, "stored_classifiers").withColumnRenamed(
        "coin", "symbol"
    )


RELEASE_READERS = (read_release_centres, read_release_forests, read_release_classifiers)
