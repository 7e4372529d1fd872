"""Corpus table schemas and DataFrame helpers shared by several operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.session import broadcast_if_small, materialize
from barloom.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one of the corpus tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and delete its upstream shuffle files, which are no longer needed.

    Spark would otherwise keep them until garbage collection, alongside the next step's files.
    Aggregates are also checkpointed before being joined back to their rows, because Spark only
    applies skew join optimization when no aggregation shares the join's stage.
    """
    checkpointed = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each ``doc_id``. All rows with a NULL id are kept.

    Only the ids are shuffled unless there are duplicates.
    """
    counts = docs.select("doc_id").dropna().groupBy("doc_id").count()
    duplicate_ids = counts.where("count > 1").select("doc_id")
    n_duplicate_ids = duplicate_ids.count()
    if not n_duplicate_ids:
        return docs
    duplicate_ids = broadcast_if_small(duplicate_ids, n_duplicate_ids)
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    last_row = F.max_by("row", F.struct("row.text", F.col("row").cast("string"))).alias(
        "row"
    )
    deduped = (
        rows.join(duplicate_ids, "doc_id", "left_semi").groupBy("doc_id").agg(last_row)
    )
    return (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .unionByName(deduped)
        .select("row.*")
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join ``df`` to ``keys_df``, broadcasting small key sets to avoid shuffling ``df``."""
    return df.join(broadcast_if_small(keys_df.select(key).distinct()), key, "left_semi")
