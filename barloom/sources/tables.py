"""Schemas and readers for the input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

NODES_TYPE = "array<struct<feature string, threshold double, left_node int, right_node int, leaf_size int>>"
TERMS_TYPE = "array<struct<source_coin string, feature string, weight double>>"

SCHEMAS = {
    "raw_bars": (
        "coin string, open_time bigint, open_price string, high_price string, low_price string,"
        " close_price string, volume string, close_time bigint, number_of_trades bigint,"
        " na string, feed_id bigint, loaded_at timestamp_ntz"
    ),
    "trade_ticks": (
        "trade_id bigint, coin string, traded_at timestamp_ntz, price double, quantity double"
    ),
    "supplied_signals": "run_id bigint, coin string, signal_time timestamp_ntz, held int",
    "validation_scores": (
        "coin string, horizon int, model_name string, fold int, row_no bigint, target_class int,"
        " scores array<double>"
    ),
    "watchlists": "list_id bigint, coin string",
    "coin_pairs": "coin_a string, coin_b string",
    "stored_centres": "coin string, return_period int, centres array<double>",
    "stored_trees": f"coin string, tree_no int, nodes {NODES_TYPE}",
    "stored_classifiers": (
        f"coin string, horizon int, class_no int, intercept double, terms {TERMS_TYPE}"
    ),
    "market_csv": "line_no bigint, csv_line string",
    "strategies": "strategy_id string, enter_expr string, exit_expr string",
    "indicator_requests": (
        "request_id bigint, indicator_name string, input_field string, time_period int, ma_type int"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, either a Parquet file or a directory of them."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables with its declared schema."""
    return read_source(spark, name, table_path(data_dir, name))


def read_source(
    spark: SparkSession,
    name: str,
    path: str | None,
    source_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read an input table from any Spark data source, with its declared column types.

    Files are read with the declared schema. A ``jdbc`` source supplies its own schema, so its
    columns are cast instead; in that case ``options`` define the connection and ``path`` is None.
    """
    reader = spark.read.format(source_format).options(**(options or {}))
    if path is not None:
        return reader.schema(SCHEMAS[name]).load(path)
    source_df = reader.load()
    target_schema = spark.createDataFrame([], SCHEMAS[name]).schema
    return source_df.select(
        *(source_df[field.name].cast(field.dataType) for field in target_schema)
    )
