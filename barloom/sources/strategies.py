"""Versioned storage for trading strategies as JSON files."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barloom.sources.storage import (
    empty_table,
    find_latest_version,
    reserve_next_version,
)
from barloom.sources.tables import SCHEMAS
from barloom.trading.rules import (
    Strategy,
    iter_original_strategies,
    validate_strategies,
)


def save_strategies(strategies_df: DataFrame, path: str) -> None:
    """Write the strategies, unchanged, as the store's latest version."""
    strategies_df.select(*Strategy._fields).write.json(
        reserve_next_version(strategies_df.sparkSession, path)
    )


def load_strategies(spark: SparkSession, path: str) -> DataFrame:
    """Load the latest saved strategies.

    A missing exit rule defaults to the negated entry rule and is flagged with ``exit_derived``.
    """
    version_dir = find_latest_version(spark, path)
    schema = SCHEMAS["strategies"]
    strategies_df = (
        spark.read.schema(schema).json(version_dir)
        if version_dir
        else empty_table(spark, schema)
    )
    exit_missing_expr = "nvl(trim(exit_expr), '') = ''"
    return strategies_df.selectExpr(
        "strategy_id",
        "enter_expr",
        f"IF({exit_missing_expr}, '(' || enter_expr || ') IS NOT TRUE', exit_expr) AS exit_expr",
        f"{exit_missing_expr} AS exit_derived",
    )


def with_validity(strategies_df: DataFrame) -> DataFrame:
    """Validate loaded strategies, adding a ``valid`` flag and any error message as ``problem``."""
    spark = strategies_df.sparkSession
    errors = validate_strategies(spark, iter_original_strategies(strategies_df))
    validation_results = pa.table(
        {
            "strategy_id": pa.array(
                [strategy.strategy_id for strategy in errors], pa.string()
            ),
            "valid": pa.array([not error for error in errors.values()], pa.bool_()),
            "problem": pa.array(errors.values(), pa.string()),
        }
    )
    return strategies_df.join(spark.createDataFrame(validation_results), "strategy_id")
