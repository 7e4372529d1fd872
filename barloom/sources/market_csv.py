"""The market-wide CSV feed: ``time,sentiment,funding_rate,volume,note``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.operators.columns import parse_numbers, with_columns

NUMERIC_FIELDS = ("sentiment", "funding_rate", "volume")

# Read fields as strings so that a malformed number invalidates only that value, not the whole line.
RECORD_SCHEMA = "time string, sentiment string, funding_rate string, volume string, note string, broken string"
CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "broken",
}
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as raw lines for :func:`parse_market_csv`."""
    return spark.read.text(path).withColumnRenamed("value", "csv_line")


def parse_market_csv(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into typed records and rejected lines with a ``reason``.

    A line needs exactly five fields and a valid timestamp, so headers are rejected at any position.
    Columns other than ``csv_line``, such as a line number, are preserved.
    """
    records_df = lines_df.withColumn(
        "record", F.from_csv("csv_line", RECORD_SCHEMA, CSV_OPTIONS)
    )
    timestamp_expr = f"IF(record.time RLIKE r'{TIME_PATTERN}', try_cast(record.time AS timestamp_ntz), NULL)"
    reason_expr = (
        "CASE WHEN record IS NULL OR record.broken IS NOT NULL THEN 'not five fields'"
        " WHEN ts IS NULL THEN 'no valid time' END"
    )
    checked_df = with_columns(
        with_columns(records_df, {"ts": timestamp_expr}), {"reason": reason_expr}
    )
    typed_df = parse_numbers(
        checked_df.where("reason IS NULL"),
        {name: f"record.{name}" for name in NUMERIC_FIELDS},
    )
    valid_df = with_columns(typed_df, {"note": "nullif(record.note, '')"})
    rejected_df = checked_df.where("reason IS NOT NULL").select(
        *lines_df.columns, "reason"
    )
    return valid_df.drop("csv_line", "record", "reason"), rejected_df
