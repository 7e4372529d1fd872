"""Test helpers for converting and comparing DataFrames and corrupting saved files."""

from functools import cache

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema


def to_pandas(df) -> pd.DataFrame:
    return df if isinstance(df, pd.DataFrame) else df.toArrow().to_pandas()


def to_spark(spark, df: pd.DataFrame):
    """Convert to a Spark DataFrame with timezone-naive timestamps and NaN mapped to NULL."""
    table = pa.Table.from_pandas(df, preserve_index=False)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def apply_per_series(
    df, func, keys="symbol", keep_columns=("symbol", "ts")
) -> pd.DataFrame:
    """Apply ``func``, which must return a dict of columns, to each ordered series."""
    groups = (group.reset_index(drop=True) for _, group in df.groupby(keys))
    return pd.concat(
        group[list(keep_columns)].assign(**func(group)) for group in groups
    )


def _flatten_column(column: pd.Series) -> pd.Series:
    is_nested = column.dtype == object and any(
        isinstance(v, (list, np.ndarray)) for v in column
    )
    return column.explode().infer_objects() if is_nested else column


def assert_rows_equal(actual, expected, key=("symbol", "ts"), rtol=1e-9, atol=1e-8):
    """Assert that the DataFrames, sorted by ``key``, match on every column of ``expected``."""
    actual, expected = (
        to_pandas(df).sort_values(list(key), ignore_index=True)
        for df in (actual, expected)
    )
    assert len(actual) == len(expected)
    for name in expected.columns:
        left = _flatten_column(actual[name])
        right = _flatten_column(expected[name])
        assert list(left.index) == list(
            right.index
        ), f"{name} has lists of other lengths"
        if "f" in (left.dtype.kind, right.dtype.kind):
            equal = np.isclose(
                left.astype(float), right.astype(float), rtol, atol, equal_nan=True
            )
        else:
            equal = ((left == right) | (left.isna() & right.isna())).to_numpy()
        diff_df = expected.loc[left.index[~equal], list(key)].head(5)
        diff_df = diff_df.assign(
            got=list(left[~equal][:5]), wanted=list(right[~equal][:5])
        )
        assert (
            equal.all()
        ), f"{name} differs on {(~equal).sum()} rows:\n{diff_df.to_string()}"


def overwrite(directory, pattern, content):
    """Corrupt a saved part file and delete its CRC file to bypass checksum verification."""
    (file,) = directory.glob(f"{pattern}/*/part-*")
    file.with_name(f".{file.name}.crc").unlink()
    file.write_bytes(content)
