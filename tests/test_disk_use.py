"""Tests for disk usage during training, using synthetic market data."""

from pathlib import Path

import pytest

from barloom.models.inputs import assemble_source_inputs
from barloom.sources import storage
from tests.test_growth import physical_plan


def stop(*args):
    raise InterruptedError


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )
    return {
        file
        for directory in local_dirs
        for file in Path(directory).glob("*/shuffle_*.data")
    }


def test_publish_parts_cleans_up_shuffle_files_and_is_atomic(spark, tmp_path):
    df = spark.range(50).repartition(3)
    files_before = list_shuffle_files(spark)
    storage.publish_parts([df, df.where("id < 5")], str(tmp_path))
    assert list_shuffle_files(spark) <= files_before
    with pytest.raises(Exception, match="made-up fault"):
        failing_df = df.where("assert_true(id < 0, 'made-up fault') IS NULL")
        storage.publish_parts([df, failing_df], str(tmp_path))
    assert storage.read_latest(spark, str(tmp_path)).count() == 55


def test_source_inputs_handle_missing_rows_without_python_udfs(spark):
    nan, inf = float("nan"), float("inf")
    values = [
        ("A", 0, 1.0),
        ("B", 0, nan),
        ("C", 0, inf),
        ("D", 0, 4.0),
        (None, 0, 9.0),
    ]
    values += [
        ("B", 1, 2.0),
        ("B", 1, 2.0),
        ("D", 1, 5.0),
        ("A", 2, 3.0),
        ("C", 3, 6.0),
    ]
    df = spark.createDataFrame(values, "symbol string, row_no long, x double")
    pairs = [*map(tuple, ["AA", "AD", "AD", "BB", "DA", "DB", "DC", "DD"]), ("A", None)]
    links_df = spark.createDataFrame(pairs, "symbol string, source string")
    inputs_df = assemble_source_inputs(
        df.selectExpr("*", "row_no AS ts"), links_df, ["x"]
    )
    assert not any(
        word in physical_plan(inputs_df) for word in ("Arrow", "Pandas", "Python")
    )
    assert sorted(map(tuple, inputs_df.drop("ts").collect())) == [
        ("A", 0, ["A", "D"], [1, 4], 2),
        ("A", 2, ["A"], [3], 1),
        ("B", 0, ["B"], [None], 0),
        ("B", 1, ["B"], [2], 1),
        ("B", 1, ["B"], [2], 1),
        ("D", 0, ["A", "B", "C", "D"], [1, None, inf, 4], 3),
        ("D", 1, ["B", "D"], [2, 5], 2),
    ]
