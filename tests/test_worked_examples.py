"""Small test cases with hand-calculated expected results."""

from datetime import datetime

import pytest

from barloom.indicators.catalog import build_indicator
from barloom.models.labels import nearest_class
from barloom.models.splits import Splits
from barloom.operators.bars import merge_bars
from barloom.operators.rolling import forward_fill, interpolate, returns
from barloom.operators.series import Series


def series(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "ts int, x int")
    return Series.of(
        df.selectExpr("'A' AS symbol", "ts", "double(x)"), longest=len(values)
    )


def column(df, name):
    return [row[name] for row in df.orderBy("ts").collect()]


def test_duplicate_bars_are_averaged(spark):
    df = spark.createDataFrame([(10, 1), (12, 3)], ["open", "volume"])
    constant_exprs = (
        f"1 AS {name}" for name in ("symbol", "ts", "high", "low", "close", "trades")
    )
    merged_df = merge_bars(df.selectExpr("*", *constant_exprs))
    assert merged_df.select("open", "volume", "copies").collect() == [(11, 2, 2)]


def test_returns_and_interpolation_handle_nulls_and_zeros(spark):
    prices = series(spark, [None, 1, None, 4, 0, 2, None])
    result = prices.add(
        [*forward_fill("x", "filled"), *returns("filled")], interpolate("x", "line")
    )
    assert column(result.frame, "ret_1") == [None, None, 0, 3, -1, None, 0]
    assert column(result.frame, "line") == [None, 1, 2.5, 4, 0, 2, 2]


@pytest.mark.parametrize(("name", "warm_up"), [("RSI", 5), ("STDDEV", 4)])
@pytest.mark.parametrize("length", [0, 3, 8])
def test_indicator_is_zero_after_warm_up_for_constant_series(
    spark, name, warm_up, length
):
    df = (
        series(spark, [7] * length)
        .add(build_indicator(name, "value", x="x", period=5))
        .frame
    )
    assert column(df, "value") == ([None] * warm_up + [0] * length)[:length]


def test_nearest_class_returns_rank_of_centre(spark):
    centres = ("0.02", "-0.03", "0.0")
    rank_exprs = (
        nearest_class(x, f"sort_array(array({', '.join(centres)}))") for x in centres
    )
    assert spark.range(1).selectExpr(*rank_exprs).first() == (3, 1, 2)


def test_row_at_test_start_belongs_only_to_test_split(spark):
    splits = Splits.ending(datetime(2022, 6, 15))
    df = spark.sql("SELECT TIMESTAMP_NTZ '2022-06-01' AS ts")
    assert (
        splits.assign(df).first().split == "test"
        and df.where(splits.in_train).isEmpty()
    )
