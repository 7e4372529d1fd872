"""Tests for operators and their query plans, using synthetic data."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException

from barloom.indicators.averages import ema, sma, wma
from barloom.models.labels import label_rows
from barloom.models.splits import Splits
from barloom.operators import bars, columns, recurrences, warping
from barloom.operators.correlation import round_lags
from barloom.operators.joins import left_join_on_time, skew_join, replicated_join
from barloom.operators.leaders import lead_lag_edges, search_leaders
from barloom.operators.panel import Panel
from barloom.operators.ranges import calculate_range, day_slice, time_slice
from barloom.operators.rolling import rolling_features
from barloom.operators.series import Series
from barloom.operators.spectral import Butterworth, filter_series, synchrony
from barloom.operators.warping import warp_pairs
from barloom.session import save_state
from barloom.trading.rules import (
    Strategy,
    validate_strategies,
    get_referenced_coins,
    get_referenced_features,
    run_strategies,
)
from tests.tables import to_spark, assert_rows_equal, to_pandas

SINES = {"low": 2, "middle": 24, "high": 200}


def make_series_table(spark, **series):
    pdfs = (
        pd.DataFrame(
            {"ts": pd.date_range("2022-01-01", periods=len(x), freq="min"), "x": x}
        )
        .astype({"x": float})
        .assign(symbol=symbol)
        for symbol, x in series.items()
    )
    return to_spark(spark, pd.concat(pdfs).sample(frac=1, random_state=0))


def make_panel(spark, **series):
    bar_exprs = ("x AS open", "1D AS volume", "1D AS trades")
    return Panel.from_bars(
        make_series_table(spark, **series).selectExpr("*", *bar_exprs), quote=""
    )


def make_pair_table(spark, *pairs):
    return to_spark(spark, pd.DataFrame(pairs, columns=["coin_a", "coin_b"]))


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_parse_numbers_accepts_only_finite_decimals(spark):
    valid = {
        "1": 1,
        " -2.50 ": -2.5,
        "+.5": 0.5,
        "7.": 7,
        "1e-2": 0.01,
        "00012E+1": 120,
    }
    invalid = [
        "",
        " ",
        "NaN",
        "-Infinity",
        "inf",
        "1f",
        "2D",
        "0x1p3",
        "1e999",
        "1,5",
        "3\n",
        "٣",
    ]
    invalid += ["1 2", "1e", "e1", "--1", "- 1", "1.2.3", "1-", "."]
    df = to_spark(spark, pd.DataFrame({"text": [*valid, *invalid]}))
    assert dict(
        columns.parse_numbers(df, {"x": "text"}).collect()
    ) == valid | dict.fromkeys(invalid)


def test_row_wise_helpers(spark):
    df = spark.sql(
        "SELECT double('NaN') AS a, double('-inf') AS b, 3D AS `c d`, 0D AS zero"
    )
    derived_df = columns.divide(
        columns.multiply(df, "c d", "c d", "square"), "c d", "zero"
    )
    assert columns.clean_non_finite(derived_df).first() == (None, None, 3, 0, 9, None)


def test_time_keys_are_validated(spark):
    df = make_series_table(spark, A=[1, 2])
    bars.require_unique_keys(df)
    bars.require_time_key(df.limit(0), "missing")
    for column in ("missing", "x"):
        with pytest.raises(ValueError):
            bars.require_time_key(df, column)
    with pytest.raises(ValueError):
        bars.require_unique_keys(df.union(df))
    with pytest.raises(PySparkException, match="filled and unique"):
        Series.of(df.union(df)).checked().frame.collect()


def test_duplicate_calculation_names_are_rejected(spark):
    with pytest.raises(ValueError, match="name them apart"):
        Series.of(make_series_table(spark, A=[1]), longest=1).add(
            sma("x", 2), sma("x", 3)
        )


def test_aggregate_and_left_join_on_time(spark):
    df = make_series_table(spark, A=[1, 2], B=[10, 20])
    totals_df = bars.aggregate_by_time(df, keys=[])
    joined_df = left_join_on_time(df, totals_df, "_all").orderBy("symbol", "ts")
    assert [row.x_all for row in joined_df.collect()] == [11, 22, 11, 22]
    assert left_join_on_time(df.select(), totals_df) is totals_df


def test_skew_join_spreads_hot_key_across_partitions(spark):
    df = make_series_table(spark, HOT=[1, 2, 3, 4], COLD=[5])
    skewed_df = spark.range(3000).selectExpr(
        "id", "IF(id < 2, 'COLD', 'HOT') AS symbol"
    )
    joined = to_pandas(
        skew_join(df, skewed_df, "symbol").selectExpr("*", "spark_partition_id() AS at")
    )
    assert_rows_equal(joined, df.join(skewed_df, "symbol"), ["id", "ts"])
    assert joined["at"].value_counts(normalize=True).max() < 0.5


@pytest.mark.parametrize("block_rows", [100_000, 7])
def test_rolling_features_support_partial_windows(spark, at_scale, block_rows):
    x = pd.Series(np.random.default_rng(2).normal(size=150))
    x = x.mask((x > 1) | (x.index > 100))
    metrics = ["count", "sum", "mean", "min", "max"]
    with at_scale(block_rows):
        series = Series.of(
            make_series_table(spark, A=x).selectExpr(
                "string(NULL) AS symbol", "ts", "x"
            )
        )
        actual = to_pandas(
            rolling_features(series, ["x"], [3, 40], metrics).frame.orderBy("ts")
        )
    for period in (3, 40):
        for metric in metrics:
            expected = x.rolling(period, min_periods=1).agg(metric)
            np.testing.assert_allclose(
                actual[f"x_{metric}_{period}"], expected, atol=1e-12
            )


def test_time_slice_is_end_inclusive_and_day_slice_is_end_exclusive(spark):
    df = make_series_table(spark, A=range(3000))
    assert time_slice(df, date(2022, 1, 2), date(2022, 1, 3)).count() == 1441
    assert day_slice(df, date(2022, 1, 2)).count() == 1440


@pytest.mark.parametrize("average", [sma, wma, ema])
def test_calculate_range_matches_full_history(spark, average):
    df = make_series_table(spark, A=np.arange(200) ** 2 % 31)
    start = datetime(2022, 1, 1, 2)
    end = datetime(2022, 1, 1, 3)
    full_history = to_pandas(Series.of(df).add(average("x", 45)).frame)
    actual = calculate_range(df, start, end, average("x", 45))
    assert_rows_equal(actual, full_history[full_history.ts.between(start, end)])


def test_purge_drops_labels_crossing_split_boundaries(spark):
    class_exprs = (f"1 AS class_{n}" for n in (5, 10, 60, 180))
    series = Series.of(
        make_series_table(spark, A=range(20)).selectExpr("symbol", "ts", *class_exprs)
    )
    splits = Splits(*(datetime(2022, 1, 1, 0, minute) for minute in (0, 7, 14, 19)))
    labeled_rows = label_rows(series, splits, purge=True).orderBy("ts").collect()
    assert [(row.ts.minute, row.split) for row in labeled_rows] == [
        (0, "train"),
        (1, "train"),
        (7, "test"),
        (8, "test"),
        (14, "holdout"),
    ]


def test_lead_lag_edges_detects_known_lag(spark):
    noise = np.random.default_rng(4).normal(size=103)
    panel = make_panel(spark, B=noise[3:], A=noise[:-3], C=[5] * 100)
    edges_df = lead_lag_edges(
        panel, make_pair_table(spark, ("A", "B"), ("A", "C")), lags=range(-5, 6)
    )
    assert edges_df.collect() == [("B", "A", 3, pytest.approx(1))]
    assert round_lags([0.5, 1.5, 2.5, -2.6]) == [-3, 0, 2]


def test_leader_search_has_high_recall_with_few_seed_partners(spark):
    random_walks = np.random.default_rng(6).normal(size=(60, 1100)).cumsum(axis=1)
    symbols = [f"C{i:02}" for i in range(60)]
    panel = make_panel(spark, **dict(zip(symbols, random_walks)))
    all_pairs_df = make_pair_table(
        spark, *((a, b) for a in symbols for b in symbols if a < b)
    )
    exact_edges = to_pandas(lead_lag_edges(panel, all_pairs_df).where("corr > 0.5"))
    top_edges = (
        exact_edges.sort_values("corr", ascending=False).groupby("follower").head(5)
    )
    actual = to_pandas(search_leaders(panel, seed_partners=6))
    join_keys = ["follower", "leader"]
    assert_rows_equal(actual, exact_edges.merge(actual[join_keys]), join_keys)
    assert len(top_edges.merge(actual[join_keys])) >= 0.9 * len(top_edges)


def test_warp_pairs_aligns_full_history(spark):
    panel = make_panel(spark, A=[0, 1, 0, 0, 0], B=[0, 0, 0, 1, 0])
    rows = (
        warp_pairs(panel, make_pair_table(spark, ("A", "B")), daily=False)
        .orderBy("ts")
        .collect()
    )
    assert [row.matched_row for row in rows] == [2, 3, 4, 4, 4]
    assert rows[0].path_cost == pytest.approx(0)


def test_filter_separates_frequency_bands_with_and_without_blocks(spark, at_scale):
    minutes = np.arange(30_000)
    waves = {
        name: np.sin(2 * np.pi * cycles * minutes / 1440)
        for name, cycles in SINES.items()
    }
    df = make_series_table(spark, A=sum(waves.values()))
    single_block_result = to_pandas(filter_series(Series.of(df), "x").orderBy("ts"))
    for name, wave in waves.items():
        np.testing.assert_allclose(
            single_block_result[name][3000:-3000], wave[3000:-3000], atol=1e-3
        )
    with at_scale(9000):
        assert_rows_equal(filter_series(Series.of(df), "x"), single_block_result)
    with pytest.raises(ValueError):
        Butterworth(50, 10)


def test_blockwise_synchrony_matches_single_block(spark, at_scale):
    a, b = np.random.default_rng(8).normal(size=(2, 40_000)).cumsum(axis=1)
    a[25_000] += 1e6
    b[:7001] = np.nan
    panel = make_panel(spark, A=a, B=b, C=[1, 2, 3], D=[np.nan] * 39_990 + [1, 2])
    pairs_df = make_pair_table(spark, ("A", "B"), ("D", "A"))
    expected = to_pandas(synchrony(panel, pairs_df))
    with at_scale(6_000):
        assert_rows_equal(
            synchrony(panel, pairs_df), expected, ["coin_a", "ts"], atol=1e-5
        )


def test_memory_bounded_dtw_preserves_path_and_handles_long_series(spark, monkeypatch):
    a, b = np.random.default_rng(9).normal(size=(2, 6001)).cumsum(axis=1).round(1)
    expected_path, expected_cost = warping.dynamic_time_warp(a[:300], b[:200])
    with monkeypatch.context() as patch:
        patch.setattr(warping, "GRID_CELLS", 500)
        chunked = warping.dynamic_time_warp(a[:300], b[:200])
    assert (list(chunked[0]), chunked[1]) == (list(expected_path), expected_cost)
    aligned = to_pandas(
        warp_pairs(
            make_panel(spark, A=a, B=a), make_pair_table(spark, ("A", "B")), False
        )
    )
    assert len(aligned) == 6001 and aligned.path_cost.max() == pytest.approx(
        0, abs=1e-6
    )


def test_tiled_dtw_matches_single_task(spark, at_scale):
    a, b = np.random.default_rng(9).normal(size=(2, 230)).cumsum(axis=1)
    pairs_df = make_pair_table(spark, ("A", "B"), ("B", "A"), ("A", "A"), ("A", "FLAT"))
    expected = to_pandas(
        warp_pairs(make_panel(spark, A=a, B=b, FLAT=0 * a), pairs_df, daily=False)
    )
    with at_scale(100):
        tiled_df = warp_pairs(
            make_panel(spark, A=a, B=b, FLAT=0 * a), pairs_df, daily=False
        )
        assert_rows_equal(tiled_df, expected, ["coin_a", "coin_b", "ts"])
    assert expected.matched_row.count() == 3 * len(a)


def test_long_gap_in_series_needs_no_extra_passes(spark, at_scale, monkeypatch):
    x = np.where(np.arange(10_000) < 500, np.arange(10_000) % 17, np.nan)
    x[-3:] = 4
    df = make_series_table(spark, GONE=x, SHORT=range(9))
    saved_states = []
    expected = to_pandas(Series.of(df).add(ema("x", 5)).frame)
    monkeypatch.setattr(
        recurrences,
        "save_state",
        lambda state: saved_states.append(state) or save_state(state),
    )
    with at_scale(200):
        assert_rows_equal(Series.of(df).add(ema("x", 5)).frame, expected)
    assert len(saved_states) == 2
    assert [
        row[0] for row in saved_states[0].select("_group.series.symbol").collect()
    ] == ["GONE"] * 50


def test_replicated_join_spreads_hot_row_across_partitions(spark):
    df = spark.sql("SELECT explode(array('HOT', 'COLD')) AS symbol, 7 AS payload")
    skewed_df = spark.range(900).selectExpr("id", "IF(id < 2, 'COLD', 'HOT') AS symbol")
    joined = to_pandas(
        replicated_join(df, skewed_df, "symbol").selectExpr(
            "*", "spark_partition_id() AS at"
        )
    )
    assert_rows_equal(joined, df.join(skewed_df, "symbol"), ["id"])
    assert joined["at"].value_counts(normalize=True).max() < 0.5


def test_rules_must_be_row_wise_predicates_on_features(spark):
    valid = [
        "RSI > 1 and price is not distinct from mid",
        "price / 0 > 1 -- never",
        "true",
    ]
    valid += [
        "rsi < 30 /* go with trend */",
        "rsi < length('select it\\'s values') -- table",
    ]
    valid += [
        "rsi < 30 /* a /* b */ go with c */",
        "exists(array(rsi), values -> values > 1)",
    ]
    invalid = [
        *(
            None,
            " ",
            "price",
            "price >",
            "symbol = 'X'",
            "price > 0) OR (rsi > 0",
            "price > 0 x",
        ),
        *("max(price) > 1", "lag(price) OVER (ORDER BY rsi) > 1", "rand() > 0.5"),
        *("price > (SELECT 1)", "explode(array(true))", "price > 0 & rsi > 0"),
        *(
            "'--' = '' OR price > (SELECT 1)",
            "price IN (VALUES 1D)",
            "EXISTS (FROM range(1))",
        ),
        "price /* /* */ ' */ > (SELECT 1) -- '",
    ]
    errors = validate_strategies(
        spark, [Strategy(str(rule), rule) for rule in valid + invalid]
    )
    assert [
        strategy.enter_expr for strategy, error in errors.items() if not error
    ] == valid


def test_referenced_features_and_coins_are_extracted_from_parsed_rule(spark):
    enter_expr = "`RSI` < COINS['it\\'s'].mid /* /* coins['X'] */ adx */ AND 'dx' != ''"
    strategy = Strategy("s", enter_expr, 'coins["A, B"].price > 1')
    assert get_referenced_features(spark, [strategy]) == ["price", "rsi", "mid"]
    assert get_referenced_coins(spark, strategy) == ["A, B", "it's"]
    assert len(get_referenced_features(spark, [Strategy("all", "hash(*) > 0")])) == 36
    invalid_strategy = Strategy("u", "element_at(coins, 'X').rsi > 1")
    errors = validate_strategies(spark, [strategy, invalid_strategy], other_coins=True)
    assert not errors[strategy] and "named by a text" in errors[invalid_strategy]


def test_run_strategies_prioritizes_exit_and_supports_any_strategy_count(spark):
    series = Series.of(make_series_table(spark, A=range(5)))
    strategies = [Strategy(f"s{n:02}", "x IN (1, 3)", "x = 3") for n in range(17)]
    signals_df = run_strategies(series, strategies).orderBy("strategy_id", "ts")
    assert [row.signal for row in signals_df.collect()] == [0, 1, 1, 0, 0] * 17
    assert run_strategies(series, []).isEmpty()


def test_rules_handle_division_by_zero_without_changing_session_config(spark):
    original_conf = spark.conf.getAll
    series = Series.of(make_series_table(spark, A=range(3)))
    signals_df = run_strategies(series, [Strategy("s", "2 / X > 1")]).orderBy("ts")
    assert [row.signal for row in signals_df.collect()] == [0, 1, 0]
    assert spark.conf.getAll == original_conf and signals_df.sparkSession is spark
