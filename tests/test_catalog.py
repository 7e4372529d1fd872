"""Tests for the indicator catalog: warm-ups, degenerate input, gaps and non-default parameters."""

from itertools import batched

import numpy as np
import pandas as pd
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from barloom.indicators.averages import MovingAverageType
from barloom.indicators.catalog import INDICATORS, build_indicator
from barloom.indicators.patterns import all_patterns
from barloom.indicators.smoothing import seeded_ema
from barloom.indicators.trend import Acceleration
from barloom.operators.series import Series
from tests.plain import indicators as plain
from tests.tables import to_spark, assert_rows_equal, to_pandas

WARM_UPS = {
    1: "SAR SAREXT TRANGE",
    4: "BBANDS VAR STDDEV",
    5: "BETA",
    6: "STOCHF",
    8: "STOCH",
    9: "ADOSC",
    10: "MOM ROC ROCP ROCR ROCR100",
    13: "MIDPOINT MIDPRICE PLUS_DM MINUS_DM CCI WILLR TSF LINEARREG LINEARREG_SLOPE"
    " LINEARREG_INTERCEPT LINEARREG_ANGLE",
    14: "PLUS_DI MINUS_DI DX AROON AROONOSC CMO MFI RSI ATR NATR",
    20: "STOCHRSI",
    24: "T3",
    25: "APO PPO",
    27: "ADX",
    28: "ULTOSC",
    29: "SMA EMA WMA TRIMA MA MAVP CORREL SUM MAX MIN MINMAX MAXINDEX MININDEX MINMAXINDEX",
    30: "KAMA",
    32: "MAMA HT_DCPERIOD HT_PHASOR",
    33: "MACD MACDFIX MACDEXT",
    40: "ADXR",
    58: "DEMA",
    63: "HT_TRENDLINE HT_DCPHASE HT_SINE HT_TRENDMODE",
    87: "TEMA",
    88: "TRIX",
}


@pytest.fixture(scope="module")
def bars():
    rng = np.random.default_rng(5)
    close = 0.5 + np.cumsum(rng.integers(-4, 5, 200)) / 512
    return pd.DataFrame({"close": close}).assign(
        ts=pd.date_range("2022-01-01", periods=200, freq="min"),
        symbol="X",
        open=close + rng.integers(-2, 3, 200) / 512,
        high=close + rng.integers(2, 6, 200) / 512,
        low=close - rng.integers(2, 6, 200) / 512,
        volume=rng.integers(1, 99, 200) * 1.0,
        periods=rng.uniform(0, 9, 200),
    )


def run_calculations(spark, df, *calculations):
    result_df = Series.of(to_spark(spark, df)).add(*calculations).frame
    return to_pandas(result_df).sort_values(["symbol", "ts"], ignore_index=True)


@pytest.mark.parametrize(
    "codes", list(batched(INDICATORS, 20)), ids=lambda codes: codes[0]
)
def test_default_outputs_start_after_warm_up(spark, bars, codes):
    warm_ups = {
        code: length for length, names in WARM_UPS.items() for code in names.split()
    }
    warm_ups |= {
        name.upper(): pattern.warm_up for name, pattern in all_patterns().items()
    }
    prices = ["open", "high", "low", "close"]
    flat = [
        bars.assign(symbol=f"at {v}", **dict.fromkeys(prices, v))
        for v in (0.0, -3.0, 1e-12)
    ]
    binary_codes = ("BETA", "CORREL", "ADD", "SUB", "MULT", "DIV")
    input_args = dict.fromkeys(binary_codes, {"x": "high", "y": "low"})
    calculations = (
        build_indicator(code, f"of_{code}_", **input_args.get(code, {}))
        for code in codes
    )
    df = pd.concat([bars, bars[:1].assign(symbol="short"), *flat])
    result = run_calculations(spark, df, *calculations)
    assert len(INDICATORS) == 158
    assert not np.isinf(result.select_dtypes("number")).any(axis=None)
    for code in codes:
        not_null = (
            result[result.symbol == "X"].filter(regex=f"^of_{code}_(_|$)").notna()
        )
        assert len(not_null.columns) == len(INDICATORS[code]) - 1
        assert not_null.eq(np.arange(200) >= warm_ups.get(code, 0), axis=0).all(
            axis=None
        ), code


@pytest.mark.parametrize(
    "code, parameters",
    [
        ("SMA", {"period": 1}),
        ("EMA", {"period": 100_001}),
        ("EMA", {"seed": "last"}),
        ("MOM", {"period": 0}),
        ("MA", {"kind": 9}),
        ("T3", {"factor": 1.5}),
        ("MAMA", {"fast_limit": 1}),
        ("SAR", {"long": Acceleration(-1)}),
        ("ADD", {}),
        ("WOBBLE", {}),
    ],
)
def test_rejects_invalid_parameters(code, parameters):
    with pytest.raises(ValueError):
        build_indicator(code, **parameters)


@pytest.mark.parametrize("kind", MovingAverageType, ids=lambda kind: kind.name)
def test_moving_average_types_match_reference(spark, bars, kind):
    def aligned_average(period, start):
        masked_close = bars.close.where(bars.index >= start - kind.warm_up(period))
        return plain.average(masked_close, period, kind)

    by_period = np.array(
        [aligned_average(period, kind.warm_up(4)) for period in (3, 4)]
    )
    macd_line = aligned_average(3, kind.warm_up(7)) - aligned_average(7, 0)
    expected = bars.assign(
        ma=plain.average(bars.close, 33, kind),
        mavp=by_period[(bars.periods >= 4).astype(int), bars.index],
        ext_signal=plain.average(macd_line, 2, MovingAverageType.EMA),
    )
    actual = run_calculations(
        spark,
        bars,
        build_indicator("MA", period=33, kind=kind),
        build_indicator("MAVP", shortest=3, longest=4, kind=kind),
        build_indicator(
            "MACDEXT",
            fast=7,
            slow=3,
            signal=2,
            kinds=(kind, kind, MovingAverageType.EMA),
        ),
    )
    assert_rows_equal(actual, expected, atol=1e-12)


def test_non_default_parameters_match_reference(spark, bars):
    long = Acceleration(0.01, 0.03, 0.1)
    short = Acceleration(0.05, 0.01, 0.3)
    ema = plain.average(bars.close, 5, 1)
    ranges = plain.true_range(bars.high, bars.low, bars.close)
    up_move = bars.high.diff()
    changes = bars.close.diff()[:14]
    raw_plus_dm = up_move * (up_move > np.maximum(-bars.low.diff(), 0))
    early_rsi = plain.strength(bars.close, 14)["rsi"]
    early_rsi[13] = 100 * changes.clip(lower=0).sum() / changes.abs().sum()
    expected = bars.assign(
        signed_sar=plain.parabolic_sar(bars.high, bars.low, long, short, -0.6, 0.01)[
            "signed_sar"
        ],
        ema=ema.where(bars.index >= 4 + 20),
        upper_band=ema + 3 * plain.rolling_apply(bars.close, 5, np.std),
        rsi=early_rsi,
        plus_dm=raw_plus_dm,
        plus_di=raw_plus_dm / ranges,
        natr=ranges,
    )
    actual = run_calculations(
        spark,
        bars,
        build_indicator(
            "SAREXT", long=long, short=short, start_value=-0.6, reversal_offset=0.01
        ),
        build_indicator("EMA", period=5, unstable_period=20),
        build_indicator("BBANDS", above=3, kind=MovingAverageType.EMA),
        build_indicator("RSI", early=True),
        *(build_indicator(code, period=1) for code in ("PLUS_DM", "PLUS_DI", "NATR")),
    )
    assert_rows_equal(actual, expected, atol=1e-12)


def test_windows_propagate_nulls_and_recurrences_skip_them(spark, bars):
    gaps_df = bars.assign(close=bars.close.mask(bars.index.isin([0, 1, 90, 91])))
    expected = gaps_df.assign(
        sma=plain.sma(gaps_df.close, 45),
        min=plain.rolling_apply(gaps_df.close, 45, np.min),
        ema=plain.exponential_smoothing(gaps_df.close, 30, 2 / 31),
        rsi=plain.strength(gaps_df.close.dropna(), 14)["rsi"].set_axis(
            gaps_df.close.dropna().index
        ),
    )
    windowed = (build_indicator(code, period=45) for code in ("SMA", "MIN"))
    assert_rows_equal(
        run_calculations(
            spark, gaps_df, *windowed, build_indicator("EMA"), build_indicator("RSI")
        ),
        expected,
    )


@settings(deadline=None, database=None)
@for_all(
    st.lists(st.floats(-1e6, 1e6), max_size=60),
    st.integers(1, 9),
    st.integers(0, 60),
    st.booleans(),
)
def test_ema_resumes_from_state_at_any_split(values, period, split, seed_with_first):
    state = np.zeros(2)
    x = np.array(values)
    seed = "first" if seed_with_first else "mean"
    parts = [
        seeded_ema(state, part, period, 0.3, seed) for part in (x[:split], x[split:])
    ]
    expected = plain.exponential_smoothing(
        values, period, 0.3, seed_with_first
    ).dropna()
    np.testing.assert_allclose(np.concatenate(parts), expected, atol=1e-8)
