"""Registry of indicators, keyed by their standard abbreviations."""

import inspect
from collections.abc import Callable
from functools import partial

from barloom.indicators import (
    averages,
    cycles,
    extremes,
    momentum,
    oscillators,
    patterns,
    statistics,
    transforms,
    trend,
    volatility,
    volume,
)
from barloom.indicators.smoothing import mask_leading_values
from barloom.operators.steps import Calculation, combine_calculations

# Maps each indicator code to its builder function, followed by the output columns it exposes.
INDICATORS: dict[str, tuple[Callable[..., Calculation], *tuple[str, ...]]] = {
    "SMA": (averages.sma, "sma"),
    "EMA": (averages.ema, "ema"),
    "WMA": (averages.wma, "wma"),
    "DEMA": (averages.dema, "dema"),
    "TEMA": (averages.tema, "tema"),
    "TRIMA": (averages.trima, "trima"),
    "KAMA": (averages.kama, "kama"),
    "T3": (averages.t3, "t3"),
    "MA": (averages.moving_average, "ma"),
    "MAVP": (averages.variable_period_average, "mavp"),
    "MAMA": (cycles.mama, "mama", "fama"),
    "HT_TRENDLINE": (cycles.cycle_trendline, "trendline"),
    "HT_DCPERIOD": (cycles.dominant_cycle, "cycle_period"),
    "HT_PHASOR": (cycles.dominant_cycle, "in_phase", "quadrature"),
    "HT_DCPHASE": (cycles.cycle_phase, "phase"),
    "HT_SINE": (cycles.cycle_phase, "sine", "lead_sine"),
    "HT_TRENDMODE": (cycles.cycle_phase, "trend_mode"),
    "SUM": (extremes.total, "sum"),
    "MAX": (extremes.highest, "max"),
    "MIN": (extremes.lowest, "min"),
    "MINMAX": (extremes.lowest_and_highest, "min", "max"),
    "MAXINDEX": (extremes.extreme_indexes, "max_index"),
    "MININDEX": (extremes.extreme_indexes, "min_index"),
    "MINMAXINDEX": (extremes.extreme_indexes, "min_index", "max_index"),
    "MIDPOINT": (extremes.midpoint, "midpoint"),
    "MIDPRICE": (extremes.midprice, "midprice"),
    "AROON": (extremes.aroon, "aroon_down", "aroon_up"),
    "AROONOSC": (extremes.aroon, "aroon_osc"),
    "MOM": (momentum.rate_of_change, "mom"),
    "ROC": (momentum.rate_of_change, "roc"),
    "ROCP": (momentum.rate_of_change, "rocp"),
    "ROCR": (momentum.rate_of_change, "rocr"),
    "ROCR100": (momentum.rate_of_change, "rocr100"),
    "TRIX": (momentum.trix, "trix"),
    "RSI": (momentum.relative_strength, "rsi"),
    "CMO": (momentum.relative_strength, "cmo"),
    "MACD": (momentum.macd, "macd", "macd_signal", "macd_hist"),
    "MACDFIX": (momentum.macd_fixed, "fix", "fix_signal", "fix_hist"),
    "MACDEXT": (momentum.macd_extended, "ext", "ext_signal", "ext_hist"),
    "APO": (momentum.price_oscillators, "apo"),
    "PPO": (momentum.price_oscillators, "ppo"),
    "STOCHF": (oscillators.fast_stochastic, "k", "d"),
    "STOCH": (oscillators.slow_stochastic, "slow_k", "slow_d"),
    "STOCHRSI": (oscillators.stochastic_rsi, "stoch_rsi_k", "stoch_rsi_d"),
    "WILLR": (oscillators.williams_r, "willr"),
    "CCI": (oscillators.channel_index, "cci"),
    "ULTOSC": (oscillators.ultimate_oscillator, "ultosc"),
    "BOP": (oscillators.balance_of_power, "bop"),
    "VAR": (statistics.variance, "variance"),
    "STDDEV": (statistics.stddev, "stddev"),
    "BETA": (statistics.beta, "beta"),
    "CORREL": (statistics.correlation, "correl"),
    "LINEARREG": (statistics.linear_regression, "fitted"),
    "LINEARREG_SLOPE": (statistics.linear_regression, "slope"),
    "LINEARREG_INTERCEPT": (statistics.linear_regression, "intercept"),
    "LINEARREG_ANGLE": (statistics.linear_regression, "angle"),
    "TSF": (statistics.linear_regression, "forecast"),
    "PLUS_DM": (trend.directional_movement, "plus_dm"),
    "MINUS_DM": (trend.directional_movement, "minus_dm"),
    "PLUS_DI": (trend.directional_system, "plus_di"),
    "MINUS_DI": (trend.directional_system, "minus_di"),
    "DX": (trend.directional_system, "dx"),
    "ADX": (trend.directional_system, "adx"),
    "ADXR": (trend.directional_rating, "adxr"),
    "SAR": (trend.parabolic_sar, "sar"),
    "SAREXT": (trend.parabolic_sar, "signed_sar"),
    "TRANGE": (volatility.true_range, "trange"),
    "ATR": (volatility.average_true_range, "atr"),
    "NATR": (volatility.average_true_range, "natr"),
    "BBANDS": (volatility.bollinger_bands, "upper_band", "middle_band", "lower_band"),
    "AD": (volume.accumulation_distribution, "ad"),
    "ADOSC": (volume.accumulation_oscillator, "adosc"),
    "OBV": (volume.on_balance_volume, "obv"),
    "MFI": (volume.money_flow_index, "mfi"),
    "AVGPRICE": (transforms.summary_prices, "avg_price"),
    "MEDPRICE": (transforms.summary_prices, "med_price"),
    "TYPPRICE": (transforms.summary_prices, "typ_price"),
    "WCLPRICE": (transforms.summary_prices, "wcl_price"),
    **{
        name.upper(): (partial(transforms.elementwise, name), name)
        for name in transforms.ELEMENTWISE_FORMULAS
    },
    **{
        name.upper(): (partial(patterns.candle_patterns, [name]), name)
        for name in patterns.all_patterns()
    },
}


def build_indicator(
    code: str, name: str | None = None, unstable_period: int = 0, **parameters
) -> Calculation:
    """Build the indicator for ``code``, applying parameter defaults and range checks.

    ``name`` renames a single output or prefixes multiple outputs. ``unstable_period`` masks that
    many extra leading values, for recursive indicators whose first values still depend on the seed.
    """
    if code not in INDICATORS:
        raise ValueError(f"unknown indicator {code}")
    builder, *output_cols = INDICATORS[code]
    temp_prefix = f"_{name or output_cols[0]}_"
    if "prefix" in inspect.signature(builder).parameters:
        steps = builder(prefix=temp_prefix, **parameters)
    else:
        steps = builder(name=temp_prefix + output_cols[0], **parameters)

    def build_output_steps(output_col: str) -> Calculation:
        alias = name if len(output_cols) == 1 else f"{name}_{output_col}"
        return mask_leading_values(
            temp_prefix + output_col, unstable_period, alias if name else output_col
        )

    return [*steps, *combine_calculations(*map(build_output_steps, output_cols))]


def default_period(code: str) -> int:
    """Return the indicator's default period."""
    return inspect.signature(INDICATORS[code][0]).parameters["period"].default
