"""Momentum indicators: rate of change, relative strength, MACD and price oscillators."""

import numpy as np

from barloom.functions.frames import lag
from barloom.functions.numbers import ratio_or_zero, when_not_null
from barloom.indicators.averages import MovingAverageType, moving_average
from barloom.indicators.parameters import check_periods
from barloom.indicators.smoothing import (
    pad_warmup,
    lag_values,
    seeded_ema,
    exponential_smoothing,
    mask_leading_values,
)
from barloom.operators.steps import Calculation, Layer, Recurrence, combine_calculations

# Appel's original smoothing factors for the 12-period and 26-period EMAs.
FIXED_MACD_RATES = (0.15, 0.075)


def rate_of_change(x: str = "close", period: int = 10, prefix: str = "") -> Calculation:
    """Compute momentum and rate of change over ``period`` rows. Ratios are 0 when the base is 0.

    ``mom`` is the difference, ``rocp`` the fractional change and ``roc`` the percentage change.
    ``rocr`` is the ratio to the base value and ``rocr100`` is that ratio as a percentage.
    """
    check_periods(period, least=1)
    base_col = f"_{prefix}base"
    change = ratio_or_zero(f"{x} - {base_col}", base_col, flat=f"{base_col} = 0")
    ratio = ratio_or_zero(x, base_col, flat=f"{base_col} = 0")
    output_exprs = {
        "mom": f"{x} - {base_col}",
        "roc": f"100 * {change}",
        "rocp": change,
        "rocr": ratio,
        "rocr100": f"100 * {ratio}",
    }
    return [
        {base_col: lag(x, period)},
        {prefix + name: sql for name, sql in output_exprs.items()},
    ]


def trix(
    x: str = "close", period: int = 30, name: str = "trix", seed: str = "mean"
) -> Calculation:
    """Compute TRIX, the one-period percentage change of a triple-smoothed EMA."""
    check_periods(period, least=1)
    ema_col = f"_{name}_level"
    prev_col = f"_{name}_before"
    return [
        exponential_smoothing(x, period, 2 / (period + 1), ema_col, (0, 0, 1), seed),
        Recurrence(
            [prev_col],
            [ema_col],
            lambda state, values: [lag_values(state, values)],
            [np.nan],
        ),
        {
            name: ratio_or_zero(
                f"100 * ({ema_col} - {prev_col})", prev_col, flat=f"{prev_col} = 0"
            )
        },
    ]


def relative_strength(
    x: str = "close", period: int = 14, prefix: str = "", early: bool = False
) -> Calculation:
    """Compute ``rsi`` (0 to 100) and ``cmo`` (-100 to 100) from smoothed gains and losses.

    Both are 0 for a constant series. ``early`` emits an extra value one row earlier, treating the
    first row as zero change.
    """
    check_periods(period)

    def advance(state: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
        """Smooth gains and losses. State is the previous value, then (count, average) for each."""
        changes = values - lag_values(state[:1], values)
        averages = []
        for ema_state, sign in zip(state[1:].reshape(2, 2), (1, -1)):
            magnitudes, (count, prev_average) = (
                np.maximum(sign * changes[~np.isnan(changes)], 0),
                ema_state,
            )
            average = pad_warmup(
                seeded_ema(ema_state, magnitudes, period, 1 / period), len(magnitudes)
            )
            if early and 0 < (rows_needed := int(period - 1 - count)) <= len(
                magnitudes
            ):
                average[rows_needed - 1] = (
                    count * prev_average + magnitudes[:rows_needed].sum()
                ) / period
            averages.append(pad_warmup(average, len(values)))
        return averages

    gain_col = f"_{prefix}rsi_gain"
    loss_col = f"_{prefix}rsi_loss"
    return [
        Recurrence([gain_col, loss_col], [x], advance, [np.nan, 0, 0, 0, 0]),
        {
            f"{prefix}rsi": f"100 * {ratio_or_zero(gain_col, f'{gain_col} + {loss_col}')}",
            f"{prefix}cmo": f"100 * {ratio_or_zero(f'{gain_col} - {loss_col}', f'{gain_col} + {loss_col}')}",
        },
    ]


def _macd_outputs(name: str) -> Layer:
    line_col = f"_{name}_line"
    signal_col = f"{name}_signal"
    return {
        name: when_not_null(line_col, signal_col),
        f"{name}_hist": f"{line_col} - {signal_col}",
    }


def macd(
    x: str = "close",
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    name: str = "macd",
    rates: tuple[float, float] | None = None,
    seed: str = "mean",
) -> Calculation:
    """Compute the MACD line (fast EMA minus slow EMA), ``<name>_signal`` and ``<name>_hist``.

    Both EMAs are seeded on the same row, so the result differs from subtracting independent EMAs.
    """
    check_periods(fast, slow)
    check_periods(signal, least=1)
    fast, slow = sorted((fast, slow))
    fast_rate, slow_rate = rates or (2 / (fast + 1), 2 / (slow + 1))
    masked_col, fast_col, slow_col, line_col = (
        f"_{name}_{suffix}" for suffix in ("late", "quick", "steady", "line")
    )
    return [
        *mask_leading_values(x, slow - fast if seed == "mean" else 0, masked_col),
        exponential_smoothing(masked_col, fast, fast_rate, fast_col, seed=seed),
        exponential_smoothing(x, slow, slow_rate, slow_col, seed=seed),
        Recurrence(
            [line_col],
            [fast_col, slow_col],
            lambda _, fast_ema, slow_ema: [fast_ema - slow_ema],
        ),
        exponential_smoothing(
            line_col, signal, 2 / (signal + 1), f"{name}_signal", seed=seed
        ),
        _macd_outputs(name),
    ]


def macd_fixed(x: str = "close", signal: int = 9, name: str = "fix") -> Calculation:
    """Compute the 12/26 MACD with its original fixed smoothing factors."""
    return macd(x, 12, 26, signal, name, FIXED_MACD_RATES)


def macd_extended(
    x: str = "close",
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    name: str = "ext",
    kinds: tuple[int, int, int] = (MovingAverageType.SMA,) * 3,
) -> Calculation:
    """Compute MACD with separate moving average types for the fast, slow and signal lines."""
    check_periods(fast, slow)
    ma_specs = sorted(
        zip((fast, slow), map(MovingAverageType, kinds)), key=lambda spec: spec[0]
    )
    start = max(kind.warm_up(period) for period, kind in ma_specs)
    averages = (
        moving_average(
            x, period, f"_{name}_{suffix}", kind, start if kind.is_recursive else 0
        )
        for suffix, (period, kind) in zip(("quick", "steady"), ma_specs)
    )
    return [
        *combine_calculations(*averages),
        {f"_{name}_line": f"_{name}_quick - _{name}_steady"},
        *moving_average(f"_{name}_line", signal, f"{name}_signal", kinds[2]),
        _macd_outputs(name),
    ]


def price_oscillators(
    x: str = "close",
    fast: int = 12,
    slow: int = 26,
    kind: int = MovingAverageType.SMA,
    prefix: str = "",
) -> Calculation:
    """Compute the absolute (``apo``) and percentage (``ppo``) price oscillators.

    ``apo`` is the fast minus the slow moving average; ``ppo`` is that difference as a percentage
    of the slow average.
    """
    check_periods(fast, slow)
    fast, slow = sorted((fast, slow))
    fast_col = f"_{prefix}apo_quick"
    slow_col = f"_{prefix}apo_steady"
    return [
        *combine_calculations(
            moving_average(x, fast, fast_col, kind),
            moving_average(x, slow, slow_col, kind),
        ),
        {
            f"{prefix}apo": f"{fast_col} - {slow_col}",
            f"{prefix}ppo": ratio_or_zero(f"100 * ({fast_col} - {slow_col})", slow_col),
        },
    ]
