"""Volatility indicators: true range, ATR and Bollinger Bands."""

from barloom.functions.numbers import ratio_or_zero, when_not_null
from barloom.indicators.averages import MovingAverageType, moving_average
from barloom.indicators.parameters import check_periods
from barloom.indicators.smoothing import wilder_mean
from barloom.indicators.statistics import stddev
from barloom.operators.steps import Calculation, previous_value, combine_calculations


def true_range(
    name: str = "trange", high: str = "high", low: str = "low", close: str = "close"
) -> Calculation:
    """Compute the true range: the bar's high-low range extended to include the previous close."""
    prev_close = f"_{name}_before"
    tr_expr = f"greatest({high} - {low}, abs({high} - {prev_close}), abs({low} - {prev_close}))"
    return [
        {prev_close: previous_value(close)},
        {name: when_not_null(tr_expr, high, low, prev_close)},
    ]


def average_true_range(
    period: int = 14,
    prefix: str = "",
    high: str = "high",
    low: str = "low",
    close: str = "close",
) -> Calculation:
    """Compute ``trange``, its Wilder moving average ``atr``, and the normalised ``natr``.

    ``natr`` is ``atr`` as a percentage of the close. With period 1 all three equal the true range.
    """
    check_periods(period, least=1)
    tr_col = f"{prefix}trange"
    atr_col = f"{prefix}atr"
    return [
        *true_range(tr_col, high, low, close),
        wilder_mean(tr_col, period, atr_col),
        {
            f"{prefix}natr": (
                ratio_or_zero(f"100 * {atr_col}", close) if period > 1 else atr_col
            )
        },
    ]


def bollinger_bands(
    x: str = "close",
    period: int = 5,
    above: float = 2.0,
    below: float = 2.0,
    kind: int = MovingAverageType.SMA,
    prefix: str = "",
) -> Calculation:
    """Compute Bollinger Bands around the moving average ``middle_band``.

    ``upper_band`` and ``lower_band`` are offset by ``above`` and ``below`` times ``stddev``. The
    standard deviation is always taken about the simple mean, regardless of ``kind``.
    """
    middle_col = f"{prefix}middle_band"
    stddev_col = f"{prefix}stddev"
    bands = {
        f"{prefix}upper_band": f"{middle_col} + {above}D * {stddev_col}",
        f"{prefix}lower_band": f"{middle_col} - {below}D * {stddev_col}",
    }
    return [
        *combine_calculations(
            moving_average(x, period, middle_col, kind), stddev(x, period, stddev_col)
        ),
        bands,
    ]
