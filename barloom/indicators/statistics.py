"""Dispersion, regression and correlation statistics over full trailing windows."""

from barloom.functions.frames import full_window_aggregate, lag
from barloom.functions.numbers import NEAR_ZERO, ratio_or_zero
from barloom.indicators.parameters import check_periods
from barloom.operators.steps import Calculation, running_count


def variance(x: str = "close", period: int = 5, name: str = "variance") -> Calculation:
    """Compute the rolling population variance."""
    check_periods(period, least=1)
    return [{name: full_window_aggregate("var_pop", period, x)}]


def stddev(
    x: str = "close", period: int = 5, name: str = "stddev", deviations: float = 1.0
) -> Calculation:
    """Compute the rolling population standard deviation, scaled by ``deviations``.

    The result is 0 when the variance is near zero.
    """
    check_periods(period)
    variance_col = f"_{name}_variance"
    stddev_expr = (
        f"IF({variance_col} < {NEAR_ZERO}, 0D, {deviations}D * sqrt({variance_col}))"
    )
    return [*variance(x, period, variance_col), {name: stddev_expr}]


def linear_regression(
    x: str = "close", period: int = 14, prefix: str = ""
) -> Calculation:
    """Fit a least-squares line over the trailing window.

    Outputs its ``slope``, its ``angle`` in degrees, and its value at the oldest row
    (``intercept``), the current row (``fitted``) and the next row (``forecast``).
    """
    check_periods(period)
    position = f"_{prefix}position"
    mean = f"_{prefix}level"
    slope = f"{prefix}slope"
    half_width = (period - 1) / 2
    return [
        {position: running_count("1")},
        {
            mean: full_window_aggregate("avg", period, x),
            slope: f"{full_window_aggregate('covar_pop', period, x, position)} * 12 / {period**2 - 1}",
        },
        {
            f"{prefix}intercept": f"{mean} - {half_width} * {slope}",
            f"{prefix}fitted": f"{mean} + {half_width} * {slope}",
            f"{prefix}forecast": f"{mean} + {half_width + 1} * {slope}",
            f"{prefix}angle": f"degrees(atan({slope}))",
        },
    ]


def beta(x: str, y: str, period: int = 5, name: str = "beta") -> Calculation:
    """Compute the regression slope of ``y``'s one-period returns on those of ``x``.

    The result is 0 when the variance of ``x``'s returns is near zero.
    """
    check_periods(period, least=1)
    rx, ry, cov_xy, var_x = (
        f"_{name}_{suffix}" for suffix in ("x", "y", "joint", "spread")
    )
    return [
        {f"{rx}_base": lag(x), f"{ry}_base": lag(y)},
        {
            rx: ratio_or_zero(f"{x} - {rx}_base", f"{rx}_base"),
            ry: ratio_or_zero(f"{y} - {ry}_base", f"{ry}_base"),
        },
        {
            cov_xy: full_window_aggregate("covar_pop", period, rx, ry),
            var_x: full_window_aggregate("var_pop", period, rx),
        },
        {
            name: ratio_or_zero(
                cov_xy, var_x, flat=f"{period**2} * {var_x} < {NEAR_ZERO}"
            )
        },
    ]


def correlation(x: str, y: str, period: int = 30, name: str = "correl") -> Calculation:
    """Compute the rolling Pearson correlation of the raw values of ``x`` and ``y``.

    The result is 0 when the product of their variances is near zero.
    """
    check_periods(period, least=1)
    cov_xy = f"_{name}_joint"
    var_product = f"_{name}_spread"
    is_near_zero = f"{period**2} * {var_product} < {NEAR_ZERO}"
    return [
        {
            cov_xy: full_window_aggregate("covar_pop", period, x, y),
            var_product: f"{full_window_aggregate('var_pop', period, x)} * {full_window_aggregate('var_pop', period, y)}",
        },
        {name: ratio_or_zero(cov_xy, f"sqrt({var_product})", is_near_zero)},
    ]
