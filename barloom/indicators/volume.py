"""Volume indicators that measure buying and selling pressure."""

from barloom.functions.frames import lag, build_rolling_steps
from barloom.functions.numbers import ratio_or_zero, when_not_null
from barloom.indicators.averages import ema
from barloom.indicators.parameters import check_periods
from barloom.indicators.transforms import TYPICAL_PRICE
from barloom.operators.steps import (
    Calculation,
    RunningAggregate,
    previous_value,
    combine_calculations,
)


def accumulation_distribution(name: str = "ad") -> Calculation:
    """Compute the A/D line: cumulative volume weighted by where each bar closes in its range."""
    multiplier = ratio_or_zero(
        "(close - low) - (high - close)", "high - low", flat="high <= low"
    )
    flow_col = f"_{name}_flow"
    return [{flow_col: f"{multiplier} * volume"}, *_running_total(flow_col, name)]


def accumulation_oscillator(
    fast: int = 3, slow: int = 10, prefix: str = ""
) -> Calculation:
    """Compute the A/D line ``ad`` and the Chaikin oscillator ``adosc``, its fast minus slow EMA."""
    ad_col = f"{prefix}ad"
    fast_col = f"_{prefix}ad_quick"
    slow_col = f"_{prefix}ad_steady"
    return [
        *accumulation_distribution(ad_col),
        *ema(ad_col, fast, fast_col, seed="first"),
        *ema(ad_col, slow, slow_col, seed="first"),
        {f"{prefix}adosc": f"{fast_col} - {slow_col}"},
    ]


def on_balance_volume(
    x: str = "close", volume: str = "volume", name: str = "obv"
) -> Calculation:
    """Compute on-balance volume (OBV).

    Starts at the first volume, then adds volume when ``x`` rises and subtracts it when ``x`` falls.
    """
    prev_col = f"_{name}_before"
    flow_col = f"_{name}_flow"
    flow_expr = when_not_null(f"coalesce(signum({x} - {prev_col}), 1) * {volume}", x)
    return [
        {prev_col: previous_value(x)},
        {flow_col: flow_expr},
        *_running_total(flow_col, name),
    ]


def _running_total(flow_col: str, name: str) -> Calculation:
    return [
        {name: RunningAggregate("sum", flow_col)},
        {name: when_not_null(name, flow_col)},
    ]


def money_flow_index(period: int = 14, name: str = "mfi") -> Calculation:
    """Compute positive money flow as a percentage of the total, or 0 if the total is below 1."""
    check_periods(period)
    change, inflow, outflow = (
        f"_{name}_{suffix}" for suffix in ("move", "rising", "falling")
    )
    sums = combine_calculations(
        *(
            build_rolling_steps("sum", flow, period, f"{flow}_sum")
            for flow in (inflow, outflow)
        )
    )
    total_flow = f"{inflow}_sum + {outflow}_sum"
    return [
        {change: f"(high + low + close) - {lag('high + low + close')}"},
        {
            inflow: f"int({change} > 0) * {TYPICAL_PRICE} * volume",
            outflow: f"int({change} < 0) * {TYPICAL_PRICE} * volume",
        },
        *sums,
        {
            name: ratio_or_zero(
                f"100 * {inflow}_sum", total_flow, flat=f"{total_flow} < 1"
            )
        },
    ]
