"""Moving averages. Each is NULL during its warm-up period."""

from enum import IntEnum

import numpy as np

from barloom.functions.frames import (
    split_frame,
    lag,
    rolling_aggregate,
    build_rolling_steps,
)
from barloom.functions.numbers import NAN, NEAR_ZERO, when_not_null
from barloom.indicators.cycles import mama
from barloom.indicators.parameters import check_periods, check_range
from barloom.indicators.smoothing import (
    lag_matrix,
    exponential_smoothing,
    variable_rate_ema,
    mask_leading_values,
)
from barloom.operators.steps import Calculation, Recurrence

# KAMA smoothing constants, equal to those of a 2-period and a 30-period EMA.
KAMA_FASTEST, KAMA_SLOWEST = 2 / 3, 2 / 31


class MovingAverageType(IntEnum):
    """Moving average types with their conventional numeric codes."""

    SMA = 0
    EMA = 1
    WMA = 2
    DEMA = 3
    TEMA = 4
    TRIMA = 5
    KAMA = 6
    MAMA = 7
    T3 = 8

    @property
    def is_recursive(self) -> bool:
        """Whether the average is recursive, so its values depend on where the series starts."""
        return self not in (
            MovingAverageType.SMA,
            MovingAverageType.WMA,
            MovingAverageType.TRIMA,
        )

    def warm_up(self, period: int) -> int:
        """Return the number of warm-up rows before the first value."""
        if period == 1:
            return 0
        num_stages = {
            MovingAverageType.DEMA: 2,
            MovingAverageType.TEMA: 3,
            MovingAverageType.T3: 6,
        }.get(self, 1)
        return {MovingAverageType.KAMA: period, MovingAverageType.MAMA: 32}.get(
            self, num_stages * (period - 1)
        )


def sma(x: str = "close", period: int = 30, name: str = "sma") -> Calculation:
    """Compute the simple moving average of the last ``period`` values."""
    check_periods(period)
    return [
        *build_rolling_steps("sum", x, period, f"_{name}_sum"),
        {name: f"_{name}_sum / {period}"},
    ]


def wma(x: str = "close", period: int = 30, name: str = "wma") -> Calculation:
    """Compute the weighted moving average, with weights from 1 (oldest) to ``period`` (latest)."""
    check_periods(period)
    weighted_mean = f"_{name}_weighted_{period} / {period * (period + 1) // 2}"
    return [*_weighted_sums(x, period, f"_{name}"), {name: weighted_mean}]


def _weighted_sums(x: str, frame_size: int, prefix: str) -> Calculation:
    """Build a frame's unweighted and weighted sums recursively from partial sums."""
    sum_col = f"{prefix}_plain_{frame_size}"
    weighted_col = f"{prefix}_weighted_{frame_size}"
    if frame_size == 1:
        return [{sum_col: x, weighted_col: x}]
    part_size, part_offsets, remainder_offsets = split_frame(frame_size)
    part_sum_col = f"{prefix}_plain_{part_size}"
    part_weighted_col = f"{prefix}_weighted_{part_size}"
    sum_terms = [lag(part_sum_col, offset) for offset in part_offsets] + [
        lag(x, offset) for offset in remainder_offsets
    ]
    weighted_terms = [
        f"({lag(part_weighted_col, offset)} + {frame_size - offset - part_size} * {lag(part_sum_col, offset)})"
        for offset in part_offsets
    ] + [f"{frame_size - offset} * {lag(x, offset)}" for offset in remainder_offsets]
    sum_exprs = {
        sum_col: " + ".join(sum_terms),
        weighted_col: " + ".join(weighted_terms),
    }
    return [*_weighted_sums(x, part_size, prefix), sum_exprs]


def trima(x: str = "close", period: int = 30, name: str = "trima") -> Calculation:
    """Compute the triangular moving average: an SMA of an SMA, with weights peaking mid-frame."""
    check_periods(period)
    inner_period = (period + 1) // 2
    outer_period = period // 2 + 1
    return [
        *build_rolling_steps("sum", x, inner_period, f"_{name}_inner"),
        *build_rolling_steps("sum", f"_{name}_inner", outer_period, f"_{name}_outer"),
        {name: f"_{name}_outer / {inner_period * outer_period}"},
    ]


def ema(
    x: str = "close", period: int = 30, name: str = "ema", seed: str = "mean"
) -> Calculation:
    """Compute the exponential moving average with smoothing factor ``2 / (period + 1)``."""
    check_periods(period)
    return [exponential_smoothing(x, period, 2 / (period + 1), name, seed=seed)]


def dema(
    x: str = "close", period: int = 30, name: str = "dema", seed: str = "mean"
) -> Calculation:
    """Compute the double exponential moving average, which removes most of a single EMA's lag."""
    check_periods(period)
    return [exponential_smoothing(x, period, 2 / (period + 1), name, (2, -1), seed)]


def tema(
    x: str = "close", period: int = 30, name: str = "tema", seed: str = "mean"
) -> Calculation:
    """Compute the triple exponential moving average."""
    check_periods(period)
    return [exponential_smoothing(x, period, 2 / (period + 1), name, (3, -3, 1), seed)]


def t3(
    x: str = "close", period: int = 5, name: str = "t3", factor: float = 0.7
) -> Calculation:
    """Compute Tillson's T3 moving average from six chained EMAs."""
    check_periods(period)
    check_range("factor", factor, 0, 1)
    gain = 1 + factor
    weights = (0, 0, gain**3, -3 * factor * gain**2, 3 * factor**2 * gain, -(factor**3))
    return [exponential_smoothing(x, period, 2 / (period + 1), name, weights)]


def kama(x: str = "close", period: int = 30, name: str = "kama") -> Calculation:
    """Compute Kaufman's adaptive moving average, which reacts faster at high efficiency ratios."""
    check_periods(period)
    prev_col, net_change_col, abs_change_col, volatility_col, rate_col = (
        f"_{name}_{suffix}" for suffix in ("before", "net", "move", "path", "rate")
    )
    efficiency_ratio = f"IF({volatility_col} < {NEAR_ZERO}, 1D, try_divide({net_change_col}, {volatility_col}))"
    return [
        {
            prev_col: lag(x),
            abs_change_col: f"abs({x} - {lag(x)})",
            net_change_col: f"abs({x} - {lag(x, period)})",
        },
        *build_rolling_steps("sum", abs_change_col, period, volatility_col),
        {
            rate_col: f"pow({efficiency_ratio} * {KAMA_FASTEST - KAMA_SLOWEST}D + {KAMA_SLOWEST}D, 2)"
        },
        variable_rate_ema(prev_col, x, rate_col, name),
    ]


def moving_average(
    x: str = "close",
    period: int = 30,
    name: str = "ma",
    kind: int = MovingAverageType.SMA,
    start: int = 0,
) -> Calculation:
    """Compute a moving average of any type. Period 1 returns the input; MAMA ignores other periods.

    ``start`` delays the first value to at least that row, seeding it from the rows just before.
    """
    check_periods(period, least=1)
    kind = MovingAverageType(kind)
    delay = max(start - kind.warm_up(period), 0)
    steps = mask_leading_values(x, delay, f"_{name}_input")
    input_col = f"_{name}_input"
    if period == 1:
        return [*steps, {name: input_col}]
    if kind is MovingAverageType.MAMA:
        return [*steps, *mama(input_col, prefix=f"_{name}_"), {name: f"_{name}_mama"}]
    builders = {
        MovingAverageType.SMA: sma,
        MovingAverageType.EMA: ema,
        MovingAverageType.WMA: wma,
        MovingAverageType.DEMA: dema,
        MovingAverageType.TEMA: tema,
        MovingAverageType.TRIMA: trima,
        MovingAverageType.KAMA: kama,
        MovingAverageType.T3: t3,
    }
    return [*steps, *builders[kind](input_col, period, name)]


def variable_period_average(
    x: str = "close",
    periods: str = "periods",
    shortest: int = 2,
    longest: int = 30,
    name: str = "mavp",
    kind: int = MovingAverageType.SMA,
) -> Calculation:
    """Compute a moving average with per-row ``periods``, floored and clamped to the bounds."""
    check_periods(shortest, longest)
    check_range("shortest", shortest, 2, longest)
    kind = MovingAverageType(kind)
    period_col = f"_{name}_period"
    clamped_period = when_not_null(
        f"int(least(greatest({periods}, {shortest}), {longest}))", periods
    )
    if kind is MovingAverageType.MAMA:
        mama_steps = moving_average(x, longest, f"_{name}_any", kind)
        return [*mama_steps, {name: when_not_null(f"_{name}_any", periods)}]
    if not kind.is_recursive:
        frame_col, (weight, weight_sum) = f"_{name}_frame", _frame_weights(
            kind, period_col
        )
        terms = f"transform(slice({frame_col}, -{period_col}, {period_col}), (one, i) -> one * {weight})"
        mean = f"aggregate({terms}, 0D, (sum, one) -> sum + one) / {weight_sum}"
        return [
            {
                period_col: clamped_period,
                frame_col: rolling_aggregate(
                    f"collect_list(coalesce({x}, {NAN}))", longest
                ),
            },
            {name: f"IF(size({frame_col}) = {longest}, nanvl({mean}, NULL), NULL)"},
        ]
    input_col = f"_{name}_input"
    period_range = range(shortest, longest + 1)
    return [
        {period_col: clamped_period, input_col: x},
        _variable_period_recurrence(input_col, period_col, period_range, kind, name),
    ]


def _variable_period_recurrence(
    x: str, period: str, period_range: range, kind: MovingAverageType, name: str
) -> Recurrence:
    """Track a moving average for every period and select the one matching each row's period.

    Seeding is delayed so all averages produce their first value on the same row as the longest.
    """
    start = kind.warm_up(period_range[-1])
    is_adaptive = kind is MovingAverageType.KAMA
    steps = [
        (
            _kama_recurrence(x, step_period, name)
            if is_adaptive
            else moving_average(x, step_period, name, kind)[-1]
        )
        for step_period in period_range
    ]
    state_offsets = np.cumsum([len(step.initial) for step in steps])

    def advance(
        state: np.ndarray, values: np.ndarray, periods: np.ndarray
    ) -> list[np.ndarray]:
        valid_counts = state[0] + np.cumsum(~np.isnan(values))
        result = np.full(len(values), np.nan)
        state[0] = min(valid_counts[-1], start)
        for step_period, step, step_state in zip(
            period_range, steps, np.split(state[1:], state_offsets)
        ):
            step_values = np.where(
                valid_counts > start - kind.warm_up(step_period), values, np.nan
            )
            if (input_mask := np.isfinite(step_values) | step.sees_gaps).any():
                step_values[input_mask] = step.advance(
                    step_state, step_values[input_mask]
                )[0]
            np.copyto(result, step_values, where=periods == step_period)
        return [result]

    initial_state = [0.0, *(value for step in steps for value in step.initial)]
    return Recurrence([name], [x, period], advance, initial_state, sees_gaps=True)


def _kama_recurrence(x: str, period: int, name: str) -> Recurrence:
    """Build :func:`kama` as a single recurrence that buffers its rolling windows in its state."""
    ema_step = variable_rate_ema("before", x, "rate", name)
    state_offsets = np.cumsum([len(ema_step.initial), period])

    def advance(state: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
        ema_state, value_buffer, change_buffer = np.split(state, state_offsets)
        frames = lag_matrix(value_buffer, values)
        result = np.full(len(values), np.nan)
        prev_values = frames[:, 1]
        volatility = lag_matrix(change_buffer, abs(values - prev_values)).sum(axis=1)
        efficiency_ratio = np.where(
            volatility < NEAR_ZERO, 1, abs(values - frames[:, -1]) / volatility
        )
        rates = (efficiency_ratio * (KAMA_FASTEST - KAMA_SLOWEST) + KAMA_SLOWEST) ** 2
        if (is_valid := np.isfinite(rates)).any():
            result[is_valid] = ema_step.advance(
                ema_state, prev_values[is_valid], values[is_valid], rates[is_valid]
            )[0]
        return [result]

    initial_state = [*ema_step.initial, *[np.nan] * (2 * period - 1)]
    return Recurrence([name], [x], advance, initial_state, sees_gaps=True)


def _frame_weights(kind: MovingAverageType, period_col: str) -> tuple[str, str]:
    """Return SQL for the weight at index ``i`` (0 is the oldest value) and the sum of weights."""
    return {
        MovingAverageType.SMA: ("1", period_col),
        MovingAverageType.WMA: (
            "(i + 1)",
            f"({period_col} * ({period_col} + 1L) div 2)",
        ),
        MovingAverageType.TRIMA: (
            f"least(i + 1, {period_col} - i)",
            f"(({period_col} + 1) div 2 * ({period_col} div 2 + 1))",
        ),
    }[kind]
