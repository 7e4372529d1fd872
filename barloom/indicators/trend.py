"""Wilder's directional movement system and parabolic SAR, from "New Concepts" (1978)."""

from typing import NamedTuple

import numpy as np

from barloom.functions.frames import lag
from barloom.functions.numbers import NEAR_ZERO, ratio_or_zero
from barloom.indicators.parameters import check_periods, check_range
from barloom.indicators.smoothing import pad_warmup, lag_values, seeded_ema
from barloom.operators.steps import Calculation, Recurrence, previous_value


def directional_system(
    period: int = 14,
    prefix: str = "",
    high: str = "high",
    low: str = "low",
    close: str = "close",
) -> Calculation:
    """Compute directional movement (DM), the directional indicators (DI), DX and ADX.

    ``plus_dm`` and ``minus_dm`` are the smoothed directional movements. ``plus_di`` and
    ``minus_di`` express them as percentages of the true range, or as fractions with period 1.
    ``dx`` is their normalised absolute difference and ``adx`` its Wilder moving average; both
    carry their previous value forward on rows without any movement.
    """
    check_periods(period, least=1)

    def wilder_sum(state: np.ndarray, moves: np.ndarray) -> np.ndarray:
        """Compute Wilder's smoothed sum, seeded with the sum of the first ``period - 1`` moves.

        This equals a scaled Wilder moving average whose first input is 0.
        """
        means = seeded_ema(state, np.nan_to_num(moves), period, 1 / period)
        return np.where(np.isnan(moves), np.nan, period * pad_warmup(means, len(moves)))

    def compute_dm_and_tr(state: np.ndarray, highs, lows, closes) -> list[np.ndarray]:
        """Compute the smoothed +DM, -DM and true range.

        ``state`` holds the previous high, low and close, then (count, level) for each sum.
        """
        up = highs - lag_values(state[:1], highs)
        down = lag_values(state[1:2], lows) - lows
        prev_closes = lag_values(state[2:3], closes)
        true_ranges = np.maximum.reduce(
            [highs - lows, np.abs(highs - prev_closes), np.abs(lows - prev_closes)]
        )
        moves = (
            up * (up > np.maximum(down, 0)),
            down * (down > np.maximum(up, 0)),
            true_ranges,
        )
        is_warmed_up = state[3] + np.arange(len(highs)) >= period
        plus_dm, minus_dm, tr = map(wilder_sum, state[3:].reshape(3, 2), moves)
        return [plus_dm, minus_dm, np.where(is_warmed_up, tr, np.nan)]

    def compute_dx_and_adx(
        state: np.ndarray, plus_dm, minus_dm, tr
    ) -> list[np.ndarray]:
        """Compute DX and ADX. ``state`` holds the last DX, then (count, level) for the ADX."""
        has_movement = (tr >= NEAR_ZERO) & (
            100 * (plus_dm + minus_dm) / tr >= NEAR_ZERO
        )
        dx = np.where(
            has_movement, 100 * np.abs(plus_dm - minus_dm) / (plus_dm + minus_dm), 0.0
        )
        valid_dx = np.append(state[0], dx[has_movement])
        state[0] = valid_dx[-1]
        adx = seeded_ema(state[1:], dx, period, has_movement / period)
        return [valid_dx[np.cumsum(has_movement)], pad_warmup(adx, len(tr))]

    plus = f"{prefix}plus_dm"
    minus = f"{prefix}minus_dm"
    tr_col = f"_{prefix}dm_span"
    scale = 100 if period > 1 else 1
    return [
        Recurrence(
            [plus, minus, tr_col],
            [high, low, close],
            compute_dm_and_tr,
            [np.nan] * 3 + [0] * 6,
        ),
        Recurrence(
            [f"{prefix}dx", f"{prefix}adx"],
            [plus, minus, tr_col],
            compute_dx_and_adx,
            [0] * 3,
        ),
        {
            f"{prefix}plus_di": ratio_or_zero(f"{scale} * {plus}", tr_col),
            f"{prefix}minus_di": ratio_or_zero(f"{scale} * {minus}", tr_col),
        },
    ]


def directional_movement(
    period: int = 14, prefix: str = "", high: str = "high", low: str = "low"
) -> Calculation:
    """Compute only ``plus_dm`` and ``minus_dm``, which do not require a close column."""
    return directional_system(period, prefix, high, low, close=high)[:1]


def directional_rating(
    period: int = 14, prefix: str = "", **bar_columns: str
) -> Calculation:
    """Compute the directional system and ``adxr``.

    ``adxr`` is the mean of the current ``adx`` and the ``adx`` from ``period - 1`` rows earlier.
    """
    check_periods(period)
    adxr_expr = f"({prefix}adx + {lag(f'{prefix}adx', period - 1)}) / 2"
    return [
        *directional_system(period, prefix, **bar_columns),
        {f"{prefix}adxr": adxr_expr},
    ]


class Acceleration(NamedTuple):
    """SAR acceleration factor: initial value, increment per new extreme point, and maximum."""

    initial: float = 0.02
    step: float = 0.02
    limit: float = 0.2


def parabolic_sar(
    long: Acceleration = Acceleration(),
    short: Acceleration | None = None,
    start_value: float = 0.0,
    reversal_offset: float = 0.0,
    prefix: str = "",
    high: str = "high",
    low: str = "low",
) -> Calculation:
    """Compute the parabolic SAR, a trailing stop that reverses when the price reaches it.

    Outputs ``sar`` and ``signed_sar``, which is negative while short. ``start_value`` sets the
    initial stop, and its sign sets the initial side; 0 infers both from the first two bars. On a
    reversal the stop moves away from the price by the fraction ``reversal_offset``.
    """
    accel = {1: long, -1: short or long}
    check_range("acceleration", min(*accel[1], *accel[-1]))
    check_range("reversal_offset", reversal_offset)

    def advance(
        state: np.ndarray, highs, lows, prev_highs, prev_lows
    ) -> list[np.ndarray]:
        # Treat a short position as a long one on negated prices, so both sides share the logic.
        side_highs = {1: highs.tolist(), -1: (-lows).tolist()}
        two_bar_lows = np.minimum([lows, -highs], [prev_lows, -prev_highs]).tolist()
        max_stop = {1: two_bar_lows[0], -1: two_bar_lows[1]}
        side, stop, extreme, rate = state.tolist()
        if not side:
            is_falling = prev_lows[0] - lows[0] > max(highs[0] - prev_highs[0], 0)
            initial_stop = start_value or (
                -prev_highs[0] if is_falling else prev_lows[0]
            )
            side = np.sign(start_value) or (-1 if is_falling else 1)
            stop = initial_stop
            extreme = side_highs[side][0]
            rate = accel[side].initial
            max_stop[1][0], max_stop[-1][0] = lows[0], -highs[0]
        sides, stops = [], []
        for row in range(len(highs)):
            if -side_highs[-side][row] <= stop:
                side = -side
                stop = min(-extreme, max_stop[side][row]) * (1 - side * reversal_offset)
                extreme = side_highs[side][row]
                rate = accel[side].initial
            elif side_highs[side][row] > extreme:
                extreme = side_highs[side][row]
                rate = min(rate + accel[side].step, accel[side].limit)
            sides.append(side)
            stops.append(stop)
            stop = min(
                stop + min(rate, accel[side].limit) * (extreme - stop),
                max_stop[side][row],
            )
        state[:] = side, stop, extreme, rate
        return [np.multiply(sides, stops), np.array(stops)]

    lagged = {
        f"_{prefix}sar_high": previous_value(high),
        f"_{prefix}sar_low": previous_value(low),
    }
    outputs = [f"{prefix}sar", f"{prefix}signed_sar"]
    return [lagged, Recurrence(outputs, [high, low, *lagged], advance, [0.0] * 4)]
