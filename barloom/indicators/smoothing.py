"""Exponential smoothing, the recurrence shared by all recursive moving averages."""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from barloom.operators.steps import Calculation, Recurrence, running_count

# A weight this small no longer affects any double, and smaller ones are slow to multiply.
NEGLIGIBLE_WEIGHT = 1e-150

SEEDS = ("mean", "first")


def ema_scan(level: float, x: np.ndarray, alpha: float | np.ndarray) -> np.ndarray:
    """Compute the EMA of ``x`` with smoothing factor ``alpha``, starting from ``level``.

    This is a prefix scan by doubling (Hillis and Steele, 1986). It works on the residuals (EMA
    minus input) rather than the levels, so a constant input stays exactly constant.
    """
    decay = np.ones(len(x)) - alpha
    residual = -decay * np.diff(x, prepend=level)
    stride = 1
    while stride < len(x) and decay[stride:].max() > NEGLIGIBLE_WEIGHT:
        residual[stride:] += decay[stride:] * residual[:-stride]
        decay[stride:] = decay[stride:] * decay[:-stride]
        stride *= 2
    return x + residual


def seeded_ema(
    state: np.ndarray,
    x: np.ndarray,
    period: int,
    alpha: float | np.ndarray,
    seed: str = "mean",
) -> np.ndarray:
    """Return the EMA values from the ``period``-th input onward.

    ``state`` is (warm-up input count, level) and is updated in place.
    """
    count, level = int(state[0]), state[1]
    warmup = x[: period - count]
    remaining = x[period - count :]
    if len(warmup) and seed == "first":
        level = ema_scan(level if count else warmup[0], warmup, alpha)[-1]
    elif len(warmup):
        level = (level * count + warmup.sum()) / (count + len(warmup))
    count += len(warmup)
    levels = ema_scan(level, remaining, np.broadcast_to(alpha, x.shape)[len(warmup) :])
    state[:] = count, levels[-1] if len(remaining) else level
    return np.append(level, levels) if len(warmup) and count == period else levels


def lag_matrix(history: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Return a matrix whose row t is ``x[t], x[t-1], ...``.

    ``history`` holds the values preceding ``x`` and is updated in place.
    """
    combined = np.append(history, x)
    history[:] = combined[len(x) :]
    return sliding_window_view(combined, len(history) + 1)[:, ::-1]


def lag_values(history: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Lag ``x`` by one row. ``history`` supplies the first value and is updated in place."""
    return lag_matrix(history, x)[:, 1]


def pad_warmup(values: np.ndarray, num_rows: int) -> np.ndarray:
    """Left-pad ``values`` to length ``num_rows`` with NaN for the warm-up rows."""
    return np.append(np.full(num_rows - len(values), np.nan), values)


def exponential_smoothing(
    x: str,
    period: int,
    alpha: float,
    name: str,
    weights: Sequence[float] = (1.0,),
    seed: str = "mean",
) -> Recurrence:
    """Compute a weighted sum of cascaded EMAs, each smoothing the output of the previous one.

    Each is seeded with the ``mean`` of its first ``period`` inputs, or with its ``first`` input.
    """
    if seed not in SEEDS:
        raise ValueError(f"seed must be one of {SEEDS}")

    def advance(state: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
        total = np.zeros(len(values))
        for stage_state, weight in zip(state.reshape(-1, 2), weights):
            values = seeded_ema(stage_state, values, period, alpha, seed)
            total += weight * pad_warmup(values, len(total))
        return [total]

    return Recurrence([name], [x], advance, [0.0, 0.0] * len(weights))


def wilder_mean(x: str, period: int, name: str) -> Recurrence:
    """Compute Wilder's moving average: an SMA-seeded EMA with smoothing factor ``1 / period``."""
    return exponential_smoothing(x, period, 1 / period, name)


def variable_rate_ema(seed_col: str, x: str, alpha_col: str, name: str) -> Recurrence:
    """Compute an EMA with a per-row smoothing factor, seeded with the first ``seed_col`` value."""

    def advance(state: np.ndarray, seeds, values, alphas) -> list[np.ndarray]:
        is_seeded, level = state
        levels = ema_scan(level if is_seeded else seeds[0], values, alphas)
        state[:] = 1.0, levels[-1]
        return [levels]

    return Recurrence([name], [seed_col, x, alpha_col], advance, [0.0, 0.0])


def mask_leading_values(x: str, num_values: int, name: str) -> Calculation:
    """Set the first ``num_values`` non-null values of ``x`` to NULL.

    Use this to delay a seed or skip an unstable warm-up period.
    """
    if num_values == 0:
        return [{name: x}]
    count_col = f"_{name}_seen"
    return [
        {count_col: running_count(x)},
        {name: f"IF({count_col} > {num_values}, {x}, NULL)"},
    ]
