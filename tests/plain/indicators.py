import math

import numpy as np
import pandas as pd


def rolling_apply(x, n, agg_func):
    x = np.asarray(x, float)
    values = [
        agg_func(x[t + 1 - n : t + 1]) if t >= n - 1 else np.nan for t in range(len(x))
    ]
    return pd.Series(values, dtype=float)


def sma(x, n):
    return rolling_apply(x, n, np.mean)


def weighted_moving_average(x, weights):
    return rolling_apply(
        x, len(weights), lambda window: window @ weights / np.sum(weights)
    )


def exponential_smoothing(x, n, alpha, seed_with_first=False):
    levels, observed, level = [], [], np.nan
    for value in x:
        if not math.isnan(value):
            observed.append(value)
            if len(observed) > (1 if seed_with_first else n):
                level += alpha * (value - level)
            else:
                level = sum(observed) / len(observed)
        levels.append(level if len(observed) >= n and not math.isnan(value) else np.nan)
    return pd.Series(levels, dtype=float)


def chained_emas(x, n, depth):
    stages = [x]
    for _ in range(depth):
        stages.append(exponential_smoothing(stages[-1], n, 2 / (n + 1)))
    return stages


def t3(x, n):
    emas = chained_emas(x, n, 6)
    return -0.343 * emas[6] + 2.499 * emas[5] - 6.069 * emas[4] + 4.913 * emas[3]


def kama(x, n):
    volatility = rolling_apply(x.diff().abs(), n, np.sum)
    net_change = x.diff(n).abs()
    levels, level = np.full(len(x), np.nan), None
    for t in np.flatnonzero(volatility.notna()):
        level = x[t - 1] if level is None else level
        efficiency = 1 if volatility[t] < 1e-8 else net_change[t] / volatility[t]
        level += (efficiency * (2 / 3 - 2 / 31) + 2 / 31) ** 2 * (x[t] - level)
        levels[t] = level
    return pd.Series(levels)


def average(x, n, kind):
    if n == 1:
        return x
    emas = chained_emas(x, n, 3) if kind in (1, 3, 4) else None
    by_kind = [
        lambda: sma(x, n),
        lambda: emas[1],
        lambda: weighted_moving_average(x, np.arange(1, n + 1)),
        lambda: 2 * emas[1] - emas[2],
        lambda: 3 * emas[1] - 3 * emas[2] + emas[3],
        lambda: weighted_moving_average(
            x, np.array([min(j + 1, n - j) for j in range(n)])
        ),
        lambda: kama(x, n),
        lambda: pd.Series(mama(x.dropna())["mama"], x.dropna().index).reindex(x.index),
        lambda: t3(x, n),
    ]
    return by_kind[kind]()


def safe_divide(numerator, denominator, is_zero):
    return (numerator / denominator).mask(is_zero & numerator.notna(), 0.0)


def strength(x, n):
    change = x.diff()
    gain, loss = (
        exponential_smoothing(move.clip(lower=0), n, 1 / n)
        for move in (change, -change)
    )
    total = gain + loss
    return {
        "rsi": safe_divide(100 * gain, total, total < 1e-8),
        "cmo": safe_divide(100 * (gain - loss), total, total < 1e-8),
    }


def true_range(high, low, close):
    prev_close = close.shift()
    return np.maximum(
        high - low, np.maximum((high - prev_close).abs(), (low - prev_close).abs())
    )


def directional_movement(high, low, close, n):
    names = ("plus_dm", "minus_dm", "plus_di", "minus_di", "dx", "adx")
    out = {name: np.full(len(high), np.nan) for name in names}
    ups = list(high.diff())
    downs = list(-low.diff())
    ranges = list(true_range(high, low, close))
    plus_dm = minus_dm = tr = dx = adx = 0.0
    for t in range(1, len(high)):
        decay = 1 if t < n else (n - 1) / n
        plus_dm = plus_dm * decay + (ups[t] if ups[t] > max(downs[t], 0) else 0)
        minus_dm = minus_dm * decay + (downs[t] if downs[t] > max(ups[t], 0) else 0)
        tr = tr * decay + ranges[t]
        if t >= n - 1:
            out["plus_dm"][t], out["minus_dm"][t] = plus_dm, minus_dm
        if t < n:
            continue
        plus_di, minus_di = (
            (0, 0) if tr < 1e-8 else (100 * plus_dm / tr, 100 * minus_dm / tr)
        )
        if plus_di + minus_di >= 1e-8:
            dx = 100 * abs(plus_di - minus_di) / (plus_di + minus_di)
            adx = adx + dx / n if t < 2 * n else (adx * (n - 1) + dx) / n
        out["plus_di"][t], out["minus_di"][t], out["dx"][t] = plus_di, minus_di, dx
        out["adx"][t] = adx if t >= 2 * n - 1 else np.nan
    return out | {"adxr": (out["adx"] + pd.Series(out["adx"]).shift(n - 1)) / 2}


def parabolic_sar(
    high, low, long=(0.02, 0.02, 0.2), short=(0.02, 0.02, 0.2), start=0, offset=0
):
    high = list(high)
    low = list(low)
    signed_stops = [np.nan]
    stops = [np.nan]
    for t in range(1, len(high)):
        if t == 1:
            is_long = (
                start > 0 if start else low[0] - low[1] <= max(high[1] - high[0], 0)
            )
            stop = abs(start) or (low[0] if is_long else high[0])
            extreme, acceleration = (
                (high[1], long[0]) if is_long else (low[1], short[0])
            )
        highest = max(high[t], high[max(t - 1, 1)])
        lowest = min(low[t], low[max(t - 1, 1)])
        if is_long and low[t] <= stop:
            stop = max(extreme, highest) * (1 + offset)
            is_long = False
            extreme = low[t]
            acceleration = short[0]
        elif not is_long and high[t] >= stop:
            stop = min(extreme, lowest) * (1 - offset)
            is_long = True
            extreme = high[t]
            acceleration = long[0]
        elif is_long and high[t] > extreme:
            extreme = high[t]
            acceleration = min(acceleration + long[1], long[2])
        elif not is_long and low[t] < extreme:
            extreme = low[t]
            acceleration = min(acceleration + short[1], short[2])
        stops.append(stop)
        signed_stops.append(stop if is_long else -stop)
        stop += acceleration * (extreme - stop)
        stop = min(stop, lowest) if is_long else max(stop, highest)
    return {"sar": stops, "signed_sar": signed_stops}


def rolling_argmax(x, n):
    x, max_index, indexes = list(x), -1, []
    for t in range(len(x)):
        if t >= n - 1 and max_index <= t - n:
            max_index = max(range(t + 1 - n, t + 1), key=x.__getitem__)
        elif t >= n - 1 and x[t] >= x[max_index]:
            max_index = t
        indexes.append(max_index if t >= n - 1 else np.nan)
    return indexes


def mask_warm_up(warm_up, **columns):
    return {
        name: np.where(np.arange(len(values)) >= warm_up, values, np.nan)
        for name, values in columns.items()
    }


def hilbert_cycle(x, start):
    """Return smoothed price, smoothed period, in-phase and quadrature, all 0 before ``start``."""
    x = list(x)
    s, d, q, i, sp = ([0.0] * len(x) for _ in range(5))
    i2 = q2 = re = im = period = 0.0

    def hilbert_transform(v, t):
        gain = 0.075 * period + 0.54
        return (0.0962 * (v[t] - v[t - 6]) + 0.5769 * (v[t - 2] - v[t - 4])) * gain

    for t in range(start, len(x)):
        s[t] = (4 * x[t] + 3 * x[t - 1] + 2 * x[t - 2] + x[t - 3]) / 10
        d[t] = hilbert_transform(s, t)
        q[t], i[t] = hilbert_transform(d, t), d[t - 3]
        new_i2 = 0.2 * (i[t] - hilbert_transform(q, t)) + 0.8 * i2
        new_q2 = 0.2 * (q[t] + hilbert_transform(i, t)) + 0.8 * q2
        re = 0.2 * (new_i2 * i2 + new_q2 * q2) + 0.8 * re
        im = 0.2 * (new_i2 * q2 - new_q2 * i2) + 0.8 * im
        i2, q2 = new_i2, new_q2
        raw_period = 2 * math.pi / math.atan(im / re) if im and re else period
        raw_period = sorted(
            [6, sorted([0.67 * period, raw_period, 1.5 * period])[1], 50]
        )[1]
        period = 0.2 * raw_period + 0.8 * period
        sp[t] = 0.33 * period + 0.67 * sp[t - 1]
    return s, sp, i, q


def mama(x):
    _, _, i, q = hilbert_cycle(x, 12)
    x, phase, mama_line, fama_line = list(x), 0.0, [0.0] * len(x), [0.0] * len(x)
    for t in range(12, len(x)):
        prev_phase = phase
        phase = math.degrees(math.atan(q[t] / i[t])) if i[t] else 0.0
        alpha = (
            0.5 if prev_phase - phase <= 1 else max(0.5 / (prev_phase - phase), 0.05)
        )
        mama_line[t] = mama_line[t - 1] + alpha * (x[t] - mama_line[t - 1])
        fama_line[t] = fama_line[t - 1] + alpha / 2 * (mama_line[t] - fama_line[t - 1])
    return mask_warm_up(32, mama=mama_line, fama=fama_line)


def cycle_phase(x):
    s, sp, _, _ = hilbert_cycle(x, 37)
    x, bars_in_trend = list(x), 0
    means, trend, phase, sine, lead, mode = ([0.0] * len(x) for _ in range(6))
    for t in range(37, len(x)):
        m = math.floor(sp[t] + 0.5)
        means[t] = sum(x[t + 1 - m : t + 1]) / m if m else 0.0
        trend[t] = (
            4 * means[t] + 3 * means[t - 1] + 2 * means[t - 2] + means[t - 3]
        ) / 10
        sums = (
            sum(s[t - j] * f(math.tau * j / m) for j in range(m))
            for f in (math.sin, math.cos)
        )
        real, imag = (
            0.0 if abs(total) <= 1e-12 * abs(s[t]) else total for total in sums
        )
        angle = (
            math.degrees(math.atan(real / imag))
            if imag
            else phase[t - 1] + 90 * np.sign(real)
        )
        angle += 90 + 360 / sp[t] + (180 if imag < 0 else 0)
        phase[t] = angle - 360 if angle > 315 else angle
        sine[t], lead[t] = (
            math.sin(math.radians(phase[t] + offset)) for offset in (0, 45)
        )
        crossed_above = sine[t] > lead[t] and sine[t - 1] <= lead[t - 1]
        crossed_below = sine[t] < lead[t] and sine[t - 1] >= lead[t - 1]
        bars_in_trend = 1 if crossed_above or crossed_below else bars_in_trend + 1
        matches_cycle_rate = (
            0.67 * 360 / sp[t] < phase[t] - phase[t - 1] < 1.5 * 360 / sp[t]
        )
        deviates_from_trend = (
            trend[t] != 0 and abs((s[t] - trend[t]) / trend[t]) >= 0.015
        )
        mode[t] = int(
            deviates_from_trend or not (bars_in_trend < sp[t] / 2 or matches_cycle_rate)
        )
    return mask_warm_up(
        63, trendline=trend, phase=phase, sine=sine, lead_sine=lead, trend_mode=mode
    )


def on_balance_volume(x, volume):
    return (np.sign(x.diff()).fillna(1) * volume).cumsum()
