import numpy as np
import pandas as pd

from tests.plain import indicators as plain

PERIODS = (1, 5, 10, 60, 180)


def pct_change(x, periods=1):
    return x / x.shift(periods).replace(0, np.nan) - 1


def _beta(basket, filled, n):
    x, y = (
        plain.safe_divide(v.diff(), v.shift(), v.shift().abs() < 1e-8)
        for v in (basket, filled)
    )
    sx, sy, sxx, sxy = (plain.rolling_apply(v, n, np.sum) for v in (x, y, x * x, x * y))
    denominator = n * sxx - sx * sx
    return plain.safe_divide(n * sxy - sx * sy, denominator, denominator.abs() < 1e-8)


def _coin_features(coin):
    price, filled = coin.price, coin.price.ffill()
    features = {"filled": filled, "beta_avg": _beta(coin.basket, filled, 60)}
    for n in PERIODS:
        features[f"ret_{n}"] = pct_change(filled, n)
        features[f"volume_diff_{n}"], features[f"trades_diff_{n}"] = coin.volume.diff(
            n
        ), coin.trades.diff(n)
        features[f"mean_{n}"] = price.rolling(n, min_periods=1).mean()
    features |= {"rsi": plain.strength(filled, 14)["rsi"], "mid": plain.t3(filled, 20)}
    variance = plain.rolling_apply(filled, 20, np.var)
    std = np.sqrt(variance).mask(variance < 1e-8, 0)
    for k in (1, 2):
        lower = features["mid"] - k * std
        upper = features["mid"] + k * std
        percent_b = ((price - lower) / (upper - lower)).where(std > 0)
        features |= {f"low_{k}": lower, f"up_{k}": upper, f"bbp_{k}": percent_b}
    bars = pd.DataFrame(
        {"high": price.rolling(60).max(), "low": price.rolling(60).min()}
    )
    bars = bars.assign(close=price).dropna().reset_index()
    dmi = pd.DataFrame(
        plain.directional_movement(bars.high, bars.low, bars.close, 60)
    ).set_index(bars["index"])
    return coin.assign(
        **features, dx=dmi.dx, adx=dmi.adx, mdi=dmi.minus_dm, pdi=dmi.plus_dm
    )


def feature_table(panel):
    panel = panel.assign(basket=panel.groupby("ts").price.transform("mean"))
    coins = (coin.reset_index(drop=True) for _, coin in panel.groupby("symbol"))
    return pd.concat(map(_coin_features, coins), ignore_index=True)


def rolling_statistics(price, period):
    """Compute all rolling statistics, evaluating each trailing window independently."""
    padded = np.append(np.full(period - 1, np.nan), price)
    windows = np.ma.masked_invalid(
        np.lib.stride_tricks.sliding_window_view(padded, period)
    )
    n = windows.count(axis=1)
    mean = windows.mean(axis=1)
    m2, m3, m4 = (
        ((windows - mean[:, None]) ** power).mean(axis=1) for power in (2, 3, 4)
    )
    is_constant = windows.min(axis=1) == windows.max(axis=1)

    def finalize_stat(min_count, value, if_constant):
        return np.ma.masked_where(
            n < min_count, np.ma.where(is_constant, if_constant, value)
        )

    variance = finalize_stat(2, m2 * n / (n - 1), 0)
    statistics = {
        "total": windows.sum(axis=1),
        "mean": mean,
        "minimum": windows.min(axis=1),
        "maximum": windows.max(axis=1),
        "median": np.ma.median(windows, axis=1),
        "variance": variance,
        "std": np.ma.sqrt(variance),
        "skew": finalize_stat(3, m3 / m2**1.5 * np.sqrt(n * (n - 1)) / (n - 2), 0),
        "kurt": finalize_stat(
            4, ((n + 1) * (m4 / m2**2 - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)), -3
        ),
    }
    return {"n_values": n} | {
        name: value.filled(np.nan) for name, value in statistics.items()
    }


def normalize_day(day):
    x = day.price.interpolate()
    is_usable = x.notna().all() and x.min() < x.max()
    return {"x": x, "zscore": (x - x.mean()) / x.std(ddof=0) if is_usable else np.nan}
