from pathlib import Path

import numpy as np


def read_table_rows(name):
    text = Path(__file__).with_name(name).read_text().replace("\n    ", " ")
    return [line.split(" | ") for line in text.splitlines() if not line.startswith("#")]


RULES = {
    name: (
        int(lookback),
        compile(f"({value}) * (({rule.replace(', ', ') and (')}))", name, "eval"),
    )
    for name, lookback, value, rule in read_table_rows("candle_rules.txt")
}


def compute_measures(bars):
    """Yield measures for each bar and its four preceding bars, keyed by rule variable name."""
    history = []
    for o, h, low, c in bars:

        def trailing_mean(name, rows):
            return (
                sum(bar[name] for bar in history[-rows:]) / rows
                if len(history) >= rows
                else np.nan
            )

        body_top = max(o, c)
        body_bottom = min(o, c)
        recent_range = trailing_mean("R", 5)
        bar = dict(
            O=o,
            H=h,
            L=low,
            C=c,
            top=body_top,
            bot=body_bottom,
            B=body_top - body_bottom,
            R=h - low,
        )
        bar |= dict(
            US=h - body_top,
            LS=body_bottom - low,
            col=1 if c >= o else -1,
            white=c >= o,
            black=c < o,
        )
        bar |= dict(
            M=trailing_mean("B", 10),
            T=0.1 * trailing_mean("R", 10),
            S=trailing_mean("shadow", 10),
        )
        bar |= dict(N=0.2 * recent_range, F=0.6 * recent_range, E=0.05 * recent_range)
        history.append(bar | {"shadow": (bar["US"] + bar["LS"]) / 2})
        yield {
            f"{k}{lag}": v
            for lag, measures in enumerate(history[:-6:-1])
            for k, v in measures.items()
        }


def _hikkake(rows, modified):
    direction, trigger, setup_index = 0, None, 0
    for t, m in enumerate(rows):
        setup, signal = 0, 0
        if t >= (7 if modified else 2) and m["H1"] < m["H2"] and m["L1"] > m["L2"]:
            signs = (np.sign(m["H1"] - m["H0"]), np.sign(m["L1"] - m["L0"]))
            setup = signs[0] if signs[0] == signs[1] else 0
        if setup and modified:
            closes_near_extreme = (
                m["C2"] <= m["L2"] + m["N2"]
                if setup > 0
                else m["C2"] >= m["H2"] - m["N2"]
            )
            setup *= closes_near_extreme and m["H2"] < m["H3"] and m["L2"] > m["L3"]
        if setup:
            direction = setup
            trigger = m["H1" if setup > 0 else "L1"]
            setup_index = t
            signal = 100 * setup
        elif direction and t - setup_index <= 3 and direction * (m["C0"] - trigger) > 0:
            direction, signal = 0, 200 * direction
        yield signal if t >= (10 if modified else 5) else np.nan


def detect_patterns(coin):
    rows = list(compute_measures(zip(coin.open, coin.high, coin.low, coin.close)))
    signals = {
        name: [eval(rule, m) if t >= lookback else np.nan for t, m in enumerate(rows)]
        for name, (lookback, rule) in RULES.items()
    }
    signals["hikkake"] = list(_hikkake(rows, modified=False))
    signals["hikkake_modified"] = list(_hikkake(rows, modified=True))
    return signals
