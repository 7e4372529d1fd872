"""Small market dataset for tests. All coins, prices and malformed values are synthetic."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.operators.features import FEATURE_COLUMNS
from barloom.operators.panel import ANCHORS
from barloom.sources.tables import SCHEMAS, table_path

FIRST, SECOND = ANCHORS
FOLLOWER = "ECHOUSDT"
LATE = "LATEUSDT"
PEGGED = "PEG/1 USDT"
SHORT = "TINYUSDT"
CROSS = "ECHOZORQ"
TIMES = [
    day + pd.Timedelta(minutes=minute)
    for day in pd.date_range("2022-04-16", "2022-06-04")
    for minute in [*range(10), *range(1430, 1440)]
]
MALFORMED_NUMBERS = [
    None,
    "",
    "NaN",
    "Infinity",
    "n/a",
    "12,5",
    "1d",
    "0x1p3",
    "1e999",
    "\t7",
    ".",
]


def _random_walk(rng, start_price, tick_size):
    return start_price + tick_size * np.cumsum(rng.integers(-6, 7, len(TIMES) + 320))


def _bars(rng, coin, open_prices, tick_size, indices):
    for i in indices:
        open_price = open_prices[i]
        close_price = open_prices[i] + tick_size * rng.integers(-4, 5)
        open_time_ms = TIMES[i].value // 1_000_000
        yield {
            "coin": coin,
            "open_time": open_time_ms,
            "open_price": str(open_price),
            "high_price": str(
                max(open_price, close_price) + tick_size * rng.integers(0, 3)
            ),
            "low_price": str(
                min(open_price, close_price) - tick_size * rng.integers(0, 3)
            ),
            "close_price": str(close_price),
            "volume": str(rng.integers(0, 400) / 8),
            "close_time": open_time_ms + 59_999,
            "number_of_trades": int(rng.integers(0, 45)),
            "na": "0",
            "feed_id": 1,
            "loaded_at": TIMES[i].normalize() + pd.Timedelta(days=1, minutes=5),
        }


def raw_bars(rng) -> list[dict]:
    indices = np.arange(len(TIMES))
    leader_prices = _random_walk(rng, 90_000, 64)
    late_prices = _random_walk(rng, 300, 0.25)
    late_prices[700] = 0
    pegged_prices = 1 + rng.choice([0, 1, -1], len(TIMES), p=[0.96, 0.02, 0.02]) / 256
    rows = [
        *_bars(rng, FIRST, leader_prices[320:], 64, np.delete(indices, 333)),
        *_bars(
            rng,
            SECOND,
            _random_walk(rng, 2_000, 0.5),
            0.5,
            np.delete(indices, [333, 400]),
        ),
        *_bars(
            rng,
            FOLLOWER,
            leader_prices / 128,
            0.5,
            np.delete(indices, [333, *range(520, 545)]),
        ),
        *_bars(rng, LATE, late_prices, 0.25, indices[450:960]),
        *_bars(rng, PEGGED, pegged_prices, 0, np.delete(indices, 333)),
        *_bars(rng, SHORT, _random_walk(rng, 50, 0.125), 0.125, indices[-25:]),
        *_bars(rng, CROSS, _random_walk(rng, 9, 1 / 64), 1 / 64, indices[300:420]),
    ]

    def sample_rows(count):
        return [
            rows[position] for position in rng.choice(len(rows), count, replace=False)
        ]

    revision = {
        "feed_id": 2,
        "volume": " +2.5e1 ",
        "loaded_at": pd.Timestamp("2022-06-03"),
    }
    rows += sample_rows(40) + [row | revision for row in sample_rows(12)]
    rows += [
        row | {"open_price": row["close_price"], "feed_id": 0}
        for row in sample_rows(12)
    ]
    for row, text in zip(sample_rows(11), MALFORMED_NUMBERS):
        rows.append(row | {"open_price": text, "feed_id": 3})
    for row, text in zip(sample_rows(11), MALFORMED_NUMBERS):
        row.update(close_price=text, number_of_trades=None, close_time=None)
    for row in sample_rows(4):
        row.update(
            high_price=row["low_price"],
            low_price=row["high_price"],
            number_of_trades=None,
        )
    overrides = [
        {"coin": None},
        {"open_time": None},
        {"coin": SECOND.lower()},
        {"coin": f"{SECOND} "},
        {"coin": "MUTEUSDT", "open_price": "n/a"},
        {"coin": LATE, "open_price": None},
        {"open_time": pd.Timestamp("2022-03-31 11:30").value // 1_000_000},
    ]
    return rows + [rows[5] | override for override in overrides]


def trade_ticks(rng) -> list[dict]:
    rows = []
    for coin, count in ((FIRST, 700), (SECOND, 90), (SHORT, 5)):
        prices = 500 + np.cumsum(rng.integers(-2, 3, count)) / 4
        for price, offset_seconds in zip(prices, np.sort(rng.integers(0, 900, count))):
            traded_at = pd.Timestamp("2022-06-03 23:52") + pd.Timedelta(
                seconds=offset_seconds
            )
            quantity = rng.choice(
                [1.0, 2.5, 7.0, np.inf, None], p=[0.4, 0.3, 0.26, 0.02, 0.02]
            )
            rows.append(
                dict(coin=coin, traded_at=traded_at, price=price, quantity=quantity)
            )
    for row, trade_id in zip(rows, rng.permutation(len(rows))):
        row["trade_id"] = trade_id
    rows[40]["price"], rows[41]["price"] = None, np.nan
    return rows + rows[::25]


def _make_tree(rng) -> list[dict]:
    thresholds = {
        "rsi": 50,
        "ret_5": 0,
        "bbp_2": 0.5,
        "volume": 25,
        "trades_diff_1": 0,
        "adx": 30,
    }
    n_splits = int(rng.integers(0, 12))
    features = rng.choice(list(thresholds), n_splits)
    splits = [
        dict(
            feature=name,
            threshold=thresholds[name] + 0.0007,
            left_node=left,
            right_node=left + 1,
        )
        for left, name in zip(range(1, 2 * n_splits, 2), features)
    ]
    return splits + [
        {"leaf_size": int(size)} for size in rng.integers(1, 40, n_splits + 1)
    ]


def _make_classifiers(rng) -> list[dict]:
    inputs = {
        (FIRST, 5): [
            (FIRST, name) for name in (*FEATURE_COLUMNS[3:6], "class_5", "outlier")
        ],
        (FIRST, 60): [(FIRST, "rsi"), (SECOND, "bbp_1"), (LATE, "volume")],
        (FOLLOWER, 5): [(FIRST, "ret_10"), (SECOND, "beta_avg")],
        (SECOND, 5): [(SECOND, "rsi"), ("GONEUSDT", "rsi")],
        (SECOND, 10): [(SECOND, "moon_phase")],
        ("GONEUSDT", 5): [(FIRST, "rsi")],
    }
    return [
        {
            "coin": coin,
            "horizon": horizon,
            "class_no": class_no,
            "intercept": rng.normal() / 10,
            "terms": [
                dict(source_coin=c, feature=f, weight=rng.normal()) for c, f in terms
            ],
        }
        for (coin, horizon), terms in inputs.items()
        for class_no in (3, 1, 2)
    ]


def _make_validation_scores(rng) -> list[dict]:
    rows = [
        {
            "coin": coin,
            "horizon": 5,
            "model_name": name,
            "fold": fold,
            "row_no": row_no,
            "target_class": 1 if fold == 3 else int(rng.integers(1, 4)),
            "scores": list(rng.integers(-2, 3, 4) * rng.choice([0.25, -0.25])),
        }
        for coin in (FIRST, PEGGED)
        for name in ("lr", "lda", "nb", "ada", "gbt", "ridge")
        for fold in (1, 2, 3)
        for row_no in range(12)
    ]
    rows[3]["target_class"], rows[20]["scores"] = None, None
    return rows + rows[::17]


def _make_csv_lines() -> list[str]:
    return [
        "time,sentiment,funding_rate,volume,note",
        '2022-05-01 00:00:00,41.5,-1e-4,1200,"calm, then ""busy"""',
        "2022-05-01 00:00:00,NaN,n/a,0, Größe 静 ",
        "2022-05-02 00:00:00, 7 ,,Infinity,",
        '"2022-05-03 00:00:00",1,2,3,""',
        "",
        "2022-05-45 00:00:00,1,2,3,no such day",
        "2022-05-04 00:00:00,1,2,3,one field,too many",
        "2022-05-05 00:00:00,1,2,3",
        "2022-05-06,1,2,3,no time of day",
    ]


def write_market(folder):
    """Write all input tables to ``folder``, each with its rows shuffled."""
    rng = np.random.default_rng(7)
    model_coins = (FIRST, SECOND, FOLLOWER, LATE, "GONEUSDT")
    tables = {
        "raw_bars": raw_bars(rng),
        "trade_ticks": trade_ticks(rng),
        "supplied_signals": [
            (
                run,
                coin,
                [*TIMES, None][position],
                [0, 1, 1, None][position * run % 7 % 4],
            )
            for run, coin in (
                (1, FIRST),
                (1, LATE),
                (2, LATE),
                (3, CROSS),
                (3, "GONEUSDT"),
            )
            for position in [*range(400, 720, 3), 700, len(TIMES)]
        ]
        + [(1, FIRST, TIMES[403], 1), (1, FIRST, TIMES[403], 0)],
        "validation_scores": _make_validation_scores(rng),
        "watchlists": [(1, coin) for coin in (*model_coins, PEGGED, SHORT, CROSS, None)]
        + [(2, FIRST), (2, FOLLOWER), (2, FOLLOWER), (3, "GONEUSDT")],
        "coin_pairs": [
            ANCHORS,
            ANCHORS,
            (SECOND, FIRST),
            (None, FIRST),
            (SECOND, SECOND),
        ]
        + [(FIRST, coin) for coin in (FOLLOWER, LATE, PEGGED, SHORT, CROSS)]
        + [(LATE, SHORT)],
        "stored_centres": [
            (coin, period, list(np.array(centres) * period**0.5 / 1000))
            for coin, centres in zip(
                model_coins, ([2, -2, 0.1], [1.1, -1], [3, 0, -3, 0], [2, -3], [1])
            )
            for period in (1, 5, 10, 60, 180)
            if (coin, period) != (SECOND, 10)
        ],
        "stored_trees": [
            (coin, tree_id, _make_tree(rng))
            for coin in model_coins
            for tree_id in range(4)
        ],
        "stored_classifiers": _make_classifiers(rng),
        "market_csv": list(enumerate(_make_csv_lines())),
        "strategies": [
            ("latched", "bbp_2 < 0.1 and RSI < 45", "bbp_2 > 0.6"),
            ("trend's ${edge}", "mean_10 > mean_60", None),
            ("zero_divisor", "volume_diff_5 / volume > 0.6173", "  "),
            ("before_listing", "price IS NULL OR price >= 0", "price < 0"),
            ("unfinished", "price > (mid +", None),
            ("unknown_exit", "rsi < 30", "moon_phase > 0.5"),
            ("no_entry", None, None),
        ],
        "indicator_requests": [
            (1, "SMA", "close", 200, None),
            (2, "EMA", "close", None, None),
            (3, "EMA", "close", 30, 99),
            (4, "MA", "high", 47, 2),
            (5, "MA", "low", 1, 7),
            (6, "MA", "open", 8, 7),
            (7, "ROC", "volume", 1, None),
            (8, "MAX", "high", 100_000, None),
            (9, "MIN", "low", 75, None),
            (10, "CMO", "open", 7, None),
            (11, "SMA", "close", 1, None),
            (12, "EMA", "close", 100_001, None),
            (13, "MA", "close", 10, 9),
            (14, "sma", "close", 5, None),
            (15, "RSI", None, 14, None),
            (16, None, "close", 5, None),
        ],
    }
    for name, rows in tables.items():
        write_rows(
            name,
            [rows[n] for n in rng.permutation(len(rows))],
            table_path(folder, name),
        )
    return folder


def write_rows(table: str, rows: list, path) -> None:
    """Write dicts or tuples to a single Parquet file using the input table's declared schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)
