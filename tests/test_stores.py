"""Tests for table storage: overwrite semantics on rerun and error reporting."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest
from barloom.functions.times import epoch_millis
from barloom.plans.refresh import refresh_indicator_table, write_indicator_table
from barloom.sources import components
from barloom.sources.components import Components, save_components
from barloom.sources.market_csv import parse_market_csv, read_csv_lines
from barloom.sources.storage import (
    Manifest,
    publish,
    get_or_create_snapshot,
    read_latest,
    write_table,
)
from barloom.sources.strategies import load_strategies, save_strategies, with_validity
from barloom.sources.tables import SCHEMAS, read_source
from barloom.trading.rules import Strategy, collect_valid_strategies
from tests.market import write_rows
from tests.tables import overwrite


def make_raw_bar(coin, open_time, price, loaded_at=datetime(2022, 4, 1)):
    prices = dict.fromkeys(
        ["open_price", "high_price", "low_price", "close_price"], price
    )
    open_time_ms = open_time and epoch_millis(open_time)
    return dict(
        coin=coin,
        open_time=open_time_ms,
        volume="1",
        feed_id=1,
        loaded_at=loaded_at,
        **prices
    )


@pytest.fixture
def raw_table(spark, tmp_path_factory):
    def build_table(rows):
        path = str(tmp_path_factory.mktemp("raw") / "bars.parquet")
        write_rows("raw_bars", rows, path)
        return read_source(spark, "raw_bars", path)

    return build_table


def test_manifest_persists_commits_and_rejects_stale_writer(spark, tmp_path):
    manifest = Manifest(spark, str(tmp_path))
    for commit_count in range(20):
        assert manifest.read().get("commits", 0) == commit_count
        with manifest.changing() as content:
            content["commits"] = commit_count + 1
    with pytest.raises(
        FileExistsError
    ), manifest.changing() as stale, manifest.changing() as committed:
        stale["commits"], committed["commits"] = -1, 21
    assert manifest.read() == {"commits": 21}


def test_concurrent_writers_do_not_lose_updates(spark, tmp_path):
    manifest = Manifest(spark, str(tmp_path))

    def append_writer_id(writer_id):
        manifest.update(
            lambda content: content.setdefault("writers", []).append(writer_id)
        )

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(append_writer_id, range(24)))
    assert sorted(manifest.read()["writers"]) == list(range(24))


def make_centres(spark, coins, centre):
    rows = [(coin, period, [centre]) for coin in coins for period in (1, 5)]
    return spark.createDataFrame(
        rows, "symbol string, period int, centres array<double>"
    )


def test_interrupted_save_leaves_components_unchanged(spark, tmp_path, monkeypatch):
    def raise_interrupted(*args):
        raise InterruptedError

    save_components(str(tmp_path), centres=make_centres(spark, "AB", 1.0))
    monkeypatch.setattr(components, "publish", raise_interrupted)
    with pytest.raises(InterruptedError):
        save_components(str(tmp_path), centres=make_centres(spark, "BC", 2.0))
    loaded = Components.load(spark, str(tmp_path))
    assert sorted(loaded.centres.collect()) == make_centres(spark, "AB", 1.0).collect()


def test_corrupt_coin_partitions_are_reported_and_valid_ones_load(spark, tmp_path):
    store = tmp_path / "store"
    other_store = tmp_path / "other"
    coins = ["SOUND", "LOST", "JUNK", "SWAPPED", "ALTERED"]
    for path, centre in ((store, 1.0), (other_store, 2.0)):
        save_components(str(path), centres=make_centres(spark, coins, centre))

    next(store.glob("coin=LOST/*/part-*")).unlink()
    overwrite(store, "coin=JUNK", b"PAR1 junk PAR1")
    overwrite(
        store, "coin=SWAPPED", next(store.glob("coin=SOUND/*/part-*")).read_bytes()
    )
    overwrite(
        store,
        "coin=ALTERED",
        next(other_store.glob("coin=ALTERED/*/part-*")).read_bytes(),
    )
    loaded = Components.load(spark, str(store))
    assert (
        sorted(loaded.centres.collect())
        == make_centres(spark, ["SOUND"], 1.0).collect()
    )
    assert dict(loaded.problems.collect()) == {
        **dict.fromkeys(coins[1:4], "its components are missing or cannot be read"),
        "ALTERED": "its components are not those that were saved",
    }


def test_incomplete_snapshot_is_ignored(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_latest(spark, str(tmp_path))
    publish(spark.range(1), str(tmp_path))
    (tmp_path / "v00000002").mkdir()
    assert (
        get_or_create_snapshot(spark, str(tmp_path), lambda: spark.range(2)).count()
        == 1
    )
    publish(spark.range(3), str(tmp_path))
    assert read_latest(spark, str(tmp_path)).count() == 3


def test_empty_strategy_store_loads_as_empty_dataframe(spark, tmp_path):
    assert with_validity(load_strategies(spark, str(tmp_path))).isEmpty()


def test_rule_with_trailing_comment_round_trips(spark, tmp_path):
    strategy = Strategy("dip", "rsi < 30 -- dip")
    save_strategies(
        spark.createDataFrame([strategy], SCHEMAS["strategies"]), str(tmp_path)
    )
    assert collect_valid_strategies(load_strategies(spark, str(tmp_path))) == [strategy]


def test_parse_market_csv_separates_valid_and_rejected_rows(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(
        "time,a,b,c,d\n2022-09-11 00:00:00,1,x,3,\n1,2\n"
    )
    valid_df, rejected_df = parse_market_csv(read_csv_lines(spark, str(tmp_path)))
    assert valid_df.collect() == [(datetime(2022, 9, 11), 1.0, None, 3.0, None)]
    assert sorted(row.reason for row in rejected_df.collect()) == [
        "no valid time",
        "not five fields",
    ]


def test_read_source_applies_declared_schema_to_csv(spark, tmp_path):
    (tmp_path / "lists.csv").write_text("list_id,coin\n7,0042\n")
    df = read_source(spark, "watchlists", str(tmp_path), "csv", {"header": "true"})
    assert df.collect() == [(7, "0042")]
