"""Correlation, lead-lag and phase synchrony queries for coin pairs."""

from pyspark.sql import DataFrame, SparkSession

from barloom.indicators.statistics import beta, correlation
from barloom.models.splits import Splits
from barloom.operators.bars import build_bar_series
from barloom.operators.correlation import lagged_correlations
from barloom.operators.leaders import (
    feature_sources,
    search_leaders,
    with_overlap_count,
)
from barloom.operators.pairs import listed_pairs, build_pair_series
from barloom.operators.panel import Panel
from barloom.operators.spectral import filter_series, synchrony
from barloom.operators.warping import warp_pairs
from barloom.plans.features import build_training_edges, write_lead_lag_graph
from barloom.queries.inputs import read_prices
from barloom.session import new_run_dir
from barloom.sources.tables import read_table

PROFILE_LAGS = range(-2880, 2881, 64)


def _read_panel_and_pairs(
    spark: SparkSession, data_dir: str
) -> tuple[Panel, DataFrame]:
    panel = read_prices(spark, data_dir)
    return panel, listed_pairs(panel, read_table(spark, data_dir, "coin_pairs"))


def lead_lag_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the lead-lag graph of each watchlist, with lags measured in rows."""
    raw, watchlists = (
        read_table(spark, data_dir, name) for name in ("raw_bars", "watchlists")
    )
    return write_lead_lag_graph(raw, watchlists, new_run_dir(spark, "edges"))


def leader_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's feature source coins and the number of overlapping training rows."""
    panel = read_prices(spark, data_dir)
    edges = build_training_edges(panel, read_table(spark, data_dir, "watchlists"))
    sources = feature_sources(panel.symbols, edges)
    return with_overlap_count(sources, panel, Splits.ending(panel.last_ts).in_train)


def approx_leader_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each coin's top five leaders across the market without an all-pairs comparison."""
    panel = read_prices(spark, data_dir)
    return search_leaders(panel, Splits.ending(panel.last_ts).in_train)


def lag_correlation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listed pair's price cross-correlation at leads and lags of up to two days."""
    return lagged_correlations(*_read_panel_and_pairs(spark, data_dir), PROFILE_LAGS)


def pair_beta_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listed pair's rolling beta and correlation where both coins have a price."""
    panel, pairs = _read_panel_and_pairs(spark, data_dir)
    pair_series = build_pair_series(panel.prices(), pairs, panel.length)
    pair_stats = pair_series.add(
        beta("price_a", "price_b"), correlation("price_a", "price_b")
    )
    return pair_stats.table("beta", "correl")


def daily_time_warp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each listed pair's intraday prices per day using dynamic time warping (DTW)."""
    return warp_pairs(*_read_panel_and_pairs(spark, data_dir))


def phase_synchrony(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-minute phase synchrony of each listed pair's intraday cycles."""
    return synchrony(*_read_panel_and_pairs(spark, data_dir))


def frequency_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each coin's price into low-, mid- and high-frequency bands with zero-phase filters."""
    bars = build_bar_series(read_table(spark, data_dir, "raw_bars"), "open IS NOT NULL")
    return filter_series(bars.select("open AS price"), "price")
