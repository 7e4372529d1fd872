"""Build the feature table and the lead/lag graph for downstream jobs."""

from pyspark.sql import DataFrame

from barloom.models.splits import Splits
from barloom.operators.features import FEATURE_COLUMNS, build_features
from barloom.operators.leaders import lead_lag_edges
from barloom.operators.pairs import watchlist_pairs
from barloom.operators.panel import Panel
from barloom.operators.warping import with_anchor_warp
from barloom.sources.storage import publish


def build_feature_rows(panel: Panel, *extra_cols: str) -> DataFrame:
    """Build the standard features and the anchors' ``warp_row``; null or duplicate keys fail the job."""
    features_df = (
        build_features(panel).checked().table("row_no", *extra_cols, *FEATURE_COLUMNS)
    )
    return with_anchor_warp(features_df, panel)


def write_feature_table(raw: DataFrame, path: str) -> DataFrame:
    """Build the feature table from raw bars and publish it as a new snapshot."""
    return publish(build_feature_rows(Panel.from_raw(raw)), path)


def build_training_edges(
    panel: Panel, watchlists: DataFrame, period: str | None = None
) -> DataFrame:
    """Build lead/lag edges between coins that share a watchlist, using only the training weeks."""
    train_filter = period or Splits.ending(panel.last_ts).in_train
    return lead_lag_edges(panel, watchlist_pairs(panel, watchlists), train_filter)


def write_lead_lag_graph(raw: DataFrame, watchlists: DataFrame, path: str) -> DataFrame:
    """Build the edge table from raw bars and publish it as a new snapshot."""
    return publish(build_training_edges(Panel.of_prices(raw), watchlists), path)
