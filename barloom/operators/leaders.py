"""Lead-lag detection between coins and selection of feature sources for each coin's models."""

import logging
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.text import string_array_literal
from barloom.operators.arrays import to_float_array, sort_table, lists
from barloom.operators.columns import aggregate, union_all, with_columns
from barloom.operators.correlation import lagged_correlations, round_lags
from barloom.operators.joins import skew_join
from barloom.operators.pairs import PAIR_KEY
from barloom.operators.panel import ANCHORS, Panel
from barloom.operators.ranking import get_top_rows
from barloom.session import (
    broadcast_if_small,
    materialize,
    save_state,
    get_num_partitions,
)

logger = logging.getLogger(__name__)

# Ten evenly spaced lags of up to two days of minute bars in either direction.
LEAD_LAGS = tuple(np.linspace(-2880, 2880, 10).tolist())
STRONG_CORRELATION = 0.5
CORRELATION_TIE_TOLERANCE = 1e-9

# The leader search indexes downsampled price curves. Initially, each coin probes SEED_PROBES index
# cells per lag and is correlated exactly with SEED_PARTNERS of the candidates found there.
CURVE_POINTS, SKETCH_POINTS = 128, 24
SEED_PROBES, SEED_PARTNERS = 8, 24

# Number of coins whose leaders are found exhaustively, as ground truth for measuring recall.
AUDIT_SAMPLE_SIZE = 24


def lead_lag_edges(
    panel: Panel,
    pairs: DataFrame,
    period_filter: str = "true",
    lags: Sequence[float] = LEAD_LAGS,
) -> DataFrame:
    """Return :func:`best_lags` for each pair, using rows whose ``ts`` matches ``period_filter``."""
    return best_lags(lagged_correlations(panel, pairs, lags, period_filter))


def best_lags(correlations: DataFrame) -> DataFrame:
    """Return the ``leader``, ``follower``, ``lag`` and ``corr`` at each pair's best lag.

    The best lag has the largest signed correlation, with ties broken by the lowest lag. Pairs whose
    best lag is 0 or whose correlation is undefined produce no edge.
    """
    with_peak = with_columns(
        correlations, {"peak": "max(corr) OVER (PARTITION BY coin_a, coin_b)"}
    )
    best = aggregate(
        with_peak.where(f"corr >= peak - {CORRELATION_TIE_TOLERANCE}"),
        PAIR_KEY,
        {"lag": "min(lag)", "corr": "min_by(corr, lag)"},
    )
    return best.where("lag != 0").selectExpr(
        "IF(lag < 0, coin_a, coin_b) AS leader",
        "IF(lag < 0, coin_b, coin_a) AS follower",
        "abs(lag) AS lag",
        "corr",
    )


def feature_sources(
    symbols: DataFrame,
    edges: DataFrame,
    anchors: Sequence[str] = ANCHORS,
    threshold: float = STRONG_CORRELATION,
) -> DataFrame:
    """Return each coin's ``source`` coins and their ``role``: self, anchor or strong leader."""
    anchor_array = string_array_literal(anchors)
    default_sources = symbols.selectExpr(
        "symbol", f"explode(concat(array(symbol), {anchor_array})) AS source"
    )
    leaders = edges.where(f"abs(corr) > {threshold}").selectExpr(
        "follower AS symbol", "leader AS source", "lag", "corr"
    )
    sources = aggregate(
        union_all(
            [
                default_sources.join(symbols.toDF("source"), "source", "left_semi"),
                leaders,
            ]
        ),
        ["symbol", "source"],
        {"lag": "max(lag)", "corr": "max(corr)"},
    )
    role_expr = (
        "CASE WHEN source = symbol THEN 'self'"
        f" WHEN array_contains({anchor_array}, source) THEN 'anchor' ELSE 'leader' END AS role"
    )
    return sources.selectExpr("symbol", "source", role_expr, "lag", "corr")


def with_overlap_count(
    sources: DataFrame, panel: Panel, period_filter: str = "true"
) -> DataFrame:
    """Add ``n_shared``, the count of timestamps in the period where both coins have a price."""
    sources = materialize(sources)
    pairs = sources.select("symbol", "source").toDF(*PAIR_KEY)
    correlations = lagged_correlations(panel, pairs, [0], period_filter)
    counts = correlations.select(*PAIR_KEY, "n_rows").toDF(
        "symbol", "source", "n_shared"
    )
    return sources.join(counts, ["symbol", "source"])


def search_leaders(
    panel: Panel,
    period_filter: str = "true",
    top_k: int = 5,
    seed_partners: int = SEED_PARTNERS,
    target_recall: float = 0.97,
) -> DataFrame:
    """Find each coin's ``top_k`` leaders market-wide by approximate nearest-neighbour search.

    Downsampled price curves are assigned to cells by their nearest sampled centroid. Each coin
    probes the cells nearest to its ``late`` sketch and is correlated exactly with the best
    candidates there, so all returned edges are exact. The probe and candidate counts double until
    the candidates alone reach ``target_recall`` on the true top edges of an audit sample. For n
    coins, this takes O(n) exact correlations and O(n^1.5) sketch comparisons.
    """

    def get_top_edges(edges: DataFrame) -> DataFrame:
        strong_edges = edges.where(f"corr > {STRONG_CORRELATION}")
        return get_top_rows(strong_edges, ["follower"], "corr DESC, leader", top_k)

    sketches = save_state(_build_sketches(panel, period_filter))
    num_coins = sketches.count()
    num_cells = math.ceil(2 * math.sqrt(num_coins))
    sample = sketches.orderBy(F.xxhash64("symbol"), "symbol").take(
        max(num_cells, AUDIT_SAMPLE_SIZE)
    )
    centroids = np.array([coin.early for coin in sample[:num_cells]])
    audit_symbols = string_array_literal(
        coin.symbol for coin in sample[:AUDIT_SAMPLE_SIZE]
    )
    evaluated_pairs = save_state(
        _canonical_pairs(sketches.selectExpr("symbol", f"explode({audit_symbols})"))
    )
    edges = save_state(lead_lag_edges(panel, evaluated_pairs, period_filter))
    ground_truth = get_top_edges(
        edges.where(f"array_contains({audit_symbols}, follower)")
    )
    ground_truth = save_state(
        _canonical_pairs(ground_truth.select("leader", "follower"))
    )

    max_misses = (1 - target_recall) * ground_truth.count()
    scale = 1
    should_search = num_coins > AUDIT_SAMPLE_SIZE
    while should_search:
        candidates = _generate_candidate_pairs(
            sketches, centroids, scale * SEED_PROBES, scale * seed_partners
        )
        candidates = save_state(candidates)
        new_pairs = save_state(
            candidates.join(evaluated_pairs, list(PAIR_KEY), "left_anti")
        )
        evaluated_pairs = evaluated_pairs.unionByName(new_pairs)
        edges = edges.unionByName(
            save_state(lead_lag_edges(panel, new_pairs, period_filter))
        )
        should_search = (
            ground_truth.join(candidates, list(PAIR_KEY), "left_anti").count()
            > max_misses
        )
        scale *= 2
    logger.info(
        "the leader search measured %d pairs of %d coins",
        evaluated_pairs.count(),
        num_coins,
    )
    return get_top_edges(edges).select("follower", "leader", "lag", "corr", "place")


def _canonical_pairs(pairs: DataFrame) -> DataFrame:
    non_self_pairs = pairs.toDF("a", "b").where("a != b")
    return non_self_pairs.selectExpr(
        "least(a, b) AS coin_a", "greatest(a, b) AS coin_b"
    ).distinct()


def _build_sketches(panel: Panel, period_filter: str) -> DataFrame:
    """Build two downsampled price curves per coin and lag.

    ``late`` omits the first ``lag`` rows and ``early`` omits the last. Both are centred and
    L2-normalised, so the dot product of one coin's ``late`` and another's ``early`` estimates their
    correlation with the second coin leading.
    """
    range_exprs = ("nvl(min(row_no), 0)", "greatest(count(*), 1)")
    first_row, num_rows = (
        panel.axis.where(period_filter).selectExpr(*range_exprs).first()
    )
    lags = np.array(
        [lag for lag in round_lags(map(abs, LEAD_LAGS)) if lag < num_rows] or [0]
    )[:, None]
    positions = (
        first_row + (num_rows - lags) * (np.arange(SKETCH_POINTS) + 0.5) / SKETCH_POINTS
    )

    def build_sketch(curve: pa.Table) -> pa.Table:
        curve, vectors = sort_table(curve, ["point"]), {}
        for side, shift in (("late", lags), ("early", 0)):
            values = np.interp(
                positions + shift,
                to_float_array(curve["row_no"]),
                to_float_array(curve["price"]),
            )
            values -= values.mean(axis=1, keepdims=True)
            norms = np.linalg.norm(values, axis=1, keepdims=True)
            vectors[side] = [(values / np.where(norms > 0, norms, 1)).tolist()]
        return pa.table({"symbol": curve["symbol"][:1], **vectors})

    point_column = {"point": f"(row_no - {first_row}) * {CURVE_POINTS} div {num_rows}"}
    prices = with_columns(panel.prices().where(period_filter), point_column)
    first_row_exprs = {"row_no": "min(row_no)", "price": "min_by(price, row_no)"}
    schema = "symbol string, late array<array<double>>, early array<array<double>>"
    curves = aggregate(prices, ["symbol", "point"], first_row_exprs)
    return curves.groupBy("symbol").applyInArrow(build_sketch, schema)


def _generate_candidate_pairs(
    sketches: DataFrame, centroids: np.ndarray, num_probes: int, num_candidates: int
) -> DataFrame:
    """Pair each coin with the highest-scoring candidate leaders in the cells it probes."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {"symbol": batch["symbol"]}
            for side, num_nearest in (("late", num_probes), ("early", 1)):
                similarity = np.einsum(
                    "nlp,clp->nlc", np.array(batch[side].to_pylist()), centroids
                )
                nearest = np.argsort(-similarity, axis=2, kind="stable")[
                    :, :, :num_nearest
                ]
                cell_ids = (
                    nearest + len(centroids) * np.arange(nearest.shape[1])[:, None]
                )
                columns[side] = lists(cell_ids.reshape(len(batch), -1))
            yield pa.record_batch(columns)

    def estimate_correlation(lagging: str, leading: str) -> str:
        dot_product = (
            "aggregate(zip_with(a, b, (x, y) -> x * y), 0D, (sum, one) -> sum + one)"
        )
        return f"array_max(zip_with({lagging}_late, {leading}_early, (a, b) -> {dot_product}))"

    assignments = sketches.mapInArrow(
        assign_cells, "symbol string, late array<bigint>, early array<bigint>"
    )
    follower_cells = assignments.selectExpr(
        "symbol AS follower", "explode(late) AS cell"
    )
    leader_cells = assignments.selectExpr("symbol AS leader", "explode(early) AS cell")
    candidates = skew_join(
        follower_cells, leader_cells, "cell", spread="follower"
    ).where("leader != follower")
    candidates = (
        candidates.drop("cell")
        .repartition(get_num_partitions(candidates.sparkSession), "follower")
        .distinct()
    )
    num_points = sketches.count() * 2 * SKETCH_POINTS
    for role in ("leader", "follower"):
        curves = sketches.toDF(role, f"{role}_late", f"{role}_early")
        candidates = candidates.join(broadcast_if_small(curves, num_points), role)
    corr_exprs = {
        "forth": estimate_correlation("follower", "leader"),
        "back": estimate_correlation("leader", "follower"),
    }
    # Penalise pairs that correlate better in reverse, as an edge in this direction is unlikely.
    score_column = {"promise": "round(forth - 3 * greatest(back - forth, 0), 6)"}
    scored = with_columns(with_columns(candidates, corr_exprs), score_column)
    top_candidates = get_top_rows(
        scored, ["follower"], "promise DESC, leader", num_candidates
    )
    return _canonical_pairs(top_candidates.select("leader", "follower"))
