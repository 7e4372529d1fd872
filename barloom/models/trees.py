"""Histogram-based decision trees and forests, trained for all samples at once.

Features are binned once, to one byte per value. During training, a tree's ``splits`` are pairs of
a feature index and the last bin that goes left, stored in level order.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from barloom.models.samples import (
    BLOCK,
    Learner,
    LocalSample,
    DistributedSamples,
    chunk_slices,
)

BINS = 32

# Upper bin edges for a scaled feature. Bins are narrow near the mean and wide in the tails.
_UNIFORM_GRID = np.linspace(-1, 1, BINS + 1)[1:-1]
BIN_EDGES = np.append(_UNIFORM_GRID / (1 - np.abs(_UNIFORM_GRID)), np.inf)

# Poisson(1) CDF: the probability that a bootstrap sample contains a row at most 0, 1, 2, ... times.
POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(16)])

GROWN_TREE_TYPE = "struct<splits array<array<int>>, leaves array<array<double>>>"


def bin_inputs(x: np.ndarray) -> np.ndarray:
    """Return the bin indices of preprocessed features, with shape (features, rows)."""
    bins = np.empty(x.shape[::-1], np.uint8)
    for chunk in chunk_slices(len(x)):
        bins[:, chunk] = sum((x[chunk] > edge).view(np.uint8) for edge in BIN_EDGES).T
    return bins


def bin_samples(samples: DistributedSamples) -> DistributedSamples:
    """Replace ``x`` with feature-major ``bins`` and cache the result for all passes."""

    def bin_block(x: np.ndarray, labels: np.ndarray, lots: np.ndarray) -> list[dict]:
        return [{"bins": bin_inputs(x), "labels": labels, "lots": lots}]

    binned_df = samples.per_block(
        samples.moments, bin_block, "bins binary, labels binary, lots binary"
    )
    return replace(
        samples, blocks=samples.scratch.cache(samples.scratch.keep(binned_df, by=BLOCK))
    )


def find_node_indices(bins: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Return each row's node index in the level below ``splits``, which must hold full levels."""
    return (
        _traverse_tree(bins, *splits.T.tolist())
        if len(splits)
        else np.zeros(bins.shape[1], np.intp)
    )


def _traverse_tree(
    inputs: np.ndarray, feature_ids: list[int], thresholds: list[float]
) -> np.ndarray:
    """Return each row's leaf index.

    Each split compares one contiguous feature array, which is cheaper than a per-row lookup.
    """
    node = np.zeros(inputs.shape[1], np.min_scalar_type(len(feature_ids)))
    for level in range(len(feature_ids).bit_length()):
        goes_right = np.zeros(len(node), bool)
        for node_id, split_id in enumerate(range(2**level - 1, 2 ** (level + 1) - 1)):
            goes_right |= (node == node_id) & (
                inputs[feature_ids[split_id]] > thresholds[split_id]
            )
        node = 2 * node + goes_right
    return node.astype(np.intp)


def left_right_sums(histograms: np.ndarray) -> np.ndarray:
    """Return the left (inclusive) and right histogram sums for a split at each bin."""
    left_sums = np.cumsum(histograms, axis=-1)
    return np.stack([left_sums, left_sums[..., -1:] - left_sums])


def best_splits(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first top-scoring (feature, bin) on the last two axes, within rounding error."""
    flat_scores = scores.reshape(*scores.shape[:-2], -1)
    is_best = flat_scores >= flat_scores.max(axis=-1, keepdims=True) * (1 - 1e-9)
    return np.divmod(is_best.argmax(axis=-1), BINS)


def to_parameters_df(models: DataFrame, link: str, intercept: str = "0D") -> DataFrame:
    """Convert fitted ``trees`` to model parameters.

    ``intercept`` is a SQL expression over a class's row count ``n``.
    """
    edges_sql = f"array({', '.join(f'double({str(edge)!r})' for edge in BIN_EDGES)})"
    tree_sql = f"""struct(
        transform(tree.splits, split -> split[0]) AS slots,
        transform(tree.splits, split -> {edges_sql}[split[1]]) AS thresholds,
        tree.leaves
    )"""
    return models.selectExpr(
        *(
            "sample",
            f"'{link}' AS link",
            f"transform(counts, n -> {intercept}) AS intercepts",
        ),
        f"transform(trees, tree -> {tree_sql}) AS trees",
    )


def to_parameters_dict(trees: list[dict], link: str, intercepts: np.ndarray) -> dict:
    """Convert the fitted trees of a single sample to model parameters."""
    tree_arrays = ((np.transpose(tree["splits"]), tree["leaves"]) for tree in trees)
    tree_params = [
        {"slots": feature_ids, "thresholds": BIN_EDGES[split_bins], "leaves": leaves}
        for (feature_ids, split_bins), leaves in tree_arrays
    ]
    return {"link": link, "intercepts": intercepts, "trees": tree_params}


def leaf_sums(x: np.ndarray, trees: dict) -> np.ndarray:
    """Sum the leaf values across a model's trees for each row of preprocessed features."""
    inputs = np.ascontiguousarray(x.T)
    per_tree = zip(
        trees["leaves"], trees["slots"].tolist(), trees["thresholds"].tolist()
    )
    return sum(
        leaves.take(_traverse_tree(inputs, *splits), axis=0)
        for leaves, *splits in per_tree
    )


@dataclass(frozen=True)
class DecisionTree(Learner):
    """A decision tree that splits each node to minimize Gini impurity.

    Training takes one pass per level. A class's score is its fraction of the rows in the leaf.
    """

    depth: int = 5

    def __post_init__(self):
        if not 1 <= self.depth <= 10:
            raise ValueError("the depth runs from 1 to 10")

    def fit(self, samples: DistributedSamples) -> DataFrame:
        samples = bin_samples(samples)
        dtype = f"array<{GROWN_TREE_TYPE}>"
        empty_trees = f"CAST(array_repeat(struct(array(), array()), {self._size}) AS {dtype}) AS trees"
        models = samples.moments.selectExpr(
            "sample",
            "blocks",
            "counts",
            "size(counts) AS classes",
            "size(means[0]) AS width",
            empty_trees,
        )
        grow_level = partial(
            samples.solve,
            share=self._class_histograms,
            step=self._deepen,
            fields=f"trees {dtype}",
        )
        for _ in range(self.depth):
            models = samples.advance(models, grow_level)
        return to_parameters_df(models, "shares")

    def fit_one(self, sample: LocalSample) -> dict:
        bins = bin_inputs(sample.x)
        n_classes = len(sample.counts)
        trees = {"splits": np.empty((self._size, 0, 2), int)}
        for _ in range(self.depth):
            totals = self._class_histograms(
                bins, sample.labels, sample.lots, n_classes, trees
            )
            grown_trees = self._deepen(totals, n_classes, len(bins), trees)["trees"]
            trees = {"splits": np.array([tree["splits"] for tree in grown_trees])}
        return to_parameters_dict(grown_trees, "shares", np.zeros(n_classes))

    @property
    def _size(self) -> int:
        return 1

    def _offered(self, n_nodes: int, n_features: int) -> np.ndarray:
        """Return the candidate features for each tree and node of a level."""
        return np.broadcast_to(np.arange(n_features), (1, n_nodes, n_features))

    def _draws(self, row_hashes: np.ndarray, tree_id: int) -> np.ndarray:
        """Return each row's sample weight for a tree."""
        return np.ones(len(row_hashes))

    def _tried(self, is_valid: np.ndarray, tree_id: int) -> np.ndarray:
        """Return a mask of the valid splits to evaluate, by node, candidate feature and bin."""
        return is_valid

    def _class_histograms(
        self,
        bins: np.ndarray,
        labels: np.ndarray,
        lots: np.ndarray,
        classes: int,
        trees: dict,
    ) -> np.ndarray:
        """Return weighted row counts by tree, class, node, candidate feature and bin."""
        n_nodes = trees["splits"].shape[1] + 1
        rows = np.arange(len(labels))
        histograms = []
        for tree_id, candidates in enumerate(self._offered(n_nodes, len(bins))):
            node, weights = find_node_indices(
                bins, trees["splits"][tree_id]
            ), self._draws(lots, tree_id)
            offsets = (labels * n_nodes + node) * BINS
            row_bins = (
                bins.take(starts.take(node) + rows)
                for starts in candidates.T * len(rows)
            )
            counts = [
                np.bincount(offsets + b, weights, classes * n_nodes * BINS)
                for b in row_bins
            ]
            histograms.append(
                np.reshape(counts, (len(counts), -1, BINS)).swapaxes(0, 1).ravel()
            )
        return np.concatenate(histograms)

    def _deepen(
        self, totals: np.ndarray, classes: int, width: int, trees: dict
    ) -> dict:
        """Split every leaf. A leaf with no valid split sends all its rows to the left child."""
        nodes = np.arange(trees["splits"].shape[1] + 1)
        grown_trees = []
        histograms = totals.reshape(self._size, classes, len(nodes), -1, BINS)
        candidates = self._offered(len(nodes), width)
        for tree_id, (hist, features, prev_splits) in enumerate(
            zip(histograms, candidates, trees["splits"])
        ):
            child_counts = left_right_sums(hist)
            child_sizes = child_counts.sum(axis=1, keepdims=True)
            probs = child_counts / np.maximum(child_sizes, 1)
            is_candidate = self._tried((child_sizes > 0).all(axis=(0, 1)), tree_id)
            is_allowed = is_candidate | (np.arange(BINS) == BINS - 1)
            best_idx, best_bin = best_splits(
                (probs * child_counts).sum(axis=(0, 1)) * is_allowed
            )
            leaves = (
                probs[:, :, nodes, best_idx, best_bin]
                .transpose(2, 0, 1)
                .reshape(-1, classes)
            )
            splits = [
                *prev_splits,
                *np.column_stack([features[nodes, best_idx], best_bin]),
            ]
            grown_trees.append({"splits": splits, "leaves": leaves})
        return {"trees": grown_trees}


@dataclass(frozen=True)
class RandomForest(DecisionTree):
    """Bootstrapped trees that consider sqrt(n_features) features per node (Breiman, 2001).

    All trees are trained in the same passes. A row's bootstrap weights are derived from its
    timestamp, so they do not depend on which block it is in.
    """

    depth: int = 3
    trees: int = 100
    seed: int = 1

    @property
    def _size(self) -> int:
        return self.trees

    def _offered(self, n_nodes: int, n_features: int) -> np.ndarray:
        random_keys = np.random.default_rng([self.seed, n_nodes]).random(
            (self.trees, n_nodes, n_features)
        )
        return np.sort(random_keys.argsort()[..., : math.ceil(math.sqrt(n_features))])

    def _draws(self, row_hashes: np.ndarray, tree_id: int) -> np.ndarray:
        multiplier = (
            np.random.default_rng([self.seed, 0, tree_id]).integers(
                1 << 64, dtype=np.uint64
            )
            | 1
        )
        return np.searchsorted(
            POISSON_CDF, row_hashes.view(np.uint64) * multiplier / 2.0**64
        )


@dataclass(frozen=True)
class ExtraTrees(RandomForest):
    """Trees fitted on all rows with one random split per candidate feature (Geurts et al., 2006)."""

    depth: int = 4

    def _draws(self, row_hashes: np.ndarray, tree_id: int) -> np.ndarray:
        return np.ones(len(row_hashes))

    def _tried(self, is_valid: np.ndarray, tree_id: int) -> np.ndarray:
        random_keys = np.random.default_rng(
            [self.seed, len(is_valid), tree_id, 1]
        ).random(is_valid.shape)
        return is_valid & (
            random_keys == (random_keys * is_valid).max(axis=-1, keepdims=True)
        )
