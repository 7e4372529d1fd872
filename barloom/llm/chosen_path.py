"""The Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018), on MinHash sketches.

Each tree starts with all documents at its root. Each node selects one or two of the MinHash
functions and routes its documents to one child per function and value. Two documents take the same
branch with probability equal to their Jaccard similarity, so nodes soon hold only similar ones.
With a mean branching factor of ``1 / threshold``, a pair at the threshold shares one path in
expectation.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import (
    iter_index_pairs,
    sizes_to_offsets,
    run_ids,
    concat_ranges,
    splitmix64,
    chunk_slices,
)
from barloom.llm.batches import map_groups, unpack_rows
from barloom.llm.components import union_components
from barloom.llm.tables import checkpoint_and_free_shuffles

SKETCH_SIZE = 128
LEVELS_PER_ROUND = 4
MAX_BRANCH_ROWS = 2048

# Number of subtrees created per node in each round. Pairs whose sketches underestimate their
# similarity lose shared paths at every level; forking compensates only where nodes stay oversized.
FORKS_PER_ROUND = (1, 1, 2, 2)
MAX_ROUNDS = len(FORKS_PER_ROUND)

# Splitting a node is not worthwhile once its mean similarity reaches this fraction of the threshold.
DENSITY_THRESHOLD = 0.8


def compute_minhashes(element_hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 16-bit MinHash sketch per set, given flat element hashes and the set sizes."""
    multipliers = (
        splitmix64(np.arange(SKETCH_SIZE, dtype=np.uint64)).astype(np.uint32) | 1
    )
    minhashes = np.zeros((len(sizes), SKETCH_SIZE), np.uint32)
    offsets = sizes_to_offsets(sizes)
    nonempty_rows = np.flatnonzero(sizes)
    for chunk_slice in chunk_slices(sizes[nonempty_rows], 1 << 16):
        rows = nonempty_rows[chunk_slice]
        values = element_hashes[offsets[rows[0]] : offsets[rows[-1] + 1]].astype(
            np.uint32
        )
        starts = offsets[rows] - offsets[rows[0]]
        minhashes[rows] = np.transpose(
            [np.minimum.reduceat(values * a, starts) for a in multipliers]
        )
    return splitmix64(minhashes.astype(np.uint64)).astype(np.uint16)


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest sized to find a pair with similarity ``threshold`` with probability ``recall``."""

    threshold: float
    recall: float
    capacity: int
    seed: int = 0

    def trees(self, rounds: int) -> int:
        """Return the number of trees needed to reach ``recall`` if every path runs for ``rounds``.

        All trees branch on the same sketches, so they are only conditionally independent given a
        pair's number of matching sketch values. The miss probability is averaged over that number.
        """
        match_probs = np.array(self._agreement_odds())
        min_matches = self.least_agreement()
        match_rate = np.arange(min_matches, SKETCH_SIZE + 1) / SKETCH_SIZE
        base_branches, extra_prob = divmod(1 / self.threshold, 1)
        miss_prob = np.zeros_like(match_rate)
        for forks in reversed(FORKS_PER_ROUND[:rounds]):
            for _ in range(LEVELS_PER_ROUND):
                branch_miss_prob = 1 - match_rate * (1 - miss_prob)
                miss_prob = branch_miss_prob**base_branches * (
                    1 - extra_prob + extra_prob * branch_miss_prob
                )
            miss_prob **= forks
        miss_budget = 1 - self.recall - match_probs[:min_matches].sum()
        return next(
            n
            for n in count(1)
            if match_probs[min_matches:] @ miss_prob**n <= miss_budget
        )

    def least_agreement(self) -> int:
        """Return the minimum number of matching sketch values required for a candidate pair.

        This cutoff uses up to 10% of the false-negative budget.
        """
        match_probs = self._agreement_odds()
        return sum(cdf <= 0.1 * (1 - self.recall) for cdf in accumulate(match_probs))

    def candidate_groups(self, sketches: DataFrame) -> DataFrame:
        """Return groups ``(pivot, doc_id, weight)`` such that similar documents share at least one.

        ``sketches`` has columns ``doc_id``, ``weight`` and ``sketch``. A node with total weight at
        most ``capacity`` is a leaf: its sketches are compared pairwise, and each cluster of similar
        ones becomes a group. An oversized node is split again unless it is dense or at maximum
        depth, in which case it becomes a single group with its most central member as the pivot.
        """
        frontier, leaves, groups = sketches, [], []
        for rounds_left, forks in zip(reversed(range(MAX_ROUNDS)), FORKS_PER_ROUND):
            members = self._in_shared_nodes(frontier, forks)
            leaves.append(members.where("is_leaf").select("node", "doc_id"))
            oversized_df = members.where("NOT is_leaf")
            if not oversized_df.count():
                break
            is_dense = F.col("similarity") >= DENSITY_THRESHOLD * self.threshold
            nodes = checkpoint_and_free_shuffles(
                _centres(oversized_df).withColumn(
                    "stop", is_dense | F.lit(not rounds_left)
                )
            )
            groups.append(
                _rekey_by_pivot(oversized_df.join(nodes.where("stop"), "node"))
            )
            if not nodes.where("NOT stop").count():
                break
            to_split_df = oversized_df.join(
                nodes.where("NOT stop"), "node", "left_semi"
            )
            frontier = to_split_df.select("node", "doc_id").join(sketches, "doc_id")
        leaf_sketches = reduce(DataFrame.unionByName, leaves).join(sketches, "doc_id")
        schema = "pivot bigint, doc_id bigint, weight bigint"
        groups.append(map_groups(leaf_sketches, "node", self._clusters, schema))
        return reduce(DataFrame.unionByName, groups).distinct()

    def _agreement_odds(self) -> list[float]:
        """Return the binomial PMF of the sketch match count for a pair at the threshold."""
        n, p = SKETCH_SIZE, self.threshold
        return [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]

    def _in_shared_nodes(self, frontier: DataFrame, forks: int) -> DataFrame:
        """Expand the frontier by one round and drop nodes that contain a single document."""
        schema = "node bigint, doc_id bigint, weight bigint, bits bigint"
        members = frontier.mapInArrow(partial(self._branch, forks=forks), schema)
        is_leaf = (F.sum("weight") <= self.capacity).alias("is_leaf")
        nodes = members.groupBy("node").agg(F.count("*").alias("size"), is_leaf)
        return checkpoint_and_free_shuffles(
            members.join(
                checkpoint_and_free_shuffles(nodes.where("size > 1").drop("size")),
                "node",
            )
        )

    def _branch(
        self, batches: Iterable[pa.RecordBatch], forks: int
    ) -> Iterator[pa.RecordBatch]:
        """Route each document down ``LEVELS_PER_ROUND`` tree levels.

        A node's branches depend only on its ID, so documents can be routed independently.
        """
        base_branches, extra_prob = divmod(1 / self.threshold, 1)
        num_trees = self.trees(MAX_ROUNDS)
        tree_roots = np.random.default_rng(self.seed).integers(
            1 << 63, size=num_trees, dtype=np.uint64
        )
        for batch in batches:
            for offset in range(0, len(batch), MAX_BRANCH_ROWS):
                chunk = batch.slice(offset, MAX_BRANCH_ROWS)
                sketches, rows = unpack_rows(chunk["sketch"], np.uint16), np.arange(
                    len(chunk)
                )
                if "node" in chunk.schema.names:
                    nodes = chunk["node"].to_numpy().view(np.uint64)
                else:
                    rows, nodes = rows.repeat(num_trees), np.tile(
                        tree_roots, len(chunk)
                    )
                if forks > 1:
                    salts = splitmix64(np.arange(forks, dtype=np.uint64))
                    rows, nodes = rows.repeat(forks), (nodes[:, None] ^ salts).ravel()
                for _ in range(LEVELS_PER_ROUND):
                    branch_counts = int(base_branches) + (
                        splitmix64(nodes) / 2.0**64 < extra_prob
                    )
                    parent_idx = run_ids(branch_counts)
                    paths = splitmix64(
                        nodes[parent_idx]
                        + concat_ranges(1, branch_counts).view(np.uint64)
                    )
                    rows = rows[parent_idx]
                    nodes = splitmix64(
                        paths + sketches[rows, (paths % SKETCH_SIZE).view(np.int64)]
                    )
                bits = np.packbits(sketches[:, :64] & 1, axis=1).view(np.int64).ravel()
                passthrough_cols = {
                    name: chunk[name].take(rows) for name in ("doc_id", "weight")
                }
                yield pa.record_batch(
                    {
                        "node": nodes.view(np.int64),
                        **passthrough_cols,
                        "bits": bits[rows],
                    }
                )

    def _clusters(self, leaves: pa.RecordBatch) -> pa.RecordBatch:
        """Cluster each leaf by comparing sketches pairwise, skipping already connected pairs."""
        leaves = leaves.sort_by([("node", "ascending"), ("doc_id", "ascending")])
        nodes = leaves["node"].to_numpy()
        sketches = unpack_rows(leaves["sketch"], np.uint16)
        roots = np.arange(len(leaves))
        min_matches = self.least_agreement()
        for left, right in iter_index_pairs(
            np.searchsorted(nodes, nodes, side="right"), 1 << 12
        ):
            disconnected = roots[left] != roots[right]
            left = left[disconnected]
            right = right[disconnected]
            matches = sketches.take(left, 0) == sketches.take(right, 0)
            is_similar = (
                np.bitwise_count(matches.view(np.uint64)).sum(axis=1) >= min_matches
            )
            union_components(roots, left[is_similar], right[is_similar])
        clusters = leaves.select(["doc_id", "weight"])
        clusters = clusters.add_column(0, "pivot", leaves["doc_id"].take(roots))
        return clusters.filter(np.bincount(roots)[roots] > 1)


def _centres(members: DataFrame) -> DataFrame:
    """Estimate each node's mean similarity and majority sketch from sums over 64 one-bit hashes."""
    bit_sums = F.expr(
        f"array({', '.join(f'sum(getbit(bits, {bit}))' for bit in range(64))})"
    )
    node_stats = members.groupBy("node").agg(
        F.count("*").alias("n"), bit_sums.alias("ones")
    )
    mean_hamming_distance = (
        "aggregate(ones, 0D, (total, k) -> total + 2D * k / n * (n - k) / (n - 1))"
    )
    majority_bits = "transform(ones, (k, bit) -> if(2 * k > n, shiftleft(1L, bit), 0L))"
    return node_stats.selectExpr(
        "node",
        f"1 - {mean_hamming_distance} / 32 AS similarity",
        f"aggregate({majority_bits}, 0L, (total, bit) -> total | bit) AS centre",
    )


def _rekey_by_pivot(members: DataFrame) -> DataFrame:
    """Key each node by its most central member, so equivalent nodes across trees share a key."""
    nearest_to_centre = F.expr(
        "min_by(doc_id, struct(bit_count(bits ^ centre), doc_id))"
    ).alias("pivot")
    pivots = checkpoint_and_free_shuffles(
        members.groupBy("node").agg(nearest_to_centre)
    )
    return members.join(pivots, "node").select("pivot", "doc_id", "weight")
