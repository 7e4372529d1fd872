"""Near-duplicate document detection based on the Jaccard similarity of word shingles."""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import (
    sizes_to_offsets,
    run_ids,
    run_start_mask,
    sorted_distinct,
)
from barloom.llm.batches import (
    add_computed_columns,
    group_slices,
    map_groups,
    pack_rows,
    iter_text_chunks,
)
from barloom.llm.chosen_path import ChosenPathForest, compute_minhashes
from barloom.llm.components import connected_components, union_components
from barloom.llm.tables import (
    deduplicate_by_id,
    filter_by_keys,
    checkpoint_and_free_shuffles,
)
from barloom.llm.words import LOWERCASE_MAP, Words, hash_sets
from barloom.operators.columns import aggregate, union_all
from barloom.session import broadcast_if_small

# Fixed overhead added to each document's weight: pairwise comparison costs more than set storage.
DOCUMENT_WEIGHT = 2000
MAX_MATRIX_CELLS = 1 << 21
RINGS = 10

# Pages that share a template branch on their MARKS smallest shingle hashes absent from the pivot.
# A pair with MARKED_SHARE of its non-pivot shingles in common is missed with probability 1/80,000.
MARKS, MARKED_SHARE = 96, 0.2


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    capacity: int = 800_000,
    seed: int = 0,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` and ``kept``.

    Each document is represented by its set of ``shingle_words``-word shingles, ASCII-lowercased
    and hashed to 64 bits; a shorter text is a single shingle. Documents with Jaccard similarity of
    at least ``threshold`` share an edge. ``component_id`` is the smallest id in the connected
    component, and that document is marked ``kept``.

    Identical sets are deduplicated before the search. Chosen-path trees then find each edge with
    probability at least ``recall``. Every edge is verified on the full sets, so there are no false
    positives. A task compares at most about twice ``capacity`` shingles at once.

    Texts are never truncated. NULL texts and texts without words match nothing. Rows with a NULL
    id are dropped, and for duplicate ids only the row whose text sorts last is used.
    """
    if not (0.5 <= threshold <= 1 and 0 < recall < 1 and shingle_words > 0):
        raise ValueError(
            "need shingle_words > 0, 0.5 <= threshold <= 1 and 0 < recall < 1"
        )
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = deduplicate_by_id(texts.dropna(subset="doc_id"))
    fields = "n_shingles bigint, digest_a bigint, digest_b bigint, sketch binary"
    sketches = checkpoint_and_free_shuffles(
        add_computed_columns(
            texts, fields, partial(_compute_sketches, shingle_words), ["doc_id"]
        )
    )

    dedup_keys = ["digest_a", "digest_b", "n_shingles"]
    non_empty = sketches.where("n_shingles > 0")
    min_ids = non_empty.groupBy(dedup_keys).agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    duplicates = non_empty.join(
        checkpoint_and_free_shuffles(min_ids.where("n > 1")), dedup_keys
    ).where("doc_id > first")
    duplicates = checkpoint_and_free_shuffles(duplicates.select("doc_id", "first"))
    weight = (F.col("n_shingles") + DOCUMENT_WEIGHT).alias("weight")
    deduped = non_empty.join(duplicates, "doc_id", "left_anti").select(
        "doc_id", weight, "sketch"
    )

    groups = checkpoint_and_free_shuffles(
        ChosenPathForest(threshold, recall, capacity, seed).candidate_groups(
            checkpoint_and_free_shuffles(deduped)
        )
    )
    edges = _find_verified_links(groups, texts, shingle_words, threshold, capacity)
    roots = connected_components(edges).toDF("original", "root")

    all_docs = sketches.select("doc_id", "n_shingles").join(
        duplicates, "doc_id", "left"
    )
    all_docs = all_docs.withColumn("original", F.coalesce("first", "doc_id"))
    component = F.coalesce("root", "original")
    return all_docs.join(roots, "original", "left").select(
        *("doc_id", "n_shingles"),
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows kept by :func:`group_near_duplicates` and rows with a NULL id, unchanged."""
    docs = deduplicate_by_id(docs)
    dropped = group_near_duplicates(docs, **options).where("NOT kept")
    dropped = dropped.select(F.col("doc_id").alias("dropped_id"))
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    hashes, counts = Words.of(texts, LOWERCASE_MAP).ngrams(width, whole_if_short=True)
    return [
        sorted_distinct(text_hashes)
        for text_hashes in np.split(hashes, sizes_to_offsets(counts)[1:-1])
    ]


def _compute_sketches(width: int, texts: pa.Array) -> dict:
    sets = shingle_sets(texts, width)
    hashes = np.concatenate(sets)
    sizes = np.array([len(shingles) for shingles in sets])
    digest_a, digest_b = hash_sets(hashes, sizes).view(np.int64).T
    sketch = pack_rows(compute_minhashes(hashes, sizes))
    return {
        "n_shingles": sizes,
        "digest_a": digest_a,
        "digest_b": digest_b,
        "sketch": sketch,
    }


def _find_verified_links(
    groups: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: float,
    capacity: int,
    allow_branching: bool = True,
) -> DataFrame:
    """Return ``(node, root)`` edges connecting the near duplicates within each candidate group.

    A group too large for one task is partitioned into blocks, with its pivot replicated to each.
    Members connected to the pivot need not be compared with each other, so a large cluster of near
    duplicates takes linear time. If many members are not connected to it, the group branches once
    more, on non-pivot shingles. Only members still flagged ``loose`` are then compared with other
    blocks and, by the triangle inequality, only with blocks at a similar distance from the pivot.
    """
    texts = checkpoint_and_free_shuffles(filter_by_keys(texts, groups, "doc_id"))
    compare = partial(
        _compare_cells, width, Fraction(threshold).limit_denominator(10_000)
    )
    schema = "cell bigint, pivot bigint, doc_id bigint, weight bigint, split boolean"

    def verify_cells(cells: DataFrame) -> DataFrame:
        rows = cells.select("cell", "pivot", "doc_id", "weight", "split").join(
            texts, "doc_id"
        )
        result_fields = (
            "root bigint, settled boolean, ring bigint, own bigint, marks array<bigint>"
        )
        return checkpoint_and_free_shuffles(
            map_groups(rows, "cell", compare, f"{schema}, {result_fields}")
        )

    partitioned = _assign_blocks(groups, ["pivot"], capacity)
    blocks = F.expr(
        "explode(if(doc_id = pivot, sequence(0, blocks - 1), array(block)))"
    )
    cells = partitioned.withColumn("block", blocks).withColumn(
        "split", F.expr("blocks > 1")
    )
    verified = verify_cells(cells.withColumn("cell", F.xxhash64("pivot", "block")))
    edge_dfs = [verified]
    members = verified.where("split AND doc_id <> pivot")

    if members.where("NOT settled").count():
        unmatched_load = aggregate(
            members.where("NOT settled"), ["pivot"], {"load": "sum(weight)"}
        )
        skewed_pivots = checkpoint_and_free_shuffles(
            unmatched_load.where(F.lit(allow_branching) & (F.col("load") > capacity))
        )
        flagged = members.join(skewed_pivots, "pivot", "left_anti").withColumn(
            "loose", F.lit(True)
        )
        if skewed_pivots.count():
            skewed = members.join(skewed_pivots, "pivot", "left_semi")
            leaves, skewed = _branch_on_marks(
                skewed, threshold, capacity // DOCUMENT_WEIGHT
            )
            leaf_edges = _find_verified_links(
                leaves, texts, width, threshold, capacity, False
            )
            edge_dfs.append(leaf_edges.toDF("doc_id", "root"))
            flagged = union_all([flagged, skewed])
        edge_dfs.append(
            verify_cells(
                _assign_block_pairs(flagged.drop("cell", "marks"), threshold, capacity)
            )
        )
    return union_all(df.selectExpr("doc_id AS node", "root") for df in edge_dfs)


def _assign_block_pairs(
    members: DataFrame, threshold: float, capacity: int
) -> DataFrame:
    """Assign members to one ``cell`` per block pair that may contain an undiscovered edge."""
    group_keys = ["pivot", "settled", "loose", "ring"]
    partitioned = _assign_blocks(members, group_keys, capacity)
    partitioned = checkpoint_and_free_shuffles(
        partitioned.withColumn("block", F.xxhash64(*group_keys, "block"))
    )
    blocks = partitioned.select(*group_keys, "block").distinct()
    left_blocks = blocks.toDF("pivot", "own_settled", "own_loose", "own_ring", "own")
    unmatched_blocks = left_blocks.where("NOT own_settled")
    loose_blocks = blocks.where("loose")
    block_pairs = union_all(
        [
            unmatched_blocks.where("own_loose").join(blocks, "pivot"),
            unmatched_blocks.where("NOT own_loose").join(
                loose_blocks.where("settled"), "pivot"
            ),
        ]
    ).where(f"abs(ring - own_ring) <= {_reach(threshold)}")
    block_pairs = block_pairs.where("settled OR NOT loose OR own <= block")
    block_ids = F.explode(F.array_distinct(F.array("own", "block"))).alias("block")
    return partitioned.join(
        block_pairs.select(F.xxhash64("own", "block").alias("cell"), block_ids), "block"
    )


def _branch_on_marks(
    members: DataFrame, threshold: float, max_leaf_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return candidate groups that share enough ``marks``, and the members with a ``loose`` flag.

    ``own`` counts a member's non-pivot shingles, and ``need`` is how many of them a match must
    share. Each mark (a sampled non-pivot shingle) defines a tree node. A member is flagged
    ``loose`` if its marks in nodes too large to be leaves could nearly supply that overlap. Two
    unflagged members can match only if they share a leaf.
    """
    size = f"(weight - {DOCUMENT_WEIGHT})"
    dice = 2 * threshold / (1 + threshold)
    members = members.withColumn("need", F.expr(f"own - {1 - dice}D * {size}"))
    nodes = members.selectExpr(
        "*", "explode(transform(marks, mark -> xxhash64(pivot, mark))) node"
    )
    node_sizes = checkpoint_and_free_shuffles(
        aggregate(nodes, ["node"], {"n": "count(*)"}).where("n > 1")
    )
    oversized = nodes.join(
        broadcast_if_small(node_sizes.where(f"n > {max_leaf_rows}")), "node"
    )
    skipped_share = aggregate(
        oversized, ["pivot", "doc_id"], {"lost": "count(*) / max(size(marks))"}
    )
    is_loose = F.expr(f"need <= own * (nvl(lost, 0) + {MARKED_SHARE})")
    flagged = members.drop("marks").join(skipped_share, ["pivot", "doc_id"], "left")
    flagged = checkpoint_and_free_shuffles(flagged.withColumn("loose", is_loose))

    eligible = nodes.join(flagged.where("NOT loose"), ["pivot", "doc_id"], "left_semi")
    leaf_members = eligible.join(
        broadcast_if_small(node_sizes.where(f"n <= {max_leaf_rows}")), "node"
    )
    projected = leaf_members.select("node", "doc_id", "weight", "own", "need", "marks")
    groups = map_groups(
        projected,
        "node",
        _cluster_by_marks,
        "pivot bigint, doc_id bigint, weight bigint",
    )
    return checkpoint_and_free_shuffles(groups.distinct()), flagged


def _cluster_by_marks(leaves: pa.RecordBatch) -> pa.RecordBatch:
    """Cluster the members of each leaf that share enough marks to be candidate pairs.

    The smallest non-pivot shingle hashes of two members are a sample of all their non-pivot
    shingles. A pair is pruned only if its mark overlap is four standard deviations below that
    expected of a match. The test is exact for small shingle sets.
    """
    leaves = leaves.sort_by([("node", "ascending"), ("doc_id", "ascending")])
    sizes = leaves["own"].to_numpy()
    min_overlap = leaves["need"].to_numpy()
    roots = np.arange(len(leaves))
    marks = leaves["marks"].to_numpy(zero_copy_only=False)
    for rows in group_slices(leaves["node"].to_numpy()):
        required = (min_overlap[rows] + min_overlap[rows, None]) / 2
        union_sizes = sizes[rows] + sizes[rows, None] - required
        sample_rate = np.minimum(MARKS / union_sizes, 1)
        stddev = np.sqrt(
            required * sample_rate * (1 - sample_rate) * (1 - required / union_sizes)
        )
        is_candidate = _pairwise_intersection_sizes(list(marks[rows])) >= np.floor(
            required * sample_rate - 4 * stddev
        )
        local_roots = np.arange(len(is_candidate))
        union_components(local_roots, *np.nonzero(np.triu(is_candidate, 1)))
        roots[rows] = rows.start + local_roots
    clusters = leaves.select(["doc_id", "weight"]).add_column(
        0, "pivot", leaves["doc_id"].take(roots)
    )
    return clusters.filter(np.bincount(roots)[roots] > 1)


def _reach(threshold: float) -> int:
    """Return the maximum difference in ``ring`` (pivot similarity bucket) for a matching pair."""
    return math.ceil(RINGS * (1 - Fraction(threshold).limit_denominator(10_000)))


def _assign_blocks(members: DataFrame, keys: list[str], capacity: int) -> DataFrame:
    """Hash-partition each group, adding its block count ``blocks`` and each member's ``block``."""
    block_counts = members.groupBy(keys).agg(
        F.ceil(F.sum("weight") / capacity).alias("blocks")
    )
    with_counts = members.join(checkpoint_and_free_shuffles(block_counts), keys)
    return with_counts.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))


def _compare_cells(
    width: int, threshold: Fraction, cells: pa.RecordBatch
) -> pa.RecordBatch:
    """For each row, find the smallest connected id in its cell and compare the row to the pivot."""
    cells = cells.sort_by([("cell", "ascending"), ("doc_id", "ascending")])
    doc_ids = cells["doc_id"].to_numpy()
    pivots = cells["pivot"].to_numpy()
    all_sets = (
        shingles
        for chunk in iter_text_chunks([cells])
        for shingles in shingle_sets(chunk["text"], width)
    )
    root = doc_ids.copy()
    connected_to_pivot = np.zeros(len(cells), bool)
    ring = np.zeros_like(doc_ids)
    n_non_pivot = np.zeros_like(doc_ids)
    marks = [None] * len(cells)
    for rows in group_slices(cells["cell"].to_numpy()):
        overlap = _pairwise_intersection_sizes(
            sets := [next(all_sets) for _ in doc_ids[rows]]
        )
        union_sizes = overlap.diagonal() + overlap.diagonal()[:, None] - overlap
        is_match = overlap * threshold.denominator >= union_sizes * threshold.numerator
        local_roots = np.arange(len(overlap))
        union_components(local_roots, *np.nonzero(np.triu(is_match, 1)))
        root[rows] = doc_ids[rows][local_roots]
        for pivot in np.flatnonzero(doc_ids[rows] == pivots[rows]):
            connected_to_pivot[rows] = local_roots == local_roots[pivot]
            ring[rows] = RINGS * overlap[pivot] // union_sizes[pivot]
            n_non_pivot[rows] = overlap.diagonal() - overlap[pivot]
            if cells["split"][rows.start].as_py():
                non_pivot = (
                    np.setdiff1d(shingles, sets[pivot], assume_unique=True)
                    for shingles in sets
                )
                marks[rows] = [
                    shingles[:MARKS].view(np.int64) for shingles in non_pivot
                ]
    inputs = {
        name: cells[name] for name in ("cell", "pivot", "doc_id", "weight", "split")
    }
    results = {
        "root": root,
        "settled": connected_to_pivot,
        "ring": ring,
        "own": n_non_pivot,
    }
    return pa.record_batch(
        inputs | results | {"marks": pa.array(marks, pa.list_(pa.int64()))}
    )


def _pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute all pairwise intersection sizes as the incidence matrix times its transpose."""
    sizes = [len(values) for values in sets]
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    is_run_start = run_start_mask(elements[order])
    repeated = ~(is_run_start & np.roll(is_run_start, -1))
    rows = run_ids(sizes)[order[repeated]]
    columns = is_run_start[repeated].cumsum() - 1
    overlap = np.zeros((len(sets), len(sets)), np.int64)
    width = MAX_MATRIX_CELLS // len(sets)
    for chunk in group_slices(columns // width):
        incidence = np.zeros((len(sets), columns[chunk][-1] % width + 1), np.float32)
        incidence[rows[chunk], columns[chunk] % width] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlap, sizes)
    return overlap
