"""One isolation forest per coin (Liu, Ting and Zhou, 2008)."""

import math
import zlib
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from barloom.functions.numbers import all_not_null
from barloom.operators.arrays import (
    to_float_array,
    sort_table,
    to_matrix,
    to_nullable_array,
)
from barloom.operators.columns import with_columns
from barloom.operators.features import FEATURE_COLUMNS
from barloom.operators.series import Series
from barloom.sources.tables import NODES_TYPE

TREES, SAMPLE_ROWS = 100, 100
OUTLIER_THRESHOLD = 0.5
EULER_CONSTANT = 0.5772156649
FOREST_SCHEMA = f"symbol string, tree_no int, nodes {NODES_TYPE}, sample_size int, features array<string>"


def expected_depth(n_rows: np.ndarray) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one of ``n_rows`` rows."""
    n_clipped = np.maximum(n_rows, 2)
    harmonic = np.log(n_clipped - 1) + EULER_CONSTANT
    return np.where(
        n_rows > 2, 2 * harmonic - 2 * (n_clipped - 1) / n_clipped, n_rows - 1
    )


def fit_forests(
    train: Series,
    features: Sequence[str] = FEATURE_COLUMNS,
    n_trees: int = TREES,
    max_samples: int = SAMPLE_ROWS,
    seed: int = 1,
) -> DataFrame:
    """Fit a forest for each coin with at least two complete rows, returning one row per tree.

    A coin's forest uses at most ``n_trees * max_samples`` rows. Spark samples a pool of that size
    by hash order, and each tree draws its own subsample from the pool.
    """

    def fit_forest(pool: pa.Table) -> pa.Table:
        symbol = pool["symbol"][0].as_py()
        x = to_matrix(sort_table(pool, ["lot", "ts"])["x"])
        rng = np.random.default_rng([seed, zlib.crc32(symbol.encode())])
        sample_size = min(max_samples, len(x))
        sample_indices = np.concatenate(
            [rng.choice(len(x), sample_size, replace=False) for _ in range(n_trees)]
        )
        return pa.table(
            {
                "symbol": [symbol] * n_trees,
                "tree_no": np.arange(n_trees, dtype=np.int32),
                "nodes": _grow_trees(x[sample_indices], n_trees, features, rng),
                "sample_size": np.full(n_trees, sample_size, dtype=np.int32),
                "features": [list(features)] * n_trees,
            }
        )

    complete_rows = train.frame.where(all_not_null(*features)).selectExpr(
        "symbol",
        "ts",
        f"xxhash64(symbol, ts, {seed}) AS lot",
        f"array({', '.join(features)}) AS x",
    )
    hash_ordered = Series.of(
        complete_rows, order=["lot", "ts"], longest=train.longest, n_rows=train.n_rows
    )
    ranked = replace(
        hash_ordered, is_clustered=train.is_clustered and not train.is_split
    ).numbered()
    pool = ranked.frame.where(f"row_no < {n_trees * max_samples}")
    return (
        pool.groupBy("symbol")
        .applyInArrow(fit_forest, FOREST_SCHEMA)
        .where("sample_size >= 2")
    )


def _grow_trees(
    x: np.ndarray, n_trees: int, features: Sequence[str], rng: np.random.Generator
) -> pa.Array:
    """Grow all trees level by level from their subsamples, which are stacked in ``x``.

    A node's key is its tree index times ``tree_stride`` plus its heap index, where node n has
    children 2n and 2n + 1. Sorting by key puts each root first and children after their parents.
    """
    sample_size = len(x) // n_trees
    max_depth = math.ceil(math.log2(sample_size))
    tree_stride = 2 ** (max_depth + 1)
    row_keys = np.repeat(np.arange(n_trees) * tree_stride + 1, sample_size)
    levels = []
    for level in range(max_depth + 1):
        order = np.argsort(row_keys, kind="stable")
        x, row_keys = x[order], row_keys[order]
        keys, starts, counts = np.unique(
            row_keys, return_index=True, return_counts=True
        )
        low = np.minimum.reduceat(x, starts)
        high = np.maximum.reduceat(x, starts)
        feature = np.where(high > low, rng.random(low.shape), -1).argmax(axis=1)
        low = low[np.arange(len(keys)), feature]
        high = high[np.arange(len(keys)), feature]
        threshold = np.minimum(rng.uniform(low, high), np.nextafter(high, low))
        is_leaf = (high == low) | (level == max_depth)
        levels.append((keys, feature, threshold, counts, is_leaf))

        node = np.repeat(np.arange(len(keys)), counts)
        right_mask = x[np.arange(len(x)), feature[node]] > threshold[node]
        x = x[~is_leaf[node]]
        row_keys = (row_keys + row_keys % tree_stride + right_mask)[~is_leaf[node]]

    columns = [np.concatenate(column) for column in zip(*levels)]
    keys, feature, threshold, counts, is_leaf = (
        c[np.argsort(columns[0])] for c in columns
    )
    root_offsets = np.searchsorted(keys, np.arange(n_trees + 1) * tree_stride)
    left = (
        np.searchsorted(keys, keys + keys % tree_stride)
        - root_offsets[keys // tree_stride]
    )
    fields = {
        "feature": pa.array(features).take(pa.array(feature, mask=is_leaf)),
        "threshold": pa.array(threshold, mask=is_leaf),
        "left_node": pa.array(left, pa.int32(), mask=is_leaf),
        "right_node": pa.array(left + 1, pa.int32(), mask=is_leaf),
        "leaf_size": pa.array(counts, pa.int32(), mask=~is_leaf),
    }
    nodes = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(root_offsets.astype(np.int32), nodes)


def _mean_path_length(
    forest: pa.Table, x: np.ndarray, features: Sequence[str]
) -> np.ndarray:
    """Return the mean path length for each column of ``x``, of shape (n_features, n_samples).

    Each node splits a boolean mask of the samples that reach it, so all arrays stay contiguous.
    """
    nodes = pc.list_flatten(forest["nodes"]).combine_chunks()
    feature = pc.index_in(nodes.field("feature"), pa.array(features)).to_pylist()
    threshold, left, right, leaf_size = (
        nodes.field(name).fill_null(0).to_numpy().tolist()
        for name in ("threshold", "left_node", "right_node", "leaf_size")
    )
    unique_sizes, size_codes = np.unique(leaf_size, return_inverse=True)
    node_counts = pc.list_value_length(forest["nodes"]).to_numpy()
    compact_dtype = np.min_scalar_type(max(node_counts.max(), len(unique_sizes)))
    size_codes = size_codes.astype(compact_dtype)
    remaining_depths = expected_depth(unique_sizes)
    total_lengths = np.zeros(x.shape[1])
    for root in (np.cumsum(node_counts) - node_counts).tolist():
        depths, leaf_codes = np.zeros((2, len(total_lengths)), compact_dtype)
        stack = [(root, np.ones(len(total_lengths), bool))]
        while stack:
            node, mask = stack.pop()
            if feature[node] is None:
                leaf_codes += mask.view(np.uint8) * size_codes[node]
                continue
            depths += mask.view(np.uint8)
            left_mask = (x[feature[node]] <= threshold[node]) & mask
            stack += [
                (root + left[node], left_mask),
                (root + right[node], mask ^ left_mask),
            ]
        total_lengths += depths + remaining_depths.take(leaf_codes)
    return total_lengths / forest.num_rows


def score_outliers(
    series: Series,
    forests: DataFrame,
    keep_cols: Sequence[str] = (),
    features: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Return each row's ``score``, ``outlier`` flag (-1 for outliers, else 1) and ``keep_cols``.

    The score and flag are NULL for rows with a missing feature and for coins without a forest.
    """
    passthrough_schema = series.table(*keep_cols).schema

    def score_block(block: pa.Table, forest: pa.Table) -> pa.Table:
        scores = np.full(block.num_rows, np.nan)
        if block.num_rows and forest.num_rows:
            x = np.array([to_float_array(block[name]) for name in features])
            is_complete = ~np.isnan(x).any(axis=0)
            x_complete = np.compress(is_complete, x, axis=1)
            path_lengths = _mean_path_length(
                sort_table(forest, ["tree_no"]), x_complete, features
            )
            scores[is_complete] = 2 ** (
                -path_lengths / expected_depth(to_float_array(forest["sample_size"])[0])
            )
        return block.select(passthrough_schema.names).append_column(
            "score", to_nullable_array(scores)
        )

    projected = series.select(
        *(c for c in dict.fromkeys([*keep_cols, *features]) if c != "row_no")
    )
    cogrouped = projected.cogroup(
        forests.select("symbol", "tree_no", "nodes", "sample_size")
    )
    scored = cogrouped.applyInArrow(
        score_block,
        StructType([*passthrough_schema, StructField("score", DoubleType())]),
    )
    return with_columns(
        scored, {"outlier": f"1 - 2 * int(score > {OUTLIER_THRESHOLD})"}
    )
