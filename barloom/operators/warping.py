"""Dynamic time warping (DTW) of two coins' normalized prices (Sakoe and Chiba, 1978).

The cost of a step is the distance between the values it aligns, doubled if both series advance.
A row's match depends on the whole day, so these outputs have look-ahead bias and must not be used
to train models.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.functions.text import string_literal
from barloom.functions.times import utc_date
from barloom.operators.arrays import array_udf, to_float_array
from barloom.operators.columns import aggregate, stack, union_all, with_columns
from barloom.operators.pairs import PAIR_KEY, symbols_in_pairs, join_pair_rows
from barloom.operators.panel import ANCHORS, Panel
from barloom.operators.rolling import interpolate, zscore
from barloom.operators.series import Series
from barloom.session import (
    CheckpointScope,
    block_rows,
    broadcast_if_small,
    materialize,
    get_num_partitions,
)

# Maximum cost matrix cells held in memory: 32 MB, enough for a day of minute bars without splitting.
GRID_CELLS = 1 << 22

# Larger cost matrices are split into square tiles of this side length, each a few seconds of work.
TILE_ROWS = 1 << 14

WARP_KEY = [*PAIR_KEY, "day"]
TILE_KEY = [*WARP_KEY, "tile_a", "tile_b"]
NO_BORDER = np.empty(0)


def normalize_prices(series: Series) -> Series:
    """Add the interpolated price ``x`` and its ``zscore`` within each series."""
    return series.add([*interpolate("price", "x"), *zscore("x")])


def warp_pairs(panel: Panel, pairs_df: DataFrame, daily: bool = True) -> DataFrame:
    """Compute coin_b's ``matched_row`` and the day's ``path_cost`` per pair and timestamp.

    Each coin is normalized once per day, however many pairs it is in. If ``daily`` is false, the
    whole history is aligned as one sequence, distributed across tasks if it is long.
    """
    normalized = _normalize_panel_prices(panel.only(symbols_in_pairs(pairs_df)), daily)
    if normalized.is_split or (not daily and panel.length > TILE_ROWS):
        return _warp_in_tiles(normalized, pairs_df)
    n_rows = pairs_df.count() * panel.length
    days_df = materialize(_pack_points(normalized))
    n_partitions = get_num_partitions(pairs_df.sparkSession, n_rows)
    return _warp_days(
        join_pair_rows(days_df, pairs_df, ["points"], "day", n_partitions), n_rows
    )


def with_anchor_warp(
    rows: DataFrame, panel: Panel, anchors: Sequence[str] = ANCHORS
) -> DataFrame:
    """Add ``warp_row``, the daily DTW alignment of the two anchors, to both anchors' rows."""
    normalized = _normalize_panel_prices(panel.only(anchors))
    if normalized.is_split:
        warped_df = _warp_in_tiles(
            normalized, rows.sparkSession.createDataFrame([anchors], list(PAIR_KEY))
        )
    else:
        agg_exprs = {}
        for suffix, coin in zip("ab", map(string_literal, anchors), strict=True):
            agg_exprs[f"coin_{suffix}"] = coin
            agg_exprs[f"points_{suffix}"] = (
                f"first(points) FILTER (WHERE symbol = {coin})"
            )
        warped_df = _warp_days(
            aggregate(_pack_points(normalized), ["day"], agg_exprs).dropna()
        )
    matches_df = warped_df.selectExpr(
        "explode(array(coin_a, coin_b)) AS symbol", "ts", "matched_row AS warp_row"
    )
    return rows.join(
        broadcast_if_small(matches_df, 2 * panel.length), ["symbol", "ts"], "left"
    )


def dynamic_time_warp(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the last row of ``b`` matched to each row of ``a`` on an optimal path, and its cost."""
    path, cost = _backtrack_path(a, b, *_border_costs(a, b, NO_BORDER, NO_BORDER))
    return (
        path[np.unique(path[:, 0], return_index=True)[1][1:], 1].astype(np.int32) - 1,
        cost,
    )


def _normalize_panel_prices(panel: Panel, daily: bool = True) -> Series:
    return normalize_prices(
        panel.series().restart_by("day", utc_date("ts") if daily else "0")
    )


def _pack_points(normalized: Series) -> DataFrame:
    """Collect the z-scores into a time-ordered ``points`` array per coin and ``day``."""
    agg_exprs = {"points": "sort_array(collect_list(struct(ts, zscore)))"}
    return aggregate(normalized.frame, ["symbol", "day"], agg_exprs)


def _warp_days(paired_df: DataFrame, n_rows: int = 0) -> DataFrame:
    warped_df = (
        paired_df.repartition(
            get_num_partitions(paired_df.sparkSession, n_rows), *WARP_KEY
        )
        .selectExpr(
            *PAIR_KEY,
            "points_a.ts AS times",
            "points_a.zscore AS a",
            "points_b.zscore AS b",
        )
        .mapInArrow(
            _warp_batches,
            "coin_a string, coin_b string, times array<timestamp_ntz>, matches array<int>,"
            " path_cost double",
        )
    )
    exploded_df = warped_df.selectExpr("*", "posexplode(times) AS (position, ts)")
    return exploded_df.selectExpr(
        *PAIR_KEY, "ts", "matches[position] AS matched_row", "path_cost"
    )


def _warp_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = []
        for a, b in zip(batch["a"], batch["b"]):
            a = to_float_array(a.values)
            b = to_float_array(b.values)
            results.append(
                (None, None) if np.isnan(a + b).any() else dynamic_time_warp(a, b)
            )
        matches = pa.array([matched for matched, _ in results], pa.list_(pa.int32()))
        costs = pa.array([cost for _, cost in results], pa.float64())
        passthrough = batch.select([*PAIR_KEY, "times"])
        yield passthrough.append_column("matches", matches).append_column(
            "path_cost", costs
        )


def _warp_in_tiles(normalized: Series, pairs_df: DataFrame) -> DataFrame:
    """Run tiled DTW on sequences of any length; a task holds only one tile's inputs and borders."""
    side = min(TILE_ROWS, block_rows(pairs_df.sparkSession))
    points_df = materialize(normalized.numbered().table("row_no", "zscore"))
    summary_exprs = {"last": "max(row_no)", "is_whole": "count(zscore) = count(*)"}
    complete_df = aggregate(points_df, ["symbol", "day"], summary_exprs).where(
        "is_whole"
    )
    endpoints_df = materialize(
        join_pair_rows(complete_df, pairs_df, ["last"], on="day")
    )
    with CheckpointScope() as scope:
        tiled_df = with_columns(points_df, {"tile": f"row_no div {side}"})
        segment_exprs = {
            "piece": "sort_array(collect_list(struct(row_no, zscore))).zscore"
        }
        segments_df = scope.keep(
            aggregate(tiled_df, ["symbol", "day", "tile"], segment_exprs)
        )
        wavefronts = list(
            _iter_wavefronts(
                segments_df,
                endpoints_df,
                2 * math.ceil(normalized.longest / side) - 1,
                scope,
            )
        )
        paths_df = materialize(
            union_all(_backtrack_tiles(wavefronts, endpoints_df, side, scope))
        )
    cells_df = paths_df.selectExpr(*WARP_KEY, "inline(path)")
    matches_df = aggregate(
        cells_df, [*WARP_KEY, "last_a"], {"matched_row": "int(max(last_b))"}
    )
    costs_df = aggregate(paths_df, WARP_KEY, {"path_cost": "max(cost)"})
    paired_df = join_pair_rows(points_df, pairs_df, ["day", "row_no"])
    keyed_df = paired_df.withColumnsRenamed({"day_a": "day", "row_no_a": "last_a"})
    aligned_df = keyed_df.join(matches_df, [*WARP_KEY, "last_a"], "left")
    result_df = aligned_df.join(broadcast_if_small(costs_df), WARP_KEY, "left")
    return result_df.select(*PAIR_KEY, "ts", "matched_row", "path_cost")


def _iter_wavefronts(
    segments_df: DataFrame, warps_df: DataFrame, count: int, scope: CheckpointScope
) -> Iterator[DataFrame]:
    """Yield tiles by anti-diagonal, with inputs ``a`` and ``b`` and borders ``top`` and ``left``.

    A tile depends only on the tiles above it and to its left, so all tiles in a wavefront, across
    all pairs, run in one job.
    """

    def compute_borders(
        a: np.ndarray, b: np.ndarray, top: np.ndarray, left: np.ndarray
    ) -> dict:
        right = []
        for bottom in _iter_cost_rows(a, b, *_border_costs(a, b, top, left)):
            right.append(bottom[-1])
        return {"bottom": bottom, "right": right[1:]}

    borders_col = array_udf(
        compute_borders, "struct<bottom array<double>, right array<double>>"
    )
    empty_array = "CAST(array() AS array<double>)"
    successors = [
        {
            "tile_a": "tile_a + 1",
            "tile_b": "tile_b",
            "top": "far.bottom",
            "left": empty_array,
        },
        {
            "tile_a": "tile_a",
            "tile_b": "tile_b + 1",
            "top": empty_array,
            "left": "far.right",
        },
    ]
    ready_df = stack(
        warps_df,
        WARP_KEY,
        [{"tile_a": "0L", "tile_b": "0L", "top": empty_array, "left": empty_array}],
    )
    for _ in range(count):
        for name in "ab":
            join_keys = [f"coin_{name}", "day", f"tile_{name}"]
            ready_df = ready_df.join(segments_df.toDF(*join_keys, name), join_keys)
        repartitioned_df = ready_df.repartition(
            get_num_partitions(warps_df.sparkSession), *TILE_KEY
        )
        yield (
            wavefront_df := scope.keep(repartitioned_df.withColumn("far", borders_col))
        )
        ready_df = aggregate(
            stack(wavefront_df, WARP_KEY, successors),
            TILE_KEY,
            {"top": "max(top)", "left": "max(left)"},
        )


def _backtrack_tiles(
    wavefronts: list[DataFrame],
    endpoints_df: DataFrame,
    side: int,
    scope: CheckpointScope,
) -> Iterator[DataFrame]:
    """Backtrack each warping path from its last cell, yielding ``path`` and ``cost`` per tile."""

    def backtrack_tile(
        a: np.ndarray,
        b: np.ndarray,
        top: np.ndarray,
        left: np.ndarray,
        last_a: int,
        last_b: int,
    ) -> dict:
        (top, left), n_rows, n_cols = (
            _border_costs(a, b, top, left),
            last_a % side + 1,
            last_b % side + 1,
        )
        path, cost = _backtrack_path(
            a[:n_rows], b[:n_cols], top[: n_cols + 1], left[:n_rows]
        )
        return {"path": path + [last_a - n_rows, last_b - n_cols], "cost": cost}

    backtrack_col = array_udf(
        backtrack_tile, "struct<path array<array<bigint>>, cost double>"
    ).alias("found")
    path_expr = "transform(found.path, cell -> struct(cell[0] AS last_a, cell[1] AS last_b)) AS path"
    for wavefront_df in reversed(wavefronts):
        endpoints_df = with_columns(
            endpoints_df, {f"tile_{name}": f"last_{name} div {side}" for name in "ab"}
        )
        tiles_df = endpoints_df.join(wavefront_df, TILE_KEY).repartition(
            get_num_partitions(endpoints_df.sparkSession), *WARP_KEY
        )
        paths_df = scope.keep(
            tiles_df.select(*WARP_KEY, backtrack_col).selectExpr(
                *WARP_KEY, "found.cost", path_expr
            )
        )
        yield paths_df
        updated_df = paths_df.selectExpr(*WARP_KEY, "inline(slice(path, -1, 1))").where(
            "last_a >= 0"
        )
        endpoints_df = scope.keep(
            updated_df.union(
                endpoints_df.join(paths_df, WARP_KEY, "left_anti").select(
                    updated_df.columns
                )
            )
        )


def _border_costs(
    a: np.ndarray, b: np.ndarray, top: np.ndarray, left: np.ndarray
) -> tuple:
    """Return the minimum costs of the row above a tile (corner included) and the column to its left.

    Costs outside the matrix are infinite, except at the starting corner, which is set so that the
    first cell's distance is counted once.
    """
    corner = np.inf if len(left) else -abs(a[0] - b[0])
    top = top if len(top) else np.append(corner, np.full(len(b), np.inf))
    return top, left if len(left) else np.full(len(a), np.inf)


def _iter_cost_rows(
    a: np.ndarray, b: np.ndarray, top: np.ndarray, left: np.ndarray
) -> Iterator:
    """Iterate over a tile's cost rows, borders included, computing each as a running minimum."""
    padded = np.append(0.0, b)

    def compute_next_row(
        prev_row: np.ndarray, value_and_border: tuple[float, float]
    ) -> np.ndarray:
        cost = np.abs(padded - value_and_border[0])
        entry_cost = prev_row + cost
        np.minimum(entry_cost[1:], prev_row[:-1] + 2 * cost[1:], out=entry_cost[1:])
        cost[0], entry_cost[0] = 0, value_and_border[1]
        cumulative_cost = np.cumsum(cost)
        return cumulative_cost + np.minimum.accumulate(entry_cost - cumulative_cost)

    return accumulate(zip(a, left), compute_next_row, initial=top)


def _backtrack_path(
    a: np.ndarray, b: np.ndarray, top: np.ndarray, left: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the path from a tile's last cell back to a border (index 0), and that cell's cost.

    A matrix larger than ``GRID_CELLS`` is halved recursively, keeping only each half's top border,
    which finds the same path with less memory.
    """
    cost_rows = _iter_cost_rows(a, b, top, left)
    if len(a) > max(GRID_CELLS // len(top), 1):
        mid = len(a) // 2
        path, cost = _backtrack_path(
            a[mid:], b, next(islice(cost_rows, mid, None)), left[mid:]
        )
        path, j = path + [mid, 0], path[-1, 1]
        if j:
            path = np.vstack(
                [
                    path[:-1],
                    _backtrack_path(a[:mid], b[:j], top[: j + 1], left[:mid])[0],
                ]
            )
        return path, cost
    cost_matrix = list(cost_rows)
    i = len(a)
    j = len(b)
    path = [(i, j)]
    while i and j:
        above = cost_matrix[i - 1][j]
        diagonal = cost_matrix[i - 1][j - 1] + abs(a[i - 1] - b[j - 1])
        if cost_matrix[i][j - 1] < min(diagonal, above):
            j -= 1
        else:
            i, j = i - 1, j - int(diagonal <= above)
        path.append((i, j))
    return np.array(path), cost_matrix[-1][-1]
