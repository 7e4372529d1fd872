"""Rolling statistics, returns and gap filling. Unlike indicators, these accept partial windows."""

from collections.abc import Collection, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from barloom.functions.frames import lag, build_rolling_steps
from barloom.functions.numbers import relative_change
from barloom.functions.times import utc_date
from barloom.operators.arrays import to_float_array, sort_table, to_nullable_array
from barloom.operators.columns import stack
from barloom.operators.series import Series
from barloom.operators.steps import (
    Calculation,
    SeriesAggregate,
    Recurrence,
    RunningAggregate,
    running_count,
    combine_calculations,
)

PERIODS = (1, 5, 10, 60, 180)
DEFAULT_METRICS = ("std", "mean", "min", "max", "skew", "pct_change")
WINDOW_METRICS = ("count", "sum", "mean", "min", "max")
SHAPE_METRICS = ("median", "var", "std", "skew", "kurt")

# Window frames are processed in chunks of this many values so that they fit in the CPU cache.
MAX_CELLS_PER_CHUNK = 1 << 15


def split_by_day(series: Series) -> Series:
    """Split each series into one series per UTC day, adding ``day`` to the keys."""
    return series.restart_by("day", utc_date("ts"))


def forward_fill(column: str, output_col: str) -> Calculation:
    """Fill each row with the latest non-NULL value at or before it."""
    return [{output_col: RunningAggregate("last", column)}]


def interpolate(
    column: str, output_col: str, gap_rows_col: str | None = None
) -> Calculation:
    """Linearly interpolate interior gaps by row position and forward-fill trailing gaps.

    ``gap_rows_col`` names an optional column that counts the rows since the last non-NULL value.
    """
    row_no, point, left, right = (
        f"_{output_col}_{suffix}" for suffix in ("row", "known", "left", "right")
    )
    offset = f"{row_no} - {left}.position"
    slope = (
        f"try_divide({right}.value - {left}.value, {right}.position - {left}.position)"
    )
    return [
        {row_no: running_count("1")},
        {
            point: f"IF({column} IS NULL, NULL, struct({column} AS value, {row_no} AS position))"
        },
        {
            left: RunningAggregate("last", point),
            right: RunningAggregate("last", point, backward=True),
        },
        {
            output_col: f"{left}.value + coalesce({slope} * ({offset}), 0)",
            gap_rows_col or row_no: offset,
        },
    ]


def zscore(column: str, output_col: str = "zscore") -> Calculation:
    """Standardise over the whole series. All results are NULL if it has a gap or is constant."""
    mean, stddev, has_nulls = (
        f"_{output_col}_{suffix}" for suffix in ("mean", "spread", "gaps")
    )
    aggregates = {
        mean: SeriesAggregate(f"avg({column})"),
        stddev: SeriesAggregate(f"stddev_pop({column})"),
        has_nulls: SeriesAggregate(f"max({column} IS NULL)"),
    }
    return [
        aggregates,
        {output_col: f"IF({has_nulls}, NULL, try_divide({column} - {mean}, {stddev}))"},
    ]


def returns(filled_col: str, periods: Sequence[int] = PERIODS) -> Calculation:
    """Compute ``ret_<n>``, the relative change of a gap-filled price over each period."""
    return [
        {f"ret_{n}": relative_change(filled_col, lag(filled_col, n)) for n in periods}
    ]


def differences(column: str, periods: Sequence[int] = PERIODS) -> Calculation:
    """Compute ``<column>_diff_<n>``, the change over each period, without filling gaps."""
    return [{f"{column}_diff_{n}": f"{column} - {lag(column, n)}" for n in periods}]


def rolling(column: str, period: int, output_cols: Mapping[str, str]) -> Calculation:
    """Compute ``output_cols[metric]`` over the non-NULL values in the last ``period`` rows.

    The metrics are ``count``, ``sum``, ``mean``, ``min``, ``max``, ``median``, the sample ``var``
    and ``std``, the bias-corrected ``skew`` and ``kurt``, and ``pct_change`` and ``diff`` at a lag
    of ``period`` rows. Spark would recompute a moment or a median from scratch for every row, so
    windows that need one are aggregated in Arrow instead of with window functions.
    """
    _check_metrics(output_cols)
    prefix = f"_{column}_{period}_"
    filled_col = f"_{column}_filled"
    calculations = []
    if output_cols.keys() & SHAPE_METRICS:
        calculations.append(
            [_shape_metrics_recurrence(column, period, prefix, output_cols)]
        )
    elif output_cols.keys() & WINDOW_METRICS:
        aggregates = (
            build_rolling_steps(func, column, period, prefix + func, partial=True)
            for func in ("sum", "min", "max")
        )
        count = build_rolling_steps(
            "sum", f"int({column} IS NOT NULL)", period, f"{prefix}count", partial=True
        )
        mean = {f"{prefix}mean": f"try_divide({prefix}sum, {prefix}count)"}
        calculations.append([*combine_calculations(count, *aggregates), mean])
    if "pct_change" in output_cols:
        pct_change = {
            f"{prefix}pct_change": relative_change(filled_col, lag(filled_col, period))
        }
        calculations.append([*forward_fill(column, filled_col), pct_change])
    if "diff" in output_cols:
        calculations.append([{f"{prefix}diff": f"{column} - {lag(column, period)}"}])
    final_exprs = {
        "count": f"int({prefix}count)",
        "sum": f"IF({prefix}count > 0, {prefix}sum, NULL)",
    }
    return [
        *combine_calculations(*calculations),
        {name: final_exprs.get(m, prefix + m) for m, name in output_cols.items()},
    ]


def _check_metrics(metrics: Collection[str]) -> None:
    if unknown := set(metrics) - {
        *WINDOW_METRICS,
        *SHAPE_METRICS,
        "pct_change",
        "diff",
    }:
        raise ValueError(f"unknown rolling metrics {sorted(unknown)}")


def _shape_metrics_recurrence(
    column: str, period: int, prefix: str, requested: Collection[str]
) -> Recurrence:
    metrics = [
        m for m in (*WINDOW_METRICS, *SHAPE_METRICS) if m in requested or m == "count"
    ]

    def advance(state: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
        stats = _compute_frame_statistics(state, values, metrics)
        return [stats[metric] for metric in metrics]

    outputs = [prefix + metric for metric in metrics]
    return Recurrence(
        outputs, [column], advance, [np.nan] * (period - 1), sees_gaps=True
    )


def _compute_frame_statistics(
    state: np.ndarray, values: np.ndarray, metrics: Collection[str]
) -> dict[str, np.ndarray]:
    """Compute at least the requested ``metrics`` for each row's window frame.

    ``state`` holds the values preceding ``values`` and is updated in place. Frames are sorted as
    ranks instead of raw values because small integers sort faster than doubles.
    """
    period = len(state) + 1
    all_values = np.append(state, values)
    state[:], cum_counts = all_values[len(values) :], np.append(
        0, np.cumsum(~np.isnan(all_values))
    )
    uniques, ranks = np.unique(all_values, return_inverse=True)
    windows = sliding_window_view(
        ranks.astype("u2" if len(uniques) <= 1 << 16 else "u4"), period
    )
    counts = cum_counts[period:] - cum_counts[:-period]
    zero_filled = np.where(np.isnan(uniques), 0.0, uniques)
    n = counts.astype(float)
    chunk_size = max(MAX_CELLS_PER_CHUNK // period, 1)
    minimum, maximum, median, total, m2, m3, m4 = np.zeros((7, len(values)))
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(values), chunk_size)
    ):
        sorted_ranks, last_idx = windows[chunk].copy(), counts[chunk] - 1
        sorted_ranks.sort(axis=1)
        row_idx, chunk_values = np.arange(len(sorted_ranks)), zero_filled.take(
            sorted_ranks
        )
        minimum[chunk], maximum[chunk] = (
            uniques[sorted_ranks[:, 0]],
            uniques[sorted_ranks[row_idx, last_idx]],
        )
        if "median" in metrics:
            lower, upper = (
                uniques[sorted_ranks[row_idx, idx // 2]]
                for idx in (last_idx, last_idx + 1)
            )
            median[chunk] = (lower + upper) / 2
        total[chunk] = chunk_values.sum(axis=1)
        chunk_values -= np.clip(
            total[chunk] / n[chunk], minimum[chunk], maximum[chunk]
        )[:, None]
        if np.isnan(uniques[-1]):
            np.copyto(chunk_values, 0.0, where=sorted_ranks == len(uniques) - 1)
        squares = chunk_values * chunk_values
        m2[chunk] = np.einsum("ij,j->i", squares, np.ones(period))
        m3[chunk] = np.einsum("ij,ij->i", squares, chunk_values)
        if "kurt" in metrics:
            m4[chunk] = np.einsum("ij,ij->i", squares, squares)

    m2, m3, m4 = m2 / n, m3 / n, m4 / n
    variance = np.where(n > 1, m2 * n / (n - 1), np.nan)
    stats = {"count": n, "sum": np.where(n > 0, total, np.nan), "mean": total / n}
    stats |= {"min": minimum, "max": maximum, "var": variance, "std": np.sqrt(variance)}
    if "median" in metrics:
        stats["median"] = median
    if "skew" in metrics:
        skew = m3 / m2**1.5 * np.sqrt(n * (n - 1)) / (n - 2)
        stats["skew"] = np.where(n > 2, np.where(minimum == maximum, 0, skew), np.nan)
    if "kurt" in metrics:
        kurt = ((n + 1) * (m4 / m2**2 - 3) + 6) * (n - 1) / ((n - 2) * (n - 3))
        stats["kurt"] = np.where(n > 3, np.where(minimum == maximum, -3, kurt), np.nan)
    return stats


def rolling_features(
    series: Series,
    columns: Sequence[str] | Mapping[str, Sequence[str]],
    periods: Sequence[int] = PERIODS,
    metrics: Sequence[str] = DEFAULT_METRICS,
) -> Series:
    """Add ``<column>_<metric>_<period>`` for every combination.

    ``columns`` may also map each column to its own metrics.
    """
    metrics_by_column = (
        columns if isinstance(columns, Mapping) else dict.fromkeys(columns, metrics)
    )
    calculations = (
        rolling(
            column,
            period,
            {metric: f"{column}_{metric}_{period}" for metric in column_metrics},
        )
        for column, column_metrics in metrics_by_column.items()
        for period in periods
    )
    return series.add(*calculations)


def rolling_by_period(
    series: Series,
    column: str,
    output_cols: Mapping[str, str],
    periods: Sequence[int] = PERIODS,
) -> DataFrame:
    """Return :func:`rolling` statistics in long format, one row per input row and ``period``.

    Series that fit in one task and already need Arrow are emitted directly in long format, so no
    window has to sort and copy the columns of all periods.
    """
    _check_metrics(output_cols)
    is_double = (column, "double") in series.frame.dtypes
    if is_double and output_cols.keys() & SHAPE_METRICS and not series.is_split:
        return _periods_in_one_pass(series, column, output_cols, periods)
    wide_series = rolling_features(series, [column], periods, list(output_cols))
    projections = (
        {
            "period": period,
            **{
                name: f"{column}_{metric}_{period}"
                for metric, name in output_cols.items()
            },
        }
        for period in periods
    )
    return stack(wide_series.frame, [*series.keys, *series.order], projections)


def _periods_in_one_pass(
    series: Series, column: str, output_cols: Mapping[str, str], periods: Sequence[int]
) -> DataFrame:
    order = series.order
    id_cols = [*series.keys, *series.order]

    def compute_period_stats(rows: pa.Table, period: int) -> pa.Table:
        with np.errstate(all="ignore"):
            stats = _compute_frame_statistics(
                np.full(period - 1, np.nan), to_float_array(rows[column]), output_cols
            )
        metric_arrays = {
            metric: to_nullable_array(stats[metric])
            for metric in output_cols
            if metric in stats
        }
        metric_arrays["count"] = stats["count"].astype(np.int32)
        if "pct_change" in output_cols:
            filled = pc.fill_null_forward(rows[column])
            zero, one, null = pa.array([0, 1, None], pa.float64())
            lagged = _lag_array(
                pc.if_else(pc.equal(filled, zero), null, filled), period
            )
            metric_arrays["pct_change"] = pc.subtract(pc.divide(filled, lagged), one)
        if "diff" in output_cols:
            metric_arrays["diff"] = pc.subtract(
                rows[column], _lag_array(rows[column], period)
            )
        id_arrays = {name: rows[name] for name in id_cols} | {
            "period": np.full(len(rows), period, "i4")
        }
        return pa.table(
            id_arrays
            | {name: metric_arrays[metric] for metric, name in output_cols.items()}
        )

    def process_series(rows: pa.Table) -> pa.Table:
        rows = sort_table(rows, order)
        return pa.concat_tables(
            compute_period_stats(rows, period) for period in periods
        ).combine_chunks()

    schema = StructType([*series.frame.select(id_cols).schema]).add("period", "integer")
    for metric, name in output_cols.items():
        schema.add(name, "integer" if metric == "count" else "double")
    projected_df = series.clustered().select(*dict.fromkeys([*id_cols, column]))
    return projected_df.groupBy(*series.keys).applyInArrow(process_series, schema)


def _lag_array(column: pa.ChunkedArray, offset: int) -> pa.ChunkedArray:
    return pa.chunked_array([pa.nulls(offset, column.type), *column.chunks])[
        : len(column)
    ]
