"""Lagged cross-correlations between coin prices."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.functions import frames
from barloom.functions.times import timestamp_literal, minutes_between
from barloom.operators.arrays import to_float_array, sort_table
from barloom.operators.blocks import OWN
from barloom.operators.columns import aggregate, cogroup, stack, union_all, with_columns
from barloom.operators.joins import replicated_join
from barloom.operators.pairs import PAIR_KEY, build_pair_series
from barloom.operators.panel import PACKED_PRICE_CODEC, Panel, pack_prices
from barloom.session import block_rows, materialize

# A bundle holds the pairs between two groups of coins. These are approximate limits on the pairs
# per bundle and the bytes of price data per group.
PAIRS_PER_BUNDLE, GROUP_BYTES = 1 << 14, 1 << 26

# A single task replicates a coin's prices unless the coin can be in more bundles than this.
MAX_DIRECT_COPIES = 64

MOMENTS = ("n", "mean_a", "mean_b", "aa", "bb", "ab")
MOMENTS_SCHEMA = "coin_a string, coin_b string, lag int, " + ", ".join(
    f"{name} double" for name in MOMENTS
)


def round_lags(lags: Iterable[float]) -> list[int]:
    """Round lags to whole rows (half to even), then deduplicate and sort them."""
    return sorted({round(lag) for lag in lags})


def lagged_correlations(
    panel: Panel, pairs: DataFrame, lags: Iterable[float], period_filter: str = "true"
) -> DataFrame:
    """Correlate coin_a at row t with coin_b at row t - lag.

    Returns ``corr`` and ``n_rows`` per pair and ``lag``, using the timestamps that match
    ``period_filter`` and have a price for both coins. A positive lag means that coin_b leads. Tasks
    reduce prices to centred moments, so the pairs x lags x rows product is never materialised.
    """
    prices = panel.prices().where(period_filter)
    max_rows = panel.most_rows(period_filter)
    lags = round_lags(lags)
    if max_rows <= block_rows(prices.sparkSession):
        packed_prices = panel.price_lines(period_filter)
        moments_fn = partial(_overall_moments, lags)
        return _correlations_from_moments(
            _moments_by_bundle(packed_prices, pairs, moments_fn, MOMENTS_SCHEMA)
        )
    return pooled_correlations(_moments_by_block(prices, pairs, lags, max_rows))


def daily_lag_moments(
    prices: DataFrame,
    pairs: DataFrame,
    lags: Iterable[float],
    origin: datetime,
    max_rows: int,
) -> DataFrame:
    """Compute ``MOMENTS`` per pair, ``lag``, ``early_day`` and ``late_day``.

    The days are those of each observation's earlier and later row, counted from ``origin``. A
    period covers a contiguous range of a pair's shared rows, so merging the moments whose days both
    fall within the period gives its exact correlations.
    """
    lags, day_expr = (
        round_lags(lags),
        f"int(floor({minutes_between(timestamp_literal(origin), 'ts')} / 1440))",
    )
    if max_rows <= block_rows(prices.sparkSession):
        range_exprs = {"first": "min(row_no)", "n": "count(*)"}
        day_stats = sorted(
            aggregate(
                with_columns(prices, {"day": day_expr}), ["day"], range_exprs
            ).collect()
        )
        day_numbers, first_rows, row_counts = (
            np.array(day_stats, dtype=np.int64).reshape(-1, 3).T
        )
        moments_fn = partial(_daily_moments, lags, day_numbers, first_rows)
        schema = f"{MOMENTS_SCHEMA}, early_day int, late_day int"
        packed_prices = pack_prices(prices, int(row_counts.sum()))
        moments = _moments_by_bundle(
            packed_prices, pairs, moments_fn, schema, weight=len(day_stats)
        )
        return moments.select(*PAIR_KEY, "lag", "early_day", "late_day", *MOMENTS)
    lag_exprs = {
        f"{name}_{offset}": frames.lag(name, offset)
        for offset in sorted(set(map(abs, lags)))
        for name in ("price_a", "price_b", "day")
    }
    projections = (
        {
            "lag": lag,
            "early_day": f"day_{abs(lag)}",
            "a": "price_a" if lag > 0 else f"price_a_{-lag}",
            "b": f"price_b_{lag}" if lag > 0 else "price_b",
        }
        for lag in lags
    )
    lagged = build_pair_series(prices, pairs, max_rows).add(
        [{"day": day_expr}, lag_exprs]
    )
    observations = stack(
        lagged.frame, [*PAIR_KEY, "day AS late_day"], projections
    ).dropna(subset="early_day")
    moment_exprs = {
        "n": "double(count(*))",
        # The mean of a constant series must be exact, or merging would add spurious variance.
        **{f"mean_{x}": f"IF(min({x}) = max({x}), min({x}), avg({x}))" for x in "ab"},
        **{x + x: f"count(*) * var_pop({x})" for x in "ab"},
        "ab": "count(*) * covar_pop(a, b)",
    }
    return aggregate(
        observations, [*PAIR_KEY, "lag", "early_day", "late_day"], moment_exprs
    )


def pooled_correlations(moments: DataFrame) -> DataFrame:
    """Compute ``corr`` and ``n_rows`` per pair and ``lag`` from ``MOMENTS`` of disjoint samples."""
    return _correlations_from_moments(_merge_moments(moments))


def _correlations_from_moments(moments: DataFrame) -> DataFrame:
    corr_expr = "try_divide(ab, sqrt(aa) * sqrt(bb)) AS corr"
    return moments.selectExpr(*PAIR_KEY, "lag", "bigint(n) AS n_rows", corr_expr)


def _lagged_moments(
    a: np.ndarray, b: np.ndarray, lags: Sequence[int], start: int
) -> np.ndarray:
    """Return ``MOMENTS`` per lag for observations whose later row is at or after ``start``."""
    moments = np.zeros((len(lags), len(MOMENTS)))
    for row, lag in zip(moments, lags):
        first = max(start, abs(lag))
        if first >= len(a):
            continue
        late = slice(first, None)
        early = slice(first - abs(lag), len(a) - abs(lag))
        x, y = (a[late], b[early]) if lag > 0 else (a[early], b[late])
        # Subtract the first value so that a constant series has centred moments of exactly 0.
        dx, dy = x - x[0], y - y[0]
        shift_x, shift_y = dx.mean(), dy.mean()
        dx, dy = dx - shift_x, dy - shift_y
        row[:] = len(x), x[0] + shift_x, y[0] + shift_y, dx @ dx, dy @ dy, dx @ dy
    return moments


def _overall_moments(
    lags: Sequence[int], a: np.ndarray, b: np.ndarray, rows: np.ndarray
) -> Iterator[list]:
    yield [lags, *_lagged_moments(a, b, lags, 0).T]


def _daily_moments(
    lags: Sequence[int],
    numbers: np.ndarray,
    firsts: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    rows: np.ndarray,
) -> Iterator[list]:
    """Yield the moments for each lag, grouped by the days of the earlier and later row.

    ``numbers`` holds the day numbers and ``firsts`` holds the first row number of each day.
    """
    days = numbers[np.searchsorted(firsts, rows, side="right") - 1]
    for lag in (lag for lag in lags if abs(lag) < len(rows)):
        late = slice(abs(lag), None)
        early = slice(len(rows) - abs(lag))
        starts = np.flatnonzero(np.append(True, np.diff(days[late] + days[early])))
        counts = np.diff(starts, append=len(rows) - abs(lag))
        means = []
        centred = []
        for x in (a[late], b[early]) if lag > 0 else (a[early], b[late]):
            offsets = x - x[starts].repeat(counts)
            shifts = np.add.reduceat(offsets, starts) / counts
            means.append(x[starts] + shifts)
            centred.append(offsets - shifts.repeat(counts))
        dx, dy = centred
        sums = (np.add.reduceat(terms, starts) for terms in (dx * dx, dy * dy, dx * dy))
        yield [
            np.full(len(counts), lag),
            counts,
            *means,
            *sums,
            days[early][starts],
            days[late][starts],
        ]


def _moments_table(
    pairs: pa.Table, lags: Sequence[int], moments: list[np.ndarray]
) -> pa.Table:
    repeated = pairs.take(np.repeat(np.arange(len(moments)), len(lags)))
    columns = {side: repeated[side] for side in PAIR_KEY}
    columns["lag"] = np.tile(np.array(lags, dtype=np.int32), len(moments))
    return pa.table(columns | dict(zip(MOMENTS, np.concatenate(moments).T)))


def _moments_by_bundle(
    packed_prices: DataFrame,
    pairs: DataFrame,
    moments_fn: Callable,
    schema: str,
    weight: int = 1,
) -> DataFrame:
    """Compute moments for series that fit in one block, bundling pairs by their coins' hash groups.

    A coin's packed prices are shuffled at most once per group, however many pairs it is in.
    ``moments_fn`` takes a pair's aligned prices and row numbers, and yields the output columns that
    follow the pair key. ``weight`` is the number of output rows per pair and lag, and is used to
    size the bundles.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compute_moments(bundle: pa.Table, prices: pa.Table) -> pa.Table:
        index_by_symbol = {
            symbol: i for i, symbol in enumerate(prices["symbol"].to_pylist())
        }
        first_rows = prices["first"].to_pylist()
        lengths = prices["length"].to_pylist()

        def unpack_prices(i: int, start: int, end: int) -> np.ndarray:
            buffer = pa.decompress(
                prices["line"][i].as_buffer(), 8 * lengths[i], PACKED_PRICE_CODEC
            )
            return np.frombuffer(buffer)[
                start - first_rows[i] : max(start, end) - first_rows[i]
            ]

        pair_indices, chunks = [], []
        for pair_index, pair in enumerate(bundle.select(PAIR_KEY).to_pylist()):
            coin_indices, start = [
                index_by_symbol.get(pair[side]) for side in PAIR_KEY
            ], 0
            a = b = np.empty(0)
            if None not in coin_indices:
                start = max(first_rows[i] for i in coin_indices)
                end = min(first_rows[i] + lengths[i] for i in coin_indices)
                a, b = (unpack_prices(i, start, end) for i in coin_indices)
            shared_rows = np.flatnonzero(~(np.isnan(a) | np.isnan(b)))
            for columns in moments_fn(
                a[shared_rows], b[shared_rows], start + shared_rows
            ):
                pair_indices.append(np.full(len(columns[0]), pair_index))
                chunks.append(columns)
        if not chunks:
            return arrow_schema.empty_table()
        key_columns = bundle.select(PAIR_KEY).take(np.concatenate(pair_indices)).columns
        return pa.table(
            [*key_columns, *map(np.concatenate, zip(*chunks))], arrow_schema.names
        ).cast(arrow_schema)

    pairs = materialize(pairs)
    parallelism = packed_prices.sparkSession.sparkContext.defaultParallelism
    min_bundles = max(weight * pairs.count() / PAIRS_PER_BUNDLE, 2 * parallelism)
    total_bytes = packed_prices.selectExpr("nvl(sum(length(line)), 0)").first()[0]
    num_groups = math.ceil(max(math.sqrt(2 * min_bundles), total_bytes / GROUP_BYTES))
    group_ids = ", ".join(f"pmod(xxhash64({side}), {num_groups})" for side in PAIR_KEY)
    bundles = with_columns(
        pairs, {"bundle": f"least({group_ids}) * {num_groups} + greatest({group_ids})"}
    )
    bundle_symbols = bundles.selectExpr(
        "bundle", "explode(array(coin_a, coin_b)) AS symbol"
    ).distinct()
    if num_groups > MAX_DIRECT_COPIES:
        bundle_prices = replicated_join(packed_prices, bundle_symbols, "symbol")
    else:
        bundle_prices = packed_prices.join(
            bundle_symbols.hint("shuffle_hash"), "symbol"
        )
    cogrouped = cogroup(
        bundles, bundle_prices.repartition(num_groups**2, "bundle"), ["bundle"]
    )
    return cogrouped.applyInArrow(compute_moments, schema)


def _moments_by_block(
    prices: DataFrame, pairs: DataFrame, lags: Sequence[int], max_rows: int
) -> DataFrame:
    """Compute partial moments per block of a pair's shared rows, for multi-block series."""

    def compute_moments(block: pa.Table) -> pa.Table:
        block = sort_table(block, ["ts"])
        overlap_size = block.num_rows - int(to_float_array(block[OWN]).sum())
        a = to_float_array(block["price_a"])
        b = to_float_array(block["price_b"])
        return _moments_table(block, lags, [_lagged_moments(a, b, lags, overlap_size)])

    blocks = build_pair_series(prices, pairs, max_rows).in_blocks(
        before=max(map(abs, lags))
    )
    lag_expr = f"explode(array({', '.join(map(str, lags))})) AS lag"
    empty_moments = pairs.selectExpr(*PAIR_KEY, lag_expr, "0D AS n")
    return union_all(
        [
            blocks.applyInArrow(compute_moments, MOMENTS_SCHEMA).where("n > 0"),
            empty_moments,
        ]
    )


def _merge_moments(partial_moments: DataFrame) -> DataFrame:
    """Merge centred moments by adding the within-block and between-block sums of products."""
    offset_exprs = {
        f"d{side}": f"mean_{side} - min(mean_{side}) OVER (PARTITION BY coin_a, coin_b, lag)"
        for side in "ab"
    }
    merged_exprs = {
        x
        + y: f"sum({x}{y} + n * d{x} * d{y}) - try_divide(sum(n * d{x}) * sum(n * d{y}), sum(n))"
        for x, y in ("aa", "bb", "ab")
    }
    return aggregate(
        with_columns(partial_moments, offset_exprs),
        [*PAIR_KEY, "lag"],
        {"n": "sum(n)", **merged_exprs},
    )
