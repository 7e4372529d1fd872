"""Ordered series in a long-format table, and calculations that scale to any series length."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import chain, groupby
from typing import Self

from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps

from barloom.functions.frames import WINDOW_MARKER, lag
from barloom.functions.numbers import all_not_null
from barloom.operators import blocks, recurrences
from barloom.operators.blocks import BLOCK, GROUP, OWN, ROW
from barloom.operators.columns import aggregate, cogroup, union_all, with_columns
from barloom.operators.steps import (
    Calculation,
    Layer,
    SeriesAggregate,
    Recurrence,
    RunningAggregate,
    reach,
    reads_other_rows,
    combine_calculations,
)
from barloom.session import (
    CheckpointScope,
    block_rows,
    broadcast_if_small,
    materialize,
    get_num_partitions,
)

# Maximum number of values of one series that a Python pass may return in a single row.
ROW_CELLS = 1 << 23


def max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group, using map-side aggregation."""
    return _max_and_total_rows(df, keys)[0]


def add_row_wise(df: DataFrame, steps: Calculation) -> DataFrame:
    """Apply a row-wise calculation, which needs no ordering, to any DataFrame."""
    return reduce(with_columns, steps, df)


@dataclass(frozen=True)
class Series:
    """A table in which ``keys`` identify a series and ``order`` uniquely orders its rows.

    ``longest`` is an upper bound on the row count of any series. If that fits in a block, all
    calculations share one shuffle by ``keys``. Otherwise long series are split into blocks that
    run in parallel, with the same results.

    ``is_numbered`` means that ``row_no`` numbers each series' rows without gaps, ``is_clustered``
    that the table is already partitioned by series, and ``is_even`` that no series is known to be
    much shorter than the longest. A stored table of long series is bucketed by series and block
    instead, with ``buckets`` as the bucket count. ``n_rows`` is the approximate total row count,
    if known; the number of tasks scales with it.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    longest: int
    is_numbered: bool = False
    is_clustered: bool = False
    is_even: bool = False
    buckets: int = 0
    n_rows: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str] = ("symbol",),
        order: Sequence[str] = ("ts",),
        longest: int | None = None,
        n_rows: int = 0,
    ) -> Self:
        """Wrap a DataFrame, computing the maximum series length unless ``longest`` is given."""
        if longest is None:
            longest, n_rows = _max_and_total_rows(df, keys)
        return cls(df, tuple(keys), tuple(order), longest, n_rows=n_rows)

    @property
    def is_split(self) -> bool:
        """Whether some series may be too long for one task."""
        return self.longest > block_rows(self.frame.sparkSession)

    def add(self, *calculations: Calculation) -> Self:
        """Add the columns of independent calculations, sharing windows and Python passes."""
        if self.is_split and not self.is_even:
            subset_dfs = (
                subset.numbered().add(*calculations).frame
                for subset in self._by_length()
            )
            return replace(
                self, frame=union_all(subset_dfs), is_numbered=True, is_clustered=False
            )
        series = self.numbered() if self.is_split else self
        input_cols = set(series.frame.columns)
        passes = [
            list(steps)
            for _, steps in groupby(combine_calculations(*calculations), key=type)
        ]
        for next_index, steps in enumerate(passes, start=1):
            if isinstance(steps[0], Recurrence):
                required_cols = input_cols.union(
                    re.findall(r"\w+", repr(passes[next_index:]))
                )
                needs_partitioning = any(
                    isinstance(step, Recurrence) or reads_other_rows(step)
                    for step in chain(*passes[next_index:])
                )
                series = series._recur(steps, required_cols, needs_partitioning)
            else:
                series = (
                    series._add_in_blocks(steps)
                    if self.is_split
                    else series._add_whole(steps)
                )
        temp_cols = [
            name
            for name in series.frame.columns
            if name[0] == "_" and name not in input_cols
        ]
        return series.with_frame(series.frame.drop(*temp_cols))

    def table(self, *columns: str) -> DataFrame:
        """Return the key and ordering columns plus the given columns or SQL expressions."""
        return self.frame.selectExpr(*self.keys, *self.order, *columns)

    def select(self, *columns: str) -> Self:
        """Keep only these value columns. Spark cannot prune the input of a Python pass by itself."""
        position_cols = [ROW] * self.is_numbered + [BLOCK] * self._is_stored_in_blocks
        return self.with_frame(self.table(*position_cols, *columns))

    def with_frame(self, df: DataFrame) -> Self:
        """Return a copy backed by ``df``, which must hold the same rows or a subset of whole series."""
        return replace(self, frame=df)

    def trim(self, condition: str) -> Self:
        """Filter each series to one contiguous range of rows, preserving row numbers."""
        return self.with_frame(self.frame.where(condition))

    def where(self, condition: str) -> Self:
        """Filter rows and drop the row numbers, so the remaining rows count as consecutive."""
        return replace(
            self, frame=self.frame.where(condition).drop(ROW), is_numbered=False
        )

    def restart_by(self, name: str, expr: str) -> Self:
        """Split each series by the value of an expression, such as the day."""
        df = with_columns(self.frame, {name: expr}).drop(ROW)
        keys = (*self.keys, name)
        if self.is_split:
            return self.of(df, keys, self.order)
        return replace(self, frame=df, keys=keys, is_numbered=False)

    def numbered(self) -> Self:
        """Add ``row_no``, the zero-based row number within each series."""
        if self.is_numbered:
            return self
        if self.is_split:
            df = blocks.number_rows(self.frame, self.keys, self.order)
        else:
            row_number = (
                f"row_number() OVER ({_window_spec_sql(self.keys, self.order)}) - 1L"
            )
            df = with_columns(self.clustered(), {ROW: row_number})
        return replace(self, frame=df, is_numbered=True, is_clustered=not self.is_split)

    def in_blocks(self, before: int = 0, after: int = 0) -> GroupedData:
        """Group consecutive rows into bounded blocks; ``OWN`` is false on overlap rows."""
        if not self.is_split:
            return with_columns(self.clustered(), {OWN: "true"}).groupBy(*self.keys)
        return self._cut(self.numbered().frame, before, after).groupBy(GROUP)

    def cogroup(self, other_df: DataFrame) -> PandasCogroupedOps:
        """Cogroup each bounded block with the rows of ``other_df`` for the same series."""
        if not self.is_split:
            return cogroup(self.clustered(), other_df, self.keys)
        blocks_df = self._cut(materialize(self.numbered().frame), 0, 0)
        groups_df = blocks_df.select(*self.keys, GROUP).distinct()
        return cogroup(blocks_df, other_df.join(groups_df, list(self.keys)), [GROUP])

    def materialized(self) -> Self:
        """Materialize the rows for reuse. Trimmed series may now fit in a block."""
        df = materialize(self.frame)
        longest = max_group_size(df, self.keys) if self.is_split else self.longest
        return replace(self, frame=df, longest=longest, is_clustered=False)

    def cached(self, scope: CheckpointScope) -> Self:
        """Persist the rows while ``scope`` is open; clustered, unsplit series avoid a reshuffle."""
        if self.is_split or not self.is_clustered:
            return self.materialized()
        df = scope.cache(self.frame)
        return replace(self, frame=df, n_rows=df.count())

    def reusable(self) -> Self:
        """Prepare the rows for multiple consumers.

        Clustered, unsplit series are recomputed or reread, since a checkpoint would store every
        wide row and need a shuffle for each consumer. Other series are materialized once.
        """
        return self if self.is_clustered and not self.is_split else self.materialized()

    def checked(self) -> Self:
        """Add an assertion that fails any job reading the rows if a key is null or duplicated."""
        columns = (*self.keys, *self.order)
        sort_key = f"struct({', '.join(self.order)})"
        is_valid = f"{all_not_null(*columns)} AND NOT {sort_key} <=> {lag(sort_key)}"
        flagged = self.add([{"is_sound": is_valid}])
        assertion = f"assert_true(is_sound, '{', '.join(columns)} must be filled and unique') IS NULL"
        return flagged.with_frame(flagged.frame.where(assertion).drop("is_sound"))

    def clustered(self) -> DataFrame:
        """Return the DataFrame with each series in one partition; only for unsplit series."""
        if self.is_clustered:
            return self.frame
        return self.frame.repartition(
            get_num_partitions(self.frame.sparkSession, self.n_rows), *self.keys
        )

    @property
    def _is_stored_in_blocks(self) -> bool:
        return self.is_clustered and self.buckets > 0

    def _by_length(self) -> list[Self]:
        """Separate long series from short ones, so only long series incur the block overhead."""
        block_size = block_rows(self.frame.sparkSession)
        series_key = f"struct({', '.join(self.keys)})"
        keyed_df = with_columns(materialize(self.frame), {"_series": series_key})
        flags_df = materialize(
            aggregate(keyed_df, ["_series"], {"is_long": f"count(*) > {block_size}"})
        )
        n_long, n_series = flags_df.selectExpr("count_if(is_long)", "count(*)").first()
        long_keys_df = broadcast_if_small(flags_df.where("is_long"), n_long)

        def select_subset(how: str, longest: int) -> Self:
            df = keyed_df.join(long_keys_df, "_series", how).drop("_series")
            return replace(
                self, frame=df, longest=longest, is_clustered=False, is_even=True
            )

        subsets = [select_subset("left_semi", self.longest)] if n_long else []
        return (
            subsets
            if 0 < n_long == n_series
            else [*subsets, select_subset("left_anti", block_size)]
        )

    def _cut(self, df: DataFrame, before: int, after: int) -> DataFrame:
        blocks_df = blocks.split_into_blocks(df, self.keys, before, after)
        return blocks_df.repartition(
            get_num_partitions(df.sparkSession, self.n_rows), GROUP
        )

    def _add_whole(self, layers: Sequence[Layer]) -> Self:
        needs_window = any(map(reads_other_rows, layers))
        df = self.clustered() if needs_window else self.frame
        df = _add_layers(df, layers, self.keys, self.order)
        return replace(self, frame=df, is_clustered=self.is_clustered or needs_window)

    def _add_in_blocks(self, layers: Sequence[Layer]) -> Self:
        """Apply layers per block, splitting once with enough overlap for all window frames.

        Unbounded aggregates are computed by joining totals onto the blocks.
        """
        if not any(map(reads_other_rows, layers)):
            return self._add_whole(layers)
        sql_layers = [_filter_by_type(layer, str) for layer in layers]

        def get_overlap(start: int) -> tuple[int, int]:
            return reach(sql_layers[start:], "back"), reach(sql_layers[start:], "ahead")

        if self._is_stored_in_blocks:
            df = blocks.split_bucketed_into_blocks(
                self.frame, self.keys, self.buckets, *get_overlap(0)
            )
            group_keys = [*self.keys, BLOCK]
        else:
            source_df = self.frame if sql_layers == layers else materialize(self.frame)
            df = self._cut(source_df, *get_overlap(0))
            group_keys = [GROUP]
        for next_index, layer in enumerate(layers, start=1):
            if running_aggs := _filter_by_type(layer, RunningAggregate):
                df = blocks.add_running_aggregates(
                    df, group_keys, running_aggs, *get_overlap(next_index)
                )
            if series_aggs := _filter_by_type(layer, SeriesAggregate):
                df = blocks.add_series_aggregates(df, series_aggs)
            df = _add_layers(df, [_filter_by_type(layer, str)], group_keys, [ROW])
        return self.with_frame(df.where(OWN).drop(GROUP, OWN))

    def _recur(
        self,
        steps: Sequence[Recurrence],
        required_cols: set[str],
        needs_partitioning: bool,
    ) -> Self:
        def prune_columns(names: Iterable[str]) -> list[str]:
            return [name for name in names if name[0] != "_" or name in required_cols]

        output_cols = prune_columns(
            dict.fromkeys(name for step in steps for name in step.outputs)
        )
        passthrough_cols = prune_columns(
            name for name in self.frame.columns if name not in output_cols
        )
        if self.is_split:
            df = recurrences.run_in_blocks(
                self.frame, self.keys, steps, passthrough_cols, output_cols
            )
            return replace(self, frame=df, is_clustered=False)
        dtypes = {
            dtype
            for name, dtype in self.frame.dtypes
            if name in passthrough_cols and name not in self.keys
        }
        fits_in_row = self.longest * len(passthrough_cols + output_cols) <= ROW_CELLS
        stays_clustered = (
            needs_partitioning
            and fits_in_row
            and bool(output_cols)
            and dtypes.issubset(recurrences.PRIMITIVE_TYPES)
        )
        run = (
            recurrences.run_preserving_partitioning
            if stays_clustered
            else recurrences.run_per_series
        )
        df = run(
            self.clustered(),
            self.keys,
            self.order,
            steps,
            passthrough_cols,
            output_cols,
        )
        return replace(self, frame=df, is_clustered=stays_clustered)


def _max_and_total_rows(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Return the row count of the largest group and the total row count."""
    sizes_df = aggregate(df, keys, {"_size": "count(*)"})
    return tuple(
        sizes_df.selectExpr("nvl(max(_size), 0)", "nvl(sum(_size), 0)").first()
    )


def _window_spec_sql(keys: Sequence[str], order: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"


def _add_layers(
    df: DataFrame, layers: Sequence[Layer], keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    def bind_window(expr: str | RunningAggregate | SeriesAggregate) -> str | Column:
        if isinstance(expr, str):
            return WINDOW_MARKER.sub(_window_spec_sql(keys, order), expr)
        return expr.over(keys, order)

    for layer in layers:
        df = with_columns(df, {name: bind_window(expr) for name, expr in layer.items()})
    return df


def _filter_by_type(layer: Layer, expr_type: type) -> Layer:
    return {name: expr for name, expr in layer.items() if isinstance(expr, expr_type)}
