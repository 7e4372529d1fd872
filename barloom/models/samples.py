"""Classifier training data, partitioned into blocks across the cluster.

A sample is the training set for one coin, horizon and fold. Fitting needs only additive statistics,
so each pass is a single job for all samples: blocks compute partial sums, a ``groupBy`` aggregates
them per sample, and the models, stored as DataFrame rows, are updated from the totals.
"""

import json
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, wraps
from typing import Self

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.functions.numbers import total
from barloom.operators.arrays import apply_to_groups, parameter_names
from barloom.operators.columns import aggregate, with_columns
from barloom.session import (
    CheckpointScope,
    block_rows,
    broadcast_if_small,
    bind_to_session,
    clone_session,
)

BLOCK = ["sample", "block"]
PART = ["sample", "part", "length"]

# Maximum values per part of a partial sum, maximum values per block, and target values per task.
PART_CELLS = 1 << 13
BLOCK_CELLS = 1 << 21
TASK_CELLS = 1 << 24

# Maximum number of partial sums merged at once; any more are merged by tree aggregation.
FAN_IN = 16

# Number of rows a task processes at a time, which keeps its temporary arrays small.
ROWS_PER_CHUNK = 1 << 12

# Every pass runs the same small plan, so fix the partitioning once to avoid reshuffling the blocks.
PASS_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.execution.useObjectHashAggregateExec": "false",
    "spark.sql.inMemoryColumnarStorage.batchSize": "128",
}

_SUM_PARTIALS_SQL = """reduce(
    slice(shares.cells, 2, size(shares)), get(shares, 0).cells,
    (sums, cells) -> zip_with(sums, cells, (a, b) -> a + b)
)"""


@dataclass(frozen=True)
class DistributedSamples:
    """A distributed collection of training samples, keyed by ``sample`` ID.

    ``moments`` has one row per sample: its sorted ``classes``, their ``counts``, their feature
    ``means`` and ``variances``, and the IDs of its ``blocks``, which span at most ``most_blocks``.
    For each row in a block, a pass can read ``x`` (the features), ``labels`` (the index into
    ``classes``) and ``lots`` (a hash of the timestamp).
    """

    moments: DataFrame
    blocks: DataFrame
    most_blocks: int
    scratch: CheckpointScope

    @classmethod
    @contextmanager
    def of(cls, df: DataFrame) -> Iterator[Self]:
        """Partition rows with ``sample``, ``row_no``, ``ts``, ``target`` and ``x`` into blocks.

        The blocks are cached. All data persisted by passes over them is cleaned up on exit.
        """
        spark = df.sparkSession
        length_sql = f"greatest(least({block_rows(spark)}, {BLOCK_CELLS} div size(x)), 1) AS length"
        projected_df = df.selectExpr(
            "sample", "row_no", "ts", "target", "x", length_sql
        )
        df = with_columns(projected_df, {"block": "row_no div length"})
        with CheckpointScope() as scope:
            moments = scope.keep(_class_moments(df))
            n_blocks, max_blocks, n_cells = moments.selectExpr(
                "nvl(sum(size(blocks)), 1)",
                "nvl(max(array_max(blocks) - array_min(blocks)), 0) + 1",
                f"nvl(sum({total('counts')} * size(means[0])), 0)",
            ).first()
            slots = min(n_blocks, spark.sparkContext.defaultParallelism)
            conf = {
                "spark.sql.shuffle.partitions": str(
                    max(slots, math.ceil(n_cells / TASK_CELLS))
                )
            }
            session = clone_session(spark, PASS_SPARK_CONF | conf)
            moments = bind_to_session(moments, session)
            blocks = scope.cache(
                _assign_to_blocks(bind_to_session(df, session), moments, n_blocks)
            )
            yield cls(moments, blocks, max_blocks, scope)

    def only(self, sample_ids: DataFrame) -> Self:
        """Filter to the samples in ``sample_ids``. ``blocks`` is left unfiltered."""
        sample_ids = bind_to_session(sample_ids, self.moments.sparkSession)
        moments = self.scratch.keep(
            self.moments.join(sample_ids, "sample", "left_semi")
        )
        return replace(self, moments=moments)

    def rows(self, models: DataFrame | None = None) -> DataFrame:
        """Return the rows of these samples, optionally limited to the samples in ``models``."""
        block_keys = _explode_blocks(self.moments if models is None else models)
        return self.blocks.join(block_keys.hint("shuffle_hash"), BLOCK, "left_semi")

    def per_block(self, models: DataFrame, func: Callable, fields: str) -> DataFrame:
        """Apply ``func`` to each block of the models' samples, with output schema ``fields``.

        The parameter names of ``func`` select the block and model columns passed to it.
        """
        inputs = (
            _select_required_columns(df, BLOCK, func)
            for df in (self.rows(models), _explode_blocks(models))
        )
        return apply_to_groups(*inputs, BLOCK, func, fields).select(*BLOCK, "found.*")

    def totals(self, models: DataFrame, share: Callable) -> DataFrame:
        """Aggregate by ``sample`` the partial sums that ``share`` returns for each block.

        Each array of ``length`` values is shuffled in parts to bound the row size for wide models.
        Partial sums are added in block order, so results are bitwise reproducible.
        """

        @wraps(share)
        def compute_parts(**columns) -> Iterator[dict]:
            sums = share(**columns)
            n_parts = math.ceil(len(sums) / PART_CELLS)
            for i, part in enumerate(
                np.pad(sums, (0, -len(sums) % n_parts)).reshape(n_parts, -1)
            ):
                yield {"part": i, "length": len(sums), "cells": part}

        def sum_partials(partials: DataFrame, *keys: str) -> DataFrame:
            agg_exprs = {"shares": "sort_array(collect_list(struct(block, cells)))"}
            grouped_df = aggregate(partials, [*PART, *keys], agg_exprs)
            return grouped_df.selectExpr(*PART, *keys, f"{_SUM_PARTIALS_SQL} AS cells")

        partials = self.per_block(
            models, compute_parts, "part int, length int, cells array<double>"
        )
        for _ in range(math.ceil(math.log(self.most_blocks, FAN_IN)) - 1):
            merged_df = sum_partials(
                with_columns(partials, {"run": f"block div {FAN_IN}"}), "run"
            )
            partials = merged_df.withColumnRenamed("run", "block")
        return sum_partials(partials.repartition("sample").sortWithinPartitions(*PART))

    def solve(
        self, models: DataFrame, share: Callable, step: Callable, fields: str
    ) -> DataFrame:
        """Run one pass, adding or replacing each model's ``fields`` with the result of ``step``.

        ``step`` receives ``totals`` and the model columns named by its parameters. If ``fields``
        includes ``error``, numerical failures are recorded there and do not affect other models.
        """
        field_names = StructType.fromDDL(fields).names

        def update(
            part: np.ndarray, length: np.ndarray, cells: np.ndarray, **model
        ) -> list[dict]:
            try:
                return [
                    step(totals=cells[np.argsort(part)].ravel()[: length[0]], **model)
                ]
            except (ArithmeticError, ValueError) as error:
                if "error" not in field_names:
                    raise
                return [{"error": f"{type(error).__name__}: {error}"}]

        unchanged = F.struct(models.drop(*field_names).columns)
        params_df = _select_required_columns(
            models.withColumn("unchanged", unchanged), ["sample", "unchanged"], step
        )
        totals = self.totals(models, share)
        updated_df = apply_to_groups(
            totals, params_df, ["sample"], update, fields, carried=["unchanged"]
        )
        return updated_df.select("unchanged.*", "found.*")

    def advance(
        self,
        models: DataFrame,
        run_pass: Callable[[DataFrame], DataFrame],
        active: str = "true",
    ) -> DataFrame:
        """Run one pass on the ``active`` models and replace ``models`` with a new checkpoint."""
        updated_df = run_pass(models.where(active)).select(models.columns)
        combined_df = updated_df.unionByName(models.where(f"NOT ({active})"))
        return self.scratch.keep(combined_df.repartition("sample"), replacing=models)


@dataclass(frozen=True)
class LocalSample:
    """A training sample held in a single task's memory, so its passes need no shuffle."""

    x: np.ndarray
    labels: np.ndarray
    lots: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The row count per class."""
        return np.bincount(self.labels).astype(float)

    @cached_property
    def means(self) -> np.ndarray:
        """The mean per class and feature. Shifting by a class's first row keeps constants exact."""
        first_rows = self.x[np.unique(self.labels, return_index=True)[1]]
        return first_rows + self._class_means(lambda x, labels: x - first_rows[labels])

    @cached_property
    def variances(self) -> np.ndarray:
        """The population variance per class and feature."""
        return self._class_means(lambda x, labels: np.square(x - self.means[labels]))

    def totals(self, share: Callable, **model) -> np.ndarray:
        """Run one pass, summing the results of ``share`` over chunks of ``x`` and ``labels``."""
        return sum(
            share(self.x[idx], self.labels[idx], **model)
            for idx in chunk_slices(len(self.x))
        )

    def _class_means(self, transform: Callable) -> np.ndarray:
        one_hot = np.eye(len(self.counts))
        sums = self.totals(lambda x, labels: one_hot[:, labels] @ transform(x, labels))
        return sums / self.counts[:, None]


class Learner(ABC):
    """Base class for classifiers. Instance attributes are hyperparameters saved with each model."""

    @abstractmethod
    def fit(self, samples: DistributedSamples) -> DataFrame:
        """Fit each ``sample`` and return the applicable ``PARAMETER_FIELDS`` and any ``error``."""

    def fit_one(self, sample: LocalSample) -> dict:
        """Fit one in-memory sample, returning the same parameters as ``fit``. Optional."""
        raise NotImplementedError

    @property
    def fits_in_task(self) -> bool:
        """Whether the class that defines ``fit`` also defines ``fit_one``."""
        return "fit_one" in next(
            vars(cls) for cls in type(self).__mro__ if "fit" in vars(cls)
        )

    @property
    def kind(self) -> str:
        """The classifier name recorded in saved models."""
        return type(self).__name__

    @property
    def settings(self) -> str:
        """The hyperparameters as JSON: everything a fit depends on besides the training data."""
        return json.dumps(vars(self), sort_keys=True, default=repr)


def chunk_slices(n_rows: int) -> Iterator[slice]:
    """Return slices that cover ``n_rows`` rows in chunks of ``ROWS_PER_CHUNK``."""
    return (
        slice(start, start + ROWS_PER_CHUNK)
        for start in range(0, n_rows, ROWS_PER_CHUNK)
    )


def _select_required_columns(
    df: DataFrame, keys: list[str], func: Callable
) -> DataFrame:
    return df.select(
        *keys, *(name for name in parameter_names(func) if name in df.columns)
    )


def _explode_blocks(models: DataFrame) -> DataFrame:
    return models.selectExpr("*", "explode(blocks) AS block")


def _class_moments(df: DataFrame) -> DataFrame:
    summary = Summarizer.metrics("mean", "variance").summary(array_to_vector("x"))
    class_aggs = {
        "n": "double(count(*))",
        "summary": summary,
        "blocks": "collect_set(block)",
    }
    class_stats = aggregate(df, ["sample", "length", "target"], class_aggs).withColumns(
        {name: vector_to_array(F.col("summary")[name]) for name in ("mean", "variance")}
    )
    moments_sql = (
        "struct(target, n, mean, transform(variance, v -> v * (n - 1) / n) AS variance)"
    )
    sample_aggs = {
        "each": f"sort_array(collect_list({moments_sql}))",
        # Don't split a sample that fits in one block, even if its rows cross a block boundary.
        "blocks": "IF(sum(n) <= length, array(0L), array_distinct(flatten(collect_list(blocks))))",
    }
    return aggregate(class_stats, ["sample", "length"], sample_aggs).selectExpr(
        *("sample", "blocks", "each.target AS classes", "each.n AS counts"),
        *("each.mean AS means", "each.variance AS variances"),
    )


def _assign_to_blocks(df: DataFrame, moments: DataFrame, n_blocks: int) -> DataFrame:
    layouts = moments.selectExpr(
        "sample", "classes", "IF(size(blocks) = 1, blocks[0], NULL) whole"
    )
    joined_df = df.join(broadcast_if_small(layouts, n_blocks), "sample")
    partitioned_df = with_columns(
        joined_df, {"block": "nvl(whole, block)"}
    ).repartition(*BLOCK)
    sorted_df = partitioned_df.sortWithinPartitions(*BLOCK, "row_no")
    labels_sql = "int(array_position(classes, target)) - 1 AS labels"
    return sorted_df.selectExpr(*BLOCK, "x", labels_sql, "xxhash64(ts) AS lots")
