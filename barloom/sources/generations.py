"""Isolate the outputs of each combination of inputs and options in its own generation.

A location has one directory per generation, named by a fingerprint of its inputs and options. A
rerun with the same inputs resumes in that directory; changing an input or option starts a new one.
Readers use the location's manifest, which points to a generation only after a stage completes.
"""

import hashlib
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import StrEnum
from typing import Self

from pyspark.sql import DataFrame, SparkSession

import barloom
from barloom.sources.storage import (
    Manifest,
    find_latest_version,
    get_or_create_snapshot,
    read_latest,
)


class Stage(StrEnum):
    """A pipeline stage that a generation can complete."""

    BUILT = "built"
    PREPARED = "prepared"
    TRAINED = "trained"
    COMPARED = "compared"


def fingerprint(*parts: object) -> str:
    """Return a short hash of the given plain values and the library version."""
    serialized = json.dumps([barloom.__version__, *parts], sort_keys=True, default=str)
    return hashlib.sha256(serialized.encode()).hexdigest()[:24]


def table_fingerprint(df: DataFrame, columns: Sequence[str] | None = None) -> str:
    """Hash a table's rows, including duplicates, independently of row order and file format.

    This takes one scan and shuffles one row per task.
    """
    # Spark's hash skips NULLs, so also hash a null indicator for each column.
    hash_args = ", ".join(
        f"isnull({name}), {name}" for name in columns or sorted(df.columns)
    )
    checksum_expr = f"sum(CAST(xxhash64({hash_args}) AS decimal(28)))"
    return fingerprint(*df.selectExpr("count(*)", checksum_expr).first())


@dataclass(frozen=True)
class Generation:
    """The output tables at a ``location`` for one fingerprint of inputs and options."""

    spark: SparkSession
    location: str
    fingerprint: str

    @classmethod
    def current(cls, spark: SparkSession, location: str, stage: Stage) -> Self:
        """Return the generation that most recently completed ``stage``."""
        if not (generation_id := Manifest(spark, location).read().get(stage)):
            raise FileNotFoundError(f"nothing has been {stage} at {location}")
        return cls(spark, location, generation_id)

    @property
    def path(self) -> str:
        """The directory containing this generation's tables."""
        return f"{self.location}/generations/{self.fingerprint}"

    def holds(self, name: str) -> bool:
        """Return whether the table has a complete snapshot in this generation."""
        return find_latest_version(self.spark, f"{self.path}/{name}") is not None

    def store(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return a table, building and saving it first unless an earlier run already has."""
        return get_or_create_snapshot(self.spark, f"{self.path}/{name}", build_fn)

    def read(self, name: str) -> DataFrame:
        """Read a saved table from this generation."""
        return read_latest(self.spark, f"{self.path}/{name}")

    def finish(self, stage: Stage) -> None:
        """Mark ``stage`` as complete, atomically switching its readers to this generation."""
        stage_entry = {stage: self.fingerprint}
        Manifest(self.spark, self.location).update(
            lambda content: content.update(stage_entry)
        )


def resolve_serving_dir(spark: SparkSession, location: str) -> str:
    """Return the directory that scoring loads components and models from.

    A job resolves it once, so the two always match. A trained generation takes precedence over a
    newer one that is only prepared. A location without generations, such as a release, resolves
    to itself.
    """
    completed_stages = Manifest(spark, location).read()
    generation_id = completed_stages.get(Stage.TRAINED) or completed_stages.get(
        Stage.PREPARED
    )
    return (
        Generation(spark, location, generation_id).path if generation_id else location
    )
