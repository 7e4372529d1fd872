"""Storage utilities that make jobs safe to interrupt, resume and rerun."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from barloom.operators.columns import with_columns
from barloom.session import (
    resolve_hadoop_path,
    with_shuffle_cleanup,
    new_run_dir,
    scratch_folder,
    get_num_partitions,
)

RECORD_FILENAME = "record.json"

# Rows for many coins repeat values from the same source, at distances beyond Snappy's window.
CODEC = "zstd"

# Parquet compresses each page separately, so a page must span many coins to exploit those repeats.
LIST_PAGE_BYTES = 8 << 20

# Compression of these pages improves up to about this level; higher levels mostly add time.
LIST_CODEC_LEVEL = 6

# Reader options for stores that validate their data against an index.
LENIENT_READ_OPTIONS = {"ignoreCorruptFiles": True, "ignoreMissingFiles": True}


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern, on any file system Spark can read."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from the plan."""
    return spark.createDataFrame([], schema).limit(0)


def read_or_empty(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet", **options
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet."""
    if glob_paths(spark, path):
        return spark.read.load(path, file_format, schema, **options)
    return empty_table(spark, schema)


def get_encoding_options(frame: DataFrame) -> dict[str, str]:
    """Return Parquet options that dictionary-encode only string and int columns.

    Numeric measures rarely repeat, so they gain little from a dictionary.
    """
    dictionary_cols = (
        name for name, dtype in frame.dtypes if dtype in ("string", "int")
    )
    column_options = {
        f"parquet.enable.dictionary#{name}": "true" for name in dictionary_cols
    }
    return {"parquet.enable.dictionary": "false", **column_options}


def write_table(
    frame: DataFrame, path: str, partition_cols: Sequence[str] = ()
) -> None:
    """Write a new Parquet table, optionally partitioned by ``partition_cols``.

    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    write_without_shuffle(
        frame.hint("rebalance", *partition_cols) if partition_cols else frame,
        path,
        partition_cols,
    )


def write_without_shuffle(
    frame: DataFrame, path: str, partition_cols: Sequence[str] = ()
) -> None:
    """Write a new Parquet table without a shuffle.

    Use this when each task has enough rows to justify a file per output partition.
    """
    frame.write.partitionBy(*partition_cols).options(
        **get_encoding_options(frame)
    ).parquet(path, compression=CODEC)


def materialize_to_parquet(frame: DataFrame) -> DataFrame:
    """Materialize a wide table as Parquet, which unlike a checkpoint is compressed and columnar."""
    write_without_shuffle(frame, output_dir := new_run_dir(frame.sparkSession, "rows"))
    return frame.sparkSession.read.schema(frame.schema).parquet(output_dir)


@contextmanager
def temporary_parquet_table(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a table as Parquet for a ``with`` block, deleting all its files on exit."""
    spark = frame.sparkSession
    with scratch_folder(spark) as temp_dir:
        with with_shuffle_cleanup(frame) as df:
            write_without_shuffle(df, temp_dir)
        yield spark.read.schema(frame.schema).parquet(temp_dir)


def reserve_next_version(spark: SparkSession, path: str) -> str:
    """Reserve the next snapshot directory under ``path``, unique even among concurrent jobs."""
    existing_versions = [
        int(version_dir.rsplit("/v", 1)[1])
        for version_dir in glob_paths(spark, f"{path}/v[0-9]*")
    ]
    candidate_names = (
        f"v{version:08d}" for version in count(max(existing_versions, default=0) + 1)
    )
    return next(
        f"{path}/{name}"
        for name in candidate_names
        if create_record_if_absent(spark, f"{path}/_claims/{name}")
    )


def find_latest_version(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the latest complete snapshot, or None if there is none."""
    success_markers = glob_paths(spark, f"{path}/v[0-9]*/_SUCCESS")
    return success_markers[-1].removesuffix("/_SUCCESS") if success_markers else None


def publish(
    frame: DataFrame, path: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Write a new snapshot under ``path``, partitioned by ``partition_cols``, and read it back.

    Earlier snapshots are retained, so readers never see a partially written table.
    """
    version_dir = reserve_next_version(frame.sparkSession, path)
    write_table(frame, version_dir, partition_cols)
    return frame.sparkSession.read.schema(frame.schema).parquet(version_dir)


def publish_parts(parts: Sequence[DataFrame], path: str) -> None:
    """Write a new snapshot of a wide table in parts, deleting shuffle files after each part.

    Only the last part writes the ``_SUCCESS`` marker.
    """
    version_dir = reserve_next_version(parts[0].sparkSession, path)
    for part_number, part_df in enumerate(parts, start=1):
        options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": part_number
            == len(parts),
            "parquet.page.size": LIST_PAGE_BYTES,
            "parquet.compression.codec.zstd.level": LIST_CODEC_LEVEL,
            **get_encoding_options(part_df),
        }
        with with_shuffle_cleanup(part_df) as df:
            df.write.options(**options).parquet(
                version_dir, "append", compression=CODEC
            )


def read_latest(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read the latest complete snapshot under ``path``."""
    version_dir = find_latest_version(spark, path)
    if version_dir is None:
        raise FileNotFoundError(f"no finished snapshot under {path}")
    return (spark.read.schema(schema) if schema else spark.read).parquet(version_dir)


def read_latest_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the latest complete snapshot, or return an empty DataFrame if there is none."""
    version_dir = find_latest_version(spark, path)
    return (
        spark.read.schema(schema).parquet(version_dir)
        if version_dir
        else empty_table(spark, schema)
    )


def get_or_create_snapshot(
    spark: SparkSession, path: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Return the latest complete snapshot, building and publishing one if there is none."""
    return (
        read_latest(spark, path)
        if find_latest_version(spark, path)
        else publish(build_fn(), path)
    )


def overwrite_coin_partitions(
    frame: DataFrame,
    path: str,
    below: Sequence[str] = (),
    file_format: str = "parquet",
    **options,
) -> None:
    """Write small per-coin partitions, overwriting only those present in ``frame``.

    ``below`` lists partition columns nested under ``coin``. The files keep ``symbol`` unchanged.
    """
    encoded_df = with_columns(frame, {"coin": "url_encode(symbol)"})
    partition_cols = ["coin", *below]
    repartitioned_df = encoded_df.repartition(
        get_num_partitions(frame.sparkSession), *partition_cols
    )
    writer = (
        repartitioned_df.write.partitionBy(*partition_cols)
        .format(file_format)
        .mode("overwrite")
    )
    writer.options(
        partitionOverwriteMode="dynamic", **get_encoding_options(frame), **options
    ).save(path)


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def create_record_if_absent(
    spark: SparkSession, record_dir: str, record: dict | None = None
) -> bool:
    """Atomically create a directory with ``RECORD_FILENAME``; return whether this call created it.

    This renames a complete staging directory, so the file system must support atomic renames. A
    renamed file could overwrite an existing one, whereas a directory that loses the race is moved
    inside the existing one.
    """
    (fs, target_path), staging_name = (
        resolve_hadoop_path(spark, record_dir),
        f"draft-{uuid.uuid4().hex}",
    )
    staging_dir = f"{record_dir.rpartition('/')[0]}/{staging_name}"
    write_file(
        spark,
        f"{staging_dir}/{RECORD_FILENAME}",
        json.dumps(record or {}, sort_keys=True).encode(),
    )
    was_renamed = fs.rename(resolve_hadoop_path(spark, staging_dir)[1], target_path)
    return was_renamed and not fs.exists(
        resolve_hadoop_path(spark, f"{record_dir}/{staging_name}")[1]
    )


@dataclass(frozen=True)
class Manifest:
    """A small, atomically updated JSON record of the active files under ``path``.

    Each commit is a sequentially numbered directory, renamed into place once fully written.
    """

    spark: SparkSession
    path: str

    def read(self) -> dict:
        """Return the latest committed content, or an empty dict before the first commit."""
        return self._content(self._last_number())

    @contextmanager
    def changing(self) -> Iterator[dict]:
        """Yield the content for modification and commit it when the ``with`` block exits.

        Nothing is committed if the block raises. If another writer has committed in the meantime,
        this raises ``FileExistsError`` to prevent a lost update.
        """
        version = self._last_number()
        content = self._content(version)
        yield content
        if not create_record_if_absent(self.spark, self._folder(version + 1), content):
            raise FileExistsError(
                f"another job changed {self.path} while this one was writing"
            )

    def update(self, update_fn: Callable[[dict], None]) -> None:
        """Apply ``update_fn`` and commit, retrying on the latest version after a write conflict.

        ``update_fn`` must be safe to apply to any version of the content.
        """
        while True:
            with suppress(FileExistsError):
                with self.changing() as content:
                    update_fn(content)
                return

    def _folder(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}"

    def _is_unused(self, version: int) -> bool:
        fs, commit_path = resolve_hadoop_path(self.spark, self._folder(version))
        return not fs.exists(commit_path)

    def _last_number(self) -> int:
        """Find the latest version by exponential search, to avoid listing a stream's many commits."""
        upper_bound = 1
        while not self._is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=self._is_unused
            )
            - 1
        )

    def _content(self, version: int) -> dict:
        if not version:
            return {}
        fs, record_path = resolve_hadoop_path(
            self.spark, f"{self._folder(version)}/{RECORD_FILENAME}"
        )
        with closing(fs.open(record_path)) as stream:
            return json.loads(stream.readAllBytes())
