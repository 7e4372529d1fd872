"""Spark session configuration, checkpointing, and partition and broadcast sizing."""

import math
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_ROWS_SETTING = "spark.barloom.blockRows"
BROADCAST_ROWS_SETTING = "spark.barloom.broadcastRows"

# Target rows per task, low enough to sort even wide rows without spilling.
ROWS_PER_TASK = 250_000

# The JVM does not JIT-compile methods over 8000 bytes, a size that generated code for wide feature
# rows would reach.
CODEGEN_LIMIT_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

SESSION_DEFAULTS = {
    **CODEGEN_LIMIT_SETTINGS,
    # Raw bars cost far more to parse than to open, so small files are worth splitting too.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("barloom")
    builder = builder.config(map={**SESSION_DEFAULTS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def block_rows(spark: SparkSession) -> int:
    """Return the maximum rows of one series per task; longer series are split into blocks."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, "100000"))


def get_num_partitions(spark: SparkSession, num_rows: int = 0) -> int:
    """Return the partition count for CPU-bound stages, where data size understates the cost.

    If ``num_rows`` is given, the count scales with it to keep the rows per task bounded.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return max(
        shuffle_partitions,
        2 * spark.sparkContext.defaultParallelism,
        math.ceil(num_rows / ROWS_PER_TASK),
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barloom-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory, for jobs with no output path."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/barloom/{name}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage, so it survives executor loss."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return frame.checkpoint()


def materialize_summary(frame: DataFrame) -> DataFrame:
    """Materialize a small summary of very wide rows.

    Runs in a cloned session so ``CODEGEN_LIMIT_SETTINGS`` apply regardless of the caller's config.
    """
    spark = frame.sparkSession
    return bind_to_session(
        materialize(
            bind_to_session(frame, clone_session(spark, CODEGEN_LIMIT_SETTINGS))
        ),
        spark,
    )


def save_state(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but for small state tables used in iterative joins.

    A checkpoint inherits its plan's size estimate, which every join multiplies until query planning
    stalls. Writing to Parquet and reading back resets the estimate to the actual size.
    """
    state_dir = new_run_dir(frame.sparkSession, "state")
    frame.write.parquet(state_dir)
    return frame.sparkSession.read.schema(frame.schema).parquet(state_dir)


class CheckpointScope(AbstractContextManager):
    """Context manager that tracks a loop's checkpoints and caches and cleans them up on exit."""

    def __init__(self):
        self._folders: dict[DataFrame, str] = {}
        self._cached: list[DataFrame] = []

    def keep(
        self,
        frame: DataFrame,
        by: Sequence[str] = (),
        replacing: DataFrame | None = None,
    ) -> DataFrame:
        """Checkpoint ``frame``, then delete its shuffle files and the ``replacing`` checkpoint.

        If ``by`` is given, the result stays partitioned and sorted by those columns. Otherwise its
        size estimate is dropped, as it would grow with every iteration until query planning stalls.
        """
        frame = frame.repartition(*by).sortWithinPartitions(*by) if by else frame
        spark = frame.sparkSession
        checkpointed_df = materialize(frame)
        rdd = checkpointed_df._jdf.logicalPlan().rdd()
        if not by:
            checkpointed_df = _dataframe_from_rdd(spark, rdd, frame)
        self._folders[checkpointed_df] = rdd.getCheckpointFile().get()
        frame.rdd.cleanShuffleDependencies()
        if replacing in self._folders:
            self._remove(replacing)
        return checkpointed_df

    def cache(self, frame: DataFrame) -> DataFrame:
        """Eagerly persist ``frame`` to executor disk to save heap. Lost partitions are recomputed."""
        self._cached.append(frame.persist(StorageLevel.DISK_ONLY))
        frame.count()
        return frame

    def __exit__(self, *problem) -> None:
        for frame in self._cached:
            rdd = frame.rdd
            frame.unpersist()
            rdd.cleanShuffleDependencies()
        for frame in list(self._folders):
            self._remove(frame)

    def _remove(self, checkpointed_df: DataFrame) -> None:
        fs, path = resolve_hadoop_path(
            checkpointed_df.sparkSession, self._folders.pop(checkpointed_df)
        )
        fs.delete(path, True)


@contextmanager
def with_shuffle_cleanup(frame: DataFrame) -> Iterator[DataFrame]:
    """Yield a DataFrame for a single write; delete its shuffle files on exit rather than on GC."""
    spark = frame.sparkSession
    rdd = frame._jdf.queryExecution().toRdd()
    try:
        yield _dataframe_from_rdd(spark, rdd, frame)
    finally:
        rdd.cleanShuffleDependencies(True)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path under the checkpoint directory and delete it on exit."""
    scratch_dir = new_run_dir(spark, "scratch")
    try:
        yield scratch_dir
    finally:
        fs, path = resolve_hadoop_path(spark, scratch_dir)
        fs.delete(path, True)


def _dataframe_from_rdd(
    spark: SparkSession, rdd: object, template_df: DataFrame
) -> DataFrame:
    jdf = spark._jsparkSession.internalCreateDataFrame(
        rdd, template_df._jdf.schema(), False
    )
    return DataFrame(jdf, spark)


def resolve_hadoop_path(spark: SparkSession, uri: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` that Spark would use for ``uri``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def fits_broadcast(spark: SparkSession, num_rows: int) -> bool:
    """Return whether a narrow table with ``num_rows`` rows is within the broadcast threshold."""
    return num_rows <= int(spark.conf.get(BROADCAST_ROWS_SETTING, "1000000"))


def broadcast_if_small(frame: DataFrame, num_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row count allows; otherwise it is shuffled."""
    if num_rows is None:
        frame = materialize(frame)
        num_rows = frame.count()
    return F.broadcast(frame) if fits_broadcast(frame.sparkSession, num_rows) else frame


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with extra settings, without affecting threads that use the original."""
    session = spark.newSession()
    runtime_overrides = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for key, value in (runtime_overrides | dict(settings)).items():
        session.conf.set(key, value)
    return session


def bind_to_session(frame: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind a DataFrame's analyzed plan to another session on the same cluster."""
    plan = frame._jdf.queryExecution().analyzed()
    dataset_class = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, plan), spark)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply runtime settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
