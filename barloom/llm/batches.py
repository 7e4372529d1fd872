"""Feed Arrow batches to NumPy code in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.llm.arrays import sizes_to_offsets, run_start_mask, chunk_slices

CHUNK_BYTES = 1 << 20
SPANS_TYPE = "array<struct<start bigint, end bigint>>"


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``CHUNK_BYTES`` of ``text`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for chunk_slice in chunk_slices(sizes, CHUNK_BYTES):
            yield batch[chunk_slice]


def add_computed_columns(
    docs: DataFrame,
    fields: str,
    compute: Callable[..., Mapping[str, object]],
    keep: Sequence[str] | None = None,
    using: Sequence[str] = (),
) -> DataFrame:
    """Add columns computed independently for each row, without a shuffle.

    ``compute`` receives a chunk's ``text`` column, with NULLs replaced by empty strings, followed
    by its ``using`` columns. It returns one column per field in the DDL schema ``fields``. The
    input's ``keep`` columns (all by default) come first in the result, except for those replaced
    by a new field of the same name.
    """
    added_schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(added_schema)
    added_names = {name.lower() for name in added_schema.names}
    passthrough_cols = [
        name
        for name in (docs.columns if keep is None else keep)
        if name.lower() not in added_names
    ]
    aliases = [f"kept_{i}" for i in range(len(passthrough_cols))]
    source_df = docs.select(
        *(
            F.col(quote_identifier(name)).alias(alias)
            for name, alias in zip(passthrough_cols, aliases)
        ),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        *using,
    )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            computed = compute(chunk["text"], *(chunk[name] for name in using))
            columns = {
                field.name: pa.array(computed[field.name], field.type)
                for field in arrow_schema
            }
            yield pa.record_batch({name: chunk[name] for name in aliases} | columns)

    schema = StructType(
        source_df.schema.fields[: len(passthrough_cols)] + added_schema.fields
    )
    return source_df.mapInArrow(process_partition, schema.toNullable()).toDF(
        *passthrough_cols, *added_schema.names
    )


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so Spark parses it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def map_groups(
    rows: DataFrame,
    key: str,
    compute: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to batches of complete groups, sorted by the integer column ``key``.

    Unlike ``applyInArrow``, each call can receive many groups. The caller must bound group size.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (
                buffered and buffered[0][key][0].as_py() != keys[0]
            ):
                yield compute(pa.concat_batches([*buffered, batch[:last_group_start]]))
                buffered = []
            buffered.append(batch[last_group_start:])
        if buffered:
            yield compute(pa.concat_batches(buffered))

    return (
        rows.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def group_slices(keys: np.ndarray) -> list[slice]:
    """Return the row slice for each group in a sorted key column."""
    boundaries = [*np.flatnonzero(run_start_mask(keys)).tolist(), len(keys)]
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary column that has no NULLs."""
    large_binary = values.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a binary column from a flat byte buffer and per-row sizes."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize a matrix to a binary column with one value per row."""
    row_bytes = matrix.shape[1] * matrix.itemsize
    return binary_column(matrix.ravel().view(np.uint8), np.full(len(matrix), row_bytes))


def unpack_rows(column: pa.Array, dtype: type) -> np.ndarray:
    """Deserialize a :func:`pack_rows` column into a matrix. Requires at least one row."""
    return byte_view(column)[0].view(dtype).reshape(len(column), -1)


def list_column(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Build a list column from flat values and per-row sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def span_column(starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a ``SPANS_TYPE`` column from flat span bounds and per-row span counts."""
    return list_column(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), sizes
    )
