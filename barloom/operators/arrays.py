"""Conversions between the Arrow columns that tasks receive and NumPy arrays."""

import inspect
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from barloom.operators.columns import cogroup


def sort_table(table: pa.Table, sort_keys: Sequence[str]) -> pa.Table:
    """Sort a group's rows in ascending order, since Spark does not guarantee their order."""
    return table.sort_by([(name, "ascending") for name in sort_keys])


def to_float_array(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Convert a numeric column to a float64 array, mapping NULL to NaN."""
    return np.asarray(column.to_numpy(zero_copy_only=False), dtype=np.float64)


def to_nullable_array(values: np.ndarray) -> pa.Array:
    """Convert doubles to an Arrow array, mapping NaN and infinities to NULL."""
    return pa.array(values, mask=~np.isfinite(values))


def to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix, mapping NULL elements to NaN."""
    values = pc.list_flatten(column).to_numpy()
    return values.reshape(len(column), len(values) // max(len(column), 1))


def lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a column with one list per row, mapping NaN to NULL."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def softmax(margins: np.ndarray) -> np.ndarray:
    """Compute a numerically stable softmax over each column."""
    exp_margins = np.exp(margins - margins.max(axis=0))
    return exp_margins / exp_margins.sum(axis=0)


def array_udf(func: Callable, result_type: str) -> Column:
    """Apply a NumPy function row by row to array-valued columns, such as segments of a series.

    ``func`` receives the columns named by its parameters. Nested lists and binary tensors are
    passed as arrays, and a struct or a list of structs as a dict of arrays.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def apply_rowwise(*columns: pa.Array) -> pa.Array:
        results = (func(*map(from_arrow_cell, row)) for row in zip(*columns))
        return pa.array(
            [to_arrow_cell(result, arrow_type) for result in results], arrow_type
        )

    return apply_rowwise(*parameter_names(func))


def apply_to_groups(
    df: DataFrame,
    params_df: DataFrame,
    keys: Sequence[str],
    func: Callable[..., Iterable[dict]],
    fields: str,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Apply a NumPy function to bounded groups of ``df``, each with one row in ``params_df``.

    ``func`` receives the columns of both DataFrames as keyword arguments, with the group's values
    stacked into arrays. The ``keys`` and ``carried`` columns are instead passed through to the
    output, followed by a ``found`` struct with the ``fields`` of each dict that ``func`` returns.
    """
    passthrough = [*keys, *carried]
    result_type = StructType.fromDDL(fields)
    schema = params_df.select(passthrough).schema.toNullable().add("found", result_type)
    arrow_type = to_arrow_type(result_type)
    arrow_schema = to_arrow_schema(schema)

    def process_group(group: pa.Table, params: pa.Table) -> pa.Table:
        kwargs = {
            n: from_arrow_cell(params[n][0])
            for n in params.column_names
            if n not in passthrough
        }
        kwargs |= {
            n: _stack_values(group[n].combine_chunks())
            for n in group.drop(keys).column_names
        }
        with np.errstate(all="ignore"):
            results = pa.array(
                [to_arrow_cell(row, arrow_type) for row in func(**kwargs)], arrow_type
            )
        repeated = params.select(passthrough).take([0] * len(results))
        return repeated.append_column("found", results).cast(arrow_schema)

    return cogroup(df, params_df, keys).applyInArrow(process_group, schema)


def parameter_names(func: Callable) -> list[str]:
    """Return a function's parameter names, which identify its input columns."""
    return list(inspect.signature(func).parameters)


def from_arrow_cell(cell: pa.Scalar) -> object:
    """Convert an Arrow scalar to Python, with lists and tensors as arrays and structs as dicts."""
    if not cell.is_valid:
        return None
    if pa.types.is_binary(cell.type):
        return pa.ipc.read_tensor(cell.as_buffer()).to_numpy()
    if isinstance(cell, pa.StructScalar):
        return {name: from_arrow_cell(value) for name, value in cell.items()}
    return (
        _stack_values(cell.values) if isinstance(cell, pa.ListScalar) else cell.as_py()
    )


def _stack_values(values: pa.Array) -> np.ndarray | dict:
    if pa.types.is_struct(values.type):
        return {
            field.name: _stack_values(col)
            for field, col in zip(values.type, values.flatten())
        }
    if pa.types.is_list(values.type):
        inner = _stack_values(values.flatten())
        return inner.reshape(
            len(values), len(inner) // max(len(values), 1), *inner.shape[1:]
        )
    if pa.types.is_binary(values.type):
        return np.concatenate([from_arrow_cell(tensor) for tensor in values])
    return values.to_numpy(zero_copy_only=False)


def to_arrow_cell(value: object, dtype: pa.DataType) -> object:
    """Convert arrays and dicts to a value that Arrow accepts for ``dtype``."""
    if value is None:
        return None
    if pa.types.is_struct(dtype):
        return {
            field.name: to_arrow_cell(value.get(field.name), field.type)
            for field in dtype
        }
    if pa.types.is_list(dtype) and pa.types.is_primitive(dtype.value_type):
        return np.ascontiguousarray(value, dtype.value_type.to_pandas_dtype())
    if pa.types.is_list(dtype):
        return [to_arrow_cell(item, dtype.value_type) for item in value]
    if pa.types.is_binary(dtype):
        sink = pa.BufferOutputStream()
        pa.ipc.write_tensor(pa.Tensor.from_numpy(np.ascontiguousarray(value)), sink)
        return sink.getvalue().to_pybytes()
    return value.item() if isinstance(value, np.generic) else value
