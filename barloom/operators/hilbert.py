"""Instantaneous phase via the Hilbert transform, including for series too long for one task.

The imaginary part of the analytic signal is the series convolved with a closed-form kernel.
Indexed by block and offset, this is a two-dimensional convolution: run an FFT within each block,
regroup by frequency, convolve across blocks, regroup by block and run the inverse FFT.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from barloom.operators.arrays import (
    to_float_array,
    sort_table,
    to_matrix,
    to_nullable_array,
)
from barloom.operators.blocks import ROW
from barloom.operators.columns import aggregate, cogroup, with_columns
from barloom.session import block_rows, materialize, get_num_partitions

SPECTRUM_COLUMNS = ("signal", "kernel_back", "kernel_ahead")


def analytic_phase(x: np.ndarray) -> np.ndarray:
    """Return the phase of the analytic signal, obtained by dropping the negative frequencies."""
    spectrum = np.fft.rfft(x)
    spectrum[1 : (len(x) + 1) // 2] *= 2
    return np.angle(np.fft.ifft(spectrum, len(x)))


def analytic_phase_in_blocks(df: DataFrame, value_col: str) -> DataFrame:
    """Compute the analytic ``phase`` per ``symbol`` and ``ts``, with about one block per task.

    ``row_no`` must number each coin's rows from 0, and ``value_col`` may contain only leading and
    trailing NULLs.
    """
    block_size = block_rows(df.sparkSession)
    num_partitions = get_num_partitions(df.sparkSession)
    df = materialize(
        df.selectExpr(
            "symbol", "ts", ROW, value_col, f"{ROW} div {block_size} AS block"
        )
    )
    metadata_df = aggregate(
        df, ["symbol"], {"length": f"count({value_col})", "blocks": "max(block) + 1"}
    )
    metadata_df = with_columns(
        metadata_df, {"block": "explode(sequence(0L, blocks - 1))"}
    )
    block_keys = ["symbol", "block"]
    key_schema = "symbol string, block bigint, band bigint"
    partitioned = df.repartition(num_partitions, *block_keys)

    spectra = cogroup(partitioned, metadata_df, block_keys).applyInArrow(
        lambda block, metadata_table: _spectra(
            block_size, value_col, block, metadata_table
        ),
        ", ".join(
            [key_schema, *(f"{name} array<double>" for name in SPECTRUM_COLUMNS)]
        ),
    )
    bands = spectra.repartition(num_partitions, "symbol", "band").groupBy(
        "symbol", "band"
    )
    convolved = bands.applyInArrow(_convolve, f"{key_schema}, signal array<double>")

    def compute_phase(block: pa.Table, block_bands: pa.Table) -> pa.Table:
        spectrum = to_float_array(
            pc.list_flatten(sort_table(block_bands, ["band"])["signal"])
        ).view(complex)
        quadrature = np.fft.irfft(spectrum, 2 * block_size)[
            block[ROW].to_numpy() % block_size
        ]
        angles = to_nullable_array(
            np.arctan2(quadrature, to_float_array(block[value_col]))
        )
        return block.select(["symbol", "ts"]).append_column("phase", angles)

    schema = StructType(
        [*df.select("symbol", "ts").schema, StructField("phase", DoubleType())]
    )
    return cogroup(partitioned, convolved, block_keys).applyInArrow(
        compute_phase, schema
    )


def _kernel(length: int, lags: np.ndarray) -> np.ndarray:
    """Return the impulse response of the discrete Hilbert transform for the given series length."""
    lags = (lags + length // 2) % length - length // 2
    half_angle = np.pi / 2 * lags / length
    is_odd = lags % 2 == 1
    with np.errstate(divide="ignore"):
        if length % 2:
            return (
                np.where(is_odd, 1 / np.tan(half_angle), -np.tan(half_angle)) / length
            )
        return np.where(is_odd, 2 / np.tan(2 * half_angle), 0) / length


def _spectra(
    block_size: int, value_col: str, block: pa.Table, metadata_table: pa.Table
) -> pa.Table:
    """Return the spectra of block n and of the kernel shifted by +/-n blocks, split into bands."""
    [metadata] = metadata_table.to_pylist()
    values = np.zeros(2 * block_size)
    lags = np.r_[:block_size, -block_size:0]
    values[block[ROW].to_numpy() % block_size] = np.nan_to_num(
        to_float_array(block[value_col])
    )
    kernel = partial(_kernel, max(metadata["length"], 1))
    shift = metadata["block"] * block_size
    columns = {
        name: [metadata[name]] * metadata["blocks"] for name in ("symbol", "block")
    }
    columns["band"] = np.arange(metadata["blocks"])
    for name, samples in zip(
        SPECTRUM_COLUMNS, (values, kernel(lags + shift), kernel(lags - shift))
    ):
        bands = np.array_split(np.fft.rfft(samples), metadata["blocks"])
        columns[name] = pa.array(
            [band.view(float) for band in bands], pa.list_(pa.float64())
        )
    return pa.table(columns)


def _convolve(band: pa.Table) -> pa.Table:
    """Convolve the signal with the kernel across blocks, for each frequency in a band."""
    band = sort_table(band, ["block"])
    signal, kernel_back, kernel_ahead = (
        to_matrix(band[name]).view(complex) for name in SPECTRUM_COLUMNS
    )
    kernel = np.vstack([kernel_back, kernel_ahead[:0:-1]])
    product = np.fft.fft(signal, len(kernel), axis=0) * np.fft.fft(kernel, axis=0)
    result = np.ascontiguousarray(np.fft.ifft(product, axis=0)[: len(signal)]).view(
        float
    )
    convolved = pa.array(list(result), pa.list_(pa.float64()))
    return band.select(["symbol", "block", "band"]).append_column("signal", convolved)
