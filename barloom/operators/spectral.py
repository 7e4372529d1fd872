"""Zero-phase Butterworth filters and phase synchrony.

The filters run backward as well as forward, so these outputs have look-ahead bias and must not be
used to train models.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from barloom.operators.arrays import to_float_array, sort_table, to_nullable_array
from barloom.operators.blocks import OWN, ROW
from barloom.operators.hilbert import analytic_phase, analytic_phase_in_blocks
from barloom.operators.pairs import PAIR_KEY, symbols_in_pairs, join_pair_rows
from barloom.operators.panel import Panel
from barloom.operators.rolling import interpolate
from barloom.operators.series import Series
from barloom.session import materialize

# A filter's impulse response is considered negligible once it has decayed to this fraction.
DECAY_TOLERANCE = 1e-14


@dataclass(frozen=True)
class Butterworth:
    """A high-pass (``above``), low-pass (``below``) or band-pass (both) Butterworth filter.

    Cutoff frequencies are in cycles per ``rate`` rows: by default, per day of minute bars.
    """

    above: float | None = None
    below: float | None = None
    order: int = 6
    rate: float = 1440.0

    def __post_init__(self):
        bounds = [
            0,
            *(cutoff for cutoff in (self.above, self.below) if cutoff),
            self.rate / 2,
        ]
        if len(bounds) < 3 or bounds != sorted(set(bounds)):
            raise ValueError("give one or two rising frequencies below half the rate")

    def _sections(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the analog sections as polynomials: the shared numerator and each denominator."""
        low, high = (
            math.tan(math.pi * (f or 0) / self.rate) for f in (self.above, self.below)
        )
        if low and high:
            transform_num, transform_den = [1, 0, low * high], [0, high - low, 0]
        else:
            transform_num, transform_den = (
                ([0, low], [1, 0]) if low else ([1, 0], [0, high])
            )
        poles = 1j * np.exp(1j * np.pi * (np.arange(self.order) + 0.5) / self.order)
        return np.array(transform_den), [
            transform_num - pole * np.array(transform_den) for pole in poles
        ]

    @property
    def padding(self) -> int:
        """Number of padding rows at each end of a series: three times the filter length."""
        return 3 * (self.order * (2 if self.above and self.below else 1) + 1)

    @property
    def memory(self) -> int:
        """Number of rows for the slowest pole's response to decay to ``DECAY_TOLERANCE``."""
        poles = np.concatenate([np.roots(section) for section in self._sections()[1]])
        return math.ceil(
            math.log(DECAY_TOLERANCE, max(np.abs((1 + poles) / (1 - poles)).max(), 0.5))
        )

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Filter forward and backward, with odd padding and steady-state initial conditions."""
        pad_width = self.padding
        signal = np.pad(x, pad_width, mode="reflect", reflect_type="odd")
        n_fft = 1 << (len(signal) + self.memory).bit_length()
        s = 1j * np.tan(np.pi * np.fft.rfftfreq(n_fft))
        numerator, denominators = self._sections()
        response = math.prod(
            np.polyval(numerator, s) / np.polyval(d, s) for d in denominators
        )
        for _ in ("forward", "backward"):
            deviations = np.fft.irfft(
                np.fft.rfft(signal - signal[0], n_fft) * response, n_fft
            )
            signal = (deviations[: len(signal)] + signal[0] * response[0].real)[::-1]
        return signal[pad_width:-pad_width]


BANDS = {
    "low": Butterworth(below=10),
    "middle": Butterworth(10, 50),
    "high": Butterworth(above=50),
}


def _apply_per_block(
    series: Series,
    x: str,
    outputs: Mapping[str, Callable],
    overlap: int,
    min_samples: int,
) -> DataFrame:
    """Apply array functions to the values of each block, with ``overlap`` rows on both sides."""
    series = series.select(x)
    input_schema = series.frame.schema
    order = series.order

    def transform_block(block: pa.Table) -> pa.Table:
        block = sort_table(block, order)
        values = to_float_array(block[x])
        result = block.select(input_schema.names)
        valid_mask = ~np.isnan(values)
        for name, function in outputs.items():
            output = np.full(len(values), np.nan)
            if valid_mask.sum() >= min_samples:
                output[valid_mask] = function(values[valid_mask])
            result = result.append_column(name, to_nullable_array(output))
        return result.filter(block[OWN])

    output_schema = StructType(
        [*input_schema, *(StructField(name, DoubleType()) for name in outputs)]
    )
    return series.in_blocks(overlap, overlap).applyInArrow(
        transform_block, output_schema
    )


def filter_series(
    series: Series, x: str, filters: Mapping[str, Butterworth] = BANDS
) -> DataFrame:
    """Add one column per filter; all are NULL for a series too short for any one of the filters.

    Blocks of a long series overlap by the filters' memory, so results match an unsplit run.
    """
    min_samples = 1 + max(band.padding for band in filters.values())
    overlap = min_samples + max(band.memory for band in filters.values())
    return _apply_per_block(series, x, filters, overlap, min_samples).drop(ROW)


def synchrony(
    panel: Panel, pairs_df: DataFrame, band: Butterworth = BANDS["middle"]
) -> DataFrame:
    """Compute ``synchrony`` per pair and timestamp: 1 when in phase, 0 when in antiphase.

    Each coin's phase is computed once, from the analytic signal of its whole filtered series.
    """
    prices = (
        panel.only(symbols_in_pairs(pairs_df)).series().add(interpolate("price", "x"))
    )
    min_samples = band.padding + 1
    if prices.is_split:
        filtered_df = _apply_per_block(
            prices, "x", {"wave": band}, min_samples + band.memory, min_samples
        )
        phases_df = analytic_phase_in_blocks(filtered_df, "wave")
    else:
        phases_df = _apply_per_block(
            prices, "x", {"phase": lambda x: analytic_phase(band(x))}, 0, min_samples
        )
    phases_df = materialize(phases_df.select("symbol", "ts", "phase"))
    synchrony_expr = "1 - sin(abs(phase_a - phase_b) / 2) AS synchrony"
    return join_pair_rows(phases_df, pairs_df, ["phase"]).selectExpr(
        *PAIR_KEY, "ts", synchrony_expr
    )
