"""Input readers shared across queries."""

from pyspark.sql import SparkSession

from barloom.operators.bars import build_bar_series
from barloom.operators.panel import Panel
from barloom.operators.series import Series
from barloom.sources.tables import read_table


def read_panel(spark: SparkSession, data_dir: str) -> Panel:
    """Read the dollar-quoted coins as a panel aligned on a shared time axis."""
    return Panel.from_raw(read_table(spark, data_dir, "raw_bars"))


def read_prices(spark: SparkSession, data_dir: str) -> Panel:
    """Like :func:`read_panel`, but include only prices."""
    return Panel.of_prices(read_table(spark, data_dir, "raw_bars"))


def read_bars(spark: SparkSession, data_dir: str, *fields: str) -> Series:
    """Read the given fields of every coin's complete bars.

    Window frames are row-based, so they ignore time gaps between bars.
    """
    return build_bar_series(read_table(spark, data_dir, "raw_bars")).select(*fields)
