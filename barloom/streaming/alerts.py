"""Buy and sell alerts from moving-average crossovers, corrected when late bars arrive."""

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.frames import lag
from barloom.indicators.averages import sma
from barloom.operators.bars import HAS_KEY, parse_bars
from barloom.operators.columns import union_all, with_columns
from barloom.operators.ranges import (
    get_earliest_changes,
    get_rows_since_change,
    get_warm_up_rows,
)
from barloom.operators.series import Series
from barloom.operators.steps import combine_calculations
from barloom.session import materialize
from barloom.sources.days import DayTable
from barloom.streaming.bars import KEY, KEY_SCHEMA, MergedBars
from barloom.streaming.files import StreamedTable


class CrossoverAlerts(StreamedTable):
    """Alert table under ``store``. Alerts invalidated by late bars are kept as ``withdrawn``."""

    def __init__(
        self, spark: SparkSession, store: str, fast: int = 60, slow: int = 180
    ):
        super().__init__(spark, store)
        alert_schema = (
            f"side string, price double, sma_{fast} double, sma_{slow} double"
        )
        self.fast, self.slow = fast, slow
        self.bars = MergedBars(spark, store)
        self.table = DayTable(
            spark, f"{store}/alerts", f"{KEY_SCHEMA}, {alert_schema}, withdrawn boolean"
        )

    def take(self, batch_df: DataFrame, batch_id: str) -> None:
        """Merge a micro-batch, then recompute each coin's alerts from its earliest bar in it."""
        self.bars.take(batch_df, batch_id)
        changes_df = get_earliest_changes(parse_bars(batch_df.where(HAS_KEY)))
        prices_df = (
            self.bars.read()
            .selectExpr(*KEY, "open AS price")
            .where("price IS NOT NULL")
        )
        warm_up_df = get_warm_up_rows(prices_df, changes_df, self.slow)
        affected_df = union_all(
            [warm_up_df, get_rows_since_change(prices_df, changes_df)]
        )
        current_alerts_df = materialize(
            self._crossings(Series.of(materialize(affected_df)))
        )
        previous_alerts_df = get_rows_since_change(self.table.read(), changes_df).drop(
            "since"
        )
        withdrawn_df = with_columns(
            previous_alerts_df.join(current_alerts_df, KEY, "left_anti"),
            {"withdrawn": "true"},
        )
        self.table.upsert(batch_id, current_alerts_df.unionByName(withdrawn_df))

    def read(self) -> DataFrame:
        """Return the alerts that have not been withdrawn."""
        return self.table.read().where("NOT withdrawn").drop("withdrawn")

    def _crossings(self, prices: Series) -> DataFrame:
        fast_col = f"sma_{self.fast}"
        slow_col = f"sma_{self.slow}"
        crossover_steps = [
            *combine_calculations(
                sma("price", self.fast, fast_col), sma("price", self.slow, slow_col)
            ),
            {"_above": f"int({fast_col} > {slow_col})"},
            {
                "side": f"CASE _above - {lag('_above')} WHEN 1 THEN 'buy' WHEN -1 THEN 'sell' END"
            },
        ]
        crossovers = prices.add(crossover_steps).where(
            "side IS NOT NULL AND ts >= since"
        )
        return crossovers.table(
            "side", "price", fast_col, slow_col, "false AS withdrawn"
        )
