"""Chronological splits and cross-validation folds that prevent look-ahead bias."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame

from barloom.functions.times import timestamp_literal
from barloom.operators.columns import aggregate, with_columns
from barloom.operators.series import Series
from barloom.operators.steps import SeriesAggregate

DEFAULT_FOLDS = 3

# Default lengths of the train, test and holdout ranges.
SPLIT_WEEKS = (4, 1, 1)


@dataclass(frozen=True)
class Splits:
    """Half-open train, test and holdout ranges; the bounds are None when there are no bars."""

    train_start: datetime | None = None
    test_start: datetime | None = None
    holdout_start: datetime | None = None
    last_ts: datetime | None = None

    @classmethod
    def ending(
        cls,
        last_ts: datetime | None,
        train_weeks: float = SPLIT_WEEKS[0],
        test_weeks: float = SPLIT_WEEKS[1],
        holdout_weeks: float = SPLIT_WEEKS[2],
    ) -> Self:
        """Build the holdout, test and train ranges by counting back from ``last_ts``."""
        if last_ts is None:
            return cls()
        holdout_start = last_ts - timedelta(weeks=holdout_weeks)
        test_start = holdout_start - timedelta(weeks=test_weeks)
        return cls(
            test_start - timedelta(weeks=train_weeks),
            test_start,
            holdout_start,
            last_ts,
        )

    @property
    def first_scored_day(self) -> date | None:
        """The start date of the holdout range."""
        return self.holdout_start and self.holdout_start.date()

    @property
    def in_study(self) -> str:
        """SQL predicate matching rows in any split."""
        return f"ts >= {timestamp_literal(self.train_start)}"

    @property
    def in_train(self) -> str:
        """SQL predicate matching rows in the train split."""
        return f"{self.in_study} AND ts < {timestamp_literal(self.test_start)}"

    def name_of(self, ts: str) -> str:
        """Return a SQL expression for the split name of ``ts``; NULL before the train range."""
        return (
            f"CASE WHEN {ts} >= {timestamp_literal(self.holdout_start)} THEN 'holdout'"
            f" WHEN {ts} >= {timestamp_literal(self.test_start)} THEN 'test'"
            f" WHEN {ts} >= {timestamp_literal(self.train_start)} THEN 'train' END"
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Filter to rows in any split and add the ``split`` column."""
        return with_columns(rows.where(self.in_study), {"split": self.name_of("ts")})

    def describe(self, time_axis: DataFrame) -> DataFrame:
        """Return one row with the bounds and the timestamp counts in and before the splits."""
        split = self.name_of("ts")
        return time_axis.selectExpr(
            *(
                f"{timestamp_literal(bound)} AS {name}"
                for name, bound in vars(self).items()
            ),
            *(
                f"count_if({split} = '{name}') AS n_{name}"
                for name in ("train", "test", "holdout")
            ),
            f"count_if({split} IS NULL) AS n_earlier",
        )


def expanding_folds(rows: Series, n_folds: int = DEFAULT_FOLDS) -> DataFrame:
    """Summarize the expanding-window cross-validation folds of each series.

    Each fold validates on one of the last ``n_folds`` blocks of ``n div (n_folds + 1)`` rows and
    trains on all earlier rows. ``rows`` must have a ``target`` column. A series with too few rows
    for a block produces no folds.
    """
    block_size = f"nullif(_rows div {n_folds + 1}, 0)"
    indexed = rows.numbered().add(
        [
            {"_rows": SeriesAggregate("count(*)")},
            {"from_end": f"(_rows - 1 - row_no) div {block_size}"},
        ]
    )
    blocks = aggregate(
        with_columns(
            indexed.frame.where("from_end IS NOT NULL"),
            {"block": f"greatest({n_folds} - from_end, 0)"},
        ),
        [*rows.keys, "block", "target"],
        {"size": "count(*)", "first_ts": "min(ts)", "last_ts": "max(ts)"},
    )
    fold_blocks = blocks.selectExpr(
        "*", f"explode(sequence(int(greatest(block, 1)), {n_folds})) AS fold"
    )
    fit_filter = "FILTER (WHERE block < fold)"
    valid_filter = "FILTER (WHERE block = fold)"
    agg_exprs = {
        "n_fit": f"sum(size) {fit_filter}",
        "n_valid": f"sum(size) {valid_filter}",
        "fit_start": f"min(first_ts) {fit_filter}",
        "fit_end": f"max(last_ts) {fit_filter}",
        "valid_start": f"min(first_ts) {valid_filter}",
        "valid_end": f"max(last_ts) {valid_filter}",
        "fit_classes": f"size(collect_set(target) {fit_filter})",
        "valid_classes": f"size(collect_set(target) {valid_filter})",
    }
    return aggregate(fold_blocks, [*rows.keys, "fold"], agg_exprs)
