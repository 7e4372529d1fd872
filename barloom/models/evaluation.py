"""Confusion matrices, ROC curves, metrics and rankings from row-level scores.

Scored rows have a ``target`` class, a ``prediction`` and a ``scores`` array with one score per
class. Classes are numbered from 1.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.functions.numbers import position_of_max
from barloom.operators.columns import aggregate, stack, with_columns
from barloom.operators.series import Series
from barloom.operators.steps import SeriesAggregate, RunningAggregate

EXPERIMENT_KEY = ("symbol", "horizon")
CANDIDATE_KEY = (*EXPERIMENT_KEY, "model_name")
METRICS = ("accuracy", "auc", "recall", "precision", "f1", "kappa", "mcc")


def prepare_scored_rows(validation_log: DataFrame) -> DataFrame:
    """Deduplicate logged validation rows that have a target and scores, and add ``prediction``."""
    valid = validation_log.where(
        "target_class IS NOT NULL AND scores IS NOT NULL"
    ).distinct()
    return valid.selectExpr(
        "coin AS symbol",
        "horizon",
        "model_name",
        "fold",
        "target_class AS target",
        f"{position_of_max('scores')} AS prediction",
        "scores",
    )


def confusion_counts(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` for each observed pair of target and prediction."""
    return aggregate(scored, [*keys, "target", "prediction"], {"n_rows": "count(*)"})


def confusion_shares(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return confusion counts with ``target_share``, the count normalized per target class."""
    share = f"n_rows / sum(n_rows) OVER (PARTITION BY {', '.join(keys)}, target)"
    return with_columns(confusion_counts(scored, keys), {"target_share": share})


def roc_points(
    scored: DataFrame, keys: Sequence[str], max_group_rows: int | None = None
) -> DataFrame:
    """Compute each class's one-vs-rest ROC curve, with one point per distinct ``threshold``.

    Rows are pre-aggregated by threshold. ``max_group_rows`` bounds the group size, if known.
    """
    per_class = scored.selectExpr(
        *keys, "target", "posexplode(scores) AS (class_no, threshold)"
    )
    threshold_counts = aggregate(
        with_columns(per_class, {"class_no": "class_no + 1"}),
        [*keys, "class_no", "threshold"],
        {
            "positives": "count_if(target = class_no)",
            "negatives": "count_if(target != class_no)",
        },
    )
    with_sort_key = with_columns(threshold_counts, {"descent": "-threshold"})
    totals = {
        "true_positives": RunningAggregate("sum", "positives"),
        "false_positives": RunningAggregate("sum", "negatives"),
        "_positives": SeriesAggregate("sum(positives)"),
        "_negatives": SeriesAggregate("sum(negatives)"),
    }
    rates = {
        "tpr": "try_divide(true_positives, _positives)",
        "fpr": "try_divide(false_positives, _negatives)",
    }
    curves = Series.of(with_sort_key, [*keys, "class_no"], ["descent"], max_group_rows)
    return curves.add([totals, rates]).frame.drop("descent", "row_no")


def area_under_curve(
    scored: DataFrame, keys: Sequence[str], max_group_rows: int | None = None
) -> DataFrame:
    """Compute the one-vs-rest ``auc`` weighted by support; NULL with only one target class."""
    # A class's AUC times its support is the mean number of positives ranked above each negative.
    weighted_auc = (
        "try_divide(sum(negatives * (true_positives - positives / 2)), sum(negatives))"
    )
    per_class = aggregate(
        roc_points(scored, keys, max_group_rows),
        [*keys, "class_no"],
        {"ahead": weighted_auc, "support": "sum(positives)"},
    )
    return aggregate(
        per_class.where("support > 0"), keys, {"auc": "sum(ahead) / sum(support)"}
    )


def metrics_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``METRICS`` from confusion counts that include their group's ``auc``.

    Recall, precision and F1 are weighted by class support.
    """
    projections = [
        {"class_no": "target", "actual": "n_rows", "predicted": "0L"},
        {"class_no": "prediction", "actual": "0L", "predicted": "n_rows"},
    ]
    per_class = aggregate(
        stack(counts, [*keys, "auc", "target = prediction AS hit"], projections),
        [*keys, "class_no"],
        {
            "auc": "max(auc)",
            "support": "sum(actual)",
            "actual": "double(sum(actual))",
            "predicted": "double(sum(predicted))",
            "hits": "double(sum(IF(hit, actual, 0)))",
        },
    )
    n = "sum(actual)"
    chance_agreement = "sum(actual * predicted)"
    covariance = f"{n} * sum(hits) - {chance_agreement}"
    variance_product = (
        f"({n} * {n} - sum(predicted * predicted)) * ({n} * {n} - sum(actual * actual))"
    )
    metrics = {
        "n_rows": "sum(support)",
        "accuracy": f"sum(hits) / {n}",
        "auc": "max(auc)",
        "recall": f"sum(hits) / {n}",
        "precision": f"sum(nvl(try_divide(actual * hits, predicted), 0)) / {n}",
        "f1": f"sum(2 * actual * hits / (actual + predicted)) / {n}",
        "kappa": f"try_divide({covariance}, {n} * {n} - {chance_agreement})",
        "mcc": f"nvl(try_divide({covariance}, sqrt({variance_product})), 0)",
    }
    return aggregate(per_class, keys, metrics)


def fold_metrics(scored: DataFrame, max_group_rows: int | None = None) -> DataFrame:
    """Compute the ``METRICS`` for each candidate and fold."""
    keys = [*CANDIDATE_KEY, "fold"]
    counts = confusion_counts(scored, keys).join(
        area_under_curve(scored, keys, max_group_rows), keys
    )
    return metrics_from_counts(counts, keys)


def rank_candidates(metrics: DataFrame) -> DataFrame:
    """Average each candidate's metrics over its ``n_folds`` with an AUC; ``place`` ranks by AUC."""
    means = {"n_folds": "int(count(*))", **{name: f"avg({name})" for name in METRICS}}
    auc_window = "PARTITION BY symbol, horizon ORDER BY round(auc, 9) DESC, model_name"
    averaged = aggregate(metrics.where("auc IS NOT NULL"), CANDIDATE_KEY, means)
    return with_columns(averaged, {"place": f"row_number() OVER ({auc_window})"})
