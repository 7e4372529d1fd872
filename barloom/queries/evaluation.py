"""Evaluate candidate models from the row-level scores logged during cross-validation."""

from pyspark.sql import DataFrame, SparkSession

from barloom.models import evaluation
from barloom.models.evaluation import CANDIDATE_KEY
from barloom.operators.series import max_group_size
from barloom.plans.sweep import write_experiment_log
from barloom.session import materialize, new_run_dir
from barloom.sources.tables import read_table

LEADERBOARD_SIZE = 5


def _read_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "validation_scores")


def _max_group_size(scores: DataFrame) -> int:
    return max_group_size(scores, ["coin", "horizon", "model_name"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's confusion matrix across all folds."""
    return evaluation.confusion_shares(
        evaluation.prepare_scored_rows(_read_validation_scores(spark, data_dir)),
        CANDIDATE_KEY,
    )


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, AUC, recall, precision, F1, kappa and MCC per candidate and fold."""
    scores = _read_validation_scores(spark, data_dir)
    return evaluation.fold_metrics(
        evaluation.prepare_scored_rows(scores), _max_group_size(scores)
    )


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full one-vs-rest ROC curve per candidate and class, across all folds."""
    scores = _read_validation_scores(spark, data_dir)
    points = evaluation.roc_points(
        evaluation.prepare_scored_rows(scores), CANDIDATE_KEY, _max_group_size(scores)
    )
    count_columns = ("true_positives", "false_positives")
    return points.select(
        *CANDIDATE_KEY, "class_no", "threshold", *count_columns, "tpr", "fpr"
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five candidates by AUC per coin and horizon; log the full ranking to CSV."""
    ranking = materialize(
        evaluation.rank_candidates(classifier_metrics(spark, data_dir))
    )
    write_experiment_log(ranking, new_run_dir(spark, "logs"))
    top_candidates = ranking.where(f"place <= {LEADERBOARD_SIZE}")
    return top_candidates.selectExpr(
        *CANDIDATE_KEY, "place", "n_folds", "auc", "accuracy", "place = 1 AS winner"
    )
