"""Struct schema for a fitted classifier, and functions that score rows with it.

The struct is self-describing: it stores the model kind and settings, feature order and
preprocessing, classes and fitted parameters. Scoring does not require the original learner.
"""

import numpy as np
from pyspark.sql import DataFrame

from barloom.functions.numbers import position_of_max
from barloom.models.inputs import RECIPE_TYPE
from barloom.models.linear import quadratic_log_likelihood
from barloom.models.trees import leaf_sums
from barloom.operators.arrays import softmax
from barloom.operators.columns import with_columns

TREE_TYPE = (
    "struct<slots array<int>, thresholds array<double>, leaves array<array<double>>>"
)

# A class's margin is its intercept plus a raw score: the dot product of ``weights`` and the
# features, the Gaussian log density given ``means`` and ``variances``, or the sum of leaf values in
# ``trees``, whose splits are stored in level order. Models with correlated features use
# ``whiteners`` (one whitening matrix per class, applied to the centered features) instead of
# variances. ``link`` converts margins to scores by softmax or by dividing by their sum; without a
# link, the margins are the scores. MLlib models store their saved files in ``pipeline`` instead.
PARAMETER_FIELDS = {
    "link": "string",
    "intercepts": "array<double>",
    "weights": "array<array<double>>",
    "means": "array<array<double>>",
    "variances": "array<array<double>>",
    "whiteners": "array<array<array<double>>>",
    "trees": f"array<{TREE_TYPE}>",
    "pipeline": "array<struct<name string, content binary>>",
    "converged": "boolean",
    "passes": "int",
}
METADATA_FIELDS = {
    "kind": "string",
    "settings": "string",
    "features": "array<string>",
    "recipe": RECIPE_TYPE,
    "classes": "array<int>",
    "counts": "array<double>",
}
MODEL_FIELDS = METADATA_FIELDS | PARAMETER_FIELDS
MODEL_TYPE = (
    f"struct<{', '.join(f'{name} {dtype}' for name, dtype in MODEL_FIELDS.items())}>"
)


def class_scores(x: np.ndarray, model: dict) -> np.ndarray:
    """Score preprocessed features per row and class. ``pipeline`` models are not supported."""
    margins = model["intercepts"][:, None] + _raw_scores(x, model)
    if model["link"] == "softmax":
        return softmax(margins).T
    return (margins / margins.sum(axis=0) if model["link"] else margins).T


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add the top-scoring class as ``prediction``, and its ``score``. Ties go to the lowest class."""
    best_class = f"element_at(classes, {position_of_max('scores')})"
    return with_columns(
        scored_df, {"prediction": best_class, "score": "array_max(scores)"}
    )


def _raw_scores(x: np.ndarray, model: dict) -> np.ndarray:
    """Return raw scores by class and row, summed feature by feature so equal rows tie exactly."""
    if model["trees"] is not None:
        return leaf_sums(x, model["trees"]).T
    if model["whiteners"] is not None:
        return quadratic_log_likelihood(x, model["means"], model["whiteners"]).T
    if model["weights"] is not None:
        return sum(map(np.multiply.outer, model["weights"].T, x.T))
    per_feature = zip(x.T, model["means"].T[..., None], model["variances"].T[..., None])
    return (
        -sum(
            np.square(values - mean) / variance
            for values, mean, variance in per_feature
        )
        / 2
    )
