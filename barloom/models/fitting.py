"""Fit, score and evaluate thousands of classifiers, one per coin, horizon, fold and candidate.

``rows`` contains ``symbol``, ``ts``, ``row_no``, the raw ``inputs`` and a ``target_<horizon>`` for
each horizon. ``models`` contains the ``MODEL_KEY`` columns and the inclusive ``start`` and ``end``
of the time range to fit on or to score.
"""

import logging
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame

from barloom.functions.numbers import finite_or_null, total
from barloom.functions.text import string_literal, string_array_literal
from barloom.functions.times import week_number
from barloom.models.candidates import Candidate, as_learners, predict_pipeline_scores
from barloom.models.coins import (
    MODEL_KEY,
    fit_by_coin,
    evaluate_by_coin,
    score_by_coin,
    target_columns,
    with_coin_size,
)
from barloom.models.evaluation import fold_metrics, metrics_from_counts
from barloom.models.inputs import categorical, fit_recipes, prepared
from barloom.models.parameters import MODEL_FIELDS, MODEL_TYPE, with_prediction
from barloom.models.samples import Learner, DistributedSamples
from barloom.operators.columns import aggregate, union_all, with_columns
from barloom.session import (
    CheckpointScope,
    bind_to_session,
    materialize,
    get_num_partitions,
)

logger = logging.getLogger(__name__)

SCORED_COLUMNS = (*MODEL_KEY, "ts", "target", "classes")
COIN_WEEK_KEY = ["symbol", "week"]

# Sentinel for classes not seen in training; lower than any score a model can produce.
UNSEEN_CLASS_SCORE = -1e300


def fit_models(
    rows: DataFrame, models: DataFrame, candidates: Mapping[str, Candidate]
) -> DataFrame:
    """Fit each row of ``models``, adding the fitted ``model`` or an ``error`` if fitting failed.

    ``model_name`` selects the candidate, and ``features`` names the inputs. Models with the same
    coin, horizon and fold share their training rows, on which imputation, scaling and encoding are
    fitted unless a ``recipe`` is provided. If a coin fits in one task, all its models are fitted in
    that task. Larger coins, and learners without ``fit_one``, run one job per pass over the blocks.
    """
    learners = as_learners(candidates)
    local_learners = {
        name: learner for name, learner in learners.items() if learner.fits_in_task
    }
    routing_exprs = {
        "sample": "xxhash64(symbol, horizon, fold)",
        "is_whole": f"is_whole AND array_contains({string_array_literal(local_learners)}, model_name)",
    }
    models = materialize(
        with_columns(with_coin_size(models, rows, "features"), routing_exprs)
    )
    local_models = models.where("is_whole")
    distributed_models = models.where("NOT is_whole")

    with ExitStack() as exit_stack:
        checkpoints = exit_stack.enter_context(CheckpointScope())
        fit_results = _build_model_struct(
            checkpoints.keep(fit_by_coin(rows, local_models, local_learners))
        )
        if not distributed_models.isEmpty():
            fit_results = fit_results.unionByName(
                _fit_in_blocks(rows, distributed_models, learners, exit_stack)
            )
        requested_models = models.drop("recipe", "coin_rows", "is_whole")
        joined = requested_models.join(fit_results, ["sample", "model_name"], "left")
        error_sql = "IF(model IS NULL, nvl(error, 'no rows to fit on'), NULL)"
        result = materialize(with_columns(joined, {"error": error_sql}).drop("sample"))
    if n_unconverged := result.where("NOT model.converged").count():
        logger.warning("%d fits ran out of passes before they converged", n_unconverged)
    return result


def score_rows(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Return ``target``, ``classes``, ``scores``, ``prediction``, ``score`` per model and row."""
    return _score_by_strategy(rows, _split_by_scoring_strategy(rows, models))


def evaluate_models(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Compute each fitted model's metrics on its labelled rows, discarding the scored rows.

    If a coin fits in one task, its scored rows are aggregated there and never shuffled.
    """
    models_by_strategy = _split_by_scoring_strategy(rows, models)
    metric_dfs = []
    with CheckpointScope() as checkpoints:
        if "whole" in models_by_strategy:
            metric_dfs.append(
                metrics_from_counts(
                    evaluate_by_coin(rows, models_by_strategy.pop("whole")), MODEL_KEY
                )
            )
        if models_by_strategy:
            metric_dfs.append(
                _compute_metrics(
                    checkpoints.keep(
                        _score_by_strategy(rows, models_by_strategy).where(
                            "target IS NOT NULL"
                        )
                    )
                )
            )
        return materialize(checkpoints.keep(union_all(metric_dfs)))


def _fit_in_blocks(
    rows: DataFrame,
    models: DataFrame,
    learners: Mapping[str, Learner],
    exit_stack: ExitStack,
) -> DataFrame:
    """Run the learners' jobs concurrently. The result is valid until ``exit_stack`` closes."""
    sample_specs = models.dropDuplicates(["sample"])
    rows = rows.join(
        materialize(models.select("symbol").distinct()), "symbol", "left_semi"
    )
    if "recipe" not in models.columns:
        flagged_specs = with_columns(
            sample_specs, {"categorical": categorical("features")}
        )
        sample_specs = sample_specs.join(
            fit_recipes(_build_labelled_examples(rows, flagged_specs), "sample"),
            "sample",
        )
    sample_specs = exit_stack.enter_context(CheckpointScope()).keep(sample_specs)
    preprocessed = with_columns(
        _build_labelled_examples(rows, sample_specs), {"x": prepared("recipe")}
    )
    samples = exit_stack.enter_context(DistributedSamples.of(preprocessed))

    def fit_learner(name: str, learner: Learner) -> DataFrame:
        learner_samples = samples.only(models.where(models["model_name"] == name))
        if learner_samples.moments.isEmpty():
            return learner_samples.moments.selectExpr(
                "sample", "'' AS model_name", "'' AS error"
            )
        metadata = {
            "model_name": name,
            "kind": learner.kind,
            "settings": learner.settings,
        }
        params = samples.scratch.keep(learner.fit(learner_samples))
        return with_columns(
            params, {field: string_literal(value) for field, value in metadata.items()}
        )

    with ThreadPoolExecutor(len(learners)) as pool:
        fitted = union_all(pool.map(fit_learner, learners, learners.values()))
    fitted = fitted.join(
        samples.moments.select("sample", "classes", "counts"), "sample"
    )
    fitted = bind_to_session(fitted, rows.sparkSession)
    return _build_model_struct(
        fitted.join(sample_specs.select("sample", "features", "recipe"), "sample")
    )


def _split_by_scoring_strategy(
    rows: DataFrame, models: DataFrame
) -> dict[str, DataFrame]:
    """Split the fitted models into one DataFrame per scoring strategy."""
    strategy_sql = "CASE WHEN isnotnull(model.pipeline) THEN 'pipeline' WHEN is_whole THEN 'whole' END"
    fitted = models.dropna(subset="model").select(*MODEL_KEY, "start", "end", "model")
    with_sizes = with_coin_size(fitted, rows, "model.features")
    models = materialize(
        with_sizes.selectExpr(
            "*", "model.classes", f"nvl({strategy_sql}, 'long') AS way"
        )
    )
    strategies = sorted(
        row.way for row in models.select("way").distinct().collect()
    ) or ["whole"]
    return {strategy: models.where(f"way = '{strategy}'") for strategy in strategies}


def _score_by_strategy(
    rows: DataFrame, models_by_strategy: Mapping[str, DataFrame]
) -> DataFrame:
    scorers = {
        "pipeline": _score_with_pipelines,
        "whole": score_by_coin,
        "long": partial(score_by_coin, whole=False),
    }
    return with_prediction(
        union_all(
            scorers[strategy](rows, models)
            for strategy, models in models_by_strategy.items()
        )
    )


def _compute_metrics(scored: DataFrame) -> DataFrame:
    model_stats = aggregate(
        scored, MODEL_KEY, {"n": "count(*)", "highest": "max(target)"}
    )
    max_rows, max_class = model_stats.selectExpr(
        "nvl(max(n), 0)", "nvl(max(highest), 1)"
    ).first()
    class_score_sql = (
        f"nvl(get(scores, int(array_position(classes, k)) - 1), {UNSEEN_CLASS_SCORE})"
    )
    dense_scores_sql = f"transform(sequence(1, {max_class}), k -> {class_score_sql})"
    return fold_metrics(with_columns(scored, {"scores": dense_scores_sql}), max_rows)


def _score_with_pipelines(rows: DataFrame, models: DataFrame) -> DataFrame:
    models = with_columns(models, {"sample": f"xxhash64({', '.join(MODEL_KEY)})"})
    preprocessed = with_columns(
        _build_examples(rows, models), {"x": prepared("model.recipe")}
    )
    pipelines = models.select("sample", "model.pipeline")
    return predict_pipeline_scores(
        preprocessed.select("sample", *SCORED_COLUMNS, "x"), pipelines
    ).drop("sample")


def _horizon_target_sql(rows: DataFrame) -> str:
    cases = (
        f"WHEN {horizon} THEN {name}" for name, horizon in target_columns(rows).items()
    )
    return f"CASE horizon {' '.join(cases)} END"


def _partition_by_coin_week(rows: DataFrame) -> DataFrame:
    target_exprs = (f"int({name}) AS {name}" for name in target_columns(rows))
    week_sql = week_number("ts")
    projected = rows.selectExpr(
        "symbol", "ts", "row_no", "inputs", *target_exprs, f"{week_sql} AS week"
    )
    return projected.repartition(get_num_partitions(rows.sparkSession), *COIN_WEEK_KEY)


def _join_models(weekly_rows: DataFrame, models: DataFrame) -> DataFrame:
    """Join on coin and week to reduce skew and match rows only to models covering their week."""
    weeks_sql = (
        f"explode(sequence({week_number('start')}, {week_number('`end`')})) AS week"
    )
    return weekly_rows.join(
        models.selectExpr("*", weeks_sql).hint("merge"), COIN_WEEK_KEY
    )


def _build_examples(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Join each model to the rows for its coin and time range, adding its horizon's ``target``."""
    joined = _join_models(
        _partition_by_coin_week(rows).sortWithinPartitions(*COIN_WEEK_KEY, "ts"), models
    )
    return with_columns(
        joined.where("ts BETWEEN start AND `end`"),
        {"target": _horizon_target_sql(rows)},
    )


def _build_labelled_examples(rows: DataFrame, models: DataFrame) -> DataFrame:
    return _build_examples(rows, models).where("target IS NOT NULL")


def _build_model_struct(fitted: DataFrame) -> DataFrame:
    """Pack learner outputs into a ``model`` struct, setting ``error`` for non-finite parameters."""
    missing_fields = {
        name: dtype
        for name, dtype in MODEL_FIELDS.items()
        if name not in fitted.columns
    }
    missing_fields |= {} if "error" in fitted.columns else {"error": "string"}
    fitted = with_columns(
        fitted,
        {name: f"CAST(NULL AS {dtype})" for name, dtype in missing_fields.items()},
    )
    matrix_sql = (
        "coalesce(weights, variances, flatten(whiteners), flatten(trees.leaves))"
    )
    param_sum_sql = total(f"concat(intercepts, flatten({matrix_sql}))")
    is_valid_sql = (
        f"pipeline IS NOT NULL OR {finite_or_null(param_sum_sql)} IS NOT NULL"
    )
    validated = with_columns(
        fitted,
        {
            "error": f"nvl(error, IF({is_valid_sql}, NULL, 'the parameters are not finite'))"
        },
    )
    model_sql = f"IF(error IS NULL, CAST(struct({', '.join(MODEL_FIELDS)}) AS {MODEL_TYPE}), NULL) AS model"
    return validated.selectExpr("sample", "model_name", model_sql, "error")
