"""Run model selection for each coin and horizon, and save the best classifier."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.text import string_literal, string_array_literal
from barloom.models.boosting import BoostedStumps, BoostedTrees
from barloom.models.candidates import Candidate, as_learners
from barloom.models.coins import fits_in_task
from barloom.models.evaluation import EXPERIMENT_KEY, rank_candidates
from barloom.models.fitting import evaluate_models, fit_models
from barloom.models.labels import HORIZONS
from barloom.models.linear import LinearDiscriminant, Logistic, NaiveBayes, Ridge
from barloom.models.splits import DEFAULT_FOLDS, SPLIT_WEEKS, expanding_folds
from barloom.operators.blocks import number_rows
from barloom.operators.columns import aggregate, stack, with_columns
from barloom.operators.series import Series
from barloom.plans.market import Bars, market_of
from barloom.plans.training_table import (
    INPUT_NAMES,
    TrainingSet,
    generation_of,
    prepare_generation,
)
from barloom.session import (
    broadcast_if_small,
    materialize,
    new_run_dir,
    get_num_partitions,
)
from barloom.sources.generations import Stage, fingerprint
from barloom.sources.models import ModelStore
from barloom.sources.storage import (
    temporary_parquet_table,
    overwrite_coin_partitions,
    write_without_shuffle,
)

CANDIDATES = {
    "lr": Logistic(),
    "lda": LinearDiscriminant(),
    "nb": NaiveBayes(),
    "ada": BoostedStumps(),
    "gbt": BoostedTrees(),
    "ridge": Ridge(),
}

# Maximum coins per task slot in a batch. Results are saved per batch, so an interrupted run loses
# at most one batch.
COINS_PER_SLOT = 8

# Approximate limit on feature values per core in a training batch, which bounds disk usage.
CELLS_PER_CORE = 50_000_000

# Approximate row replication factor across one horizon's folds, or across its two refits.
FOLD_COPIES = 2

# Fold IDs for the best model's two refits: on the train split, and on train plus test.
TESTED_FOLD, FINAL_FOLD = -1, 0

# Non-retryable failures: they are caused by the data and would recur on every attempt.
TOO_FEW_ROWS, ONE_CLASS, NO_AUC = LASTING_FAILURES = (
    f"fewer than {DEFAULT_FOLDS + 1} train rows",
    "fewer than two train classes",
    "no validation fold has two classes",
)
STATUS_SQL = "IF(model_name IS NULL, 'failed', 'ok')"


def write_experiment_log(ranking: DataFrame, path: str) -> None:
    """Write all candidates' metrics to one CSV file per coin and horizon."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    overwrite_coin_partitions(
        ranking, path, ["horizon"], "csv", header=True, **whitespace_options
    )


def sweep_raw_bars(
    raw: Bars,
    watchlists: DataFrame | None,
    model_dir: str,
    coins: Sequence[str] | None = None,
    horizons: Sequence[int] = HORIZONS,
    candidates: Mapping[str, Candidate] = CANDIDATES,
    weeks: Sequence[float] = SPLIT_WEEKS,
    classes: int | None = None,
) -> DataFrame:
    """Train the best model for each coin and horizon from raw bars or a feature store.

    ``model_dir`` may already contain models. If the bars, watchlists, ``weeks`` or ``classes`` have
    changed, everything is rebuilt, and scoring switches to the new generation only once it is
    complete. Otherwise only the missing models are trained.

    A training table already prepared in ``model_dir`` is reused. Otherwise training data is built
    one batch of coins at a time, to avoid storing it on disk for all coins at once.
    """
    market = market_of(raw, watchlists)
    generation = generation_of(market, model_dir, weeks, classes)
    if generation.holds("training"):
        _, training_df = prepare_generation(market, model_dir, weeks, classes)
        results = train_models(
            training_df, generation.path, coins, horizons, candidates
        )
    else:
        data = TrainingSet.prepare(market, generation, weeks, classes)
        results = _train_in_batches(data, generation.path, coins, horizons, candidates)
    generation.finish(Stage.TRAINED)
    return results


def train_models(
    training_df: DataFrame,
    output_dir: str,
    coins: Sequence[str] | None = None,
    horizons: Sequence[int] = HORIZONS,
    candidates: Mapping[str, Candidate] = CANDIDATES,
) -> DataFrame:
    """Cross-validate the candidates, then refit and save the best model per coin and horizon.

    An experiment that cannot be trained is saved as ``failed`` with its error; the rest continue.
    ``output_dir`` must be specific to ``training_df``: existing results for the same candidates are
    reused, so an interrupted sweep resumes where it left off. Corrupt models are retrained.
    """
    store = ModelStore(training_df.sparkSession, output_dir)
    if coins is not None:
        training_df = training_df.where(F.col("symbol").isin(list(coins)))
    experiments = materialize(_summarize_experiments(training_df, horizons))
    pending = _get_pending_experiments(store, experiments, candidates)

    copies = FOLD_COPIES * len(horizons)
    for batch_coins, rows in iter_coin_batches(
        training_df.where("split != 'holdout'"), pending, copies, candidates
    ):
        batch_experiments = pending.join(batch_coins, "symbol")
        store.save(
            _train_batch(
                rows, batch_experiments, horizons, candidates, f"{output_dir}/logs"
            )
        )
    return _get_experiment_results(store, experiments)


def _train_in_batches(
    data: TrainingSet,
    output_dir: str,
    coins: Sequence[str] | None,
    horizons: Sequence[int],
    candidates: Mapping[str, Candidate],
) -> DataFrame:
    """Like :func:`train_models`, but build each batch's training data in a temporary table."""
    sizes, keys = data.sizes(), list(EXPERIMENT_KEY)
    if coins is not None:
        sizes = sizes.where(F.col("symbol").isin(list(coins)))
    store = ModelStore(sizes.sparkSession, output_dir)
    experiments = sizes.selectExpr("symbol", _explode_horizons_sql(horizons))
    pending = _get_pending_experiments(store, experiments, candidates)

    cells = _estimate_cells_per_coin(sizes, FOLD_COPIES * len(horizons), candidates)
    assignments, num_batches = assign_coin_batches(pending, cells)
    holdout_mask = {"inputs": "IF(split != 'holdout', inputs, NULL)"}
    for batch_id in range(num_batches):
        batch_coins = [
            row.symbol for row in assignments.where(f"batch = {batch_id}").collect()
        ]
        with temporary_parquet_table(
            with_columns(data.rows(batch_coins), holdout_mask)
        ) as training_df:
            batch_experiments = _summarize_experiments(training_df, horizons).join(
                pending.distinct(), keys
            )
            rows, log_path = (
                training_df.where("split != 'holdout'"),
                f"{output_dir}/logs",
            )
            store.save(
                _train_batch(
                    rows, materialize(batch_experiments), horizons, candidates, log_path
                )
            )
    return _get_experiment_results(store, experiments)


def _get_pending_experiments(
    store: ModelStore, experiments: DataFrame, candidates: Mapping[str, Candidate]
) -> DataFrame:
    """Return experiments with no valid model or non-retryable failure stored for ``candidates``."""
    requested = with_columns(
        experiments, {"candidates": string_literal(candidates_fingerprint(candidates))}
    )
    is_final = f"error IS NULL OR array_contains({string_array_literal(LASTING_FAILURES)}, error)"
    completed = store.load().where(f"problem IS NULL AND ({is_final})")
    return materialize(
        requested.join(completed, [*EXPERIMENT_KEY, "candidates"], "left_anti")
    )


def _get_experiment_results(store: ModelStore, experiments: DataFrame) -> DataFrame:
    return (
        store.index()
        .join(experiments, list(EXPERIMENT_KEY), "left_semi")
        .selectExpr(
            *(
                *EXPERIMENT_KEY,
                "n_train",
                "n_test",
                f"{STATUS_SQL} AS status",
                "model_name AS best_model",
            ),
            *("cv_auc", "test_auc", "error"),
        )
    )


def candidates_fingerprint(candidates: Mapping[str, Candidate]) -> str:
    """Return a hash of the candidates' names, model types and hyperparameters."""
    return fingerprint(
        {
            name: [learner.kind, learner.settings]
            for name, learner in as_learners(candidates).items()
        }
    )


def assign_coin_batches(wanted: DataFrame, cells: float) -> tuple[DataFrame, int]:
    """Return each coin's ``batch`` and the batch count, given ``cells`` feature values per coin."""
    spark = wanted.sparkSession
    max_coins = int(
        CELLS_PER_CORE * spark.sparkContext.defaultParallelism / max(cells, 1)
    )
    batch_size = min(COINS_PER_SLOT * get_num_partitions(spark), max(max_coins, 1))
    numbered_coins = number_rows(
        wanted.selectExpr("symbol", "0 AS run").distinct(), ["run"], ["symbol"]
    )
    assignments = broadcast_if_small(
        numbered_coins.selectExpr("symbol", f"row_no div {batch_size} AS batch")
    )
    return assignments, assignments.select("batch").distinct().count()


def stage_by_batch(df: DataFrame, turns: DataFrame, num_batches: int) -> DataFrame:
    """Join each row to its coin's ``batch`` assignment in ``turns``.

    Multiple batches are written once, partitioned by ``batch``, so each reads only its partition.
    """
    spark = df.sparkSession
    batched_df = df.join(turns, "symbol")
    if num_batches <= 1:
        return batched_df
    write_without_shuffle(
        batched_df, staging_dir := new_run_dir(spark, "batches"), ["batch"]
    )
    return spark.read.schema(batched_df.schema).parquet(staging_dir)


def iter_coin_batches(
    df: DataFrame,
    wanted: DataFrame,
    copies: int = 1,
    candidates: Mapping[str, Candidate] | None = None,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield each batch of the coins in ``wanted``, with the matching rows of ``df``.

    Batch size decreases as the row replication factor ``copies`` grows. A coin's rows are not
    replicated if all its ``candidates`` are fitted in a single task.
    """
    sizes = aggregate(df, ["symbol"], {"n": "count(*)", "cells": "sum(size(inputs))"})
    assignments, num_batches = assign_coin_batches(
        wanted, _estimate_cells_per_coin(sizes, copies, candidates)
    )
    batched_df = stage_by_batch(df, assignments, num_batches)
    for batch_id in range(num_batches):
        yield tuple(
            frame.where(f"batch = {batch_id}").drop("batch")
            for frame in (assignments, batched_df)
        )


def _estimate_cells_per_coin(
    sizes: DataFrame, copies: int, candidates: Mapping[str, Candidate] | None
) -> float:
    """Estimate the average number of feature values per coin, including replication.

    ``sizes`` holds each coin's row count ``n`` and feature value count ``cells``.
    """
    all_fit_in_task = candidates and all(
        learner.fits_in_task for learner in as_learners(candidates).values()
    )
    is_single_task = (
        fits_in_task(sizes.sparkSession, "n", "cells") if all_fit_in_task else "false"
    )
    return sizes.selectExpr(
        f"nvl(avg(cells * IF({is_single_task}, 1, {copies})), 0)"
    ).first()[0]


def _explode_horizons_sql(horizons: Sequence[int]) -> str:
    return f"explode(array({', '.join(map(str, horizons))})) AS horizon"


def labelled_times(training_df: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Unpivot to one non-null ``target`` per coin, ``horizon`` and timestamp, keeping ``split``."""
    variants = ({"horizon": h, "target": f"target_{h}"} for h in horizons)
    return stack(training_df, ["symbol", "ts", "split"], variants).where(
        "target IS NOT NULL"
    )


def _summarize_experiments(
    training_df: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Return row counts, time ranges, feature names and any skip reason per coin and horizon."""
    train_filter = "FILTER (WHERE split = 'train')"
    test_filter = "FILTER (WHERE split = 'test')"
    agg_exprs = {
        "n_train": f"count(*) {train_filter}",
        "n_test": f"count(*) {test_filter}",
        "is_varied": f"min(target) {train_filter} < max(target) {train_filter}",
        "train_start": f"min(ts) {train_filter}",
        "train_end": f"max(ts) {train_filter}",
        "test_start": f"min(ts) {test_filter}",
        "test_end": f"max(ts) {test_filter}",
    }
    coin_sources = training_df.select("symbol", "source_symbols").distinct()
    summary = coin_sources.selectExpr(
        "*", f"{INPUT_NAMES} AS features", _explode_horizons_sql(horizons)
    ).join(
        aggregate(labelled_times(training_df, horizons), EXPERIMENT_KEY, agg_exprs),
        list(EXPERIMENT_KEY),
        "left",
    )
    skip_reason_sql = (
        f"CASE WHEN n_train <= {DEFAULT_FOLDS} THEN '{TOO_FEW_ROWS}'"
        f" WHEN NOT is_varied THEN '{ONE_CLASS}' END"
    )
    return with_columns(
        summary.fillna(0, ["n_train", "n_test"]), {"obstacle": skip_reason_sql}
    )


def _train_batch(
    rows: DataFrame,
    experiments: DataFrame,
    horizons: Sequence[int],
    candidates: Mapping[str, Candidate],
    log_path: str,
) -> DataFrame:
    """Train a batch and return each experiment's final ``model`` and metrics, or its ``error``."""
    keys = list(EXPERIMENT_KEY)
    trainable = experiments.where("obstacle IS NULL")
    labels = labelled_times(rows.where("split = 'train'"), horizons)
    folds = expanding_folds(Series.of(labels, EXPERIMENT_KEY))
    trials = with_columns(
        folds.join(trainable.select(*keys, "features"), keys),
        {
            "model_name": f"explode({string_array_literal(candidates)})",
            "start": "fit_start",
            "end": "fit_end",
        },
    )
    cv_models = fit_models(rows, trials, candidates)
    validation_trials = with_columns(
        cv_models, {"start": "valid_start", "end": "valid_end"}
    )
    ranking = materialize(rank_candidates(evaluate_models(rows, validation_trials)))
    write_experiment_log(ranking, log_path)

    best_candidates = ranking.where("place = 1").selectExpr(
        *keys, "model_name", "auc AS cv_auc"
    )
    refit_ranges = [
        {"fold": TESTED_FOLD, "start": "train_start", "end": "train_end"},
        {"fold": FINAL_FOLD, "start": "train_start", "end": "nvl(test_end, train_end)"},
    ]
    refits = fit_models(
        rows,
        stack(trainable.join(best_candidates, keys), ["*"], refit_ranges),
        candidates,
    )
    testable = refits.where(f"fold = {TESTED_FOLD} AND n_test > 0")
    test_trials = with_columns(testable, {"start": "test_start", "end": "test_end"})
    test_metrics = evaluate_models(rows, test_trials).selectExpr(
        *keys, "auc AS test_auc"
    )

    final_models = refits.where(f"fold = {FINAL_FOLD} AND error IS NULL")
    models = final_models.select(*keys, "model_name", "cv_auc", "model").join(
        test_metrics, keys, "left"
    )
    attempts = cv_models.select(*keys, "error").unionByName(
        refits.select(*keys, "error")
    )
    errors = aggregate(attempts, keys, {"error": "min(error)"})
    results = experiments.join(models, keys, "left").join(errors, keys, "left")
    error_sql = f"IF(model_name IS NULL, coalesce(obstacle, error, '{NO_AUC}'), NULL)"
    return with_columns(results, {"error": error_sql})
