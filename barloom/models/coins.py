"""Fit, score and evaluate models by cogrouping each coin's rows and models in one task.

Each row is shuffled at most once, however many horizons, folds and candidates use it. Spark
distributes the coins across the cluster; a coin too large for one task is scored in segments.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from barloom.models.evaluation import CANDIDATE_KEY
from barloom.models.inputs import apply_recipe, categorical, fit_recipe
from barloom.models.parameters import MODEL_FIELDS, class_scores
from barloom.models.samples import Learner, LocalSample, chunk_slices
from barloom.operators.arrays import (
    to_float_array,
    lists,
    from_arrow_cell,
    to_matrix,
    to_arrow_cell,
)
from barloom.operators.columns import aggregate, cogroup, with_columns
from barloom.session import (
    block_rows,
    broadcast_if_small,
    materialize,
    get_num_partitions,
)

MODEL_KEY = (*CANDIDATE_KEY, "fold")
_EXTENT_COLUMNS = ("start", "`end`", "coin_rows")

# Maximum number of feature values per coin that a task holds in memory (268 MB).
MAX_CELLS_PER_COIN = 1 << 25


def fits_in_task(spark: SparkSession, rows: str, cells: str) -> str:
    """Return a SQL predicate for whether a coin with these row and cell counts fits in one task."""
    return f"({rows} <= {block_rows(spark)} AND {cells} <= {MAX_CELLS_PER_COIN})"


def with_coin_size(models: DataFrame, rows: DataFrame, features: str) -> DataFrame:
    """Add ``coin_rows`` and ``is_whole``, true if the coin's feature matrix fits in one task."""
    row_counts = aggregate(rows, ["symbol"], {"n": "count(*)"}).toDF(
        "symbol", "coin_rows"
    )
    with_counts = models.join(row_counts, "symbol", "left").fillna({"coin_rows": 0})
    fits_sql = fits_in_task(
        rows.sparkSession, "coin_rows", f"coin_rows * size({features})"
    )
    return with_columns(with_counts, {"is_whole": f"nvl({fits_sql}, false)"})


def target_columns(rows: DataFrame) -> dict[str, int]:
    """Map each target column name to its horizon."""
    matches = (re.fullmatch(r"target_(\d+)", name) for name in rows.columns)
    return {match[0]: int(match[1]) for match in matches if match}


def fit_by_coin(
    rows: DataFrame, models: DataFrame, learners: Mapping[str, Learner]
) -> DataFrame:
    """Fit a model for each ``sample`` and ``model_name`` that has labelled rows.

    Each result row holds the ``MODEL_FIELDS`` or an ``error``.
    """
    dtypes = {
        "sample": "bigint",
        "model_name": "string",
        "error": "string",
        **MODEL_FIELDS,
    }
    schema = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items())
    )
    arrow_type = to_arrow_type(schema)

    def fit_models(coin: _CoinData, specs: pa.Table) -> Iterator[dict]:
        sample_ids = specs["sample"].to_pylist()
        names = specs["model_name"].to_pylist()
        for sample_id, (first, *rest) in groupby(
            range(len(specs)), sample_ids.__getitem__
        ):
            indices, targets = coin.labelled(specs, first)
            if not len(indices):
                continue
            if "recipe" in specs.column_names:
                recipe = specs["recipe"][first]
            else:
                steps = fit_recipe(
                    coin.inputs(indices), specs["categorical"][first].as_py()
                )
                recipe = pa.scalar(steps, arrow_type["recipe"].type)
            classes, labels = np.unique(targets, return_inverse=True)
            sample = LocalSample(
                coin.prepared(indices, from_arrow_cell(recipe)),
                labels,
                coin.lots(indices),
            )
            metadata = {
                "sample": sample_id,
                "classes": classes,
                "counts": sample.counts,
            }
            metadata |= {
                "features": specs["features"][first].as_py(),
                "recipe": recipe.as_py(),
            }
            for name in dict.fromkeys(names[i] for i in (first, *rest)):
                yield metadata | {"model_name": name} | _try_fit(learners[name], sample)

    def fit_group(coin_rows: pa.Table, specs: pa.Table) -> pa.Table:
        results = (
            fit_models(_CoinData(coin_rows), specs.sort_by("sample"))
            if len(coin_rows)
            else ()
        )
        with np.errstate(all="ignore"):
            fitted = pa.array(
                [to_arrow_cell(result, arrow_type) for result in results], arrow_type
            )
        return pa.Table.from_struct_array(fitted)

    recipe_sql = (
        "recipe"
        if "recipe" in models.columns
        else f"{categorical('features')} AS categorical"
    )
    specs = models.selectExpr(
        *CANDIDATE_KEY, *_EXTENT_COLUMNS, "sample", "features", recipe_sql
    )
    return _cogroup_by_coin(
        _select_model_columns(rows, "xxhash64(ts) AS lots"), specs
    ).applyInArrow(fit_group, schema)


def score_by_coin(rows: DataFrame, models: DataFrame, whole: bool = True) -> DataFrame:
    """Return ``ts``, ``target``, ``classes`` and ``scores`` for every row in each model's range."""

    def score(coin: _CoinData, specs: pa.Table, model_idx: int) -> dict:
        (indices, targets), model = coin.in_range(specs, model_idx), from_arrow_cell(
            specs["model"][model_idx]
        )
        return {
            "ts": coin.times(indices),
            "target": targets,
            "classes": lists(np.tile(model["classes"], (len(indices), 1))),
            "scores": lists(coin.scores(indices, model)),
        }

    output_fields = StructType.fromDDL(
        "target int, classes array<int>, scores array<double>"
    )
    return _apply_per_model(
        rows, models, score, [rows.schema["ts"], *output_fields], whole
    )


def evaluate_by_coin(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Return each model's labelled ``n_rows`` per ``target`` and ``prediction``, plus ``auc``."""

    def evaluate(coin: _CoinData, specs: pa.Table, model_idx: int) -> dict:
        (indices, targets), model = coin.labelled(specs, model_idx), from_arrow_cell(
            specs["model"][model_idx]
        )
        scores = coin.scores(indices, model)
        classes = model["classes"]
        cells, counts = np.unique(
            targets * len(classes) + scores.argmax(1), return_counts=True
        )
        return {
            "target": cells // len(classes),
            "prediction": classes[cells % len(classes)],
            "n_rows": counts,
            "auc": pa.array(
                [_weighted_auc(targets, classes, scores)] * len(cells), pa.float64()
            ),
        }

    metrics_schema = StructType.fromDDL(
        "target int, prediction int, n_rows bigint, auc double"
    )
    return _apply_per_model(rows, models, evaluate, metrics_schema.fields)


class _CoinData:
    """One coin's rows within a task, selected by row index in time order."""

    def __init__(self, rows: pa.Table):
        self._rows = rows.combine_chunks()
        self._order = np.argsort(rows["row_no"].to_numpy(), kind="stable")
        self._times = rows["ts"].to_numpy()[self._order]

    def in_range(
        self, models: pa.Table, model_idx: int
    ) -> tuple[np.ndarray, pa.ChunkedArray]:
        """Return the row indices in a model's time range and their targets for its horizon."""
        start, end = (
            models[bound][model_idx : model_idx + 1].to_numpy()
            for bound in ("start", "end")
        )
        indices = self._order[(self._times >= start) & (self._times <= end)]
        if (
            target_col := f"target_{models['horizon'][model_idx]}"
        ) not in self._rows.column_names:
            return indices, pa.chunked_array([pa.nulls(len(indices), pa.int32())])
        return indices, self._rows[target_col].take(indices)

    def labelled(
        self, models: pa.Table, model_idx: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``in_range``, but exclude rows with a NULL target."""
        indices, targets = self.in_range(models, model_idx)
        return indices[
            ~np.isnan(to_float_array(targets))
        ], targets.drop_null().to_numpy().astype(np.int64)

    def times(self, indices: np.ndarray) -> pa.ChunkedArray:
        return self._rows["ts"].take(indices)

    def lots(self, indices: np.ndarray) -> np.ndarray:
        return self._rows["lots"].to_numpy()[indices]

    def inputs(self, indices: np.ndarray) -> np.ndarray:
        return to_matrix(self._rows["inputs"].take(indices))

    def prepared(self, indices: np.ndarray, recipe: dict) -> np.ndarray:
        x = np.empty((len(indices), len(recipe["slot"])), order="F")
        for chunk in chunk_slices(len(indices)):
            x[chunk] = apply_recipe(self.inputs(indices[chunk]), recipe)
        return x

    def scores(self, indices: np.ndarray, model: dict) -> np.ndarray:
        scores = np.empty((len(indices), len(model["classes"])))
        for chunk in chunk_slices(len(indices)):
            x = apply_recipe(self.inputs(indices[chunk]), model["recipe"])
            scores[chunk] = class_scores(x, model)
        return scores


def _try_fit(learner: Learner, sample: LocalSample) -> dict:
    try:
        return {"kind": learner.kind, "settings": learner.settings} | learner.fit_one(
            sample
        )
    except (ArithmeticError, ValueError) as error:
        return {"error": f"{type(error).__name__}: {error}"}


def _weighted_auc(
    targets: np.ndarray, classes: np.ndarray, scores: np.ndarray
) -> float | None:
    """Compute the one-vs-rest ROC AUC, weighted by class support. Ties count as half."""
    labels = np.unique(targets)
    scores_by_class = dict(zip(classes.tolist(), scores.T))
    weighted_sum = 0.0
    if len(labels) < 2:
        return None
    for label in labels.tolist():
        ranks = np.unique(
            -scores_by_class.get(label, np.zeros(len(targets))), return_inverse=True
        )[1]
        positives = np.bincount(ranks, targets == label)
        negatives = np.bincount(ranks) - positives
        weighted_sum += (
            negatives @ (positives.cumsum() - positives / 2) / negatives.sum()
        )
    return weighted_sum / len(targets)


def _apply_per_model(
    rows: DataFrame,
    models: DataFrame,
    compute: Callable,
    output_fields: Sequence,
    whole: bool = True,
) -> DataFrame:
    """Run ``compute`` for each model and return its output with the ``MODEL_KEY`` columns."""
    schema = StructType(
        [*models.select(*MODEL_KEY).schema, *output_fields]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_group(coin_rows: pa.Table, specs: pa.Table) -> pa.Table:
        if not len(coin_rows) or not len(specs):
            return arrow_schema.empty_table()
        coin, tables = _CoinData(coin_rows), []
        for model_idx in range(len(specs)):
            with np.errstate(all="ignore"):
                result = pa.table(compute(coin, specs, model_idx))
            keys = specs.select(MODEL_KEY).take(np.full(len(result), model_idx))
            tables.append(
                pa.table(keys.columns + result.columns, arrow_schema.names).cast(
                    arrow_schema
                )
            )
        return pa.concat_tables(tables)

    specs = models.selectExpr(*MODEL_KEY, *_EXTENT_COLUMNS, "model")
    return (_cogroup_by_coin if whole else _cogroup_by_segment)(
        _select_model_columns(rows), specs
    ).applyInArrow(process_group, schema)


def _select_model_columns(rows: DataFrame, *extra_exprs: str) -> DataFrame:
    targets = (f"int({name}) AS {name}" for name in target_columns(rows))
    inputs = "CAST(inputs AS array<double>) AS inputs"
    return rows.selectExpr("symbol", "ts", "row_no", inputs, *targets, *extra_exprs)


def _cogroup_by_coin(rows: DataFrame, models: DataFrame) -> PandasCogroupedOps:
    """Cogroup rows and models by coin.

    Rows already partitioned by coin into enough partitions are not shuffled. Otherwise they are
    repartitioned to match the models.
    """
    aggregations = {
        "_start": "min(start)",
        "_end": "max(`end`)",
        "_rows": "max(coin_rows)",
    }
    time_ranges = materialize(
        aggregate(models, ["symbol"], aggregations).toDF("symbol", *aggregations)
    )
    n_coins, n_rows = time_ranges.selectExpr("count(*)", "nvl(sum(_rows), 0)").first()
    matched_rows = rows.join(broadcast_if_small(time_ranges, n_coins), "symbol")
    matched_rows = matched_rows.where("ts BETWEEN _start AND _end").drop(*aggregations)
    partitioned_models = models.repartition(
        get_num_partitions(rows.sparkSession, n_rows), "symbol"
    )
    return cogroup(matched_rows, partitioned_models, ["symbol"])


def _cogroup_by_segment(rows: DataFrame, models: DataFrame) -> PandasCogroupedOps:
    """Cogroup each segment of a coin's rows with the models whose time range overlaps it."""
    spark = rows.sparkSession
    keys = ["symbol", "stretch"]
    segment_size = f"greatest(least({block_rows(spark)}, {MAX_CELLS_PER_COIN} div size(inputs)), 1)"
    rows = with_columns(rows, {"stretch": f"row_no div {segment_size}"})
    segments = aggregate(rows, keys, {"_start": "min(ts)", "_end": "max(ts)"})
    segments = materialize(segments.toDF(*segments.columns))
    overlapping = models.join(segments, "symbol").where(
        "_start <= `end` AND _end >= start"
    )
    return cogroup(
        rows,
        overlapping.repartition(
            max(get_num_partitions(spark), segments.count()), *keys
        ),
        keys,
    )
