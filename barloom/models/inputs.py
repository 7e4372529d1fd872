"""Model input preprocessing: imputation, scaling, encoding and cross-coin feature assembly."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from barloom.functions.numbers import NEAR_ZERO, finite_or_null
from barloom.functions.text import string_array_literal
from barloom.operators.columns import aggregate, union_all, with_columns
from barloom.session import broadcast_if_small, materialize, get_num_partitions

# Adjacent timestamps compress well, so colocate them in chunks of about this many source-coin rows.
CHUNK_ROWS = 1 << 16

# Each recipe step derives one feature from the raw input at index ``slot``, imputed with ``fill``:
# a one-hot indicator if ``level`` is set, otherwise ``(value - fill) * scale``.
RECIPE_TYPE = "array<struct<slot int, level double, fill double, scale double>>"


def categorical(names_sql: str) -> str:
    """Return SQL that flags which input names are categorical (classes and outlier flags)."""
    return rf"transform({names_sql}, name -> name RLIKE r'(^|\.)(class_\d+|outlier)$')"


def fit_recipes(rows: DataFrame, key: str) -> DataFrame:
    """Fit a preprocessing ``recipe`` per ``key`` from ``inputs`` and their ``categorical`` flags.

    Missing values are imputed with the mean or mode. Constant inputs are dropped, except that the
    first input is always retained so that no recipe is empty.
    """
    exploded = rows.selectExpr(
        key, "categorical", "posexplode(inputs) AS (slot, value)"
    )
    stats = aggregate(
        with_columns(exploded, {"level": "IF(categorical[slot], value, NULL)"}),
        [key, "slot", "level"],
        {
            "n": "count(value)",
            "mean": finite_or_null("avg(value)"),
            "spread": finite_or_null("stddev_pop(value)"),
        },
    )
    window_sql = f"OVER (PARTITION BY {key}, slot)"
    steps = with_columns(
        stats,
        {
            "fill": f"max_by(mean, struct(n, -level)) {window_sql}",
            "scale": f"IF(spread > {NEAR_ZERO}, 1 / spread, 0)",
            "is_encoded": f"level IS NOT NULL AND count(level) {window_sql} > 1",
        },
    )
    recipe_sql = "sort_array(collect_list(struct(slot, level, fill, scale)))"
    return aggregate(
        steps.where("scale > 0 OR is_encoded OR slot = 0"),
        [key],
        {"recipe": recipe_sql},
    )


def prepared(recipe_sql: str) -> str:
    """Return SQL that applies a preprocessing recipe to a row's ``inputs``."""
    return f"""transform({recipe_sql}, step -> IF(
        step.level IS NULL,
        nvl((inputs[step.slot] - step.fill) * step.scale, 0D),
        double(nvl(inputs[step.slot], step.fill) = step.level)
    ))"""


def fit_recipe(inputs: np.ndarray, is_categorical: Sequence[bool]) -> list[dict]:
    """Fit one key's recipe as in :func:`fit_recipes`, from a matrix with NaN for missing values."""
    recipe = []
    for slot, column in enumerate(map(np.ascontiguousarray, inputs.T)):
        values = column[~np.isnan(column)]
        levels, fill, scale = [None], None, 0.0
        if len(values) and is_categorical[slot]:
            unique_values, counts = np.unique(values, return_counts=True)
            levels, fill = unique_values.tolist(), unique_values[counts.argmax()]
        elif len(values):
            # Subtract the first value so a constant input has a standard deviation of exactly 0.
            offsets = values - values[0]
            fill, std = values[0] + offsets.mean(), offsets.std()
            scale = 1 / std if std > NEAR_ZERO else 0.0
            fill = fill if np.isfinite(fill) else None
        if scale > 0 or len(levels) > 1 or slot == 0:
            recipe += [
                {"slot": slot, "level": level, "fill": fill, "scale": scale}
                for level in levels
            ]
    return recipe


def apply_recipe(inputs: np.ndarray, recipe: dict[str, np.ndarray]) -> np.ndarray:
    """Apply a recipe to a matrix of rows, as in :func:`prepared`. The result is column-major."""
    level, fill, scale = (recipe[name][:, None] for name in ("level", "fill", "scale"))
    raw = inputs.T.take(recipe["slot"], axis=0)
    is_encoded = ~np.isnan(recipe["level"])
    x = (raw - fill) * scale
    categories = raw[is_encoded]
    np.copyto(x, 0.0, where=np.isnan(x))
    x[is_encoded] = (
        np.where(np.isnan(categories), fill[is_encoded], categories)
        == level[is_encoded]
    )
    return x.T


def _unpivot_features(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` to one row per value, with the column index as ``slot``."""
    array_sql = f"CAST(array({', '.join(columns)}) AS array<double>)"
    return rows.selectExpr("symbol", f"posexplode({array_sql}) AS (slot, value)")


def input_statistics(
    train: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute preprocessing statistics and a ``used`` flag per coin and ``feature``.

    The imputation value is the mean for numeric features and the mode for categorical ones. The
    training data is scanned once.
    """
    numeric_aggs = {
        "n": "count(*)",
        "kind": "'numeric'",
        "n_present": "count(value)",
        "n_missing": "count(*) - count(value)",
        "fill_value": "avg(value)",
        "spread": "stddev_pop(value)",
    }
    categorical_aggs = {
        "kind": "'categorical'",
        "n_present": "sum(IF(value IS NULL, 0, n))",
        "n_missing": "sum(IF(value IS NULL, n, 0))",
        "fill_value": "max_by(value, struct(n, -value)) FILTER (WHERE value IS NOT NULL)",
        "n_levels": "int(count(value))",
        "levels": "sort_array(collect_list(value))",
    }
    keys = ["symbol", "slot"]
    names = [*numeric_cols, *categorical_cols]
    is_numeric_sql = f"slot < {len(numeric_cols)}"
    unpivoted = with_columns(
        _unpivot_features(train, names), {"level": f"IF({is_numeric_sql}, NULL, value)"}
    )
    summary = materialize(aggregate(unpivoted, [*keys, "level"], numeric_aggs))
    level_counts = summary.where(f"NOT {is_numeric_sql}").selectExpr(
        *keys, "level AS value", "n"
    )
    stats_dfs = summary.where(is_numeric_sql).drop("level", "n"), aggregate(
        level_counts, keys, categorical_aggs
    )
    named_dfs = (
        with_columns(df, {"feature": f"{string_array_literal(names)}[slot]"})
        for df in stats_dfs
    )
    is_used_sql = f"coalesce(spread > {NEAR_ZERO}, n_levels > 1, false)"
    return with_columns(union_all(named_dfs), {"used": is_used_sql}).drop("slot")


def prepare_inputs(
    rows: DataFrame, statistics: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return rows of any split with an ``inputs`` array, and each coin's ``features`` in order.

    Numeric features are standardised, with 0 for missing values. Categorical features are one-hot
    encoded using the levels seen in training. Unused features are dropped.
    """
    steps = statistics.selectExpr(
        "*",
        f"int(array_position({string_array_literal(columns)}, feature)) - 1 AS slot",
        "explode_outer(levels) AS level",
    )
    step_sql = "struct(slot, level, feature, fill_value, spread)"
    recipe_sql = (
        f"sort_array(collect_list({step_sql}) FILTER (WHERE used AND slot >= 0))"
    )
    recipes = materialize(aggregate(steps, ["symbol"], {"recipe": recipe_sql}))
    lookup_size = recipes.selectExpr("coalesce(sum(1 + size(recipe)), 0)").first()[0]

    imputed_sql = "coalesce(cells[step.slot], step.fill_value)"
    inputs_sql = f"""transform(recipe, step -> IF(
        step.level IS NULL, ({imputed_sql} - step.fill_value) / step.spread, double({imputed_sql} = step.level)
    ))"""
    assembled = with_columns(rows, {"cells": f"array({', '.join(columns)})"})
    joined = assembled.join(broadcast_if_small(recipes, lookup_size), "symbol")
    names_sql = "transform(recipe, step -> concat_ws('=', step.feature, int(step.level))) AS features"
    preprocessed = with_columns(joined, {"inputs": inputs_sql}).drop("cells", "recipe")
    return preprocessed, recipes.selectExpr("symbol", names_sql)


def assemble_source_inputs(
    rows: DataFrame,
    links: DataFrame,
    source_values: Sequence[str],
    keep_cols: Sequence[str] = (),
    own_values: Sequence[str] = (),
    n_rows: int = 0,
) -> DataFrame:
    """Build an ``inputs`` array for each coin's panel rows, passing ``keep_cols`` through.

    ``links`` maps each ``symbol`` to its ``source`` coins, including itself. The array holds the
    ``source_values`` of each of the ``source_symbols``, sorted by name, then the ``own_values``.
    ``n_inputs`` counts the non-NULL elements.

    All coins are grouped by time step, so each row is shuffled once regardless of how many coins
    use it. ``n_rows`` determines the partition count. The wide rows stay in the JVM, because a
    Python task that both sent and received them could deadlock on full socket buffers.
    """
    source_index = materialize(_index_sources(links))
    lookup_size = source_index.selectExpr("nvl(sum(1 + size(_sources)), 1)").first()[0]
    projected = rows.selectExpr(
        *("symbol", "ts", "row_no", *keep_cols),
        f"row_no div {max(CHUNK_ROWS // lookup_size, 1)} AS _stretch",
        f"{_doubles(source_values)} AS _values",
        f"{_doubles(own_values)} AS _own",
    )
    joined = projected.join(broadcast_if_small(source_index, lookup_size), "symbol")
    repartitioned = joined.repartition(
        get_num_partitions(rows.sparkSession, n_rows), "_stretch"
    )
    non_null_count_sql = "size(array_compact(_values)) AS _n_values"
    fields_sql = ", ".join(
        [
            "_no",
            "symbol",
            "ts",
            *keep_cols,
            "_sources",
            "_values",
            "_own",
            non_null_count_sql,
        ]
    )
    coin_aggs = {"coins": f"sort_array(collect_list(struct({fields_sql})))"}
    return _align_sources(
        aggregate(repartitioned, ["_stretch", "row_no"], coin_aggs)
    ).selectExpr(
        *("coin.symbol", "coin.ts", "row_no", *(f"coin.{name}" for name in keep_cols)),
        "sources.symbol AS source_symbols",
        "flatten(concat(sources._values, array(coin._own))) AS inputs",
        "aggregate(sources._n_values, size(array_compact(coin._own)), (a, b) -> a + b) AS n_inputs",
    )


def _doubles(exprs: Sequence[str]) -> str:
    """Return SQL for an array of doubles, replacing NaN with NULL."""
    cast_exprs = (f"nanvl(CAST({expr} AS double), NULL)" for expr in exprs)
    return f"CAST(array({', '.join(cast_exprs)}) AS array<double>)"


def _index_sources(links: DataFrame) -> DataFrame:
    """Return each linked coin's zero-based index by name (``_no``) and its ``_sources`` indices."""
    symbols = links.selectExpr("explode(array(symbol, source)) AS symbol")
    symbol_index = symbols.selectExpr(
        "posexplode(sort_array(collect_set(symbol))) AS (_no, symbol)"
    )
    indexed_links = links.join(symbol_index.toDF("source_no", "source"), "source")
    source_aggs = {"_sources": "sort_array(collect_set(source_no))"}
    return aggregate(
        symbol_index.join(indexed_links, "symbol", "left"),
        ["symbol", "_no"],
        source_aggs,
    )


def _align_sources(time_steps: DataFrame) -> DataFrame:
    """Explode each time step's sorted ``coins`` to one row per ``coin`` with any ``sources``.

    ``places`` maps each coin index to the position of the first coin with at least that index. This
    allows direct lookup of a source even when some coins have no row at that time step.
    """
    gap_sql = "coin._no - nvl(get(coins, n - 1)._no, -1)"
    position_exprs = {
        "places": f"flatten(transform(coins, (coin, n) -> array_repeat(n, {gap_sql})))"
    }
    candidates_sql = (
        "transform(coin._sources, number -> get(coins, get(places, number)))"
    )
    sources_sql = (
        f"filter({candidates_sql}, (source, n) -> source._no = coin._sources[n])"
    )
    explode_sql = f"inline(transform(coins, coin -> named_struct('coin', coin, 'sources', {sources_sql})))"
    return (
        with_columns(time_steps, position_exprs)
        .selectExpr("row_no", explode_sql)
        .where("size(sources) > 0")
    )
