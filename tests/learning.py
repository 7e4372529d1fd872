"""Synthetic data with known class labels for classifier tests."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from barloom.models.fitting import fit_models
from tests.tables import to_spark

TIMES = pd.date_range("2022-01-01", periods=600, freq="h")


def blobs():
    """Generate classes 1, 2 and 4, including constant, all-NaN and partly NaN noise features."""
    rng = np.random.default_rng(1)
    y = rng.choice([1, 2, 4], len(TIMES))
    x = rng.normal(size=(5, len(y))) + [4 * (y == 2), 4 * (y == 4), 0 * y, 0 * y, 0 * y]
    x[0], x[3], x[4] = 1e6 + 1e3 * x[0], 7, np.nan
    x[2, ::9] = np.nan
    return x.T, y


def make_model_rows(spark, data_by_symbol):
    symbol_pdfs = (
        pd.DataFrame({"symbol": symbol, "inputs": list(np.array(x)), "target_5": y})
        for symbol, (x, y) in data_by_symbol.items()
    )
    pdf = pd.concat(symbol_pdfs).reset_index(names="row_no")
    return to_spark(spark, pdf.assign(ts=TIMES[pdf.row_no]))


def between(models, start_index, end_index):
    bounds = {"start": TIMES[start_index], "end": TIMES[end_index]}
    return models.withColumns(
        {k: F.expr(f"TIMESTAMP_NTZ '{v}'") for k, v in bounds.items()}
    )


def fit(df, candidates, end_index=399):
    names_expr = "transform(inputs, (value, n) -> 'input_' || n) AS features"
    symbols = df.where("row_no = 0").selectExpr(
        "symbol", names_expr, "5 AS horizon", "0 AS fold"
    )
    models = symbols.withColumn("model_name", F.explode(F.lit(list(candidates))))
    return fit_models(df, between(models, 0, end_index), candidates)
