"""Run a job or a query from the command line."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

import barloom.queries
from barloom.models.clustering import MOST_CLASSES
from barloom.models.labels import HORIZONS
from barloom.plans import (
    backtests,
    comparison,
    features,
    loading,
    refresh,
    scoring,
    study,
    sweep,
)
from barloom.plans.market import Bars, FeatureStore, write_feature_store
from barloom.plans.split_study import compare_split_lengths
from barloom.plans.store_run import run_from_store
from barloom.plans.training_table import write_training_table
from barloom.plans.walk_forward import walk_forward
from barloom.session import build_session
from barloom.sources.tables import SCHEMAS, read_source, read_table

JOB_FUNCTIONS = {
    "load": loading.load_bar_table,
    "restate": loading.restate_days,
    "features": features.write_feature_table,
    "graph": features.write_lead_lag_graph,
    "store": write_feature_store,
    "store-run": run_from_store,
    "indicators": refresh.write_indicator_table,
    "refresh": refresh.refresh_indicator_table,
    "prepare": write_training_table,
    "split-study": compare_split_lengths,
    "train": sweep.sweep_raw_bars,
    "compare": comparison.compare_candidates,
    "compare-baseline": comparison.compare_with_baseline,
    "score": scoring.write_predictions,
    "score-winners": comparison.score_winners,
    "audit-models": scoring.audit_models,
    "backtest-rule": backtests.backtest_rule,
    "backtest-model-rule": backtests.backtest_model_rule,
    "backtest-saved": backtests.backtest_strategies,
    "walk-forward": walk_forward,
    "study": study.run_study,
}

CLASSIFIERS = sweep.CANDIDATES | comparison.FURTHER_CANDIDATES | comparison.CHALLENGERS
WEEKS_OPTION = {"nargs": 3, "type": float, "metavar": ("TRAIN", "TEST", "HOLDOUT")}

# argparse settings per job parameter. The rest are strings or input tables from the data directory.
OPTIONS = {
    "start": {"type": date.fromisoformat},
    "end": {"type": date.fromisoformat},
    "loaded_since": {"type": date.fromisoformat},
    "capital": {"type": float},
    "units": {"type": float},
    "coins": {"nargs": "+"},
    "horizons": {"nargs": "+", "type": int, "choices": HORIZONS},
    "candidates": {"nargs": "+", "choices": CLASSIFIERS},
    "classifier": {"choices": CLASSIFIERS},
    "weeks": WEEKS_OPTION,
    "lengths": {"action": "append", **WEEKS_OPTION},
    "fit_weeks": {"type": int},
    "classes": {"type": int, "choices": range(2, MOST_CLASSES + 1)},
}
TEXT_FORMAT_OPTIONS = {"header": "true"}
QUERY_SIGNATURE = {"spark": SparkSession, "data_dir": str, "return": DataFrame}
TABLES = {"raw": "raw_bars", **{name: name for name in SCHEMAS}}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``barloom.queries`` that match ``QUERY_SIGNATURE``."""
    queries = {}
    for module_info in pkgutil.iter_modules(
        barloom.queries.__path__, "barloom.queries."
    ):
        for name, member in inspect.getmembers(
            importlib.import_module(module_info.name)
        ):
            defined_in_module = (
                inspect.isfunction(member) and member.__module__ == module_info.name
            )
            if (
                defined_in_module
                and name[0] != "_"
                and member.__annotations__ == QUERY_SIGNATURE
            ):
                queries[name] = member
    return queries


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barloom", description=__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    parser.add_argument("--source", help="where a job reads its raw bars instead")
    parser.add_argument(
        "--source-format", choices=["parquet", "csv", "json"], default="parquet"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    query_parser = subparsers.add_parser("query", help="Run a ready-made query.")
    query_parser.add_argument("name", choices=sorted(discover_queries()))
    query_parser.add_argument("--output", help="a new folder for the result as Parquet")
    for command, job in JOB_FUNCTIONS.items():
        job_parser = subparsers.add_parser(command, help=job.__doc__.splitlines()[0])
        for name, parameter in inspect.signature(job).parameters.items():
            if parameter.annotation == Bars:
                job_parser.add_argument(
                    "--store", help="a feature store to read instead of raw bars"
                )
            elif name not in TABLES:
                flag = f"--{name.replace('_', '-')}"
                required = parameter.default is parameter.empty
                job_parser.add_argument(
                    flag, required=required, **OPTIONS.get(name, {})
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command and show the first rows of its result."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    args = {
        k: v for k, v in vars(_build_parser().parse_args(argv)).items() if v is not None
    }
    spark = build_session()
    data_dir = args.pop("data")
    command = args.pop("command")
    source = args.pop("source", None)
    source_format = args.pop("source_format")
    if command == "query":
        result = discover_queries()[args["name"]](spark, data_dir)
        if "output" in args:
            result.write.parquet(args["output"])
            result = spark.read.parquet(args["output"])
    else:
        table_params = (
            inspect.signature(JOB_FUNCTIONS[command]).parameters.keys() & TABLES.keys()
        )
        if "store" in args:
            args["raw"] = FeatureStore(spark, args.pop("store"))
            args |= dict.fromkeys(table_params & {"watchlists"})
        elif source:
            args["raw"] = read_source(
                spark, "raw_bars", source, source_format, TEXT_FORMAT_OPTIONS
            )
        tables = {
            name: read_table(spark, data_dir, TABLES[name])
            for name in table_params - args.keys()
        }
        if "candidates" in args:
            args["candidates"] = {
                name: CLASSIFIERS[name] for name in args["candidates"]
            }
        if "classifier" in args:
            args["classifier"] = CLASSIFIERS[args["classifier"]]
        result = JOB_FUNCTIONS[command](**tables, **args)
    (result.bars if isinstance(result, loading.Load) else result).show()
