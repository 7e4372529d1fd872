"""Trading rules: Spark SQL predicates on the standard features, and the signals they generate."""

import json
import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import PySparkException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barloom.functions.frames import lag
from barloom.functions.text import string_literal
from barloom.operators.arrays import sort_table
from barloom.operators.columns import stack, union_all, with_columns
from barloom.operators.features import FEATURE_COLUMNS
from barloom.operators.series import Series
from barloom.operators.steps import Calculation, RunningAggregate
from barloom.session import bind_to_session, materialize, clone_session

logger = logging.getLogger(__name__)

STRATEGIES_PER_PASS = 16
SIGNALS = ("signal", "positions")

# Computes account columns from the sorted rows of one complete series and its hold signal.
LedgerFunction = Callable[[pa.Table, np.ndarray], dict[str, np.ndarray]]

# AST node types for an explicit column reference, and for reading columns without naming them.
COLUMN_NODE_TYPE = "UnresolvedAttribute"
WILDCARD_NODE_TYPES = ("UnresolvedStar", "ExpressionWithUnresolvedIdentifier")

# In rules, names are case-insensitive and division by zero returns NULL instead of raising.
RULE_SQL_SETTINGS = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.caseSensitive": "false",
}


class Strategy(NamedTuple):
    """Hold a position while ``enter_expr`` is true or, if ``exit_expr`` is set, until it is true."""

    strategy_id: str
    enter_expr: str | None
    exit_expr: str | None = None

    @property
    def rules(self) -> list[str | None]:
        """The entry rule, followed by the exit rule unless it is missing or only spaces."""
        has_exit = (self.exit_expr or "").strip(" ")
        return [self.enter_expr, self.exit_expr] if has_exit else [self.enter_expr]

    @property
    def event(self) -> str:
        """A SQL expression that is 1 on entry, 0 on exit and NULL to keep the current position."""
        entry_rule, *exit_rules = map(_parenthesize, self.rules)
        if exit_rules:
            return f"CASE WHEN {exit_rules[0]} THEN 0 WHEN {entry_rule} THEN 1 END"
        return f"IF({entry_rule}, 1, 0)"


def _parenthesize(rule: str) -> str:
    """Parenthesize a rule. The newline keeps the closing parenthesis out of a trailing comment."""
    return f"({rule}\n)"


class Part(NamedTuple):
    """An AST node of a parsed rule. ``text`` is a literal's value or a lowercase column name."""

    kind: str
    text: str | None
    children: list["Part"]
    is_subquery: bool

    @property
    def is_coins(self) -> bool:
        """Whether this node references ``coins``, the map of other coins' features."""
        return (self.kind, self.text) == (COLUMN_NODE_TYPE, "coins")


def _parse_rule_nodes(spark: SparkSession, rule: str) -> list[Part]:
    """Parse a rule with Spark's SQL parser and return all of its AST nodes."""
    tree = spark._jsparkSession.sessionState().sqlParser().parseExpression(rule)
    nodes, node_stack = [], []
    for json_node in reversed(json.loads(tree.toJSON())):
        node_type = json_node["class"].rpartition(".")[2]
        text = json_node.get("value")
        if node_type == COLUMN_NODE_TYPE:
            text = json_node["nameParts"].strip("[]").partition(",")[0].lower()
        children = [node_stack.pop() for _ in range(json_node["num-children"])]
        nodes.append(Part(node_type, text, children, "plan" in json_node))
        node_stack.append(nodes[-1])
    return nodes


def _find_lookups(nodes: list[Part]) -> list[list[Part]]:
    """Return the ``[value, key]`` nodes of every ``value.field`` and ``value['key']`` lookup."""
    operands = (
        node.children for node in nodes if node.kind == "UnresolvedExtractValue"
    )
    return [
        [value, key]
        for value, key in operands
        if key.kind == "Literal" and key.text is not None
    ]


def _extract_coin_keys(nodes: list[Part]) -> list[str]:
    return [key.text for value, key in _find_lookups(nodes) if value.is_coins]


@contextmanager
def _suppress_error_log() -> Iterator[None]:
    """Suppress PySpark's analysis error stack traces; invalid rules are expected and reported."""
    query_logger = PySparkLogger.getLogger("SQLQueryContextLogger")
    was_disabled, query_logger.disabled = query_logger.disabled, True
    try:
        yield
    finally:
        query_logger.disabled = was_disabled


def find_rule_error(dummy_df: DataFrame, rule: str | None) -> str | None:
    """Return why a rule is not a row-level predicate on ``dummy_df``, or None if it is valid.

    Validation uses Spark's parser and analyser, and rejects subqueries before they can read data.
    Wrapping the rule in an aggregate makes the analyser also reject aggregates, window functions,
    generators and non-deterministic functions.
    """
    if not rule or rule.isspace():
        return "the rule is missing"
    try:
        nodes = _parse_rule_nodes(dummy_df.sparkSession, rule)
        if any(node.is_subquery for node in nodes):
            return "a rule cannot hold a subquery"
        if "coins" in dummy_df.columns and len(_extract_coin_keys(nodes)) < sum(
            node.is_coins for node in nodes
        ):
            return "another coin must be named by a text, as in coins['X']"
        if [dtype for _, dtype in dummy_df.selectExpr(rule).dtypes] != ["boolean"]:
            return "the rule is not a condition"
        dummy_df.selectExpr(f"max({_parenthesize(rule)})")
    except PySparkException as error:
        return str(error).strip().splitlines()[0]
    return None


def validate_strategies(
    spark: SparkSession,
    strategies: Iterable[Sequence],
    columns: Sequence[str] = FEATURE_COLUMNS,
    other_coins: bool = False,
) -> dict[Strategy, str | None]:
    """Map each strategy to the first error in its rules, or to None if it is valid.

    With ``other_coins``, rules may also reference any coin's columns, as in ``coins['X'].rsi``.
    """
    features_sql = ", ".join(f"0D AS {name}" for name in columns)
    coins_sql = f", map('', struct({features_sql})) AS coins" if other_coins else ""
    dummy_df = clone_session(spark, RULE_SQL_SETTINGS).sql(
        f"SELECT {features_sql}{coins_sql}"
    )
    with _suppress_error_log():
        return {
            strategy: next(
                filter(
                    None, (find_rule_error(dummy_df, rule) for rule in strategy.rules)
                ),
                None,
            )
            for strategy in map(Strategy._make, strategies)
        }


def iter_original_strategies(strategies_df: DataFrame) -> Iterator[Strategy]:
    """Iterate over strategies, omitting exit rules that the store derived from entry rules."""
    exit_derived_expr = (
        "exit_derived" if "exit_derived" in strategies_df.columns else "false"
    )
    original_df = strategies_df.selectExpr(
        "strategy_id", "enter_expr", f"IF({exit_derived_expr}, NULL, exit_expr)"
    )
    return map(Strategy._make, original_df.toLocalIterator())


def collect_valid_strategies(strategies_df: DataFrame) -> list[Strategy]:
    """Collect the valid strategies, logging the error for each invalid one."""
    errors = validate_strategies(
        strategies_df.sparkSession, iter_original_strategies(strategies_df)
    )
    for strategy, error in errors.items():
        if error:
            logger.warning("strategy %s is skipped: %s", strategy.strategy_id, error)
    return sorted(strategy for strategy, error in errors.items() if not error)


def get_referenced_features(
    spark: SparkSession,
    strategies: Sequence[Strategy],
    columns: Sequence[str] = FEATURE_COLUMNS,
) -> list[str]:
    """Return the columns the given valid strategies reference, so only those need computing."""
    nodes = [
        node
        for strategy in strategies
        for rule in strategy.rules
        for node in _parse_rule_nodes(spark, rule)
    ]
    has_wildcard = any(node.kind.startswith(WILDCARD_NODE_TYPES) for node in nodes)
    referenced_names = {node.text for node in nodes if node.kind == COLUMN_NODE_TYPE}
    referenced_names.update(field.text.lower() for _, field in _find_lookups(nodes))
    return [name for name in columns if has_wildcard or name in referenced_names]


def get_referenced_coins(spark: SparkSession, strategy: Strategy) -> list[str]:
    """Return the coins that a valid strategy references as ``coins['X'].column``."""
    return sorted(
        {
            coin
            for rule in strategy.rules
            for coin in _extract_coin_keys(_parse_rule_nodes(spark, rule))
        }
    )


def trade_events(prefix: str = "") -> Calculation:
    """Define ``positions``: 1 when ``signal`` turns on, -1 when it turns off, NULL on the first row."""
    return [{f"{prefix}positions": f"{prefix}signal - {lag(f'{prefix}signal')}"}]


def run_strategies(
    features: Series,
    strategies: Sequence[Strategy],
    output_cols: Sequence[str] = SIGNALS,
    account: Callable[[str], Calculation] | None = None,
    shared_cols: Sequence[str] = (),
    ledger: LedgerFunction | None = None,
    selected_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per strategy and feature row, with ``shared_cols`` and ``output_cols``.

    Strategies are evaluated together in prefixed columns, so a batch needs no more shuffles or
    sorts than one strategy. ``account(prefix)`` can derive further columns from a strategy's
    ``signal`` and ``positions``. If an equivalent ``ledger`` is also given, series that fit in one
    task use a single Arrow pass instead of the account's window functions, each of which would
    copy every strategy's columns. Spark cannot prune that pass's output, so callers that need only
    some columns should list them, in order, in ``selected_cols``.
    """

    def build_steps(prefix: str) -> Calculation:
        return [
            {f"{prefix}signal": RunningAggregate("last", f"{prefix}event")},
            {f"{prefix}signal": f"coalesce({prefix}signal, 0)"},
            *trade_events(prefix),
            *(account(prefix) if account else []),
        ]

    def run_batch(batch: Sequence[Strategy]) -> DataFrame:
        strategies_by_prefix = {f"s{i}_": strategy for i, strategy in enumerate(batch)}
        event_exprs = {
            f"{prefix}event": strategy.event
            for prefix, strategy in strategies_by_prefix.items()
        }
        events_df = with_columns(
            bind_to_session(features.frame, clone_session(spark, RULE_SQL_SETTINGS)),
            event_exprs,
        )
        event_series = features.with_frame(bind_to_session(events_df, spark))
        if ledger and not features.is_split:
            event_col_to_id = {
                event_col: strategy.strategy_id
                for event_col, strategy in zip(event_exprs, batch)
            }
            return _apply_ledgers(
                event_series, event_col_to_id, ledger, input_cols, result_cols
            )
        projections = (
            {
                "strategy_id": string_literal(strategy.strategy_id),
                **{c: prefix + c for c in output_cols},
            }
            for prefix, strategy in strategies_by_prefix.items()
        )
        return stack(
            event_series.add(*map(build_steps, strategies_by_prefix)).frame,
            input_cols,
            projections,
        )

    spark = features.frame.sparkSession
    input_cols = [*features.keys, *features.order, *shared_cols]
    result_cols = (
        [*input_cols, *output_cols]
        if selected_cols is None
        else [*features.keys, *features.order, *selected_cols]
    )
    if len(strategies) > STRATEGIES_PER_PASS:
        features = features.with_frame(materialize(features.frame))
    batch_dfs = [run_batch(batch) for batch in batched(strategies, STRATEGIES_PER_PASS)]
    result_df = (
        union_all(batch_dfs)
        if batch_dfs
        else run_batch([Strategy("", "false")]).limit(0)
    )
    return result_df.select("strategy_id", *result_cols)


def _apply_ledgers(
    series: Series,
    event_col_to_id: dict[str, str],
    ledger: LedgerFunction,
    input_cols: list[str],
    result_cols: list[str],
) -> DataFrame:
    """Apply ``ledger`` to each complete series, returning one row per input row and strategy.

    ``event_col_to_id`` maps each event column to its strategy ID. The ledger reads ``input_cols``,
    and ``result_cols`` selects which input and computed columns are returned.
    """
    order_cols = series.order
    output_cols = [name for name in result_cols if name not in input_cols]

    def compute_accounts(table: pa.Table) -> pa.Table:
        table, num_strategies = sort_table(table, order_cols), len(event_col_to_id)
        output_arrays = {
            name: np.empty((num_strategies, len(table))) for name in output_cols
        }
        for i, event_col in enumerate(event_col_to_id):
            signal = pc.fill_null_forward(table[event_col]).fill_null(0).to_numpy()
            strategy_outputs = {
                "signal": signal,
                "positions": np.diff(signal, prepend=np.nan),
            }
            with np.errstate(all="ignore"):
                strategy_outputs |= ledger(table, signal)
            for name in output_cols:
                output_arrays[name][i] = strategy_outputs[name]
        # Keep all strategies' rows for a timestamp adjacent so that shared values compress well.
        row_indices, strategy_indices = np.divmod(
            np.arange(num_strategies * len(table)), num_strategies
        )
        columns = {
            "strategy_id": pa.array(event_col_to_id.values()).take(strategy_indices)
        }
        for name in result_cols:
            if name in input_cols:
                columns[name] = table[name].take(row_indices)
            else:
                values = pa.array(output_arrays[name].T.ravel(), from_pandas=True)
                columns[name] = values.cast(pa.int32()) if name in SIGNALS else values
        return pa.table(columns)

    input_df = series.clustered().select(*input_cols, *event_col_to_id)
    output_types = {
        name: "integer" if name in SIGNALS else "double" for name in output_cols
    }
    schema = StructType().add("strategy_id", "string")
    for name in result_cols:
        schema.add(name, output_types.get(name) or input_df.schema[name].dataType)
    return input_df.groupBy(*series.keys).applyInArrow(compute_accounts, schema)
