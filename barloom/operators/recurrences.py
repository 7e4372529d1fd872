"""Run recurrences over whole series, or over the blocks of long series in parallel."""

from collections.abc import Sequence
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from barloom.functions.text import quote_identifier
from barloom.operators.arrays import to_float_array, sort_table, to_nullable_array
from barloom.operators.blocks import GROUP, OWN, ROW, split_into_blocks
from barloom.operators.columns import cogroup
from barloom.operators.steps import Recurrence
from barloom.session import materialize, save_state, get_num_partitions

# Tolerances for comparing states: a relative one for floating-point noise, and an absolute one for
# states that have both decayed to nearly zero.
STATE_TOLERANCE, DECAYED = 1e-13, 1e-30

PRIMITIVE_TYPES = ("double", "bigint", "int", "boolean", "timestamp_ntz")

States = Sequence[np.ndarray | None]


def _run_steps(
    steps: Sequence[Recurrence], rows: pa.Table, opening_states: States = ()
) -> tuple[dict[str, np.ndarray], States]:
    """Run all steps on sorted rows and return their outputs and closing states.

    A step without an opening state uses its initial state. A step that processes no rows has a
    closing state of None.
    """
    outputs, closing_states = {}, []
    for step, opening_state in zip_longest(steps, opening_states):
        state = np.array(
            step.initial if opening_state is None else opening_state, dtype=float
        )
        inputs = [
            outputs[name] if name in outputs else to_float_array(rows[name])
            for name in step.inputs
        ]
        row_mask = np.isfinite(inputs).all(axis=0) | step.sees_gaps
        results = np.full((len(step.outputs), rows.num_rows), np.nan)
        if row_mask.any():
            with np.errstate(all="ignore"):
                results[:, row_mask] = step.advance(
                    state, *(x[row_mask] for x in inputs)
                )
        outputs.update(zip(step.outputs, results))
        closing_states.append(state if row_mask.any() else None)
    return outputs, closing_states


def _decode_states(state_table: pa.Table) -> States:
    states = state_table["state"][0] if state_table.num_rows else ()
    return [
        to_float_array(state.values) if state.is_valid else None for state in states
    ]


def _result_schema(
    frame: DataFrame, keep: Sequence[str], added: Sequence[str]
) -> StructType:
    fields = [frame.schema[name] for name in keep]
    return StructType(fields + [StructField(name, DoubleType()) for name in added])


def _build_result_table(
    rows: pa.Table, outputs: dict, keep: Sequence[str], added: Sequence[str]
) -> pa.Table:
    passthrough_cols = {name: rows[name] for name in keep}
    return pa.table(
        passthrough_cols | {name: to_nullable_array(outputs[name]) for name in added}
    )


def _input_columns(frame: DataFrame, steps: Sequence[Recurrence]) -> list[str]:
    return [
        name for name in frame.columns if any(name in step.inputs for step in steps)
    ]


def run_per_series(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    steps: Sequence[Recurrence],
    keep: Sequence[str],
    added: Sequence[str],
) -> DataFrame:
    """Run steps on single-block series, returning the ``keep`` columns and ``added`` outputs."""

    def process_series(rows: pa.Table) -> pa.Table:
        rows = sort_table(rows, order)
        return _build_result_table(rows, _run_steps(steps, rows)[0], keep, added)

    projected_df = frame.select(*dict.fromkeys([*keep, *_input_columns(frame, steps)]))
    return projected_df.groupBy(*keys).applyInArrow(
        process_series, _result_schema(frame, keep, added)
    )


def run_preserving_partitioning(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    steps: Sequence[Recurrence],
    keep: Sequence[str],
    added: Sequence[str],
) -> DataFrame:
    """Run steps like :func:`run_per_series`, but preserve the partitioning by ``keys``.

    Spark preserves partitioning through an aggregate but not through a grouped map, so using an
    aggregate avoids a shuffle in later windows. The trade-off is that each series is returned as
    one row of NumPy arrays, so non-key columns are limited to ``PRIMITIVE_TYPES``.
    """
    value_cols = [name for name in keep if name not in keys]
    schema = _result_schema(frame, value_cols, added)
    double_cols = [field.name for field in schema if field.dataType == DoubleType()]
    non_double_cols = [name for name in value_cols if name not in double_cols]
    element_types = {
        "_doubles": "array<double>",
        **{name: schema[name].dataType.simpleString() for name in non_double_cols},
        **{f"_has_{name}": "boolean" for name in value_cols},
    }

    @F.arrow_udf(
        ", ".join(
            f"{quote_identifier(name)} array<{dtype}>"
            for name, dtype in element_types.items()
        )
    )
    def process_series(series: pa.Array) -> dict:
        rows = sort_table(pa.Table.from_struct_array(series), order)
        result = _build_result_table(
            rows, _run_steps(steps, rows)[0], value_cols, added
        )
        zero_filled = {
            name: rows[name].fill_null(pa.scalar(0).cast(rows[name].type))
            for name in non_double_cols
        }
        return {
            "_doubles": list(
                np.column_stack([to_float_array(result[name]) for name in double_cols])
            ),
            **{name: column.to_numpy() for name, column in zero_filled.items()},
            **{f"_has_{name}": rows[name].is_valid().to_numpy() for name in value_cols},
        }

    def build_unpack_expr(name: str) -> str:
        if name in keys:
            return quote_identifier(name)
        value_expr = (
            f"_doubles[{double_cols.index(name)}]"
            if name in double_cols
            else quote_identifier(name)
        )
        not_null_expr = (
            f"NOT isnan({value_expr})"
            if name in added
            else quote_identifier(f"_has_{name}")
        )
        return f"IF({not_null_expr}, {value_expr}, NULL) AS {quote_identifier(name)}"

    input_struct = F.struct(
        *dict.fromkeys([*value_cols, *order, *_input_columns(frame, steps)])
    )
    packed_df = (
        frame.groupBy(*keys)
        .agg(process_series(input_struct).alias("_rows"))
        .select(*keys, "_rows.*")
    )
    exploded_df = packed_df.select(
        *keys, F.inline(F.arrays_zip(*map(quote_identifier, element_types)))
    )
    return exploded_df.selectExpr(*map(build_unpack_expr, [*keep, *added]))


def run_by_day(frame: DataFrame, steps: Sequence[Recurrence]) -> DataFrame:
    """Add all step outputs per coin, resuming from a saved ``state`` and checkpointing it daily.

    Rows with a NULL ``day`` are history, and the last of them holds the state to resume from. The
    caller must bound the number of rows per coin.
    """
    added = [name for step in steps for name in step.outputs]
    keep = frame.columns

    def process_series(rows: pa.Table) -> pa.Table:
        rows = sort_table(rows, ["ts"])
        history = rows[: rows["day"].null_count]
        states, nan_values = _decode_states(history[-1:]), np.full(len(history), np.nan)
        results = [
            _build_result_table(history, dict.fromkeys(added, nan_values), keep, added)
        ]
        for day in rows["day"].drop_null().unique():
            day_rows = rows.filter(pc.equal(rows["day"], day))
            outputs, closing_states = _run_steps(steps, day_rows, states)
            states = [
                old if new is None else new
                for new, old in zip_longest(closing_states, states)
            ]
            state_column = pa.array(
                [None] * (len(day_rows) - 1) + [states], rows["state"].type
            )
            rows_with_state = day_rows.set_column(
                keep.index("state"), "state", state_column
            )
            results.append(_build_result_table(rows_with_state, outputs, keep, added))
        return pa.concat_tables(results)

    return frame.groupBy("symbol").applyInArrow(
        process_series, _result_schema(frame, keep, added)
    )


def run_in_blocks(
    frame: DataFrame,
    keys: Sequence[str],
    steps: Sequence[Recurrence],
    keep: Sequence[str],
    added: Sequence[str],
) -> DataFrame:
    """Run steps like :func:`run_per_series`, but on row-numbered series of any length."""

    def process_block(rows: pa.Table, state_table: pa.Table) -> pa.Table:
        rows = sort_table(rows, [ROW])
        return _build_result_table(
            rows, _run_steps(steps, rows, _decode_states(state_table))[0], keep, added
        )

    input_cols = _input_columns(frame, steps)
    rows = materialize(
        split_into_blocks(
            frame.select(*dict.fromkeys([*keep, *input_cols])), keys
        ).drop(OWN)
    )
    opening_states_df = _compute_opening_states(
        rows.select(*dict.fromkeys([GROUP, ROW, *input_cols])), steps
    )
    return _cogroup_by_block(rows, opening_states_df).applyInArrow(
        process_block, _result_schema(frame, keep, added)
    )


def _cogroup_by_block(rows: DataFrame, states_df: DataFrame) -> PandasCogroupedOps:
    return cogroup(
        rows.repartition(get_num_partitions(rows.sparkSession), GROUP),
        states_df,
        [GROUP],
    )


def _compute_opening_states(rows: DataFrame, steps: Sequence[Recurrence]) -> DataFrame:
    """Compute each block's opening state for every step by fixed-point iteration.

    All blocks first run from the initial state. A step's opening state is then its latest closing
    state from a preceding block, skipping blocks without input (e.g. after a coin is delisted).
    Blocks whose opening state changed are rerun until none changes. After k iterations the first
    k blocks are correct, so the fixed point equals the sequential result. An indicator's dependence
    on its initial state decays well within a block, so the second iteration normally converges.
    """

    def compute_closing_states(block: pa.Table, state_table: pa.Table) -> pa.Table:
        _, states = _run_steps(
            steps, sort_table(block, [ROW]), _decode_states(state_table)
        )
        closing_states = pa.array([states], pa.list_(pa.list_(pa.float64())))
        return pa.table({GROUP: block[GROUP][:1], "closing": closing_states})

    states_type = ArrayType(ArrayType(DoubleType()))
    schema = StructType([rows.schema[GROUP], StructField("closing", states_type)])
    preceding_window = (
        f"PARTITION BY {GROUP}.series ORDER BY {GROUP}.block"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    latest_state_exprs = ", ".join(
        f"last(closing[{i}], true) OVER ({preceding_window})" for i in range(len(steps))
    )
    is_close_expr = f"a = b OR abs(a - b) <= {STATE_TOLERANCE} * abs(a) + {DECAYED} AND NOT isnan(a)"
    is_stale_expr = f"""array_contains(zip_with(state, known, (new, old) -> IF(
        new IS NULL OR old IS NULL,
        new <=> old,
        NOT array_contains(zip_with(new, old, (a, b) -> {is_close_expr}), false)
    )), false)"""

    states_df = rows.sparkSession.createDataFrame([], schema).limit(0)
    states_df = states_df.selectExpr("*", "closing AS state", "true AS stale")
    pending_df = rows
    while True:
        opening_df = states_df.where("stale").select(GROUP, "state")
        closing_df = (
            _cogroup_by_block(pending_df, opening_df)
            .applyInArrow(compute_closing_states, schema)
            .toDF(GROUP, "fresh")
        )
        merged_df = closing_df.join(states_df, GROUP, "full").selectExpr(
            GROUP,
            "coalesce(fresh, closing) AS closing",
            "coalesce(state, array()) AS known",
        )
        propagated_df = merged_df.selectExpr(
            "*", f"array({latest_state_exprs}) AS state"
        )
        states_df = save_state(
            propagated_df.selectExpr(
                GROUP, "closing", "state", f"{is_stale_expr} AS stale"
            )
        )
        if states_df.where("stale").isEmpty():
            return states_df.select(GROUP, "state")
        pending_df = rows.join(
            states_df.where("stale").select(GROUP), GROUP, "left_semi"
        )
