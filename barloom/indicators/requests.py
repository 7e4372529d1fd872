"""Validate and compute indicator requests from a table of names and parameters."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, Row

from barloom.functions.text import string_literal
from barloom.indicators.averages import MovingAverageType
from barloom.indicators.catalog import default_period, build_indicator
from barloom.indicators.parameters import MAX_PERIOD
from barloom.operators.bars import TEXT_FIELDS
from barloom.operators.columns import stack, union_all, with_columns
from barloom.operators.joins import skew_join
from barloom.operators.series import Series
from barloom.session import fits_broadcast, materialize
from barloom.sources.storage import empty_table

# Minimum period of each single-input, single-output indicator that can be requested.
MIN_PERIODS = {
    **dict.fromkeys(["SMA", "EMA", "WMA", "DEMA", "TEMA", "TRIMA", "KAMA"], 2),
    **dict.fromkeys(["MAX", "MIN", "SUM", "RSI", "CMO"], 2),
    **dict.fromkeys(["MA", "MOM", "ROC"], 1),
}
INDICATORS_PER_PASS = 32
VALUES_SCHEMA = "signature string, symbol string, ts timestamp_ntz, value double"


def _case_by_indicator(values: dict[str, int]) -> str:
    cases = " ".join(f"WHEN '{name}' THEN {value}" for name, value in values.items())
    return f"CASE indicator_name {cases} END"


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Add each request's effective ``period`` and ``kind``, and a ``reason`` if it is invalid.

    Equivalent requests get the same ``signature``.
    """
    default_periods = {name: default_period(name) for name in MIN_PERIODS}
    effective_params = {
        "period": f"coalesce(time_period, {_case_by_indicator(default_periods)})",
        "kind": "IF(indicator_name = 'MA', coalesce(ma_type, 0), NULL)",
    }
    min_period = _case_by_indicator(MIN_PERIODS)
    fields = ", ".join(map(string_literal, TEXT_FIELDS))
    validation_exprs = {
        "signature": "concat_ws(' ', indicator_name, input_field, period, kind)",
        "reason": f"""
            CASE WHEN {min_period} IS NULL THEN 'unknown indicator'
                 WHEN input_field IS NULL OR input_field NOT IN ({fields}) THEN 'unknown field'
                 WHEN period NOT BETWEEN {min_period} AND {MAX_PERIOD} THEN 'period out of range'
                 WHEN kind NOT BETWEEN 0 AND {max(MovingAverageType)} THEN 'unknown kind of average'
            END""",
    }
    return with_columns(with_columns(requests_df, effective_params), validation_exprs)


def compute_requested_indicators(bars: Series, requests_df: DataFrame) -> DataFrame:
    """Return each valid request's ``value`` per bar. Equivalent requests are computed once."""
    valid_df = validate_requests(requests_df).where("reason IS NULL")
    distinct_df = valid_df.select(
        "signature", "indicator_name", "input_field", "period", "kind"
    ).distinct()
    batches = batched(distinct_df.toLocalIterator(), INDICATORS_PER_PASS)
    values_df = union_all(
        [
            empty_table(requests_df.sparkSession, VALUES_SCHEMA),
            *(_compute_indicator_batch(bars, b) for b in batches),
        ]
    )
    request_keys_df = materialize(valid_df.select("request_id", "signature"))
    if fits_broadcast(requests_df.sparkSession, request_keys_df.count()):
        joined_df = values_df.join(request_keys_df.hint("broadcast"), "signature")
    else:
        joined_df = skew_join(values_df, request_keys_df, "signature")
    return joined_df.select("request_id", "symbol", "ts", "value")


def _compute_indicator_batch(bars: Series, requests: Sequence[Row]) -> DataFrame:
    calculations, variants = [], []
    for index, request in enumerate(requests):
        name = f"value_{index}"
        kwargs = {} if request.kind is None else {"kind": request.kind}
        calculations.append(
            build_indicator(
                request.indicator_name,
                name,
                x=request.input_field,
                period=request.period,
                **kwargs,
            )
        )
        variants.append({"signature": string_literal(request.signature), "value": name})
    fields = sorted({request.input_field for request in requests})
    return stack(
        bars.select(*fields).add(*calculations).frame, ["symbol", "ts"], variants
    )
