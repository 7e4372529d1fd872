"""Datetime SQL fragments. Timestamps are naive UTC, regardless of session or host time zone."""

from datetime import date, datetime, time, timedelta

EPOCH = datetime(1970, 1, 1)
REFERENCE_MONDAY = "DATE '1970-01-05'"


def _as_datetime(value: date) -> datetime:
    return value if isinstance(value, datetime) else datetime.combine(value, time())


def timestamp_literal(value: date | None) -> str:
    """Build a ``TIMESTAMP_NTZ`` literal, treating a date as midnight on that day."""
    if value is None:
        return "CAST(NULL AS timestamp_ntz)"
    return f"TIMESTAMP_NTZ '{_as_datetime(value).isoformat(sep=' ')}'"


def epoch_millis(value: date) -> int:
    """Convert a filter bound to epoch milliseconds to allow predicate pushdown on raw columns."""
    return (_as_datetime(value) - EPOCH) // timedelta(milliseconds=1)


def from_epoch_millis(millis: str) -> str:
    """Convert a column of epoch milliseconds to a timestamp."""
    return f"({timestamp_literal(EPOCH)} + {millis} * INTERVAL '0.001' SECOND)"


def utc_date(ts: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"CAST({ts} AS date)"


def week_number(ts: str) -> str:
    """Return the index of the Monday-to-Sunday week of ``ts``, relative to ``REFERENCE_MONDAY``."""
    return f"int(floor(datediff({utc_date(ts)}, {REFERENCE_MONDAY}) / 7))"


def week_start(week_index: str) -> str:
    """Return the start timestamp (Monday 00:00) of the given week."""
    return f"CAST(date_add({REFERENCE_MONDAY}, 7 * {week_index}) AS timestamp_ntz)"


def bucket_start(ts: str, minutes: int | str) -> str:
    """Truncate ``ts`` to the start of its time bucket, with buckets aligned to midnight."""
    offset_minutes = f"(hour({ts}) * 60 + minute({ts})) div {minutes} * {minutes}"
    return f"(CAST({utc_date(ts)} AS timestamp_ntz) + {offset_minutes} * INTERVAL '1' MINUTE)"


def minutes_between(start: str, end: str) -> str:
    """Return the elapsed time from ``start`` to ``end`` in fractional minutes."""
    return f"(double(CAST({end} - {start} AS decimal(24, 6))) / 60)"
