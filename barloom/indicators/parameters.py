"""Range checks for indicator parameters."""

import math

MAX_PERIOD = 100_000


def check_periods(*periods: int, least: int = 2) -> None:
    """Raise ``ValueError`` unless every period is an integer in ``[least, MAX_PERIOD]``."""
    for period in periods:
        if not isinstance(period, int) or not least <= period <= MAX_PERIOD:
            raise ValueError(f"period {period} is not from {least} to {MAX_PERIOD}")


def check_range(
    name: str, value: float, low: float = 0.0, high: float = math.inf
) -> None:
    """Raise ``ValueError`` unless ``value`` is in the inclusive range ``[low, high]``."""
    if not low <= value <= high:
        raise ValueError(f"{name} {value} is not from {low} to {high}")
