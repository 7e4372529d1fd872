"""Numeric SQL fragments. A missing value is always NULL, never NaN or infinity."""

NAN = "double('NaN')"
INFINITY = "double('Infinity')"

# Indicator formulas treat denominators within this tolerance as zero.
NEAR_ZERO = 1e-8

DECIMAL_CHARACTERS = r"^[0123456789.eE+ -]++\z"


def finite_or_null(x: str) -> str:
    """Return ``x``, or NULL if it is NaN or infinite. Spark orders NaN above infinity."""
    return f"IF(abs({x}) < {INFINITY}, {x}, NULL)"


def parse_decimal(text: str) -> str:
    """Parse a decimal string with optional sign, exponent and padding; return NULL if invalid.

    A plain cast would also accept ``1d`` or ``0x1p3``. A very large exponent overflows to infinity,
    so pass the result through :func:`finite_or_null`.
    """
    return f"IF({text} RLIKE r'{DECIMAL_CHARACTERS}', try_cast({text} AS double), NULL)"


def relative_change(x: str, base: str) -> str:
    """Return ``x / base - 1``, or NULL when the base is NULL or zero."""
    return f"(try_divide({x}, {base}) - 1)"


def ratio_or_zero(numerator: str, denominator: str, flat: str | None = None) -> str:
    """Return the ratio, or 0 where ``flat`` is true (by default, a near-zero denominator)."""
    flat = flat or f"abs({denominator}) < {NEAR_ZERO}"
    return f"IF(({flat}) AND ({numerator}) IS NOT NULL, 0D, try_divide({numerator}, {denominator}))"


def all_not_null(*columns: str) -> str:
    """Build a predicate that is true when all columns are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def when_not_null(value: str, *columns: str) -> str:
    """Return ``value`` where all ``columns`` are non-null, otherwise NULL."""
    return f"IF({all_not_null(*columns)}, {value}, NULL)"


def position_of_max(scores: str) -> str:
    """Return the 1-based argmax of an array, taking the first index on ties."""
    return f"int(array_position({scores}, array_max({scores})))"


def total(values: str) -> str:
    """Sum an array of doubles."""
    return f"aggregate({values}, 0D, (sum, term) -> sum + term)"
