"""Price transforms and element-wise math functions. Non-finite results become NULL."""

from barloom.functions.numbers import finite_or_null
from barloom.operators.steps import Calculation

TYPICAL_PRICE = "((high + low + close) / 3)"

SUMMARY_PRICES = {
    "avg_price": "(open + high + low + close) / 4",
    "med_price": "(high + low) / 2",
    "typ_price": TYPICAL_PRICE,
    "wcl_price": "(high + low + 2 * close) / 4",
}

# Doubles of magnitude 2^52 or more are already integers, and Spark's ceil and floor would clamp
# the largest ones.
ELEMENTWISE_FORMULAS = {
    "add": "{x} + {y}",
    "sub": "{x} - {y}",
    "mult": "{x} * {y}",
    "div": "try_divide({x}, {y})",
    "acos": "acos({x})",
    "asin": "asin({x})",
    "atan": "atan({x})",
    "cos": "cos({x})",
    "sin": "sin({x})",
    "tan": "tan({x})",
    "cosh": "cosh({x})",
    "sinh": "sinh({x})",
    "tanh": "tanh({x})",
    "exp": "exp({x})",
    "ceil": "IF(abs({x}) < pow(2, 52), double(ceil({x})), {x})",
    "floor": "IF(abs({x}) < pow(2, 52), double(floor({x})), {x})",
    "ln": "ln({x})",
    "log10": "log10({x})",
    "sqrt": "sqrt({x})",
}


def summary_prices(prefix: str = "") -> Calculation:
    """Compute the average, median, typical and weighted close price of each bar."""
    return [
        {prefix + name: finite_or_null(sql) for name, sql in SUMMARY_PRICES.items()}
    ]


def elementwise(
    function: str, x: str = "close", y: str | None = None, name: str | None = None
) -> Calculation:
    """Apply a function from ``ELEMENTWISE_FORMULAS`` to one or two columns.

    The output column name defaults to ``<x>_<function>``.
    """
    formula = ELEMENTWISE_FORMULAS[function]
    name = name or f"{x}_{function}"
    if ("{y}" in formula) != (y is not None):
        raise ValueError(
            f"{function} takes {'two columns' if y is None else 'one column'}"
        )
    return [{name: formula.format(x=x, y=y)}, {name: finite_or_null(name)}]
