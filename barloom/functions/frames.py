"""SQL fragments for window functions over a series.

Each ``OVER`` clause holds a marker such as ``@back29`` in place of a window spec. ``Series.add``
substitutes the spec and uses the marker to determine the row overlap between adjacent blocks.
"""

import re

from barloom.functions.numbers import NAN

WINDOW_MARKER = re.compile(r"@(back|ahead)(\d+)")

# Spark recomputes a sliding window aggregate for every row. Frames longer than this are built
# from partial aggregates over shorter frames, making the cost logarithmic in the frame size.
MAX_DIRECT_FRAME_ROWS = 30
PARTS_PER_FRAME = 6

ColumnExprs = dict[str, str]


def lag(x: str, offset: int = 1, default: str = "NULL") -> str:
    """Return ``x`` from ``offset`` rows before the current row."""
    return f"lag({x}, {offset}, {default}) OVER (@back{offset})" if offset else x


def lead(x: str, offset: int = 1) -> str:
    """Return ``x`` from ``offset`` rows after the current row."""
    return f"lead({x}, {offset}) OVER (@ahead{offset})"


def rolling_aggregate(agg_expr: str, frame_size: int) -> str:
    """Apply an aggregate over up to ``frame_size`` trailing rows, including the current row."""
    return f"{agg_expr} OVER (@back{frame_size - 1} ROWS {frame_size - 1} PRECEDING)"


def full_window_aggregate(agg_func: str, frame_size: int, *inputs: str) -> str:
    """Aggregate the last ``frame_size`` rows, returning NULL if any row or input is missing.

    NULLs are replaced with NaN, which propagates to the result. This is cheaper than counting them.
    """
    if agg_func == "min":
        return f"(0 - {full_window_aggregate('max', frame_size, f'-({inputs[0]})')})"
    arguments = ", ".join(f"coalesce({x}, {NAN})" for x in inputs)
    window_expr = rolling_aggregate(f"{agg_func}({arguments})", frame_size)
    return f"IF({lag(inputs[0], frame_size - 1)} IS NULL, NULL, nanvl({window_expr}, NULL))"


def split_frame(frame_size: int) -> tuple[int, range, range]:
    """Split a frame into equal parts; return the part size, part offsets and remainder offsets."""
    part_size = max(frame_size // PARTS_PER_FRAME, 1)
    covered_rows = frame_size - frame_size % part_size
    return part_size, range(0, covered_rows, part_size), range(covered_rows, frame_size)


def build_rolling_steps(
    agg_func: str, x: str, frame_size: int, name: str, partial: bool = False
) -> list[ColumnExprs]:
    """Build the steps for a rolling ``sum``, ``max`` or ``min`` of ``x`` over a frame of any size.

    With ``partial``, missing rows and values are skipped; otherwise they make the result NULL.
    """
    if frame_size <= MAX_DIRECT_FRAME_ROWS:
        window_expr = (
            rolling_aggregate(f"{agg_func}({x})", frame_size)
            if partial
            else full_window_aggregate(agg_func, frame_size, x)
        )
        return [{name: window_expr}]
    part_size, part_offsets, remainder_offsets = split_frame(frame_size)
    part_col = f"_{name}_{part_size}"
    sources = [(part_col, offset) for offset in part_offsets] + [
        (x, offset) for offset in remainder_offsets
    ]
    terms = [lag(column, offset) for column, offset in sources]
    return [
        *build_rolling_steps(agg_func, x, part_size, part_col, partial),
        {name: _merge_partial_aggregates(agg_func, terms, partial)},
    ]


def _merge_partial_aggregates(agg_func: str, terms: list[str], partial: bool) -> str:
    if agg_func == "sum":
        return " + ".join(f"coalesce({term}, 0)" if partial else term for term in terms)
    if partial:
        return f"{'greatest' if agg_func == 'max' else 'least'}({', '.join(terms)})"
    sign = "+" if agg_func == "max" else "-"
    nan_filled_terms = ", ".join(f"coalesce({sign}{term}, {NAN})" for term in terms)
    return f"0 {sign} nanvl(greatest({nan_filled_terms}), NULL)"
