"""Step types for defining calculations over a series.

A calculation is a list of steps, each of which may read the columns of earlier ones. A step is a
:class:`Recurrence` or, usually, a dict of new columns. Each column is a :class:`RunningAggregate`,
a :class:`SeriesAggregate` or a SQL expression, which may use the window frames in
``barloom.functions.frames``. Added columns whose names start with an underscore are temporary and
are dropped at the end.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from barloom.functions.frames import WINDOW_MARKER


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative ``sum``, ``product`` or ``last`` of non-null values from the series' first row.

    ``exclusive`` excludes the current row; ``backward`` accumulates from the last row instead.
    """

    function: str
    x: str
    exclusive: bool = False
    backward: bool = False

    def over(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Return this aggregate as a window expression."""
        x = F.expr(self.x)
        agg = (
            F.last(x, True) if self.function == "last" else getattr(F, self.function)(x)
        )
        window = Window.partitionBy(*keys).orderBy(
            *map(F.desc, order) if self.backward else order
        )
        return agg.over(
            window.rowsBetween(Window.unboundedPreceding, -int(self.exclusive))
        )


@dataclass(frozen=True)
class SeriesAggregate:
    """An aggregate call over the whole series, repeated on each of its rows."""

    call: str

    def over(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Return this aggregate as a window expression, ordered so it can share a sort with others."""
        window = Window.partitionBy(*keys).orderBy(*order)
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.expr(self.call).over(unbounded_window)


@dataclass(frozen=True)
class Recurrence:
    """A stateful step whose outputs depend on their own earlier values.

    ``advance(state, *inputs)`` takes consecutive rows as float arrays, updates ``state`` in place
    and returns one array per output, with NaN for missing values. Rows with a missing input get
    NULL and leave the state unchanged, unless ``sees_gaps`` is set.
    """

    outputs: Sequence[str]
    inputs: Sequence[str]
    advance: Callable[..., Sequence[np.ndarray]] = field(repr=False)
    initial: Sequence[float] = field(default=(), repr=False)
    sees_gaps: bool = False


Layer = dict[str, str | RunningAggregate | SeriesAggregate]
Calculation = list[Layer | Recurrence]


def running_count(x: str) -> RunningAggregate:
    """Count the non-null values of ``x`` up to and including the current row."""
    return RunningAggregate("sum", f"IF({x} IS NULL, 0, 1)")


def previous_value(x: str) -> RunningAggregate:
    """Return the last non-null value of ``x`` before the current row, with unbounded lookback."""
    return RunningAggregate("last", x, exclusive=True)


def reads_other_rows(layer: Layer) -> bool:
    """Return whether a layer needs an ordered window over each series."""
    return any(
        not isinstance(expr, str) or WINDOW_MARKER.search(expr)
        for expr in layer.values()
    )


def reach(steps: Calculation, direction: str) -> int | None:
    """Return how many rows ``back`` or ``ahead`` a calculation reads, or None if unbounded."""
    n_rows = 0
    for step in steps:
        if isinstance(step, Recurrence) or not all(
            isinstance(expr, str) for expr in step.values()
        ):
            return None
        markers = WINDOW_MARKER.findall(" ".join(step.values()))
        n_rows += max(
            (int(count) for marker_dir, count in markers if marker_dir == direction),
            default=0,
        )
    return n_rows


def combine_calculations(*calculations: Calculation) -> Calculation:
    """Merge independent calculations into one, so that they share windows and Python passes.

    Row-wise layers are scheduled first and recurrences last, which batches the expensive steps.
    """

    def get_priority(step: Layer | Recurrence) -> int:
        return 2 if isinstance(step, Recurrence) else int(reads_other_rows(step))

    combined, queues = [], [deque(steps) for steps in calculations]
    while queues := [queue for queue in queues if queue]:
        next_priority = min(get_priority(queue[0]) for queue in queues)
        ready_queues = [
            queue for queue in queues if get_priority(queue[0]) == next_priority
        ]
        if isinstance(ready_queues[0][0], Recurrence):
            for queue in ready_queues:
                while queue and isinstance(queue[0], Recurrence):
                    combined.append(queue.popleft())
        else:
            combined.append(_merge_layers([queue.popleft() for queue in ready_queues]))
    return combined


def _merge_layers(layers: Sequence[Layer]) -> Layer:
    merged = {}
    for layer in layers:
        for name, expr in layer.items():
            if merged.setdefault(name, expr) != expr:
                raise ValueError(
                    f"two calculations define {name} differently; name them apart"
                )
    return merged
