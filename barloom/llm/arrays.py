"""NumPy helpers for the ragged data that tasks work on."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit values: the SplitMix64 finaliser."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_ids(sizes: np.ndarray) -> np.ndarray:
    """For every element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``start, ..., start + size - 1``, one after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True for each value that differs from the one before it, and for the first."""
    heads = np.ones(len(values), dtype=bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order; faster than ``np.unique`` on mostly distinct ones."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of integers; 0 for an empty run. Unsigned sums wrap around."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut consecutive items into slabs whose sizes, but for the last item's, stay within limit."""
    cuts = np.flatnonzero(
        run_start_mask(sizes_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*cuts, len(sizes)]))


def iter_index_pairs(
    stops: np.ndarray, limit: int = 1 << 16
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The index pairs with ``i < j < stops[i]``, about ``limit`` at a time."""
    rows = np.arange(len(stops))
    sizes = np.maximum(stops - rows - 1, 0)
    for slab in chunk_slices(sizes, limit):
        yield np.repeat(rows[slab], sizes[slab]), concat_ranges(
            rows[slab] + 1, sizes[slab]
        )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge half-open spans that overlap or touch. ``starts`` must be ascending."""
    reached = np.maximum.accumulate(ends)
    opens = np.ones(len(starts), dtype=bool)
    opens[1:] = starts[1:] > reached[:-1]
    return starts[opens], reached[np.roll(opens, -1)]
