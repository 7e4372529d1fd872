"""Group words at edit distance 1 under their most frequent spelling.

The vocabulary is partitioned into candidate lists of bounded size, so that each pair of neighbours
is counted in exactly one list. Each list is sorted and searched by dynamic programming: a word
reuses the edit-distance matrix rows for the prefix it shares with the previous word, and all words
under a prefix that already needs two edits are pruned.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import sizes_to_offsets, run_ids, concat_ranges, run_start_mask
from barloom.llm.batches import map_groups
from barloom.operators.columns import aggregate, stack, union_all, with_columns
from barloom.session import broadcast_if_small, save_state

# ASCII letters and the upper quarter of Latin-1.
LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

# The matrix band reads one code point before a word and up to three past its end.
PADDING = 4

# A scan that is still active this far past the first mismatch switches to doubling strides.
STRIDE_AFTER = 16

NEIGHBOURS_SCHEMA = "word string, n_near bigint, form string, form_n bigint"


def count_words(
    docs: DataFrame,
    pattern: str = LATIN_WORD_PATTERN,
    min_length: int = 5,
    min_count: int = 3,
) -> DataFrame:
    """Return each ``word`` that meets ``min_length`` and ``min_count``, with its count ``n``.

    A word is a match of ``pattern`` after lowercasing A-Z; its length is in code points. Texts are
    never truncated, NULL and empty texts yield no words, and duplicate rows are all counted.
    """
    text = F.translate(
        F.col("text").cast("string"), string.ascii_uppercase, string.ascii_lowercase
    )
    words = docs.select(
        F.explode(F.regexp_extract_all(text, F.lit(pattern), 0)).alias("word")
    )
    counts = aggregate(
        words.where(F.length("word") >= min_length), ["word"], {"n": "count(*)"}
    )
    return counts.where(F.col("n") >= min_count)


def group_spellings(
    vocabulary: DataFrame, dominance: float = 2, list_words: int = 20_000
) -> DataFrame:
    """Find the neighbours and the canonical spelling for each ``(word, n)`` row.

    Two words are neighbours if they differ by one inserted, deleted or replaced code point. Adds:

    - ``n_near``: the number of neighbours;
    - ``form`` and ``form_n``: the most frequent neighbour (first in code-point order on ties) and
      its count, if it is at least ``dominance`` times as frequent as the word, otherwise NULL;
    - ``root``: the end of the chain of ``form`` links, or the word itself if it has no form.

    Counts of duplicate words are summed. Rows with a NULL or empty word or without a positive
    count are filtered out, other columns are dropped, and empty input returns no rows. Words may
    have any length. ``list_words`` limits the candidate list size and never affects the result.
    """
    if dominance <= 1:
        raise ValueError("the dominance must exceed 1, or forms could lead in a circle")
    typed = vocabulary.select(F.col("word").cast("string"), F.col("n").cast("long"))
    words = save_state(
        aggregate(typed.where("word != '' AND n > 0"), ["word"], {"n": "sum(n)"})
    )
    list_stats = map_groups(
        _assign_candidate_lists(words, list_words),
        "list",
        _find_neighbours,
        NEIGHBOURS_SCHEMA,
    )
    most_frequent = "min_by(struct(form, form_n), struct(-form_n, form))"
    neighbours = aggregate(
        list_stats, ["word"], {"n_near": "sum(n_near)", "best": most_frequent}
    )
    thresholded = with_columns(
        words.join(neighbours, "word", "left"),
        {
            "n_near": "nvl(n_near, 0)",
            "best": f"IF(best.form_n >= {dominance} * n, best, NULL)",
        },
    )
    with_forms = save_state(thresholded.select("word", "n", "n_near", "best.*"))
    with_roots = with_forms.join(_resolve_roots(with_forms), "word", "left")
    return with_roots.selectExpr(
        "word", "form", "nvl(root, word) AS root", "n", "n_near", "form_n"
    )


def _assign_candidate_lists(words: DataFrame, list_words: int) -> DataFrame:
    """Replicate each word to the candidate lists that could contain one of its neighbours.

    A list covers the pairs whose shorter word has ``size`` code points and whose first mismatch
    falls in the window ``[low, high)``. Such words are identical outside that window. An oversized
    list is split by bisecting its window, down to a single position, where the alphabet size
    bounds the list size.
    """
    with_sizes = words.selectExpr(
        "*", "explode(array(length(word), length(word) - 1)) AS size"
    )
    pending = with_columns(with_sizes, {"low": "0", "high": "size + 1"})
    assigned = []
    midpoint = "int((low + high) div 2)"
    halves = [{"low": "low", "high": midpoint}, {"low": midpoint, "high": "high"}]
    blocking_key = {
        "list": "xxhash64(size, low, high, left(word, low), right(word, size - high))"
    }
    while True:
        bisected = stack(pending, ["word", "n", "size"], halves).where("low < high")
        members = with_columns(bisected, blocking_key)
        list_sizes = members.where("high - low > 1").groupBy("list").count()
        oversized = save_state(
            list_sizes.where(F.col("count") > list_words).select("list")
        )
        if not (n_oversized := oversized.count()):
            return union_all([*assigned, members])
        oversized = broadcast_if_small(oversized, n_oversized)
        assigned.append(members.join(oversized, "list", "left_anti"))
        pending = save_state(members.join(oversized, "list", "left_semi"))


def _find_neighbours(lists: pa.RecordBatch) -> pa.RecordBatch:
    """Return the neighbour count and the most frequent neighbour per word and list.

    Pairs are aggregated within the task, so they are never shuffled.
    """
    lists = lists.sort_by([("list", "ascending"), ("word", "ascending")])
    by_frequency = pc.sort_indices(
        lists, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    ranks = np.argsort(by_frequency)
    size = lists["size"].to_numpy()
    high = lists["high"].to_numpy()
    words = SortedLists(lists["word"], run_start_mask(lists["list"].to_numpy()))

    n_near = np.zeros(len(lists), np.int64)
    best_rank = np.full(len(lists), len(lists))
    for left, right, prefix_len in words.near_pairs():
        shorter_len = np.minimum(words.lengths[left], words.lengths[right])
        belongs_to_list = (shorter_len == size[left]) & (prefix_len < high[left])
        pairs = np.array([left, right])[:, belongs_to_list]
        np.add.at(n_near, pairs, 1)
        np.minimum.at(best_rank, pairs, ranks[pairs[::-1]])
    matched = np.flatnonzero(n_near)
    forms = lists.take(by_frequency[best_rank[matched]])
    columns = [lists["word"].take(matched), n_near[matched], forms["word"], forms["n"]]
    return pa.record_batch(columns, ["word", "n_near", "form", "form_n"])


class SortedLists:
    """Concatenated sorted lists of distinct words; ``list_starts`` marks where each list begins."""

    def __init__(self, words: pa.Array, list_starts: np.ndarray):
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        offsets = sizes_to_offsets(self.lengths + PADDING)
        self.origins = offsets[:-1]
        self.points = np.full(offsets[-1], -1, np.int32)
        code_points = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), np.int32
        )
        self.points[concat_ranges(self.origins + 1, self.lengths)] = code_points
        # Longest common prefix (LCP) length with the previous word; -1 at list boundaries.
        self.shared = np.append(np.where(list_starts, -1, self._common_prefixes()), -1)
        self.next_smaller = self._next_smaller()

    def near_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each pair of neighbours in a list once, as both indices and their LCP length.

        Every word scans the rest of its list, and all scans advance in lockstep, one matrix row at
        a time. A scan stores one three-cell row per depth, initialised to the distances between
        the word and itself.
        """
        rows = np.tile(np.array([[1], [0], [1]], np.int8), len(self.points))
        word = np.flatnonzero(self.shared[1:] >= 0)
        candidate = word + 1
        depth = prefix_len = self.shared[candidate]
        while len(word):
            depth = depth + 1
            at = self.origins[word] + depth
            row = self._next_row(
                rows[:, at - 1], at, self.points[self.origins[candidate] + depth]
            )
            rows[:, at] = row
            is_complete = depth == self.lengths[candidate]
            is_pruned = row.min(axis=0) > 1

            finished = np.flatnonzero(
                is_complete & (np.abs(self.lengths[word] - depth) <= 1)
            )
            matches = finished[
                row[1 + self.lengths[word[finished]] - depth[finished], finished] == 1
            ]
            yield word[matches], candidate[matches], prefix_len[matches]

            candidate = candidate + (is_complete | is_pruned)
            candidate[is_pruned] = self._past_prefix(
                candidate[is_pruned], depth[is_pruned]
            )
            depth = np.where(is_complete | is_pruned, self.shared[candidate], depth)
            striding = np.flatnonzero(
                ~(is_complete | is_pruned) & (depth - prefix_len >= STRIDE_AFTER)
            )
            if len(striding):
                depth[striding] += self._stride(
                    rows,
                    word[striding],
                    candidate[striding],
                    depth[striding],
                    prefix_len[striding],
                )
            scans = word, candidate, depth, np.minimum(prefix_len, depth)
            word, candidate, depth, prefix_len = np.compress(depth >= 0, scans, axis=1)

    def _next_row(
        self, above: np.ndarray, at: np.ndarray, point: np.ndarray
    ) -> np.ndarray:
        """Compute distances from the prefix ending in ``point`` to three prefixes of each word."""
        left, middle, right = (
            above[i] + (self.points[at + i - 1] != point) for i in range(3)
        )
        left = np.minimum(left, above[1] + 1)
        middle = np.minimum(middle, np.minimum(above[2], left) + 1)
        return np.array([left, middle, np.minimum(right, middle + 1)])

    def _stride(
        self,
        rows: np.ndarray,
        word: np.ndarray,
        candidate: np.ndarray,
        depth: np.ndarray,
        prefix_len: np.ndarray,
    ) -> np.ndarray:
        """Fill in the upcoming rows that equal each scan's last row, and return their count.

        Once the one allowed edit is used, a row is unchanged while the code points match on its
        active diagonals. The lookahead equals the distance covered since the first mismatch, so
        long words take few iterations.
        """
        remaining = np.minimum(self.lengths[word], self.lengths[candidate]) - depth - 1
        strides = np.clip(remaining, 0, depth - prefix_len)
        scan = run_ids(strides)
        step = concat_ranges(1, strides)
        at = (self.origins[word] + depth)[scan]
        point = self.points[(self.origins[candidate] + depth)[scan] + step]
        mismatch = self.points[at + step + np.array([[-1], [0], [1]])] != point
        ends_stride = (mismatch & (rows[:, at] == 1)).any(axis=0)
        np.minimum.at(strides, scan[ends_stride], step[ends_stride] - 1)
        in_stride = step <= strides[scan]
        rows[:, (at + step)[in_stride]] = rows[:, at[in_stride]]
        return strides

    def _past_prefix(self, positions: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Return the first index at or after each position whose LCP is below the given depth."""
        active = np.flatnonzero(self.shared[positions] >= depths)
        while len(active):
            positions[active] = self.next_smaller[positions[active]]
            active = active[self.shared[positions[active]] >= depths[active]]
        return positions

    def _common_prefixes(self) -> np.ndarray:
        prefix_len = np.minimum(self.lengths, np.roll(self.lengths, 1))
        word = run_ids(prefix_len)
        step = concat_ranges(0, prefix_len)
        current = self.origins[word] + step + 1
        previous = self.origins[word - 1] + step + 1
        mismatch = self.points[current] != self.points[previous]
        np.minimum.at(prefix_len, word[mismatch], step[mismatch])
        return prefix_len

    def _next_smaller(self) -> np.ndarray:
        """Return, for each word, the index of the next word with a smaller LCP."""
        next_index = np.arange(1, len(self.shared) + 1)
        active = np.flatnonzero(self.shared >= 0)
        while len(active):
            active = active[self.shared[next_index[active]] >= self.shared[active]]
            next_index[active] = next_index[next_index[active]]
        return next_index


def _resolve_roots(with_forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form, using pointer doubling."""
    roots = with_forms.where("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS moved"
    )
    while not roots.where("moved").isEmpty():
        next_hops = roots.selectExpr("word AS root", "root AS beyond")
        updated = roots.join(next_hops, "root", "left").selectExpr(
            "word", "nvl(beyond, root) AS root", "beyond IS NOT NULL AS moved"
        )
        roots = save_state(updated)
    return roots.drop("moved")
