"""Quality filters for within-document repetition, measured with a word-level suffix array."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import (
    sizes_to_offsets,
    run_ids,
    run_start_mask,
    run_sums,
    sorted_distinct,
    merge_spans,
)
from barloom.llm.batches import SPANS_TYPE, add_computed_columns, byte_view, span_column
from barloom.llm.words import CASE_SENSITIVE_MAP, WHITESPACE, WORD_PATTERN, Words

SYMBOL_BYTES = b"#*$%&|<>"
SHORT_REPEAT_WORDS = 3

METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, n_covered_words bigint, longest_repeat bigint,"
    f" repeat_spans {SPANS_TYPE}"
)


def evaluate_repetition(
    docs: DataFrame,
    min_repeat: int = 5,
    max_covered: float = 0.3,
    max_repeat: int = 200,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Compute repetition metrics for each text and check them against the thresholds.

    Words are split on ASCII whitespace and compared exactly. A repeat is a word sequence that
    occurs at least twice in one text; occurrences may overlap, and the first one is counted too.
    Returns the ``keep`` columns plus:

    - ``repeat_spans``: the union of all maximal repeats of at least ``min_repeat`` words, as
      half-open word offsets; ``n_covered_words`` and ``covered_fraction`` give its size;
    - ``longest_repeat``: the length in words of the longest repeat, regardless of ``min_repeat``;
    - ``passed``: true if ``covered_fraction`` is at most ``max_covered`` and no repeat is longer
      than ``max_repeat``;
    - basic counts for downstream filters: ``n_words``, ``word_chars`` (code points), ``n_symbols``,
      ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
      covered by repeats of three or more words).

    Rows are evaluated independently and without truncation, so duplicate rows get identical
    results. A NULL or empty text scores 0 on every metric and passes. Worst-case memory is
    O(n log n) for a text of n words.
    """
    if min_repeat < 1:
        raise ValueError("min_repeat must be at least 1")

    def compute_metrics(texts: pa.Array) -> dict:
        return _basic_text_counts(texts) | _repeats(
            Words.of(texts, CASE_SENSITIVE_MAP), min_repeat
        )

    covered_fraction = F.col("n_covered_words") / F.greatest("n_words", F.lit(1))
    passed = (covered_fraction <= max_covered) & (F.col("longest_repeat") <= max_repeat)
    metrics = add_computed_columns(docs, METRICS_SCHEMA, compute_metrics, keep)
    return metrics.withColumns({"covered_fraction": covered_fraction, "passed": passed})


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix array by prefix doubling. The last symbol must be a unique sentinel.

    Returns the suffix array and the longest common prefix (LCP) length of each suffix and the next.
    """
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    keys = symbols
    ranks = [np.zeros(size, np.int32)]
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = order[tied][key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank = ranks[-1].copy()
        rank[order[tied]] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        prefix_length = 1 << (len(ranks) - 1)
        keys = (
            rank[order[tied]].astype(np.int64) * size
            + rank[order[tied] + prefix_length]
        )
        ranks.append(rank)

    # Two suffixes have the same rank at level k if and only if their first 2 ** k symbols match.
    candidates = np.flatnonzero(symbols[order[:-1]] == symbols[order[1:]])
    left = order[candidates]
    right = order[candidates + 1]
    matched = np.zeros(len(candidates), np.int64)
    for level, rank in reversed(list(enumerate(ranks[1:]))):
        matched += (rank[left + matched] == rank[right + matched]) * (1 << level)
    lcp = np.zeros(size, np.int64)
    lcp[candidates] = matched
    return order, lcp


def maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of repeat occurrences not contained in a longer repeat.

    The suffixes starting with a given repeat form an LCP interval whose depth is the repeat's
    length. The depth of a suffix's innermost interval is the larger of its LCPs with its two
    neighbours, which gives the right-maximal repeat. That repeat is also left-maximal unless the
    suffix starting one symbol earlier lies in a deeper interval.
    """
    order, lcp = suffix_array(symbols)
    depth = np.empty(len(symbols), np.int64)
    depth[order] = np.maximum(lcp, np.roll(lcp, 1))
    starts = np.flatnonzero((depth > 0) & (np.roll(depth, 1) <= depth))
    return starts, depth[starts]


def _repeats(words: Words, min_repeat: int) -> dict:
    """Compute repetition metrics for a batch of texts using a single suffix array.

    Each text has its own symbol range and sentinel, so repeats never match across texts.
    """
    counts, ids = words.counts, words.ids()
    bounds = sizes_to_offsets(counts + 1)
    symbols = np.insert(ids + 1, words.offsets[1:], 0) + run_ids(counts + 1) * (
        len(ids) + 1
    )
    starts, lengths = maximal_repeats(symbols)

    def compute_coverage(min_length: int) -> tuple[np.ndarray, pa.Array]:
        mask = lengths >= min_length
        span_starts, span_ends = merge_spans(starts[mask], (starts + lengths)[mask])
        offsets = np.searchsorted(span_starts, bounds)
        text_starts = np.repeat(bounds[:-1], np.diff(offsets))
        spans = span_column(
            span_starts - text_starts, span_ends - text_starts, np.diff(offsets)
        )
        return run_sums(span_ends - span_starts, offsets), spans

    longest = np.zeros(len(counts), np.int64)
    np.maximum.at(longest, np.searchsorted(bounds, starts, side="right") - 1, lengths)
    n_covered, spans = compute_coverage(min_repeat)
    return {
        "n_words": counts,
        "n_repeat_words": compute_coverage(SHORT_REPEAT_WORDS)[0],
        "n_covered_words": n_covered,
        "longest_repeat": longest,
        "repeat_spans": spans,
    }


def _basic_text_counts(texts: pa.Array) -> dict:
    data, offsets = byte_view(texts)

    def count_bytes(byte_values: bytes) -> np.ndarray:
        flags = data.tobytes().translate(
            bytes(byte in byte_values for byte in range(256))
        )
        return np.diff(
            np.searchsorted(np.flatnonzero(np.frombuffer(flags, bool)), offsets)
        )

    lines = pc.split_pattern(texts, "\n")
    has_words = pc.match_substring_regex(lines.flatten(), WORD_PATTERN)
    text_id = pc.list_parent_indices(lines).filter(has_words).to_numpy()
    line_id = lines.flatten().filter(has_words).dictionary_encode().indices.to_numpy()
    distinct = sorted_distinct(text_id << 32 | line_id) >> 32
    n_lines, n_distinct = (
        np.bincount(rows, minlength=len(texts)) for rows in (text_id, distinct)
    )
    continuation_bytes = bytes(range(0x80, 0xC0))
    return {
        "word_chars": np.diff(offsets)
        - count_bytes(WHITESPACE.encode() + continuation_bytes),
        "n_symbols": count_bytes(SYMBOL_BYTES),
        "n_dup_lines": n_lines - n_distinct,
    }
