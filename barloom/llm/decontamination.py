"""Detect exact, edited or reworded benchmark items in training data via seed join and alignment."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import (
    run_ids,
    concat_ranges,
    run_start_mask,
    splitmix64,
    chunk_slices,
    merge_spans,
)
from barloom.llm.batches import (
    binary_column,
    byte_view,
    group_slices,
    quote_identifier,
    iter_text_chunks,
)
from barloom.llm.tables import filter_by_keys, checkpoint_and_free_shuffles
from barloom.llm.words import ALPHANUMERIC_MAP, Words, normalize_unicode
from barloom.operators.columns import aggregate, with_columns
from barloom.session import broadcast_if_small

MATCH, MISMATCH, GAP = 2, -1, -1

# A seed is a three-word skip-gram with at most one word skipped between neighbours, so it still
# matches after edits that break every contiguous trigram.
SEED_WORDS = 3
SEED_OFFSETS = np.array(
    [(0, first, first + second) for first, second in product((1, 2), repeat=2)]
)

# Scripts written without spaces. Each of their characters is tokenized as a word.
UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
)

# Number of hash bits that index the bitmap filter of benchmark seeds. The bitmap is always 8 MB; a
# larger benchmark only lets more false positives through to the join.
FILTER_BITS = 26
ALIGNMENT_BATCH_WORDS = 1 << 15

MATCHES_TYPE = "array<struct<item_id bigint, score bigint, coverage double, start bigint, end bigint>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    sure_words: int = 13,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``contaminated`` and ``matches``, the ``benchmark`` items ``(item_id, text)`` in a text.

    Words are case-insensitive runs of letters and digits, or single characters of unspaced scripts.
    All benchmark seeds are counted in the corpus, and only each item's rare seeds are used as join
    keys. A passage with two of them close together is aligned with the item using Smith-Waterman:
    2 for a matching word, -1 for a substitution, insertion or deletion.

    An alignment is a match if its ``score`` reaches ``min_coverage`` of an exact copy's score, or
    the score of ``sure_words`` matching words. The threshold is at least four matching words, or
    the whole item if it is shorter. An item of one or two words could occur anywhere by chance, so
    it only matches a text with no other words. ``matches`` holds the best alignment per item,
    sorted by descending coverage, then by id; ``start`` and ``end`` are half-open word positions.

    Texts are never truncated. NULL or empty texts and items with a NULL id never match. Rows are
    keyed by both id and text, so rows with NULL or duplicate ids are checked like any
    other.
    """
    rule = MatchRule(min_coverage, sure_words)
    benchmark_df = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).dropna()
    benchmark_df = checkpoint_and_free_shuffles(
        benchmark_df.distinct().withColumn("item", F.xxhash64("text"))
    )
    items = benchmark_df.select("item", "text").distinct()
    texts = docs.select(_row_key().alias("row"), F.col("text").cast("string")).dropna()

    aligned = _align_passages(
        _extract_passages(texts, find_candidate_spans(texts, items, rule)), items, rule
    )
    best_expr = "min_by(struct(score, coverage, start, end), struct(-score, start))"
    best_per_item = aggregate(aligned, ["row", "item"], {"best": best_expr}).join(
        benchmark_df.drop("text"), "item"
    )
    match_expr = (
        "struct(item_id, best.score, best.coverage, best.start, best.end) AS match"
    )
    sorted_expr = (
        f"sort_array(collect_list(struct(-best.coverage, {match_expr}))).match"
    )
    matches_df = checkpoint_and_free_shuffles(
        aggregate(
            best_per_item,
            ["row"],
            {"matches": f"CAST({sorted_expr} AS {MATCHES_TYPE})"},
        )
    )
    matches_df = broadcast_if_small(
        matches_df, matches_df.select(F.explode("matches")).count()
    )

    # Name the join key after a column that is overwritten anyway to avoid a name collision.
    keep_cols = [
        F.col(quote_identifier(name))
        for name in (docs.columns if keep is None else keep)
    ]
    flagged_df = docs.withColumn("contaminated", _row_key()).drop("matches")
    flagged_df = flagged_df.join(
        matches_df.toDF("contaminated", "matches"), "contaminated", "left"
    )
    flagged_df = flagged_df.withColumn("contaminated", F.col("matches").isNotNull())
    passthrough_cols = (
        flagged_df.select(keep_cols).drop("contaminated", "matches").columns
    )
    matches = F.coalesce("matches", F.array()).alias("matches")
    return flagged_df.select(
        *map(quote_identifier, passthrough_cols), "contaminated", matches
    )


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for accepting an alignment, which also determine the seeds that can be pruned."""

    min_coverage: float = 0.5
    sure_words: int = 13

    def least_score(self, length: int) -> float:
        """Return the minimum alignment score required for an item of ``length`` words."""
        required_words = min(self.min_coverage * length, self.sure_words)
        return MATCH * max(required_words, min(length, SEED_WORDS + 1))

    def rare_seeds(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Prune each item's ``seeds``, which must be sorted most frequent first, and yield the rest.

        A seed is pruned if its words, plus those of the seeds already pruned, would still score at
        least two matching words below the threshold. This keeps stock phrases and stop words out of
        the join, while a matching passage retains two seeds however often it is duplicated.
        """
        for batch in batches:
            seeds, keep_mask = batch["seeds"].flatten(), []
            positions = (
                seeds.field("at").to_numpy()[:, None]
                + SEED_OFFSETS[seeds.field("spacing")]
            )
            positions_by_item = np.split(
                positions, batch["seeds"].value_lengths().to_numpy().cumsum()
            )
            for length, item_positions in zip(
                batch["length"].to_pylist(), positions_by_item
            ):
                keep_mask.extend(self._is_needed(item_positions, length))
            items = batch.select(["item", "length"]).take(
                batch["seeds"].value_parent_indices()
            )
            columns = [*items.columns, seeds.field("seed"), seeds.field("at")]
            yield pa.record_batch(columns, ["item", "length", "seed", "at"]).filter(
                keep_mask
            )

    def alignments(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Align passage ``words`` with item ``text``, yielding alignments that meet the threshold."""
        for batch in batches:
            data, offsets = byte_view(batch["words"])
            words = data.view(np.uint64)
            sizes = np.diff(offsets) // 8
            # Pad and align passages of the same item and similar length as one batch.
            group_starts = run_start_mask(batch["item"].to_numpy()) | run_start_mask(
                np.frexp(sizes)[1]
            )
            for group in group_slices(group_starts.cumsum()):
                item = _words(batch["text"][group][:1]).hashes()
                for chunk_slice in chunk_slices(sizes[group], ALIGNMENT_BATCH_WORDS):
                    rows = np.arange(group.start, group.stop)[chunk_slice]
                    padded = np.zeros((len(rows), sizes[rows].max()), np.uint64)
                    indices = run_ids(sizes[rows]), concat_ranges(0, sizes[rows])
                    padded[indices] = words[
                        concat_ranges(offsets[rows] // 8, sizes[rows])
                    ]
                    score, start, end = smith_waterman(item, padded)
                    columns = {"score": score, "coverage": score / (MATCH * len(item))}
                    columns |= {
                        "start": start,
                        "end": end,
                        "passage": batch["passage"].take(rows),
                    }
                    yield pa.record_batch(columns).filter(
                        score >= self.least_score(len(item))
                    )

    def _is_needed(self, seed_positions: np.ndarray, length: int) -> Iterator[bool]:
        max_score = self.least_score(length) - 2 * MATCH
        radius = 8 * self.sure_words
        word_scores = np.full(length + SEED_WORDS, MISMATCH)
        for positions in seed_positions:
            previous, word_scores[positions] = word_scores[positions], MATCH
            window = word_scores[max(positions[0] - radius, 0) : positions[0] + radius]
            prefix_sums = np.cumulative_sum(window, include_initial=True)
            if is_needed := bool(
                (prefix_sums - np.minimum.accumulate(prefix_sums)).max() > max_score
            ):
                word_scores[positions] = previous
            yield is_needed


def find_candidate_spans(
    texts: DataFrame, items: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return the word spans, ``low`` to ``high``, of each ``row`` to align with an ``item``.

    A span contains two rare seeds within two item lengths, or the only seed of a short item. It
    extends one item length past the expected match on both sides to allow for insertions.
    """
    rare_seeds = _select_rare_seeds(texts, items, rule)
    hits = texts.mapInArrow(
        SeedScanner(_broadcast_seed_filter(rare_seeds)).places,
        _seed_positions_schema("row binary"),
    )
    joined = hits.select("row", "seed", "at").join(
        broadcast_if_small(rare_seeds, rare_seeds.count()), "seed"
    )
    window_exprs = {"stretch": "explode(array(at div length, at div length + 1))"}
    span_aggs = {
        "low": "greatest(min(at - last_at - length), 0)",
        "high": "max(at - first_at + 2 * length)",
        "enough": f"min(seed) < max(seed) OR max(length) <= {SEED_WORDS} OR any(repeated)",
    }
    spans = aggregate(
        with_columns(joined, window_exprs), ["row", "item", "stretch"], span_aggs
    )
    return spans.where("enough").select("row", "item", "low", "high")


def smith_waterman(item: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the best local alignment's score, start and end for a passage or each row of a batch.

    Only one row of the scoring matrix is kept in memory. Each cell packs its alignment's start into
    its low bits, and gaps along the row are computed with a running maximum.
    """
    columns = np.arange(passages.shape[-1] + 1)
    gaps = (GAP << 32) * columns
    row = columns + np.zeros((*passages.shape[:-1], 1), np.int64)
    best = row
    for word in item:
        diagonal = row[..., :-1] + np.where(
            passages == word, MATCH << 32, MISMATCH << 32
        )
        row = np.maximum(row + (GAP << 32), columns)
        np.maximum(row[..., 1:], diagonal, out=row[..., 1:])
        row = np.maximum.accumulate(row - gaps, axis=-1) + gaps
        best = np.maximum(best, row)
    end = (best >> 32).argmax(axis=-1)
    return (
        *np.divmod(np.take_along_axis(best, end[..., None], -1)[..., 0], 1 << 32),
        end,
    )


@dataclass(frozen=True)
class SeedScanner:
    """Extracts seeds from texts, keeping only those that pass ``seed_filter`` if it is set."""

    seed_filter: Broadcast | None = None

    def places(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each seed occurrence with its text's key (the first column) and word count."""
        for chunk in iter_text_chunks(batches):
            words = _words(chunk["text"])
            for spacing, (seeds, starts) in enumerate(self._scan(words)):
                text_idx = np.searchsorted(words.offsets, starts, side="right") - 1
                columns = {
                    "key": chunk.column(0).take(text_idx),
                    "length": words.counts[text_idx],
                }
                columns |= {"seed": seeds, "at": starts - words.offsets[text_idx]}
                yield pa.record_batch(
                    columns | {"spacing": np.full(len(seeds), spacing)}
                )

    def counts(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the occurrences of each seed per batch of texts."""
        for batch in batches:
            scans = (
                self._scan(_words(chunk["text"])) for chunk in iter_text_chunks([batch])
            )
            batch_seeds = np.concatenate([seeds for scan in scans for seeds, _ in scan])
            yield pa.record_batch(
                list(np.unique(batch_seeds, return_counts=True)), ["seed", "n"]
            )

    def _scan(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield seed hashes and start indices per spacing. A text shorter than a seed yields one."""
        counts, padding = words.counts, SEED_OFFSETS.max()
        padded = np.zeros(len(words.starts) + padding * (len(counts) + 1), np.uint64)
        positions = np.arange(len(words.starts)) + padding * run_ids(counts)
        padded[positions] = words.hashes()
        first = splitmix64(splitmix64(padded[:-padding]))
        second = splitmix64(padded)
        remaining_words = np.repeat(
            np.maximum(counts, SEED_WORDS), counts
        ) - concat_ranges(1, counts)
        for _, middle, last in SEED_OFFSETS:
            hashes = (
                first + second[middle:][: len(first)] + padded[last:][: len(first)]
            )[positions]
            keep_mask = remaining_words >= last
            if self.seed_filter is not None:
                slots = (hashes >> (64 - FILTER_BITS)).view(np.int64)
                keep_mask &= self.seed_filter.value[slots >> 6] >> (slots & 63) & 1 > 0
            yield hashes[keep_mask].view(np.int64), np.flatnonzero(keep_mask)


def _words(texts: pa.Array) -> Words:
    spaced = pc.replace_substring_regex(
        normalize_unicode(texts), UNSPACED_SCRIPT_PATTERN, r" \1 "
    )
    return Words.of(spaced, ALPHANUMERIC_MAP)


def _seed_positions_schema(key_field: str) -> str:
    return f"{key_field}, length bigint, seed bigint, at bigint, spacing bigint"


def _row_key() -> Column:
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.unhex(
        F.md5(F.concat_ws(":", doc_id, F.xxhash64(F.col("text").cast("string"))))
    )


def _select_rare_seeds(
    texts: DataFrame, items: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return each item's rare seeds with their first and last positions in the item.

    Seeds are ranked by join cardinality: corpus occurrences times benchmark occurrences.
    """
    seeds = checkpoint_and_free_shuffles(
        items.mapInArrow(SeedScanner().places, _seed_positions_schema("item bigint"))
    )
    count_seeds = SeedScanner(_broadcast_seed_filter(seeds)).counts
    corpus_counts = texts.select("text").mapInArrow(
        count_seeds, "seed bigint, n bigint"
    )
    combined = corpus_counts.unionByName(
        seeds.select("seed", "item"), allowMissingColumns=True
    )
    join_costs = checkpoint_and_free_shuffles(
        aggregate(combined, ["seed"], {"cost": "sum(n) * count(item)"}).where(
            "cost > 0"
        )
    )
    seed_aggs = {
        "seeds": "sort_array(collect_list(struct(cost, at, spacing, seed)), false)"
    }
    seeds_by_item = aggregate(
        seeds.join(join_costs, "seed"), ["item", "length"], seed_aggs
    )
    rare_seeds = seeds_by_item.mapInArrow(rule.rare_seeds, seeds.drop("spacing").schema)
    position_aggs = {
        "first_at": "min(at)",
        "last_at": "max(at)",
        "repeated": "min(at) < max(at)",
    }
    return checkpoint_and_free_shuffles(
        aggregate(rare_seeds, ["item", "length", "seed"], position_aggs)
    )


def _broadcast_seed_filter(seeds: DataFrame) -> Broadcast:
    slots = seeds.select(F.shiftrightunsigned("seed", 64 - FILTER_BITS).alias("slot"))
    lanes = slots.groupBy(F.shiftright("slot", 6).alias("lane"))
    lanes = lanes.agg(F.expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits")).toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bitmap[lanes["lane"].to_numpy()] = lanes["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bitmap)


def _extract_passages(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Merge overlapping spans and extract their hashed ``words``, keyed by a ``passage`` hash."""

    def extract_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = _words(chunk["text"])
            text_idx = chunk["near"].value_parent_indices().to_numpy()
            item, low, high = (
                field.to_numpy() for field in chunk["near"].flatten().flatten()
            )
            group_starts = run_start_mask(text_idx) | run_start_mask(item)
            group_offsets = group_starts.cumsum() - 1 << 32
            low, high = merge_spans(
                group_offsets + low,
                group_offsets + np.minimum(high, words.counts[text_idx]),
            )
            span_idx, low, sizes = (
                np.flatnonzero(group_starts)[low >> 32],
                low & 0xFFFFFFFF,
                high - low,
            )
            hashes = words.hashes()
            starts = words.offsets[text_idx[span_idx]] + low
            for chunk_slice in chunk_slices(sizes, ALIGNMENT_BATCH_WORDS):
                hash_bytes = hashes[
                    concat_ranges(starts[chunk_slice], sizes[chunk_slice])
                ].view(np.uint8)
                columns = {
                    "row": chunk["row"].take(text_idx[span_idx[chunk_slice]]),
                    "item": item[span_idx[chunk_slice]],
                }
                columns |= {
                    "low": low[chunk_slice],
                    "words": binary_column(hash_bytes, 8 * sizes[chunk_slice]),
                }
                yield pa.record_batch(columns)

    span_aggs = {"near": "sort_array(collect_set(struct(item, low, high)))"}
    spans_by_text = checkpoint_and_free_shuffles(aggregate(spans, ["row"], span_aggs))
    candidates = filter_by_keys(texts, spans_by_text, "row").join(spans_by_text, "row")
    passages = candidates.mapInArrow(
        extract_spans, "row binary, item bigint, low bigint, words binary"
    )
    return checkpoint_and_free_shuffles(
        passages.withColumn("passage", F.xxhash64("item", "words"))
    )


def _align_passages(
    passages: DataFrame, items: DataFrame, rule: MatchRule
) -> DataFrame:
    """Align each distinct passage once and return the matches with positions in the full text."""
    distinct_df = (
        passages.select("passage", "item", "words").distinct().join(items, "item")
    )
    schema = "score bigint, coverage double, start bigint, end bigint, passage bigint"
    sorted_df = distinct_df.sortWithinPartitions("item", F.length("words"))
    alignments = broadcast_if_small(sorted_df.mapInArrow(rule.alignments, schema))
    joined = passages.drop("words").join(alignments, "passage")
    return with_columns(joined, {"start": "low + start", "end": "low + `end`"})
