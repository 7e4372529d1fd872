"""Data selection via importance resampling, or DSIR (Xie, Santurkar, Ma and Liang, 2023).

The corpus and a target set are modelled as distributions over hashed word n-grams. A document's
weight is its log-likelihood ratio under the two. Taking the top-k weights after adding Gumbel noise
samples without replacement, in proportion to the likelihood ratio.
"""

import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import sizes_to_offsets, run_sums
from barloom.llm.batches import add_computed_columns, quote_identifier, iter_text_chunks
from barloom.operators.blocks import number_rows
from barloom.operators.columns import aggregate
from barloom.session import broadcast_if_small, save_state

# All ASCII characters except digits and lowercase letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Logarithms are stored as fixed-point integers (thousandths), so their sums are order-independent.
UNITS_PER_NAT = 1000

MAX_BUCKETS = 1 << 22


@dataclass(frozen=True)
class HashedNgrams:
    """Space-joined n-grams of one to ``longest`` words, hashed into ``buckets`` with CRC-32.

    Texts are tokenized by lowercasing A-Z and splitting on ``SEPARATORS``.
    """

    longest: int = 3
    buckets: int = 10_000

    def __post_init__(self):
        if self.longest < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"n-grams need at least one word and 1 to {MAX_BUCKETS} buckets"
            )

    def of(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each n, yield the distinct n-grams' buckets, all n-grams' indices and per-text counts.

        An n-gram is encoded as the pair of its prefix's index and its last word's index. Only
        distinct pairs are hashed, by extending the prefix's checksum, so no n-gram string is built.
        """
        token_lists = pc.split_pattern_regex(
            pc.ascii_lower(texts).cast(pa.binary()), SEPARATORS
        )
        tokens = pc.list_flatten(token_lists)
        is_word = pc.not_equal(tokens, b"")
        words = pc.dictionary_encode(tokens.filter(is_word))
        text_idx = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        vocabulary = words.dictionary.to_pylist()
        word_indices = words.indices.to_numpy()
        checksums = np.array([zlib.crc32(word) for word in vocabulary], np.uint32)
        suffixes = Crc32Suffixes([b" " + word for word in vocabulary])

        indices = word_indices
        ends = np.arange(len(word_indices))
        is_last = np.diff(text_idx, append=-1) != 0
        for n in range(1, self.longest + 1):
            if n > 1:
                has_next = ~is_last[ends]
                ends = ends[has_next] + 1
                pairs = indices[has_next].astype(np.int64) << 32 | word_indices[ends]
                encoded = pc.dictionary_encode(pairs)
                distinct = encoded.dictionary.to_numpy()
                indices = encoded.indices.to_numpy()
                checksums = suffixes.after(
                    checksums[distinct >> 32], distinct & 0xFFFFFFFF
                )
            yield checksums % self.buckets, indices, np.bincount(
                text_idx[ends], None, len(texts)
            )

    def count(self, docs: DataFrame) -> np.ndarray:
        """Count features per bucket across all texts. Each task emits at most one row per bucket."""

        def count_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.buckets, np.int64)
            for chunk in iter_text_chunks(batches):
                for buckets, indices, _ in self.of(chunk["text"]):
                    counts += np.bincount(buckets[indices], None, self.buckets)
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch({"bucket": nonzero, "n": counts[nonzero]})

        texts = docs.select(F.col("text").cast("string")).dropna()
        partial_counts = texts.mapInArrow(count_partition, "bucket bigint, n bigint")
        totals = aggregate(partial_counts, ["bucket"], {"n": "sum(n)"}).toArrow()
        counts = np.zeros(self.buckets, np.int64)
        counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
        return counts


class Crc32Suffixes:
    """Lookup tables for vectorized updates of CRC-32 checksums with byte-string suffixes.

    Appending n bytes applies a linear map that depends only on n, then XORs in the checksum of
    those bytes. Each distinct suffix length gets one table for each of a checksum's four bytes.
    """

    def __init__(self, suffixes: Sequence[bytes]):
        self.checksums = np.array(
            [zlib.crc32(suffix) for suffix in suffixes], np.uint32
        )
        lengths, self.table_no = np.unique(
            [len(suffix) for suffix in suffixes], return_inverse=True
        )
        basis_images = [
            zlib.crc32(zeros, 1 << bit) ^ zlib.crc32(zeros)
            for zeros in map(bytes, lengths.tolist())
            for bit in range(32)
        ]
        self.tables = np.zeros((len(lengths), 4, 1), np.uint32)
        for image in (
            np.array(basis_images, np.uint32).reshape(-1, 4, 8, 1).transpose(2, 0, 1, 3)
        ):
            self.tables = np.concatenate([self.tables, self.tables ^ image], axis=2)

    def after(self, checksums: np.ndarray, suffix_indices: np.ndarray) -> np.ndarray:
        """Return each checksum updated with the suffix at the corresponding index."""
        table_idx = self.table_no[suffix_indices]
        updated = self.checksums[suffix_indices]
        for byte_idx in range(4):
            updated ^= self.tables[
                table_idx, byte_idx, checksums >> 8 * byte_idx & 0xFF
            ]
        return updated


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    percent: float = 5,
    min_words: int = 20,
    features: HashedNgrams = HashedNgrams(),
    seed: int = 42,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Sample ``percent`` of the documents with at least ``min_words``, weighted towards ``target``.

    Each bucket gets the log ratio of its relative frequencies in all ``target`` texts and in all
    documents, with add-one smoothing. Adds ``n_words``, ``n_features`` and:

    - ``weight``: the sum of the log ratios of a text's features, each floored to thousandths;
    - ``score``: the weight plus deterministic Gumbel noise derived from ``seed`` and ``doc_id``;
    - ``rank``: 1-based rank by descending score, then by id, for sampled rows; NULL otherwise.

    Texts are never truncated. A NULL or empty text has no features and weight 0, and an empty
    target is treated as uniform. Rows are not deduplicated for counting or sampling, so duplicates
    get consecutive ranks. Rows with a NULL id share the same noise and sort last on ties.
    """
    if not 0 <= percent <= 100:
        raise ValueError("the percentage runs from 0 to 100")
    log_ratios = docs.sparkSession.sparkContext.broadcast(
        bucket_log_ratios(features.count(docs), features.count(target))
    )

    def compute_weights(texts: pa.Array) -> dict:
        ngram_counts, weight = [], 0
        for buckets, indices, counts in features.of(texts):
            ngram_weights = pc.take(
                pc.take(log_ratios.value, buckets), indices
            ).to_numpy()
            weight = weight + run_sums(ngram_weights, sizes_to_offsets(counts))
            ngram_counts.append(counts)
        return {
            "n_words": ngram_counts[0],
            "n_features": sum(ngram_counts),
            "weight": weight,
        }

    keep = None if keep is None else list(dict.fromkeys(["doc_id", *keep]))
    weighted = add_computed_columns(
        docs, "n_words bigint, n_features bigint, weight bigint", compute_weights, keep
    )
    # Store a temporary row id in ``rank``, which is overwritten anyway, to avoid a name collision.
    new_cols = {
        "score": F.col("weight") + _gumbel_noise(seed),
        "rank": F.monotonically_increasing_id(),
    }
    scored = save_state(weighted.withColumns(new_cols))
    eligible = scored.where(F.col("n_words") >= min_words)
    sample_size = int(percent * eligible.count() // 100)
    sampled = broadcast_if_small(
        _rank_by_score(eligible).where(f"rank <= {sample_size}"), sample_size
    )
    join_condition = F.expr("docs.rank = drawn.row")
    joined = scored.alias("docs").join(sampled.alias("drawn"), join_condition, "left")
    passthrough_cols = (
        f"docs.{quote_identifier(name)}" for name in scored.drop("rank").columns
    )
    return joined.select(*passthrough_cols, "drawn.rank")


def bucket_log_ratios(
    source_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Compute each bucket's smoothed target-to-source log ratio, in fixed-point units."""
    numerator = (target_counts + 1.0) * (source_counts.sum() + len(source_counts))
    denominator = (source_counts + 1.0) * (target_counts.sum() + len(target_counts))
    return np.floor(UNITS_PER_NAT * np.log(numerator / denominator)).astype(np.int64)


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return F.floor(-UNITS_PER_NAT * F.log(-F.log(uniform)))


def _rank_by_score(scored: DataFrame) -> DataFrame:
    """Compute each ``row``'s ``rank``, sorting score ranges separately so no task gets all rows."""
    sort_keys = {
        "descent": "-score",
        "nameless": "doc_id IS NULL",
        "doc_id": "doc_id",
        "row": "rank",
    }
    keys_df = scored.selectExpr(
        "0 AS draw", *(f"{sql} AS {name}" for name, sql in sort_keys.items())
    )
    return number_rows(keys_df, ["draw"], list(sort_keys)).selectExpr(
        "row", "row_no + 1 AS rank"
    )
