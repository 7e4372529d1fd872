"""Remove near-duplicate lines using an exact set-similarity join.

The join is PPJoin (Xiao, Wang, Lin and Yu, 2008). With each line's tokens sorted by ascending
frequency, two similar lines must share a prefix token, so only prefix tokens are indexed and
shuffled. One earlier match is enough to drop a line, which avoids enumerating all pairs in a large
cluster of near-duplicates.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import (
    iter_index_pairs,
    sizes_to_offsets,
    run_ids,
    concat_ranges,
    run_start_mask,
    splitmix64,
    sorted_distinct,
)
from barloom.llm.batches import (
    add_computed_columns,
    list_column,
    map_groups,
    pack_rows,
    iter_text_chunks,
    unpack_rows,
)
from barloom.llm.tables import (
    deduplicate_by_id,
    filter_by_keys,
    checkpoint_and_free_shuffles,
)
from barloom.llm.words import LOWERCASE_MAP, WORD_PATTERN, Words, hash_sets
from barloom.operators.columns import aggregate, union_all, with_columns
from barloom.session import broadcast_if_small, save_state

# Maximum number of tokens ranked by frequency; the rest are treated as equally rare.
# Any consistent token order gives the same result.
RANKED_TOKENS = 1 << 20
COUNT_BATCH_SIZE = 1 << 22

# Lines are bucketed into bands by set size. Each band doubles the size limit and the bitmap width.
BAND_LIMITS = 160 << np.arange(5)
FIRST_BAND_LANES = 2

# Sample one in this many lines to detect skewed tokens. This only affects partitioning.
LOAD_SAMPLE_FACTOR = 32

# Skewed tokens are split into composite keys of up to this many shared tokens. Keys that are still
# skewed fall back to a block nested-loop join.
SHARED_TOKENS = 8

LINE_KEY = ["doc_id", "line_no"]
SIGNATURES_SCHEMA = (
    "doc_id bigint, line_no int, digest_a bigint, digest_b bigint, band int, size int,"
    " bitmap binary, prefix array<bigint>"
)
POSTING_COLUMNS = (*LINE_KEY, "size", "bitmap", "token", "place", "reach", "asks")

# Row count after replicating a token's postings to pair every probe block with every index block.
REPLICATED_ROWS_EXPR = "sum(IF(asks, blocks, turns))"

CANDIDATES_SCHEMA = "doc_id bigint, line_no int, earlier_doc bigint, earlier_line int"


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, block_rows: int = 2048
) -> DataFrame:
    """Remove lines from each ``text`` that are similar to any earlier line in the input.

    Lines are split on line feeds and ordered by ``doc_id``, then position. A line's tokens are its
    distinct words, with A-Z lowercased. Two lines are similar if the Jaccard similarity of their
    tokens is at least ``threshold``. The earlier line may itself be removed. Lines with no words
    are always kept. Adds ``n_lines`` (the original count) and ``removed_lines`` (0-based indices).

    Identical token sets are deduplicated to their first line before the join. Lines indexed under
    the same token are compared in blocks of about ``block_rows``, which does not affect the result.

    Texts and lines are never truncated. A NULL text stays NULL and has no lines. Rows with a NULL
    id are excluded from comparison. For duplicate ids, only the row whose text sorts last is used
    and returned.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    docs = deduplicate_by_id(docs)
    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).dropna()
    frequent_tokens = docs.sparkSession.sparkContext.broadcast(
        _most_frequent_tokens(texts)
    )
    prefix_join = PrefixJoin(
        Fraction(threshold).limit_denominator(10_000), frequent_tokens, block_rows
    )

    signatures = texts.mapInArrow(prefix_join.signatures, SIGNATURES_SCHEMA)
    first_line = F.min(F.struct(*LINE_KEY, "size", "bitmap", "prefix")).alias("first")
    distinct = checkpoint_and_free_shuffles(
        signatures.groupBy("digest_a", "digest_b", "band")
        .agg(first_line)
        .select("first.*")
    )
    retained = distinct.select(LINE_KEY).join(
        prefix_join.later_matches(distinct, texts), LINE_KEY, "left_anti"
    )
    retained = retained.groupBy("doc_id").agg(
        F.collect_set("line_no").alias("removed_lines")
    )
    return _rebuild_from_kept_lines(
        docs.drop("removed_lines", "n_lines").join(retained, "doc_id", "left")
    )


def _rebuild_from_kept_lines(docs: DataFrame) -> DataFrame:
    """Rebuild each text. On input, ``removed_lines`` temporarily holds the line numbers to keep.

    The lambdas avoid referencing outer arrays, which a pushed-down filter would recompute per line.
    """
    line_nos = F.sort_array(F.coalesce("removed_lines", F.array().cast("array<int>")))
    prev_line_nos = F.array_prepend(line_nos, -1)
    gaps = F.array_compact(
        F.zip_with(line_nos, prev_line_nos, lambda curr, prev: curr - prev - 1)
    )
    keep_masks = F.transform(
        gaps, lambda gap: F.array_append(F.array_repeat(F.lit(False), gap), True)
    )

    def mask_line(line: Column, is_kept: Column) -> Column:
        return F.when(is_kept | F.isnull("doc_id") | ~line.rlike(WORD_PATTERN), line)

    lines = docs.withColumn(
        "text", F.zip_with(F.split("text", "\n"), F.flatten(keep_masks), mask_line)
    )
    removed = F.array_compact(
        F.transform("text", lambda line, i: F.when(line.isNull(), i))
    )
    return lines.withColumns(
        {
            "text": F.array_join("text", "\n"),
            "removed_lines": F.coalesce(removed, F.array()),
            "n_lines": F.coalesce(F.array_size("text"), F.lit(0)).cast("long"),
        }
    )


def _most_frequent_tokens(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted hashes and log-frequency buckets for up to ``RANKED_TOKENS`` top tokens."""
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "token bigint, n bigint"
    )
    counts = (
        partial_counts.repartition("token").groupBy("token").agg(F.sum("n").alias("n"))
    )
    counts = checkpoint_and_free_shuffles(
        counts.where("n > 1").selectExpr("token", "int(4 * log2(n)) AS grade")
    )
    bucket_sizes = dict(counts.groupBy("grade").count().collect())
    top_buckets = (
        b
        for b in bucket_sizes
        if sum(n for other, n in bucket_sizes.items() if other >= b) <= RANKED_TOKENS
    )
    table = (
        counts.where(F.col("grade").isin(list(top_buckets))).toArrow().sort_by("token")
    )
    tokens = np.append(table["token"].to_numpy(), np.iinfo(np.int64).max)
    return tokens, np.append(table["grade"].to_numpy(), 0).astype(np.uint8)


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_hashes(hash_arrays: list[np.ndarray]) -> pa.RecordBatch:
        tokens, counts = np.unique(
            np.concatenate(hash_arrays).view(np.int64), return_counts=True
        )
        return pa.record_batch({"token": tokens, "n": counts})

    buffer = []
    for chunk in iter_text_chunks(batches):
        buffer.append(Words.of(chunk["text"], LOWERCASE_MAP).hashes())
        if sum(map(len, buffer)) >= COUNT_BATCH_SIZE:
            yield count_hashes(buffer)
            buffer = []
    if buffer:
        yield count_hashes(buffer)


@dataclass(frozen=True)
class PrefixJoin:
    """Prefix-filtered similarity join for a fixed threshold and token order."""

    threshold: Fraction
    commonest: Broadcast
    block_rows: int

    def later_matches(self, lines: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the lines that match an earlier line, given the signatures of all distinct lines.

        The first pass verifies each line against the best candidate in its own blocks, which
        resolves nearly all lines. An unmatched line that has more candidates, or whose token is
        skewed across blocks, is then compared with every size-compatible line under those tokens.
        """
        skewed_tokens = broadcast_if_small(self._crowded_tokens(lines))

        def build_salted_postings(df: DataFrame) -> DataFrame:
            with_blocks = (
                self._postings(df)
                .join(skewed_tokens, "token", "left")
                .fillna({"blocks": 1})
            )
            return with_blocks.withColumn(
                "block", F.pmod(F.xxhash64("token", *LINE_KEY), "blocks")
            )

        postings = build_salted_postings(lines)
        nearest = self._candidates(
            postings, F.xxhash64("token", "block"), F.lit(True), True
        )
        has_more = (
            F.min(_earlier_line_struct()) != F.max(_earlier_line_struct())
        ).alias("has_more")
        nearest = checkpoint_and_free_shuffles(
            nearest.groupBy(LINE_KEY).agg(
                F.min(_earlier_line_struct()).alias("of"), has_more
            )
        )
        matched = checkpoint_and_free_shuffles(self._verified(nearest, texts))

        partly_checked = union_all(
            [postings.where("blocks > 1").select(LINE_KEY), nearest.where("has_more")]
        )
        unresolved = partly_checked.groupBy(LINE_KEY).agg(
            F.max("has_more").alias("has_more")
        )
        unresolved = checkpoint_and_free_shuffles(
            unresolved.join(matched, LINE_KEY, "left_anti")
        )
        if not (n_unresolved := unresolved.count()):
            return matched
        probes = build_salted_postings(
            lines.join(broadcast_if_small(unresolved, n_unresolved), LINE_KEY)
        )
        probes = checkpoint_and_free_shuffles(
            probes.where("has_more OR blocks > 1").drop("has_more")
        )
        candidates = checkpoint_and_free_shuffles(
            self._all_candidates(probes, postings, texts)
        )
        return matched.unionByName(
            checkpoint_and_free_shuffles(self._verified(candidates, texts))
        )

    def _postings(self, lines: DataFrame) -> DataFrame:
        """Return one row per line and prefix ``token``, with the maximum match size in ``reach``.

        If a prefix token is the first that two lines share, the remaining tokens bound their
        overlap, and therefore the size of a matching set. This is the positional filter; at
        position 0 it reduces to the length filter.
        """
        exploded = lines.select("*", F.posexplode("prefix").alias("place", "token"))
        return exploded.withColumn("reach", self._reach(shared=1)).drop("prefix")

    def _reach(self, shared: int) -> Column:
        """Return the maximum match size, given ``shared`` common tokens ending at ``place``."""
        num, denom = self.threshold.as_integer_ratio()
        return F.expr(
            f"({shared - 1} + size - place) * {num + denom}L div {num} - size"
        )

    def _crowded_tokens(self, lines: DataFrame) -> DataFrame:
        sample_factor = max(
            min(LOAD_SAMPLE_FACTOR, self.block_rows // LOAD_SAMPLE_FACTOR), 1
        )
        sample = self._postings(
            lines.where(F.pmod(F.xxhash64(*LINE_KEY), F.lit(sample_factor)) == 0)
        )
        n_blocks = F.ceil(F.count("*") * sample_factor / self.block_rows).alias(
            "blocks"
        )
        return sample.groupBy("token").agg(n_blocks).where("blocks > 1")

    def _all_candidates(
        self, probes: DataFrame, postings: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Pair each probe line with every line that passes the filters under one of its tokens.

        When both sides span multiple blocks, they are repartitioned by subsequent tokens for as
        long as that lowers the cost. This avoids comparing lines that only share a template.
        """
        probe_tokens = broadcast_if_small(probes.select("token").distinct())
        sides = (probes, True), (
            postings.join(probe_tokens, "token", "left_semi"),
            False,
        )
        current = union_all(
            df.withColumn("asks", F.lit(is_probe)).select(*POSTING_COLUMNS)
            for df, is_probe in sides
        )
        finalized = []
        current = self._facing(current.withColumn("parent", F.col("token")))
        for shared in range(2, SHARED_TOKENS + 1):
            skewed = current.where("turns > 1 AND blocks > 1")
            split_condition = f"sum({self._last_place(shared)} - place) < {REPLICATED_ROWS_EXPR} AND every(place < size)"
            candidate_keys = aggregate(
                skewed,
                ["token"],
                {"before": REPLICATED_ROWS_EXPR, "may_pay": split_condition},
            )
            candidate_keys = checkpoint_and_free_shuffles(
                candidate_keys.where("may_pay").drop("may_pay")
            )
            if not (n_keys := candidate_keys.count()):
                break
            candidate_keys = broadcast_if_small(candidate_keys, n_keys)
            refined = self._facing(
                self._by_next_token(skewed.join(candidate_keys, "token"), texts, shared)
            )
            split_costs = aggregate(
                refined, ["parent"], {"after": REPLICATED_ROWS_EXPR}
            ).toDF("token", "after")
            split_keys = candidate_keys.join(split_costs, "token", "left").where(
                "nvl(after, 0) < before"
            )
            split_keys = broadcast_if_small(split_keys.select("token"))
            finalized.append(current.join(split_keys, "token", "left_anti"))
            current = refined.join(split_keys.toDF("parent"), "parent", "left_semi")

        salted = union_all([*finalized, current])
        for salt_col, side in (("turn", "asks"), ("block", "NOT asks")):
            own_salt = f"array(pmod(xxhash64(doc_id, line_no), {salt_col}s))"
            salts = f"IF({side}, {own_salt}, sequence(0, {salt_col}s - 1))"
            salted = salted.selectExpr("*", f"explode({salts}) AS {salt_col}")
        pairs = self._candidates(
            salted, F.xxhash64("token", "block", "turn"), F.col("asks"), False
        )
        return pairs.select(*LINE_KEY, _earlier_line_struct().alias("of")).distinct()

    def _facing(self, postings: DataFrame) -> DataFrame:
        """Filter postings by the other side's size bounds; add per-token ``turns`` and ``blocks``.

        Two postings that both require a smaller set cannot match each other. Such index postings
        therefore get a separate join key, which probes with the same restriction skip.
        """
        kind_cases = "CASE WHEN NOT asks THEN array(reach < size) WHEN reach < size THEN array(false)"
        exploded = postings.selectExpr(
            "*", f"explode({kind_cases} ELSE array(false, true) END) AS kind"
        )
        postings = save_state(
            exploded.withColumn("token", F.xxhash64("token", "kind")).drop("kind")
        )
        bounds = {"least_size": "min(size)", "most_reach": "max(reach)"}
        opposite_bounds = aggregate(
            postings.withColumn("asks", ~F.col("asks")), ["token", "asks"], bounds
        )
        eligible = postings.join(broadcast_if_small(opposite_bounds), ["token", "asks"])
        eligible = eligible.where("size <= most_reach AND least_size <= reach").drop(
            *bounds
        )
        sides = {"turns": "asks", "blocks": "NOT asks"}
        count_exprs = {
            name: f"ceil(count_if({side}) / {self.block_rows})"
            for name, side in sides.items()
        }
        block_counts = aggregate(eligible, ["token"], count_exprs).where(
            "turns > 0 AND blocks > 0"
        )
        return eligible.join(broadcast_if_small(block_counts), "token")

    def _by_next_token(
        self, postings: DataFrame, texts: DataFrame, shared: int
    ) -> DataFrame:
        """Extend each posting's join key with every token that could be the next shared token.

        The position just past a line's last token is a sentinel for no further shared tokens.
        """

        def compute_ordered_tokens(lines: pa.Array) -> dict:
            tokens, sizes = self._ordered_sets(lines)
            return {"tokens": list_column(tokens.view(np.int64), sizes)}

        token_sets = add_computed_columns(
            _join_line_texts(postings, texts),
            "tokens array<bigint>",
            compute_ordered_tokens,
            LINE_KEY,
        )
        next_positions = {
            "place": f"explode(sequence(place + 1, {self._last_place(shared)}))"
        }
        exploded = with_columns(
            postings.join(token_sets, LINE_KEY), {"parent": "token", **next_positions}
        )
        updates = {
            "token": "xxhash64(token, get(tokens, place))",
            "reach": self._reach(shared),
        }
        return with_columns(exploded, updates).select(*POSTING_COLUMNS, "parent")

    def _last_place(self, shared: int) -> str:
        """Return SQL for the last possible position of a line's ``shared``-th common token."""
        num, denom = self.threshold.as_integer_ratio()
        return f"int(least({shared - 1} + size * {denom - num}L div {denom}, size))"

    def _candidates(
        self,
        postings: DataFrame,
        group_key: Column,
        is_probe: Column,
        nearest_only: bool,
    ) -> DataFrame:
        columns = [
            *LINE_KEY,
            "size",
            "reach",
            "bitmap",
            group_key.alias("cell"),
            is_probe.alias("asks"),
        ]
        generate_pairs = partial(self._pair_up, nearest_only)
        return map_groups(
            postings.select(columns),
            "cell",
            generate_pairs,
            f"{CANDIDATES_SCHEMA}, apart bigint",
        )

    def _verified(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the lines whose candidate ``of`` passes an exact Jaccard check on the words."""
        pairs = candidates.select(*LINE_KEY, "of.earlier_doc", "of.earlier_line")
        line_keys = pairs.select(LINE_KEY).union(
            pairs.select("earlier_doc", "earlier_line")
        )
        lines = _join_line_texts(line_keys, texts)
        earlier = lines.toDF("earlier_doc", "earlier_line", "earlier_text")
        text_pairs = pairs.join(earlier, ["earlier_doc", "earlier_line"]).join(
            lines, LINE_KEY
        )
        return text_pairs.mapInArrow(self._similar, "doc_id bigint, line_no int")

    def _similar(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in iter_text_chunks(batches):
            n_pairs = len(pairs)
            words = Words.of(
                pa.concat_arrays([pairs["text"], pairs["earlier_text"]]), LOWERCASE_MAP
            )
            packed_keys = sorted_distinct(run_ids(words.counts) << 32 | words.ids()) % (
                n_pairs << 32
            )
            total_size, union_size = (
                np.bincount(keys >> 32, minlength=n_pairs)
                for keys in (packed_keys, sorted_distinct(packed_keys))
            )
            num, denom = self.threshold.as_integer_ratio()
            yield pairs.select(LINE_KEY).filter(
                (total_size - union_size) * denom >= union_size * num
            )

    def signatures(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the token set digest, size, parity bitmap and prefix of each line that has words.

        Pairs are compared in the smaller line's band, so a line near a boundary is emitted in both.
        """
        for chunk in iter_text_chunks(batches):
            lines = pc.split_pattern(chunk["text"], "\n")
            line_counts = lines.value_lengths().to_numpy()
            doc_ids = chunk["doc_id"].to_numpy().repeat(line_counts)
            line_nos = concat_ranges(0, line_counts)
            tokens, sizes = self._ordered_sets(lines.flatten())
            offsets = sizes_to_offsets(sizes)
            digests = hash_sets(tokens, sizes).view(np.int64)
            min_overlap = -(
                -sizes * self.threshold.numerator // self.threshold.denominator
            )
            min_band, max_band = np.searchsorted(BAND_LIMITS, [min_overlap, sizes])
            for band in range(max_band.max() + 1):
                rows = np.flatnonzero(
                    (sizes > 0) & (min_band <= band) & (band <= max_band)
                )
                band_tokens = tokens[concat_ranges(offsets[rows], sizes[rows])]
                prefix_lengths = sizes[rows] - min_overlap[rows] + 1
                prefix = tokens[
                    concat_ranges(offsets[rows], prefix_lengths)
                ] ^ np.uint64(band)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[rows],
                        "line_no": line_nos[rows].astype(np.int32),
                        "digest_a": digests[rows, 0],
                        "digest_b": digests[rows, 1],
                        "band": np.full(len(rows), band, np.int32),
                        "size": sizes[rows].astype(np.int32),
                        "bitmap": pack_rows(
                            _build_bitmaps(band_tokens, sizes[rows], band)
                        ),
                        "prefix": list_column(prefix.view(np.int64), prefix_lengths),
                    }
                )

    def _ordered_sets(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's distinct token hashes (rarest first, ties by hash) and set size."""
        words = Words.of(lines, LOWERCASE_MAP)
        encoded = pa.array(words.hashes().view(np.int64)).dictionary_encode()
        vocabulary, (top_tokens, buckets) = (
            encoded.dictionary.to_numpy(),
            self.commonest.value,
        )
        by_hash = np.argsort(vocabulary)
        indices = np.searchsorted(top_tokens, vocabulary[by_hash])
        vocab_buckets = buckets[indices] * (top_tokens[indices] == vocabulary[by_hash])
        by_frequency = by_hash[np.argsort(vocab_buckets, kind="stable")]
        rank = np.empty_like(by_frequency)
        rank[by_frequency] = np.arange(len(rank))
        packed_keys = sorted_distinct(
            run_ids(words.counts) << 32 | rank[encoded.indices.to_numpy()]
        )
        tokens = vocabulary[by_frequency][packed_keys & 0xFFFFFFFF].view(np.uint64)
        return tokens, np.bincount(packed_keys >> 32, minlength=len(lines))

    def _pair_up(self, nearest_only: bool, postings: pa.RecordBatch) -> pa.RecordBatch:
        """Pair each probe line with the earlier lines in its ``cell`` that pass all filters.

        With ``nearest_only``, keep the nearest two: one to verify, one to signal more candidates.
        """
        widths = pc.binary_length(postings["bitmap"])
        bands = (postings.filter(pc.equal(widths, width)) for width in widths.unique())
        return pa.concat_batches(
            [self._pair_up_band(nearest_only, band) for band in bands]
        )

    def _pair_up_band(
        self, nearest_only: bool, postings: pa.RecordBatch
    ) -> pa.RecordBatch:
        doc_ids = postings["doc_id"].to_numpy()
        line_nos = postings["line_no"].to_numpy()
        is_probe = postings["asks"].to_numpy(zero_copy_only=False)
        pair_chunks = [np.empty((3, 0), np.int64)]
        for left, right, distance in self._filtered_pairs(postings):
            same_doc = doc_ids[left] == doc_ids[right]
            left_is_later = (doc_ids[left] > doc_ids[right]) | same_doc & (
                line_nos[left] > line_nos[right]
            )
            later = np.where(left_is_later, left, right)
            earlier = np.where(left_is_later, right, left)
            is_candidate = is_probe[later] & ~(
                same_doc & (line_nos[left] == line_nos[right])
            )
            pairs = np.stack([later, earlier, distance])[:, is_candidate]
            if nearest_only:
                pairs = pairs[:, np.argsort(pairs[0] << 32 | pairs[2])]
                is_nearest = run_start_mask(pairs[0])
                pairs = pairs[:, is_nearest | np.roll(is_nearest, 1)]
            pair_chunks.append(pairs)
        later, earlier, distance = np.hstack(pair_chunks)
        return pa.record_batch(
            {
                "doc_id": doc_ids[later],
                "line_no": line_nos[later],
                "earlier_doc": doc_ids[earlier],
                "earlier_line": line_nos[earlier],
                "apart": distance,
            }
        )

    def _filtered_pairs(
        self, postings: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield row pairs that pass the length, positional and bitmap filters (no false negatives).

        The Hamming distance of two bitmaps is at most the size of their sets' symmetric difference.
        """
        num, denom = self.threshold.as_integer_ratio()
        size = postings["size"].to_numpy().astype(np.int64)
        group_key = run_start_mask(postings["cell"].to_numpy()).cumsum() << 32
        order = np.argsort(group_key + size, kind="stable")
        max_size = np.minimum(postings["reach"].to_numpy(), (1 << 32) - 1)[order]
        size = size[order]
        lanes = unpack_rows(postings["bitmap"], np.uint64).T[:, order].copy()
        for small, large in iter_index_pairs(
            np.searchsorted(group_key + size, group_key + max_size, "right")
        ):
            in_bounds = np.flatnonzero(size[small] <= max_size[large])
            small, large = small[in_bounds], large[in_bounds]
            distance = np.zeros(len(small), np.int64)
            for lane in lanes:
                distance += np.bitwise_count(lane[small] ^ lane[large])
            is_candidate = distance * (num + denom) <= (size[small] + size[large]) * (
                denom - num
            )
            yield order[small[is_candidate]], order[large[is_candidate]], distance[
                is_candidate
            ]


def _join_line_texts(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the ``text`` for each line key in ``wanted``."""
    wanted = checkpoint_and_free_shuffles(
        wanted.groupBy("doc_id").agg(F.collect_set("line_no").alias("numbers"))
    )
    docs = filter_by_keys(texts, wanted, "doc_id").join(wanted, "doc_id")
    docs = docs.select("doc_id", "numbers", F.split("text", "\n").alias("lines"))
    lines = docs.select("doc_id", "lines", F.explode("numbers").alias("line_no"))
    return checkpoint_and_free_shuffles(
        lines.select(*LINE_KEY, F.get("lines", "line_no").alias("text"))
    )


def _earlier_line_struct() -> Column:
    return F.struct("apart", "earlier_doc", "earlier_line")


def _build_bitmaps(tokens: np.ndarray, sizes: np.ndarray, band: int) -> np.ndarray:
    """Build a parity bitmap per set: a row of 64-bit lanes in which each token toggles one bit."""
    n_lanes = FIRST_BAND_LANES << band
    hashes = splitmix64(tokens)
    bit_masks = np.uint64(1) << (hashes >> 58)
    lane_ids = hashes % n_lanes
    offsets = sizes_to_offsets(sizes)[:-1]
    lanes = [
        np.bitwise_xor.reduceat(bit_masks * (lane_ids == lane), offsets)
        for lane in range(n_lanes)
    ]
    return np.stack(lanes, axis=1)
