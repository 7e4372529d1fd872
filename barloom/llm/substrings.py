"""Remove substrings that also occur in an earlier document, using a sparse suffix array.

Sorting all suffixes would shuffle fifty times the corpus size. Instead, each window of ``length``
bytes selects an *anchor* position (a minimizer) from its content alone, so identical windows select
the same anchor and adjacent windows usually share one. Only the suffixes at anchors are sorted,
about one in eighteen. Each also stores the preceding bytes that its windows cover, so every window
in the corpus is still compared byte for byte.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import concat_ranges, run_start_mask, merge_spans
from barloom.llm.batches import (
    SPANS_TYPE,
    add_computed_columns,
    byte_view,
    group_slices,
    pack_rows,
    span_column,
    iter_text_chunks,
    unpack_rows,
)
from barloom.llm.tables import deduplicate_by_id, checkpoint_and_free_shuffles
from barloom.llm.words import sliding_uint64

MAX_LENGTH = 255
LEAD_BYTES = 16
PIECE_BYTES = 1 << 17
SAMPLES_PER_BUCKET = 256
MAX_BUCKETS = 1 << 20

REPEATS_SCHEMA = "doc_id bigint, start bigint, end bigint, window binary"
DEDUPLICATED_TEXTS_SCHEMA = (
    f"text string, kept_bytes binary, n_bytes bigint, removed_spans {SPANS_TYPE}"
)


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 50,
    bucket_rows: int = 300_000,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Remove every window of ``length`` bytes that also occurs under a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes. Matching uses the original input, and repeats within a single
    document are kept. Suffixes are range-partitioned by sampled splitters into buckets of about
    ``bucket_rows``, which bounds task memory; a substring that spans several buckets is resolved
    across their boundaries. Adds:

    - ``removed_spans``: the maximal removed spans, as half-open byte ranges;
    - ``kept_bytes``: the remaining bytes, and ``n_bytes``: the original length;
    - ``text``, replaced by the remaining text, without any partially removed characters.

    Texts are never truncated, and NULL is treated as empty. Rows with a NULL id are excluded from
    matching. Among rows with the same id, only the one whose text sorts last is used and returned.
    """
    if not 1 <= length <= MAX_LENGTH:
        raise ValueError(f"length must be from 1 to {MAX_LENGTH}")
    docs = deduplicate_by_id(docs)
    layout = SuffixLayout(length)
    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).dropna()
    splitters = docs.sparkSession.sparkContext.broadcast(
        _sample_range_bounds(texts, layout, bucket_rows)
    )
    sorter = SuffixSorter(layout, splitters, bucket_rows)
    blocks = texts.mapInArrow(
        sorter.deal, "bucket int, rows int, size int, block binary"
    )
    buckets = blocks.repartitionById(len(splitters.value) + 1, "bucket")
    repeats = checkpoint_and_free_shuffles(
        buckets.mapInArrow(sorter.compare, REPEATS_SCHEMA)
    )

    unresolved = repeats.where("window IS NOT NULL")
    first_docs = checkpoint_and_free_shuffles(
        unresolved.groupBy("window").agg(F.min("doc_id").alias("first_holder"))
    )
    boundary_repeats = unresolved.join(first_docs, "window").where(
        "doc_id > first_holder"
    )
    removed = repeats.where("window IS NULL").unionByName(
        boundary_repeats.drop("first_holder")
    )
    packed_span = F.shiftleft("start", 32) + F.col("end")
    spans_by_doc = removed.repartition("doc_id").groupBy("doc_id")
    spans_by_doc = spans_by_doc.agg(F.collect_list(packed_span).alias("removed_spans"))
    with_spans = docs.drop("removed_spans").join(spans_by_doc, "doc_id", "left")
    keep_columns = docs.columns if keep is None else keep
    return add_computed_columns(
        with_spans,
        DEDUPLICATED_TEXTS_SCHEMA,
        _cut,
        keep_columns,
        using=["removed_spans"],
    )


def multikey_quicksort(
    strings: np.ndarray, groups: np.ndarray | None = None
) -> np.ndarray:
    """Rank each row of a byte matrix by the number of rows that sort before it.

    Rows are ordered by ``groups`` first, if given. Each partition is split three ways on one
    eight-byte token of a random pivot, and only the rows equal to the pivot advance to the next
    token. Each step is vectorised across all partitions.
    """
    count = len(strings)
    max_depth = -(-strings.shape[1] // 8)
    tokens = np.zeros((count, 8 * max_depth), np.uint8)
    tokens[:, : strings.shape[1]] = strings
    tokens = tokens.ravel().view(">u8")
    ranks = np.empty(count, np.int64)
    rows = np.random.default_rng(0).permutation(count)
    if groups is None:
        partition = np.zeros(count, np.int64)
        starts = np.zeros(1, np.int64)
    else:
        _, partition, sizes = np.unique(
            groups[rows], return_inverse=True, return_counts=True
        )
        starts = sizes.cumsum() - sizes
    depth = np.zeros_like(starts)
    while len(rows):
        token = tokens[rows * max_depth + depth[partition]].astype(np.uint64)
        pivots = np.empty(len(starts), np.uint64)
        pivots[partition] = token
        pivot = pivots[partition]
        subpartition = 3 * partition + (token >= pivot) + (token > pivot)
        sizes = np.bincount(subpartition, minlength=3 * len(starts)).reshape(-1, 3)
        starts = (starts[:, None] + sizes.cumsum(axis=1) - sizes).ravel()
        depth = (depth[:, None] + [0, 1, 0]).ravel()
        unsorted = (sizes.ravel() > 1) & (depth < max_depth)
        is_active = unsorted[subpartition]
        ranks[rows[~is_active]] = starts[subpartition[~is_active]]
        rows = rows[is_active]
        partition = (unsorted.cumsum() - 1)[subpartition[is_active]]
        starts, depth = starts[unsorted], depth[unsorted]
    return ranks


@dataclass(frozen=True)
class SuffixLayout:
    """Record layout that lets anchored suffixes be compared as plain byte strings.

    ``bytes`` holds the text from the anchor onward, then the text before it, zeroed where no window
    covers it. The windows start between ``near`` and ``far`` bytes before the anchor. The document
    id and position come last, so that splitters can fall between equal suffixes.
    """

    length: int

    @property
    def lead(self) -> int:
        """The number of bytes, starting at the anchor, that all of its windows cover."""
        return min(LEAD_BYTES, (self.length + 1) // 2)

    @property
    def slack(self) -> int:
        """The maximum distance in bytes from a window's start to its anchor."""
        return self.length - self.lead

    @property
    def record(self) -> np.dtype:
        """The structured dtype of a suffix record."""
        window_fields = [
            ("bytes", "u1", (self.length + self.slack,)),
            ("far", "u1"),
            ("near", "u1"),
        ]
        return np.dtype([*window_fields, ("doc_id", ">i8"), ("anchor", ">i4")])

    def as_strings(self, suffixes: np.ndarray) -> np.ndarray:
        """View the records as fixed-width byte strings."""
        return suffixes.view(f"S{self.record.itemsize}")

    def covered(self, suffixes: np.ndarray) -> np.ndarray:
        """Return a mask of the ``bytes`` covered by each suffix's windows."""
        positions = np.r_[: self.length, -self.slack : 0]
        lookbacks = np.arange(self.slack + 1)[:, None]
        after_start = positions >= -lookbacks
        before_end = positions < self.length - lookbacks
        return after_start.take(suffixes["far"], 0) & before_end.take(
            suffixes["near"], 0
        )

    def suffixes(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield anchored suffixes one bounded segment at a time, regardless of text length."""
        for chunk in iter_text_chunks(batches):
            data, offsets = byte_view(chunk["text"])
            padded = np.pad(data, (self.slack, 2 * self.length))
            for segment_start in range(0, len(data), PIECE_BYTES):
                range_starts = np.maximum(offsets[:-1] - segment_start, 0)
                range_ends = np.minimum(
                    offsets[1:] - segment_start - self.length + 1, PIECE_BYTES
                )
                starts = concat_ranges(
                    range_starts, np.maximum(range_ends - range_starts, 0)
                )
                segment = padded[
                    segment_start : segment_start + PIECE_BYTES + 3 * self.length
                ]
                records = self._of_windows(segment, starts)
                text_index = (
                    np.searchsorted(
                        offsets, records["anchor"] + segment_start, side="right"
                    )
                    - 1
                )
                records["doc_id"] = chunk["doc_id"].to_numpy()[text_index]
                records["anchor"] += segment_start - offsets[text_index]
                yield records

    def _of_windows(self, padded: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build suffix records, anchoring each window at its leftmost minimum n-gram hash."""
        hashes = sliding_uint64(padded[self.slack :]) << np.uint64(
            8 * max(8 - self.lead, 0)
        )
        hashes = (hashes * np.uint64(0x9E3779B97F4A7C15)) >> 32 << 32
        minima = hashes | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width <= self.slack:
            step = min(width, self.slack + 1 - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        anchors = minima.astype(np.int32)[starts]
        is_first = run_start_mask(anchors)
        anchors = anchors[is_first]
        records = np.empty(len(anchors), self.record)
        records["anchor"] = anchors
        records["far"], records["near"] = (
            anchors - starts[is_first],
            anchors - starts[np.roll(is_first, -1)],
        )
        context = sliding_window_view(padded, self.slack + self.length)[anchors]
        records["bytes"] = np.roll(context, -self.slack, axis=1) * self.covered(records)
        return records

    def windows(self, suffixes: np.ndarray, back: int) -> np.ndarray:
        """Return the window starting ``back`` bytes before each suffix's anchor."""
        data = suffixes["bytes"]
        return np.hstack(
            [data[:, data.shape[1] - back :], data[:, : self.length - back]]
        )

    def pack(self, suffixes: np.ndarray) -> bytes:
        """Encode records to compress well: numeric deltas by byte plane, then unpadded text."""
        numeric_bytes = self._numbers(suffixes)
        deltas = np.diff(numeric_bytes, axis=0, prepend=np.uint8(0))
        return deltas.T.tobytes() + suffixes["bytes"][self.covered(suffixes)].tobytes()

    def unpack(self, packed: pa.Buffer, count: int) -> np.ndarray:
        """Decode ``count`` records encoded by :meth:`pack`."""
        suffixes = np.zeros(count, self.record)
        data = np.frombuffer(packed, np.uint8)
        numeric_bytes = self._numbers(suffixes)
        numeric_bytes[:] = (
            data[: numeric_bytes.size]
            .reshape(-1, count)
            .cumsum(axis=1, dtype=np.uint8)
            .T
        )
        suffixes["bytes"][self.covered(suffixes)] = data[numeric_bytes.size :]
        return suffixes

    def _numbers(self, suffixes: np.ndarray) -> np.ndarray:
        return suffixes.view(np.uint8).reshape(len(suffixes), -1)[
            :, self.length + self.slack :
        ]


@dataclass(frozen=True)
class SuffixSorter:
    """Range-partitions suffixes before the shuffle and sorts each bucket after it."""

    layout: SuffixLayout
    splitters: Broadcast
    bucket_rows: int

    def deal(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert texts into compressed blocks of suffixes, each assigned to one bucket."""
        codec = pa.Codec("zstd", 1)
        splitters = self.layout.as_strings(self.splitters.value)
        for suffixes in _rebatch(self.layout.suffixes(batches), self.bucket_rows):
            buckets = np.searchsorted(splitters, self.layout.as_strings(suffixes))
            order = np.argsort(
                buckets.astype(np.min_scalar_type(len(splitters))), kind="stable"
            )
            groups = [order[rows] for rows in group_slices(buckets[order])]
            packed = [self.layout.pack(suffixes.take(rows)) for rows in groups]
            yield pa.record_batch(
                {
                    "bucket": pa.array(
                        [buckets[rows[0]] for rows in groups], pa.int32()
                    ),
                    "rows": pa.array(map(len, groups), pa.int32()),
                    "size": pa.array(map(len, packed), pa.int32()),
                    "block": [codec.compress(block, asbytes=True) for block in packed],
                }
            )

    def compare(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sort one bucket, yielding spans to remove and windows that may occur in other buckets.

        An oversized bucket is sorted in several batches, each of which emits the first occurrence
        of every window for the cross-bucket comparison.
        """
        blocks = (
            self.layout.unpack(pa.decompress(block.as_buffer(), size, "zstd"), n_rows)
            for batch in batches
            for n_rows, size, block in zip(
                batch["rows"].to_pylist(), batch["size"].to_pylist(), batch["block"]
            )
        )
        is_oversized = False
        for suffixes in _rebatch(blocks, 2 * self.bucket_rows):
            is_oversized = is_oversized or len(suffixes) >= 2 * self.bucket_rows
            yield from self._repeats(
                suffixes, self._on_boundary(suffixes) | is_oversized
            )

    def _on_boundary(self, suffixes: np.ndarray) -> np.ndarray:
        """Return a mask of suffixes whose leading bytes match either splitter of their bucket."""
        layout = self.layout
        splitters = self.splitters.value
        [bucket] = np.searchsorted(
            layout.as_strings(splitters), layout.as_strings(suffixes[:1])
        )
        prefixes, splitter_prefixes = (
            np.ascontiguousarray(rows["bytes"][:, : layout.lead]).view(
                f"S{layout.lead}"
            )
            for rows in (suffixes, splitters[max(bucket - 1, 0) : bucket + 1])
        )
        return (prefixes == splitter_prefixes.T).any(axis=1)

    def _repeats(
        self, suffixes: np.ndarray, shared: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Find duplicates by sorting leading bytes, whole records, then the remaining windows."""
        layout = self.layout
        doc_ids = suffixes["doc_id"].astype(np.int64)
        anchors, far, near = (
            suffixes[name].astype(np.int64) for name in ("anchor", "far", "near")
        )
        prefix_ranks = multikey_quicksort(suffixes["bytes"][:, : layout.lead])

        def filter_candidates(rows: np.ndarray) -> np.ndarray:
            has_duplicate = np.zeros(len(suffixes), bool)
            has_duplicate[
                prefix_ranks[rows][
                    _later_duplicate_mask(prefix_ranks[rows], doc_ids[rows])
                ]
            ] = True
            return rows[has_duplicate[prefix_ranks[rows]] | shared[rows]]

        def build_spans(
            rows: np.ndarray, start_back, end_back, windows: pa.Array | None = None
        ) -> pa.RecordBatch:
            return pa.record_batch(
                {
                    "doc_id": doc_ids[rows],
                    "start": anchors[rows] - start_back,
                    "end": anchors[rows] - end_back + layout.length,
                    "window": (
                        pa.nulls(len(rows), pa.binary()) if windows is None else windows
                    ),
                }
            )

        rows = filter_candidates(np.arange(len(suffixes)))
        sort_keys = np.column_stack(
            [suffixes[name][rows] for name in ("bytes", "far", "near")]
        )
        is_duplicate = _later_duplicate_mask(
            multikey_quicksort(sort_keys[:, layout.lead :], prefix_ranks[rows]),
            doc_ids[rows],
        )
        yield build_spans(
            rows[is_duplicate], far[rows[is_duplicate]], near[rows[is_duplicate]]
        )

        rows = filter_candidates(rows[~is_duplicate])
        max_back = np.full(len(suffixes), -1)
        min_back = np.full(len(suffixes), layout.slack)
        for back in range(layout.slack + 1):
            candidates = filter_candidates(
                rows[(near[rows] <= back) & (back <= far[rows])]
            )
            windows = layout.windows(suffixes.take(candidates), back)
            is_duplicate_window = _later_duplicate_mask(
                multikey_quicksort(windows, prefix_ranks[candidates]),
                doc_ids[candidates],
            )
            max_back[candidates[is_duplicate_window]] = back
            np.minimum.at(min_back, candidates[is_duplicate_window], back)
            unresolved = ~is_duplicate_window & shared[candidates]
            if unresolved.any():
                yield build_spans(
                    candidates[unresolved], back, back, pack_rows(windows[unresolved])
                )
        # All windows of an anchor overlap, so the first and last removed windows cover the rest.
        removed_rows = np.flatnonzero(max_back >= 0)
        yield build_spans(removed_rows, max_back[removed_rows], min_back[removed_rows])


def _later_duplicate_mask(ranks: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of rows whose rank also occurs under a smaller document id."""
    min_doc_ids = np.full(ranks.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, ranks, doc_ids)
    return doc_ids > min_doc_ids[ranks]


def _rebatch(chunks: Iterable[np.ndarray], min_rows: int) -> Iterator[np.ndarray]:
    """Concatenate chunks into batches of at least ``min_rows`` rows; the last may be smaller."""
    buffer, n_rows = [], 0
    for chunk, next_chunk in pairwise(chain(chunks, [None])):
        buffer.append(chunk.view(np.uint8))
        n_rows += len(chunk)
        if n_rows >= min_rows or (n_rows and next_chunk is None):
            batch = np.concatenate(buffer).view(chunk.dtype)
            buffer = []
            n_rows = 0
            yield batch


def _sample_range_bounds(
    texts: DataFrame, layout: SuffixLayout, bucket_rows: int
) -> np.ndarray:
    """Select up to about ``MAX_BUCKETS`` evenly spaced splitters from a corpus-wide sample."""
    n_windows = 4 * layout.length
    step = min(SAMPLES_PER_BUCKET, bucket_rows)
    stride = n_windows * bucket_rows // step
    with_sizes = texts.select(
        "doc_id",
        F.col("text").cast("binary"),
        F.octet_length("text").alias("size"),
        (F.pmod(F.xxhash64("doc_id"), F.lit(stride)) + 1).alias("first"),
    ).where("first <= size")
    with_offsets = with_sizes.withColumn(
        "at", F.explode(F.sequence("first", "size", F.lit(stride)))
    )
    snippet = F.substring("text", F.col("at"), F.lit(n_windows + layout.length - 1))
    snippets = with_offsets.select("doc_id", snippet.alias("text"))
    sample = checkpoint_and_free_shuffles(
        snippets.mapInArrow(partial(_extract_sample_suffixes, layout), "suffix binary")
    )
    step = max(step, math.ceil(sample.count() / MAX_BUCKETS))
    index_in_partition = F.monotonically_increasing_id() % (1 << 33)
    sorted_sample = sample.repartitionByRange("suffix").sortWithinPartitions("suffix")
    selected = (
        sorted_sample.withColumn("n", index_in_partition)
        .where(F.col("n") % step == 0)
        .toArrow()
    )
    if not len(selected):
        return np.empty(0, layout.record)
    splitters = unpack_rows(selected["suffix"].combine_chunks(), np.uint8).ravel()
    return np.sort(layout.as_strings(splitters)).view(layout.record)


def _extract_sample_suffixes(
    layout: SuffixLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for suffixes in layout.suffixes(batches):
        yield pa.record_batch(
            {"suffix": pack_rows(layout.as_strings(suffixes)[:, None])}
        )


def _cut(texts: pa.Array, cuts: pa.Array) -> dict:
    """Merge and remove each text's spans. A one-byte offset gap prevents merging across texts."""
    data, offsets = byte_view(texts)
    padded_offsets = offsets + np.arange(len(offsets))
    packed = cuts.flatten().to_numpy() + padded_offsets[cuts.value_parent_indices()] * (
        1 << 32 | 1
    )
    packed.sort()
    starts, ends = merge_spans(packed >> 32, packed & 0xFFFFFFFF)
    counts = np.diff(np.searchsorted(starts, padded_offsets))
    text_index = np.repeat(np.arange(len(texts)), counts)
    keep_mask = np.ones(len(data), bool)
    for start, end in zip((starts - text_index).tolist(), (ends - text_index).tolist()):
        keep_mask[start:end] = False
    kept_bytes = [
        data[low:high][keep_mask[low:high]].tobytes()
        for low, high in pairwise(offsets.tolist())
    ]
    return {
        "text": [encoded.decode(errors="ignore") for encoded in kept_bytes],
        "kept_bytes": kept_bytes,
        "n_bytes": np.diff(offsets),
        "removed_spans": span_column(
            starts - padded_offsets[text_index],
            ends - padded_offsets[text_index],
            counts,
        ),
    }
