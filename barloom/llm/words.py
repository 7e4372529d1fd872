"""Vectorized tokenization, word hashing and n-gram hashing for batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.llm.arrays import (
    sizes_to_offsets,
    run_ids,
    concat_ranges,
    run_sums,
    splitmix64,
)
from barloom.llm.batches import binary_column, byte_view

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = ord(" ")


def build_byte_map(separators: str, fold_case: bool = True) -> bytes:
    """Build a ``bytes.translate`` table: ASCII separators to spaces and, optionally, A-Z to a-z."""
    uppercase = string.ascii_uppercase if fold_case else ""
    replacements = " " * len(separators) + uppercase.lower()
    return bytes.maketrans((separators + uppercase).encode(), replacements.encode())


CASE_SENSITIVE_MAP = build_byte_map(WHITESPACE, fold_case=False)
LOWERCASE_MAP = build_byte_map(WHITESPACE)
ALPHA_MAP = build_byte_map("".join(c for c in map(chr, range(128)) if not c.isalpha()))
ALPHANUMERIC_MAP = build_byte_map(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def normalize_unicode(texts: pa.Array) -> pa.Array:
    """Lowercase Unicode text and replace non-ASCII punctuation and symbols with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )


def to_padded_bytes(texts: pa.Array, byte_map: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides; return the translated UTF-8 bytes and offsets."""
    strings = texts.cast(pa.string()).fill_null("")
    data, offsets = byte_view(pc.binary_join_element_wise(" ", strings, " ", ""))
    return np.frombuffer(data.tobytes().translate(byte_map), np.uint8), offsets


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window starting at each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges of a single buffer."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, byte_map: bytes) -> "Words":
        """Tokenize texts on the separators in ``byte_map``; a NULL text has no words."""
        data, text_offsets = to_padded_bytes(texts, byte_map)
        in_word = data != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = np.ascontiguousarray(boundaries[0::2])
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words. The ids are only comparable within this batch."""
        words = binary_column(self.data[self.data != SPACE], self.lengths)
        return words.dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, deterministic across tasks."""
        windows = sliding_uint64(self.data)
        hashes = splitmix64(
            windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        long_word_idx = np.flatnonzero(self.lengths > 8)
        n_tail_chunks = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_tail_chunks)
        byte_offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail_chunks = windows[self.starts[word_idx] + byte_offsets]
        tail_chunks &= _LOW_BYTE_MASKS[
            np.minimum(self.lengths[word_idx] - byte_offsets, 8)
        ]
        chunk_hashes = splitmix64(
            splitmix64(tail_chunks) + byte_offsets.view(np.uint64)
        )
        hashes[long_word_idx] += run_sums(chunk_hashes, sizes_to_offsets(n_tail_chunks))
        return splitmix64(hashes + self.lengths.view(np.uint64))

    def ngrams(
        self, n: int, whole_if_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all word n-grams in text order, and the n-gram count per text.

        With ``whole_if_short``, a text with 1 to ``n - 1`` words counts as a single n-gram.
        """
        counts, word_hashes = self.counts, self.hashes()
        ngram_counts = np.maximum(
            counts - n + 1, np.minimum(counts, 1) if whole_if_short else 0
        )
        pad_offsets = (n - 1) * np.arange(len(counts) + 1)
        padded = np.zeros(len(word_hashes) + pad_offsets[-1] + n, np.uint64)
        padded[np.arange(len(word_hashes)) + pad_offsets[run_ids(counts)]] = word_hashes
        hashes = padded[:-n]
        for shift in range(1, n):
            hashes = splitmix64(hashes) + padded[shift : shift - n]
        return (
            hashes[concat_ranges((self.offsets + pad_offsets)[:-1], ngram_counts)],
            ngram_counts,
        )


def hash_sets(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return an order-independent fingerprint (two 64-bit sums) per set of distinct hashes."""
    offsets = sizes_to_offsets(sizes)
    return np.stack(
        [run_sums(hashes, offsets), run_sums(splitmix64(hashes), offsets)], axis=1
    )
