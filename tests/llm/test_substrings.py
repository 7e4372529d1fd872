import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st

from barloom.llm import batches, queries, substrings
from barloom.llm.substrings import multikey_quicksort, remove_repeated_substrings
from tests.llm.corpus import collect_by_id, replace_random_words, random_text, table


def reference_substring_dedup(texts: dict, length: int) -> dict:
    """Return the removed spans and remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[offset : offset + length] for offset in range(len(data) - length + 1)
        ]
        removal_mask = bytearray(len(data))
        for offset, window in enumerate(windows):
            if window in seen:
                removal_mask[offset : offset + length] = b"x" * length
        seen.update(windows)
        kept_bytes = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], kept_bytes
    return results


def assert_exact(spark, texts: dict, length: int, **options):
    deduped = remove_repeated_substrings(table(spark, texts.items()), length, **options)
    actual = {
        doc_id: (list(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for doc_id, row in collect_by_id(deduped).items()
    }
    assert actual == reference_substring_dedup(texts, length)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    passage = random_text(rng, 120, "ka lö mi 語 te")
    line = random_text(rng, 12)
    samples = [f"{random_text(rng, 9)} {line} {random_text(rng, 9)}" for _ in range(60)]
    samples += [replace_random_words(rng, passage, 6) for _ in range(10)] + [
        passage
    ] * 20
    samples += [
        passage[offset : offset + rng.randint(35, 60)] for offset in range(0, 400, 20)
    ]
    samples += [
        None,
        "",
        "a" * 49,
        "a" * 50,
        "a" * 700,
        "ab" * 90,
        "\0" * 60,
        "\0" * 55,
        line * 3,
    ]
    return dict(zip(rng.sample(range(-300, 300), len(samples)), samples)) | {
        2**62: passage
    }


@for_all(
    st.lists(st.tuples(st.integers(0, 2), st.text("\0ab", min_size=3, max_size=3)))
)
def test_multikey_quicksort_ranks_rows(rows):
    keys = [(group, b"7 bytes" + text.encode()) for group, text in rows]
    matrix = np.array([list(text) for _, text in keys], np.uint8).reshape(-1, 10)
    ranks = multikey_quicksort(matrix, np.array([group for group, _ in keys], int))
    assert list(ranks) == [sum(other < key for other in keys) for key in keys]


@pytest.mark.parametrize(
    ("length", "bucket_rows"), [(50, 300_000), (50, 100), (7, 700), (1, 9000)]
)
def test_dedup_matches_brute_force_across_bucket_sizes(
    spark, texts, length, bucket_rows
):
    assert_exact(spark, texts, length, bucket_rows=bucket_rows)


def test_small_chunks_and_oversized_buckets_do_not_affect_results(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 900)
    monkeypatch.setattr(substrings, "PIECE_BYTES", 130)
    monkeypatch.setattr(substrings, "MAX_BUCKETS", 2)
    assert_exact(spark, texts, 50, bucket_rows=50)


def test_splitting_multibyte_character_leaves_valid_text(spark):
    rows = collect_by_id(
        remove_repeated_substrings(table(spark, ["abcé", "abcè!"]), length=4)
    )
    assert (bytes(rows[1].kept_bytes), rows[1].text) == (b"\xa8!", "!")


def test_removes_duplicate_at_end_of_very_long_text(spark):
    rng = random.Random(26)
    first = random_text(rng, 80_000)
    second = random_text(rng, 80_000)
    repeated = random_text(rng, 30)
    assert_exact(spark, {1: f"{first} {repeated}", 2: f"{second} {repeated}"}, 50)
