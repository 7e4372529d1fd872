"""Test importance resampling on synthetic texts against a reference that enumerates all n-grams."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm.importance import HashedNgrams, importance_resample
from tests.llm.corpus import random_text, table


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def hash_ngrams(text, widths=(1, 2, 3)):
    words = tokenize(text)
    ngrams = (
        words[i : i + width] for width in widths for i in range(len(words) - width + 1)
    )
    return [zlib.crc32(b" ".join(ngram)) % 10_000 for ngram in ngrams]


def reference_importance(texts, targets, percent):
    source_counts, target_counts = (
        Counter(chain(*map(hash_ngrams, corpus))) for corpus in (texts, targets)
    )
    ratio = (source_counts.total() + 10_000) / (target_counts.total() + 10_000)
    log_ratios = {
        b: math.floor(
            1000 * math.log((target_counts[b] + 1) / (source_counts[b] + 1) * ratio)
        )
        for b in source_counts
    }
    rows = []
    for doc_id, text in enumerate(texts):
        id_hash = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        weights = [log_ratios[bucket] for bucket in hash_ngrams(text)]
        rows.append(
            (
                doc_id,
                len(tokenize(text)),
                len(weights),
                sum(weights),
                sum(weights) + gumbel_noise,
            )
        )
    eligible = sorted(
        (row for row in rows if row[1] >= 20), key=lambda row: (-row[4], row[0])
    )
    ranks = {
        row[0]: n + 1
        for n, row in enumerate(eligible[: percent * len(eligible) // 100])
    }
    return [(*row, ranks.get(row[0])) for row in rows]


@settings(deadline=None)
@given(st.lists(st.text("aB1 ,_\0\nÉß語😀", max_size=30), min_size=1))
def test_hashed_ngrams_match_reference(texts):
    hashed = HashedNgrams(longest=4).of(pa.array(["skipped", *texts])[1:])
    for width, (buckets, indices, counts) in enumerate(hashed, start=1):
        per_text = np.split(buckets[indices], np.cumsum(counts)[:-1])
        assert [list(hashes) for hashes in per_text] == [
            hash_ngrams(text, [width]) for text in texts
        ]


def test_weights_scores_and_ranks_match_reference(spark, at_scale):
    rng = random.Random(6)
    edge_cases = [None, "", "?!", random_text(rng, 200_000), "x" * 100_000 + " y"]
    texts = [*edge_cases, *(random_text(rng, rng.randint(1, 80)) for _ in range(200))]
    targets = [None, *(random_text(rng, 40, "ka lo mi") for _ in range(10))]
    with at_scale(10):
        ranked_df = importance_resample(
            table(spark, texts), table(spark, targets), 25, keep=[]
        )
        assert ranked_df.orderBy("doc_id").collect() == reference_importance(
            texts, targets, 25
        )


def test_samples_texts_similar_to_target(spark):
    rng = random.Random(7)
    texts = [
        random_text(rng, 50, "zu vi" if n % 10 == 0 else "ka lo mi") for n in range(200)
    ]
    target = table(spark, [random_text(rng, 500, "zu vi") for _ in range(20)])
    sampled_df = importance_resample(table(spark, texts), target, percent=10).where(
        "rank IS NOT NULL"
    )
    assert sorted(row.doc_id for row in sampled_df.collect()) == list(range(0, 200, 10))


def test_duplicate_rows_get_consecutive_ranks_with_empty_target(spark):
    docs = table(spark, [(7, random_text(random.Random(8), 20))] * 4)
    ranked_df = importance_resample(docs, table(spark, []), percent=75)
    assert Counter(row.rank for row in ranked_df.collect()) == Counter([1, 2, 3, None])
