import random
from collections import Counter

import numpy as np
from hypothesis import given as for_all
from hypothesis import strategies as st

from barloom.llm import batches, queries
from barloom.llm.repetition import evaluate_repetition, suffix_array
from tests.llm.corpus import WORD_PATTERN, collect_by_id, random_text, table


def covered(words, width) -> set:
    ngrams = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    counts = Counter(ngrams)
    return {
        i + j
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for j in range(width)
    }


def reference_counts(text) -> dict:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered(words, 3)),
    }


@for_all(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_array_returns_sorted_suffixes_and_lcp_lengths(values):
    symbols = [*values, 0]
    order, lcp = suffix_array(np.array(symbols))
    assert list(order) == sorted(range(len(symbols)), key=lambda i: symbols[i:])
    for left, right, length in zip(order, order[1:], lcp):
        assert symbols[left : left + length] == symbols[right : right + length]
        assert symbols[left + length] != symbols[right + length]


def test_repetition_metrics_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 500)
    rng = random.Random(1)
    fragments = ["a ", "b ", "a ", "A\t", "é#\n", "\n", "日本\r\n", "x\xa0y ", "\0 "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(150)]
    texts += [None, "", " \n ", "a a a a a a", "one two three four five"] * 2
    for row in evaluate_repetition(table(spark, texts)).collect():
        words = WORD_PATTERN.findall(row.text or "")
        assert reference_counts(row.text).items() <= row.asDict().items()
        assert {i for span in row.repeat_spans for i in range(*span)} == covered(
            words, 5
        )
        assert row.n_covered_words == len(covered(words, 5))
        assert not covered(words, row.longest_repeat + 1)
        assert not row.longest_repeat or covered(words, row.longest_repeat)


def test_each_threshold_rejects_independently(spark):
    rng = random.Random(2)
    long = random_text(rng, 201)
    short = random_text(rng, 20)
    texts = [
        random_text(rng, 500),
        f"{long} {random_text(rng, 2000)} {long}",
        f"{short} x {short}",
    ]
    rows = collect_by_id(
        evaluate_repetition(
            table(spark, [*texts, "a " * 300_000, None]), keep=["doc_id"]
        )
    )
    assert [rows[doc_id].passed for doc_id in range(5)] == [
        True,
        False,
        False,
        False,
        True,
    ]
    assert rows[1].covered_fraction < 0.3 and rows[2].longest_repeat == 20
    assert rows[3].longest_repeat == 299_999
