"""Test spelling variant grouping on synthetic words against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import spelling
from barloom.llm.spelling import (
    SortedLists,
    _assign_candidate_lists,
    count_words,
    group_spellings,
)
from tests.llm.corpus import table

VOCABULARY_SCHEMA = "word string, n bigint"


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def reference_spelling_groups(counts: dict[str, int]) -> list[tuple]:
    neighbors = {word: [] for word in counts}
    for a, b in combinations(counts, 2):
        if abs(len(a) - len(b)) <= 1 and edit_distance(a, b) == 1:
            neighbors[a].append(b)
            neighbors[b].append(a)
    parents = {}
    for word, candidates in neighbors.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        if best and counts[best] >= 2 * counts[word]:
            parents[word] = best

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return sorted(
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    )


def collect_spelling_groups(spark, rows, **options) -> list[tuple]:
    return sorted(
        map(
            tuple,
            group_spellings(table(spark, rows, VOCABULARY_SCHEMA), **options).collect(),
        )
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sets(st.text("aé\0😀", min_size=1, max_size=5), min_size=1), min_size=1)
)
def test_scan_finds_each_single_edit_pair_once_per_list(word_sets):
    members = [
        (list_id, word)
        for list_id, words in enumerate(word_sets)
        for word in sorted(words)
    ]
    list_ids, words = zip(*members)
    steps = SortedLists(
        pa.array(words), np.diff(list_ids, prepend=-1) != 0
    ).near_pairs()
    actual = sorted(pair for first, second, _ in steps for pair in zip(first, second))
    assert actual == [
        (i, j)
        for i, j in combinations(range(len(words)), 2)
        if list_ids[i] == list_ids[j] and edit_distance(words[i], words[j]) == 1
    ]


@pytest.mark.parametrize("list_words", [20_000, 4])
def test_groups_match_all_pairs_reference(spark, list_words):
    rng = random.Random(3)
    words = ("".join(rng.choices("abÿ", k=rng.randint(1, 8))) for _ in range(700))
    counts = {word: 2 ** rng.randrange(8) for word in words}
    expected = reference_spelling_groups(counts)
    assert (
        collect_spelling_groups(spark, list(counts.items()), list_words=list_words)
        == expected
    )
    assert any(form not in (None, root) for _, form, root, *_ in expected)


def test_common_prefix_and_suffix_do_not_skew_candidate_lists(spark):
    rng = random.Random(4)
    words = {
        f"internat{''.join(rng.choices('abcdefgh', k=6))}isation" for _ in range(2000)
    }
    assignments = _assign_candidate_lists(
        table(spark, [(word, 1) for word in words], VOCABULARY_SCHEMA), 50
    )
    assert assignments.groupBy("list").count().selectExpr("max(count)").first()[0] <= 50


def test_long_variant_chain_resolves_to_root(spark):
    rows = collect_spelling_groups(spark, [("a" * n, 2**n) for n in range(1, 40)])
    assert {root for _, _, root, *_ in rows} == {"a" * 39}


def test_handles_invalid_rows_duplicates_and_very_long_words(spark):
    long = "ab" * 2500
    edge_cases = [
        (None, 5),
        ("", 5),
        ("none", None),
        ("zero", 0),
        ("twice", 1),
        ("twice", 3),
    ]
    assert collect_spelling_groups(
        spark, [*edge_cases, ("twine", 2), (long, 1), (long[1:], 2)]
    ) == [
        (long, long[1:], long[1:], 1, 1, 2),
        (long[1:], None, long[1:], 2, 1, None),
        ("twice", None, "twice", 4, 1, None),
        ("twine", "twice", "twice", 2, 1, 4),
    ]


def test_word_counts_cover_full_texts_and_ignore_extra_columns(spark):
    texts = [
        None,
        "",
        "Écoles écoles ÉCOLES four",
        *["Colour,color"] * 2,
        "COLOR " * 100_000,
    ]
    docs = table(spark, texts).selectExpr(
        "*", "1 AS word", "2 AS n", "3 AS list", "4 AS form"
    )
    vocabulary = count_words(docs, min_count=2).selectExpr(
        "*", "5 AS size", "6 AS root"
    )
    assert sorted(
        group_spellings(vocabulary).select("word", "n", "root").collect()
    ) == [
        ("color", 100_002, "color"),
        ("colour", 2, "color"),
        ("Écoles", 2, "Écoles"),
    ]


def test_empty_table_returns_no_rows(spark):
    assert group_spellings(count_words(table(spark, []))).collect() == []


def run_pair_scan(words: list[str]) -> tuple[list[tuple], int]:
    """Scan one sorted list and return the index pairs at edit distance 1 and the step count."""
    steps = list(SortedLists(pa.array(words), np.arange(len(words)) == 0).near_pairs())
    return sorted(
        pair for first, second, _ in steps for pair in zip(first, second)
    ), len(steps)


@pytest.mark.parametrize("stride_after", [1, spelling.STRIDE_AFTER])
def test_strided_scan_matches_brute_force(monkeypatch, stride_after):
    monkeypatch.setattr(spelling, "STRIDE_AFTER", stride_after)
    rng = random.Random(7)
    for fragments in (["a", "b"], ["ab"], ["aaaaaaaaa", "b"], list("abcdef")) * 4:
        variants = ["".join(rng.choices(fragments, k=45))[:45]]
        for _ in range(20):
            parent = rng.choice(variants)
            position = rng.randrange(46)
            suffix = parent[position + rng.randrange(2) :]
            variants.append(parent[:position] + rng.choice(["", "a", "b"]) + suffix)
        words = sorted(set(variants))
        pairs = combinations(range(len(words)), 2)
        expected = [(i, j) for i, j in pairs if edit_distance(words[i], words[j]) == 1]
        assert run_pair_scan(words)[0] == expected


def test_very_long_words_that_differ_early_take_few_steps():
    body = "".join(random.Random(1).choices("acgt", k=100_000))
    pairs, steps = run_pair_scan([body, f"x{body}", f"y{body}", f"z{body[:-1]}z"])
    assert pairs == [(0, 1), (0, 2), (1, 2)] and steps < 200
