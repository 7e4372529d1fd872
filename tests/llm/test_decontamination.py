import random

import numpy as np
from hypothesis import given as for_all
from hypothesis import strategies as st

from barloom.llm import queries
from barloom.llm.decontamination import (
    MatchRule,
    find_contamination,
    find_candidate_spans,
    smith_waterman,
)
from tests.llm.corpus import collect_by_id, replace_random_words, random_text, table

ITEM_SCHEMA = "item_id bigint, text string"
SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def reference_alignment_score(item, passage) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            match_score = 2 if item_token == passage_token else -1
            scores[i + 1, j + 1] = max(
                0,
                scores[i, j] + match_score,
                scores[i, j + 1] - 1,
                scores[i + 1, j] - 1,
            )
    return scores.max()


@for_all(SEQUENCES, SEQUENCES)
def test_smith_waterman_matches_full_matrix_reference(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_flags_exact_and_edited_copies_but_not_clean_texts(spark):
    rng = random.Random(10)
    items = [random_text(rng, 40) for _ in range(6)]
    words = items[3].split()
    passages = [
        items[0],
        items[1].upper().replace(" ", " — ", 5).replace(" ", ",\n", 9),
        replace_random_words(rng, items[2], 8),
        " ".join([*words[:10], "put", "in", *words[10:25], *words[29:]]),
        " ".join(items[4].split()[5:20]),
        " ".join(items[5].split()[:6]),
    ]
    texts = [
        f"{random_text(rng, 50)} {passage} {random_text(rng, 30)}"
        for passage in passages
    ]
    texts += [random_text(rng, 300), f"{items[1]} {items[0]}", "ka lo", None, ""]
    benchmark = table(
        spark, [*items, "ka lo", None, (0, items[0]), (None, items[5])], ITEM_SCHEMA
    )
    rows = collect_by_id(find_contamination(table(spark, texts), benchmark))
    actual = {
        doc_id: [match.item_id for match in row.matches] for doc_id, row in rows.items()
    }
    assert actual == dict.fromkeys(range(11), []) | {n: [n] for n in range(5)} | {
        7: [0, 1],
        8: [6],
    }
    assert all(row.contaminated == bool(row.matches) for row in rows.values())
    assert tuple(rows[0].matches[0]) == (0, 80, 1.0, 50, 90)
    for doc_id in (2, 3, 4):
        expected = reference_alignment_score(
            items[doc_id].split(), texts[doc_id].split()
        )
        assert rows[doc_id].matches[0].score == expected


def test_detects_item_and_long_excerpt_with_high_document_frequency(spark):
    rng = random.Random(11)
    excerpt = random_text(rng, 15)
    leaked = random_text(rng, 30)
    texts = [
        f"{random_text(rng, 5)} {leaked if doc_id % 2 else excerpt}"
        for doc_id in range(200)
    ]
    edge_cases = [
        (None, leaked),
        (None, "clean"),
        (1, "clean"),
        (999, f"{random_text(rng, 200_000)} {leaked}"),
    ]
    benchmark = table(spark, [f"{excerpt} {random_text(rng, 30)}", leaked], ITEM_SCHEMA)
    rows = find_contamination(table(spark, texts + edge_cases), benchmark).collect()
    assert len(rows) == 204
    for row in rows:
        expected_ids = [
            i for i, passage in enumerate([excerpt, leaked]) if passage in row.text
        ]
        assert [match.item_id for match in row.matches] == expected_ids
        assert row.contaminated == bool(expected_ids)


def test_excerpt_matches_are_independent_of_document_frequency(spark):
    rng = random.Random(12)
    items = [random_text(rng, length).split() for length in (40, 16, 60, 40)]
    # Synthetic excerpts: half an item, half a short item, an excerpt with every fifth word
    # replaced, and a phrase too short to match.
    edited = ["other" if i % 5 == 4 else word for i, word in enumerate(items[2][:24])]
    excerpts = [items[0][:20], items[1][:8], edited, items[3][:12]]
    benchmark = table(spark, map(" ".join, items), ITEM_SCHEMA)
    expected = [[(0, 40, 0.5, 1, 21)], [(1, 16, 0.5, 1, 9)], [(2, 36, 0.3, 1, 25)], []]
    for copies in (1, 1000):
        texts = [
            f"a{n} {' '.join(words)} z{n}" for n, words in enumerate(excerpts * copies)
        ]
        rows = collect_by_id(find_contamination(table(spark, texts), benchmark))
        assert len(rows) == len(texts)
        for doc_id, row in rows.items():
            assert list(map(tuple, row.matches)) == expected[doc_id % 4], copies
            assert row.contaminated == bool(row.matches)


def make_edited_variants(rng, words):
    """Yield copies with periodic or random substitutions, insertions and deletions."""
    yield ["other" if i % 3 == 2 else word for i, word in enumerate(words)]
    yield [f"{word} added" if i % 2 else word for i, word in enumerate(words)]
    yield [word for i, word in enumerate(words) if i % 4]
    for rate in (0.1, 0.2, 0.3, 0.4, 0.5):
        edits = [rng.choice(["other", "", f"{word} added"]) for word in words]
        yield [
            edit if rng.random() < rate else word for word, edit in zip(words, edits)
        ]


def test_recall_against_brute_force_alignment(spark):
    rng, rule = random.Random(30), MatchRule()
    items = [
        random_text(rng, rng.choice([8, 15, 25, 41, 70])).split() for _ in range(30)
    ]
    variants = [
        " ".join(variant)
        for item in items
        for variant in make_edited_variants(rng, item)
    ]
    texts = [
        f"{random_text(rng, 30)} {variant} {random_text(rng, 150)}".split()[:150]
        for variant in variants
    ]
    expected = set()
    for item_id, item in enumerate(items):
        scores = smith_waterman(np.array(item), np.array(texts))[0]
        matching_ids = np.flatnonzero(scores >= rule.least_score(len(item)))
        expected |= {(doc_id, item_id, scores[doc_id]) for doc_id in matching_ids}

    tables = table(spark, map(" ".join, texts)), table(
        spark, map(" ".join, items), ITEM_SCHEMA
    )
    rows = find_contamination(*tables).collect()
    actual = {
        (row.doc_id, match.item_id, match.score)
        for row in rows
        for match in row.matches
    }
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 150


def test_unspaced_scripts_are_matched_at_character_level(spark):
    # A synthetic question, copied once verbatim and once with two characters replaced.
    item = "下列哪一种动物属于哺乳动物，请说明你的理由"
    texts = [
        f"第三题：{item}。",
        item.replace("说明", "解释"),
        "今天的天气很好，我们去看动物",
    ]
    rows = collect_by_id(
        find_contamination(table(spark, texts), table(spark, [item], ITEM_SCHEMA))
    )
    assert [list(map(tuple, rows[doc_id].matches)) for doc_id in range(3)] == [
        [(0, 40, 1.0, 3, 23)],
        [(0, 34, 0.85, 0, 20)],
        [],
    ]


def test_shared_boilerplate_produces_no_candidates(spark):
    def make_boilerplate_df(prefix, count):
        suffixes = (
            " ".join(f"{prefix}{i}w{n}" for n in range(25)) for i in range(count)
        )
        return table(
            spark, [f"which of the following is {suffix}" for suffix in suffixes]
        )

    docs = make_boilerplate_df("text", 300).selectExpr(
        "binary(string(doc_id)) AS row", "text"
    )
    assert find_candidate_spans(
        docs, make_boilerplate_df("item", 100).toDF("item", "text"), MatchRule()
    ).isEmpty()
