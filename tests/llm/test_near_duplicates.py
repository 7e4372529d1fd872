import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from barloom.llm import batches, chosen_path, near_duplicates, queries
from barloom.llm.components import connected_components
from barloom.llm.near_duplicates import group_near_duplicates
from tests.llm.corpus import collect_by_id, replace_random_words, random_text, table


def reference_groups(texts: dict, width: int) -> dict:
    """Return each document's distinct shingle count and the lowest ID in its component."""
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        if a and 100 * len(a & b) >= 80 * (len(a) + len(b) - len(a & b)):
            merged = groups[id_a] | groups[id_b]
            groups.update(dict.fromkeys(merged, merged))
    return {doc_id: (len(shingles[doc_id]), min(groups[doc_id])) for doc_id in texts}


def collect_groups(df) -> dict:
    rows = collect_by_id(df)
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows.values())
    return {doc_id: (row.n_shingles, row.component_id) for doc_id, row in rows.items()}


@pytest.fixture(scope="module")
def texts():
    """Build near-duplicates, a chain of edits, templated pages, exact duplicates and edge cases."""
    rng = random.Random(15)
    base = random_text(rng, 100)
    chain = [random_text(rng, 200)]
    template = random_text(rng, 60)
    docs = [replace_random_words(rng, base, rng.randint(1, 8)) for _ in range(120)]
    docs += [replace_random_words(rng, variant, 1) for variant in docs[:40]]
    for _ in range(30):
        chain.append(replace_random_words(rng, chain[-1], 3))
    docs += (
        chain
        + [f"{template} {random_text(rng, 25)}" for _ in range(80)]
        + [random_text(rng, 40)] * 50
    )
    docs += [
        None,
        "",
        " ",
        "One",
        "one",
        "É",
        "é",
        "one two",
        "ONE\ttwo",
        "two one",
    ] * 2
    return dict(zip(rng.sample(range(-1000, 1000), len(docs)), docs))


@pytest.mark.parametrize(("width", "capacity"), [(5, 800_000), (2, 20_000)])
def test_groups_match_brute_force(spark, texts, width, capacity):
    groups_df = group_near_duplicates(
        table(spark, texts.items()), width, capacity=capacity
    )
    assert collect_groups(groups_df) == reference_groups(texts, width)


def test_meets_target_recall_at_threshold_without_false_positives(spark):
    def make_pair(pair_id, n_shared):
        common = [f"{pair_id}c{n}" for n in range(n_shared)]
        return [
            " ".join(common + [f"{pair_id}{side}{n}" for n in range(5)])
            for side in "ab"
        ]

    texts = [text for i in range(2000) for text in make_pair(i, 40 if i < 1500 else 39)]
    groups_df = group_near_duplicates(table(spark, texts), shingle_words=1)
    dropped = groups_df.where("NOT kept").collect()
    assert all(row.component_id == row.doc_id - 1 < 3000 for row in dropped)
    assert len(dropped) >= 0.999 * 1500


def test_threshold_pairs_meet_target_recall_at_max_depth(spark, monkeypatch):
    def stub_centres(members):
        return members.selectExpr("node", "0D AS similarity", "0L AS centre").distinct()

    # Zero capacity and zero similarity disable early stopping, so every path reaches maximum depth.
    monkeypatch.setattr(chosen_path, "_centres", stub_centres)
    forest = chosen_path.ChosenPathForest(threshold=0.8, recall=0.999, capacity=0)
    n_pairs = 1000
    rng = np.random.default_rng(17)
    left = rng.integers(
        1 << 16, size=(n_pairs, chosen_path.SKETCH_SIZE), dtype=np.uint16
    )
    right = np.where(rng.random(left.shape) < 0.8, left, ~left)
    rows = [(n, 1, sketch.tobytes()) for n, sketch in enumerate([*left, *right])]
    sketches = table(spark, rows, "doc_id bigint, weight bigint, sketch binary")
    groups_df = forest.candidate_groups(sketches).selectExpr(
        "pivot", f"doc_id % {n_pairs} AS pair"
    )
    matched_df = (
        groups_df.groupBy("pivot", "pair")
        .count()
        .where("count = 2")
        .select("pair")
        .distinct()
    )
    expected_misses = 0.001 * n_pairs
    assert n_pairs - matched_df.count() <= expected_misses + 3 * expected_misses**0.5


@pytest.mark.parametrize("words", [100, 700])
def test_shuffle_size_is_linear_for_templated_pages(spark, words, monkeypatch):
    rng, shuffle_counts = random.Random(22), []

    def make_words(count):
        return [f"w{rng.randrange(10**9)}" for _ in range(count)]

    def spy_map_groups(df, *args):
        shuffle_counts[-1] += df.count() * ("text" in df.columns)
        return batches.map_groups(df, *args)

    monkeypatch.setattr(near_duplicates, "map_groups", spy_map_groups)
    template = make_words(words)
    for count in (100, 400):
        suffixes = [make_words(words // 5) for _ in range(count)]
        suffixes += [
            suffix[: words // 12] + make_words(words // 5 - words // 12)
            for suffix in suffixes[:5]
        ]
        texts = {
            doc_id: " ".join(template + suffix)
            for doc_id, suffix in enumerate(suffixes)
        }
        shuffle_counts.append(0)
        actual = collect_groups(
            group_near_duplicates(table(spark, texts.items()), 2, capacity=40_000)
        )
        assert actual == reference_groups(texts, 2)
        assert len({root for _, root in actual.values()}) == count
    assert shuffle_counts[1] <= 5 * shuffle_counts[0]


def test_very_long_texts_are_compared_without_truncation(spark):
    rng = random.Random(23)
    prefix = random_text(rng, 100_000)
    suffix = random_text(rng, 100_000)
    texts = dict(
        enumerate(
            [
                f"{prefix} {suffix}",
                f"{prefix} {replace_random_words(rng, suffix, 500)}",
                prefix,
            ]
        )
    )
    groups_df = group_near_duplicates(table(spark, texts.items()))
    assert collect_groups(groups_df) == reference_groups(texts, 5)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(16).sample(range(100), 100)
    edges = [
        *pairwise(path),
        *((500, leaf) for leaf in range(200, 300)),
        (7, 7),
        (900, 900),
    ]
    roots = dict(
        connected_components(table(spark, edges, "node bigint, root bigint")).collect()
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 300), 500], 200
    )
