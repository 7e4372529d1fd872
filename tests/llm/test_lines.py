import random
from fractions import Fraction

import pytest

from barloom.llm import batches, lines, queries
from barloom.llm.lines import remove_similar_lines
from tests.llm.corpus import collect_by_id, replace_random_words, random_text, table


def reference_line_dedup(texts: dict, threshold: str) -> dict:
    """Return the removed line numbers and remaining text for each document."""
    (numerator, denominator), seen, results = (
        Fraction(threshold).as_integer_ratio(),
        set(),
        {},
    )
    for doc_id, text in sorted(texts.items()):
        removed, remaining = [], []
        for line_no, line in enumerate((text or "").split("\n")):
            tokens = frozenset(line.encode().lower().split())
            if tokens and any(
                denominator * len(tokens & prev) >= numerator * len(tokens | prev)
                for prev in seen
            ):
                removed.append(line_no)
            else:
                remaining.append(line)
            seen.add(tokens)
        results[doc_id] = removed, text and "\n".join(remaining)
    return results


def assert_exact(spark, texts: dict, threshold: str, **options):
    rows = collect_by_id(
        remove_similar_lines(table(spark, texts.items()), float(threshold), **options)
    )
    actual = {doc_id: (row.removed_lines, row.text) for doc_id, row in rows.items()}
    assert actual == reference_line_dedup(texts, threshold)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(13)
    all_lines = [
        " ".join(rng.sample("abcdefghijKÉé", rng.randint(1, 9))) for _ in range(250)
    ]
    for size in (10, 30, 175, 350):
        base = " ".join(f"w{size}-{i}" for i in range(size))
        all_lines += [
            replace_random_words(rng, base, rng.randint(0, size // 5))
            for _ in range(25)
        ]
        all_lines += [
            base.rsplit(" ", n_dropped)[0]
            for n_dropped in (size // 5 + 1, size // 5, size // 10)
        ]
    all_lines += ["", " \t", "Same line.\r", "same  LINE."] * 5
    rng.shuffle(all_lines)
    docs = ["\n".join(all_lines[i : i + 4]) for i in range(0, len(all_lines), 4)] + [
        None,
        "",
        "\n",
    ]
    return dict(zip(rng.sample(range(-500, 500), len(docs)), docs))


@pytest.mark.parametrize(("threshold", "block_rows"), [("0.8", 2048), ("0.6", 5)])
def test_line_dedup_matches_brute_force(spark, texts, threshold, block_rows):
    assert_exact(spark, texts, threshold, block_rows=block_rows)


def test_blocking_unranked_tokens_and_shuffle_joins_preserve_results(
    spark, texts, at_scale, monkeypatch
):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 2000)
    monkeypatch.setattr(lines, "RANKED_TOKENS", 0)
    with at_scale(100):
        assert_exact(spark, texts, "0.8", block_rows=8)


def make_single_slot_line(number):
    return f"please sign in to read about this item{number}"


def make_multi_slot_line(number):
    """Build a templated line such that any two distinct lines differ in at least two slots."""
    digits = [number // 9**place % 9 for place in range(3)]
    return " ".join(
        f"slot{n}={value}" for n, value in enumerate([*digits, sum(digits) % 9])
    )


@pytest.mark.parametrize("template", [make_single_slot_line, make_multi_slot_line])
def test_shuffle_size_is_linear_for_templated_lines(spark, template, monkeypatch):
    def spy_map_groups(df, *args):
        shuffle_counts.append(df.count())
        return batches.map_groups(df, *args)

    monkeypatch.setattr(lines, "map_groups", spy_map_groups)
    shuffle_counts = []
    all_lines = [
        template(number) for number in random.Random(1).sample(range(729), 720)
    ]
    all_lines.insert(360, all_lines[0].rpartition(" ")[0])
    assert_exact(
        spark,
        dict(enumerate([*all_lines, f"{all_lines[9]} more"])),
        "0.8",
        block_rows=8,
    )
    assert sum(shuffle_counts) <= 4 * len(all_lines)


def test_removes_only_duplicate_lines_from_very_long_text(spark):
    rng = random.Random(14)
    unique_lines = [f"line {i}" for i in range(50_000)]
    long_line = random_text(rng, 20_000)
    text = "\n".join(
        [
            *unique_lines,
            long_line,
            *unique_lines,
            replace_random_words(rng, long_line, 50),
        ]
    )
    deduped_df = remove_similar_lines(table(spark, [text])).where("length(text) > 0")
    assert deduped_df.first().text == "\n".join([*unique_lines, long_line])
