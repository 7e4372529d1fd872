"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENT_SCHEMA = "doc_id bigint, text string"


def random_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ru te sa no pe"
) -> str:
    """Generate a text of random words with one to four syllables each."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with random tokens."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def table(spark, data, schema=DOCUMENT_SCHEMA):
    """Create a multi-partition DataFrame from row tuples or texts, which get IDs starting at 0."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(data)
    ]
    return spark.createDataFrame(rows, schema)


def collect_by_id(df, key="doc_id") -> dict:
    rows = df.collect()
    assert len(rows) == len({row[key] for row in rows})
    return {row[key]: row for row in rows}
