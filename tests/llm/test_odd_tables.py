"""Test every operator on empty tables, NULLs, duplicate rows and conflicting column names."""

import random

import pytest
from pyspark.sql import functions as F

from barloom.llm.chat_layouts import normalize_turns
from barloom.llm.chat_template import format_chats, collect_turns, parse_chats
from barloom.llm.credentials import scan_credentials
from barloom.llm.decontamination import find_contamination
from barloom.llm.domains import DomainClassifier
from barloom.llm.importance import importance_resample
from barloom.llm.languages import fit_language_model, identify_languages
from barloom.llm.lines import remove_similar_lines
from barloom.llm.mixing import mix_domains
from barloom.llm.near_duplicates import drop_near_duplicates
from barloom.llm.repetition import evaluate_repetition
from barloom.llm.substrings import remove_repeated_substrings
from barloom.llm.surrogates import replace_personal_data
from tests.llm.corpus import random_text, table

TEXT = random_text(random.Random(17), 60)
ROWS = [
    (1, TEXT),
    (1, TEXT),
    (1, "a"),
    (2, TEXT),
    (3, None),
    (4, ""),
    (None, TEXT),
    (None, None),
]

# Names that collide with the operators' intermediate and output columns, respectively.
PASSTHROUGH_COLUMNS = [
    "row",
    "count",
    "first",
    "window",
    "node",
    "dropped_id",
    "kept_0",
    "a.b `c`",
]
RESULT_COLUMNS = (
    "N_WORDS passed findings score languages posterior rate copies matches contaminated turns"
    " removed_spans n_bytes removed_lines n_lines entities n_collisions kept component_id"
    " n_features Weight RANK"
).split()


def run_contamination_check(docs):
    return find_contamination(
        docs, table(docs.sparkSession, [TEXT], "item_id int, text string")
    )


ROW_WISE_OPERATORS = {
    "repetition": evaluate_repetition,
    "credentials": scan_credentials,
    "languages": lambda docs: identify_languages(docs, fit_language_model(docs)),
    "mixing": lambda docs: mix_domains(
        docs, DomainClassifier(("a",), (1.0,), {}), {"a": 1}
    ).docs,
    "decontamination": run_contamination_check,
    "chats": normalize_turns,
    "importance": lambda docs: importance_resample(docs, docs, percent=50),
    "surrogates": lambda docs: replace_personal_data(docs, b"key"),
}
DEDUP_OPERATORS = {
    "substrings": remove_repeated_substrings,
    "lines": remove_similar_lines,
    "near_duplicates": drop_near_duplicates,
}
OPERATORS = ROW_WISE_OPERATORS | DEDUP_OPERATORS


def make_edge_case_table(spark, rows):
    extra_columns = (
        F.lit("mine").alias(name)
        for name in ["lang", *PASSTHROUGH_COLUMNS, *RESULT_COLUMNS]
    )
    return table(spark, rows).select("*", *extra_columns)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_returns_no_rows(spark, name):
    assert OPERATORS[name](make_edge_case_table(spark, [])).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_nulls_duplicates_and_conflicting_columns(spark, name):
    result = OPERATORS[name](make_edge_case_table(spark, ROWS))
    rows = result.collect()
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    assert all(row[column] == "mine" for row in rows for column in PASSTHROUGH_COLUMNS)
    expected = {
        "substrings": [(1, TEXT), (2, ""), (3, ""), (4, ""), (None, TEXT), (None, "")],
        "lines": [(1, TEXT), (2, ""), *ROWS[4:]],
        "near_duplicates": [(1, TEXT), *ROWS[4:]],
    }.get(name, ROWS)
    assert sorted(((row.doc_id, row.text) for row in rows), key=str) == sorted(
        expected, key=str
    )


@pytest.mark.parametrize("rows", [[], ROWS], ids=["empty", "odd"])
def test_edge_case_turns_round_trip_through_chat_template(spark, rows):
    turns = make_edge_case_table(spark, rows).selectExpr(
        "*", "doc_id conv_id", "1 turn", "'user' role"
    )
    chats = collect_turns(turns).withColumns(
        dict.fromkeys(["loss_spans", *PASSTHROUGH_COLUMNS], F.lit(0))
    )
    parsed = parse_chats(format_chats(chats)).collect()
    actual = [(row.conv_id, turn.text) for row in parsed for turn in row.turns]
    assert sorted(actual, key=str) == sorted(
        ((key, text or "") for key, text in rows), key=str
    )
    assert all(row[column] == 0 for row in parsed for column in PASSTHROUGH_COLUMNS)
