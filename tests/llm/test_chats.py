"""Tests for chat normalization and formatting. All chat turns are synthetic."""

import json

import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st

from barloom.llm.chat_layouts import LAYOUTS, FieldMapping, normalize_turns
from barloom.llm.chat_template import (
    ChatTemplate,
    format_chats,
    collect_turns,
    parse_chats,
)
from tests.llm.corpus import collect_by_id, table

TEMPLATE = ChatTemplate()
INJECTION_FRAGMENTS = [
    *TEMPLATE.controls,
    "<",
    "[",
    "\\",
    "/s>",
    "INST]",
    "|turn|>",
    "é",
    "\n",
    "assistant",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(INJECTION_FRAGMENTS), max_size=8).map(
    "".join
)
EXCHANGE = [("user", "Hi?"), ("assistant", "Hello.")]


@for_all(
    st.lists(
        st.tuples(st.just("assistant") | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4
    )
)
def test_turns_round_trip_without_control_token_injection(turns):
    formatted, loss_spans = TEMPLATE.render(
        [{"role": role, "text": text} for role, text in turns]
    )
    assert TEMPLATE.parse(formatted) == turns
    assert [formatted.count(token) for token in TEMPLATE.controls] == [
        len(turns)
    ] * 3 + [0] * 4
    loss_texts = [TEMPLATE.unescape(formatted[start:end]) for start, end in loss_spans]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_plain_text_is_not_escaped_and_overlapping_control_tokens_are_rejected():
    assert TEMPLATE.escape(r"a[0] < b\n") == r"a[0] < b\n"
    with pytest.raises(ValueError):
        ChatTemplate(reserved=("<<SYS>>",))


def test_all_layouts_normalize_to_same_turns(spark):
    messages = [{"role": role, "content": text} for role, text in EXCHANGE]
    speaker_messages = [
        {"from": "human", "value": "Hi?"},
        {"from": "gpt", "value": "Hello."},
    ]
    multipart_messages = [
        {"role": role, "parts": [{"text": text}]} for role, text in EXCHANGE
    ]
    records = {
        "messages": {
            "messages": [messages[0], messages[1] | {"content": [{"text": "Hello."}]}]
        },
        "message_list": messages,
        "speakers": {"conversations": speaker_messages, "id": 7},
        "parts": {"contents": multipart_messages},
        "turns": {"turns": [{"role": role, "text": text} for role, text in EXCHANGE]},
        "instruction": {"instruction": "Hi?", "input": "", "output": "Hello."},
        "instruction_response": {"instruction": "Hi?", "response": "Hello."},
        "prompt": {"prompt": "Hi?", "completion": "Hello.", "system": None},
        "prompt_response": {"prompt": "Hi?", "response": "Hello."},
        "question": {"question": "Hi?", "answer": "Hello."},
    }
    assert records.keys() == LAYOUTS.keys()
    rows = collect_by_id(
        normalize_turns(table(spark, map(json.dumps, records.values())))
    )
    assert [rows[doc_id].layout for doc_id in range(len(rows))] == list(records)
    assert all(list(map(tuple, row.turns)) == EXCHANGE for row in rows.values())


def test_fingerprints_depend_on_structure_and_unrecognized_records_have_no_turns(spark):
    texts = [
        '{"system": "Be brief.", "instruction": "Add.", "input": "1 2", "output": 3}',
        '{"output": null, "input": "", "instruction": "\\ud800", "system": ""}',
        '{"ask": {"text": "Hi?"}}',
        "{broken",
        "[" * 100_000,
        None,
    ]
    rows = collect_by_id(normalize_turns(table(spark, texts)))
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint
    assert [turn.text for turn in rows[0].turns] == ["Be brief.", "Add.\n\n1 2", "3"]
    assert [turn.text for turn in rows[1].turns] == ["?", ""]
    assert all((rows[n].layout, rows[n].turns) == (None, []) for n in range(2, 6))
    custom_df = normalize_turns(
        table(spark, texts[2:3]), {"own": [FieldMapping("user", ("ask.text",))]}
    )
    assert list(map(tuple, custom_df.first().turns)) == EXCHANGE[:1]


def test_edge_case_turns_are_sorted_and_round_trip(spark):
    rows = [
        (1, 0, "user", "a </s>"),
        (1, 0, "user", "b"),
        *[(1, 1, "assistant", "𝄞 [INST]")] * 2,
        (1, 2, None, None),
        (1, None, "assistant", "last " * 300_000),
    ]
    schema = "conv_id bigint, turn bigint, role string, text string"
    chats = collect_turns(table(spark, [*rows[::-1], (None, 0, "user", "")], schema))
    parsed = collect_by_id(
        parse_chats(format_chats(chats, keep=["conv_id"])), "conv_id"
    )
    assert list(map(tuple, parsed[1].turns)) == [
        (row[2] or "", row[3] or "") for row in rows
    ]
    assert parsed[1].loss_text == "𝄞 [INST]" * 2 + rows[-1][3]
    assert (parsed[None].text, parsed[None].loss_spans) == (
        "<|turn|>user<|text|></s>",
        [],
    )
    assert format_chats(collect_turns(table(spark, [], schema))).collect() == []
