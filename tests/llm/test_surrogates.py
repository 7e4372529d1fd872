"""Test PII replacement. All people, addresses, numbers and keys are synthetic."""

import ipaddress
import re
import unicodedata

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from barloom.llm import batches, queries
from barloom.llm.names import GIVEN_NAMES, HAN_SURNAMES
from barloom.llm.personal_data import iban_checksum, luhn_checksum, find_mentions
from barloom.llm.surrogates import SYLLABLES, Surrogates, replace_personal_data
from tests.llm.corpus import collect_by_id, table

GENERATOR = Surrogates(b"made up")
VALUES = {
    "ada.l7@post.example": "email",
    "+1 (017) 555-0142": "phone",
    "+44 20 7946 0321": "phone",
    "192.0.2.17": "ipv4",
    "2001:db8::8a2e:370": "ipv6",
    "4111 1111 1111 1111": "card",
    "1234567812345678": "card",
    "900-12-3456": "ssn",
    "GB82 WEST 1234 5698 7654 32": "iban",
}


def surrogates(text: str) -> list[str]:
    return [entity[-1] for entity in GENERATOR.rewrite(text)[1]]


def ends_with_given_name(surrogate: str, gender: str, script: str = "latin") -> bool:
    return surrogate.endswith(tuple(map(str.lower, GIVEN_NAMES[script, gender])))


def test_surrogates_preserve_type_and_format():
    rewritten, entities, _ = GENERATOR.rewrite("é " + ", or ".join(VALUES) + ".")
    replacements = dict(zip(VALUES, (entity[-1] for entity in entities)))
    assert [entity[0] for entity in entities] == list(VALUES.values())
    assert [(m.kind, m.start, m.end) for m in find_mentions(rewritten)] == [
        e[:3] for e in entities
    ]
    assert all(
        re.sub(r"\w", "x", a) == re.sub(r"\w", "x", b) and a != b
        for a, b in replacements.items()
    )
    assert replacements["+44 20 7946 0321"].startswith("+44 ") and ipaddress.ip_address(
        replacements["192.0.2.17"]
    )
    assert luhn_checksum(replacements["4111 1111 1111 1111"].replace(" ", "")) == 0
    assert (
        iban_checksum(replacements["GB82 WEST 1234 5698 7654 32"].replace(" ", "")) == 1
    )


def test_names_preserve_gender_and_script():
    surnames = {"latin": "Müller", "cyrillic": "Петрова", "greek": "Παππάς"}
    for (script, gender), names in GIVEN_NAMES.items():
        given_name, surname = surrogates(f"with {names[0]} {surnames[script]} today")
        assert (
            ends_with_given_name(given_name, gender, script)
            and surname != surnames[script]
        )
        assert all(
            unicodedata.name(char).startswith(script.upper()) for char in surname
        )
        assert surname.istitle() and (script != "cyrillic" or surname.endswith("ова"))


def test_mentions_of_same_value_share_surrogate():
    given_name, surname, repeated_surname, upper_surname, email = surrogates(
        "Mary Holt wrote. Later Holt, or HOLT, used mary.holt@post.example; Maryland is no name."
    )
    assert surname == repeated_surname == upper_surname.title() and email.startswith(
        f"{given_name}.{surname}@".lower()
    )
    international, national = surrogates("+1 (017) 555-0142 is 017-555-0142")
    assert re.sub(r"\D", "", international) == "1" + national.replace("-", "")


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("My name is Xanthe Okoro. Ask for Okoro.", "Xanthe Okoro Okoro"),
        ("Меня зовут Зоя Лунина", "Зоя Лунина"),
        ("Ask Prof. Dr. Xanthe Okoro-Lind about it.", "Xanthe Okoro Lind"),
        ("Ask Xanthe Okoro <xanthe.okoro7@post.example> in New York", "Xanthe Okoro"),
        ("xokoro@post.example belongs to Xanthe Okoro", "Xanthe Okoro"),
        (
            "Yesterday Xanthe Okoro met Tiberius Quill in Cape Town",
            "Xanthe Okoro Tiberius Quill",
        ),
        ("Dear Xanthe Okoro, ask for Yevgenia Nguyen", "Xanthe Okoro Yevgenia Nguyen"),
        ("The Mayor said that The Smith Company wrote", ""),
        ("My name is 王伟.", "王伟"),
        ("我叫李小龙，大家都认识李小龙。请问张伟先生在吗", "李小龙 李小龙 张伟"),
        ("Xanthe Okoro, info@post.example", ""),
        ("my name is not Important", ""),
        ("Anna Anna Anna", ""),
        ("Dr Dr Dr", ""),
    ],
)
def test_unlisted_names_are_detected_from_context(text, names):
    assert [
        text[m.start : m.end] for m in find_mentions(text) if m.kind == "name"
    ] == names.split()


def test_unlisted_name_and_email_get_consistent_surrogates():
    given_name, surname, email = surrogates("Xanthe Okoro <xanthe.okoro@post.example>")
    assert given_name != "Xanthe" and email.startswith(
        f"{given_name}.{surname}@".lower()
    )


def test_different_values_never_share_a_surrogate():
    addresses = {f"1.2.{a}.{b}" for a in range(10) for b in range(256)}
    words = {
        f"{a}{b}{c}{d}" for a in "JLM" for b in "aeiou" for c in "nrs" for d in "aeoy"
    }
    for kind, values in (("ipv4", addresses), ("name", words)):
        replacements = {value: GENERATOR.draw(kind, value) for value in values}
        assert len(set(replacements.values())) == len(values)
        assert all(value != surrogate for value, surrogate in replacements.items())


def test_surrogate_colliding_with_original_in_same_text_is_regenerated():
    originals = ["192.0.2.17"]
    for _ in range(3):
        originals.append(GENERATOR.draw("ipv4", originals[-1]))
    rewritten, _, collisions = GENERATOR.rewrite(" ".join(originals))
    assert collisions == 3 and len(set(rewritten.split()) - set(originals)) == 4
    names = GIVEN_NAMES["greek", "male"]
    replacements = set(surrogates(", ".join(f"Dr. {name}" for name in names)))
    assert len(replacements - set(names)) == len(names)


@settings(deadline=None)
@for_all(st.text(max_size=12), st.text(max_size=12))
def test_rewrite_preserves_length_for_arbitrary_names_and_emails(name, local_part):
    text = f"Dr. X{name} at a{local_part}@post.example"
    assert len(GENERATOR.rewrite(text)[0]) == len(text)


def test_surrogates_are_deterministic_per_key_across_documents(spark, monkeypatch):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 10)
    long = "word " * 300_000 + "192.0.2.17"
    docs = table(spark, ["é 192.0.2.17", "plain é 12 words", None, long])
    rows, other_key_rows = (
        collect_by_id(replace_personal_data(docs, key)) for key in (b"one", b"other")
    )
    assert rows[0].entities[0].surrogate == rows[3].entities[0].surrogate
    assert rows[0].text != other_key_rows[0].text
    assert (rows[1].text, rows[2].text, rows[2].entities) == (
        "plain é 12 words",
        None,
        [],
    )


def test_han_name_preserves_script_and_gets_valid_surname():
    [name] = surrogates("My name is 王伟")
    assert name[0] in HAN_SURNAMES.replace("王", "") and "CJK" in unicodedata.name(
        name[1]
    )


def test_name_surrogates_are_consistent_across_documents_and_preserve_gender(spark):
    joined_names = ", ".join(f"{name} Holt" for name in GIVEN_NAMES["latin", "male"])
    texts = [
        "Ms. Xanthe Okoro is here.",
        "Xanthe Okoro",
        "xanthe.okoro@post.example",
        "Tiberius Quill said that he would come.",
        "John Holt",
        f"John Holt, {joined_names}",
    ]
    rows = collect_by_id(replace_personal_data(table(spark, texts), b"made up"))
    actual = [
        [entity.surrogate for entity in rows[doc_id].entities] for doc_id in range(6)
    ]
    assert actual[0] == actual[1] and actual[2][0].startswith(
        ".".join(actual[0]).lower()
    )
    assert ends_with_given_name(actual[0][0], "female") and ends_with_given_name(
        actual[3][0], "male"
    )
    assert actual[4] == actual[5][:2]


def test_given_names_stay_distinct_across_corpus_when_surrogates_collide(
    spark, monkeypatch
):
    monkeypatch.setitem(SYLLABLES, "greek", ("κ", "α"))
    names = GIVEN_NAMES["greek", "male"]
    assert len({GENERATOR.draw("name", name) for name in names}) < len(names)
    docs = table(spark, [f"Dr. {name}" for name in names] * 2)
    rows = collect_by_id(replace_personal_data(docs, b"made up"))
    assert len({row.text for row in rows.values()}) == len(names)
    assert all(rows[n].text == rows[n + len(names)].text for n in range(len(names)))
