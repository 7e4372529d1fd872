"""Tests for credential scanning. All credentials, accounts and hosts are fake."""

import hashlib
import random
import re

from barloom.llm import queries
from barloom.llm.credentials import COMPLEMENTARY_ROLES, scan_credentials
from tests.llm.corpus import table

ACCESS_ID = "AKIA" + "MADEUP" * 3
OPAQUE_KEY = "MadeUp0Key/" * 4
SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
HIGH_CONFIDENCE_RULES = {
    "assign": (
        rf"""(?ai)({SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
        12,
    ),
    "access": ("()(AKIA[A-Z0-9]+)", 18),
    "hex": ("()([0-9a-f]+)", 16),
}


def reference_credential_spans(text) -> list:
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in HIGH_CONFIDENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[2]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_weak_findings_require_nearby_complementary_role_in_same_scope(spark):
    expected = {
        f"key {OPAQUE_KEY}": [],
        f"{ACCESS_ID} and {OPAQUE_KEY}": ["access", "opaque"],
        f"{ACCESS_ID}\n\n{OPAQUE_KEY}": ["access"],
        f"{ACCESS_ID}{' far' * 60} {OPAQUE_KEY}": ["access"],
        "password: tulip7": [],
        "user=ada host=db.invalid": [],
        "é user=ada\npassword: tulip7\nhost=db.invalid": [
            "account",
            "password",
            "host",
        ],
        "[one]\nuser=ada\n[two]\npassword=tulip7": [],
        "user=ada password=${FROM_ENV}": [],
        "postgres://ada:tulip7@db.invalid/shop": ["url", "url_login"],
        f"https://files.invalid/{OPAQUE_KEY}": [],
        "10.0.0.1 token=abcdefghijklm 999.0.0.1": ["address", "assign"],
        "": [],
        None: [],
    }
    rows = scan_credentials(table(spark, expected)).collect()
    assert {
        row.text: [finding.kind for finding in row.findings] for row in rows
    } == expected


def test_linked_findings_match_brute_force(spark):
    rng = random.Random(3)
    roles = {
        "user=ada": "identifier",
        "pwd=tulip7": "secret",
        "host=db.invalid": "endpoint",
    }
    fragments = [*roles, "\n\n", "and so on", "and so on and on"]
    texts = [" ".join(rng.choices(fragments, k=25)) for _ in range(100)]
    for row in scan_credentials(table(spark, texts), reach=20).collect():
        spans = [
            (roles[m[0]], *m.span()) for m in re.finditer("|".join(roles), row.text)
        ]
        expected = [
            (role, start, end)
            for role, start, end in spans
            if any(
                other_role in COMPLEMENTARY_ROLES[role]
                and max(start, other_start) - min(end, other_end) <= 20
                and "\n\n"
                not in row.text[min(end, other_end) : max(start, other_start)]
                for other_role, other_start, other_end in spans
            )
        ]
        assert [
            (finding.role, finding.start, finding.end) for finding in row.findings
        ] == expected


def test_high_confidence_findings_are_always_reported(spark):
    rng = random.Random(4)
    fragments = [
        "token",
        "SECRET",
        "api_key",
        "toKen",
        "=",
        ": ",
        "'",
        "é ",
        "AKIA",
        "B7" * 4,
    ]
    texts = ["".join(rng.choices([*fragments, "0a1b2c3d"], k=40)) for _ in range(300)]
    texts.append(f"{ACCESS_ID} pwd=tulip7 " * 5000)
    for row in scan_credentials(table(spark, texts)).collect():
        actual = [
            (finding.kind, finding.start, finding.end)
            for finding in row.findings
            if not finding.weak
        ]
        assert actual == reference_credential_spans(row.text)
