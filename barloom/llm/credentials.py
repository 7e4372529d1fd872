"""Detect secrets, including weak matches that are only reported near other credential parts."""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barloom.llm.batches import add_computed_columns

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

# An identifier or endpoint is harmless without a secret; a secret is usable with either.
COMPLEMENTARY_ROLES = {
    IDENTIFIER: (SECRET,),
    SECRET: (IDENTIFIER, ENDPOINT),
    ENDPOINT: (SECRET,),
}

# A blank line, a "[section]" header, a "---" divider or a code fence starts a new scope.
SCOPE_BREAK_PATTERN = re.compile(
    r"\n[ \t]*(?:\[[^\[\]\n]+\][ \t]*|---+[ \t]*|```\w*[ \t]*)?\r?(?=\n)"
)

FINDINGS_SCHEMA = (
    "findings array<struct<kind string, role string, start bigint, end bigint, scope bigint,"
    " weak boolean, partners array<struct<kind string, start bigint, end bigint>>>>"
)


@dataclass(frozen=True)
class Detector:
    """A regex detector for one part of a credential. ``pattern`` must be valid in RE2 and ``re``.

    Matches are leftmost and non-overlapping. A match is kept only if its ``value`` group (or the
    whole match, if there is no such group) fully matches ``accept``. When ``in_links`` is false,
    matches inside an endpoint are dropped: a long URL path can look like a key, but must not count
    as evidence for reporting the URL that contains it.
    """

    kind: str
    role: str
    pattern: str
    accept: str = ".*"
    weak: bool = True
    in_links: bool = True

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the ``(start, end)`` code point offsets of each accepted match."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if re.fullmatch(self.accept, match.groupdict().get("value", match[0])):
                yield match.span()


def _assignment_pattern(
    key_pattern: str, value_pattern: str = "[A-Za-z0-9+/_.=-]+"
) -> str:
    return rf"""(?i:{key_pattern})["']?\x20*[:=]\x20*["']?(?P<value>{value_pattern})"""


_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_PASSWORD_NAMES = (
    rf"{_SECRET_NAMES}|passphrase|pwd|(?:access|account|private|secret)_?key"
)
_ID_NAMES = (
    r"user(?:_?name)?|login|\buid|(?:client|app|key|tenant)_?id|account_?(?:name|s?id)"
)
_HOST_NAMES = "host(?:name)?|server|endpoint"
_SCHEMES = (
    r"https?|s?ftp|ssh|s3|ldaps?|amqps?|rediss?|mysql|postgres(?:ql)?|mongodb(?:\+srv)?"
)
_UNQUOTED_VALUE = r"""[^\s"'<>,;]+"""
_NO_PLACEHOLDER = r"(?![$%{]|[*xX.]+$|(?i:none|null|true|false)$)"
_MIXED_CHARACTERS = r"(?=.*[a-z])(?=.*[A-Z])(?=.*\d).*"
_IPV4_ENDPOINT = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\b\.?){4}(?::\d+)?"

DETECTORS = (
    Detector(
        "assign", SECRET, _assignment_pattern(_SECRET_NAMES), ".{12,}", weak=False
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{14,}", weak=False),
    Detector("hex", SECRET, "[0-9a-f]{16,}", weak=False),
    Detector(
        "password",
        SECRET,
        _assignment_pattern(_PASSWORD_NAMES, _UNQUOTED_VALUE),
        _NO_PLACEHOLDER + ".{4,}",
    ),
    Detector(
        "opaque",
        SECRET,
        "[A-Za-z0-9+/_-]{24,}={0,2}",
        _MIXED_CHARACTERS,
        in_links=False,
    ),
    Detector(
        "url_login", SECRET, r"//[^\s/:@]+:(?P<value>[^\s/@]+)@", _NO_PLACEHOLDER + ".+"
    ),
    Detector(
        "account",
        IDENTIFIER,
        _assignment_pattern(_ID_NAMES, _UNQUOTED_VALUE),
        _NO_PLACEHOLDER + ".+",
    ),
    Detector("key_id", IDENTIFIER, r"\b(?:ASIA[A-Z0-9]{16}|AC[0-9a-f]{32})\b"),
    Detector("url", ENDPOINT, f"(?i:{_SCHEMES})://{_UNQUOTED_VALUE}"),
    Detector(
        "host",
        ENDPOINT,
        _assignment_pattern(_HOST_NAMES, _UNQUOTED_VALUE),
        _NO_PLACEHOLDER + ".+",
    ),
    Detector(
        "address", ENDPOINT, r"\b\d{1,3}(?:\.\d{1,3}){3}(?::\d{1,5})?\b", _IPV4_ENDPOINT
    ),
)


def scan_credentials(
    docs: DataFrame,
    reach: int = 200,
    detectors: Sequence[Detector] = DETECTORS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``findings`` column listing the secrets and related credential parts in each text.

    Matches from strong detectors are always reported. A weak match, such as a short password,
    username or host, is reported only when a complementary part is in the same scope and within
    ``reach`` characters. ``partners`` lists one such part per complementary role. A weak match that
    overlaps a strong or earlier match with the same role is dropped as a duplicate.

    Findings are sorted by start offset, then by detector; spans are half-open code point ranges.
    Each row is scanned independently and in full, without a shuffle, so duplicate rows produce
    identical findings. NULL or empty text has no findings.
    """

    def scan_chunk(texts: pa.Array) -> dict:
        detectors_by_row: dict[int, list[Detector]] = {}
        for detector in detectors:
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, detector.pattern)
            ):
                detectors_by_row.setdefault(row.as_py(), []).append(detector)
        findings = [[]] * len(texts)
        for row, row_detectors in detectors_by_row.items():
            scopes = groupby(
                _candidates(texts[row].as_py(), row_detectors), itemgetter("scope")
            )
            findings[row] = [
                finding
                for _, parts in scopes
                for finding in _link_credential_parts(list(parts), reach)
            ]
        return {"findings": findings}

    return add_computed_columns(docs, FINDINGS_SCHEMA, scan_chunk, keep)


class _IntervalIndex:
    """The build side of an interval join, with O(log n) lookups. Parts must be sorted by start."""

    def __init__(self, parts: Sequence[dict]):
        self.starts = [part["start"] for part in parts]
        self.furthest = list(
            accumulate(parts, lambda a, b: max(a, b, key=itemgetter("end")))
        )

    def touching(self, start: int, end: int) -> dict | None:
        """Return a part that overlaps or is adjacent to the interval, or ``None``."""
        idx = bisect_right(self.starts, end)
        candidate = self.furthest[idx - 1] if idx else None
        return candidate if candidate and candidate["end"] >= start else None


def _candidates(text: str, detectors: Sequence[Detector]) -> Iterator[dict]:
    """Yield matches sorted by start offset, skipping weak matches that duplicate another."""
    scope_breaks = [match.start() for match in SCOPE_BREAK_PATTERN.finditer(text)]
    parts = [
        vars(detector) | {"start": start, "end": end}
        for detector in detectors
        for start, end in detector.spans(text)
    ]
    parts.sort(key=itemgetter("start"))
    strong_indexes = _index_by_role([p for p in parts if not p["weak"]])
    endpoint_index = _index_by_role(parts)[ENDPOINT]
    max_end_by_role = dict.fromkeys(COMPLEMENTARY_ROLES, 0)
    for part in parts:
        role, start, interior = (
            part["role"],
            part["start"],
            (part["start"] + 1, part["end"] - 1),
        )
        is_duplicate = part["weak"] and (
            start < max_end_by_role[role] or strong_indexes[role].touching(*interior)
        )
        if not is_duplicate and (
            part["in_links"] or not endpoint_index.touching(*interior)
        ):
            max_end_by_role[role] = max(max_end_by_role[role], part["end"])
            yield part | {"scope": bisect_right(scope_breaks, start)}


def _index_by_role(parts: Sequence[dict]) -> dict[str, _IntervalIndex]:
    return {
        role: _IntervalIndex([p for p in parts if p["role"] == role])
        for role in COMPLEMENTARY_ROLES
    }


def _link_credential_parts(parts: Sequence[dict], reach: int) -> Iterator[dict]:
    """Join each part in a scope to nearby complementary parts, dropping unmatched weak parts."""
    role_indexes = _index_by_role(parts)
    for part in parts:
        window = part["start"] - reach, part["end"] + reach
        nearby_parts = (
            role_indexes[role].touching(*window)
            for role in COMPLEMENTARY_ROLES[part["role"]]
        )
        partners = [other for other in nearby_parts if other]
        if partners or not part["weak"]:
            yield part | {"partners": partners}
