"""Detect personal data (PII) in text: contact details, account numbers and names."""

import ipaddress
import re
from collections.abc import Collection, Iterator
from typing import NamedTuple

from barloom.llm.names import (
    NAME_PREFILTER_PATTERN,
    Person,
    find_name_spans,
    extract_people,
)

# Patterns are compatible with both RE2 and ``re``. Earlier entries take precedence on overlap.
PII_PATTERNS = {
    "email": r"[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ipv6": r"\b[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}\b",
    "ipv4": r"\b[0-9]{1,3}(?:\.[0-9]{1,3}){3}\b",
    "ssn": r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
    "phone": (
        r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[.-][0-9]{4}\b"
        r"|\+[0-9]{1,3}(?:[ .-]?\([0-9]{1,4}\))?(?:[ .-]?[0-9]){6,12}\b"
    ),
    "card": r"\b(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})\b",
}

# Matches every text that contains PII, so RE2 can filter out non-matching texts in one pass.
PII_PREFILTER_PATTERN = f"[0-9@]|[A-Fa-f]::?[A-Fa-f]|{NAME_PREFILTER_PATTERN}"


class Mention(NamedTuple):
    """A PII occurrence, as a half-open span of code point offsets."""

    start: int
    end: int
    kind: str


def luhn_checksum(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is 0 for a valid card number."""
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10


def iban_checksum(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def find_people(text: str) -> list[Person]:
    """Return the people named in a text, including those identified only by an email address."""
    return extract_people(
        text, re.findall(PII_PATTERNS["email"], text) if "@" in text else []
    )


def find_mentions(text: str, known_names: Collection[str] = ()) -> list[Mention]:
    """Return the non-overlapping PII mentions in a text, sorted by position.

    ``known_names`` are full names to match even when the context does not identify them as names.
    """
    covered, mentions = bytearray(len(text)), []
    people = [
        *find_people(text),
        *(Person(tuple(name.split())) for name in known_names),
    ]
    name_mentions = (Mention(*span, "name") for span in find_name_spans(text, people))
    for mention in (*_find_structured_mentions(text), *name_mentions):
        if not any(covered[mention.start : mention.end]):
            covered[mention.start : mention.end] = b"\1" * (mention.end - mention.start)
            mentions.append(mention)
    return sorted(mentions)


def _find_structured_mentions(text: str) -> Iterator[Mention]:
    for kind, pattern in PII_PATTERNS.items():
        if kind == "email" and "@" not in text:
            continue
        for match in re.finditer(pattern, text):
            if _is_plausible(kind, match[0]):
                yield Mention(*match.span(), kind)


def _is_plausible(kind: str, value: str) -> bool:
    """Check whether a regex match is a plausible value for its PII type.

    16-digit card numbers skip the Luhn check, because a mistyped number is still sensitive.
    """
    normalized = re.sub("[ -]", "", value)
    if kind == "card":
        return len(normalized) == 16 or luhn_checksum(normalized) == 0
    if kind == "iban":
        return iban_checksum(normalized) == 1
    if kind == "ipv4":
        return all(int(octet) < 256 for octet in value.split("."))
    if kind == "ipv6":
        try:
            ipaddress.IPv6Address(value)
        except ValueError:
            return False
    return True
