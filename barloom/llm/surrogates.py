"""Replace PII with keyed, format-preserving surrogates, so texts stay natural and consistent.

Each value is ranked among all values of its format, then advanced along a keyed cyclic permutation
of that domain. For a given key, a value therefore has the same surrogate in every document and run,
and distinct values never share one. Given names need more than their format: evidence about them
is first aggregated from all texts, and their surrogates are checked for collisions corpus-wide.
"""

import hashlib
import math
import re
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import batched, count, takewhile

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import add_computed_columns
from barloom.llm.names import (
    GENDERS,
    GIVEN_NAMES,
    HAN_SURNAMES,
    NAME_PREFILTER_PATTERN,
    WORD_PATTERN,
    find_capitalised_pairs,
    detect_script,
)
from barloom.llm.personal_data import (
    PII_PREFILTER_PATTERN,
    PII_PATTERNS,
    iban_checksum,
    luhn_checksum,
    find_mentions,
    find_people,
)
from barloom.operators.columns import aggregate, with_columns
from barloom.session import broadcast_if_small, save_state

FEISTEL_ROUNDS = 8

# Consonants and vowels for the syllables that distinguish surrogate given names from real ones.
SYLLABLES = {
    "latin": ("bdfgjklmnprstvz", "aeiou"),
    "cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "greek": ("βγδζθκλμνπρτφ", "αειο"),
}

# Vowels and consonants of the Latin, Cyrillic and Greek scripts, and digits. A character is
# replaced within its class, which preserves a word's script and keeps it pronounceable.
CHARACTER_CLASSES = (
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    "àáâãäåèéêëìíîïòóôõöøùúûü",
    "çčłñńřśšžż",
    "аеёиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρτφχψ",
    HAN_SURNAMES,
    string.digits,
)
CHAR_TO_CLASS = {char: members for members in CHARACTER_CLASSES for char in members}

# Endings that mark a name's gender are preserved. Slavic and Greek ones include their consonants.
GENDERED_ENDING_PATTERN = re.compile(
    "(?:[ое]ва?|ина?|ск(?:ий|ая)|[oe]va?|sk[aiy]|[οηα]ς|ου|[aoаяαη])$"
)

# IPv4 octet values, grouped by number of digits.
OCTETS_BY_WIDTH = {
    width: [str(value) for value in range(256) if len(str(value)) == width]
    for width in (1, 2, 3)
}

ENTITIES_TYPE = "array<struct<kind string, start bigint, end bigint, surrogate string>>"
TEXT_KEY_EXPR = "xxhash64(string(text))"
GENDER_VOTES = {"female": 1, None: 0, "male": -1}


def replace_personal_data(
    docs: DataFrame, key: bytes, keep: Sequence[str] | None = None
) -> DataFrame:
    """Rewrite ``text`` with surrogates for e-mail and IP addresses, numbers and names.

    A surrogate preserves the original's type and format: separators, case, country code, top-level
    domain and checksum validity; names also keep their script and gender. Variants of one value,
    such as a phone number with different separators or a surname alone or inside an address, get
    the same surrogate. Adds ``entities``, with code-point offsets into the original text, and
    ``n_collisions``.

    A full name identified as a person in any text is replaced in all texts. A given name whose
    gender is listed, or inferred from titles and pronouns in the corpus, becomes a listed name of
    that gender prefixed with generated syllables. On a collision with a real name or another
    surrogate it gets one more syllable, consistently across texts, so surrogates never run out.

    Any other surrogate that collides with a real value in the same text is regenerated, for that
    text only, until it differs from all real values and other surrogates there; ``n_collisions``
    counts these.

    Texts are never truncated. A NULL text stays NULL, a text without PII is unchanged, and
    duplicate rows get identical results. Anyone with ``key`` can reverse the replacement.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    generator = Surrogates(hashlib.blake2b(key).digest())

    def rewrite_batch(
        texts: pa.Array, null_mask: pa.Array, known_names: pa.Array
    ) -> dict:
        rewritten = [
            None if is_null else t
            for t, is_null in zip(texts.to_pylist(), null_mask.to_pylist())
        ]
        entities = [[]] * len(texts)
        collisions = [0] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, PII_PREFILTER_PATTERN)
        ).to_pylist():
            row_generator = replace(
                generator, names=dict(known_names[row].as_py() or ())
            )
            rewritten[row], entities[row], collisions[row] = row_generator.rewrite(
                rewritten[row]
            )
        return {"text": rewritten, "entities": entities, "n_collisions": collisions}

    # Avoid column name clashes in the join by reusing two columns that are overwritten anyway.
    known_names = broadcast_if_small(
        _names_by_text(docs, generator).toDF("entities", "n_collisions")
    )
    keyed = docs.drop("n_collisions").withColumn("entities", F.expr(TEXT_KEY_EXPR))
    with_names = keyed.join(known_names, "entities", "left").withColumn(
        "entities", F.isnull("text")
    )
    schema = f"text string, entities {ENTITIES_TYPE}, n_collisions bigint"
    return add_computed_columns(
        with_names, schema, rewrite_batch, keep, using=["entities", "n_collisions"]
    )


def _names_by_text(docs: DataFrame, generator: "Surrogates") -> DataFrame:
    """Map the names in each distinct text to their corpus-wide gender and surrogate step."""

    def extract_candidates(texts: pa.Array) -> dict:
        prefilter_mask = pc.match_substring_regex(
            texts, f"@|{NAME_PREFILTER_PATTERN}"
        ).to_pylist()
        return {
            "seen": [
                _extract_name_candidates(t.as_py()) if is_match else []
                for t, is_match in zip(texts, prefilter_mask)
            ]
        }

    def generate_surrogates(
        names: pa.Array, genders: pa.Array, steps: pa.Array
    ) -> dict:
        columns = (column.to_pylist() for column in (names, genders, steps))
        return {"surrogate": list(map(generator.given_name, *columns))}

    texts = docs.selectExpr(f"{TEXT_KEY_EXPR} AS key", "text")
    schema = "seen array<struct<name string, is_sure boolean, vote int>>"
    candidates = save_state(
        add_computed_columns(texts, schema, extract_candidates, ["key"]).selectExpr(
            "key", "inline(seen)"
        )
    )
    gender = "CASE signum(sum(vote)) WHEN 1 THEN 'female' WHEN -1 THEN 'male' END"
    names = aggregate(
        candidates.where("is_sure"), ["name"], {"gender": gender, "step": "1"}
    )
    while True:
        with_text = names.withColumn("text", F.col("name"))
        input_columns = ["gender", "step"]
        names = save_state(
            add_computed_columns(
                with_text,
                "surrogate string",
                generate_surrogates,
                names.columns,
                input_columns,
            )
        )
        assignments = (
            names.select("surrogate", "name")
            .union(names.selectExpr("name", "''"))
            .dropna()
        )
        owners = aggregate(assignments, ["surrogate"], {"owner": "min(name)"})
        with_owners = names.join(owners, "surrogate", "left")
        if with_owners.where("name != owner").isEmpty():
            break
        updated = with_columns(
            with_owners, {"step": "IF(name != owner, step + 1, step)"}
        )
        names = updated.select("name", "gender", "step")
    aggregations = {
        "names": "map_from_entries(collect_set(struct(name, struct(gender, step))))"
    }
    return aggregate(candidates.join(names, "name"), ["key"], aggregations)


def _extract_name_candidates(text: str) -> list[tuple[str, bool, int]]:
    """Return ``(name, is_sure, gender vote)`` for candidate full and lowercased single names."""
    local_parts = (
        email.partition("@")[0] for email in re.findall(PII_PATTERNS["email"], text)
    )
    email_words = (
        WORD_PATTERN.findall(" ".join(local_parts).lower()) if "@" in text else []
    )
    candidates = {
        (name, name in GENDERS, GENDER_VOTES[GENDERS.get(name)]) for name in email_words
    }
    for pair in find_capitalised_pairs(text):
        candidates.update(
            (name, False, 0) for name in (" ".join(pair), *map(str.lower, pair))
        )
    for person in find_people(text):
        candidates.add((" ".join(person.words[:2]), True, 0))
        for index, name in enumerate(map(str.lower, person.words)):
            inferred_gender = (
                person.gender if index == 0 < len(person.words) - 1 else None
            )
            candidates.add(
                (name, True, GENDER_VOTES[GENDERS.get(name, inferred_gender)])
            )
    return list(candidates)


@dataclass(frozen=True)
class Surrogates:
    """Generates surrogates for one key. ``step`` is the offset along the cyclic permutation.

    ``names`` holds names identified across the corpus: full names and lowercased single names,
    each with its ``gender`` and the ``step`` of its surrogate.
    """

    key: bytes
    names: Mapping[str, dict] = field(default_factory=dict)

    def rewrite(self, text: str) -> tuple[str, list[tuple], int]:
        """Return the rewritten text, its entities, and the number of regenerated surrogates."""
        mentions = find_mentions(text, [name for name in self.names if " " in name])
        values = {(kind, text[start:end]) for start, end, kind in mentions}
        steps = self._free_steps(
            {_canonical_key(*value): value for value in sorted(values)}
        )
        surrogates = {
            value: self.draw(*value, steps[_canonical_key(*value)]) for value in values
        }
        parts, entities, position = [], [], 0
        for start, end, kind in mentions:
            entities.append((kind, start, end, surrogates[kind, text[start:end]]))
            parts += text[position:start], entities[-1][-1]
            position = end
        return (
            "".join(parts) + text[position:],
            entities,
            sum(s > 1 for s in steps.values()),
        )

    def _free_steps(self, originals: dict[tuple, tuple[str, str]]) -> dict[tuple, int]:
        """Find each value's first step that collides with no original value or other surrogate.

        Falls back to step 1 if there is none, which only happens when a text exhausts a format.
        """

        def get_surrogate_key(value_key: tuple, step: int) -> tuple:
            return _canonical_key(value_key[0], self.draw(*originals[value_key], step))

        initial = {
            value_key: get_surrogate_key(value_key, 1) for value_key in originals
        }
        steps = dict.fromkeys(originals, 1)
        used_keys = originals.keys() | initial.values()
        for value_key in sorted(k for k in originals if initial[k] in originals):
            cycle = takewhile(
                value_key.__ne__, map(partial(get_surrogate_key, value_key), count(2))
            )
            steps[value_key] = next(
                (n for n, k in enumerate(cycle, 2) if k not in used_keys), 1
            )
            used_keys.add(get_surrogate_key(value_key, steps[value_key]))
        return steps

    def draw(self, kind: str, value: str, step: int = 1) -> str:
        """Generate a surrogate in the same format as ``value``."""
        if kind == "name":
            return self._word(value, step)
        if kind == "email":
            local, _, domain = value.partition("@")
            host, _, top_level = domain.rpartition(".")
            return f"{self._words(local, step)}@{self._words(host, 1)}.{top_level}"
        if kind == "ipv4":
            octets = [str(int(octet)) for octet in value.split(".")]
            return ".".join(
                self._moved(
                    kind, octets, [OCTETS_BY_WIDTH[len(o)] for o in octets], step
                )
            )
        symbols = _normalize_alphanumeric(value)
        if kind == "ipv6":
            surrogate = "".join(
                self._moved(kind, symbols, ["0123456789abcdef"] * len(symbols), step)
            )
        elif kind == "iban":
            account = self._characters(kind, symbols[4:], step)
            surrogate = f"{symbols[:2]}{98 - iban_checksum(f'{symbols[:2]}00{account}'):02d}{account}"
        elif kind == "card":
            payload = symbols[0] + self._characters(kind, symbols[1:-1], step)
            surrogate = payload + str(
                (luhn_checksum(symbols) - luhn_checksum(payload + "0")) % 10
            )
        else:
            prefix_len = len(_country_code(value))
            surrogate = symbols[:prefix_len] + self._characters(
                kind, symbols[prefix_len:], step
            )
        return _restore_format(value, surrogate)

    def _words(self, value: str, step: int) -> str:
        return re.sub(
            r"[^\W\d_]+|[0-9]+", lambda match: self._word(match[0], step), value
        )

    def given_name(self, name: str, gender: str | None, step: int) -> str | None:
        """Return a lowercase surrogate, or None if the gender and script have no name list."""
        if not (name_pool := GIVEN_NAMES.get((script := detect_script(name), gender))):
            return None
        choices = [*SYLLABLES[script] * (step + 1), name_pool]
        hasher = hashlib.shake_256(self.key + f"given:{step}:{name}".encode())
        hashes = map(int.from_bytes, batched(hasher.digest(4 * len(choices)), 4))
        return "".join(
            options[h % len(options)] for options, h in zip(choices, hashes)
        ).lower()

    def _word(self, word: str, step: int) -> str:
        """Replace a word, preserving gender for given names and character classes otherwise."""
        name_info = self.names.get(
            name := word.lower(), {"gender": GENDERS.get(name), "step": 1}
        )
        if surrogate := self.given_name(
            name, name_info["gender"], name_info["step"] + step - 1
        ):
            return (
                surrogate.upper()
                if word.isupper()
                else surrogate if word.islower() else surrogate.title()
            )
        surrogate = _normalize_alphanumeric(word)
        ending = _gendered_ending(surrogate)
        while step:
            surrogate = (
                self._characters("word", surrogate.removesuffix(ending), 1) + ending
            )
            step -= surrogate not in GENDERS and _gendered_ending(surrogate) == ending
        return _restore_format(word, surrogate)

    def _characters(self, kind: str, symbols: str, step: int) -> str:
        return "".join(
            self._moved(kind, symbols, list(map(_character_class, symbols)), step)
        )

    def _moved(
        self,
        kind: str,
        symbols: Sequence[str],
        alphabets: Sequence[Sequence[str]],
        step: int,
    ) -> list[str]:
        """Encode the symbols as a mixed-radix rank, encrypt, add ``step``, decrypt and decode."""
        domain_size = math.prod(map(len, alphabets))
        rank = 0
        for symbol, alphabet in zip(symbols, alphabets):
            rank = rank * len(alphabet) + alphabet.index(symbol)
        permute = partial(self._permuted, f"{kind}:{domain_size:x}", domain_size)
        rank = permute((permute(rank, 1) + step) % domain_size, -1)
        result = []
        for alphabet in reversed(alphabets):
            rank, index = divmod(rank, len(alphabet))
            result.append(alphabet[index])
        return result[::-1]

    def _permuted(
        self, tweak: str, domain_size: int, number: int, direction: int
    ) -> int:
        """Apply or invert a keyed, cycle-walking Feistel permutation of ``range(domain_size)``."""
        radix = math.isqrt(domain_size - 1) + 1
        while True:
            halves = list(divmod(number, radix))
            for round_index in range(FEISTEL_ROUNDS)[::direction]:
                message = (
                    self.key
                    + f"{tweak}:{round_index}:{halves[1 - round_index % 2]:x}".encode()
                )
                digest = hashlib.shake_256(message).digest(radix.bit_length() // 8 + 9)
                halves[round_index % 2] = (
                    halves[round_index % 2] + direction * int.from_bytes(digest)
                ) % radix
            number = halves[0] * radix + halves[1]
            if number < domain_size:
                return number


def _normalize_alphanumeric(value: str) -> str:
    return "".join(char.lower()[0] for char in value if char.isalnum())


def _restore_format(original: str, symbols: str) -> str:
    """Apply the separators and case of ``original`` to ``symbols``."""
    symbol_iter = iter(symbols)
    return "".join(
        (
            (next(symbol_iter).upper() if char.isupper() else next(symbol_iter))
            if char.isalnum()
            else char
        )
        for char in original
    )


def _character_class(char: str) -> Sequence[str]:
    """Return a character's class; unlisted caseless characters use their 128-code-point block."""
    if char in CHAR_TO_CLASS or char.lower() != char.upper():
        return CHAR_TO_CLASS.get(char, char)
    block = map(chr, range(ord(char) & ~127, (ord(char) | 127) + 1))
    caseless = (
        other for other in block if other.isalnum() and other.lower() == other.upper()
    )
    return [other for other in caseless if other not in CHAR_TO_CLASS]


def _gendered_ending(word: str) -> str:
    match = GENDERED_ENDING_PATTERN.search(word, 2)
    return match[0] if match else ""


def _country_code(number: str) -> str:
    """Extract the calling code: 1 or 7, three digits if delimited, otherwise up to two digits."""
    match = re.match(r"\+([17]|[0-9]{3}\b|[0-9]{1,2})", number)
    return match[1] if match else ""


def _canonical_key(kind: str, value: str) -> tuple[str, str]:
    """Return the key shared by all formatting variants of a value."""
    if kind == "phone":
        return kind, _normalize_alphanumeric(value.removeprefix("+1"))
    return kind, (
        value.lower()
        if kind in ("email", "ipv4", "ipv6")
        else _normalize_alphanumeric(value)
    )
