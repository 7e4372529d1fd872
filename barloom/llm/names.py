"""Detect person names in text using lists of common names and context cues."""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

# Common given names by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Aisha Alice Amanda Amelia Amina Ananya Angela Anna Barbara Camille Carmen Catherine Chloe"
        " Christine Claire Claudia Deborah Elena Elizabeth Emily Emma Fatima Giulia Hannah Helen"
        " Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura Leila Linda Lisa Lucia Margaret"
        " Maria Marie Mary Melissa Michelle Monika Nancy Natalia Nicole Olivia Patricia Priya"
        " Rachel Rebecca Sakura Sandra Sarah Sofia Sophie Stephanie Susan Ursula Zainab"
    ).split(),
    ("latin", "male"): (
        "Ahmed Alexander Andreas Andrew Anthony Antonio Arjun Benjamin Bob Brian Carlos Charles"
        " Christopher Daniel David Diego Edward Eric George Giuseppe Hans Henry Hiroshi Ibrahim"
        " Jacques James Jason Javier John Jonathan Joseph Joshua Juan Kevin Klaus Kwame Louis Lukas"
        " Manuel Matthew Michael Mohammed Nicholas Omar Pablo Paul Peter Pierre Rahul Richard"
        " Robert Ryan Samuel Stefan Steven Thomas Timothy William Wolfgang"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    ("cyrillic", "male"): (
        "Александр Алексей Андрей Дмитрий Иван Михаил Николай Павел Сергей"
    ).split(),
    (
        "greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    ("greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}
GENDERS = {
    name.lower(): gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}

# Common surnames that are not also ordinary words, and the most common Chinese surnames.
SURNAMES = (
    "Anderson Chen Davis Dubois Fernandez Garcia Gonzalez Hernandez Ivanov Johnson Jones Khan Kim"
    " Kowalski Kumar Liu Lopez Martinez Müller Nguyen Patel Rodriguez Rossi Sato Schmidt Sharma"
    " Silva Singh Smith Suzuki Tanaka Thompson Wang Williams Wilson Zhang"
).split()
HAN_SURNAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗郑梁谢宋唐许韩冯邓曹彭"

# Honorifics that mark the next capitalised word as a name, mapped to the gender they imply.
TITLES = {
    **dict.fromkeys("Mrs Ms Miss Frau Mme Mlle Madame Sra Señora".split(), "female"),
    **dict.fromkeys("Mr Sir Herr Monsieur Sr Señor".split(), "male"),
    **dict.fromkeys("Dr Prof Mx".split()),
}
HAN_TITLES = "先生 女士 小姐 教授 医生".split()
PRONOUNS = {"she": "female", "her": "female", "he": "male", "his": "male"}

# Phrases that introduce a name, matched case-insensitively.
INTRODUCTION_PHRASES = (
    *(
        "my name is",
        "full name:",
        "surname:",
        "mein Name ist",
        "ich heiße",
        "je m'appelle",
    ),
    *(
        "me llamo",
        "mi nombre es",
        "меня зовут",
        "με λένε",
        "اسمي",
        "我叫",
        "我的名字是",
        "私の名前は",
    ),
)

# Context words that mark an adjacent pair of capitalised words as a person's name.
CUES_BEFORE = set(
    "dear hi hello thanks regards, sincerely, contact met told married".split()
)
CUES_AFTER = set(
    "said says wrote told asked replied met married died lives works who".split()
)

# Words that are capitalised without being part of a person's name.
NAME_STOPWORDS = set(
    "The This That These Those An And But Or If In On At By For From To With When While As Our My"
    " Your His Her Their Then Now Today Yesterday Later Ask Call Der Die Das Le La Les El Los"
    " Company Corporation Inc Ltd Bank University College Institute Street Road Avenue".split()
) | {*TITLES, *(cue.rstrip(",").title() for cue in CUES_BEFORE)}

WORD_PATTERN = re.compile(r"[^\W\d_]+")
_LETTERS, _HAN = r"[^\W\d_]{1,64}", "[一-鿿]"
_NAME_PART = f"{_LETTERS}(?:-{_LETTERS})?"
_TITLE = rf"(?:{'|'.join(TITLES)})\.? "
_INTRODUCTION = f"(?i:{'|'.join(INTRODUCTION_PHRASES)})"
_INTRODUCED_NAME_PATTERN = re.compile(
    rf"\b(?:{_INTRODUCTION} |(?:{_TITLE})+)(?=({_NAME_PART}(?: {_NAME_PART})?))"
)
_NAME_PAIR_PATTERN = re.compile(
    rf"\b(?![a-z])({_LETTERS}) (?=(?![a-z])({_NAME_PART})\b)"
)
_HAN_NAME_PATTERN = re.compile(
    f"{_INTRODUCTION} ?({_HAN}{{2,3}})|([{HAN_SURNAMES}]{_HAN}{{1,2}}?)(?:{'|'.join(HAN_TITLES)})"
)
_PRONOUN_PATTERN = re.compile(rf"[^A-Z]{{0,60}}?\b(?i:({'|'.join(PRONOUNS)}))\b")

# Prefilter in RE2 syntax that matches every text that may contain a name.
NAME_PREFILTER_PATTERN = "|".join(
    [r"\p{Lu}\pL+ \p{Lu}", _TITLE, _INTRODUCTION, *HAN_TITLES]
)


class Person(NamedTuple):
    """The words of a name, and the gender implied by a title or a closely following pronoun."""

    words: tuple[str, ...]
    gender: str | None = None


def detect_script(word: str) -> str:
    """Return the script of the word's first letter, such as ``latin``."""
    return unicodedata.name(word[0], "").partition(" ")[0].lower()


def find_capitalised_pairs(text: str) -> Iterator[tuple[str, ...]]:
    """Yield the first two words of each full-name candidate."""
    return (words[:2] for _, words in _iter_name_candidates(text))


def extract_people(text: str, emails: Sequence[str] = ()) -> list[Person]:
    """Extract names identified by titles, introductions, context cues, name lists or ``emails``."""
    people = [Person((match[1] or match[2],)) for match in _find_han_names(text)]
    for match in _INTRODUCED_NAME_PATTERN.finditer(text):
        words = tuple(takewhile(_is_name_candidate, WORD_PATTERN.findall(match[1])))
        genders = (
            *map(TITLES.get, WORD_PATTERN.findall(match[0])),
            _infer_gender_from_pronoun(text, match.end(1)),
        )
        if words and not re.match(_HAN, words[0]):
            people.append(Person(words, next(filter(None, genders), None)))

    local_parts = {
        "".join(WORD_PATTERN.findall(email.partition("@")[0])).lower()
        for email in emails
    }
    for match, words in _iter_name_candidates(text):
        given, family = words[0].lower(), words[1].lower()
        left_context = (
            text[max(match.start() - 12, 0) : match.start()].lower().split()[-1:]
        )
        right_context = text[match.end(2) : match.end(2) + 12].lstrip(",").split()[:1]
        is_known_name = given in GENDERS or words[1] in SURNAMES
        has_cue = CUES_BEFORE.intersection(left_context) or CUES_AFTER.intersection(
            right_context
        )
        if (
            is_known_name
            or has_cue
            or local_parts & {given + family, family + given, given[0] + family}
        ):
            people.append(Person(words, _infer_gender_from_pronoun(text, match.end(2))))
    return people


def find_name_spans(text: str, people: Sequence[Person]) -> Iterator[tuple[int, int]]:
    """Yield the span of every name word, including partial mentions ("Smith" for "John Smith")."""
    name_words = {word for person in people for word in person.words}
    for match in WORD_PATTERN.finditer(text) if name_words else ():
        if match[0] in name_words or (
            match[0].isupper() and match[0].title() in name_words
        ):
            yield match.span()
    if han_names := sorted(
        (word for word in name_words if re.match(_HAN, word)), reverse=True
    ):
        yield from (match.span() for match in re.finditer("|".join(han_names), text))


def _find_han_names(text: str) -> Iterator[re.Match]:
    return _HAN_NAME_PATTERN.finditer(text) if re.search(_HAN, text) else iter(())


def _is_name_candidate(word: str) -> bool:
    return len(word) > 1 and not word[0].islower() and word not in NAME_STOPWORDS


def _iter_name_candidates(text: str) -> Iterator[tuple[re.Match, tuple[str, ...]]]:
    for match in _NAME_PAIR_PATTERN.finditer(text):
        words = tuple(takewhile(_is_name_candidate, [match[1], *match[2].split("-")]))
        if (
            len(words) > 1
            and words[0] != words[1]
            and words[0].istitle()
            and words[1][0].isupper()
        ):
            yield match, words


def _infer_gender_from_pronoun(text: str, position: int) -> str | None:
    match = _PRONOUN_PATTERN.match(text, position)
    return match and PRONOUNS.get(match[1].lower())
