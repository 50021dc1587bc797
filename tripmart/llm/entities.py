"""Detect PII and secrets in text using regular expressions, with checksum validation where the format supports it."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tripmart.llm.tasks import objects

# Common given names by script and gender, and titles that precede a name.
GIVEN_NAMES = {
    (
        "LATIN",
        "female",
    ): "Alice Anna Camille Carmen Claire Elena Emily Emma Hannah Isabel Jane Jennifer Julia Laura "
    "Linda Lucía Maria Marie Mary María Olivia Patricia Sarah Sophie Susan Ursula",
    (
        "LATIN",
        "male",
    ): "Carlos Daniel David François Hans Jacques James Javier John José Juan Jürgen Klaus Luis "
    "Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William",
    (
        "CYRILLIC",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "CYRILLIC",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("GREEK", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία",
    ("GREEK", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος",
}
TITLES = {
    "female": "Doña Frau Madame Miss Mlle Mme Mrs Ms Señora Sra",
    "male": "Herr Herrn Monsieur Mr Señor Sr",
    "": "Dr Dra Prof",
}
# Self-introduction phrases that precede a name.
INTRODUCTION_PHRASES = (
    "my name is",
    "je m'appelle",
    "ich heiße",
    "mein Name ist",
    "me llamo",
    "меня зовут",
    "με λένε",
)
# Street types (standalone suffixes, compound suffixes and prefixes), and particles used within street names.
STREET_SUFFIXES = (
    "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Square|Street|St|Terrace"
)
STREET_COMPOUND_SUFFIXES = "allee|gasse|platz|straße|strasse|weg"
STREET_PREFIXES = "[Aa]llée|[Aa]venida|[Aa]venue|[Bb]oulevard|[Cc]alle|[Cc]hemin|[Pp]aseo|[Pp]laza|[Rr]ue"
STREET_PARTICLES = "de|del|des|du|la|las|los"

_GENDER_BY_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names.split()
}
_GENDER_BY_TITLE = {
    title: gender for gender, titles in TITLES.items() for title in titles.split()
}
_INTRODUCTION_VARIANTS = [
    variant
    for phrase in INTRODUCTION_PHRASES
    for variant in (phrase, phrase[0].upper() + phrase[1:])
]
_SECRET_KEYWORDS = "api[_-]?key|access[_-]?key|secret|token|password|passwd"
_NAME = r"\p{Lu}\p{Ll}+(?:[-']?\p{Lu}\p{Ll}+)?"
_PERSON = regex.compile(
    rf"\b(?:(?:(?P<title>\L<titles>)\.?|(?P<introduction>\L<introductions>)) (?!\L<titles>\b)"
    rf"(?P<name>{_NAME})(?: (?P<name>{_NAME})){{0,2}}"
    rf"|(?P<name>\L<given>)(?: (?P<name>{_NAME})){{1,2}})\b",
    titles=_GENDER_BY_TITLE,
    introductions=_INTRODUCTION_VARIANTS,
    given=_GENDER_BY_NAME,
)
_NAME_PAIR = regex.compile(rf"(?<![\w'-])({_NAME}) (?=({_NAME})\b)")
# A cheap prefilter for each pattern family lets most texts skip the exact patterns.
_SECRET_PREFILTER = (
    rf"(?i:{_SECRET_KEYWORDS})|AKIA|gh[pousr]_|sk-|xox[abp]-|Bearer |PRIVATE KEY-"
)
_NAME_PREFILTER = rf"(?:{'|'.join([*_GENDER_BY_TITLE, *_INTRODUCTION_VARIANTS, *_GENDER_BY_NAME])})\.? \p{{Lu}}"
_HOUSE_NUMBER = "[1-9][0-9]{0,4}[A-Za-z]?"
_STREET_NAME = "[A-ZÀ-Þ][a-zß-ÿ]{2,30}(?:[ -][A-ZÀ-Þ][a-zß-ÿ]{2,30}){0,2}"
_PREFIXED_STREET = (
    f"(?:{STREET_PREFIXES})(?: (?:{STREET_PARTICLES})){{0,2}} {_STREET_NAME}"
)
_ADDRESS = (
    f"{_HOUSE_NUMBER} {_STREET_NAME} (?:{STREET_SUFFIXES})|{_HOUSE_NUMBER},? {_PREFIXED_STREET}|{_PREFIXED_STREET},? {_HOUSE_NUMBER}"
    f"|[A-ZÀ-Þ][a-zß-ÿ]{{2,30}}(?:{STREET_COMPOUND_SUFFIXES}) {_HOUSE_NUMBER}"
)

FullName = tuple[str, str]


class Mention(NamedTuple):
    start: int
    end: int
    kind: str
    gender: str = ""


def luhn_checksum(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) * (1 + pos % 2), 10))
            for pos, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def keep_alphanumeric(text: str) -> str:
    return "".join(filter(str.isalnum, text))


def _is_address(text: str) -> bool:
    try:
        ipaddress.ip_address(text)
    except ValueError:
        return False
    return len(keep_alphanumeric(text)) >= 4


class _EntityPattern(NamedTuple):
    kind: str
    scan: str
    exact: re.Pattern[str]
    confirm: Callable[[str], bool] = bool


def _compile_pattern(
    kind: str, prefilter: str, pattern: str, validator: Callable[[str], bool] = bool
) -> _EntityPattern:
    return _EntityPattern(kind, prefilter, re.compile(pattern), validator)


# Capture group 1 holds the entity value. Earlier patterns take precedence when matches overlap.
_ENTITY_PATTERNS = (
    _compile_pattern(
        "secret",
        _SECRET_PREFILTER,
        r"-BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]{32,}+)-----END ",
    ),
    _compile_pattern(
        "email", "@", r"(?<![\w.%+-])\.*(\w[\w.%+-]*@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,})"
    ),
    _compile_pattern(
        "secret",
        _SECRET_PREFILTER,
        rf"""(?i:{_SECRET_KEYWORDS})\w{{0,20}}["']? ?[:=] ?["']([^\s"']{{6,}})["']""",
    ),
    _compile_pattern(
        "secret",
        _SECRET_PREFILTER,
        rf"(?i:{_SECRET_KEYWORDS})\w{{0,20}} ?[:=] ?((?=[\w+/-]*\d)[\w+/-]{{8,}})",
    ),
    _compile_pattern(
        "secret",
        _SECRET_PREFILTER,
        r"\b(?:AKIA|gh[pousr]_|sk-|xox[abp]-)([A-Za-z0-9-]{16,})",
    ),
    _compile_pattern(
        "secret", _SECRET_PREFILTER, r"\bBearer ((?=[\w.+/-]*\d)[\w.+/-]{15,}\w)"
    ),
    _compile_pattern(
        "iban",
        r"[A-Z]{2}\d\d ?[A-Z0-9]{4}",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b",
        lambda text: iban_remainder(keep_alphanumeric(text)) == 1,
    ),
    _compile_pattern(
        "card",
        r"\d{4}[ -]?\d{4}",
        r"(?<![\w+])([0-9]{13,19}|[0-9]{4}([ -])(?:[0-9]{4}\2[0-9]{4}\2[0-9]{4}|[0-9]{6}\2[0-9]{5}))(?!\w)",
        lambda text: luhn_checksum(keep_alphanumeric(text)) == 0,
    ),
    _compile_pattern(
        "ssn", r"\d{3}-\d\d-\d{4}", r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])"
    ),
    _compile_pattern(
        "ip",
        r"\d\.\d+\.\d+\.\d",
        r"(?<!\w)(?<!\d\.)([0-9]{1,3}(?:\.[0-9]{1,3}){3})(?!\w|\.\d)",
        _is_address,
    ),
    _compile_pattern(
        "ip",
        r":[0-9A-Fa-f]{0,4}:",
        r"(?<![\w:])((?=[\w:]{0,39}\d)[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7})(?![\w:])",
        _is_address,
    ),
    _compile_pattern(
        "phone",
        r"\d{3}[ .-]\d{4}",
        r"(?<![\w+])((?:\+1[ .-]?)?(?:\([0-9]{3}\) ?[0-9]{3}[ .-]|[0-9]{3}([ .-])[0-9]{3}\2)[0-9]{4})(?!\w)",
    ),
    _compile_pattern(
        "phone",
        r"\+\d",
        r"(?<![\w+])(\+[0-9]{1,3}(?:[ .-]?\([0-9]{1,4}\))?(?:[ .-]?[0-9]){6,12})(?!\w)",
        lambda text: 8 <= len(keep_alphanumeric(text)) <= 15,
    ),
    _compile_pattern("address", _ADDRESS, rf"(?<![\w.-])({_ADDRESS})(?!\w|[.:-][0-9])"),
)


def find_name_pairs(text: str) -> set[FullName]:
    """Return all pairs of adjacent words that are capitalized like names."""
    return set(_NAME_PAIR.findall(text))


def _find_people(text: str) -> Iterator[tuple[list[str], str, str]]:
    """Yield the given names, surname and gender of each person matched by title, introduction or common given name."""
    for match in _PERSON.finditer(text):
        *given_names, surname = match.captures("name")
        if not given_names and (surname in _GENDER_BY_NAME or match["introduction"]):
            given_names, surname = [surname], ""
        gender = _GENDER_BY_NAME.get(
            given_names[0] if given_names else ""
        ) or _GENDER_BY_TITLE.get(match["title"], "")
        yield given_names, surname, gender


def _find_name_mentions(text: str, known_names: Iterable[FullName]) -> list[Mention]:
    """Return a mention for every occurrence of each word of a detected name or of a name in ``known_names``."""
    labels: dict[str, tuple[str, str]] = {}
    for given_names, surname, gender in [
        *_find_people(text),
        *(([given_name], surname, "") for given_name, surname in sorted(known_names)),
    ]:
        for name in given_names:
            labels.setdefault(name, ("given_name", _GENDER_BY_NAME.get(name, gender)))
        if surname:
            labels.setdefault(surname, ("surname", ""))
    if not labels:
        return []
    labels_by_variant = labels | {name.upper(): label for name, label in labels.items()}
    matches = regex.finditer(r"\b\L<names>\b", text, names=labels_by_variant)
    return [Mention(*match.span(), *labels_by_variant[match[0]]) for match in matches]


def _find_repeated_secrets(text: str, mentions: list[Mention]) -> list[Mention]:
    """Return all occurrences of the secrets in ``mentions`` that appear more than once in the text.

    Secrets without a digit are skipped because they may be ordinary words.
    """
    secrets = {
        text[mention.start : mention.end]
        for mention in mentions
        if mention.kind == "secret"
    }
    repeated = [
        secret
        for secret in secrets
        if any(map(str.isdigit, secret)) and text.count(secret) > 1
    ]
    if not repeated:
        return []
    return [
        Mention(*match.span(), "secret")
        for match in regex.finditer(r"(?<!\w)\L<all>(?!\w)", text, all=repeated)
    ]


def find_mentions(
    texts: pa.Array, known_names: Mapping[int, list[FullName]] | None = None
) -> dict[int, list[Mention]]:
    """Return sorted, non-overlapping mentions keyed by row index in ``texts``, omitting rows that have none.

    ``known_names`` maps the same row indices to the :func:`find_name_pairs` results identified as people in other texts.
    """
    known_names = known_names or {}
    prefilters = {_NAME_PREFILTER, *(pattern.scan for pattern in _ENTITY_PATTERNS)}
    prefilter_masks = {
        prefilter: objects(pc.match_substring_regex(texts, prefilter))
        for prefilter in prefilters
    }
    mentions_by_row = {}
    for row in sorted(
        {
            *np.flatnonzero(
                np.logical_or.reduce(list(prefilter_masks.values()))
            ).tolist(),
            *known_names,
        }
    ):
        text = texts[row].as_py()
        candidates = [
            Mention(*match.span(1), pattern.kind)
            for pattern in _ENTITY_PATTERNS
            if prefilter_masks[pattern.scan][row]
            for match in pattern.exact.finditer(text)
            if pattern.confirm(match[1]) and keep_alphanumeric(match[1])
        ]
        candidates += _find_repeated_secrets(text, candidates)
        covered, mentions = np.zeros(len(text), bool), []
        if prefilter_masks[_NAME_PREFILTER][row] or row in known_names:
            candidates += _find_name_mentions(text, known_names.get(row, ()))
        for mention in candidates:
            if not covered[mention.start : mention.end].any():
                covered[mention.start : mention.end] = True
                mentions.append(mention)
        if mentions:
            mentions_by_row[row] = sorted(mentions)
    return mentions_by_row
