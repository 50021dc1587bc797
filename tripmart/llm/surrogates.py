"""Pseudonymize personal data with synthetic values of the same type, format, script and gender.

Each surrogate is generated from an HMAC of the original value, so a person or number maps to the same surrogate
regardless of location or formatting, and the mapping cannot be recovered without the key. Spark then checks the corpus
for collisions: a surrogate that equals a real value or another surrogate is regenerated until the mapping is one-to-one.
Names are also resolved corpus-wide: a full name detected as a person in one text is replaced in every text.
Intermediate tables contain only keyed digests and formats, never raw values.
"""

from __future__ import annotations

import hashlib
import hmac
import json
import random
import re
import string
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from tripmart.llm.entities import (
    GIVEN_NAMES,
    STREET_SUFFIXES,
    STREET_PREFIXES,
    STREET_COMPOUND_SUFFIXES,
    STREET_PARTICLES,
    Mention,
    keep_alphanumeric,
    find_mentions,
    iban_remainder,
    luhn_checksum,
    find_name_pairs,
)
from tripmart.llm.tasks import (
    Columns,
    map_batches,
    map_texts,
    objects,
    require_column_absent,
    make_text_udf,
    text_key,
    unused_column_name,
    join_aggregate,
)
from tripmart.operators.skew import LookupTable
from tripmart.session import materialize

# Components of synthetic names per script: consonants, vowels, and given name and surname endings by gender.
_CONSONANTS_AND_VOWELS = {
    "LATIN": ("bdfgklmnprstv", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу"),
    "GREEK": ("βγδθκλμνπρστφ", "αειου"),
}
_GIVEN_NAME_ENDINGS = {
    "LATIN": {"female": "lina", "male": "rico", "": "ren"},
    "CYRILLIC": {"female": "лина", "male": "слав", "": "ня"},
    "GREEK": {"female": "νία", "male": "λιος", "": "νι"},
}
_SURNAME_ENDINGS = {
    "LATIN": {"": "ner"},
    "CYRILLIC": {"female": "нова", "male": "нов"},
    "GREEK": {"female": "πούλου", "male": "πουλος"},
}
_FEMALE_SURNAME = re.compile("(ва|на|ая|ου|ού|η|ή|α)$")
_STREET_WORD = re.compile(
    rf"(\b(?:{STREET_SUFFIXES}|{STREET_PREFIXES}|{STREET_PARTICLES})\b|(?:{STREET_COMPOUND_SUFFIXES})\b)",
    re.I,
)
# Address mask placeholders: "#" is a digit, "~" a consonant and "*" a vowel.
_ADDRESS_PLACEHOLDERS = dict(
    zip("#~*", ("123456789", *_CONSONANTS_AND_VOWELS["LATIN"]))
)
_HEX = "0123456789abcdef"
_NUMERIC_KINDS = ("card", "iban", "phone", "ssn")
# After this many collisions, assume the value space is saturated and extend the surrogate by a character or syllable.
_ATTEMPTS_PER_LENGTH = 4


class SurrogateFormat(NamedTuple):
    """The format a surrogate shares with the original value: a ``mask`` to fill between a fixed prefix and suffix."""

    kind: str
    start: str = ""
    mask: str = ""
    end: str = ""


@cache
def _get_alphabet(character: str) -> str:
    """Return candidate replacements: nearby code points of the same Unicode category, and hence the same script."""
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        if character in alphabet:
            return alphabet
    if not character.isalnum():
        return character
    block = map(chr, range(ord(character) & ~63, (ord(character) | 63) + 1))
    return "".join(
        candidate
        for candidate in block
        if unicodedata.category(candidate) == unicodedata.category(character)
    )


def _mask_text(text: str) -> str:
    return "".join(_get_alphabet(character)[0] for character in text)


def _mask_address(address: str) -> str:
    """Mask the house number and street name with placeholders for a pronounceable name, preserving street keywords."""
    parts = _STREET_WORD.split(address)
    if not any(map(str.isalpha, "".join(parts[::2]))):
        parts = [address]
    parts[::2] = (
        re.sub(r"[^\W\d]+", lambda match: ("~*" * len(match[0]))[: len(match[0])], part)
        for part in parts[::2]
    )
    return re.sub("[0-9]", "#", "".join(parts))


def _canonicalize_mention(
    mention_text: str, mention: Mention
) -> tuple[str, SurrogateFormat]:
    """Return the canonical value shared by all mentions of an entity, and its surrogate format."""
    kind = mention.kind
    value = (
        keep_alphanumeric(mention_text)
        if kind in _NUMERIC_KINDS
        else mention_text if kind == "secret" else mention_text.lower()
    )
    if kind in ("given_name", "surname"):
        script = unicodedata.name(value[0], "").partition(" ")[0]
        if script not in _CONSONANTS_AND_VOWELS:
            return value, SurrogateFormat("word", mask=_mask_text(value))
        if kind == "surname" and script != "LATIN":
            return value, SurrogateFormat(
                kind, script, end="female" if _FEMALE_SURNAME.search(value) else "male"
            )
        return value, SurrogateFormat(kind, script, end=mention.gender)
    if kind == "address":
        return value, SurrogateFormat(kind, mask=_mask_address(value))
    if kind == "email":
        prefix, dot, tld = value.rpartition(".")
        return value, SurrogateFormat(kind, mask=_mask_text(prefix), end=dot + tld)
    if kind == "ip" and ":" not in value:
        return value, SurrogateFormat("ipv4", mask=_mask_text(value))
    for hex_digits in (_HEX, _HEX.upper()):
        if kind in ("ip", "secret") and set(keep_alphanumeric(value)) <= set(
            hex_digits
        ):
            return value, SurrogateFormat(
                "hex", mask=re.sub(r"[^\W_]", hex_digits[-1], value)
            )
    if kind == "phone" and mention_text.startswith("+1"):
        value = value[1:]
    elif kind == "phone" and mention_text.startswith("+"):
        return value, SurrogateFormat(kind, value[:2], _mask_text(value[2:]))
    prefix_length = {"card": 1, "iban": 2}.get(kind, 0)
    return value, SurrogateFormat(
        kind, value[:prefix_length], _mask_text(value[prefix_length:])
    )


def _generate_surrogate(fmt: SurrogateFormat, entity_digest: str, attempt: int) -> str:
    """Generate a surrogate in canonical form, seeded only by the keyed ``entity_digest`` and the attempt number."""
    rng = random.Random(f"{entity_digest} {attempt}")
    extra_length = attempt // _ATTEMPTS_PER_LENGTH
    if fmt.kind in ("given_name", "surname"):
        script, gender = fmt.start, fmt.end
        if fmt.kind == "given_name" and gender and attempt == 0:
            return rng.choice(GIVEN_NAMES[script, gender].split()).lower()
        ending = (
            _GIVEN_NAME_ENDINGS if fmt.kind == "given_name" else _SURNAME_ENDINGS
        )[script][gender]
        return (
            "".join(
                map(rng.choice, _CONSONANTS_AND_VOWELS[script] * (2 + extra_length))
            )
            + ending
        )
    if fmt.kind == "address":
        mask = fmt.mask.replace("#", "#" * (1 + extra_length), 1)
        return "".join(
            rng.choice(_ADDRESS_PLACEHOLDERS.get(character, character))
            for character in mask
        )
    if fmt.kind == "ipv4":
        widths = (3 if extra_length else len(octet) for octet in fmt.mask.split("."))
        octets = (
            rng.randint(10 ** (width - 1), min(10**width - 1, 254)) for width in widths
        )
        return ".".join(map(str, octets)) + "".join(
            rng.choices(string.digits, k=max(extra_length - 1, 0))
        )
    mask = fmt.mask + keep_alphanumeric(fmt.mask)[-1] * extra_length
    if fmt.kind == "hex":
        return "".join(
            rng.choice({"f": _HEX, "F": _HEX.upper()}.get(character, character))
            for character in mask
        )
    value = (
        fmt.start
        + "".join(rng.choice(_get_alphabet(character)) for character in mask)
        + fmt.end
    )
    if fmt.kind == "card":
        return value[:-1] + str(-luhn_checksum(value[:-1] + "0") % 10)
    if fmt.kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + value[4:]):02d}{value[4:]}"
    return value


def _match_formatting(mention_text: str, kind: str, surrogate: str) -> str:
    """Apply the separators and letter case of the original mention to the surrogate."""
    if kind in _NUMERIC_KINDS:
        prefix_length = 2 if mention_text.startswith("+1") else 0
        surrogate_chars = iter(surrogate)
        formatted = "".join(
            next(surrogate_chars) if character.isalnum() else character
            for character in mention_text[prefix_length:]
        )
        return mention_text[:prefix_length] + formatted + "".join(surrogate_chars)
    if kind == "secret":
        return surrogate
    if kind == "address":
        word_pairs = zip(
            re.split("([ -])", mention_text), re.split("([ -])", surrogate)
        )
        return "".join(
            new.upper() if old.isupper() else new.title() if old.istitle() else new
            for old, new in word_pairs
        )
    if mention_text.isupper():
        return surrogate.upper()
    if kind in ("given_name", "surname"):
        return surrogate.capitalize()
    return "".join(
        new.upper() if old.isupper() else new
        for old, new in zip(mention_text.ljust(len(surrogate)), surrogate)
    )


def _digest(key: bytes, *parts: str) -> str:
    return hmac.digest(key, "\0".join(parts).encode(), hashlib.sha256)[:16].hex()


def _iter_mentions(
    texts: pa.Array, hints: pa.Array, key: bytes
) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield (row index, text, mentions) for each text with mentions, applying hints from :func:`_build_name_hints`."""
    hints_by_row = {
        row: json.loads(hint) for row, hint in enumerate(hints.to_pylist()) if hint
    }
    known_names = {
        row: [
            pair
            for pair in find_name_pairs(texts[row].as_py())
            if _digest(key, *pair) in hints_by_row[row]
        ]
        for row in hints_by_row
    }
    for row, mentions in find_mentions(texts, known_names).items():
        text = texts[row].as_py()
        genders = hints_by_row.get(row, {})
        for i, mention in enumerate(mentions):
            if mention.kind == "given_name":
                name_digest = _digest(key, text[mention.start : mention.end].lower())
                mentions[i] = mention._replace(
                    gender=genders.get(name_digest, mention.gender)
                )
        yield row, text, mentions


def _extract_text_entities(texts: DataFrame, key: bytes) -> DataFrame:
    """Return the entities in each text: the ``entity`` digest, the canonical ``value`` digest and the format (``shape``).

    Given names also have a ``gender`` and, when followed by a surname, a ``full_name`` digest.
    """
    column_names = ("key", "entity", "value", "shape", "gender", "full_name")

    def extract_entities(batch: pa.RecordBatch) -> Columns:
        records = set()
        for row, text, mentions in _iter_mentions(batch["text"], batch["hints"], key):
            for mention, next_mention in pairwise([*mentions, Mention(0, 0, "")]):
                mention_text = text[mention.start : mention.end]
                is_given_name = mention.kind == "given_name"
                is_full_name = is_given_name and (
                    next_mention.kind,
                    next_mention.start,
                ) == ("surname", mention.end + 1)
                full_name = (
                    _digest(
                        key, mention_text, text[next_mention.start : next_mention.end]
                    )
                    if is_full_name
                    else None
                )
                value, fmt = _canonicalize_mention(mention_text, mention)
                digests = _digest(key, value, *fmt), _digest(key, value)
                records.add(
                    (
                        batch["key"][row].as_py(),
                        *digests,
                        fmt,
                        mention.gender if is_given_name else None,
                        full_name,
                    )
                )
        return {
            name: [record[i] for record in records]
            for i, name in enumerate(column_names)
        }

    schema = "key binary, entity string, value string, shape array<string>, gender string, full_name string"
    return materialize(map_texts(texts, extract_entities, schema), "entities")


def _build_name_hints(
    texts: DataFrame, given_names: DataFrame, key: bytes
) -> DataFrame:
    """Build corpus-wide hints for each text: a JSON map from the digests of its given and known full names to gender.

    A given name's gender is the majority vote of the texts that indicate one. Ties resolve to female.
    """

    def hash_name_pairs(batch: pa.RecordBatch) -> Columns:
        digests = [
            [_digest(key, *pair) for pair in find_name_pairs(text)]
            for text in objects(batch["text"])
        ]
        return {"key": batch["key"], "pairs": digests}

    genders = given_names.groupBy("value").agg(
        expr("coalesce(mode(nullif(gender, ''), true), '') AS gender")
    )
    resolved_names = join_aggregate(given_names.drop("gender"), genders, "value")
    known_names = materialize(
        resolved_names.select("full_name", "value", "gender").dropna().distinct(),
        "people",
    )
    candidate_names = map_texts(
        texts, hash_name_pairs, "key binary, pairs array<string>"
    )
    candidate_names = candidate_names.selectExpr("key", "explode(pairs) AS full_name")
    matched_names = LookupTable(known_names).join(
        candidate_names, "full_name", ["value", "gender"], "inner"
    )
    matched_hints = matched_names.selectExpr(
        "key", "explode(array(full_name, value)) AS digest", "gender"
    )
    hints_expr = expr(
        "to_json(map_from_entries(collect_set(struct(digest, gender)))) AS hints"
    )
    return materialize(
        matched_hints.union(resolved_names.select("key", "value", "gender"))
        .groupBy("key")
        .agg(hints_expr),
        "hints",
    )


def _extract_entities_and_hints(
    docs: DataFrame, key: bytes
) -> tuple[DataFrame, LookupTable]:
    """Return the entities and name hints of each text. The corpus is rescanned only if it contains given names."""
    texts = docs.select(text_key().alias("key"), "text")
    entities = _extract_text_entities(
        texts.selectExpr("*", "string(NULL) AS hints"), key
    )
    if (given_names := entities.filter("gender IS NOT NULL")).isEmpty():
        return entities, LookupTable(
            given_names.selectExpr("key", "'' AS hints").limit(0)
        )
    hints = LookupTable(_build_name_hints(texts, given_names, key))
    hinted_entities = _extract_text_entities(
        hints.join(texts, "key", ["hints"], "inner"), key
    )
    return (
        hints.join(entities, "key", ["hints"], "left_anti").unionByName(
            hinted_entities
        ),
        hints,
    )


def _with_surrogate_digest(entities: DataFrame, key: bytes, attempt: int) -> DataFrame:
    """Add a ``value`` column with the digest of each entity's surrogate for the given attempt."""

    def hash_surrogates(batch: pa.RecordBatch) -> Columns:
        pairs = zip(objects(batch["entity"]), objects(batch["shape"]))
        digests = [
            _digest(
                key, _generate_surrogate(SurrogateFormat(*fmt), entity_digest, attempt)
            )
            for entity_digest, fmt in pairs
        ]
        return {"entity": batch["entity"], "shape": batch["shape"], "value": digests}

    return materialize(
        map_batches(
            entities,
            hash_surrogates,
            "entity string, shape array<string>, value string",
        ),
        "draws",
    )


def _resolve_collisions(entities: DataFrame, key: bytes) -> DataFrame:
    """Return each ``entity`` whose first surrogate collided, with the ``attempt`` that produced a unique one."""
    pending = entities.select("entity", "shape").distinct()
    reserved_values = entities.select("value")
    retries = entities.selectExpr("entity", "0 AS attempt").limit(0)
    attempt = 0
    while True:
        candidates = _with_surrogate_digest(pending, key, attempt)
        # Reserved values use the empty string as their entity. It sorts first, so min() never assigns them to a candidate.
        claims = candidates.select("value", "entity").union(
            reserved_values.selectExpr("value", "''")
        )
        with_owner = candidates.join(
            claims.groupBy("value").agg(expr("min(entity) AS owner")), "value"
        )
        with_owner = materialize(with_owner, "draws")
        assigned = with_owner.filter("entity = owner")
        pending = with_owner.filter("entity != owner").select("entity", "shape")
        if attempt:
            retries = retries.union(assigned.select("entity", lit(attempt)))
        if pending.isEmpty():
            return retries
        reserved_values = reserved_values.union(assigned.select("value"))
        attempt = attempt + 1


def replace_personal_data(
    docs: DataFrame, key: bytes, spans: str | None = None
) -> DataFrame:
    """Return ``docs`` with personal data in ``text`` replaced by surrogates. Keep ``key`` secret.

    Replaces email, IP and street addresses; phone, card, IBAN and social security numbers; credentials; and names that,
    in any text, follow a title or an introduction or begin with a known given name. All other characters, null and empty
    texts, and all other columns, regardless of name, are preserved. Long texts are not truncated, and empty input
    returns no rows. IDs are not used, so null and duplicate IDs are safe.

    If set, ``spans`` names a new column with the ``kind``, ``start`` and ``end`` of each surrogate, as code point
    offsets into the output text. Raises ``ValueError`` if that column already exists.
    """
    require_column_absent(docs, spans)
    entities, hints = _extract_entities_and_hints(docs, key)
    attempts_expr = expr(
        "to_json(map_from_entries(sort_array(collect_set(struct(entity, attempt))))) AS attempts"
    )
    attempts_by_text = materialize(
        entities.join(_resolve_collisions(entities, key), "entity")
        .groupBy("key")
        .agg(attempts_expr),
        "redraws",
    )

    def replace_mentions(
        texts: pa.Array, attempts_json: pa.Array, hints_json: pa.Array
    ) -> Columns:
        new_texts = [None] * len(texts)
        new_spans = [[] for _ in range(len(texts))]
        for row, text, mentions in _iter_mentions(texts, hints_json, key):
            attempts = json.loads(attempts_json[row].as_py() or "{}")
            parts, input_offset, output_offset = [], 0, 0
            for mention in mentions:
                mention_text = text[mention.start : mention.end]
                value, fmt = _canonicalize_mention(mention_text, mention)
                entity_digest = _digest(key, value, *fmt)
                surrogate = _match_formatting(
                    mention_text,
                    mention.kind,
                    _generate_surrogate(
                        fmt, entity_digest, attempts.get(entity_digest, 0)
                    ),
                )
                parts += [text[input_offset : mention.start], surrogate]
                start = output_offset + mention.start - input_offset
                input_offset = mention.end
                output_offset = start + len(surrogate)
                new_spans[row].append((mention.kind, start, output_offset))
            new_texts[row] = "".join(parts) + text[input_offset:]
        return {"text": new_texts, "spans": new_spans}

    key_col, attempts_col, hints_col, result_col = (
        unused_column_name(docs, name)
        for name in ("text_key", "redrawn", "hints", "rewritten")
    )
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    df = hints.join(
        LookupTable(attempts_by_text).join(
            docs.withColumn(key_col, text_key()), key_col, [attempts_col]
        ),
        key_col,
        [hints_col],
    )
    df = df.withColumn(
        result_col,
        make_text_udf(docs.sparkSession, replace_mentions, schema)(
            "text", attempts_col, hints_col
        ),
    )
    df = df.withColumn("text", coalesce(f"{result_col}.text", "text"))
    return (df.withColumn(spans, col(f"{result_col}.spans")) if spans else df).drop(
        key_col, attempts_col, hints_col, result_col
    )
