"""Strict JSON parsing with ``from_json``.

On its own, ``from_json`` is too permissive for ingestion. It stops after the first value, so it accepts two
concatenated records, and when values are read as strings, ``"12"`` is indistinguishable from the number ``12``.
Three techniques address this without leaving the JVM:

* The text is parsed inside a *wrapper* object, whose sentinel key is only reached if the text is exactly one value.
* To preserve JSON types, the text is *marked* first by inserting a space after each quote. Parsed strings and
  keys then have a leading space, which distinguishes them from all other values.
* To preserve number formatting, numbers are *protected* as tagged strings, so ``1.50`` does not become ``1.5``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from tripmart.functions.quoting import identifier, literal

JSON_KINDS = (
    "null",
    "string",
    "object",
    "array",
    "boolean",
    "nan",
    "float",
    "integer",
    "big_integer",
)

_WRAPPER_KEY = "frame_7c1e40"
_WRAPPER_END_KEY = "end_7c1e40"
_CORRUPT_RECORD_FIELD = "damage_7c1e40"
# The DEL control character, as an escape sequence that is valid in both SQL literals and regular expressions.
_NUMBER_TAG = r"\u007F"
_JSON_WHITESPACE = r"[ \t\r\n]*+"
_EXPONENT = "[eE][+-]?[0-9]++"
_INEXACT_NUMBER = rf"(?:-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++(?:{_EXPONENT})?|{_EXPONENT})|-0)(?={_JSON_WHITESPACE}[,\]}}])"


def string_fields_schema(names: Iterable[str]) -> str:
    """Build a struct schema of string fields. JSON strings are read as their content, other values as JSON text."""
    return "struct<" + ", ".join(f"{identifier(name)}: string" for name in names) + ">"


def parse_options(allow_nan: bool = True) -> str:
    """Build ``from_json`` options that enforce standard JSON, optionally allowing NaN and Infinity."""
    return (
        f"map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', '{str(allow_nan).lower()}', "
        f"'maxStringLen', '2147483647', 'columnNameOfCorruptRecord', '{_CORRUPT_RECORD_FIELD}')"
    )


def _parse_wrapped(text: str, data_type: str, allow_nan: bool, result_expr: str) -> str:
    """Evaluate ``result_expr`` over the map ``framed.<_WRAPPER_KEY>`` if the text is exactly one value, else null."""
    wrapped = f"""concat('{{"{_WRAPPER_KEY}":{{"value":', {text}, ',"{_WRAPPER_END_KEY}":null}}}}')"""
    schema = literal(
        f"{_WRAPPER_KEY} map<string, {data_type}>, {_CORRUPT_RECORD_FIELD} string"
    )
    is_valid = f"framed.{_CORRUPT_RECORD_FIELD} IS NULL AND map_keys(framed.{_WRAPPER_KEY}) = array('value', '{_WRAPPER_END_KEY}')"
    parsed = f"from_json({wrapped}, {schema}, {parse_options(allow_nan)})"
    return (
        f"transform(array({parsed}), framed -> if({is_valid}, {result_expr}, NULL))[0]"
    )


def parse_json(text: str, data_type: str, allow_nan: bool = True) -> str:
    """Parse the text as ``data_type``, returning null unless it is exactly one JSON value of that type."""
    return _parse_wrapped(
        text, data_type, allow_nan, f"map_values(framed.{_WRAPPER_KEY})[0]"
    )


def is_json(text: str, allow_nan: bool = True) -> str:
    """Check whether the text is exactly one JSON value of any type. The result is never null."""
    return f"({_parse_wrapped(text, 'string', allow_nan, 'true')} IS NOT NULL)"


def protect_numbers(text: str) -> str:
    """Encode numbers that the parser would reformat as tagged strings, without affecting JSON validity.

    Tag characters already in the text, whether literal or Unicode escapes, are escaped by appending ``!``.
    """
    skip_pattern = rf"""(?:"(?:[^"\\]++|\\.)*+"|[^":,\[]++|[:,\[](?!{_JSON_WHITESPACE}{_INEXACT_NUMBER}))*+"""
    next_number = rf"\G({skip_pattern}[:,\[]{_JSON_WHITESPACE})({_INEXACT_NUMBER})"
    existing_tag = rf"{_NUMBER_TAG}|(?<!\\)(?:\\\\)*+\\u007[fF]"

    def tag_numbers(source: str) -> str:
        return f"""regexp_replace({source}, r'{next_number}', '$1"{_NUMBER_TAG}$2"')"""

    return rf"""CASE
        WHEN contains({text}, '{_NUMBER_TAG}') OR contains({text}, r'\u007')
            THEN {tag_numbers(f"regexp_replace({text}, r'{existing_tag}', '$0!')")}
        WHEN {text} RLIKE r'[:,\[]{_JSON_WHITESPACE}{_INEXACT_NUMBER}' THEN {tag_numbers(text)}
        ELSE {text}
    END"""


def restore_numbers(value: str) -> str:
    """Undo :func:`protect_numbers` on a value read as a string, restoring the original number formatting."""
    untagged = rf"""regexp_replace({value}, r'"?{_NUMBER_TAG}([-+.0-9eE]++)"?', '$1')"""
    return f"if(contains({value}, '{_NUMBER_TAG}'), replace({untagged}, '{_NUMBER_TAG}!', '{_NUMBER_TAG}'), {value})"


def starts_with_array(text: str) -> str:
    """Check whether the first token is ``[``."""
    return rf"({text} RLIKE r'\A{_JSON_WHITESPACE}\[')"


def starts_with_empty_array(text: str) -> str:
    """Check whether the first two tokens are ``[`` and ``]``."""
    return rf"({text} RLIKE r'\A{_JSON_WHITESPACE}\[{_JSON_WHITESPACE}\]')"


def is_uniform_array(text: str, keys: Sequence[str]) -> str:
    """Check for a non-empty array of objects with exactly ``keys``, in order, and string values of word characters.

    This is a fast path for machine-generated nested arrays: a match proves validity several times more cheaply
    than parsing. Text that does not match may still be valid JSON.
    """
    element = (
        r"\{" + ", ?".join(rf'"{re.escape(key)}": ?"\w*+"' for key in keys) + r"\}"
    )
    return rf"({text} RLIKE r'\A\[{element}(?:, ?{element})*+\]\z')"


def parse_uniform_array(text: str, keys: Sequence[str]) -> str:
    """Parse text that passed :func:`is_uniform_array` into an array of structs containing the selected ``keys``."""
    columns = (
        rf"""regexp_extract_all({text}, r'"{re.escape(key)}": ?"(\w*+)')"""
        for key in keys
    )
    return (
        f"CAST(arrays_zip({', '.join(columns)}) AS array<{string_fields_schema(keys)}>)"
    )


def mark_quotes(text: str) -> str:
    """Insert a space after each unescaped quote, without affecting JSON validity or structure."""
    return f"""replace(replace({text}, '"', '" '), r'\\" ', r'\\"')"""


def mark_key(key: str) -> str:
    """Return an object key as it appears in marked text."""
    return " " + key


def unmark_key(marked_key: str) -> str:
    return marked_key[1:]


def members(marked_text: str, strict: bool = False, allow_nan: bool = True) -> str:
    """Return a marked object's ``(key, value)`` entries, keeping the last of any duplicate key. Values stay marked.

    Use ``strict`` for untrusted input: the result is then null unless the text is exactly one object.
    """
    map_type = "map<string, string>"
    lenient_parse = (
        f"from_json({marked_text}, '{map_type}', {parse_options(allow_nan)})"
    )
    parsed = parse_json(marked_text, map_type, allow_nan) if strict else lenient_parse
    last_per_key = "filter(pairs, (pair, place) -> NOT array_contains(slice(pairs.key, place + 2, size(pairs)), pair.key))"
    deduplicated = (
        f"if(size(array_distinct(pairs.key)) = size(pairs), pairs, {last_per_key})"
    )
    return f"transform(array(map_entries({parsed})), pairs -> {deduplicated})[0]"


def unmark_string(marked_value: str) -> str:
    """Strip the leading marker space from a marked string or key."""
    return f"substring({marked_value}, 2)"


def is_nan(marked_value: str) -> str:
    """Check whether a marked value is the number NaN, which Spark may return quoted or unquoted."""
    return f"""({marked_value} IN ('NaN', '"NaN"'))"""


def has_quoted_number(marked_value: str) -> str:
    """Check whether a value may be or contain NaN or Infinity, which Spark quotes when serializing JSON."""
    return f"""(contains({marked_value}, '"NaN"') OR contains({marked_value}, 'Infinity"'))"""


def infer_json_kind(marked_value: str) -> str:
    """Classify a marked value as one of :data:`JSON_KINDS`. Integers that overflow 64 bits are ``big_integer``."""
    return f"""CASE
        WHEN {marked_value} IS NULL THEN 'null'
        WHEN startswith({marked_value}, ' ') THEN 'string'
        WHEN startswith({marked_value}, '{{') THEN 'object'
        WHEN startswith({marked_value}, '[') THEN 'array'
        WHEN {marked_value} IN ('true', 'false') THEN 'boolean'
        WHEN {is_nan(marked_value)} THEN 'nan'
        WHEN contains({marked_value}, '.') OR contains({marked_value}, 'Infinity') THEN 'float'
        WHEN octet_length({marked_value}) < 19 OR try_cast({marked_value} AS bigint) IS NOT NULL THEN 'integer'
        ELSE 'big_integer'
    END"""


def _unmark(marked_value: str) -> str:
    """Convert a marked non-string value back to JSON text."""
    unquoted = (
        rf"""regexp_replace({marked_value}, r'(?<!\\)"(NaN|-?Infinity)"', '$1')"""
    )
    restored = f"if({has_quoted_number(marked_value)}, {unquoted}, {marked_value})"
    # A space after an escaped quote is data, not a marker, so double it before removing one space after every quote.
    return rf"""replace(replace({restored}, r'\" ', r'\"  '), '" ', '"')"""


def as_text(marked_value: str) -> str:
    """Return the content of a marked string, or the JSON text of any other marked value."""
    return f"if(startswith({marked_value}, ' '), {unmark_string(marked_value)}, {_unmark(marked_value)})"


def as_json(marked_value: str) -> str:
    """Convert a marked value to JSON text, with strings quoted."""
    quoted = rf"regexp_extract(to_json(array({unmark_string(marked_value)})), r'(?s)\A\[(.*)\]\z', 1)"
    return f"if(startswith({marked_value}, ' '), {quoted}, {_unmark(marked_value)})"


def array_elements(text: str, allow_nan: bool = True) -> str:
    """Return the JSON text of each element, or null unless the text is exactly one JSON array."""
    elements = parse_json(mark_quotes(text), "array<string>", allow_nan)
    return f"transform({elements}, element -> coalesce({as_json('element')}, 'null'))"
