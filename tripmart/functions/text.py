"""String functions for whitespace, the UTC marker, integers, codes and file names."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

WHITESPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
UTC_WORD = r"(?:\A|[^\p{L}\p{N}_])UTC(?![\p{L}\p{N}_])"
# The lookbehind matches a whitespace run only from its start, which keeps the search linear in the text length.
# The leading lookahead quickly skips ASCII characters that cannot start a match.
_WHITESPACE_RUN = rf"(?<!{WHITESPACE}){WHITESPACE}++"
UTC_OR_OUTER_WHITESPACE = rf"(?![!-TV-~])(?:\A{WHITESPACE}++|(?:{_WHITESPACE_RUN})?UTC{WHITESPACE}*+|{_WHITESPACE_RUN}\z)"

JSON_SUFFIX = ".json"


def is_blank(text: str) -> str:
    """Check whether the text is empty or contains only whitespace, including Unicode whitespace."""
    return rf"({text} RLIKE r'\A{WHITESPACE}*+\z')"


def strip_carriage_return(line: str) -> str:
    """Remove the trailing CR left by a CRLF line ending. Operates on bytes because the line may be invalid UTF-8."""
    return rf"if(endswith({line}, '\r'), string(substring(binary({line}), 1, octet_length({line}) - 1)), {line})"


def has_utc_word(text: str) -> str:
    """Check whether uppercase ``UTC`` appears as a whole word."""
    return f"(contains({text}, 'UTC') AND {text} RLIKE r'{UTC_WORD}')"


def strip_utc(text: str) -> str:
    """Remove every ``UTC`` and its surrounding whitespace, even inside words, and trim the result."""
    return f"regexp_replace({text}, r'{UTC_OR_OUTER_WHITESPACE}', '')"


def to_int(text: str) -> str:
    """Cast optionally signed ASCII digits to a 32-bit integer. Return null for other input or on overflow."""
    is_single_digit = f"octet_length({text}) = 1 AND {text} >= '0' AND {text} <= '9'"
    return rf"if(({is_single_digit}) OR {text} RLIKE r'\A[+-]?[0-9]+\z', try_cast({text} AS int), NULL)"


def normalize_label(text: str) -> str:
    """Trim spaces and convert ASCII letters to uppercase, for case-insensitive comparison."""
    return f"translate(trim({text}), '{ascii_lowercase}', '{ascii_uppercase}')"


def is_json_key(object_key: str) -> str:
    """Check whether the object key ends in ``.json`` (case-sensitive) and should therefore be loaded."""
    return f"endswith({object_key}, '{JSON_SUFFIX}')"


def table_name(object_key: str) -> str:
    """Derive the target table name: the object key's basename with every ``.json`` removed, in lowercase."""
    return (
        f"lower(replace(substring_index({object_key}, '/', -1), '{JSON_SUFFIX}', ''))"
    )
