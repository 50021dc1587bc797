"""Timestamp parsing and ``timestamp_ntz`` helpers. All results are independent of the session time zone."""

from __future__ import annotations

from tripmart.functions.text import strip_utc

# Regex patterns for the six supported input timestamp formats.
TIMESTAMP_PATTERNS = (
    r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}",
    r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}",
    r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}",
    r"\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}",
    r"\d{4}-\d{2}-\d{2}",
    r"\d{2}/\d{2}/\d{4}",
)

_COMMON_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,3}+(?=\d{0,6}END)|(?=END))".replace(
    "END", r"(?: UTC|Z)?\z"
)
_SLASH_DATE = r"\A(?:(\d\d)/(\d\d)/(\d{4})(?= |\z)|(\d{4})/(\d\d)/(\d\d)(?= ))"
_DATE_ONLY = r"\A\d{4}-\d\d-\d\d\z"
_TIMESTAMP_WITH_OFFSET = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:\d\d)(?=Z?\z)"


def starts_with_pattern(text: str, pattern: str) -> str:
    """Check whether the text starts with ``pattern``, one of :data:`TIMESTAMP_PATTERNS`. The date is not validated."""
    return rf"({text} RLIKE r'\A{pattern}')"


def parse_time(text: str) -> str:
    """Parse any of the six formats as a UTC ``timestamp_ntz`` truncated to milliseconds. Return null for other text.

    Spark's cast is too permissive (it accepts ``2024`` and ``10:00:00``), so the text is first normalized to
    an ISO instant and must fully match that format. The appended ``Z`` defaults text without an offset to UTC.
    The common case, an ISO timestamp already in UTC, takes a fast path.
    """
    with_iso_date = (
        f"regexp_replace({strip_utc(text)}, r'{_SLASH_DATE}', '$3$4-$1$5-$2$6')"
    )
    with_time = f"regexp_replace({with_iso_date}, r'{_DATE_ONLY}', '$0 00:00:00')"
    instant = _extract_first_match(f"concat({with_time}, 'Z')", _TIMESTAMP_WITH_OFFSET)
    fallback = to_utc_ntz(f"try_cast({instant} AS timestamp_ltz)")
    return f"coalesce(try_cast({_extract_first_match(text, _COMMON_TIMESTAMP)} AS timestamp_ntz), {fallback})"


def _extract_first_match(text: str, pattern: str) -> str:
    """Return the first regex match or null. Unlike ``regexp_substr``, this never evaluates ``text`` twice."""
    return f"get(regexp_extract_all({text}, r'{pattern}', 0), 0)"


def to_utc_ntz(instant: str) -> str:
    """Convert an instant to a ``timestamp_ntz`` in UTC, truncated to milliseconds."""
    return f"timestampadd(MILLISECOND, unix_millis({instant}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def truncate_to_hour(time: str) -> str:
    """Truncate a ``timestamp_ntz`` to the hour."""
    return (
        f"timestampadd(HOUR, hour({time}), CAST(CAST({time} AS date) AS timestamp_ntz))"
    )


def truncate_to_month(time: str) -> str:
    """Truncate a ``timestamp_ntz`` to the first day of its month, as a date."""
    return f"trunc(CAST({time} AS date), 'month')"


def month_label(time: str) -> str:
    """Format a ``timestamp_ntz`` as ``yyyy-MM``."""
    return f"substring_index(CAST({truncate_to_month(time)} AS string), '-', 2)"


def millis_between(start: str, end: str) -> str:
    """Return the milliseconds between two ``timestamp_ntz`` values, rounded down; negative if ``end < start``."""
    micros = f"(({end} - {start}) DIV INTERVAL '0.000001' SECOND)"
    return f"(({micros} - pmod({micros}, 1000)) DIV 1000)"
