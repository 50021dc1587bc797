"""Sample a column's first values with an aggregate, so timestamp detection needs no extra scan.

The aggregate keeps a bounded heap of the earliest entries per group. Heaps can be merged in any order, so a column
whose first non-null value is at the very end of a file costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.internal import InternalFunction

from tripmart.functions.text import WHITESPACE, strip_utc
from tripmart.functions.time_text import TIMESTAMP_PATTERNS, starts_with_pattern

# A column is treated as a timestamp if one pattern matches more than MATCH_PERCENT of its first non-null values.
SAMPLE_SIZE = 100
MATCH_PERCENT = 80

# Longer than any pattern requires, and longer than a timestamp with its UTC marker.
_MAX_SAMPLE_CHARS = 64


def collect_smallest(column: str, n: int = SAMPLE_SIZE) -> Column:
    """Collect the ``n`` smallest non-null values per group, in ascending order, including duplicates.

    Uses the internal top-k aggregate behind Spark's recommendations and box plots. Spark 4.1 does not expose it in SQL.
    """
    return InternalFunction.collect_top_k(col(column), n, True)


def sample_entry_sql(position: str, text: str) -> str:
    """Build SQL for the bounded-size sample entry that :func:`holds_times` expects; null if ``text`` is null.

    Stripping the UTC marker can move a timestamp to the start from any offset, so long strings that may be affected
    are cleaned before truncation. All others are cleaned only if they end up in the sample.
    """
    needs_early_strip = rf"octet_length({text}) > {_MAX_SAMPLE_CHARS} AND left({text}, 1) RLIKE r'[\dU]|{WHITESPACE}'"
    cleaned = f"if({needs_early_strip}, left({strip_utc(text)}, {_MAX_SAMPLE_CHARS}), NULL) AS cleaned"
    entry = f"struct({position} AS position, left({text}, {_MAX_SAMPLE_CHARS}) AS start, {cleaned})"
    return f"if({text} IS NULL, NULL, {entry})"


def holds_times(sample: str, has_utc_marker: str) -> str:
    """Build a SQL predicate for whether one timestamp pattern matches enough of a :func:`collect_smallest` sample."""
    prefix = f"if({has_utc_marker}, coalesce(entry.cleaned, {strip_utc('entry.start')}), entry.start)"
    match_counts = ", ".join(
        f"size(filter(starts, text -> {starts_with_pattern('text', pattern)}))"
        for pattern in TIMESTAMP_PATTERNS
    )
    exceeds_threshold = (
        f"greatest({match_counts}) * 100 > size(starts) * {MATCH_PERCENT}"
    )
    return f"transform(array(transform({sample}, entry -> {prefix})), starts -> {exceeds_threshold})[0]"
