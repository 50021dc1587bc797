"""Detect text columns that contain datetimes, convert them, and report the values a conversion would lose."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr

from tripmart.functions.quoting import identifier, literal
from tripmart.functions.text import has_utc_word
from tripmart.functions.time_text import (
    TIMESTAMP_PATTERNS,
    parse_time,
    starts_with_pattern,
)
from tripmart.operators import normalize
from tripmart.operators.first_values import (
    MATCH_PERCENT,
    SAMPLE_SIZE,
    holds_times,
    sample_entry_sql,
    collect_smallest,
)

_HEAD_SPAN = 4096


def filter_head(df: DataFrame, order_by: str) -> DataFrame:
    """Return the first few thousand rows by the integer column ``order_by``, using a filter pushed down to the scan."""
    min_value = df.agg(F.min(identifier(order_by))).first()[0]
    return df.filter(
        "false"
        if min_value is None
        else f"{identifier(order_by)} <= {min_value + _HEAD_SPAN}"
    )


def first_non_null(
    df: DataFrame,
    order_by: str,
    columns: Sequence[str] | None = None,
    n: int = SAMPLE_SIZE,
    head: DataFrame | None = None,
) -> DataFrame:
    """Return the first ``n`` non-null values of each text column: column_name, ordinal, ``order_by`` and text_value.

    Each task emits at most ``n`` values per column. ``head`` is an optional prefix of the ordered rows; if given,
    only columns with fewer than ``n`` values in it require a full table scan. It is purely an optimization and
    never changes the result.
    """
    columns = normalize.text_columns(df) if columns is None else list(columns)
    if head is None or not columns:
        return _collect_first_values(df, order_by, columns, n)
    non_null_counts = head.selectExpr(
        *(f"count({identifier(name)})" for name in columns)
    ).first()
    dense_columns = [
        name for name, count in zip(columns, non_null_counts) if count >= n
    ]
    sparse_columns = [name for name in columns if name not in dense_columns]
    return _collect_first_values(head, order_by, dense_columns, n).unionByName(
        _collect_first_values(df, order_by, sparse_columns, n)
    )


def _collect_first_values(
    df: DataFrame, order_by: str, columns: Sequence[str], n: int
) -> DataFrame:
    if not columns:
        df = df.limit(0)
    stack_args = (
        ", ".join(f"{literal(name)}, {identifier(name)}" for name in columns)
        or "'', string(NULL)"
    )
    order_column = identifier(order_by)
    ordinal_expr = f"row_number() OVER (PARTITION BY column_name ORDER BY {order_column}) AS ordinal"
    return (
        df.selectExpr(
            order_column,
            f"stack({max(len(columns), 1)}, {stack_args}) AS (column_name, text_value)",
        )
        .filter("text_value IS NOT NULL")
        .selectExpr("column_name", ordinal_expr, order_column, "text_value")
        .filter(f"ordinal <= {n}")
    )


def detect_datetime_columns(
    df: DataFrame,
    order_by: str,
    columns: Sequence[str] | None = None,
    head: DataFrame | None = None,
) -> DataFrame:
    """Classify each non-empty text column from its first 100 values: column_name, sampled, matched, is_datetime.

    ``matched`` counts only the best-matching pattern, so a column that mixes two formats evenly stays text.
    """
    match_counts = ", ".join(
        f"count_if({starts_with_pattern('text_value', pattern)})"
        for pattern in TIMESTAMP_PATTERNS
    )
    return (
        first_non_null(df, order_by, columns, head=head)
        .groupBy("column_name")
        .agg(expr("count(*) AS sampled"), expr(f"greatest({match_counts}) AS matched"))
        .selectExpr("*", f"matched * 100 > sampled * {MATCH_PERCENT} AS is_datetime")
    )


def find_datetime_columns(
    df: DataFrame, order_by: str, columns: Sequence[str] | None = None
) -> list[str]:
    """Return the names of the columns that :func:`detect_datetime_columns` classifies as datetimes, in schema order."""
    is_datetime = dict(
        detect_datetime_columns(df, order_by, columns)
        .select("column_name", "is_datetime")
        .collect()
    )
    return [name for name in df.columns if is_datetime.get(name)]


def convert_datetime_columns(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Parse ``columns`` into UTC timestamps of millisecond precision. Unparseable values become null."""
    return normalize.map_columns(df, columns, parse_time)


def _clean_and_detect(df: DataFrame, order_by: str) -> tuple[DataFrame, list[str]]:
    """Return ``df`` with UTC markers stripped, and its datetime columns. Takes one scan, even for sparse columns."""
    if not (columns := normalize.text_columns(df)):
        return df, []
    indices = range(len(columns))
    quoted_columns = list(map(identifier, columns))
    stats_df = df.selectExpr(
        *(f"{has_utc_word(quoted_columns[i])} AS marked_{i}" for i in indices),
        *(
            f"{sample_entry_sql(identifier(order_by), quoted_columns[i])} AS entry_{i}"
            for i in indices
        ),
    ).agg(
        *(bool_or(f"marked_{i}").alias(f"marked_{i}") for i in indices),
        *(collect_smallest(f"entry_{i}").alias(f"sample_{i}") for i in indices),
    )
    flags_df = stats_df.selectExpr(
        *(
            f"array(marked_{i}, {holds_times(f'sample_{i}', f'marked_{i}')})"
            for i in indices
        )
    )
    utc_marker_columns, datetime_columns = (
        list(compress(columns, flags)) for flags in zip(*flags_df.first())
    )
    return normalize.strip_utc_marker(df, utc_marker_columns), datetime_columns


def report_conversion_loss(df: DataFrame, order_by: str) -> DataFrame:
    """Check each text column's detection result against all its values: how many parse and how many would be lost."""
    columns = normalize.text_columns(df)
    cleaned_df, datetime_columns = _clean_and_detect(df, order_by)
    parsed_df = cleaned_df.selectExpr(
        *(f"{identifier(name)} AS text_{i}" for i, name in enumerate(columns)),
        *(
            f"{parse_time(identifier(name))} AS time_{i}"
            for i, name in enumerate(columns)
        ),
    )
    metric_structs = ", ".join(
        f"struct({literal(name)} AS column_name, {name in datetime_columns} AS detected, count(text_{i}) AS non_null, "
        f"count(time_{i}) AS parsed, min(time_{i}) AS earliest, max(time_{i}) AS latest)"
        for i, name in enumerate(columns)
    )
    lost_expr = "if(detected, non_null - parsed, 0) AS lost"
    return parsed_df.selectExpr(f"inline(array({metric_structs}))").selectExpr(
        "column_name", "detected", "non_null", "parsed", lost_expr, "earliest", "latest"
    )


def to_raw_table(df: DataFrame, order_by: str) -> DataFrame:
    """Convert a parsed, nested table to the raw layer format: flatten, clean, parse datetimes and normalize types.

    ``order_by`` is an integer column. Arrays are serialized last, so that their JSON text is neither cleaned
    nor mistaken for datetimes.
    """
    converted_df = convert_datetime_columns(
        *_clean_and_detect(normalize.flatten_structs(df), order_by)
    )
    return normalize.normalize_types(normalize.serialize_arrays(converted_df))
