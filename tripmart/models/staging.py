"""Staging models: project raw tables to fixed columns and explode bookings into typed segments, without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmart.functions import json_text
from tripmart.functions.text import to_int
from tripmart.functions.time_text import truncate_to_month
from tripmart.schemas import (
    AIRPORT_FIELDS,
    BOOKING_FIELDS,
    SEGMENT_CODE_FIELDS,
    SEGMENT_FIELDS,
    require_columns,
)

BOOKING_HEADER = (
    "UniqueId",
    "TransactionDateUTC",
    "OriginAirportCode",
    "DestinationAirportCode",
    "Itinerary",
    "OneWayOrReturn",
)
SEGMENT_COLUMNS = BOOKING_HEADER + SEGMENT_FIELDS
BOOKING_MONTH = "booking_month"

# A segment's contribution to passenger totals. Unparseable values and values below 1 count as 0.
PASSENGERS = "if(NumberOfPassengers >= 1, NumberOfPassengers, 0)"


def stage_airports(airports: DataFrame) -> DataFrame:
    """Select the three declared airport columns, uncleaned so that key checks run against the source values."""
    require_columns(airports, AIRPORT_FIELDS, "airports")
    return airports.selectExpr(*AIRPORT_FIELDS)


def select_booking_columns(bookings: DataFrame) -> DataFrame:
    """Select the seven declared booking columns. Extra columns are dropped; a missing column raises an error."""
    require_columns(bookings, BOOKING_FIELDS, "bookings")
    return (
        bookings
        if len(bookings.columns) == len(BOOKING_FIELDS)
        else bookings.selectExpr(*BOOKING_FIELDS)
    )


def with_booking_month(df: DataFrame) -> DataFrame:
    """Add the large tables' partition column: the first day of the sale month, or null if there is no timestamp."""
    return df.selectExpr(
        "*", f"{truncate_to_month('TransactionDateUTC')} AS {BOOKING_MONTH}"
    )


def segment_list_sql(segment_json: str, fields: Sequence[str] = SEGMENT_FIELDS) -> str:
    """Build SQL that parses Segment JSON into an array of structs with string fields; null unless it is a JSON array.

    Nearly all arrays share one layout and take a fast path that extracts values without JSON parsing. The rest are
    parsed whole. If that fails because the array contains scalars, it is parsed per element and scalars become null.
    """
    element_type = json_text.string_fields_schema(fields)
    object_array = json_text.parse_json(
        "source", f"array<{element_type}>", allow_nan=False
    )
    parsed_element = f"if(startswith(item, '{{'), {json_text.parse_json('item', element_type)}, NULL)"
    mixed_array = f"transform({json_text.array_elements('source', allow_nan=False)}, item -> {parsed_element})"
    restored_fields = ", ".join(
        f"'{field}', {json_text.restore_numbers(f'found.{field}')}" for field in fields
    )
    parsed = f"transform(coalesce({object_array}, {mixed_array}), found -> if(found IS NULL, NULL, named_struct({restored_fields})))"
    return f"""CASE
        WHEN {json_text.is_uniform_array(segment_json, SEGMENT_FIELDS)} THEN {json_text.parse_uniform_array(segment_json, fields)}
        WHEN {segment_json} IS NOT NULL THEN transform(array({json_text.protect_numbers(segment_json)}), source -> {parsed})[0]
    END"""


def segment_field_sql(element: str, field: str) -> str:
    """Build SQL for a typed segment field. Missing codes become '' and unparseable numbers become null."""
    value = f"{element}.{field}"
    return f"coalesce({value}, '')" if field in SEGMENT_CODE_FIELDS else to_int(value)


def has_segments_sql(segment_json: str) -> str:
    """Build a never-null SQL predicate that checks whether the Segment value is a valid, non-empty JSON array."""
    fallback_check = (
        f"{json_text.starts_with_array(segment_json)} AND NOT {json_text.starts_with_empty_array(segment_json)} "
        f"AND {json_text.is_json(segment_json, allow_nan=False)}"
    )
    return f"coalesce({json_text.is_uniform_array(segment_json, SEGMENT_FIELDS)} OR ({fallback_check}), false)"


def segment_count(segment_json: str) -> str:
    """Build SQL that counts the segments in a Segment value without decoding them."""
    return f"if({has_segments_sql(segment_json)}, json_array_length({segment_json}), 0)"


def explode_segments(
    bookings: DataFrame,
    keep_columns: Sequence[str],
    fields: Sequence[str] = SEGMENT_FIELDS,
    number_as: str | None = None,
) -> DataFrame:
    """Return one row per segment, with the booking's ``keep_columns`` and the segment's ``fields``.

    If given, ``number_as`` names an extra column holding the segment's 1-based position in its array.
    """
    parsed_df = bookings.selectExpr(
        *keep_columns, f"{segment_list_sql('Segment', fields)} AS elements"
    )
    # Use an outer explode: for an inner one, Spark adds a non-empty filter that parses each array a second time.
    exploded_df = parsed_df.selectExpr(
        *keep_columns, "posexplode_outer(elements) AS (place, element)"
    ).filter("place IS NOT NULL")
    position_exprs = [f"place + 1 AS {number_as}"] if number_as else []
    return exploded_df.selectExpr(
        *keep_columns,
        *position_exprs,
        *(f"{segment_field_sql('element', field)} AS {field}" for field in fields),
    )


def stage_segments(bookings: DataFrame) -> DataFrame:
    """Return one typed row per flight segment. Duplicates are kept; bookings without segments are dropped."""
    return explode_segments(select_booking_columns(bookings), BOOKING_HEADER)


def segments_query(bookings_table: str) -> str:
    """Return the SQL equivalent of :func:`stage_segments` over a catalog table, for use in a persistent view."""
    header_columns = ", ".join(BOOKING_HEADER)
    field_exprs = (f"{segment_field_sql('element', f)} AS {f}" for f in SEGMENT_FIELDS)
    explode_query = f"SELECT {header_columns}, posexplode_outer({segment_list_sql('Segment')}) AS (place, element) FROM {bookings_table}"
    return f"SELECT {header_columns}, {', '.join(field_exprs)} FROM ({explode_query}) WHERE place IS NOT NULL"


def airports_query(airports_table: str) -> str:
    """Return the SQL equivalent of :func:`stage_airports` over a catalog table."""
    return f"SELECT {', '.join(AIRPORT_FIELDS)} FROM {airports_table}"


def stage_booking_headers(bookings: DataFrame) -> DataFrame:
    """Return the header columns of each booking that has segments.

    Metrics that count distinct bookings only need these columns, so they can skip the explode.
    """
    return (
        select_booking_columns(bookings)
        .filter(has_segments_sql("Segment"))
        .selectExpr(*BOOKING_HEADER)
    )
