"""Audits of the raw booking table for data that staging drops or blanks out, or that the models miscount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.functions import json_text
from tripmart.functions.text import normalize_label, to_int
from tripmart.models.enriched import segments_with_countries
from tripmart.models.staging import (
    BOOKING_MONTH,
    has_segments_sql,
    segment_count,
    segment_field_sql,
    segment_list_sql,
    with_booking_month,
)
from tripmart.operators.skew import LookupTable
from tripmart.schemas import BOOKING_FIELDS, SEGMENT_CODE_FIELDS, SEGMENT_FIELDS


def find_dropped_bookings(bookings: DataFrame) -> DataFrame:
    """Return the bookings that produce no segment rows, with the reason their Segment value is unusable."""
    reason = f"""CASE
        WHEN Segment IS NULL THEN 'null'
        WHEN NOT {json_text.is_json("Segment", allow_nan=False)} THEN 'invalid_json'
        WHEN {json_text.starts_with_array("Segment")} THEN 'empty_array'
        ELSE 'not_array'
    END"""
    dropped = bookings.filter(f"NOT {has_segments_sql('Segment')}")
    return dropped.selectExpr(
        "UniqueId", "TransactionDateUTC", "Itinerary", f"{reason} AS reason"
    )


def classify_duplicate_ids(bookings: DataFrame) -> DataFrame:
    """Classify each duplicate id as 'copy' (identical rows), 'amended' (same route) or 'clash' (different routes).

    Wide columns are hashed with SHA-256 first to avoid shuffling the long segment lists.
    """
    route_columns = ("OriginAirportCode", "DestinationAirportCode")
    digest = "unhex(sha2(concat(to_json(struct(Itinerary, OneWayOrReturn)), coalesce(concat('+', Segment), '')), 256))"
    versions = (
        bookings.filter("UniqueId IS NOT NULL")
        .groupBy(
            "UniqueId", *route_columns, "TransactionDateUTC", expr(f"{digest} AS rest")
        )
        .count()
    )
    return (
        versions.groupBy("UniqueId")
        .agg(
            expr("sum(count) AS n_records"),
            expr("count(*) AS n_versions"),
            expr(f"count(DISTINCT struct({', '.join(route_columns)})) AS n_routes"),
            expr("min(TransactionDateUTC) AS first_time"),
            expr("max(TransactionDateUTC) AS last_time"),
        )
        .filter("n_records > 1")
        .selectExpr(
            "UniqueId",
            "n_records",
            "n_versions",
            "n_routes",
            "CASE WHEN n_versions = 1 THEN 'copy' WHEN n_routes = 1 THEN 'amended' ELSE 'clash' END AS kind",
            "first_time",
            "last_time",
        )
    )


def count_segment_field_errors(bookings: DataFrame) -> DataFrame:
    """Count occurrences of each raw segment field value that is staged as a blank, a null or a number below one."""
    stack_args = ", ".join(
        f"'{field}', coalesce(element.{field}, '')" for field in SEGMENT_FIELDS
    )
    problem = f"""CASE
        WHEN raw_text = '' THEN 'missing'
        WHEN field_name IN {SEGMENT_CODE_FIELDS} THEN NULL
        WHEN {to_int("raw_text")} IS NULL THEN 'unreadable'
        WHEN {to_int("raw_text")} < 1 THEN 'below_one'
    END"""
    return (
        bookings.selectExpr(f"explode({segment_list_sql('Segment')}) AS element")
        .selectExpr(
            f"stack({len(SEGMENT_FIELDS)}, {stack_args}) AS (field_name, raw_text)"
        )
        .groupBy("field_name", "raw_text")
        .agg(expr("count(*) AS segments"))
        # Validate after aggregating, so each distinct value is evaluated once rather than once per segment.
        .selectExpr(
            "field_name",
            "raw_text",
            f"explode(array_compact(array({problem}))) AS problem",
            "segments",
        )
    )


def find_inconsistent_itineraries(bookings: DataFrame) -> DataFrame:
    """Return the distinct bookings whose segments, ordered by segment number, do not match the trip in the header.

    Validation is row-level; only failing rows are shuffled, for deduplication.
    """
    fields = (*SEGMENT_CODE_FIELDS, "SegmentNumber")
    number, departure, arrival = (
        segment_field_sql("element", field)
        for field in (fields[2], *SEGMENT_CODE_FIELDS)
    )
    segment_struct = (
        f"named_struct('number', coalesce(bigint({number}), {2**31}), 'place', place, "
        f"'departure', {departure}, 'arrival', {arrival})"
    )
    sorted_segments = f"sort_array(transform({segment_list_sql('Segment', fields)}, (element, place) -> {segment_struct}))"
    flags = {
        "numbering_ok": "trip.number = sequence(1L, bigint(size(trip)))",
        "connected": "slice(trip.departure, 2, size(trip) - 1) = slice(trip.arrival, 1, size(trip) - 1)",
        "starts_at_origin": "get(trip, 0).departure <=> OriginAirportCode",
        "itinerary_ok": "concat_ws('-', get(trip, 0).departure, trip.arrival) <=> Itinerary",
    }
    flag_exprs = [f"{condition} AS {flag}" for flag, condition in flags.items()]
    return (
        bookings.selectExpr(
            *BOOKING_FIELDS, f"explode(array({sorted_segments})) AS trip"
        )
        .filter("size(trip) > 0")
        .selectExpr(*BOOKING_FIELDS, "size(trip) AS segment_count", *flag_exprs)
        .filter(f"NOT ({' AND '.join(flags)})")
        .distinct()
        .selectExpr(
            "UniqueId", "TransactionDateUTC", "Itinerary", "segment_count", *flags
        )
    )


def find_unknown_airport_codes(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the booking airport codes that resolve to no country, with usage counts and a suggested correction."""
    stack_expr = "stack(2, OriginAirportCode, true, DestinationAirportCode, false) AS (AirportCode, is_origin)"
    usage_counts = (
        bookings.selectExpr(stack_expr)
        .filter("AirportCode IS NOT NULL")
        .groupBy("AirportCode")
        .agg(
            expr("count_if(is_origin) AS as_origin"),
            expr("count_if(NOT is_origin) AS as_destination"),
        )
    )
    known_codes = airports.groupBy("AirportCode").agg(
        expr("count(CountryName) > 0 AS has_country")
    )
    normalized_code = expr(f"{normalize_label('AirportCode')} AS folded")
    airports_with_country = airports.filter("CountryName IS NOT NULL")
    suggestions = airports_with_country.groupBy(normalized_code).agg(
        expr("min(AirportCode) AS suggested_code")
    )
    return (
        usage_counts.join(known_codes, "AirportCode", "left")
        .filter("NOT has_country <=> true")
        .select("*", normalized_code)
        .join(suggestions, "folded", "left")
        .selectExpr(
            "AirportCode",
            "if(has_country IS NULL, 'unlisted', 'no_country') AS reason",
            "as_origin",
            "as_destination",
            "suggested_code",
        )
    )


def reconcile_layers(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Reconcile row counts per booking month: raw, staged, after the airport joins and after deduplication.

    Join fan-out is derived from the number of rows per airport code, without generating the joined rows.
    """
    code_counts = LookupTable(airports.groupBy("AirportCode").count())
    raw = with_booking_month(bookings).withColumn(
        "segments", expr(segment_count("Segment"))
    )
    raw = code_counts.join(raw, "OriginAirportCode", ["origins"])
    raw = code_counts.join(raw, "DestinationAirportCode", ["destinations"])
    upstream_counts = raw.groupBy(BOOKING_MONTH).agg(
        expr("count(*) AS raw_rows"),
        expr("count_if(segments = 0) AS dropped_rows"),
        expr("sum(segments) AS staged_rows"),
        expr(
            "sum(segments * coalesce(origins, 1) * coalesce(destinations, 1)) AS joined_rows"
        ),
    )
    enriched_counts = (
        with_booking_month(segments_with_countries(bookings, airports))
        .groupBy(BOOKING_MONTH)
        .agg(
            expr("count(*) AS enriched_rows"),
            expr("count(DISTINCT UniqueId) AS enriched_bookings"),
        )
    )
    all_counts = upstream_counts.unionByName(enriched_counts, allowMissingColumns=True)
    sum_exprs = (
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in all_counts.columns[1:]
    )
    return all_counts.groupBy(BOOKING_MONTH).agg(*sum_exprs)
