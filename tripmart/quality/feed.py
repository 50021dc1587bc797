"""Volume, freshness and schema drift monitoring for incoming booking files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.functions import json_text
from tripmart.functions.time_text import truncate_to_hour
from tripmart.schemas import BOOKING_FIELDS
from tripmart.sources.json_lines import IS_BAD, IS_RECORD, parse_booking_lines

LATE_AFTER_HOURS = 2

_DRIFT_ARRAY_TYPE = "array<struct<field_name: string, drift: string>>"


def compute_freshness(feed: DataFrame) -> DataFrame:
    """Count files, records and bad lines per arrival hour, plus records that are late, future-dated or lack a timestamp."""
    return (
        parse_booking_lines(feed, ["TransactionDateUTC"])
        .selectExpr(
            "object_key", "arrived_at", "line_kind", "TransactionDateUTC AS sold_at"
        )
        .groupBy(expr(f"{truncate_to_hour('arrived_at')} AS arrival_hour"))
        .agg(
            expr("count(DISTINCT object_key) AS files"),
            expr(f"count_if({IS_RECORD}) AS records"),
            expr(f"count_if({IS_BAD}) AS bad_lines"),
            expr(f"count_if({IS_RECORD} AND sold_at IS NULL) AS no_time"),
            expr(
                f"count_if(arrived_at > sold_at + INTERVAL {LATE_AFTER_HOURS} HOURS) AS late_records"
            ),
            expr("count_if(arrived_at < sold_at) AS future_records"),
            expr("max(sold_at) AS newest_time"),
        )
    )


def detect_schema_drift(feed: DataFrame) -> DataFrame:
    """Report, per file, the top-level keys that are added, missing or of a different type than the schema declares."""
    declared_fields = f"array{BOOKING_FIELDS}"
    field_name = json_text.unmark_string("member.key")
    expected_kind = f"if({field_name} = 'Segment', 'array', 'string')"
    drift_type = f"""CASE
        WHEN NOT array_contains({declared_fields}, {field_name}) THEN 'added'
        WHEN {json_text.infer_json_kind("member.value")} NOT IN ('null', {expected_kind}) THEN 'retyped'
    END"""
    added_or_retyped = f"filter(transform(members, member -> ({field_name}, {drift_type})), found -> found.col2 IS NOT NULL)"
    missing_fields = (
        f"array_except({declared_fields}, transform(members, member -> {field_name}))"
    )
    missing_entries = f"transform({missing_fields}, field -> (field, 'missing'))"
    # Each record also emits a sentinel entry with a null field, used to count the file's records in the same pass.
    parts = ("array((NULL, NULL))", added_or_retyped, missing_entries)
    drift_entries = (
        f"concat({', '.join(f'CAST({part} AS {_DRIFT_ARRAY_TYPE})' for part in parts)})"
    )
    members = json_text.members(
        json_text.mark_quotes("line"), strict=True, allow_nan=False
    )
    return (
        feed.selectExpr(
            "object_key",
            f"inline(transform(array({members}), members -> {drift_entries})[0])",
        )
        .groupBy("object_key", "field_name", "drift")
        .agg(expr("count(*) AS records"))
        .selectExpr(
            "*",
            "max(if(drift IS NULL, records, NULL)) OVER (PARTITION BY object_key) AS file_records",
        )
        .filter("drift IS NOT NULL")
    )
