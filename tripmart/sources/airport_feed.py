"""Read archived uploads of the airport list. Each loadable upload is a full snapshot that replaces the previous one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.schemas import AIRPORT_FIELDS
from tripmart.session import checkpoint
from tripmart.sources.json_lines import IS_BAD, IS_RECORD, parse_lines

_HAS_FIELD = f"""{IS_RECORD} AND contains(line, '"')"""


def get_loadable_uploads(airport_feed: DataFrame) -> DataFrame:
    """Return the ``uploaded_at`` of each upload with no malformed lines and at least one non-empty record."""
    loadable_expr = f"NOT bool_or({IS_BAD}) AND bool_or({_HAS_FIELD}) AS loadable"
    uploads = (
        parse_lines(airport_feed, ()).groupBy("uploaded_at").agg(expr(loadable_expr))
    )
    return uploads.filter("loadable").select("uploaded_at")


def validate_uploads(airport_feed: DataFrame) -> DataFrame:
    """Return each upload's load ``status``, record count, and counts of null and duplicate airport codes."""
    by_code = parse_lines(airport_feed, ["AirportCode"]).groupBy(
        "uploaded_at", "AirportCode"
    )
    agg_exprs = (
        f"count_if({IS_RECORD}) AS records",
        f"bool_or({IS_BAD}) AS is_bad",
        f"bool_or({_HAS_FIELD}) AS has_field",
    )
    return (
        by_code.agg(*map(expr, agg_exprs))
        .groupBy("uploaded_at")
        .agg(
            expr(
                "if(bool_or(is_bad), 'failed', if(bool_or(has_field), 'loaded', 'skipped')) AS status"
            ),
            expr("sum(records) AS records"),
            expr("sum(if(AirportCode IS NULL, records, 0)) AS null_codes"),
            expr("count_if(AirportCode IS NOT NULL AND records > 1) AS repeated_codes"),
        )
    )


def _parse_entries(airport_feed: DataFrame) -> DataFrame:
    return (
        parse_lines(airport_feed, AIRPORT_FIELDS)
        .filter(IS_RECORD)
        .selectExpr("uploaded_at", *AIRPORT_FIELDS)
    )


def get_upload_entries(airport_feed: DataFrame, uploaded_at: str | None) -> DataFrame:
    """Return the airport list for the ``uploaded_at`` timestamp string, or an empty DataFrame if it is None."""
    upload = airport_feed.filter(
        "false"
        if uploaded_at is None
        else f"uploaded_at = TIMESTAMP_NTZ '{uploaded_at}'"
    )
    return _parse_entries(upload).drop("uploaded_at")


def latest_airports(airport_feed: DataFrame) -> DataFrame:
    """Return the airport list from the latest loadable upload, or an empty DataFrame if there is none."""
    return get_upload_entries(
        airport_feed,
        get_loadable_uploads(airport_feed)
        .selectExpr("string(max(uploaded_at))")
        .first()[0],
    )


def get_loadable_entries(airport_feed: DataFrame) -> DataFrame:
    """Return the entries of all loadable uploads, with a 1-based ``upload_no`` and a ``replaced_at`` timestamp."""
    # The unpartitioned window is safe because its input has only one row per upload.
    window_spec = "OVER (ORDER BY uploaded_at)"
    uploads = get_loadable_uploads(airport_feed).selectExpr(
        "uploaded_at",
        f"row_number() {window_spec} AS upload_no",
        f"lead(uploaded_at) {window_spec} AS replaced_at",
    )
    return _parse_entries(airport_feed).join(checkpoint(uploads), "uploaded_at")
