"""Referential integrity checks between bookings and the other files in the bucket, such as payments and extras."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.functions.quoting import identifier
from tripmart.models.versions import HAS_ID
from tripmart.sources.json_lines import IS_RECORD, parse_lines


def count_booking_references(
    lines: DataFrame, bookings: DataFrame, id_field: str = "BookingId"
) -> DataFrame:
    """Count, per file in a line table, the records whose ``id_field`` is missing, matches a booking, or is orphaned.

    Both sides are aggregated by id before the join, so frequent ids do not cause skew.
    """
    references = (
        parse_lines(lines, [id_field], allow_nan=True)
        .filter(IS_RECORD)
        .groupBy("object_key", expr(f"nullif({identifier(id_field)}, '') AS UniqueId"))
        .agg(expr("count(*) AS records"))
    )
    booking_ids = (
        bookings.filter(HAS_ID).selectExpr("UniqueId", "true AS is_stored").distinct()
    )
    is_orphan = "UniqueId IS NOT NULL AND is_stored IS NULL"
    return (
        references.join(booking_ids, "UniqueId", "left")
        .groupBy("object_key")
        .agg(
            expr("sum(records) AS records"),
            expr("sum(if(UniqueId IS NULL, records, 0)) AS records_without_id"),
            expr("sum(if(is_stored, records, 0)) AS linked_records"),
            expr(f"sum(if({is_orphan}, records, 0)) AS orphan_records"),
            expr("count_if(is_stored) AS linked_ids"),
            expr(f"count_if({is_orphan}) AS orphan_ids"),
            expr(f"min(if({is_orphan}, UniqueId, NULL)) AS first_orphan_id"),
        )
    )
