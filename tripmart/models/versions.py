"""Deduplicate bookings to the latest version per id.

Versions are compared as structs in an aggregate rather than ranked in a window. Partial aggregation then emits one
candidate per id from each task, so an id with millions of rows does not skew the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.schemas import BOOKING_FIELDS

HAS_ID = "UniqueId != ''"

ARRIVAL_ORDER = ("arrived_at", "object_key", "line_no")


def _get_max_per_id(df: DataFrame, columns: tuple[str, ...], weight: str) -> DataFrame:
    return (
        df.filter(HAS_ID)
        .groupBy("UniqueId")
        .agg(
            expr(f"max(struct({', '.join(columns)})) AS version"),
            expr(f"sum({weight}) AS n_records"),
        )
        .selectExpr("UniqueId", "version.*", "n_records")
    )


def get_latest_by_sale_time(bookings: DataFrame) -> DataFrame:
    """Return each id's latest row by sale time, with its row count. Ties go to the lexicographically greatest row."""
    return _get_max_per_id(bookings, BOOKING_FIELDS[1:], weight="1L")


def get_latest_by_arrival(records: DataFrame) -> DataFrame:
    """Return each id's latest record by arrival order, with its feed position and the id's record count.

    The result can be unioned with more records, in any order, and passed in again; ``n_records`` accumulates.
    """
    weight = "coalesce(n_records, 1)" if "n_records" in records.columns else "1L"
    return _get_max_per_id(records, ARRIVAL_ORDER + BOOKING_FIELDS[1:], weight)
