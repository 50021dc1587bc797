"""Store segments partitioned by booking month, so late-arriving bookings rewrite only the affected partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from tripmart.models.staging import BOOKING_MONTH, stage_segments, with_booking_month
from tripmart.models.views import STAGED_SEGMENTS
from tripmart.session import materialize
from tripmart.sources.json_lines import parse_booking_records
from tripmart.storage.merge import draft_merge, build_partition_filter, filter_new_lines
from tripmart.storage.warehouse import Warehouse

SEGMENTS_BY_MONTH_TABLE = f"staging.{STAGED_SEGMENTS}_by_month"
APPLIED_LINES_TABLE = "staging.applied_lines"


def store_segments(warehouse: Warehouse, bookings: DataFrame) -> None:
    """Stage ``bookings`` into the month-partitioned table that :func:`add_late_bookings` appends to."""
    empty_applied_lines = warehouse.spark.sql(
        "SELECT string(NULL) AS object_key, bigint(NULL) AS line_no LIMIT 0"
    )
    warehouse.publish(
        warehouse.draft(
            SEGMENTS_BY_MONTH_TABLE,
            with_booking_month(stage_segments(bookings)),
            BOOKING_MONTH,
        ),
        warehouse.draft(APPLIED_LINES_TABLE, empty_applied_lines),
    )


def add_late_bookings(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Append the segments of the line table ``feed``, and return each month's row count before and after.

    The keys of the applied lines are published atomically with the partitions, so each line is applied exactly once,
    even if it arrives out of order or is replayed after an interruption or as part of a longer feed.
    """
    old_version = warehouse.current(SEGMENTS_BY_MONTH_TABLE)
    new_lines = materialize(
        filter_new_lines(
            warehouse, APPLIED_LINES_TABLE, feed.select("object_key", "line_no", "line")
        ),
        "feed",
    )
    late_segments = with_booking_month(stage_segments(parse_booking_records(new_lines)))
    new_version = draft_merge(
        warehouse,
        SEGMENTS_BY_MONTH_TABLE,
        late_segments,
        BOOKING_MONTH,
        DataFrame.unionByName,
    )
    warehouse.publish(
        new_version, warehouse.draft_append(APPLIED_LINES_TABLE, new_lines.drop("line"))
    )

    rewritten_months = [
        month
        for folder, month in zip(new_version.folders, new_version.partitions)
        if folder not in old_version.folders
    ]
    old_rows = warehouse.read(old_version).selectExpr(BOOKING_MONTH, "true AS is_old")
    return (
        old_rows.union(warehouse.read(new_version).selectExpr(BOOKING_MONTH, "false"))
        .groupBy(BOOKING_MONTH)
        .agg(
            expr("count_if(is_old) AS rows_before"),
            expr("count_if(NOT is_old) AS rows_after"),
        )
        .withColumn(
            "rewritten",
            coalesce(
                build_partition_filter(BOOKING_MONTH, rewritten_months), lit(False)
            ),
        )
    )
