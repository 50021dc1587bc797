"""Upsert new and amended bookings into the raw table by id, avoiding a full reload.

The table is bucketed by id. A merge reads only the buckets of the incoming ids, rewrites those that contain an updated
id, and appends to those that only receive inserts.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tripmart.models.versions import ARRIVAL_ORDER, HAS_ID, get_latest_by_arrival
from tripmart.plans.load_sources import RAW_BOOKINGS_TABLE
from tripmart.schemas import BOOKING_FIELDS
from tripmart.session import materialize, run_concurrently, temporary_tables
from tripmart.sources import json_lines
from tripmart.storage.bucketed import BucketedTable
from tripmart.storage.merge import filter_new_lines
from tripmart.storage.warehouse import TableVersion, Warehouse

UNMERGED_LINES_TABLE = "quarantine.unmerged_lines"

# Row lineage: the source line and the merge that wrote the row. Null for rows that predate any merge.
_AUDIT_COLUMNS = {
    "arrived_at": "timestamp_ntz",
    "object_key": "string",
    "line_no": "bigint",
    "merge_id": "string",
    "merge_action": "string",
}


@dataclass(frozen=True)
class MergeDraft:
    """An unpublished merge: the upserted rows and the new versions of the merged and quarantine tables."""

    merge_id: str
    winners: DataFrame
    table: TableVersion
    set_aside: TableVersion


def get_booking_bucketed_table(warehouse: Warehouse, name: str) -> BucketedTable:
    """Return a booking or segment table bucketed by id. Rows of skewed ids are distributed by transaction time."""
    return BucketedTable(warehouse, name, "UniqueId", spread_by="TransactionDateUTC")


def draft_bookings(warehouse: Warehouse, bookings: DataFrame) -> TableVersion:
    """Draft ``bookings`` as the raw table in the layout that merges require: bucketed by id, with audit columns."""
    audit_exprs = (
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in _AUDIT_COLUMNS.items()
    )
    return get_booking_bucketed_table(warehouse, RAW_BOOKINGS_TABLE).draft(
        bookings.selectExpr(*BOOKING_FIELDS, *audit_exprs)
    )


def store_bookings(warehouse: Warehouse, bookings: DataFrame) -> None:
    warehouse.publish(draft_bookings(warehouse, bookings))


def _draft_latest_records(
    table: BucketedTable, records: DataFrame, merge_id: str
) -> tuple[DataFrame, TableVersion]:
    arrival_key = f"struct({', '.join(ARRIVAL_ORDER)})"
    stored_arrivals = (
        table.rows_of(records)
        .groupBy("UniqueId")
        .agg(expr(f"max({arrival_key}) AS stored_arrival"))
    )
    upserts = (
        get_latest_by_arrival(records)
        .join(stored_arrivals, "UniqueId", "left")
        .filter(f"stored_arrival IS NULL OR stored_arrival <= {arrival_key}")
        .withColumn("merge_id", lit(merge_id))
        .withColumn(
            "merge_action", expr("if(stored_arrival IS NULL, 'inserted', 'updated')")
        )
    )
    upserts = materialize(upserts.select(*BOOKING_FIELDS, *_AUDIT_COLUMNS), "winners")
    return upserts, table.draft_change(
        upserts, replaced=upserts.filter("merge_action = 'updated'")
    )


def draft_upsert(warehouse: Warehouse, feed: DataFrame) -> MergeDraft:
    """Run :func:`upsert_bookings` without publishing. The table must have been written by :func:`store_bookings`."""
    is_valid = f"{json_lines.IS_RECORD} AND coalesce({HAS_ID}, false)"
    parsed = json_lines.parse_booking_lines(feed.select(*ARRIVAL_ORDER, "line")).filter(
        "line_kind != 'blank'"
    )
    parsed = materialize(
        parsed.withColumn("line", expr(f"if({is_valid}, NULL, line)")), "feed"
    )
    invalid_lines = parsed.filter("line IS NOT NULL").selectExpr(
        "object_key",
        "line_no",
        "arrived_at",
        "line",
        f"if({json_lines.IS_BAD}, 'bad_line', 'no_id') AS reason",
    )
    merge_id = uuid.uuid4().hex
    (upserts, merged_draft), quarantine_draft = run_concurrently(
        warehouse.spark,
        lambda: _draft_latest_records(
            get_booking_bucketed_table(warehouse, RAW_BOOKINGS_TABLE),
            parsed.filter("line IS NULL"),
            merge_id,
        ),
        lambda: warehouse.draft_append(
            UNMERGED_LINES_TABLE,
            filter_new_lines(warehouse, UNMERGED_LINES_TABLE, invalid_lines),
        ),
    )
    return MergeDraft(merge_id, upserts, merged_draft, quarantine_draft)


def upsert_bookings(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert the latest record for each id in the line table ``feed``, replacing all stored rows with that id.

    A record never overwrites one that arrived later, so feeds can be replayed and merged in any order. Bad lines and
    records without an id are quarantined, each only once. Returns the merged table with each row's ``action``:
    inserted, updated or kept.
    """
    if get_booking_bucketed_table(warehouse, RAW_BOOKINGS_TABLE).layout is None:
        store_bookings(warehouse, warehouse.read(RAW_BOOKINGS_TABLE))
    with temporary_tables(warehouse.spark):
        merge = draft_upsert(warehouse, feed)
    warehouse.publish(merge.table, merge.set_aside)
    return warehouse.read(merge.table).selectExpr(
        *BOOKING_FIELDS,
        f"if(merge_id = '{merge.merge_id}', merge_action, 'kept') AS action",
    )
