"""Incrementally sync a raw table with a folder of booking files, processing only the files that have changed.

Every row records its source file, and the table is partitioned by that file's upload date. The manifest identifies
the partition holding a file's previous rows, so a modified or deleted file rewrites only that partition, and a new
file requires no read of existing rows.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from datetime import UTC, date, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr

from tripmart.plans.manifest import Manifest, iter_batches
from tripmart.schemas import BOOKING_FIELDS
from tripmart.session import materialize, temporary_tables
from tripmart.sources.bucket import Bucket, BucketObject
from tripmart.sources.json_lines import (
    IS_BAD,
    IS_RECORD,
    parse_booking_records,
    parse_lines,
)
from tripmart.storage.merge import build_partition_filter
from tripmart.storage.warehouse import TableVersion, Warehouse

logger = logging.getLogger(__name__)

LANDED_BOOKINGS = "raw.landed_bookings"
BOOKING_FILES = "reports.booking_files"

# The job's progress value is the number of files whose current version is loaded in the table.
_JOB_NAME = "sync_bookings"
_UPLOAD_DATE = "upload_date"
_FILE_DATES_SCHEMA = pa.schema({"object_key": pa.string(), _UPLOAD_DATE: pa.date32()})


def sync_bookings(warehouse: Warehouse, folder: str) -> Counter[str]:
    """Update ``LANDED_BOOKINGS`` to match a full load of the JSON Lines files currently under ``folder``.

    A file with a new path, upload time or size is read, and its records replace its previous ones. As in a full load,
    deleted files and files with a malformed line contribute no rows; but if no file has any records, the table is
    left unchanged. Each batch of files is published together with its manifest entries, so an interrupted run
    neither loses nor reprocesses data.

    Returns the number of files in this run by status: 'loaded', 'skipped' (no records), 'failed' or 'removed'.
    """
    bucket = Bucket(warehouse.spark, folder)
    manifest = Manifest(warehouse, BOOKING_FILES)
    status_counts = Counter()
    with temporary_tables(warehouse.spark):
        changes_df = materialize(
            _detect_file_changes(bucket.listing(), manifest), "changes"
        )
        # Process new files first, and keep files of the same stored partition together so it is rewritten only once.
        for files in iter_batches(
            changes_df.orderBy("held_at_ms", "uploaded_at_ms", "object_key")
        ):
            entries = _validate_files(bucket, files)
            valid_files = [
                file
                for file, entry in zip(files, entries)
                if entry["status"] == "loaded"
            ]
            stale_files = [file for file in files if file.held_at_ms is not None]
            retained_count = warehouse.progress(_JOB_NAME, 0) - len(stale_files)
            drafts = _draft_updated_table(
                warehouse,
                _read_booking_rows(warehouse, bucket, valid_files),
                bool(valid_files),
                stale_files,
                retained_count,
            )
            warehouse.publish(
                *drafts,
                manifest.draft(entries),
                progress={_JOB_NAME: retained_count + len(valid_files)},
            )
            status_counts.update(entry["status"] for entry in entries)
    if warehouse.current(LANDED_BOOKINGS) is None:
        warehouse.replace(
            LANDED_BOOKINGS, _read_booking_rows(warehouse, bucket, []), _UPLOAD_DATE
        )
    logger.info(
        "Booking files: %s; each is listed in %s",
        dict(status_counts) or "no change",
        BOOKING_FILES,
    )
    return status_counts


def booking_file_report(warehouse: Warehouse) -> DataFrame:
    """Return the status of each file present at the last run, with its row count or failure reason."""
    active_files_df = (
        Manifest(warehouse, BOOKING_FILES).latest().filter("status != 'removed'")
    )
    return active_files_df.select("object_key", "status", "row_count", "reason")


def _detect_file_changes(listing_df: DataFrame, manifest: Manifest) -> DataFrame:
    """Return added, modified and deleted files. ``held_at_ms`` is the upload time of the loaded version, if any."""
    fingerprint = "struct(uploaded_at_ms, size_bytes)"
    active_files_df = manifest.latest().filter("status != 'removed'")
    loaded_upload_expr = "if(status = 'loaded', uploaded_at_ms, NULL) AS held_at_ms"
    known_files_df = active_files_df.selectExpr(
        "object_key", f"{fingerprint} AS known", loaded_upload_expr
    )
    return (
        listing_df.join(known_files_df, "object_key", "full")
        .filter(f"{fingerprint} IS DISTINCT FROM known")
        .drop("known")
    )


def _validate_files(bucket: Bucket, files: Sequence[Row]) -> list[dict[str, Any]]:
    """Return a manifest entry for each of ``files``, validating their lines in one pass without decoding fields."""
    lines_df = parse_lines(
        bucket.lines([BucketObject.of(file) for file in files if file.files]), ()
    )
    counts_df = lines_df.groupBy("object_key").agg(
        expr(f"count_if({IS_RECORD})"), expr(f"count_if({IS_BAD})")
    )
    counts_by_key = {key: counts for key, *counts in counts_df.collect()}

    def get_status_fields(file: Row) -> dict[str, Any]:
        record_count, bad_line_count = counts_by_key.get(file.object_key, (0, 0))
        if not file.files:
            return {"status": "removed"}
        if bad_line_count:
            return {"status": "failed", "reason": f"bad lines: {bad_line_count}"}
        return (
            {"status": "loaded", "row_count": record_count}
            if record_count
            else {"status": "skipped"}
        )

    return [
        file.asDict() | {"table_name": LANDED_BOOKINGS} | get_status_fields(file)
        for file in files
    ]


def _millis_to_date(millis: int) -> date:
    return datetime.fromtimestamp(millis // 1000, UTC).date()


def _build_file_dates(
    warehouse: Warehouse, files: Sequence[Row], time_field: str
) -> DataFrame:
    """Return each file's key and the date of its ``time_field``. A batch has few enough files to broadcast."""
    file_dates = pa.table(
        [
            [file.object_key for file in files],
            [_millis_to_date(file[time_field]) for file in files],
        ],
        schema=_FILE_DATES_SCHEMA,
    )
    return broadcast(warehouse.spark.createDataFrame(file_dates))


def _read_booking_rows(
    warehouse: Warehouse, bucket: Bucket, files: Sequence[Row]
) -> DataFrame:
    records_df = parse_booking_records(
        bucket.lines([BucketObject.of(file) for file in files])
    )
    dated_df = records_df.join(
        _build_file_dates(warehouse, files, "uploaded_at_ms"), "object_key"
    )
    return dated_df.select(*BOOKING_FIELDS, *_FILE_DATES_SCHEMA.names)


def _draft_updated_table(
    warehouse: Warehouse,
    new_rows_df: DataFrame,
    has_new_rows: bool,
    stale_files: Sequence[Row],
    retained_count: int,
) -> list[TableVersion]:
    """Draft the table with ``new_rows_df`` added and the rows of ``stale_files`` removed; no draft if left unchanged."""
    if not retained_count:
        return (
            [warehouse.draft(LANDED_BOOKINGS, new_rows_df, _UPLOAD_DATE)]
            if has_new_rows
            else []
        )
    if not stale_files:
        return (
            [warehouse.draft_append(LANDED_BOOKINGS, new_rows_df, _UPLOAD_DATE)]
            if has_new_rows
            else []
        )
    affected_dates = sorted({_millis_to_date(file.held_at_ms) for file in stale_files})
    existing_df = warehouse.read(LANDED_BOOKINGS).filter(
        build_partition_filter(_UPLOAD_DATE, affected_dates)
    )
    retained_df = existing_df.join(
        _build_file_dates(warehouse, stale_files, "held_at_ms"),
        "object_key",
        "left_anti",
    )
    return [
        warehouse.added_to_current(
            warehouse.draft(
                LANDED_BOOKINGS, new_rows_df.unionByName(retained_df), _UPLOAD_DATE
            ),
            affected_dates,
        )
    ]
