"""Load the two sources with declared schemas, bookings and airports, into the raw layer."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, lit

from tripmart.functions import json_text
from tripmart.functions.quoting import identifier
from tripmart.operators.schema_inference import (
    FileSchema,
    InferredColumn,
    infer_schemas,
    project_records,
    deduplicate_column_names,
)
from tripmart.operators.skew import LookupTable
from tripmart.plans.manifest import Manifest, iter_batches
from tripmart.schemas import AIRPORT_FIELDS, BOOKING_FIELDS
from tripmart.session import materialize, temporary_tables
from tripmart.sources import json_lines, uploads
from tripmart.sources.bucket import Bucket, BucketObject
from tripmart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

RAW_BOOKINGS_TABLE = "raw.bookings"
RAW_AIRPORTS_TABLE = "raw.airports"
RAW_UPLOADED_BOOKINGS_TABLE = "raw.uploaded_bookings"
REJECTED_BOOKING_FILES_TABLE = "reports.rejected_booking_files"
REJECTED_UPLOADS_TABLE = "reports.refused_uploads"
AIRPORT_UPLOADS_TABLE = "reports.airport_uploads"

_AIRPORT_JOB_NAME = "load_airports"
# Zero-pad every number in the object key to 20 digits, so that 9 sorts before 10.
_NATURAL_SORT_KEY = rf"regexp_replace(regexp_replace(object_key, r'\d+', '{'0' * 19}$0'), r'(?<!\d)0+(?=\d{{20}})', '')"


@dataclass(frozen=True)
class BookingLoad:
    """The result of a booking load: the number of rows written (0 if the old table was kept) and the rejected files."""

    rows: int
    rejected_files: DataFrame


def load_bookings(warehouse: Warehouse, folder: str) -> BookingLoad:
    """Overwrite the raw booking table with the records of all JSON Lines files under ``folder``."""
    return load_booking_lines(warehouse, Bucket(warehouse.spark, folder).all_lines())


def load_booking_lines(warehouse: Warehouse, lines: DataFrame) -> BookingLoad:
    """Overwrite the raw booking table with the records of a line table.

    One malformed line rejects its entire file. Files are therefore read twice, first only for validation;
    that is cheaper than shuffling all lines by file, and works for files of any size. If there are no valid
    records, the existing table is kept, or an empty one is created.
    """
    errors_by_file = (
        json_lines.bad_lines(lines)
        .groupBy("object_key")
        .agg(
            expr("count(*) AS bad_lines"), expr("make_valid_utf8(min(line)) AS example")
        )
    )
    report = warehouse.draft(REJECTED_BOOKING_FILES_TABLE, errors_by_file)
    rejected_files = warehouse.read(report)
    valid_lines = LookupTable(rejected_files.select("object_key")).join(
        lines, "object_key", how="left_anti"
    )
    table = warehouse.draft(
        RAW_BOOKINGS_TABLE,
        json_lines.parse_booking_records(valid_lines).selectExpr(*BOOKING_FIELDS),
    )
    row_count = table.statistics.rows
    if row_count or warehouse.current(RAW_BOOKINGS_TABLE) is None:
        warehouse.publish(table, report)
    else:
        warehouse.publish(report)
    logger.info(
        "Wrote %d rows to %s; rejected files are listed in %s",
        row_count,
        RAW_BOOKINGS_TABLE,
        REJECTED_BOOKING_FILES_TABLE,
    )
    return BookingLoad(row_count, rejected_files)


def load_uploads(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Overwrite the uploaded bookings table with the records of a file table, regardless of each file's layout.

    Malformed or empty files produce no rows and are listed in a report. Returns the stored table.
    """
    parsed_df = materialize(uploads.parse_files(files, BOOKING_FIELDS), "uploads")
    table = warehouse.draft(
        RAW_UPLOADED_BOOKINGS_TABLE,
        json_lines.parse_transaction_time(uploads.file_records(parsed_df)),
    )
    report = warehouse.draft(
        REJECTED_UPLOADS_TABLE,
        parsed_df.filter("status != 'ok'").select("object_key", "status"),
    )
    warehouse.publish(table, report)
    return warehouse.read(table)


def load_airports(warehouse: Warehouse, folder: str) -> dict[str, str]:
    """Apply new airport list uploads under ``folder`` in upload-time order, each replacing the previous list.

    Returns each new upload's status and appends it to a report: 'loaded', 'skipped' (no fields, or older than the
    stored list) or 'failed' (a malformed line). The last two leave the table unchanged. An overwritten file counts
    as a new upload. The table has the declared columns plus any extra columns in the upload, all as strings. Each
    batch is validated in one pass, and only its latest loadable upload is written.
    """
    bucket = Bucket(warehouse.spark, folder)
    manifest = Manifest(warehouse, AIRPORT_UPLOADS_TABLE)
    statuses = {}
    with temporary_tables(warehouse.spark):
        # Uploads are meant to replace one another, so table name collisions do not apply.
        listing = bucket.timed_listing().withColumns(
            {"table_name": col("object_key"), "collides": lit(False)}
        )
        pending = manifest.pending(listing).selectExpr(
            "*", f"struct(uploaded_at_ms, {_NATURAL_SORT_KEY}) AS place"
        )
        for batch in iter_batches(pending.orderBy("place")):
            statuses |= _apply_airport_uploads(warehouse, bucket, manifest, batch)
    if warehouse.current(RAW_AIRPORTS_TABLE) is None:
        warehouse.replace(RAW_AIRPORTS_TABLE, _parse_airport_rows(bucket.lines([]), []))
    return statuses


def _apply_airport_uploads(
    warehouse: Warehouse, bucket: Bucket, manifest: Manifest, batch: list[Row]
) -> dict:
    schemas = infer_schemas(
        bucket.lines([BucketObject.of(upload) for upload in batch]), declared=True
    )
    watermark, latest_upload, entries = (
        warehouse.progress(_AIRPORT_JOB_NAME, []),
        None,
        [],
    )
    for upload in batch:
        schema = schemas.get(upload.object_key, FileSchema())
        is_loadable = bool(schema.columns) and list(upload.place) >= watermark
        latest_upload = upload if is_loadable else latest_upload
        status = "failed" if schema.flaw else "loaded" if is_loadable else "skipped"
        row_count = schema.records if is_loadable else None
        entries.append(
            upload.asDict()
            | {"status": status, "reason": schema.flaw, "row_count": row_count}
        )
        logger.info(
            "Airport upload %s: %s (%s)",
            upload.object_key,
            status,
            schema.flaw or f"{schema.records} rows",
        )
    drafts, progress = [manifest.draft(entries)], {}
    if latest_upload:
        fields = [column.name for column in schemas[latest_upload.object_key].columns]
        drafts.append(
            warehouse.draft(
                RAW_AIRPORTS_TABLE,
                _parse_airport_rows(
                    bucket.lines([BucketObject.of(latest_upload)]), fields
                ),
            )
        )
        progress[_AIRPORT_JOB_NAME] = list(latest_upload.place)
    warehouse.publish(*drafts, progress=progress)
    return {entry["object_key"]: entry["status"] for entry in entries}


def _parse_airport_rows(lines: DataFrame, inferred_fields: list[str]) -> DataFrame:
    fields = [
        *AIRPORT_FIELDS,
        *(name for name in inferred_fields if name not in AIRPORT_FIELDS),
    ]
    lines = lines.selectExpr(f"{json_text.protect_numbers('line')} AS line")
    df = project_records(
        lines,
        [InferredColumn((name,)) for name in fields],
        deduplicate_column_names(fields),
    )
    return df.selectExpr(
        *(
            f"{json_text.restore_numbers(name)} AS {name}"
            for name in map(identifier, df.columns)
        )
    )
