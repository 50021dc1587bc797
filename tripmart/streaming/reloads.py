"""Sync the raw tables with a bucket whose files can have any schema and can be re-uploaded.

Spark's file source processes each path only once and requires a single schema for all files, so these streams use a
rate source to drive polling instead. Each poll joins the bucket listing to a manifest and loads files that are new or
whose timestamp or size has changed. All load state lives in that manifest, which is published together with the tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tripmart.plans.booking_files import LANDED_BOOKINGS, sync_bookings
from tripmart.plans.load_json import (
    FileLoad,
    build_bucket_report,
    unpivot_tables,
    load_uploads,
    get_current_loads,
)
from tripmart.plans.load_sources import RAW_AIRPORTS_TABLE, load_airports
from tripmart.plans.manifest import Manifest
from tripmart.plans.refresh import (
    FILE_AIRPORTS,
    FILE_BOOKINGS,
    build_from_files,
    build_from_tables,
)
from tripmart.session import temporary_tables
from tripmart.sources.bucket import Bucket
from tripmart.storage.warehouse import Warehouse

UPLOAD_MANIFEST_TABLE = "reports.upload_manifest"

_LINEAGE_COLUMNS = {"record_no": "bigint"}


def _flag_collisions(listing_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Set ``collides`` on uploads made at or after the time a second path first mapped to the same table name."""
    columns = ["table_name", "object_key", "uploaded_at_ms"]
    grouped = (
        listing_df.select(columns)
        .union(manifest_df.select(columns))
        .groupBy("table_name", "object_key")
    )
    first_uploads_df = grouped.agg(expr("min(uploaded_at_ms) AS shared_since"))
    ranked_df = first_uploads_df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY table_name ORDER BY shared_since) AS place",
    )
    joined_df = listing_df.join(
        ranked_df.filter("place = 2").select("table_name", "shared_since"),
        "table_name",
        "left",
    )
    return joined_df.selectExpr(
        *listing_df.columns,
        "coalesce(shared_since <= uploaded_at_ms, false) AS collides",
    )


def load_new_uploads(warehouse: Warehouse, root: str) -> list[FileLoad]:
    """Load new and changed files for a single poll of :func:`follow_bucket` and return the load results."""
    bucket = Bucket(warehouse.spark, root)
    manifest = Manifest(warehouse, UPLOAD_MANIFEST_TABLE)
    with temporary_tables(warehouse.spark):
        pending_uploads = manifest.pending(
            _flag_collisions(bucket.timed_listing(), manifest.entries())
        )
        return load_uploads(
            warehouse, bucket, pending_uploads, manifest, [*_LINEAGE_COLUMNS]
        )


def _build_if_reloaded(
    warehouse: Warehouse,
    job_name: str,
    tables: Sequence[str],
    build_fn: Callable[[], object],
) -> None:
    """Attempt ``build_fn`` once per change to the raw ``tables``, even if the job restarted after loading them."""
    source_folders = [
        version.folders for version in map(warehouse.current, tables) if version
    ]
    if source_folders != warehouse.progress(job_name, []):
        build_fn()
        warehouse.publish(progress={job_name: source_folders})


def _start_polling(
    warehouse: Warehouse,
    job_name: str,
    poll_fn: Callable[[], None],
    interval: str | None,
) -> StreamingQuery:
    rate_df = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    writer = rate_df.writeStream.foreachBatch(lambda *_: poll_fn())
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=f"{warehouse.root}/streams/{job_name}")


def follow_bucket(
    warehouse: Warehouse, root: str, interval: str | None = None, models: bool = False
) -> StreamingQuery:
    """Overwrite each table's schema and rows with its valid uploads under ``root``, numbering rows in ``_record_no``.

    The first path that maps to a table name owns that table until a second path maps to the same name. From then on,
    uploads to either path are collisions and, like malformed and empty files, leave the table unchanged. The job
    processes the available files and stops, or runs continuously if given an ``interval`` such as '5 minutes'. If a
    path is uploaded several times between polls, only the latest upload is seen.

    With ``models``, a new transactions.json or locations.json also triggers checks and a model build, as in
    ``bucket_to_mart``.
    """

    def build_models() -> None:
        build_from_files(
            warehouse, build_bucket_report(warehouse, root, UPLOAD_MANIFEST_TABLE)
        )

    def poll() -> None:
        load_new_uploads(warehouse, root)
        if models:
            _build_if_reloaded(
                warehouse,
                "follow_bucket_models",
                (FILE_BOOKINGS, FILE_AIRPORTS),
                build_models,
            )

    return _start_polling(warehouse, "follow_bucket", poll, interval)


def follow_landing(
    warehouse: Warehouse,
    landing_dir: str,
    interval: str | None = None,
    models: bool = False,
) -> StreamingQuery:
    """Incrementally sync the raw tables to match a full load of ``landing_dir``/bookings and ``landing_dir``/airports.

    Only new or re-uploaded files are read, and rows previously loaded from a corrected or removed booking file are
    deleted; see :func:`tripmart.plans.booking_files.sync_bookings`. With ``models``, each change also triggers checks
    and a model build, as in ``landing_to_mart``, so correcting a file that failed a check publishes the models on the
    next poll. The job processes the available files and stops, or runs continuously if given an ``interval``.
    """
    raw_tables = (LANDED_BOOKINGS, RAW_AIRPORTS_TABLE)

    def build_models() -> None:
        build_from_tables(warehouse, *raw_tables)

    def poll() -> None:
        sync_bookings(warehouse, f"{landing_dir}/bookings")
        load_airports(warehouse, f"{landing_dir}/airports")
        if models:
            _build_if_reloaded(
                warehouse, "follow_landing_models", raw_tables, build_models
            )

    return _start_polling(warehouse, "follow_landing", poll, interval)


def unpivot_followed_tables(warehouse: Warehouse) -> DataFrame:
    """Unpivot the tables stored by :func:`follow_bucket` into one row per cell."""
    return unpivot_tables(
        warehouse,
        get_current_loads(warehouse, UPLOAD_MANIFEST_TABLE),
        _LINEAGE_COLUMNS,
        labels=["table_name"],
    )
