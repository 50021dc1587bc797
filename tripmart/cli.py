"""Command-line interface. Run with ``python -m tripmart <command>`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tripmart.models.views import SUMMARY_TABLE
from tripmart.plans import load_json, refresh, run_history
from tripmart.plans.booking_files import booking_file_report
from tripmart.plans.latest_versions import BOOKING_VERSIONS_TABLE, latest_bookings
from tripmart.plans.load_sources import (
    RAW_AIRPORTS_TABLE,
    RAW_BOOKINGS_TABLE,
    REJECTED_UPLOADS_TABLE,
    load_uploads,
)
from tripmart.plans.propagation import propagate_changes
from tripmart.plans.upsert import upsert_bookings
from tripmart.reporting.links import publish_links
from tripmart.reporting.publish import publish_reports
from tripmart.session import build_session
from tripmart.sources.bucket import Bucket
from tripmart.sources.tables import read_raw_tables, read_table
from tripmart.storage.merge import compact
from tripmart.storage.warehouse import Warehouse
from tripmart.streaming import jobs
from tripmart.streaming.feed import stream_landing_folder
from tripmart.streaming.reloads import follow_bucket, follow_landing

QUERY_PACKAGES = (
    "sources",
    "operators",
    "models",
    "quality",
    "analytics",
    "reporting",
    "plans",
    "streaming",
)

STREAMS = {
    "ingest": jobs.ingest,
    "deduplicate": jobs.deduplicate,
    "latest": jobs.keep_latest,
    "hourly": jobs.count_hourly,
}
STREAMS_WITH_AIRPORTS = {
    "segments": jobs.enrich_segments,
    "checks": jobs.check_files,
    "summary": jobs.maintain_summary,
}


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions in each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"tripmart.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.database)


def _query(spark: SparkSession, options: argparse.Namespace) -> int:
    result = find_queries()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=40)
    return 0


def _load_bucket(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = _warehouse(spark, options)
    load_json.load_bucket(warehouse, options.root, options.again)
    report = load_json.build_bucket_report(warehouse, options.root)
    report.orderBy("status", "object_key").show(options.rows, truncate=False)
    return int(not report.filter("status NOT IN ('loaded', 'skipped')").isEmpty())


def _follow_bucket(spark: SparkSession, options: argparse.Namespace) -> int:
    follow_bucket(
        _warehouse(spark, options), options.root, options.interval, options.models
    ).awaitTermination()
    return 0


def _follow_landing(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = _warehouse(spark, options)
    follow_landing(
        warehouse, options.landing, options.interval, options.models
    ).awaitTermination()
    failed_df = booking_file_report(warehouse).filter("status = 'failed'")
    failed_df.orderBy("object_key").show(options.rows, truncate=False)
    return int(not failed_df.isEmpty())


def _load_uploads(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = _warehouse(spark, options)
    load_uploads(warehouse, Bucket(spark, options.root).all_files())
    rejected_df = warehouse.read(REJECTED_UPLOADS_TABLE)
    rejected_df.show(options.rows, truncate=False)
    return int(not rejected_df.filter("status != 'empty'").isEmpty())


def _upsert(spark: SparkSession, options: argparse.Namespace) -> int:
    upsert_bookings(
        _warehouse(spark, options), spark.read.parquet(options.feed)
    ).groupBy("action").count().show()
    return 0


def _read_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name) for name in ("booking_feed", "airport_feed")
    ]


def _propagate(spark: SparkSession, options: argparse.Namespace) -> int:
    sources = *read_raw_tables(spark, options.data_dir), *_read_feeds(
        spark, options.data_dir
    )
    changes = (
        propagate_changes(_warehouse(spark, options), *sources)
        .groupBy("change_day", "change_type")
        .count()
    )
    changes.orderBy("change_day", "change_type", ascending=False).show(options.rows)
    return 0


def _hourly_runs(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = _warehouse(spark, options)
    run_history.backfill_runs(
        warehouse,
        *_read_feeds(spark, options.data_dir),
        until=f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S}",
    )
    run_log_df = warehouse.read(run_history.RUN_LOG_TABLE).orderBy(
        "run_at", ascending=False
    )
    run_log_df.show(options.rows)
    return int(any(run.status != "published" for run in run_log_df.take(1)))


def _links(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = _warehouse(spark, options)
    raw_tables = {
        name: warehouse.read(name)
        for name in (RAW_BOOKINGS_TABLE, RAW_AIRPORTS_TABLE)
        if warehouse.current(name)
    }
    publish_links(warehouse, raw_tables).orderBy("coverage", ascending=False).show(
        options.rows, truncate=40
    )
    return 0


def _report(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = _warehouse(spark, options)
    for table in publish_reports(warehouse):
        warehouse.read(table).show(options.rows, truncate=40)
    return 0


def _landing_to_mart(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = _warehouse(spark, options)
    previous_version = warehouse.current(SUMMARY_TABLE)
    refresh.landing_to_mart(warehouse, options.landing).show(
        options.rows, truncate=False
    )
    return int(warehouse.current(SUMMARY_TABLE) == previous_version)


def _bucket_to_mart(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = _warehouse(spark, options)
    previous_version = warehouse.current(SUMMARY_TABLE)
    refresh.bucket_to_mart(warehouse, options.root, options.quarantine).show(
        options.rows, truncate=False
    )
    return int(warehouse.current(SUMMARY_TABLE) == previous_version)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = _warehouse(spark, options)
    if options.quarantine:
        raw_tables = warehouse.read(options.bookings), warehouse.read(options.airports)
        refresh.refresh_with_quarantine(warehouse, *raw_tables).show(
            options.rows, truncate=False
        )
        return 0
    warehouse.register()
    report = refresh.refresh_marts(
        warehouse, *map(warehouse.catalog_name, (options.bookings, options.airports))
    )
    report.show(truncate=False)
    return int(not report.filter("status = 'failed'").isEmpty())


def _stream(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = _warehouse(spark, options)
    lines = stream_landing_folder(spark, options.folder)
    if options.job in STREAMS:
        query = STREAMS[options.job](warehouse, lines, options.interval)
    else:
        airports = warehouse.read(options.airports)
        query = STREAMS_WITH_AIRPORTS[options.job](
            warehouse, lines, airports, options.interval
        )
    query.awaitTermination()
    return 0


def _compact(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = _warehouse(spark, options)
    for table in options.tables:
        compact(warehouse, table)
    return 0


def _sql(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = _warehouse(spark, options)
    warehouse.register()
    refresh.register_published_views(warehouse)
    if warehouse.current(BOOKING_VERSIONS_TABLE):
        latest_bookings(warehouse).createOrReplaceTempView("latest_bookings")
    spark.sql(options.statement).show(options.rows, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripmart", description="Load, check and model flight bookings with Spark."
    )
    subparsers = parser.add_subparsers(required=True, dest="command")

    def add_command(
        name: str, handler: Callable, summary: str, uses_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.set_defaults(run=handler)
        sub.add_argument(
            "--rows", type=int, default=20, help="how many rows of a result to print"
        )
        if uses_warehouse:
            sub.add_argument(
                "--warehouse", required=True, help="root folder of the stored tables"
            )
            sub.add_argument(
                "--database",
                default="travel",
                help="prefix of the per-layer schemas in the catalog",
            )
        return sub

    subparsers.add_parser("list", help="list the queries with their purposes")
    sub = add_command(
        "query",
        _query,
        "run a query on the Parquet tables of a data folder",
        uses_warehouse=False,
    )
    sub.add_argument("name", choices=find_queries(), metavar="name")
    sub.add_argument("data_dir")
    sub.add_argument(
        "--output", help="a new folder to write the result to, instead of printing it"
    )
    sub = add_command(
        "load-bucket",
        _load_bucket,
        "load every JSON file under a folder into a table of its own",
    )
    sub.add_argument("root")
    sub.add_argument(
        "--again", action="store_true", help="also load the files that have not changed"
    )
    sub = add_command(
        "follow-bucket",
        _follow_bucket,
        "replace tables as JSON files appear or are uploaded again",
    )
    sub.add_argument("root")
    sub.add_argument(
        "--models",
        action="store_true",
        help="rebuild the models when their two files change",
    )
    sub.add_argument(
        "--interval",
        help="keep running, for example every '5 minutes'; by default catch up and end",
    )
    sub = add_command(
        "follow-landing",
        _follow_landing,
        "follow booking and airport files as they come, change and go",
    )
    sub.add_argument(
        "landing", help="a folder with the sub-folders bookings and airports"
    )
    sub.add_argument(
        "--models",
        action="store_true",
        help="check and rebuild the models after each change",
    )
    sub.add_argument(
        "--interval",
        help="keep running, for example every '5 minutes'; by default catch up and end",
    )
    sub = add_command(
        "load-uploads",
        _load_uploads,
        "load many small booking files of any layout into one table",
    )
    sub.add_argument("root")
    sub = add_command(
        "upsert", _upsert, "merge new and amended bookings into the raw table by id"
    )
    sub.add_argument("feed", help="a Parquet table of arrived lines")
    sub = add_command(
        "propagate",
        _propagate,
        "carry amended bookings and new airport lists through to the models",
    )
    sub.add_argument(
        "data_dir",
        help="a folder with the tables bookings, airports, booking_feed and airport_feed",
    )
    sub = add_command(
        "hourly-runs",
        _hourly_runs,
        "make the hourly loads and builds that are due, and log each",
    )
    sub.add_argument(
        "data_dir", help="a folder with the tables booking_feed and airport_feed"
    )
    sub = add_command(
        "landing-to-mart",
        _landing_to_mart,
        "load bookings and airports, check them, publish the models",
    )
    sub.add_argument(
        "landing", help="a folder with the sub-folders bookings and airports"
    )
    sub = add_command(
        "bucket-to-mart",
        _bucket_to_mart,
        "load files without a schema, check them, publish the models",
    )
    sub.add_argument(
        "root", help="a folder with transactions.json and locations.json, in any layout"
    )
    sub.add_argument(
        "--quarantine",
        action="store_true",
        help="set offending rows aside instead of stopping",
    )
    sub = add_command(
        "refresh",
        _refresh,
        "build, check and publish the models from stored raw tables",
    )
    sub.add_argument("--bookings", default=RAW_BOOKINGS_TABLE)
    sub.add_argument("--airports", default=RAW_AIRPORTS_TABLE)
    sub.add_argument(
        "--quarantine",
        action="store_true",
        help="set offending rows aside instead of stopping",
    )
    sub = add_command(
        "stream", _stream, "follow the booking files that arrive in a folder"
    )
    sub.add_argument("job", choices=[*STREAMS, *STREAMS_WITH_AIRPORTS])
    sub.add_argument("folder")
    sub.add_argument("--airports", default=RAW_AIRPORTS_TABLE)
    sub.add_argument(
        "--interval",
        help="keep running, for example every '1 hour'; by default catch up and end",
    )
    add_command(
        "report",
        _report,
        "store a column catalogue of all tables and a dashboard for each published model",
    )
    add_command("links", _links, "find and store how the raw tables can be joined")
    sub = add_command(
        "compact",
        _compact,
        "merge the small files that many appends have left in tables",
    )
    sub.add_argument("tables", nargs="+", help="for example raw.arrived_bookings")
    sub = add_command("sql", _sql, "run SQL over the stored tables")
    sub.add_argument("statement")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a file failed to load or a quality check blocked publishing."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, function in find_queries().items():
            print(f"{name:32}{inspect.getdoc(function)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    return options.run(SparkSession.getActiveSession() or build_session(), options)
