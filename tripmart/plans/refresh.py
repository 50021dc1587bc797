"""Build the models: stage, run data quality checks, and atomically publish the enriched and summary tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from tripmart.models import views
from tripmart.models.descriptions import described
from tripmart.models.enriched import SEGMENTS_PER_BOOKING, build_enrichment_steps
from tripmart.models.staging import (
    airports_query,
    select_booking_columns,
    segments_query,
)
from tripmart.models.summary import merge_totals, country_totals, summarize_totals
from tripmart.operators.normalize import map_columns
from tripmart.plans.booking_files import LANDED_BOOKINGS
from tripmart.plans.load_json import build_bucket_report, load_bucket
from tripmart.plans.load_sources import (
    RAW_AIRPORTS_TABLE,
    RAW_BOOKINGS_TABLE,
    load_airports,
    load_bookings,
)
from tripmart.plans.upsert import get_booking_bucketed_table
from tripmart.quality import checks
from tripmart.schemas import AIRPORT_FIELDS, BOOKING_FIELDS, MissingColumnsError
from tripmart.storage.bucketed import aggregate_by_key
from tripmart.storage.warehouse import TableVersion, Warehouse

logger = logging.getLogger(__name__)

SUMMARY_SCHEMA = (
    "OriginCountry string, TransactionCount bigint, DomesticTransactions bigint, "
    "InternationalTransactions bigint, AverageSegmentsPerTransaction double"
)
FILE_BOOKINGS = "raw.transactions"
FILE_AIRPORTS = "raw.locations"
CHECK_RESULTS_TABLE = "reports.check_results"
QUARANTINED_SEGMENTS_TABLE = f"quarantine.{views.STAGED_SEGMENTS}"
QUARANTINED_AIRPORTS_TABLE = f"quarantine.{views.STAGED_AIRPORTS}"


class ChecksFailedError(RuntimeError):
    """Raised when data that was expected to pass the declared checks fails them."""


@dataclass(frozen=True)
class BuildResult:
    """The staging models of one build, the results of their checks, and whether the build was published."""

    staging: dict[str, DataFrame]
    checks: list[Row]
    published: bool


def draft_enriched(
    warehouse: Warehouse, bookings: DataFrame, airports: DataFrame
) -> TableVersion:
    """Draft the enriched model bucketed by booking id. Bookings are shuffled once, directly into their buckets."""
    table = get_booking_bucketed_table(warehouse, views.ENRICHED_TABLE)
    steps = build_enrichment_steps(airports, then=described)
    return table.draft_by_key(
        select_booking_columns(bookings), *steps, ratio=SEGMENTS_PER_BOOKING
    )


def build_models(
    warehouse: Warehouse,
    bookings: DataFrame,
    airports: DataFrame,
    *extra_drafts: TableVersion,
    count_rows: bool = False,
) -> BuildResult:
    """Register and check the staging models, then publish the enriched and summary tables if all checks pass.

    ``extra_drafts`` are published in the same commit. Check results are stored whether or not the checks pass, and
    include each model's row count if ``count_rows`` is set.
    """
    staging = views.build_staging_models(bookings, airports)
    views.register_views(staging)
    if count_rows:
        report = checks.run_checks_with_row_counts(staging)
    else:
        proven = checks.get_checks_proven_by_stats(
            {views.STAGED_SEGMENTS: bookings, views.STAGED_AIRPORTS: airports}
        )
        report = checks.run_checks(staging, proven=proven)
    results = warehouse.replace(CHECK_RESULTS_TABLE, report).collect()
    for model, column, check, failures, *_, status in results:
        logger.info(
            "Check %s on %s.%s: %s, %d failures", check, model, column, status, failures
        )
    if any(result.failures for result in results):
        logger.warning("A check failed, so the published models stay as they were.")
        return BuildResult(staging, results, published=False)
    enriched = draft_enriched(warehouse, bookings, airports)
    totals = merge_totals(aggregate_by_key(warehouse, enriched, country_totals))
    summary = warehouse.draft(views.SUMMARY_TABLE, described(summarize_totals(totals)))
    warehouse.publish(enriched, summary, *extra_drafts)
    return BuildResult(staging, results, published=True)


def refresh_marts(
    warehouse: Warehouse, bookings_table: str, airports_table: str
) -> DataFrame:
    """Build the four models from two raw catalog tables and return one status row per model."""
    spark = warehouse.spark
    build = build_models(
        warehouse,
        spark.table(bookings_table),
        spark.table(airports_table),
        count_rows=True,
    )
    report = []
    for model in build.staging:
        results = [result for result in build.checks if result.model == model]
        failures = sum(result.failures for result in results)
        report.append(
            (
                model,
                "staging",
                "failed" if failures else "passed",
                failures,
                results[0].row_count,
            )
        )
    for table in (views.ENRICHED_TABLE, views.SUMMARY_TABLE):
        layer, _, model = table.partition(".")
        row_count = (
            warehouse.current(table).statistics.rows if build.published else None
        )
        report.append(
            (
                model,
                layer,
                "published" if build.published else "skipped",
                None,
                row_count,
            )
        )
    return spark.createDataFrame(
        report,
        "model string, layer string, status string, failures bigint, row_count bigint",
    )


def refresh_with_quarantine(
    warehouse: Warehouse, bookings: DataFrame, airports: DataFrame
) -> DataFrame:
    """Quarantine rows that fail a check, publish the models built from the valid rows, and return the summary.

    Bookings that reference a quarantined airport are retained, with an unknown country.
    """
    staging = views.build_staging_models(bookings, airports)
    quarantine_tables = {
        views.STAGED_SEGMENTS: QUARANTINED_SEGMENTS_TABLE,
        views.STAGED_AIRPORTS: QUARANTINED_AIRPORTS_TABLE,
    }
    quarantine_drafts = [
        warehouse.draft(
            table,
            checks.get_failing_rows(staging[model], checks.get_model_checks(model)),
        )
        for model, table in quarantine_tables.items()
    ]
    # The only segment check is on a booking-level column, so it can be applied before the segments are exploded.
    valid_bookings = checks.get_passing_rows(
        bookings, checks.get_model_checks(views.STAGED_SEGMENTS)
    )
    valid_airports = checks.get_passing_rows(
        staging[views.STAGED_AIRPORTS], checks.get_model_checks(views.STAGED_AIRPORTS)
    )
    build = build_models(warehouse, valid_bookings, valid_airports, *quarantine_drafts)
    if not build.published:
        raise ChecksFailedError(
            f"Checks still fail after the quarantine: {build.checks}"
        )
    return warehouse.read(views.SUMMARY_TABLE)


def landing_to_mart(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Load the JSON Lines files in ``landing_dir``/bookings and ``landing_dir``/airports and publish the summary.

    Returns the stored summary, or an empty DataFrame if a check failed and nothing was published. Every step fully
    overwrites its tables, so the job is idempotent and safe to rerun after an interruption.
    """
    load_bookings(warehouse, f"{landing_dir}/bookings")
    load_airports(warehouse, f"{landing_dir}/airports")
    return build_from_tables(warehouse, RAW_BOOKINGS_TABLE, RAW_AIRPORTS_TABLE)


def bucket_to_mart(
    warehouse: Warehouse, root: str, quarantine: bool = False
) -> DataFrame:
    """Load all files under ``root`` without a schema, and build the models on transactions.json and locations.json.

    Either may have any layout. Returns the summary as stored. If one of the two is missing, broken, empty or has a
    namesake, lacks a column that staging needs, or fails a check, no model is published and there are no rows; tables
    of earlier loads never stand in. With ``quarantine``, rows that fail a check are set aside instead.
    """
    load_bucket(warehouse, root)
    return build_from_files(warehouse, build_bucket_report(warehouse, root), quarantine)


def build_from_files(
    warehouse: Warehouse, load_report: DataFrame, quarantine: bool = False
) -> DataFrame:
    """Run the build step of :func:`bucket_to_mart`, given each file's ``table_name`` and load ``status``."""
    is_required = (
        f"concat('raw.', table_name) IN ('{FILE_BOOKINGS}', '{FILE_AIRPORTS}')"
    )
    if load_report.filter(f"{is_required} AND status = 'loaded'").count() < 2:
        return _skip_publish(
            warehouse, "The bookings or the airports could not be loaded."
        )
    try:
        return build_from_tables(warehouse, FILE_BOOKINGS, FILE_AIRPORTS, quarantine)
    except MissingColumnsError as error:
        return _skip_publish(warehouse, str(error))


def _skip_publish(warehouse: Warehouse, reason: str) -> DataFrame:
    logger.warning("%s The published models stay as they were.", reason)
    return warehouse.spark.createDataFrame([], SUMMARY_SCHEMA)


def _cast_declared_strings(df: DataFrame) -> DataFrame:
    """Cast id, code and name columns to string, since schema inference may have typed them as numbers."""
    string_fields = {*BOOKING_FIELDS, *AIRPORT_FIELDS} - {"TransactionDateUTC"}
    columns_to_cast = [
        name
        for name, data_type in df.dtypes
        if name in string_fields and data_type != "string"
    ]
    return map_columns(df, columns_to_cast, lambda column: f"string({column})")


def publish_staging_views(
    warehouse: Warehouse, bookings_table: str, airports: str
) -> dict[str, str]:
    """Publish the staging models as catalog views over two raw tables and return their catalog names."""
    warehouse.register(bookings_table, airports)
    queries = {
        views.STAGED_SEGMENTS: segments_query(warehouse.catalog_name(bookings_table)),
        views.STAGED_AIRPORTS: airports_query(warehouse.catalog_name(airports)),
    }
    for model, query in queries.items():
        warehouse.publish_view(f"staging.{model}", query)
    return {model: warehouse.catalog_name(f"staging.{model}") for model in queries}


def build_from_tables(
    warehouse: Warehouse, bookings_table: str, airports: str, quarantine: bool = False
) -> DataFrame:
    """Publish the staging models as persistent views over two raw tables, and the other models as tables."""
    raw_tables = [
        _cast_declared_strings(warehouse.read(name))
        for name in (bookings_table, airports)
    ]
    if quarantine:
        refresh_with_quarantine(warehouse, *raw_tables)
    published = quarantine or build_models(warehouse, *raw_tables).published
    publish_staging_views(warehouse, bookings_table, airports)
    return (
        warehouse.read(views.SUMMARY_TABLE)
        if published
        else warehouse.spark.createDataFrame([], SUMMARY_SCHEMA)
    )


def register_published_views(warehouse: Warehouse) -> None:
    """Let SQL use the plain model names, such as ``int_transactions_enriched``, for whatever is published."""
    published = [
        table
        for table in (views.ENRICHED_TABLE, views.SUMMARY_TABLE)
        if warehouse.current(table)
    ]
    views.register_views(
        {table.partition(".")[2]: warehouse.read(table) for table in published}
    )
    for raw_tables in (
        (FILE_BOOKINGS, FILE_AIRPORTS),
        (LANDED_BOOKINGS, RAW_AIRPORTS_TABLE),
        (RAW_BOOKINGS_TABLE, RAW_AIRPORTS_TABLE),
    ):
        if all(map(warehouse.current, raw_tables)):
            views.register_views(
                views.build_staging_models(*map(warehouse.read, raw_tables))
            )
