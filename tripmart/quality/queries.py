"""Entry points that run data quality checks and audits on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.models.staging import stage_airports
from tripmart.models.views import STAGED_AIRPORTS, STAGED_SEGMENTS, build_staging_models
from tripmart.quality import airports as airport_audits
from tripmart.quality import bookings as booking_audits
from tripmart.quality import checks, exports, feed
from tripmart.sources.airport_feed import latest_airports
from tripmart.sources.tables import read_raw_tables, read_table

TRACE_COLUMNS = {
    STAGED_SEGMENTS: ("TransactionDateUTC", "Itinerary", "SegmentNumber"),
    STAGED_AIRPORTS: ("CountryName",),
}


def check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared checks on the staging models and report the result of each."""
    return checks.run_checks(build_staging_models(*read_raw_tables(spark, data_dir)))


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that fail a declared not-null check, with enough context to trace them."""
    return checks.report_null_rows(
        build_staging_models(*read_raw_tables(spark, data_dir)), TRACE_COLUMNS
    )


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate airport codes and raw booking IDs with their row counts."""
    bookings, airports = read_raw_tables(spark, data_dir)
    return checks.report_duplicate_values(
        {STAGED_AIRPORTS: stage_airports(airports), "bookings": bookings},
        [*checks.DECLARED_CHECKS, checks.Check("bookings", "UniqueId", "unique")],
    )


def dropped_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bookings dropped in staging because their segment array is missing or invalid."""
    return booking_audits.find_dropped_bookings(read_table(spark, data_dir, "bookings"))


def repeated_booking_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate booking IDs as resent bookings or conflicting versions."""
    return booking_audits.classify_duplicate_ids(
        read_table(spark, data_dir, "bookings")
    )


def segment_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw segment values that staging converts to blanks, nulls or invalid numbers."""
    return booking_audits.count_segment_field_errors(
        read_table(spark, data_dir, "bookings")
    )


def itinerary_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bookings whose segments are inconsistent with the itinerary in the booking header."""
    return booking_audits.find_inconsistent_itineraries(
        read_table(spark, data_dir, "bookings")
    )


def unknown_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airport codes with no matching country, which cause bookings to be classified as international."""
    return booking_audits.find_unknown_airport_codes(*read_raw_tables(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts between the raw and enriched tables, accounting for dropped and added rows."""
    return booking_audits.reconcile_layers(*read_raw_tables(spark, data_dir))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the volume, malformed lines and arrival delay of each hourly batch."""
    return feed.compute_freshness(read_table(spark, data_dir, "booking_feed"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each received file's drift from the declared booking schema."""
    return feed.detect_schema_drift(read_table(spark, data_dir, "booking_feed"))


def airport_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entries added and removed by each snapshot of the airport list."""
    return airport_audits.diff_snapshots(read_table(spark, data_dir, "airport_feed"))


def airport_update_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the latest upload of the airport list would change the country summary."""
    latest_df = latest_airports(read_table(spark, data_dir, "airport_feed"))
    return airport_audits.compute_update_impact(
        *read_raw_tables(spark, data_dir), latest_df
    )


def export_booking_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each export file with a matched, unmatched or missing booking reference."""
    return exports.count_booking_references(
        read_table(spark, data_dir, "export_lines"),
        read_table(spark, data_dir, "bookings"),
    )
