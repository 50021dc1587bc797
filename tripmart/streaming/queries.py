"""Queries that run the streaming jobs over a data directory's booking feed until all available data is processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripmart.models.views import SUMMARY_TABLE
from tripmart.plans.latest_versions import latest_bookings
from tripmart.schemas import BOOKING_FIELDS
from tripmart.sources.tables import read_table
from tripmart.storage.warehouse import Warehouse
from tripmart.streaming import jobs
from tripmart.streaming.feed import stream_line_table


def _run_available_now(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    *static_dfs: DataFrame,
) -> Warehouse:
    warehouse = Warehouse.scratch(spark, job.__name__)
    job(
        warehouse,
        stream_line_table(spark, f"{data_dir}/booking_feed.parquet"),
        *static_dfs,
    ).awaitTermination()
    return warehouse


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming records to a raw table exactly once, with their source file and line number."""
    return _run_available_now(spark, data_dir, jobs.ingest).read(
        jobs.ARRIVED_BOOKINGS_TABLE
    )


def stream_dedup_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming records, dropping redelivered duplicates."""
    return (
        _run_available_now(spark, data_dir, jobs.deduplicate)
        .read(jobs.DISTINCT_BOOKINGS_TABLE)
        .selectExpr(*BOOKING_FIELDS)
    )


def stream_latest_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest version of each booking as new and updated records arrive."""
    latest_df = latest_bookings(_run_available_now(spark, data_dir, jobs.keep_latest))
    return latest_df.selectExpr(*BOOKING_FIELDS, "arrived_at", "n_records")


def stream_enriched_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode incoming bookings into segment rows enriched with countries and journey type."""
    airports_df = read_table(spark, data_dir, "airports")
    return _run_available_now(spark, data_dir, jobs.enrich_segments, airports_df).read(
        jobs.ARRIVED_SEGMENTS_TABLE
    )


def stream_hourly_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming bookings by sale hour and origin airport, accepting records up to a day late."""
    return (
        _run_available_now(spark, data_dir, jobs.count_hourly)
        .read(jobs.HOURLY_BOOKINGS_TABLE)
        .drop("sale_date")
    )


def stream_check_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on incoming booking files and report a pass/fail status for each."""
    airports_df = read_table(spark, data_dir, "airports")
    return (
        _run_available_now(spark, data_dir, jobs.check_files, airports_df)
        .read(jobs.FILE_CHECKS_TABLE)
        .drop("arrival_date")
    )


def stream_mart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain the exact country summary as bookings arrive."""
    airports_df = read_table(spark, data_dir, "airports")
    return _run_available_now(spark, data_dir, jobs.maintain_summary, airports_df).read(
        SUMMARY_TABLE
    )
