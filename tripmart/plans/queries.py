"""Batch jobs that run on the tables in a data directory. Each run writes to a new warehouse in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.models.views import register_views
from tripmart.plans import (
    child_tables,
    evolving_table,
    incremental_summary,
    load_json,
    load_sources,
    month_partitions,
    propagation,
    refresh,
    run_history,
    upsert,
)
from tripmart.plans.load_sources import RAW_AIRPORTS_TABLE, RAW_BOOKINGS_TABLE
from tripmart.reporting.catalog import column_catalog
from tripmart.sources.airport_feed import latest_airports
from tripmart.sources.tables import read_raw_tables, read_table
from tripmart.storage.warehouse import Warehouse


def read_json_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load many small booking files of unknown layout into one typed table."""
    files = read_table(spark, data_dir, "booking_uploads")
    return load_sources.load_uploads(Warehouse.scratch(spark, "uploads"), files)


def load_json_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each exported file into a flat, typed table, and return all tables unpivoted."""
    warehouse = Warehouse.scratch(spark, "exports")
    results = load_json.load_line_files(
        warehouse, read_table(spark, data_dir, "export_lines")
    )
    return load_json.unpivot_loaded_tables(warehouse, results)


def unnest_child_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnest the arrays of each exported file into typed child tables, and return those tables unpivoted."""
    warehouse = Warehouse.scratch(spark, "children")
    results = child_tables.load_child_tables(
        warehouse, read_table(spark, data_dir, "export_lines")
    )
    return child_tables.unpivot_child_tables(warehouse, results)


def evolve_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed day by day to one table with schema evolution, and return that table unpivoted."""
    warehouse = Warehouse.scratch(spark, "evolving")
    evolving_table.append_records(
        warehouse, read_table(spark, data_dir, "booking_feed")
    )
    return evolving_table.unpivot_flat_table(warehouse)


def lasting_staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging views once, and profile them from new sessions before and after a reload."""
    warehouse = Warehouse.scratch(spark, "views")
    for name, df in zip(
        (RAW_BOOKINGS_TABLE, RAW_AIRPORTS_TABLE), read_raw_tables(spark, data_dir)
    ):
        warehouse.replace(name, df)
    view_names = refresh.publish_staging_views(
        warehouse, RAW_BOOKINGS_TABLE, RAW_AIRPORTS_TABLE
    )

    def profile_views(phase: str) -> DataFrame:
        new_session = spark.newSession()
        stats_df = column_catalog(
            {model: new_session.table(name) for model, name in view_names.items()}
        ).selectExpr(
            f"'{phase}' AS phase",
            "relation AS model",
            "column_name",
            "row_count",
            "null_count",
            "distinct_count",
        )
        return spark.createDataFrame(stats_df.toArrow())

    stats_before = profile_views("before")
    load_sources.load_booking_lines(
        warehouse, read_table(spark, data_dir, "booking_feed")
    )
    if not (
        airports := latest_airports(read_table(spark, data_dir, "airport_feed"))
    ).isEmpty():
        warehouse.replace(RAW_AIRPORTS_TABLE, airports)
    return stats_before.union(profile_views("after"))


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and validate the raw tables, publish the models if all checks pass, and report on each model."""
    bookings, airports = read_raw_tables(spark, data_dir)
    register_views({"raw_bookings": bookings, "raw_airports": airports})
    return refresh.refresh_marts(
        Warehouse.scratch(spark, "refresh"), "raw_bookings", "raw_airports"
    )


def refresh_marts_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that violate key constraints and publish the models from the remaining rows."""
    return refresh.refresh_with_quarantine(
        Warehouse.scratch(spark, "quarantine"), *read_raw_tables(spark, data_dir)
    )


def upsert_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw bookings and upsert the feed's new and amended records into them."""
    warehouse = Warehouse.scratch(spark, "upsert")
    upsert.store_bookings(warehouse, read_table(spark, data_dir, "bookings"))
    return upsert.upsert_bookings(
        warehouse, read_table(spark, data_dir, "booking_feed")
    )


def rebuild_month_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the segments partitioned by month, then apply the feed by rewriting only the affected partitions."""
    warehouse = Warehouse.scratch(spark, "months")
    month_partitions.store_segments(warehouse, read_table(spark, data_dir, "bookings"))
    return month_partitions.add_late_bookings(
        warehouse, read_table(spark, data_dir, "booking_feed")
    )


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary from the raw tables and keep it exact with an incremental refresh for each day of the feed."""
    bookings, airports = read_raw_tables(spark, data_dir)
    feed = read_table(spark, data_dir, "booking_feed")
    return incremental_summary.refresh_incrementally(
        Warehouse.scratch(spark, "incremental"), bookings, feed, airports
    )


def propagate_source_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate amended bookings and new airport lists to the stored models, and log each changed row."""
    feeds = (
        read_table(spark, data_dir, name) for name in ("booking_feed", "airport_feed")
    )
    return propagation.propagate_changes(
        Warehouse.scratch(spark, "changes"), *read_raw_tables(spark, data_dir), *feeds
    )


def hourly_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the hourly load and build runs, and return each run's status with the summary visible at that time."""
    warehouse = Warehouse.scratch(spark, "runs")
    run_history.backfill_runs(
        warehouse,
        *(
            read_table(spark, data_dir, name)
            for name in ("booking_feed", "airport_feed")
        ),
    )
    return run_history.read_run_history(warehouse)
