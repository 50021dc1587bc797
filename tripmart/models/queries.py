"""Queries that build the models from the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.models import views
from tripmart.models.airport_history import add_journey_as_of, build_country_history
from tripmart.models.descriptions import described
from tripmart.models.enriched import enrich
from tripmart.models.staging import stage_airports, stage_segments
from tripmart.models.summary import summarize_raw
from tripmart.models.versions import get_latest_by_sale_time
from tripmart.sources.json_lines import parse_booking_records
from tripmart.sources.tables import read_raw_tables, read_table
from tripmart.storage.warehouse import Warehouse


def stg_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the airport list and expose it as a view."""
    views.register_views(
        {views.STAGED_AIRPORTS: stage_airports(read_table(spark, data_dir, "airports"))}
    )
    return spark.table(views.STAGED_AIRPORTS)


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage bookings as one typed row per flight and expose them as a view."""
    views.register_views(
        {views.STAGED_SEGMENTS: stage_segments(read_table(spark, data_dir, "bookings"))}
    )
    return spark.table(views.STAGED_SEGMENTS)


def int_transactions_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the deduplicated segments with their countries, segment count and journey type."""
    enriched_df = enrich(*read_raw_tables(spark, data_dir))
    return Warehouse.scratch(spark, "enriched").replace(
        views.ENRICHED_TABLE, described(enriched_df)
    )


def mart_transactions_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the summary of bookings per origin country."""
    summary_df = summarize_raw(*read_raw_tables(spark, data_dir))
    return Warehouse.scratch(spark, "summary").replace(
        views.SUMMARY_TABLE, described(summary_df)
    )


def mart_summary_per_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country summary with the average segment count computed at booking grain."""
    return summarize_raw(*read_raw_tables(spark, data_dir), grain="booking")


def sql_over_model_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose all four models as views and query each listed country's coverage and volume in SQL."""
    views.register_views(views.materialize_models(*read_raw_tables(spark, data_dir)))
    return views.country_coverage(spark)


def latest_booking_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw table to the latest row per booking id, so that amended bookings count once."""
    return get_latest_by_sale_time(read_table(spark, data_dir, "bookings"))


def countries_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add countries and journey type to each booking in the feed, using the airport list as of ``arrived_at``."""
    fields = ("UniqueId", "OriginAirportCode", "DestinationAirportCode")
    records_df = parse_booking_records(
        read_table(spark, data_dir, "booking_feed"), fields
    )
    enriched_df = add_journey_as_of(
        records_df,
        build_country_history(read_table(spark, data_dir, "airport_feed")),
        "arrived_at",
    )
    journey_cols = ("OriginCountry", "DestinationCountry", "JourneyType")
    return enriched_df.selectExpr(
        "object_key", "line_no", "arrived_at", *fields, *journey_cols
    )
