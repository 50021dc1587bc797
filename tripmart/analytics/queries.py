"""Analytics queries that run against the tables in a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tripmart.analytics import (
    airport_countries,
    estimates,
    forecast,
    markets,
    network,
    questions,
    trends,
)
from tripmart.models.enriched import bookings_with_countries, segments_with_countries
from tripmart.models.staging import stage_segments
from tripmart.session import checkpoint
from tripmart.sources.tables import read_raw_tables, read_table
from tripmart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _read_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bookings")


def _publish_metrics(spark: SparkSession, name: str, metrics_df: DataFrame) -> None:
    """Write a model's single-row evaluation metrics to a table and log them."""
    logger.info(
        "%s: %s",
        name,
        Warehouse.scratch(spark, name)
        .replace(f"reports.{name}", metrics_df)
        .first()
        .asDict(),
    )


def origin_country_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank origin countries by transaction count."""
    return questions.origin_country_ranking(
        segments_with_countries(*read_raw_tables(spark, data_dir))
    )


def journey_type_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count domestic and international transactions."""
    return questions.journey_type_split(
        segments_with_countries(*read_raw_tables(spark, data_dir))
    )


def segment_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of segment counts per transaction."""
    return questions.segment_count_distribution_raw(*read_raw_tables(spark, data_dir))


def questions_per_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the three business questions at booking grain instead of segment grain."""
    return questions.all_per_booking(*read_raw_tables(spark, data_dir))


def country_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings and passenger flights between each pair of countries."""
    return markets.country_pair_flows(
        segments_with_countries(*read_raw_tables(spark, data_dir))
    )


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up bookings by origin region and country, with subtotals."""
    return markets.region_rollup(*read_raw_tables(spark, data_dir))


def top_routes_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most booked airport pairs for each origin country."""
    return markets.top_routes(*read_raw_tables(spark, data_dir))


def trip_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare one-way and return bookings per origin country and journey type."""
    return markets.trip_type_mix(
        bookings_with_countries(*read_raw_tables(spark, data_dir))
    )


def party_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of passengers per booking for each origin country."""
    return markets.party_sizes(*read_raw_tables(spark, data_dir))


def monthly_journey_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly bookings per origin country and journey type, with growth and a running total."""
    return trends.monthly_journey_trend(
        bookings_with_countries(*read_raw_tables(spark, data_dir))
    )


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily bookings per origin country and flag spikes and drops that may indicate a bad load."""
    return trends.volume_alerts(
        trends.daily_bookings(*read_raw_tables(spark, data_dir))
    )


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count booked departures, arrivals and passengers per airport, including stopovers."""
    return network.airport_traffic(_read_bookings(spark, data_dir))


def connection_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the airports where passengers connect between flights."""
    return network.connection_hubs(_read_bookings(spark, data_dir))


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the route graph to identify isolated groups of airports."""
    return network.airport_components(network.routes(_read_bookings(spark, data_dir)))


def fewest_flights_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path length, in flights, from the busiest airport to each airport."""
    return network.shortest_paths_from_hub(
        network.routes(_read_bookings(spark, data_dir))
    )


def airport_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by PageRank on the route graph, so hubs connected to other hubs rank highest."""
    return network.airport_page_rank(
        network.routes(_read_bookings(spark, data_dir), count_repeats=False)
    )


def approx_mart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and all-time bookings per origin country from stored monthly sketches."""
    bookings_df = bookings_with_countries(*read_raw_tables(spark, data_dir))
    sketches = estimates.store_monthly_sketches(
        Warehouse.scratch(spark, "sketches"), bookings_df
    )
    return estimates.summary_from_sketches(sketches)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the segment table's columns cheaply, using approximate distinct counts."""
    return estimates.column_profile(stage_segments(_read_bookings(spark, data_dir)))


def approx_frequent_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the itineraries that appear in more than 0.1% of bookings."""
    return estimates.frequent_values(_read_bookings(spark, data_dir), "Itinerary")


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the delay before bookings arrive in the bucket, per origin airport."""
    return estimates.arrival_delays(read_table(spark, data_dir, "booking_feed"))


def infer_airport_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the country of each unlisted or held-out airport, and store and log the holdout accuracy."""
    bookings, airports = read_raw_tables(spark, data_dir)
    predictions = checkpoint(
        airport_countries.infer_countries(network.routes(bookings), airports)
    )
    _publish_metrics(
        spark,
        "airport_country_accuracy",
        airport_countries.held_out_accuracy(predictions),
    )
    return predictions.drop("listed_country")


def forecast_daily_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual bookings for the last four weeks, and store and log model and baseline errors."""
    holdout_df = forecast.forecast_held_out(
        trends.daily_bookings(*read_raw_tables(spark, data_dir))
    )
    _publish_metrics(spark, "forecast_errors", forecast.forecast_errors(holdout_df))
    return holdout_df.drop("baseline")
