"""Booking aggregations by origin and destination.

Distinct bookings are always counted in two stages, first per ID and then per group, so even a skewed country or
route with a third of all bookings is distributed across all tasks. Window functions run only on aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tripmart.functions.text import normalize_label
from tripmart.models.enriched import CountryLookup
from tripmart.models.staging import (
    PASSENGERS,
    explode_segments,
    stage_airports,
    stage_booking_headers,
)
from tripmart.models.versions import HAS_ID
from tripmart.operators.skew import LookupTable

PARTY_PERCENTILES = (50, 90, 99)


def country_pair_flows(enriched_df: DataFrame) -> DataFrame:
    """Count bookings and passenger segments per country pair, with each pair's share of its origin's bookings."""
    flows_df = enriched_df.groupBy("OriginCountry", "DestinationCountry").agg(
        expr("count(DISTINCT UniqueId) AS transaction_count"),
        expr(f"sum({PASSENGERS}) AS passenger_segments"),
    )
    origin_total_expr = "sum(transaction_count) OVER (PARTITION BY OriginCountry)"
    return flows_df.selectExpr(
        "*", f"try_divide(transaction_count, {origin_total_expr}) AS share_of_origin"
    )


def region_rollup(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Count distinct bookings and origin airports independently at the country, region and grand total grains."""
    airport_lookup = LookupTable(stage_airports(airports))
    joined_df = airport_lookup.join(
        stage_booking_headers(bookings), "OriginAirportCode", ["CountryName", "Region"]
    )
    stack_expr = "stack(3, 'country', Region, CountryName, 'region', Region, NULL, 'total', NULL, NULL)"
    grain_expr = f"{stack_expr} AS (grain, Region, CountryName)"
    # Count airports from a small pre-aggregate, so the bookings need only one distinct aggregation.
    origins_df = joined_df.select(
        "OriginAirportCode", "CountryName", "Region"
    ).distinct()
    grouped_airports = origins_df.selectExpr("OriginAirportCode", grain_expr).groupBy(
        "grain", "Region", "CountryName"
    )
    grouped_bookings = joined_df.selectExpr("UniqueId", grain_expr).groupBy(
        "grain", "Region", "CountryName"
    )
    # Add a zero-count row so the grand total is present even when there are no bookings.
    zero_total_df = bookings.sparkSession.sql(
        "SELECT 'total' AS grain, 0L AS transaction_count, 0L AS origin_airports"
    )
    return (
        grouped_bookings.agg(expr("count(DISTINCT UniqueId) AS transaction_count"))
        .unionByName(
            grouped_airports.agg(
                expr("count(DISTINCT OriginAirportCode) AS origin_airports")
            ),
            True,
        )
        .unionByName(zero_total_df, allowMissingColumns=True)
        .groupBy("grain", "Region", "CountryName")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("transaction_count", "origin_airports")
            )
        )
    )


def top_routes(
    bookings: DataFrame, airports: DataFrame, per_country: int = 5
) -> DataFrame:
    """Return the most booked origin-destination airport pairs per origin country, breaking ties by airport code."""
    route_cols = ("OriginAirportCode", "DestinationAirportCode")
    counts_df = (
        stage_booking_headers(bookings)
        .dropna(subset=["UniqueId", *route_cols])
        .groupBy(*route_cols)
        .agg(expr("count(DISTINCT UniqueId) AS transaction_count"))
    )
    rank_expr = f"row_number() OVER (PARTITION BY OriginCountry ORDER BY transaction_count DESC, {', '.join(route_cols)})"
    with_country_df = CountryLookup(airports).add_origin(counts_df)
    ranked_df = with_country_df.selectExpr(
        "OriginCountry", f"{rank_expr} AS route_rank", *counts_df.columns
    )
    return ranked_df.filter(f"route_rank <= {per_country}")


def trip_type_mix(bookings_with_countries: DataFrame) -> DataFrame:
    """Count one-way, return and unknown-type bookings per origin country and journey type, using normalized labels."""
    conditions = {
        "one_way": "label <=> 'ONE WAY'",
        "return_trips": "label <=> 'RETURN'",
        "unknown_type": "coalesce(label, '') NOT IN ('ONE WAY', 'RETURN')",
    }
    return (
        bookings_with_countries.withColumn(
            "label", expr(normalize_label("OneWayOrReturn"))
        )
        .groupBy("OriginCountry", "JourneyType", "UniqueId")
        .agg(
            *(
                expr(f"bool_or({condition}) AS {trip_type}")
                for trip_type, condition in conditions.items()
            )
        )
        .groupBy("OriginCountry", "JourneyType")
        .agg(
            *(
                expr(f"count_if({trip_type} AND UniqueId IS NOT NULL) AS {trip_type}")
                for trip_type in conditions
            )
        )
        .selectExpr(
            "*", "try_divide(return_trips, one_way + return_trips) AS return_share"
        )
    )


def party_sizes(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute the mean, exact percentiles and maximum of passengers per booking for each origin country.

    Percentiles are derived from a histogram of party sizes, which avoids sorting or collecting a country's bookings.
    """
    segments_df = explode_segments(
        bookings.filter(HAS_ID),
        ("UniqueId", "OriginAirportCode"),
        ["NumberOfPassengers"],
    )
    histogram_df = (
        CountryLookup(airports)
        .add_origin(segments_df.filter("NumberOfPassengers >= 1"))
        .groupBy("OriginCountry", "UniqueId")
        .agg(expr("max(NumberOfPassengers) AS party"))
        .groupBy("OriginCountry", "party")
        .agg(expr("count(*) AS bookings"))
    )
    cumulative_df = histogram_df.selectExpr(
        "*",
        "sum(bookings) OVER (PARTITION BY OriginCountry ORDER BY party) AS so_far",
        "sum(bookings) OVER (PARTITION BY OriginCountry) AS overall",
    )
    return cumulative_df.groupBy("OriginCountry").agg(
        expr("sum(bookings) AS transaction_count"),
        expr("sum(double(party) * bookings) / sum(bookings) AS mean_size"),
        *(
            expr(f"min(if(100 * so_far >= {p} * overall, party, NULL)) AS p{p}")
            for p in PARTY_PERCENTILES
        ),
        expr("max(party) AS max_size"),
    )
