"""Expose the four models under their analyst-facing view names and query them with SQL."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tripmart.models.enriched import enrich, enrich_segments
from tripmart.models.staging import stage_airports, stage_segments
from tripmart.models.summary import summarize
from tripmart.session import materialize

STAGED_AIRPORTS = "stg_locations"
STAGED_SEGMENTS = "stg_transactions"
ENRICHED = "int_transactions_enriched"
SUMMARY = "mart_transactions_summary"

ENRICHED_TABLE = f"intermediate.{ENRICHED}"
SUMMARY_TABLE = f"marts.{SUMMARY}"

COUNTRY_COVERAGE_SQL = f"""
WITH departures AS (
    SELECT DISTINCT DepartureAirportCode FROM {STAGED_SEGMENTS}
),
coverage AS (
    SELECT CountryName, count(AirportCode) AS listed_airports, count(DepartureAirportCode) AS active_airports
    FROM (SELECT DISTINCT CountryName, AirportCode FROM {STAGED_AIRPORTS} WHERE CountryName IS NOT NULL)
    LEFT JOIN departures ON AirportCode = DepartureAirportCode
    GROUP BY CountryName
),
volume AS (
    SELECT OriginCountry, count(*) AS enriched_rows FROM {ENRICHED} GROUP BY OriginCountry
)
SELECT
    CountryName,
    listed_airports,
    active_airports,
    coalesce(volume.enriched_rows, 0) AS enriched_rows,
    coalesce(summary.TransactionCount, 0) AS TransactionCount
FROM coverage
LEFT JOIN volume ON volume.OriginCountry = CountryName
LEFT JOIN {SUMMARY} AS summary ON summary.OriginCountry = CountryName
"""


def build_staging_models(
    bookings: DataFrame, airports: DataFrame
) -> dict[str, DataFrame]:
    return {
        STAGED_AIRPORTS: stage_airports(airports),
        STAGED_SEGMENTS: stage_segments(bookings),
    }


def build_all_models(bookings: DataFrame, airports: DataFrame) -> dict[str, DataFrame]:
    """Return the four models keyed by name, in dependency order, without materializing them."""
    enriched = enrich(bookings, airports)
    return {
        **build_staging_models(bookings, airports),
        ENRICHED: enriched,
        SUMMARY: summarize(enriched),
    }


def materialize_models(
    bookings: DataFrame, airports: DataFrame
) -> dict[str, DataFrame]:
    """Return the four models for repeated reads, materializing all but airports so segments are parsed only once."""
    segments = materialize(stage_segments(bookings), "segments")
    enriched = materialize(enrich_segments(segments, airports), "enriched")
    summary = materialize(summarize(enriched), "summary")
    return {
        STAGED_AIRPORTS: stage_airports(airports),
        STAGED_SEGMENTS: segments,
        ENRICHED: enriched,
        SUMMARY: summary,
    }


def register_views(models: Mapping[str, DataFrame]) -> None:
    """Register each model as a temporary view under its name."""
    for name, model in models.items():
        model.createOrReplaceTempView(name)


def country_coverage(spark: SparkSession) -> DataFrame:
    """Count airports, airports with departures, enriched rows and bookings per country. Requires all four views."""
    return spark.sql(COUNTRY_COVERAGE_SQL)
