"""Change detection and impact analysis for airport reloads, which overwrite the table without keeping history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.models.enriched import CountryLookup
from tripmart.models.staging import stage_booking_headers
from tripmart.schemas import AIRPORT_FIELDS
from tripmart.sources.airport_feed import get_loadable_entries


def diff_snapshots(airport_feed: DataFrame) -> DataFrame:
    """Return the entries that each loadable upload adds or removes relative to the previous one.

    Each entry is emitted as 'added' for its own upload and 'removed' for the next. Entries that appear on only one
    side for a given upload are the changes.
    """
    stack_expr = "stack(2, if(upload_no > 1, uploaded_at, NULL), 'added', replaced_at, 'removed') AS (uploaded_at, side)"
    return (
        get_loadable_entries(airport_feed)
        .selectExpr(*AIRPORT_FIELDS, stack_expr)
        .filter("uploaded_at IS NOT NULL")
        .groupBy("uploaded_at", *AIRPORT_FIELDS)
        .agg(
            expr("bool_or(side = 'added') AS in_later"),
            expr("bool_or(side = 'removed') AS in_earlier"),
        )
        .filter("in_later != in_earlier")
        .selectExpr(
            "uploaded_at",
            "if(in_later, 'added', 'removed') AS change_type",
            *AIRPORT_FIELDS,
        )
    )


def compute_update_impact(
    bookings: DataFrame, airports: DataFrame, new_airports: DataFrame
) -> DataFrame:
    """Return the countries whose total or domestic booking counts would change under ``new_airports``.

    Both snapshots are joined in one pass over the bookings; fan-out from duplicate codes does not affect distinct counts.
    """
    trips = stage_booking_headers(bookings).filter("UniqueId IS NOT NULL")
    for side, countries in (
        ("before", CountryLookup(airports)),
        ("after", CountryLookup(new_airports)),
    ):
        trips = countries.add(trips, "OriginAirportCode", f"origin_{side}")
        trips = countries.add(trips, "DestinationAirportCode", f"destination_{side}")
    stack_expr = (
        "stack(2, origin_before, true, origin_before = destination_before, "
        "origin_after, false, origin_after = destination_after) AS (OriginCountry, is_before, is_domestic)"
    )
    flags = {
        "total_before": "is_before",
        "total_after": "NOT is_before",
        "domestic_before": "is_before AND is_domestic",
        "domestic_after": "NOT is_before AND is_domestic",
    }
    return (
        trips.selectExpr("UniqueId", stack_expr)
        .groupBy("OriginCountry", "UniqueId")
        .agg(
            *(
                expr(f"bool_or({condition}) AS {name}")
                for name, condition in flags.items()
            )
        )
        .groupBy("OriginCountry")
        .agg(*(expr(f"count_if({name}) AS {name}") for name in flags))
        .filter("total_before != total_after OR domestic_before != domestic_after")
    )
