"""The intermediate model: deduplicated segments with their booking's countries, segment count and journey type."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tripmart.models.staging import (
    BOOKING_HEADER,
    SEGMENT_COLUMNS,
    select_booking_columns,
    explode_segments,
    stage_airports,
    stage_segments,
    stage_booking_headers,
)
from tripmart.operators.skew import HotKeys, LookupTable, Step, apply_with_skew_handling

ENRICHED_COLUMNS = (
    *SEGMENT_COLUMNS,
    "OriginCountry",
    "DestinationCountry",
    "NumberOfSegments",
    "JourneyType",
)
# Narrow columns used to derive the salt that spreads a hot id's bookings across partitions.
SALT_COLUMNS = ("TransactionDateUTC", "OriginAirportCode", "DestinationAirportCode")
# Approximate number of model rows per raw booking, used to plan storage.
SEGMENTS_PER_BOOKING = 4

# A null country never compares equal, so a trip from or to an unlisted airport is international.
JOURNEY_TYPE = "if(OriginCountry = DestinationCountry, 'Domestic', 'International')"


def add_journey(
    df: DataFrame, add_country: Callable[[DataFrame, str, str], DataFrame]
) -> DataFrame:
    """Add OriginCountry and DestinationCountry via ``add_country(df, code_col, country_col)``, then JourneyType."""
    with_origin_df = add_country(df, "OriginAirportCode", "OriginCountry")
    with_countries_df = add_country(
        with_origin_df, "DestinationAirportCode", "DestinationCountry"
    )
    return with_countries_df.selectExpr("*", f"{JOURNEY_TYPE} AS JourneyType")


class CountryLookup:
    """Lookup from airport code to country. A code listed with several countries produces one row per country."""

    def __init__(self, airports: DataFrame):
        self._lookup = LookupTable(
            stage_airports(airports).selectExpr("AirportCode", "CountryName")
        )

    def add(self, df: DataFrame, code_col: str, country_col: str) -> DataFrame:
        """Add ``country_col`` by looking up the airport code in ``code_col``; null if there is no match."""
        return self._lookup.join(df, code_col, [country_col])

    def add_origin(self, df: DataFrame) -> DataFrame:
        return self.add(df, "OriginAirportCode", "OriginCountry")

    def add_journey(self, df: DataFrame) -> DataFrame:
        return add_journey(df, self.add)


def _deduplicate_segments(
    segments: DataFrame, booking: Sequence[str] = ("UniqueId",)
) -> DataFrame:
    """Deduplicate segments and set ``is_new_departure`` on one row per id and departure airport.

    Sorting each id's rows makes duplicates, and rows with the same airport, adjacent. This needs no shuffle if the
    rows are already partitioned by id and, unlike ``distinct``, builds no hash table of all rows.
    """
    other_cols = ", ".join(
        name
        for name in segments.columns
        if name not in (*booking, "DepartureAirportCode")
    )
    window_spec = f"OVER (PARTITION BY {', '.join(booking)} ORDER BY DepartureAirportCode, {other_cols})"
    flagged_df = segments.selectExpr(
        "*",
        f"rank() {window_spec} = row_number() {window_spec} AS is_first_copy",
        f"lag(DepartureAirportCode) {window_spec} IS DISTINCT FROM DepartureAirportCode AS is_new_departure",
    )
    return flagged_df.filter("is_first_copy").drop("is_first_copy")


def _count_by_window(
    segments: DataFrame, booking: Sequence[str] = ("UniqueId",)
) -> DataFrame:
    count_expr = f"count_if(is_new_departure) OVER (PARTITION BY {', '.join(booking)}) AS NumberOfSegments"
    return _deduplicate_segments(segments, booking).selectExpr(
        *segments.columns, count_expr
    )


def _count_by_join(hot_segments: DataFrame) -> DataFrame:
    """Deduplicate and count segments, shuffling on all columns. The broadcast is bounded at one row per hot id."""
    distinct_df = hot_segments.distinct()
    # Count from the deduplicated rows so that both sides of the join share one scan and one shuffle.
    departures_df = distinct_df.groupBy(
        expr("UniqueId AS hot_id"), "DepartureAirportCode"
    ).count()
    counts_df = departures_df.groupBy("hot_id").agg(
        expr("count_if(count > 0) AS NumberOfSegments")
    )
    return distinct_df.join(broadcast(counts_df), expr("UniqueId <=> hot_id")).drop(
        "hot_id"
    )


def count_segments(segments: DataFrame) -> DataFrame:
    """Deduplicate ``segments`` and add each booking's NumberOfSegments.

    NumberOfSegments is the number of distinct departure airports per UniqueId, with null ids forming one group, so
    a return trip through the same hub counts the hub once. A single shuffle by id serves both the deduplication
    and the count. Hot ids that are too frequent for one task, typically null and '', use a broadcast join instead.
    """
    return apply_with_skew_handling(
        segments, "UniqueId", _count_by_window, _count_by_join
    )


def find_hot_ids(bookings: DataFrame) -> HotKeys:
    """Find the ids that are too frequent for one task, and check whether ``SALT_COLUMNS`` can spread their rows."""
    return HotKeys.find(select_booking_columns(bookings), "UniqueId", also=SALT_COLUMNS)


def _stage_salted_segments(
    bookings: DataFrame, hot: HotKeys
) -> tuple[DataFrame, Sequence[str]]:
    """Return the staged segments with the salt column ``part``, and the columns they are partitioned by."""
    salt_expr = hot.part(bookings.sparkSession, "UniqueId", SALT_COLUMNS)
    partition_cols = ("UniqueId", "part") if hot else ("UniqueId",)
    salted_df = (
        select_booking_columns(bookings)
        .selectExpr("*", f"{salt_expr} AS part")
        .repartition(*partition_cols)
    )
    return explode_segments(salted_df, (*BOOKING_HEADER, "part")), partition_cols


def build_dedup_steps(then: Step = lambda df: df) -> tuple[Step, Step]:
    """Build the steps that turn bookings into distinct segments: one for rows partitioned by id, one for hot ids."""
    return (
        lambda df: then(
            _deduplicate_segments(stage_segments(df)).drop("is_new_departure")
        ),
        lambda df: then(stage_segments(df).distinct()),
    )


def distinct_segments(bookings: DataFrame) -> DataFrame:
    """Stage and deduplicate segments in one scan and one shuffle.

    Salting cannot spread a heavily duplicated booking. That case uses a second scan to deduplicate before the shuffle.
    """
    hot = find_hot_ids(bookings)
    if not hot.has_hot_copies:
        return _deduplicate_segments(*_stage_salted_segments(bookings, hot)).selectExpr(
            *SEGMENT_COLUMNS
        )
    return apply_with_skew_handling(
        select_booking_columns(bookings), "UniqueId", *build_dedup_steps(), hot
    )


def enrich_segments(segments: DataFrame, airports: DataFrame) -> DataFrame:
    """Build the enriched model from staged segments that are already materialized."""
    return (
        CountryLookup(airports)
        .add_journey(count_segments(segments))
        .selectExpr(*ENRICHED_COLUMNS)
    )


def build_enrichment_steps(
    airports: DataFrame, then: Step | None = None
) -> tuple[Step, Step]:
    """Build the steps that turn bookings into enriched rows: one for rows partitioned by id, one for hot ids."""
    country_lookup = CountryLookup(airports)

    def enrich_bookings(count_step: Step, bookings: DataFrame) -> DataFrame:
        enriched_df = country_lookup.add_journey(
            count_step(stage_segments(bookings))
        ).selectExpr(*ENRICHED_COLUMNS)
        return then(enriched_df) if then else enriched_df

    return partial(enrich_bookings, _count_by_window), partial(
        enrich_bookings, _count_by_join
    )


def enrich(
    bookings: DataFrame,
    airports: DataFrame,
    then: Step | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Build the enriched model from the raw tables. Bookings are shuffled before exploding to keep the shuffle small.

    ``then`` is applied separately to subsets of the model with disjoint ids, and the results are unioned. Unlike
    a step applied to the whole model, it can group by id without reshuffling the non-skewed ids.
    """
    return apply_with_skew_handling(
        select_booking_columns(bookings),
        "UniqueId",
        *build_enrichment_steps(airports, then),
        hot,
    )


def enrich_salted(bookings: DataFrame, airports: DataFrame, hot: HotKeys) -> DataFrame:
    """Build the enriched model in one scan and one shuffle, salting each ``hot`` id across multiple buckets.

    The salt column ``part`` is 0 for unsalted ids. For any other value, NumberOfSegments covers only that bucket.
    Duplicate segments have the same ``SALT_COLUMNS`` values and so share a bucket, which keeps deduplication correct.
    """
    return CountryLookup(airports).add_journey(
        _count_by_window(*_stage_salted_segments(bookings, hot))
    )


def segments_with_countries(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Build the enriched model without NumberOfSegments, which saves a pass over the rows."""
    return CountryLookup(airports).add_journey(distinct_segments(bookings))


def bookings_with_countries(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the booking-level columns of the enriched model, including duplicates, for counting distinct bookings."""
    return CountryLookup(airports).add_journey(stage_booking_headers(bookings))
