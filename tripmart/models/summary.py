"""Summary mart: total, domestic and international bookings per origin country, with the mean segment count."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.models.enriched import enrich, enrich_salted, find_hot_ids

TOTAL_COLUMNS = (
    "bookings",
    "domestic",
    "international",
    "segment_rows",
    "sum_over_rows",
    "sum_over_bookings",
)

# The unit that counts and means treat as one transaction: an enriched row or a booking id.
Grain = Literal["segment", "booking"]

_MEAN_BY_GRAIN = {
    "segment": "sum_over_rows / segment_rows",
    "booking": "try_divide(sum_over_bookings, bookings)",
}
_BOOKING_AGGREGATES = (
    "count(UniqueId) AS bookings",
    "count_if(is_domestic AND UniqueId IS NOT NULL) AS domestic",
    "count_if(is_international AND UniqueId IS NOT NULL) AS international",
    "sum(segment_rows) AS segment_rows",
    "sum(segment_count * segment_rows) AS sum_over_rows",
    "sum(if(UniqueId IS NULL, 0, segment_count)) AS sum_over_bookings",
)

# All three-letter uppercase codes fit in one Spark bitmap. Any other code gets its own bucket with a single bit.
_IS_IATA_CODE = r"departure RLIKE r'\A[A-Z]{3}\z'"
_BITMAP_BUCKET = f"if({_IS_IATA_CODE}, NULL, departure)"
_CODE_ORDINAL = " + ".join(
    f"{26**i} * (ascii(substring(departure, {i + 1}, 1)) - 65)" for i in range(3)
)
_BIT_POSITION = f"CASE WHEN {_IS_IATA_CODE} THEN {_CODE_ORDINAL} WHEN departure IS NOT NULL THEN 0 END"


def _aggregate_per_booking(
    enriched: DataFrame, weight: str, also_by: Sequence[str]
) -> DataFrame:
    return enriched.groupBy(*also_by, "OriginCountry", "UniqueId").agg(
        expr("bool_or(JourneyType = 'Domestic') AS is_domestic"),
        expr("bool_or(JourneyType = 'International') AS is_international"),
        expr("max(NumberOfSegments) AS segment_count"),
        expr(f"sum({weight}) AS segment_rows"),
    )


def country_totals(
    enriched: DataFrame, weight: str = "1L", also_by: Sequence[str] = ()
) -> DataFrame:
    """Compute per-country totals for the summary. Totals over disjoint booking ids can be added and subtracted.

    ``weight`` is the number of enriched rows each input row represents. Pre-aggregating to one row per country and
    id turns three distinct counts into plain counts, so Spark does not expand each row once per count. It also
    reuses the enriched model's partitioning by id.
    """
    return (
        _aggregate_per_booking(enriched, weight, also_by)
        .groupBy(*also_by, "OriginCountry")
        .agg(*map(expr, _BOOKING_AGGREGATES))
    )


def _aggregate_salted_totals(salted_df: DataFrame) -> DataFrame:
    """Compute partial country totals from the output of :func:`enrich_salted`.

    Unsalted ids are summed per country as usual. The same aggregation merges each hot id's salt buckets and builds
    a bitmap of their departure airports. ORing those bitmaps across countries gives the id's exact segment count.
    """
    departures_df = salted_df.selectExpr(
        "*", "if(part > 0, DepartureAirportCode, NULL) AS departure"
    )
    bitmaps_df = (
        _aggregate_per_booking(departures_df, "1L", ["part", "departure"])
        .selectExpr(
            "*",
            "if(part > 0, struct(UniqueId), NULL) AS hot_id",
            f"{_BITMAP_BUCKET} AS page",
            f"{_BIT_POSITION} AS bit",
        )
        .groupBy("OriginCountry", "hot_id", "page")
        .agg(
            *map(expr, _BOOKING_AGGREGATES), expr("bitmap_construct_agg(bit) AS bitmap")
        )
    )
    bucket_cardinality = (
        "bitmap_count(bitmap_or_agg(bitmap) OVER (PARTITION BY hot_id, page))"
    )
    is_first = (
        "row_number() OVER (PARTITION BY hot_id, page ORDER BY OriginCountry) = 1"
    )
    counts_df = (
        bitmaps_df.repartition("hot_id")
        .selectExpr("*", f"if({is_first}, {bucket_cardinality}, 0) AS on_page")
        .selectExpr("*", "sum(on_page) OVER (PARTITION BY hot_id) AS segment_count")
        .groupBy("OriginCountry", "hot_id", "segment_count")
        .agg(*(expr(f"sum({name}) AS {name}") for name in TOTAL_COLUMNS))
    )
    hot_id_exprs = {
        name: f"least({name}, 1)" for name in ("bookings", "domestic", "international")
    } | {
        "segment_rows": "segment_rows",
        "sum_over_rows": "segment_count * segment_rows",
        "sum_over_bookings": "segment_count * least(bookings, 1)",
    }
    total_exprs = (
        f"if(hot_id IS NULL, {name}, {hot_id_exprs[name]}) AS {name}"
        for name in TOTAL_COLUMNS
    )
    return counts_df.selectExpr("OriginCountry", *total_exprs)


def merge_totals(totals: DataFrame) -> DataFrame:
    """Sum partial :func:`country_totals` into one row per country."""
    return totals.groupBy("OriginCountry").agg(
        *(expr(f"sum({name}) AS {name}") for name in TOTAL_COLUMNS)
    )


def summarize_totals(
    totals: DataFrame, grain: Grain = "segment", also_by: Sequence[str] = ()
) -> DataFrame:
    """Derive the summary columns from totals with one row per country and ``also_by`` group.

    The published mean is taken over segment rows, so long trips carry more weight. At the 'booking' grain each id
    counts once, and the mean is null for a country without ids.
    """
    return totals.selectExpr(
        *also_by,
        "OriginCountry",
        "bookings AS TransactionCount",
        "domestic AS DomesticTransactions",
        "international AS InternationalTransactions",
        f"{_MEAN_BY_GRAIN[grain]} AS AverageSegmentsPerTransaction",
    )


def summarize(enriched: DataFrame, grain: Grain = "segment") -> DataFrame:
    """Build the summary from the enriched model."""
    return summarize_totals(country_totals(enriched), grain)


def summarize_raw(
    bookings: DataFrame, airports: DataFrame, grain: Grain = "segment"
) -> DataFrame:
    """Build the summary directly from the raw tables, scanning and shuffling bookings once even with hot ids.

    The exception is a heavily duplicated booking, which salting cannot spread across partitions. Its duplicates are
    collapsed before the shuffle, which takes a second scan.
    """
    hot_ids = find_hot_ids(bookings)
    if hot_ids.has_hot_copies:
        return summarize_totals(
            merge_totals(enrich(bookings, airports, country_totals, hot_ids)), grain
        )
    salted_df = enrich_salted(bookings, airports, hot_ids)
    return summarize_totals(
        (
            merge_totals(_aggregate_salted_totals(salted_df))
            if hot_ids
            else country_totals(salted_df)
        ),
        grain,
    )
