"""The three business questions: transaction counts by origin country, journey type and number of segments.

The default grain, 'segment', counts rows of the enriched model, for consistency with the published reports.
The 'booking' grain counts distinct booking IDs, which is closer to the usual meaning of "transactions".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, expr

from tripmart.models.enriched import enrich, enrich_salted, find_hot_ids
from tripmart.models.summary import Grain

_COUNT_EXPR_BY_GRAIN = {"segment": "count(*)", "booking": "count(DISTINCT UniqueId)"}

# A salted partition of a hot ID lacks the ID's total segment count, so emit its departure airports to derive it later.
_HOT_ID = "if(part > 0, struct(UniqueId), NULL) AS hot_id"
_SEGMENT_COUNT_EXPR = "if(part > 0, NULL, NumberOfSegments)"
_DEPARTURE_EXPR = "if(part > 0, DepartureAirportCode, NULL)"


def origin_country_ranking(enriched: DataFrame, grain: Grain = "segment") -> DataFrame:
    """Count transactions per origin country, in descending order. Ties are sorted by country name, nulls last."""
    counts = enriched.groupBy("OriginCountry").agg(
        expr(f"{_COUNT_EXPR_BY_GRAIN[grain]} AS transaction_count")
    )
    return counts.orderBy(desc("transaction_count"), asc_nulls_last("OriginCountry"))


def journey_type_split(enriched: DataFrame, grain: Grain = "segment") -> DataFrame:
    """Count transactions per journey type, sorted by type."""
    return (
        enriched.groupBy("JourneyType")
        .agg(expr(f"{_COUNT_EXPR_BY_GRAIN[grain]} AS count"))
        .orderBy("JourneyType")
    )


def segment_count_distribution(
    enriched: DataFrame, grain: Grain = "segment"
) -> DataFrame:
    """Count transactions by number of segments, in ascending order of segment count."""
    grouped = enriched.groupBy(expr("NumberOfSegments AS num_segments"))
    return grouped.agg(
        expr(f"{_COUNT_EXPR_BY_GRAIN[grain]} AS transaction_count")
    ).orderBy("num_segments")


def segment_count_distribution_raw(
    bookings: DataFrame, airports: DataFrame
) -> DataFrame:
    """Compute :func:`segment_count_distribution` from the raw tables, avoiding an extra scan for hot IDs.

    Rows of a hot ID are only counted, so they can be aggregated before the ID's segment count is known.
    """
    hot_ids = find_hot_ids(bookings)
    if not hot_ids or hot_ids.has_hot_copies:
        return segment_count_distribution(enrich(bookings, airports, hot=hot_ids))
    return (
        enrich_salted(bookings, airports, hot_ids)
        .groupBy(
            *map(
                expr,
                (
                    _HOT_ID,
                    f"{_SEGMENT_COUNT_EXPR} AS known",
                    f"{_DEPARTURE_EXPR} AS departure",
                ),
            )
        )
        .count()
        .groupBy("hot_id", "known")
        .agg(
            expr("coalesce(known, count(departure)) AS num_segments"),
            expr("sum(count) AS count"),
        )
        .groupBy("num_segments")
        .agg(expr("sum(count) AS transaction_count"))
        .orderBy("num_segments")
    )


def _distinct_answers(salted_df: DataFrame) -> DataFrame:
    """Unpivot the three questions into distinct (question, answer, departure) rows per ID and salt (``part``)."""
    stack_expr = (
        "stack(3, 'origin_country', OriginCountry, NULL, 'journey_type', JourneyType, NULL, "
        f"'num_segments', string({_SEGMENT_COUNT_EXPR}), departure) AS (question, answer, departure)"
    )
    trip_cols = (
        "OriginCountry",
        "JourneyType",
        "NumberOfSegments",
        f"{_DEPARTURE_EXPR} AS departure",
    )
    return (
        salted_df.selectExpr("UniqueId", "part", *trip_cols)
        .distinct()
        .selectExpr("UniqueId", "part", stack_expr)
        .distinct()
    )


def all_per_booking(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Answer all three questions at booking grain in one pass, as ``question``, ``answer``, ``transaction_count``."""
    hot_ids = find_hot_ids(bookings)
    if not hot_ids or hot_ids.has_hot_copies:
        answers_df = enrich(
            bookings,
            airports,
            lambda df: _distinct_answers(df.selectExpr("*", "0 AS part")),
            hot_ids,
        )
        return answers_df.groupBy("question", "answer").agg(
            expr("count(UniqueId) AS transaction_count")
        )
    return (
        _distinct_answers(enrich_salted(bookings, airports, hot_ids))
        .groupBy(expr(_HOT_ID), "question", "answer", "departure")
        .agg(expr("count(UniqueId) AS ids"))
        .groupBy("hot_id", "question", "answer")
        .agg(expr("count(departure) AS departures"), expr("sum(ids) AS ids"))
        .groupBy(
            "question", expr("if(departures > 0, string(departures), answer) AS answer")
        )
        .agg(expr("sum(if(hot_id IS NULL, ids, least(ids, 1))) AS transaction_count"))
    )
