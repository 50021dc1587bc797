"""Flight network analytics: airport traffic, connections, reachability and centrality.

A *flight* is a segment between two different, non-empty airport codes. Flights are aggregated to one row per
route before any graph algorithm runs, so the cost of each iteration is independent of the number of bookings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tripmart.models.enriched import distinct_segments
from tripmart.models.staging import PASSENGERS, explode_segments
from tripmart.models.versions import HAS_ID
from tripmart.operators import graph
from tripmart.schemas import SEGMENT_CODE_FIELDS
from tripmart.session import checkpoint, materialize

_HAS_BOTH_CODES = "DepartureAirportCode != '' AND ArrivalAirportCode != ''"


def routes(bookings: DataFrame, count_repeats: bool = True) -> DataFrame:
    """Build the edge list (``src``, ``dst``, flight count as ``weight``), checkpointed for reuse by graph algorithms."""
    segments_df = (
        explode_segments(bookings, (), SEGMENT_CODE_FIELDS)
        if count_repeats
        else distinct_segments(bookings)
    )
    flights_df = segments_df.filter(
        f"{_HAS_BOTH_CODES} AND DepartureAirportCode != ArrivalAirportCode"
    )
    return checkpoint(
        flights_df.groupBy(*SEGMENT_CODE_FIELDS).count().toDF("src", "dst", "weight")
    )


def airport_traffic(bookings: DataFrame) -> DataFrame:
    """Count departures, arrivals, passengers and destinations per airport from deduplicated segments."""
    route_totals_df = (
        distinct_segments(bookings)
        .groupBy(expr("DepartureAirportCode AS src"), expr("ArrivalAirportCode AS dst"))
        .agg(expr("count(*) AS flights"), expr(f"sum({PASSENGERS}) AS passengers"))
    )
    return (
        route_totals_df.selectExpr(
            "*", "stack(2, src, true, dst, false) AS (AirportCode, departs)"
        )
        .filter("AirportCode != ''")
        .groupBy("AirportCode")
        .agg(
            expr("sum(if(departs, flights, 0)) AS departures"),
            expr("sum(if(departs, 0, flights)) AS arrivals"),
            expr("sum(if(departs, passengers, 0)) AS passengers_out"),
            expr("sum(if(departs, 0, passengers)) AS passengers_in"),
            expr("count_if(departs AND dst NOT IN ('', src)) AS destinations"),
        )
    )


def connection_hubs(bookings: DataFrame) -> DataFrame:
    """Count connections, distinct connecting bookings and distinct connected airport pairs per airport.

    A connection occurs when a segment arrives where the next-numbered segment of the same ID and leg departs. To
    avoid a self-join, each segment emits its two endpoints and matching endpoints are grouped. Each group holds only
    distinct source and target airports, so its size is bounded by the network no matter how often an ID repeats.
    """
    segment_fields = (*SEGMENT_CODE_FIELDS, "SegmentNumber", "LegNumber")
    endpoints_expr = """stack(2,
        ArrivalAirportCode, bigint(SegmentNumber), DepartureAirportCode, NULL,
        DepartureAirportCode, SegmentNumber - 1L, NULL, ArrivalAirportCode
    ) AS (AirportCode, first_number, came_from, goes_to)"""
    connections_df = (
        explode_segments(bookings.filter(HAS_ID), ["UniqueId"], segment_fields)
        .filter(
            f"{_HAS_BOTH_CODES} AND SegmentNumber IS NOT NULL AND LegNumber IS NOT NULL"
        )
        .selectExpr("UniqueId", "LegNumber", endpoints_expr)
        .groupBy("AirportCode", "UniqueId", "LegNumber", "first_number")
        .agg(
            expr("collect_set(came_from) AS came_from"),
            expr("collect_set(goes_to) AS goes_to"),
        )
        .filter("size(came_from) > 0 AND size(goes_to) > 0")
        .selectExpr("AirportCode", "UniqueId", "came_from", "goes_to")
    )
    connections_df = materialize(connections_df, "connections")
    counts_df = connections_df.groupBy("AirportCode").agg(
        expr("count(*) AS connections"),
        expr("count(DISTINCT UniqueId) AS transaction_count"),
    )
    pair_counts_df = (
        connections_df.selectExpr(
            "AirportCode", "explode(came_from) AS source", "goes_to"
        )
        .distinct()
        .selectExpr("AirportCode", "source", "explode(goes_to) AS target")
        .groupBy("AirportCode")
        .agg(expr("count(DISTINCT source, target) AS airport_pairs"))
    )
    return counts_df.join(pair_counts_df, "AirportCode")


def airport_components(routes_df: DataFrame) -> DataFrame:
    """Return each airport's weakly connected component, labelled by the smallest airport code in it."""
    return graph.connected_components(routes_df).withColumnRenamed(
        "node", "AirportCode"
    )


def shortest_paths_from_hub(routes_df: DataFrame) -> DataFrame:
    """Return each airport's hop count and predecessor on the shortest path from the airport with most departures."""
    departures_df = routes_df.groupBy("src").agg(expr("sum(weight) AS flights"))
    hub = departures_df.orderBy(desc("flights"), "src").first()
    return graph.shortest_hops(routes_df, hub.src if hub else "").toDF(
        "AirportCode", "flights", "previous_airport"
    )


def airport_page_rank(routes_df: DataFrame) -> DataFrame:
    """Compute each airport's PageRank, with routes weighted by flight count."""
    return graph.page_rank(routes_df).withColumnRenamed("node", "AirportCode")
