"""Incrementally maintain an exact country summary as bookings arrive, without a full rebuild.

Distinct counts are not additive across increments, but they are additive across booking ids. Each increment
therefore finds its segments that are not yet stored, computes their ids' contribution to the totals before and
after adding them, and applies the delta.

Segments are bucketed by id, and only the buckets of an increment's ids are read. A hot id, such as null, has too much
history even for that, so its segments are also stored as counts and only those with the same transaction time are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tripmart.models.enriched import (
    ENRICHED_COLUMNS,
    SEGMENTS_PER_BOOKING,
    CountryLookup,
    count_segments,
    distinct_segments,
    build_dedup_steps,
)
from tripmart.models.staging import select_booking_columns, stage_segments
from tripmart.models.summary import (
    TOTAL_COLUMNS,
    merge_totals,
    country_totals,
    summarize_totals,
)
from tripmart.models.views import SUMMARY_TABLE
from tripmart.operators.skew import LookupTable
from tripmart.plans.upsert import get_booking_bucketed_table
from tripmart.schemas import BOOKING_FIELDS
from tripmart.session import materialize, run_concurrently, temporary_tables
from tripmart.sources.json_lines import parse_booking_records
from tripmart.storage.bucketed import BucketedTable, aggregate_by_key
from tripmart.storage.warehouse import TableVersion, Warehouse

# The enriched model without NumberOfSegments, the only column that later bookings can change.
ENRICHED_SEGMENTS_TABLE = "intermediate.enriched_segments"
HOT_ID_COUNTS_TABLE = "intermediate.hot_id_counts"
COUNTRY_TOTALS_TABLE = "intermediate.country_totals"
APPLIED_INPUT_TABLE = "intermediate.applied_input"

_STORED_COLUMNS = tuple(name for name in ENRICHED_COLUMNS if name != "NumberOfSegments")
# The totals depend only on the grouping columns; the remaining columns are needed only for deduplication.
_GROUPING_COLUMNS = ("UniqueId", "DepartureAirportCode", "OriginCountry", "JourneyType")
_DETAILS_STRUCT = f"struct({', '.join(name for name in _STORED_COLUMNS if name not in _GROUPING_COLUMNS)})"
_NEW_SEGMENT_EXPRS = (*_GROUPING_COLUMNS, "0L AS stored", "1L AS added")


def draft_increment(
    warehouse: Warehouse, bookings_df: DataFrame, country_lookup: CountryLookup
) -> list[TableVersion]:
    """Draft the stored models with ``bookings_df`` added. Idempotent: previously added bookings have no effect."""
    segments_table = get_booking_bucketed_table(warehouse, ENRICHED_SEGMENTS_TABLE)
    with temporary_tables(warehouse.spark):
        if segments_table.layout is None:
            segments_draft = _draft_initial_segments(
                warehouse, segments_table, bookings_df, country_lookup
            )
            partial_totals_df = aggregate_by_key(
                warehouse,
                segments_draft,
                lambda df: _compute_totals_delta(df.selectExpr(*_NEW_SEGMENT_EXPRS)),
            )
        else:
            incoming_df = country_lookup.add_journey(stage_segments(bookings_df))
            compared_df = materialize(
                _compare_with_stored(
                    segments_table.rows_beside(bookings_df), incoming_df, bookings_df
                ),
                "increment",
            )
            segments_draft = segments_table.draft_change(
                compared_df.filter("stored = 0").selectExpr(
                    *_GROUPING_COLUMNS, "details.*"
                )
            )
            counts_df = compared_df.selectExpr(
                *_GROUPING_COLUMNS,
                f"if({segments_table.layout.is_hot}, 0, stored) AS stored",
                "bigint(stored = 0) AS added",
            ).union(warehouse.read(HOT_ID_COUNTS_TABLE).selectExpr("*", "0L"))
            partial_totals_df = _compute_totals_delta(counts_df).union(
                warehouse.read(COUNTRY_TOTALS_TABLE)
            )
        if segments_draft.layout != segments_table.layout:
            counts_df = warehouse.read(
                segments_draft.only(segments_draft.layout.overflow)
            ).selectExpr(*_NEW_SEGMENT_EXPRS)
        hot_counts_df = (
            counts_df.filter(segments_draft.layout.is_hot)
            .groupBy(*_GROUPING_COLUMNS)
            .agg(expr("sum(stored + added) AS segments"))
        )
        hot_counts_draft, totals_draft = run_concurrently(
            warehouse.spark,
            lambda: warehouse.draft(HOT_ID_COUNTS_TABLE, hot_counts_df),
            lambda: warehouse.draft(
                COUNTRY_TOTALS_TABLE, merge_totals(partial_totals_df)
            ),
        )
    return [
        segments_draft,
        hot_counts_draft,
        totals_draft,
        warehouse.draft(SUMMARY_TABLE, summarize_totals(warehouse.read(totals_draft))),
    ]


def _draft_initial_segments(
    warehouse: Warehouse,
    table: BucketedTable,
    bookings_df: DataFrame,
    country_lookup: CountryLookup,
) -> TableVersion:
    """Draft the first bucketed version of the segments table, migrating any existing unbucketed segments.

    If there are none, the bookings are shuffled once, directly into their buckets, and exploded there.
    """

    def enrich_segments(segments_df: DataFrame) -> DataFrame:
        return country_lookup.add_journey(segments_df).selectExpr(*_STORED_COLUMNS)

    if table.version:
        combined_df = enrich_segments(distinct_segments(bookings_df)).unionByName(
            warehouse.read(table.version)
        )
        return table.draft(materialize(combined_df.distinct(), "segments"))
    return table.draft_by_key(
        select_booking_columns(bookings_df),
        *build_dedup_steps(enrich_segments),
        ratio=SEGMENTS_PER_BOOKING,
    )


def _compare_with_stored(
    history: DataFrame, incoming_df: DataFrame, bookings_df: DataFrame
) -> DataFrame:
    """Return the distinct segments of the ids in ``bookings_df``, each with its ``stored`` count (0 if new).

    A stored segment keeps its ``details`` only if an incoming booking has the same id and transaction time, and so
    may be a duplicate. The rest are only counted, which shrinks the long history of a hot id before the shuffle.
    Bookings are matched by hash, which is null-safe. A collision only pulls in more rows than necessary.
    """
    id_hash = "xxhash64(UniqueId)"
    sale_hash = "xxhash64(UniqueId, TransactionDateUTC)"
    hash_lookup = LookupTable(
        bookings_df.selectExpr(
            f"explode(array({id_hash}, {sale_hash})) AS hash", "true AS is_wanted"
        )
    )
    existing_df = history.selectExpr(
        "*", f"{id_hash} AS id_hash", f"{sale_hash} AS sale_hash"
    )
    existing_df = hash_lookup.join(
        hash_lookup.join(existing_df, "id_hash", ["same_id"], "inner"),
        "sale_hash",
        ["same_sale"],
    )
    combined_df = existing_df.selectExpr(
        *_GROUPING_COLUMNS,
        f"if(same_sale, {_DETAILS_STRUCT}, NULL) AS details",
        "1L AS stored",
    ).union(incoming_df.selectExpr(*_GROUPING_COLUMNS, _DETAILS_STRUCT, "0L"))
    return combined_df.groupBy(*_GROUPING_COLUMNS, "details").agg(
        expr("sum(stored) AS stored")
    )


def _compute_totals_delta(segments_df: DataFrame) -> DataFrame:
    """Return signed partial totals that sum to the change from combining each id's ``added`` and ``stored`` segments.

    Segments are pre-aggregated by id, departure airport and country. That limits even the hottest id to one row
    per such combination in the route network, few enough for a window function.
    """
    counts_df = segments_df.groupBy(*_GROUPING_COLUMNS).agg(
        expr("sum(stored) AS before"), expr("sum(stored + added) AS after")
    )
    signed_df = counts_df.selectExpr(
        *_GROUPING_COLUMNS, "stack(2, -1, before, 1, after) AS (sign, segments)"
    ).filter("segments > 0")
    ranked_df = signed_df.selectExpr(
        "*",
        "dense_rank() OVER (PARTITION BY UniqueId, sign ORDER BY DepartureAirportCode) AS n",
    )
    counted_df = ranked_df.selectExpr(
        "*", "bigint(max(n) OVER (PARTITION BY UniqueId, sign)) AS NumberOfSegments"
    )
    totals_df = country_totals(counted_df, weight="segments", also_by=["sign"])
    return totals_df.selectExpr(
        "OriginCountry", *(f"sign * {name} AS {name}" for name in TOTAL_COLUMNS)
    )


def read_enriched_model(warehouse: Warehouse) -> DataFrame:
    """Return the full enriched model, built from the incrementally stored segments."""
    return count_segments(warehouse.read(ENRICHED_SEGMENTS_TABLE)).selectExpr(
        *ENRICHED_COLUMNS
    )


def refresh_incrementally(
    warehouse: Warehouse, history: DataFrame, feed: DataFrame, airports: DataFrame
) -> DataFrame:
    """Build the models from ``history`` once, apply the line table ``feed`` day by day, and return the summary.

    Applied input is published with the tables, as a digest of the lines per file and day. Later runs process any
    input whose digest differs, whether new, appended to or rewritten; reapplying a booking is idempotent.
    """
    country_lookup = CountryLookup(airports)
    dated_lines_df = feed.selectExpr(
        "object_key",
        "line_no",
        "line",
        "coalesce(string(date(arrived_at)), 'none') AS day",
    )
    digest = expr("sum(CAST(xxhash64(line_no, line) AS decimal(28))) AS digest")
    digests_df = dated_lines_df.groupBy("object_key", "day").agg(
        expr("count(*) AS lines"), digest
    )
    if warehouse.current(APPLIED_INPUT_TABLE) is None:
        empty_applied_draft = warehouse.draft(APPLIED_INPUT_TABLE, digests_df.limit(0))
        warehouse.publish(
            *draft_increment(warehouse, history, country_lookup), empty_applied_draft
        )
    pending_df = materialize(
        digests_df.subtract(warehouse.read(APPLIED_INPUT_TABLE)), "pending"
    )
    if days := sorted(day for (day,) in pending_df.select("day").distinct().collect()):
        join_key_expr = "xxhash64(object_key, day) AS part"
        pending_lines_df = LookupTable(pending_df.selectExpr(join_key_expr)).join(
            dated_lines_df.selectExpr("line", "day", join_key_expr),
            "part",
            how="left_semi",
        )
        records_df = materialize(
            parse_booking_records(pending_lines_df), "feed", partition_by="day"
        )
        for day in days:
            bookings_df = records_df.filter(col("day") == day).selectExpr(
                *BOOKING_FIELDS
            )
            applied_draft = warehouse.draft_append(
                APPLIED_INPUT_TABLE, pending_df.filter(col("day") == day)
            )
            warehouse.publish(
                *draft_increment(warehouse, bookings_df, country_lookup), applied_draft
            )
    return warehouse.read(SUMMARY_TABLE)
