"""Incrementally propagate amended bookings and new airport lists to the stored models, and keep a change log.

An id's enriched rows depend only on its own bookings and the countries of their airports, and the totals behind the
summary are additive across ids. Each increment therefore retracts the rows of the affected ids, recomputes them, and
applies the delta to the totals. The raw and enriched tables are bucketed by id, and all tables of an increment are
published atomically. Enriched rows are computed, compared and aggregated within their id's bucket, so only bookings
and ids are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tripmart.models.descriptions import described
from tripmart.models.enriched import (
    ENRICHED_COLUMNS,
    SEGMENTS_PER_BOOKING,
    CountryLookup,
    build_enrichment_steps,
)
from tripmart.models.staging import SEGMENT_COLUMNS, stage_airports
from tripmart.models.summary import (
    TOTAL_COLUMNS,
    merge_totals,
    country_totals,
    summarize_totals,
)
from tripmart.models.views import ENRICHED_TABLE, SUMMARY_TABLE
from tripmart.operators.skew import LookupTable
from tripmart.plans.load_sources import RAW_AIRPORTS_TABLE
from tripmart.plans.upsert import (
    get_booking_bucketed_table,
    draft_bookings,
    draft_upsert,
)
from tripmart.session import (
    ZSTD_WRITE_OPTIONS,
    materialize,
    run_concurrently,
    temporary_tables,
)
from tripmart.sources.airport_feed import get_upload_entries, get_loadable_uploads
from tripmart.storage.bucketed import HotKeySplit, aggregate_by_key
from tripmart.storage.warehouse import TableVersion, Warehouse

CHANGE_LOG_TABLE = "reports.enriched_changes"
PROPAGATED_TOTALS_TABLE = "intermediate.propagated_totals"
PROPAGATED_INPUT_TABLE = "intermediate.propagated_input"

_AIRPORT_JOB_NAME = "propagated_airports"
_AIRPORT_CODE_COLUMNS = ("OriginAirportCode", "DestinationAirportCode")


def _draft_summary(
    warehouse: Warehouse, partial_totals: DataFrame
) -> list[TableVersion]:
    totals = warehouse.draft(
        PROPAGATED_TOTALS_TABLE, merge_totals(partial_totals).filter("segment_rows > 0")
    )
    return [
        totals,
        warehouse.draft(
            SUMMARY_TABLE, described(summarize_totals(warehouse.read(totals)))
        ),
    ]


def _draft_initial_load(
    warehouse: Warehouse, bookings: DataFrame, airports: DataFrame
) -> list[TableVersion]:
    airports_draft = warehouse.draft(RAW_AIRPORTS_TABLE, stage_airports(airports))
    bookings_draft = draft_bookings(warehouse, bookings)
    steps = build_enrichment_steps(warehouse.read(airports_draft), then=described)
    enriched_draft = get_booking_bucketed_table(
        warehouse, ENRICHED_TABLE
    ).draft_derived(bookings_draft, *steps, ratio=SEGMENTS_PER_BOOKING)
    empty_log = (
        warehouse.read(enriched_draft)
        .limit(0)
        .selectExpr("date(NULL) AS change_day", "'' AS change_type", "*")
    )
    summary_drafts = _draft_summary(
        warehouse, aggregate_by_key(warehouse, enriched_draft, country_totals)
    )
    return [
        bookings_draft,
        airports_draft,
        enriched_draft,
        *summary_drafts,
        warehouse.draft(CHANGE_LOG_TABLE, empty_log),
    ]


def _find_ids_with_country_change(
    warehouse: Warehouse, airports: DataFrame
) -> DataFrame | None:
    """Return the ids that use an airport code whose countries differ between the stored list and ``airports``.

    Returns None if no code changed. Codes are not indexed, so this is the only step that scans the enriched table;
    it reads three narrow columns.
    """
    old_df, new_df = (
        df.select("AirportCode", "CountryName")
        for df in (warehouse.read(RAW_AIRPORTS_TABLE), airports)
    )
    changed_codes = materialize(
        old_df.subtract(new_df)
        .union(new_df.subtract(old_df))
        .select("AirportCode")
        .dropna(),
        "codes",
    )
    if changed_codes.isEmpty():
        return None
    id_codes = warehouse.read(ENRICHED_TABLE).selectExpr(
        "UniqueId", f"explode(array({', '.join(_AIRPORT_CODE_COLUMNS)})) AS code"
    )
    return (
        LookupTable(changed_codes)
        .join(id_codes, "code", how="left_semi")
        .select("UniqueId")
        .distinct()
    )


def _compute_net_changes(sides: DataFrame) -> DataFrame:
    return (
        sides.groupBy(*ENRICHED_COLUMNS)
        .agg(expr("sum(sign) AS sign"))
        .filter("sign != 0")
    )


def _compute_signed_totals(sides: DataFrame) -> DataFrame:
    return country_totals(sides, also_by=["sign"]).selectExpr(
        "OriginCountry", *(f"sign * {name}" for name in TOTAL_COLUMNS)
    )


def _draft_model_updates(
    warehouse: Warehouse, day: str, sides: HotKeySplit
) -> list[TableVersion]:
    """Draft the updates for ``sides``, which holds all old rows (``sign`` -1) and new rows (+1) of the affected ids."""
    change_type_sql = "if(sign > 0, 'added', 'removed') AS change_type"
    changes = sides.each(_compute_net_changes).selectExpr(
        f"DATE '{day}' AS change_day", change_type_sql, *ENRICHED_COLUMNS
    )
    added_rows = HotKeySplit(
        *(df.filter("sign > 0").drop("sign") for df in (sides.ordinary, sides.hot))
    )
    replaced_ids = sides.each(
        lambda df: df.filter("sign < 0").select("UniqueId").distinct()
    )
    delta_totals = sides.each(_compute_signed_totals)
    log_draft, enriched_draft, summary_drafts = run_concurrently(
        warehouse.spark,
        lambda: warehouse.draft_append(CHANGE_LOG_TABLE, changes),
        lambda: get_booking_bucketed_table(warehouse, ENRICHED_TABLE).draft_change(
            added_rows, replaced_ids
        ),
        lambda: _draft_summary(
            warehouse, warehouse.read(PROPAGATED_TOTALS_TABLE).union(delta_totals)
        ),
    )
    return [log_draft, enriched_draft, *summary_drafts]


def _build_signed_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return old_df.selectExpr(*ENRICHED_COLUMNS, "-1 AS sign").union(
        new_df.selectExpr(*ENRICHED_COLUMNS, "1")
    )


def _draft_daily_changes(
    warehouse: Warehouse, day: str, lines: DataFrame, airport_upload: DataFrame | None
) -> list[TableVersion]:
    """Draft the table versions that apply one day's booking ``lines`` and its new airport list, if any."""
    enriched = get_booking_bucketed_table(warehouse, ENRICHED_TABLE)
    merge = draft_upsert(warehouse, lines)
    airport_drafts = (
        []
        if airport_upload is None
        else [warehouse.draft(RAW_AIRPORTS_TABLE, airport_upload)]
    )
    airports = warehouse.read(
        airport_drafts[0] if airport_drafts else RAW_AIRPORTS_TABLE
    )
    (enrich_colocated, enrich_hot_keys), is_hot = (
        build_enrichment_steps(airports),
        enriched.layout.is_hot,
    )
    non_hot_bookings = merge.winners.filter(f"NOT {is_hot}").repartition(
        enriched.layout.count, "UniqueId"
    )
    new_rows = enrich_colocated(non_hot_bookings).union(
        enrich_hot_keys(merge.winners.filter(is_hot))
    )
    signed_rows = _build_signed_rows(
        enriched.rows_of(merge.winners.filter("merge_action = 'updated'")), new_rows
    )
    if (
        airport_drafts
        and (affected_ids := _find_ids_with_country_change(warehouse, airports))
        is not None
    ):
        unamended_ids = materialize(
            affected_ids.join(merge.winners, "UniqueId", "left_anti"), "ids"
        )
        old_rows = enriched.keyed(enriched.rows_of(unamended_ids), "relocated")
        segments = old_rows.each(
            lambda df: df.select(*SEGMENT_COLUMNS, "NumberOfSegments").distinct()
        )
        signed_rows = signed_rows.union(
            _build_signed_rows(
                old_rows.ordinary.union(old_rows.hot),
                CountryLookup(airports).add_journey(segments),
            )
        )
    return [
        merge.table,
        merge.set_aside,
        *airport_drafts,
        *_draft_model_updates(warehouse, day, enriched.keyed(signed_rows, "sides")),
    ]


def propagate_changes(
    warehouse: Warehouse,
    bookings: DataFrame,
    airports: DataFrame,
    booking_feed: DataFrame,
    airport_feed: DataFrame,
) -> DataFrame:
    """Build the models from ``bookings`` and ``airports`` once, apply both feeds day by day, and return the change log.

    After each day the stored models equal a full rebuild from the merged bookings and the latest loadable airport
    list. The log lists each enriched row 'added' or 'removed' that day, so a country change produces two entries.

    Booking lines are checkpointed by a digest per file and day, and airport lists by upload time. Later runs process
    only new input; replayed or out-of-order lines never retract current rows.
    """
    feed_with_day = booking_feed.selectExpr("*", "string(date(arrived_at)) AS day")
    digest = expr(
        "sum(CAST(xxhash64(line_no, arrived_at, line) AS decimal(28))) AS digest"
    )
    input_digests = feed_with_day.groupBy("object_key", "day").agg(digest)
    if warehouse.current(PROPAGATED_INPUT_TABLE) is None:
        empty_checkpoint = warehouse.draft(
            PROPAGATED_INPUT_TABLE, input_digests.limit(0)
        )
        warehouse.publish(
            *_draft_initial_load(warehouse, bookings, airports), empty_checkpoint
        )
    uploads = get_loadable_uploads(airport_feed)
    uploads = uploads.selectExpr(
        "string(date(uploaded_at)) AS day", "string(uploaded_at) AS time"
    )
    new_uploads = uploads.filter(
        col("time") > warehouse.progress(_AIRPORT_JOB_NAME, "")
    )
    latest_upload_by_day = dict(new_uploads.groupBy("day").agg(F.max("time")).collect())
    with temporary_tables(warehouse.spark):
        pending = materialize(
            input_digests.subtract(warehouse.read(PROPAGATED_INPUT_TABLE)), "pending"
        )
        join_key_sql = "xxhash64(object_key, day) AS part"
        lines = LookupTable(pending.selectExpr(join_key_sql)).join(
            feed_with_day.selectExpr("*", join_key_sql), "part", how="left_semi"
        )
        lines = materialize(
            lines, "feed", partition_by="day", options=ZSTD_WRITE_OPTIONS
        )
        for day in sorted(
            {
                *latest_upload_by_day,
                *(day for (day,) in pending.select("day").distinct().collect()),
            }
        ):
            upload_time, day_filter = latest_upload_by_day.get(day), col("day") == day
            airport_upload = (
                get_upload_entries(airport_feed, upload_time) if upload_time else None
            )
            with temporary_tables(warehouse.spark):
                drafts = _draft_daily_changes(
                    warehouse, day, lines.filter(day_filter), airport_upload
                )
            checkpoint = warehouse.draft_append(
                PROPAGATED_INPUT_TABLE, pending.filter(day_filter)
            )
            warehouse.publish(
                *drafts,
                checkpoint,
                progress={_AIRPORT_JOB_NAME: upload_time} if upload_time else None,
            )
    return warehouse.read(CHANGE_LOG_TABLE)
