"""Structured Streaming jobs. Each takes a warehouse and a stream of booking lines and returns the started query.

The jobs avoid watermarks, which would make results depend on arrival order. Instead, each job persists its state
in its own tables. A micro-batch either appends to them or rewrites only the affected date partitions, so no state
accumulates in executor memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.time_text import truncate_to_hour
from tripmart.models.enriched import CountryLookup
from tripmart.models.staging import (
    BOOKING_HEADER,
    SEGMENT_COLUMNS,
    explode_segments,
    segment_count,
)
from tripmart.operators.skew import LookupTable
from tripmart.plans.incremental_summary import draft_increment
from tripmart.plans.latest_versions import draft_versions
from tripmart.schemas import BOOKING_FIELDS
from tripmart.session import cached
from tripmart.sources.json_lines import (
    IS_BAD,
    IS_RECORD,
    parse_booking_records,
    parse_booking_lines,
)
from tripmart.storage.merge import draft_merge, select_affected_partitions
from tripmart.storage.warehouse import TableVersion, Warehouse
from tripmart.streaming.feed import start_job, with_line_numbers

ARRIVED_BOOKINGS_TABLE = "raw.arrived_bookings"
BAD_LINES_TABLE = "quarantine.arrived_bad_lines"
DISTINCT_BOOKINGS_TABLE = "raw.distinct_bookings"
ARRIVED_SEGMENTS_TABLE = "intermediate.arrived_segments"
HOURLY_BOOKINGS_TABLE = "marts.hourly_bookings"
UNCOUNTED_RECORDS_TABLE = "quarantine.uncounted_records"
FILE_CHECKS_TABLE = "reports.file_checks"

MAX_LATENESS_HOURS = 24

_LINE_KEY_COLUMNS = ("object_key", "line_no")
_ARRIVAL_DATE_COLUMN_NAME = "arrival_date"
_ARRIVAL_DATE_EXPR = f"date(arrived_at) AS {_ARRIVAL_DATE_COLUMN_NAME}"
_SALE_DATE_COLUMN_NAME = "sale_date"
_SALE_DATE_EXPR = f"date(TransactionDateUTC) AS {_SALE_DATE_COLUMN_NAME}"
_FILE_COUNT_COLUMNS = (
    "records",
    "bad_lines",
    "segments",
    "null_id_segments",
    "unlisted_origins",
)


def _sum_columns(column_names: Sequence[str]) -> list:
    return [expr(f"sum({name}) AS {name}") for name in column_names]


def ingest(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append incoming records to the raw table exactly once and quarantine malformed lines."""
    bad_line_text = expr(f"if({IS_BAD}, make_valid_utf8(line), NULL)")

    def process_batch(batch_df: DataFrame) -> list[TableVersion]:
        with cached(
            parse_booking_lines(with_line_numbers(batch_df)).withColumn(
                "line", bad_line_text
            )
        ) as parsed_df:
            return [
                warehouse.draft_append(
                    ARRIVED_BOOKINGS_TABLE,
                    parsed_df.filter(IS_RECORD).selectExpr(
                        *_LINE_KEY_COLUMNS, *BOOKING_FIELDS
                    ),
                ),
                warehouse.draft_append(
                    BAD_LINES_TABLE,
                    parsed_df.filter(IS_BAD).selectExpr(
                        *_LINE_KEY_COLUMNS, "arrived_at", "line"
                    ),
                ),
            ]

    return start_job(warehouse, "ingest", lines, process_batch, interval)


def deduplicate(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append records deduplicated by their raw text, regardless of how far apart the duplicates arrive.

    Duplicates share a sale date, so stored SHA-256 fingerprints are read only from the date partitions present in
    the batch. Of those, only the fingerprints that also occur in the batch are shuffled.
    """

    def process_batch(batch_df: DataFrame) -> list[TableVersion]:
        if warehouse.current(DISTINCT_BOOKINGS_TABLE) is None:
            return [
                warehouse.draft(
                    DISTINCT_BOOKINGS_TABLE,
                    batch_df.dropDuplicates(["fingerprint"]),
                    _SALE_DATE_COLUMN_NAME,
                )
            ]
        with cached(batch_df):
            existing_df = select_affected_partitions(
                warehouse.read(DISTINCT_BOOKINGS_TABLE),
                batch_df,
                _SALE_DATE_COLUMN_NAME,
            ).select("fingerprint")
            duplicates_df = LookupTable(batch_df.select("fingerprint")).join(
                existing_df, "fingerprint", how="left_semi"
            )
            new_records_df = batch_df.dropDuplicates(["fingerprint"]).join(
                duplicates_df, "fingerprint", "left_anti"
            )
            return [
                warehouse.draft_append(
                    DISTINCT_BOOKINGS_TABLE, new_records_df, _SALE_DATE_COLUMN_NAME
                )
            ]

    records_df = parse_booking_records(
        lines.selectExpr("unhex(sha2(line, 256)) AS fingerprint", "line")
    )
    return start_job(
        warehouse,
        "deduplicate",
        records_df.selectExpr("*", _SALE_DATE_EXPR),
        process_batch,
        interval,
    )


def keep_latest(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest record (by arrival order) and the record count for each booking ID.

    Read the result with :func:`tripmart.plans.latest_versions.latest_bookings`.
    """

    def process_batch(batch_df: DataFrame) -> list[TableVersion]:
        return [
            draft_versions(
                warehouse, parse_booking_records(with_line_numbers(batch_df))
            )
        ]

    return start_job(warehouse, "keep_latest", lines, process_batch, interval)


def enrich_segments(
    warehouse: Warehouse,
    lines: DataFrame,
    airports: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Explode incoming bookings into segments, enrich them with countries and journey type, and append them."""
    country_lookup = CountryLookup(airports)
    output_columns = (
        *_LINE_KEY_COLUMNS,
        "element_no",
        *SEGMENT_COLUMNS,
        "OriginCountry",
        "DestinationCountry",
        "JourneyType",
    )

    def process_batch(batch_df: DataFrame) -> list[TableVersion]:
        records_df = parse_booking_records(with_line_numbers(batch_df))
        segments_df = explode_segments(
            records_df, (*_LINE_KEY_COLUMNS, *BOOKING_HEADER), number_as="element_no"
        )
        return [
            warehouse.draft_append(
                ARRIVED_SEGMENTS_TABLE,
                country_lookup.add_journey(segments_df).selectExpr(*output_columns),
            )
        ]

    return start_job(warehouse, "enrich_segments", lines, process_batch, interval)


def _flag_uncountable_records(lines: DataFrame) -> DataFrame:
    """Parse records from ``lines``, setting ``reason`` and keeping the raw text for those that cannot be counted."""
    reason_expr = f"""CASE
        WHEN TransactionDateUTC IS NULL THEN 'no_time'
        WHEN arrived_at > TransactionDateUTC + INTERVAL {MAX_LATENESS_HOURS} HOURS THEN 'too_late'
    END"""
    return (
        parse_booking_lines(
            lines, ("TransactionDateUTC", "OriginAirportCode", "OneWayOrReturn")
        )
        .filter(IS_RECORD)
        .withColumn("reason", expr(reason_expr))
        .withColumn("line", expr("if(reason IS NULL, NULL, line)"))
    )


def count_hourly(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Count records by sale hour and origin airport, quarantining any that lack a timestamp or are over a day late."""

    def merge_counts(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        grouped = existing_df.unionByName(incoming_df).groupBy(
            "hour_start", "OriginAirportCode", _SALE_DATE_COLUMN_NAME
        )
        return grouped.agg(*_sum_columns(("records", "return_records")))

    def process_batch(batch_df: DataFrame) -> list[TableVersion]:
        with cached(
            _flag_uncountable_records(with_line_numbers(batch_df))
        ) as records_df:
            counts_df = records_df.filter("reason IS NULL").selectExpr(
                f"{truncate_to_hour('TransactionDateUTC')} AS hour_start",
                "OriginAirportCode",
                "1L AS records",
                "if(OneWayOrReturn = 'Return', 1L, 0L) AS return_records",
                _SALE_DATE_EXPR,
            )
            rejected_df = records_df.filter("reason IS NOT NULL").selectExpr(
                *_LINE_KEY_COLUMNS, "arrived_at", "line", "reason"
            )
            return [
                draft_merge(
                    warehouse,
                    HOURLY_BOOKINGS_TABLE,
                    counts_df,
                    _SALE_DATE_COLUMN_NAME,
                    merge_counts,
                ),
                warehouse.draft_append(UNCOUNTED_RECORDS_TABLE, rejected_df),
            ]

    return start_job(warehouse, "count_hourly", lines, process_batch, interval)


def check_files(
    warehouse: Warehouse,
    lines: DataFrame,
    airports: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a per-file data quality report. A file fails if it has malformed lines or segments with a null ID."""
    airport_lookup = LookupTable(
        airports.selectExpr("AirportCode", "true AS is_listed")
    )

    def merge_counts(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        grouped = (
            existing_df.drop("status").unionByName(incoming_df).groupBy("object_key")
        )
        totals_df = grouped.agg(
            *_sum_columns(_FILE_COUNT_COLUMNS),
            F.min(_ARRIVAL_DATE_COLUMN_NAME).alias(_ARRIVAL_DATE_COLUMN_NAME),
        )
        return totals_df.selectExpr(
            "*", "if(bad_lines > 0 OR null_id_segments > 0, 'fail', 'pass') AS status"
        )

    def process_batch(batch_df: DataFrame) -> list[TableVersion]:
        counts_df = airport_lookup.join(
            batch_df, "OriginAirportCode", ["is_listed"]
        ).selectExpr(
            "object_key",
            f"bigint({IS_RECORD}) AS records",
            f"bigint({IS_BAD}) AS bad_lines",
            "segments",
            "if(no_id, segments, 0) AS null_id_segments",
            f"bigint({IS_RECORD} AND is_listed IS NULL) AS unlisted_origins",
            _ARRIVAL_DATE_COLUMN_NAME,
        )
        return [
            draft_merge(
                warehouse,
                FILE_CHECKS_TABLE,
                counts_df,
                _ARRIVAL_DATE_COLUMN_NAME,
                merge_counts,
                moving_key="object_key",
            )
        ]

    parsed_df = parse_booking_lines(
        lines, ("UniqueId", "OriginAirportCode", "Segment")
    ).selectExpr(
        "object_key",
        "line_kind",
        "OriginAirportCode",
        "UniqueId IS NULL AS no_id",
        f"bigint({segment_count('Segment')}) AS segments",
        _ARRIVAL_DATE_EXPR,
    )
    return start_job(warehouse, "check_files", parsed_df, process_batch, interval)


def maintain_summary(
    warehouse: Warehouse,
    lines: DataFrame,
    airports: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish the exact country summary after each micro-batch, without dropping late data or double counting."""
    country_lookup = CountryLookup(airports)

    def process_batch(batch_df: DataFrame) -> list[TableVersion]:
        with cached(batch_df):
            return draft_increment(warehouse, batch_df, country_lookup)

    records_df = parse_booking_records(lines).selectExpr(*BOOKING_FIELDS)
    return start_job(warehouse, "maintain_summary", records_df, process_batch, interval)
