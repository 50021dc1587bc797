"""Hourly load and build, with a run log and a snapshot of the summary as of each run.

A run occurs at the end of every hour in which data arrived, and covers all data received up to then. A backfill does
not repeat the load for each run. Files and uploads are validated once, and cumulative sums of their counts determine
each run's status. Each segment, departure and booking is then tagged with the first run that includes it, so all
summaries that share an airport snapshot can also be computed as cumulative sums.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from tripmart.functions.time_text import truncate_to_hour
from tripmart.models.descriptions import described
from tripmart.models.enriched import CountryLookup
from tripmart.models.staging import (
    BOOKING_HEADER,
    SEGMENT_COLUMNS,
    explode_segments,
    segment_count,
)
from tripmart.models.summary import summarize_totals
from tripmart.models.views import SUMMARY_TABLE
from tripmart.operators.skew import LookupTable
from tripmart.plans.refresh import SUMMARY_SCHEMA
from tripmart.session import materialize, temporary_tables
from tripmart.sources.airport_feed import get_upload_entries, validate_uploads
from tripmart.sources.json_lines import IS_BAD, IS_RECORD, parse_booking_lines
from tripmart.storage.warehouse import Warehouse

RUN_LOG_TABLE = "reports.run_log"
REJECTED_BY_RUN_TABLE = "reports.rejected_files_by_run"
SUMMARY_BY_RUN_TABLE = "marts.summary_by_run"

# Runs in a batch are published atomically. The batch size also caps the distinct run timestamps in one id's counts.
MAX_RUNS_PER_BATCH = 168

_JOB_NAME = "run_history"


def _end_of_hour(time: str) -> str:
    return f"timestampadd(HOUR, 1, {truncate_to_hour(time)})"


def _at(time: str) -> str:
    return f"TIMESTAMP_NTZ '{time}'"


def _validate_booking_files(lines: DataFrame) -> DataFrame:
    """Return each booking file's first run, ``is_rejected`` flag, and record and null-id counts."""
    return lines.groupBy("object_key").agg(
        expr(f"{_end_of_hour('max(arrived_at)')} AS run_at"),
        expr(f"bool_or({IS_BAD}) AS is_rejected"),
        expr(f"count_if({IS_RECORD}) AS records"),
        expr(f"sum(if(UniqueId IS NULL, {segment_count('Segment')}, 0)) AS null_ids"),
    )


def _compute_run_statuses(files: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return each run's raw row counts, check failures and status. The windows process only one row per hour."""
    booking_stats = files.groupBy("run_at").agg(
        expr("count_if(is_rejected) AS rejected_files"),
        expr("sum(if(is_rejected, 0, records)) AS booking_rows"),
        expr("sum(if(is_rejected, 0, null_ids)) AS null_ids"),
    )
    upload_stats = uploads.groupBy(
        expr(f"{_end_of_hour('uploaded_at')} AS run_at")
    ).agg(
        expr("max(struct(uploaded_at, status)) AS newest"),
        expr(
            "max(if(status = 'loaded', struct(uploaded_at, records, null_codes, repeated_codes), NULL)) AS list"
        ),
    )
    cumulative_stats = booking_stats.join(upload_stats, "run_at", "full").selectExpr(
        "run_at",
        *(
            f"coalesce(sum({name}) OVER (ORDER BY run_at), 0) AS {name}"
            for name in booking_stats.columns[1:]
        ),
        *(
            f"max({name}) OVER (ORDER BY run_at) AS {name}"
            for name in upload_stats.columns[1:]
        ),
    )
    status = """CASE
        WHEN newest.status = 'failed' THEN 'load_failed'
        WHEN booking_rows = 0 OR list IS NULL THEN 'no_data'
        WHEN null_ids + list.null_codes + list.repeated_codes > 0 THEN 'check_failed'
        ELSE 'published'
    END"""
    return cumulative_stats.selectExpr(
        *booking_stats.columns,
        "list.uploaded_at AS airports_uploaded_at",
        "coalesce(list.records, 0) AS airport_rows",
        "coalesce(list.null_codes, 0) AS null_codes",
        "coalesce(list.repeated_codes, 0) AS repeated_codes",
        f"{status} AS status",
    )


def _find_missing_runs(runs: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return the ``runs`` missing from the log, each with the latest published run (logged or new) at or before it."""
    new_runs = runs.join(run_log, "run_at", "left_anti").selectExpr(
        "*", "true AS is_new"
    )
    published_at_expr = "max(if(status = 'published', run_at, NULL)) OVER (ORDER BY run_at) AS published_at"
    all_runs = new_runs.unionByName(
        run_log.drop("published_at"), allowMissingColumns=True
    )
    return all_runs.selectExpr("*", published_at_expr).filter("is_new").drop("is_new")


def _count_segments_by_run(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Count distinct ``segments`` by id, first-seen run (``since``) and the airport columns used by the summary."""
    accepted_files = LookupTable(
        files.filter("NOT is_rejected").select("object_key", "run_at")
    )
    segments = explode_segments(
        accepted_files.join(lines, "object_key", ["run_at"], "inner"),
        (*BOOKING_HEADER, "run_at"),
    )
    first_seen = segments.groupBy(*SEGMENT_COLUMNS).agg(expr("min(run_at) AS since"))
    airport_columns = (
        "OriginAirportCode",
        "DestinationAirportCode",
        "DepartureAirportCode",
    )
    return first_seen.groupBy("UniqueId", *airport_columns, "since").agg(
        expr("count(*) AS segments")
    )


def _compute_run_summaries(
    segment_counts: DataFrame, countries: CountryLookup, run_times: Sequence[str]
) -> DataFrame:
    """Compute the summary as of each of ``run_times``. These runs passed the checks, so they include no null ids.

    Each id contributes its row count times its distinct departure count to the numerator of the average. Equivalently,
    each (row, departure) pair contributes one, starting from the first run that includes both.
    """
    visible = segment_counts.filter(f"since <= {_at(run_times[-1])}").withColumn(
        "since", expr(f"greatest(since, {_at(run_times[0])})")
    )
    by_journey = countries.add_journey(visible).groupBy(
        "UniqueId", "OriginCountry", "JourneyType", "since"
    )
    row_counts = materialize(by_journey.agg(expr("sum(segments) AS segments")), "rows")
    departures = visible.groupBy("UniqueId", "DepartureAirportCode").agg(
        expr("min(since) AS left_since")
    )
    pairs = row_counts.join(
        departures.groupBy("UniqueId", "left_since").count(), "UniqueId"
    )
    bookings = row_counts.groupBy("UniqueId", "OriginCountry").agg(
        expr("min(since) AS bookings"),
        expr("min(if(JourneyType = 'Domestic', since, NULL)) AS domestic"),
        expr("min(if(JourneyType = 'International', since, NULL)) AS international"),
    )
    measures = [*bookings.columns[2:], "segment_rows", "sum_over_rows"]
    deltas = (
        bookings.unpivot("OriginCountry", bookings.columns[2:], "measure", "since")
        .selectExpr("*", "1L AS gain")
        .union(
            row_counts.selectExpr(
                "OriginCountry", "'segment_rows'", "since", "segments"
            )
        )
        .union(
            pairs.selectExpr(
                "OriginCountry",
                "'sum_over_rows'",
                "greatest(since, left_since)",
                "segments * count",
            )
        )
        .groupBy("OriginCountry", "since")
        .agg(
            *(
                expr(f"sum(if(measure = '{name}', gain, 0)) AS {name}")
                for name in measures
            )
        )
    )
    deltas_by_run = deltas.selectExpr(
        "*", f"explode(array({', '.join(map(_at, run_times))})) AS run_at"
    ).filter("run_at >= since")
    totals = deltas_by_run.groupBy("run_at", "OriginCountry").agg(
        *(expr(f"sum({name}) AS {name}") for name in measures)
    )
    return summarize_totals(totals, also_by=["run_at"])


def _iter_run_batches(missing_runs: DataFrame) -> Iterator[list[Row]]:
    """Yield batches of consecutive runs that share an airport snapshot.

    Collecting the runs is safe because their number depends on the time range, not on data volume.
    """
    runs = missing_runs.selectExpr(
        "string(run_at) AS time", "string(airports_uploaded_at) AS upload", "status"
    ).collect()
    for _, group in groupby(
        sorted(runs, key=lambda run: run.time), key=lambda run: run.upload
    ):
        group = list(group)
        yield from (
            group[start : start + MAX_RUNS_PER_BATCH]
            for start in range(0, len(group), MAX_RUNS_PER_BATCH)
        )


def backfill_runs(
    warehouse: Warehouse,
    booking_feed: DataFrame,
    airport_feed: DataFrame,
    until: str | None = None,
) -> None:
    """Backfill the runs missing from the log, up to the UTC time ``until``, from line tables of all data received.

    A run is 'load_failed' if the latest airport upload is malformed, 'no_data' if a raw table would be empty, and
    'check_failed' if a key check fails. Otherwise it is 'published': its summary is stored under its run time and
    becomes the current summary unless a later run has published. Booking files with a bad line are rejected and
    recorded. Logged runs are never reprocessed, so pass the current time as ``until`` if files are still arriving.
    """
    with temporary_tables(warehouse.spark):
        lines = materialize(parse_booking_lines(booking_feed).drop("line"), "feed")
        files = materialize(_validate_booking_files(lines), "files")
        runs = _compute_run_statuses(files, validate_uploads(airport_feed)).filter(
            f"run_at <= {_at(until)}" if until else "true"
        )
        rejected_files = files.filter("is_rejected").select("run_at", "object_key")
        if warehouse.current(RUN_LOG_TABLE) is None:
            empty_summaries = warehouse.spark.createDataFrame(
                [], f"run_at timestamp_ntz, {SUMMARY_SCHEMA}"
            )
            run_log_template = runs.selectExpr("*", "run_at AS published_at")
            tables = {
                RUN_LOG_TABLE: run_log_template,
                SUMMARY_BY_RUN_TABLE: empty_summaries,
            }
            warehouse.publish(
                *(warehouse.draft(name, df.limit(0)) for name, df in tables.items())
            )
        missing_runs, segment_counts = (
            materialize(
                _find_missing_runs(runs, warehouse.read(RUN_LOG_TABLE)), "runs"
            ),
            None,
        )
        for batch in _iter_run_batches(missing_runs):
            in_batch = f"run_at IN ({', '.join(_at(run.time) for run in batch)})"
            logs = {RUN_LOG_TABLE: missing_runs, REJECTED_BY_RUN_TABLE: rejected_files}
            drafts = [
                warehouse.draft_append(name, df.filter(in_batch))
                for name, df in logs.items()
            ]
            watermark = warehouse.progress(_JOB_NAME, "")
            if published_times := [
                run.time for run in batch if run.status == "published"
            ]:
                segment_counts = (
                    materialize(_count_segments_by_run(lines, files), "segments")
                    if segment_counts is None
                    else segment_counts
                )
                summaries = _compute_run_summaries(
                    segment_counts,
                    CountryLookup(get_upload_entries(airport_feed, batch[0].upload)),
                    published_times,
                )
                summaries_draft = warehouse.draft(SUMMARY_BY_RUN_TABLE, summaries)
                drafts.append(warehouse.added_to_current(summaries_draft))
                if published_times[-1] > watermark:
                    watermark = published_times[-1]
                    latest_summary = (
                        warehouse.read(summaries_draft)
                        .filter(f"run_at = {_at(watermark)}")
                        .drop("run_at")
                    )
                    drafts.append(
                        warehouse.draft(SUMMARY_TABLE, described(latest_summary))
                    )
            warehouse.publish(*drafts, progress={_JOB_NAME: watermark})


def read_run_history(warehouse: Warehouse) -> DataFrame:
    """Return each logged run joined to the summary that was current after it, or to nulls if there was none."""
    summaries = warehouse.read(SUMMARY_BY_RUN_TABLE).withColumnRenamed(
        "run_at", "published_at"
    )
    history = warehouse.read(RUN_LOG_TABLE).join(summaries, "published_at", "left")
    return history.select("run_at", "status", *summaries.columns)
