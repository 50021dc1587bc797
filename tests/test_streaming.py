"""Tests that streaming jobs match the batch result regardless of batching, input order, failures and replays."""

import os
import random
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from tests import hostile_tables
from tests.support import (
    Stopped,
    assert_matches_sql,
    connect_duckdb,
    record,
    rows_of,
    settings,
    write_file,
)
from tripmart import cli, expected_sql
from tripmart.models.views import SUMMARY_TABLE
from tripmart.plans.latest_versions import BOOKING_VERSIONS_TABLE, latest_bookings
from tripmart.sources.tables import read_table
from tripmart.storage.warehouse import Warehouse
from tripmart.streaming import jobs
from tripmart.streaming.feed import stream_landing_folder, stream_line_table

JOBS = {
    "stream_ingest": (jobs.ingest, False, jobs.ARRIVED_BOOKINGS_TABLE),
    "stream_dedup_bookings": (jobs.deduplicate, False, jobs.DISTINCT_BOOKINGS_TABLE),
    "stream_latest_booking": (jobs.keep_latest, False, BOOKING_VERSIONS_TABLE),
    "stream_hourly_bookings": (jobs.count_hourly, False, jobs.HOURLY_BOOKINGS_TABLE),
    "stream_enriched_segments": (
        jobs.enrich_segments,
        True,
        jobs.ARRIVED_SEGMENTS_TABLE,
    ),
    "stream_check_counts": (jobs.check_files, True, jobs.FILE_CHECKS_TABLE),
    "stream_mart_summary": (jobs.maintain_summary, True, SUMMARY_TABLE),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return hostile_tables.write(tmp_path_factory.mktemp("hostile"))


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_failure_before_or_after_publish(
    spark, warehouse, folder, tmp_path, monkeypatch, name
):
    job, needs_airports, output_table = JOBS[name]
    static_dfs = [read_table(spark, str(folder), "airports")] if needs_airports else []
    feed = pq.read_table(folder / "booking_feed.parquet")
    shuffled_indices = random.Random(3).sample(range(len(feed)), len(feed))
    input_dir = tmp_path / "feed"
    input_dir.mkdir()

    def run_job():
        restarted_warehouse = Warehouse(spark, warehouse.root, warehouse.database)
        job(
            restarted_warehouse, stream_line_table(spark, str(input_dir)), *static_dfs
        ).awaitTermination()

    def run_with_failure(after_publish):
        original_publish = Warehouse.publish

        def failing_publish(self, *drafts, **options):
            if after_publish:
                original_publish(self, *drafts, **options)
            raise Stopped

        with monkeypatch.context() as patch, pytest.raises(Exception, match="Stopped"):
            patch.setattr(Warehouse, "publish", failing_publish)
            run_job()

    pq.write_table(feed.take(shuffled_indices[:200]), input_dir / "1.parquet")
    run_with_failure(after_publish=True)
    pq.write_table(feed.take(shuffled_indices[200:]), input_dir / "2.parquet")
    run_with_failure(after_publish=False)
    run_job()
    final_version = warehouse.current(output_table)
    run_job()
    assert warehouse.current(output_table) == final_version

    connection = connect_duckdb(folder)
    sql = expected_sql.statement(name)
    actual_df = (
        latest_bookings(warehouse)
        if output_table == BOOKING_VERSIONS_TABLE
        else warehouse.read(output_table)
    )
    assert_matches_sql(actual_df.select(connection.sql(sql).columns), connection, sql)


def test_streams_json_files_from_landing_folder(warehouse, tmp_path):
    def write_landing_file(key, lines):
        write_file(tmp_path / "in" / key, lines)
        arrival_time = datetime(2024, 3, 2, 9, tzinfo=timezone.utc).timestamp()
        os.utime(tmp_path / "in" / key, (arrival_time, arrival_time))

    def run_job(job):
        return cli.main(
            [
                "stream",
                job,
                str(tmp_path / "in"),
                "--warehouse",
                warehouse.root,
                "--database",
                warehouse.database,
            ]
        )

    write_landing_file(
        "day 1/a.json",
        [
            record("a"),
            "",
            "not json",
            record("old", TransactionDateUTC="2024-03-01 08:59:59"),
        ],
    )
    run_job("ingest")
    write_landing_file("b.json", [record("b", TransactionDateUTC="soon")])
    write_landing_file("b.json.tmp", [record("unfinished")])
    run_job("ingest")
    assert set(
        rows_of(
            warehouse.read(jobs.ARRIVED_BOOKINGS_TABLE).select(
                "object_key", "line_no", "UniqueId"
            )
        )
    ) == {
        ("day 1/a.json", 1, "a"),
        ("day 1/a.json", 4, "old"),
        ("b.json", 1, "b"),
    }
    assert rows_of(warehouse.read(jobs.BAD_LINES_TABLE)) == {
        ("day 1/a.json", 3, datetime(2024, 3, 2, 9), "not json"): 1
    }

    run_job("hourly")
    assert rows_of(warehouse.read(jobs.HOURLY_BOOKINGS_TABLE).drop("sale_date")) == {
        (datetime(2024, 3, 1, 10), "LHR", 1, 0): 1,
    }
    assert rows_of(warehouse.read(jobs.UNCOUNTED_RECORDS_TABLE).select("reason")) == {
        ("too_late",): 1,
        ("no_time",): 1,
    }


def test_preserves_line_numbers_across_file_splits(spark, warehouse, tmp_path):
    line_counts = {"large.json": 300, "small.json": 2, "tiny.json": 1}
    for key, count in line_counts.items():
        write_file(
            tmp_path / "in" / key,
            [record(f"{key} {line_no}") for line_no in range(1, count + 1)],
        )
    write_file(tmp_path / "in/windows.json", b"\r\ncaf\xe9\r\n")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "20000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        jobs.ingest(
            warehouse, stream_landing_folder(spark, str(tmp_path / "in"))
        ).awaitTermination()
    ingested_df = warehouse.read(jobs.ARRIVED_BOOKINGS_TABLE)
    assert len(ingested_df.inputFiles()) > 3
    assert rows_of(ingested_df.select("object_key", "line_no", "UniqueId")) == {
        (key, line_no, f"{key} {line_no}"): 1
        for key, count in line_counts.items()
        for line_no in range(1, count + 1)
    }
    assert rows_of(warehouse.read(jobs.BAD_LINES_TABLE).drop("arrived_at")) == {
        ("windows.json", 2, "caf\ufffd"): 1
    }
