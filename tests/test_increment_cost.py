"""A small batch reads and moves about as much on ten times the history. All bookings are made up for the tests."""

from datetime import datetime, timedelta
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    AIRPORTS,
    AIRPORTS_SCHEMA,
    BOOKINGS_SCHEMA,
    booking,
    feed_rows,
    feed_table,
    record,
    rows_of,
    table,
    measure_action,
)
from tripmart.models.versions import get_latest_by_arrival
from tripmart.plans import incremental_summary, latest_versions, upsert
from tripmart.sources.json_lines import parse_booking_records
from tripmart.storage import layout
from tripmart.storage.merge import compact
from tripmart.storage.warehouse import Warehouse
from tripmart.streaming import jobs
from tripmart.streaming.feed import stream_line_table

HISTORY_SIZE = 300
ARRIVED_AT = datetime(2024, 4, 1)


@pytest.fixture(autouse=True)
def small_buckets(monkeypatch):
    monkeypatch.setattr(layout, "BUCKET_ROWS", 40)


def assert_reads_bounded(small_metrics, large_metrics):
    assert (
        0 < large_metrics.bytes_read <= 1.5 * small_metrics.bytes_read
        and 0 < large_metrics.rows_read < 2 * HISTORY_SIZE
    )


def make_small_batch(index):
    """Return one new, one updated and one duplicate booking record."""
    return [
        record(f"new {index}"),
        record(f"old {index}", "CDG-JFK"),
        record(f"old {index + 10}"),
    ]


@pytest.mark.parametrize(
    "job", [jobs.deduplicate, jobs.keep_latest, jobs.maintain_summary]
)
def test_micro_batch_cost_is_bounded_with_10x_same_day_bookings(
    spark, warehouse, tmp_path, job
):
    static_dfs = (
        [table(spark, AIRPORTS, AIRPORTS_SCHEMA)]
        if job is jobs.maintain_summary
        else []
    )
    feed_dir = tmp_path / "feed"
    empty_table = feed_table(spark, []).toArrow()
    feed_dir.mkdir()

    def ingest_batch(key, records):
        rows = [
            dict(zip(empty_table.column_names, row))
            for row in feed_rows(key, ARRIVED_AT, records)
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, empty_table.schema), feed_dir / f"{key}.parquet"
        )
        job(
            warehouse, stream_line_table(spark, str(feed_dir)), *static_dfs
        ).awaitTermination()

    metrics = []
    for step, indices in enumerate(
        (range(HISTORY_SIZE), range(HISTORY_SIZE, 10 * HISTORY_SIZE))
    ):
        ingest_batch(f"{step}-history", [record(f"old {i}") for i in indices])
        metrics.append(
            measure_action(
                spark,
                tmp_path,
                lambda: ingest_batch(f"{step}-small", make_small_batch(step)),
            )
        )
    assert 0 < metrics[1].rows_moved <= 1.5 * metrics[0].rows_moved < HISTORY_SIZE
    if job is jobs.maintain_summary:
        assert_reads_bounded(*metrics)


@pytest.mark.parametrize("months", [1, 10])
def test_upsert_cost_is_bounded_with_10x_history(spark, warehouse, tmp_path, months):
    feed_df = feed_table(spark, feed_rows("f.json", ARRIVED_AT, make_small_batch(0)))
    metrics = []
    for size in (HISTORY_SIZE, 10 * HISTORY_SIZE):
        history = [
            booking(
                f"old {i}",
                TransactionDateUTC=datetime(2023, 1 + i // HISTORY_SIZE % months, 1),
            )
            for i in range(size)
        ]
        upsert.store_bookings(warehouse, table(spark, history, BOOKINGS_SCHEMA))
        metrics.append(
            measure_action(
                spark, tmp_path, lambda: upsert.upsert_bookings(warehouse, feed_df)
            )
        )
    assert 0 < metrics[1].rows_moved <= 1.5 * metrics[0].rows_moved < HISTORY_SIZE
    assert metrics[1].rows_shuffled < layout.BUCKET_ROWS
    assert_reads_bounded(*metrics)


def test_incremental_summary_cost_is_bounded_with_10x_history_and_hot_key(
    spark, tmp_path
):
    airports = table(spark, AIRPORTS, AIRPORTS_SCHEMA)
    metrics = []
    feed_df = feed_table(
        spark,
        feed_rows(
            "f.json", ARRIVED_AT, [*make_small_batch(1), record(None, "CDG-JFK")]
        ),
    )
    for size in (HISTORY_SIZE // 4, 10 * HISTORY_SIZE // 4):
        sales = (
            (f"old {n}" if n % 3 else None, ARRIVED_AT - timedelta(hours=n))
            for n in range(size)
        )
        history = [
            booking(unique_id, "MAN-LHR-JFK-LHR-MAN", TransactionDateUTC=ts)
            for unique_id, ts in sales
        ]
        warehouse = Warehouse.scratch(spark, "cost")
        history = table(spark, history, BOOKINGS_SCHEMA)
        refresh = partial(
            incremental_summary.refresh_incrementally,
            warehouse,
            history,
            airports=airports,
        )
        refresh(feed_df.limit(0))
        metrics.append(measure_action(spark, tmp_path, lambda: refresh(feed_df)))
    assert 0 < metrics[1].rows_moved <= 1.5 * metrics[0].rows_moved < HISTORY_SIZE
    assert_reads_bounded(*metrics)


def test_initial_summary_shuffles_bookings_once_without_shuffling_segments(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "BUCKET_ROWS", 1000)
    airports = table(spark, AIRPORTS, AIRPORTS_SCHEMA)
    feed_df = feed_table(spark, [])
    history = table(
        spark,
        [booking(str(i), "MAN-LHR-JFK-LHR-MAN") for i in range(2000)],
        BOOKINGS_SCHEMA,
    )
    refresh = partial(
        incremental_summary.refresh_incrementally, warehouse, history, feed_df, airports
    )
    assert measure_action(spark, tmp_path, refresh).rows_shuffled < 1.2 * 2000
    assert rows_of(refresh()) == {("United Kingdom", 2000, 0, 2000, 3.0): 1}


def test_latest_versions_are_correct_before_and_after_compaction(spark, warehouse):
    def ingest_and_verify(day, records):
        ingested_rows.extend(
            rows := feed_rows(f"{day}.json", datetime(2024, 4, day), records)
        )
        warehouse.publish(
            latest_versions.draft_versions(
                warehouse, parse_booking_records(feed_table(spark, rows))
            )
        )
        expected_df = get_latest_by_arrival(
            parse_booking_records(feed_table(spark, ingested_rows))
        )
        assert rows_of(latest_versions.latest_bookings(warehouse)) == rows_of(
            expected_df
        )
        return warehouse.read(latest_versions.BOOKING_VERSIONS_TABLE).count()

    ingested_rows = []
    assert ingest_and_verify(2, [record(str(i)) for i in range(20)]) == 20
    assert (
        ingest_and_verify(
            3,
            [record("0", "CDG-JFK"), record("0", "MAN-JFK"), record(None), record("")],
        )
        == 21
    )
    compact(warehouse, latest_versions.BOOKING_VERSIONS_TABLE)
    assert ingest_and_verify(1, [record("0", "JFK-CDG"), record("1", "JFK-CDG")]) == 23
    assert ingest_and_verify(4, [record("0"), record("2"), record("new")]) == 21
