"""The hourly runs and their log. All bookings and airports are made up for the tests."""

from datetime import datetime

from tests.support import (
    AIRPORTS,
    airport_feed_table,
    feed_rows,
    feed_table,
    record,
    rows_of,
    stop_before_publishing,
)
from tripmart import cli
from tripmart.models.views import SUMMARY_TABLE
from tripmart.plans import run_history


def at(hour, minute=0):
    return datetime(2024, 4, 1, hour, minute)


FEED_LINES = [
    *feed_rows("0.json", at(0, 59), [record("a", "LHR-MAN")]),
    *feed_rows(
        "slow.json", at(0, 10), [record("a", "LHR-MAN"), record("a", "CDG-JFK")]
    ),
    *feed_rows("slow.json", at(2), [""], first_line=3),
    *feed_rows("3.json", at(3), [record("b")]),
    *feed_rows("cut.json", at(4), [record(None), "{"]),
    *feed_rows("7.json", at(7), [record(None)]),
]
AIRPORT_UPLOADS = {
    at(1): AIRPORTS,
    at(3): ["cut off"],
    at(4): [" "],
    at(5): AIRPORTS * 2,
    at(6): AIRPORTS[:2],
}

UK = "United Kingdom"
SECOND_SUMMARY = [(UK, 1, 1, 0, 2.0), ("France", 1, 0, 1, 2.0)]
THIRD_SUMMARY = [(UK, 2, 1, 1, 1.5), ("France", 1, 0, 1, 2.0)]
FINAL_SUMMARY = [(UK, 2, 1, 1, 1.5), (None, 1, 0, 1, 2.0)]
EXPECTED_RUNS = [
    (at(1), "no_data", None, [(None,) * 5]),
    (at(2), "published", at(2), [(UK, 1, 1, 0, 1.0)]),
    (at(3), "published", at(3), SECOND_SUMMARY),
    (at(4), "load_failed", at(3), SECOND_SUMMARY),
    (at(5), "published", at(5), THIRD_SUMMARY),
    (at(6), "check_failed", at(5), THIRD_SUMMARY),
    (at(7), "published", at(7), FINAL_SUMMARY),
    (at(8), "check_failed", at(7), FINAL_SUMMARY),
]
EXPECTED_HISTORY = {(*run, *row): 1 for *run, rows in EXPECTED_RUNS for row in rows}


def test_backfill_records_each_run_once_across_partial_and_interrupted_jobs(
    spark, warehouse, monkeypatch
):
    feeds = feed_table(spark, FEED_LINES), airport_feed_table(spark, AIRPORT_UPLOADS)
    run_history.backfill_runs(warehouse, *feeds, until=str(at(2, 59)))
    assert rows_of(warehouse.read(SUMMARY_TABLE)) == {(UK, 1, 1, 0, 1.0): 1}
    with stop_before_publishing(monkeypatch, after=1):
        run_history.backfill_runs(warehouse, *feeds)
    assert set(rows_of(warehouse.read(SUMMARY_TABLE))) == set(THIRD_SUMMARY)
    run_history.backfill_runs(warehouse, *feeds)
    assert rows_of(run_history.read_run_history(warehouse)) == EXPECTED_HISTORY

    backdated_feed = feed_table(
        spark, FEED_LINES + feed_rows("late.json", at(1), [record("z")])
    )
    run_history.backfill_runs(warehouse, backdated_feed, feeds[1])
    assert rows_of(run_history.read_run_history(warehouse)) == EXPECTED_HISTORY


def test_run_log_records_failure_reasons(spark, warehouse, tmp_path):
    feed_table(spark, FEED_LINES).write.parquet(str(tmp_path / "booking_feed.parquet"))
    airport_feed_table(spark, AIRPORT_UPLOADS).write.parquet(
        str(tmp_path / "airport_feed.parquet")
    )
    warehouse_args = ["--warehouse", warehouse.root, "--database", warehouse.database]
    assert cli.main(["hourly-runs", str(tmp_path), *warehouse_args]) == 1
    assert rows_of(run_history.read_run_history(warehouse)) == EXPECTED_HISTORY
    assert set(rows_of(spark.table(warehouse.catalog_name(SUMMARY_TABLE)))) == set(
        FINAL_SUMMARY
    )
    failed_runs = warehouse.read(run_history.RUN_LOG_TABLE).filter(
        "status = 'check_failed'"
    )
    count_columns = (
        "rejected_files",
        "booking_rows",
        "airport_rows",
        "null_ids",
        "null_codes",
        "repeated_codes",
    )
    assert set(rows_of(failed_runs.select("run_at", *count_columns))) == {
        (at(6), 1, 4, 8, 0, 0, 4),
        (at(8), 1, 5, 2, 1, 0, 0),
    }
    assert rows_of(warehouse.read(run_history.REJECTED_BY_RUN_TABLE)) == {
        (at(5), "cut.json"): 1
    }
