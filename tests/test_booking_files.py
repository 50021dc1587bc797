"""Tests for incremental booking sync: parity with a full load and the I/O cost of changes. All data is synthetic."""

import os

import pytest

from tests.support import (
    AIRPORTS,
    record,
    rows_of,
    stop_before_publishing,
    measure_action,
    write_file,
)
from tripmart import cli
from tripmart.models.views import SUMMARY_TABLE
from tripmart.plans import load_sources, manifest
from tripmart.plans.booking_files import (
    LANDED_BOOKINGS,
    booking_file_report,
    sync_bookings,
)
from tripmart.schemas import AIRPORT_FIELDS, BOOKING_FIELDS
from tripmart.storage.merge import compact
from tripmart.streaming.reloads import follow_landing

DAY_SECONDS = 24 * 60 * 60


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "landing" / "bookings"


def upload(path, day, content):
    write_file(path, content)
    os.utime(path, (day * DAY_SECONDS, day * DAY_SECONDS))


def ids(warehouse):
    return sorted(row.UniqueId for row in warehouse.read(LANDED_BOOKINGS).collect())


def test_incremental_sync_matches_full_load_after_each_change_type(warehouse, folder):
    def sync_and_verify():
        outcomes = sync_bookings(warehouse, str(folder))
        load_sources.load_bookings(warehouse, str(folder))
        synced_df = warehouse.read(LANDED_BOOKINGS).select(*BOOKING_FIELDS)
        assert rows_of(synced_df) == rows_of(
            warehouse.read(load_sources.RAW_BOOKINGS_TABLE)
        )
        return outcomes

    assert sync_and_verify() == {}
    upload(folder / "a b%.json", 1, [record("a"), record("a"), "", record(None)])
    upload(folder / "late/_b.json", 1, [record("b")])
    upload(folder / "cut.json", 2, [record("c"), "{"])
    upload(folder / "empty.json", 2, "")
    upload(folder / "d.json", 2, [record("d")])
    assert sync_and_verify() == {"loaded": 3, "failed": 1, "skipped": 1}

    upload(folder / "late/_b.json", 3, [record("B")])
    upload(folder / "cut.json", 2, [record("c")])
    upload(folder / "d.json", 3, [record("d"), "42"])
    (folder / "empty.json").unlink()
    assert sync_and_verify() == {"loaded": 2, "failed": 1, "removed": 1}
    assert set(rows_of(booking_file_report(warehouse))) == {
        ("a b%.json", "loaded", 3, None),
        ("late/_b.json", "loaded", 1, None),
        ("cut.json", "loaded", 1, None),
        ("d.json", "failed", None, "bad lines: 1"),
    }

    (folder / "a b%.json").unlink()
    upload(folder / "cut.json", 4, "")
    assert sync_and_verify() == {"removed": 1, "skipped": 1} and ids(warehouse) == ["B"]
    assert sync_bookings(warehouse, str(folder)) == {}


def test_empty_source_retains_previous_rows_until_new_records_arrive(warehouse, folder):
    upload(folder / "a.json", 1, [record("a")])
    sync_bookings(warehouse, str(folder))
    (folder / "a.json").unlink()
    assert sync_bookings(warehouse, str(folder)) == {"removed": 1} and ids(
        warehouse
    ) == ["a"]
    upload(folder / "b.json", 2, [record("b")])
    assert sync_bookings(warehouse, str(folder)) == {"loaded": 1} and ids(
        warehouse
    ) == ["b"]


def test_new_file_reads_no_existing_rows_and_corrected_file_reads_only_its_day(
    spark, warehouse, folder, tmp_path
):
    def measure_sync():
        return measure_action(
            spark, tmp_path, lambda: sync_bookings(warehouse, str(folder))
        )

    for file_no in range(20):
        upload(
            folder / f"{file_no}.json",
            1 + file_no // 2,
            [record(f"{file_no}-{line_no}") for line_no in range(500)],
        )
    sync_bookings(warehouse, str(folder))
    upload(folder / "new.json", 10, [record("new")])
    append_metrics = measure_sync()
    previous_version = warehouse.current(LANDED_BOOKINGS)
    assert append_metrics.rows_read < 100 and append_metrics.rows_written < 10

    upload(folder / "7.json", 11, [record("corrected")])
    correction_metrics = measure_sync()
    assert (
        correction_metrics.rows_read < 1100
        and 500 < correction_metrics.rows_written < 510
    )
    assert (
        len(
            set(previous_version.folders)
            - set(warehouse.current(LANDED_BOOKINGS).folders)
        )
        == 1
    )
    assert warehouse.read(LANDED_BOOKINGS).count() == 19 * 500 + 2


def test_crash_between_batches_and_compaction_cause_no_data_loss_or_duplicates(
    warehouse, folder, monkeypatch
):
    monkeypatch.setattr(manifest, "UPLOADS_PER_BATCH", 1)
    for name in "ab":
        upload(folder / f"{name}.json", 1, [record(name)])
    with stop_before_publishing(monkeypatch, after=1):
        sync_bookings(warehouse, str(folder))
    assert ids(warehouse) == ["a"] and sync_bookings(warehouse, str(folder)) == {
        "loaded": 1
    }
    compact(warehouse, LANDED_BOOKINGS)
    upload(folder / "a.json", 2, [record("A")])
    with stop_before_publishing(monkeypatch):
        sync_bookings(warehouse, str(folder))
    assert ids(warehouse) == ["a", "b"]
    assert sync_bookings(warehouse, str(folder)) == {"loaded": 1} and ids(
        warehouse
    ) == ["A", "b"]


def test_models_are_published_after_file_failing_quality_check_is_corrected(
    warehouse, folder
):
    def run_stream_once():
        follow_landing(warehouse, str(folder.parent), models=True).awaitTermination()
        return warehouse.current(SUMMARY_TABLE)

    upload(
        folder.parent / "airports/list.json",
        1,
        [dict(zip(AIRPORT_FIELDS, airport)) for airport in AIRPORTS],
    )
    upload(folder / "a.json", 1, [record("a", "LHR-MAN")])
    upload(folder / "b.json", 1, [record(None)])
    assert run_stream_once() is None
    upload(folder / "b.json", 2, [record("b")])
    summary_version = run_stream_once()
    assert rows_of(warehouse.read(summary_version)) == {
        ("United Kingdom", 2, 1, 1, 1.0): 1
    }

    upload(folder / "cut.json", 3, "{")
    command = [
        "follow-landing",
        str(folder.parent),
        "--warehouse",
        warehouse.root,
        "--database",
        warehouse.database,
    ]
    assert (
        cli.main([*command, "--models"]) == 1
        and warehouse.current(SUMMARY_TABLE) == summary_version
    )
