"""What the bucket jobs remember, and what they do when files come again. All records are made up for the tests."""

import json
import os
import time

import pytest

from tests import by_hand
from tests.support import record, rows_of, settings, stop_before_publishing, write_file
from tripmart import cli
from tripmart.models.views import SUMMARY_TABLE
from tripmart.plans import load_json, load_sources, manifest
from tripmart.sources import bucket as bucket_module
from tripmart.sources import byte_ranges
from tripmart.sources.bucket import Bucket
from tripmart.storage.files import Folder
from tripmart.storage.warehouse import Warehouse
from tripmart.streaming import reloads


@pytest.fixture
def root(tmp_path):
    return tmp_path / "in"


def upload(path, mtime, content):
    write_file(path, content)
    os.utime(path, (mtime, mtime))


def statuses_by_key(outcomes):
    return {outcome.object_key: outcome.status for outcome in outcomes}


def test_file_is_reloaded_only_when_outcome_may_have_changed(warehouse, root):
    def load():
        return statuses_by_key(load_json.load_bucket(warehouse, str(root)))

    upload(root / "a/fees.json", 100, [{"fee": 1}])
    upload(root / "cut.json", 100, "{")
    upload(root / "empty.json", 100, "")
    assert load() == {
        "a/fees.json": "loaded",
        "cut.json": "failed",
        "empty.json": "skipped",
    }
    assert load() == {}
    upload(root / "a/fees.json", 200, [{"fee": 2}])
    upload(root / "cut.json", 100, '{"whole": true}')
    assert load() == {"a/fees.json": "loaded", "cut.json": "loaded"}

    upload(root / "b/fees.json", 300, [{"fee": 3}])
    assert load() == {"a/fees.json": "collision", "b/fees.json": "collision"}
    for remove_from, restore_in, expected_fee in (("a", None, 3), ("b", "a", 2)):
        (root / remove_from / "fees.json").rename(root / remove_from / "fees.old")
        if restore_in:
            (root / restore_in / "fees.old").rename(root / restore_in / "fees.json")
        assert list(load().values()) == ["loaded"] and rows_of(
            warehouse.read("raw.fees")
        ) == {(expected_fee,): 1}
    assert set(rows_of(load_json.build_bucket_report(warehouse, str(root)))) == {
        ("a/fees.json", "fees", "loaded", 1, 1, 0),
        ("cut.json", "cut", "loaded", 1, 1, 0),
        ("empty.json", "empty", "skipped", None, None, None),
    }


def test_regular_files_load_without_directory_walk_and_resume_after_interruption(
    warehouse, root, monkeypatch
):
    monkeypatch.delattr(Folder, "walk")
    monkeypatch.setattr(manifest, "UPLOADS_PER_BATCH", 2)
    monkeypatch.setattr(manifest, "MAX_FOLDERS", 1)
    for n in (8, 9, 10):
        upload(root / f"{n}.json", 100, [{"AirportCode": n}])
    with stop_before_publishing(monkeypatch, after=1):
        load_json.load_bucket(warehouse, str(root))
    assert len(load_json.load_bucket(warehouse, str(root))) == 1
    assert set(
        rows_of(warehouse.read(load_json.BUCKET_MANIFEST_TABLE).select("entry_no"))
    ) == {(1,), (2,), (3,)}
    assert list(load_sources.load_airports(warehouse, str(root))) == [
        "8.json",
        "9.json",
        "10.json",
    ]
    assert load_sources.load_airports(warehouse, str(root)) == {}
    assert warehouse.read(load_sources.RAW_AIRPORTS_TABLE).first().AirportCode == "10"


def test_unreadable_file_does_not_block_others_and_is_retried(
    warehouse, root, monkeypatch
):
    def flaky_records(self, objects, numbered):
        if any(obj.key == "b.json" for obj in objects):
            raise OSError("The store does not answer.")
        return original_records(self, objects, numbered)

    original_records = Bucket.records
    for name in "abc":
        upload(root / f"{name}.json", 100, [{"a": 1}])
    with monkeypatch.context() as patch:
        patch.setattr(Bucket, "records", flaky_records)
        assert list(
            statuses_by_key(load_json.load_bucket(warehouse, str(root))).values()
        ) == ["loaded", "error", "loaded"]
    assert statuses_by_key(load_json.load_bucket(warehouse, str(root))) == {
        "b.json": "loaded"
    }


def test_streaming_load_matches_batch_load_before_and_after_reupload(
    spark, warehouse, root
):
    warehouse_args = ["--warehouse", warehouse.root, "--database", warehouse.database]
    upload(
        root / "lounges.json",
        100,
        json.dumps({"name": "North", "opens": "2024-01-02 06:00:00 UTC"}, indent=1),
    )
    versions = []
    for mtime, fares in (
        (100, [{"fare": 1, "old": True}]),
        (200, [{"fare": "n/a", "tax": {"eur": 1.5}}, {}]),
    ):
        upload(root / "fares.json", mtime, fares)
        assert cli.main(["follow-bucket", str(root), *warehouse_args]) == 0
        batch_warehouse = Warehouse.scratch(spark, "batch")
        for outcome in load_json.load_bucket(batch_warehouse, str(root)):
            streamed_df = warehouse.read(outcome.table.name).drop("_record_no")
            batch_df = batch_warehouse.read(outcome.table)
            assert streamed_df.dtypes == batch_df.dtypes and rows_of(
                streamed_df
            ) == rows_of(batch_df)
        versions.append(warehouse.current("raw.lounges"))
    assert versions[0] == versions[1]


def test_rejected_uploads_leave_tables_unchanged_regardless_of_trigger_timing(
    spark, warehouse, root, monkeypatch
):
    uploads = [
        ("a/fees.json", [{"fee": 1}], "loaded"),
        ("rates.json", [{"rate": [1, "2"]}], "loaded"),
        ("b/Fees.json", "", "collision"),
        ("rates.json", "[{", "failed"),
        ("a/fees.json", [{"fee": 2}], "collision"),
        ("rates.json", "[]", "skipped"),
    ]
    single_batch_warehouse = Warehouse.scratch(spark, "once")
    for mtime, (key, content, status) in enumerate(uploads, start=1):
        upload(root / key, mtime, content)
        if mtime == 2:
            with stop_before_publishing(monkeypatch):
                reloads.load_new_uploads(warehouse, str(root))
        if mtime == 3:
            reloads.load_new_uploads(single_batch_warehouse, str(root))
        assert statuses_by_key(reloads.load_new_uploads(warehouse, str(root))) == {
            key: status
        }
    expected = by_hand.records_to_cells(
        [(("fees", 1), {"fee": 1})]
    ) + by_hand.records_to_cells([(("rates", 1), {"rate": [1, "2"]})])
    for target_warehouse in (
        Warehouse(spark, warehouse.root, warehouse.database),
        single_batch_warehouse,
    ):
        assert (
            by_hand.collect_cells(reloads.unpivot_followed_tables(target_warehouse))
            == expected
        )
    manifest_df = warehouse.read(reloads.UPLOAD_MANIFEST_TABLE).select(
        "uploaded_at_ms", "object_key", "status"
    )
    assert sorted(rows_of(manifest_df)) == [
        (1000 * n, key, status) for n, (key, _, status) in enumerate(uploads, start=1)
    ]


def test_record_numbers_are_sequential_across_partitions(
    spark, warehouse, root, monkeypatch
):
    monkeypatch.setattr(bucket_module, "SMALL_FILE_BYTES", 100)
    monkeypatch.setattr(byte_ranges, "RANGE_BYTES", 2000)
    records = [{"n": n} for n in range(1, 501)]
    lines_with_blanks = [
        line for rec in records for line in ([rec, " "] if rec["n"] % 7 == 0 else [rec])
    ]
    for name, content in (
        ("lines", lines_with_blanks),
        ("_hidden", lines_with_blanks),
        ("array", json.dumps(records)),
    ):
        write_file(root / f"{name}.json", content)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        outcomes = reloads.load_new_uploads(warehouse, str(root))
    assert [rows_of(warehouse.read(outcome.table)) for outcome in outcomes] == [
        {(n, n): 1 for n in range(1, 501)}
    ] * 3


def test_models_stay_in_sync_with_uploads_across_restarts(warehouse, root):
    upload(
        root / "locations.json",
        1,
        [{"AirportCode": "LHR", "CountryName": "UK", "Region": "Europe"}],
    )
    upload(root / "transactions.json", 1, [record("a"), record("b")])
    reloads.load_new_uploads(warehouse, str(root))
    versions = []
    for mtime in (2, 3):
        reloads.follow_bucket(warehouse, str(root), models=True).awaitTermination()
        versions.append(warehouse.current(SUMMARY_TABLE))
        upload(root / "transactions.json", mtime, "cut off")
    assert versions[0] == versions[1] and rows_of(warehouse.read(SUMMARY_TABLE)) == {
        ("UK", 2, 0, 2, 1.0): 1
    }


def test_running_stream_reloads_overwritten_file(warehouse, root):
    query = reloads.follow_bucket(warehouse, str(root), "200 milliseconds")
    deadline = time.monotonic() + 120
    try:
        for row_count in (1, 2):
            upload(root / "fees.tmp", row_count, [{"fee": 1}] * row_count)
            (root / "fees.tmp").replace(root / "fees.json")
            while (
                not (version := warehouse.current("raw.fees"))
                or version.statistics.rows != row_count
            ):
                assert query.isActive and time.monotonic() < deadline
                time.sleep(0.1)
    finally:
        query.stop()
