"""The loaders on real files. All contents are made up for the tests, and some are corrupted on purpose."""

import json
import os
from datetime import datetime

import pytest

from tests.support import (
    SOLD_AT,
    feed_rows,
    feed_table,
    record,
    rows_of,
    settings,
    write_file,
)
from tripmart.plans import load_json, load_sources
from tripmart.sources import bucket as bucket_module
from tripmart.sources import byte_ranges, uploads
from tripmart.sources.bucket import Bucket, BucketObject
from tripmart.storage.arrow_files import ArrowLocation, resolve_arrow_location

FARES = [
    {
        "id": 1,
        "price": {"net": {"eur": 1.5}},
        "tags": [1, None],
        "at": "2024-03-01T10:00:00+02:00",
        "open": True,
    },
    {
        "id": None,
        "price": {"net": {"eur": float("nan")}},
        "tags": None,
        "at": "2024-03-01 10:00:00.123999 UTC",
        "open": False,
    },
]
FARE_TYPE = (
    "struct<id:bigint,price_net_eur:double,tags:string,at:timestamp_ntz,open:tinyint>"
)
FARE_ROWS = {
    (1, 1.5, "[1,null]", datetime(2024, 3, 1, 8), 1): 1,
    (None, None, None, datetime(2024, 3, 1, 10, 0, 0, 123000), 0): 1,
}


def statuses_by_key(outcomes):
    return {outcome.object_key: outcome.status for outcome in outcomes}


def list_raw_tables(warehouse):
    return [
        name for name in warehouse.tables() if name != load_json.BUCKET_MANIFEST_TABLE
    ]


@pytest.mark.parametrize(
    "small_file_bytes", [bucket_module.SMALL_FILE_BYTES, 100], ids=["small", "large"]
)
def test_all_json_layouts_and_file_names_load_identical_tables(
    warehouse, tmp_path, monkeypatch, small_file_bytes
):
    monkeypatch.setattr(bucket_module, "SMALL_FILE_BYTES", small_file_bytes)
    monkeypatch.setattr(byte_ranges, "RANGE_BYTES", 50)
    root = tmp_path / "my bucket+[1]"
    write_file(root / "Lines.json", ["", FARES[0], " \r", FARES[1]])
    write_file(root / "a/b/array.json.json", json.dumps(FARES))
    write_file(root / "_in/in%20dented {é}+.json", json.dumps(FARES, indent=2))
    write_file(root / "_hidden.json", FARES)
    write_file(root / "parts.json/part-00000", FARES[:1])
    write_file(root / "parts.json/part-00001", FARES[1:])
    write_file(root / "parts.json/_SUCCESS", "")
    for ignored_name in ("notes.txt", "x.JSON", "y.json.tmp"):
        write_file(root / ignored_name, FARES)

    outcomes = load_json.load_bucket(warehouse, str(root))
    assert [
        (outcome.status, outcome.rows, outcome.converted) for outcome in outcomes
    ] == [("loaded", 2, ["at"])] * 5
    assert list_raw_tables(warehouse) == [
        "raw._hidden",
        "raw.array",
        "raw.in%20dented {é}+",
        "raw.lines",
        "raw.parts",
    ]
    for name in list_raw_tables(warehouse):
        loaded_df = warehouse.read(name)
        assert loaded_df.schema.simpleString() == FARE_TYPE
        assert rows_of(loaded_df) == FARE_ROWS


def test_unloadable_files_leave_existing_tables_unchanged(warehouse, tmp_path):
    unloadable_files = {
        "cut.json": ('{"a": 1}\n{"a": ', "failed"),
        "latin.json": (b'{"a": "caf\xe9"}', "failed"),
        "two.json": ('{\n"a": 1\n}\n{\n"a": 2\n}', "failed"),
        "scalars.json": ('[{"a": 1}, "{}"]', "failed"),
        "names.json": ('{"a_b": 1, "a": {"b": 2}}', "failed"),
        "nothing.json": ("", "skipped"),
        "no_records.json": ("[]", "skipped"),
        "no_fields.json": ("{}", "skipped"),
        "north/fees.json": ('{"a": 1}', "collision"),
        "south/Fees.json": ('{"a": 2}', "collision"),
    }
    old_version = warehouse.draft("raw.old", warehouse.spark.sql("SELECT 'old' AS a"))
    for name in ("cut", "no_records", "fees", "good"):
        warehouse.replace(f"raw.{name}", warehouse.read(old_version))
    for key, (content, _) in unloadable_files.items():
        write_file(tmp_path / "in" / key, content)
    write_file(tmp_path / "in/good.json", '{\n  "b": 1\n}')

    outcomes = load_json.load_bucket(warehouse, str(tmp_path / "in"))
    assert statuses_by_key(outcomes) == {
        key: status for key, (_, status) in unloadable_files.items()
    } | {"good.json": "loaded"}
    assert {
        name: rows_of(warehouse.read(name)) for name in list_raw_tables(warehouse)
    } == {
        **{f"raw.{name}": {("old",): 1} for name in ("cut", "no_records", "fees")},
        "raw.good": {(1,): 1},
    }
    assert (
        load_json.build_bucket_report(warehouse, str(tmp_path / "in"))
        .filter("row_count IS NOT NULL")
        .count()
        == 1
    )


@pytest.mark.parametrize("as_content", [list, json.dumps], ids=["lines", "array"])
def test_type_inference_samples_in_file_order_across_partitions(
    spark, warehouse, tmp_path, monkeypatch, as_content
):
    monkeypatch.setattr(bucket_module, "SMALL_FILE_BYTES", 100)
    monkeypatch.setattr(bucket_module, "HEAD_BYTES", 20_000)
    monkeypatch.setattr(byte_ranges, "RANGE_BYTES", 100_000)

    def make_record(n):
        late_value = None if n < 9000 else "2024-01-02" if n < 9081 else "later"
        return {
            "at80": "2024-01-02" if n < 80 or n >= 100 else "no",
            "at81": "2024-01-02" if n < 81 else "no",
            "late": late_value,
        }

    write_file(
        tmp_path / "in/big.json", as_content([make_record(n) for n in range(12_000)])
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "60000"}):
        (outcome,) = load_json.load_bucket(warehouse, str(tmp_path / "in"))
    assert (outcome.rows, outcome.converted) == (12_000, ["at81", "late"])
    assert len(warehouse.read("raw.big").inputFiles()) > 5


def split_array(spark, path, text):
    write_file(path, text)
    ranges = byte_ranges.split_into_ranges(
        path.name, resolve_arrow_location(f"file:{path}", {}), path.stat().st_size
    )
    elements_df = byte_ranges.read_array_elements(spark, ranges).coalesce(2)
    return [row.line for row in sorted(elements_df.collect())]


@pytest.mark.parametrize("range_bytes", [7, 23, 1000])
def test_json_array_splits_into_elements_regardless_of_range_boundaries(
    spark, tmp_path, monkeypatch, range_bytes
):
    monkeypatch.setattr(byte_ranges, "RANGE_BYTES", range_bytes)
    elements = [
        {"a": '"},{"', "b": [{}, [1, 2]]},
        {},
        {"]\\": "\\" * 9, "é": '\\"[' * 3},
        {"n": {"m": ","}},
    ]
    for indent in (None, 1):
        text = " " + json.dumps(elements, indent=indent, ensure_ascii=False) + "\n"
        assert [
            json.loads(line)
            for line in split_array(spark, tmp_path / f"{indent}.json", text)
        ] == elements


def test_malformed_json_array_fails_for_small_and_large_files(
    warehouse, tmp_path, monkeypatch
):
    element = '{"a": 1}'
    malformed = (
        "[#, #",
        "[#,, #]",
        "[#,]",
        "[, #]",
        "[# #]",
        "[#] x",
        "[#] [#]",
        "[#}",
        "[#]]",
        "[#, 2]",
        "[#, \xa0]",
    )
    for i, template in enumerate(malformed):
        write_file(tmp_path / f"in/{i}.json", template.replace("#", element))
    write_file(tmp_path / "in/none.json", "[ \n ] ")
    expected = {f"{i}.json": "failed" for i in range(len(malformed))} | {
        "none.json": "skipped"
    }
    assert (
        statuses_by_key(load_json.load_bucket(warehouse, str(tmp_path / "in")))
        == expected
    )

    monkeypatch.setattr(bucket_module, "SMALL_FILE_BYTES", 1)
    monkeypatch.setattr(byte_ranges, "RANGE_BYTES", 9)
    outcomes = load_json.load_bucket(warehouse, str(tmp_path / "in"), again=True)
    assert statuses_by_key(outcomes) == expected
    assert all(
        "JSON object" in outcome.reason
        for outcome in outcomes
        if outcome.status == "failed"
    )


def test_spark_file_listing_matches_recursive_walk(spark, tmp_path):
    names = [
        "a.json",
        "x y/100%+é.json",
        "_b.json",
        "_in/c.json",
        "_day=1/d.json",
        "day=2/e.json",
        "f.json/g.json",
    ]
    for name in [*names, "h.JSON", "i.json.tmp"]:
        write_file(tmp_path / "in [1]/full" / name, [{"name": name}])
        write_file(tmp_path / "in [1]/empty" / name, "")
    bucket = Bucket(spark, str(tmp_path / "in [1]"))
    spark_files, walked_files = (
        sorted((row.object_key, bytes(row.body)) for row in files_df.collect())
        for files_df in (bucket.all_files(), bucket.files(bucket.objects()))
    )
    assert spark_files == walked_files and len(spark_files) == 2 * len(names)
    listing_df = bucket.timed_listing().select(
        "object_key", "size_bytes", "uploaded_at_ms"
    )
    assert sorted(map(tuple, listing_df.collect())) == [
        tuple(*obj.files) for obj in bucket.objects()
    ]
    (tmp_path / "bare").mkdir()
    assert all(
        Bucket(spark, str(tmp_path / name)).all_files().isEmpty()
        for name in ("bare", "missing")
    )
    assert all(
        Bucket(spark, str(tmp_path / name)).listing().isEmpty()
        for name in ("bare", "missing")
    )


def test_loads_small_files_from_directory(spark, warehouse, tmp_path):
    write_file(tmp_path / "in/a/one.json", json.dumps(record("1"), indent=1))
    write_file(tmp_path / "in/a/_two.json", [record("2"), record("3")])
    write_file(tmp_path / "in/empty.json", "")
    write_file(tmp_path / "in/bad.json", "[")
    bucket = Bucket(spark, str(tmp_path / "in"))
    files_df = bucket.files(bucket.objects())
    loaded_df = load_sources.load_uploads(warehouse, files_df)
    assert set(
        rows_of(
            loaded_df.select(
                "object_key", "record_no", "UniqueId", "TransactionDateUTC"
            )
        )
    ) == {
        ("a/one.json", 1, "1", SOLD_AT),
        ("a/_two.json", 1, "2", SOLD_AT),
        ("a/_two.json", 2, "3", SOLD_AT),
    }
    assert set(rows_of(warehouse.read(load_sources.REJECTED_UPLOADS_TABLE))) == {
        ("empty.json", "empty"),
        ("bad.json", "invalid_json"),
    }
    assert uploads.list_sources(files_df).count() == 4


def test_malformed_line_rejects_entire_booking_file(warehouse, tmp_path):
    write_file(
        tmp_path / "in/1.json",
        [record("a"), "", record("a"), record("b", Channel="app")],
    )
    write_file(
        tmp_path / "in/day 2/2.json", [record("c"), json.dumps(record("d")) + ","]
    )
    write_file(tmp_path / "in/_3.json", [record("e")])
    write_file(
        tmp_path / "in/4.json",
        json.dumps(record("f")).encode() + b'\n{"UniqueId": "\xff"}',
    )
    for _ in range(2):
        result = load_sources.load_bookings(warehouse, str(tmp_path / "in"))
        bookings_df = warehouse.read(load_sources.RAW_BOOKINGS_TABLE)
        assert result.rows == 4 and rows_of(bookings_df.select("UniqueId")) == {
            ("a",): 2,
            ("b",): 1,
            ("e",): 1,
        }
        assert set(
            rows_of(result.rejected_files.select("object_key", "bad_lines"))
        ) == {
            ("day 2/2.json", 1),
            ("4.json", 1),
        }
    assert json.loads(bookings_df.first().Segment) == record("a")["Segment"]

    write_file(tmp_path / "later/1.json", ["42"])
    for folder in ("later", "missing"):
        assert load_sources.load_bookings(warehouse, str(tmp_path / folder)).rows == 0
        assert warehouse.read(load_sources.RAW_BOOKINGS_TABLE).count() == 4


def test_valid_airport_upload_overwrites_schema_and_rows(warehouse, tmp_path):
    folder = tmp_path / "airports"
    write_file(folder / "01.json", [{"AirportCode": "LHR", "Old": 1}])
    write_file(
        folder / "02.json",
        [{"AirportCode": " CDG", "Region": {"a": 1}, "Terminals": 3}, "", {}],
    )
    write_file(folder / "03.json", [{"AirportCode": "JFK"}, '{"AirportCode": "MA'])
    write_file(folder / "04.json", ["{}", " "])
    outcomes = load_sources.load_airports(warehouse, str(folder))
    assert outcomes == {
        "01.json": "loaded",
        "02.json": "loaded",
        "03.json": "failed",
        "04.json": "skipped",
    }
    airports_df = warehouse.read(load_sources.RAW_AIRPORTS_TABLE)
    assert airports_df.columns == ["AirportCode", "CountryName", "Region", "Terminals"]
    assert rows_of(airports_df) == {
        (" CDG", None, '{"a":1}', "3"): 1,
        (None, None, None, None): 1,
    }

    write_file(folder / "05.json", [{"AirportCode": "MAN"}])
    assert "01.json" not in load_sources.load_airports(warehouse, str(folder))
    assert rows_of(warehouse.read(load_sources.RAW_AIRPORTS_TABLE)) == {
        ("MAN", None, None): 1
    }


def test_airport_uploads_are_ordered_by_mtime_and_reported_once(warehouse, tmp_path):
    def upload_and_load(name, mtime, content):
        write_file(tmp_path / "in" / name, content)
        os.utime(tmp_path / "in" / name, (mtime, mtime))
        outcomes = load_sources.load_airports(warehouse, str(tmp_path / "in"))
        return (
            outcomes,
            warehouse.read(load_sources.RAW_AIRPORTS_TABLE).first().AirportCode,
        )

    assert upload_and_load("9.json", 100, [{"AirportCode": "LHR"}]) == (
        {"9.json": "loaded"},
        "LHR",
    )
    assert upload_and_load("10.json", 200, ['{"AirportCode": 1.50}']) == (
        {"10.json": "loaded"},
        "1.50",
    )
    assert upload_and_load("99.json", 150, [{"AirportCode": "OLD"}]) == (
        {"99.json": "skipped"},
        "1.50",
    )
    assert upload_and_load("nan.json", 250, ['{"AirportCode": NaN}']) == (
        {"nan.json": "failed"},
        "1.50",
    )
    assert upload_and_load("9.json", 300, [{"AirportCode": "JFK"}]) == (
        {"9.json": "loaded"},
        "JFK",
    )
    assert warehouse.read(load_sources.AIRPORT_UPLOADS_TABLE).count() == 5


@pytest.mark.parametrize(
    "size", [10, bucket_module.SMALL_FILE_BYTES + 10], ids=["small", "large"]
)
def test_load_status_is_independent_of_file_size(warehouse, tmp_path, size):
    padding = "x" * size
    files = {
        "object.json": (f'{{"a": "{padding}",\n "b": 1}}', "loaded"),
        "long_line.json": (f'{{"a": "{padding}"}}\n{{"b": 1}}', "loaded"),
        "indented.json": (" " * size + '[{"a": 1}, {"b": 1}]', "loaded"),
        "marked.json": (f'\ufeff{{"a": 1}}\n{{"a": "{padding}"}}', "failed"),
    }
    for name, (content, _) in files.items():
        write_file(tmp_path / "in" / name, content)
    outcomes = load_json.load_bucket(warehouse, str(tmp_path / "in"))
    assert statuses_by_key(outcomes) == {
        name: status for name, (_, status) in files.items()
    }


def test_directory_is_single_object_only_with_success_marker(spark, tmp_path):
    names = [
        "dump.json/part-a.json",
        "dump.json/part-b.json",
        "_in/deep/x.json",
        "a/b/.y.json",
        "_a=b/c/z.json",
    ]
    for name in (
        *names,
        "out.json/part-0.json",
        "out.json/part-1",
        "_in/out.json/part-0",
        "a/notes.txt",
    ):
        write_file(tmp_path / name, [{"name": name}])
    for marker in ("out.json/_SUCCESS", "_in/out.json/_SUCCESS"):
        write_file(tmp_path / marker, "")
    bucket = Bucket(spark, str(tmp_path))
    expected = {(name,): 1 for name in (*names, "_in/out.json")} | {("out.json",): 2}
    assert {(obj.key,): len(obj.files) for obj in bucket.objects()} == expected
    assert (
        sorted(
            map(BucketObject.of, bucket.listing().collect()), key=lambda obj: obj.key
        )
        == bucket.objects()
    )
    assert (
        rows_of(bucket.all_lines().filter("line != ''").select("object_key"))
        == expected
    )


def test_files_with_colliding_names_load_into_separate_tables(spark, warehouse):
    rows = feed_rows("a/x.json", SOLD_AT, [{"a": 1}]) + feed_rows(
        "b/X.json", SOLD_AT, [{"b": 2}, {"b": 3}]
    )
    outcomes = load_json.load_line_files(warehouse, feed_table(spark, rows))
    assert all("another file" in outcome.reason for outcome in outcomes)
    assert sorted(warehouse.read(name).count() for name in warehouse.tables()) == [1, 2]


def test_storage_error_is_not_reported_as_invalid_content(
    warehouse, tmp_path, monkeypatch
):
    def raise_storage_error(*_, **kwargs):
        raise OSError("The store does not answer.")

    write_file(tmp_path / "in/a.json", [{"a": 1}])
    monkeypatch.setattr(Bucket, "records", raise_storage_error)
    assert statuses_by_key(load_json.load_bucket(warehouse, str(tmp_path / "in"))) == {
        "a.json": "error"
    }


def test_hadoop_paths_and_config_resolve_to_arrow_locations():
    # The credentials and hosts are dummy values.
    hadoop_conf = {
        "fs.s3a.access.key": "general",
        "fs.s3a.bucket.landing.access.key": "own",
        "fs.s3a.endpoint": "http://store.invalid",
        "fs.azure.account.key.acme.blob.core.windows.net": "azure",
        "fs.viewfs.mounttable.store.link./in": "file:///data/in",
    }
    s3_options = {"access_key": "own", "endpoint_override": "http://store.invalid"}
    assert resolve_arrow_location(
        "s3a://landing/a b/_x.json", hadoop_conf
    ) == ArrowLocation("S3FileSystem", s3_options, "landing/a b/_x.json")
    assert resolve_arrow_location(
        "wasbs://files@acme.blob.core.windows.net/x.json", hadoop_conf
    ) == ArrowLocation(
        "AzureFileSystem",
        {"account_name": "acme", "account_key": "azure"},
        "files/x.json",
    )
    assert (
        resolve_arrow_location("viewfs://store/in/a b.json", hadoop_conf).path
        == "file:///data/in/a%20b.json"
    )
    assert resolve_arrow_location(
        "hdfs://namenode:8020/x.json", hadoop_conf
    ) == ArrowLocation(None, {}, "hdfs://namenode:8020/x.json")
