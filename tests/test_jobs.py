"""Test the model build and incremental jobs: published output, recovery after interruption and idempotent reruns."""

import json
from datetime import date, datetime, timedelta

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
    stop_before_publishing,
    table,
    write_file,
)
from tripmart import cli
from tripmart.models.descriptions import COLUMN_DESCRIPTIONS
from tripmart.models.enriched import CountryLookup, enrich, segments_with_countries
from tripmart.models.summary import summarize
from tripmart.models.views import ENRICHED_TABLE, SUMMARY_TABLE
from tripmart.operators import skew
from tripmart.plans import incremental_summary, month_partitions, refresh, upsert
from tripmart.plans.latest_versions import draft_versions
from tripmart.plans.load_sources import RAW_BOOKINGS_TABLE, RAW_UPLOADED_BOOKINGS_TABLE
from tripmart.reporting.catalog import CATALOG_TABLE
from tripmart.reporting.publish import DASHBOARDS_TABLE
from tripmart.schemas import AIRPORT_FIELDS, BOOKING_FIELDS, MissingColumnsError
from tripmart.sources.json_lines import parse_booking_records
from tripmart.storage import layout

JANUARY = datetime(2024, 1, 15)
HISTORICAL_BOOKINGS = [
    booking("a", "LHR-MAN", TransactionDateUTC=JANUARY),
    booking("b", "LHR-JFK-LHR"),
    booking("c", TransactionDateUTC=None),
]


@pytest.fixture
def airports(spark):
    return table(spark, AIRPORTS, AIRPORTS_SCHEMA)


@pytest.fixture
def history(spark):
    return table(spark, HISTORICAL_BOOKINGS, BOOKINGS_SCHEMA)


def published(warehouse):
    return [warehouse.current(name) for name in (ENRICHED_TABLE, SUMMARY_TABLE)]


def test_models_are_published_atomically_only_if_all_checks_pass(
    spark, warehouse, history, airports, monkeypatch
):
    def run_refresh(bookings_df):
        bookings_df.createOrReplaceTempView("test_bookings")
        airports.createOrReplaceTempView("test_airports")
        return [
            tuple(row)
            for row in refresh.refresh_marts(
                warehouse, "test_bookings", "test_airports"
            ).collect()
        ]

    assert run_refresh(history) == [
        ("stg_locations", "staging", "passed", 0, 4),
        ("stg_transactions", "staging", "passed", 0, 4),
        ("int_transactions_enriched", "intermediate", "published", None, 4),
        ("mart_transactions_summary", "marts", "published", None, 1),
    ]
    summary_df = spark.table(f"{warehouse.database}_marts.mart_transactions_summary")
    assert (
        rows_of(summary_df) == {("United Kingdom", 3, 1, 2, 1.5): 1}
        and spark.table("stg_transactions").count() == 4
    )

    versions_before = published(warehouse)
    report = run_refresh(
        history.union(table(spark, [booking(None, "LHR-JFK-LHR")], BOOKINGS_SCHEMA))
    )
    assert [row[2:] for row in report[1:]] == [
        ("failed", 2, 6),
        ("skipped", None, None),
        ("skipped", None, None),
    ]
    with pytest.raises(MissingColumnsError):
        run_refresh(history.drop("Segment"))
    assert (
        warehouse.read(refresh.CHECK_RESULTS_TABLE).filter("status = 'fail'").count()
        == 1
    )
    with stop_before_publishing(monkeypatch, after=1):
        run_refresh(history.limit(1))
    assert published(warehouse) == versions_before


def test_quarantine_stores_invalid_rows_with_failed_check(spark, warehouse, history):
    bookings_df = history.union(table(spark, [booking(None)], BOOKINGS_SCHEMA))
    airports_df = table(
        spark, [*AIRPORTS, AIRPORTS[1], (None, "Nowhere", None)], AIRPORTS_SCHEMA
    )
    assert rows_of(
        refresh.refresh_with_quarantine(warehouse, bookings_df, airports_df)
    ) == {
        ("United Kingdom", 3, 0, 3, 1.5): 1,
    }
    quarantined_df = warehouse.read(refresh.QUARANTINED_AIRPORTS_TABLE).select(
        "AirportCode", "failed_check"
    )
    assert rows_of(quarantined_df) == {("MAN", "unique"): 2, (None, "not_null"): 1}
    assert rows_of(
        warehouse.read(refresh.QUARANTINED_SEGMENTS_TABLE).select(
            "UniqueId", "failed_check"
        )
    ) == {
        (None, "not_null"): 1,
    }


def test_cli_builds_summary_from_landing_files(warehouse, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    warehouse_args = ["--warehouse", warehouse.root, "--database", warehouse.database]
    write_file(
        landing_dir / "airports/1.json",
        [dict(zip(AIRPORT_FIELDS, airport)) for airport in AIRPORTS],
    )
    write_file(
        landing_dir / "bookings/1.json",
        [record("a", "LHR-MAN"), record("a", "LHR-MAN"), record(None, Segment=[])],
    )
    write_file(landing_dir / "bookings/2.json", [record(None), "cut off"])
    assert cli.main(["landing-to-mart", str(landing_dir), *warehouse_args]) == 0
    assert rows_of(warehouse.read(SUMMARY_TABLE)) == {
        ("United Kingdom", 1, 1, 0, 1.0): 1
    }
    assert cli.main(["refresh", *warehouse_args]) == 0
    assert (
        cli.main(
            [
                "sql",
                "SELECT max(Itinerary) || '!' FROM int_transactions_enriched",
                *warehouse_args,
            ]
        )
        == 0
    )
    assert "LHR-MAN!" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "sql",
                f"DESCRIBE {warehouse.catalog_name(SUMMARY_TABLE)}",
                *warehouse_args,
            ]
        )
        == 0
    )
    assert COLUMN_DESCRIPTIONS["TransactionCount"] in capsys.readouterr().out
    assert cli.main(["report", *warehouse_args]) == 0
    assert warehouse.read(CATALOG_TABLE).count() == 7 + 3 + 15 + 5
    assert set(rows_of(warehouse.read(DASHBOARDS_TABLE).select("model"))) == {
        (ENRICHED_TABLE,),
        (SUMMARY_TABLE,),
    }

    versions_before = published(warehouse)
    write_file(landing_dir / "bookings/3.json", [record(None)])
    assert refresh.landing_to_mart(warehouse, str(landing_dir)).isEmpty()
    assert cli.main(["refresh", *warehouse_args]) == 1
    assert (
        published(warehouse) == versions_before
        and warehouse.read(RAW_BOOKINGS_TABLE).count() == 4
    )


def test_cli_loads_uploads_upserts_and_compacts(spark, warehouse, history, tmp_path):
    warehouse_args = ["--warehouse", warehouse.root, "--database", warehouse.database]
    write_file(tmp_path / "uploads/1.json", [record("a"), record("b")])
    write_file(tmp_path / "uploads/2.json", "[]")
    assert cli.main(["load-uploads", str(tmp_path / "uploads"), *warehouse_args]) == 0
    write_file(tmp_path / "uploads/3.json", "[")
    assert cli.main(["load-uploads", str(tmp_path / "uploads"), *warehouse_args]) == 1
    assert warehouse.read(RAW_UPLOADED_BOOKINGS_TABLE).count() == 2

    warehouse.replace(RAW_BOOKINGS_TABLE, history)
    feed_table(
        spark, feed_rows("f.json", JANUARY, [record("a"), record("new")])
    ).write.parquet(str(tmp_path / "feed"))
    assert cli.main(["upsert", str(tmp_path / "feed"), *warehouse_args]) == 0
    assert cli.main(["compact", RAW_BOOKINGS_TABLE, *warehouse_args]) == 0
    assert rows_of(warehouse.read(RAW_BOOKINGS_TABLE).select("UniqueId")) == {
        ("a",): 1,
        ("b",): 1,
        ("c",): 1,
        ("new",): 1,
    }


def test_cli_sql_returns_only_latest_booking_version(spark, warehouse, capsys):
    for day, records in enumerate(
        ([record(str(i)) for i in range(20)], [record("0", "CDG-JFK")]), 1
    ):
        feed_df = feed_table(
            spark, feed_rows(f"{day}.json", datetime(2024, 4, day), records)
        )
        warehouse.publish(draft_versions(warehouse, parse_booking_records(feed_df)))
    statement = "SELECT concat(count(*), ' of ', max(Itinerary)) FROM latest_bookings WHERE UniqueId = '0'"
    assert (
        cli.main(
            [
                "sql",
                statement,
                "--warehouse",
                warehouse.root,
                "--database",
                warehouse.database,
            ]
        )
        == 0
    )
    assert "1 of CDG-JFK" in capsys.readouterr().out


def test_upsert_updates_bookings_and_rewrites_only_affected_buckets(
    spark, warehouse, history, monkeypatch
):
    warehouse.replace(RAW_BOOKINGS_TABLE, history.union(history))
    lines = [
        record("a", "CDG-JFK"),
        record("a", "MAN-JFK"),
        record("new"),
        record(""),
        "oops",
    ]
    feed_df = feed_table(spark, feed_rows("f.json", datetime(2024, 4, 1), lines))
    upsert.store_bookings(warehouse, warehouse.read(RAW_BOOKINGS_TABLE))
    version_before = warehouse.current(RAW_BOOKINGS_TABLE)
    with stop_before_publishing(monkeypatch):
        upsert.upsert_bookings(warehouse, feed_df)
    assert warehouse.current(RAW_BOOKINGS_TABLE) == version_before

    merged_df = upsert.upsert_bookings(warehouse, feed_df)
    assert rows_of(merged_df.select("UniqueId", "Itinerary", "action")) == {
        ("a", "MAN-JFK", "updated"): 1,
        ("new", "LHR-JFK", "inserted"): 1,
        ("b", "LHR-JFK-LHR", "kept"): 2,
        ("c", "LHR-JFK", "kept"): 2,
    }
    assert (
        len(
            set(version_before.folders)
            - set(warehouse.current(RAW_BOOKINGS_TABLE).folders)
        )
        == 1
    )
    assert rows_of(
        warehouse.read(upsert.UNMERGED_LINES_TABLE).select("line_no", "reason")
    ) == {
        (4, "no_id"): 1,
        (5, "bad_line"): 1,
    }
    assert rows_of(
        upsert.upsert_bookings(warehouse, feed_df).drop("action")
    ) == rows_of(merged_df.drop("action"))


def test_out_of_order_upsert_does_not_overwrite_newer_records(
    spark, warehouse, history
):
    upsert.store_bookings(warehouse, history)
    for day, records in (
        (2, [record("a", "MAN-JFK")]),
        (1, [record("a", "CDG-JFK"), record("b", "CDG-JFK")]),
    ):
        feed_df = feed_table(
            spark, feed_rows("f.json", datetime(2024, 4, day), records)
        )
        merged_df = upsert.upsert_bookings(warehouse, feed_df)
    assert set(rows_of(merged_df.select("UniqueId", "Itinerary", "action"))) == {
        ("a", "MAN-JFK", "kept"),
        ("b", "CDG-JFK", "updated"),
        ("c", "LHR-JFK", "kept"),
    }


def test_late_bookings_rewrite_only_affected_partitions_idempotently(
    spark, warehouse, history, monkeypatch
):
    month_partitions.store_segments(warehouse, history)
    folders_before = set(
        warehouse.current(month_partitions.SEGMENTS_BY_MONTH_TABLE).folders
    )
    lines = feed_rows(
        "f.json",
        datetime(2024, 4, 1),
        [record("x"), record("x"), record("y", TransactionDateUTC="2024-04-02")],
    )
    with stop_before_publishing(monkeypatch):
        month_partitions.add_late_bookings(warehouse, feed_table(spark, lines))
    month_partitions.add_late_bookings(warehouse, feed_table(spark, lines[:1]))

    assert set(
        rows_of(month_partitions.add_late_bookings(warehouse, feed_table(spark, lines)))
    ) == {
        (date(2024, 1, 1), 1, 1, False),
        (date(2024, 3, 1), 3, 4, True),
        (date(2024, 4, 1), 0, 1, True),
        (None, 1, 1, False),
    }
    assert (
        len(
            folders_before
            & set(warehouse.current(month_partitions.SEGMENTS_BY_MONTH_TABLE).folders)
        )
        == 2
    )
    rerun_report_df = month_partitions.add_late_bookings(
        warehouse, feed_table(spark, lines)
    )
    assert rerun_report_df.filter("rewritten OR rows_before != rows_after").isEmpty()


def test_incremental_refresh_matches_full_rebuild_after_interruption(
    spark, warehouse, history, airports, monkeypatch
):
    day1_rows = feed_rows(
        "1.json",
        datetime(2024, 4, 1),
        [record("b", "LHR-JFK-LHR"), record("a", "CDG-JFK-MAN"), record(None)],
    )
    day2_rows = feed_rows(
        "2.json",
        datetime(2024, 4, 2),
        [record(None, "JFK-CDG"), record("a", "CDG-JFK-MAN"), "bad"],
    )
    feed_df = feed_table(spark, day1_rows + day2_rows)
    incremental_summary.refresh_incrementally(
        warehouse, history, feed_table(spark, day1_rows[:2]), airports
    )
    with stop_before_publishing(monkeypatch, after=1):
        incremental_summary.refresh_incrementally(warehouse, history, feed_df, airports)
    summary_df = incremental_summary.refresh_incrementally(
        warehouse, history, feed_df, airports
    )

    rebuilt_df = enrich(
        history.union(parse_booking_records(feed_df).select(*BOOKING_FIELDS)), airports
    )
    assert rows_of(summary_df) == rows_of(summarize(rebuilt_df))
    assert rows_of(incremental_summary.read_enriched_model(warehouse)) == rows_of(
        rebuilt_df
    )
    version_before = warehouse.current(SUMMARY_TABLE)
    incremental_summary.refresh_incrementally(warehouse, history, feed_df, airports)
    assert warehouse.current(SUMMARY_TABLE) == version_before


def test_incremental_refresh_is_exact_with_hot_keys_and_rebucketing(
    spark, warehouse, airports, monkeypatch
):
    def make_bookings(indices):
        itineraries = ("LHR-MAN", "CDG-JFK", "MAN-LHR-JFK", "JFK-LHR")
        sales = (
            (
                [None, "hot", str(n % 900)][n % 3],
                itineraries[n // 700],
                JANUARY + timedelta(hours=n),
            )
            for n in indices
        )
        return table(
            spark,
            [booking(*sale, TransactionDateUTC=ts) for *sale, ts in sales],
            BOOKINGS_SCHEMA,
        )

    monkeypatch.setattr(skew, "HOT_KEY_MIN_ROWS", 50)
    monkeypatch.setattr(layout, "BUCKET_ROWS", 150)
    country_lookup = CountryLookup(airports)
    layouts = []
    warehouse.replace(
        incremental_summary.ENRICHED_SEGMENTS_TABLE,
        segments_with_countries(make_bookings(range(900)), airports),
    )
    for indices in (
        range(800, 1000),
        range(990, 1410),
        range(1400, 2200),
        range(2190, 2210),
    ):
        warehouse.publish(
            *incremental_summary.draft_increment(
                warehouse, make_bookings(indices), country_lookup
            )
        )
        layouts.append(
            warehouse.current(incremental_summary.ENRICHED_SEGMENTS_TABLE).layout
        )
    assert rows_of(warehouse.read(SUMMARY_TABLE)) == rows_of(
        summarize(enrich(make_bookings(range(2210)), airports))
    )
    assert [bucket_layout.count for bucket_layout in layouts] == [8, 8, 32, 32] and len(
        layouts[-1].hot_hashes
    ) >= 2


def test_increments_above_broadcast_threshold_produce_same_tables(
    spark, warehouse, history, airports, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_MAX_ROWS", len(AIRPORTS))
    lines = [
        record("b", "LHR-JFK-LHR"),
        record("a", "CDG-JFK-MAN"),
        record(None),
        *map(record, "vwxyz"),
    ]
    feed_df = feed_table(spark, feed_rows("1.json", datetime(2024, 4, 1), lines))
    rebuilt_df = enrich(
        history.union(parse_booking_records(feed_df).select(*BOOKING_FIELDS)), airports
    )
    summary_df = incremental_summary.refresh_incrementally(
        warehouse, history, feed_df, airports
    )
    assert rows_of(summary_df) == rows_of(summarize(rebuilt_df))

    upsert.store_bookings(warehouse, history)
    actions_df = upsert.upsert_bookings(warehouse, feed_df).select("action")
    assert rows_of(actions_df) == {("updated",): 2, ("kept",): 1, ("inserted",): 5}


def test_same_day_increments_of_equal_size_are_each_applied_once(
    spark, warehouse, history, airports
):
    for key, unique_id, expected_count in (
        ("a.json", "x", 4),
        ("b.json", "y", 5),
        ("b.json", "z", 6),
        ("a.json", "x", 6),
    ):
        feed_df = feed_table(
            spark, feed_rows(key, datetime(2024, 4, 1), [record(unique_id)])
        )
        summary_df = incremental_summary.refresh_incrementally(
            warehouse, history, feed_df, airports
        )
        assert summary_df.first().TransactionCount == expected_count


def test_late_bookings_can_arrive_out_of_order(spark, warehouse, history):
    month_partitions.store_segments(warehouse, history)
    lines = feed_rows("f.json", datetime(2024, 4, 1), [record("x"), record("y")])
    month_partitions.add_late_bookings(warehouse, feed_table(spark, lines[1:]))
    report_df = month_partitions.add_late_bookings(warehouse, feed_table(spark, lines))
    assert rows_of(report_df.filter("rewritten")) == {(date(2024, 3, 1), 3, 4, True): 1}


def test_quarantined_lines_persist_across_upserts(spark, warehouse, history):
    upsert.store_bookings(warehouse, history)
    for key, lines in (
        ("1.json", ["oops"]),
        ("2.json", [record("x")]),
        ("1.json", ["oops"]),
    ):
        upsert.upsert_bookings(
            warehouse, feed_table(spark, feed_rows(key, JANUARY, lines))
        )
        assert rows_of(
            warehouse.read(upsert.UNMERGED_LINES_TABLE).select("object_key", "line")
        ) == {("1.json", "oops"): 1}


@pytest.mark.parametrize("as_content", [list, json.dumps], ids=["lines", "array"])
def test_schemaless_files_produce_summary_and_persistent_views(
    spark, warehouse, tmp_path, as_content
):
    write_file(
        tmp_path / "in/locations.json",
        as_content([dict(zip(AIRPORT_FIELDS, row)) for row in AIRPORTS]),
    )
    write_file(
        tmp_path / "in/transactions.json",
        as_content([record("a", "LHR-MAN"), record("b", "LHR-JFK-LHR")]),
    )
    warehouse_args = ["--warehouse", warehouse.root, "--database", warehouse.database]
    assert cli.main(["bucket-to-mart", str(tmp_path / "in"), *warehouse_args]) == 0
    assert rows_of(warehouse.read(SUMMARY_TABLE)) == {
        ("United Kingdom", 2, 1, 1, 5 / 3): 1
    }
    view_name = f"{warehouse.database}_staging.stg_transactions"
    assert spark.newSession().table(view_name).count() == 3

    warehouse.replace(
        refresh.FILE_BOOKINGS,
        table(spark, HISTORICAL_BOOKINGS, BOOKINGS_SCHEMA).selectExpr(
            "1 AS extra", "*"
        ),
    )
    assert rows_of(spark.newSession().table(view_name).select("UniqueId")) == {
        ("a",): 1,
        ("b",): 2,
        ("c",): 1,
    }


def test_invalid_source_files_publish_no_models_even_after_successful_load(
    warehouse, tmp_path
):
    root = tmp_path / "in"
    without_itinerary = record("a")
    del without_itinerary["Itinerary"]
    write_file(
        root / "locations.json",
        json.dumps([dict(zip(AIRPORT_FIELDS, row)) for row in AIRPORTS]),
    )
    assert refresh.bucket_to_mart(warehouse, str(root)).isEmpty()
    write_file(root / "transactions.json", [record(7, OriginAirportCode=1)])
    for _ in range(2):
        assert rows_of(refresh.bucket_to_mart(warehouse, str(root))) == {
            (None, 1, 0, 1, 1.0): 1
        }
    versions_before = published(warehouse)
    for content in (
        [record("a"), "cut off"],
        "",
        "[]",
        [without_itinerary],
        [record(None)],
    ):
        write_file(root / "transactions.json", content)
        assert (
            refresh.bucket_to_mart(warehouse, str(root)).isEmpty()
            and published(warehouse) == versions_before
        )
    write_file(root / "transactions.json", [record("a")])
    write_file(root / "old/Locations.json", [{"AirportCode": "LHR"}])
    assert (
        refresh.bucket_to_mart(warehouse, str(root)).isEmpty()
        and published(warehouse) == versions_before
    )
