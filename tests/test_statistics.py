"""Counts that are taken while a table is written, and the scans that they save. All rows are made up for the tests."""

from datetime import date

from tests.support import (
    AIRPORTS,
    AIRPORTS_SCHEMA,
    BOOKINGS_SCHEMA,
    booking,
    get_physical_plan,
    rows_of,
    table,
    measure_action,
)
from tripmart.models.enriched import CountryLookup
from tripmart.models.views import STAGED_AIRPORTS, STAGED_SEGMENTS, build_staging_models
from tripmart.operators import skew
from tripmart.quality import checks
from tripmart.storage.merge import draft_merge
from tripmart.storage.statistics import TableStatistics, known_statistics
from tripmart.storage.warehouse import Warehouse


def test_statistics_are_collected_on_write_and_accumulate_across_appends(
    spark, warehouse, tmp_path
):
    df = table(
        spark,
        [("é", [1]), (None, None), ("abc", None)],
        "`a.b` string, list array<int>",
    )
    drafts = []
    assert (
        measure_action(
            spark, tmp_path, lambda: drafts.append(warehouse.draft("raw.t", df))
        ).jobs
        == 1
    )
    assert drafts[0].statistics == TableStatistics(3, {"a.b": 1, "list": 2}, {"a.b": 5})
    assert measure_action(spark, tmp_path, lambda: warehouse.publish(*drafts)).jobs == 0
    for batch_df in (df, df.limit(0)):
        warehouse.publish(warehouse.draft_append("raw.t", batch_df))
    reopened_warehouse = Warehouse(spark, warehouse.root, warehouse.database)
    assert reopened_warehouse.current("raw.t").statistics == TableStatistics(
        6, {"a.b": 2, "list": 4}, {"a.b": 10}
    )


def test_statistics_are_unavailable_for_derived_dataframes_and_merges(spark, warehouse):
    df = table(spark, [("a", date(2024, 1, 1)), ("b", None)], "key string, month date")
    stored_df = warehouse.replace("raw.t", df, "month")
    assert known_statistics(stored_df.select("key")).rows == 2
    derived_dfs = [
        stored_df.union(stored_df),
        stored_df.filter("key = 'a'"),
        stored_df.selectExpr("repeat(key, 9) AS key"),
        df,
    ]
    assert list(map(known_statistics, derived_dfs)) == [None] * 4
    assert (
        draft_merge(
            warehouse, "raw.t", df.limit(1), "month", lambda old, new: new
        ).statistics
        is None
    )


def test_lookup_on_published_table_selects_join_strategy_without_spark_job(
    spark, warehouse, tmp_path, monkeypatch
):
    stored_df = warehouse.replace(
        "raw.airports", table(spark, AIRPORTS, AIRPORTS_SCHEMA)
    )
    trips = spark.range(3).selectExpr("if(id = 0, 'CDG', 'XXX') AS OriginAirportCode")
    for max_rows, is_broadcast in ((len(AIRPORTS), True), (len(AIRPORTS) - 1, False)):
        monkeypatch.setattr(skew, "BROADCAST_MAX_ROWS", max_rows)
        for airports in (
            stored_df,
            spark.table(warehouse.catalog_name("raw.airports")),
        ):
            lookups = []
            assert (
                measure_action(
                    spark, tmp_path, lambda: lookups.append(CountryLookup(airports))
                ).jobs
                == 0
            )
            joined = lookups[0].add_origin(trips)
            assert (
                "strategy=broadcast"
                in joined._jdf.queryExecution().analyzed().toString()
            ) == is_broadcast
            assert rows_of(joined) == {("CDG", "France"): 1, ("XXX", None): 2}


def test_sql_broadcasts_small_table_spanning_multiple_directories(spark, warehouse):
    for airport in AIRPORTS[:2]:
        warehouse.publish(
            warehouse.draft_append(
                "raw.airports", table(spark, [airport], AIRPORTS_SCHEMA)
            )
        )
    airports_table = warehouse.catalog_name("raw.airports")
    joined = spark.sql(
        f"SELECT * FROM range(100000000) JOIN {airports_table} ON string(id) = AirportCode"
    )
    assert "BroadcastHashJoin" in get_physical_plan(joined)


def test_not_null_check_skips_scan_when_statistics_show_no_nulls(spark, warehouse):
    airports = warehouse.replace(
        "raw.airports",
        table(spark, [*AIRPORTS, AIRPORTS[0], (None,) * 3], AIRPORTS_SCHEMA),
    )
    bookings = warehouse.replace(
        "raw.bookings", table(spark, [booking("a", "LHR-JFK-LHR")], BOOKINGS_SCHEMA)
    )
    staging = build_staging_models(bookings, airports)
    proven_checks = checks.get_checks_proven_by_stats(
        {STAGED_SEGMENTS: bookings, STAGED_AIRPORTS: airports}
    )
    report = checks.run_checks(staging, proven=proven_checks)
    report_with_counts = checks.run_checks_with_row_counts(staging)
    assert proven_checks == checks.get_model_checks(
        STAGED_SEGMENTS
    ) and "Segment#" not in get_physical_plan(report)
    assert (
        rows_of(report)
        == rows_of(checks.run_checks(staging))
        == rows_of(report_with_counts.drop("row_count"))
    )
    assert set(rows_of(report_with_counts.select("model", "row_count"))) == {
        (STAGED_SEGMENTS, 2),
        (STAGED_AIRPORTS, 6),
    }
