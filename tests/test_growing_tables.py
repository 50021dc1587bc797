"""Child tables and the evolving table against the plain loader. All records are made up for the tests."""

import json
from datetime import datetime

from tests import by_hand
from tests.support import (
    SOLD_AT,
    connect_duckdb,
    feed_rows,
    feed_table,
    rows_of,
    stop_before_publishing,
)
from tripmart.expected_sql import statement
from tripmart.plans import child_tables, evolving_table, load_json, queries
from tripmart.sources.json_lines import parse_lines
from tripmart.sources.tables import read_table
from tripmart.storage.warehouse import Warehouse

CELL_VALUE_EXPR = "coalesce(string(long_value), string(double_value), string(time_value), text_value, json_value)"


def test_arrays_are_exploded_into_typed_child_tables(spark, warehouse):
    orders = [
        {
            "items": [{"n": 1, "at": "2024-01-02 UTC", "tags": ["a"]}, None, 2.5],
            "none": [],
        },
        "",
        {
            "items": "[1]",
            "deep": {"codes": ["x", "x"]},
            "clash": [{"a_b": 1, "a": {"b": 2}}],
        },
        '{"items": [NaN]}',
    ]
    lines = feed_rows("orders.json", SOLD_AT, orders) + feed_rows(
        "broken.json", SOLD_AT, [{"a": [1]}, "{"]
    )
    outcomes = child_tables.load_child_tables(warehouse, feed_table(spark, lines))
    assert {outcome.array_column: outcome.status for outcome in outcomes} == {
        **{"items": "loaded", "deep_codes": "loaded"},
        **{"none": "skipped", "clash": "failed", None: "failed"},
    }
    assert warehouse.read("raw.orders__items").count() == 4
    cells_df = child_tables.unpivot_child_tables(warehouse, outcomes)
    assert set(
        rows_of(cells_df.selectExpr(*cells_df.columns[1:6], CELL_VALUE_EXPR))
    ) == {
        ("items", 1, 1, "n", "bigint", "1"),
        ("items", 1, 1, "at", "timestamp_ntz", "2024-01-02 00:00:00"),
        ("items", 1, 1, "tags", "string", '["a"]'),
        ("items", 1, 3, "value", "double", "2.5"),
        ("deep_codes", 3, 1, "value", "string", "x"),
        ("deep_codes", 3, 2, "value", "string", "x"),
    }


def load_as_single_file(spark, records_df):
    """Load all records as one file and return the unpivoted cells, without object key or line number."""
    line_no_expr = "bigint(row_number() OVER (ORDER BY arrived_at, object_key, line_no)) AS line_no"
    warehouse = Warehouse.scratch(spark, "test")
    lines_df = records_df.selectExpr("'all' AS object_key", line_no_expr, "line")
    cells_df = load_json.unpivot_loaded_tables(
        warehouse, load_json.load_line_files(warehouse, lines_df)
    )
    return rows_of(cells_df.drop("object_key", "line_no"))


def test_evolving_table_matches_full_load_after_each_increment(
    spark, warehouse, monkeypatch
):
    daily_batches = [
        [{"n": 1, "at": "2024-01-02", "note": " a ", "o": {"x": 1}}],
        [{"n": 2, "late": True}],
        [{"n": 2.5, "at": "never", "note": "b UTC"}],
        [{"o_x": 3}],
        [{"o": "no object"}],
    ]
    rows, versions = [], []
    for day, records in enumerate(daily_batches, start=1):
        rows += feed_rows(f"{day}.json", datetime(2024, 4, day), records)
        feed_df = feed_table(
            spark, rows + feed_rows("bad.json", datetime(2024, 4, 1), ["", "{"])
        )
        if day == 2:
            with stop_before_publishing(monkeypatch):
                evolving_table.append_records(warehouse, feed_df)
        evolving_table.append_records(warehouse, feed_df)
        cells = rows_of(
            evolving_table.unpivot_flat_table(warehouse).drop("object_key", "line_no")
        )
        assert cells == load_as_single_file(spark, feed_table(spark, rows)) and bool(
            cells
        ) == (day != 4)
        versions.append(warehouse.current(evolving_table.FLAT_TABLE))
    assert versions[1].folders[:1] == versions[0].folders
    assert rows_of(
        warehouse.read(evolving_table.BAD_LINES_TABLE).select("object_key", "line_no")
    ) == {("bad.json", 2): 1}
    changes_df = warehouse.read(evolving_table.SCHEMA_CHANGES_TABLE).filter(
        "arrival_day IN ('2024-04-02', '2024-04-03')"
    )
    assert set(rows_of(changes_df.drop("arrival_day"))) == {
        ("late", None, "tinyint"),
        ("n", "bigint", "double"),
        ("at", "timestamp_ntz", "string"),
    }


def test_evolving_table_matches_reference_on_booking_feed(spark, data_dir):
    records_df = parse_lines(read_table(spark, data_dir, "booking_feed"), ()).filter(
        "line_kind = 'record'"
    )
    sorted_rows = sorted(
        records_df.select("arrived_at", "object_key", "line_no", "line").collect()
    )
    expected = by_hand.records_to_cells(
        [((key, line_no), json.loads(line)) for _, key, line_no, line in sorted_rows]
    )
    assert by_hand.collect_cells(queries.evolve_raw_table(spark, data_dir)) == expected


def test_staging_views_reflect_reloaded_data(spark, data_dir):
    connection = connect_duckdb(data_dir)
    counts = queries.lasting_staging_views(spark, data_dir).collect()
    actual = {row[:3]: row[3:] for row in counts}
    is_loaded = "is_record AND NOT bool_or(is_bad) OVER (PARTITION BY object_key)"
    valid_files_sql = f"FROM ({statement('feed_lines')}) QUALIFY {is_loaded}"
    for phase in ("before", "after"):
        for model in ("stg_transactions", "stg_locations"):
            relation = connection.sql(statement(model))
            for name in relation.columns:
                expected = relation.aggregate(
                    f"count(*), count(*) - count({name}), count(DISTINCT {name})"
                ).fetchall()
                assert [actual[phase, model, name]] == expected
        connection.execute(
            f"CREATE OR REPLACE TEMP TABLE bookings AS {valid_files_sql}"
        )
        connection.execute(
            f"CREATE OR REPLACE TEMP TABLE airports AS {statement('latest_airports')}"
        )
    assert len(actual) == 28
    assert all(
        actual["after", model, name] != actual["before", model, name]
        for _, model, name in actual
    )
