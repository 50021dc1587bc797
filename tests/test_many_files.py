"""What loading costs as files multiply, and that the tables stay right. All records are made up for the tests."""

import json

import pytest

from tests import by_hand, hostile_tables
from tests.support import rows_of, table, measure_action, write_file
from tripmart.operators.first_values import collect_smallest
from tripmart.plans import child_tables, load_json, queries
from tripmart.session import materialize
from tripmart.sources.tables import read_table

LINES_SCHEMA = "object_key string, line_no bigint, line string"
FILES, LINES_PER_FILE = 200, 30


def generate_lines(num_files, num_schemas):
    for file_no in range(num_files):
        for n in range(LINES_PER_FILE):
            stops = [
                {
                    "at": f"2024-01-{1 + n:02} UTC",
                    f"kind_{file_no % num_schemas}": file_no,
                }
            ] * (n % 3)
            record = {
                "id": file_no * 100 + n,
                f"only_{file_no % num_schemas}": {"on": "01/02/2024"},
                "stops": stops,
            }
            yield f"in/{file_no}.json", n, json.dumps(record)


def materialize_lines(spark, rows):
    return materialize(
        table(spark, rows, LINES_SCHEMA).repartitionByRange(2, "object_key"), "lines"
    )


@pytest.mark.parametrize(
    ("files", "schemas", "scans"), [(FILES, 1, 2), (12, 3, 4), (24, 8, 3)]
)
def test_load_uses_bounded_scans_and_one_write_per_schema(
    spark, warehouse, tmp_path, files, schemas, scans
):
    rows = list(generate_lines(files, schemas))
    outcomes = []
    lines = materialize_lines(spark, rows)
    metrics = measure_action(
        spark,
        tmp_path,
        lambda: outcomes.extend(load_json.load_line_files(warehouse, lines)),
    )
    assert metrics.rows_read <= scans * len(rows) and metrics.queries <= schemas + 2
    assert by_hand.collect_cells(
        load_json.unpivot_loaded_tables(warehouse, outcomes)
    ) == by_hand.expected_file_cells(rows)
    loaded_df = spark.table(warehouse.catalog_name("raw.7"))
    assert set(rows_of(loaded_df.select("id"))) == {
        (700 + n,) for n in range(LINES_PER_FILE)
    }
    warehouse.publish(warehouse.draft_append("raw.7", warehouse.read("raw.7")))
    assert spark.table(warehouse.catalog_name("raw.7")).count() == 2 * LINES_PER_FILE


def test_child_table_load_scans_files_twice_and_array_elements_three_times(
    spark, warehouse, tmp_path
):
    rows = list(generate_lines(FILES, 2))
    outcomes = []
    lines = materialize_lines(spark, rows)
    metrics = measure_action(
        spark,
        tmp_path,
        lambda: outcomes.extend(child_tables.load_child_tables(warehouse, lines)),
    )
    assert len(outcomes) == FILES and metrics.queries <= 5
    assert metrics.rows_read <= 2 * len(rows) + 3 * sum(
        outcome.rows for outcome in outcomes
    )
    assert by_hand.collect_cells(
        child_tables.unpivot_child_tables(warehouse, outcomes)
    ) == by_hand.expected_child_cells(rows)


def test_load_bucket_batches_small_files(spark, warehouse, tmp_path):
    for file_no in range(40):
        write_file(
            tmp_path / f"in/{file_no}.json",
            json.dumps([{"id": file_no}] * 3, indent=file_no % 2 or None),
        )
    metrics = measure_action(
        spark, tmp_path, lambda: load_json.load_bucket(warehouse, str(tmp_path / "in"))
    )
    assert metrics.queries == 3 and rows_of(warehouse.read("raw.39")) == {(39,): 3}


@pytest.mark.parametrize("tables", ["given", "hostile"])
def test_child_tables_match_reference_implementation(spark, data_dir, tmp_path, tables):
    input_dir = data_dir if tables == "given" else str(hostile_tables.write(tmp_path))
    lines = (
        read_table(spark, input_dir, "export_lines")
        .select("object_key", "line_no", "line")
        .collect()
    )
    assert by_hand.collect_cells(
        queries.unnest_child_tables(spark, input_dir)
    ) == by_hand.expected_child_cells(lines)


def test_sparse_datetime_columns_are_detected_during_schema_inference(
    spark, warehouse, tmp_path
):
    def make_sparse_fields(n):
        return {
            "at80": "2024-01-02" if n < 80 or n >= 100 else "no",
            "at81": "2024-01-02" if n < 81 else "no",
            "buried": "UTC " * 40 + "2024-01-02",
            "padded": " 2024-01-02",
            "long": "2024-01-02" + " and on" * 20,
            "beside_nan": "2024-01-02" if n % 2 else float("nan"),
            "beside_numbers": "2024-01-02" if n % 2 else 20240102,
        }

    rows = [
        (
            "f.json",
            n,
            json.dumps({"n": n} | (make_sparse_fields(n - 5800) if n >= 5800 else {})),
        )
        for n in range(6000)
    ]
    lines = materialize(table(spark, rows, LINES_SCHEMA).repartition(5), "lines")
    outcomes = []
    metrics = measure_action(
        spark,
        tmp_path,
        lambda: outcomes.extend(load_json.load_line_files(warehouse, lines)),
    )
    assert metrics.rows_read == 2 * len(rows) and outcomes[0].converted == [
        "at81",
        "buried",
        "long",
        "beside_nan",
    ]
    assert by_hand.collect_cells(
        load_json.unpivot_loaded_tables(warehouse, outcomes)
    ) == by_hand.expected_file_cells(rows)


def test_collect_smallest_merges_across_partitions_for_many_groups(spark):
    df = spark.range(30_000, numPartitions=7).selectExpr(
        "id % 300 AS key", "nullif(id div 600, 1) AS value"
    )
    smallest_by_key = (
        df.repartition(5).groupBy("key").agg(collect_smallest("value", 5)).collect()
    )
    assert [smallest for _, smallest in smallest_by_key] == [[0, 0, 2, 2, 3]] * 300
