"""Tests that table updates are atomic and published data is immutable."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support import rows_of, table
from tripmart import session
from tripmart.storage.files import Folder
from tripmart.storage.merge import compact, draft_merge
from tripmart.storage.warehouse import Warehouse

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root, warehouse.database)


def test_replace_updates_schema_and_rows_in_storage_and_catalog(spark, warehouse):
    original_df = warehouse.replace("raw.fares", spark.sql("SELECT 1 AS a"))
    warehouse.replace("raw.fares", spark.sql("SELECT 'x' AS b, 2 AS c"))
    assert rows_of(reopen_warehouse(warehouse).read("raw.fares")) == {("x", 2): 1}
    assert rows_of(spark.table(f"{warehouse.database}_raw.fares")) == {("x", 2): 1}
    assert rows_of(original_df) == {(1,): 1}


def test_failed_write_or_unpublished_draft_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("raw.fares", spark.sql("SELECT 1 AS a"))
    with pytest.raises(PySparkException):
        warehouse.replace(
            "raw.fares", spark.range(9).selectExpr("assert_true(id < 8) IS NULL AS a")
        )
    warehouse.draft("raw.fares", spark.sql("SELECT 2 AS a"))
    assert rows_of(reopen_warehouse(warehouse).read("raw.fares")) == {(1,): 1}


def test_warehouse_instances_share_tables_and_progress(spark, warehouse):
    other_warehouse = reopen_warehouse(warehouse)
    warehouse.publish(warehouse.draft("raw.a", spark.range(1)), progress={"a": 1})
    other_warehouse.publish(
        other_warehouse.draft("raw.b", spark.range(2)), progress={"b": 2}
    )
    assert warehouse.tables() == ["raw.a", "raw.b"] and (
        other_warehouse.progress("a"),
        warehouse.progress("b"),
    ) == (1, 2)


def test_merge_rewrites_only_affected_partitions(spark, warehouse):
    schema = "key string, month date"
    warehouse.replace(
        "raw.t",
        table(spark, [("a", JANUARY), ("b", FEBRUARY), ("c", None)], schema),
        "month",
    )
    files_before = set(warehouse.read("raw.t").inputFiles())

    def upsert(target_df, updates_df):
        return target_df.join(updates_df, "key", "left_anti").unionByName(updates_df)

    updates_df = table(spark, [("c", FEBRUARY)], schema)
    warehouse.publish(
        draft_merge(warehouse, "raw.t", updates_df, "month", upsert, moving_key="key")
    )
    expected = {("a", JANUARY): 1, ("b", FEBRUARY): 1, ("c", FEBRUARY): 1}
    assert (
        warehouse.current("raw.t").partitions == [JANUARY, FEBRUARY]
        and rows_of(warehouse.read("raw.t")) == expected
    )
    assert (
        rows_of(spark.table(warehouse.catalog_name("raw.t")).select("key", "month"))
        == expected
    )
    unchanged_files = files_before & set(warehouse.read("raw.t").inputFiles())
    assert [Path(file).parent.name for file in unchanged_files] == ["month=2024-01-01"]


@pytest.mark.parametrize(
    ("partition_by", "files", "untouched"), [(None, 1, 0), ("month", 3, 1)]
)
def test_compaction_preserves_rows_and_reduces_file_count(
    spark, warehouse, partition_by, files, untouched
):
    for months in ([JANUARY, FEBRUARY, None], [FEBRUARY, None], [FEBRUARY]):
        batch_df = table(
            spark, [("a", month) for month in months], "key string, month date"
        )
        warehouse.publish(warehouse.draft_append("raw.t", batch_df, partition_by))
    before_df = warehouse.read("raw.t")
    compact(warehouse, "raw.t")
    after_df = warehouse.read("raw.t")
    catalog_df = spark.table(warehouse.catalog_name("raw.t")).select(after_df.columns)
    assert rows_of(after_df) == rows_of(before_df) == rows_of(catalog_df)
    assert (
        len(after_df.inputFiles()) == files
        and len(set(after_df.inputFiles()) & set(before_df.inputFiles())) == untouched
    )


def test_append_rejects_type_changes_but_allows_new_columns(spark, warehouse):
    warehouse.replace("raw.t", spark.sql("SELECT 1 AS a"))
    with pytest.raises(ValueError, match="same types"):
        warehouse.draft_append("raw.t", spark.sql("SELECT 'x' AS a"))
    evolved_draft = warehouse.draft_append(
        "raw.t", spark.sql("SELECT 2 AS a, 'x' AS b")
    )
    assert rows_of(warehouse.read(evolved_draft)) == {(1, None): 1, (2, "x"): 1}


def test_replace_does_not_drop_managed_table(spark, warehouse):
    spark.sql(f"CREATE SCHEMA {warehouse.database}_raw")
    spark.range(3).write.saveAsTable(warehouse.catalog_name("raw.t"))
    with pytest.raises(ValueError, match="someone else"):
        warehouse.replace("raw.t", spark.range(1))
    assert spark.table(warehouse.catalog_name("raw.t")).count() == 3


def test_unusual_table_names_do_not_collide_or_escape_root(spark, warehouse):
    names = ["raw.a b", "raw.a-b", "raw.", "raw...", "raw._x", "raw." + "я" * 120]
    for row_count, name in enumerate(names):
        warehouse.replace(name, spark.range(row_count))
    assert [spark.table(warehouse.catalog_name(name)).count() for name in names] == [
        0,
        1,
        2,
        3,
        4,
        5,
    ]
    assert warehouse.tables() == sorted(names)
    assert len(
        list(Path(warehouse.root.removeprefix("file:"), "raw").iterdir())
    ) == len(names)


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(session.CHECKPOINT_DIR_KEY)
    assert all(
        checkpoint_dir in file
        for file in session.materialize(spark.range(3), "test").inputFiles()
    )
    assert checkpoint_dir in Warehouse.scratch(spark, "test").root


def test_concurrent_publishes_do_not_lose_updates(warehouse):
    def publish_progress(name):
        job_warehouse = reopen_warehouse(warehouse)
        for i in range(60):
            job_warehouse.publish(progress={f"{name} {i}": i, name: i})

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(publish_progress, "ab"))
    reopened = reopen_warehouse(warehouse)
    assert [reopened.progress(f"{name} {i}") for name in "ab" for i in range(60)] == [
        *range(60)
    ] * 2
    assert reopened.progress("a") == reopened.progress("b") == 59


def test_interrupted_publish_leaves_warehouse_unchanged(spark, warehouse, monkeypatch):
    def failing_create_file(*_):
        raise OSError("Stopped before the marker.")

    warehouse.replace("raw.a", spark.range(1))
    drafts = [warehouse.draft(name, spark.range(2)) for name in ("raw.a", "raw.b")]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "create_file", failing_create_file)
        warehouse.publish(*drafts, progress={"job": 1})
    reopened = reopen_warehouse(warehouse)
    assert (
        reopened.tables(),
        reopened.read("raw.a").count(),
        reopened.progress("job"),
    ) == (["raw.a"], 1, None)
    reopened.publish(*drafts)
    assert warehouse.read("raw.a").count() == warehouse.read("raw.b").count() == 2


def test_table_stays_queryable_in_catalog_during_replace(spark, warehouse, monkeypatch):
    warehouse.replace("raw.t", spark.range(1))
    original_sql, row_counts = spark.sql, []

    def run_and_record_count(statement):
        result = original_sql(statement)
        row_counts.append(
            spark.newSession().table(warehouse.catalog_name("raw.t")).count()
        )
        return result

    monkeypatch.setattr(spark, "sql", run_and_record_count)
    warehouse.replace("raw.t", spark.range(2).selectExpr("string(id) AS other"))
    assert row_counts == sorted(row_counts) and set(row_counts) == {1, 2}


def test_temporary_tables_cleans_up_only_its_own_scope(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent.exists()

    before_df = session.materialize(spark.range(3), "before")
    with pytest.raises(ZeroDivisionError), session.temporary_tables(spark):
        outer_df = session.materialize(before_df, "outer")
        with session.temporary_tables(spark):
            inner_df = session.materialize(outer_df, "inner")
            persistent_df = session.materialize(inner_df, "lasting", lasting=True)
        assert exists_on_disk(outer_df) and not exists_on_disk(inner_df)
        raise ZeroDivisionError
    after_df = session.materialize(persistent_df, "after")
    assert [
        exists_on_disk(df) for df in (before_df, outer_df, persistent_df, after_df)
    ] == [True, False, True, True]
    assert rows_of(after_df) == rows_of(before_df)
