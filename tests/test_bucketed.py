"""Tests for bucketed tables: correctness after changes, bucket pruning and shuffle avoidance."""

import random
from collections import Counter

import pytest

from tests.support import booking, get_physical_plan, rows_of, table, measure_action
from tripmart.operators import skew
from tripmart.storage import bucketed, layout
from tripmart.storage.bucketed import BucketedTable
from tripmart.storage.merge import compact
from tripmart.storage.warehouse import Warehouse

NAME, SCHEMA = "raw.sales", "id string, at int"


def sales(warehouse):
    return BucketedTable(warehouse, NAME, "id", spread_by="at")


def store(warehouse, rows):
    warehouse.publish(sales(warehouse).draft(table(warehouse.spark, rows, SCHEMA)))
    return warehouse.current(NAME)


def keys(spark, ids):
    return table(spark, [(key,) for key in ids], "id string")


def test_random_changes_match_in_memory_reference(spark, warehouse, monkeypatch):
    monkeypatch.setattr(layout, "BUCKET_ROWS", 6)
    monkeypatch.setattr(bucketed, "MAX_FOLDERS_PER_BUCKET", 2)
    rng, ids, expected = random.Random(0), [None, "", *map(str, range(40))], []
    store(warehouse, [])
    for step in range(6):
        new_rows = [(key, rng.randrange(5)) for key in [None, *rng.choices(ids, k=25)]]
        replaced_ids = [*rng.sample(ids, 3), "absent", *([None] if step == 3 else [])]
        matched_df = sales(warehouse).rows_of(keys(spark, replaced_ids))
        assert rows_of(matched_df) == Counter(
            row for row in expected if row[0] in replaced_ids
        )
        warehouse.publish(
            sales(warehouse).draft_change(
                table(spark, new_rows, SCHEMA), keys(spark, replaced_ids)
            )
        )
        expected = [row for row in expected if row[0] not in replaced_ids] + new_rows
        version = warehouse.current(NAME)
        assert (
            rows_of(warehouse.read(NAME))
            == rows_of(spark.table(warehouse.catalog_name(NAME)))
            == Counter(expected)
        )
        assert (
            version.statistics.rows == len(expected)
            and max(Counter(version.buckets).values()) <= 2
        )
    assert version.layout.count > layout.MIN_BUCKETS


def test_booking_buckets_fit_in_sort_memory_until_rebucketing_is_required(spark):
    row_bytes = sum(len(str(value)) for value in booking("made up", "MAN-LHR-JFK-MAN"))
    for row_count in (3_000_000, 12_000_000):
        bucket_layout = layout.BucketLayout.plan(
            spark.range(row_count).selectExpr("id", "0 AS at"), "id", "at"
        )
        assert row_count / bucket_layout.count * row_bytes < 150e6
        assert bucket_layout.is_outgrown_by(bucket_layout.count * 300e6 / row_bytes)


def test_sql_prunes_buckets_and_groups_by_key_without_shuffle(spark, warehouse):
    store(warehouse, [(str(i % 50), i) for i in range(200)] + [(None, 1), (None, 2)])
    warehouse.publish(sales(warehouse).draft_change(table(spark, [("7", -1)], SCHEMA)))
    stored_df = spark.newSession().table(warehouse.catalog_name(NAME))
    counts_df = stored_df.groupBy("id").count()
    assert "Exchange" not in get_physical_plan(counts_df) and {
        ("7", 5),
        ("8", 4),
        (None, 2),
    } <= set(rows_of(counts_df))
    filtered_df = counts_df.filter("id = '7'")
    assert "SelectedBucketsCount: 1 out of 8" in get_physical_plan(
        filtered_df
    ) and rows_of(filtered_df) == {("7", 5): 1}


def test_upsert_reads_only_affected_bucket_without_shuffling_it(
    spark, warehouse, tmp_path
):
    previous_version = store(warehouse, [(str(i), 0) for i in range(4000)])
    drafts = []
    change_args = (table(spark, [("7", 1)], SCHEMA), keys(spark, ["7"]))
    metrics = measure_action(
        spark,
        tmp_path,
        lambda: drafts.append(sales(warehouse).draft_change(*change_args)),
    )
    assert len(set(previous_version.folders) - set(drafts[0].folders)) == 1
    assert (
        400 < metrics.rows_written < 600
        and metrics.rows_read <= 2 * metrics.rows_written
        and metrics.rows_shuffled < 20
    )


def test_hot_key_is_split_across_buckets_to_avoid_skew(spark, warehouse, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_MIN_ROWS", 100)
    version = store(
        warehouse, [("hot" if i % 3 == 0 else str(i), i) for i in range(6000)]
    )
    bucket_sizes = dict(
        warehouse.read_bucketed(version).groupBy(layout.BUCKET_COLUMN).count().collect()
    )
    assert len(bucket_sizes) == 16 and max(bucket_sizes.values()) < 600
    assert sales(warehouse).rows_of(keys(spark, ["hot", "1"])).count() == 2001
    colocated_rows = rows_of(
        sales(warehouse).rows_beside(table(spark, [("hot", 300)], SCHEMA))
    )
    assert ("hot", 300) in colocated_rows and len(colocated_rows) < 350
    warehouse.publish(
        sales(warehouse).draft_change(
            table(spark, [("hot", 0)], SCHEMA), keys(spark, ["hot"])
        )
    )
    assert warehouse.read(NAME).count() == 4001


def test_table_can_be_updated_and_compacted_from_new_catalog(spark, warehouse):
    store(warehouse, [("a", 1), ("b", 1)])
    new_warehouse = Warehouse(spark, warehouse.root, f"{warehouse.database}_later")
    new_warehouse.publish(
        sales(new_warehouse).draft_change(table(spark, [("a", 2)], SCHEMA))
    )
    assert sales(new_warehouse).draft_change(
        table(spark, [], SCHEMA)
    ) == new_warehouse.current(NAME)
    compact(new_warehouse, NAME)
    assert set(Counter(new_warehouse.current(NAME).buckets).values()) == {1}
    assert set(rows_of(new_warehouse.read(NAME))) == {("a", 1), ("a", 2), ("b", 1)}
    with pytest.raises(ValueError, match="bucketed"):
        new_warehouse.draft_append(NAME, table(spark, [("c", 1)], SCHEMA))
