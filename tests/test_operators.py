"""Tests for normalisation, sampling, schema inference and skew-resistant joins."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import get_physical_plan, rows_of, table
from tripmart.operators import normalize, queries, schema_inference, skew, timestamps
from tripmart.operators.schema_inference import infer_schema, deduplicate_column_names
from tripmart.operators.skew import (
    HotKeys,
    LookupTable,
    apply_bloom_filter,
    salted_join,
)


def test_flatten_structs_is_recursive_and_idempotent(spark):
    nested_df = spark.sql(
        "SELECT named_struct('b.c', named_struct('d', 1), 'e', array(struct(2))) AS a, 3 AS z"
    )
    flat_df = normalize.flatten_structs(nested_df)
    assert flat_df.columns == ["a_b.c_d", "a_e", "z"] and flat_df.first()[0] == 1
    assert normalize.flatten_structs(flat_df).schema == flat_df.schema


@pytest.mark.parametrize("name", ["a_b", "A_B"])
def test_flatten_structs_raises_on_name_collision(spark, name):
    with pytest.raises(normalize.NameCollisionError, match="a_b"):
        normalize.flatten_structs(
            spark.sql(f"SELECT named_struct('b', 1) AS a, 2 AS {name}")
        )


def test_normalize_types_casts_to_raw_layer_types(spark):
    mixed_types_df = spark.sql(
        "SELECT 1Y a, float('NaN') b, double('-Infinity') c, true d, 1.10BD e, DATE '2024-03-10' f, "
        "TIMESTAMP '2024-03-10 02:30:00.1239Z' g, map('k', array(NULL)) h"
    )
    normalized_df = normalize.normalize_types(mixed_types_df)
    assert {data_type for _, data_type in normalized_df.dtypes} == {
        "bigint",
        "double",
        "tinyint",
        "timestamp_ntz",
        "string",
    }
    assert tuple(normalized_df.first()) == (
        *(1, None, float("-inf"), 1, str(Decimal("1.10"))),
        *(
            datetime(2024, 3, 10),
            datetime(2024, 3, 10, 2, 30, 0, 123000),
            '{"k":[null]}',
        ),
    )


def test_datetime_detection_requires_over_eighty_percent_in_one_format(spark):
    def make_row(n):
        mixed_format = "2024-01-02" if n % 2 else "01/02/2024"
        return (
            n,
            "2024-01-02" if n < 80 or n >= 100 else "",
            "2024-01-02" if n < 81 else "",
            mixed_format,
            "2024/01/02",
            None,
        )

    df = table(
        spark,
        [make_row(n) for n in reversed(range(300))],
        "n int, at80 string, at81 string, half string, ymd string, none string",
    )
    assert set(rows_of(timestamps.detect_datetime_columns(df, "n"))) == {
        ("at80", 100, 80, False),
        ("at81", 100, 81, True),
        ("half", 100, 50, False),
        ("ymd", 100, 0, False),
    }


@pytest.mark.parametrize("head", [None, "false", "id < 150", "true"])
def test_first_non_null_result_is_independent_of_head(spark, head):
    ids_df = spark.range(5000).repartition(3)
    df = ids_df.selectExpr(
        "id", "string(id) AS dense", "if(id % 40 = 0, 'x', NULL) AS sparse"
    )
    assert set(
        rows_of(timestamps.first_non_null(df, "id", head=head and df.filter(head)))
    ) == {
        *(("dense", n + 1, n, str(n)) for n in range(100)),
        *(("sparse", n + 1, 40 * n, "x") for n in range(100)),
    }


def test_normalize_table_matches_individual_steps(spark, data_dir):
    normalized_df = queries.normalize_table(spark, data_dir)
    timestamp_columns = [
        name for name, data_type in normalized_df.dtypes if data_type == "timestamp_ntz"
    ]
    assert timestamp_columns == [
        "quoted_at",
        "expires_at",
        "travel_date",
        "ticketed_at",
    ]
    for step in (
        queries.convert_datetime_columns,
        queries.serialize_arrays,
        queries.normalize_types,
    ):
        step_df = step(spark, data_dir).drop("valid_from")
        assert rows_of(normalized_df.select(step_df.columns)) == rows_of(step_df)


def make_lines_df(spark, *records):
    return table(
        spark,
        [("f", r if isinstance(r, str) else json.dumps(r)) for r in records],
        "object_key string, line string",
    )


def test_infer_schema_flattens_deeply_nested_objects(spark):
    nested = 1
    for _ in range(11):
        nested = {"k": nested}
    (column,) = infer_schema(make_lines_df(spark, nested)).columns
    assert (column.name, column.data_type) == ("_".join("k" * 11), "bigint")


def test_infer_schema_keeps_last_duplicate_key_and_preserves_key_order(spark):
    schema = infer_schema(
        make_lines_df(spark, '{"z": 1e3, "a": "x", "a": 2, "m": -Infinity}')
    )
    assert [(c.name, c.data_type, c.non_null) for c in schema.columns] == [
        ("z", "double", 1),
        ("a", "bigint", 1),
        ("m", "double", 1),
    ]


def test_nested_keys_keep_parent_position_and_allow_any_character(spark):
    schema = infer_schema(
        make_lines_df(spark, {"a": {"\xff": 1, "": {" ": 2}}, "": 3, "a\xff": 4})
    )
    assert [column.path for column in schema.columns] == [
        ("a", "\xff"),
        ("a", "", " "),
        ("",),
        ("a\xff",),
    ]


def test_describe_schemas_handles_wide_file_without_affecting_others(spark):
    wide_df = spark.range(30_000).selectExpr(
        "'wide' AS object_key", """concat('{"k', id, '": 1}') AS line"""
    )
    schemas_df = schema_inference.describe_schemas(
        wide_df.union(make_lines_df(spark, {"a": [1]}).select(wide_df.columns))
    )
    assert rows_of(
        schemas_df.select("object_key", "column_type", "has_arrays", "non_null")
    ) == {
        ("wide", "bigint", False, 1): 30_000,
        ("f", "string", True, 1): 1,
    }


def test_column_names_are_deduplicated_case_insensitively():
    assert deduplicate_column_names(["a", "A", "a_2", "", "_n"], reserved=["_n"]) == [
        "a",
        "A_3",
        "a_2",
        "_2",
        "_n_2",
    ]


@pytest.fixture(scope="module")
def skewed(spark):
    return spark.range(60_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id) END AS key",
        "id",
    )


def test_hot_key_detection_includes_null(skewed):
    hot_keys = HotKeys.find(skewed, "key")
    assert set(
        rows_of(skewed.filter(hot_keys.test("key")).select("key").distinct())
    ) == {("hot",), (None,)}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, how):
    lookup = table(
        spark, [("hot", 1), ("hot", 2), ("2", 3), (None, 4)], "key string, value int"
    )
    actual = salted_join(skewed, lookup, "key", how)
    expected = skewed.join(lookup, "key", how)
    assert (
        actual.columns == expected.columns
        and actual.exceptAll(expected).isEmpty()
        and expected.exceptAll(actual).isEmpty()
    )


def test_lookup_too_large_to_broadcast_uses_salted_join(spark, skewed, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_MAX_BYTES", 1)
    joined = LookupTable(
        table(spark, [("hot", 1)], "key string, value int").hint("merge")
    ).join(skewed, "key", ["value"])
    assert "Broadcast" not in get_physical_plan(
        joined
    ) and "_salt" in get_physical_plan(joined)
    assert joined.filter("value = 1").count() == 20_000


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark, monkeypatch):
    # Use the same keys-per-word ratio as ten million keys in a full-size filter.
    monkeypatch.setattr(skew, "BLOOM_MAX_WORDS", 2**10)
    df = spark.range(1_000_000)
    keys_df = spark.range(0, 1_000_000, 205)
    filtered_df = apply_bloom_filter(df, keys_df, "id")
    matches, false_positives = filtered_df.selectExpr(
        "count_if(id % 205 = 0)", "count_if(id % 205 != 0)"
    ).first()
    assert (
        filtered_df.columns == df.columns
        and matches == keys_df.count()
        and false_positives < 10_000
    )
