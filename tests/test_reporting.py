"""Tests for the column catalog, chart feeds and auto-generated dashboards."""

from collections import defaultdict

import pytest

from tests.support import rows_of, measure_action
from tripmart.expected_sql import statement
from tripmart.models import views
from tripmart.models.descriptions import COLUMN_DESCRIPTIONS
from tripmart.reporting import auto_dashboard, catalog, feeds, queries
from tripmart.sources.tables import read_raw_tables


def test_catalog_reports_zero_counts_for_empty_relation(spark):
    populated_df = (
        spark.sql("VALUES ('', 1.5D), ('', NULL)")
        .toDF("Region", "b")
        .withMetadata("b", {"comment": "Its own."})
    )
    assert set(
        rows_of(catalog.column_catalog({"none": spark.range(0), "some": populated_df}))
    ) == {
        ("none", "id", 1, "bigint", None, 0, 0, 0),
        ("some", "Region", 1, "string", COLUMN_DESCRIPTIONS["Region"], 2, 0, 1),
        ("some", "b", 2, "double", "Its own.", 2, 1, 1),
    }


def test_all_source_and_model_columns_have_descriptions(spark, data_dir):
    raw_tables = read_raw_tables(spark, data_dir)
    relations = (*raw_tables, *views.build_all_models(*raw_tables).values())
    assert {column for relation in relations for column in relation.columns} == set(
        COLUMN_DESCRIPTIONS
    )


def test_histogram_bins_are_exact_for_boundary_values(spark):
    boundary_df = spark.sql(
        f"VALUES ({-(2**63)}L, 0D, 7), (-1L, 1D, 7), ({2**63 - 1}L, double('NaN'), NULL) AS t(whole, real, same)"
    )
    assert set(rows_of(feeds.build_dashboard_feeds(boundary_df))) == {
        *(("whole", "bin", bucket, 1) for bucket in "049"),
        *(
            ("real", "bin", "0", 1),
            ("real", "bin", "9", 1),
            ("real", "not_finite", "NaN", 1),
        ),
        *(("same", "bin", "0", 2), ("same", "null", "", 1)),
    }


def extract_charts(dashboard):
    charts = defaultdict(list)
    for row in sorted(
        dashboard.collect(), key=lambda row: (row.chart_no, row.point_no)
    ):
        charts[row.model, row.title].append((row.bucket, row.value))
    return charts


def test_charts_are_selected_by_column_role(spark):
    model = spark.range(1200).selectExpr(
        "id AS order_id",
        "uuid() AS free_text",
        "'same' AS constant",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' + make_dt_interval(0, id) AS sold_at",
        "if(id % 4 = 0, NULL, if(id % 4 = 1, 'web', 'app')) AS channel",
        "string(id % 12) AS shop",
        "id % 4 AS seats",
    )
    charts = {
        title: points
        for (_, title), points in extract_charts(
            auto_dashboard.build_dashboards({"m": model})
        ).items()
    }
    assert list(charts) == [
        *("Rows", "Rows per day of sold_at", "Rows by channel", "Rows by shop"),
        *(
            "Distribution of seats",
            "Total seats by channel",
            "Total seats by shop",
            "Mean seats by channel",
        ),
    ]
    assert charts["Rows per day of sold_at"][:2] == [
        ("2024-01-01", 24),
        ("2024-01-02", 24),
    ]
    assert charts["Rows by channel"] == [("app", 600), ("web", 300), ("(none)", 300)]
    assert len(charts["Rows by shop"]) == 11 and charts["Rows by shop"][-1] == (
        "(other)",
        200,
    )
    assert charts["Mean seats by channel"] == [("app", 2.5), ("web", 1), ("(none)", 0)]


def test_dashboard_handles_id_ordinal_and_high_cardinality_columns(spark):
    model = spark.range(24_000).selectExpr(
        "string(id div 2) AS BookingId",
        "id % 2 + 1 AS LegNumber",
        "id % 3 AS Seats",
        "string(id div 4) AS Shop",
    )
    dashboard = auto_dashboard.build_dashboards({"m": model})
    charts = {title: points for (_, title), points in extract_charts(dashboard).items()}
    assert [title for title in charts if "LegNumber" in title] == [
        "Distribution of LegNumber"
    ]
    for title, total in (
        ("Distinct BookingId by Shop", 12_000),
        ("Total Seats by Shop", 24_000),
    ):
        assert (
            len(charts[title]) == 11
            and sum(value for _, value in charts[title]) == total
        )


def test_distinct_id_counts_are_exact_and_share_one_shuffle(spark, tmp_path):
    id_expr = "CASE WHEN id < 4000 THEN 'hot' WHEN id < 4100 THEN NULL ELSE string(id div 2) END AS BookingId"
    cardinalities = range(2, 7)
    model = spark.range(12_000).selectExpr(
        id_expr, *(f"string(id % {n}) AS Kind{n}" for n in cardinalities)
    )
    charts = {}
    metrics = measure_action(
        spark,
        tmp_path,
        lambda: charts.update(
            extract_charts(auto_dashboard.build_dashboards({"m": model}))
        ),
    )
    for n in cardinalities:
        expected = [
            (str(category), 1 + len(range(4100 + (category - 4100) % n, 12_000, n)))
            for category in range(n)
        ]
        assert sorted(charts["m", f"Distinct BookingId by Kind{n}"]) == expected
    assert metrics.rows_shuffled < 12_000
