"""Chart-ready counts for every column of a table, bucketed according to the column's data type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tripmart.functions.quoting import identifier
from tripmart.functions.time_text import month_label, truncate_to_month
from tripmart.operators.value_counts import IS_NULL, slot_for_type, value_counts
from tripmart.session import materialize


def build_dashboard_feeds(
    df: DataFrame, top_n: int = 10, num_bins: int = 10
) -> DataFrame:
    """Return ``column_name``, ``kind``, ``bucket`` and ``row_count`` for all columns in a single scan of ``df``.

    Text columns report their ``top_n`` values, time columns are grouped by month, and numeric columns are split into
    ``num_bins`` equal-width bins from min to max. Nulls get their own ``kind``, as do non-finite values (NaN, infinity).
    """
    time_cols = [
        field.name for field in df.schema if slot_for_type(field.dataType) == "time"
    ]
    month_exprs = {name: truncate_to_month(identifier(name)) for name in time_cols}
    counts = materialize(value_counts(df, month_exprs), "value-counts")

    rank_expr = (
        "row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, text)"
    )
    top_values = (
        counts.filter("text IS NOT NULL")
        .selectExpr("*", f"{rank_expr} AS place")
        .filter(f"place <= {top_n}")
        .selectExpr("column_name", "'top' AS kind", "text AS bucket", "row_count")
    )

    finite_value = "if(abs(real) < double('Infinity'), real, NULL)"
    non_text_counts = counts.filter("text IS NULL")
    ranges = non_text_counts.groupBy("column_name").agg(
        expr("CAST(min(whole) AS decimal(20)) AS least_whole"),
        expr("CAST(max(whole) AS decimal(20)) AS most_whole"),
        expr(f"min({finite_value}) AS least_real"),
        expr(f"max({finite_value}) AS most_real"),
    )
    int_bin = f"({num_bins} * (whole - least_whole)) DIV (most_whole - least_whole + 1)"
    float_bin = f"least(floor({num_bins} * coalesce(try_divide(real - least_real, most_real - least_real), 0)), {num_bins - 1})"
    bucket_expr = f"""CASE
        WHEN {IS_NULL} THEN ('null' AS kind, '' AS bucket)
        WHEN time IS NOT NULL THEN ('month' AS kind, {month_label("time")} AS bucket)
        WHEN whole IS NOT NULL THEN ('bin' AS kind, string({int_bin}) AS bucket)
        WHEN {finite_value} IS NOT NULL THEN ('bin' AS kind, string({float_bin}) AS bucket)
        ELSE ('not_finite' AS kind, string(real) AS bucket)
    END"""
    # The ranges have only one row per column, so they are safe to broadcast.
    buckets = (
        non_text_counts.join(broadcast(ranges), "column_name")
        .selectExpr("column_name", f"{bucket_expr} AS placed", "row_count")
        .groupBy("column_name", "placed.kind", "placed.bucket")
        .agg(expr("sum(row_count) AS row_count"))
    )
    return top_values.unionByName(buckets)
