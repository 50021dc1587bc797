"""Approximate aggregations using mergeable sketches. Each task shuffles a fixed-size summary instead of its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tripmart.functions.quoting import identifier, literal
from tripmart.functions.time_text import millis_between, month_label
from tripmart.sources.json_lines import parse_booking_records
from tripmart.storage.warehouse import Warehouse

MONTHLY_SKETCHES = "marts.monthly_booking_sketches"

# 2^14 registers give a standard error of 0.8%, and near-exact counts at low cardinality.
HLL_LOG_REGISTERS = 14
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
DELAY_PERCENTILES = (50, 90, 99)

# Global aggregations first merge their sketches into this many groups, so no single task receives them all.
_MERGE_GROUPS = 256
_MERGE_GROUP = f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"
_SUMMARY_FILTERS = {
    "total": "true",
    "domestic": "JourneyType = 'Domestic'",
    "international": "JourneyType != 'Domestic'",
}


def _distinct_sketch(value_expr: str, condition: str = "true") -> str:
    """Build an HLL aggregate expression. Values are hashed because it supports few types and ignores empty strings."""
    return f"hll_sketch_agg(if({value_expr} IS NOT NULL AND {condition}, xxhash64({value_expr}), NULL), {HLL_LOG_REGISTERS})"


def store_monthly_sketches(
    warehouse: Warehouse, bookings_with_countries: DataFrame
) -> DataFrame:
    """Write HLL sketches of total, domestic and international booking IDs per origin country and month."""
    period_col = expr(
        f"coalesce({month_label('TransactionDateUTC')}, 'unknown') AS period"
    )
    sketches_df = bookings_with_countries.groupBy("OriginCountry", period_col).agg(
        *(
            expr(f"{_distinct_sketch('UniqueId', condition)} AS {name}")
            for name, condition in _SUMMARY_FILTERS.items()
        )
    )
    return warehouse.replace(MONTHLY_SKETCHES, sketches_df)


def summary_from_sketches(sketches_df: DataFrame) -> DataFrame:
    """Estimate monthly and all-time bookings per country by merging monthly sketches, without rescanning bookings."""
    return (
        sketches_df.withColumn("period", expr("explode(array(period, 'all'))"))
        .groupBy("OriginCountry", "period")
        .agg(
            *(
                expr(f"hll_sketch_estimate(hll_union_agg({name})) AS approx_{name}")
                for name in _SUMMARY_FILTERS
            )
        )
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Compute each column's exact row and null counts and approximate distinct count in a single scan."""
    indexed_columns = list(enumerate(map(identifier, df.columns)))
    partial_agg_df = (
        df.selectExpr("*", _MERGE_GROUP)
        .groupBy("merge_group")
        .agg(
            expr("count(*) AS rows"),
            *(
                expr(f"count_if({column} IS NULL) AS nulls_{i}")
                for i, column in indexed_columns
            ),
            *(
                expr(f"{_distinct_sketch(column)} AS sketch_{i}")
                for i, column in indexed_columns
            ),
        )
    )
    profile_exprs = ", ".join(
        f"struct({literal(name)} AS column_name, coalesce(sum(rows), 0) AS row_count, "
        f"coalesce(sum(nulls_{i}), 0) AS null_count, hll_sketch_estimate(hll_union_agg(sketch_{i})) AS approx_distinct)"
        for i, name in enumerate(df.columns)
    )
    return partial_agg_df.selectExpr(f"inline(array({profile_exprs}))")


def frequent_values(
    df: DataFrame, column: str, inverse_support: int = 1000
) -> DataFrame:
    """Return the heavy hitters of ``column`` with approximate counts.

    The support threshold is ``1 / inverse_support`` of the non-null rows. The sketch is sized for an error below 25%
    of that threshold, and the cutoff is set 25% below it. As a result, no value above the threshold is missed, and
    no value below half the threshold is reported.
    """
    quoted_column = identifier(column)
    max_items_tracked = 16 * inverse_support
    partial_agg_df = (
        df.filter(f"{quoted_column} IS NOT NULL")
        .selectExpr(quoted_column, _MERGE_GROUP)
        .groupBy("merge_group")
        .agg(
            expr(
                f"approx_top_k_accumulate({quoted_column}, {max_items_tracked}) AS sketch"
            ),
            expr("count(*) AS rows"),
        )
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {2 * inverse_support})"
    # Group by a constant to exclude empty partitions, because the merge cannot produce an empty sketch.
    merged_df = partial_agg_df.groupBy(lit(True)).agg(
        expr(f"{top_k_expr} AS top"), expr("sum(rows) AS total_rows")
    )
    candidates_df = merged_df.selectExpr(
        f"inline(top) AS ({quoted_column}, approx_count)", "total_rows"
    )
    return candidates_df.filter(f"approx_count > 0.75 * total_rows / {inverse_support}")


def arrival_delays(feed_df: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of sale-to-feed-arrival latency per origin airport."""
    probabilities = ", ".join(str(percentile / 100) for percentile in DELAY_PERCENTILES)
    return (
        parse_booking_records(feed_df, ("TransactionDateUTC", "OriginAirportCode"))
        .selectExpr(
            "OriginAirportCode",
            f"{millis_between('TransactionDateUTC', 'arrived_at')} AS delay",
        )
        .groupBy("OriginAirportCode")
        .agg(
            expr("count(delay) AS records"),
            expr(
                f"percentile_approx(delay, array({probabilities}), {QUANTILE_ACCURACY}) AS quantiles"
            ),
            expr("max(delay) AS max_ms"),
        )
        .filter("records > 0")
        .selectExpr(
            "OriginAirportCode",
            "records",
            *(
                f"quantiles[{i}] AS p{percentile}_ms"
                for i, percentile in enumerate(DELAY_PERCENTILES)
            ),
            "max_ms",
        )
    )
