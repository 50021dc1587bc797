"""Generate dashboards automatically from a model's data.

The first scan profiles the columns. The profiles are used to assign each column a role (identifier, ordinal, time,
category or measure) and to select charts. The second scan computes all of a model's charts in one pass,
except for the distinct ID counts, which share a single shuffle on the ID.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tripmart.functions.quoting import identifier, literal
from tripmart.functions.time_text import truncate_to_hour, month_label
from tripmart.operators.skew import apply_with_skew_handling
from tripmart.operators.value_counts import slot_for_type
from tripmart.session import materialize

MAX_BREAKDOWNS = 5
MAX_MEASURES = 4
MAX_BARS = 10
MAX_PIE_SLICES = 5
MAX_TIME_POINTS = 100
REPEATED_MEASURES = ("NumberOfSegments",)

# Ordered finest to coarsest. Each grain maps to its length in days and a builder for its period label expression.
TIME_GRAINS = {
    "hour": (1 / 24, lambda ts: f"string({truncate_to_hour(ts)})"),
    "day": (1, lambda ts: f"string(date({ts}))"),
    "week": (7, lambda ts: f"string(trunc(date({ts}), 'week'))"),
    "month": (30.5, month_label),
    "year": (365.25, lambda ts: f"string(year({ts}))"),
}

# Target rows per task for distinct ID counts, sized so that the aggregation hash tables do not spill.
_ROWS_PER_TASK = 250_000
_CHART_METADATA_COLUMNS = "model, chart_no, title, chart_type, dimension, measure"


@dataclass(frozen=True)
class ColumnProfile:
    """Column statistics from the profiling scan. ``distinct`` is approximate."""

    name: str
    slot: str
    rows: int
    filled: int
    distinct: int
    least: float | datetime | None = None
    most: float | datetime | None = None

    @property
    def is_unique(self) -> bool:
        return self.distinct >= 0.9 * self.filled

    @property
    def is_identifier(self) -> bool:
        return self.name.endswith(("Id", "ID", "_id")) or self.name == "id"

    @property
    def is_ordinal(self) -> bool:
        """Whether the column is a sequence number or rank, which can be grouped by but is not additive."""
        return self.slot == "whole" and self.name.endswith(
            ("Number", "No", "Rank", "_number", "_no", "_rank")
        )

    @property
    def is_per_group(self) -> bool:
        """Whether the column is a booking-level measure repeated on each row, so that summing it would overcount."""
        return self.name in REPEATED_MEASURES


@dataclass(frozen=True)
class Chart:
    """A chart of a measure by a dimension. ``bucket``, ``value`` and ``once_per`` are SQL expressions on the model.

    If ``once_per`` is set, the chart counts its distinct values per bucket instead of counting rows.
    """

    title: str
    chart_type: str
    dimension: str | None
    measure: str
    bucket: str
    value: str = "1"
    aggregate: str = "sum"
    once_per: str | None = None


def profile_columns(model: DataFrame) -> list[ColumnProfile]:
    """Profile all columns in one scan."""
    stat_exprs = []
    for field in model.schema:
        column = identifier(field.name)
        slot = slot_for_type(field.dataType)
        cast_expr = {
            "text": "double(NULL)",
            "time": f"CAST({column} AS timestamp_ntz)",
        }.get(slot, f"double({column})")
        stat_exprs.append(
            f"struct(count({column}), approx_count_distinct({column}), min({cast_expr}), max({cast_expr}))"
        )
    row_count, *column_stats = model.selectExpr("count(*)", *stat_exprs).first()
    return [
        ColumnProfile(field.name, slot_for_type(field.dataType), row_count, *stats)
        for field, stats in zip(model.schema, column_stats)
    ]


def choose_charts(profiles: list[ColumnProfile]) -> list[Chart]:
    """Select charts from column profiles: distinct counts for IDs, histograms for ordinals and sums for measures.

    Constant and mostly null columns are skipped, as is free text when categorical columns are available.
    """
    candidates = [c for c in profiles if c.distinct > 1 and 2 * c.filled >= c.rows]
    non_id_cols = [c for c in candidates if not c.is_identifier]
    entities = [c for c in candidates if c.is_identifier and not c.is_unique][:1]
    numeric_cols = [c for c in non_id_cols if c.slot in ("whole", "real")]
    measures = sorted(
        (c for c in numeric_cols if not c.is_ordinal), key=lambda c: -c.distinct
    )[:MAX_MEASURES]
    text_cols = [c for c in non_id_cols if c.slot == "text"]
    # Prefer low-cardinality columns with few nulls, which give the clearest breakdowns.
    categories = sorted(
        (c for c in text_cols if not c.is_unique), key=lambda c: (c.distinct, -c.filled)
    )[:MAX_BREAKDOWNS]
    key_cols = [c for c in text_cols if c.is_unique]

    charts = [Chart("Rows", "number", None, "rows", bucket="'all'")]
    charts += [
        _build_time_chart(column) for column in non_id_cols if column.slot == "time"
    ]
    charts += [_build_breakdown_chart(column) for column in categories]
    charts += [
        _build_entity_chart(entity, dimension)
        for entity in entities
        for dimension in categories
    ]
    charts += [
        _build_histogram(column) for column in numeric_cols if column.is_ordinal
    ][:MAX_MEASURES]
    for measure in measures:
        if key_cols and not categories:
            charts.append(
                _build_measure_chart(
                    measure, key_cols[0], "sum" if measure.slot == "whole" else "mean"
                )
            )
        else:
            charts.append(_build_histogram(measure))
    for measure in measures[:2] if categories else ():
        if measure.slot == "whole" and not measure.is_per_group:
            charts += [
                _build_measure_chart(measure, dimension, "sum")
                for dimension in categories
            ]
        charts.append(_build_measure_chart(measure, categories[0], "mean"))
    return charts


def _label_expr(column: ColumnProfile) -> str:
    return f"string({identifier(column.name)})"


def _build_breakdown_chart(column: ColumnProfile) -> Chart:
    chart_type = "pie" if column.distinct <= MAX_PIE_SLICES else "bar"
    return Chart(
        f"Rows by {column.name}", chart_type, column.name, "rows", _label_expr(column)
    )


def _build_entity_chart(entity: ColumnProfile, dimension: ColumnProfile) -> Chart:
    title = f"Distinct {entity.name} by {dimension.name}"
    measure = f"count(distinct {entity.name})"
    return Chart(
        title,
        "bar",
        dimension.name,
        measure,
        _label_expr(dimension),
        once_per=_label_expr(entity),
    )


def _build_time_chart(column: ColumnProfile) -> Chart:
    span_days = (column.most - column.least).total_seconds() / 86400
    grain = next(
        (
            name
            for name, (grain_days, _) in TIME_GRAINS.items()
            if span_days / grain_days <= MAX_TIME_POINTS
        ),
        "year",
    )
    bucket = TIME_GRAINS[grain][1](f"CAST({identifier(column.name)} AS timestamp_ntz)")
    return Chart(
        f"Rows per {grain} of {column.name}", "line", column.name, "rows", bucket
    )


def _build_histogram(column: ColumnProfile) -> Chart:
    """Build a histogram with power-of-two bins, which suit long-tailed counts and amounts.

    Low-cardinality integer columns get one bin per value instead.
    """
    value = identifier(column.name)
    bin_edge = f"if(abs({value}) < 1, 0, signum({value}) * pow(2, floor(log2(abs(double({value}))))))"
    is_low_cardinality = column.slot == "whole" and column.distinct <= MAX_BARS
    bucket = (
        f"string({value if is_low_cardinality else f'try_cast({bin_edge} AS bigint)'})"
    )
    return Chart(
        f"Distribution of {column.name}", "histogram", column.name, "rows", bucket
    )


def _build_measure_chart(
    measure: ColumnProfile, dimension: ColumnProfile, aggregate: str
) -> Chart:
    title = f"{'Total' if aggregate == 'sum' else 'Mean'} {measure.name} by {dimension.name}"
    return Chart(
        title,
        "bar",
        dimension.name,
        f"{aggregate}({measure.name})",
        _label_expr(dimension),
        identifier(measure.name),
        aggregate,
    )


def _sum_by_bucket(model: DataFrame, charts: Mapping[int, Chart]) -> DataFrame:
    stack_args = ", ".join(
        f"{chart_no}, {chart.bucket}, double({chart.value})"
        for chart_no, chart in charts.items()
    )
    return (
        model.selectExpr(
            f"stack({len(charts)}, {stack_args}) AS (chart_no, bucket, value)"
        )
        .groupBy("chart_no", "bucket")
        .agg(expr("sum(value) AS total"), expr("count(value) AS rows"))
    )


def _count_distinct_by_bucket(
    model: DataFrame, charts: Mapping[int, Chart], entity_expr: str
) -> DataFrame:
    """Count the distinct IDs in each chart bucket.

    Distinct counts are additive across disjoint sets of IDs, so rows are shuffled once by ID before being expanded per chart.
    """
    stack_args = ", ".join(f"{chart_no}, bucket_{chart_no}" for chart_no in charts)
    num_partitions = max(
        -(-model.count() // _ROWS_PER_TASK),
        model.sparkSession.sparkContext.defaultParallelism,
    )

    def count_entities(df: DataFrame) -> DataFrame:
        return (
            df.selectExpr(
                "entity", f"stack({len(charts)}, {stack_args}) AS (chart_no, bucket)"
            )
            .groupBy("chart_no", "bucket", "entity")
            .agg(expr("count(*) AS rows"))
            .groupBy("chart_no", "bucket")
            .agg(expr("double(count(entity)) AS total"), expr("sum(rows) AS rows"))
        )

    bucket_exprs = (
        f"{chart.bucket} AS bucket_{chart_no}" for chart_no, chart in charts.items()
    )
    projected_df = model.selectExpr(f"{entity_expr} AS entity", *bucket_exprs)
    partial_counts = apply_with_skew_handling(
        projected_df,
        "entity",
        together=lambda df: count_entities(df.repartition(num_partitions, "entity")),
        apart=count_entities,
    )
    return partial_counts.groupBy("chart_no", "bucket").agg(
        expr("sum(total) AS total"), expr("sum(rows) AS rows")
    )


def _compute_bucket_totals(model: DataFrame, charts: list[Chart]) -> DataFrame:
    """Compute ``total`` and ``rows`` for each ``chart_no`` and ``bucket``."""
    total_dfs = []
    for entity_expr in dict.fromkeys(chart.once_per for chart in charts):
        group = {
            chart_no: chart
            for chart_no, chart in enumerate(charts, 1)
            if chart.once_per == entity_expr
        }
        total_dfs.append(
            _count_distinct_by_bucket(model, group, entity_expr)
            if entity_expr
            else _sum_by_bucket(model, group)
        )
    return reduce(DataFrame.union, total_dfs)


def compute_chart_data(
    model_name: str, model: DataFrame, charts: list[Chart]
) -> DataFrame:
    """Compute the data points of all ``charts``, with ``point_no`` giving the display order.

    Bars and slices outside the top ten are rolled up into one bucket, so each chart still covers all rows. The top ten
    are found without collecting all of a chart's buckets in one task, so high-cardinality columns are supported.
    """
    metadata_structs = ", ".join(
        f"named_struct('title', {literal(chart.title)}, 'chart_type', '{chart.chart_type}', "
        f"'dimension', {literal(chart.dimension)}, "
        f"'measure', {literal(chart.measure)}, 'is_mean', {chart.aggregate == 'mean'})"
        for chart in charts
    )
    is_ranked = "chart_type IN ('bar', 'pie')"
    rank_expr = "row_number() OVER (PARTITION BY chart_no ORDER BY if(is_mean, rows, total) DESC, total DESC, bucket)"
    sort_order = f"is_rest, if({is_ranked}, -value, try_cast(bucket AS double)) NULLS LAST, bucket NULLS LAST"
    metadata_expr = f"inline(array(element_at(array({metadata_structs}), chart_no)))"
    buckets = _compute_bucket_totals(model, charts).selectExpr(
        f"{literal(model_name)} AS model", "*", metadata_expr
    )
    buckets = materialize(buckets, "buckets")
    top_buckets = buckets.selectExpr(
        "chart_no AS of_chart", "bucket AS shown", f"{rank_expr} AS place"
    )
    top_buckets = broadcast(top_buckets.filter(f"place <= {MAX_BARS}"))
    return (
        buckets.join(
            top_buckets, expr("chart_no = of_chart AND bucket <=> shown"), "left"
        )
        .selectExpr("*", f"{is_ranked} AND place IS NULL AS is_rest")
        .groupBy(
            *_CHART_METADATA_COLUMNS.split(", "),
            "is_mean",
            "is_rest",
            expr("if(is_rest, '(other)', bucket) AS bucket"),
        )
        .agg(
            expr("if(is_mean, try_divide(sum(total), sum(rows)), sum(total)) AS value")
        )
        .selectExpr(
            *_CHART_METADATA_COLUMNS.split(", "),
            f"row_number() OVER (PARTITION BY chart_no ORDER BY {sort_order}) AS point_no",
            "coalesce(bucket, '(none)') AS bucket",
            "value",
        )
    )


def build_dashboards(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per model, chart and data point. Models are scanned repeatedly, so materialize expensive ones."""
    dashboards = (
        compute_chart_data(name, model, choose_charts(profile_columns(model)))
        for name, model in models.items()
    )
    return reduce(DataFrame.union, dashboards)
