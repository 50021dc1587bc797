"""Column catalog with each column's position, type, description and exact row, null and distinct counts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tripmart.functions.quoting import literal
from tripmart.models.descriptions import get_column_description
from tripmart.operators.value_counts import IS_NULL, value_counts

CATALOG_TABLE = "reports.column_catalog"


def column_catalog(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column in the schemas of ``relations``. Counts are zero for an empty relation."""
    spark = next(iter(relations.values())).sparkSession
    values_sql = ", ".join(
        f"({literal(name)}, {literal(field.name)}, {ordinal}, {literal(field.dataType.simpleString())}, "
        f"{literal(get_column_description(field))})"
        for name, relation in relations.items()
        for ordinal, field in enumerate(relation.schema, start=1)
    )
    metadata_df = spark.sql(f"VALUES {values_sql}").toDF(
        "relation", "column_name", "ordinal", "data_type", "description"
    )
    relation_counts = (
        value_counts(table).withColumn("relation", lit(name))
        for name, table in relations.items()
    )
    value_counts_df = reduce(DataFrame.union, relation_counts)
    stats_df = value_counts_df.groupBy("relation", "column_name").agg(
        expr("sum(row_count) AS row_count"),
        expr(f"sum(if({IS_NULL}, row_count, 0)) AS null_count"),
        expr(f"count_if(NOT {IS_NULL}) AS distinct_count"),
    )
    return metadata_df.join(stats_df, ["relation", "column_name"], "left").fillna(0)
