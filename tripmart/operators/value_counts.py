"""Count the frequency of every value in every column of a table, using one scan and one shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    TimestampNTZType,
)

from tripmart.functions.quoting import identifier, literal

SLOTS = {"text": "string", "whole": "bigint", "real": "double", "time": "timestamp_ntz"}
IS_NULL = "(" + " AND ".join(f"{slot} IS NULL" for slot in SLOTS) + ")"


def slot_for_type(data_type: DataType) -> str:
    """Return the slot (typed value column) in which :func:`value_counts` stores values of this type."""
    if isinstance(data_type, IntegralType):
        return "whole"
    if isinstance(data_type, FloatType | DoubleType):
        return "real"
    if isinstance(data_type, TimestampNTZType | DateType):
        return "time"
    return "text"


def slot_values_sql(
    value_expr: str, target_slot: str, slots: Mapping[str, str] = SLOTS
) -> str:
    """Return comma-separated SQL expressions, one per slot: ``value_expr`` in ``target_slot``, typed nulls elsewhere."""
    return ", ".join(
        f"CAST({value_expr if slot == target_slot else 'NULL'} AS {sql_type})"
        for slot, sql_type in slots.items()
    )


def value_counts(
    df: DataFrame, expressions: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per column and value: ``column_name``, the value in its ``SLOTS`` column, and ``row_count``.

    Null is counted as a value, with all slots null. ``expressions`` optionally maps a column name to a SQL expression
    of the same type to count instead. Counts are partially aggregated before the shuffle, so frequent values
    cause no skew, and shuffled rows stay narrow, unlike with multiple distinct aggregates.
    """
    stack_args = []
    for field in df.schema:
        value_expr = (expressions or {}).get(field.name, identifier(field.name))
        stack_args.append(
            f"{literal(field.name)}, {slot_values_sql(value_expr, slot_for_type(field.dataType))}"
        )
    return (
        df.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, {', '.join(SLOTS)})"
        )
        .groupBy("column_name", *SLOTS)
        .agg(expr("count(*) AS row_count"))
    )
