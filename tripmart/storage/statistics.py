"""What is known about a stored table without reading it: counts that were taken while it was written.

They are published with the table and travel with every scan of it, by path or through the catalog. A join can so
choose its strategy, and a check can pass, without a job of its own.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DatetimeType,
    NumericType,
    StringType,
    StructField,
)

from tripmart.functions.quoting import identifier

# The option of a Parquet scan that holds its table's statistics as JSON.
STATISTICS_OPTION = "tripmart.statistics"

_FIXED_WIDTH_BYTES = 16


@dataclass(frozen=True)
class TableStatistics:
    """A table's rows, and per column its nulls and a bound on its uncompressed bytes, as far as they are known."""

    rows: int
    nulls: dict[str, int] = field(default_factory=dict)
    max_bytes: dict[str, int] = field(default_factory=dict)

    def __add__(self, other: TableStatistics) -> TableStatistics:
        def added(own: dict[str, int], others: dict[str, int]) -> dict[str, int]:
            return {
                name: count + others[name]
                for name, count in own.items()
                if name in others
            }

        nulls = added(self.nulls, other.nulls)
        max_bytes = added(self.max_bytes, other.max_bytes)
        return TableStatistics(self.rows + other.rows, nulls, max_bytes)

    def to_json(self) -> str:
        return json.dumps(asdict(self))


def _column_size_expr(column: StructField) -> str:
    """A SQL aggregate for a column's bytes. Nested values would have to be serialised, so theirs stay unknown."""
    if isinstance(column.dataType, StringType | BinaryType):
        return f"coalesce(sum(octet_length({identifier(column.name)})), 0)"
    is_fixed = isinstance(column.dataType, NumericType | BooleanType | DatetimeType)
    return f"{_FIXED_WIDTH_BYTES} * count(*)" if is_fixed else "NULL"


def write_with_statistics(
    rows: DataFrame, write: Callable[[DataFrame], None]
) -> TableStatistics:
    """Run ``write`` on ``rows`` and count them on their way. It must not shuffle them, or a retry would count twice."""
    observation = Observation()
    nulls = ", ".join(f"count(*) - count({identifier(name)})" for name in rows.columns)
    sizes = ", ".join(map(_column_size_expr, rows.schema))
    counts = expr(
        f"to_json(array(array(count(*)), array({nulls}), array({sizes}))) AS counts"
    )
    write(rows.observe(observation, counts))
    (count,), nulls, sizes = json.loads(observation.get["counts"])
    known_sizes = {
        name: size for name, size in zip(rows.columns, sizes) if size is not None
    }
    return TableStatistics(count, dict(zip(rows.columns, nulls)), known_sizes)


def known_statistics(table: DataFrame) -> TableStatistics | None:
    """The statistics of a warehouse's table, if ``table`` is no more than some of its columns, unchanged."""
    plan = table._jdf.queryExecution().optimizedPlan()
    scan = plan.child() if plan.nodeName() == "Project" else plan
    if scan.nodeName() != "LogicalRelation" or not plan.outputSet().subsetOf(
        scan.outputSet()
    ):
        return None
    if scan.relation().getClass().getSimpleName() != "HadoopFsRelation":
        return None
    stated = scan.relation().options().get(STATISTICS_OPTION)
    return TableStatistics(**json.loads(stated.get())) if stated.isDefined() else None
