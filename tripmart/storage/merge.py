"""Merge changes into a stored table by rewriting only the affected partitions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tripmart.operators.skew import LookupTable
from tripmart.session import cached
from tripmart.storage.bucketed import BucketedTable
from tripmart.storage.warehouse import TableVersion, Warehouse


def collect_partition_values(df: DataFrame, partition_by: str) -> list[date | None]:
    """Collect the distinct partition days or months. The result is bounded by the date range, not the row count."""
    return [row[0] for row in df.select(partition_by).distinct().collect()]


def build_partition_filter(partition_by: str, values: list[date | None]) -> Column:
    """Build a filter on the given partition values that allows partition pruning."""
    dates = (
        ", ".join(f"DATE '{value}'" for value in values if value is not None) or "NULL"
    )
    return expr(
        f"{partition_by} IN ({dates})"
        + (f" OR {partition_by} IS NULL" if None in values else "")
    )


def select_affected_partitions(
    target_df: DataFrame, source_df: DataFrame, partition_by: str
) -> DataFrame:
    """Filter ``target_df`` to the partitions present in ``source_df``."""
    return target_df.filter(
        build_partition_filter(
            partition_by, collect_partition_values(source_df, partition_by)
        )
    )


def filter_new_lines(warehouse: Warehouse, name: str, lines_df: DataFrame) -> DataFrame:
    """Return the lines not yet in table ``name``, by ``object_key`` and ``line_no``. Only their files are compared."""
    if warehouse.current(name) is None:
        return lines_df
    existing_df = LookupTable(lines_df.select("object_key")).join(
        warehouse.read(name), "object_key", how="left_semi"
    )
    return lines_df.join(existing_df, ["object_key", "line_no"], "left_anti").select(
        lines_df.columns
    )


def draft_merge(
    warehouse: Warehouse,
    name: str,
    changes_df: DataFrame,
    partition_by: str,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    moving_key: str | None = None,
) -> TableVersion:
    """Draft a table version with the affected partitions replaced by ``merge_fn(existing rows, changes_df)``.

    A partition is affected if ``changes_df`` has rows for it. If a change can move a row to another partition, pass
    the key column as ``moving_key``: partitions that contain a changed key are then rewritten too, at the cost of
    scanning that one column.
    """
    if warehouse.current(name) is None:
        return warehouse.draft(
            name, merge_fn(changes_df.limit(0), changes_df), partition_by
        )
    target_df = warehouse.read(name)
    with cached(changes_df):
        affected_df = changes_df.select(partition_by)
        if moving_key:
            matched_df = LookupTable(changes_df.select(moving_key)).join(
                target_df, moving_key, how="left_semi"
            )
            affected_df = affected_df.union(matched_df.select(partition_by))
        partitions = collect_partition_values(affected_df, partition_by)
        merged_df = merge_fn(
            target_df.filter(build_partition_filter(partition_by, partitions)),
            changes_df,
        )
        return warehouse.added_to_current(
            warehouse.draft(name, merged_df, partition_by), drop=partitions
        )


def compact(warehouse: Warehouse, name: str) -> None:
    """Compact the output of multiple appends into well-sized files in one folder, without changing the data.

    Only partitions or buckets that span multiple folders are rewritten. Like any write, this must not run
    concurrently with the job that writes the table.
    """
    table_df = warehouse.read(name)
    version = warehouse.current(name)
    if version.layout:
        table = BucketedTable(
            warehouse, name, version.layout.key, version.layout.spread_by
        )
        warehouse.publish(table.draft_compacted())
    elif version.partition_by is None:
        if len(version.folders) > 1:
            warehouse.replace(name, table_df.hint("rebalance"))
    elif fragmented := [
        value
        for value, num_folders in Counter(version.partitions).items()
        if num_folders > 1
    ]:
        df = table_df.filter(build_partition_filter(version.partition_by, fragmented))
        warehouse.publish(
            warehouse.added_to_current(
                warehouse.draft(name, df, version.partition_by), fragmented
            )
        )
