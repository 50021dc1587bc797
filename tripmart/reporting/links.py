"""Discover candidate join keys between tables without declared keys, based on overlapping column values.

To avoid pairwise column joins, an inverted index maps each value to the columns that contain it. Values with the
same set of columns are aggregated before the column pairs are generated. All counts are exact.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.functions.quoting import identifier, literal
from tripmart.plans.load_json import get_current_loads
from tripmart.session import materialize, temporary_tables
from tripmart.storage.warehouse import Warehouse

LINKS_TABLE = "reports.table_links"
KEY_TYPES = ("string", "bigint")


def _unpivot_key_columns(
    tables: Mapping[str, DataFrame],
) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Return the non-null values of all candidate key columns, and the (table, column) pair for each ``column_no``."""
    columns, unpivoted_dfs = [], []
    for name, table in tables.items():
        stack_args = ["NULL::int, NULL::tinyint, NULL::string"]
        for position, (column, data_type) in enumerate(table.dtypes):
            if data_type in KEY_TYPES:
                stack_args.append(
                    f"{len(columns)}, {KEY_TYPES.index(data_type)}Y, string(c{position})"
                )
                columns.append((name, column))
        # Reference columns by position, since their names may differ only in case.
        positional_df = table.toDF(
            *(f"c{position}" for position in range(len(table.columns)))
        )
        unpivoted_dfs.append(
            positional_df.selectExpr(
                f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_no, type, value)"
            )
        )
    return reduce(DataFrame.union, unpivoted_dfs).filter("value IS NOT NULL"), columns


def discover_links(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per ordered pair of same-typed string or integer columns in different tables that share a value.

    ``coverage`` is the fraction of the child's distinct values found in the parent, and ``orphan_rows`` counts the
    child rows with no match. A parent with zero ``parent_repeats`` is a candidate key. Values are compared exactly;
    empty strings count as values and nulls are ignored.
    """
    unpivoted_df, columns = _unpivot_key_columns(tables)
    counts = unpivoted_df.groupBy("type", "value", "column_no").count()
    inverted_index = counts.groupBy("type", "value").agg(
        expr("sort_array(collect_list(struct(column_no, count))) AS own")
    )
    by_column_set = inverted_index.selectExpr(
        "own.column_no AS holders", "inline(own)"
    ).groupBy("holders", "column_no")
    agg_exprs = (
        "count(*) AS n_values",
        "sum(count) AS n_rows",
        "count_if(count > 1) AS repeats",
    )
    column_set_stats = materialize(by_column_set.agg(*map(expr, agg_exprs)), "holders")

    totals = column_set_stats.groupBy("column_no").sum("n_values", "n_rows", "repeats")
    pairs = column_set_stats.selectExpr(
        "column_no AS child", "explode(holders) AS parent", "n_values", "n_rows"
    )
    overlaps = pairs.groupBy("child", "parent").sum("n_values", "n_rows")
    names_sql = ", ".join(
        f"array({literal(table)}, {literal(column)})"
        for table, column in columns or [("", "")]
    )
    return (
        overlaps.toDF("child", "parent", "shared_values", "shared_rows")
        .join(
            totals.toDF("child", "child_values", "child_rows", "child_repeats"), "child"
        )
        .join(
            totals.toDF("parent", "parent_values", "parent_rows", "parent_repeats"),
            "parent",
        )
        .withColumn("names", expr(f"array({names_sql})"))
        .filter("names[child][0] != names[parent][0]")
        .selectExpr(
            "names[child][0] AS child_table",
            "names[child][1] AS child_column",
            "names[parent][0] AS parent_table",
            "names[parent][1] AS parent_column",
            "child_values",
            "parent_values",
            "shared_values",
            "child_rows - shared_rows AS orphan_rows",
            "parent_repeats",
            "shared_values / child_values AS coverage",
        )
    )


def publish_links(
    warehouse: Warehouse, declared_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Publish the links among the raw ``declared_tables`` and the bucket-loaded tables, which are named by object key.

    Array columns, such as the bookings' Segment, are excluded. Returns the published table.
    """
    tables = {name: table.drop("Segment") for name, table in declared_tables.items()}
    for load in get_current_loads(warehouse):
        scalar_cols = {
            name: column.name
            for name, column in load.columns.items()
            if not column.has_arrays
        }
        tables[load.object_key] = (
            warehouse.read(load.table)
            .select(*map(identifier, scalar_cols))
            .toDF(*scalar_cols.values())
        )
    if not tables:
        raise LookupError(f"There are no raw tables in {warehouse.root}.")
    with temporary_tables(warehouse.spark):
        return warehouse.replace(LINKS_TABLE, discover_links(tables))
