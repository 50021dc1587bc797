"""Load the arrays in JSON files as typed child tables, so that they can be queried without a hand-written model.

The files are scanned twice, however many there are: once to find their array columns, and once to materialize the
elements of all those columns. Each column's elements are then loaded as if they were the records of a file.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.functions import json_text
from tripmart.operators.schema_inference import (
    InferredColumn,
    extract_arrays,
    infer_schemas,
)
from tripmart.plans.load_json import (
    FileLoad,
    unpivot_tables,
    disambiguate_table_names,
    draft_file_tables,
    publish_loads,
)
from tripmart.session import materialize, temporary_tables
from tripmart.sources.bucket import derive_table_name
from tripmart.storage.warehouse import Warehouse

_LINEAGE_COLUMNS = {"line_no": "bigint", "element_no": "int"}


def _explode_to_records(
    lines_df: DataFrame, children: Mapping[str, tuple[str, InferredColumn]]
) -> DataFrame:
    """Explode arrays into a line table with one record per element, using the child id as its ``object_key``.

    ``children`` maps each id to its parent's key and column. Non-object elements become ``{"value": element}``.
    """
    array_paths = [
        {"child": child_id, "object_key": key, "path": column.path_key}
        for child_id, (key, column) in children.items()
    ]
    paths_df = lines_df.sparkSession.createDataFrame(pa.Table.from_pylist(array_paths))
    parents_df = lines_df.join(paths_df, "object_key", "left_semi").filter(
        "contains(line, '[')"
    )
    arrays_df = extract_arrays(parents_df, keep=["object_key", "line_no"]).join(
        paths_df, ["object_key", "path"]
    )
    elements_df = arrays_df.selectExpr(
        "child", "line_no", f"posexplode({json_text.array_elements('array')})"
    )
    line_expr = (
        """if(startswith(col, '{'), col, concat('{"value":', col, '}')) AS line"""
    )
    records_df = elements_df.selectExpr(
        "child AS object_key", "line_no", "pos + 1 AS element_no", line_expr
    )
    return materialize(records_df, "elements").selectExpr(
        "*", "struct(line_no, element_no) AS position"
    )


def _draft_child_tables(
    warehouse: Warehouse,
    lines_df: DataFrame,
    array_columns: list[tuple[str, InferredColumn]],
) -> list[FileLoad]:
    children = {str(i): array_column for i, array_column in enumerate(array_columns)}
    table_names = disambiguate_table_names(
        {
            (key, column.name): f"{derive_table_name(key)}__{column.name}"
            for key, column in array_columns
        }
    )
    table_names_by_child = dict(zip(children, table_names.values()))
    with temporary_tables(warehouse.spark):
        elements_df = _explode_to_records(lines_df, children)
        loads = draft_file_tables(
            warehouse,
            elements_df,
            infer_schemas(elements_df),
            table_names_by_child,
            [*_LINEAGE_COLUMNS],
        )
    return [
        replace(load, object_key=key, array_column=column.name)
        for load, (key, column) in zip(loads, array_columns)
    ]


def load_child_tables(warehouse: Warehouse, lines_df: DataFrame) -> list[FileLoad]:
    """Create or replace a table ``raw.<file>__<column>`` for each array column of each file in a line table.

    Each row holds one element, flattened, cleaned and typed like a file record, and references its parent by
    ``_line_no`` and ``_element_no`` (1-based). Returns a load result for each child table and each invalid file.
    """
    lines_df = lines_df.select("object_key", "line_no", "line")
    schemas = sorted(infer_schemas(lines_df).items())
    array_columns = [
        (key, column)
        for key, schema in schemas
        for column in schema.columns
        if column.has_arrays
    ]
    failed_loads = [
        FileLoad(key, "failed", schema.flaw) for key, schema in schemas if schema.flaw
    ]
    return publish_loads(
        warehouse,
        (
            _draft_child_tables(warehouse, lines_df, array_columns)
            if array_columns
            else []
        )
        + failed_loads,
    )


def unpivot_child_tables(warehouse: Warehouse, loads: list[FileLoad]) -> DataFrame:
    """Unpivot the child tables to one row per cell."""
    return unpivot_tables(
        warehouse, loads, _LINEAGE_COLUMNS, labels=["object_key", "array_column"]
    )
