"""Load all incoming records into one flat table with schema evolution.

The table always matches what the schemaless loader would produce from all records in arrival order. The cost of an
increment is proportional to its size: the counts used for schema inference are additive, and datetimes are detected
on a stored sample of the records that hold each column's first values. New columns are simply appended. The table
is rebuilt from the stored source lines only when a new value changes the type or cleaning of an existing column.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripmart.operators import timestamps
from tripmart.operators.schema_inference import (
    InferredColumn,
    add_counts,
    schema_from_counts,
)
from tripmart.plans.load_json import (
    POSITION_COLUMN,
    FileLoad,
    unpivot_tables,
    flatten_and_clean,
    resolve_column_names,
    get_text_columns,
)
from tripmart.session import materialize
from tripmart.sources.json_lines import IS_BAD, IS_RECORD, parse_lines
from tripmart.storage.merge import filter_new_lines
from tripmart.storage.warehouse import TableVersion, Warehouse

FLAT_TABLE = "raw.evolving"
SOURCE_LINES_TABLE = "raw.evolving_source"
BAD_LINES_TABLE = "quarantine.evolving_bad_lines"
SCHEMA_CHANGES_TABLE = "reports.evolving_schema_changes"

_COUNTS_TABLE = "intermediate.evolving_counts"
_SAMPLE_TABLE = "intermediate.evolving_sample"
_JOB_NAME = "evolving_table"
_LINEAGE_COLUMNS = ("object_key", "line_no")
_CHANGES_SCHEMA = (
    "arrival_day string, column_name string, old_type string, new_type string"
)


def _column_signature(column: InferredColumn) -> list:
    """Return the properties that determine a column's values, excluding datetime detection."""
    return [
        list(column.path),
        column.data_type,
        column.has_arrays,
        column.is_plain_text and column.has_utc_marker,
    ]


def _stored(warehouse: Warehouse, table_name: str) -> DataFrame | None:
    return warehouse.read(table_name) if warehouse.current(table_name) else None


def _draft_flat_table(
    warehouse: Warehouse,
    day: str,
    source_draft: TableVersion,
    columns: dict[str, InferredColumn],
) -> tuple:
    """Return the drafts that load the lines in ``source_draft`` into the flat table, and the resulting schema."""
    old_schema = warehouse.progress(_JOB_NAME) or {}
    new_lines_df = warehouse.read(source_draft)
    all_lines_df = warehouse.read(warehouse.added_to_current(source_draft))
    is_compatible = old_schema and all(
        name in columns and old_spec["values"] == _column_signature(columns[name])
        for name, old_spec in old_schema.items()
    )
    candidates_df = (
        warehouse.read(_SAMPLE_TABLE).union(new_lines_df)
        if is_compatible
        else all_lines_df
    )
    cleaned_df = flatten_and_clean(candidates_df, columns)
    text_columns = get_text_columns(columns)
    positions_df = timestamps.first_non_null(
        cleaned_df, POSITION_COLUMN, text_columns
    ).select(col(POSITION_COLUMN).alias("position"))
    sample_draft = warehouse.draft(
        _SAMPLE_TABLE,
        candidates_df.join(positions_df, "position", "left_semi").select(
            candidates_df.columns
        ),
    )
    datetime_columns = timestamps.find_datetime_columns(
        flatten_and_clean(warehouse.read(sample_draft), columns),
        POSITION_COLUMN,
        text_columns,
    )

    new_schema = {
        name: {
            "values": _column_signature(column),
            "type": "timestamp_ntz" if name in datetime_columns else column.data_type,
        }
        for name, column in columns.items()
    }
    can_append = is_compatible and all(
        new_schema[name] == old_spec for name, old_spec in old_schema.items()
    )
    flat_df = flatten_and_clean(
        new_lines_df if can_append else all_lines_df, columns, _LINEAGE_COLUMNS
    ).drop(POSITION_COLUMN)
    flat_draft = (warehouse.draft_append if can_append else warehouse.draft)(
        FLAT_TABLE, timestamps.convert_datetime_columns(flat_df, datetime_columns)
    )
    column_types = (
        (
            name,
            *(schema.get(name, {}).get("type") for schema in (old_schema, new_schema)),
        )
        for name in old_schema | new_schema
    )
    changes = [
        (day, name, old_type, new_type)
        for name, old_type, new_type in column_types
        if old_type != new_type
    ]
    changes_df = warehouse.spark.createDataFrame(changes, _CHANGES_SCHEMA).coalesce(1)
    return [
        flat_draft,
        sample_draft,
        *(
            [warehouse.draft_append(SCHEMA_CHANGES_TABLE, changes_df)]
            if changes
            else []
        ),
    ], new_schema


def _append_day(warehouse: Warehouse, day: str, lines_df: DataFrame) -> None:
    bad_lines_df = lines_df.filter(IS_BAD).selectExpr(
        *_LINEAGE_COLUMNS, "arrived_at", "make_valid_utf8(line) AS line"
    )
    records_df = lines_df.filter(IS_RECORD).selectExpr(
        *_LINEAGE_COLUMNS, "struct(arrived_at, object_key, line_no) AS position", "line"
    )
    source_draft = warehouse.draft(SOURCE_LINES_TABLE, records_df)
    counts_draft = warehouse.draft(
        _COUNTS_TABLE,
        add_counts(_stored(warehouse, _COUNTS_TABLE), warehouse.read(source_draft)),
    )
    drafts, table_schema = [], {}
    if (inferred_schema := schema_from_counts(warehouse.read(counts_draft))).columns:
        drafts, table_schema = _draft_flat_table(
            warehouse,
            day,
            source_draft,
            resolve_column_names(inferred_schema, _LINEAGE_COLUMNS),
        )
    drafts += [
        warehouse.added_to_current(source_draft),
        counts_draft,
        warehouse.draft_append(BAD_LINES_TABLE, bad_lines_df),
    ]
    warehouse.publish(*drafts, progress={_JOB_NAME: table_schema})


def append_records(warehouse: Warehouse, feed: DataFrame) -> None:
    """Append the line table ``feed`` day by day, skipping already loaded lines and quarantining malformed ones.

    Added, removed and retyped columns are reported per day. While column names collide, records are still stored
    but the flat table is left unchanged; it catches up once the collision is resolved.
    """
    lines_df = feed.select(*_LINEAGE_COLUMNS, "arrived_at", "line")
    for table_name in (SOURCE_LINES_TABLE, BAD_LINES_TABLE):
        lines_df = filter_new_lines(warehouse, table_name, lines_df)
    lines_df = parse_lines(lines_df, (), allow_nan=True).filter("line_kind != 'blank'")
    lines_df = materialize(
        lines_df.selectExpr("*", "coalesce(string(date(arrived_at)), 'none') AS day"),
        "feed",
        "day",
    )
    for (day,) in sorted(lines_df.select("day").distinct().collect()):
        _append_day(warehouse, day, lines_df.filter(col("day") == day))


def unpivot_flat_table(warehouse: Warehouse) -> DataFrame:
    """The flat table as one row per non-null cell; none while column names collide."""
    loads = []
    if table_schema := warehouse.progress(_JOB_NAME):
        inferred_columns = resolve_column_names(
            schema_from_counts(warehouse.read(_COUNTS_TABLE)), _LINEAGE_COLUMNS
        )
        columns = {
            name: replace(
                inferred_columns[name],
                holds_times=table_schema[name]["type"] == "timestamp_ntz",
            )
            for name in inferred_columns
        }
        loads.append(
            FileLoad(
                FLAT_TABLE,
                "loaded",
                columns=columns,
                table=warehouse.current(FLAT_TABLE),
            )
        )
    return unpivot_tables(
        warehouse, loads, {"object_key": "string", "line_no": "bigint"}
    )
