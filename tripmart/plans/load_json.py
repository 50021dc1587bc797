"""Load JSON files that have no declared schema, each into its own flat, typed table.

A single pass over all files infers each file's *load plan*: its columns, their types, and which of them need
cleaning or timestamp conversion. Files with the same plan are then projected and written in one job.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from itertools import chain

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tripmart.functions.quoting import identifier, literal
from tripmart.operators import normalize, timestamps
from tripmart.operators.schema_inference import (
    FileSchema,
    InferredColumn,
    infer_schema,
    infer_schemas,
    project_records,
    deduplicate_column_names,
)
from tripmart.operators.value_counts import slot_values_sql
from tripmart.plans.manifest import Manifest, iter_batches
from tripmart.session import materialize, run_concurrently, temporary_tables
from tripmart.sources.bucket import Bucket, BucketObject, derive_table_name
from tripmart.storage.warehouse import TABLE_NO_COLUMN, TableVersion, Warehouse

logger = logging.getLogger(__name__)

BUCKET_MANIFEST_TABLE = "reports.bucket_manifest"
# Up to this many plans, each runs a filtered scan of all lines. Above it, the lines are first partitioned by plan.
MAX_FILTERED_SCANS = 3
POSITION_COLUMN = "_position"

_VALUE_COLUMN_TYPES = {
    "long_value": "bigint",
    "double_value": "double",
    "time_value": "timestamp_ntz",
    "text_value": "string",
    "json_value": "string",
}
_VALUE_COLUMN_BY_TYPE = {
    "tinyint": "long_value",
    "bigint": "long_value",
    "double": "double_value",
    "timestamp_ntz": "time_value",
    "string": "text_value",
}


@dataclass(frozen=True)
class FileLoad:
    """The load result for one file. Any status other than 'loaded' leaves its table unchanged.

    'skipped', 'failed' and 'collision' are determined by the input files. 'error' indicates a storage or cluster
    failure, so a retry may succeed.
    """

    object_key: str
    status: str
    reason: str | None = None
    rows: int | None = None
    columns: dict[str, InferredColumn] = field(default_factory=dict)
    table: TableVersion | None = None
    array_column: str | None = None

    @property
    def table_name(self) -> str:
        return derive_table_name(self.object_key)

    @property
    def converted(self) -> list[str]:
        return get_timestamp_columns(self.columns)

    def as_entry(self) -> dict:
        """Return the fields of this result that are stored in the manifest."""
        entry = {"status": self.status, "reason": self.reason}
        counts = {
            "row_count": self.rows,
            "column_count": len(self.columns),
            "datetime_columns": len(self.converted),
        }
        return (
            entry | counts | {"plan": serialize_load_plan(self.columns)}
            if self.table
            else entry
        )


def resolve_column_names(
    schema: FileSchema, link_columns: Sequence[str] = ()
) -> dict[str, InferredColumn]:
    """Key a file's columns by unique stored names that avoid the internal columns and ``link_columns``."""
    reserved = [
        POSITION_COLUMN,
        TABLE_NO_COLUMN,
        *(f"_{link}" for link in link_columns),
    ]
    return dict(
        zip(
            deduplicate_column_names(
                [column.name for column in schema.columns], reserved
            ),
            schema.columns,
        )
    )


def get_text_columns(columns: Mapping[str, InferredColumn]) -> list[str]:
    return [
        name
        for name, column in columns.items()
        if column.is_plain_text and column.non_null
    ]


def get_timestamp_columns(columns: Mapping[str, InferredColumn]) -> list[str]:
    return [name for name, column in columns.items() if column.holds_times]


def serialize_load_plan(columns: Mapping[str, InferredColumn]) -> str:
    """Serialize the column metadata that maps a file's records to rows as JSON, capping non-null counts at 1."""
    return json.dumps(
        {
            name: asdict(replace(column, non_null=min(column.non_null, 1)))
            for name, column in columns.items()
        }
    )


def flatten_and_clean(
    lines: DataFrame,
    columns: Mapping[str, InferredColumn],
    link_columns: Sequence[str] = (),
) -> DataFrame:
    """Flatten records and strip UTC markers, keeping ``position`` and ``link_columns`` with a leading underscore."""
    renames = {name: f"_{name}" for name in ("position", *link_columns)}
    flat_df = project_records(
        lines.withColumnsRenamed(renames),
        [*columns.values()],
        [*columns],
        [*renames.values()],
    )
    return normalize.strip_utc_marker(
        flat_df,
        [name for name in get_text_columns(columns) if columns[name].has_utc_marker],
    )


def _split_lines_by_group(
    lines: DataFrame, groups: Sequence[Sequence[str]]
) -> list[DataFrame]:
    """Return one DataFrame of lines per file group, with each file's index in its group as ``table_no``."""
    if len(groups) <= MAX_FILTERED_SCANS and all(len(keys) == 1 for keys in groups):
        return [
            lines.filter(f"object_key = {literal(key)}").selectExpr(
                "*", "0L AS table_no"
            )
            for (key,) in groups
        ]
    assignments = [
        {"object_key": key, "group_no": group_no, "table_no": table_no}
        for group_no, keys in enumerate(groups)
        for table_no, key in enumerate(keys)
    ]
    assigned_df = lines.join(
        lines.sparkSession.createDataFrame(pa.Table.from_pylist(assignments)),
        "object_key",
    )
    if len(groups) > MAX_FILTERED_SCANS:
        assigned_df = materialize(assigned_df, "lines", partition_by="group_no")
    return [
        assigned_df.filter(f"group_no = {group_no}") for group_no in range(len(groups))
    ]


def draft_file_tables(
    warehouse: Warehouse,
    lines: DataFrame,
    schemas: Mapping[str, FileSchema],
    table_names: Mapping[str, str],
    link_columns: Sequence[str] = (),
) -> list[FileLoad]:
    """Draft ``raw.<name>`` for each file in ``lines``, with flattened, cleaned, typed records and ``link_columns``.

    ``schemas`` and ``table_names`` are keyed by object key. Returns one result per entry of ``table_names``, in order.
    """
    results, keys_by_plan = {}, defaultdict(list)
    for key in table_names:
        schema = schemas.get(key, FileSchema())
        if schema.flaw:
            results[key] = FileLoad(key, "failed", schema.flaw)
        elif not schema.columns:
            results[key] = FileLoad(key, "skipped", "no records with fields")
        else:
            results[key] = FileLoad(
                key,
                "loaded",
                None,
                schema.records,
                resolve_column_names(schema, link_columns),
            )
            keys_by_plan[serialize_load_plan(results[key].columns)].append(key)

    def draft_group(keys: list[str], group_lines: DataFrame) -> list[FileLoad]:
        columns = results[keys[0]].columns
        cleaned_df = flatten_and_clean(
            group_lines, columns, [*link_columns, "table_no"]
        ).drop(POSITION_COLUMN)
        typed_df = timestamps.convert_datetime_columns(
            cleaned_df, get_timestamp_columns(columns)
        )
        tables = warehouse.draft_together(
            {f"raw.{table_names[key]}": results[key].rows for key in keys}, typed_df
        )
        return [replace(results[key], table=table) for key, table in zip(keys, tables)]

    with temporary_tables(warehouse.spark):
        groups = list(keys_by_plan.values())
        tasks = [
            partial(draft_group, *group)
            for group in zip(groups, _split_lines_by_group(lines, groups))
        ]
        drafted = chain.from_iterable(run_concurrently(warehouse.spark, *tasks))
    return list((results | {result.object_key: result for result in drafted}).values())


def publish_loads(
    warehouse: Warehouse, results: list[FileLoad], *extra_drafts: TableVersion
) -> list[FileLoad]:
    """Atomically publish the drafted tables of ``results`` with ``extra_drafts``, and log each result."""
    warehouse.publish(
        *(result.table for result in results if result.table), *extra_drafts
    )
    for result in results:
        detail = result.reason or (
            f"{result.rows} rows, {len(result.columns)} columns, times in: {', '.join(result.converted) or 'none'}"
        )
        source = ", array ".join(filter(None, (result.object_key, result.array_column)))
        logger.info("%s: %s (%s)", source, result.status, detail)
    return results


def disambiguate_table_names(
    names_by_source: Mapping[Hashable, str],
) -> dict[Hashable, str]:
    """Make table names unique by appending a hash of the source to any name that several sources share."""
    name_counts = Counter(names_by_source.values())
    return {
        source: (
            name
            if name_counts[name] == 1
            else f"{name}_{hashlib.sha256(repr(source).encode()).hexdigest()[:8]}"
        )
        for source, name in names_by_source.items()
    }


def load_line_files(warehouse: Warehouse, lines: DataFrame) -> list[FileLoad]:
    """Load each JSON Lines file of a line table, keeping each row's line number in ``_line_no``.

    Colliding table names are suffixed with a hash of the file's path, and the collision is reported.
    """
    lines = lines.selectExpr("object_key", "line_no", "line", "line_no AS position")
    schemas = infer_schemas(lines)
    names = disambiguate_table_names(
        {key: derive_table_name(key) for key in sorted(schemas)}
    )

    def annotate_collision(result: FileLoad) -> FileLoad:
        if not result.table or (name := names[result.object_key]) == result.table_name:
            return result
        return replace(
            result,
            reason=f"stored as {name}, since another file also loads into {result.table_name}",
        )

    return publish_loads(
        warehouse,
        list(
            map(
                annotate_collision,
                draft_file_tables(warehouse, lines, schemas, names, ["line_no"]),
            )
        ),
    )


def _draft_objects(
    warehouse: Warehouse,
    bucket: Bucket,
    objects: Sequence[BucketObject],
    link_columns: Sequence[str],
) -> list[FileLoad]:
    """Draft large objects individually and small ones as one batch. On error, bisect the batch and retry."""

    def draft_batch(batch: Sequence[BucketObject]) -> list[FileLoad]:
        try:
            with temporary_tables(warehouse.spark):
                lines = bucket.records(batch, numbered="record_no" in link_columns)
                schemas = (
                    infer_schemas(lines)
                    if len(batch) > 1
                    else {batch[0].key: infer_schema(lines)}
                )
                return draft_file_tables(
                    warehouse,
                    lines,
                    schemas,
                    {obj.key: obj.table_name for obj in batch},
                    link_columns,
                )
        except (PySparkException, Py4JJavaError, OSError) as error:
            if midpoint := len(batch) // 2:
                return draft_batch(batch[:midpoint]) + draft_batch(batch[midpoint:])
            logger.exception("Could not load %s", batch[0].key)
            return [FileLoad(batch[0].key, "error", str(error).partition("\n")[0])]

    small_objects = [obj for obj in objects if obj.is_small]
    large_object_batches = [
        [obj] for obj in sorted(objects, key=lambda obj: -obj.size) if not obj.is_small
    ]
    tasks = [
        partial(draft_batch, batch)
        for batch in (*large_object_batches, small_objects)
        if batch
    ]
    return list(chain.from_iterable(run_concurrently(warehouse.spark, *tasks)))


def load_uploads(
    warehouse: Warehouse,
    bucket: Bucket,
    uploads: DataFrame,
    manifest: Manifest,
    link_columns: Sequence[str] = (),
) -> list[FileLoad]:
    """Load the listed ``uploads``, except those with ``collides`` set, and record all of them in the manifest.

    Each batch's tables and manifest entries are published atomically, so an interrupted job resumes at the next batch.
    """
    results = []
    for batch in iter_batches(uploads):
        loads = _draft_objects(
            warehouse,
            bucket,
            [BucketObject.of(row) for row in batch if not row.collides],
            link_columns,
        )
        collisions = (row for row in batch if row.collides)
        loads += [
            FileLoad(
                row.object_key, "collision", f"another file loads into {row.table_name}"
            )
            for row in collisions
        ]
        uploads_by_key = {row.object_key: row.asDict() for row in batch}
        manifest_draft = manifest.draft(
            [uploads_by_key[load.object_key] | load.as_entry() for load in loads]
        )
        results += publish_loads(warehouse, loads, manifest_draft)
    return sorted(results, key=lambda result: result.object_key)


def load_bucket(warehouse: Warehouse, root: str, again: bool = False) -> list[FileLoad]:
    """Load every JSON file under ``root``, regardless of layout. A file's failure does not affect the others.

    Files with colliding table names are not loaded. Files with an up-to-date manifest entry are neither read nor
    returned unless ``again`` forces a reload; :func:`build_bucket_report` covers all files.
    """
    bucket = Bucket(warehouse.spark, root)
    manifest = Manifest(warehouse, BUCKET_MANIFEST_TABLE)
    # A window partition has one row per file, so it never exceeds what Spark's file index holds in one process.
    listing = bucket.listing().selectExpr(
        "*", "count(*) OVER (PARTITION BY table_name) > 1 AS collides"
    )
    return load_uploads(
        warehouse, bucket, listing if again else manifest.pending(listing), manifest
    )


def build_bucket_report(
    warehouse: Warehouse, root: str, manifest_table: str = BUCKET_MANIFEST_TABLE
) -> DataFrame:
    """Return the latest result for each file now under ``root``. The three counts are null unless it was loaded."""
    current_keys = Bucket(warehouse.spark, root).listing().select("object_key")
    entries = (
        Manifest(warehouse, manifest_table)
        .latest()
        .join(current_keys, "object_key", "left_semi")
    )
    return entries.select(
        "object_key",
        "table_name",
        "status",
        "row_count",
        "column_count",
        "datetime_columns",
    )


def get_current_loads(
    warehouse: Warehouse, manifest_table: str = BUCKET_MANIFEST_TABLE
) -> list[FileLoad]:
    """Return the loads currently stored in the raw tables, with their load plans restored from the manifest."""
    loads = []
    for entry in Manifest(warehouse, manifest_table).in_tables().toLocalIterator():
        plan = json.loads(entry.plan)
        columns = {
            name: InferredColumn(**(spec | {"path": tuple(spec["path"])}))
            for name, spec in plan.items()
        }
        table = warehouse.current(f"raw.{derive_table_name(entry.object_key)}")
        loads.append(
            FileLoad(
                entry.object_key, entry.status, None, entry.row_count, columns, table
            )
        )
    return loads


def unpivot_loaded_tables(
    warehouse: Warehouse, results: Sequence[FileLoad]
) -> DataFrame:
    """Unpivot the tables loaded by :func:`load_line_files` to one row per non-null cell."""
    return unpivot_tables(
        warehouse, results, {"line_no": "bigint"}, labels=["object_key"]
    )


def unpivot_tables(
    warehouse: Warehouse,
    results: Sequence[FileLoad],
    link_types: Mapping[str, str],
    labels: Sequence[str] = (),
) -> DataFrame:
    """Unpivot loaded tables to a common schema: one row per non-null cell, with its value in a typed column.

    ``labels`` names the :class:`FileLoad` attributes that identify a cell's table. ``link_types`` maps the link
    columns that identify its row to their types. Tables with the same load plan are read in one scan.
    """
    loads_by_plan = defaultdict(list)
    for result in (result for result in results if result.table):
        loads_by_plan[serialize_load_plan(result.columns)].append(result)
    types = (
        dict.fromkeys(labels, "string")
        | link_types
        | {"column_name": "string", "column_type": "string"}
        | _VALUE_COLUMN_TYPES
    )
    empty_df = warehouse.spark.sql(
        f"SELECT {', '.join(f'NULL::{dtype} AS {name}' for name, dtype in types.items())} LIMIT 0"
    )
    return reduce(
        DataFrame.union,
        (
            _unpivot_table_group(warehouse, loads, link_types, labels)
            for loads in loads_by_plan.values()
        ),
        empty_df,
    )


def _unpivot_table_group(
    warehouse: Warehouse,
    loads: Sequence[FileLoad],
    link_columns: Iterable[str],
    labels: Sequence[str],
) -> DataFrame:
    stack_args = []
    for name, column in loads[0].columns.items():
        target_column = (
            "json_value"
            if column.has_arrays
            else _VALUE_COLUMN_BY_TYPE[column.stored_type]
        )
        values_sql = slot_values_sql(
            identifier(name), target_column, _VALUE_COLUMN_TYPES
        )
        stack_args.append(
            f"{literal(column.name)}, '{column.stored_type}', {values_sql}"
        )
    label_values = {
        label: ", ".join(literal(getattr(load, label)) for load in loads)
        for label in labels
    }
    df = warehouse.read_together([load.table for load in loads])
    return df.selectExpr(
        *(
            f"array({values})[{TABLE_NO_COLUMN}] AS {label}"
            for label, values in label_values.items()
        ),
        *(f"_{link} AS {link}" for link in link_columns),
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, column_type, {', '.join(_VALUE_COLUMN_TYPES)})",
    ).filter(
        " OR ".join(
            f"{value_column} IS NOT NULL" for value_column in _VALUE_COLUMN_TYPES
        )
    )
