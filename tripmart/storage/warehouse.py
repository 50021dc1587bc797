"""Versioned Parquet tables with atomic commits.

Overwriting a folder in place loses the old table if the job fails midway. Instead, every write is staged in a new
folder as a *draft*. Publishing commits small metadata files that list each table's current folders, so multiple
tables and a job's progress are updated atomically. Published files are never modified or deleted: active readers
keep their snapshot, and old folders are left to the storage retention policy.

Tables are named ``layer.table`` and are registered in the Spark catalog, with one schema per layer. Each is a view
over its current version. The view is repointed atomically, so it is never missing.
"""

from __future__ import annotations

import hashlib
import io
import json
import posixpath
import re
import threading
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import partial
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tripmart.functions.quoting import identifier, literal
from tripmart.session import ZSTD_WRITE_OPTIONS, new_scratch_path, run_concurrently
from tripmart.storage.files import Folder, escape_glob
from tripmart.storage.layout import BUCKET_COLUMN, BucketLayout
from tripmart.storage.releases import Releases
from tripmart.storage.statistics import (
    STATISTICS_OPTION,
    TableStatistics,
    write_with_statistics,
)

# Identifies each row's table when multiple tables are written or read together.
TABLE_NO_COLUMN = "_table_no"

_TABLE, _PROGRESS = "table.", "progress."
_WRITE_ID_COLUMN = "write_id"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# A sibling of the layer's table directories, named so that it cannot collide with any of them.
_SHARED_WRITES_DIR = "../written-together"
# Size statistics are computed for tables with up to this many folders. Spark's planner assumes any other is large.
_MAX_ANALYZED_FOLDERS = 32


@dataclass(frozen=True)
class TableVersion:
    """A draft or published snapshot of a table: its schema and data folders."""

    name: str
    schema: dict[str, Any]
    folders: list[str]
    partition_by: str | None = None
    layout: BucketLayout | None = None
    statistics: TableStatistics | None = None

    @classmethod
    def from_note(cls, entry: Mapping[str, Any]) -> TableVersion:
        nested_types = {"layout": BucketLayout, "statistics": TableStatistics}
        return cls(
            **{
                **entry,
                **{
                    name: type_(**entry[name])
                    for name, type_ in nested_types.items()
                    if entry.get(name)
                },
            }
        )

    @property
    def buckets(self) -> list[int]:
        """The bucket number of each folder of a bucketed table."""
        return [int(folder.rpartition("=")[2]) for folder in self.folders]

    def only(self, buckets: Collection[int]) -> TableVersion:
        """Return this version pruned to ``buckets``, so that they can be read on their own."""
        folders = [
            folder
            for folder, bucket in zip(self.folders, self.buckets)
            if bucket in buckets
        ]
        return replace(self, folders=folders, statistics=None)

    @property
    def partitions(self) -> list[date | None]:
        """The partition value (day or month) of each folder of a partitioned table."""
        values = (folder.rpartition("=")[2] for folder in self.folders)
        return [
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in values
        ]


class Warehouse:
    """The tables under one root folder. Any number of jobs may share it, with a single writer per table."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.database = database
        self._root = Folder(spark, root)
        self._releases = Releases(Folder(spark, f"{self._root.path}/releases"))
        self._catalog_lock = threading.Lock()
        self._schemas: set[str] = set()
        self._entered: dict[str, TableVersion] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch folder, for one-off runs."""
        root = new_scratch_path(spark, label)
        return cls(spark, root, database=root.rpartition("/")[2].replace("-", "_"))

    @property
    def root(self) -> str:
        return self._root.path

    def tables(self) -> list[str]:
        return [
            name.removeprefix(_TABLE)
            for name in self._releases.names()
            if name.startswith(_TABLE)
        ]

    def current(self, name: str) -> TableVersion | None:
        """Return the published version of a table, or None."""
        entry = self._releases.latest(_TABLE + name)
        return TableVersion.from_note(entry) if entry else None

    def progress(self, job: str, default: Any = None) -> Any:
        """Return the progress that ``job`` last committed with :meth:`publish`, or ``default``."""
        state = self._releases.latest(_PROGRESS + job)
        return default if state is None else state

    def read(self, table: str | TableVersion) -> DataFrame:
        """Read a snapshot of a published table, given by name, or of a draft."""
        version = self.current(table) if isinstance(table, str) else table
        if version is None:
            raise LookupError(f"There is no table {table} in {self.root}.")
        schema = StructType.fromJson(version.schema)
        if not version.folders:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = [
            escape_glob(self._table_path(version.name, folder))
            for folder in version.folders
        ]
        reader = self.spark.read.schema(schema)
        if version.statistics:
            reader = reader.option(STATISTICS_OPTION, version.statistics.to_json())
        if version.partition_by is None:
            return reader.parquet(*paths)
        partitioned_df = reader.option(
            "basePath", self._table_path(version.name)
        ).parquet(*paths)
        return partitioned_df.selectExpr(*map(identifier, schema.names))

    def read_bucketed(self, version: TableVersion) -> DataFrame:
        """Read a bucketed table or draft via the catalog, with its bucket column. Valid until the next is published."""
        # A catalog entry from an earlier job may be missing partitions if that job stopped while creating it.
        if self._entered.get(version.name) != version:
            self._enter(version)
        return self.spark.table(self._version_name(version)).drop(_WRITE_ID_COLUMN)

    def read_together(self, versions: Sequence[TableVersion]) -> DataFrame:
        """Read unpartitioned tables of one schema in a single scan, with TABLE_NO_COLUMN indexing ``versions``."""
        if len(versions) == 1:
            return self.read(versions[0]).selectExpr("*", f"0L AS {TABLE_NO_COLUMN}")
        index_by_path = {
            self._table_path(v.name, folder): i
            for i, v in enumerate(versions)
            for folder in v.folders
        }
        suffixes = [
            path.rpartition(f"{_WRITE_ID_COLUMN}=")[2] for path in index_by_path
        ]
        lookup_df = self.spark.createDataFrame(
            pa.table({"ending": suffixes, "number": list(index_by_path.values())})
        )
        df = self.spark.read.schema(StructType.fromJson(versions[0].schema)).parquet(
            *map(escape_glob, index_by_path)
        )
        suffix_expr = f"substring_index(input_file_name(), '{_WRITE_ID_COLUMN}=', -1)"
        keyed_df = df.selectExpr(
            "struct(*) AS row", f"regexp_extract({suffix_expr}, '(.*)/') AS ending"
        )
        return keyed_df.join(lookup_df, "ending").selectExpr(
            "row.*", f"number AS {TABLE_NO_COLUMN}"
        )

    def draft(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> TableVersion:
        """Stage ``df`` as the full next version of a table, optionally partitioned by a date column."""
        folder = _new_write_folder()
        schema = df.schema.toNullable().jsonValue()
        path = self._table_path(name, folder)
        df = df.hint("rebalance", partition_by) if partition_by else df
        statistics = write_with_statistics(
            df, lambda observed: observed.write.parquet(path, partitionBy=partition_by)
        )
        folders = (
            self._partition_folders(name, folder, partition_by)
            if partition_by
            else [folder]
        )
        return TableVersion(name, schema, folders, partition_by, statistics=statistics)

    def draft_local(self, name: str, arrow_table: pa.Table) -> TableVersion:
        """Like :meth:`draft`, for job metadata that is already on the driver and needs no Spark job."""
        folder = _new_write_folder()
        schema = from_arrow_schema(arrow_table.schema).jsonValue()
        buffer = io.BytesIO()
        pq.write_table(arrow_table, buffer)
        Folder(self.spark, self._table_path(name, folder)).create_file(
            "part-00000.parquet", buffer.getvalue()
        )
        return TableVersion(
            name, schema, [folder], statistics=TableStatistics(len(arrow_table))
        )

    def draft_buckets(
        self, name: str, df: DataFrame, layout: BucketLayout
    ) -> TableVersion:
        """Stage ``df``, which has the bucket column, without repartitioning. See :mod:`tripmart.storage.bucketed`."""
        folder = _new_write_folder()

        def write(observed: DataFrame) -> None:
            # Spark writes bucketed files only for catalog tables. Dropping an external table keeps its files.
            table = (
                f"{identifier(f'{self.database}_versions')}.draft_{uuid.uuid4().hex}"
            )
            self._create_schema(table)
            writer = (
                observed.write.partitionBy(BUCKET_COLUMN)
                .bucketBy(layout.count, layout.key)
                .sortBy(layout.key)
            )
            writer.saveAsTable(
                table,
                "parquet",
                path=self._table_path(name, folder),
                **ZSTD_WRITE_OPTIONS,
            )
            self.spark.sql(f"DROP TABLE {table}")

        schema = df.drop(BUCKET_COLUMN).schema.toNullable().jsonValue()
        statistics = write_with_statistics(df, write)
        folders = self._partition_folders(name, folder, BUCKET_COLUMN)
        return TableVersion(name, schema, folders, layout=layout, statistics=statistics)

    def draft_together(
        self, row_counts: Mapping[str, int], df: DataFrame
    ) -> list[TableVersion]:
        """Stage full versions of multiple tables with the same layer and schema in a single Spark job.

        ``row_counts`` is keyed by table name, and no table may be empty. TABLE_NO_COLUMN is the index into its keys.
        """
        names = list(row_counts)
        folder = f"{_SHARED_WRITES_DIR}/{_new_write_folder()}"
        if len(names) == 1:
            return [self.draft(names[0], df.drop(TABLE_NO_COLUMN))]
        path = self._table_path(names[0], folder)
        schema = df.drop(TABLE_NO_COLUMN).schema.toNullable().jsonValue()
        sizes = write_with_statistics(
            df,
            lambda observed: observed.write.parquet(path, partitionBy=TABLE_NO_COLUMN),
        ).max_bytes
        return [
            TableVersion(
                name,
                schema,
                [f"{folder}/{TABLE_NO_COLUMN}={index}"],
                statistics=TableStatistics(count, max_bytes=sizes),
            )
            for index, (name, count) in enumerate(row_counts.items())
        ]

    def added_to_current(
        self, delta: TableVersion, drop: Collection[date | None] = ()
    ) -> TableVersion:
        """Return a draft of the published table with the partitions in ``drop`` removed and ``delta`` appended.

        No files are rewritten. Columns that exist only in ``delta`` read as null for existing rows.
        """
        current = self.current(delta.name)
        if current is None:
            return delta
        if current.layout or delta.layout:
            raise ValueError(
                f"Table {current.name} is bucketed, and rows are added to it as to a BucketedTable."
            )
        if current.partition_by != delta.partition_by:
            raise ValueError(
                f"Table {current.name} is partitioned by {current.partition_by}, not {delta.partition_by}."
            )
        new_types = {field["name"]: field["type"] for field in delta.schema["fields"]}
        if any(
            new_types.get(field["name"]) != field["type"]
            for field in current.schema["fields"]
        ):
            raise ValueError(
                f"Rows added to table {current.name} must have all its columns, with the same types."
            )
        retained_folders = current.folders
        if drop:
            retained_folders = [
                folder
                for folder, value in zip(current.folders, current.partitions)
                if value not in drop
            ]
        can_merge_stats = (
            retained_folders == current.folders
            and current.statistics
            and delta.statistics
        )
        statistics = current.statistics + delta.statistics if can_merge_stats else None
        return replace(
            delta, folders=retained_folders + delta.folders, statistics=statistics
        )

    def draft_append(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> TableVersion:
        """Stage ``df`` as an append to a table."""
        return self.added_to_current(self.draft(name, df, partition_by))

    def publish(
        self, *drafts: TableVersion, progress: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically commit the drafts as the current table versions, together with ``progress``."""
        previous_versions = [self.current(draft.name) for draft in drafts]
        self._releases.release(
            {_TABLE + draft.name: asdict(draft) for draft in drafts}
            | {_PROGRESS + job: state for job, state in (progress or {}).items()}
        )

        def update_catalog(draft: TableVersion, previous: TableVersion | None) -> None:
            self._register(draft)
            if previous and previous != draft:
                self.spark.sql(f"DROP TABLE IF EXISTS {self._version_name(previous)}")

        run_concurrently(
            self.spark,
            *(
                partial(update_catalog, *pair)
                for pair in zip(drafts, previous_versions)
            ),
        )

    def publish_view(self, name: str, query: str) -> None:
        """Create or update the view ``layer.name``, visible to every session that shares the catalog."""
        view = self.catalog_name(name)
        self._create_schema(view)
        if not self.spark.catalog.tableExists(view):
            self.spark.sql(f"CREATE VIEW {view} AS {query}")
        elif self.spark.catalog.getTable(view).tableType == "VIEW":
            self.spark.sql(f"ALTER VIEW {view} AS {query}")
        else:
            raise ValueError(
                f"The catalog's {view} belongs to someone else; choose another database name."
            )

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table's schema and data, and return the stored result."""
        draft = self.draft(name, df, partition_by)
        self.publish(draft)
        return self.read(draft)

    def catalog_name(self, name: str) -> str:
        """Return the qualified SQL name: ``marts.summary`` in database ``travel`` is ``travel_marts.summary``."""
        layer, _, table = name.partition(".")
        return f"{identifier(f'{self.database}_{layer}')}.{identifier(_sanitize_table_name(table))}"

    def register(self, *names: str) -> None:
        """Register the given tables (default: all) in the catalog. Needed without a persistent metastore."""
        for name in names or self.tables():
            self._register(self.current(name))

    def _register(self, version: TableVersion) -> None:
        self._enter(version)
        columns = ", ".join(
            identifier(field["name"]) for field in version.schema["fields"]
        )
        self.publish_view(
            version.name, f"SELECT {columns} FROM {self._version_name(version)}"
        )

    def _enter(self, version: TableVersion) -> None:
        """Create the catalog table that backs a version, without pointing the public view at it."""
        table = self._version_name(version)
        schema = StructType.fromJson(version.schema)
        self._create_schema(table)
        create = f"CREATE TABLE IF NOT EXISTS {table}"
        using = "USING parquet"
        if version.statistics:
            using += f" OPTIONS ({literal(STATISTICS_OPTION)} {literal(version.statistics.to_json())})"
        locations = [
            literal(self._table_path(version.name, folder))
            for folder in version.folders
        ]
        if len(locations) == 1 and not (version.partition_by or version.layout):
            self.spark.sql(
                f"{create} ({schema.toDDL()}) {using} LOCATION {locations[0]}"
            )
        else:
            base_path = literal(self._table_path(version.name))
            columns = f"{schema.toDDL()}, {_WRITE_ID_COLUMN} string" + (
                f", {BUCKET_COLUMN} int" if version.layout else ""
            )
            self.spark.sql(
                f"{create} ({columns}) {using} {_layout_clauses(version)} LOCATION {base_path}"
            )
            if locations:
                clauses = (
                    _partition_clause(version, folder) for folder in version.folders
                )
                partitions = " ".join(
                    f"{clause} LOCATION {location}"
                    for clause, location in zip(clauses, locations)
                )
                self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions}")
        if len(locations) <= _MAX_ANALYZED_FOLDERS:
            self.spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS NOSCAN")
        self._entered[version.name] = version

    def _create_schema(self, table: str) -> None:
        schema = table.rpartition(".")[0]
        with self._catalog_lock:
            if schema not in self._schemas:
                self.spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {literal(f'{self.root}/catalog')}"
                )
                self._schemas.add(schema)

    def _version_name(self, version: TableVersion) -> str:
        digest = hashlib.sha256(
            json.dumps([self.root, asdict(version)], sort_keys=True).encode()
        ).hexdigest()
        return f"{identifier(f'{self.database}_versions')}.v{digest[:24]}"

    def _table_path(self, name: str, folder: str = "") -> str:
        layer, _, table = name.partition(".")
        return f"{self.root}/{layer}/{posixpath.normpath(f'{_sanitize_table_name(table)}/{folder}')}"

    def _partition_folders(self, name: str, folder: str, column: str) -> list[str]:
        children = Folder(self.spark, self._table_path(name, folder)).names()
        return [
            f"{folder}/{child}" for child in children if child.startswith(f"{column}=")
        ]


def _new_write_folder() -> str:
    return f"{_WRITE_ID_COLUMN}={uuid.uuid4().hex[:16]}w"


def _sanitize_table_name(table: str) -> str:
    """Return a name that is valid in paths and catalogs. Altered names get a hash suffix to avoid collisions."""
    sanitized = re.sub(r"[^a-z0-9_]", "_", table)[:100]
    return (
        sanitized
        if sanitized and sanitized == table
        else f"{sanitized}_{hashlib.sha256(table.encode()).hexdigest()[:8]}"
    )


def _layout_clauses(version: TableVersion) -> str:
    """Build the partitioning and bucketing DDL. Each write is a partition, so a version can list its own folders."""
    if version.layout:
        key = identifier(version.layout.key)
        bucketing = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {version.layout.count} BUCKETS"
        return f"PARTITIONED BY ({_WRITE_ID_COLUMN}, {BUCKET_COLUMN}) {bucketing}"
    return f"PARTITIONED BY ({', '.join(identifier(key) for key in (_WRITE_ID_COLUMN, version.partition_by) if key)})"


def _partition_clause(version: TableVersion, folder: str) -> str:
    if not (version.partition_by or version.layout):
        return f"PARTITION ({_WRITE_ID_COLUMN} = {literal(folder.partition('=')[2])})"
    pairs = (segment.split("=") for segment in folder.split("/"))
    values = (
        f"{identifier(key)} = {'null' if value == _NULL_PARTITION else literal(value)}"
        for key, value in pairs
    )
    return f"PARTITION ({', '.join(values)})"
