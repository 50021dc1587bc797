"""Read JSON files under a root folder on any Hadoop file system as line tables and file tables.

An *object* is either a file whose name ends in ``.json``, or a folder with such a name that contains ``part-*`` files
and a ``_SUCCESS`` marker, which is how Spark and other parallel tools export one large JSON Lines file. Contents are
read on executors, and JSON Lines files are split across tasks. File size affects the read strategy, never the result.
"""

from __future__ import annotations

import codecs
import json
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, expr, regexp_replace

from tripmart.functions.quoting import literal
from tripmart.functions.text import JSON_SUFFIX, is_blank, is_json_key, table_name
from tripmart.operators.skew import LookupTable
from tripmart.session import materialize
from tripmart.sources import byte_ranges
from tripmart.sources.json_lines import IS_RECORD, parse_lines, split_lines
from tripmart.sources.uploads import split_into_records
from tripmart.storage.arrow_files import resolve_arrow_location, get_storage_settings
from tripmart.storage.files import Folder, StoredFile, escape_glob

SMALL_FILE_BYTES = 4 * 1024 * 1024
HEAD_BYTES = 512 * 1024

_PART_PREFIX = "part-"
_PART_PATTERN = f"/{_PART_PREFIX}[^/]*$"
_SUCCESS_MARKER = "_SUCCESS"
_POSITION_EXPR = "struct(split, monotonically_increasing_id() AS place) AS position"


@dataclass(frozen=True)
class BucketObject:
    """An object's key (its path relative to the root) and its files."""

    key: str
    files: tuple[StoredFile, ...]

    @classmethod
    def of(cls, row: Row) -> BucketObject:
        """Build an object from a :meth:`Bucket.listing` row, dropping duplicate file entries that have no size."""
        files_by_path = {file.path: StoredFile(*file) for file in row.files}
        return cls(row.object_key, tuple(files_by_path.values()))

    @property
    def table_name(self) -> str:
        return derive_table_name(self.key)

    @property
    def size(self) -> int:
        return sum(file.size for file in self.files)

    @property
    def is_small(self) -> bool:
        """Whether a single task reads the entire object, so that it can be batched with others."""
        return not self.is_folder and self.size <= SMALL_FILE_BYTES

    @property
    def is_folder(self) -> bool:
        return self.files[0].path != self.key

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's file sources skip this file because its name looks like a marker or checksum."""
        return not self.is_folder and self.key.rpartition("/")[2].startswith(("_", "."))


def derive_table_name(object_key: str) -> str:
    """Return a file's target table name: its last path component, lowercased, with every ``.json`` removed."""
    return object_key.rpartition("/")[2].replace(JSON_SUFFIX, "").lower()


def _with_record_numbers(records: DataFrame) -> DataFrame:
    """Add ``record_no``, given positions that are consecutive within each split. Only per-split totals are shuffled."""
    with_split = records.selectExpr("*", "position.split")
    splits = with_split.groupBy("split").agg(
        expr("count(*) AS records"), expr("max(position.place) AS last_place")
    )
    offsets = splits.selectExpr(
        "split", "sum(records) OVER (ORDER BY split) - last_place AS offset"
    )
    with_offset = LookupTable(materialize(offsets, "splits")).join(
        with_split, "split", ["offset"]
    )
    return with_offset.selectExpr(
        *records.columns, "position.place + offset AS record_no"
    )


def _starts_with_record(start: bytes, lines: DataFrame) -> bool:
    """Check whether the first line is a complete JSON value, in which case the file is JSON Lines or invalid."""
    first_line, newline, _ = start.partition(b"\n")
    if not newline:
        first_line_df = (
            lines.filter(f"NOT {is_blank('line')}").orderBy("position").limit(1)
        )
        return (
            not parse_lines(first_line_df, (), allow_nan=True)
            .filter(IS_RECORD)
            .isEmpty()
        )
    try:
        json.loads(first_line)
    except (ValueError, RecursionError):
        return False
    return True


def _is_visible_expr(path: str) -> str:
    """Return a SQL predicate excluding hidden paths. Spark reads those containing ``=``, which would count twice."""
    return f"NOT {path} RLIKE '(^|/)[_.]'"


def _object_key_expr(path: str, export_folders: Iterable[str]) -> str:
    """Return a SQL expression for the key of the object that a file belongs to."""
    parent = f"regexp_replace({path}, '{_PART_PATTERN}', '')"
    folder_list = ", ".join(map(literal, export_folders))
    return f"if({parent} IN ({folder_list}), {parent}, {path})" if folder_list else path


def _find_export_folders(files: Iterable[StoredFile]) -> set[str]:
    """Return the ``.json`` folders with a ``_SUCCESS`` marker, each of which is treated as a single object."""
    return {
        file.path.rpartition("/")[0]
        for file in files
        if file.path.endswith(f"{JSON_SUFFIX}/{_SUCCESS_MARKER}")
    }


def _group_into_objects(files: Sequence[StoredFile]) -> list[BucketObject]:
    export_folders = _find_export_folders(files)
    files_by_key = defaultdict(list)
    for file in files:
        folder, _, name = file.path.rpartition("/")
        if folder in export_folders and name.startswith(_PART_PREFIX):
            files_by_key[folder].append(file)
        elif name.endswith(JSON_SUFFIX):
            files_by_key[file.path].append(file)
    return [
        BucketObject(key, tuple(sorted(files_by_key[key])))
        for key in sorted(files_by_key)
    ]


def _list_input_files(source: DataFrame) -> DataFrame:
    """Return the input file URLs of ``source`` in a ``value`` column, without transferring them to Python."""
    spark = source.sparkSession
    urls = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        source._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(urls, string_encoder).toDF(), spark
    )


class Bucket:
    """Lists and reads the JSON objects under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = Folder(spark, root)

    def objects(self) -> list[BucketObject]:
        """List all objects recursively, sorted by key. Fetches one at a time; use :meth:`listing` for large buckets."""
        return _group_into_objects(
            list(self._root.walk()) if self._root.exists() else []
        )

    def listing(self) -> DataFrame:
        """Return one row per object: ``object_key``, ``table_name``, ``uploaded_at_ms``, ``size_bytes`` and ``files``.

        Spark lists the non-hidden files and their sizes without reading their contents. It reports no modification
        time for empty files. A missing root yields an empty listing.
        """
        hidden = (
            list(self._root.hidden_files())
            if (root_exists := self._root.exists())
            else []
        )
        hidden_table = pa.Table.from_pylist([file._asdict() for file in hidden])
        sources = [self._spark.createDataFrame(hidden_table)] if hidden else []
        if root_exists:
            reader = self._spark.read.format("binaryFile").options(
                recursiveFileLookup=True, ignoreMissingFiles=True
            )
            scan = reader.load(
                escape_glob(self._root.path),
                pathGlobFilter=f"{{*{JSON_SUFFIX},{_PART_PREFIX}*}}",
            )
            relative_path = self._root.relative_path
            metadata = scan.selectExpr(
                relative_path("_metadata.file_path"),
                "length",
                "unix_millis(modificationTime)",
            )
            paths_only = _list_input_files(scan).selectExpr(
                relative_path("value"), "0L", "bigint(NULL)"
            )
            sources.append(
                metadata.union(paths_only)
                .toDF(*StoredFile._fields)
                .filter(_is_visible_expr("path"))
            )
        files = self._union(sources, "path string, size bigint, modified bigint")
        keyed = files.selectExpr(
            f"{_object_key_expr('path', _find_export_folders(hidden))} AS object_key",
            "*",
        )
        grouped = keyed.filter(is_json_key("object_key")).groupBy("object_key")
        return grouped.agg(
            expr(f"{table_name('object_key')} AS table_name"),
            expr("max(modified) AS uploaded_at_ms"),
            expr("sum(size) AS size_bytes"),
            expr("sort_array(collect_list(struct(path, size, modified))) AS files"),
        )

    def timed_listing(self) -> DataFrame:
        """Materialize a snapshot of :meth:`listing`, filling in empty files' modification times with one call each."""
        listing = materialize(self.listing(), "listing")
        empty = (
            listing.filter("uploaded_at_ms IS NULL")
            .selectExpr("object_key", "files[0].path")
            .toLocalIterator()
        )
        if not (
            mtimes := [
                {"object_key": key, "time": self._root.modified(path)}
                for key, path in empty
            ]
        ):
            return listing
        joined = listing.join(
            self._spark.createDataFrame(pa.Table.from_pylist(mtimes)),
            "object_key",
            "left",
        )
        return joined.withColumn(
            "uploaded_at_ms", coalesce("uploaded_at_ms", "time")
        ).drop("time")

    def all_lines(self) -> DataFrame:
        """Read every object as in :meth:`lines`. Spark lists the non-hidden files, so this scales to many files."""
        if not self._root.exists():
            return self.lines([])
        hidden = list(self._root.hidden_files())
        export_folders = _find_export_folders(hidden)
        part_files = (
            file for folder in export_folders for file in self._root.walk(folder)
        )
        part_files = (
            file
            for file in part_files
            if re.sub(_PART_PATTERN, "", file.path) in export_folders
        )
        scan = self._spark.read.text(
            escape_glob(self._root.path),
            lineSep="\n",
            recursiveFileLookup=True,
            pathGlobFilter=f"*{JSON_SUFFIX}",
        )
        keyed = scan.selectExpr(
            f"{self._root.relative_path('_metadata.file_path')} AS object_key",
            "value AS line",
        )
        keyed = keyed.filter(_is_visible_expr("object_key"))
        if export_folders:
            keyed = keyed.filter(
                ~regexp_replace("object_key", _PART_PATTERN, "").isin(export_folders)
            )
        return keyed.unionByName(
            self.lines(_group_into_objects(list({*hidden, *part_files})))
        )

    def all_files(self) -> DataFrame:
        """Read every file ending in ``.json`` as in :meth:`files`. Spark lists the non-hidden files."""
        if not self._root.exists():
            return self.files([])
        reader = self._spark.read.format("binaryFile")
        scan = reader.load(
            escape_glob(self._root.path),
            recursiveFileLookup=True,
            pathGlobFilter=f"*{JSON_SUFFIX}",
        )
        non_empty = scan.selectExpr(self._key_of_file([]), "content AS body")
        # Spark lists empty files but returns no rows for them, so recover their keys with an anti join.
        keys = _list_input_files(scan).selectExpr(
            f"{self._root.relative_path('value')} AS object_key"
        )
        empty = keys.filter(f"endswith(object_key, '{JSON_SUFFIX}')").join(
            non_empty, "object_key", "left_anti"
        )
        visible = non_empty.unionByName(empty.selectExpr("*", "X'' AS body")).filter(
            _is_visible_expr("object_key")
        )
        hidden = [
            file
            for file in self._root.hidden_files()
            if file.path.endswith(JSON_SUFFIX)
        ]
        return visible.unionByName(self.files(_group_into_objects(hidden)))

    def lines(self, objects: Sequence[BucketObject]) -> DataFrame:
        """Read the lines of ``objects`` as ``object_key`` and ``line``, in no particular order."""
        visible = [item for item in objects if not item.is_hidden]
        hidden = [item for item in objects if item.is_hidden]
        sources = (
            [
                self._text(visible).selectExpr(
                    self._key_of_file(visible), "value AS line"
                )
            ]
            if visible
            else []
        )
        if hidden:
            sources.append(self._hidden_lines(hidden).select("object_key", "line"))
        return self._union(sources, "object_key string, line string")

    def files(self, objects: Sequence[BucketObject]) -> DataFrame:
        """Read single-file ``objects`` as ``object_key`` and ``body``. Each must fit in one task's memory."""
        if any(item.is_folder for item in objects):
            raise ValueError("A folder of part files can only be read line by line.")
        visible = [item for item in objects if item.size and not item.is_hidden]
        hidden = [item for item in objects if item.size and item.is_hidden]
        empty_keys = [item.key for item in objects if not item.size]
        sources = []
        if visible:
            content = self._spark.read.format("binaryFile").load(self._paths(visible))
            sources.append(
                content.selectExpr(self._key_of_file(visible), "content AS body")
            )
        if hidden:
            sources.append(
                byte_ranges.read_line_aligned_ranges(
                    self._spark, self._ranges(hidden, whole=True)
                ).drop("start")
            )
        if empty_keys:
            sources.append(
                self._spark.createDataFrame(
                    pa.table(
                        {"object_key": empty_keys, "body": [b""] * len(empty_keys)}
                    )
                )
            )
        return self._union(sources, "object_key string, body binary")

    def records(
        self, objects: Sequence[BucketObject], numbered: bool = False
    ) -> DataFrame:
        """Read the unvalidated records of one large object or any number of small ones, in any JSON layout.

        Each row has ``object_key``, the record text as ``line``, and a ``position`` to sort by. With ``numbered``,
        it also has a 1-based ``record_no``, which requires an extra scan for a large object.
        """
        if (
            not objects[0].is_small
            and (lines := self._split_records(*objects)) is not None
        ):
            lines = lines.filter(f"NOT {is_blank('line')}") if numbered else lines
            records = lines.selectExpr(
                f"{literal(objects[0].key)} AS object_key", "line", _POSITION_EXPR
            )
            return _with_record_numbers(records) if numbered else records
        raw_records = split_into_records(self.files(objects))
        return raw_records.selectExpr(
            "object_key", "line", "line_no AS position", "line_no AS record_no"
        )

    def _split_records(self, item: BucketObject) -> DataFrame | None:
        """Read a splittable object in parallel as ``line`` and ``split``, preserving row order within each split.

        A file that starts with ``[`` can only be an array, and one whose first line is a record can only be JSON Lines.
        Any other file must be read whole, so None is returned. A byte-order mark is not JSON and invalidates the file.
        """
        head = self._root.read_start(item.files[0].path, HEAD_BYTES).lstrip(
            byte_ranges.JSON_WHITESPACE
        )
        if head.startswith(codecs.BOM_UTF8):
            return self._spark.sql("SELECT string(X'EFBBBF') AS line, 0L AS split")
        if head.startswith(b"[") and not item.is_folder:
            elements = materialize(
                byte_ranges.read_array_elements(self._spark, self._ranges([item])),
                "array",
            )
            split_expr = f"struct(position div {byte_ranges.RANGE_BYTES} AS range, _metadata.file_block_start)"
            return elements.selectExpr("line", f"{split_expr} AS split")
        if item.is_hidden:
            lines = self._hidden_lines([item]).selectExpr("line", "start AS split")
        else:
            split_expr = "struct(_metadata.file_name, _metadata.file_block_start)"
            lines = self._text([item]).selectExpr(
                "value AS line", f"{split_expr} AS split"
            )
        return (
            lines
            if item.is_folder
            or _starts_with_record(head, lines.selectExpr("line", _POSITION_EXPR))
            else None
        )

    def _hidden_lines(self, objects: Sequence[BucketObject]) -> DataFrame:
        return split_lines(
            byte_ranges.read_line_aligned_ranges(self._spark, self._ranges(objects))
        )

    def _ranges(
        self, objects: Sequence[BucketObject], whole: bool = False
    ) -> list[byte_ranges.ByteRange]:
        settings = get_storage_settings(self._spark)
        resolved = (
            (item, resolve_arrow_location(f"{self._root.path}/{item.key}", settings))
            for item in objects
        )
        return [
            part
            for item, location in resolved
            for part in byte_ranges.split_into_ranges(
                item.key, location, item.size, whole
            )
        ]

    def _paths(self, objects: Sequence[BucketObject]) -> list[str]:
        return [
            escape_glob(f"{self._root.path}/{file.path}")
            for item in objects
            for file in item.files
        ]

    def _text(self, objects: Sequence[BucketObject]) -> DataFrame:
        return self._spark.read.text(self._paths(objects), lineSep="\n")

    def _key_of_file(self, objects: Sequence[BucketObject]) -> str:
        export_folders = (item.key for item in objects if item.is_folder)
        return f"{_object_key_expr(self._root.relative_path('_metadata.file_path'), export_folders)} AS object_key"

    def _union(self, sources: list[DataFrame], schema: str) -> DataFrame:
        return (
            reduce(DataFrame.unionByName, sources)
            if sources
            else self._spark.createDataFrame([], schema)
        )
