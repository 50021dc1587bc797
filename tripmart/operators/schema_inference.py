"""Infer a flat schema from a full scan of JSON records, and project records onto it.

Spark's built-in inference drops always-empty keys, reads '' as null, cannot distinguish a column that mixes arrays
and strings from a string column, and needs one job per file. Here a single aggregation profiles all files at once,
counting values by key path and JSON kind. Each file's schema is resolved from its own counts. If the lines have a
``position`` column, the same aggregation samples each path's first values to detect timestamp columns.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tripmart.functions import json_text
from tripmart.functions.quoting import literal
from tripmart.functions.text import has_utc_word, is_blank
from tripmart.operators import first_values
from tripmart.shipping import ship_library

# Separates the keys in a path. This byte never occurs in valid UTF-8, so it cannot appear in a key.
_PATH_SEPARATOR = b"\xff"
_NUMERIC_KINDS = {"integer", "big_integer", "float", "nan"}


@dataclass(frozen=True)
class InferredColumn:
    """A leaf column with its key path, raw-layer type and observed value statistics."""

    path: tuple[str, ...]
    data_type: str = "string"
    has_arrays: bool = False
    has_utc_marker: bool = False
    non_null: int = 0
    # Whether quote markers are needed to preserve JSON types, e.g. to distinguish "1" from 1 in a column with arrays.
    needs_marks: bool = False
    holds_times: bool = False

    @property
    def name(self) -> str:
        return "_".join(self.path)

    @property
    def path_key(self) -> bytes:
        """The encoded path, matching the ``path`` column of :func:`extract_arrays`."""
        return _PATH_SEPARATOR.join(
            json_text.mark_key(key).encode() for key in self.path
        )

    @property
    def stored_type(self) -> str:
        return "timestamp_ntz" if self.holds_times else self.data_type

    @property
    def is_plain_text(self) -> bool:
        return self.data_type == "string" and not self.has_arrays


@dataclass(frozen=True)
class FileSchema:
    """A file's inferred schema. If ``flaw`` is set it cannot be loaded; empty ``columns`` means nothing to load."""

    records: int = 0
    columns: list[InferredColumn] = field(default_factory=list)
    flaw: str | None = None


def infer_schema(lines: DataFrame) -> FileSchema:
    """Infer the schema of a single file's lines. Keys whose non-null values are all objects are flattened."""
    return _resolve_schema(_profile_values(lines).collect())


def add_counts(counts: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Merge the value counts of ``lines`` into the existing ``counts``, treating all records as one file."""
    new_counts = _profile_values(lines.selectExpr("'' AS object_key", "line")).drop(
        "object_key", "holds_times"
    )
    if counts is None:
        return new_counts
    aggregations = {
        "occurrences": F.sum,
        "has_utc_word": bool_or,
        "has_quoted_number": bool_or,
        "place": F.min,
    }
    return (
        counts.union(new_counts)
        .groupBy("key", "kind")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()))
    )


def schema_from_counts(counts: DataFrame) -> FileSchema:
    return _resolve_schema(counts.selectExpr("*", "false AS holds_times").collect())


def infer_schemas(lines: DataFrame, declared: bool = False) -> dict[str, FileSchema]:
    """Infer each file's schema in one pass. Counts are streamed to the driver file by file and not retained.

    With ``declared``, files are read like sources with a declared schema: objects are not flattened and NaN is invalid.
    """
    counts = (
        _profile_values(lines, declared)
        .repartition("object_key")
        .sortWithinPartitions("object_key")
        .toLocalIterator()
    )
    return {
        key: _resolve_schema(list(file_counts), not declared)
        for key, file_counts in groupby(counts, key=lambda row: row.object_key)
    }


def extract_arrays(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per outermost array, with the ``keep`` columns, its ``path`` and its JSON text as ``array``.

    Every line must be a valid record.
    """
    members = _expand_members_sql(json_text.members(json_text.mark_quotes("line")))
    arrays_df = lines.selectExpr(
        *keep, f"inline(filter({members}, member -> startswith(member.value, '[')))"
    )
    return arrays_df.selectExpr(
        *keep, "binary(key) AS path", f"{json_text.as_json('value')} AS array"
    )


def _expand_members_sql(members: str) -> str:
    """Build SQL that recursively expands a line's quote-marked ``(key, value)`` members to include nested ones.

    A nested member's key is its full path. Each step of the fold expands one level of objects; the number of
    opening braces in the line is an upper bound on the nesting depth.
    """
    is_object = "member -> startswith(member.value, '{')"
    child_member = f"(concat(parent.key, string(X'{_PATH_SEPARATOR.hex()}'), child.key) AS key, child.value AS value)"
    children = (
        f"transform({json_text.members('parent.value')}, child -> {child_member})"
    )
    next_level = f"flatten(transform(so_far.closed, parent -> {children}))"
    next_state = (
        f"(concat(so_far.found, level) AS found, filter(level, {is_object}) AS closed)"
    )
    fold = f"""aggregate(
        sequence(1, octet_length(line) - octet_length(replace(line, '{{'))),
        (top AS found, filter(top, {is_object}) AS closed),
        (so_far, step) -> if(size(so_far.closed) = 0, so_far, transform(array({next_level}), level -> {next_state})[0])
    ).found"""
    return f"transform(array({members}), top -> if(exists(top, {is_object}), {fold}, top))[0]"


def _profile_values(lines: DataFrame, declared: bool = False) -> DataFrame:
    """Count each file's values by path and JSON kind. The empty path holds the line counts."""
    parsed = json_text.members(
        json_text.mark_quotes("line"), strict=True, allow_nan=not declared
    )
    members = f"if(is_valid_utf8(line), {parsed}, NULL)"
    record_nodes = f"concat(array(('' AS key, '{{}}' AS value)), {members if declared else _expand_members_sql(members)})"
    fallback_nodes = (
        f"array(('' AS key, if({is_blank('line')}, NULL, ' bad') AS value))"
    )
    order_columns = ["position"] if "position" in lines.columns else []
    nodes_df = lines.selectExpr(
        "object_key",
        *order_columns,
        f"posexplode(coalesce({record_nodes}, {fallback_nodes})) AS (place, node)",
    )
    sample_text = f"""CASE
        WHEN startswith(node.value, ' ') THEN {json_text.unmark_string("node.value")}
        WHEN node.key != '' AND NOT {json_text.is_nan("node.value")} THEN ''
    END"""
    values_df = nodes_df.selectExpr("*", f"{sample_text} AS text").selectExpr(
        "object_key",
        "node.key",
        "place",
        f"{json_text.infer_json_kind('node.value')} AS kind",
        f"NOT startswith(node.value, '[') AND {has_utc_word('node.value')} AS has_utc_word",
        f"{json_text.has_quoted_number('node.value')} AS has_quoted_number",
        *(
            f"{first_values.sample_entry_sql(position, 'text')} AS entry"
            for position in order_columns
        ),
    )
    kind_counts = ", ".join(
        f"('{kind}' AS kind, count_if(kind = '{kind}') AS occurrences)"
        for kind in json_text.JSON_KINDS
    )
    path_stats_df = values_df.groupBy("object_key", "key").agg(
        expr(f"filter(array({kind_counts}), seen -> seen.occurrences > 0) AS kinds"),
        expr("bool_or(has_utc_word) AS has_utc_word"),
        expr("bool_or(has_quoted_number) AS has_quoted_number"),
        expr("min(place) AS place"),
        *(
            [first_values.collect_smallest("entry").alias("sample")]
            if order_columns
            else []
        ),
    )
    is_timestamp = (
        first_values.holds_times("sample", "has_utc_word") if order_columns else "false"
    )
    stat_columns = ("has_utc_word", "has_quoted_number", "place", "holds_times")
    profile_df = path_stats_df.selectExpr("*", f"{is_timestamp} AS holds_times")
    return profile_df.selectExpr(
        "object_key", "binary(key) AS key", "inline(kinds)", *stat_columns
    )


def _resolve_schema(profile: list[Row], flatten: bool = True) -> FileSchema:
    stats_by_path: dict[tuple[str, ...], dict[str, Row]] = defaultdict(dict)
    for row in sorted(profile, key=lambda row: (row.place, row.key)):
        path = tuple(
            json_text.unmark_key(key.decode())
            for key in row.key.split(_PATH_SEPARATOR)
            if key
        )
        stats_by_path[path][row.kind] = row
    line_counts = Counter(
        {kind: row.occurrences for kind, row in stats_by_path.pop((), {}).items()}
    )
    if line_counts["string"]:
        return FileSchema(
            line_counts["object"],
            flaw=f"{line_counts['string']} line(s) are not exactly one UTF-8 JSON object",
        )
    flattened_paths = {
        path
        for path, kinds in stats_by_path.items()
        if flatten and set(kinds) - {"null"} == {"object"}
    }
    rank = {path: index for index, path in enumerate(stats_by_path)}
    ordered_paths = sorted(
        stats_by_path,
        key=lambda path: [rank[prefix] for prefix in (*_ancestor_paths(path), path)],
    )
    columns = [
        _infer_column(path, stats_by_path[path])
        for path in ordered_paths
        if path not in flattened_paths
        and flattened_paths.issuperset(_ancestor_paths(path))
    ]
    if duplicates := sorted(
        name
        for name, count in Counter(column.name for column in columns).items()
        if count > 1
    ):
        return FileSchema(
            line_counts["object"],
            flaw=f"several columns would be named {', '.join(duplicates)}",
        )
    return FileSchema(line_counts["object"], columns)


def _ancestor_paths(path: tuple[str, ...]) -> list[tuple[str, ...]]:
    return [path[:length] for length in range(1, len(path))]


def _infer_column(
    path: tuple[str, ...], stats_by_kind: dict[str, Row]
) -> InferredColumn:
    kinds = set(stats_by_kind) - {"null"}
    data_type = _infer_raw_type(kinds)
    may_contain_nan = bool(kinds & {"nan", "float"}) or any(
        row.has_quoted_number for row in stats_by_kind.values()
    )
    return InferredColumn(
        path,
        data_type,
        has_arrays="array" in kinds,
        has_utc_marker=any(row.has_utc_word for row in stats_by_kind.values()),
        non_null=sum(stats_by_kind[kind].occurrences for kind in kinds - {"nan"}),
        needs_marks=data_type == "string"
        and (may_contain_nan or {"array", "string"} <= kinds),
        holds_times="array" not in kinds
        and any(row.holds_times for row in stats_by_kind.values()),
    )


def _infer_raw_type(kinds: set[str]) -> str:
    if kinds == {"boolean"}:
        return "tinyint"
    if kinds == {"integer"}:
        return "bigint"
    if kinds <= _NUMERIC_KINDS and kinds & {"float", "nan"}:
        return "double"
    return "string"


def describe_schemas(lines: DataFrame) -> DataFrame:
    """Return one row per file and inferred column, computed on the executors. Invalid files produce no rows."""
    schema = StructType.fromDDL(
        "object_key string, column_name string, column_type string, has_arrays boolean, non_null bigint"
    )
    arrow_schema = to_arrow_schema(schema)

    def describe_file(counts: pa.Table) -> pa.Table:
        profile = [Row(**row) for row in counts.to_pylist()]
        rows = [
            (
                profile[0].object_key,
                column.name,
                column.data_type,
                column.has_arrays,
                column.non_null,
            )
            for column in _resolve_schema(profile).columns
        ]
        return pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )

    ship_library(lines.sparkSession)
    return (
        _profile_values(lines).groupBy("object_key").applyInArrow(describe_file, schema)
    )


def project_records(
    lines: DataFrame,
    columns: Sequence[InferredColumn],
    names: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse non-blank ``lines`` into typed ``columns`` aliased as ``names``, passing through the ``keep`` columns.

    Every non-blank line must be a valid record.
    """
    tree: dict = {}
    field_refs = []
    for column in columns:
        node, field_ref = tree, "record"
        for key in column.path:
            child = node.setdefault(key, {})
            node, field_ref = child, f"{field_ref}.f{list(node).index(key)}"
        field_refs.append(field_ref)
    quotes_marked = any(column.needs_marks for column in columns)
    schema_json = _build_struct_type(
        tree, lambda _, key: json_text.mark_key(key) if quotes_marked else key
    ).json()
    line_expr = json_text.mark_quotes("line") if quotes_marked else "line"
    parsed = (
        f"from_json({line_expr}, {literal(schema_json)}, {json_text.parse_options()})"
    )
    # Reference fields by position, because Spark cannot resolve two keys that differ only in case.
    record_expr = f"CAST({parsed} AS {_build_struct_type(tree, lambda index, _: f'f{index}').simpleString()})"
    records_df = lines.where(f"NOT {is_blank('line')}").selectExpr(
        *keep, f"{record_expr} AS record"
    )
    value_exprs = (
        _typed_value_sql(field_ref, column, quotes_marked)
        for field_ref, column in zip(field_refs, columns)
    )
    return records_df.selectExpr(*keep, *value_exprs).toDF(*keep, *names)


def _build_struct_type(
    tree: dict, get_field_name: Callable[[int, str], str]
) -> StructType:
    return StructType(
        [
            StructField(
                get_field_name(index, key),
                _build_struct_type(child, get_field_name) if child else StringType(),
            )
            for index, (key, child) in enumerate(tree.items())
        ]
    )


def _typed_value_sql(text: str, column: InferredColumn, quotes_marked: bool) -> str:
    if column.data_type == "tinyint":
        return f"tinyint({text} = 'true')"
    if column.data_type == "bigint":
        return f"bigint({text})"
    if column.data_type == "double":
        value = f"""double(replace({text}, '"', ''))"""
    elif quotes_marked:
        value = (
            json_text.as_json(text) if column.has_arrays else json_text.as_text(text)
        )
    else:
        return text
    return f"if({json_text.is_nan(text)}, NULL, {value})"


def deduplicate_column_names(
    names: Sequence[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Add a numeric suffix to any name that is empty, reserved or a duplicate of an earlier one, ignoring case."""
    used_names = {"", *(name.lower() for name in reserved)}
    original_names = {name.lower() for name in names}
    result = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in used_names or (
            suffix > 1 and candidate.lower() in original_names
        ):
            suffix += 1
            candidate = f"{name}_{suffix}"
        used_names.add(candidate.lower())
        result.append(candidate)
    return result
