"""Parse JSON files of unknown layout from *file tables*, which have one row per file with ``object_key`` and ``body``.

A file contains a single object, an array of objects, or one object per line. Each file is validated and parsed within
its own row, so any number of small files can be read without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmart.functions import json_text
from tripmart.functions.text import is_blank, is_json_key, table_name
from tripmart.operators.skew import salted_join
from tripmart.sources.json_lines import field_value_exprs

_NON_BLANK_LINES = rf"filter(split(text, r'\n'), line -> NOT {is_blank('line')})"


def list_sources(files: DataFrame) -> DataFrame:
    """List the JSON files with their size, target table name, and the number of files that share that name."""
    json_files = files.filter(is_json_key("object_key")).selectExpr(
        "object_key",
        "bigint(length(body)) AS size_bytes",
        f"{table_name('object_key')} AS table_name",
    )
    name_counts = (
        json_files.groupBy("table_name")
        .count()
        .withColumnRenamed("count", "same_name_files")
    )
    return salted_join(json_files, name_counts, "table_name").select(
        *json_files.columns, "same_name_files"
    )


def parse_files(files: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse each JSON file into one row: ``object_key``, ``status`` and, if that is 'ok', ``layout`` and ``records``.

    The other statuses are 'invalid_utf8', 'invalid_json' and 'empty' (no records, or no record with any field).
    ``records`` is an array of structs with ``fields`` as strings. Any error rejects the entire file.
    """
    record_schema = json_text.string_fields_schema(fields)
    lines_expr = f"transform({_NON_BLANK_LINES}, line -> {json_text.parse_json('line', record_schema, False)})"
    object_expr = json_text.parse_json("text", record_schema, allow_nan=False)
    array_expr = json_text.parse_json(
        "text", f"array<{record_schema}>", allow_nan=False
    )
    parse_expr = f"""CASE
        WHEN NOT is_valid_utf8(text) THEN NULL
        WHEN {json_text.starts_with_array("text")} THEN named_struct('layout', 'array', 'records', {array_expr})
        ELSE transform(array({object_expr}), only -> if(
            only IS NULL,
            named_struct('layout', 'lines', 'records', {lines_expr}),
            named_struct('layout', 'object', 'records', array(only))
        ))[0]
    END"""
    # Since every record is an object, a file has at least one field if and only if it contains a double quote.
    status_expr = """CASE
        WHEN reading IS NULL THEN 'invalid_utf8'
        WHEN reading.records IS NULL OR exists(reading.records, record -> record IS NULL) THEN 'invalid_json'
        WHEN NOT contains(text, '"') THEN 'empty'
        ELSE 'ok'
    END"""
    return (
        files.filter(is_json_key("object_key"))
        .selectExpr("object_key", "string(body) AS text")
        .selectExpr(
            "object_key",
            f"if(is_valid_utf8(text), {json_text.protect_numbers('text')}, text) AS text",
        )
        .selectExpr("*", f"explode(array({parse_expr})) AS reading")
        .selectExpr("object_key", "reading", f"{status_expr} AS status")
        .selectExpr(
            "object_key",
            "status",
            "if(status = 'ok', reading.layout, NULL) AS layout",
            "if(status = 'ok', reading.records, NULL) AS records",
        )
    )


def summarize_parsed_files(parsed_files: DataFrame) -> DataFrame:
    """Return the status, layout and record count of each file in the output of :func:`parse_files`."""
    return parsed_files.selectExpr(
        "object_key", "status", "layout", "bigint(array_size(records)) AS record_count"
    )


def file_records(parsed_files: DataFrame) -> DataFrame:
    """Explode the output of :func:`parse_files` into one row per record, with a 1-based ``record_no`` per file."""
    fields = parsed_files.schema["records"].dataType.elementType.names
    records = parsed_files.selectExpr(
        "object_key", "posexplode(records) AS (place, record)"
    )
    return records.selectExpr(
        "object_key", "place + 1 AS record_no", *field_value_exprs("record", fields)
    )


def split_into_records(files: DataFrame) -> DataFrame:
    """Split files of unknown schema into unvalidated records: ``object_key``, ``line_no`` and ``line``.

    The result is a line table regardless of the input layout. A file is valid if each of its rows is a record.
    """
    records_expr = f"""CASE
        WHEN NOT is_valid_utf8(text) THEN array(text)
        WHEN {json_text.starts_with_array("text")} THEN coalesce({json_text.array_elements("text")}, array(text))
        WHEN {json_text.is_json("text")} THEN array(text)
        ELSE {_NON_BLANK_LINES}
    END"""
    return (
        files.selectExpr("object_key", "string(body) AS text")
        .selectExpr("object_key", f"posexplode({records_expr}) AS (place, line)")
        .selectExpr("object_key", "place + 1L AS line_no", "line")
    )
