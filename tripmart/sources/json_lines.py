"""Parse JSON Lines with a declared schema from *line tables*, which have one row per line in a ``line`` column.

A *record* is a line containing exactly one JSON object, a *blank* line contains only whitespace, and any other line
is *bad*. Fields are matched by case-sensitive name and extracted as strings. A missing field or JSON null becomes
null, and numbers keep their original formatting. NaN is not valid JSON.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.functions import json_text
from tripmart.functions.quoting import identifier
from tripmart.functions.text import is_blank
from tripmart.functions.time_text import parse_time
from tripmart.operators.skew import LookupTable
from tripmart.schemas import BOOKING_FIELDS

IS_RECORD = "line_kind = 'record'"
IS_BAD = "line_kind = 'bad'"


def parse_lines(
    lines: DataFrame, fields: Sequence[str], allow_nan: bool = False
) -> DataFrame:
    """Add ``line_kind`` (record, blank or bad) and the ``fields`` columns, which are null unless the line is a record.

    Request only the fields you need: the others are validated but not decoded.
    """
    text_expr = json_text.protect_numbers("line") if fields else "line"
    record_expr = json_text.parse_json(
        text_expr, json_text.string_fields_schema(fields), allow_nan
    )
    # Wrap the parse in a generator so it runs once per line; Spark would otherwise inline it into each later filter.
    parsed = lines.selectExpr(
        "*", f"explode(array(if(is_valid_utf8(line), {record_expr}, NULL))) AS record"
    )
    kind_expr = f"CASE WHEN record IS NOT NULL THEN 'record' WHEN {is_blank('line')} THEN 'blank' ELSE 'bad' END"
    return parsed.selectExpr(
        "*", f"{kind_expr} AS line_kind", *field_value_exprs("record", fields)
    ).drop("record")


def field_value_exprs(record_col: str, fields: Sequence[str]) -> list[str]:
    """Return SQL expressions that extract ``fields`` from a record parsed with ``protect_numbers`` applied."""
    return [
        f"{json_text.restore_numbers(f'{record_col}.{name}')} AS {name}"
        for name in map(identifier, fields)
    ]


def parse_transaction_time(records: DataFrame) -> DataFrame:
    """Convert TransactionDateUTC from a string to a timestamp, or to null if it cannot be parsed."""
    return records.withColumn(
        "TransactionDateUTC", expr(parse_time("TransactionDateUTC"))
    )


def parse_booking_lines(
    lines: DataFrame, fields: Sequence[str] = BOOKING_FIELDS
) -> DataFrame:
    """Apply :func:`parse_lines` and convert the fields to the column types of the raw booking table."""
    parsed = parse_lines(lines, fields)
    return parse_transaction_time(parsed) if "TransactionDateUTC" in fields else parsed


def parse_booking_records(
    lines: DataFrame, fields: Sequence[str] = BOOKING_FIELDS
) -> DataFrame:
    """Return the typed booking records in ``lines``, including those from files that also contain bad lines."""
    return (
        parse_booking_lines(lines, fields).filter(IS_RECORD).drop("line", "line_kind")
    )


def bad_lines(lines: DataFrame) -> DataFrame:
    """Return the rows of ``lines`` that are neither records nor blank."""
    return parse_lines(lines, ()).filter(IS_BAD).drop("line_kind")


def validate_lines(
    lines: DataFrame, quarantined: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return each non-blank line with its parsed fields or bad text, and flag whether its file has no bad lines.

    ``quarantined`` is the output of :func:`bad_lines`. Reusing it avoids grouping all lines by file.
    """
    invalid_files = LookupTable(quarantined.selectExpr("object_key", "true AS broken"))
    parsed = parse_lines(lines, fields).filter("line_kind != 'blank'")
    return invalid_files.join(parsed, "object_key", ["broken"]).selectExpr(
        "object_key",
        "line_no",
        f"{IS_BAD} AS is_bad",
        "broken IS NULL AS file_ok",
        f"if({IS_BAD}, line, NULL) AS bad_text",
        *map(identifier, fields),
    )


def split_lines(files: DataFrame) -> DataFrame:
    """Explode a file table into a line table with a 1-based ``line_no``. A non-UTF-8 file becomes one bad line."""
    passthrough_cols = [identifier(name) for name in files.columns if name != "body"]
    lines_expr = r"if(is_valid_utf8(string(body)), split(string(body), r'\r?\n'), array(string(body)))"
    exploded = files.selectExpr(
        *passthrough_cols, f"posexplode({lines_expr}) AS (place, line)"
    )
    return exploded.selectExpr(*passthrough_cols, "place + 1L AS line_no", "line")
