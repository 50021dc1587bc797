"""Byte-range reads through Arrow file systems, for files that Spark's built-in sources skip or cannot split.

This covers hidden files (names starting with an underscore or a dot) and files that contain one large JSON array.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.shipping import ship_library
from tripmart.storage.arrow_files import ArrowLocation

RANGE_BYTES = 32 * 1024 * 1024
JSON_WHITESPACE = b" \t\r\n"

_READ_AHEAD_BYTES = 64 * 1024
_QUOTE, _COMMA = b'",'
_DEPTH_CHANGE = np.array(
    [(code in b"[{") - (code in b"]}") for code in range(256)], dtype=np.int8
)
_IS_PUNCTUATION = np.array([code in b'[]{}",' for code in range(256)])


class ByteRange(NamedTuple):
    object_key: str
    location: ArrowLocation
    start: int
    end: int


def split_into_ranges(
    object_key: str, location: ArrowLocation, size: int, whole: bool = False
) -> list[ByteRange]:
    """Split a file of ``size`` bytes into one range per task, or into a single range if ``whole`` is set."""
    range_size = max(size, 1) if whole else RANGE_BYTES
    return [
        ByteRange(object_key, location, start, start + range_size)
        for start in range(0, size, range_size)
    ]


def _read_ranges(
    spark: SparkSession,
    ranges: Sequence[ByteRange],
    read: Callable[[BinaryIO, ByteRange], dict],
    schema: str,
) -> DataFrame:
    """Apply ``read`` to each range in its own task. ``read`` returns a dict of column name to list of values."""
    ship_library(spark)
    broadcast_ranges = spark.sparkContext.broadcast(ranges)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            part = broadcast_ranges.value[index]
            with io.BufferedReader(part.location.open()) as file:
                yield pa.record_batch(read(file, part), schema=arrow_schema)

    return spark.range(len(ranges), numPartitions=max(len(ranges), 1)).mapInArrow(
        read_partition, spark_schema
    )


def read_line_aligned_ranges(
    spark: SparkSession, ranges: Sequence[ByteRange]
) -> DataFrame:
    """Read each range as ``object_key``, ``start`` and ``body``. The body holds the lines that begin in the range."""

    def read_lines(file: BinaryIO, part: ByteRange) -> dict:
        if part.start:
            file.seek(part.start - 1)
            file.readline()
        body = file.read(max(part.end - file.tell(), 0))
        if body and not body.endswith(b"\n"):
            body += file.readline()
        return {"object_key": [part.object_key], "start": [part.start], "body": [body]}

    return _read_ranges(
        spark, ranges, read_lines, "object_key string, start bigint, body binary"
    )


class _NestingState(NamedTuple):
    """Parser state at a byte offset: whether it is inside a string, and the bracket nesting depth."""

    in_string: bool = False
    depth: int = 0


def read_array_elements(spark: SparkSession, ranges: Sequence[ByteRange]) -> DataFrame:
    """Read the elements of a file starting with ``[`` as ``line``, with ``position`` as sort key, without a shuffle.

    The first pass computes how each range changes the nesting state, assuming in turn that it starts outside and
    inside a string. Accumulating these changes gives each range its actual initial state, and the second pass
    extracts the elements that begin in it. Malformed array syntax is emitted as a line that is not a record, so the
    file is valid if and only if all its lines are records.
    """

    def summarize_range(file: BinaryIO, part: ByteRange) -> dict:
        text = _read_range(file, part)
        outside, inside = (
            _find_separators(text, _NestingState(in_string))[1]
            for in_string in (False, True)
        )
        return {
            "start": [part.start],
            "flips": [outside.in_string],
            "changes": [[outside.depth, inside.depth]],
        }

    state, state_by_offset = _NestingState(), {}
    summaries = _read_ranges(
        spark,
        ranges,
        summarize_range,
        "start bigint, flips boolean, changes array<bigint>",
    )
    for start, toggles_in_string, depth_deltas in sorted(summaries.collect()):
        state_by_offset[start] = state
        state = _NestingState(
            state.in_string != toggles_in_string,
            state.depth + depth_deltas[state.in_string],
        )
    if state != _NestingState():
        return spark.sql("SELECT 0L AS position, '[' AS line")

    def extract_elements(file: BinaryIO, part: ByteRange) -> dict:
        lines = list(_iter_elements(file, part, state_by_offset[part.start]))
        return {"position": range(part.start, part.start + len(lines)), "line": lines}

    elements = _read_ranges(
        spark, ranges, extract_elements, "position bigint, line binary"
    )
    return elements.selectExpr("position", "string(line) AS line")


def _read_up_to(file: BinaryIO, end: int) -> bytes:
    """Read up to ``end``, continuing past trailing backslashes so that an escape sequence is never split."""
    text = bytearray(file.read(max(end - file.tell(), 0)))
    while text.endswith(b"\\") and (next_byte := file.read(1)):
        text += next_byte
    return bytes(text)


def _read_range(file: BinaryIO, part: ByteRange) -> bytes:
    file.seek(max(part.start - 1, 0))
    _read_up_to(file, part.start)
    return _read_up_to(file, part.end)


def _find_separators(
    text: bytes, before: _NestingState
) -> tuple[list[int], _NestingState]:
    """Return the offsets of the top-level brackets and commas in ``text``, and the nesting state at its end."""
    codes = np.frombuffer(
        text.replace(b"\\\\", b"__").replace(b'\\"', b"__"), dtype=np.uint8
    )
    offsets = np.flatnonzero(_IS_PUNCTUATION[codes])
    if not len(offsets):
        return [], before
    tokens = codes[offsets]
    in_string = np.logical_xor.accumulate(tokens == _QUOTE) != before.in_string
    delta = np.where(in_string, 0, _DEPTH_CHANGE[tokens])
    depth = before.depth + np.cumsum(delta)
    is_top_level = np.where(
        delta == 0, (tokens == _COMMA) & ~in_string & (depth == 1), depth == (delta > 0)
    )
    return offsets[is_top_level].tolist(), _NestingState(
        bool(in_string[-1]), int(depth[-1])
    )


def _iter_elements(
    file: BinaryIO, part: ByteRange, state: _NestingState
) -> Iterator[bytes]:
    """Yield the text after each separator in the range, reading ahead to complete the last element."""
    text = bytearray(_read_range(file, part))
    separators, state = _find_separators(text, state)
    next_separators: list[int] = []
    while (
        separators
        and not next_separators
        and (chunk := _read_up_to(file, file.tell() + _READ_AHEAD_BYTES))
    ):
        next_separators, state = _find_separators(chunk, state)
        next_separators = [len(text) + offset for offset in next_separators]
        text += chunk
    for left, right in pairwise(
        [*separators, next_separators[0] if next_separators else len(text)]
    ):
        delimiters = bytes(text[left : left + 1] + text[right : right + 1])
        content = bytes(text[left + 1 : right])
        if delimiters in (b"[,", b",,", b",]", b"[]") and b"{" in content:
            yield content
        elif delimiters not in (b"[]", b"]") or content.strip(JSON_WHITESPACE):
            yield b"," + content
