"""Queries over the booking files archived in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.schemas import BOOKING_FIELDS
from tripmart.session import materialize
from tripmart.sources import json_lines, uploads
from tripmart.sources.tables import read_table
from tripmart.storage.warehouse import Warehouse


def discover_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the uploaded JSON files with their target tables, reporting table name collisions."""
    return uploads.list_sources(read_table(spark, data_dir, "booking_uploads"))


def triage_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each uploaded file's layout, record count and validation status."""
    return uploads.summarize_parsed_files(
        uploads.parse_files(read_table(spark, data_dir, "booking_uploads"), fields=())
    )


def read_json_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploads that are a single JSON object or array of objects, and write a report of the rejected files."""
    parsed = uploads.parse_files(
        read_table(spark, data_dir, "booking_uploads"), BOOKING_FIELDS
    )
    parsed = materialize(parsed, "uploads")
    is_document = "status = 'ok' AND layout != 'lines'"
    rejected = uploads.summarize_parsed_files(parsed.filter(f"NOT ({is_document})"))
    Warehouse.scratch(spark, "documents").replace(
        "reports.files_not_one_document", rejected
    )
    return uploads.file_records(parsed.filter(is_document))


def read_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly booking files line by line, quarantining bad lines and flagging the files that contain them."""
    lines = read_table(spark, data_dir, "booking_feed")
    quarantined = Warehouse.scratch(spark, "lines").replace(
        "quarantine.bad_lines", json_lines.bad_lines(lines)
    )
    return json_lines.validate_lines(lines, quarantined, BOOKING_FIELDS)
