"""Queries that apply normalisation and schema inference to the nested tables in a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BooleanType, NumericType

from tripmart.functions.quoting import identifier
from tripmart.operators import normalize, schema_inference, timestamps
from tripmart.sources.tables import read_table

logger = logging.getLogger(__name__)

QUOTE_ORDER = "record_no"
QUOTE_TIME_COLUMNS = (
    "quoted_at",
    "expires_at",
    "travel_date",
    "ticketed_at",
    "valid_from",
)


def _read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fare_quotes")


def flatten_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fare quotes with nested structs flattened into leaf columns."""
    return normalize.flatten_structs(_read_quotes(spark, data_dir))


def serialize_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the array columns of the fare quotes as JSON strings."""
    quotes = _read_quotes(spark, data_dir)
    array_columns = normalize.columns_of_type(quotes, ArrayType)
    return normalize.serialize_arrays(quotes).selectExpr(
        QUOTE_ORDER, *map(identifier, array_columns)
    )


def normalize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric and boolean columns of the fare quotes to raw-layer types, replacing NaN with null."""
    flat_df = normalize.flatten_structs(_read_quotes(spark, data_dir))
    numeric_columns = normalize.columns_of_type(flat_df, NumericType, BooleanType)
    return normalize.normalize_types(
        flat_df.selectExpr(*map(identifier, numeric_columns))
    )


def strip_utc_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the string columns of the fare quotes, stripping the UTC marker from those that contain it."""
    quotes = _read_quotes(spark, data_dir)
    utc_columns = normalize.find_utc_columns(quotes)
    logger.info(
        "Removing the UTC marker from the columns: %s", ", ".join(utc_columns) or "none"
    )
    cleaned_df = normalize.strip_utc_marker(quotes, utc_columns)
    return cleaned_df.selectExpr(
        QUOTE_ORDER, *map(identifier, normalize.text_columns(quotes))
    )


def first_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 non-null values of each string column of the fare quotes."""
    quotes = _read_quotes(spark, data_dir)
    return timestamps.first_non_null(
        quotes, QUOTE_ORDER, head=timestamps.filter_head(quotes, QUOTE_ORDER)
    )


def detect_datetime_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect which string columns of the fare quotes contain datetimes."""
    quotes = _read_quotes(spark, data_dir)
    return timestamps.detect_datetime_columns(
        quotes, QUOTE_ORDER, head=timestamps.filter_head(quotes, QUOTE_ORDER)
    )


def convert_datetime_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the datetime columns of the fare quotes to UTC timestamps."""
    datetimes_df = _read_quotes(spark, data_dir).selectExpr(
        QUOTE_ORDER, *QUOTE_TIME_COLUMNS
    )
    return timestamps.convert_datetime_columns(datetimes_df, QUOTE_TIME_COLUMNS)


def datetime_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each fare quote string column, report values lost if it is converted and timestamps missed if it is not."""
    return timestamps.report_conversion_loss(_read_quotes(spark, data_dir), QUOTE_ORDER)


def normalize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fully normalised fare quotes, as the raw layer would store them."""
    return timestamps.to_raw_table(_read_quotes(spark, data_dir), QUOTE_ORDER)


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the flattened columns and types of each exported JSON Lines file from all of its records."""
    return schema_inference.describe_schemas(
        read_table(spark, data_dir, "export_lines")
    )
