"""Read the tables in a data folder. Each is stored as ``<name>.parquet``, either a single file or a folder of files.

``bookings`` and ``airports`` are the raw tables. The others archive the files that landed in the bucket, as *line
tables* (``booking_feed``, ``airport_feed``, ``export_lines``: one row per line of a file) or as *file tables*
(``booking_uploads``, ``bucket_files``: one row per file, with its binary content).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw bookings and airports tables, from which all models are built."""
    return read_table(spark, data_dir, "bookings"), read_table(
        spark, data_dir, "airports"
    )
