"""Streaming sources for booking lines, and a sink that commits each micro-batch to a warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.text import JSON_SUFFIX, strip_carriage_return
from tripmart.functions.time_text import to_utc_ntz
from tripmart.operators.skew import LookupTable
from tripmart.schemas import FEED_SCHEMA
from tripmart.session import checkpoint
from tripmart.storage.files import Folder, escape_glob
from tripmart.storage.warehouse import TableVersion, Warehouse

# Limits the work and cached data per micro-batch when a job catches up on a large backlog.
MAX_BATCH_BYTES = 64 * 1024**3
# Spark would otherwise ignore files that are a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "36500d"


def stream_line_table(
    spark: SparkSession, path: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream a Parquet line table with the feed schema; ``path`` is a single file or a folder that receives files."""
    parent, _, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge=_UNLIMITED_FILE_AGE
    )
    # The file source rejects the path of a single file, but accepts a glob that matches it.
    return reader.schema(FEED_SCHEMA).parquet(
        f"{escape_glob(parent or '.')}/{{{escape_glob(name)}}}"
    )


def stream_landing_folder(
    spark: SparkSession, folder: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream the JSON Lines files that land under ``folder``. Large files are split across tasks.

    The output has the feed schema, but with ``split_start`` instead of ``line_no``; see :func:`with_line_numbers`.
    A file's arrival time is its modification time, and it must not change afterwards; :mod:`tripmart.streaming.reloads`
    handles files that do. Names that start with an underscore or a dot are skipped as incomplete uploads.
    """
    root = Folder(spark, folder)
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge=_UNLIMITED_FILE_AGE
    )
    reader = reader.options(
        pathGlobFilter=f"*{JSON_SUFFIX}", recursiveFileLookup=True, lineSep="\n"
    )
    return reader.text(escape_glob(root.path)).selectExpr(
        f"{root.relative_path('_metadata.file_path')} AS object_key",
        "_metadata.file_block_start AS split_start",
        f"{to_utc_ntz('_metadata.file_modification_time')} AS arrived_at",
        f"{strip_carriage_return('value')} AS line",
    )


def with_line_numbers(batch_df: DataFrame) -> DataFrame:
    """Add each line's ``line_no`` within its file. The micro-batch must contain all lines of its files.

    A task reads the lines of a split in order, so only the line count of the preceding splits is needed. These
    offsets are computed first; the lines themselves are not shuffled.
    """
    if "line_no" in batch_df.columns:
        return batch_df
    indexed_df = batch_df.selectExpr(
        "*",
        "struct(object_key, split_start) AS split",
        "monotonically_increasing_id() AS place",
    )
    splits_df = indexed_df.groupBy("split").agg(
        expr("count(*) AS lines"), expr("max(place) AS last_place")
    )
    last_line_no = (
        "sum(lines) OVER (PARTITION BY split.object_key ORDER BY split.split_start)"
    )
    offsets = LookupTable(
        checkpoint(
            splits_df.selectExpr("split", f"{last_line_no} - last_place AS offset")
        )
    )
    joined_df = offsets.join(indexed_df, "split", ["offset"])
    return joined_df.selectExpr(
        "object_key", "place + offset AS line_no", "arrived_at", "line"
    )


def start_job(
    warehouse: Warehouse,
    job: str,
    stream_df: DataFrame,
    draft_batch: Callable[[DataFrame], Sequence[TableVersion]],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that publishes the result of ``draft_batch`` for each micro-batch of ``stream_df``.

    The job processes all available input and stops, or keeps running if given a trigger ``interval`` such as
    '1 hour'. Spark replays the last batch after a restart; the batch ID is committed atomically with the tables,
    so a batch that has already been applied is detected and skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.progress(job, -1):
            warehouse.publish(*draft_batch(batch_df), progress={job: batch_id})

    checkpoint_dir = f"streams/{job}"
    if warehouse.progress(job) is not None and not Folder(
        warehouse.spark, warehouse.root
    ).exists(checkpoint_dir):
        raise RuntimeError(
            f"The checkpoint of {job} is gone, so it cannot tell which input is new."
        )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{warehouse.root}/{checkpoint_dir}"
    )
    return writer.trigger(**trigger).start()
