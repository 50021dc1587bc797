"""Spark session setup and helpers for storing intermediate results in the shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_STEPS = 8
# Parquet options for frequently rewritten booking data. Zstd roughly halves the size of the IDs and JSON text.
ZSTD_WRITE_OPTIONS = {"compression": "zstd"}

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One incremental run overflows the default codegen cache, which would force every run to recompile all its classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_temporary_folders: ContextVar[list[str] | None] = ContextVar(
    "temporary_folders", default=None
)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("tripmart").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible from every executor.

    Only a local session may leave it unset, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tripmart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tripmart/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent ``steps`` concurrently, so small jobs do not leave the cluster idle, and return their results."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate the lineage. The checkpoint survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables created by :func:`materialize` in the block, including those from concurrent steps.

    Data needed after the block must be written to a warehouse or materialized with ``lasting=True`` before it exits.
    """
    temp_dirs: list[str] = []
    token = _temporary_folders.set(temp_dirs)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for path in map(getattr(spark._jvm, "org.apache.hadoop.fs.Path"), temp_dirs):
            path.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            ).delete(path, True)


def materialize(
    rows: DataFrame,
    label: str,
    partition_by: str | None = None,
    options: Mapping[str, str] | None = None,
    lasting: bool = False,
) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so that downstream steps get column pruning and size statistics.

    Inside :func:`temporary_tables`, the table is deleted when the block exits unless ``lasting`` is set.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.options(**(options or {})).parquet(path, partitionBy=partition_by)
    if not lasting:
        _register_for_cleanup(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_buckets(
    rows: DataFrame, label: str, key: str, num_buckets: int
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`materialize`, but write ``rows`` in ``num_buckets`` buckets by ``key``.

    The input is not repartitioned, so each task should hold only a few buckets. Returns two views of the data:
    a bucketed scan, which can be grouped by ``key`` without a shuffle, and a plain Parquet scan.
    """
    spark = rows.sparkSession
    table_name = f"{label}_{uuid.uuid4().hex}"
    path = new_scratch_path(spark, label)
    rows.write.options(**ZSTD_WRITE_OPTIONS).bucketBy(num_buckets, key).sortBy(
        key
    ).saveAsTable(table_name, "parquet", path=path)
    _register_for_cleanup(path)
    bucketed_df = spark.table(table_name)
    # The scan retains its files and bucket spec after the external table is dropped from the catalog.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df, spark.read.schema(rows.schema).parquet(path)


def _register_for_cleanup(path: str) -> None:
    if (temp_dirs := _temporary_folders.get()) is not None:
        temp_dirs.append(path)
