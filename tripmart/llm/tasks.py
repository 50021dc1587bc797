"""Helpers for running NumPy and Arrow code in Spark tasks, in batches of a few megabytes that never split a text."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, md5, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.session import materialize, new_scratch_path
from tripmart.shipping import ship_library

# Intermediate arrays are many times larger than the input text, so batches are sliced further, on row boundaries only.
SLICE_BYTES = 2 * 1024 * 1024
# Each batch is held off-heap by Spark and again by Python. The default is 10,000 rows, regardless of row size.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * SLICE_BYTES - 64 * 1024

Columns = Mapping[str, Any]


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. All operators read text this way."""
    return coalesce(make_valid_utf8(text), lit(""))


def text_key(text: Column | str = "text") -> Column:
    """Return a 128-bit content hash of the text. Unlike an ID, it is never null and is shared by exact duplicates."""
    return unhex(md5(coalesce(text, lit(""))))


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_columns = {column.lower() for column in df.columns}
    while name in existing_columns:
        name += "_"
    return name


def require_column_absent(df: DataFrame, name: str | None) -> None:
    """Raise ``ValueError`` if the output column ``name`` would overwrite a column of ``df``."""
    if name and name.lower() in map(str.lower, df.columns):
        raise ValueError(f"The table already has a column {name}.")


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a table aggregated by ``keys``, where the join keys may be heavily skewed.

    The aggregate is materialized first so that Spark can broadcast it if it is small, or otherwise split the skewed
    partitions. Spark cannot split them in a join that directly follows the aggregation.
    """
    return df.join(materialize(aggregate_df, "summary"), keys, how)


def materialize_bucketed(
    df: DataFrame, key: str, num_buckets: int, label: str
) -> DataFrame:
    """Like :func:`materialize`, but bucketed by ``key`` so that repeated downstream joins do not shuffle the table."""
    spark = df.sparkSession
    table_name = f"{label}_{uuid.uuid4().hex}"
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark, label))
    bucketed_df = spark.table(table_name)
    # The scan retains its files and bucketing after the external table is dropped from the catalog.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive row slices with about ``SLICE_BYTES`` of text each."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def objects(values: pa.Array) -> np.ndarray:
    """Convert an Arrow string or binary array to a NumPy array of Python objects."""
    return values.to_numpy(zero_copy_only=False)


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library to the executors and limit the Arrow batch size, unless the user has already configured it."""
    ship_library(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def _make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.RecordBatch.from_pydict(
        dict(columns), schema=arrow_schema
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain mappings of column names to values."""
    _prepare_session(df.sparkSession)
    build_batch = _make_batch_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(build_batch, func(batches))
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    return map_partitions(df, lambda batches: map(func, batches), schema)


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches by the byte size of their ``text`` column, which must not contain nulls."""
    return (
        batch[row_slice]
        for batch in batches
        if len(batch)
        for row_slice in text_slices(batch["text"])
    )


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Like :func:`map_batches`, but on size-bounded slices and with :func:`sanitize_text` applied to ``text``."""
    return map_partitions(
        df.withColumn("text", sanitize_text()),
        lambda batches: map(func, slice_batches(batches)),
        schema,
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` on each group. The caller is responsible for bounding the group size."""
    _prepare_session(df.sparkSession)
    build_batch = _make_batch_builder(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_batches([build_batch(func(group))]), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but for two cogrouped DataFrames. Either side of a group may be empty."""
    _prepare_session(left.sparkSession)
    build_batch = _make_batch_builder(schema)
    cogrouped = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda left_group, right_group: pa.Table.from_batches(
            [build_batch(func(left_group, right_group))]
        ),
        schema,
    )


def make_text_udf(
    spark: SparkSession, func: Callable[..., Columns], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that takes a text column and optional extra columns, and returns a struct per row.

    The UDF is marked non-deterministic only to prevent Spark from evaluating it twice when its result is filtered.
    """
    _prepare_session(spark)
    build_batch = _make_batch_builder(schema)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in text_slices(columns[0])
        )
        return pa.concat_arrays(
            [build_batch(result).to_struct_array() for result in results]
        )

    udf = arrow_udf(apply_in_slices, StructType.fromDDL(schema)).asNondeterministic()
    return lambda text, *extra_columns: udf(sanitize_text(text), *extra_columns)
