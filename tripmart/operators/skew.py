"""Skew-aware joins and aggregations for data in which one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr

from tripmart.functions.quoting import identifier
from tripmart.storage.statistics import known_statistics

BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 48 * 1024 * 1024

# A key is hot if it has this many rows and would also fill a quarter of an average shuffle partition.
HOT_KEY_MIN_ROWS = 2_000
_SLICES_PER_PARTITION = 4
_SAMPLE_FRACTION = 0.02

# Maximum Bloom filter size in 64-bit words (16 MB). With ten million keys the false positive rate is 1 in 140.
BLOOM_MAX_WORDS = 2**21
_BLOOM_BITS_PER_KEY = 4

Step = Callable[[DataFrame], DataFrame]


def fits_broadcast(table: DataFrame) -> bool:
    """Scan ``table`` and return whether it is within the broadcast row and size limits."""
    row_count, size_bytes = table.selectExpr(
        "count(*)", "sum(octet_length(CAST(struct(*) AS string)))"
    ).first()
    return row_count <= BROADCAST_MAX_ROWS and (size_bytes or 0) <= BROADCAST_MAX_BYTES


def _is_broadcastable(table: DataFrame) -> bool:
    """Return whether a table's distinct rows can be broadcast, scanning it only if statistics are inconclusive."""
    if stats := known_statistics(table):
        if stats.rows > BROADCAST_MAX_ROWS:
            return False
        if (
            sum(stats.max_bytes.get(name, math.inf) for name in table.columns)
            <= BROADCAST_MAX_BYTES
        ):
            return True
    return fits_broadcast(table) or fits_broadcast(table.distinct())


def _get_slice_count(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return _SLICES_PER_PARTITION * int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )


@dataclass(frozen=True)
class HotKeys:
    """A bounded set of hashes of the key values that are too frequent for a single task.

    The hashes only decide which execution path a row takes. Both paths are exact, so neither an undetected hot key
    nor a hash collision can change a result.
    """

    hashes: tuple[int, ...] = ()
    # Whether a key is still too frequent for one task when also grouped by the additional sampled columns.
    has_hot_copies: bool = False

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        key: str,
        slices: int | None = None,
        also: Sequence[str] = (),
    ) -> HotKeys:
        """Estimate the hot values of ``key``, including null, from a small random sample of that column and ``also``.

        A value is hot if it exceeds ``1 / slices`` of the rows. ``slices`` defaults to four per shuffle partition.
        """
        slices = slices or _get_slice_count(rows.sparkSession)
        levels = [", ".join(map(identifier, names)) for names in ([key], also) if names]
        hashed_df = rows.selectExpr(
            *(
                f"xxhash64({columns}) AS hash_{level}"
                for level, columns in enumerate(levels)
            )
        )
        counts_df = (
            hashed_df.sample(_SAMPLE_FRACTION, seed=0)
            .rollup(*hashed_df.columns)
            .count()
        )
        counts_df = counts_df.filter(
            f"count > {HOT_KEY_MIN_ROWS * _SAMPLE_FRACTION}"
        ).orderBy(desc("count"))
        top_counts = counts_df.take(len(levels) * slices + 1)
        hot = [
            [h for h in hashes if h is not None]
            for *hashes, n in top_counts
            if n > top_counts[0][-1] / slices
        ]
        return cls(
            tuple(hashes[0] for hashes in hot if len(hashes) == 1),
            any(len(hashes) == 2 for hashes in hot),
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def test(self, key: str) -> str:
        """Return a SQL predicate, never null, that matches rows whose ``key`` is hot."""
        return (
            f"(xxhash64({identifier(key)}) IN ({', '.join(map(str, self.hashes))}))"
            if self
            else "false"
        )

    def part(self, spark: SparkSession, key: str, by: Sequence[str]) -> str:
        """Return a SQL salt expression: 0 for regular keys, and a 1-based hash bucket of ``by`` for hot keys."""
        return f"if({self.test(key)}, 1 + pmod(hash({', '.join(map(identifier, by))}), {_get_slice_count(spark)}), 0)"


def apply_with_skew_handling(
    rows: DataFrame, key: str, together: Step, apart: Step, hot: HotKeys | None = None
) -> DataFrame:
    """Process regular and hot keys with two equivalent transformations and union the results.

    ``together`` receives the rows of regular keys, partitioned by ``key``. ``apart`` receives the rows of hot keys,
    if any, without repartitioning, and must aggregate them without grouping by the key alone. Hot keys are detected
    by sampling unless ``hot`` is given.
    """
    hot = HotKeys.find(rows, key) if hot is None else hot
    if not hot:
        return together(rows.repartition(key))
    regular_df = together(rows.filter(f"NOT {hot.test(key)}").repartition(key))
    return regular_df.unionByName(apart(rows.filter(hot.test(key))))


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Shuffle-join ``rows`` to a ``lookup_df`` of any size, salting hot keys to spread them across all partitions.

    Only the lookup rows of hot keys are replicated. ``how`` is inner, left, left_semi or left_anti.
    """
    hot = HotKeys.find(rows, key)
    if not hot:
        return rows.join(lookup_df, key, how)
    num_salts = _get_slice_count(rows.sparkSession)
    # Unlike a random salt, this one is stable across task retries, and it still spreads out identical rows.
    salt_expr = f"pmod(xxhash64(spark_partition_id(), *), {num_salts})"
    salted_df = rows.selectExpr("*", f"if({hot.test(key)}, {salt_expr}, 0) AS _salt")
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0L, if({hot.test(key)}, {num_salts - 1}, 0))) AS _salt"
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def apply_bloom_filter(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the ``rows`` whose ``key`` is in ``keys_df``, plus a few false positives, without shuffling ``rows``.

    Each key sets a few bits of one word. Only the words are broadcast, and their number is bounded regardless of
    the key count; more keys only raise the false positive rate.
    """
    key_hash = f"xxhash64({identifier(key)})"
    word_index = f"pmod({key_hash}, {BLOOM_MAX_WORDS}) AS _word"
    bitmask = " | ".join(
        f"shiftleft(1L, int(({key_hash} >> {58 - 6 * i}) & 63))"
        for i in range(_BLOOM_BITS_PER_KEY)
    )
    bloom_df = keys_df.groupBy(expr(word_index)).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    joined_df = rows.selectExpr("*", word_index).join(broadcast(bloom_df), "_word")
    return joined_df.filter(f"(({bitmask}) & ~_bits) = 0").drop("_word", "_bits")


class LookupTable:
    """A deduplicated lookup table that uses a broadcast join if known to be small, and a salted join otherwise.

    The first column is the join key. A stored table's size is estimated from its column statistics. Any other table
    is measured once, however often it is joined, and measured again after deduplication if it is too large. Inner and
    semi joins that must shuffle apply a Bloom filter first, so a large increment does not shuffle the full history.
    """

    def __init__(self, table: DataFrame):
        self._table = table.distinct()
        self._small = _is_broadcastable(table)

    def join(
        self, rows: DataFrame, key: str, names: Sequence[str] = (), how: str = "left"
    ) -> DataFrame:
        """Join to ``rows`` on its ``key`` column, renaming the lookup's remaining columns to ``names``."""
        table = self._table.toDF(key, *names)
        if self._small:
            return rows.join(broadcast(table), key, how)
        return salted_join(
            (
                apply_bloom_filter(rows, table, key)
                if how in ("inner", "left_semi")
                else rows
            ),
            table,
            key,
            how,
        )
