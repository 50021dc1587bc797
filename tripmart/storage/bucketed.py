"""Tables bucketed by a key, so that an update reads and rewrites only the affected buckets.

They are registered in the catalog as native Spark bucketed tables: filters on the key use bucket pruning, and joins
and aggregations on the key need no shuffle. Each bucket is also stored in its own folders, which lets a new version
replace a few buckets and share the rest with the previous version.

Bucket size stays roughly constant as the table grows, because the table is rebucketed whenever it doubles in size.
The amortized cost of these rewrites is at most two writes per row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, broadcast, expr

from tripmart.functions.quoting import identifier
from tripmart.operators.skew import Step
from tripmart.session import materialize_buckets
from tripmart.storage.layout import BUCKET_COLUMN, BucketLayout
from tripmart.storage.statistics import TableStatistics
from tripmart.storage.warehouse import TableVersion, Warehouse

# Insert-only changes append a folder to a bucket until it has this many, then the bucket is compacted into one.
MAX_FOLDERS_PER_BUCKET = 16


@dataclass(frozen=True)
class HotKeySplit:
    """Materialized rows split into ``ordinary`` keys (bucketed scan) and ``hot`` keys (non-bucketed scan)."""

    ordinary: DataFrame
    hot: DataFrame

    def each(self, transform: Step) -> DataFrame:
        """Apply ``transform`` to both parts and union the results. Grouping the ordinary keys needs no shuffle."""
        return transform(self.ordinary).unionByName(transform(self.hot))


class BucketedTable:
    """The currently published version of a table. Its DataFrames must be consumed before the next one is published."""

    def __init__(self, warehouse: Warehouse, name: str, key: str, spread_by: str):
        self._warehouse = warehouse
        self._name = name
        self._key = key
        self._spread_by = spread_by
        self.version = warehouse.current(name)

    @property
    def layout(self) -> BucketLayout | None:
        """The bucket layout, or None if the table is missing or not bucketed. Only a full rewrite is possible then."""
        return self.version.layout if self.version else None

    def draft(
        self, rows: DataFrame, proxy: DataFrame | None = None, ratio: int = 1
    ) -> TableVersion:
        """Write ``rows`` as a draft that replaces the entire table, in a bucket layout sized for them.

        If ``rows`` is expensive to compute, the layout can be planned from a ``proxy`` with the same keys and about
        one row for every ``ratio`` rows.
        """
        layout = BucketLayout.plan(
            rows if proxy is None else proxy, self._key, self._spread_by, ratio
        )
        return self._warehouse.draft_buckets(
            self._name, _rebalance_by_bucket(rows, layout), layout
        )

    def draft_by_key(
        self, source: DataFrame, together: Step, apart: Step, ratio: int = 1
    ) -> TableVersion:
        """Draft a full version, transforming ``source`` as in :func:`tripmart.operators.skew.apply_with_skew_handling`.

        A single shuffle of ``source`` serves both the transformation and the bucketing: each task receives the keys
        of one bucket, applies ``together`` and writes one file. Hot keys are processed by ``apart`` instead.
        """
        layout = BucketLayout.plan(source, self._key, self._spread_by, ratio)
        ordinary = together(
            source.filter(f"NOT {layout.is_hot}").repartition(
                layout.count, identifier(self._key)
            )
        )
        overflow = _rebalance_by_bucket(apart(source.filter(layout.is_hot)), layout)
        rows = ordinary.withColumn(
            BUCKET_COLUMN, expr(layout.bucket_of_row)
        ).unionByName(overflow)
        return self._warehouse.draft_buckets(self._name, rows, layout)

    def draft_derived(
        self, source: TableVersion, together: Step, apart: Step, ratio: int = 1
    ) -> TableVersion:
        """Like :meth:`draft_by_key`, for a source bucketed by the same key. Only the hot keys are shuffled.

        Both bucket counts are powers of two, so each target bucket is filled from a single source bucket.
        """
        unbucketed = self._warehouse.read(source)
        layout = BucketLayout.plan(unbucketed, self._key, self._spread_by, ratio)
        layout = replace(
            layout, hot_hashes=sorted({*layout.hot_hashes, *source.layout.hot_hashes})
        )
        ordinary = together(
            self._warehouse.read_bucketed(source)
            .filter(f"NOT {layout.is_hot}")
            .drop(BUCKET_COLUMN)
        )
        rows = _with_bucket_column(ordinary, layout).unionByName(
            _rebalance_by_bucket(apart(unbucketed.filter(layout.is_hot)), layout)
        )
        return self._warehouse.draft_buckets(self._name, rows, layout)

    def keyed(self, rows: DataFrame, label: str) -> HotKeySplit:
        """Materialize ``rows`` without a shuffle. They must already be partitioned like this table's buckets."""
        bucketed, unbucketed = materialize_buckets(
            rows, label, self._key, self.layout.count
        )
        return HotKeySplit(
            bucketed.filter(f"NOT {self.layout.is_hot}"),
            unbucketed.filter(self.layout.is_hot),
        )

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows whose key is in ``keys`` (null-safe), scanning only the buckets of those keys."""
        return self._join(
            self._buckets(keys, f"explode({self.layout.buckets_of_key})"),
            keys,
            "left_semi",
        ).drop(BUCKET_COLUMN)

    def rows_beside(self, rows: DataFrame) -> DataFrame:
        """Read the full buckets that ``rows`` map to. Unlike :meth:`rows_of`, the result stays small for hot keys."""
        return self._stored(self._buckets(rows, self.layout.bucket_of_row)).drop(
            BUCKET_COLUMN
        )

    def draft_change(
        self, inserts: DataFrame | HotKeySplit, replaced: DataFrame | None = None
    ) -> TableVersion:
        """Draft an upsert that deletes the keys in ``replaced`` and adds ``inserts``. Both inputs are read twice.

        Rows retained in a rewritten bucket are copied from its old files to its new one without a shuffle. Inserted
        rows with ordinary keys also avoid the shuffle if they come from :meth:`keyed`.
        """
        prebucketed, inserts = (
            (inserts.ordinary, inserts.hot)
            if isinstance(inserts, HotKeySplit)
            else (None, inserts)
        )
        changes = inserts.unionByName(prebucketed) if prebucketed else inserts
        changes = changes.selectExpr(
            f"{self.layout.bucket_of_row} AS bucket", "false AS loses_rows"
        )
        if replaced is not None:
            changes = changes.union(
                replaced.selectExpr(f"explode({self.layout.buckets_of_key})", "true")
            )
        affected_buckets = dict(
            changes.groupBy("bucket").agg(bool_or("loses_rows")).collect()
        )
        if not affected_buckets:
            return self.version
        folder_counts = Counter(self.version.buckets)
        to_rewrite = {
            bucket
            for bucket, has_deletes in affected_buckets.items()
            if has_deletes and folder_counts[bucket]
        }
        to_compact = {
            bucket
            for bucket in affected_buckets
            if folder_counts[bucket] >= MAX_FOLDERS_PER_BUCKET
        } - to_rewrite
        rows = _rebalance_by_bucket(
            self._stored(to_compact).drop(BUCKET_COLUMN).unionByName(inserts),
            self.layout,
        )
        if prebucketed:
            rows = rows.unionByName(_with_bucket_column(prebucketed, self.layout))
        if to_rewrite:
            rows = rows.unionByName(self._join(to_rewrite, replaced, "left_anti"))
        new_version = self._replacing(to_rewrite | to_compact, rows)
        if self.layout.is_outgrown_by(new_version.statistics.rows):
            return self.draft(self._warehouse.read(new_version))
        return new_version

    def draft_compacted(self) -> TableVersion:
        """Draft a version with the same rows and each bucket compacted into one folder."""
        to_compact = {
            bucket
            for bucket, folder_count in Counter(self.version.buckets).items()
            if folder_count > 1
        }
        return self._replacing(
            to_compact, self._stored(to_compact).hint("rebalance", BUCKET_COLUMN)
        )

    def _replacing(self, buckets: Collection[int], rows: DataFrame) -> TableVersion:
        written = self._warehouse.draft_buckets(self._name, rows, self.layout)
        statistics = self.version.statistics + written.statistics
        if buckets:
            statistics = TableStatistics(
                statistics.rows - self._stored(buckets).count()
            )
        retained = self.version.only(set(self.version.buckets) - set(buckets))
        return replace(
            written, folders=retained.folders + written.folders, statistics=statistics
        )

    def _buckets(self, rows: DataFrame, bucket: str) -> list[int]:
        """Collect the distinct bucket IDs of ``rows``. The result size is bounded by the layout, not the row count."""
        return [
            bucket_id for (bucket_id,) in rows.selectExpr(bucket).distinct().collect()
        ]

    def _stored(self, buckets: Collection[int]) -> DataFrame:
        bucket_filter = (
            f"{BUCKET_COLUMN} IN ({', '.join(map(str, buckets))})"
            if buckets
            else "false"
        )
        return self._warehouse.read_bucketed(self.version).filter(bucket_filter)

    def _join(self, buckets: Collection[int], keys: DataFrame, how: str) -> DataFrame:
        """Join ``buckets`` with ``keys``, shuffling ordinary keys and broadcasting hot keys (bounded by the layout)."""
        key = identifier(self._key)
        is_hot = self.layout.is_hot
        ordinary = self._stored(
            [bucket for bucket in buckets if bucket not in self.layout.overflow]
        )
        joined = ordinary.join(
            keys.filter(f"NOT {is_hot}").select(key).hint("merge"), self._key, how
        )
        if overflow := [bucket for bucket in buckets if bucket in self.layout.overflow]:
            hot_keys = broadcast(
                keys.filter(is_hot).selectExpr(f"{key} AS _hot_key").distinct()
            )
            joined = joined.unionByName(
                self._stored(overflow).join(hot_keys, expr(f"{key} <=> _hot_key"), how)
            )
        return joined.selectExpr(*map(identifier, ordinary.columns))


def aggregate_by_key(
    warehouse: Warehouse, version: TableVersion, aggregate: Step
) -> DataFrame:
    """Apply ``aggregate`` separately to the ordinary and hot keys of a bucketed table or draft, and union the results.

    Grouping the ordinary keys needs no shuffle. Hot keys use a non-bucketed scan, because Spark's bucketed scan would
    assign all rows of a key to a single task.
    """
    ordinary = aggregate(
        warehouse.read_bucketed(version)
        .filter(f"{BUCKET_COLUMN} < {version.layout.count}")
        .drop(BUCKET_COLUMN)
    )
    overflow = version.only(version.layout.overflow)
    return (
        ordinary.unionByName(aggregate(warehouse.read(overflow)))
        if overflow.folders
        else ordinary
    )


def _with_bucket_column(rows: DataFrame, layout: BucketLayout) -> DataFrame:
    return rows.withColumn(BUCKET_COLUMN, expr(layout.bucket_of_row))


def _rebalance_by_bucket(rows: DataFrame, layout: BucketLayout) -> DataFrame:
    return _with_bucket_column(rows, layout).hint("rebalance", BUCKET_COLUMN)
