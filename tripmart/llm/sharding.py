"""Assign documents to evenly sized shards, co-locating linked documents with balanced label propagation.

The initial placement spreads linked documents evenly in connected component order, treating each small component as a
single weighted node. In each round, a join finds the shard that holds most of each document's neighbours. The proposed
moves are aggregated by source, target and gain, then approved subject to the shards' upper and lower quotas, so full
shards can still exchange documents. Unlinked documents then fill the remaining capacity.

See Ugander and Backstrom, "Balanced label propagation for partitioning massive graphs", WSDM 2013.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    shiftright,
    size,
    struct,
)

from tripmart.llm.tasks import text_key, unused_column_name, join_aggregate
from tripmart.operators.graph import find_component_representatives
from tripmart.operators.skew import fits_broadcast
from tripmart.session import materialize

logger = logging.getLogger(__name__)

SLACK = 0.01
MAX_ROUNDS = 30

_BUCKET_BITS = 12
_MAX_MOVE_GROUPS = 4096
_MOVE_GROUP_KEYS = ["shard", "target", "gain_class", "crowd_class", "lot"]


class ShardQuota(NamedTuple):
    """Bounds on a shard's final load (``least``, ``most``) and the total unassigned size (``still_to_come``)."""

    least: float
    most: float
    still_to_come: int

    def shortfall(self, loads: np.ndarray) -> float:
        return np.maximum(self.least - loads, 0).sum()


def _with_offsets(df: DataFrame, weight: Column, group_col: str) -> DataFrame:
    """Add ``before``, the exclusive running sum of ``weight`` within each group, ordered by ``rank``.

    Ranks are bucketed by range so that a task sorts only one bucket at a time.
    """
    df = df.withColumn("bucket", shiftright("rank", 64 - _BUCKET_BITS))
    bucket_totals = df.groupBy(group_col, "bucket").agg(F.sum(weight).alias("total"))
    group_window = (
        Window.partitionBy(group_col)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bases = bucket_totals.select(
        group_col,
        "bucket",
        (F.sum("total").over(group_window) - col("total")).alias("base"),
    )
    bucket_window = (
        Window.partitionBy(group_col, "bucket")
        .orderBy("rank", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = df.withColumn("before", F.sum(weight).over(bucket_window) - weight).join(
        bases, [group_col, "bucket"]
    )
    return offsets.withColumn("before", col("before") + col("base")).drop(
        "bucket", "base"
    )


def _compute_capacities(loads: np.ndarray, total_size: int) -> np.ndarray:
    """Split ``total_size`` across shards by water-filling, so that the least loaded shards reach the same load."""
    level = min((np.cumsum(np.sort(loads)) + total_size) / np.arange(1, len(loads) + 1))
    return np.maximum(level - loads, 0)


def _assign_by_capacity(df: DataFrame, loads: np.ndarray, total_size: int) -> DataFrame:
    """Add a ``shard`` to rows whose sizes sum to ``total_size``, filling each shard to capacity in rank order."""
    boundaries = lit(
        np.cumsum(_compute_capacities(loads, total_size))[:-1].tolist()
    ).cast("array<double>")
    offsets = _with_offsets(df.withColumn("all", lit(0)), col("size"), "all")
    shard = size(
        F.filter(
            boundaries, lambda boundary: boundary <= col("before") + col("size") / 2
        )
    )
    return materialize(offsets.select(*df.columns, shard.alias("shard")), "placement")


def _compute_shard_loads(placement: DataFrame, num_shards: int) -> np.ndarray:
    size_by_shard = dict(placement.groupBy("shard").agg(F.sum("size")).collect())
    return np.array(
        [size_by_shard.get(shard, 0) for shard in range(num_shards)], np.int64
    )


def _build_initial_placement(
    nodes: DataFrame,
    edges: DataFrame,
    total_size: int,
    num_shards: int,
    max_unsplit_size: float,
) -> DataFrame:
    """Range-partition nodes evenly by connected component, keeping components up to ``max_unsplit_size`` intact."""
    representatives = find_component_representatives(edges.toDF("src", "dst")).toDF(
        "doc_id", "leader"
    )
    members = nodes.join(representatives, "doc_id", "left").withColumn(
        "leader", coalesce("leader", "doc_id")
    )
    components = members.groupBy("leader", expr("xxhash64(leader) AS rank")).agg(
        expr("sum(size) AS size")
    )
    component_offsets = _with_offsets(
        components.withColumn("all", lit(0)), col("size"), "all"
    )
    positioned = join_aggregate(
        members,
        component_offsets.selectExpr("leader", "before", "size AS weight"),
        "leader",
    )
    positioned = materialize(
        positioned.selectExpr(
            "*", f"if(weight <= {max_unsplit_size}D, leader, doc_id) AS unit"
        ),
        "units",
    )
    position_sql = f"(before + weight * (pmod(xxhash64(unit), {2**32}) / {2**32})) / {max(total_size, 1)}"
    units = positioned.groupBy(
        "unit", expr(f"bigint(({position_sql} - 0.5D) * 1.8e19) AS rank")
    )
    unit_shards = _assign_by_capacity(
        units.agg(expr("sum(size) AS size")), np.zeros(num_shards), total_size
    ).select("unit", "shard")
    return materialize(
        positioned.join(unit_shards, "unit").select(*nodes.columns, "shard"),
        "placement",
    )


def approve_moves(
    proposals: Sequence[Row], loads: np.ndarray, quota: ShardQuota
) -> tuple[list[Row], np.ndarray]:
    """Return the approved move groups and the resulting shard loads.

    All proposals start out approved. While a shard exceeds both its quota and its previous load, the lowest-priority
    move into it is rejected: the one with the smallest gain, then the one towards the largest hub, whose cluster is
    least likely to fit. Moves out of underfilled shards are rejected in the same order while the shortfall exceeds
    what the unassigned documents can cover. Swaps between full shards are preserved.
    """
    max_loads = np.maximum(loads, quota.most)
    allowed_shortfall = max(quota.shortfall(loads), quota.still_to_come)
    min_loads = np.minimum(loads, quota.least)
    loads = loads.copy()
    moves = sorted(
        proposals,
        key=lambda move: (move.gain_class, -move.crowd_class, -move.lot, -move.shard),
    )
    sources, targets, sizes = (
        np.array([move[name] for move in moves], int)
        for name in ("shard", "target", "size")
    )
    approved = np.ones(len(moves), bool)
    np.add.at(loads, np.append(sources, targets), np.append(-sizes, sizes))
    while (overloaded := loads > max_loads).any() or quota.shortfall(
        loads
    ) > allowed_shortfall:
        rejected_idx = np.argmax(
            approved
            & (
                overloaded[targets]
                if overloaded.any()
                else (loads < min_loads)[sources]
            )
        )
        approved[rejected_idx] = False
        loads[sources[rejected_idx]] += sizes[rejected_idx]
        loads[targets[rejected_idx]] -= sizes[rejected_idx]
    return [move for move, is_approved in zip(moves, approved) if is_approved], loads


def _propagate_labels(
    nodes: DataFrame,
    edges: DataFrame,
    num_shards: int,
    quota: ShardQuota,
    max_rounds: int,
) -> DataFrame:
    maybe_broadcast = broadcast if fits_broadcast(nodes) else lambda df: df
    loads = _compute_shard_loads(nodes, num_shards)
    idle_rounds = 0
    num_buckets = max(_MAX_MOVE_GROUPS // num_shards**2, 1)
    for round_idx in range(max_rounds):
        neighbour_shards = edges.join(
            maybe_broadcast(
                nodes.selectExpr("doc_id AS dst", "shard AS target", "degree")
            ),
            "dst",
        )
        votes = neighbour_shards.groupBy("doc_id", "target").agg(
            expr("count(*) AS count"), expr("min(degree) AS crowd")
        )
        by_node = votes.join(maybe_broadcast(nodes), "doc_id").groupBy(*nodes.columns)
        vote_summary = by_node.agg(
            expr(
                f"max(struct(count, xxhash64(doc_id, target, {round_idx}), target, crowd)) AS best"
            ),
            expr("sum(if(target = shard, count, 0)) AS at_home"),
        )
        candidates = vote_summary.filter("best.count > at_home").selectExpr(
            "doc_id",
            "size",
            "shard",
            "best.target",
            "floor(log2(best.count - at_home)) AS gain_class",
            "floor(log2(best.crowd)) AS crowd_class",
            f"pmod(xxhash64(doc_id, {round_idx}), {num_buckets}) AS lot",
            "struct(degree, rank, doc_id) AS precedence",
        )
        candidates = materialize(candidates, "wishes")
        # Prevent neighbours from swapping shards: defer the lower- or higher-degree node in alternating rounds.
        neighbours = candidates.selectExpr(
            "doc_id AS dst", "shard AS target", "precedence AS other"
        )
        deferred = edges.join(maybe_broadcast(candidates), "doc_id").join(
            maybe_broadcast(neighbours), ["dst", "target"]
        )
        deferred = deferred.filter(
            "precedence < other" if round_idx % 2 else "precedence > other"
        ).select("doc_id")
        eligible = materialize(
            candidates.join(
                maybe_broadcast(deferred.distinct()), "doc_id", "left_anti"
            ),
            "movers",
        )
        proposals = (
            eligible.groupBy(_MOVE_GROUP_KEYS)
            .agg(F.sum("size").alias("size"))
            .collect()
        )
        approved, loads = approve_moves(proposals, loads, quota)
        idle_rounds = 0 if approved else idle_rounds + 1
        if not proposals or idle_rounds == 2:
            break
        if approved:
            moves = pa.table(
                {name: [move[name] for move in approved] for name in _MOVE_GROUP_KEYS}
            )
            moved = eligible.join(
                broadcast(nodes.sparkSession.createDataFrame(moves)), _MOVE_GROUP_KEYS
            )
            moved = moved.select("doc_id", "target")
            nodes = nodes.join(maybe_broadcast(moved), "doc_id", "left").withColumn(
                "shard", coalesce("target", "shard")
            )
            nodes = materialize(nodes.drop("target"), "placement")
    return nodes


def find_cross_shard_links(placement: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``links`` (``src``, ``dst``) whose endpoints are in different shards."""
    doc_shards = placement.select("doc_id", "shard").distinct()
    link_shards = links.join(doc_shards.toDF("src", "src_shard"), "src").join(
        doc_shards.toDF("dst", "dst_shard"), "dst"
    )
    return link_shards.filter("src_shard != dst_shard").select(
        "src", "dst", "src_shard", "dst_shard"
    )


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    slack: float = SLACK,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``size`` and other small columns) a ``shard`` and a ``slot`` within it.

    ``links`` (``src``, ``dst``) are undirected; duplicates, self-loops and links to unknown ids are ignored. Every
    shard's size is within ``slack`` of the mean, plus or minus one document, so larger connected components are split.
    A component of at most ``slack`` times the mean is never split. Propagation stops when no move can be approved, or
    after ``max_rounds``. The number of remaining cross-shard links is logged, and :func:`find_cross_shard_links` lists
    them. Slots are consecutive from 0, in pseudo-random order.

    Null or negative sizes count as 0, and a document larger than a shard is never split. Linked rows with the same id
    stay together, and rows with a null id have no links. Existing ``shard`` or ``slot`` columns are replaced. Empty
    input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive.")
    rows = docs.drop("shard", "slot").select(
        "doc_id",
        expr("greatest(bigint(size), 0) AS size"),
        expr(
            "xxhash64(doc_id, if(doc_id IS NULL, monotonically_increasing_id(), 0)) AS rank"
        ),
        struct("*").alias("row"),
    )
    rows = materialize(rows, "sizes")
    edges = (
        links.selectExpr("stack(2, src, dst, dst, src) AS (doc_id, dst)")
        .filter("doc_id != dst")
        .distinct()
    )
    edges = materialize(edges, "edges")
    linked = rows.join(
        edges.groupBy("doc_id").agg(expr("count(*) AS degree")), "doc_id"
    )
    nodes = materialize(
        linked.groupBy("doc_id", "rank", "degree").agg(expr("sum(size) AS size")),
        "nodes",
    )
    total_size, mean_doc_size = rows.selectExpr(
        "coalesce(sum(size), 0)", "coalesce(avg(size), 0)"
    ).first()
    (linked_size,), target_load = (
        nodes.selectExpr("coalesce(sum(size), 0)").first(),
        total_size / num_shards,
    )
    quota = ShardQuota(
        (1 - slack) * target_load, (1 + slack) * target_load, total_size - linked_size
    )
    nodes = _propagate_labels(
        _build_initial_placement(
            nodes, edges, linked_size, num_shards, slack * target_load
        ),
        edges,
        num_shards,
        quota,
        max_rounds,
    )
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "%d links are cut",
            find_cross_shard_links(nodes, edges.toDF("src", "dst")).count() // 2,
        )

    rows = materialize(
        rows.join(nodes.select("doc_id", "shard"), "doc_id", "left"), "placement"
    )
    assigned = rows.filter("shard IS NOT NULL")
    loads = _compute_shard_loads(nodes, num_shards)
    # Assign small documents last to even out the imbalance left by the large ones.
    unassigned = (
        rows.filter("shard IS NULL")
        .drop("shard")
        .withColumn("large", col("size") > mean_doc_size)
    )
    size_totals = Counter(
        dict(unassigned.groupBy("large").agg(F.sum("size")).collect())
    )
    for is_large in (True, False):
        newly_assigned = _assign_by_capacity(
            unassigned.filter(col("large") == is_large).drop("large"),
            loads,
            size_totals[is_large],
        )
        assigned = assigned.unionByName(newly_assigned)
        loads = loads + _compute_shard_loads(newly_assigned, num_shards)
    return _with_offsets(assigned, lit(1), "shard").select(
        "row.*", "shard", col("before").alias("slot")
    )


def build_duplicate_links(docs: DataFrame) -> DataFrame:
    """Link each duplicate document to the lowest ``doc_id`` with the same text, treating null text as empty."""
    keyed = materialize(
        docs.select(col("doc_id").alias("src"), text_key().alias("key")), "text-keys"
    )
    canonical_docs = (
        keyed.groupBy("key")
        .agg(expr("min(src) AS dst"), expr("count(*) AS copies"))
        .filter("copies > 1")
    )
    return (
        join_aggregate(keyed, canonical_docs, "key")
        .filter("src != dst")
        .select("src", "dst")
    )


def write_shards(docs: DataFrame, placement: DataFrame, output_path: str) -> None:
    """Write ``docs`` to a new Parquet directory partitioned by shard, using as many tasks per shard as needed.

    Rows with the same id are written to the same shard, and rows with a null id to shard 0.
    """
    shard_col = unused_column_name(docs, "shard")
    doc_shards = placement.groupBy("doc_id").agg(F.min("shard").alias(shard_col))
    sharded_docs = join_aggregate(docs, doc_shards, "doc_id", "left").fillna(
        0, shard_col
    )
    sharded_docs.hint("rebalance", shard_col).write.partitionBy(shard_col).parquet(
        output_path
    )
