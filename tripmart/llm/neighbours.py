"""Approximate nearest neighbour search using an NN-descent graph over all vectors and greedy beam search.

*Block layout.* Nodes are numbered in random-hyperplane LSH bucket order, and consecutive node ids form blocks of
bounded size. Similar vectors therefore tend to share a block, and all lookups from one node or query to a block are
batched into a single row.

*Index construction.* The graph is initialized by comparing nodes in the same LSH bucket. Each round then runs a local
join: a node's neighbours and a sample of its reverse neighbours form a group, and the new members are compared with all
members, since a neighbour of a neighbour is likely a neighbour. A block fetches the vectors it needs from each other
block once and sends back one row of candidates. A round has at most twice the degree in group memberships per node,
which also bounds the number of vectors shuffled.

*Search.* Each query keeps a beam of the nearest nodes seen so far. Each step uses one join to follow the edges of the
unexpanded nodes, until no beam improves. The graph and vectors are bucketed to avoid shuffling them: queries are
shuffled to the data, and only nodes that can enter a beam are returned. The required beam width depends on the data, so
recall is measured against exact search on a sample of the queries, and the beams are widened until it meets the target.

See Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for generic similarity measures", 2011.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    first,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftright,
    xxhash64,
)

from tripmart.llm.tasks import (
    Columns,
    list_array,
    map_batches,
    map_cogroups,
    map_groups,
    materialize_bucketed,
    join_aggregate,
)
from tripmart.operators.skew import BROADCAST_MAX_BYTES
from tripmart.session import materialize

logger = logging.getLogger(__name__)

DEGREE = 24
MAX_ROUNDS = 4
BEAM = 256
MIN_RECALL = 0.93
RECALL_PROBES = 100

_TABLES = 8
_NODES_PER_BUCKET = 192
_ENTRY_NODES = 4
_CELLS_PER_STEP = 2_000_000
_CONVERGENCE_THRESHOLD = 0.02
# Maximum total vector components per block. A block's local joins can need up to 2 * degree times as many.
_BLOCK_COMPONENTS = 2**19
_MAX_BLOCK_NODES = 8192
_BLOCKS_PER_TASK = 64
_MIN_BUCKETS, _MAX_BUCKETS = 8, 65_536
# Skew threshold: a block whose requests contain more values than this is replicated, and its requests are salted.
_REQUEST_NUMBERS = 8_000_000
# Estimated broadcast size of one node's distance bound.
_ROW_BYTES = 96
# Number of low bits in monotonically_increasing_id that hold the row index within a partition.
_ROW_BITS = 33

_NEIGHBOUR_LIST_SCHEMA = "node long, others array<long>, distances array<float>"
# ``slots`` are node offsets within ``block``; ``venue`` is the destination block that runs their local joins.
_ROUTE_SCHEMA = "block long, venue long, slots array<short>, seats array<long>"
_CANDIDATE_SCHEMA = (
    "block long, slots array<short>, others array<long>, distances array<float>"
)
_REQUEST_SCHEMA = (
    "block long, query_id long, target array<double>, bound double, slots array<short>"
)
_RESPONSE_SCHEMA = "query_id long, nodes array<long>, scores array<double>"


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened list values and the source row index of each value."""
    lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), np.repeat(
        np.arange(len(lists)), lists.value_lengths().to_numpy()
    )


def _top_n_per_group(
    rows: DataFrame, keys: list[str], order_by: list[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows per group. Spark applies the limit before the shuffle, so hot keys stay small."""
    rank = row_number().over(Window.partitionBy(keys).orderBy(order_by))
    return rows.withColumn("rank", rank).filter(col("rank") <= count)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    df = vectors.select(col("vec_id").cast("long"), "embedding")
    df = df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows. ``columns`` must be sorted and non-negative."""
    return np.flatnonzero(
        np.logical_or.reduce([np.diff(column, prepend=-1) != 0 for column in columns])
    )


def _select_nearest_pairs(
    nodes: np.ndarray, others: np.ndarray, distances: np.ndarray, degree: int
) -> np.ndarray:
    """Return the indices of each node's ``degree`` nearest distinct pairs, ordered by node and distance.

    Duplicate pairs keep their first occurrence. ``nodes`` and ``others`` must be small enough to pack into one integer,
    and distances must be non-negative float32 values so that their bit patterns sort in numeric order.
    """
    pair_keys = nodes << 32 | others
    order = np.argsort(pair_keys)
    unique_idx = np.minimum.reduceat(order, _find_run_starts(pair_keys[order]))
    order = unique_idx[
        np.argsort(nodes[unique_idx] << 32 | distances[unique_idx].view(np.uint32))
    ]
    run_starts = _find_run_starts(nodes[order])
    return order[
        np.arange(len(order))
        - np.repeat(run_starts, np.diff(run_starts, append=len(order)))
        < degree
    ]


def _group_into_lists(
    sorted_keys: np.ndarray, key: str = "node", **columns: np.ndarray
) -> dict:
    """Group by ``sorted_keys``, collecting each of ``columns`` into lists. The key column is named ``key``."""
    run_starts = _find_run_starts(sorted_keys)
    counts = np.diff(run_starts, append=len(sorted_keys))
    return {key: sorted_keys[run_starts]} | {
        name: list_array(values, counts) for name, values in columns.items()
    }


def _build_routes(block: pa.Table, bits: int) -> Columns:
    """Build the routes for a block's local join groups, with one row per source block of their members.

    Each value in ``seats`` encodes a group membership as ``2 * group_id + is_new``. Groups without a new member have
    nothing to compare and are skipped.
    """
    (members, row_idx), (is_new, _) = _flatten_lists(block["guests"]), _flatten_lists(
        block["fresh"]
    )
    pivot_nodes = block["host"].to_numpy()
    group_ids = (pivot_nodes - pivot_nodes.min())[row_idx]
    active_idx = np.flatnonzero(np.bincount(group_ids, is_new)[group_ids])
    active_idx = active_idx[np.argsort(members[active_idx])]
    source_blocks, slots = np.divmod(members[active_idx], 1 << bits)
    routes = _group_into_lists(
        source_blocks,
        "block",
        slots=slots.astype(np.int16),
        seats=(2 * group_ids + is_new)[active_idx],
    )
    return {"venue": np.full(len(routes["block"]), block["block"][0].as_py()), **routes}


def _attach_vectors(routes: pa.Table, block: pa.Table, bits: int) -> Columns:
    """Add the ``vectors`` and ``bounds`` of each route's nodes to ``routes``, deduplicated and ordered by slot."""
    block, (slots, row_idx) = block.sort_by("node"), _flatten_lists(routes["slots"])
    row_idx, slots = np.divmod(np.unique(row_idx << bits | slots), 1 << bits)
    embeddings = _to_matrix(block["embedding"])
    counts = np.bincount(row_idx, minlength=len(routes))
    return {name: routes[name].combine_chunks() for name in routes.column_names} | {
        "vectors": list_array(embeddings[slots].ravel(), counts * embeddings.shape[1]),
        "bounds": list_array(block["bound"].to_numpy()[slots], counts),
    }


def _local_join(parcels: pa.Table, degree: int, bits: int) -> Columns:
    """Compare each group's new members with all its members, and emit candidates closer than a node's bound."""
    parcels = parcels.sort_by("block")
    (memberships, row_idx), (slots, _) = _flatten_lists(
        parcels["seats"]
    ), _flatten_lists(parcels["slots"])
    node_ids, members = np.unique(
        parcels["block"].to_numpy()[row_idx] << bits | slots, return_inverse=True
    )
    embeddings = (
        parcels["vectors"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(node_ids), -1)
    )
    sq_bounds = np.square(_flatten_lists(parcels["bounds"])[0])
    order = np.argsort(memberships, kind="stable")
    members = members[order]
    new_flags = memberships[order] % 2 == 1
    _, group_starts, group_sizes = np.unique(
        memberships[order] >> 1, return_index=True, return_counts=True
    )
    candidates = []
    for size in np.unique(group_sizes):
        starts = group_starts[group_sizes == size]
        chunk_size = max(_CELLS_PER_STEP // (size * max(size, embeddings.shape[1])), 1)
        for chunk in np.split(starts, range(chunk_size, len(starts), chunk_size)):
            positions = chunk[:, None] + np.arange(size)
            group_members = members[positions]
            is_new = new_flags[positions]
            centred = np.subtract(
                embeddings[group_members],
                embeddings[group_members[:, :1]],
                dtype=np.float64,
            )
            sq_norms = np.einsum("gij,gij->gi", centred, centred)
            sq_dists = (
                sq_norms[:, :, None]
                + sq_norms[:, None, :]
                - 2 * centred @ centred.transpose(0, 2, 1)
            )
            sq_dists[:, np.arange(size), np.arange(size)] = np.inf
            threshold = sq_bounds[group_members][:, :, None]
            if size > 2 * degree + 1:
                threshold = np.minimum(
                    threshold,
                    np.nextafter(
                        np.partition(sq_dists, degree)[:, :, degree, None], np.inf
                    ),
                )
            group, row, column = np.nonzero(
                (sq_dists < threshold) & (is_new[:, :, None] | is_new[:, None, :])
            )
            distances = np.sqrt(np.abs(sq_dists[group, row, column])).astype(np.float32)
            candidates.append(
                (group_members[group, row], group_members[group, column], distances)
            )
    nodes, others, distances = map(np.concatenate, zip(*candidates))
    # Drop self-pairs: a node that is both a forward and a reverse neighbour appears twice in the group.
    nodes, others, distances = (
        values[nodes != others] for values in (nodes, others, distances)
    )
    top_idx = _select_nearest_pairs(nodes, others, distances, degree)
    block_ids, slots = np.divmod(node_ids[nodes[top_idx]], 1 << bits)
    return _group_into_lists(
        block_ids,
        "block",
        slots=slots.astype(np.int16),
        others=node_ids[others[top_idx]],
        distances=distances[top_idx],
    )


def _merge_candidates(block: pa.Table, degree: int, bits: int) -> Columns:
    """Merge candidates into each node's ``known`` neighbours and keep the nearest. ``fresh`` is 1 for new entries."""
    block = block.sort_by([("known", "descending")])
    (others, row_idx), (distances, _) = _flatten_lists(block["others"]), _flatten_lists(
        block["distances"]
    )
    slots = _flatten_lists(block["slots"])[0].astype(np.int64)
    is_new = ~block["known"].to_numpy()
    top_idx = _select_nearest_pairs(
        slots, np.unique(others, return_inverse=True)[1], distances, degree
    )
    nodes = block["block"][0].as_py() << bits | slots[top_idx]
    return _group_into_lists(
        nodes,
        others=others[top_idx],
        distances=distances[top_idx],
        fresh=is_new[row_idx[top_idx]].astype(np.int8),
    )


def _build_requests(batch: pa.RecordBatch, bits: int) -> Columns:
    """Build one request per query and block, with the ``slots`` of the ``visits`` not already in ``nodes``."""
    nodes_to_score = [
        np.setdiff1d(visits.values.to_numpy(), nodes.values.to_numpy())
        for visits, nodes in zip(batch["visits"], batch["nodes"])
    ]
    row_idx = np.repeat(np.arange(len(batch)), list(map(len, nodes_to_score)))
    block_ids, slots = np.divmod(np.concatenate(nodes_to_score), 1 << bits)
    run_starts = _find_run_starts(row_idx, block_ids)
    query_columns = {
        name: batch[name].take(row_idx[run_starts])
        for name in ("query_id", "target", "bound")
    }
    slots = list_array(slots.astype(np.int16), np.diff(run_starts, append=len(row_idx)))
    return {"block": block_ids[run_starts], "slots": slots, **query_columns}


def _answer_requests(requests: pa.Table, block: pa.Table) -> Columns:
    """Score each request's nodes and return those within its distance bound."""
    if not len(requests):
        return {"query_id": [], "nodes": [], "scores": []}
    block = block.sort_by("node")
    embeddings, targets, (slots, row_idx) = (
        _to_matrix(block["embedding"]),
        _to_matrix(requests["target"]),
        _flatten_lists(requests["slots"]),
    )
    scores = np.empty(len(slots))
    chunk_size = max(_CELLS_PER_STEP // embeddings.shape[1], 1)
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(slots), chunk_size)
    ):
        scores[chunk] = np.sqrt(
            np.square(embeddings[slots[chunk]] - targets[row_idx[chunk]]).sum(1)
        )
    in_bound = scores <= requests["bound"].to_numpy()[row_idx]
    responses = _group_into_lists(
        row_idx[in_bound],
        "row",
        nodes=block["node"].to_numpy()[slots[in_bound]],
        scores=scores[in_bound],
    )
    return {
        "query_id": requests["query_id"].to_numpy()[responses.pop("row")],
        **responses,
    }


@dataclass(frozen=True)
class _HyperplaneLSH:
    """Locality-sensitive hashing with several independent tables of random hyperplanes through the data centroid."""

    centre: np.ndarray
    normals: np.ndarray

    @classmethod
    def through(cls, nodes: DataFrame, count: int, dimension: int) -> _HyperplaneLSH:
        means = (
            nodes.select(posexplode("embedding")).groupBy("pos").avg("col").collect()
        )
        bits = max(0, math.ceil(math.log2(max(count, 1) / _NODES_PER_BUCKET)))
        normals = np.random.default_rng(0).normal(size=(dimension, _TABLES, bits))
        return cls(np.array([mean for _, mean in sorted(means)]), normals)

    def buckets(self, rows: DataFrame) -> DataFrame:
        """Hash each ``embedding`` to one (``id``, ``bucket``) row per table, plus one for the catch-all bucket -1."""

        def assign_buckets(batch: pa.RecordBatch) -> Columns:
            sign_bits = (
                np.tensordot(
                    _to_matrix(batch["embedding"]) - self.centre, self.normals, 1
                )
                > 0
            )
            hash_codes = (sign_bits << np.arange(sign_bits.shape[2])).sum(
                2
            ) * _TABLES + np.arange(_TABLES)
            buckets = np.insert(hash_codes, 0, -1, axis=1)
            return {
                "id": np.repeat(batch["id"].to_numpy(), buckets.shape[1]),
                "bucket": buckets.ravel(),
            }

        return map_batches(rows, assign_buckets, "id long, bucket long")


@dataclass(frozen=True)
class _BlockLayout:
    """Id layout for ``count`` nodes: the low ``bits`` of a node id are its slot, and the high bits are its block."""

    count: int
    dimension: int

    @property
    def bits(self) -> int:
        return (
            min(
                max(_BLOCK_COMPONENTS // self.dimension, 1), _MAX_BLOCK_NODES
            ).bit_length()
            - 1
        )

    @property
    def needed(self) -> int:
        return (self.count >> self.bits) + 1

    @property
    def tasks(self) -> int:
        return -(-self.needed // _BLOCKS_PER_TASK)

    @property
    def fit_broadcast(self) -> bool:
        return self.count * _ROW_BYTES <= BROADCAST_MAX_BYTES

    def of(self, node: str) -> Column:
        return shiftright(node, self.bits).alias("block")

    def slot(self, node: str) -> str:
        return f"smallint({node} & {(1 << self.bits) - 1})"

    def numbers(self, buckets: DataFrame) -> DataFrame:
        """Assign each ``id`` a ``node`` id in the first LSH table's bucket order. Contiguous ids keep blocks full."""
        first_table = buckets.filter(f"bucket % {_TABLES} = 0")
        sorted_df = first_table.repartitionByRange(
            self.tasks, "bucket", "id"
        ).sortWithinPartitions("bucket", "id")
        sorted_df = materialize(
            sorted_df.select("id", monotonically_increasing_id().alias("place")),
            "numbers",
        )
        partition_id = shiftright("place", _ROW_BITS)
        partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
        offsets = accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=0,
        )
        partition_offset = get(
            expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"),
            partition_id.cast("int"),
        )
        return sorted_df.select(
            "id", (partition_offset + col("place") % (1 << _ROW_BITS)).alias("node")
        )

    def stored(self, rows: DataFrame, key: str, label: str) -> DataFrame:
        return materialize_bucketed(
            rows, key, min(max(self.tasks, _MIN_BUCKETS), _MAX_BUCKETS), label
        )


def _run_nn_descent(
    nodes: DataFrame,
    buckets: DataFrame,
    layout: _BlockLayout,
    degree: int,
    max_rounds: int,
) -> DataFrame:
    """Build the k-NN graph: one row per ``node``, with its nearest neighbours (``others``) and their ``distances``."""

    bits = layout.bits
    vector_type = nodes.schema["embedding"].dataType.simpleString()
    payload_schema = f"{_ROUTE_SCHEMA}, vectors {vector_type}, bounds array<double>"

    def refine_graph(
        routes: DataFrame,
        nodes_with_bounds: DataFrame,
        previous_graph: DataFrame | None,
    ) -> DataFrame:
        payloads = map_cogroups(
            routes,
            nodes_with_bounds,
            ["block"],
            partial(_attach_vectors, bits=bits),
            payload_schema,
        )
        candidates = map_groups(
            payloads,
            ["venue"],
            partial(_local_join, degree=degree, bits=bits),
            _CANDIDATE_SCHEMA,
        )
        candidates = candidates.withColumn("known", lit(False))
        if previous_graph:
            slots = expr(f"array_repeat({layout.slot('node')}, size(others))")
            candidates = candidates.union(
                previous_graph.select(
                    layout.of("node"), slots, "others", "distances", lit(True)
                )
            )
        merge = partial(_merge_candidates, degree=degree, bits=bits)
        return materialize(
            map_groups(
                candidates,
                ["block"],
                merge,
                f"{_NEIGHBOUR_LIST_SCHEMA}, fresh array<byte>",
            ),
            "graph",
        )

    # Salt oversized buckets to split them into several local join groups of normal size.
    salt_counts = buckets.groupBy("bucket").agg(
        expr(f"ceil(count(*) / {2 * _NODES_PER_BUCKET}) AS parts")
    )
    membership_expr = "xxhash64(bucket, pmod(xxhash64(id, bucket), parts)) | 1 AS seat"
    memberships = join_aggregate(buckets, salt_counts, "bucket").selectExpr(
        "node", membership_expr
    )
    routes = memberships.groupBy(
        layout.of("node"), expr(f"pmod(seat >> 1, {layout.needed}) AS venue")
    )
    routes = routes.agg(
        expr(f"collect_list(struct({layout.slot('node')} AS slot, seat)) AS each")
    )
    routes = routes.selectExpr(
        "block", "venue", "each.slot AS slots", "each.seat AS seats"
    )
    graph = refine_graph(routes, nodes.selectExpr("*", "double('inf') AS bound"), None)
    for iteration in range(max_rounds if layout.count > _NODES_PER_BUCKET else 0):
        edges = graph.selectExpr("node", "inline(arrays_zip(others, distances, fresh))")
        reverse_edges = _top_n_per_group(
            edges, ["others"], [F.hash("distances", lit(iteration)), "node"], degree
        ).groupBy("others")
        reverse_edges = reverse_edges.agg(
            expr("collect_list(struct(node, fresh)) AS each")
        )
        join_groups = graph.select("node", "others", "fresh").union(
            reverse_edges.select("others", "each.node", "each.fresh")
        )
        join_groups = join_groups.toDF("host", "guests", "fresh").select(
            "*", layout.of("host")
        )
        bounds = graph.selectExpr(
            "node", f"coalesce(get(distances, {degree - 1}), double('inf')) AS bound"
        )
        nodes_with_bounds = nodes.join(
            broadcast(bounds) if layout.fit_broadcast else bounds, "node"
        )
        graph = refine_graph(
            map_groups(
                join_groups, ["block"], partial(_build_routes, bits=bits), _ROUTE_SCHEMA
            ),
            nodes_with_bounds,
            graph,
        )
        if (
            graph.selectExpr("sum(size(array_remove(fresh, 0Y)))").first()[0]
            <= _CONVERGENCE_THRESHOLD * degree * layout.count
        ):
            break
    return graph


@dataclass(frozen=True)
class NeighbourIndex:
    """Approximate nearest neighbour index. Identical vectors share a node so duplicates cannot dominate the graph."""

    blocks: _BlockLayout
    rows: DataFrame
    nodes: DataFrame
    graph: DataFrame
    entries: DataFrame
    planes: _HyperplaneLSH

    @classmethod
    def build(
        cls, vectors: DataFrame, degree: int = DEGREE, max_rounds: int = MAX_ROUNDS
    ) -> NeighbourIndex:
        """Build an index over ``vectors`` (``vec_id``, ``embedding``), stopping early once few neighbours change.

        Rows are dropped if the id or vector is null, or if the vector is all zeros, has a null or non-finite component,
        or does not have the most common dimension. For mixed dimensions, see :func:`search_by_dimension`. Duplicate ids
        keep their smallest vector.
        """
        valid_df = materialize(_clean_vectors(vectors), "vectors")
        most_common = (
            valid_df.groupBy(F.size("embedding").alias("size"))
            .count()
            .orderBy(desc("count"), "size")
            .first()
        )
        dimension = most_common.size if most_common else 1
        valid_df = valid_df.filter(F.size("embedding") == dimension)
        distinct_df = materialize(
            valid_df.groupBy("embedding").agg(expr("min(vec_id) AS id")), "distinct"
        )
        layout = _BlockLayout(distinct_df.count(), dimension)
        lsh = _HyperplaneLSH.through(distinct_df, layout.count, dimension)
        node_ids = layout.numbers(lsh.buckets(distinct_df))
        buckets = materialize(lsh.buckets(distinct_df).join(node_ids, "id"), "buckets")
        nodes = distinct_df.join(node_ids, "id").select(
            layout.of("node"), "node", "embedding"
        )
        nodes = layout.stored(nodes, "block", "nodes")
        vector_to_node = materialize(
            valid_df.join(nodes, "embedding").select("vec_id", "node"), "members"
        )
        knn_graph = _run_nn_descent(nodes, buckets, layout, degree, max_rounds)
        edges = knn_graph.selectExpr("node", "inline(arrays_zip(others, distances))")
        reverse_edges = (
            _top_n_per_group(edges, ["others"], ["distances", "node"], degree)
            .groupBy("others")
            .agg(collect_list("node"))
        )
        graph = knn_graph.select("node", "others").union(reverse_edges).groupBy("node")
        graph = graph.agg(
            expr("array_distinct(flatten(collect_list(others))) AS others")
        )
        entry_points = _top_n_per_group(
            buckets, ["bucket"], [xxhash64("id")], _ENTRY_NODES
        ).select("bucket", "node")
        return cls(
            layout,
            vector_to_node,
            nodes,
            layout.stored(graph, "node", "graph"),
            entry_points,
            lsh,
        )

    def _nearest_nodes(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the exact ``k`` nearest nodes for ``RECALL_PROBES`` sampled queries, excluding a query's own node."""
        sampled_queries = (
            queries.orderBy(xxhash64("id"), "id").limit(RECALL_PROBES).collect()
        )

        def search_batch(batch: pa.RecordBatch) -> Columns:
            embeddings = _to_matrix(batch["embedding"]).astype(np.float64)
            nodes = batch["node"].to_numpy()
            scores = np.array(
                [
                    np.linalg.norm(embeddings - target, axis=1)
                    for _, target in sampled_queries
                ]
            ).reshape(-1, len(batch))
            top_idx = np.argsort(scores, axis=1, kind="stable")[:, : k + 1]
            return {
                "query_id": np.repeat(
                    np.array([query.id for query in sampled_queries], np.int64),
                    top_idx.shape[1],
                ),
                "node": nodes[top_idx].ravel(),
                "score": np.take_along_axis(scores, top_idx, axis=1).ravel(),
            }

        candidates = map_batches(
            self.nodes, search_batch, "query_id long, node long, score double"
        ).filter("score > 0")
        return materialize(
            _top_n_per_group(candidates, ["query_id"], ["score", "node"], k).select(
                "query_id", "node"
            ),
            "probes",
        )

    def _replies(self, requests: DataFrame) -> DataFrame:
        """Score ``requests`` against their blocks. Only skewed blocks, too large a load for one task, are shuffled."""
        salt_count = expr(
            f"ceil(sum(size(slots) + {self.blocks.dimension}) / {_REQUEST_NUMBERS}) AS parts"
        )
        observation = Observation()
        requests = materialize(requests.observe(observation, salt_count), "requests")
        skewed_blocks = requests.groupBy("block").agg(salt_count).filter("parts > 1")
        if (observation.get["parts"] or 0) <= 1 or skewed_blocks.isEmpty():
            return map_cogroups(
                requests, self.nodes, ["block"], _answer_requests, _RESPONSE_SCHEMA
            )
        skewed_blocks = materialize(skewed_blocks, "crowded")
        salted_requests = requests.join(skewed_blocks, "block").selectExpr(
            "* EXCEPT (parts)", "pmod(hash(query_id), parts) AS part"
        )
        replicated_nodes = self.nodes.join(skewed_blocks, "block")
        replicated_nodes = replicated_nodes.selectExpr(
            "* EXCEPT (parts)", "explode(sequence(0L, parts - 1)) AS part"
        )
        unskewed_responses = map_cogroups(
            requests.join(skewed_blocks, "block", "left_anti"),
            self.nodes,
            ["block"],
            _answer_requests,
            _RESPONSE_SCHEMA,
        )
        return unskewed_responses.union(
            map_cogroups(
                salted_requests,
                replicated_nodes,
                ["block", "part"],
                _answer_requests,
                _RESPONSE_SCHEMA,
            )
        )

    def _visit(self, beams: DataFrame, visits: DataFrame, beam_width: int) -> DataFrame:
        """Score the nodes in ``visits`` and merge them into ``beams``, sorted lists of (``score``, ``node``, ``open``).

        Existing entries are marked closed (expanded), and newly added entries are marked open.
        """
        bound_expr = (
            f"coalesce(get(beam, {beam_width - 1}).score, double('inf')) AS bound"
        )
        active_queries = beams.selectExpr(
            "query_id", "target", bound_expr, "beam.node AS nodes"
        ).join(visits, "query_id")
        requests = map_batches(
            active_queries,
            partial(_build_requests, bits=self.blocks.bits),
            _REQUEST_SCHEMA,
        )
        open_expr = "zip_with(scores, nodes, (score, node) -> named_struct('score', score, 'node', node, 'open', true))"
        closed_expr = "transform(beam, each -> named_struct('score', each.score, 'node', each.node, 'open', false)) AS beam"
        candidates = self._replies(requests).selectExpr("query_id", "NULL", open_expr)
        grouped = (
            beams.selectExpr("query_id", "target", closed_expr)
            .union(candidates)
            .groupBy("query_id")
        )
        merged_beam = expr(
            f"slice(sort_array(flatten(collect_list(beam))), 1, {beam_width}) AS beam"
        )
        return materialize(
            grouped.agg(first("target", ignorenulls=True).alias("target"), merged_beam),
            "beams",
        )

    def _walk(self, beams: DataFrame, beam_width: int) -> DataFrame:
        """Run beam search: expand every node in ``beams``, then keep expanding open nodes until none remain."""
        frontier = beams.selectExpr("query_id", "explode(beam.node) AS node")
        while not frontier.isEmpty():
            edges = frontier.join(self.graph.hint("merge"), "node").groupBy("query_id")
            beams = self._visit(
                beams,
                edges.agg(expr("flatten(collect_list(others)) AS visits")),
                beam_width,
            )
            frontier = (
                beams.selectExpr("query_id", "inline(beam)")
                .filter("open")
                .select("query_id", "node")
            )
        return beams

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        beam: int = BEAM,
        min_recall: float = MIN_RECALL,
    ) -> DataFrame:
        """Find ``k`` approximate nearest neighbours for ``queries`` (``vec_id``, ``embedding``), excluding self-matches.

        Returns ``query_id``, ``rank`` (1-based, ties broken by smaller id), ``vec_id`` and ``score``, the Euclidean
        distance in double precision. The search starts from the query's LSH buckets, and from its own node if it has
        one. The beam width ``beam`` doubles until the sampled recall reaches ``min_recall`` or no beam is full. Queries
        are validated and deduplicated in the same way as indexed rows.
        """
        beam = max(beam, k + 1)
        queries = (
            _clean_vectors(queries)
            .filter(F.size("embedding") == self.blocks.dimension)
            .toDF("id", "embedding")
        )
        queries = materialize(queries, "queries")
        bucket_entries = (
            self.planes.buckets(queries)
            .join(self.entries, "bucket")
            .select("id", "node")
        )
        exact_matches = queries.join(self.nodes, "embedding").select("id", "node")
        entry_points = (
            bucket_entries.union(exact_matches)
            .groupBy(col("id").alias("query_id"))
            .agg(collect_list("node").alias("visits"))
        )
        empty_beam = "CAST(array() AS array<struct<score: double, node: long, open: boolean>>) AS beam"
        beams = queries.selectExpr(
            "id AS query_id", "CAST(embedding AS array<double>) AS target", empty_beam
        )
        beams = self._visit(beams, entry_points, beam)
        ground_truth = self._nearest_nodes(queries, k)
        while True:
            beams = self._walk(beams, beam)
            candidates = beams.selectExpr("query_id", "inline(beam)")
            recall_df = ground_truth.join(candidates, ground_truth.columns, "left")
            recall = recall_df.selectExpr(
                "coalesce(avg(int(score IS NOT NULL)), 1)"
            ).first()[0]
            logger.info("Recall with a beam of %d: %.3f", beam, recall)
            if recall >= min_recall or beams.filter(F.size("beam") == beam).isEmpty():
                break
            beam *= 2

        vector_to_node = _top_n_per_group(self.rows, ["node"], ["vec_id"], k + 1).drop(
            "rank"
        )
        candidates = candidates.join(vector_to_node, "node").filter(
            "vec_id != query_id"
        )
        return _top_n_per_group(
            candidates, ["query_id"], ["score", "vec_id"], k
        ).select("query_id", "rank", "vec_id", "score")


def search_by_dimension(
    vectors: DataFrame, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Run :meth:`NeighbourIndex.search` with one index per query dimension, as distances require equal dimensions.

    Extra columns are ignored regardless of name. The result is empty if there are no vectors or no queries.
    """
    dimensions = (
        _clean_vectors(queries).select(F.size("embedding")).distinct().collect()
    )
    indexes = (
        NeighbourIndex.build(vectors.filter(F.size("embedding") == dimension))
        for (dimension,) in dimensions or [(0,)]
    )
    return reduce(DataFrame.union, (index.search(queries, k) for index in indexes))
