"""Iterative algorithms on a table of directed edges ``(src, dst)``, without limits on size or path length.

Each step is a join and an aggregation, and node state stays on the executors. Lineage is cut with reliable
checkpoints. Several steps are chained between two of them; to keep such a chain linear, an edge from every node
to itself carries the node's own state forward.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tripmart.functions.quoting import literal
from tripmart.operators.skew import fits_broadcast
from tripmart.session import checkpoint

_HOPS_PER_CHECKPOINT = 4
_RANK_STEPS_PER_CHECKPOINT = 10


def _choose_join_strategy(edges: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """How to join a table with at most a row per edge and node: broadcast if the edges measure small, else as is."""
    return broadcast if fits_broadcast(edges) else lambda table: table


def _distinct_nodes(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("explode(array(src, dst)) AS node").distinct()


def find_component_representatives(edges: DataFrame) -> DataFrame:
    """``node`` and ``leader``, one arbitrary node of its connected component, taking edges in both directions.

    Each pass merges every node into the one with the least hash within two steps, and hashes anew. Stars and
    cliques vanish at once, and a long chain shrinks by a constant factor on average.
    See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
    """
    side = _choose_join_strategy(edges)
    links = edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
    merges: list[DataFrame] = []
    while not merges or not links.isEmpty():
        own, other = (
            f"named_struct('rank', xxhash64({len(merges)}, {end}), 'node', {end})"
            for end in ("src", "dst")
        )
        near = (
            links.groupBy("src")
            .agg(expr(f"min(least({own}, {other})) AS best"))
            .toDF("dst", "best")
        )
        # Apart from its aggregation, the join can have the partitions of hubs split.
        heard = links.join(side(checkpoint(near)), "dst")
        leaders = heard.groupBy(expr("src AS node")).agg(
            expr("min(best).node AS leader")
        )
        merges.append(checkpoint(leaders))
        for end in ("src", "dst"):
            links = (
                links.join(side(merges[-1].toDF(end, "leader")), end)
                .drop(end)
                .withColumnRenamed("leader", end)
            )
        links = checkpoint(links.filter("src != dst").distinct())

    roots = merges.pop()
    for earlier in reversed(merges):
        followed = earlier.join(side(roots.toDF("leader", "root")), "leader", "left")
        roots = followed.selectExpr("node", "coalesce(root, leader) AS leader")
    return checkpoint(roots) if merges else roots


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` (its smallest node) and ``component_size``, taking edges in both directions."""
    roots = find_component_representatives(edges)
    components = roots.groupBy("leader").agg(
        expr("min(node) AS component"), expr("count(*) AS component_size")
    )
    return roots.join(components, "leader").select(
        "node", "component", "component_size"
    )


def shortest_hops(edges: DataFrame, start: str) -> DataFrame:
    """``node``, the fewest ``hops`` from ``start`` to it, and its smallest ``previous`` node on such a path.

    Both are null for nodes that cannot be reached. Only the nodes found last send along their edges.
    """
    side = _choose_join_strategy(edges)
    nodes = _distinct_nodes(edges)
    moves = edges.selectExpr("src", "dst", "true AS moves").union(
        nodes.selectExpr("node", "node", "false")
    )
    moves = side(checkpoint(moves))
    reached = nodes.filter(f"node = {literal(start)}").selectExpr(
        "node", "0 AS hops", "string(NULL) AS previous", "true AS is_new"
    )
    sends = expr("node = src AND (is_new OR NOT moves)")
    offer = "struct(hops + int(moves) AS hops, if(moves, node, previous) AS previous, moves AS is_new)"
    best = expr(f"min({offer}) AS best")
    while True:
        for _ in range(_HOPS_PER_CHECKPOINT):
            reached = (
                reached.join(moves, sends)
                .groupBy("dst")
                .agg(best)
                .selectExpr("dst AS node", "best.*")
            )
        reached = checkpoint(reached)
        if reached.filter("is_new").isEmpty():
            return nodes.join(side(reached.drop("is_new")), "node", "left")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """``node`` and its weighted PageRank ``score``, each within the relative ``tolerance`` of the exact solution.

    ``edges`` also has a ``weight``. Nodes without outgoing edges share their score among all nodes.

    The scores are proportional to the solution of ``mass = 1 + damping * inflow(mass)``, which needs no global
    sum per step. If one step changes no node's mass by more than e, then each mass is within the relative error
    e of the solution, and each normalised score within about 2e. That bound, not a fixed count, ends the loop.
    """
    side = _choose_join_strategy(edges)
    nodes = _distinct_nodes(edges)
    totals = edges.groupBy("src").agg(expr("sum(weight) AS total"))
    shares = edges.join(side(totals), "src").selectExpr(
        "src", "dst", f"{damping}D * weight / total AS share"
    )
    shares = side(
        checkpoint(shares.union(nodes.selectExpr("node", "node", "double(NULL)")))
    )
    receiver = expr("dst AS src")
    new_mass = expr("1 + coalesce(sum(mass * share), 0) AS mass")
    last_mass = expr("sum(if(share IS NULL, mass, 0)) AS last_mass")
    state = nodes.selectExpr("node AS src", f"{1 / (1 - damping)}D AS mass")
    while True:
        for _ in range(_RANK_STEPS_PER_CHECKPOINT):
            state = state.join(shares, "src").groupBy(receiver).agg(new_mass, last_mass)
        state = checkpoint(state)
        change, total = state.selectExpr(
            "max(abs(mass - last_mass))", "sum(mass)"
        ).first()
        if total is None or change <= tolerance / (2 + tolerance):
            return state.selectExpr("src AS node", f"mass / {total or 1}D AS score")
