"""Tests comparing the graph algorithms with brute-force results.

The synthetic graph has a long chain, disconnected components and dangling nodes.
"""

import random

import numpy as np
import pytest

from tests.support import connect_duckdb, table
from tripmart import expected_sql
from tripmart.analytics import queries
from tripmart.operators import graph, skew


def generate_edges():
    rng = random.Random(5)
    edges = {
        (f"n{rng.randrange(25)}", f"n{rng.randrange(30)}"): rng.randint(1, 500)
        for _ in range(60)
    }
    edges |= {(f"c{n:02}", f"c{n + 1:02}"): 1 for n in range(17)} | {
        ("n0", "c00"): 1,
        ("é", "n0"): 3,
    }
    edges |= {
        ("x", "y"): 1,
        ("y", "z"): 1,
        ("z", "x"): 1,
        ("w", "x"): 1,
        ("p", "q"): 9,
        ("q", "p"): 1,
        ("r", "p"): 1,
    }
    return [(src, dst, weight) for (src, dst), weight in edges.items() if src != dst]


EDGES = generate_edges()
NODES = sorted({node for edge in EDGES for node in edge[:2]})


@pytest.fixture(params=["broadcast", "shuffled"])
def edges(request, spark, monkeypatch):
    """Return the edge DataFrame, parametrized to cover both the broadcast and shuffle join paths."""
    if request.param == "shuffled":
        monkeypatch.setattr(skew, "BROADCAST_MAX_ROWS", 1)
    return table(spark, EDGES, "src string, dst string, weight bigint")


def exact_page_rank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: n for n, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        transitions[node_index[dst], node_index[src]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions / transitions.sum(axis=0),
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores))


def test_connected_components(edges):
    labels = {node: node for node in NODES}
    for _ in NODES:
        for src, dst, _ in EDGES:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    expected = {
        (node, labels[node], list(labels.values()).count(labels[node]))
        for node in NODES
    }
    assert set(map(tuple, graph.connected_components(edges).collect())) == expected


def test_shortest_hops(edges):
    visited = {"n0": (0, None)}
    for hops in range(len(NODES)):
        for src, dst, _ in sorted(EDGES):
            if visited.get(src, (None,))[0] == hops:
                visited.setdefault(dst, (hops + 1, src))
    assert {
        node: tuple(rest) for node, *rest in graph.shortest_hops(edges, "n0").collect()
    } == {node: visited.get(node, (None, None)) for node in NODES}


def test_page_rank(edges):
    scores = dict(graph.page_rank(edges).collect())
    assert scores == pytest.approx(exact_page_rank(EDGES), rel=0.001) and sum(
        scores.values()
    ) == pytest.approx(1)


def test_airport_importance_matches_exact_page_rank_on_booked_routes(spark, data_dir):
    routes = (
        connect_duckdb(data_dir)
        .sql(expected_sql.statement("booked_routes"))
        .select("src, dst, distinct_flights")
    )
    assert dict(queries.airport_importance(spark, data_dir).collect()) == pytest.approx(
        exact_page_rank(routes.fetchall()), rel=0.001
    )


def test_empty_graph_returns_empty_results(edges):
    empty_df = edges.limit(0)
    assert all(
        result_df.isEmpty()
        for result_df in (
            graph.connected_components(empty_df),
            graph.shortest_hops(empty_df, "a"),
            graph.page_rank(empty_df),
        )
    )
