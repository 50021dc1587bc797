"""Test graph-based approximate nearest neighbour search against exact search."""

import numpy as np
import pytest

from tests.support import get_physical_plan, rows_of, measure_action
from tripmart.llm import neighbours
from tripmart.llm.neighbours import NeighbourIndex, search_by_dimension

SCHEMA = "vec_id long, embedding array<float>"


def table(spark, points, first_id=0):
    return spark.createDataFrame(list(enumerate(points.tolist(), first_id)), SCHEMA)


def exact(points, query_vector, query_id):
    distances = np.linalg.norm(points.astype(float) - query_vector, axis=1)
    ranked_ids = np.argsort(distances, kind="stable").tolist()
    return [(vec_id, distances[vec_id]) for vec_id in ranked_ids if vec_id != query_id][
        :10
    ]


def test_narrow_beam_widens_to_reach_recall_on_scattered_clustered_and_duplicate_vectors(
    spark,
):
    rng = np.random.default_rng(1)
    scattered = rng.normal(size=(2000, 32))
    centre = rng.normal(size=32)
    cluster = centre + 1e-4 * rng.normal(size=(600, 32))
    points = np.vstack([scattered, cluster, np.tile(scattered[7], (400, 1))]).astype(
        np.float32
    )
    unindexed_points = rng.normal(size=(30, 32)).astype(np.float32)
    vectors_df = table(spark, points)
    queries_df = vectors_df.filter("vec_id % 100 = 0").union(
        table(spark, unindexed_points, 10_000)
    )
    results = NeighbourIndex.build(vectors_df).search(queries_df, beam=11).collect()
    for query_vectors in (
        {vec_id: points[vec_id] for vec_id in range(0, 3000, 100)},
        dict(enumerate(unindexed_points, 10_000)),
    ):
        ground_truth = {
            (query_id, vec_id): score
            for query_id, vector in query_vectors.items()
            for vec_id, score in exact(points, vector, query_id)
        }
        hits = [row for row in results if (row.query_id, row.vec_id) in ground_truth]
        assert len(hits) >= 0.9 * len(ground_truth)
        assert all(
            row.score
            == pytest.approx(ground_truth[row.query_id, row.vec_id], rel=1e-12)
            for row in hits
        )
    assert len(results) == 600


def test_results_are_unchanged_without_broadcast_and_with_small_blocks(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(neighbours, "BROADCAST_MAX_BYTES", 0)
    monkeypatch.setattr(neighbours, "_MAX_BLOCK_NODES", 64)
    monkeypatch.setattr(neighbours, "_BLOCKS_PER_TASK", 4)
    points = np.random.default_rng(2).normal(size=(900, 6)).astype(np.float32)
    vectors_df = table(spark, points)
    index = NeighbourIndex.build(vectors_df)
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    results = []
    metrics = measure_action(
        spark,
        tmp_path,
        lambda: results.append(rows_of(index.search(queries_df, beam=32))),
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, 900, 100)
        for vec_id, _ in exact(points, points[query_id], query_id)
    }
    assert {(query_id, vec_id) for query_id, _, vec_id, _ in results[0]} == ground_truth
    # Shuffling one row per traversed edge would by itself exceed this bound.
    assert metrics.rows_shuffled < 9 * 32 * neighbours.DEGREE
    for index_df, partition_key in ((index.graph, "node"), (index.nodes, "block")):
        assert "Exchange" not in get_physical_plan(
            index_df.groupBy(partition_key).count()
        )
    monkeypatch.setattr(neighbours, "_REQUEST_NUMBERS", 100)
    assert rows_of(index.search(queries_df, beam=32)) == results[0]


def test_build_shuffle_volume_does_not_grow_with_block_count(
    spark, monkeypatch, tmp_path
):
    vectors_df = table(
        spark, np.random.default_rng(3).normal(size=(2000, 16)).astype(np.float32)
    )
    single_block_metrics = measure_action(
        spark, tmp_path, lambda: NeighbourIndex.build(vectors_df, max_rounds=1)
    )
    monkeypatch.setattr(neighbours, "_MAX_BLOCK_NODES", 128)
    multi_block_metrics = measure_action(
        spark, tmp_path, lambda: NeighbourIndex.build(vectors_df, max_rounds=1)
    )
    assert multi_block_metrics.rows_shuffled < 1.1 * single_block_metrics.rows_shuffled


def test_node_ids_are_contiguous_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_MAX_BLOCK_NODES", 64)
    monkeypatch.setattr(neighbours, "_BLOCKS_PER_TASK", 1)
    vectors_df = table(
        spark, np.random.default_rng(4).normal(size=(300, 4)).astype(np.float32)
    )
    nodes_df = NeighbourIndex.build(vectors_df, max_rounds=0).nodes
    assert sorted(node for (node,) in nodes_df.select("node").collect()) == list(
        range(300)
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    rows = [
        (0, [1.0, 0.0]),
        (4, [1.0, 0.0]),
        (3, [1.0, 1.0]),
        (2, [1.0, -1.0]),
        (2, [1.0, -1.0]),
        (None, [1.0, 0.5]),
    ]
    rows += [
        (5, None),
        (6, [0.0, 0.0]),
        (7, [1.0, None]),
        (8, [1.0, float("nan")]),
        (9, [float("inf"), 1.0]),
    ]
    rows += [(10, []), (11, [1.0])]
    vectors_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS node", "2 AS rank"
    )
    results_df = NeighbourIndex.build(vectors_df).search(
        vectors_df.filter("vec_id = 0 OR vec_id > 4")
    )
    assert sorted(map(tuple, results_df.collect())) == [
        (0, 1, 4, 0.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, 1.0),
    ]


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    vectors_df = spark.createDataFrame(
        [(0, [1.0, 0.0]), (1, [1.0, 2.0]), (2, [4.0, 4.0]), (3, [1.0]), (4, [4.0])],
        SCHEMA,
    )
    results_df = search_by_dimension(vectors_df, vectors_df.filter("vec_id IN (0, 3)"))
    assert sorted(map(tuple, results_df.collect())) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 5.0),
        (3, 1, 4, 3.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    assert search_by_dimension(vectors_df, vectors_df).isEmpty()
