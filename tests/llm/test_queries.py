"""Test the predefined queries on the input tables against reference SQL, or plain Python where no SQL exists."""

import re

import numpy as np
import pytest

from tests.support import assert_matches_sql, connect_duckdb
from tripmart.expected_sql import statement
from tripmart.llm import queries

QUERIES_WITH_EXPECTED_SQL = [
    queries.jaccard_components,
    queries.url_verdicts,
    queries.deduplicated_passages,
    queries.source_divergence,
    queries.filter_interactions,
]


@pytest.mark.parametrize(
    "query", QUERIES_WITH_EXPECTED_SQL, ids=lambda query: query.__name__
)
def test_query_matches_expected_sql(spark, data_dir, query):
    assert_matches_sql(
        query(spark, data_dir), connect_duckdb(data_dir), statement(query.__name__)
    )


def test_flags_only_documents_containing_a_full_benchmark_item(spark, data_dir):
    def normalize_text(text):
        return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))

    connection = connect_duckdb(data_dir)
    benchmark_items = [
        normalize_text(text)
        for (text,) in connection.sql("SELECT text FROM benchmark").fetchall()
    ]
    text_by_doc_id = {
        doc_id: normalize_text(text)
        for doc_id, text in connection.sql(
            "SELECT doc_id, text FROM documents"
        ).fetchall()
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, data_dir)
        .filter("contaminated")
        .collect()
    }
    assert flagged_ids == {
        doc_id
        for doc_id, text in text_by_doc_id.items()
        if any(item in text for item in benchmark_items)
    }


def test_nearest_neighbours_meets_recall_target(spark, data_dir):
    ids, vectors = map(
        np.array,
        zip(
            *connect_duckdb(data_dir)
            .sql("SELECT vec_id, embedding FROM embeddings")
            .fetchall()
        ),
    )
    expected = {
        (query_id, neighbour_id)
        for query_id, vector in zip(ids[ids % 100 == 0], vectors[ids % 100 == 0])
        for neighbour_id in ids[
            np.argsort(np.linalg.norm(vectors - vector, axis=1))[1:11]
        ]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_neighbours(spark, data_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )
