"""Test that shards are balanced, slots are contiguous and few links cross shards."""

import random
import zlib
from collections import defaultdict
from itertools import combinations

from tests.llm.texts import documents, sort_rows, random_text
from tests.support import table
from tripmart.llm.queries import document_shards
from tripmart.llm.sharding import assign_shards, find_cross_shard_links, write_shards


def assert_balanced_and_contiguous(assignments, num_shards, tolerance):
    shard_sizes = [
        sum(row.size for row in assignments if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert max(
        abs(size * num_shards - sum(shard_sizes)) for size in shard_sizes
    ) <= tolerance * sum(shard_sizes)
    for shard in range(num_shards):
        slots = sorted(row.slot for row in assignments if row.shard == shard)
        assert slots == list(range(len(slots)))


def test_duplicates_are_colocated_unless_group_is_too_large(spark, tmp_path):
    texts = [random_text(seed, 5 + seed % 40) for seed in range(900)] + [
        random_text(seed, 5 + seed % 40) for seed in range(60)
    ] * 2
    rows = [*enumerate(texts + [random_text("hot", 25)] * 500 + [None, "", "é"])]
    rows += [(None, "no id"), (None, "no id"), (70, texts[70])]
    docs_df = documents(spark, rows)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assignments_df = document_shards(spark, str(tmp_path))
    assignments = assignments_df.collect()
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected_metadata = (
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_rows
    )
    assert sort_rows(row[:3] for row in assignments) == sort_rows(expected_metadata)
    assert_balanced_and_contiguous(assignments, 8, 0.04)
    shards_by_checksum = defaultdict(set)
    for row in assignments:
        shards_by_checksum[row.text_crc32].add(row.shard)
    assert all(
        len(shards_by_checksum[zlib.crc32(text.encode())]) == 1 for text in texts[:60]
    )
    write_shards(docs_df, assignments_df, str(tmp_path / "shards"))
    assert sort_rows(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text").collect()
    ) == sort_rows(rows)


def test_full_shards_swap_documents_to_reduce_cross_shard_links(spark):
    rng = random.Random(0)
    links = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(800)
        for _ in range(4)
    ]
    links += [(node, node + 10) for node in range(0, 790, 10)] + [(1, None), (1, 9999)]
    docs_df = spark.range(800).selectExpr(
        "id AS doc_id", "10 AS size", "1 AS rank", "2 AS shard"
    )
    assignments = assign_shards(
        docs_df, spark.createDataFrame(links, "src long, dst long"), 4, max_rounds=10
    ).collect()
    shard_by_doc_id = {row.doc_id: row.shard for row in assignments}
    assert sum(
        shard_by_doc_id[src] != shard_by_doc_id[dst] for src, dst in links[:-2]
    ) < 0.2 * len(links)
    assert_balanced_and_contiguous(assignments, 4, 0.03)


def place_and_count_cut_links(spark, sizes, links, num_shards, **options):
    links = table(spark, links, "src long, dst long")
    assignments_df = assign_shards(
        table(spark, enumerate(sizes), "doc_id long, size long"),
        links,
        num_shards,
        **options
    )
    return (
        assignments_df.collect(),
        find_cross_shard_links(assignments_df, links).count(),
    )


def test_small_groups_are_not_split_and_shards_stay_balanced(spark):
    rng, sizes, links = random.Random(0), [], []
    for _ in range(3000):
        group_size = rng.randint(2, 6)
        links += [(len(sizes) + offset, len(sizes)) for offset in range(1, group_size)]
        sizes += [rng.randint(20, 400)] * group_size
    assignments, cut_size = place_and_count_cut_links(spark, sizes, links, 8)
    assert cut_size == 0
    assert_balanced_and_contiguous(assignments, 8, 0.01)


def test_small_graph_cut_matches_brute_force_minimum(spark):
    links = [*combinations(range(5), 2), *combinations(range(5, 10), 2), (4, 5)]
    subsets = (
        set(subset) for size in (4, 5, 6) for subset in combinations(range(10), size)
    )
    min_cut_size = min(
        sum((src in subset) != (dst in subset) for src, dst in links)
        for subset in subsets
    )
    assignments, cut_size = place_and_count_cut_links(
        spark, [1] * 10, links, 2, slack=0.2
    )
    assert cut_size == min_cut_size
    assert_balanced_and_contiguous(assignments, 2, 0.2)


def test_oversized_document_gets_its_own_shard(spark):
    assignments, _ = place_and_count_cut_links(spark, [1000] + [10] * 90, [], 4)
    assert sorted(
        sum(row.size for row in assignments if row.shard == shard) for shard in range(4)
    ) == [300, 300, 300, 1000]


def test_empty_table(spark):
    empty_df = spark.range(0).select("id", "id")
    assert assign_shards(
        empty_df.toDF("doc_id", "size"), empty_df.toDF("src", "dst"), 8
    ).isEmpty()
