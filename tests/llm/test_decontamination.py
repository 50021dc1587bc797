"""Test greedy string tiling against a brute-force reference, and benchmark leak detection on synthetic texts."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import documents, sort_rows, random_text
from tripmart.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    greedy_tiles,
)
from tripmart.llm.tasks import text_key

ITEM_WORDS = random_text("item", 40).split()
TEMPLATE = random_text("template", 8)
BENCHMARK_ITEMS = [
    (1, " ".join(ITEM_WORDS)),
    (7, " ".join(ITEM_WORDS)),
    (2, None),
    (3, "too short"),
] + [
    (item_id, f"{TEMPLATE} {random_text(f'item {item_id}', 12)}") for item_id in (4, 5)
]


def brute_force_tiles(item, text, min_match):
    item, text, tiles = list(item), list(text), []
    while True:
        matches = [
            (-length, text_pos, item_pos)
            for item_pos in range(len(item))
            for text_pos in range(len(text))
            for length in range(
                min_match, min(len(item) - item_pos, len(text) - text_pos) + 1
            )
            if item[item_pos : item_pos + length] == text[text_pos : text_pos + length]
        ]
        if not matches:
            return tiles
        length, text_pos, item_pos = min(matches)
        tiles.append((item_pos, text_pos, -length))
        item[item_pos : item_pos - length], text[text_pos : text_pos - length] = [
            "item"
        ] * -length, ["text"] * -length


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=18),
    st.lists(st.integers(1, 3), max_size=24),
    st.integers(1, 4),
)
def test_greedy_tiles_match_brute_force(item, text, min_match):
    assert greedy_tiles(item, text, min_match) == brute_force_tiles(
        item, text, min_match
    )


def test_detects_leaks_regardless_of_block_order_case_and_punctuation(spark):
    blocks = [" ".join(ITEM_WORDS[start : start + 10]) for start in (30, 10, 0, 20)]
    rows = [
        (1, f"{random_text(1, 3)} {' '.join(ITEM_WORDS)} {random_text(2, 50)}"),
        (2, f" {random_text(3, 7)} ".join(blocks)),
        (3, ", ".join(ITEM_WORDS).upper()),
        (4, f"{random_text(4, 300_000)} {' '.join(ITEM_WORDS[:20])}"),
        (5, " ".join(ITEM_WORDS[:19] * 5)),
        (6, " ".join(reversed(ITEM_WORDS))),
        (7, f"{TEMPLATE} {random_text(9, 12)} short too"),
        (8, BENCHMARK_ITEMS[-1][1]),
        (9, None),
        (10, ""),
        (None, " ".join(ITEM_WORDS)),
        (1, random_text("clean", 30)),
    ]
    docs = documents(spark, rows)
    benchmark = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    flagged = flag_contaminated(docs, benchmark).collect()
    leaks = [
        (row.doc_id, row.item_id, row.coverage) for row in flagged if row.contaminated
    ]
    assert len(flagged) == len(rows)
    assert sort_rows(leaks) == [
        (1, 1, 1.0),
        (2, 1, 1.0),
        (3, 1, 1.0),
        (4, 1, 0.5),
        (8, 5, 1.0),
        (None, 1, 1.0),
    ]
    tiles = next(row.tiles for row in flagged if row.doc_id == 2)
    assert tiles == [(30, 0, 10), (10, 17, 10), (0, 34, 10), (20, 51, 10)]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 5, 6, 7, 9, 10]


def test_detects_short_and_cjk_items_and_breaks_ties_by_smallest_id(spark):
    chinese = "".join(chr(0x4E00 + 7 * i) for i in range(30))
    items = [(9, "one two three four"), (8, "Too short!"), (7, chinese), (6, "?")]
    texts = [
        "one two three four",
        "x one two three",
        f"前文，{chinese[15:]}。{chinese[:15]}后",
    ]
    texts.append("too short: one two three four")
    flagged = flag_contaminated(
        documents(spark, enumerate(texts)),
        spark.createDataFrame(items, ["item_id", "text"]),
    )
    assert sort_rows(
        flagged.select("doc_id", "n_items", "item_id", "coverage").collect()
    ) == [
        (0, 1, 9, 1.0),
        (1, 0, None, 0.0),
        (2, 1, 7, 1.0),
        (3, 2, 8, 1.0),
    ]


def test_seed_pruning_matches_all_pairs_tiling(spark):
    rng = random.Random(0)
    phrases = [random_text(seed, 2 + seed % 6) for seed in range(9)]
    items, texts = (
        {" ".join(rng.choices(phrases, k=rng.randint(1, 5))) for _ in range(n)}
        for n in (40, 150)
    )
    expected = {
        (text, item_id)
        for text in texts
        for item_id, item in enumerate(list(map(hash, item.split())) for item in items)
        if 2
        * sum(
            n
            for *_, n in greedy_tiles(
                item, list(map(hash, text.split())), min(5, len(item))
            )
        )
        >= len(item)
    }
    docs = documents(spark, enumerate(texts))
    leaks_df = find_leaks(
        docs, spark.createDataFrame(enumerate(items), ["item_id", "text"])
    )
    actual_df = leaks_df.join(
        docs.select(text_key().alias("key"), "text"), "key"
    ).select("text", "item_id")
    assert (
        sort_rows(actual_df.collect()) == sort_rows(expected)
        and 100 < len(expected) < len(items) * len(texts) / 2
    )


def test_empty_tables(spark):
    benchmark = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    assert flag_contaminated(documents(spark, []), benchmark).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, " ".join(ITEM_WORDS))]), benchmark.limit(0)
        ).count()
        == 1
    )
