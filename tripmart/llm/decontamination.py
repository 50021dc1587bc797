"""Detect benchmark items in training documents with greedy string tiling, even if their passages are reordered.

A *tile* is a run of at least ``min_match`` words shared by an item and a document, or the entire item if it is
shorter. Tiles never overlap. An item has leaked into a document if tiles cover enough of the item. Matching ignores
case and punctuation, and treats each character as a word in scripts written without spaces.

1. Scan the documents once. A fixed-size bitmap identifies the word n-grams of length ``min_match`` (*seeds*) that may
   occur in the benchmark. Only those spans are kept, since every tile lies within one.
2. Join document seeds with benchmark seeds to generate candidate pairs. The benchmark can be any size.
3. Tile each candidate pair with running Karp-Rabin matching, longest matches first.

See Wise, "String similarity via greedy string tiling and running Karp-Rabin matching", 1993.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tripmart.llm.tasks import (
    Columns,
    list_array,
    map_batches,
    map_texts,
    text_key,
    unused_column_name,
    join_aggregate,
)
from tripmart.llm.words import (
    Words,
    split_normalized_words,
    concat_ranges,
    window_hashes,
)
from tripmart.operators.skew import LookupTable
from tripmart.session import materialize

MIN_MATCH = 5
MIN_COVERAGE = 0.5

# The bitmap takes 16 MB. A larger benchmark only increases the false positives that reach the join.
_SEED_HASH_BITS = 27
_HASH_MODULUS = 2**61 - 1
_HASH_BASE = 1_000_003
# Separates a document's candidate spans so that no tile crosses a gap.
_GAP_SENTINEL = 0
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)

Tile = tuple[int, int, int]


def _rolling_hashes(
    words: Sequence[int], marked: list[bool], length: int
) -> Iterator[tuple[int, int]]:
    """Yield the start position and Karp-Rabin hash of every window of ``length`` unmarked words."""
    base_power = pow(_HASH_BASE, length, _HASH_MODULUS)
    hash_value = run_length = 0
    for pos, word in enumerate(words):
        if marked[pos]:
            hash_value = run_length = 0
            continue
        run_length += 1
        hash_value = (
            hash_value * _HASH_BASE
            + word
            - (words[pos - length] * base_power if run_length > length else 0)
        ) % _HASH_MODULUS
        if run_length >= length:
            yield pos - length + 1, hash_value


def greedy_tiles(item: list[int], text: list[int], min_match: int) -> list[Tile]:
    """Return tiles as ``(item_start, text_start, length)``, longest first, then leftmost in the text and the item.

    The longest unmarked match is found by binary search on its length, so repetitive text adds no extra cost.
    """
    item_marked = [False] * len(item)
    text_marked = [False] * len(text)

    def iter_matches(length: int) -> Iterator[Tile]:
        starts_by_hash = defaultdict(list)
        for item_pos, hash_value in _rolling_hashes(item, item_marked, length):
            starts_by_hash[hash_value].append(item_pos)
        for text_pos, hash_value in list(_rolling_hashes(text, text_marked, length)):
            for item_pos in starts_by_hash.get(hash_value, ()):
                is_unmarked = not (
                    text_marked[text_pos]
                    or text_marked[text_pos + length - 1]
                    or item_marked[item_pos]
                    or item_marked[item_pos + length - 1]
                )
                if (
                    is_unmarked
                    and item[item_pos : item_pos + length]
                    == text[text_pos : text_pos + length]
                ):
                    yield item_pos, text_pos, length

    tiles: list[Tile] = []
    high = min(len(item), len(text))
    while high >= min_match and any(iter_matches(min_match)):
        low = min_match
        while low < high:
            mid = (low + high + 1) // 2
            low, high = (mid, high) if any(iter_matches(mid)) else (low, mid - 1)
        for item_pos, text_pos, length in iter_matches(low):
            item_marked[item_pos : item_pos + length] = text_marked[
                text_pos : text_pos + length
            ] = [True] * length
            tiles.append((item_pos, text_pos, length))
        high = low - 1
    return tiles


def _tokenize(texts: pa.Array) -> Words:
    return split_normalized_words(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPTS, r" \0 ")
    )


def _hash_seeds(
    words: Words, hashes: np.ndarray, min_match: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of every window of ``min_match`` words that lies within a single text."""
    positions = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - min_match + 1, 0)
    )
    return positions, window_hashes(hashes, min_match)[positions]


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    def hash_items(batch: pa.RecordBatch) -> Columns:
        words = _tokenize(batch["text"])
        hashes = words.hashes()
        seeds = [
            window_hashes(item_hashes, min(len(item_hashes), min_match) or 1)
            for item_hashes in np.split(hashes, words.bounds[1:-1])
        ]
        return {
            "item_id": batch["item_id"],
            "item": batch["item"],
            "item_words": list_array(hashes.view(np.int64), words.counts),
            "seeds": list_array(
                np.concatenate(seeds).view(np.int64), list(map(len, seeds))
            ),
        }

    deduplicated = benchmark.groupBy("text").agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    schema = "item_id long, item binary, item_words array<long>, seeds array<long>"
    return materialize(
        map_texts(deduplicated.withColumn("item", text_key()), hash_items, schema),
        "benchmark",
    )


def _build_seed_bitmap(items: DataFrame) -> np.ndarray:
    slots = items.selectExpr("explode(seeds) AS seed").selectExpr(
        f"seed >>> {64 - _SEED_HASH_BITS} AS slot"
    )
    bitmap_words = slots.groupBy(expr("slot >> 6 AS word")).agg(
        expr("bit_or(shiftleft(1L, int(slot & 63))) AS bits")
    )
    table = bitmap_words.toArrow()
    bitmap = np.zeros(2 ** (_SEED_HASH_BITS - 6), np.uint64)
    bitmap[table["word"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return bitmap


def _prefix_filter_seeds(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Apply prefix filtering to each item's seeds, returning ``seed``, ``item`` and the ``needed`` word count.

    A document must contain one of the returned seeds to cover ``needed`` words of the item. Seeds are pruned, most
    frequent first, as long as the pruned seeds alone could not reach that coverage. This prevents a common phrase
    from pairing every document with every item.
    """
    exploded = items.selectExpr(
        "item", "size(item_words) AS length", "posexplode(seeds) AS (place, seed)"
    )
    with_counts = join_aggregate(exploded, exploded.groupBy("seed").count(), "seed")
    ranks_col = expr(
        "sort_array(collect_list(struct(place, struct(count, seed) AS rank))).rank AS ranks"
    )
    needed_expr = f"greatest(int(ceil({min_coverage}D * length - 1e-9)), 1) AS needed"
    word_rank_expr = f"array_max(slice(ranks, greatest(word - {min_match - 1}, 1), least(word, {min_match})))"
    cutoff_expr = f"sort_array(transform(sequence(1, length), word -> {word_rank_expr}), false)[needed - 1]"
    ranked = (
        with_counts.groupBy("item", "length")
        .agg(ranks_col)
        .selectExpr("*", needed_expr)
    )
    prefix_expr = f"transform(array({cutoff_expr}), last -> filter(ranks, rank -> rank <= last).seed)[0]"
    return materialize(
        ranked.selectExpr(
            f"explode(array_distinct({prefix_expr})) AS seed", "item", "needed"
        ),
        "seeds",
    )


def _extract_candidate_spans(
    docs: DataFrame, seed_bitmap: np.ndarray, ngram_sizes: Sequence[int]
) -> DataFrame:
    """Return one row per distinct text with a bitmap hit.

    Each row has the candidate ``seeds``, the ``words`` they cover, and the positions of those words (``places``).
    """
    bitmap_broadcast = docs.sparkSession.sparkContext.broadcast(seed_bitmap)

    def probe_bitmap(words: Words, hashes: np.ndarray, ngram_size: int) -> np.ndarray:
        starts, seeds = _hash_seeds(words, hashes, ngram_size)
        slots = seeds >> (64 - _SEED_HASH_BITS)
        hits = np.flatnonzero((bitmap_broadcast.value[slots >> 6] >> (slots & 63)) & 1)
        return np.column_stack(
            [starts[hits], np.full(len(hits), ngram_size), seeds[hits].view(np.int64)]
        )

    def extract_spans(batch: pa.RecordBatch) -> Columns:
        words = _tokenize(batch["text"])
        hashes, bounds = words.hashes(), words.bounds
        seeds = np.concatenate(
            [probe_bitmap(words, hashes, ngram_size) for ngram_size in ngram_sizes]
        )
        seeds = seeds[np.argsort(seeds[:, 0])]
        rows, first_seed_idx = np.unique(
            np.searchsorted(bounds, seeds[:, 0], "right") - 1, return_index=True
        )
        columns = defaultdict(list, key=batch["key"].take(rows))
        for row, row_seeds in zip(rows, np.split(seeds, first_seed_idx[1:])):
            positions = np.unique(concat_ranges(row_seeds[:, 0], row_seeds[:, 1]))
            gaps = np.flatnonzero(np.diff(positions) > 1) + 1
            columns["seeds"].append(np.unique(row_seeds[:, 2]))
            columns["words"].append(
                np.insert(hashes[positions], gaps, _GAP_SENTINEL).view(np.int64)
            )
            columns["places"].append(np.insert(positions - bounds[row], gaps, -1))
        return {name: columns[name] for name in ("key", "seeds", "words", "places")}

    schema = "key binary, seeds array<long>, words array<long>, places array<long>"
    spans = map_texts(
        docs.select(text_key().alias("key"), "text"), extract_spans, schema
    )
    return materialize(spans.dropDuplicates(["key"]), "stretches")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return one row per distinct text in ``docs`` and ``benchmark`` item (``item_id``, ``text``) that leaked into it.

    The columns are ``key`` (the text's :func:`text_key`), ``item_id``, ``coverage`` (the fraction of the item's words
    covered by tiles) and ``tiles``, with zero-based word positions. Items are deduplicated by text, keeping the
    smallest id. Null texts and texts without words never match, long texts are not truncated, and empty input returns
    no rows. An item of one or two words matches every text that contains it, so exclude such items unless a match is
    meaningful.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1."
        )
    items = _prepare_benchmark_items(benchmark, min_match)
    short_lengths = (
        items.selectExpr("size(item_words) AS length")
        .filter(f"length BETWEEN 1 AND {min_match - 1}")
        .distinct()
    )
    spans = _extract_candidate_spans(
        docs,
        _build_seed_bitmap(items),
        [min_match, *(length for (length,) in short_lengths.collect())],
    )
    prefix_seeds = _prefix_filter_seeds(items, min_match, min_coverage)
    # Drop texts with too few candidate words for any of a seed's items before the join fans out to those items.
    doc_seeds = spans.selectExpr(
        "key", "size(words) AS offered", "explode(seeds) AS seed"
    )
    doc_seeds = join_aggregate(
        doc_seeds,
        prefix_seeds.groupBy("seed").agg(expr("min(needed) AS least")),
        "seed",
    )
    pairs = (
        doc_seeds.filter("offered >= least")
        .join(prefix_seeds, "seed")
        .filter("offered >= needed")
    )
    pairs = pairs.select("key", "item").distinct()
    pairs = pairs.join(spans.drop("seeds"), "key").join(items.drop("seeds"), "item")

    def tile_pairs(batch: pa.RecordBatch) -> Columns:
        tiles, coverage = [], []
        for item, words, positions in zip(
            batch["item_words"], batch["words"], batch["places"]
        ):
            pair_tiles = greedy_tiles(
                *(hashes.values.to_numpy().tolist() for hashes in (item, words)),
                min(min_match, len(item)),
            )
            tiles.append(
                [
                    (item_pos, positions[text_pos].as_py(), length)
                    for item_pos, text_pos, length in pair_tiles
                ]
            )
            coverage.append(sum(length for _, _, length in pair_tiles) / len(item))
        return {
            "key": batch["key"],
            "item_id": batch["item_id"],
            "coverage": coverage,
            "tiles": tiles,
        }

    schema = "key binary, item_id long, coverage double, tiles array<struct<in_item: long, in_text: long, words: long>>"
    return materialize(
        map_batches(pairs, tile_pairs, schema).filter(col("coverage") >= min_coverage),
        "leaks",
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, ``item_id``, ``coverage`` and ``tiles`` per row of ``docs``.

    The last three columns describe the leak with the highest coverage, with ties broken by the smallest item id. Clean
    documents have coverage 0. Matching uses only the text, so null or duplicate ids and extra columns have no effect.
    """
    best_leak = expr("min(struct(-coverage, item_id, coverage, tiles)) AS best")
    leaks = (
        find_leaks(docs, benchmark, **options)
        .groupBy("key")
        .agg(expr("count(*) AS n_items"), best_leak)
    )
    return join_aggregate(
        docs.select("doc_id", text_key().alias("key")), leaks, "key", "left"
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(best.coverage, 0) AS coverage",
        "best.tiles",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a leaked benchmark item, preserving all columns."""
    join_key = unused_column_name(docs, "key")
    contaminated_keys = LookupTable(
        find_leaks(docs, benchmark, **options).select("key")
    )
    return contaminated_keys.join(
        docs.withColumn(join_key, text_key()), join_key, how="left_anti"
    ).drop(join_key)
