"""Exact Jaccard similarity join on word shingles, using prefix filtering, size bands and bitmap signatures.

*Blocking.* Under a global shingle ordering, two similar sets must share a shingle in their prefixes. A block contains
the texts in one size band that share such a shingle. Frequent shingles sort last to keep boilerplate out of blocks.

*Tiling.* Blocks of any size are compared in tiles of about ``TILE_SIDE`` by ``TILE_SIDE`` texts. Each text has a
bitmap in which every shingle flips one bit. The Hamming distance between two bitmaps is at most the size of the sets'
symmetric difference, which gives an upper bound on the overlap. Only pairs that pass are verified by intersection.

Shingles are compared by 64-bit keys, and exact duplicates are treated as a single text.
See Sandes, Teodoro and Melo, "Bitmap filter: speeding up exact set similarity joins with bitwise operations", 2020.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, desc, expr, struct

from tripmart.llm.tasks import (
    Columns,
    list_array,
    map_batches,
    map_texts,
    objects,
    text_key,
    unused_column_name,
    join_aggregate,
)
from tripmart.llm.words import (
    lookup_sorted,
    concat_ranges,
    split_lowercase_words,
    window_hashes,
)
from tripmart.operators.graph import find_component_representatives
from tripmart.operators.skew import LookupTable
from tripmart.session import materialize

TILE_SIDE = 256

_BAND_RATIO = 1.5
_MAX_BITMAP_BITS = 8192
# Caps the broadcast of frequent shingles at 16 MB. They affect only the shingle ordering, never the result.
_MAX_FREQUENT_SHINGLES = 1_000_000
_BLOCKING_KEYS = ["shingle", "band"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching rule: two texts match if their shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``words`` consecutive words, split on ASCII whitespace with A to Z lowercased. A shorter text yields a
    single shingle. A null text or one without words has no shingles and never matches.
    """

    words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        object.__setattr__(self, "threshold", Fraction(str(self.threshold)))
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "words must be positive, and threshold above 0 and at most 1."
            )

    def is_enough(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Return whether ``overlap`` meets the threshold for two sets whose sizes add up to ``size_sums``."""
        return (
            overlap * self.threshold.denominator
            >= (size_sums - overlap) * self.threshold.numerator
        )

    def prefix_length(self, size: int) -> int:
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.denominator
            + 1
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle keys. The high bits sort longer (and so rarer) shingles first."""
        words = split_lowercase_words(texts)
        padded_counts = np.where(
            words.counts > 0, np.maximum(words.counts, self.words), 0
        )
        starts = np.cumsum(padded_counts) - padded_counts
        hashes = np.zeros(padded_counts.sum(), np.uint64)
        byte_counts = np.zeros(padded_counts.sum() + 1, np.uint64)
        positions = concat_ranges(starts, words.counts)
        hashes[positions] = words.hashes()
        byte_counts[positions + 1] = pc.binary_length(words.vocabulary).to_numpy()[
            words.codes
        ]
        byte_counts = np.cumsum(byte_counts)
        length_rank = 63 - np.minimum(
            byte_counts[self.words :] - byte_counts[: -self.words], 63
        )
        keys = length_rank << 58 | window_hashes(hashes, self.words) >> 6
        counts = np.maximum(padded_counts - self.words + 1, 0)
        return [
            _deduplicate_sorted(keys[start : start + count])
            for start, count in zip(starts.tolist(), counts.tolist())
        ]


def _deduplicate_sorted(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return np.concatenate([keys[:1], keys[1:][keys[1:] != keys[:-1]]])


def _build_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap signature with two to four bits per shingle.

    The width is a power of two so that a wide bitmap can be XOR-folded to match a narrower one.
    """
    n_bits = min(max(64, 1 << (2 * len(shingles)).bit_length()), _MAX_BITMAP_BITS)
    flip_counts = np.bincount(
        (shingles & (n_bits - 1)).view(np.int64), minlength=n_bits
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()


def _find_frequent_shingles(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and estimated document frequencies of frequent shingles.

    Every text is scanned, but only shingles that repeat within a batch are shuffled.
    """

    def count_repeated_shingles(batch: pa.RecordBatch) -> Columns:
        keys, counts = np.unique(
            np.concatenate(config.shingle_sets(batch["text"])), return_counts=True
        )
        return {"shingle": keys[counts > 1].view(np.int64), "texts": counts[counts > 1]}

    batch_counts_df = map_texts(
        docs.select("text"), count_repeated_shingles, "shingle long, texts long"
    )
    totals_df = (
        batch_counts_df.groupBy("shingle")
        .agg(expr("sum(texts) AS texts"))
        .filter("texts > 2")
    )
    top_shingles = (
        totals_df.orderBy(desc("texts"), "shingle")
        .limit(_MAX_FREQUENT_SHINGLES)
        .toArrow()
    )
    keys = top_shingles["shingle"].to_numpy().view(np.uint64)
    sort_order = np.argsort(keys)
    return keys[sort_order], top_shingles["texts"].to_numpy()[sort_order]


def _compute_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    broadcast_frequencies = docs.sparkSession.sparkContext.broadcast(
        _find_frequent_shingles(docs, config)
    )

    def compute_batch_signatures(batch: pa.RecordBatch) -> Columns:
        shingle_sets = config.shingle_sets(batch["text"])
        prefixes = []
        for shingles in shingle_sets:
            rarest_first = np.argsort(
                lookup_sorted(*broadcast_frequencies.value, shingles, 0), kind="stable"
            )
            prefixes.append(
                shingles[rarest_first[: config.prefix_length(len(shingles))]]
            )
        return {
            "doc_id": batch["doc_id"],
            "key": batch["key"],
            "size": list(map(len, shingle_sets)),
            "bitmap": list(map(_build_bitmap, shingle_sets)),
            "prefix": list_array(
                np.concatenate(prefixes).view(np.int64), list(map(len, prefixes))
            ),
        }

    keyed_df = docs.select(col("doc_id").cast("long"), text_key().alias("key"), "text")
    signatures_df = map_texts(
        keyed_df,
        compute_batch_signatures,
        "doc_id long, key binary, size long, bitmap binary, prefix array<long>",
    )
    return materialize(
        signatures_df.selectExpr(
            "*", "xxhash64(key, monotonically_increasing_id()) AS row_hash"
        ),
        "signatures",
    )


def _build_blocks(signatures_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per block and distinct text, with the shingle's ``position`` in the text's prefix.

    Near-duplicates share most of their prefix, so among shingles with identical posting lists only the earliest forms
    blocks. Each text is assigned to every size band from its own down to that of the smallest set it could match.
    """
    postings_df = signatures_df.selectExpr(
        "key", "size", "row_hash", "posexplode(prefix) AS (position, shingle)"
    )
    shingle_stats_df = postings_df.groupBy("shingle").agg(
        expr("min(xxhash64(key)) != max(xxhash64(key)) AS shared"),
        expr("bit_xor(row_hash) AS holders"),
        expr("min(position) AS first"),
    )
    block_shingles_df = (
        shingle_stats_df.filter("shared")
        .groupBy("holders")
        .agg(expr("min_by(shingle, first) AS shingle"))
    )
    block_postings_df = LookupTable(
        materialize(block_shingles_df.select("shingle"), "shingles")
    ).join(postings_df, "shingle", how="left_semi")
    min_size_expr = f"greatest(size * {config.threshold.numerator} div {config.threshold.denominator}, 1)"
    bands_expr = f"sequence(floor(log({_BAND_RATIO}, {min_size_expr})), floor(log({_BAND_RATIO}, size)))"
    banded_df = block_postings_df.selectExpr(
        "shingle", f"explode({bands_expr}) AS band", "key", "size", "position"
    )
    return materialize(banded_df.distinct(), "blocks")


def _compare_tile(
    tile: dict[str, np.ndarray], config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the pairs in a tile that pass the length, positional and bitmap filters."""
    rows = np.flatnonzero(tile["is_row"])[:, None]
    columns = np.flatnonzero(~tile["is_row"])
    size = tile["size"]
    suffix_size = tile["size"] - tile["position"]
    group = tile["group"]
    key_rank = tile["name"]
    is_candidate = config.is_enough(
        np.minimum(suffix_size[rows], suffix_size[columns]), size[rows] + size[columns]
    )
    is_candidate &= (group[rows] != group[columns]) & (
        ~tile["probe"][columns] | (key_rank[rows] < key_rank[columns])
    )
    left, right = np.nonzero(is_candidate)
    left, right = rows[left, 0], columns[right]
    if len(left):
        width = min(map(len, tile["bitmap"])) // 8
        bitmaps = (
            np.frombuffer(bitmap, np.uint64).reshape(-1, width)
            for bitmap in tile["bitmap"]
        )
        chunks = np.hsplit(
            np.stack(list(map(np.bitwise_xor.reduce, bitmaps))), max(width // 16, 1)
        )
        hamming_distance = sum(
            np.bitwise_count(chunk[left] ^ chunk[right]).sum(1, np.int64)
            for chunk in chunks
        )
        size_sums = size[left] + size[right]
        passes_filter = config.is_enough((size_sums - hamming_distance) // 2, size_sums)
        left, right = left[passes_filter], right[passes_filter]
    return tile["key"][left], tile["key"][right]


def _generate_candidates(
    blocks_df: DataFrame, signatures_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Generate candidate pairs by comparing each block's ``probe`` texts with its texts in other groups, per tile."""
    grid_df = blocks_df.groupBy(_BLOCKING_KEYS).agg(
        expr(f"ceil(count_if(probe) / {TILE_SIDE}) AS n_rows"),
        expr(f"ceil(count(*) / {TILE_SIDE}) AS n_columns"),
        expr("count(*) AS texts"),
    )
    bitmaps_df = signatures_df.select("key", "bitmap").distinct()
    members_df = join_aggregate(
        blocks_df, grid_df.filter("n_rows > 0 AND texts > 1"), _BLOCKING_KEYS
    ).join(bitmaps_df, "key")
    row_expr = "pmod(xxhash64(key), n_rows) AS r"
    column_expr = "pmod(xxhash64(key), n_columns) AS c"
    row_tiles_expr = f"transform(sequence(0, n_columns - 1), c -> struct({row_expr}, c, true AS is_row))"
    column_tiles_expr = f"transform(sequence(0, n_rows - 1), r -> struct(r, {column_expr}, false AS is_row))"
    replicated_df = members_df.selectExpr(
        "*",
        f"inline(if(probe, concat({row_tiles_expr}, {column_tiles_expr}), {column_tiles_expr}))",
    )
    member_struct = struct(
        "key", "size", "position", "group", "probe", "is_row", "bitmap"
    )
    tiles_df = (
        replicated_df.groupBy(*_BLOCKING_KEYS, "r", "c")
        .agg(collect_list(member_struct).alias("members"))
        .select("members")
    )

    def compare_tiles(batch: pa.RecordBatch) -> Columns:
        members = batch["members"].flatten()
        columns = {
            field.name: objects(members.field(field.name)) for field in members.type
        }
        columns["group"] = members.field("group").dictionary_encode().indices.to_numpy()
        columns["name"] = pc.rank(members.field("key"), tiebreaker="dense").to_numpy()
        ends = np.cumsum(batch["members"].value_lengths().to_numpy())
        pairs = [
            _compare_tile(
                {name: values[start:end] for name, values in columns.items()}, config
            )
            for start, end in zip([0, *ends], ends)
        ]
        return {
            "src": np.concatenate([src for src, _ in pairs]),
            "dst": np.concatenate([dst for _, dst in pairs]),
        }

    return materialize(
        map_batches(tiles_df, compare_tiles, "src binary, dst binary").distinct(),
        "candidates",
    )


def _verify_candidates(
    candidates_df: DataFrame, docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs that meet the threshold, with their ``jaccard``. Only candidates are re-shingled."""

    def compute_shingles(batch: pa.RecordBatch) -> Columns:
        return {
            "key": batch["key"],
            "shingles": [keys.tobytes() for keys in config.shingle_sets(batch["text"])],
        }

    def verify_pairs(batch: pa.RecordBatch) -> Columns:
        overlap, size_sums = np.zeros((2, len(batch)), np.int64)
        for row, pair in enumerate(
            zip(objects(batch["left"]), objects(batch["right"]))
        ):
            left, right = (np.frombuffer(keys, np.uint64) for keys in pair)
            overlap[row] = np.count_nonzero(
                right.take(np.searchsorted(right, left), mode="clip") == left
            )
            size_sums[row] = len(left) + len(right)
        matches = np.flatnonzero(config.is_enough(overlap, size_sums))
        jaccard = overlap[matches] / (size_sums - overlap)[matches]
        return {
            "src": batch["src"].take(matches),
            "dst": batch["dst"].take(matches),
            "jaccard": jaccard,
        }

    candidate_keys = LookupTable(
        candidates_df.selectExpr("explode(array(src, dst)) AS key")
    )
    texts_df = candidate_keys.join(
        docs.select(text_key().alias("key"), "text"), "key", how="left_semi"
    ).dropDuplicates(["key"])
    shingles_df = materialize(
        map_texts(texts_df, compute_shingles, "key binary, shingles binary"),
        "shingle-sets",
    )
    pairs_df = candidates_df.join(shingles_df.toDF("dst", "right"), "dst").join(
        shingles_df.toDF("src", "left"), "src"
    )
    return materialize(
        map_batches(pairs_df, verify_pairs, "src binary, dst binary, jaccard double"),
        "links",
    )


def similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct texts in ``docs`` (``doc_id``, ``text``) and a document-to-key mapping.

    The schemas are ``(src, dst, jaccard)`` and ``(doc_id, key, n_shingles)``, where ``src`` and ``dst`` are text keys.
    Pairs grow quadratically with the number of near-duplicates; :func:`similarity_classes` avoids enumerating them.
    """
    signatures_df = _compute_signatures(docs, config)
    blocks_df = _build_blocks(signatures_df, config).selectExpr(
        "*", "key AS group", "true AS probe"
    )
    pairs_df = _verify_candidates(
        _generate_candidates(blocks_df, signatures_df, config), docs, config
    )
    return pairs_df, signatures_df.selectExpr("doc_id", "key", "size AS n_shingles")


def _assign_classes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, ``size`` and connected component (``group``, null without shingles).

    The first pass compares each block's center, the text with the fewest rarer shingles, with the rest of the block.
    This connects a cluster of near-duplicates in linear time. The second pass compares all texts outside their block's
    largest component with the whole block, so every pair that could still merge two components is checked.
    """
    signatures_df = _compute_signatures(docs, config)
    blocks_df = _build_blocks(signatures_df, config)
    centers_df = blocks_df.groupBy(_BLOCKING_KEYS).agg(
        expr("min(struct(position, key)).key AS centre"), expr("count(*) AS n")
    )
    blocks_df = materialize(
        join_aggregate(blocks_df, centers_df.filter("n > 1"), _BLOCKING_KEYS),
        "centred-blocks",
    )
    first_pass_df = _generate_candidates(
        blocks_df.selectExpr("*", "key AS group", "key = centre AS probe"),
        signatures_df,
        config,
    )
    edges_df = _verify_candidates(first_pass_df, docs, config).select("src", "dst")
    representatives_df = find_component_representatives(edges_df).toDF("key", "leader")

    remaining_df = blocks_df.filter("key != centre AND n > 2").join(
        representatives_df, "key", "left"
    )
    remaining_df = remaining_df.selectExpr(
        *_BLOCKING_KEYS, "key", "size", "position", "coalesce(leader, key) AS group"
    )
    sizes_by_block = (
        remaining_df.groupBy(*_BLOCKING_KEYS, "group").count().groupBy(_BLOCKING_KEYS)
    )
    largest_df = sizes_by_block.agg(
        expr("max(struct(count, group)).group AS largest"), expr("count(*) AS groups")
    )
    unresolved_df = join_aggregate(
        remaining_df, largest_df.filter("groups > 1"), _BLOCKING_KEYS
    ).selectExpr("*", "group != largest AS probe")
    second_pass_df = _generate_candidates(
        materialize(unresolved_df, "unsettled-blocks"), signatures_df, config
    )
    if (
        not second_pass_df.isEmpty()
        and not (
            new_edges_df := _verify_candidates(second_pass_df, docs, config).select(
                "src", "dst"
            )
        ).isEmpty()
    ):
        representatives_df = find_component_representatives(
            edges_df.union(new_edges_df)
        ).toDF("key", "leader")
    labeled_df = signatures_df.join(representatives_df, "key", "left")
    return labeled_df.selectExpr(
        "doc_id", "key", "size", "if(size > 0, coalesce(leader, key), NULL) AS group"
    )


def similarity_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row of ``docs``.

    A connected component contains all transitively matching rows and is identified by its smallest non-null id.
    Matching uses only the text, so rows with duplicate ids are treated as separate documents.
    """
    assignments_df = _assign_classes(docs, config)
    components_df = assignments_df.groupBy("group").agg(
        expr("min(doc_id) AS smallest"), expr("count(*) AS members")
    )
    return join_aggregate(assignments_df, components_df, "group", "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(smallest, doc_id) AS component_id",
        "coalesce(members, 1) AS component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all its columns. Texts without words are all kept."""
    assignments_df = _assign_classes(docs, config).filter("group IS NOT NULL")
    canonical_expr = "min(struct(doc_id IS NULL, doc_id, key))"
    components_df = (
        assignments_df.groupBy("group")
        .agg(expr(f"{canonical_expr} AS kept"), expr("count(*) AS members"))
        .filter("members > 1")
    )
    duplicates_df = join_aggregate(assignments_df, components_df, "group").selectExpr(
        "key", "key = kept.key AS keep", "kept.doc_id AS kept_id"
    )
    duplicates_df = materialize(duplicates_df.distinct(), "duplicates")
    key_col = unused_column_name(docs, "key")
    kept_id_col = unused_column_name(docs, "kept_id")
    keyed_df = docs.withColumn(key_col, text_key())
    unique_df = LookupTable(duplicates_df.select("key")).join(
        keyed_df, key_col, how="left_anti"
    )
    canonical_df = LookupTable(
        duplicates_df.filter("keep").select("key", "kept_id")
    ).join(keyed_df, key_col, [kept_id_col], "inner")
    canonical_df = (
        canonical_df.filter(col("doc_id").eqNullSafe(col(kept_id_col)))
        .dropDuplicates([key_col])
        .drop(kept_id_col)
    )
    return unique_df.unionByName(canonical_df).drop(key_col)
