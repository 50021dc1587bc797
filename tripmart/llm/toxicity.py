"""Score toxicity by comparing how well toxic and non-toxic zstandard dictionaries compress a text.

*Training.* Most of the content of a toxic text is non-toxic, so dictionaries built from the most frequent content of
each class would differ only by chance. Both therefore share a base dictionary, trained by zstandard on windows of
non-toxic text. Each is then extended with class-specific passages: Spark computes the document frequency of each
*gram* (a byte n-gram of the minimum match length) and extracts every span whose grams are all strongly associated
with the class.

*Scoring.* Each window of a text is compressed with both dictionaries. A window is flagged if the bytes saved by the
toxic dictionary reach a threshold. That threshold, and the weights that map the peak savings and the rate of flagged
windows to a probability, are calibrated by cross-validation on held-out folds.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    log,
    octet_length,
    try_divide,
    xxhash64,
)

from tripmart.llm.tasks import (
    Columns,
    list_array,
    map_texts,
    make_text_udf,
    text_key,
    sanitize_text,
)
from tripmart.llm.words import (
    Words,
    lookup_sorted,
    split_normalized_words,
    concat_ranges,
    utf8_bytes,
)
from tripmart.operators.skew import LookupTable
from tripmart.session import materialize

logger = logging.getLogger(__name__)

WINDOW_WORDS = 8
MAX_TRAINING_BYTES = 256 * 1024 * 1024

GRAM_BYTES = 7
# Two spaces of padding on each side let a three-letter word reach the minimum match length.
WORD_GAP = "  "
# zstandard does not look for matches in the last bytes of a frame, and stores a frame raw unless it shrinks enough.
WINDOW_END = "\n" * 32

# Setting target_length disables Huffman coding, which starts at 64 literals and so could make a match enlarge a frame.
_COMPRESSION_PARAMS = {
    "min_match": GRAM_BYTES,
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
}
# Size and sampling limits for the base dictionary. The zstandard trainer fails if given too few samples.
_BASE_BYTES = 1024
_BASE_WINDOWS = 8192
_BASE_SOURCE_BYTES = 4 * 1024 * 1024
_MIN_BASE_WINDOWS = 256
# zstandard indexes only a limited amount of each dictionary, so larger ones are split into shards (volumes).
_VOLUME_BYTES = 256 * 1024
_MIN_DICTIONARY_BYTES = 16 * 1024
_NOISE = np.random.default_rng(0).bytes(200)
_FOLDS = 4
# An example's *cell* is 2 * fold + label. Each entry lists the cells of one dictionary's target class, alternating
# toxic and non-toxic: one pair per held-out fold, then a final pair that uses all folds.
_TRAINING_CELLS = [
    [2 * fold + label for fold in range(_FOLDS) if fold != held_out_fold]
    for held_out_fold in range(_FOLDS + 1)
    for label in (1, 0)
]
# Minimum frequency ratio between the classes and minimum G-test statistic (p of about 1/2,000) to select a gram.
_MIN_RATIO = 4
_MIN_EVIDENCE = 12
_THRESHOLDS = range(1, 7)
_MIN_MATCH_SAVINGS = 4
# Smoothing term added to each text's word count, so that very short texts cannot reach an extreme rate.
_PRIOR_WORDS = 32
# Pseudo-observations (peak, rate, toxic, non-toxic) that keep calibration well defined with few or no examples.
_PRIOR = np.array([[0, 0, 0.25, 4], [1.5, 1.5, 1, 0.25]])


def _build_windows(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Return the text of each window and the index of its source row."""
    counts = -(-words.counts // WINDOW_WORDS)
    rows = np.repeat(np.arange(len(counts)), counts)
    starts = words.bounds[rows] + WINDOW_WORDS * concat_ranges(
        np.zeros_like(counts), counts
    )
    lists = list_array(
        words.vocabulary.cast(pa.string()).take(words.codes),
        np.diff(starts, append=len(words.codes)),
    )
    return (
        pc.binary_join_element_wise(
            "", pc.binary_join(lists, WORD_GAP), WINDOW_END, WORD_GAP
        ),
        rows,
    )


def make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor that uses ``content`` as its dictionary.

    zstandard sizes its hash table by dictionary length and collisions evict entries, so the content is left-padded
    with zeros.
    """
    content = content.rjust(max(4 * len(content), _MIN_DICTIONARY_BYTES), b"\0")
    table_log = len(content).bit_length() + 1
    parameters = zstandard.ZstdCompressionParameters(
        **_COMPRESSION_PARAMS, hash_log=table_log, window_log=table_log
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


class Dictionaries(NamedTuple):
    """Toxic and non-toxic zstandard dictionaries with equal shard counts. Each window is scored on its best shard."""

    toxic: list[bytes]
    ordinary: list[bytes]

    @classmethod
    def of(
        cls, base: bytes, toxic_passages: list[bytes], non_toxic_passages: list[bytes]
    ) -> Dictionaries:
        """Build the shards, with ``base`` at the same offset in each so it yields the same matches at the same cost."""
        num_shards = (
            1
            + max(
                sum(map(len, passages))
                for passages in (toxic_passages, non_toxic_passages)
            )
            // _VOLUME_BYTES
        )
        chunks = [
            b"\0".join(
                passages[
                    i
                    * len(passages)
                    // num_shards : (i + 1)
                    * len(passages)
                    // num_shards
                ]
            )
            for passages in (sorted(toxic_passages), sorted(non_toxic_passages))
            for i in range(num_shards)
        ]
        width, padding = max(map(len, chunks)), bytes(8)
        shards = [
            padding.join([b"", chunk.rjust(width, b"\0"), base, b""])
            for chunk in chunks
        ]
        return cls(shards[:num_shards], shards[num_shards:])

    def leads(self, texts: pa.Array) -> CompressionSavings:
        """Compute the bytes saved per window by the toxic dictionary.

        A window with no match in the toxic dictionary has no savings, so it is compressed only once.
        """
        words = split_normalized_words(texts)
        windows, rows = _build_windows(words)
        toxic_sizes = _compressed_lengths(windows, self.toxic)
        saved = np.zeros(len(rows), np.int64)
        matched = toxic_sizes < _lengths_without_matches(windows)
        saved[matched] = np.maximum(
            _compressed_lengths(windows.filter(matched), self.ordinary)
            - toxic_sizes[matched],
            0,
        )
        return CompressionSavings(saved, rows, words.counts)


def _compressed_lengths(windows: pa.Array, shards: list[bytes]) -> np.ndarray:
    if not len(windows):
        return np.zeros(0, np.int64)
    data, offsets = utf8_bytes(windows)
    buffer = zstandard.BufferWithSegments(
        data.tobytes(), np.column_stack([offsets[:-1], np.diff(offsets)]).tobytes()
    )
    compressed = (
        make_compressor(shard).multi_compress_to_buffer(buffer) for shard in shards
    )
    return np.min(
        [np.fromiter(map(len, frames), np.int64, len(frames)) for frames in compressed],
        axis=0,
    )


def _lengths_without_matches(windows: pa.Array) -> np.ndarray:
    """Return the compressed size of random bytes of each window's length, or infinity if ``_NOISE`` is too short."""
    suffix = (WORD_GAP + WINDOW_END).encode()
    lengths = _compressed_lengths(
        pa.array([_NOISE[:size] + suffix for size in range(len(_NOISE))]), [b""]
    )
    return np.append(lengths, np.inf)[
        np.minimum(pc.binary_length(windows).to_numpy() - len(suffix), len(_NOISE))
    ]


class CompressionSavings(NamedTuple):
    """Per-window bytes ``saved`` by the toxic dictionary over the non-toxic one (floored at 0), with source rows."""

    saved: np.ndarray
    rows: np.ndarray
    words_per_text: np.ndarray

    def distances(self, threshold: int) -> np.ndarray:
        """Return two log-scaled features per text: peak savings of flagged windows, and their rate per 100 words."""
        flagged = self.saved >= threshold
        peak = np.zeros(len(self.words_per_text))
        np.maximum.at(
            peak, self.rows[flagged], self.saved[flagged] / _MIN_MATCH_SAVINGS
        )
        rate = (
            100
            * np.bincount(self.rows[flagged], minlength=len(peak))
            / (self.words_per_text + _PRIOR_WORDS)
        )
        return np.log1p(np.column_stack([peak, rate]))


@dataclass(frozen=True)
class ToxicityModel:
    spark: SparkSession
    dictionaries: Dictionaries
    threshold: int
    weights: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic, using all of its windows regardless of length.

        Null and empty texts score the same as any text with no flagged windows, and identical texts get identical
        scores. No other column is read or modified, and empty input produces empty output.
        """
        dictionaries = self.dictionaries
        threshold = self.threshold
        weights = self.weights

        def predict_proba(texts: pa.Array) -> Columns:
            return {
                "score": _sigmoid(
                    weights[0]
                    + dictionaries.leads(texts).distances(threshold) @ weights[1:]
                )
            }

        return make_text_udf(self.spark, predict_proba, "score double")(text)["score"]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _train_base_dictionary(non_toxic_df: DataFrame, total_bytes: int) -> bytes:
    """Train a zstandard dictionary on up to ``_BASE_WINDOWS`` windows, hash-sampled from ``total_bytes`` of text."""

    def extract_windows(batch: pa.RecordBatch) -> Columns:
        return {"window": _build_windows(split_normalized_words(batch["text"]))[0]}

    sampled_df = non_toxic_df.filter(
        col("draw") * total_bytes < _BASE_SOURCE_BYTES
    ).select("text")
    windows_df = map_texts(sampled_df, extract_windows, "window string").filter(
        octet_length("window") <= _BASE_BYTES
    )
    windows = windows_df.orderBy(xxhash64("window")).take(_BASE_WINDOWS)
    # Use single spaces; otherwise a match on a common word would consume the padding that the next word's match needs.
    samples = [" ".join(["", *window.split()]).encode() for (window,) in windows]
    if len(samples) < _MIN_BASE_WINDOWS:
        return b"".join(samples)[:_BASE_BYTES]
    return zstandard.train_dictionary(
        _BASE_BYTES, samples, k=32, d=8, split_point=1.0
    ).as_bytes()


class _Grams(NamedTuple):
    """The padded vocabulary bytes (``data``) and their grams, each with a start offset and an integer encoding."""

    data: np.ndarray
    per_word: np.ndarray
    starts: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, words: Words) -> _Grams:
        data, offsets = utf8_bytes(
            pc.binary_join_element_wise(
                "", words.vocabulary.cast(pa.string()), "", WORD_GAP
            )
        )
        grams_per_word = np.maximum(np.diff(offsets) - GRAM_BYTES + 1, 0)
        starts = concat_ranges(offsets[:-1], grams_per_word)
        packed_grams = sum(
            data[starts + i].astype(np.int64) << 8 * i for i in range(GRAM_BYTES)
        )
        return cls(data, grams_per_word, starts, packed_grams)


def _count_grams(batch: pa.RecordBatch) -> Columns:
    """Return each ``gram`` with its document frequency per cell in columns ``n0``, ``n1``, ..."""
    words = split_normalized_words(batch["text"])
    _, grams_per_word, _, packed_grams = _Grams.of(words)
    encoded = pa.array(packed_grams).dictionary_encode()
    row_bits = len(batch).bit_length()
    grams = encoded.dictionary
    gram_codes = encoded.indices.to_numpy()

    def deduplicate_per_text(
        values: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pairs = np.sort(values.astype(np.int64) << row_bits | rows)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        return pairs >> row_bits, pairs & (1 << row_bits) - 1

    word_ids, row_ids = deduplicate_per_text(words.codes, words.rows)
    positions = concat_ranges(
        (np.cumsum(grams_per_word) - grams_per_word)[word_ids], grams_per_word[word_ids]
    )
    gram_ids, row_ids = deduplicate_per_text(
        gram_codes[positions], np.repeat(row_ids, grams_per_word[word_ids])
    )
    counts = np.bincount(
        batch["cell"].to_numpy()[row_ids] * len(grams) + gram_ids,
        minlength=2 * _FOLDS * len(grams),
    )
    return {"gram": grams} | {
        f"n{cell}": doc_freqs
        for cell, doc_freqs in enumerate(np.split(counts, 2 * _FOLDS))
    }


def _has_evidence(target_freq: Column, other_freq: Column, prior: Column) -> Column:
    """Test whether a gram is strongly associated with the target class, using a frequency ratio and a G-test.

    ``target_freq`` and ``other_freq`` are document frequencies; ``prior`` is the target class's fraction of all texts.
    """
    classes = ((target_freq, prior), (other_freq, 1 - prior))
    terms = (
        coalesce(n * log(try_divide(n, (target_freq + other_freq) * p)), lit(0))
        for n, p in classes
    )
    return (target_freq * (1 - prior) >= _MIN_RATIO * other_freq * prior) & (
        2 * sum(terms) >= _MIN_EVIDENCE
    )


def _select_discriminative_grams(examples: DataFrame) -> pa.Table:
    """Return each significant ``gram``, sorted, with a bitmask (``bits``) of the dictionaries it qualifies for."""
    count_cols = [f"n{cell}" for cell in range(2 * _FOLDS)]
    texts_per_cell = dict(examples.groupBy("cell").count().collect())
    batch_counts_df = map_texts(
        examples,
        _count_grams,
        ", ".join(f"{name} long" for name in ["gram", *count_cols]),
    )
    counts_df = batch_counts_df.groupBy("gram").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    stack_rows = []
    for dict_id, target_cells in enumerate(_TRAINING_CELLS):
        class_cells = target_cells, [cell ^ 1 for cell in target_cells]
        freq_exprs = ", ".join(
            " + ".join(count_cols[cell] for cell in cells) for cells in class_cells
        )
        num_target, num_other = (
            sum(texts_per_cell.get(cell, 0) for cell in cells) for cells in class_cells
        )
        stack_rows.append(
            f"{1 << dict_id}, {freq_exprs}, {(num_target + 0.5) / (num_target + num_other + 1)}D"
        )
    unpivoted_df = counts_df.selectExpr(
        "gram",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (bit, own, other, share)",
    )
    significant_df = unpivoted_df.filter(
        _has_evidence(*map(col, ("own", "other", "share")))
    )
    return (
        significant_df.groupBy("gram")
        .agg(expr("bit_or(bit) AS bits"))
        .toArrow()
        .sort_by("gram")
    )


def _train_dictionaries(examples: DataFrame, base: bytes) -> list[Dictionaries]:
    """Train one dictionary pair per held-out fold, followed by a final pair trained on all examples."""
    gram_lookup = [
        column.to_numpy() for column in _select_discriminative_grams(examples).columns
    ]

    def extract_passages(batch: pa.RecordBatch) -> Columns:
        words = split_normalized_words(batch["text"])
        data, grams_per_word, starts, packed_grams = _Grams.of(words)
        bits = lookup_sorted(*gram_lookup, packed_grams, 0)
        in_cell = np.zeros((2 * _FOLDS, len(grams_per_word)), bool)
        extracted = set()
        in_cell[batch["cell"].to_numpy()[words.rows], words.codes] = True
        for dict_id, target_cells in enumerate(_TRAINING_CELLS):
            offsets = starts[
                ((bits >> dict_id) & 1 > 0)
                & np.repeat(in_cell[target_cells].any(axis=0), grams_per_word)
            ]
            run_starts, run_ends = (
                offsets[np.diff(offsets, prepend=-2) > 1],
                offsets[np.diff(offsets, append=len(data)) > 1],
            )
            extracted.update(
                (dict_id, data[first : last + GRAM_BYTES].tobytes())
                for first, last in zip(run_starts, run_ends)
            )
        return {
            "dictionary": [dict_id for dict_id, _ in extracted],
            "passage": [passage for _, passage in extracted],
        }

    passages = [[] for _ in _TRAINING_CELLS]
    for dict_id, passage in (
        map_texts(examples, extract_passages, "dictionary int, passage binary")
        .distinct()
        .collect()
    ):
        passages[dict_id].append(bytes(passage))
    return [Dictionaries.of(base, *pair) for pair in zip(passages[::2], passages[1::2])]


def _fit_logistic(bins: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a logistic regression to (peak, rate, toxic count, non-toxic count) rows; return mean log loss and weights."""
    features = np.insert(bins[:, :2], 0, 1, axis=1)
    positives = bins[:, 2]
    totals = bins[:, 2:].sum(1)
    weights = np.zeros(3)
    ridge = np.diag([0, 0.1, 0.1])
    for _ in range(50):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * (totals * probs * (1 - probs))) @ features + ridge
        step = np.linalg.solve(
            hessian, features.T @ (positives - totals * probs) - ridge @ weights
        )
        weights += step / max(1, np.abs(step).max())
    logits = features @ weights
    return (
        totals @ np.logaddexp(0, logits) - positives @ logits
    ) / totals.sum(), weights


def _calibrate(
    examples: DataFrame, fold_dictionaries: list[Dictionaries]
) -> tuple[int, np.ndarray]:
    """Return the threshold with the lowest log loss and its weights. Only binned counts are collected to the driver."""

    def compute_features(batch: pa.RecordBatch) -> Columns:
        folds, labels = np.divmod(batch["cell"].to_numpy(), 2)
        features = np.zeros((len(_THRESHOLDS), len(batch), 2))
        for fold, dictionaries in enumerate(fold_dictionaries):
            savings = dictionaries.leads(batch["text"].filter(folds == fold))
            features[:, folds == fold] = [
                savings.distances(threshold) for threshold in _THRESHOLDS
            ]
        peak, rate = np.round(features.reshape(-1, 2).T * 16) / 16
        thresholds = np.repeat(_THRESHOLDS, len(batch))
        return {
            "threshold": thresholds,
            "peak": peak,
            "rate": rate,
            "toxic": np.tile(labels, len(_THRESHOLDS)),
        }

    features_df = map_texts(
        examples,
        compute_features,
        "threshold long, peak double, rate double, toxic long",
    )
    binned_df = features_df.groupBy("threshold", "peak", "rate").agg(
        F.sum("toxic"), count_if(col("toxic") == 0)
    )
    bins = np.array(sorted(binned_df.collect())).reshape(-1, 5)
    fits = {
        t: _fit_logistic(np.vstack([_PRIOR, bins[bins[:, 0] == t, 1:]]))
        for t in _THRESHOLDS
    }
    threshold, (loss, weights) = min(fits.items(), key=lambda fit: fit[1][0])
    logger.info(
        "A window counts from a lead of %d bytes; cross-validated log loss %.4f",
        threshold,
        loss,
    )
    return threshold, weights


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_bytes: int = MAX_TRAINING_BYTES
) -> ToxicityModel:
    """Train a model on the ``docs`` (``doc_id``, ``text``) that have ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    If the labelled text exceeds ``max_bytes``, whole texts are hash-sampled down to roughly that size, which also
    bounds the dictionary size. Texts are deduplicated, and every significant gram is kept. Null ids and labels are
    ignored, as are extra columns regardless of their names. A text with conflicting labels is treated as toxic. With
    no training examples, all texts get the same low score.
    """
    labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(expr("int(max(toxic != 0))"))
    )
    examples = LookupTable(labels).join(
        docs.select("doc_id", "text"), "doc_id", ["toxic"], "inner"
    )
    examples = examples.withColumn("text", sanitize_text()).groupBy(
        text_key().alias("key")
    )
    examples = examples.agg(
        F.first("text").alias("text"), F.max("toxic").alias("toxic")
    )
    cell_expr = f"2 * pmod(xxhash64(text), {_FOLDS}) + toxic AS cell"
    sample_expr = f"crc32(key) / {2**32} AS draw"
    examples = materialize(
        examples.selectExpr(
            "text", cell_expr, sample_expr, "octet_length(text) AS size"
        ),
        "examples",
    )
    (total_bytes,) = examples.selectExpr("coalesce(sum(size), 0)").first()
    examples = examples.filter(col("draw") * total_bytes < max_bytes).drop("size")
    *fold_dictionaries, dictionaries = _train_dictionaries(
        examples, _train_base_dictionary(examples.filter("cell % 2 = 0"), total_bytes)
    )
    return ToxicityModel(
        docs.sparkSession, dictionaries, *_calibrate(examples, fold_dictionaries)
    )
