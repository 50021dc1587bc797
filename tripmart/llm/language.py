"""Language identification with one interpolated Kneser-Ney character model per language.

Spark counts the character n-grams of the training texts after mislabeled ones are removed. The models are estimated
from these counts and stored as sorted arrays of n-gram hashes. A text is assigned the language with the lowest
cross-entropy per character, and is rejected if that exceeds the calibrated threshold. Words are lowercased and modeled
independently, with an end-of-word character. Digits, codes and punctuation carry no language signal and are ignored.

See Chen and Goodman, "An empirical study of smoothing techniques for language modeling", 1998.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    create_map,
    expr,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
)

from tripmart.llm.tasks import (
    Columns,
    list_array,
    map_texts,
    objects,
    make_text_udf,
    unused_column_name,
    sanitize_text,
)
from tripmart.llm.words import (
    lookup_sorted,
    split_normalized_words,
    concat_ranges,
    window_hashes,
)
from tripmart.operators.skew import LookupTable
from tripmart.session import materialize

UNDETERMINED = "und"
ORDER = 4
# Approximate cap on training text per language, which bounds the number of n-grams and therefore the model size.
MAX_BYTES_PER_LANGUAGE = 1024**3

_ALPHABET = 2**16
_CALIBRATION_FOLDS = 8
# A rare word can dominate a short text's cross-entropy, so each text may exceed its threshold by this many total bits.
_SPARE_BITS = 32
# An outlier exceeds the upper quartile (Q3) by this multiple of (Q3 - median), and by at least _OUTLIER_MIN_BITS.
_OUTLIER_SPREAD_MULTIPLIER = 3
_OUTLIER_MIN_BITS = 0.2
# Small samples are unreliable, so outlier margins widen as the sample shrinks. They double at this sample size.
_DOUBTFUL_TEXTS = 10


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    width = ngrams.shape[1]
    return (
        window_hashes(ngrams.ravel(), width)[::width]
        if width
        else np.zeros(len(ngrams), np.uint64)
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _extract_ngrams(
    vocabulary: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct n-grams as rows of code points, each word's indices into them, and the n-gram count per word."""
    lengths = pc.utf8_length(vocabulary).to_numpy().astype(np.int64) + 1
    padding = " " * (order - 1)
    code_points = _code_points(padding + f" {padding}".join(objects(vocabulary)) + " ")
    starts = concat_ranges(
        np.cumsum(lengths + order - 1) - (lengths + order - 1), lengths
    )
    encoded = pa.array(window_hashes(code_points, order)[starts]).dictionary_encode()
    indices = encoded.indices.to_numpy()
    ngram_offsets = np.zeros(len(encoded.dictionary), np.int64)
    ngram_offsets[indices] = starts
    return sliding_window_view(code_points, order)[ngram_offsets], indices, lengths


class _NgramLevel(NamedTuple):
    grams: np.ndarray
    weights: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray


class KneserNey:
    """A character language model estimated from distinct n-grams (rows of code points) and their counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        self._levels: list[_NgramLevel] = []
        for _ in range(ngrams.shape[1]):
            n_singletons = np.count_nonzero(counts == 1)
            n_doubletons = np.count_nonzero(counts == 2)
            discount = (
                n_singletons / (n_singletons + 2 * n_doubletons)
                if n_singletons and n_doubletons
                else 0.75
            )
            contexts, context_ids = np.unique(
                _hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            hashes = _hash_ngrams(ngrams)
            sort_order = np.argsort(hashes)
            weights = (counts - discount) / totals[context_ids]
            backoffs = discount * np.bincount(context_ids) / totals
            self._levels.insert(
                0,
                _NgramLevel(
                    hashes[sort_order], weights[sort_order], contexts, backoffs
                ),
            )
            # Lower orders use continuation counts (distinct preceding characters) instead of raw frequencies.
            _, first_indices, counts = np.unique(
                _hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[first_indices, 1:]

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given the preceding ones."""
        result = np.full(len(ngrams), 1 / _ALPHABET)
        for length, level in enumerate(self._levels, 1):
            backoff = lookup_sorted(
                level.contexts, level.backoffs, _hash_ngrams(ngrams[:, -length:-1]), 1.0
            )
            result = (
                lookup_sorted(
                    level.grams, level.weights, _hash_ngrams(ngrams[:, -length:]), 0.0
                )
                + backoff * result
            )
        return result


def _compute_code_lengths(
    models: list[KneserNey], order: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's code length in bits under each model, and its character count."""
    words = split_normalized_words(texts, digits=False)
    ngrams, indices, lengths = _extract_ngrams(words.vocabulary, order)
    rows = words.rows
    word_offsets = np.cumsum(lengths) - lengths
    bits = np.zeros((len(texts), len(models)))
    for model_idx, model in enumerate(models):
        bits_per_word = np.add.reduceat(
            -np.log2(model.probabilities(ngrams))[indices], word_offsets
        )
        bits[:, model_idx] = np.bincount(rows, bits_per_word[words.codes], len(texts))
    return bits, np.bincount(rows, lengths[words.codes], len(texts))


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted identifier holding the sorted languages, their models and their cross-entropy rejection thresholds."""

    spark: SparkSession
    order: int
    languages: list[str]
    models: list[KneserNey]
    limits: np.ndarray

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct column of ``lang_pred``, ``score``, ``cross_entropy`` (bits per character) and ``rejected``.

        ``score`` is the language's posterior probability under equal priors; ties go to the first language. A null
        text or one without letters is labeled ``und`` with score 0 and rejected. If the identifier has no languages,
        all texts are labeled ``und``, but only null texts and those without letters are rejected.
        """
        order = self.order
        labels = np.array([*self.languages, UNDETERMINED])
        thresholds = self.limits
        broadcast_models = self.spark.sparkContext.broadcast(self.models)

        def predict_batch(texts: pa.Array) -> Columns:
            no_letters = ~objects(pc.match_substring_regex(texts, r"\pL"))
            best_idx = np.full(len(texts), -1)
            score = np.zeros(len(texts))
            entropy = np.zeros(len(texts))
            rejected = no_letters
            if broadcast_models.value:
                bits, n_chars = _compute_code_lengths(
                    broadcast_models.value, order, texts
                )
                best_idx = bits.argmin(1)
                min_bits = bits.min(1)
                n_chars = np.maximum(n_chars, 1)
                score = 1 / np.exp2(min_bits[:, None] - bits).sum(1)
                entropy = min_bits / n_chars
                rejected = no_letters | (
                    (min_bits - _SPARE_BITS) / n_chars > thresholds[best_idx]
                )
            return {
                "lang_pred": labels[np.where(no_letters, -1, best_idx)].tolist(),
                "score": np.where(no_letters, 0, score),
                "cross_entropy": pa.array(entropy, mask=no_letters | (best_idx < 0)),
                "rejected": rejected,
            }

        schema = (
            "lang_pred string, score double, cross_entropy double, rejected boolean"
        )
        return make_text_udf(self.spark, predict_batch, schema)(text)

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` whose ``text`` is in a known language, preserving all columns."""
        prediction_col = unused_column_name(docs, "verdict")
        return (
            docs.withColumn(prediction_col, self.predict())
            .filter(f"NOT {prediction_col}.rejected")
            .drop(prediction_col)
        )


def _count_ngrams(examples: DataFrame, order: int) -> pa.Table:
    """Count n-grams per ``lang`` and ``gram``, over all texts (``total``) and excluding the holdout (``fitted``)."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        words = split_normalized_words(batch["text"], digits=False)
        ngrams, indices, lengths = _extract_ngrams(words.vocabulary, order)
        languages = batch["lang"].dictionary_encode()
        rows = words.rows
        word_lang_ids = languages.indices.to_numpy()[rows]
        is_train = ~objects(batch["held_back"])[rows]
        lang_counts = []
        for lang_id in range(len(languages.dictionary)):
            in_lang = word_lang_ids == lang_id
            word_counts = (
                np.bincount(words.codes[mask], minlength=len(lengths))
                for mask in (in_lang, in_lang & is_train)
            )
            total_counts, train_counts = (
                np.bincount(indices, np.repeat(per_word, lengths), len(ngrams))
                for per_word in word_counts
            )
            ngram_ids = np.flatnonzero(total_counts)
            lang_counts.append(
                np.stack(
                    [
                        np.full(len(ngram_ids), lang_id),
                        ngram_ids,
                        total_counts[ngram_ids],
                        train_counts[ngram_ids],
                    ]
                ).astype(np.int64)
            )
        lang_id, ngram_ids, total_counts, train_counts = np.concatenate(
            lang_counts, axis=1
        )
        ngram_strings = pa.array(
            np.ascontiguousarray(ngrams).view(f"U{order}").ravel(), pa.string()
        )
        return {
            "lang": languages.dictionary.take(lang_id),
            "gram": ngram_strings.take(ngram_ids),
            "total": total_counts,
            "fitted": train_counts,
        }

    batch_counts_df = map_texts(
        examples, count_batch, "lang string, gram string, total long, fitted long"
    )
    counts_df = batch_counts_df.groupBy("lang", "gram").agg(
        expr("sum(total) AS total"), expr("sum(fitted) AS fitted")
    )
    return counts_df.toArrow()


def _build_models(
    counts: pa.Table, languages: list[str], count_col: str, order: int
) -> list[KneserNey]:
    lang_tables = (
        counts.filter((pc.field("lang") == language) & (pc.field(count_col) > 0))
        for language in languages
    )
    return [
        KneserNey(
            _code_points("".join(table["gram"].to_pylist())).reshape(-1, order),
            table[count_col].to_numpy(),
        )
        for table in lang_tables
    ]


def _filter_mislabeled(examples: DataFrame, order: int) -> DataFrame:
    """Drop the ``examples`` that are predicted as another language or are outliers within their labeled language.

    Uses two-fold cross-validation: each fold is scored by models trained on the other. Duplicates count once in the
    quartiles, and margins are wider for languages with fewer texts. If the models misclassify most of a language's
    texts, all of them are kept.
    """
    is_holdout = pmod(xxhash64(sanitize_text()), lit(2)) == 0
    keyed_df = examples.withColumns(
        {"key": xxhash64("lang", sanitize_text()), "held_back": is_holdout}
    )
    counts = _count_ngrams(keyed_df, order)
    counts = counts.append_column(
        "rest", pc.subtract(counts["total"], counts["fitted"])
    )
    languages = sorted(pc.unique(counts["lang"]).to_pylist())
    if not languages:
        return examples
    fold_models = [
        _build_models(counts, languages, count_col, order)
        for count_col in ("rest", "fitted")
    ]
    broadcast_models = examples.sparkSession.sparkContext.broadcast(fold_models)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        bits = np.zeros((len(batch), len(languages)))
        n_chars = np.zeros(len(batch))
        for fold, models in enumerate(broadcast_models.value):
            if (in_fold := objects(batch["held_back"]) == fold).any():
                bits[in_fold], n_chars[in_fold] = _compute_code_lengths(
                    models, order, batch["text"].filter(in_fold)
                )
        batch, bits, n_chars = (
            batch.filter(n_chars > 0),
            bits[n_chars > 0],
            n_chars[n_chars > 0],
        )
        label_bits = bits[
            np.arange(len(batch)),
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy(),
        ]
        scores = {
            "entropy": np.round((label_bits - _SPARE_BITS) / n_chars, 2),
            "behind": (label_bits - bits.min(1)) / n_chars,
        }
        return {
            **{name: batch[name] for name in ("key", "lang", "held_back")},
            **scores,
        }

    scores_df = map_texts(
        keyed_df,
        score_batch,
        "key long, lang string, held_back boolean, entropy double, behind double",
    )
    scores_df = materialize(scores_df.distinct(), "label-fit")
    median, upper_quartile = (
        expr(f"percentile(if(behind = 0, entropy, NULL), {quantile}D)")
        for quantile in (0.5, 0.75)
    )
    margin = greatest(
        _OUTLIER_SPREAD_MULTIPLIER * (upper_quartile - median), lit(_OUTLIER_MIN_BITS)
    )
    small_sample_factor = _DOUBTFUL_TEXTS / count("*")
    thresholds_df = scores_df.groupBy("lang", "held_back").agg(
        (upper_quartile + margin * (1 + small_sample_factor)).alias("fence"),
        (margin * small_sample_factor).alias("leeway"),
        expr("avg(int(behind = 0)) > 0.5 AS judged"),
    )
    eligible_df = scores_df.join(
        broadcast(thresholds_df.filter("judged")), ["lang", "held_back"]
    )
    mislabeled_df = materialize(
        eligible_df.filter("behind > leeway OR entropy > fence").select("key"),
        "misfits",
    )
    return (
        LookupTable(mislabeled_df)
        .join(keyed_df, "key", how="left_anti")
        .select(examples.columns)
    )


def _calibrate_thresholds(
    holdout_df: DataFrame,
    languages: list[str],
    models: list[KneserNey],
    order: int,
    min_recall: float,
) -> np.ndarray:
    """Return the cross-entropy rejection threshold for each language.

    The threshold is the midpoint of the in-language and out-of-language medians, raised if ``min_recall`` requires it.
    """
    broadcast_models = holdout_df.sparkSession.sparkContext.broadcast(models)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        bits, n_chars = _compute_code_lengths(
            broadcast_models.value, order, batch["text"]
        )
        entropies = np.round(
            (bits - _SPARE_BITS)[n_chars > 0] / n_chars[n_chars > 0, None], 2
        )
        return {
            "lang": batch["lang"].filter(n_chars > 0),
            "entropies": list_array(
                entropies.ravel(), np.full(len(entropies), len(models))
            ),
        }

    scores_df = map_texts(
        holdout_df, score_batch, "lang string, entropies array<double>"
    )
    scores_df = scores_df.select(
        "lang", posexplode("entropies").alias("model", "entropy")
    )
    scores_df = scores_df.withColumn("own", col("lang") == get(lit(languages), "model"))
    stats_df = scores_df.groupBy("model").agg(
        expr("median(if(own, entropy, NULL)) AS own"),
        expr(f"percentile(if(own, entropy, NULL), {min_recall}D) AS highest"),
        expr("median(if(own, NULL, entropy)) AS other"),
    )
    thresholds = np.full(len(languages), np.inf)
    for model_idx, in_lang_median, recall_cutoff, other_median in stats_df.filter(
        "own > 0"
    ).collect():
        thresholds[model_idx] = max(
            recall_cutoff,
            (
                in_lang_median
                + (2 * in_lang_median if other_median is None else other_median)
            )
            / 2,
        )
    return thresholds


def _sample_per_language(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Downsample each language larger than ``max_bytes`` to about that size, keeping the others in full."""
    oversized_df = (
        examples.groupBy("lang")
        .agg(F.sum(octet_length("text")).alias("size"))
        .filter(col("size") > max_bytes)
    )
    uniform_hash = pmod(xxhash64(lit("sample"), "text"), lit(2**40)) / 2**40
    sample_rates = [
        lit(value)
        for language, size in oversized_df.collect()
        for value in (language, max_bytes / size)
    ]
    return (
        examples.filter(
            uniform_hash < coalesce(create_map(*sample_rates)[col("lang")], lit(1))
        )
        if sample_rates
        else examples
    )


def fit_language_identifier(
    examples: DataFrame,
    order: int = ORDER,
    min_recall: float = 0.999,
    max_bytes: int = MAX_BYTES_PER_LANGUAGE,
) -> LanguageIdentifier:
    """Fit an identifier on the full ``text`` and ``lang`` of ``examples``, using up to ``max_bytes`` per language.

    Mislabeled texts are removed first, since they would contaminate the models and inflate the rejection thresholds.
    The models retain every n-gram of the remaining texts. Thresholds are calibrated on a one-eighth holdout, using
    models trained without it, so that at least the fraction ``min_recall`` of the holdout is accepted. A language with
    too little text to calibrate rejects nothing.

    Duplicate rows are counted each time they occur. Rows with a null language or text are ignored, as are all other
    columns, including ids. Empty input returns an identifier with no languages.
    """
    is_holdout = pmod(xxhash64(sanitize_text()), lit(_CALIBRATION_FOLDS)) == 0
    labeled_df = _filter_mislabeled(
        _sample_per_language(
            examples.filter("lang IS NOT NULL").select("lang", "text"), max_bytes
        ),
        order,
    )
    labeled_df = labeled_df.withColumn("held_back", is_holdout)
    counts = _count_ngrams(labeled_df, order)
    languages = sorted(pc.unique(counts["lang"]).to_pylist())
    thresholds = np.zeros(0)
    if languages:
        calibration_models = _build_models(counts, languages, "fitted", order)
        thresholds = _calibrate_thresholds(
            labeled_df.filter("held_back"),
            languages,
            calibration_models,
            order,
            min_recall,
        )
    models = _build_models(counts, languages, "total", order)
    return LanguageIdentifier(
        examples.sparkSession, order, languages, models, thresholds
    )
