"""Test Kneser-Ney models against the textbook recursion and check held-out accuracy."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import keep_known_languages
from tests.llm.texts import documents, random_text
from tripmart.llm.language import KneserNey, LanguageIdentifier, fit_language_identifier
from tripmart.llm.queries import document_languages
from tripmart.sources.tables import read_table


def to_code_points(ngrams):
    return np.array([[ord(char) for char in ngram] for ngram in ngrams], np.uint32)


def reference_probability(counts, ngram):
    if not ngram:
        return 2**-16
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    count_of_counts = Counter(counts.values())
    discount = (
        count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
        if count_of_counts[1] and count_of_counts[2]
        else 0.75
    )
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_probabilities_match_reference_and_sum_to_one():
    text = random_text(1, 80, "abcd")
    counts = Counter(text[start : start + 3] for start in range(len(text) - 2))
    model = KneserNey(to_code_points(counts), np.array(list(counts.values())))
    ngrams = [*counts, "abz", "zab", "zzz"]
    assert model.probabilities(to_code_points(ngrams)) == pytest.approx(
        [reference_probability(counts, ngram) for ngram in ngrams]
    )
    assert model.probabilities(
        to_code_points(f"ab{chr(code_point)}" for code_point in range(2**16))
    ).sum() == pytest.approx(1)


def extract_ngrams(text):
    padded_words = [f"   {word} " for word in re.findall("[a-z]+", text.lower())]
    return [
        word[start : start + 4]
        for word in padded_words
        for start in range(len(word) - 3)
    ]


def test_predictions_match_reference_and_ties_resolve_to_first_language(spark):
    counts_by_lang = {
        lang: Counter(extract_ngrams(random_text(1, 60, alphabet)))
        for lang, alphabet in (("a", "abcd"), ("b", "cdef"), ("c", "cdef"))
    }
    models = [
        KneserNey(to_code_points(counts), np.array(list(counts.values())))
        for counts in counts_by_lang.values()
    ]
    identifier = LanguageIdentifier(
        spark, 4, list(counts_by_lang), models, np.full(3, np.inf)
    )
    docs_df = documents(
        spark,
        [
            (1, random_text(2, 20, "abcd")),
            (None, random_text(3, 20, "cdef")),
            (None, "Cd, dc!"),
            (1, "xyz"),
        ],
    )
    for text, prediction in docs_df.select("text", identifier.predict()).collect():
        bits_by_lang = {
            lang: -sum(
                np.log2(reference_probability(counts, ngram))
                for ngram in extract_ngrams(text)
            )
            for lang, counts in counts_by_lang.items()
        }
        best_lang = min(bits_by_lang, key=bits_by_lang.get)
        assert (
            prediction.lang_pred == best_lang != "c"
            and prediction.cross_entropy
            == pytest.approx(bits_by_lang[best_lang] / len(extract_ngrams(text)))
        )
        assert prediction.score == pytest.approx(
            1
            / sum(
                2 ** (bits_by_lang[best_lang] - bits) for bits in bits_by_lang.values()
            )
        )


def test_sampled_model_keeps_short_text_with_hex_key_and_rejects_unknown_language(
    spark,
):
    train_df = spark.createDataFrame(
        [(random_text(seed, 60, "ghijklmn"), "la") for seed in range(400)],
        ["text", "lang"],
    )
    full_model, sampled_model = (
        fit_language_identifier(train_df, max_bytes=size) for size in (10**6, 40_000)
    )
    assert not np.array_equal(
        *(
            model.models[0].probabilities(to_code_points(["ghij"]))
            for model in (full_model, sampled_model)
        )
    )
    # The hex key is a dummy value, not a real credential.
    texts = [
        f'{random_text(999, 6, "ghijklmn")} = "fe3dcba9efcafe1bd0decaf7fadebeef"',
        random_text(999, 12, "abcdef"),
    ]
    assert [
        row.doc_id
        for row in sampled_model.drop_rejected(
            documents(spark, enumerate(texts))
        ).collect()
    ] == [0]


def test_mislabelled_text_is_excluded_from_small_training_set(spark):
    rows = [
        (random_text(seed, 60, "abcdefgh" if seed else "αβγδεζηθ"), "la")
        for seed in range(24)
    ]
    model = fit_language_identifier(spark.createDataFrame(rows, ["text", "lang"]))
    assert model.models[0].probabilities(to_code_points(["   α"]))[0] < 2**-16


def test_held_out_accuracy(spark, data_dir):
    predictions_df = document_languages(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    held_out_df = predictions_df.filter("held_out")
    accuracy, rejection_rate = held_out_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(rejected))"
    ).first()
    assert accuracy > 0.98 and rejection_rate < 0.01


def test_rejects_unknown_languages_and_texts_without_letters(spark):
    alphabets = {"la": "abcdefgh", "cy": "абвгдежз"}
    examples = [
        (random_text(seed, 60, alphabet), lang)
        for lang, alphabet in alphabets.items()
        for seed in range(60)
    ]
    examples += [(None, "la"), ("xyz", None)]
    model = fit_language_identifier(
        spark.createDataFrame(examples, "text string, lang string")
    )
    texts = [
        random_text(99, 200_000, alphabets["la"]),
        random_text(99, 30, alphabets["cy"]).upper(),
        random_text(99, 30, "qrstuvw"),
    ]
    texts += [None, "", "12 %"]
    docs_df = documents(spark, [*enumerate(texts), (0, texts[0])])
    predictions = docs_df.select("doc_id", model.predict().alias("it")).select(
        "doc_id", "it.*"
    )
    predictions = predictions.distinct().orderBy("doc_id").collect()
    assert [row.rejected for row in predictions] == [
        False,
        False,
        True,
        True,
        True,
        True,
    ]
    assert [row.lang_pred for row in predictions if row.doc_id != 2] == [
        "la",
        "cy",
        "und",
        "und",
        "und",
    ]
    assert predictions[2].lang_pred in alphabets and all(
        0 <= row.score <= 1 for row in predictions
    )
    accepted_df = model.drop_rejected(docs_df)
    assert accepted_df.columns == docs_df.columns and sorted(
        row.doc_id for row in accepted_df.collect()
    ) == [0, 0, 1]


@pytest.mark.parametrize("foreign", ["αβγδεζηθ", "abcdefghijklmnopqrstuvwxyz"])
def test_keep_known_languages_drops_mislabelled_texts_in_unknown_language(
    spark, foreign
):
    # All texts are synthetic, and one in twenty is deliberately mislabelled.
    alphabets = {"la": "abcdefgh", "cy": "абвгдежз"}
    rows = [
        (
            doc_id,
            random_text(doc_id, 60, alphabets[lang] if doc_id % 20 else foreign),
            lang,
        )
        for start, lang in zip((0, 600), alphabets)
        for doc_id in range(start, start + 600)
    ]
    accepted_df = keep_known_languages(
        spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), ""
    )
    assert sorted(row.doc_id for row in accepted_df.collect()) == [
        doc_id for doc_id in range(1200) if doc_id % 20
    ]


def test_large_alphabet_retains_all_ngrams(spark):
    alphabet = [chr(code_point) for code_point in range(0x4E00, 0x6E00)]
    texts = [random_text(seed, 22_000, alphabet) for seed in range(10)]
    padded_words = [f"   {word} " for text in texts for word in text.split()]
    counts = Counter(
        word[start : start + 4]
        for word in padded_words
        for start in range(len(word) - 3)
    )
    assert len(counts) > 1_100_000
    model = fit_language_identifier(
        spark.createDataFrame(
            [(text, "zh") for text in texts], "text string, lang string"
        )
    )
    ngrams = to_code_points(counts)
    expected = KneserNey(ngrams, np.array(list(counts.values()))).probabilities(ngrams)
    np.testing.assert_allclose(model.models[0].probabilities(ngrams), expected)


def test_empty_training_set_rejects_only_texts_without_letters(spark):
    model = fit_language_identifier(documents(spark, []).withColumn("lang", lit("en")))
    assert [
        row.doc_id
        for row in model.drop_rejected(
            documents(spark, [(1, "word"), (2, "42")])
        ).collect()
    ] == [1]
    assert model.drop_rejected(documents(spark, [])).isEmpty()
