"""Toxicity on held-out documents. The "insults" here are made up for the tests."""

import math
import random
import re

import pyarrow as pa
import pytest

from tests.llm.texts import documents, random_text
from tripmart.llm.queries import toxicity_scores
from tripmart.llm.toxicity import make_compressor, fit_toxicity_model
from tripmart.sources.tables import read_table

INSULTS = ["zorg", "quuxface", "wyrt"]
LABELS_SCHEMA = "doc_id long, toxic int"


def text(seed, num_insults):
    rng = random.Random(seed)
    words = rng.choices(random_text("vocabulary", 300).split(), k=80) + rng.choices(
        INSULTS, k=num_insults
    )
    return " ".join(rng.sample(words, len(words)))


def test_held_out_precision_and_recall(spark, data_dir):
    scored_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    true_positives, predicted_positives, actual_positives = scored_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives >= 0.85 * predicted_positives
        and true_positives >= 0.6 * actual_positives
    )


def test_handles_edge_case_rows_and_detects_insults_at_end_of_long_text(spark):
    rows = [(doc_id, text(doc_id, 3 * (doc_id % 5 == 0))) for doc_id in range(200)]
    rows += [(200, None), (None, "x"), (0, text(0, 3))]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(201)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = fit_toxicity_model(
        documents(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    texts = [
        text("a", 3).upper(),
        f"{random_text(1, 100_000)} {' '.join(INSULTS)}",
        text("b", 0),
        random_text(1, 100_000),
    ]
    texts += [None, "", "!!"]
    scores = dict(
        documents(spark, enumerate(texts)).select("doc_id", model.score()).collect()
    )
    assert [scores[doc_id] >= 0.3 for doc_id in range(len(texts))] == [
        True,
        True,
        False,
        False,
        False,
        False,
        False,
    ]
    assert all(0 <= score <= 1 for score in scores.values())


def fitted(spark, examples):
    docs_df = documents(
        spark, [(doc_id, doc_text) for doc_id, (doc_text, _) in enumerate(examples)]
    )
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    return fit_toxicity_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))


def score_texts(spark, model, texts):
    rows = documents(spark, enumerate(texts)).select("doc_id", model.score()).collect()
    return [score for _, score in sorted(rows)]


def test_training_deduplicates_long_toxic_texts(spark):
    examples = [
        (text(seed, 3 * (seed % 5 == 0)), int(seed % 5 == 0)) for seed in range(200)
    ]
    benign_words = [f"{i}rare" for i in range(5000)]
    duplicated_example = (" ".join([*benign_words, "zorg"]), 1)
    texts = [f"{text('a', 0)} quuxface wyrt", text("b", 0), " ".join(benign_words[:80])]
    baseline_scores, scores_with_duplicates = (
        score_texts(
            spark, fitted(spark, examples + [duplicated_example] * num_copies), texts
        )
        for num_copies in (1, 300)
    )
    assert [score >= 0.3 for score in scores_with_duplicates] == [True, False, False]
    assert scores_with_duplicates == pytest.approx(baseline_scores)


@pytest.mark.parametrize("count", [6000, 70_000])
def test_learns_every_insult_with_sufficient_support(spark, count):
    insults = [f"{i:05}zorg" for i in range(count)]
    examples = [(f"{text(seed, 0)} {' '.join(insults)}", 1) for seed in range(10)]
    examples += [(text(seed, 0), 0) for seed in range(10, 100)]
    model = fitted(spark, examples)
    texts = [" ".join(insults[start : start + 4]) for start in range(0, count, 4)]
    benign_score, *toxic_scores = score_texts(
        spark, model, ["some other harmless words", *texts]
    )
    assert min(toxic_scores) >= 0.3 > benign_score


def test_empty_training_set_flags_nothing_as_toxic(spark):
    model = fit_toxicity_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert documents(spark, [(1, text(1, 5))]).select(model.score()).first()[0] < 0.3
    assert documents(spark, []).select(model.score()).isEmpty()


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (text(seed, 3 * (seed % 5 == 0)), int(seed % 5 == 0)) for seed in range(200)
    ]
    return fitted(
        spark,
        [
            (f"{doc_text} 今天{'歪瓜裂枣' if label else '风和日丽'}", label)
            for doc_text, label in examples
        ],
    )


def reference_score(model, doc_text):
    words = re.findall(r"[^\W_]+", (doc_text or "").lower())
    (toxic_compressor,), (benign_compressor,) = (
        [make_compressor(dictionary) for dictionary in class_dictionaries]
        for class_dictionaries in model.dictionaries
    )
    windows = [
        "  ".join(["", *words[start : start + 8], "\n" * 32]).encode()
        for start in range(0, len(words), 8)
    ]
    gains = [
        len(benign_compressor.compress(window)) - len(toxic_compressor.compress(window))
        for window in windows
    ]
    significant_gains = [gain for gain in gains if gain >= model.threshold]
    peak = math.log1p(max(significant_gains, default=0) / 4)
    rate = math.log1p(100 * len(significant_gains) / (len(words) + 32))
    return 1 / (1 + math.exp(-model.weights @ (1, peak, rate)))


def test_scores_match_per_window_compression_reference(spark, model):
    texts = [text(f"new {i}", i % 4) for i in range(30)] + [
        None,
        "",
        "Zorg!",
        "wyrt, " * 500,
    ]
    assert score_texts(spark, model, texts) == pytest.approx(
        [reference_score(model, doc_text) for doc_text in texts]
    )


def test_dictionaries_contain_class_specific_text(model):
    (toxic_dictionary,), (benign_dictionary,) = model.dictionaries
    assert all(
        word.encode() in toxic_dictionary and word.encode() not in benign_dictionary
        for word in [*INSULTS, "歪瓜裂枣"]
    )
    assert benign_dictionary.count("风和日丽".encode()) > toxic_dictionary.count(
        "风和日丽".encode()
    )
    assert (
        sum(
            f" {word} ".encode() in benign_dictionary
            for word in random_text("vocabulary", 300).split()
        )
        > 30
    )


def test_toxic_dictionary_compresses_insults_inside_longer_words_better(model):
    texts = [
        "the superquuxfaces",
        "他们都是歪瓜裂枣的人",
        "the superinterfaces",
        "他们都是和和气气的人",
    ]
    assert list(model.dictionaries.leads(pa.array(texts)).saved > 0) == [
        True,
        True,
        False,
        False,
    ]


def test_training_with_max_bytes_is_independent_of_partitioning(spark):
    rows = [(doc_id, text(doc_id, 3 * (doc_id % 5 == 0))) for doc_id in range(600)]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)], LABELS_SCHEMA
    )
    single_partition_model, multi_partition_model = (
        fit_toxicity_model(
            documents(spark, rows, num_partitions), labels_df, max_bytes=100_000
        )
        for num_partitions in (1, 4)
    )
    assert (
        single_partition_model.dictionaries == multi_partition_model.dictionaries
        and list(single_partition_model.weights) == list(multi_partition_model.weights)
    )
    assert [
        score >= 0.3
        for score in score_texts(
            spark, single_partition_model, [text("a", 3), text("b", 0)]
        )
    ] == [True, False]
