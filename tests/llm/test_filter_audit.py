"""The filter audit against applying the filters one by one in every order. All texts are made up for the tests."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from tests.llm.texts import sort_rows, random_text
from tests.support import table
from tripmart.llm.filter_audit import audit_filters, evaluate_filters, sum_over_subsets

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def failures(doc_id, text, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    ids = [
        other_id
        for other_id, other_text, _ in rows
        if (other_text or "") == text and None not in (other_id, doc_id)
    ]
    filter_results = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": any(other_id < doc_id for other_id in ids),
    }
    return {name for name, failed in filter_results.items() if failed}


def brute_force_audit(rows, labels):
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} - {None} for column in (1, 2)
    )
    evaluated = [
        (lang or "", doc_id, failures(doc_id, text or "", rows))
        for doc_id, text, lang in rows
    ]
    report, shapley = [], Counter()
    for part in {part for part, *_ in evaluated}:
        docs = [
            (doc_id, failed)
            for doc_part, doc_id, failed in evaluated
            if doc_part == part
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining, all_removed = docs, []
            for step, name in enumerate(order, start=1):
                removed = [doc for doc in remaining if name in doc[1]]
                remaining = [doc for doc in remaining if name not in doc[1]]
                redundant = sum(name in failed for _, failed in all_removed)
                unique = sum(f == {name} for _, f in docs)
                label_counts = (
                    sum(doc_id in ids for doc_id, _ in removed)
                    for ids in (good_ids, toxic_ids)
                )
                report.append(
                    (
                        part,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        *label_counts,
                        name,
                    )
                )
                shapley[part, name] += len(removed)
                all_removed += removed
    return sort_rows((*row[:-1], shapley[row[0], row[-1]], row[-1]) for row in report)


def run_audit(spark, rows, labels):
    docs = table(spark, rows, "doc_id long, text string, lang string").repartition(3)
    docs = docs.selectExpr(
        "*",
        *(
            f"'extra' AS {name}"
            for name in ("part", "key", "words", "A", "mask", "toxic")
        ),
    )
    return sort_rows(
        audit_filters(
            evaluate_filters(docs), table(spark, labels, LABELS_SCHEMA)
        ).collect()
    )


@pytest.mark.parametrize("n_filters", [1, 3, 5])
def test_sum_over_subsets_counts_passing_rows_for_every_subset(n_filters):
    rng = np.random.default_rng(n_filters)
    masks = rng.integers(0, 2**n_filters, 20)
    counts = rng.integers(0, 10**12, (20, 3))
    expected = [
        counts[masks & subset == 0].sum(axis=0) for subset in range(2**n_filters)
    ]
    assert np.array_equal(sum_over_subsets(masks, counts, n_filters), expected)


def test_all_failure_combinations_match_brute_force(spark):
    rng, texts = random.Random(0), []
    for i in range(160):
        text = random_text(i, 30 if i & 1 else 220)
        text = " ".join([text] * 3) if i & 2 else text
        texts.append((text.upper() if i & 4 else text) + (" 5%" if i & 8 else ""))
    texts += rng.choices(texts, k=140)
    rows = [
        (doc_id, text, rng.choice("xy"))
        for doc_id, text in zip(rng.sample(range(999), 300), texts)
    ]
    labels = [
        (doc_id, rng.randint(0, 1), rng.randint(0, 1)) for doc_id in range(0, 999, 2)
    ]
    assert (
        len({frozenset(failures(doc_id, text, rows)) for doc_id, text, _ in rows}) == 32
    )
    assert run_audit(spark, rows, labels) == brute_force_audit(rows, labels)


def test_threshold_boundaries_and_edge_case_rows(spark):
    boundary_texts = [
        random_text(1, 199),
        random_text(1, 200),
        "a a b b",
        "a a a b b",
        "a A\x0ba\xa0a",
        "\U0001f600" * 97 + "ABC",
    ]
    boundary_texts += ["é" * 96 + "ABC", "É" * 9, *"#$%&*|@", random_text(2, 100_000)]
    rows = [(doc_id, text, str(doc_id)) for doc_id, text in enumerate(boundary_texts)]
    rows += [
        (50, None, None),
        (51, "", ""),
        (52, "x", "aa"),
        (52, "x", "aa"),
        (None, "x", "aa"),
        (53, "x", "bb"),
    ]
    labels = [
        (50, 1, None),
        (52, 0, 1),
        (52, 1, 1),
        (52, 1, 1),
        (None, 1, 1),
        (99, 1, 1),
        (51, None, None),
    ]
    assert run_audit(spark, rows, labels) == brute_force_audit(rows, labels)


def test_dedup_filter_keeps_only_first_duplicate_regardless_of_part_and_other_failures(
    spark,
):
    rows = [
        (
            doc_id,
            "copy #" if doc_id % 3 == 0 else random_text(doc_id, 5),
            "xy"[doc_id % 2],
        )
        for doc_id in range(3, 300)
    ]
    report = run_audit(spark, rows, [])
    assert report == brute_force_audit(rows, [])
    assert {row[0]: row[4] for row in report if row[1:3] == ("EABCD", 1)} == {
        "x": 49,
        "y": 49,
    }


def test_empty_tables(spark):
    assert run_audit(spark, [], [(1, 1, 1)]) == []
    assert run_audit(spark, [(1, "a", "aa")], []) == brute_force_audit(
        [(1, "a", "aa")], []
    )


def test_audits_custom_filter_columns(spark):
    rows = [(1, "all", True, True), (2, "all", None, True), (3, "all", False, None)]
    evaluated_df = table(spark, rows, "doc_id long, part string, x boolean, y boolean")
    labels_df = table(spark, [], LABELS_SCHEMA)
    report = audit_filters(evaluated_df, labels_df, "xy").select(
        "filter_order", "step", "kept", "shapley"
    )
    assert sort_rows(report.collect()) == [
        ("xy", 1, 2, 1),
        ("xy", 2, 1, 3),
        ("yx", 1, 1, 3),
        ("yx", 2, 1, 1),
    ]
    with pytest.raises(ValueError, match="Between"):
        audit_filters(evaluated_df, labels_df, "")
