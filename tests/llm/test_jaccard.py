"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
import string
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.texts import documents, sort_rows, random_text
from tripmart.llm import jaccard
from tripmart.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0d]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1 if words else 0))
    }


def brute_force_links(rows, config):
    shingle_sets = [shingles(text, config.words) for _, text in rows]
    pairs = ((a, b) for a, b in combinations(range(len(rows)), 2) if shingle_sets[a])
    return shingle_sets, [
        (a, b)
        for a, b in pairs
        if len(shingle_sets[a] & shingle_sets[b])
        >= config.threshold * len(shingle_sets[a] | shingle_sets[b])
    ]


def brute_force_classes(rows, config):
    shingle_sets, links = brute_force_links(rows, config)
    components = [{idx} for idx in range(len(rows))]
    for a, b in links:
        merged = components[a] | components[b]
        for idx in merged:
            components[idx] = merged
    component_doc_ids = [
        [rows[idx][0] for idx in component if rows[idx][0] is not None]
        for component in components
    ]
    min_ids = (min(doc_ids, default=None) for doc_ids in component_doc_ids)
    return list(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingle_sets),
            min_ids,
            map(len, components),
        )
    )


def generate_near_duplicates(seed, num_words, num_variants):
    """Generate texts by randomly editing earlier ones, so that similarities fall on both sides of any threshold."""
    rng = random.Random(seed)
    texts = [random_text(seed, num_words).split()]
    for i in range(num_variants):
        edited = list(rng.choice(texts))
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randint(0, 3)] = random_text(
                f"{seed} {i}", rng.randint(0, 2)
            ).split()
        texts.append(edited)
    return [" ".join(text) for text in texts]


@pytest.fixture(scope="module")
def rows():
    passage = random_text("passage", 60)
    words = random_text("edge", 23).split()
    texts = [
        *generate_near_duplicates(1, 80, 70),
        *generate_near_duplicates(2, 130, 70),
        *generate_near_duplicates(3, 9000, 2),
        *(f"{passage} {random_text(100 + i, i)}" for i in range(40)),
        *(" ".join(words[:length]) for length in (23, 20, 19)),
        *(
            "a b",
            "A\tb\r\n",
            "a b c",
            "É",
            "é",
            "a\u00a0b",
            "a a a a a a a",
            "a a a a",
            None,
            None,
            "",
            " \n",
        ),
    ]
    return [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[5]),
        (None, "alone"),
        (3, "a repeated id"),
    ]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, Fraction(85, 100)), SimilarityConfig(2, 0.9)]
)
def test_similarity_classes_match_brute_force(spark, rows, similarity, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_SIDE", 8)
    actual = similarity_classes(documents(spark, rows), similarity).collect()
    assert sort_rows(actual) == sort_rows(brute_force_classes(rows, similarity))


def test_similar_pairs_returns_each_pair_of_distinct_texts_once(spark, rows):
    rows = list(enumerate(dict.fromkeys(text or "" for _, text in rows)))
    links_df, members_df = similar_pairs(documents(spark, rows))
    doc_id_by_key = {bytes(row.key): row.doc_id for row in members_df.collect()}
    actual = [
        tuple(sorted((doc_id_by_key[bytes(row.src)], doc_id_by_key[bytes(row.dst)])))
        for row in links_df.collect()
    ]
    assert sorted(actual) == brute_force_links(rows, SimilarityConfig())[1]


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    text = random_text(1, 100)
    rows = [
        (5, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (7, random_text(2, 100)),
        (8, None),
        (9, ""),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        [rows[1], *rows[4:]]
    )


def test_empty_table(spark):
    assert similarity_classes(documents(spark, [])).isEmpty()
