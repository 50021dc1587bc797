"""Substring de-duplication against a plain set of all windows. All texts are made up for the tests."""

import hashlib
import pickle
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import documents, sort_rows, random_text
from tripmart.llm import substring_dedup, suffix_automaton
from tripmart.llm.substring_dedup import remove_repeated_substrings
from tripmart.llm.suffix_automaton import MAX_BYTES_PER_SYMBOL, SuffixAutomaton
from tripmart.llm.words import exact_words
from tripmart.operators import skew

SMALL_VOCAB_DOCS = st.lists(
    st.lists(st.sampled_from("abc"), max_size=30), min_size=1, max_size=4
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_dedup(rows, window):
    """Return ``(doc_id, retained words, indices of removed words)`` for each row."""

    def sort_key(row):
        return row[0] is None, row[0], hashlib.md5(row[1].encode()).digest()

    seen, result_by_doc = set(), {}
    for doc_id, text in sorted(
        {(doc_id, text or "") for doc_id, text in rows}, key=sort_key
    ):
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        result_by_doc[doc_id, text] = [
            word for idx, word in enumerate(words) if idx not in removed_indices
        ], sorted(removed_indices)
    return sort_rows(
        (doc_id, *result_by_doc[doc_id, text or ""]) for doc_id, text in rows
    )


def run_automaton_dedup(spark, rows, window):
    results = remove_repeated_substrings(
        documents(spark, rows), window, spans="spans"
    ).collect()
    assert all(
        span.stop < next_span.start
        for row in results
        for span, next_span in zip(row.spans, row.spans[1:])
    )
    return sort_rows(
        (
            row.doc_id,
            split_words(row.text),
            [idx for span in row.spans for idx in range(*span)],
        )
        for row in results
    )


def generate_overlapping_docs(seed, num_docs):
    """Yield documents built from edited slices of a few shared passages, plus some from a two-word vocabulary."""
    rng = random.Random(seed)
    passages = [random_text(i, 70).split() for i in range(6)]
    for doc_id in rng.sample(range(-num_docs, num_docs), num_docs):
        words = []
        for passage in rng.choices(passages, k=rng.randint(0, 4)):
            words += passage[rng.randint(0, 30) : rng.randint(35, 70)]
            words += rng.choices("xy", k=rng.randint(0, 3))
        yield doc_id, " ".join(words if doc_id % 5 else rng.choices("xy", [9, 1], k=80))


@settings(deadline=None, max_examples=200)
@given(SMALL_VOCAB_DOCS, SMALL_VOCAB_DOCS, st.integers(1, 8))
def test_matching_statistics_match_brute_force(passages, texts, max_length):
    reference_words, query_words = (
        exact_words(pa.array([" ".join(words) for words in docs]))
        for docs in (passages, texts)
    )
    first_end_by_ngram, position = {}, 0
    for words in passages:
        for stop in range(1, len(words) + 1):
            for start in range(stop):
                first_end_by_ngram.setdefault(tuple(words[start:stop]), position)
            position += 1
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_automaton, "_LANE_WORDS", 7)
        matches = zip(
            *SuffixAutomaton.build(
                reference_words, np.arange(position)
            ).matching_statistics(query_words, max_length)
        )
    for words in texts:
        for stop, (length, first_end) in zip(range(1, len(words) + 1), matches):
            suffixes = (
                tuple(words[start:stop])
                for start in range(max(stop - max_length, 0), stop)
            )
            longest_match = next(
                (suffix for suffix in suffixes if suffix in first_end_by_ngram), ()
            )
            assert length == len(longest_match) and (
                not longest_match or first_end == first_end_by_ngram[longest_match]
            )


@pytest.mark.parametrize(
    "text",
    [random_text(1, 3000), "a " + "b " * 3000 + "c", random_text(2, 3000, letters="a")],
)
def test_serialized_automaton_stays_within_size_bound(text):
    words = exact_words(pa.array([text]))
    automaton = SuffixAutomaton.build(words, np.arange(len(words.codes)))
    assert len(pickle.dumps(automaton)) <= MAX_BYTES_PER_SYMBOL * (
        len(words.codes) + 2
    ) + len(text)


@pytest.mark.parametrize(
    ("window", "budget"), [(20, 2**24), (20, 20_000), (7, 0), (1, 1000)]
)
def test_all_execution_paths_match_brute_force(spark, monkeypatch, window, budget):
    monkeypatch.setattr(substring_dedup, "BROADCAST_BYTES", budget)
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 8000)
    monkeypatch.setattr(substring_dedup, "STREAMED_BYTES_PER_GROUP", 30_000)
    monkeypatch.setattr(substring_dedup, "BLOCK_WORDS", 50)
    rows = list(generate_overlapping_docs(window, 150))
    assert run_automaton_dedup(spark, rows, window) == brute_force_dedup(rows, window)


def test_hot_keys_and_hash_collisions_do_not_affect_results(spark, monkeypatch):
    original_window_hashes = substring_dedup.window_hashes
    monkeypatch.setattr(
        substring_dedup,
        "window_hashes",
        lambda values, width: original_window_hashes(values, width) >> 48,
    )
    monkeypatch.setattr(skew, "HOT_KEY_MIN_ROWS", 100)
    rows = [(doc_id, f"{random_text(doc_id, 2)} a b c d e f") for doc_id in range(1500)]
    assert run_automaton_dedup(spark, rows, 5) == brute_force_dedup(rows, 5)


def test_windows_are_matched_against_original_text(spark):
    # Removing "a b c" from doc 2 leaves "x y z", which doc 3 keeps. Doc 4 loses "c y z", which was in the original doc 2.
    rows = [(1, "a b c"), (2, "x a b c y z"), (3, "x y z"), (4, "c y z")]
    assert [
        retained_words for _, retained_words, _ in run_automaton_dedup(spark, rows, 3)
    ] == [list("abc"), list("xyz"), list("xyz"), []]


def test_edge_case_rows_match_brute_force(spark):
    passage = random_text(1, 25)
    long_text = random_text(2, 40_000)
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \t\n"),
            (4, "short"),
            (4, "short"),
            (4, None),
            (4, ""),
        ],
        *[
            (5, passage),
            (5, passage),
            (5, f"{passage} more"),
            (None, passage),
            (None, f"before {passage}"),
        ],
        *[
            (6, passage.upper()),
            (7, passage.replace(" ", "\xa0")),
            (8, "la " * 45),
            (9, f"{long_text} {long_text}"),
        ],
        *[
            (2**63 - 1, long_text[:500]),
            (-(2**63), random_text(3, 19)),
            (10, random_text(3, 19)),
            (11, "é\0ü " * 22),
        ],
    ]
    assert run_automaton_dedup(spark, rows, 20) == brute_force_dedup(rows, 20)


def test_preserves_remaining_text_and_other_columns(spark):
    docs_df = documents(
        spark, [(1, "a b c"), (2, " x\ta  b\nc y\r\na b c"), (3, None), (4, "a b c ")]
    )
    docs_df = docs_df.selectExpr(
        "*",
        *(f"'extra' AS {name}" for name in ("doc", "found", "words", "start", "spans")),
    )
    deduped_df = remove_repeated_substrings(docs_df, 3)
    assert deduped_df.columns == docs_df.columns
    rows = deduped_df.collect()
    assert {row.doc_id: row.text for row in rows} == {
        1: "a b c",
        2: " x\ty\r\n",
        3: None,
        4: "",
    }
    assert {value for row in rows for value in row[2:]} == {"extra"}
    with pytest.raises(ValueError, match="already"):
        remove_repeated_substrings(docs_df, spans="Spans")


def test_empty_table(spark):
    assert run_automaton_dedup(spark, [], 20) == []
