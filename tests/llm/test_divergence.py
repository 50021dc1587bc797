"""The source audit against dense sums in plain Python. All texts are made up for the tests."""

import random
import re
import string
from collections import Counter, defaultdict

from tests.llm.texts import sort_rows
from tests.support import table
from tripmart.llm import divergence
from tripmart.llm.divergence import TermModel, audit_counts, audit_sources

TERM_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def build_reference_report(counts, vocab, top):
    """Build the expected report from term counts per ``(lang, source)`` and the vocabulary per language."""

    def smooth_probs(counter, lang):
        total = sum(counter[term] + 2 for term in vocab[lang])
        return {term: 1 + 10**9 * (counter[term] + 2) // total for term in vocab[lang]}

    def distances(p, q):
        return {term: (p[term] - q[term]) ** 2 // (p[term] + q[term]) for term in p}

    rows = []
    for (lang, source), counter in counts.items():
        by_source = {
            name: other
            for (other_lang, name), other in counts.items()
            if other_lang == lang
        }
        p, q = smooth_probs(counter, lang), smooth_probs(
            sum(by_source.values(), Counter()), lang
        )
        pairs = {
            name: sum(distances(p, smooth_probs(by_source[name], lang)).values())
            for name in by_source
            if name != source
        }
        terms = {
            term: value
            for term, value in distances(p, q).items()
            if counter[term] and p[term] > q[term]
        }
        for part, scores, limit in (("pair", pairs, None), ("term", terms, top)):
            ranked = sorted(
                scores.items(), key=lambda item: (-item[1], item[0].encode())
            )[:limit]
            rows += [
                (lang, source, part, *item, rank)
                for rank, item in enumerate(ranked, start=1)
            ]
    return sort_rows(rows)


def brute_force_audit(rows, min_documents, top):
    counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(TERM_PATTERN, (text or "").translate(ASCII_LOWERCASE_MAP))
        counts[lang or "", source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    vocab = {
        lang: [term for term, n in counter.items() if n >= min_documents]
        for lang, counter in doc_freqs.items()
    }
    return build_reference_report(counts, vocab, top)


def run_audit(spark, rows, min_documents=10, top=10):
    docs = table(spark, rows, "text string, lang string, source string").repartition(3)
    docs = docs.selectExpr(
        "*",
        *(
            f"'extra' AS {name}"
            for name in ("term", "terms", "count", "part", "rank", "p")
        ),
    )
    return sort_rows(audit_sources(docs, TermModel(min_documents), top).collect())


def test_skewed_sources_match_brute_force(spark):
    rng = random.Random(0)
    vocabulary = ["".join(rng.choices("abcDÉé", k=3)) for _ in range(300)]
    rows = []
    for source in rng.choices(range(6), [10, 5, 2, 1, 1, 0.1], k=600):
        weights = [1 / (1 + (i + 7 * source) % 300) for i in range(300)]
        words = rng.choices(vocabulary, weights, k=rng.randint(0, 40))
        rows.append(
            (
                rng.choice(" ,7_\n").join(words),
                rng.choice(["aa", "bb"]),
                f"site{source}",
            )
        )
    assert run_audit(spark, rows) == brute_force_audit(rows, 10, 10)


def test_counts_each_term_once_per_source_pair_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(divergence, "_BAND_SOURCES", 4)
    monkeypatch.setattr(divergence, "_TILE_TERMS", 6)
    rng = random.Random(1)
    texts = (
        " ".join(["the"] * rng.randint(1, 9) + rng.choices(string.ascii_lowercase, k=8))
        for _ in range(90)
    )
    rows = [
        (text, "aa" if i % 9 else "bb", f"site{i % 31}") for i, text in enumerate(texts)
    ]
    assert run_audit(spark, rows, min_documents=2) == brute_force_audit(rows, 2, 10)


def test_breaks_ties_by_utf8_byte_order_including_at_top_k_cutoff(spark):
    # The last two values would sort in the opposite order in UTF-16.
    tied = ["b", "c", "Ä", "～", "\U0001f600"]
    rows = [
        (" ".join(["zz", "zz", *reversed(tied)]), "aa", "one"),
        *(("other " * 50, "aa", name) for name in tied),
    ]
    report = run_audit(spark, rows, min_documents=1, top=5)
    assert report == brute_force_audit(rows, 1, 5)
    source_rows = sorted(
        (part, rank, item)
        for _, source, part, item, _, rank in report
        if source == "one"
    )
    assert [item for *_, item in source_rows] == [*tied, "zz", *tied[:4]]


def test_edge_case_rows(spark):
    rows = [
        (None, None, None),
        ("", "", "x"),
        ("12 34", None, "y"),
        ("alone", "bb", "x"),
        ("a b", "cc", None),
    ]
    rows += [("a A b", "cc", "x")] * 2 + [
        ("long " * 200_000 + "b", "cc", ""),
        (None, "cc", "silent"),
    ]
    assert run_audit(spark, rows, min_documents=2) == brute_force_audit(rows, 2, 10)
    assert run_audit(spark, []) == []


def test_large_counts_do_not_overflow_or_lose_precision(spark):
    counts = {
        ("aa", "x"): Counter(the=7 * 10**14 + 1, rare=3),
        ("aa", "y"): Counter(the=10**11, some=10**13 + 7),
    }
    rows = [
        (*group, term, count, 10)
        for group, counter in counts.items()
        for term, count in counter.items()
    ]
    report = audit_counts(
        table(
            spark,
            rows,
            "lang string, source string, term string, count long, documents long",
        )
    )
    assert sort_rows(report.collect()) == build_reference_report(
        counts, {"aa": ["the", "rare", "some"]}, 10
    )
