"""Measure vocabulary divergence between the sources of a language and find each source's most distinctive terms.

A *group* is a (language, source) pair. A term's share ``p`` in the group depends only on its count in the group, and
its share ``q`` in the language only on its count in the language. All terms with the same two counts therefore form one
*cell* with a single distance ``(p - q)² / (p + q)``. Cells with equal distance are merged and ranked by the number of
preceding terms, and only the top cells are expanded back into terms. Terms absent from a group are counted but never
materialized.

Shares are fixed-point integers and all arithmetic is exact, so results do not depend on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.llm.tasks import Columns, map_groups, map_texts, join_aggregate
from tripmart.llm.words import split_letter_runs
from tripmart.operators.skew import LookupTable
from tripmart.session import materialize

FIXED_POINT_SCALE = 1_000_000_000

_GROUP_KEYS = ["lang", "source"]
_CELL_KEYS = [*_GROUP_KEYS, "count", "lang_count"]
# Each tile compares two bands of about _BAND_SOURCES sources over about _TILE_TERMS terms.
_BAND_SOURCES = 64
_TILE_TERMS = 4096


@dataclass(frozen=True)
class TermModel:
    """Vocabulary and smoothing settings.

    A language's vocabulary contains the terms that occur in at least ``min_documents`` of its documents. ``prior`` is
    the pseudocount added to each term count.
    """

    min_documents: int = 10
    prior: int = 2

    def __post_init__(self) -> None:
        if self.min_documents < 1 or self.prior < 1:
            raise ValueError("min_documents and prior must be positive.")

    def share(self, count: str, total: str) -> str:
        """Return SQL for a count's smoothed share, in parts per billion plus one. The decimal cast avoids overflow."""
        smoothed_total = f"greatest({total} + {self.prior} * vocabulary, 1)"
        return f"(1 + CAST({count} + {self.prior} AS decimal(20)) * {FIXED_POINT_SCALE} div {smoothed_total})"


def _distance_expr(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def term_counts(docs: DataFrame) -> DataFrame:
    """Compute term frequency (``count``) and document frequency (``documents``) per ``lang``, ``source`` and ``term``.

    Each group also gets a placeholder row with a null term. A term is a run of ASCII letters and non-ASCII characters.
    Counts from several corpora can be summed and then passed to :func:`audit_counts`.
    """

    def count_terms(batch: pa.RecordBatch) -> Columns:
        terms = split_letter_runs(batch["text"])
        vocab_size = len(terms.vocabulary)
        doc_terms, term_freqs = np.unique(
            terms.rows * vocab_size + terms.codes, return_counts=True
        )
        langs, sources = (
            batch[name].dictionary_encode().indices.to_numpy().astype(np.int64)
            for name in _GROUP_KEYS
        )
        _, first_rows, group_ids = np.unique(
            langs * len(batch) + sources, return_index=True, return_inverse=True
        )
        group_terms, group_term_idx = np.unique(
            group_ids[doc_terms // vocab_size] * vocab_size + doc_terms % vocab_size,
            return_inverse=True,
        )
        return {
            **{
                name: batch[name].take(first_rows[group_terms // vocab_size])
                for name in _GROUP_KEYS
            },
            "term": terms.vocabulary.take(group_terms % vocab_size),
            "count": np.bincount(group_term_idx, term_freqs).astype(np.int64),
            "documents": np.bincount(group_term_idx),
        }

    normalized = docs.selectExpr(
        *(f"coalesce(string({name}), '') AS {name}" for name in _GROUP_KEYS), "text"
    )
    partial_counts = map_texts(
        normalized,
        count_terms,
        "lang string, source string, term string, count long, documents long",
    )
    return (
        partial_counts.union(normalized.selectExpr(*_GROUP_KEYS, "NULL", "0L", "0L"))
        .groupBy(*_GROUP_KEYS, "term")
        .agg(expr("sum(count) AS count"), expr("sum(documents) AS documents"))
    )


def _compute_group_stats(
    counts: DataFrame, vocabulary: DataFrame, cells: DataFrame, model: TermModel
) -> DataFrame:
    """Compute each group's in-vocabulary ``total``, its language's totals, and ``p0``, the share of an absent term."""
    lang_stats = vocabulary.groupBy("lang").agg(
        expr("count(*) AS vocabulary"), expr("sum(lang_count) AS lang_total")
    )
    totals = cells.groupBy(_GROUP_KEYS).agg(expr("sum(count * multiplicity) AS total"))
    groups = counts.select(_GROUP_KEYS).distinct().join(totals, _GROUP_KEYS, "left")
    groups = join_aggregate(groups, lang_stats, "lang", "left").fillna(0)
    return materialize(
        groups.selectExpr("*", f"{model.share('0', 'total')} AS p0"), "groups"
    )


def _with_shares(rows: DataFrame, groups: DataFrame, model: TermModel) -> DataFrame:
    """Add ``p``, ``q`` and ``p0`` to ``rows``, which must contain the cell key columns."""
    stat_cols = ["total", "lang_total", "vocabulary", "p0"]
    join_key_expr = "struct(lang, source) AS group"
    return (
        LookupTable(groups.selectExpr(join_key_expr, *stat_cols))
        .join(rows.selectExpr("*", join_key_expr), "group", stat_cols, "inner")
        .selectExpr(
            *rows.columns,
            f"{model.share('count', 'total')} AS p",
            f"{model.share('lang_count', 'lang_total')} AS q",
            "p0",
        )
    )


def _top_terms(kept: DataFrame, cells: DataFrame, top: int) -> DataFrame:
    """Return each group's ``top`` terms. Both rank filters cap a task's output at ``top`` rows per window partition."""
    scored = cells.filter("p > q").selectExpr(
        *_CELL_KEYS, "multiplicity", f"{_distance_expr('p', 'q')} AS value"
    )
    merged = scored.groupBy(*_GROUP_KEYS, "value").agg(
        expr("sum(multiplicity) AS terms")
    )
    window = "OVER (PARTITION BY lang, source ORDER BY value DESC)"
    candidates = merged.selectExpr("*", f"row_number() {window} AS place").filter(
        f"place <= {top}"
    )
    top_values = candidates.selectExpr(
        *_GROUP_KEYS, "value", f"sum(terms) {window} - terms AS before"
    ).filter(f"before < {top}")
    expanded = join_aggregate(
        kept, scored.join(top_values, [*_GROUP_KEYS, "value"]), _CELL_KEYS
    )
    ranked = expanded.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY lang, source, value ORDER BY term) AS place",
    )
    return ranked.filter(f"place <= {top} AND before + place <= {top}").selectExpr(
        *_GROUP_KEYS,
        "'term' AS part",
        "term AS item",
        "value",
        "int(before + place) AS rank",
    )


def _tile_corrections(tile: pa.Table) -> Columns:
    """Compute the distance correction for the terms shared by each pair of sources in a tile."""

    def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    sources, terms = (
        tile[name].combine_chunks().dictionary_encode() for name in ("source", "term")
    )
    source_ids = sources.indices.to_numpy()
    source_names = sources.dictionary
    first_rows = np.unique(source_ids, return_index=True)[1]
    absent_shares, bands = (
        tile[name].to_numpy()[first_rows] for name in ("p0", "band")
    )
    shares = np.repeat(absent_shares[:, None], len(terms.dictionary), axis=1)
    shares[source_ids, terms.indices.to_numpy()] = tile["p"].to_numpy()
    order = np.arange(len(source_names)) if tile["low"][0] == tile["high"][0] else bands
    corrections = np.zeros((len(source_names), len(source_names)), np.int64)
    for source_idx, p0 in enumerate(absent_shares):
        other_mask = order > order[source_idx]
        term_mask = shares[source_idx] != p0
        p, q, q0 = (
            shares[source_idx, term_mask],
            shares[np.ix_(other_mask, term_mask)],
            absent_shares[other_mask, None],
        )
        corrections[source_idx, other_mask] = (
            distance(p, q) - distance(p, q0) - distance(p0, q) + distance(p0, q0)
        ).sum(axis=1)
    source_idx, other_idx = np.nonzero(corrections)
    pairs = {
        "source": source_names.take(source_idx),
        "other": source_names.take(other_idx),
        "value": corrections[source_idx, other_idx],
    }
    return {"lang": pa.repeat(tile["lang"][0], len(source_idx)), **pairs}


def _shared_term_corrections(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Apply :func:`_tile_corrections` to every tile.

    A term that occurs in every source is distributed across tiles instead of being expanded into source pairs.
    """
    bucket_count_exprs = (
        f"ceil(count(*) / {_BAND_SOURCES})",
        f"ceil(max(vocabulary) / {_TILE_TERMS})",
    )
    joined = LookupTable(
        groups.groupBy("lang").agg(*map(expr, bucket_count_exprs))
    ).join(kept, "lang", ["bands", "slices"], "inner")
    bucket_exprs = (
        "pmod(xxhash64(source), bands) AS band",
        "pmod(xxhash64(term), slices) AS slice",
    )
    replicated = joined.selectExpr(
        *_GROUP_KEYS,
        "term",
        "p",
        "p0",
        *bucket_exprs,
        "explode(sequence(0L, bands - 1)) AS facing",
    )
    tiled = replicated.selectExpr(
        "* EXCEPT (facing)",
        "least(band, facing) AS low",
        "greatest(band, facing) AS high",
    )
    schema = "lang string, source string, other string, value long"
    return map_groups(
        tiled, ["lang", "low", "high", "slice"], _tile_corrections, schema
    )


def _pairwise_source_distances(
    kept: DataFrame, cells: DataFrame, groups: DataFrame
) -> DataFrame:
    """Compute the distance between each pair of sources in a language, summed over its vocabulary.

    The baseline assumes that neither source contains any term. It is corrected first for each source's own terms,
    grouped by count and assumed absent from the other source, and then for shared terms. Only the last step processes
    individual terms.
    """
    source_lookup = LookupTable(groups.select("lang", "source", "p0"))
    pair_key_exprs = "least(source, other) AS one", "greatest(source, other) AS two"

    def pair_with_sources(
        rows: DataFrame, condition: str, value_expr: str
    ) -> DataFrame:
        joined = source_lookup.join(rows, "lang", ["other", "q0"], "inner").filter(
            condition
        )
        return joined.selectExpr("lang", *pair_key_exprs, f"{value_expr} AS value")

    baseline_expr = _distance_expr("p0", "q0")
    one_sided_expr = _distance_expr("p", "q0")
    terms_by_share = cells.groupBy(*_GROUP_KEYS, "p", "p0").agg(
        expr("sum(multiplicity) AS terms")
    )
    distances = (
        pair_with_sources(groups, "source < other", f"vocabulary * {baseline_expr}")
        .union(
            pair_with_sources(
                terms_by_share,
                "source != other",
                f"terms * ({one_sided_expr} - {baseline_expr})",
            )
        )
        .union(
            _shared_term_corrections(kept, groups).selectExpr(
                "lang", *pair_key_exprs, "value"
            )
        )
        .groupBy("lang", "one", "two")
        .agg(expr("sum(value) AS value"))
    )
    return distances.selectExpr(
        "lang", "stack(2, one, two, two, one) AS (source, item)", "value"
    ).selectExpr(
        *_GROUP_KEYS,
        "'pair' AS part",
        "item",
        "value",
        "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank",
    )


def audit_counts(
    counts: DataFrame, model: TermModel = TermModel(), top: int = 10
) -> DataFrame:
    """Compute the :func:`audit_sources` report from the output of :func:`term_counts`.

    ``counts`` is read several times, so it should be materialized first.
    """
    terms = counts.filter("term IS NOT NULL").groupBy("lang", "term")
    terms = terms.agg(
        expr("sum(count) AS lang_count"), expr("sum(documents) AS documents")
    )
    vocabulary = materialize(
        terms.filter(f"documents >= {model.min_documents}").drop("documents"),
        "vocabulary",
    )
    vocab_counts = materialize(
        counts.join(vocabulary, ["lang", "term"]).select(*_CELL_KEYS, "term"),
        "kept-terms",
    )
    cells = materialize(
        vocab_counts.groupBy(_CELL_KEYS).agg(expr("count(*) AS multiplicity")), "cells"
    )
    groups = _compute_group_stats(counts, vocabulary, cells, model)
    cells = _with_shares(cells, groups, model)
    return _pairwise_source_distances(
        _with_shares(vocab_counts, groups, model), cells, groups
    ).union(_top_terms(vocab_counts, cells, top))


def audit_sources(
    docs: DataFrame, model: TermModel = TermModel(), top: int = 10
) -> DataFrame:
    """Compare term distributions across the groups of ``docs`` (``text``, ``lang``, ``source``).

    Returns ``part``, ``item``, ``value`` and ``rank`` for each group. Rows with part 'pair' list every other source in
    the group's language, with the distance summed over the vocabulary; their number is quadratic in the number of
    sources. Rows with part 'term' list the ``top`` terms that are overrepresented in the group relative to its
    language. Rows are ranked by descending value, with ties broken by the item's UTF-8 bytes.

    A null text, language or source is treated as '', and only A to Z are lowercased. Texts are not truncated and rows
    are not deduplicated. A group with no terms still gets its pair rows, with distance 0 if the language's vocabulary
    is empty. Extra columns are ignored regardless of name, and empty input returns no rows.
    """
    return audit_counts(materialize(term_counts(docs), "term-counts"), model, top)
