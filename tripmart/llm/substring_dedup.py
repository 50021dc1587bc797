"""Exact substring deduplication using suffix automata built over reference shards.

A *window* is ``min_words`` consecutive words. Streaming every document through every shard's automaton would take
quadratic time, so each text segment is first routed to the only shard that can contain its earliest occurrence.

*Routing.* A window's *anchor* is its minimizer, the smallest hash of its shorter n-grams, so equal windows have equal
anchors. An anchor's *owner* is the earliest document block containing it. Consecutive windows whose anchors recur and
share an owner form a *passage*. The owners' own passages make up reference shards of bounded size.

*Matching.* Tasks build one automaton per shard. The most heavily used automata are broadcast, up to a size budget, and
the rest are co-located with their passages by a shuffle. Matches of the full window length mark the spans to remove.

A window may share an anchor with its owner without occurring there. Such windows go through both steps again with the
whole window as the anchor. Hashes are used only for routing: the automata compare the actual words.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, concat, expr

from tripmart.functions.quoting import identifier
from tripmart.llm.suffix_automaton import MAX_BYTES_PER_SYMBOL, SuffixAutomaton
from tripmart.llm.tasks import (
    Columns,
    list_array,
    map_groups,
    map_partitions,
    map_texts,
    require_column_absent,
    slice_batches,
    text_key,
    unused_column_name,
)
from tripmart.llm.words import (
    SPACE_PATTERN,
    WORD_PATTERN,
    exact_words,
    extract_excerpts,
    concat_ranges,
    window_hashes,
)
from tripmart.operators.skew import LookupTable, apply_with_skew_handling
from tripmart.session import materialize

MIN_WORDS = 20

# Sizes are measured as the upper bound on a text's automaton size, about 75 bytes per word.
BROADCAST_BYTES = 16 * 1024 * 1024
SHARD_BYTES = 4 * 1024 * 1024
STREAMED_BYTES_PER_GROUP = 32 * 1024 * 1024
# Windows per owner block. Documents are split into blocks so that even the longest one fits into shards.
BLOCK_WORDS = 32_768

_SOURCE_KEYS = ["doc", "start"]
_MATCH_SCHEMA = "doc binary, start int, stop int, text string"


def _find_runs(
    mask: np.ndarray, opens: np.ndarray | bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of true values in ``mask``. ``opens`` forces a new run where set."""
    continues = mask & np.append(False, mask[:-1]) & ~np.asarray(opens)
    return np.flatnonzero(mask & ~continues), np.flatnonzero(
        mask & ~np.append(continues[1:], False)
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_anchors(sources: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Return one row per ``anchor`` occurrence, with the range of windows it covers (``first`` to ``last``)."""

    def compute_anchors(batch: pa.RecordBatch) -> Columns:
        words = exact_words(batch["text"])
        positions = concat_ranges(batch["start"].to_numpy(), words.counts)
        hashes = window_hashes(
            np.append(words.hashes(), np.zeros(window, np.uint64)), anchor_words
        )
        anchors = _sliding_minimum(hashes, window - anchor_words + 1)[: len(positions)]
        # A run ends when its anchor slides out of the window, so two equal windows never share a run.
        is_run_start = (anchors != np.roll(anchors, 1)) | np.roll(
            anchors == hashes[: len(positions)], 1
        )
        is_full_window = np.arange(len(positions)) + window <= np.repeat(
            words.bounds[1:], words.counts
        )
        first, last = _find_runs(
            is_full_window, is_run_start | (positions % BLOCK_WORDS == 0)
        )
        counts = np.diff(np.searchsorted(first, words.bounds))
        return {
            "doc": batch["doc"],
            "start": batch["start"],
            "anchor": list_array(anchors[first].view(np.int64), counts),
            "first": list_array(positions[first].astype(np.int32), counts),
            "last": list_array(positions[last].astype(np.int32), counts),
        }

    schema = (
        "doc binary, start int, anchor array<long>, first array<int>, last array<int>"
    )
    anchor_arrays = materialize(map_texts(sources, compute_anchors, schema), "anchors")
    return anchor_arrays.selectExpr(
        *_SOURCE_KEYS, "inline(arrays_zip(anchor, first, last))"
    )


def _with_owners(anchors: DataFrame) -> DataFrame:
    """Return occurrences of recurring anchors, with their ``owner`` id and whether they are in the owner block."""
    block_sql = f"struct(doc, first div {BLOCK_WORDS} AS block)"

    def aggregate_over_window(df: DataFrame) -> DataFrame:
        over_anchor = "OVER (PARTITION BY anchor)"
        return df.selectExpr(
            "*",
            f"min({block_sql}) {over_anchor} AS earliest",
            f"count(*) {over_anchor} AS occurrences",
        )

    def aggregate_hot_keys(hot_rows: DataFrame) -> DataFrame:
        owners = hot_rows.groupBy("anchor").agg(
            expr(f"min({block_sql}) AS earliest"), expr("count(*) AS occurrences")
        )
        return hot_rows.join(broadcast(owners), "anchor")

    recurring = apply_with_skew_handling(
        anchors, "anchor", aggregate_over_window, aggregate_hot_keys
    ).filter("occurrences > 1")
    owner_exprs = "xxhash64(earliest) AS owner", f"earliest = {block_sql} AS is_own"
    return recurring.selectExpr(*_SOURCE_KEYS, "first", "last", *owner_exprs)


def _extract_passages(
    sources: DataFrame, owned_anchors: DataFrame, window: int
) -> DataFrame:
    """Return the text of each run of windows with the same owner, and an upper bound on its automaton's ``size``."""

    def slice_passages(batch: pa.RecordBatch) -> Columns:
        row_indices, fields = (
            pc.list_parent_indices(batch["runs"]).to_numpy(),
            batch["runs"].flatten().flatten(),
        )
        first, last, owner, is_own = (
            field.to_numpy(zero_copy_only=False) for field in fields
        )
        change_masks = [
            values != np.roll(values, 1) for values in (row_indices, owner, is_own)
        ]
        first_run, last_run = _find_runs(
            np.ones(len(row_indices), bool),
            np.any([*change_masks, first != np.roll(last, 1) + 1], axis=0),
        )
        row_indices, start, n_words = (
            row_indices[first_run],
            first[first_run],
            last[last_run] + window - first[first_run],
        )
        return {
            "doc": batch["doc"].take(row_indices),
            "start": start,
            "owner": owner[first_run],
            "is_own": is_own[first_run],
            "n_words": n_words,
            "text": extract_excerpts(
                batch["text"],
                row_indices,
                start - batch["start"].to_numpy()[row_indices],
                n_words,
            ),
        }

    sorted_runs = expr(
        "sort_array(collect_list(struct(first, last, owner, is_own))) AS runs"
    )
    runs = materialize(owned_anchors.groupBy(_SOURCE_KEYS).agg(sorted_runs), "runs")
    join_key_sql = "xxhash64(doc, start) AS name"
    candidate_sources = LookupTable(runs.selectExpr(join_key_sql)).join(
        sources.selectExpr("*", join_key_sql), "name", how="left_semi"
    )
    schema = (
        "doc binary, start int, owner long, is_own boolean, n_words long, text string"
    )
    passages = map_texts(
        candidate_sources.join(runs, _SOURCE_KEYS), slice_passages, schema
    )
    size_sql = f"{MAX_BYTES_PER_SYMBOL} * (n_words + 2) + octet_length(text) AS size"
    return materialize(passages.selectExpr("* EXCEPT (n_words)", size_sql), "passages")


def _build_automaton(reference: pa.Table) -> SuffixAutomaton:
    """Build a suffix automaton from reference passages.

    Each window has only one owner, so sorting by ``start`` is enough to put its earliest occurrence first.
    """
    ordered = reference.sort_by("start")
    words = exact_words(ordered["text"].combine_chunks())
    return SuffixAutomaton.build(
        words, concat_ranges(ordered["start"].to_numpy(), words.counts)
    )


def _match_passages(
    automaton: SuffixAutomaton, passages: pa.Table, window: int
) -> Columns:
    """Return maximal spans of repeated windows (null ``text``) and of windows not in the owner (with ``text``)."""
    docs = passages["doc"].combine_chunks()
    texts = passages["text"].combine_chunks()
    words = exact_words(texts)
    starts = passages["start"].to_numpy()
    row_indices = words.rows
    positions = concat_ranges(starts, words.counts)
    lengths, first_positions = automaton.matching_statistics(words, window)
    repeated = (lengths == window) & (
        ~passages["is_own"].to_numpy()[row_indices] | (first_positions < positions)
    )
    unresolved = (lengths < window) & (positions - starts[row_indices] >= window - 1)
    first, last = _find_runs(
        repeated | unresolved,
        (repeated != np.roll(repeated, 1)) | (row_indices != np.roll(row_indices, 1)),
    )
    row_indices = row_indices[first]
    start = positions[first] - window + 1
    stop = positions[last] + 1
    needs_retry = unresolved[first]
    text = np.full(len(row_indices), None)
    text[needs_retry] = extract_excerpts(
        texts,
        row_indices[needs_retry],
        (start - starts[row_indices])[needs_retry],
        (stop - start)[needs_retry],
    )
    return {"doc": docs.take(row_indices), "start": start, "stop": stop, "text": text}


def _plan_routes(loads: DataFrame, window: int) -> DataFrame:
    """Return the owners that are assigned a broadcast ``shard`` or need multiple ``salts`` in the shuffle.

    Owners are prioritized by streamed bytes per reference byte. The row limit is already implied by the broadcast
    budget, but it bounds the input to the unpartitioned window function.
    """
    order_by = "streamed / reference DESC, owner"
    top_owners = loads.orderBy(expr("streamed / reference").desc(), "owner")
    top_owners = top_owners.limit(BROADCAST_BYTES // (MAX_BYTES_PER_SYMBOL * window))
    cumulative_sizes = top_owners.selectExpr(
        "owner", f"sum(reference) OVER (ORDER BY {order_by}) AS filled"
    )
    broadcast_owners = cumulative_sizes.filter(
        f"filled <= {BROADCAST_BYTES}"
    ).selectExpr("owner", f"(filled - 1) div {SHARD_BYTES} AS shard")
    routes = loads.join(broadcast(broadcast_owners), "owner", "left")
    routes = routes.selectExpr(
        "owner", "shard", f"ceil(streamed / {STREAMED_BYTES_PER_GROUP}) AS salts"
    )
    return materialize(routes.filter("shard IS NOT NULL OR salts > 1"), "routes")


def _match_by_broadcast(passages: DataFrame, window: int) -> DataFrame:
    """Match passages map-side against broadcast automata, which total at most ``BROADCAST_BYTES``."""

    def build_shard_automaton(reference: pa.Table) -> Columns:
        return {
            "shard": reference["shard"].to_numpy()[:1],
            "automaton": [pickle.dumps(_build_automaton(reference))],
        }

    serialized = map_groups(
        passages.filter("is_own"),
        ["shard"],
        build_shard_automaton,
        "shard long, automaton binary",
    ).collect()
    automata = passages.sparkSession.sparkContext.broadcast(
        {shard: pickle.loads(data) for shard, data in serialized}
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in map(pa.table, slice_batches(batches)):
            for shard in pc.unique(batch["shard"]).to_pylist():
                yield _match_passages(
                    automata.value[shard],
                    batch.filter(pc.equal(batch["shard"], shard)),
                    window,
                )

    try:
        return materialize(
            map_partitions(passages, match_partition, _MATCH_SCHEMA), "findings"
        )
    finally:
        automata.destroy()


def _match_by_shuffle(passages: DataFrame, loads: DataFrame, window: int) -> DataFrame:
    """Match passages in salted groups of bounded size, replicating an owner's reference to each group that needs it."""

    def match_group(group: pa.Table) -> Columns:
        return _match_passages(
            _build_automaton(group.filter(group["is_own"])),
            group.filter(group["is_streamed"]),
            window,
        )

    group_share_sql = f"streamed / {STREAMED_BYTES_PER_GROUP}"
    (total_load,) = loads.selectExpr(
        f"sum({group_share_sql} + ceil({group_share_sql}) * reference / {SHARD_BYTES})"
    ).first()
    num_groups = 1 + int(total_load or 0)
    salted = passages.fillna({"salts": 1})
    primary_group_sql = (
        f"pmod(xxhash64(owner, pmod(xxhash64(doc, start), salts)), {num_groups})"
    )
    replica_groups_sql = f"array_distinct(transform(sequence(0L, salts - 1), salt -> pmod(xxhash64(owner, salt), {num_groups})))"
    exploded = salted.selectExpr(
        "*",
        f"explode(if(is_own, {replica_groups_sql}, array({primary_group_sql}))) AS group",
    )
    exploded = exploded.selectExpr(
        "group",
        *_SOURCE_KEYS,
        "is_own",
        f"group = {primary_group_sql} AS is_streamed",
        "text",
    )
    return materialize(
        map_groups(exploded, ["group"], match_group, _MATCH_SCHEMA), "findings"
    )


def _find_matches(sources: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Route and match all windows in ``sources``, whose texts begin at word offset ``start`` of document ``doc``."""
    passages = _extract_passages(
        sources, _with_owners(_extract_anchors(sources, window, anchor_words)), window
    )
    size_aggs = expr("sum(if(is_own, size, 0)) AS reference"), expr(
        "sum(size) AS streamed"
    )
    loads = materialize(passages.groupBy("owner").agg(*size_aggs), "loads")
    routed = LookupTable(_plan_routes(loads, window)).join(
        passages, "owner", ["shard", "salts"]
    )
    broadcast_passages = routed.filter("shard IS NOT NULL")
    shuffle_passages = routed.filter("shard IS NULL")
    return _match_by_broadcast(broadcast_passages, window).union(
        _match_by_shuffle(shuffle_passages, loads, window)
    )


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return each ``doc`` that has repeated words, with their sorted ``spans`` as ``[start, stop)`` word offsets.

    All occurrences of a window are resolved in the same pass, and an owner's windows always resolve, so the loop
    terminates. It takes at most two passes unless there is a hash collision.
    """
    passes = [
        _find_matches(
            texts.selectExpr("doc", "0 AS start", "text"),
            window,
            max(2 * window // 5, 1),
        )
    ]
    while not (
        unresolved := passes[-1].filter("text IS NOT NULL").drop("stop")
    ).isEmpty():
        passes.append(_find_matches(unresolved, window, window))
    matches = reduce(DataFrame.union, passes).filter("text IS NULL")
    spans_by_doc = matches.groupBy("doc").agg(
        expr("sort_array(collect_list(struct(start, stop))) AS found")
    )
    # Spans are never nested, so merging only needs to compare each span with its neighbours.
    starts_sql = "zip_with(found.start, array_prepend(found.stop, -1), (own, last) -> if(own > last, own, NULL))"
    stops_sql = "zip_with(found.stop, slice(found.start, 2, size(found)), (own, next) -> if(own >= next, NULL, own))"
    merged_sql = f"zip_with(array_compact({starts_sql}), array_compact({stops_sql}), (start, stop) -> struct(start, stop))"
    return materialize(
        spans_by_doc.selectExpr("doc", f"{merged_sql} AS spans"), "spans"
    )


def _build_document_keys(docs: DataFrame) -> tuple[Column, DataFrame]:
    """Return an order-preserving binary document key and the deduplicated documents (``doc``, ``text``)."""
    doc_key = expr(
        "coalesce(unhex(lpad(hex(bigint(doc_id) ^ shiftleft(1L, 63)), 18, '0')), X'01')"
    )
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return doc_key, docs.select(doc_key.alias("doc"), "text")
    doc_key = concat(doc_key, text_key())
    return doc_key, materialize(
        docs.select(doc_key.alias("doc"), "text").dropDuplicates(["doc"]), "documents"
    )


def _remove_spans_sql(spans: str) -> str:
    """Build a SQL expression that removes the words in ``spans``, and their trailing whitespace, from ``text``."""
    text = "make_valid_utf8(text)"
    gap_bounds = (
        f"array_prepend({spans}.stop, 0), array_append({spans}.start, size(words))"
    )
    remaining_words = f"flatten(zip_with({gap_bounds}, (start, stop) -> slice(words, start + 1, stop - start)))"
    words = f"regexp_extract_all({text}, r'{WORD_PATTERN}{SPACE_PATTERN}', 0)"
    leading_whitespace = rf"regexp_extract({text}, r'\A{SPACE_PATTERN}', 0)"
    return f"concat({leading_whitespace}, transform(array({words}), words -> array_join({remaining_words}, ''))[0])"


def remove_repeated_substrings(
    docs: DataFrame, min_words: int = MIN_WORDS, spans: str | None = None
) -> DataFrame:
    """Remove from ``text`` every word that is part of a ``min_words``-word sequence with an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller ``doc_id`` or starts earlier in the same document.
    Repeats are detected on the original input. Words are split on ASCII whitespace and compared exactly. If given,
    ``spans`` names a new column for the removed ranges, as ``[start, stop)`` word offsets; it is an error if that
    column already exists.

    All rows and other columns are preserved, whatever the column names, and empty input returns no rows. Null, empty
    and short texts are unchanged, and long texts are not truncated. Null ids sort last. Different texts with the same
    id are ordered by MD5 digest. Rows with the same id and text count as one document and get the same result. In
    texts that have words removed, invalid UTF-8 bytes are replaced with U+FFFD.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive.")
    require_column_absent(docs, spans)
    doc_key, texts = _build_document_keys(docs)
    key_col = unused_column_name(docs, "doc")
    matches_col = unused_column_name(docs, "found")
    docs_with_spans = LookupTable(_find_repeated_spans(texts, min_words)).join(
        docs.withColumn(key_col, doc_key), key_col, [matches_col]
    )
    cleaned = docs_with_spans.withColumn(
        "text",
        expr(f"if({matches_col} IS NULL, text, {_remove_spans_sql(matches_col)})"),
    )
    span_exprs = (
        [f"coalesce({matches_col}, array()) AS {identifier(spans)}"] if spans else []
    )
    return cleaned.selectExpr(f"* EXCEPT ({key_col}, {matches_col})", *span_exprs)
