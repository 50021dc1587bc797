"""Audit how quality filters interact by measuring what each one removes in every possible filter order.

The texts are scanned once. Each document is encoded as a bitmask of the filters it fails, and documents are counted
per group (``part``) and mask. All filter subsets are then enumerated in Gray-code order, toggling one filter at a
time. Each mask tracks how many active filters it fails, and its counts are subtracted from or added to the running
totals when that number leaves or returns to zero. The metrics for every order are derived from these subset totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from tripmart.functions.quoting import identifier, literal
from tripmart.llm.tasks import (
    Columns,
    map_groups,
    text_key,
    sanitize_text,
    join_aggregate,
)
from tripmart.llm.words import WORD_PATTERN
from tripmart.session import materialize

FILTERS = "ABCDE"
# The report has one row per permutation and step: 600 for five filters, 4,320 for six.
MAX_FILTERS = 6

_MEASURES = ("documents", "good", "toxic")


@dataclass(frozen=True)
class FilterThresholds:
    """Thresholds for filters A to D. A document fails filter E if one with a smaller id has the same text."""

    min_words: int = 200
    min_distinct_percent: int = 50
    max_capitals_percent: int = 3
    banned_characters: str = "#$%&*|"


def evaluate_filters(
    docs: DataFrame,
    thresholds: FilterThresholds = FilterThresholds(),
    group_col: str = "lang",
) -> DataFrame:
    """Return ``doc_id``, ``part`` (from ``group_col``) and failure flags A to E for each row of ``docs``.

    A null text or group is treated as ''. An empty text fails A and is checked for E like any other. Texts are never
    truncated, and words are split on ASCII whitespace. Duplicates are detected across all groups. Null ids are
    excluded from id comparisons, and identical rows are all retained without causing each other to fail E. Other
    columns are ignored regardless of their names, and empty input returns no rows.
    """
    normalized_df = docs.select(
        "doc_id",
        coalesce(col(identifier(group_col)).cast("string"), lit("")).alias("part"),
        text_key().alias("key"),
        sanitize_text().alias("text"),
    )
    banned_expr = " OR ".join(
        f"contains(text, {literal(character)})"
        for character in thresholds.banned_characters
    )
    flags_df = normalized_df.selectExpr(
        "*", f"regexp_extract_all(text, r'{WORD_PATTERN}', 0) AS words"
    ).selectExpr(
        "doc_id",
        "part",
        "key",
        f"size(words) < {thresholds.min_words} AS A",
        f"100L * size(array_distinct(words)) < {thresholds.min_distinct_percent}L * size(words) AS B",
        f"100L * regexp_count(text, '[A-Z]') > {thresholds.max_capitals_percent}L * length(text) AS C",
        f"{banned_expr or 'false'} AS D",
    )
    flags_df = materialize(flags_df, "verdicts")
    id_ranges_df = flags_df.groupBy("key").agg(
        expr("min(doc_id) AS first_id"), expr("max(doc_id) AS last_id")
    )
    joined_df = join_aggregate(
        flags_df,
        id_ranges_df.filter("first_id < last_id").drop("last_id"),
        "key",
        "left",
    )
    return joined_df.selectExpr(
        "doc_id", "part", *"ABCD", "coalesce(doc_id > first_id, false) AS E"
    )


def count_by_filter_mask(
    flags_df: DataFrame, labels: DataFrame, filters: Sequence[str] = FILTERS
) -> DataFrame:
    """Return the ``documents``, ``good`` and ``toxic`` counts per ``part`` and ``mask`` of failed filters.

    A null flag counts as a pass. A document has a label if any row of ``labels`` with its id sets that label to 1.
    """
    mask_expr = " + ".join(
        f"if({identifier(name)}, {1 << bit}, 0)" for bit, name in enumerate(filters)
    )
    doc_labels = labels.filter("quality = 1 OR toxic = 1").groupBy("doc_id")
    doc_labels = doc_labels.agg(
        expr("bool_or(quality = 1) AS is_good"), expr("bool_or(toxic = 1) AS is_toxic")
    )
    labeled_df = join_aggregate(
        flags_df.selectExpr("doc_id", "part", f"{mask_expr} AS mask"),
        doc_labels,
        "doc_id",
        "left",
    )
    return labeled_df.groupBy("part", "mask").agg(
        expr("count(*) AS documents"),
        expr("count_if(is_good) AS good"),
        expr("count_if(is_toxic) AS toxic"),
    )


def sum_over_subsets(
    masks: np.ndarray, counts: np.ndarray, n_filters: int
) -> np.ndarray:
    """Sum ``counts`` over the masks that pass each filter subset. The result is indexed by subset bitmask."""
    active_failures = np.zeros(len(masks), np.int64)
    passing_counts = counts.sum(axis=0)
    subset_totals = np.tile(passing_counts, (1 << n_filters, 1))
    subset = 0
    for step in range(1, 1 << n_filters):
        toggled_bit = step & -step
        subset ^= toggled_bit
        fails_filter = (masks & toggled_bit) > 0
        if subset & toggled_bit:
            passing_counts -= counts[fails_filter & (active_failures == 0)].sum(axis=0)
            active_failures += fails_filter
        else:
            active_failures -= fails_filter
            passing_counts += counts[fails_filter & (active_failures == 0)].sum(axis=0)
        subset_totals[subset] = passing_counts
    return subset_totals


def count_passing_by_subset(
    mask_counts_df: DataFrame, n_filters: int = len(FILTERS)
) -> DataFrame:
    """Return passing ``documents``, ``good`` and ``toxic`` counts per ``part``, as arrays indexed by subset bitmask."""

    def aggregate_group(group: pa.Table) -> Columns:
        counts = np.column_stack([group[measure].to_numpy() for measure in _MEASURES])
        totals = sum_over_subsets(group["mask"].to_numpy(), counts, n_filters)
        return {"part": group["part"].combine_chunks()[:1]} | {
            name: [row] for name, row in zip(_MEASURES, totals.T)
        }

    return map_groups(
        mask_counts_df,
        ["part"],
        aggregate_group,
        ", ".join(["part string", *(f"{name} array<long>" for name in _MEASURES)]),
    )


def _permutation_steps_expr(filters: Sequence[str]) -> str:
    """Build a SQL generator expression with one row per filter permutation and step.

    Each row has its filter's ``bit`` and, in ``before``, the bitmask of the filters already applied.
    """
    steps = []
    for order in permutations(range(len(filters))):
        order_name = literal("".join(filters[bit] for bit in order))
        for position, bit in enumerate(order):
            applied_mask = sum(1 << prior_bit for prior_bit in order[:position])
            steps.append(
                f"({order_name}, {position + 1}, {literal(filters[bit])}, {1 << bit}, {applied_mask})"
            )
    return f"inline(array({', '.join(steps)})) AS (filter_order, step, filter, bit, before)"


def audit_filters(
    flags_df: DataFrame, labels: DataFrame, filters: Sequence[str] = FILTERS
) -> DataFrame:
    """Return one row of audit metrics per ``part``, ``filter_order`` and ``step``, including zero counts.

    ``flags_df`` must have ``doc_id``, ``part`` and the boolean columns named in ``filters``. ``labels`` must have
    ``doc_id``, ``quality`` and ``toxic``. The metrics are document counts:

    - ``kept``: remaining after the step.
    - ``removed``: removed by the step.
    - ``redundant``: failing the step's ``filter`` but already removed by an earlier step.
    - ``unique_fails``: failing this filter and no other.
    - ``good_lost``, ``toxic_lost``: removed by the step and carrying that label.
    - ``shapley``: removed by this filter, summed over all orders.

    Empty ``flags_df`` returns no rows. If ``labels`` is empty, ``good_lost`` and ``toxic_lost`` are zero.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"Between 1 and {MAX_FILTERS} filters can be audited in all orders."
        )
    subset_totals_df = materialize(
        count_passing_by_subset(
            count_by_filter_mask(flags_df, labels, filters), len(filters)
        ),
        "states",
    )
    full_mask = (1 << len(filters)) - 1

    def removed_expr(measure: str, subset: str) -> str:
        return f"({measure}[{subset}] - {measure}[({subset}) | bit])"

    report_df = subset_totals_df.selectExpr(
        "*", _permutation_steps_expr(filters)
    ).selectExpr(
        "part",
        "filter_order",
        "step",
        "documents[before | bit] AS kept",
        f"{removed_expr('documents', 'before')} AS removed",
        f"{removed_expr('documents', '0')} - {removed_expr('documents', 'before')} AS redundant",
        f"{removed_expr('documents', f'{full_mask} - bit')} AS unique_fails",
        f"{removed_expr('good', 'before')} AS good_lost",
        f"{removed_expr('toxic', 'before')} AS toxic_lost",
        "filter",
    )
    return report_df.selectExpr(
        "* EXCEPT (filter)",
        "sum(removed) OVER (PARTITION BY part, filter) AS shapley",
        "filter",
    )
