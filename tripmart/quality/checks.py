"""Data quality checks on the key columns of the staging models. A check passes if it finds no violations."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame

from tripmart.functions.quoting import identifier, literal
from tripmart.models.views import STAGED_AIRPORTS, STAGED_SEGMENTS
from tripmart.operators.skew import salted_join
from tripmart.storage.statistics import known_statistics


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    name: Literal["not_null", "unique"]


DECLARED_CHECKS = (
    Check(STAGED_SEGMENTS, "UniqueId", "not_null"),
    Check(STAGED_AIRPORTS, "AirportCode", "not_null"),
    Check(STAGED_AIRPORTS, "AirportCode", "unique"),
)


def get_model_checks(
    model: str, checks: Sequence[Check] = DECLARED_CHECKS
) -> list[Check]:
    return [check for check in checks if check.model == model]


def not_null_violations(table: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null. The filter is pushed down to the scan, so other bookings are never parsed."""
    return table.filter(f"{identifier(column)} IS NULL")


def unique_violations(table: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value as ``unique_field``, with its row count as ``n_records``."""
    values = table.selectExpr(f"{identifier(column)} AS unique_field").filter(
        "unique_field IS NOT NULL"
    )
    return (
        values.groupBy("unique_field")
        .count()
        .withColumnRenamed("count", "n_records")
        .filter("n_records > 1")
    )


_VIOLATION_FINDERS = {"not_null": not_null_violations, "unique": unique_violations}


def _check_label_exprs(check: Check) -> list[str]:
    labels = {
        "model": check.model,
        "column_name": check.column,
        "check_name": check.name,
    }
    return [f"{literal(value)} AS {name}" for name, value in labels.items()]


def _union_with_status(failure_counts: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, failure_counts).selectExpr(
        "*", "if(failures = 0, 'pass', 'fail') AS status"
    )


def get_checks_proven_by_stats(
    sources: Mapping[str, DataFrame], checks: Sequence[Check] = DECLARED_CHECKS
) -> list[Check]:
    """Return the not-null checks known to pass because the source table's write-time statistics show no nulls.

    ``sources`` maps each model to the table from which it selects the checked columns unchanged.
    """
    null_counts = {
        model: stats.nulls
        for model, source in sources.items()
        if (stats := known_statistics(source))
    }
    return [
        check
        for check in checks
        if check.name == "not_null"
        and null_counts.get(check.model, {}).get(check.column) == 0
    ]


def run_checks(
    models: Mapping[str, DataFrame],
    checks: Sequence[Check] = DECLARED_CHECKS,
    proven: Collection[Check] = (),
) -> DataFrame:
    """Return each check's violation count and status, computed in one job. Checks in ``proven`` skip the scan."""

    def count_failures(check: Check) -> DataFrame:
        df = models[check.model].limit(0) if check in proven else models[check.model]
        return _VIOLATION_FINDERS[check.name](df, check.column).selectExpr(
            *_check_label_exprs(check), "count(*) AS failures"
        )

    return _union_with_status(map(count_failures, checks))


def run_checks_with_row_counts(
    models: Mapping[str, DataFrame], checks: Sequence[Check] = DECLARED_CHECKS
) -> DataFrame:
    """Like :func:`run_checks`, but also compute each model's ``row_count`` in the same pass, requiring a full scan."""

    def count_failures_and_rows(check: Check) -> DataFrame:
        values = models[check.model].selectExpr(f"{identifier(check.column)} AS value")
        if check.name == "not_null":
            return values.selectExpr(
                *_check_label_exprs(check),
                "count_if(value IS NULL) AS failures",
                "count(*) AS row_count",
            )
        failures_expr = "count_if(value IS NOT NULL AND count > 1) AS failures"
        return (
            values.groupBy("value")
            .count()
            .selectExpr(
                *_check_label_exprs(check),
                failures_expr,
                "nvl(sum(count), 0) AS row_count",
            )
        )

    return _union_with_status(map(count_failures_and_rows, checks))


def report_null_rows(
    models: Mapping[str, DataFrame],
    context_columns: Mapping[str, Sequence[str]],
    checks: Sequence[Check] = DECLARED_CHECKS,
) -> DataFrame:
    """Return the rows that fail a not-null check, with their model's ``context_columns`` to help identify them."""
    violations = (
        not_null_violations(models[check.model], check.column).selectExpr(
            f"{literal(check.model)} AS model",
            f"{literal(check.column)} AS column_name",
            *map(identifier, context_columns[check.model]),
        )
        for check in checks
        if check.name == "not_null"
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        violations,
    )


def report_duplicate_values(
    models: Mapping[str, DataFrame], checks: Sequence[Check] = DECLARED_CHECKS
) -> DataFrame:
    """Return the values that fail a unique check, with their model and row count."""
    duplicates = (
        unique_violations(models[check.model], check.column).selectExpr(
            f"{literal(check.model)} AS model", "*"
        )
        for check in checks
        if check.name == "unique"
    )
    return reduce(DataFrame.union, duplicates)


def _join_duplicate_values(table: DataFrame, column: str, how: str) -> DataFrame:
    duplicates = unique_violations(table, column).selectExpr(
        f"unique_field AS {identifier(column)}"
    )
    return salted_join(table, duplicates, column, how).selectExpr(
        *map(identifier, table.columns)
    )


def get_failing_rows(table: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return the rows of ``table`` that fail ``checks``, once per failed check, with the check's column and name."""
    failing_dfs = []
    for check in checks:
        if check.name == "unique":
            violations = _join_duplicate_values(table, check.column, "left_semi")
        else:
            violations = not_null_violations(table, check.column)
        failing_dfs.append(
            violations.selectExpr(
                "*",
                f"{literal(check.column)} AS failed_column",
                f"{literal(check.name)} AS failed_check",
            )
        )
    return reduce(DataFrame.union, failing_dfs)


def get_passing_rows(table: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return the rows of ``table`` that pass ``checks``. Rows with a duplicated value are all dropped, not deduplicated."""
    for check in checks:
        if check.name == "unique":
            table = _join_duplicate_values(table, check.column, "left_anti")
        else:
            table = table.filter(f"{identifier(check.column)} IS NOT NULL")
    return table
