"""Define and run column-level data quality tests. Nulls fail ``not_null`` and pass every other rule."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.columns import any_of, all_not_null
from erario.session import run_concurrently, create_small_dataframe

FAIL = "fail"
WARN = "warn"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RowRule:
    """A row-level test. ``holds`` is the predicate that the column's value must satisfy.

    ``severity`` is the test's status if any row fails; ``WARN`` reports failing rows but is non-blocking.
    """

    column: str
    name: str
    holds: Callable[[Column], Column]
    severity: str = FAIL

    def fails(self) -> Column:
        return self.holds(F.col(self.column)).eqNullSafe(False)


@dataclass(frozen=True)
class RelationshipRule:
    """A referential integrity test: every value of ``column`` must exist in the parent table's ``parent_column``."""

    column: str
    parent: str
    parent_column: str
    name: str = "relationship"
    severity: str = FAIL


Rule = RowRule | RelationshipRule


def not_null(*columns: str) -> list[RowRule]:
    return [RowRule(column, "not_null", F.isnotnull) for column in columns]


def minimum(
    min_value: int, *columns: str, name: str = "minimum", severity: str = FAIL
) -> list[RowRule]:
    return [
        RowRule(column, name, lambda value: value >= min_value, severity)
        for column in columns
    ]


def accepted_values(column: str, values: Sequence[str]) -> RowRule:
    return RowRule(column, "accepted_values", lambda value: value.isin(*values))


class RuleResult(NamedTuple):
    model: str
    column_name: str
    rule: str
    rows_checked: int
    failing_rows: int
    status: str


class QualityError(RuntimeError):
    """Raised when at least one data quality test fails."""


@dataclass(frozen=True)
class QualityReport:
    """The results of all tests in a run. A failing test never stops the others."""

    outcomes: Sequence[RuleResult]

    @property
    def failures(self) -> list[RuleResult]:
        return [result for result in self.outcomes if result.status == FAIL]

    @property
    def passed(self) -> bool:
        return not self.failures

    def signal_failure(self, *, strict: bool = True) -> None:
        """Raise ``QualityError`` if any test failed. With ``strict=False``, log an error instead."""
        if self.passed:
            return
        summary = ", ".join(
            f"{model}.{column} {rule} ({count})"
            for model, column, rule, _, count, _ in self.failures
        )
        message = (
            f"{len(self.failures)} of {len(self.outcomes)} tests failed: {summary}"
        )
        if strict:
            raise QualityError(message)
        log.error(message)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = "model string, column_name string, rule string, rows_checked long, failing_rows long, status string"
        return create_small_dataframe(spark, self.outcomes, schema)


def run_suites(
    suites: Mapping[str, tuple[DataFrame, Sequence[Rule]]],
    parents: Mapping[str, DataFrame] | None = None,
) -> QualityReport:
    """Validate each model against its rules. ``parents`` holds the tables referenced by relationship rules.

    A model's row rules share one scan, each relationship rule needs one anti join, and models run concurrently.
    """
    jobs = [
        partial(_validate_model, model, rows, rules, parents or {})
        for model, (rows, rules) in suites.items()
    ]
    return QualityReport(
        [
            result
            for results in run_concurrently(SparkSession.active(), jobs)
            for result in results
        ]
    )


def fails_any(rules: Sequence[RowRule]) -> Column:
    return any_of(rule.fails() for rule in rules)


def failing_rows(rows: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Return one row per rule violation, with ``column_name`` and ``rule`` followed by the input columns."""
    violations = [
        F.when(
            rule.fails(),
            F.struct(
                F.lit(rule.column).alias("column_name"), F.lit(rule.name).alias("rule")
            ),
        )
        for rule in rules
    ]
    return rows.filter(fails_any(rules)).select(
        F.inline(F.array_compact(F.array(*violations))), *rows.columns
    )


def count_invalid_values(rows: DataFrame, rule: RowRule) -> DataFrame:
    """Return the distinct values that fail a rule, with their row counts."""
    invalid_rows = rows.filter(rule.fails())
    return invalid_rows.groupBy(F.col(rule.column).alias("offending_value")).agg(
        F.count("*").alias("n_rows")
    )


def find_orphan_values(
    rows: DataFrame, rule: RelationshipRule, parent: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return the values missing from the parent table, with their row counts and any ``extra_aggs``.

    Both sides are deduplicated on the join key first, so a frequent value does not skew the join.
    """
    grouped = rows.filter(all_not_null(rule.column)).groupBy(
        F.col(rule.column).alias("missing_value")
    )
    parent_keys = parent.select(
        F.col(rule.parent_column).alias("missing_value")
    ).distinct()
    return grouped.agg(F.count("*").alias("n_rows"), *extra_aggs).join(
        parent_keys, "missing_value", "left_anti"
    )


def _validate_model(
    model: str, rows: DataFrame, rules: Sequence[Rule], parents: Mapping[str, DataFrame]
) -> list[RuleResult]:
    row_rules = [rule for rule in rules if isinstance(rule, RowRule)]
    rows_checked, *counts = rows.agg(
        F.count("*"), *(F.count_if(rule.fails()) for rule in row_rules)
    ).first()
    failure_counts: dict[Rule, int] = dict(zip(row_rules, counts, strict=True))
    for rule in rules:
        if isinstance(rule, RelationshipRule):
            failure_counts[rule] = (
                find_orphan_values(rows, rule, parents[rule.parent])
                .agg(F.sum("n_rows"))
                .first()[0]
                or 0
            )
    return [
        RuleResult(
            model,
            rule.column,
            rule.name,
            rows_checked,
            failure_counts[rule],
            rule.severity if failure_counts[rule] else "pass",
        )
        for rule in rules
    ]
