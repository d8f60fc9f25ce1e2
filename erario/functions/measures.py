"""Exact decimal totals, percentages and threshold-based classification."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from erario.functions.columns import as_column
from erario.schemas import TOTAL_TYPE


def as_total(value: Column | str) -> Column:
    return as_column(value).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """The sum as decimal(30,2); null if every amount is null."""
    return as_total(F.sum(amount))


def total_or_zero(amount: Column | str) -> Column:
    return as_total(F.zeroifnull(F.sum(amount)))


def mean(amount: Column | str) -> Column:
    """Return the mean of the non-null amounts to 10 decimal places, enough to round accurately to cents."""
    return F.try_divide(total(amount), F.count(amount))


def percentage(part: Column | str, whole: Column | str) -> Column:
    """Return ``part`` as a percentage of ``whole``, or null if ``whole`` is zero or either is null.

    Dividing two decimal(30,2) values rounds the quotient to 8 decimal places. The quotient is then
    multiplied by 100 and rounded to 2 places. Both steps round half away from zero.
    """
    return as_total(F.try_divide(as_total(part), as_total(whole)) * 100)


def percentage_of_positive(part: Column | str, whole: Column | str) -> Column:
    """Like ``percentage``, but return null unless ``whole`` is positive."""
    return F.when(as_column(whole) > 0, percentage(part, whole))


def percentage_or_zero(part: Column | str, whole: Column | str) -> Column:
    """Like ``percentage``, but return 0 unless ``whole`` is positive."""
    return percentage_of_positive(part, whole).otherwise(as_total(F.lit(0)))


def clamp(value: Column, min_value: float, max_value: float) -> Column:
    """Clamp ``value`` to the given range, preserving nulls."""
    return (
        F.when(value < min_value, min_value)
        .when(value > max_value, max_value)
        .otherwise(value)
    )


@dataclass(frozen=True)
class ThresholdClassifier:
    """Assigns a value the label of the highest threshold in ``steps`` that it exceeds.

    With ``inclusive``, a value equal to a threshold also matches. Null and unmatched values get ``otherwise``.
    """

    steps: Mapping[int, str]
    otherwise: str
    inclusive: bool = False

    def grade(self, value: Column | str) -> Column:
        value = as_column(value)
        label = F.lit(self.otherwise)
        for threshold in sorted(self.steps):
            label = F.when(
                value >= threshold if self.inclusive else value > threshold,
                self.steps[threshold],
            ).otherwise(label)
        return label

    def sql(self, column: str) -> str:
        """Return the Spark SQL equivalent of ``grade``. Labels must not contain quotes."""
        op = ">=" if self.inclusive else ">"
        thresholds_desc = sorted(self.steps.items(), reverse=True)
        when_clauses = (
            f"WHEN {column} {op} {threshold} THEN '{label}'"
            for threshold, label in thresholds_desc
        )
        return f"CASE {' '.join(when_clauses)} ELSE '{self.otherwise}' END"
