"""Publish reports as catalog tables for dashboards, with an optional quality gate."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from erario.quality.rules import FAIL, QualityReport, RowRule, fails_any
from erario.quality.suites import SILVER_RULES, check_silver
from erario.reports.definitions import REPORTS
from erario.session import run_concurrently
from erario.sources.catalog import publish_table
from erario.warehouse import Warehouse


@dataclass(frozen=True)
class ReleaseResult:
    """Data quality results for a release candidate and its published reports (empty if a check failed)."""

    quality: QualityReport
    published: dict[str, DataFrame]

    @property
    def status(self) -> str:
        return "published" if self.quality.passed else "blocked"


def publish(
    warehouse: Warehouse, silver: DataFrame, report_names: Iterable[str] = REPORTS
) -> dict[str, DataFrame]:
    """Build the given reports concurrently, replace their previous versions, and return the published tables."""
    report_names = list(dict.fromkeys(report_names))
    if unknown_names := set(report_names) - set(REPORTS):
        raise ValueError(
            f"unknown reports {sorted(unknown_names)}; choose from {list(REPORTS)}"
        )

    def build_and_publish(name: str) -> DataFrame:
        return publish_table(warehouse, name, REPORTS[name].build(silver))

    published_dfs = run_concurrently(
        warehouse.spark, [partial(build_and_publish, name) for name in report_names]
    )
    return dict(zip(report_names, published_dfs, strict=True))


def validate_and_publish(
    warehouse: Warehouse,
    silver: DataFrame,
    report_names: Iterable[str] = REPORTS,
    rules: Sequence[RowRule] = SILVER_RULES,
) -> ReleaseResult:
    """Publish only if ``silver`` passes its data quality checks; otherwise leave the published tables unchanged."""
    quality_report = check_silver(silver, rules)
    return ReleaseResult(
        quality_report,
        publish(warehouse, silver, report_names) if quality_report.passed else {},
    )


def screen(
    warehouse: Warehouse, silver: DataFrame, rules: Sequence[RowRule] = SILVER_RULES
) -> tuple[DataFrame, DataFrame]:
    """Write rows that would block a release to a quarantine table, and return the valid and quarantined rows."""
    is_invalid = fails_any([rule for rule in rules if rule.severity == FAIL])
    return silver.filter(~is_invalid), warehouse.store(
        "quarantined_rows", silver.filter(is_invalid)
    )
