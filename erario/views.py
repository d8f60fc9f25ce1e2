"""Expose warehouse tables and derived reports as Spark SQL temporary views."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from erario.gold.monthly import MONTHLY_VIEWS
from erario.plans.steps import read_run_log
from erario.reports.definitions import REPORTS
from erario.warehouse import Warehouse

TABLES = (
    "raw",
    "silver",
    "gold",
    "seen_deliveries",
    "rejected_lines",
    "rejected_rows",
    "withdrawn_rows",
    "withdrawals",
    "backfill_log",
)
MODELS = (*REPORTS, *MONTHLY_VIEWS)


def build_model(warehouse: Warehouse, name: str) -> DataFrame:
    """Build a sorted report from silver or a monthly view from gold, using the current table snapshot."""
    if name in REPORTS:
        report = REPORTS[name]
        return report.in_reading_order(report.build(warehouse.silver.read()))
    if name in MONTHLY_VIEWS:
        return MONTHLY_VIEWS[name](warehouse.gold.read())
    raise ValueError(f"unknown model {name!r}; choose from {list(MODELS)}")


def register_views(warehouse: Warehouse, models: Iterable[str] = ()) -> None:
    """Register current snapshots of ``TABLES``, ``run_log`` and the given models as temporary views."""
    for name in TABLES:
        getattr(warehouse, name).read().createOrReplaceTempView(name)
    read_run_log(warehouse).createOrReplaceTempView("run_log")
    for name in models:
        build_model(warehouse, name).createOrReplaceTempView(name)
