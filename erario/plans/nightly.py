"""The nightly pipeline: load the deliveries, clean and merge them, and refresh the monthly aggregate."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from erario.bronze.lines import read_lines
from erario.bronze.load import load_deliveries
from erario.bronze.repair import read_repaired_lines
from erario.gold.aggregate import refresh_gold
from erario.plans.steps import StepStatus, run_to_completion, run_chain
from erario.silver.upsert import (
    EXACT_SILVER_MERGE_RULE,
    SILVER_MERGE_RULE,
    refresh_silver,
)
from erario.sources.deliveries import DeliverySource
from erario.warehouse import Warehouse

STEPS = ("load", "clean", "aggregate")


def run_nightly_steps(
    warehouse: Warehouse,
    deliveries: DeliverySource,
    run_time: datetime,
    *,
    repair: bool = False,
    exact: bool = False,
) -> Iterator[StepStatus]:
    """Run the steps in order, yielding each step's status as it finishes. Stop at the first failure.

    Each step reads only the data it has not processed yet, so rerunning the pipeline recovers from
    a failure. ``repair`` adapts the load to changed file formats. ``exact`` makes both merges apply
    every difference, not only those in the amounts that they compare by default,
    and deletes gold groups that no longer have any silver rows.
    """
    jobs = (
        lambda: load_deliveries(
            warehouse,
            deliveries,
            run_time,
            read_repaired_lines if repair else read_lines,
        ),
        lambda: refresh_silver(
            warehouse, run_time, EXACT_SILVER_MERGE_RULE if exact else SILVER_MERGE_RULE
        ),
        lambda: refresh_gold(warehouse, run_time, exact=exact),
    )
    return run_chain(warehouse, dict(zip(STEPS, jobs, strict=True)))


def run_nightly(
    warehouse: Warehouse,
    deliveries: DeliverySource,
    run_time: datetime,
    *,
    repair: bool = False,
    exact: bool = False,
) -> list[StepStatus]:
    """Run the full pipeline and return each step's status; failures are logged and raised."""
    return run_to_completion(
        run_nightly_steps(warehouse, deliveries, run_time, repair=repair, exact=exact)
    )
