import json

import pytest

from erario.plans.drills import PlannedStop, inject_commit_failure
from erario.plans.nightly import run_nightly
from erario.plans.steps import read_run_log, run_step
from erario.schemas import GOLD_UPDATED_AT, MONTH
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    FEBRUARY,
    JANUARY,
    TOMORROW,
    TONIGHT,
    content,
    deliveries,
    make_delivery,
    line,
)

LINES = (
    line("a", paid="1"),
    line("a", paid="2"),
    line("b", paid="3"),
    line("a", "fev/25", paid="4"),
)
FIRST_DELIVERY = make_delivery(1, content(*LINES))


def totals(warehouse):
    return warehouse.gold.read().select(MONTH, "total_pago", GOLD_UPDATED_AT)


def test_nightly_run_is_incremental_and_idempotent(spark, warehouse):
    def run_pipeline(run_time, *files) -> list[tuple]:
        steps = run_nightly(warehouse, deliveries(spark, *files), run_time)
        return [(step.rows_inserted, step.rows_updated) for step in steps]

    def get_snapshots() -> list:
        return [
            table.snapshot()
            for table in (warehouse.raw, warehouse.silver, warehouse.gold)
        ]

    assert run_pipeline(TONIGHT, FIRST_DELIVERY) == [(4, 0), (3, 0), (2, 0)]
    first_snapshots = get_snapshots()
    assert run_pipeline(TOMORROW, FIRST_DELIVERY) == [(0, 0)] * 3
    assert get_snapshots() == first_snapshots

    restatement = make_delivery(2, content(line("b", paid="10")), arrived=TOMORROW)
    assert run_pipeline(TOMORROW, FIRST_DELIVERY, restatement) == [
        (1, 0),
        (0, 1),
        (0, 1),
    ]
    assert_same_rows(
        totals(warehouse), [(JANUARY, 12, TOMORROW), (FEBRUARY, 4, TONIGHT)]
    )


@pytest.mark.parametrize(
    ("table_name", "steps_started"), [("raw", 1), ("silver", 2), ("gold", 3)]
)
def test_failure_stops_pipeline_and_next_run_recovers(
    spark, warehouse, table_name, steps_started
):
    with pytest.raises(PlannedStop):
        run_nightly(
            inject_commit_failure(warehouse, table_name),
            deliveries(spark, FIRST_DELIVERY),
            TONIGHT,
        )
    *successful_steps, failed_step = (
        read_run_log(warehouse).orderBy("started_at").collect()
    )
    assert [step.status for step in successful_steps] == ["SUCCESS"] * (
        steps_started - 1
    )
    assert (failed_step.status, failed_step.error_code) == ("ERROR", "PlannedStop")
    assert getattr(warehouse, table_name).read().isEmpty()

    run_nightly(warehouse, deliveries(spark, FIRST_DELIVERY), TOMORROW)
    assert_same_rows(
        totals(warehouse), [(JANUARY, 5, TOMORROW), (FEBRUARY, 4, TOMORROW)]
    )


@pytest.mark.parametrize("table_name", ["rejected_rows", "silver"])
def test_invalid_rows_are_counted_and_quarantined_once_across_retries(
    spark, warehouse, table_name
):
    files = deliveries(
        spark,
        make_delivery(
            1, content(line("a", "2025-01"), line("b", "2025-01"), line("NULL"))
        ),
    )
    with pytest.raises(PlannedStop):
        run_nightly(inject_commit_failure(warehouse, table_name), files, TONIGHT)
    _, silver_step, _ = run_nightly(warehouse, files, TONIGHT)
    assert (silver_step.rows_inserted, silver_step.rows_rejected) == (0, 3)
    assert [step.rows_rejected for step in run_nightly(warehouse, files, TOMORROW)] == [
        0,
        0,
        0,
    ]
    assert_same_rows(
        warehouse.rejected_rows.read().select("reason"),
        [("bad_month",)] * 2 + [("missing_code",)],
    )


def test_exact_mode_applies_ministry_change_and_deletes_stale_group(spark, warehouse):
    files = [
        make_delivery(
            1, content(line("a", ministry="Old"), line("a", "fev/25", ministry="Old"))
        )
    ]
    run_nightly(warehouse, deliveries(spark, *files), TONIGHT, exact=True)
    files.append(make_delivery(2, content(line("a", ministry="New")), arrived=TOMORROW))
    run_nightly(warehouse, deliveries(spark, *files), TOMORROW, exact=True)
    assert_same_rows(
        warehouse.gold.read().select(MONTH, "orgao_superior"),
        [(JANUARY, "New"), (FEBRUARY, "Old")],
    )


def test_run_step_can_return_spark_error_as_status(spark, warehouse):
    status = run_step(
        warehouse,
        "divide",
        spark.range(1).selectExpr("1 / id").collect,
        raise_errors=False,
    )
    record = json.loads(status.to_json())
    assert (record["status"], record["error_code"]) == ("ERROR", "DIVIDE_BY_ZERO")
    assert record["message"] and record["started_at"] <= record["ended_at"]
