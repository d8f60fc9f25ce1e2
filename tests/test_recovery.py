"""Test backfilling missed loads and rolling back a bad load against regular merges of the expected rows."""

from datetime import datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from erario.gold.aggregate import monthly_aggregate, refresh_gold
from erario.plans.drills import PlannedStop, inject_commit_failure
from erario.plans.queries import silver_backfill
from erario.plans.rollback import roll_back_load
from erario.schemas import (
    AMOUNT_COLUMNS,
    CODE,
    MONTH,
    MONTH_TEXT,
    RAW_LOADED_AT,
    ROW_ID,
)
from erario.silver.backfill import run_backfill
from erario.silver.upsert import merge_raw_rows, refresh_silver, compute_merged_silver
from erario.sources import inputs
from erario.warehouse import Warehouse
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    FEBRUARY,
    JANUARY,
    TOMORROW,
    TONIGHT,
    make_raw_row,
    make_bronze_df,
    typed_row,
    make_silver_df,
)

NIGHTLY_RUN_TIMES = [datetime(2026, 2, day, 2) for day in (15, 16, 17)]


def compute_expected_log(silver_rows: list, raw_rows: list) -> list[tuple]:
    """Build the expected log by replaying nightly merges in a dict, tracking only amounts with nulls as zero."""
    amounts_by_key, log = {}, []
    for row in silver_rows:
        amounts_by_key.setdefault((row[CODE], row[MONTH]), []).append(
            [row[name] or 0 for name in AMOUNT_COLUMNS]
        )
    for load_date in sorted({row[RAW_LOADED_AT].date() for row in raw_rows}):
        batch = sorted(
            (row for row in raw_rows if row[RAW_LOADED_AT].date() == load_date),
            key=lambda row: row[ROW_ID],
        )
        valid_rows = [
            row
            for row in batch
            if row[CODE] is not None and brute_force.month(row[MONTH_TEXT])
        ]
        latest_by_key = {
            (row[CODE].strip(" "), brute_force.month(row[MONTH_TEXT])): row
            for row in valid_rows
        }
        inserted = len(latest_by_key.keys() - amounts_by_key.keys())
        updated = 0
        for key, row in latest_by_key.items():
            amounts = [brute_force.amount(row[name]) or 0 for name in AMOUNT_COLUMNS]
            updated += sum(
                existing != amounts for existing in amounts_by_key.get(key, [])
            )
            amounts_by_key[key] = [amounts] * len(amounts_by_key.get(key, [amounts]))
        payments = [
            amounts[2] for key_rows in amounts_by_key.values() for amounts in key_rows
        ]
        counts = (
            len(batch),
            len(batch) - len(valid_rows),
            len(valid_rows) - len(latest_by_key),
            inserted,
            updated,
        )
        log.append((load_date, *counts, len(payments), sum(payments)))
    return log


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_backfill_log_matches_sequential_merges(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    silver_rows, raw_rows = (
        table.read(spark, data_dir).collect()
        for table in (inputs.SILVER, inputs.BRONZE)
    )
    assert_same_rows(
        silver_backfill(spark, data_dir), compute_expected_log(silver_rows, raw_rows)
    )


def test_restarted_backfill_matches_sequential_merges(spark, warehouse, tmp_path):
    rng = Random(2)
    codes = [None, *map(str, range(40))]
    initial_df = make_silver_df(
        spark,
        [
            typed_row(rng.choice(codes), paid=rng.choice([None, 1, 2]))
            for _ in range(40)
        ],
    )
    raw_rows = [
        make_raw_row(
            n,
            rng.choice(codes),
            body=str(n),
            paid=rng.choice([None, *"012"]),
            loaded=rng.choice(NIGHTLY_RUN_TIMES),
        )
        for n in range(200)
    ]
    reference_warehouse = Warehouse(spark, str(tmp_path / "one_by_one"))
    for target in (warehouse, reference_warehouse):
        target.import_silver(initial_df)
    for run_time in NIGHTLY_RUN_TIMES:
        merge_raw_rows(
            reference_warehouse,
            make_bronze_df(spark, [row for row in raw_rows if row[-1] == run_time]),
            TONIGHT,
        )

    warehouse.import_raw(make_bronze_df(spark, raw_rows))
    with pytest.raises(PlannedStop):
        run_backfill(inject_commit_failure(warehouse, "silver"), TONIGHT)
    rejected_count = run_backfill(warehouse, TONIGHT).rows_rejected
    assert run_backfill(warehouse, TOMORROW) == (0, 0, 0)
    assert_same_rows(warehouse.silver.read(), reference_warehouse.silver.read())
    assert warehouse.backfill_log.read().count() == len(NIGHTLY_RUN_TIMES)
    assert (
        warehouse.rejected_rows.read().count()
        == rejected_count
        == sum(row[3] is None for row in raw_rows)
        > 0
    )


@pytest.mark.parametrize("table_name", ["silver", "gold"])
def test_rollback_fully_reverts_load_when_retried_after_failure(
    spark, warehouse, table_name
):
    earlier_run, bad_run, later_run = NIGHTLY_RUN_TIMES
    initial_df = make_silver_df(
        spark,
        [
            typed_row("stored", paid=1),
            typed_row("stored", paid=2),
            typed_row("same", paid=3),
        ],
    )
    good_rows = [
        make_raw_row(1, "same", body="New", paid="3", loaded=earlier_run),
        make_raw_row(9, "overtaken", paid="4", loaded=later_run),
    ]
    bad_rows = [
        make_raw_row(n, code, paid="100", loaded=bad_run)
        for n, code in enumerate(["stored", "same", "overtaken"], 2)
    ]
    bad_rows.append(
        make_raw_row(5, "new", "fev/25", ministry="Only", paid="100", loaded=bad_run)
    )
    warehouse.import_silver(initial_df)
    warehouse.import_raw(make_bronze_df(spark, good_rows + bad_rows))
    refresh_silver(warehouse, TONIGHT)
    refresh_gold(warehouse, TONIGHT)

    with pytest.raises(PlannedStop):
        roll_back_load(
            inject_commit_failure(warehouse, table_name), bad_run.date(), TONIGHT
        )
    assert warehouse.gold.read().agg(F.sum("total_pago")).first()[0] == 404
    assert_same_rows(
        roll_back_load(warehouse, bad_run.date(), TONIGHT),
        [
            ("stored", JANUARY, 2, None, "restored", 200, 3),
            ("same", JANUARY, 3, 1, "replaced", 100, 3),
            ("new", FEBRUARY, 5, None, "deleted", 100, None),
        ],
    )
    expected_df = compute_merged_silver(
        initial_df, make_bronze_df(spark, good_rows), TONIGHT
    ).select(initial_df.columns)
    assert_same_rows(warehouse.silver.read(), expected_df)
    assert_same_rows(
        warehouse.gold.read().select(monthly_aggregate(expected_df).columns),
        monthly_aggregate(expected_df),
    )

    snapshots = warehouse.silver.snapshot(), warehouse.gold.snapshot()
    roll_back_load(warehouse, bad_run.date(), TOMORROW)
    merge_raw_rows(warehouse, warehouse.raw.read(), TOMORROW)
    assert (warehouse.silver.snapshot(), warehouse.gold.snapshot()) == snapshots
