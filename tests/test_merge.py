import pytest
from pyspark.sql import functions as F

from erario.functions.times import wall_clock
from erario.gold.aggregate import (
    EXACT_GOLD_RULE,
    aggregate_changed_groups,
    merge_aggregate,
    merge_changed_groups,
)
from erario.operators.merge import AmbiguousMergeError
from erario.schemas import (
    BODY,
    CODE,
    GOLD_UPDATED_AT,
    MINISTRY,
    PAID,
    SILVER_LOADED_AT,
    SILVER_UPDATED_AT,
)
from erario.silver.upsert import EXACT_SILVER_MERGE_RULE, merge_raw_rows
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    EARLIER,
    FEBRUARY,
    TOMORROW,
    TONIGHT,
    make_raw_row,
    make_bronze_df,
    typed_row,
    make_silver_df,
)

TARGET_ROWS = [
    typed_row("changed", paid=1),
    typed_row("renamed", paid=1),
    typed_row("zeroed", paid=None),
    typed_row("twice", paid=1),
    typed_row("twice", paid=2),
    typed_row(None, paid=1),
    typed_row("same", FEBRUARY, paid=1),
]
SOURCE_ROWS = [
    make_raw_row(2, "changed", body="New", paid="2"),
    make_raw_row(1, "changed", paid="7"),
    make_raw_row(3, "renamed", body="New", paid="1"),
    make_raw_row(4, "zeroed", paid="0"),
    make_raw_row(5, "twice", paid="2"),
    make_raw_row(6, " new ", paid="3"),
    make_raw_row(7, None, paid="4"),
    make_raw_row(8, "same", "fev/25", paid="1"),
]


@pytest.fixture
def merge(spark, warehouse):
    warehouse.import_silver(make_silver_df(spark, TARGET_ROWS))
    return lambda rows, run_time=TONIGHT, **options: merge_raw_rows(
        warehouse, make_bronze_df(spark, rows), run_time, **options
    )


def test_merge_updates_only_rows_with_changed_amounts(warehouse, merge):
    counts = merge(SOURCE_ROWS)
    assert (counts.rows_inserted, counts.rows_updated, counts.rows_rejected) == (
        1,
        2,
        1,
    )
    assert_same_rows(
        warehouse.silver.read().select(
            CODE, BODY, PAID, SILVER_LOADED_AT, SILVER_UPDATED_AT
        ),
        [
            ("changed", "New", 2, EARLIER, TONIGHT),
            ("renamed", "B", 1, EARLIER, EARLIER),
            ("zeroed", "B", None, EARLIER, EARLIER),
            ("twice", "B", 2, EARLIER, TONIGHT),
            ("twice", "B", 2, EARLIER, EARLIER),
            (None, "B", 1, EARLIER, EARLIER),
            ("same", "B", 1, EARLIER, EARLIER),
            ("new", "B", 3, TONIGHT, TONIGHT),
        ],
    )


def test_merge_is_idempotent_and_skips_unchanged_partitions(warehouse, merge):
    february_locations = warehouse.silver.locations([str(FEBRUARY)])
    merge(SOURCE_ROWS)
    first_snapshot = warehouse.silver.snapshot()
    counts = merge(SOURCE_ROWS, TOMORROW)
    assert (counts.rows_inserted, counts.rows_updated) == (0, 0)
    assert warehouse.silver.snapshot() == first_snapshot
    assert warehouse.silver.locations([str(FEBRUARY)]) == february_locations
    assert warehouse.rejected_rows.read().count() == 1


def test_exact_rule_detects_name_and_null_to_zero_changes(merge):
    assert merge(SOURCE_ROWS, rule=EXACT_SILVER_MERGE_RULE).rows_updated == 4


@pytest.mark.parametrize("payments", ["23", "22", "012", "0123"])
def test_ambiguous_merge_raises_without_writing(warehouse, merge, payments):
    snapshot_before = warehouse.silver.snapshot()
    conflicting_rows = [
        make_raw_row(n, "changed", paid=paid) for n, paid in enumerate(payments)
    ]
    with pytest.raises(AmbiguousMergeError) as exc_info:
        merge([*conflicting_rows, make_raw_row(9, "new")], latest_only=False)
    assert exc_info.value.ambiguous_rows == 1
    assert warehouse.silver.snapshot() == snapshot_before


@pytest.mark.parametrize("rival", [0, 5])
def test_duplicate_source_keys_are_allowed_when_only_one_row_differs(
    warehouse, merge, rival
):
    duplicate_rows = [
        make_raw_row(n, "changed", paid=str(paid))
        for n, paid in enumerate([1, rival, 1])
    ]
    counts = merge(
        [*duplicate_rows, make_raw_row(8, "new"), make_raw_row(9, "new")],
        latest_only=False,
    )
    assert (counts.rows_inserted, counts.rows_updated) == (2, 1)
    assert_same_rows(
        warehouse.silver.read().filter(f"{CODE} = 'changed'").select(PAID), [(rival,)]
    )


def test_duplicate_target_keys_each_update_from_their_differing_source_row(
    warehouse, merge
):
    counts = merge(
        [make_raw_row(n, "twice", paid=str(n)) for n in (1, 2)], latest_only=False
    )
    assert counts.rows_updated == 2
    target_df = warehouse.silver.read().filter(f"{CODE} = 'twice'")
    assert_same_rows(
        target_df.select(PAID, SILVER_UPDATED_AT), [(1, TONIGHT), (2, TONIGHT)]
    )


def test_import_rejects_non_empty_table(spark, warehouse, merge):
    with pytest.raises(ValueError, match="already has rows"):
        warehouse.import_silver(make_silver_df(spark, []))


def test_aggregate_merge_compares_two_totals_and_never_deletes(spark, warehouse):
    def read_gold():
        return warehouse.gold.read().select(
            MINISTRY, "total_liquidado", GOLD_UPDATED_AT
        )

    first_batch = [
        typed_row(ministry=name, verified=1, paid=1)
        for name in ("paid", "verified", "gone")
    ]
    merge_aggregate(warehouse, make_silver_df(spark, first_batch), EARLIER)
    second_batch = [
        typed_row(ministry="paid", verified=2, paid=2),
        typed_row(ministry="verified", verified=2, paid=1),
    ]
    merge_aggregate(warehouse, make_silver_df(spark, second_batch), TONIGHT)
    assert_same_rows(
        read_gold(),
        [("paid", 2, TONIGHT), ("verified", 1, EARLIER), ("gone", 1, EARLIER)],
    )
    merge_aggregate(
        warehouse, make_silver_df(spark, second_batch), TOMORROW, EXACT_GOLD_RULE
    )
    assert_same_rows(
        read_gold(),
        [("paid", 2, TONIGHT), ("verified", 2, TOMORROW), ("gone", 1, EARLIER)],
    )


def test_incremental_refresh_skips_groups_without_changed_rows(spark, warehouse):
    def make_source_df(verified: int):
        return make_silver_df(
            spark,
            [
                typed_row(ministry=name, verified=verified)
                for name in ("changed", "other")
            ],
        )

    merge_aggregate(warehouse, make_source_df(1), EARLIER)
    updated_at = F.when(F.col(MINISTRY) == "changed", wall_clock(TONIGHT)).otherwise(
        wall_clock(EARLIER)
    )
    changed_groups = aggregate_changed_groups(
        make_source_df(2).withColumn(SILVER_UPDATED_AT, updated_at), since=TONIGHT
    )
    merge_changed_groups(warehouse, changed_groups, TOMORROW)
    gold_df = warehouse.gold.read().select(MINISTRY, "total_liquidado", GOLD_UPDATED_AT)
    assert_same_rows(gold_df, [("changed", 2, TOMORROW), ("other", 1, EARLIER)])
