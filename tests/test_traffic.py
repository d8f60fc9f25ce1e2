"""Check that jobs keep shuffle and write volume close to the size of the changed rows."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.operators.merge import AmbiguousMergeError, upsert
from erario.plans.rollback import roll_back_load
from erario.schemas import BODY, BODY_TEXT, CODE, PAID
from erario.session import materialize
from erario.silver.backfill import run_backfill
from erario.silver.clean import get_latest_rows
from erario.silver.upsert import EXACT_SILVER_MERGE_RULE, merge_raw_rows, refresh_silver
from erario.sources.catalog import publish_copy
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    EARLIER,
    FEBRUARY,
    TONIGHT,
    make_raw_row,
    make_bronze_df,
    typed_row,
    make_silver_df,
)
from tests.support.traffic import traffic

NUM_BODIES = 1500
NUM_ROWS = 2 * NUM_BODIES
NAME_BYTES = NUM_ROWS * 512
RESTATED_ROWS = [
    make_raw_row(1, "7", paid="2"),
    make_raw_row(2, "700", "fev/25", paid="2"),
]

pytestmark = pytest.mark.usefixtures("many_partitions")


def replicate_per_body(df: DataFrame, name_column: str) -> DataFrame:
    # Use synthetic names of 512 random hex digits so that shuffling or writing them shows up in the metrics.
    random_name = F.concat(
        *(F.sha2(F.rand(1000 * seed).cast("string"), 512) for seed in range(4))
    )
    replicated_df = df.withColumn(
        CODE, F.explode(F.sequence(F.lit(1), F.lit(NUM_BODIES)).cast("array<string>"))
    )
    return materialize(replicated_df.withColumn(name_column, random_name))


@pytest.fixture
def typed(spark) -> DataFrame:
    return replicate_per_body(
        make_silver_df(spark, [typed_row(paid=1), typed_row(month=FEBRUARY, paid=1)]),
        BODY,
    )


def payments(warehouse) -> DataFrame:
    return warehouse.silver.read().groupBy(PAID).count()


def test_merge_does_not_shuffle_unchanged_rows(spark, warehouse, typed):
    warehouse.import_silver(typed)
    with traffic(spark) as metrics:
        merge_raw_rows(warehouse, make_bronze_df(spark, RESTATED_ROWS), TONIGHT)
    assert_same_rows(payments(warehouse), [(1, NUM_ROWS - 2), (2, 2)])
    assert metrics["shuffled"] < NAME_BYTES / 4


def test_ambiguous_merge_fails_before_shuffling_or_writing_full_rows(
    spark, warehouse, typed
):
    warehouse.import_silver(typed)
    conflicting_df = replicate_per_body(
        make_bronze_df(spark, [make_raw_row(1, paid="2"), make_raw_row(2, paid="3")]),
        BODY_TEXT,
    )
    with traffic(spark) as metrics, pytest.raises(AmbiguousMergeError) as exc_info:
        merge_raw_rows(warehouse, conflicting_df, TONIGHT, latest_only=False)
    assert exc_info.value.ambiguous_rows == NUM_BODIES
    assert metrics["shuffled"] + metrics["written"] < NAME_BYTES / 4


def test_stored_and_published_rows_are_compressed(spark, warehouse, typed):
    with traffic(spark) as metrics:
        warehouse.import_silver(typed)
        published_df = publish_copy(warehouse, "silver", warehouse.silver)
    assert_same_rows(published_df, typed)
    assert metrics["written"] < 2 * NAME_BYTES * 0.7


@pytest.mark.parametrize(("stored_copies", "shuffles"), [(2, 1), (3, 2)])
def test_upsert_reshuffles_source_only_for_skewed_target_key(
    spark, warehouse, monkeypatch, stored_copies, shuffles
):
    monkeypatch.setattr("erario.operators.merge.HOT_KEY_ROWS", 2)
    warehouse.import_silver(make_silver_df(spark, [typed_row()] * stored_copies))
    raw_df = replicate_per_body(make_bronze_df(spark, [make_raw_row(1)]), BODY_TEXT)
    with traffic(spark) as metrics:
        counts = upsert(
            warehouse.silver, get_latest_rows(raw_df), EXACT_SILVER_MERGE_RULE, TONIGHT
        )
    assert (counts.rows_inserted, counts.rows_updated) == (
        NUM_BODIES - 1,
        stored_copies,
    )
    assert round(metrics["shuffled"] / (NAME_BYTES / 2)) == shuffles


def test_rollback_does_not_shuffle_unchanged_current_rows(spark, warehouse, typed):
    warehouse.import_silver(typed)
    warehouse.import_raw(make_bronze_df(spark, RESTATED_ROWS))
    refresh_silver(warehouse, TONIGHT)
    with traffic(spark) as metrics:
        roll_back_load(warehouse, EARLIER.date(), TONIGHT)
    assert_same_rows(warehouse.silver.read(), typed)
    # The imported rows are shuffled once to find the rows to restore.
    assert metrics["shuffled"] < NAME_BYTES * 1.5


def test_import_does_not_shuffle_colocated_rows(spark, warehouse, typed):
    with traffic(spark) as metrics:
        warehouse.import_silver(typed)
    assert_same_rows(warehouse.silver.read(), typed)
    assert metrics["rows_shuffled"] < NUM_ROWS / 100


def test_import_compacts_fragmented_input_into_few_files(warehouse, typed):
    warehouse.import_silver(typed.repartition(8))
    assert len(warehouse.silver.read().inputFiles()) == 2


def test_backfill_does_not_shuffle_unchanged_rows(spark, warehouse, typed):
    warehouse.import_silver(typed)
    warehouse.import_raw(make_bronze_df(spark, RESTATED_ROWS))
    with traffic(spark) as metrics:
        run_backfill(warehouse, TONIGHT)
    assert_same_rows(payments(warehouse), [(1, NUM_ROWS - 2), (2, 2)])
    assert metrics["shuffled"] < NAME_BYTES / 4
