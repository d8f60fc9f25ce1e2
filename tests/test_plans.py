"""Tests for physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.analytics.queries import restos_top_bodies
from erario.gold.aggregate import aggregate_changed_groups
from erario.gold.queries import gold_restos_flag, gold_top_five_recent
from erario.operators.merge import plan_merge
from erario.schemas import CODE, MINISTRY, PAID, ROW_ID
from erario.session import BROADCAST_ROW_LIMIT, broadcast_if_small, cached, materialize
from erario.silver.clean import clean_rows, get_latest_rows
from erario.silver.queries import silver_clean
from erario.silver.upsert import SILVER_MERGE_RULE
from tests.support.rows import (
    EARLIER,
    FEBRUARY,
    TONIGHT,
    make_raw_row,
    make_bronze_df,
    typed_row,
    make_silver_df,
)


@pytest.fixture
def final_plan(capsys):
    def execute_and_explain(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return execute_and_explain


@pytest.fixture
def small_means_skewed(configure) -> None:
    """Lower Spark's size thresholds so that a few thousand rows trigger AQE skew join handling."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )


def make_skewed_df(
    single_row_df: DataFrame, key_col: str, varying_col: str
) -> DataFrame:
    """Expand a single row into 30,000 variants, a third of which share one hot key."""
    df = single_row_df.withColumn(
        "n", F.explode(F.sequence(F.lit(1), F.lit(30_000)))
    ).repartition(8)
    n = F.col("n")
    skewed_key = F.when(n % 3 == 0, "hot").otherwise(n.cast("string"))
    column_exprs = {
        key_col: skewed_key,
        varying_col: n.cast(df.schema[varying_col].dataType),
    }
    return materialize(df.withColumns(column_exprs).drop("n"))


@pytest.mark.parametrize("unique_keys", [True, False])
def test_merge_uses_skew_join_for_hot_target_key(
    spark, small_means_skewed, final_plan, unique_keys
):
    silver_df = make_skewed_df(make_silver_df(spark, [typed_row()]), CODE, PAID)
    with cached(
        get_latest_rows(
            make_skewed_df(make_bronze_df(spark, [make_raw_row(0)]), CODE, ROW_ID)
        )
    ) as source_df:
        assert "skew=true" in final_plan(
            plan_merge(silver_df, source_df, SILVER_MERGE_RULE, unique_keys=unique_keys)
        )


def test_merge_uses_skew_anti_join_for_hot_source_key(
    spark, small_means_skewed, final_plan
):
    silver_df = make_skewed_df(make_silver_df(spark, [typed_row()]), CODE, PAID)
    source_df = clean_rows(
        make_skewed_df(make_bronze_df(spark, [make_raw_row(0)]), CODE, PAID)
    )
    assert re.search(
        "skew=true.*LeftAnti",
        final_plan(
            plan_merge(silver_df, source_df, SILVER_MERGE_RULE, unique_keys=False)
        ),
    )


def test_incremental_refresh_uses_skew_join_for_hot_group(
    spark, small_means_skewed, final_plan
):
    silver_df = make_skewed_df(make_silver_df(spark, [typed_row()]), MINISTRY, PAID)
    assert "skew=true" in final_plan(aggregate_changed_groups(silver_df, EARLIER))


def test_incremental_refresh_scans_only_changed_months(
    spark, tmp_path, configure, final_plan
):
    configure({"spark.sql.maxMetadataStringLength": "500"})
    make_silver_df(
        spark, [typed_row(), typed_row(month=FEBRUARY, loaded=TONIGHT)]
    ).write.parquet(str(tmp_path / "silver"))
    plan = final_plan(
        aggregate_changed_groups(spark.read.parquet(str(tmp_path / "silver")), TONIGHT)
    )
    scans = [
        node
        for node in plan.splitlines()
        if "FileScan" in node and str(tmp_path) in node
    ]
    assert scans and all("EqualTo(mes_ano_dt,2025-02-01)" in scan for scan in scans)


def test_cleaning_avoids_shuffles_and_python_udfs(spark, sample_dir, final_plan):
    assert not re.search(
        "Exchange|Python|Pandas", final_plan(silver_clean(spark, sample_dir))
    )


def test_view_prunes_unused_body_count(spark, sample_dir, final_plan):
    plan = final_plan(gold_restos_flag(spark, sample_dir))
    assert plan.count("FileScan") == 1 and CODE not in plan


def test_recent_months_filter_is_pushed_down(spark, sample_dir, configure, final_plan):
    configure({"spark.sql.maxMetadataStringLength": "500"})
    plan = final_plan(gold_top_five_recent(spark, sample_dir))
    assert (
        "GreaterThanOrEqual(mes_ano_dt,2025-10-01)" in plan
        and "TakeOrderedAndProject" in plan
    )


def test_top_bodies_applies_window_group_limit_before_shuffle(
    spark, sample_dir, final_plan
):
    assert re.search(
        "WindowGroupLimit .* Partial", final_plan(restos_top_bodies(spark, sample_dir))
    )


def test_single_month_read_prunes_other_partitions(spark, warehouse):
    warehouse.import_silver(
        make_silver_df(spark, [typed_row(), typed_row(month=FEBRUARY)])
    )
    (file,) = warehouse.silver.read([str(FEBRUARY)]).inputFiles()
    assert "2025-02-01" in file


def test_broadcast_respects_row_limit(spark, many_partitions, final_plan):
    def get_join_plan(row_count: int) -> str:
        return final_plan(
            spark.range(9).join(broadcast_if_small(spark.range(3), row_count), "id")
        )

    assert "Broadcast" in get_join_plan(BROADCAST_ROW_LIMIT)
    assert "Broadcast" not in get_join_plan(BROADCAST_ROW_LIMIT + 1)
