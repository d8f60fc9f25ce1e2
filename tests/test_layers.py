"""Tests for publishing layers to the catalog and for the legacy-layout pipeline. The files are synthetic."""

import pyarrow.parquet as pq

from erario.gold.aggregate import monthly_aggregate, refresh_gold
from erario.gold.monthly import MONTHLY_VIEWS
from erario.plans.legacy import run_legacy_steps
from erario.plans.steps import run_to_completion
from erario.reports.layers import publish_layers
from erario.schemas import LEGACY_LAYOUT, LEGACY_LOADED_AT, LEGACY_UPDATED_AT, PAID
from erario.silver.upsert import merge_raw_rows
from erario.sources import inputs
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    TOMORROW,
    TONIGHT,
    content,
    deliveries,
    make_delivery,
    line,
    make_raw_row,
    make_bronze_df,
)


def test_catalog_tables_and_locations_contain_only_current_rows_after_two_merges(
    spark, warehouse
):
    def get_silver_location() -> str:
        metadata_df = spark.sql(f"DESCRIBE EXTENDED {warehouse.database}.silver")
        return (
            metadata_df.filter("col_name = 'Location'")
            .first()
            .data_type.removeprefix("file:")
        )

    for row_id, paid in enumerate([1, 2]):
        merge_raw_rows(
            warehouse,
            make_bronze_df(spark, [make_raw_row(row_id, paid=str(paid))]),
            TONIGHT,
        )
        refresh_gold(warehouse, TONIGHT)
        publish_layers(warehouse)
        for name, column in (
            ("silver", PAID),
            ("gold", "total_pago"),
            ("gold_monthly_ranking", "total_pago"),
        ):
            assert_same_rows(
                spark.table(f"{warehouse.database}.{name}").select(column), [(paid,)]
            )
        assert pq.read_table(get_silver_location())[PAID].to_pylist() == [paid]
    previous_location = get_silver_location()
    publish_layers(warehouse)
    assert get_silver_location() == previous_location


def test_catalog_views_match_dataframe_implementations(
    spark, warehouse, sample_dir, odd_dir
):
    silver_df = inputs.SILVER.read(spark, sample_dir).union(
        inputs.SILVER.read(spark, odd_dir)
    )
    warehouse.import_silver(silver_df)
    publish_layers(warehouse)
    for name, build_view in MONTHLY_VIEWS.items():
        actual_df = spark.table(f"{warehouse.database}.{name}")
        expected_df = build_view(monthly_aggregate(silver_df))
        assert (
            spark.catalog.getTable(f"{warehouse.database}.{name}").tableType == "VIEW"
        )
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(actual_df, expected_df)


def test_legacy_pipeline_aggregates_files_once_and_skips_other_layouts(
    spark, warehouse
):
    def make_legacy_delivery(file_id: int, *rows: str) -> tuple:
        return make_delivery(
            file_id,
            "\n".join(["|".join(LEGACY_LAYOUT.fields).upper(), *rows])
            .replace("|", "\t")
            .encode(),
        )

    def run_pipeline(run_time, *files) -> list[tuple]:
        steps = run_to_completion(
            run_legacy_steps(warehouse, deliveries(spark, *files), run_time)
        )
        return [
            (step.rows_inserted, step.rows_updated, step.rows_rejected)
            for step in steps
        ]

    first_file = make_legacy_delivery(
        1, "jan/20|M|B|1|1|5|1", "fev/20|M|B|1|1|7|1", "13/20|M|B|1|1|1|1", "cut off"
    )
    assert run_pipeline(TONIGHT, first_file, make_delivery(2, content(line()))) == [
        (3, 0, 1),
        (2, 0, 1),
        (2, 0, 0),
    ]
    assert run_pipeline(TOMORROW, first_file) == [(0, 0, 0)] * 3
    assert run_pipeline(
        TOMORROW, first_file, make_legacy_delivery(3, "jan/20|M|B|1|1|5|1")
    ) == [(1, 0, 0), (1, 0, 0), (0, 1, 0)]
    assert_same_rows(
        warehouse.legacy.silver.read().select(LEGACY_LOADED_AT),
        [(TONIGHT,), (TONIGHT,), (TOMORROW,)],
    )
    totals_df = warehouse.legacy.gold.read().select(
        "total_pago", "n_rows", LEGACY_UPDATED_AT
    )
    assert_same_rows(totals_df, [(10, 2, TOMORROW), (7, 1, TONIGHT)])
