from decimal import Decimal

import pytest

from erario.reports.alerts import critical_alerts
from erario.reports.ministries import (
    MINISTRY_NAME,
    budget_execution,
    carry_over_risk,
    payment_ranking,
)
from erario.reports.publish import publish, validate_and_publish, screen
from erario.sources.catalog import read_published_table
from erario.views import register_views
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    FEBRUARY,
    JANUARY,
    month_from_offset,
    typed_row,
    make_silver_df,
)

RANKING_REPORT = "report_ranking"


def test_refunds_reduce_ministry_total_but_not_grand_total(spark):
    payments = [("A", 60), ("A", -20), ("B", 40), (None, 10), ("C", 90), ("C", -90)]
    ranking_df = payment_ranking(
        make_silver_df(
            spark, (typed_row(ministry=name, paid=paid) for name, paid in payments)
        )
    )
    shares_df = ranking_df.select(MINISTRY_NAME, "percentual_do_total", "ranking_pago")
    assert_same_rows(shares_df, [("A", 20, 1), ("B", 20, 1), (None, 5, 3)])


def test_carry_over_risk_excludes_rows_without_carry_over(spark):
    rows = [typed_row(carried=40), typed_row(month=FEBRUARY, committed=900, carried=0)]
    risk_df = carry_over_risk(make_silver_df(spark, rows))
    assert_same_rows(
        risk_df, [("M", 1, 40, 100, 40, JANUARY, JANUARY, "Risco Alto", 1)]
    )


def test_efficiency_grade_uses_unrounded_mean_and_requires_six_months(spark):
    rows = [
        typed_row(month=month_from_offset(n), paid=80 if n else "79.99")
        for n in range(6)
    ]
    rows += [
        typed_row(month=month_from_offset(n) if n else None, ministry="Young", paid=80)
        for n in range(6)
    ]
    execution_df = budget_execution(make_silver_df(spark, rows))
    grades_df = execution_df.select(
        MINISTRY_NAME, "taxa_execucao_media", "classificacao_eficiencia"
    )
    assert_same_rows(grades_df, [("M", 80, "Bom")])


def test_alert_requires_carry_over_above_25_percent_of_commitment(spark):
    amounts = {
        "quarter": (100, 25),
        "more": (100, "25.01"),
        "none": (0, 50),
        "both negative": (-10, -20),
    }
    rows = (
        typed_row(body=name, committed=committed, carried=carried)
        for name, (committed, carried) in amounts.items()
    )
    report_df = critical_alerts(make_silver_df(spark, rows))
    alerts_df = report_df.select(
        "orgao_vinculado", "percentual_restos", "ranking_criticidade"
    )
    assert_same_rows(
        alerts_df, [("both negative", 200, 1), ("more", Decimal("25.01"), 2)]
    )


def test_report_view_sorts_by_rate_descending_with_nulls_first(spark, warehouse):
    payments = {"Low": 10, "Unknown": None, "High": 90}
    rows = (
        typed_row(month=month_from_offset(n), ministry=name, paid=payments[name])
        for name in payments
        for n in range(6)
    )
    warehouse.import_silver(make_silver_df(spark, rows))
    register_views(warehouse, ["report_execucao"])
    assert [row[MINISTRY_NAME] for row in spark.table("report_execucao").collect()] == [
        "Unknown",
        "High",
        "Low",
    ]


def test_republish_overwrites_only_requested_table(spark, warehouse):
    for ministry in ("Old", "New"):
        publish(
            warehouse,
            make_silver_df(spark, [typed_row(ministry=ministry, paid=1)]),
            [RANKING_REPORT],
        )
        assert_same_rows(
            spark.sql(
                f"SELECT nome_ministerio FROM {warehouse.database}.{RANKING_REPORT}"
            ),
            [(ministry,)],
        )
    assert not spark.catalog.tableExists(f"{warehouse.database}.report_restos")


def test_publish_rejects_unknown_report(spark, warehouse):
    with pytest.raises(ValueError, match="unknown reports"):
        publish(warehouse, make_silver_df(spark, []), ["ranking"])


def test_failed_validation_preserves_published_table_until_invalid_rows_are_quarantined(
    spark, warehouse
):
    def read_published_ministries():
        return read_published_table(warehouse, RANKING_REPORT).select(MINISTRY_NAME)

    assert (
        validate_and_publish(
            warehouse,
            make_silver_df(spark, [typed_row(ministry="Old", paid=1)]),
            [RANKING_REPORT],
        ).status
        == "published"
    )
    invalid_row = typed_row(None, ministry="Bad", paid=1)
    candidate_df = make_silver_df(
        spark, [typed_row(ministry="New", committed=None, paid=1), invalid_row]
    )
    assert (
        validate_and_publish(warehouse, candidate_df, [RANKING_REPORT]).status
        == "blocked"
    )
    assert_same_rows(read_published_ministries(), [("Old",)])

    valid_df, quarantine_df = screen(warehouse, candidate_df)
    assert (
        validate_and_publish(warehouse, valid_df, [RANKING_REPORT]).status
        == "published"
    )
    assert_same_rows(read_published_ministries(), [("New",)])
    assert_same_rows(quarantine_df, [invalid_row])
