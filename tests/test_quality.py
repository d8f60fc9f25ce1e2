from datetime import timedelta

import pytest

from erario.gold.aggregate import monthly_aggregate
from erario.quality import queries
from erario.quality.freshness import freshness
from erario.quality.integrity import reconcile_monthly_payments
from erario.quality.rules import (
    QualityError,
    RelationshipRule,
    accepted_values,
    minimum,
    not_null,
    run_suites,
)
from erario.session import create_small_dataframe
from tests.support.compare import assert_same_rows
from tests.support.rows import EARLIER, JANUARY, typed_row, make_silver_df


def test_nulls_fail_only_not_null_rule(spark):
    df = create_small_dataframe(
        spark,
        [(None, None), (-1, "x"), (0, "x"), (1, "a"), (1, "A")],
        "n int, label string",
    )
    parent_df = create_small_dataframe(
        spark, [("a",), ("a",), ("A",), (None,)], "name string"
    )
    rules = [
        *not_null("n"),
        *minimum(0, "n"),
        accepted_values("label", ["a"]),
        RelationshipRule("label", "parent", "name"),
    ]
    report = run_suites({"model": (df, rules)}, {"parent": parent_df})
    counts = [
        (outcome.rows_checked, outcome.failing_rows) for outcome in report.outcomes
    ]
    assert counts == [(5, 1), (5, 1), (5, 3), (5, 2)]


def test_failing_suite_logs_by_default_and_raises_in_strict_mode(
    spark, odd_dir, empty_dir, caplog
):
    queries.dq_silver_suite(spark, empty_dir, strict=True)
    assert not caplog.records
    queries.dq_silver_suite(spark, odd_dir)
    assert "7 of 7 tests failed" in caplog.text
    with pytest.raises(QualityError, match="silver.valor_pago non_negative"):
        queries.dq_silver_suite(spark, odd_dir, strict=True)


def test_report_suite_runs_only_selected_models(spark, odd_dir):
    outcomes_df = queries.dq_report_suite(spark, odd_dir, ["gold_restos_flag"])
    assert_same_rows(outcomes_df.select("model"), [("gold_restos_flag",)] * 9)
    with pytest.raises(ValueError, match="unknown models"):
        queries.dq_report_suite(spark, odd_dir, ["restos"])


def test_freshness_status_changes_only_above_threshold(spark):
    ages = [
        timedelta(hours=hours, seconds=seconds)
        for hours in (-1, 25, 49)
        for seconds in (0, 1)
    ]
    freshness_df = freshness(
        make_silver_df(spark, [typed_row()]), [EARLIER + age for age in ages]
    ).orderBy("checked_at")
    assert [row.status for row in freshness_df.collect()] == [
        "pass",
        "pass",
        "pass",
        "warn",
        "warn",
        "error",
    ]


def test_reconciliation_distinguishes_null_key_payments_from_stale_aggregate(spark):
    rows = [typed_row(paid=50), typed_row(ministry=None, paid=20)]
    stale_gold_df = monthly_aggregate(make_silver_df(spark, rows))
    result_df = reconcile_monthly_payments(
        make_silver_df(spark, [*rows, typed_row("late", paid=30)]), stale_gold_df
    )
    assert_same_rows(result_df, [(JANUARY, 100, 50, 20, 30, 50)])
