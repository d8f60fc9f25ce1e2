"""Check every query with an exact result against its reference SQL in DuckDB."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from erario.analytics import crosscheck as analytics_sql
from erario.analytics import queries as analytics
from erario.bronze import crosscheck as bronze_sql
from erario.bronze import queries as bronze
from erario.gold import crosscheck as gold_sql
from erario.gold import queries as gold
from erario.plans import crosscheck as plans_sql
from erario.plans import queries as plans
from erario.quality import crosscheck as quality_sql
from erario.quality import queries as quality
from erario.reports import crosscheck as reports_sql
from erario.reports import queries as reports
from erario.silver import crosscheck as silver_sql
from erario.silver import queries as silver
from erario.streaming import crosscheck as streaming_sql
from erario.streaming import queries as streaming
from tests.support.compare import assert_matches_sql
from tests.support.settings import MANY_PARTITIONS_CONF, changed_settings

REFERENCE_SQL_BY_QUERY = {
    bronze.stage_manifest: bronze_sql.MANIFEST,
    bronze.stage_header_drift: bronze_sql.HEADER_DRIFT,
    bronze.bronze_load: bronze_sql.LOADED_ROWS,
    bronze.bronze_rejects: bronze_sql.REJECTED_LINES,
    bronze.bronze_variant_load: bronze_sql.LINE_RECORDS,
    bronze.bronze_variant_read: bronze_sql.TYPED_RECORDS,
    bronze.bronze_variant_key_profile: bronze_sql.KEY_PROFILE,
    bronze.bronze_column_profile: bronze_sql.COLUMN_PROFILE,
    bronze.parse_month: bronze_sql.MONTH_FORMATS,
    bronze.amount_format_audit: bronze_sql.AMOUNT_ISSUES,
    silver.silver_clean: silver_sql.CLEAN_ROWS,
    silver.silver_rejects: silver_sql.REJECTED_ROWS,
    silver.bronze_to_silver: silver_sql.MERGED_TABLE,
    silver.merge_actions: silver_sql.MERGE_ACTIONS_SQL,
    silver.merge_duplicate_keys: silver_sql.DUPLICATE_KEYS_SQL,
    silver.merge_ignored_changes: silver_sql.MISSED_UPDATES_SQL,
    silver.silver_change_feed: silver_sql.CHANGE_FEED_SQL,
    silver.silver_history: silver_sql.HISTORY_SQL,
    silver.restatement_impact: silver_sql.RESTATEMENT_IMPACT_SQL,
    silver.file_load_reconciliation: silver_sql.FILE_RECONCILIATION_SQL,
    silver.legacy_bronze_clean: silver_sql.CLEAN_LEGACY_ROWS_SQL,
    silver.legacy_monthly_totals: silver_sql.LEGACY_MONTHLY_TOTALS_SQL,
    silver.legacy_code_backfill: silver_sql.BACKFILLED_CODES_SQL,
    silver.legacy_name_matching: silver_sql.MATCHED_NAMES_SQL,
    silver.full_history_totals: silver_sql.YEARLY_HISTORY_SQL,
    silver.merge_error_capture: silver_sql.MERGE_STATUSES_SQL,
    gold.gold_aggregate: gold_sql.MONTHLY_AGGREGATE,
    gold.silver_to_gold: gold_sql.AGGREGATE_AFTER_TWO_RUNS,
    gold.gold_load_audit: gold_sql.LOAD_CHECKS,
    gold.gold_reconciliation: gold_sql.UNAGGREGATED_PAYMENTS,
    gold.gold_delta_refresh: gold_sql.CHANGED_GROUPS,
    gold.gold_stale_rows: gold_sql.STALE_ROWS,
    gold.gold_monthly_ranking: gold_sql.MONTHLY_RANKING,
    gold.gold_restos_flag: gold_sql.CARRY_OVER_FLAGS,
    gold.gold_efficiency_class: gold_sql.EFFICIENCY_CLASSES,
    gold.gold_cross_alert: gold_sql.CROSS_ALERTS,
    gold.alerts_by_level: gold_sql.CRITICAL_WORK_LIST,
    gold.gold_monthly_evolution: gold_sql.MONTHLY_EVOLUTION,
    gold.gold_top_five_recent: gold_sql.TOP_RECENT_PAYERS,
    plans.nightly_run: plans_sql.AGGREGATE_AFTER_NIGHTLY_RUN,
    plans.nightly_run_exact: plans_sql.AGGREGATE_AFTER_EXACT_RUN,
    plans.nightly_run_restart: plans_sql.RESTART_LOG,
    plans.legacy_files_to_gold: plans_sql.LEGACY_AGGREGATE,
    plans.load_rollback: plans_sql.ROLLED_BACK_KEYS,
    plans.bronze_load_incremental: plans_sql.INCREMENTAL_LOADS,
    reports.report_ranking: reports_sql.PAYMENT_RANKING,
    reports.report_restos: reports_sql.CARRY_OVER_RISK,
    reports.report_execucao: reports_sql.BUDGET_EXECUTION,
    reports.report_alertas: reports_sql.CRITICAL_ALERTS,
    reports.publish_reports: reports_sql.CONTROL_TOTALS,
    reports.publish_layers: gold_sql.LAYER_TOTALS,
    reports.validated_release: reports_sql.RELEASES,
    reports.ministry_scorecard: reports_sql.SCORECARD,
    reports.monthly_execution_ratios: reports_sql.STAGE_RATIOS,
    reports.alert_changes_after_merge: reports_sql.ALERT_CHANGES,
    quality.dq_silver_suite: quality_sql.SILVER_TEST_RESULTS,
    quality.dq_report_suite: quality_sql.MONTHLY_VIEW_TEST_RESULTS,
    quality.dq_dashboard_suite: quality_sql.REPORT_TEST_RESULTS,
    quality.dq_failing_rows: quality_sql.FAILING_ROWS,
    quality.dq_accepted_values: quality_sql.INVALID_GRADES,
    quality.dq_freshness: quality_sql.FRESHNESS,
    quality.dq_relationships: quality_sql.ORPHAN_VALUES,
    quality.dq_business_key: quality_sql.DUPLICATE_SILVER_KEYS,
    quality.reporting_gaps: quality_sql.MISSING_MONTHS,
    quality.ministry_name_variants: quality_sql.NAME_VARIANTS,
    quality.load_audit: quality_sql.LOAD_SUMMARIES,
    analytics.efficiency_score: analytics_sql.EFFICIENCY_SCORES,
    analytics.lowest_execution_ministries: analytics_sql.LOWEST_EXECUTION,
    analytics.spending_rollup: analytics_sql.SPENDING_ROLLUP,
    analytics.restos_top_bodies: analytics_sql.TOP_BODIES_BY_CARRY_OVER,
    analytics.over_execution_watch: analytics_sql.OVER_EXECUTION,
    analytics.body_spending_concentration: analytics_sql.SPENDING_CONCENTRATION,
    analytics.body_identity_groups: analytics_sql.IDENTITY_GROUPS,
    analytics.execution_year_to_date: analytics_sql.YEAR_TO_DATE,
    analytics.restos_carry_forward: analytics_sql.CARRY_OVER_BALANCE,
    analytics.alert_streaks: analytics_sql.ALERT_STREAKS,
    analytics.spending_anomalies: analytics_sql.PAYMENT_ANOMALIES,
    analytics.audit_sample: analytics_sql.AUDIT_SAMPLE,
    streaming.stream_files_to_silver: streaming_sql.LAST_DELIVERED_STATEMENTS_SQL,
    streaming.stream_silver_upsert: streaming_sql.LIVE_STATEMENTS_SQL,
    streaming.stream_gold_totals: streaming_sql.LIVE_TOTALS_SQL,
    streaming.stream_critical_alerts: streaming_sql.RAISED_ALERTS_SQL,
    streaming.stream_load_quality: streaming_sql.LOAD_QUALITY_SQL,
    streaming.stream_delivery_sessions: streaming_sql.DELIVERY_SESSIONS_SQL,
    streaming.stream_record_dedup: streaming_sql.DISTINCT_RECORDS_SQL,
}

# Spark configuration per dataset. The edge-case data uses multiple partitions and a time zone with DST.
SPARK_CONF_BY_DATASET = {
    "sample_dir": {},
    "odd_dir": {
        **MANY_PARTITIONS_CONF,
        "spark.sql.session.timeZone": "America/New_York",
    },
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=SPARK_CONF_BY_DATASET)
def comparisons(spark, request) -> Iterator[dict[Callable, Future]]:
    """Run the comparisons for all selected queries concurrently; running them serially would leave most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    selected_queries = [
        case["query"] for case in cases if case["comparisons"] == request.param
    ]

    def compare_with_reference(query: Callable) -> None:
        assert_matches_sql(
            query(spark, data_dir), REFERENCE_SQL_BY_QUERY[query], data_dir
        )

    with changed_settings(
        spark, SPARK_CONF_BY_DATASET[request.param]
    ), ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(compare_with_reference, query)
            for query in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
