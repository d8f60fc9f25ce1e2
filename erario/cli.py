"""CLI with one subcommand per scheduled or ad hoc job. Exits with status 1 on failure."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.gold.aggregate import refresh_gold
from erario.plans.legacy import run_legacy_steps
from erario.plans.nightly import run_nightly_steps
from erario.plans.rollback import roll_back_load
from erario.plans.steps import SUCCESS, StepStatus, read_run_log, run_chain
from erario.quality import suites
from erario.quality.freshness import freshness, summarize_loads
from erario.quality.integrity import reconcile_monthly_payments
from erario.quality.rules import run_suites
from erario.reports.definitions import REPORTS
from erario.reports.layers import CONTROL_COLUMNS, publish_layers
from erario.reports.publish import publish, validate_and_publish, screen
from erario.schemas import GOLD_LOADED_AT, RAW_LOADED_AT, SILVER_LOADED_AT
from erario.session import build_session
from erario.silver.backfill import run_backfill
from erario.sources.deliveries import LandingFolder
from erario.streaming.batches import run_available_now
from erario.streaming.statements import watch_folder
from erario.views import MODELS, build_model, register_views
from erario.warehouse import Warehouse

Query = Callable[[SparkSession, str], DataFrame]
Command = Callable[[SparkSession, Namespace], bool]

_QUERY_PACKAGES = (
    "bronze",
    "silver",
    "gold",
    "plans",
    "reports",
    "quality",
    "analytics",
    "streaming",
)
_MODEL_RULES = {**suites.REPORT_RULES, **suites.MONTHLY_VIEW_RULES}
_TESTED_MODELS = (suites.SILVER, *MODELS)


def named_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"erario.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in named_queries().items():
            print(f"{name}: {_docstring_summary(query)}")
        return 0
    spark = build_session(options.master, dict(options.conf))
    return 0 if options.run(spark, options) else 1


def _nightly(spark: SparkSession, options: Namespace) -> bool:
    """Ingest the landing folder, merge new rows into silver and refresh gold, printing each step's status."""
    warehouse = _warehouse(spark, options)
    landing = _landing(spark, options)
    return _report_steps(
        run_nightly_steps(
            warehouse,
            landing,
            datetime.now(),
            repair=options.repair,
            exact=options.exact,
        )
    )


def _legacy(spark: SparkSession, options: Namespace) -> bool:
    """Load landing files in the legacy seven-column layout into their own silver and gold tables."""
    return _report_steps(
        run_legacy_steps(
            _warehouse(spark, options), _landing(spark, options), datetime.now()
        )
    )


def _backfill(spark: SparkSession, options: Namespace) -> bool:
    """Backfill missed nightly loads, log each night's changes and refresh the gold table."""
    warehouse = _warehouse(spark, options)
    now = datetime.now()
    jobs = {
        "backfill": lambda: run_backfill(warehouse, now),
        "aggregate": lambda: refresh_gold(warehouse, now),
    }
    return _report_steps(run_chain(warehouse, jobs))


def _rollback(spark: SparkSession, options: Namespace) -> bool:
    """Roll back the raw rows of one load date and show the outcome for each key sourced from them."""
    _write_or_show(
        roll_back_load(_warehouse(spark, options), options.day, datetime.now()), options
    )
    return True


def _audit(spark: SparkSession, options: Namespace) -> bool:
    """Print each layer's row count and latest load time; fail if gold payments do not reconcile with silver."""
    warehouse = _warehouse(spark, options)
    for layer, loaded_at in (
        ("raw", RAW_LOADED_AT),
        ("silver", SILVER_LOADED_AT),
        ("gold", GOLD_LOADED_AT),
    ):
        summary = summarize_loads(getattr(warehouse, layer).read(), loaded_at).first()
        print(f"{layer}: {summary.row_count} rows, newest load {summary.newest_load}")
    reconciliation = reconcile_monthly_payments(
        warehouse.silver.read(), warehouse.gold.read()
    )
    stale_month_count = reconciliation.filter(F.col("pago_inexplicado") != 0).count()
    print(f"{stale_month_count} months of the aggregate are out of date")
    return not stale_month_count


def _layers(spark: SparkSession, options: Namespace) -> bool:
    """Publish the silver table, gold table and monthly views to the catalog for use by other tools."""
    publish_layers(_warehouse(spark, options))
    for name in CONTROL_COLUMNS:
        print(f"published {options.database}.{name}")
    return True


def _watch(spark: SparkSession, options: Namespace) -> bool:
    """Ingest files as they arrive in the landing folder, keeping the silver table up to date."""
    writer = watch_folder(_warehouse(spark, options), _landing(spark, options))
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)
    return True


def _publish(spark: SparkSession, options: Namespace) -> bool:
    """Publish the dashboard reports as catalog tables."""
    warehouse = _warehouse(spark, options)
    report_names = options.report or REPORTS
    silver = warehouse.silver.read()
    if options.gate == "screen":
        silver, _ = screen(warehouse, silver, options.silver_rules)
    if options.gate:
        result = validate_and_publish(
            warehouse, silver, report_names, options.silver_rules
        )
        result.quality.signal_failure(strict=False)
        published = result.published
    else:
        published = publish(warehouse, silver, report_names)
    for name in published:
        print(f"published {warehouse.database}.{name}")
    return bool(published)


def _test(spark: SparkSession, options: Namespace) -> bool:
    """Run the data quality tests; fail if any test fails."""
    warehouse = _warehouse(spark, options)
    silver = warehouse.silver.read()
    models = {
        name: (
            (build_model(warehouse, name), _MODEL_RULES[name])
            if name in MODELS
            else (silver, options.silver_rules)
        )
        for name in options.model or _TESTED_MODELS
    }
    report = run_suites(models, {suites.SILVER: silver})
    report.to_frame(spark).show(len(report.outcomes), truncate=False)
    return report.passed


def _freshness(spark: SparkSession, options: Namespace) -> bool:
    """Check the freshness of the silver table; fail after 49 hours without a load."""
    warehouse = _warehouse(spark, options)
    check_times = [datetime.now()]
    if options.by_run_log:
        merge_runs = read_run_log(warehouse).filter(
            (F.col("step") == "clean") & (F.col("status") == SUCCESS)
        )
        result = freshness(merge_runs, check_times, loaded_at="ended_at").first()
    else:
        result = freshness(warehouse.silver.read(), check_times).first()
    print(f"{result.status}: newest load {result.newest_load}")
    return result.status != "error"


def _sql(spark: SparkSession, options: Namespace) -> bool:
    """Run a Spark SQL query on the warehouse's tables."""
    register_views(_warehouse(spark, options), options.view or ())
    _write_or_show(spark.sql(options.statement), options)
    return True


def _query(spark: SparkSession, options: Namespace) -> bool:
    """Run a named query on a folder of input tables."""
    _write_or_show(named_queries()[options.name](spark, options.data_dir), options)
    return True


def _warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.database)


def _landing(spark: SparkSession, options: Namespace) -> LandingFolder:
    return LandingFolder(spark, options.landing, options.pattern)


def _report_steps(steps: Iterable[StepStatus]) -> bool:
    for step in steps:
        print(step.to_json())
        if step.status != SUCCESS:
            return False
    return True


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> ArgumentParser:
    warehouse_args = ArgumentParser(add_help=False)
    warehouse_args.add_argument("warehouse", help="the warehouse's root folder")
    warehouse_args.add_argument(
        "--database", default="erario", help="the catalog database of what is published"
    )
    landing_args = ArgumentParser(add_help=False)
    landing_args.add_argument("landing", help="the folder in which files are delivered")
    landing_args.add_argument(
        "--pattern", default="*", help="take only the file names that match"
    )
    rule_args = ArgumentParser(add_help=False)
    rule_args.add_argument(
        "--allow-cancellations",
        dest="silver_rules",
        action="store_const",
        const=suites.LENIENT_SILVER_RULES,
        default=suites.SILVER_RULES,
        help="only warn of negative commitments in the typed table",
    )
    output_args = ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    parser = ArgumentParser(prog="erario", description=__doc__)
    parser.add_argument(
        "--master",
        help="the Spark master; by default spark-submit's, or else the local machine",
    )
    parser.add_argument(
        "--conf",
        action="append",
        nargs=2,
        default=[],
        metavar=("KEY", "VALUE"),
        help="override a session setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=_docstring_summary(handler),
            description=_docstring_summary(handler),
        )
        subparser.set_defaults(run=handler)
        return subparser

    nightly_cmd = add_command("nightly", _nightly, warehouse_args, landing_args)
    nightly_cmd.add_argument(
        "--repair",
        action="store_true",
        help="adapt to changed separators, encodings and headers",
    )
    nightly_cmd.add_argument(
        "--exact",
        action="store_true",
        help="merge every difference, corrected names included",
    )
    add_command("legacy", _legacy, warehouse_args, landing_args)
    add_command("backfill", _backfill, warehouse_args)
    rollback_cmd = add_command("rollback", _rollback, warehouse_args, output_args)
    rollback_cmd.add_argument(
        "day", type=date.fromisoformat, help="the load day, such as 2026-02-16"
    )
    add_command("audit", _audit, warehouse_args)
    add_command("layers", _layers, warehouse_args)
    watch_cmd = add_command("watch", _watch, warehouse_args, landing_args)
    watch_cmd.add_argument(
        "--every",
        help="keep watching at this interval, such as '5 minutes', instead of stopping",
    )
    publish_cmd = add_command("publish", _publish, warehouse_args, rule_args)
    publish_cmd.add_argument(
        "--report", action="append", choices=REPORTS, help="only this one; repeatable"
    )
    publish_cmd.add_argument(
        "--gate",
        choices=("block", "screen"),
        help="on failing rows, stop or quarantine them",
    )
    test_cmd = add_command("test", _test, warehouse_args, rule_args)
    test_cmd.add_argument(
        "--model",
        action="append",
        choices=_TESTED_MODELS,
        help="only this one; repeatable",
    )
    freshness_cmd = add_command("freshness", _freshness, warehouse_args)
    freshness_cmd.add_argument(
        "--by-run-log",
        action="store_true",
        help="count a merge even if it inserted nothing",
    )
    sql_cmd = add_command("sql", _sql, warehouse_args, output_args)
    sql_cmd.add_argument("statement")
    sql_cmd.add_argument(
        "--view",
        action="append",
        choices=MODELS,
        help="also offer this report; repeatable",
    )
    query_cmd = add_command("query", _query, output_args)
    query_cmd.add_argument(
        "name", choices=named_queries(), metavar="name", help="see the list command"
    )
    query_cmd.add_argument("data_dir", help="the folder of input tables")
    subparsers.add_parser("list", help="List the named queries.")
    return parser
