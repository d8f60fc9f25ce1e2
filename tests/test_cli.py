"""End-to-end CLI tests, from file ingestion to published reports."""

import json
import os

import pytest

from erario.cli import main, named_queries
from erario.schemas import PAID
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    TONIGHT,
    content,
    line,
    make_raw_row,
    make_bronze_df,
    typed_row,
    make_silver_df,
)


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "despesas (março).csv").write_bytes(
        content(line("a", ministry="Saúde"), line("b", ministry="Saúde"))
    )
    return landing_dir


def test_ingests_files_and_publishes_ranking(spark, warehouse, landing, capsys):
    assert main(["freshness", warehouse.root]) == 1
    assert main(["nightly", warehouse.root, str(landing)]) == 0
    steps = [json.loads(text) for text in capsys.readouterr().out.splitlines()[1:]]
    assert [(step["step"], step["rows_inserted"]) for step in steps] == [
        ("load", 2),
        ("clean", 2),
        ("aggregate", 1),
    ]

    assert main(["freshness", warehouse.root]) == 0
    assert main(["freshness", warehouse.root, "--by-run-log"]) == 0
    assert main(["test", warehouse.root]) == 0
    assert (
        main(
            [
                "publish",
                warehouse.root,
                "--database",
                warehouse.database,
                "--gate",
                "block",
            ]
        )
        == 0
    )
    ranking_df = spark.table(f"{warehouse.database}.report_ranking")
    assert_same_rows(
        ranking_df.select("nome_ministerio", "total_pago"), [("Saúde", 100)]
    )
    assert_same_rows(
        warehouse.silver.read().select("arquivo_origem").distinct(),
        [("despesas (março).csv",)],
    )


def test_invalid_rows_fail_quality_tests_and_block_release(spark, warehouse, landing):
    (landing / "semicolons.csv").write_bytes(
        content(line("c", paid="-1,00")).replace(b"\t", b";")
    )
    assert main(["nightly", warehouse.root, str(landing), "--repair"]) == 0
    assert main(["test", warehouse.root, "--model", "silver"]) == 1
    publish_args = [
        "publish",
        warehouse.root,
        "--database",
        warehouse.database,
        "--report",
        "report_restos",
        "--gate",
    ]
    assert main([*publish_args, "block"]) == 1
    assert main([*publish_args, "screen"]) == 0


def test_allow_cancellations_downgrades_failure_to_warning(spark, warehouse, capsys):
    warehouse.import_silver(
        make_silver_df(
            spark, [typed_row("a", paid=1), typed_row("b", committed=-30, paid=0)]
        )
    )
    test_args = ["test", warehouse.root, "--model", "silver"]
    assert main(test_args) == 1
    assert main([*test_args, "--allow-cancellations"]) == 0
    assert "warn" in capsys.readouterr().out

    publish_args = [
        "publish",
        warehouse.root,
        "--database",
        warehouse.database,
        "--report",
        "report_ranking",
    ]
    assert main([*publish_args, "--gate", "screen", "--allow-cancellations"]) == 0
    assert (
        spark.table(f"{warehouse.database}.report_ranking").first().total_empenhado
        == 70
    )


@pytest.mark.parametrize(
    ("command", "table", "paid"),
    [("nightly", "gold", "total_pago"), ("watch", "silver", PAID)],
)
def test_loads_overwritten_and_backdated_files(
    spark, warehouse, landing, command, table, paid
):
    main([command, warehouse.root, str(landing)])
    (file,) = landing.iterdir()
    file.write_bytes(content(line("a", ministry="Saúde", paid="60,00")))
    os.utime(file, (file.stat().st_atime, file.stat().st_mtime + 60))
    (landing / "backfill.csv").write_bytes(
        content(line("c", ministry="Saúde", paid="1,00"))
    )
    os.utime(landing / "backfill.csv", (0, file.stat().st_mtime - 30 * 86400))
    main([command, warehouse.root, str(landing)])
    assert_same_rows(getattr(warehouse, table).read().groupBy().sum(paid), [(111,)])


def test_audit_backfill_rollback_and_layers_commands(spark, warehouse, landing, capsys):
    warehouse.import_silver(make_silver_df(spark, [typed_row(paid=1)]))
    warehouse.import_raw(
        make_bronze_df(
            spark,
            [make_raw_row(1, paid="2"), make_raw_row(2, paid="3", loaded=TONIGHT)],
        )
    )
    assert main(["audit", warehouse.root]) == 1
    assert main(["backfill", warehouse.root]) == 0
    assert main(["rollback", warehouse.root, str(TONIGHT.date())]) == 0
    assert main(["legacy", warehouse.root, str(landing)]) == 0
    assert main(["audit", warehouse.root]) == 0
    assert "gold: 1 rows" in capsys.readouterr().out
    assert main(["layers", warehouse.root, "--database", warehouse.database]) == 0
    assert spark.table(f"{warehouse.database}.gold").first().total_pago == 2


def test_watched_files_can_be_queried_in_sql(spark, warehouse, landing, tmp_path):
    assert main(["watch", warehouse.root, str(landing)]) == 0
    statement = "SELECT restos_mes, (SELECT count(*) FROM raw) AS n FROM report_alertas"
    assert (
        main(
            [
                "sql",
                warehouse.root,
                statement,
                "--view",
                "report_alertas",
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), [(60, 2)])


def test_named_queries_are_listed_and_run(spark, sample_dir, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(named_queries())
    assert main(["query", "load_audit", sample_dir]) == 0
    assert "despesas_silver" in capsys.readouterr().out
