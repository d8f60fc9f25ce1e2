"""Streaming results must match a single batch run, regardless of micro-batch boundaries, restarts and replays."""

import os
import time
from pathlib import Path

import pytest

from erario.schemas import BRONZE_JSON, MINISTRY, SOURCE_FILE, BUSINESS_COLUMNS
from erario.session import create_small_dataframe
from erario.sources import inputs
from erario.sources.table import Snapshot
from erario.streaming import alerts, crosscheck, monitors, records, statements
from erario.streaming.batches import LAST_BATCH, is_batch_applied, run_available_now
from erario.warehouse import LOAD_NO, Warehouse
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.odd_tables import generate_edge_case_records, write_table
from tests.support.rows import EARLIER, make_raw_row


def keep_totals(warehouse, raw):
    return statements.keep_statements(warehouse, raw, with_totals=True)


def make_table_reader(get_table):
    return lambda warehouse: get_table(warehouse).read().drop(LOAD_NO)


def delivered_statements(warehouse):
    return warehouse.silver.read().select(*BUSINESS_COLUMNS, SOURCE_FILE)


def remove_last_batch_commit(warehouse: Warehouse) -> None:
    """Delete the last checkpoint commit to simulate a crash just after a micro-batch writes its tables."""
    max(Path(warehouse.root).glob("streams/*/commits/[0-9]*")).unlink()
    max(Path(warehouse.root).glob("streams/*/commits/.*.crc")).unlink()


@pytest.mark.parametrize(
    ("job", "source", "result", "sql"),
    [
        (
            statements.ingest_deliveries,
            inputs.DELIVERIES,
            delivered_statements,
            crosscheck.LAST_DELIVERED_STATEMENTS_SQL,
        ),
        (
            statements.keep_statements,
            inputs.BRONZE,
            make_table_reader(statements.live_statements),
            crosscheck.LIVE_STATEMENTS_SQL,
        ),
        (
            keep_totals,
            inputs.BRONZE,
            make_table_reader(statements.live_totals),
            crosscheck.LIVE_TOTALS_SQL,
        ),
        (
            alerts.watch_alerts,
            inputs.BRONZE,
            alerts.raised_alerts,
            crosscheck.RAISED_ALERTS_SQL,
        ),
        (
            monitors.watch_load_quality,
            inputs.BRONZE,
            make_table_reader(monitors.load_quality),
            crosscheck.LOAD_QUALITY_SQL,
        ),
        (
            monitors.watch_delivery_stretches,
            inputs.BRONZE,
            make_table_reader(monitors.delivery_stretches),
            crosscheck.DELIVERY_SESSIONS_SQL,
        ),
        (
            records.land_records,
            inputs.BRONZE_JSON,
            make_table_reader(records.landed_records),
            crosscheck.DISTINCT_RECORDS_SQL,
        ),
    ],
    ids=[
        "deliveries",
        "statements",
        "totals",
        "alerts",
        "load_quality",
        "stretches",
        "records",
    ],
)
def test_stream_matches_batch_sql_after_restarts_and_replays(
    spark, warehouse, tmp_path, job, source, result, sql
):
    rows = generate_edge_case_records(seed=3)[source]
    if source is inputs.DELIVERIES:
        rows.sort(key=lambda row: (row[2], row[0]))
    chunk_size = len(rows) // 3

    def run_stream() -> None:
        run_available_now(
            job(warehouse, source.stream(spark, str(tmp_path), files_per_batch=1))
        )

    write_table(tmp_path, source, rows[:chunk_size], "first")
    run_stream()
    write_table(tmp_path, source, rows[chunk_size:-chunk_size], "second")
    write_table(tmp_path, source, [], "empty")
    remove_last_batch_commit(warehouse)
    run_stream()
    write_table(tmp_path, source, rows[-chunk_size:], "third")
    run_stream()
    remove_last_batch_commit(warehouse)
    run_stream()
    assert_matches_sql(result(warehouse), sql, str(tmp_path))


def test_restart_with_lost_checkpoint_is_rejected():
    with pytest.raises(RuntimeError, match="checkpoint lost"):
        is_batch_applied(0, Snapshot(marks={LAST_BATCH: 5}))


@pytest.fixture
def arrive(spark, warehouse, tmp_path):
    def ingest_row(job, row: tuple) -> None:
        write_table(tmp_path, inputs.BRONZE, [row], f"row-{row[0]}")
        run_available_now(job(warehouse, inputs.BRONZE.stream(spark, str(tmp_path))))

    return ingest_row


def test_restatement_clears_alert_and_late_row_does_not_reopen_it(warehouse, arrive):
    steps = [
        (5, "30", (5, 30, "open")),
        (9, "10", (5, 30, "cleared")),
        (2, "80", (2, 80, "cleared")),
    ]
    for row_id, carried, expected in steps:
        arrive(alerts.watch_alerts, make_raw_row(row_id, carried=carried))
        alerts_df = alerts.raised_alerts(warehouse)
        assert_same_rows(
            alerts_df.select("first_alert_id", "pior_percentual", "status"), [expected]
        )


def test_reassigning_agency_moves_its_total_to_new_ministry(warehouse, arrive):
    for row_id, ministry in enumerate(["Old", "New", None]):
        arrive(keep_totals, make_raw_row(row_id, ministry=ministry, paid="7"))
        totals_df = (
            statements.live_totals(warehouse).read().select(MINISTRY, "total_pago")
        )
        assert_same_rows(totals_df, [(ministry, 7)] if ministry else [])


def test_stream_reads_file_with_month_old_modification_time(
    spark, warehouse, arrive, tmp_path
):
    arrive(statements.keep_statements, make_raw_row(1, "on time"))
    write_table(tmp_path, inputs.BRONZE, [make_raw_row(2, "late")], "late")
    (late_file,) = tmp_path.glob("*.parquet/late*")
    os.utime(late_file, (0, time.time() - 30 * 86400))
    run_available_now(
        statements.keep_statements(
            warehouse, inputs.BRONZE.stream(spark, str(tmp_path))
        )
    )
    assert statements.live_statements(warehouse).read().count() == 2


def test_batch_does_not_rewrite_delivery_sessions_of_other_ministries(
    warehouse, arrive
):
    arrive(monitors.watch_delivery_stretches, make_raw_row(1, ministry="Saúde"))
    (first_location,) = monitors.delivery_stretches(warehouse).locations()
    arrive(monitors.watch_delivery_stretches, make_raw_row(2, ministry="Defesa"))
    assert first_location in monitors.delivery_stretches(warehouse).locations()


def test_landed_records_are_compacted_and_range_reads_prune_directories(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(records, "FAN_IN", 2)
    table = records.landed_records(warehouse)
    for batch_id in range(7):
        ids = [10 * batch_id, 10 * batch_id + 1, *([0, 21] if batch_id == 3 else [])]
        records.land_batch(
            table,
            create_small_dataframe(
                spark, [(n, "{}", EARLIER) for n in ids], BRONZE_JSON
            ),
            batch_id,
        )
    assert sorted(row[0] for row in table.read().collect()) == [
        10 * n + offset for n in range(7) for offset in (0, 1)
    ]
    assert len(table.locations()) == 3
    files = records.read_records_in_range(table, table.snapshot(), 41, 50).inputFiles()
    assert len({Path(file).parent for file in files}) == 1
    assert (
        records.read_records_in_range(table, table.snapshot(), 70, 80).inputFiles()
        == []
    )
