from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from erario.session import create_small_dataframe
from erario.sources.table import (
    ConcurrentWriteError,
    Partitioning,
    format_partition_label,
)
from tests.support.compare import assert_same_rows
from tests.support.rows import FEBRUARY, JANUARY

SCHEMA = "month date, n int"
INITIAL_ROWS = [(JANUARY, 1), (FEBRUARY, 2), (None, 3)]


@pytest.fixture
def rows(spark):
    return lambda *records: create_small_dataframe(spark, records, SCHEMA)


@pytest.fixture
def table(warehouse, rows):
    numbers_table = warehouse.table(
        "numbers", StructType.fromDDL(SCHEMA), Partitioning("month")
    )
    numbers_table.replace(rows(*INITIAL_ROWS))
    return numbers_table


def test_partition_overwrite_preserves_files_of_other_partitions(table, rows):
    other_partitions = [format_partition_label(FEBRUARY), format_partition_label(None)]
    original_locations = table.locations(other_partitions)
    table.replace(rows((JANUARY, 9)), [format_partition_label(JANUARY)])
    assert_same_rows(table.read(), [(JANUARY, 9), (FEBRUARY, 2), (None, 3)])
    assert table.locations(other_partitions) == original_locations


def test_reads_have_snapshot_isolation(table, rows):
    snapshot_df = table.read()
    table.replace(rows())
    assert_same_rows(snapshot_df, INITIAL_ROWS)
    assert table.read().isEmpty()
    assert len(table.superseded_locations()) == 2


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "n", F.when(F.col("n") == 2, F.raise_error("made-up failure")).otherwise(0)
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        table.replace(failing_df)
    assert_same_rows(table.read(), INITIAL_ROWS)


def test_write_from_stale_snapshot_is_rejected(table, rows):
    stale_snapshot = table.snapshot()
    table.replace(rows((JANUARY, 5)))
    with pytest.raises(ConcurrentWriteError):
        table.replace(rows((JANUARY, 6)), after=stale_snapshot)
    assert_same_rows(table.read(), [(JANUARY, 5)])


def test_rows_outside_overwritten_partitions_are_rejected(table, rows):
    with pytest.raises(ValueError, match="2025-02-01"):
        table.replace(rows((FEBRUARY, 9)), [format_partition_label(JANUARY)])
    assert_same_rows(table.read(), INITIAL_ROWS)


def test_snapshot_returns_latest_version(table):
    for version in range(2, 20):
        table.mark(table.snapshot(), {"progress": version})
        assert (table.snapshot().version, table.snapshot().marks) == (
            version,
            {"progress": version},
        )


def test_consumer_reads_each_change_exactly_once(warehouse, table, rows):
    consumer = warehouse.table("copy", table.schema)
    initial_changes = table.changes_unseen_by(consumer)
    consumer.replace(initial_changes.rows, marks=initial_changes.marks)
    assert table.changes_unseen_by(consumer) is None

    table.replace(
        rows((JANUARY, 9)),
        [format_partition_label(JANUARY), format_partition_label(FEBRUARY)],
    )
    incremental_changes = table.changes_unseen_by(consumer)
    assert incremental_changes.partitions == ["2025-01-01", "2025-02-01"]
    assert_same_rows(incremental_changes.rows, [(JANUARY, 9)])


def test_exactly_one_concurrent_commit_succeeds(table):
    barrier = Barrier(6)

    def commit(snapshot):
        barrier.wait()
        return table.commit(snapshot)

    with ThreadPoolExecutor(barrier.parties) as pool:
        for _ in range(20):
            base_snapshot = table.snapshot()
            futures = [
                pool.submit(
                    commit,
                    base_snapshot.followed_by(base_snapshot.folders, {"writer": n}),
                )
                for n in range(barrier.parties)
            ]
            succeeded = [
                future
                for future in futures
                if not isinstance(future.exception(), ConcurrentWriteError)
            ]
            assert [future.result() for future in succeeded] == [table.snapshot()]


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_amend_deletes_only_rows_at_given_positions(
    table, rows, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("erario.sources.table.BROADCAST_ROW_LIMIT", broadcast_limit)
    records = [(month, n) for month in (JANUARY, FEBRUARY, None) for n in range(1100)]
    base_snapshot = table.replace(rows(*records))
    partition_labels = list(base_snapshot.folders)
    deletes_df = table.read_with_places(partition_labels, base_snapshot).filter(
        "n % 3 = 0 AND (month IS NULL OR month(month) = 1)"
    )
    table.amend(deletes_df, rows((FEBRUARY, -1)), partition_labels, after=base_snapshot)
    retained_records = [
        (month, n) for month, n in records if n % 3 or month == FEBRUARY
    ]
    assert_same_rows(table.read(), [*retained_records, (FEBRUARY, -1)])
