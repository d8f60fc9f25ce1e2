"""Append new deliveries to the raw table exactly once, quarantining malformed lines."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.bronze.lines import read_lines
from erario.functions.times import wall_clock
from erario.operators.ranking import with_running_totals
from erario.schemas import RAW_LOADED_AT, ROW_ID, SOURCE_FILE
from erario.session import broadcast_if_small, cached, run_concurrently
from erario.sources.deliveries import (
    ARRIVAL_COLUMNS,
    DeliverySource,
    deduplicate_deliveries,
)
from erario.sources.table import StoredTable
from erario.warehouse import LOAD_NO, LegacyTables, Warehouse

# Keeps a small load from writing one tiny file per shuffle partition.
MIN_BYTES_PER_TASK = 2**20

_ARRIVAL = list(ARRIVAL_COLUMNS)
_MAX_FILTER_FILE_NAMES = 1_000


@dataclass(frozen=True)
class LoadCounts:
    files_taken: int = 0
    rows_inserted: int = 0
    rows_rejected: int = 0
    rows_updated: ClassVar[int] = 0


def load_deliveries(
    warehouse: Warehouse | LegacyTables,
    deliveries: DeliverySource,
    run_time: datetime,
    reader: Callable[[DataFrame], DataFrame] = read_lines,
) -> LoadCounts:
    """Load new deliveries, deduplicated by name and content, into the raw table and quarantine invalid lines.

    Each load writes one partition per table, keyed by its load number. Deliveries are marked as seen
    in the final step, so retries are idempotent: an interrupted load reuses its number and overwrites
    its own partitions. The contents of earlier deliveries are not read again.
    """
    seen_snapshot = warehouse.seen_deliveries.snapshot()
    load_no = seen_snapshot.version + 1
    seen = warehouse.seen_deliveries.read(at=seen_snapshot)
    scan_filter = (
        _build_scan_filter(deliveries.arrivals().join(seen, _ARRIVAL, "left_anti"))
        if seen_snapshot.version
        else F.lit(True)
    )
    if scan_filter is None:
        return LoadCounts()

    batch = deliveries.open(scan_filter)
    new_files = _with_id_ranges(deduplicate_deliveries(batch.files, seen))
    new_file_count, new_bytes = new_files.agg(
        F.count("*"), F.zeroifnull(F.sum("size_bytes"))
    ).first()
    id_ranges = broadcast_if_small(
        new_files.select("file_id", "ids_before"), new_file_count
    )
    lines = reader(batch.lines.join(id_ranges, "file_id")).coalesce(
        new_bytes // MIN_BYTES_PER_TASK + 1
    )
    rows_inserted, rows_rejected = _write_lines(warehouse, lines, load_no, run_time)

    arrivals = batch.files.join(seen, _ARRIVAL, "left_anti").withColumn(
        LOAD_NO, F.lit(load_no)
    )
    warehouse.seen_deliveries.replace(arrivals, [str(load_no)], after=seen_snapshot)
    return LoadCounts(new_file_count, rows_inserted, rows_rejected)


def _build_scan_filter(unseen: DataFrame) -> Column | None:
    """Return a scan predicate matching all ``unseen`` deliveries and few others, or None if ``unseen`` is empty."""
    earliest = unseen.orderBy("recebido_em").limit(_MAX_FILTER_FILE_NAMES + 1).collect()
    if not earliest:
        return None
    time_filter = F.col("recebido_em") >= wall_clock(earliest[0].recebido_em)
    if len(earliest) > _MAX_FILTER_FILE_NAMES:
        return time_filter
    return time_filter & F.col("file_id").isin(
        [delivery.file_id for delivery in earliest]
    )


def _with_id_ranges(files: DataFrame) -> DataFrame:
    """Reserve a row id range per file in arrival order, using byte size as an upper bound on line count."""
    arrival_order = {"recebido_em": F.asc, "file_id": F.asc}
    with_totals = with_running_totals(
        files, {"ids_through": F.col("size_bytes")}, arrival_order
    )
    return with_totals.withColumn(
        "ids_before", F.col("ids_through") - F.col("size_bytes")
    )


def _write_lines(
    warehouse: Warehouse | LegacyTables,
    lines: DataFrame,
    load_no: int,
    run_time: datetime,
) -> tuple[int, int]:
    """Write one load's valid and rejected lines and return both counts.

    Row ids start above those of earlier loads and increase by arrival order, then line number.
    """
    lines = lines.withColumns(
        {
            ROW_ID: F.col("ids_before")
            + F.col("line_no")
            + _last_row_id(warehouse.raw, load_no),
            SOURCE_FILE: F.col("arquivo"),
            RAW_LOADED_AT: wall_clock(run_time),
            LOAD_NO: F.lit(load_no),
        }
    )
    is_valid = F.col("reason").isNull()
    partition = [str(load_no)]
    with cached(lines):
        counts = lines.agg(F.count_if(is_valid), F.count_if(~is_valid)).first()
        run_concurrently(
            lines.sparkSession,
            [
                lambda: warehouse.raw.replace(lines.filter(is_valid), partition),
                lambda: warehouse.rejected_lines.replace(
                    lines.filter(~is_valid), partition
                ),
            ],
        )
    return tuple(counts)


def _last_row_id(raw: StoredTable, load_no: int) -> int:
    """Return the maximum row id before ``load_no``. Ids increase, so only the latest prior load is read."""
    prior_loads = [
        number for number in map(int, raw.snapshot().folders) if number < load_no
    ]
    return (
        raw.read([str(max(prior_loads))]).agg(F.zeroifnull(F.max(ROW_ID))).first()[0]
        if prior_loads
        else 0
    )
