"""Tests for loading delivered files into the bronze layer. The malformed files are synthetic."""

import gzip
import os
from random import Random

import pytest
from pyspark.sql import functions as F

from erario.bronze.lines import read_lines
from erario.bronze.load import LoadCounts, load_deliveries
from erario.plans.drills import PlannedStop, inject_commit_failure
from erario.schemas import (
    BODY_TEXT,
    CARRIED_PAID,
    CODE,
    LEGACY_LAYOUT,
    RAW_LOADED_AT,
    ROW_ID,
    SOURCE_FILE,
    VERIFIED,
)
from erario.sources.deliveries import CHUNK_BYTES, UTF8_BOM, LandingFolder
from erario.warehouse import Warehouse
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    EARLIER,
    TOMORROW,
    TONIGHT,
    content,
    deliveries,
    make_delivery,
    line,
    make_lines_df,
)


def collect_ordered_codes(warehouse) -> list[str]:
    return [row[CODE] for row in warehouse.raw.read().orderBy(ROW_ID).collect()]


def test_loads_valid_lines_and_quarantines_invalid_lines(spark, warehouse):
    reasons_by_line = {
        line(body='"open'): "bad_quote",
        line() + "\tx": "field_count",
        line(month="x" * 21): "too_long",
    }
    data = content(line(" 01", body='"São\t""X"""'), "", *reasons_by_line)
    assert load_deliveries(
        warehouse, deliveries(spark, make_delivery(1, data)), TONIGHT
    ) == LoadCounts(1, 1, 3)
    assert_same_rows(
        warehouse.raw.read().select(
            CODE, BODY_TEXT, VERIFIED, CARRIED_PAID, SOURCE_FILE, RAW_LOADED_AT
        ),
        [(" 01", 'São\t"X"', None, None, "1.csv", TONIGHT)],
    )
    assert_same_rows(
        warehouse.rejected_lines.read().select("line_no", "raw_line", "reason"),
        [
            (n, *rejection)
            for n, rejection in enumerate(reasons_by_line.items(), start=4)
        ],
    )


def test_deduplicates_files_by_name_and_content(spark, warehouse):
    files = [make_delivery(1, content(line("a")), "x.csv", TONIGHT)]

    def load_and_count_files(*new_files: tuple) -> int:
        files.extend(new_files)
        return load_deliveries(
            warehouse, deliveries(spark, *files), TOMORROW
        ).files_taken

    assert load_and_count_files() == 1
    assert load_and_count_files() == 0
    assert (
        load_and_count_files(make_delivery(2, content(line("a")), "x.csv", TOMORROW))
        == 0
    )
    assert (
        load_and_count_files(make_delivery(3, content(line("b")), "x.csv", TOMORROW))
        == 1
    )
    assert (
        load_and_count_files(
            make_delivery(4, content(line("a")), "backdated.csv", EARLIER)
        )
        == 1
    )
    assert collect_ordered_codes(warehouse) == ["a", "b", "a"]
    assert warehouse.seen_deliveries.read().count() == 4


@pytest.mark.parametrize("table_name", ["raw", "rejected_lines", "seen_deliveries"])
def test_retry_after_commit_failure_loads_lines_exactly_once(
    spark, warehouse, table_name
):
    first_file = make_delivery(1, content(line("a"), "broken"))
    second_file = make_delivery(2, content(line("b")))
    with pytest.raises(PlannedStop):
        load_deliveries(
            inject_commit_failure(warehouse, table_name),
            deliveries(spark, first_file),
            TONIGHT,
        )
    load_deliveries(warehouse, deliveries(spark, first_file, second_file), TOMORROW)
    assert collect_ordered_codes(warehouse) == ["a", "b"]
    assert warehouse.rejected_lines.read().count() == 1


def test_row_ids_follow_arrival_and_line_order_across_chunks(
    spark, warehouse, many_partitions
):
    codes = [str(n) for n in range(3 * CHUNK_BYTES // len(line()))]
    files = [
        make_delivery(n, content(line(code)), arrived=TONIGHT)
        for n, code in enumerate(codes[-8:])
    ]
    load_deliveries(
        warehouse,
        deliveries(spark, *files, make_delivery(99, content(*map(line, codes[:-8])))),
        TONIGHT,
    )
    assert collect_ordered_codes(warehouse) == codes


def test_parses_legacy_files_with_legacy_layout(spark):
    fields = ("jan/20", "M", "B", "1", "2", "3", "4")
    lines_df = read_lines(
        make_lines_df(spark, content("\t".join(fields), line())), LEGACY_LAYOUT
    )
    assert_same_rows(
        lines_df.select(*LEGACY_LAYOUT.fields, "reason"),
        [(*fields, None), (*[None] * 7, "field_count")],
    )


def test_line_numbers_are_independent_of_chunk_boundaries(spark):
    chunk_line = b"x" * (CHUNK_BYTES - 1)
    oversized_line = b"\xe9" * (2 * CHUNK_BYTES + 5)
    files = [
        chunk_line + b"\n",
        chunk_line + b"\n\n" + chunk_line + b"\r\nlast",
        b"a\n" + oversized_line + b"\nb\n" + oversized_line,
    ]
    expected = [
        (file_id, line_no, text.removesuffix("\r"))
        for file_id, data in enumerate(files, start=1)
        for line_no, text in enumerate(data.decode("latin-1").split("\n"), start=1)
        if text
    ]
    assert_same_rows(
        make_lines_df(spark, *files).select("file_id", "line_no", "line"), expected
    )


def test_landing_file_split_across_tasks_matches_table_load(
    spark, warehouse, configure, tmp_path
):
    rng = Random(1)
    file_name = "despesas + março 100%.csv"
    line_builders = [
        lambda n: line(str(n), body="São"),
        lambda n: line(str(n)) + "\r",
        lambda n: f"a\rb {n}",
        lambda n: "",
    ]
    data = content(
        *(rng.choice(line_builders)(n) for n in range(2000)), "x" * 20_000, line("last")
    )[:-1]
    landing = LandingFolder(spark, str(tmp_path / "landing"))
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / file_name).write_bytes(data)
    (tmp_path / "landing" / "no lines.csv").write_bytes(UTF8_BOM)
    reference_warehouse = Warehouse(spark, str(tmp_path / "other"))
    expected_counts = load_deliveries(
        reference_warehouse,
        deliveries(
            spark, make_delivery(1, data, file_name), make_delivery(2, UTF8_BOM)
        ),
        TONIGHT,
    )
    single_split_checksums = landing.open(F.lit(True)).files.collect()

    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    assert spark.read.text(landing.path).rdd.getNumPartitions() > 10
    assert_same_rows(landing.open(F.lit(True)).files, single_split_checksums)
    assert load_deliveries(warehouse, landing, TONIGHT) == expected_counts
    assert collect_ordered_codes(warehouse) == collect_ordered_codes(
        reference_warehouse
    )
    for table in ("raw", "rejected_lines"):
        assert_same_rows(
            *(
                getattr(w, table).read().drop("file_id", ROW_ID)
                for w in (warehouse, reference_warehouse)
            )
        )

    os.utime(tmp_path / "landing" / file_name, (0, 10**9))
    assert load_deliveries(warehouse, landing, TOMORROW) == LoadCounts()
    previous_snapshot = warehouse.seen_deliveries.snapshot()
    load_deliveries(warehouse, landing, TOMORROW)
    assert warehouse.seen_deliveries.snapshot() == previous_snapshot


def test_backdated_file_does_not_trigger_reread_of_loaded_files(
    spark, warehouse, tmp_path
):
    first_file = tmp_path / "landing" / "first.csv.gz"
    backdated_file = tmp_path / "landing" / "older.csv"
    landing = LandingFolder(spark, str(first_file.parent))
    first_file.parent.mkdir()
    first_file.write_bytes(gzip.compress(content(line("a"))))
    load_deliveries(warehouse, landing, TONIGHT)
    # Corrupt the file while preserving its size and mtime, so any attempt to reread it fails.
    original_stat = first_file.stat()
    first_file.write_bytes(bytes(original_stat.st_size))
    os.utime(first_file, ns=(0, original_stat.st_mtime_ns))
    backdated_file.write_bytes(content(line("b")))
    os.utime(backdated_file, (0, 10**9))
    load_deliveries(warehouse, landing, TOMORROW)
    assert collect_ordered_codes(warehouse) == ["a", "b"]
