"""Test that format repair recovers the original rows from files with format drift. All files are synthetic."""

import pytest
from pyspark.sql import functions as F

from erario.bronze import queries
from erario.bronze.repair import read_repaired_lines
from erario.plans.nightly import run_nightly
from erario.schemas import CURRENT_LAYOUT, LEGACY_LAYOUT, PAID
from erario.sources import inputs
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import write_table
from tests.support.rows import TONIGHT, deliveries, make_delivery, make_lines_df

FIELDS = CURRENT_LAYOUT.fields
RENAMED_FIELDS = tuple("vl_pago" if name == PAID else name for name in FIELDS)
ROWS = [
    (
        "mar/25",
        "Saúde",
        "01",
        'Fundação "A"; B\tC',
        "1.234,56",
        None,
        "1,00",
        "2,00",
        "3,00",
    ),
    ("abr/25", "Educação", "02", "Agência", "5,00", "6,00", "7,00", "8,00", None),
]


def written(rows: list[tuple], separator="\t", end="\n", encoding="latin-1") -> bytes:
    def format_field(text: str | None) -> str:
        text = text or ""
        return (
            '"' + text.replace('"', '""') + '"'
            if separator in text or '"' in text
            else text
        )

    return "".join(separator.join(map(format_field, row)) + end for row in rows).encode(
        encoding
    )


def test_format_variants_round_trip(spark, tmp_path):
    table = [FIELDS, *ROWS]
    cases = [
        ("", written(table, end="\r\n")),
        ("", written([[name.upper().replace("_", " ") for name in FIELDS], *ROWS])),
        ("separator", written(table, ";")),
        ("separator", written(table, "|")),
        ("separator", written(table, ",")),
        ("encoding", written(table, encoding="utf-8-sig")),
        ("encoding", written(table, encoding="utf-8")),
        ("line_ends", written(table, end="\r")),
        ("no_header", written(ROWS)),
        ("columns", written([row[::-1] for row in table])),
        ("columns", written([("extra", *row) for row in table])),
        ("columns", written([RENAMED_FIELDS, *ROWS])),
        ("encoding", written(table, encoding="utf-8") + "mai/25\tSaú".encode()[:-1]),
        ("late_header", written([["Despesas de mar/25"], *table])),
        ("separator,late_header", written([[], *table], ";")),
        ("separator,late_header", written([["Relatório", *[""] * 8], *table], ";")),
        ("encoding,separator,no_header", written(ROWS, ";", encoding="utf-8-sig")),
    ]
    files = [make_delivery(n, data) for n, (_, data) in enumerate(cases)]
    write_table(
        tmp_path,
        inputs.DELIVERIES,
        [*files, make_delivery(98, cases[0][1], "0.csv"), make_delivery(99, b"")],
    )
    assert_same_rows(
        queries.stage_format_repair(spark, str(tmp_path)).select(
            "file_id", "repairs", *FIELDS
        ),
        [(n, repairs, *row) for n, (repairs, _) in enumerate(cases) for row in ROWS],
    )


def test_legacy_layout_loads_missing_columns_as_null(spark):
    row = ("jan/20", "M", "B", "1", "2", "3", "4")
    lines_df = make_lines_df(
        spark, written([LEGACY_LAYOUT.fields, row]), written([row])
    )
    expected_row = ("jan/20", "M", None, "B", "1", "2", "3", "4", None)
    assert_same_rows(read_repaired_lines(lines_df).select(*FIELDS), [expected_row] * 2)


def test_unrepairable_lines_are_rejected(spark):
    data = written([FIELDS, ("x" * 21, *ROWS[0][1:]), ROWS[0][:4]], ";") + b'"cut off'
    reasons_df = read_repaired_lines(make_lines_df(spark, data)).select(
        "line_no", "reason"
    )
    assert_same_rows(
        reasons_df, [(2, "too_long"), (3, "field_count"), (4, "bad_quote")]
    )


@pytest.mark.parametrize(
    ("table", "reasons"),
    [
        ([RENAMED_FIELDS, *ROWS], []),
        ([row[::-1] for row in [RENAMED_FIELDS, *ROWS]], ["missing_columns"] * 2),
        ([row[:6] + row[7:] for row in [FIELDS, *ROWS]], ["missing_columns"] * 2),
        ([["Título"], FIELDS, *ROWS], ["before_header"]),
    ],
    ids=["renamed", "renamed_and_moved", "left_out", "title"],
)
def test_header_drift_preserves_existing_amounts(spark, warehouse, table, reasons):
    files = deliveries(
        spark,
        make_delivery(1, written([FIELDS, *ROWS])),
        make_delivery(2, written(table)),
    )
    run_nightly(warehouse, files, TONIGHT, repair=True)
    assert_same_rows(warehouse.gold.read().select("total_pago"), [(1,), (7,)])
    assert [row.reason for row in warehouse.rejected_lines.read().collect()] == reasons


def test_repair_recovers_lines_and_leaves_valid_files_unchanged(spark, sample_dir):
    baseline_df = queries.bronze_load(spark, sample_dir)
    repaired_df = queries.stage_format_repair(spark, sample_dir)
    unchanged_df = repaired_df.filter(F.col("repairs") == "")
    assert repaired_df.count() > baseline_df.count()
    assert_same_rows(
        unchanged_df.select(baseline_df.columns),
        baseline_df.join(unchanged_df, "file_id", "left_semi"),
    )
