from datetime import date, datetime
from decimal import Decimal

from erario.schemas import BODY, CODE, PAID, SOURCE_FILE
from erario.silver import queries
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    FEBRUARY,
    JANUARY,
    make_legacy_row,
    make_raw_row,
    typed_row,
)


def test_duplicate_detection_normalizes_keys_and_treats_null_amount_as_zero(run):
    raw = [
        make_raw_row(1, "a"),
        make_raw_row(7, " a", "01/2025", paid="0", file="other.csv"),
        make_raw_row(3, "a", "1/25", paid="1"),
    ]
    raw += [
        make_raw_row(4, "b"),
        make_raw_row(5, "b", body="Renamed"),
        make_raw_row(6, "c"),
        make_raw_row(8, "c", "13/25"),
    ]
    assert_same_rows(
        run(queries.merge_duplicate_keys, raw=raw, silver=[typed_row("a")] * 2),
        [("a", JANUARY, 3, 2, 2, 7, 2), ("b", JANUARY, 2, 1, 1, 5, 0)],
    )


def test_merge_ignores_changes_only_when_amounts_are_equal(run):
    silver = [typed_row(code) for code in ("name", "zero", "same", "amount")]
    raw = [
        make_raw_row(1, "name", body=None),
        make_raw_row(2, "zero", paid="0,00"),
        make_raw_row(4, "same", body=" B "),
    ]
    raw += [
        make_raw_row(3, "same", body="Superseded"),
        make_raw_row(5, "amount", body="New", paid="1"),
    ]
    assert_same_rows(
        run(queries.merge_ignored_changes, raw=raw, silver=silver),
        [
            ("name", JANUARY, 1, "M", "M", "B", None, False),
            ("zero", JANUARY, 2, "M", "M", "B", "B", True),
        ],
    )


def test_change_feed_compares_duplicate_target_rows_independently(run):
    silver = [
        typed_row("twice", paid=1),
        typed_row("twice", paid=2),
        typed_row("zero"),
        typed_row("alone"),
    ]
    raw = [
        make_raw_row(1, "twice", paid="2"),
        make_raw_row(2, "zero", paid="0"),
        make_raw_row(3, "new", paid="5"),
    ]
    assert_same_rows(
        run(queries.silver_change_feed, raw=raw, silver=silver).select(
            "change", CODE, PAID, SOURCE_FILE
        ),
        [
            ("update_before", "twice", 1, "old.csv"),
            ("update_after", "twice", 2, "new.csv"),
            ("insert", "new", 5, "new.csv"),
        ],
    )


def test_history_creates_version_for_reverted_amounts_but_not_renames(run):
    day1, day2, day3, day4 = (datetime(2026, 3, day) for day in range(1, 5))
    raw = [
        make_raw_row(9, loaded=day1),
        make_raw_row(2, paid="0", body="New", loaded=day2),
        make_raw_row(3, paid="8", loaded=day3),
        make_raw_row(4, paid="5", loaded=day3),
        make_raw_row(5, body="Newer", loaded=day4),
    ]
    assert_same_rows(
        run(queries.silver_history, raw=raw).select(
            "version", BODY, PAID, "valid_from", "valid_to"
        ),
        [
            (1, "B", None, day1, day3),
            (2, "B", 5, day3, day4),
            (3, "Newer", None, day4, None),
        ],
    )


def test_restatement_impact_compares_first_and_last_rows_by_latest_ministry(run):
    raw = [make_raw_row(1, "up", ministry="Old"), make_raw_row(2, "up", paid="4")]
    raw += [
        make_raw_row(3, "down", paid="9"),
        make_raw_row(4, "down", paid="6"),
        make_raw_row(8, "once", ministry=None, paid="2"),
    ]
    raw += [
        make_raw_row(5, "back", paid="1"),
        make_raw_row(6, "back", paid="50"),
        make_raw_row(7, "back", paid="1"),
    ]
    assert_same_rows(
        run(queries.restatement_impact, raw=raw),
        [(JANUARY, "M", 3, 2, 10, 11, 7), (JANUARY, None, 1, 0, 2, 2, 0)],
    )


def test_file_reconciliation_classifies_rows_as_dropped_superseded_or_latest(run):
    raw = [
        make_raw_row(1, "a", paid="1"),
        make_raw_row(2, None, paid="2"),
        make_raw_row(3, "b", paid="4"),
        make_raw_row(4, "c", "Total"),
    ]
    assert_same_rows(
        run(
            queries.file_load_reconciliation,
            raw=[*raw, make_raw_row(5, "a", paid="R$ 8", file=" new.csv")],
        ),
        [("new.csv", 4, 2, 1, 1, 2, 1, 4), (" new.csv", 1, 0, 0, 1, 0, 0, 0)],
    )


LEGACY_ROWS = [
    *[make_legacy_row(" JAN/20", ministry=" M ", paid="1.234,565")] * 2,
    make_legacy_row("1/2020", ministry="  ", paid="R$ 1,00"),
    make_legacy_row(ministry=None, paid="1234.56"),
    make_legacy_row("feb/20", paid="1"),
]


def test_legacy_cleaning_casts_types_and_preserves_duplicates(run):
    month = date(2020, 1, 1)
    assert_same_rows(
        run(queries.legacy_bronze_clean, legacy=LEGACY_ROWS),
        [
            *[(month, "M", "B", 100, None, Decimal("1234.57"), None)] * 2,
            (month, "", "B", 100, None, None, None),
            (month, None, "B", 100, None, 123456, None),
        ],
    )


def test_legacy_totals_exclude_rows_with_null_ministry(run):
    assert_same_rows(
        run(queries.legacy_monthly_totals, legacy=LEGACY_ROWS),
        [
            (date(2020, 1, 1), "M", 200, None, Decimal("2469.14"), None),
            (date(2020, 1, 1), "", 100, None, None, None),
        ],
    )


def test_backfill_uses_earliest_code_with_lexicographic_tiebreak(run):
    silver = [
        typed_row("9"),
        typed_row("10"),
        typed_row("0", None),
        typed_row("1", FEBRUARY),
        typed_row(""),
    ]
    legacy = [
        make_legacy_row(),
        make_legacy_row("unreadable", body=" B"),
        make_legacy_row(body="b"),
        make_legacy_row(body=None),
    ]
    assert_same_rows(
        run(queries.legacy_code_backfill, legacy=legacy, silver=silver),
        [("M", "B", 2, 4, "10"), ("M", "b", 1, 0, None)],
    )


def test_fuzzy_name_matching_is_case_insensitive_and_scoped_to_ministry(run):
    silver = [typed_row(body=name) for name in ("Fundo B", "Fundo A", "Agência")]
    legacy = [
        make_legacy_row(body=name)
        for name in ("Fundo A", "FUNDO B", "Fundo C", "Agenica", "Fundo Azul1")
    ]
    assert_same_rows(
        run(
            queries.legacy_name_matching,
            legacy=[*legacy, make_legacy_row(ministry="N", body="Fundo A")],
            silver=silver,
        ),
        [
            ("M", "FUNDO B", "Fundo B", 0),
            ("M", "Fundo C", "Fundo A", 1),
            ("M", "Agenica", "Agência", 3),
            ("M", "Fundo Azul1", None, None),
            ("N", "Fundo A", None, None),
        ],
    )


def test_full_history_avoids_double_counting_and_has_null_change_after_missing_year(
    run,
):
    legacy = [
        make_legacy_row("dez/21", paid="10"),
        make_legacy_row("jan/22", paid="999"),
    ]
    silver = [
        typed_row(month=date(2021, 12, 1), paid=999),
        *[typed_row(month=date(2022, 1, 1), paid=7)] * 2,
    ]
    assert_same_rows(
        run(
            queries.full_history_totals,
            legacy=legacy,
            silver=[*silver, typed_row(paid=1)],
        ),
        [
            (2021, "M", 1, 100, None, 10, None, None),
            (2022, "M", 1, 200, None, 14, None, 4),
            (2025, "M", 1, 100, None, 1, None, None),
        ],
    )
