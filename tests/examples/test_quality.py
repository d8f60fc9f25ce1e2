from erario.functions.measures import ThresholdClassifier
from erario.quality import queries
from erario.reports import ministries
from erario.schemas import CODE, COMMITTED, MINISTRY, PAID
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    EARLIER,
    JANUARY,
    TONIGHT,
    month_from_offset,
    make_raw_row,
    typed_row,
)


def make_monthly_rows(ministry: str, paid: int, months: int = 6) -> list[tuple]:
    return [
        typed_row(month=month_from_offset(n), ministry=ministry, paid=paid, carried=30)
        for n in range(months)
    ]


def test_changed_risk_label_fails_dashboard_accepted_values_check(run, monkeypatch):
    monkeypatch.setattr(
        ministries,
        "FISCAL_RISK",
        ThresholdClassifier({15: "Risco Medio"}, otherwise="Risco Baixo"),
    )
    results_df = run(queries.dq_dashboard_suite, silver=make_monthly_rows("M", 50))
    assert_same_rows(
        results_df.filter("status <> 'pass'"),
        [("report_restos", "nivel_risco", "accepted_values", 1, 1, "fail")],
    )


def test_failing_rows_lists_each_violation_and_allows_zero_and_empty_string(run):
    silver = [
        typed_row("", committed=0, paid=0),
        typed_row("fine", committed=None, paid=1),
    ]
    silver += [
        typed_row("bad", ministry=None, committed=-1, paid=-1),
        *[typed_row("unpaid")] * 2,
    ]
    assert_same_rows(
        run(queries.dq_failing_rows, silver=silver).select("column_name", "rule", CODE),
        [
            (MINISTRY, "not_null", "bad"),
            (COMMITTED, "non_negative", "bad"),
            (PAID, "non_negative", "bad"),
            *[(PAID, "not_null", "unpaid")] * 2,
        ],
    )


def test_all_execution_grades_violate_documented_accepted_values(run):
    silver = (
        make_monthly_rows("A", 80)
        + make_monthly_rows("B", 79)
        + make_monthly_rows("C", 60)
        + make_monthly_rows("Too short", 10, months=5)
    )
    assert_same_rows(
        run(queries.dq_accepted_values, silver=silver), [("Excelente", 1), ("Bom", 2)]
    )


def test_relationships_check_trims_raw_values_then_matches_exactly(run):
    raw = [make_raw_row(1, " 1 "), make_raw_row(5, "01", "bad month")]
    raw += [make_raw_row(3, "01 ", ministry=None), make_raw_row(4, None, ministry=" ")]
    assert_same_rows(
        run(
            queries.dq_relationships,
            raw=raw,
            silver=[typed_row(), typed_row(None, ministry=" ")],
        ),
        [("code", "01", 2, 3), ("ministry", "", 1, 4)],
    )


def test_business_key_check_reports_duplicates_and_overcounted_payments(run):
    silver = [typed_row("a", paid=paid) for paid in (5, 5, -2)] + [
        typed_row("", paid=paid) for paid in (None, 0)
    ]
    silver += [typed_row(None)] * 2 + [typed_row("unpaid")] * 2 + [typed_row("once")]
    assert_same_rows(
        run(queries.dq_business_key, silver=silver),
        [
            ("a", JANUARY, 3, 2, 8, 5, 3),
            ("", JANUARY, 2, 1, 0, 0, 0),
            ("unpaid", JANUARY, 2, 1, None, None, None),
        ],
    )


def test_reporting_gaps_fall_between_reported_months_and_span_years(run):
    silver = [typed_row(month=month_from_offset(n)) for n in (3, 4, 4, 6, 7, 8, 9, 13)]
    silver += [typed_row("once"), typed_row(month=None)]
    assert_same_rows(
        run(queries.reporting_gaps, silver=silver),
        [
            ("1", month_from_offset(5), month_from_offset(5), 1),
            ("1", month_from_offset(10), month_from_offset(12), 3),
        ],
    )


def test_canonical_name_is_most_frequent_with_lexicographic_tiebreak(run):
    names = ["Saúde", "Saúde", " SAUDE", "Saúde\xa0", "A  B", "a b", None]
    assert_same_rows(
        run(
            queries.ministry_name_variants,
            silver=[typed_row(ministry=name, paid=1) for name in names],
        ),
        [
            ("Saúde", "Saúde", 2, 2),
            (" SAUDE", "Saúde", 1, 1),
            ("A  B", "A  B", 1, 1),
            ("a b", "A  B", 1, 1),
        ],
    )


def test_load_audit_includes_null_timestamps_and_empty_tables(run):
    raw = [
        make_raw_row(1),
        make_raw_row(2, loaded=TONIGHT),
        make_raw_row(3, loaded=TONIGHT),
    ]
    assert_same_rows(
        run(queries.load_audit, raw=raw, records=[], silver=[typed_row(loaded=None)]),
        [
            ("despesas_bronze", 3, EARLIER, TONIGHT, 2),
            ("despesas_bronze_json", 0, None, None, 0),
            ("despesas_silver", 1, None, None, 0),
        ],
    )
