from decimal import Decimal

from erario.reports import queries
from tests.support.compare import assert_same_rows
from tests.support.rows import JANUARY, month_from_offset, make_raw_row, typed_row


def test_scorecard_includes_ministries_missing_from_a_report(run):
    silver = [
        typed_row(month=month_from_offset(n), paid=50, carried=30) for n in range(6)
    ]
    silver += [
        typed_row(ministry=None, paid=100, carried=101),
        typed_row(ministry="Idle", paid=0),
    ]
    assert_same_rows(
        run(queries.ministry_scorecard, silver=silver),
        [
            ("M", 300, 75, 1, 180, "Risco Médio", 1, 50, "Regular", 6, 0, 2),
            (None, 100, 25, 2, 101, "Risco Extremo", 2, None, None, 1, 1, 1),
            ("Idle", *[None] * 8, 0, 0, None),
        ],
    )


def test_ratios_use_summed_amounts_and_are_null_only_when_undefined(run):
    silver = [
        typed_row(committed=100, verified=30, paid=20),
        typed_row(committed=200, paid=25),
    ]
    silver += [typed_row(ministry=None, committed=-50, verified=0, paid=10, carried=0)]
    silver += [typed_row(month=None, committed=0, paid=1)]
    assert_same_rows(
        run(queries.monthly_execution_ratios, silver=silver),
        [
            ("M", JANUARY, 15, 10, 150, None),
            (None, JANUARY, -20, 0, None, 0),
            ("M", None, None, None, None, None),
        ],
    )


def test_alert_changes_are_reported_only_on_open_close_or_level_change(run):
    carried = {"opened": (25, "25,01"), "closed": (26, "25")}
    carried |= {"raised": (50, "51"), "lowered": (101, "100"), "same": (51, "100")}
    silver = [
        typed_row(name, body=name, carried=before)
        for name, (before, _) in carried.items()
    ]
    raw = [
        make_raw_row(n, name, body=name, carried=after)
        for n, (name, (_, after)) in enumerate(carried.items())
    ]
    assert_same_rows(
        run(queries.alert_changes_after_merge, silver=silver, raw=raw).drop(
            "nome_ministerio", "mes_critico"
        ),
        [
            ("opened", "opened", None, Decimal("25.01")),
            ("closed", "closed", 26, None),
            ("raised", "raised", 50, 51),
            ("lowered", "lowered", 101, 100),
        ],
    )
