from datetime import date, datetime

from erario.gold import queries
from erario.schemas import MINISTRY, EXECUTION_RATE
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    FEBRUARY,
    JANUARY,
    month_from_offset,
    make_raw_row,
    typed_row,
)

ON_TIME_LOADED_AT = datetime(2025, 6, 30, 23, 59, 59)
EARLY_AND_LATE_ROWS = [
    typed_row(ministry="Restated", paid=1, loaded=ON_TIME_LOADED_AT),
    typed_row(ministry="Restated", paid=2, loaded=queries.MID_YEAR),
    typed_row(ministry="Kept", paid=4, loaded=ON_TIME_LOADED_AT),
    typed_row(ministry="Kept", committed=0, carried=5),
    typed_row(ministry="New", paid=8, loaded=None),
    typed_row(ministry=None, paid=5, loaded=ON_TIME_LOADED_AT),
]


def test_upsert_leaves_stale_rows_and_orphaned_groups(run):
    silver = [
        typed_row(code, ministry=code, paid=10)
        for code in ("stale", "moved", "updated")
    ]
    raw = [
        make_raw_row(1, "stale", ministry="stale", paid="10", carried="5"),
        make_raw_row(2, "moved", paid="11"),
    ]
    assert_same_rows(
        run(
            queries.gold_stale_rows,
            silver=silver,
            raw=[*raw, make_raw_row(3, "updated", ministry="updated", carried="5")],
        ),
        [
            (
                JANUARY,
                "stale",
                "stale",
                "total_restos_inscritos,proporcao_restos_pct",
                None,
                5,
                None,
                50,
            ),
            (JANUARY, "moved", "orphan", None, None, None, None, None),
        ],
    )


def test_monthly_ranking_leaves_gaps_after_ties_and_sorts_nulls_last(run):
    payments = {"A": 5, "B": 5, "C": -1, "D": None, "E": None}
    silver = [typed_row(ministry=name, paid=paid) for name, paid in payments.items()]
    ranking_df = run(
        queries.gold_monthly_ranking,
        silver=[*silver, typed_row(month=FEBRUARY, committed=-1, paid=1)],
    )
    assert_same_rows(
        ranking_df.select(MINISTRY, EXECUTION_RATE, "posicao_ranking"),
        [
            ("A", 5, 1),
            ("B", 5, 1),
            ("C", -1, 3),
            ("D", None, 4),
            ("E", None, 4),
            ("M", 0, 1),
        ],
    )


def test_alerts_use_exclusive_thresholds_and_deterministic_order(run):
    amounts = {
        "a": (10, 11),
        "B": (10, 11),
        "Worst": (1, 2),
        "At100": (10, 10),
        "At50": (50, 99),
        "Unpaid": (0, 9),
    }
    silver = [
        typed_row(ministry=name, paid=paid, carried=carried)
        for name, (paid, carried) in amounts.items()
    ]
    silver.append(typed_row(month=FEBRUARY, ministry="B", paid=10, carried=11))
    assert_same_rows(
        run(queries.alerts_by_level, silver=silver),
        [
            (1, JANUARY, "Worst", 1, 200),
            (2, JANUARY, "B", 10, 110),
            (3, FEBRUARY, "B", 10, 110),
            (4, JANUARY, "a", 10, 110),
        ],
    )


def test_month_over_month_change_requires_previous_calendar_month(run):
    silver = [
        typed_row(month=month_from_offset(n), paid=paid)
        for n, paid in {11: 40, 12: 30, 14: 90, 15: None}.items()
    ]
    assert_same_rows(
        run(queries.gold_monthly_evolution, silver=silver).select(
            EXECUTION_RATE, "variacao_pp", "posicao"
        ),
        [(40, None, 1), (30, -10, 2), (90, None, 3), (None, None, 4)],
    )


def test_top_five_uses_three_month_lookback_and_sorts_nulls_first(run):
    payments = {"Unknown": None, "A": 9, "B": 8, "C": 7, "E": 1, "D": 1}
    silver = [
        typed_row(month=date(2025, 10, 1), ministry=name, paid=paid)
        for name, paid in payments.items()
    ]
    silver.append(typed_row(month=date(2025, 9, 1), ministry="E", paid=99))
    silver.append(typed_row(month=date(2030, 1, 1), ministry="C", paid=3))
    assert_same_rows(
        run(queries.gold_top_five_recent, silver=silver),
        [(1, "Unknown", None), (2, "C", 10), (3, "A", 9), (4, "B", 8), (5, "D", 1)],
    )


def test_reconciliation_reports_unexplained_payments_when_gold_is_stale(run):
    assert_same_rows(
        run(queries.gold_reconciliation, silver=EARLY_AND_LATE_ROWS),
        [(JANUARY, 20, 5, 5, 10, 25)],
    )


def test_gold_reload_is_idempotent(run):
    first_run = queries.MID_YEAR_RUN
    second_run = queries.LATEST_RUN
    assert_same_rows(
        run(queries.gold_load_audit, silver=EARLY_AND_LATE_ROWS),
        [
            (1, 2, first_run, first_run, 2, 0),
            (2, 3, second_run, second_run, 1, 1),
            (3, 3, second_run, second_run, 0, 0),
        ],
    )
