from erario.analytics import queries
from erario.schemas import CODE, MINISTRY
from tests.support.compare import assert_same_rows
from tests.support.rows import month_from_offset, typed_row


def test_efficiency_score_ignores_size_and_does_not_reward_overpayment(run):
    amounts = {
        "Small": (100, 50, 10),
        "Large": (1000, 500, 100),
        "Over": (100, 300, None),
        "Void": (0, 5, 5),
    }
    silver = [
        typed_row(ministry=name, committed=c, paid=p, carried=r)
        for name, (c, p, r) in amounts.items()
    ]
    scores_df = run(queries.efficiency_score, silver=silver)
    assert_same_rows(
        scores_df.select(MINISTRY, scores_df.columns[4], scores_df.columns[-1]),
        [("Over", 100, 1), ("Small", 62, 2), ("Large", 62, 2), ("Void", None, None)],
    )


def test_lowest_execution_includes_ties_at_rank_ten(run):
    rates = {f"M{rate}": rate for rate in range(-1, 10)} | {"Tied": 8, "Unpaid": None}
    silver = [
        typed_row(month=month_from_offset(n), ministry=name, paid=rates[name])
        for name in rates
        for n in range(6)
    ]
    silver += [
        typed_row(month=month_from_offset(n % 5), ministry="Five months", paid=-9)
        for n in range(6)
    ]
    assert_same_rows(
        run(queries.lowest_execution_ministries, silver=silver).select(
            MINISTRY, "taxa_execucao", "posicao"
        ),
        [*((f"M{rate}", rate, rate + 2) for rate in range(-1, 9)), ("Tied", 8, 10)],
    )


def test_rollup_counts_distinct_bodies_and_separates_null_keys_from_subtotals(run):
    rollup_df = run(
        queries.spending_rollup,
        silver=[typed_row(paid=10), typed_row(ministry=None, paid=30)],
    )
    assert_same_rows(
        rollup_df.select(
            "nivel",
            "ano",
            MINISTRY,
            CODE,
            "total_pago",
            "qtd_orgaos_subordinados",
            "taxa_execucao",
        ),
        [
            ("orgao", 2025, "M", "1", 10, 1, 10),
            ("orgao", 2025, None, "1", 30, 1, 30),
            ("ministerio", 2025, "M", None, 10, 1, 10),
            ("ministerio", 2025, None, None, 30, 1, 30),
            ("ano", 2025, None, None, 40, 1, 20),
            ("total", None, None, None, 40, 1, 20),
        ],
    )


def test_top_five_shares_include_remaining_bodies_in_denominator(run):
    carried = {"a": 40, "b": 20, "c": 10, "d": 10, "10": 10, "9": 10, "none": -50}
    silver = [
        typed_row(code, carried=carried[code], carried_paid=50 if code == "a" else None)
        for code in carried
    ]
    assert_same_rows(
        run(queries.restos_top_bodies, silver=silver).drop(MINISTRY),
        [
            ("a", 40, 50, -10, 40, 1),
            ("b", 20, 0, 20, 20, 2),
            ("10", 10, 0, 10, 10, 3),
            ("9", 10, 0, 10, 10, 4),
            ("c", 10, 0, 10, 10, 5),
        ],
    )


def test_cancelled_commitments_can_cause_over_execution(run):
    silver = [
        typed_row("even", paid=100),
        typed_row("cut", paid=90),
        typed_row("cut", committed=-40),
    ]
    assert_same_rows(
        run(
            queries.over_execution_watch,
            silver=[*silver, typed_row("negative", committed=-5)],
        ),
        [
            ("cut", 2025, 60, 90, 30, 150, 1, -40),
            ("negative", 2025, -5, 0, 5, None, 1, -5),
        ],
    )


def test_tied_bodies_have_same_cumulative_payment(run):
    payments = [
        ("a", 60),
        ("a", -10),
        ("b", 20),
        ("c", 20),
        ("d", 10),
        ("zero", 0),
        ("refund", -7),
        (None, 99),
    ]
    assert_same_rows(
        run(
            queries.body_spending_concentration,
            silver=[typed_row(code, paid=paid) for code, paid in payments],
        ),
        [
            ("a", 50, 1, 50, 50, 50),
            ("b", 20, 2, 90, 20, 90),
            ("c", 20, 2, 90, 20, 90),
            ("d", 10, 4, 100, 10, 100),
        ],
    )


def test_year_to_date_resets_in_january_and_compares_same_month_of_prior_year(run):
    silver = [
        typed_row(month=month_from_offset(n), paid=paid)
        for n, paid in {0: 10, 2: 50, 12: None, 13: 80}.items()
    ]
    assert_same_rows(
        run(queries.execution_year_to_date, silver=silver).drop(CODE),
        [
            (month_from_offset(0), 100, 10, 10, None),
            (month_from_offset(2), 200, 60, 30, None),
            (month_from_offset(12), 100, 0, 0, 10),
            (month_from_offset(13), 200, 80, 40, None),
        ],
    )


def test_carry_over_balance_is_floored_at_zero(run):
    amounts_by_month = {0: (10, None), 1: (5, 20), 13: (7, 3), 14: (-6, None)}
    silver = [
        typed_row(month=month_from_offset(n), carried=added, carried_paid=paid)
        for n, (added, paid) in amounts_by_month.items()
    ]
    assert_same_rows(
        run(queries.restos_carry_forward, silver=silver).select(
            "inscritos", "pagos", "saldo", "pago_sem_saldo"
        ),
        [(10, 0, 10, 0), (5, 20, 0, 5), (7, 3, 4, 0), (-6, 0, 0, 2)],
    )


def test_alert_streak_spans_years_and_breaks_on_missing_month_or_25_percent(run):
    carried = {0: 30, 1: 30, 3: 30, 4: 30, 5: 25, 6: 30, 10: 26, 11: 70, 12: 30}
    silver = [
        typed_row(month=month_from_offset(n), carried=amount)
        for n, amount in carried.items()
    ]
    assert_same_rows(
        run(queries.alert_streaks, silver=silver),
        [("1", month_from_offset(10), month_from_offset(12), 3, 70, 126)],
    )


def test_anomalies_must_exceed_five_median_absolute_deviations(run):
    series = {
        "varied": [-1, 8, 8, 8, 9, 9, 11, 11, 12, 12, 20, 30],
        "flat": [5] * 11 + [999],
        "short": [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 999],
    }
    silver = [
        typed_row(code, month_from_offset(n), paid=paid)
        for code in series
        for n, paid in enumerate(series[code])
    ]
    assert_same_rows(
        run(queries.spending_anomalies, silver=silver),
        [
            ("varied", month_from_offset(0), -1, 10.0, 2.0, -5.5),
            ("varied", month_from_offset(11), 30, 10.0, 2.0, 10.0),
        ],
    )
