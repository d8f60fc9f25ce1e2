from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest

from erario.functions.measures import (
    percentage,
    percentage_of_positive,
    percentage_or_zero,
)
from erario.gold.monthly import CARRY_OVER_FLAG, CRITICALITY, EFFICIENCY_CLASS
from erario.reports.alerts import ALERT_LEVEL
from erario.reports.ministries import EXECUTION_GRADE, FISCAL_RISK
from erario.session import create_small_dataframe
from tests.support.rows import evaluate_expression

PAIR_SCHEMA = "part decimal(30,2), whole decimal(30,2)"


def test_percentage_rounds_half_up_in_two_steps(spark):
    rng = Random(0)
    pairs = [
        (Decimal("5062499953"), Decimal("10000000000")),
        (Decimal(-1), Decimal(20000)),
    ]
    for _ in range(500):
        cents = (
            rng.choice([-1, 1]) * rng.randint(1, 10 ** rng.randint(1, 22))
            for _ in range(2)
        )
        pairs.append(tuple(Decimal(amount) / 100 for amount in cents))
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        expected = [
            round(round(numerator / denominator, 8) * 100, 2)
            for numerator, denominator in pairs
        ]
    assert expected[:2] == [Decimal("50.63"), Decimal("-0.01")]
    results = (
        create_small_dataframe(spark, pairs, PAIR_SCHEMA)
        .select(percentage("part", "whole"))
        .collect()
    )
    assert [result for (result,) in results] == expected


def test_percentage_variants_handle_zero_negative_and_null_inputs(spark):
    pairs = [(1, 0), (1, -4), (1, None), (None, 4)]
    expressions = [
        func("part", "whole")
        for func in (percentage, percentage_of_positive, percentage_or_zero)
    ]
    results = (
        create_small_dataframe(spark, pairs, PAIR_SCHEMA).select(expressions).collect()
    )
    assert results == [
        (None, None, 0),
        (-25, None, 0),
        (None, None, 0),
        (None, None, None),
    ]


@pytest.mark.parametrize(
    ("ladder", "values_of"),
    [
        (
            FISCAL_RISK,
            {
                "Risco Baixo": "15",
                "Risco Médio": "15.01 30",
                "Risco Alto": "30.01 50",
                "Risco Extremo": "50.01",
            },
        ),
        (
            EXECUTION_GRADE,
            {
                "Crítico": "19.99",
                "Ruim": "20 39.99",
                "Regular": "40 59.99",
                "Bom": "60 79.99",
                "Excelente": "80",
            },
        ),
        (
            ALERT_LEVEL,
            {
                "🟠 ALERTA MODERADO": "25.01 50",
                "🔴 ALERTA MÁXIMO": "50.01 100",
                "🚨 CRÍTICO ABSOLUTO": "100.01",
            },
        ),
        (EFFICIENCY_CLASS, {"BAIXA": "-1 49.99", "MEDIA": "50 79.99", "ALTA": "80"}),
        (CARRY_OVER_FLAG, {"NORMAL": "30", "CRITICO": "30.01"}),
        (CRITICALITY, {"MEDIO": "50", "ALTO": "50.01 100", "CRITICO": "100.01"}),
    ],
)
def test_grades_at_threshold_boundaries(spark, ladder, values_of):
    expected = {
        Decimal(value): label
        for label, values in values_of.items()
        for value in values.split()
    }
    expected[None] = next(iter(values_of))
    assert (
        evaluate_expression(spark, ladder.grade("value"), expected, "decimal(30,2)")
        == expected
    )
