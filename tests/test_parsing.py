"""Tests for month and amount parsing. The malformed inputs are synthetic."""

from datetime import date
from itertools import product

from hypothesis import given, settings, strategies

from erario.functions.parsing import (
    amount_issue,
    is_unreadable_amount,
    parse_amount,
    parse_month,
)
from tests.support import brute_force
from tests.support.odd_tables import AMOUNT_TEXTS, LARGEST_AMOUNT, MONTH_TEXTS
from tests.support.rows import evaluate_expression

SHORT_TEXTS = [
    "".join(chars)
    for length in range(6)
    for chars in product('05.,-e" ', repeat=length)
]
EXTREME_TEXTS = [
    *(
        "999999999999999999,994",
        "999999999999999999,995",
        "1e17",
        "1e18",
        "0,001e20",
        "0e30",
        "0e999999",
        "1e999999",
    ),
    *("1e-999999", "1e00000002"),
    *(
        "0" * 45 + "1",
        "0," + "0" * 45 + "1",
        "1" + "0" * 44 + "e-44",
        "0,004" + "9" * 44,
    ),
    *("Infinity", "1d", "1f", "0x10", "1_0", "1\n", "１", "+-1", "1e+", "1 "),
]


def test_parse_month_matches_reference_across_formats(spark):
    months = ["jan", "FEV", "Dez", "set", "ſet", "feb", "março", "jan,fev", ""]
    months += ["1", "01", "001", "0", "00", "12", "13", "٣"]
    years = ["25", "00", "99", "2025", "2000", "1925", "2125", "202", "5", "25 x", ""]
    combinations = product(months, "/- ", years, ["", "  ", "\t"])
    texts = [
        f"{pad}{month}{separator}{year}{pad}"
        for month, separator, year, pad in combinations
    ]
    texts += MONTH_TEXTS
    assert evaluate_expression(spark, parse_month("value"), texts) == {
        text: brute_force.month(text) for text in texts
    }


def test_strict_parse_month_accepts_only_two_digit_month_and_year(spark):
    expected = {
        " 03/25": date(2025, 3, 1),
        **dict.fromkeys(["mar/25", "3/25", "03/2025", "13/25", "00/25", None]),
    }
    assert (
        evaluate_expression(spark, parse_month("value", strict=True), expected)
        == expected
    )


def test_parse_amount_matches_reference_on_short_and_edge_case_strings(spark):
    texts = SHORT_TEXTS + EXTREME_TEXTS + AMOUNT_TEXTS
    parsed = evaluate_expression(spark, parse_amount("value"), texts)
    assert {
        text: value
        for text, value in parsed.items()
        if value != brute_force.amount(text)
    } == {}


def test_is_unreadable_amount_flags_strings_that_parse_to_null(spark):
    flags = evaluate_expression(
        spark, is_unreadable_amount("value"), SHORT_TEXTS + EXTREME_TEXTS + AMOUNT_TEXTS
    )
    unparseable = {
        text for text in flags if text is not None and brute_force.amount(text) is None
    }
    assert {text for text, flag in flags.items() if flag} == unparseable
    assert None not in flags.values()


@settings(max_examples=5, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.decimals(-LARGEST_AMOUNT, LARGEST_AMOUNT, places=2),
        min_size=50,
        max_size=50,
    )
)
def test_formatted_amounts_round_trip(spark, amounts):
    expected = {
        f"{amount:,f}".translate(str.maketrans(",.", ".,")): amount
        for amount in amounts
    }
    assert evaluate_expression(spark, parse_amount("value"), expected) == expected


def test_amount_issue_classifies_parsing_problems(spark):
    expected = {
        **dict.fromkeys(["R$ 1,00", "", "1e18"], "unreadable"),
        **dict.fromkeys(["1234.56", '"1.5" '], "dot_decimal"),
        **dict.fromkeys(
            ["1,005", "1e-3", "1e-999999", "1," + "0" * 45 + "1"], "rounded"
        ),
        **dict.fromkeys(["1.234", "1,500", "1,005e1", "1000e-5", "0e-9", None]),
    }
    assert evaluate_expression(spark, amount_issue("value"), expected) == expected
