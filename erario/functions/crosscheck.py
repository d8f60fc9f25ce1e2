"""DuckDB SQL reference implementations of the column expressions.

Each package has a ``crosscheck`` module that reimplements its results in simple SQL,
without optimizing for scale. Tests compare Spark output against them; they are not used by any job.
"""

from __future__ import annotations

from erario.schemas import AMOUNT_COLUMNS

AMOUNT_LIST = ", ".join(AMOUNT_COLUMNS)


def trimmed(text: str) -> str:
    return f"trim({text}, ' ')"


def ascii_lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def month(text: str) -> str:
    month_names = "jan|fev|mar|abr|mai|jun|jul|ago|set|out|nov|dez"
    normalized = ascii_lower(trimmed(text))
    token = f"split_part({normalized}, '/', 1)"
    month_number = f"coalesce(list_position(string_split('{month_names}', '|'), {token}), try_cast({token} AS INT))"
    is_valid = f"regexp_full_match({normalized}, '({month_names}|0?[1-9]|1[0-2])/(20)?[0-9][0-9]')"
    return f"CASE WHEN {is_valid} THEN make_date(2000 + right({normalized}, 2)::INT, {month_number}, 1) END"


def number_text(text: str) -> str:
    return trimmed(f"""replace(replace(replace({text}, '"', ''), '.', ''), ',', '.')""")


def amount(text: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    number = number_text(text)
    return f"CASE WHEN regexp_full_match({number}, '{pattern}') THEN try_cast({number} AS DECIMAL(20,2)) END"


def money(value: str) -> str:
    return f"CAST({value} AS DECIMAL(30,2))"


def total(value: str) -> str:
    return money(f"sum({value})")


def total_or_zero(value: str) -> str:
    return money(f"coalesce(sum({value}), 0)")


def cents(value: str) -> str:
    return f"CAST({money(value)} * 100 AS HUGEINT)"


def rounded_quotient(dividend: str, divisor: str) -> str:
    """Divide integers, rounding half away from zero. DuckDB would divide decimals as doubles."""
    magnitude = (
        f"(2 * abs({dividend}) + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    )
    return f"(sign({dividend}) * sign({divisor}) * ({magnitude}))"


def from_cents(amount_cents: str) -> str:
    return money(f"CAST({amount_cents} AS DECIMAL(32,0)) * 0.01")


def percentage(part: str, whole: str) -> str:
    scaled_ratio = rounded_quotient(f"{cents(part)} * 100000000", cents(whole))
    return money(f"round(CAST({scaled_ratio} AS DECIMAL(31,0)) * 0.000001, 2)")


def mean(value: str) -> str:
    return from_cents(rounded_quotient(cents(f"sum({value})"), f"count({value})"))


def figures(table: str) -> str:
    """Return a row's five amounts as a list expression for comparison, treating null as zero."""
    return (
        "[" + ", ".join(f"coalesce({table}.{name}, 0)" for name in AMOUNT_COLUMNS) + "]"
    )
