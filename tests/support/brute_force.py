"""Naive reference implementations of the source data parsers and edit distance."""

from __future__ import annotations

from datetime import date
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

_MONTHS = {
    spelling: number
    for number, name in enumerate(
        "jan fev mar abr mai jun jul ago set out nov dez".split(), start=1
    )
    for spelling in (name, str(number), f"{number:02}")
}
_YEARS = {
    spelling: year
    for year in range(2000, 2100)
    for spelling in (str(year), str(year)[2:])
}


def month(text: str | None) -> date | None:
    name, _, year = (text or "").strip(" ").lower().partition("/")
    return (
        date(_YEARS[year], _MONTHS[name], 1)
        if name in _MONTHS and year in _YEARS
        else None
    )


def parse_decimal(text: str | None) -> Decimal | None:
    normalized = (
        (text or "").replace('"', "").replace(".", "").replace(",", ".").strip(" ")
    )
    try:
        return (
            Decimal(normalized) if set(normalized) <= set("0123456789.eE+-") else None
        )
    except InvalidOperation:
        return None


def amount(text: str | None) -> Decimal | None:
    number = parse_decimal(text)
    if number is None or number.copy_abs() >= Decimal("999999999999999999.995"):
        return None
    return number.quantize(Decimal("0.01"), ROUND_HALF_UP)


def fields(line: str, separator: str = "\t") -> list[str] | None:
    """Split a delimited line into unquoted fields, or return None if its quoting is malformed."""
    values, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "after_quote" if character == '"' else state
            values[-1] += character.strip('"')
        elif character == separator:
            values, state = [*values, ""], "start"
        elif character == '"' and state != "plain":
            values[-1] += '"' if state == "after_quote" else ""
            state = "quoted"
        elif state == "after_quote":
            return None
        else:
            values[-1] += character
            state = "plain"
    return None if state == "quoted" else values


def edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(second, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]
