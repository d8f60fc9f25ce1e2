"""Parse source months (``mar/25``) and amounts (``-1.234,56``). Invalid input returns null and never raises."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from erario.functions.columns import as_column
from erario.functions.text import without
from erario.schemas import AMOUNT_TYPE

# Portuguese month abbreviations, January first.
MONTH_NAMES = (
    "jan",
    "fev",
    "mar",
    "abr",
    "mai",
    "jun",
    "jul",
    "ago",
    "set",
    "out",
    "nov",
    "dez",
)

_MONTH_TOKENS = ",".join(
    [*MONTH_NAMES, *(f"{n:02}" for n in range(1, 13)), *(f"{n}" for n in range(1, 10))]
)
_MONTH_PATTERN = rf"^ *+(?i:{'|'.join(MONTH_NAMES)}|0?[1-9]|1[0-2])/(?:20)?\d\d *+\z"
_STRICT_MONTH_PATTERN = r"^ *+(?:0[1-9]|1[0-2])/\d\d *+\z"

# Spark's cast validates numeric syntax, but also accepts tabs and non-ASCII digits and hangs on very large exponents.
_SAFE_TO_CAST = r'^[-+\d.," ]*+(?:[eE][-+."]*+[0."]*+(?:\d[."]*+){0,4}+[ ."]*+)?\z'
_ZERO_BY_EXPONENT = r"^ *+[+-]?(?:(?:0++\.?+0*+|\.0++)[eE][+-]?\d++|(?:\d++\.?+\d*+|\.\d++)[eE]-0*+\d{5,}+) *+\z"
_WELL_FORMED_AMOUNT = r'^ *+"?-?[\d.]{1,18}+,\d\d"? *+\z'


def parse_month(text: Column | str, *, strict: bool = False) -> Column:
    """Parse ``text`` into the first day of its month. The year is always 20yy.

    Accepts a case-insensitive Portuguese abbreviation or a number from 1 to 12, a slash, then ``yy`` or
    ``20yy``. With ``strict``, only the numeric format ``MM/yy`` is accepted.
    """
    position = F.find_in_set(
        F.lower(F.substring_index(F.ltrim(text), "/", 1)), F.lit(_MONTH_TOKENS)
    )
    year = F.substring(F.rtrim(text), -2, 2).try_cast("int") + 2000
    return F.when(
        is_readable_month(text, strict=strict),
        F.make_date(year, F.pmod(position - 1, 12) + 1, F.lit(1)),
    )


def is_readable_month(text: Column | str, *, strict: bool = False) -> Column:
    """Return whether ``parse_month`` can parse ``text``, or null if ``text`` is null."""
    return as_column(text).rlike(_STRICT_MONTH_PATTERN if strict else _MONTH_PATTERN)


def parse_amount(text: Column | str) -> Column:
    """Parse an amount in Brazilian notation as decimal(20,2), rounding half away from zero.

    Quotes and dots are ignored and the comma is the decimal separator, so ``1234.56`` parses as 123456.00.
    Use ``amount_issue`` to detect such values.
    """
    number = _to_decimal_point_notation(text)
    return F.coalesce(
        F.when(as_column(text).rlike(_SAFE_TO_CAST), number.try_cast(AMOUNT_TYPE)),
        F.when(number.rlike(_ZERO_BY_EXPONENT), F.lit(0).cast(AMOUNT_TYPE)),
    )


def is_well_formed_amount(text: Column | str) -> Column:
    """Run a fast check for the common amount format. Matching values parse without loss."""
    return as_column(text).rlike(_WELL_FORMED_AMOUNT)


def is_unreadable_amount(text: Column | str) -> Column:
    """Return true if ``text`` is not null but ``parse_amount`` cannot parse it."""
    return (
        as_column(text).isNotNull()
        & ~is_well_formed_amount(text)
        & parse_amount(text).isNull()
    )


def amount_issue(text: Column | str) -> Column:
    """Classify silent ``parse_amount`` issues as 'unreadable', 'dot_decimal' or 'rounded'; null if there is none."""
    return (
        F.when(is_unreadable_amount(text), "unreadable")
        .when(without(text, '"').rlike(r"^[^,]*\.\d{1,2} *+\z"), "dot_decimal")
        .when(_significant_decimals(_to_decimal_point_notation(text)) > 2, "rounded")
    )


def _to_decimal_point_notation(text: Column | str) -> Column:
    return F.replace(without(without(text, '"'), "."), F.lit(","), F.lit("."))


def _significant_decimals(number: Column) -> Column:
    """Return the decimal place of the last nonzero digit, computed on the string to avoid precision loss."""
    digit_count = F.length(
        without(F.regexp_extract(number, r"^[ +-]*+([\d.]*[1-9])", 1), ".")
    )
    integer_digits = F.length(F.regexp_extract(number, r"^[ +-]*+(\d*+)", 1))
    exponent = F.coalesce(
        F.regexp_extract(number, r"[eE]([+-]?\d++)", 1).try_cast("double"), F.lit(0)
    )
    return F.when(digit_count > 0, digit_count - integer_digits - exponent)
