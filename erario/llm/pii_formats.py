"""PII types with their detection patterns, validation rules and format-preserving pseudonymisation."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from erario.functions.columns import let
from erario.llm.columns import array_sum

# A keyed permutation: (digits, radices) -> permuted digits.
Permute = Callable[[Column, Column], Column]

# The years 1900 to 2099 span exactly 17 * 4297 days, so dates map one-to-one to two digits in these radices.
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_DAY_RADICES = (17, 4297)

# Valid two-digit prefixes and card number lengths for each payment network.
_CARD_NETWORKS = {
    "Visa": r"4(?:\d{12}|\d{15}|\d{18})",
    "Mastercard": r"(?:5[1-5]|2[2-7])\d{14}",
    "American Express": r"3[47]\d{13}",
    "Diners Club": r"3[0689]\d{12}",
    "JCB": r"35\d{14,17}",
    "Discover, Elo, Maestro and UnionPay": r"(?:5[06-8]|6[02-57])\d{14,17}",
}


@dataclass(frozen=True)
class PiiKind:
    """A PII type. ``pattern`` matches candidates; ``pseudonym`` returns a replacement, or null if validation fails."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, Permute], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<long>")


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits in ``value`` with ``digits`` in order, preserving all other characters."""
    return F.array_join(
        F.zip_with(
            F.split(value, "[0-9]"), digits, lambda sep, d: F.concat_ws("", sep, d)
        ),
        "",
    )


def _permute_digits(digits: Column, permute: Permute) -> Column:
    return let(
        digits, lambda bound: permute(bound, F.array_repeat(F.lit(10), F.size(bound)))
    )


def _permute_characters(value: Column, permute: Permute) -> Column:
    """Map digits to digits and letters to ASCII letters of the same case.

    Inputs that differ only in case produce outputs that differ only in case.
    """

    def get_radix(char: Column) -> Column:
        return (
            F.when(char.rlike("[0-9]"), 10).when(char.rlike(r"\p{L}"), 26).otherwise(1)
        )

    def get_ascii_base(char: Column) -> Column:
        return (
            F.when(char.rlike("[0-9]"), ord("0"))
            .when(char.rlike(r"\p{Lu}"), ord("A"))
            .otherwise(ord("a"))
        )

    def to_char(char: Column, digit: Column) -> Column:
        return F.when(
            get_radix(char) > 1, F.char(get_ascii_base(char) + digit)
        ).otherwise(char)

    def apply_permutation(chars: Column) -> Column:
        digits = F.transform(
            chars,
            lambda c: F.pmod(
                F.ascii(F.lower(c)) - get_ascii_base(F.lower(c)), get_radix(c)
            ),
        )
        return F.array_join(
            F.zip_with(chars, permute(digits, F.transform(chars, get_radix)), to_char),
            "",
        )

    return let(F.regexp_extract_all(value, F.lit("(?s)."), 0), apply_permutation)


def _permute_between(prefix: str, suffix: str) -> Callable[[Column, Permute], Column]:
    """Build a pseudonymiser that permutes only the characters between the ``prefix`` and ``suffix`` regex matches."""

    def pseudonymise(value: Column, permute: Permute) -> Column:
        start, middle, end = (
            F.regexp_extract(value, f"(?s)^({prefix})(.*)({suffix})\\z", part)
            for part in (1, 2, 3)
        )
        return F.concat(start, _permute_characters(middle, permute), end)

    return pseudonymise


def _luhn_check_digit(payload: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return F.pmod(-array_sum(F.transform(F.reverse(payload), weight_digit)), F.lit(10))


def _pseudonymise_card(value: Column, permute: Permute) -> Column:
    """Pseudonymise a card number, preserving its two-digit prefix and recomputing the Luhn check digit.

    Return null unless the prefix and length match a payment network and the Luhn check passes.
    """
    digits = _extract_digits(value)
    payload = F.concat(
        F.slice(digits, 1, 2),
        _permute_digits(F.slice(digits, 3, F.size(digits) - 3), permute),
    )
    passes_luhn = _luhn_check_digit(
        F.slice(digits, 1, F.size(digits) - 1)
    ) == F.element_at(digits, -1)
    valid = (
        F.regexp_replace(value, r"\D", "").rlike(
            f"^(?:{'|'.join(_CARD_NETWORKS.values())})$"
        )
        & passes_luhn
    )
    return F.when(
        valid,
        _replace_digits(
            value, let(payload, lambda new: F.array_append(new, _luhn_check_digit(new)))
        ),
    )


def _append_cpf_check_digit(payload: Column) -> Column:
    weighted_sum = array_sum(
        F.transform(F.reverse(payload), lambda digit, index: digit * (index + 2))
    )
    return F.array_append(payload, weighted_sum * 10 % 11 % 10)


def _pseudonymise_cpf(value: Column, permute: Permute) -> Column:
    """Pseudonymise a Brazilian taxpayer number (CPF): permute nine digits and recompute the two check digits."""

    def build_cpf(payload: Column) -> Column:
        return _replace_digits(
            value, let(let(payload, _append_cpf_check_digit), _append_cpf_check_digit)
        )

    payload = F.slice(_extract_digits(value), 1, 9)
    return F.when(
        build_cpf(payload) == value, build_cpf(_permute_digits(payload, permute))
    )


def _pseudonymise_iban(value: Column, permute: Permute) -> Column:
    """Pseudonymise an IBAN, preserving the country code and recomputing the mod-97 check digits (A=10 to Z=35)."""
    country = F.substring(value, 1, 2)
    account = F.substr(value, F.lit(5))

    def build_iban(bban: Column) -> Column:
        chars = F.regexp_extract_all(
            F.concat(bban, country, F.lit("00")), F.lit("[0-9A-Z]"), 0
        )
        codes = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
        remainder = F.aggregate(
            codes,
            F.lit(0),
            lambda acc, x: (acc * F.when(x < 10, 10).otherwise(100) + x) % 97,
        )
        return F.concat(country, F.format_string("%02d", 98 - remainder), bban)

    return F.when(
        build_iban(account) == value,
        let(_permute_characters(account, permute), build_iban),
    )


def _pseudonymise_ssn(value: Column, permute: Permute) -> Column:
    """Pseudonymise a US SSN within the valid ranges: area 1-899 except 666, group 1-99 and serial 1-9999."""
    area, group, serial = (F.split(value, "-")[part].cast("int") for part in range(3))

    def format_ssn(new: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            new[0] + 1 + (new[0] >= 665).cast("int"),
            new[1] + 1,
            new[2] + 1,
        )

    permuted = permute(
        F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1),
        F.lit([898, 99, 9999]),
    )
    return F.when(
        area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0),
        let(permuted, format_ssn),
    )


def _pseudonymise_nanp_phone(value: Column, permute: Permute) -> Column:
    """Pseudonymise a North American (NANP) phone number.

    A valid area code or exchange starts with 2-9. Valid ones stay valid and invalid ones stay invalid.
    """

    def permute_national_number(digits: Column) -> Column:
        national = F.slice(digits, -10, 10)
        radices = F.transform(
            national,
            lambda d, index: F.when(~index.isin(0, 3), 10).when(d >= 2, 8).otherwise(2),
        )

        def shift(numbers: Column, offset: int) -> Column:
            return F.zip_with(
                numbers,
                radices,
                lambda number, radix: number + F.when(radix == 8, offset).otherwise(0),
            )

        return F.concat(
            F.slice(digits, 1, F.size(digits) - 10),
            shift(permute(shift(national, -2), radices), 2),
        )

    return _replace_digits(value, let(_extract_digits(value), permute_national_number))


def _pseudonymise_international_phone(value: Column, permute: Permute) -> Column:
    """Pseudonymise a phone number of 8 to 15 digits, preserving the first two, which identify the country or region."""
    digits = _extract_digits(value)
    new_digits = F.concat(
        F.slice(digits, 1, 2), _permute_digits(F.slice(digits, 3, 13), permute)
    )
    return F.when(F.size(digits).between(8, 15), _replace_digits(value, new_digits))


def _pseudonymise_ip_address(value: Column, permute: Permute) -> Column:
    octets = F.split(value, r"\.").cast("array<long>")
    return F.when(
        F.array_max(octets) < 256,
        F.array_join(permute(octets, F.lit([256] * 4)).cast("array<string>"), "."),
    )


def _pseudonymise_date(value: Column, permute: Permute) -> Column:
    """Pseudonymise a date from 1900 to 2099. Year-last dates are parsed day-first, falling back to month-first."""
    formats = (
        "yyyy-MM-dd",
        "yyyy/MM/dd",
        "dd/MM/yyyy",
        "dd.MM.yyyy",
        "dd-MM-yyyy",
        "MM/dd/yyyy",
        "MM-dd-yyyy",
    )
    parsed_dates = [
        F.try_to_date(value, fmt.replace("MM", "M").replace("dd", "d"))
        for fmt in formats
    ]
    day = F.coalesce(*parsed_dates)
    low_radix = _DAY_RADICES[1]
    digits = let(
        F.datediff(day, F.lit(_FIRST_DAY)),
        lambda n: F.array(F.floor(n / low_radix), n % low_radix),
    )

    def format_date(new_digits: Column) -> Column:
        new_date = F.date_add(
            F.lit(_FIRST_DAY), (new_digits[0] * low_radix + new_digits[1]).cast("int")
        )
        formatted = (
            F.when(d.isNotNull(), F.date_format(new_date, fmt))
            for d, fmt in zip(parsed_dates, formats)
        )
        return F.coalesce(*formatted)

    return F.when(
        day.between(_FIRST_DAY, _LAST_DAY),
        let(permute(digits, F.lit(list(_DAY_RADICES))), format_date),
    )


def _with_number_boundaries(pattern: str) -> str:
    """Add lookarounds so that ``pattern`` cannot match part of a longer number, such as its decimal places."""
    return rf"(?<!\d[.\-/])(?:{pattern})(?![A-Za-z\d]|[.\-/]\d)"


_SECRET_NAME = r"""(?i:password|passwd|secret|token|api[_-]?key|access[_-]?key)["']? {0,3}[=:] {0,3}["']?"""
_KEY_PREFIX = "AKIA|ASIA|gh[pousr]_"

# Patterns are tried in this order at each position in the text.
KINDS = (
    PiiKind(
        "email",
        r"[\p{L}\d][\p{L}\d._%+\-]{0,63}+@(?:[\p{L}\d\-]{1,63}+\.){1,8}\p{L}{2,24}",
        _permute_between("", r"\.\p{L}+"),
    ),
    PiiKind(
        "secret",
        _SECRET_NAME + r"""(?=[^\s"']{0,200}?\d)[^\s"']{8,}+""",
        _permute_between(_SECRET_NAME, ""),
    ),
    PiiKind(
        "access_key",
        rf"(?:{_KEY_PREFIX})[A-Za-z\d]{{16,}}+",
        _permute_between(_KEY_PREFIX, ""),
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?![A-Za-z\d])",
        _pseudonymise_iban,
    ),
    PiiKind(
        "card",
        _with_number_boundaries(
            r"\d{13,19}|\d{4}(?:[ \-]\d{4}){3}|\d{4}[ \-]\d{6}[ \-]\d{4,5}"
        ),
        _pseudonymise_card,
    ),
    PiiKind(
        "cpf", _with_number_boundaries(r"\d{3}\.\d{3}\.\d{3}-\d\d"), _pseudonymise_cpf
    ),
    PiiKind("ssn", _with_number_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymise_ssn),
    PiiKind(
        "ip_address",
        r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?![A-Za-z\d]|\.\d)",
        _pseudonymise_ip_address,
    ),
    PiiKind(
        "phone",
        _with_number_boundaries(
            r"\+1[ .\-]?\d{10}|(?:\+?1[ .\-]?)?(?:\(\d{3}\)[ \-]?|\d{3}[ .\-])\d{3}[ .\-]\d{4}"
        ),
        _pseudonymise_nanp_phone,
    ),
    PiiKind(
        "international_phone",
        _with_number_boundaries(r"\+[2-9](?:\)?[ .\-]?\(?\d){7,14}"),
        _pseudonymise_international_phone,
    ),
    PiiKind(
        "date",
        r"(?<!\d[./])(?:\d{4}[\-/]\d\d?[\-/]\d\d?|\d\d?[./\-]\d\d?[./\-]\d{4})(?!\d|\.\d)",
        _pseudonymise_date,
    ),
)
