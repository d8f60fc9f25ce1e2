"""Parse a line of delimited text into fields.

A field that starts with a double quote must end with one. Within a quoted field, separators are
literal and quotes are escaped by doubling. Quotes in an unquoted field are literal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from erario.functions.text import without
from erario.schemas import FileLayout, struct_of

TAB = "\t"

# Values treated as null, whether quoted or not.
NULL_TEXTS = ("NULL", "")

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^<sep>]*+)'
_PLAIN_FIELD_PATTERN = r'(?:"[^"<sep>]*+"|[^"<sep>]*+)'


def _build_pattern(template: str, separator: Column | str) -> Column:
    return F.replace(F.lit(template), F.lit("<sep>"), F.lit(separator))


def has_valid_quotes(line: Column, separator: Column | str = TAB) -> Column:
    return F.rlike(
        line,
        _build_pattern(rf"^{_FIELD_PATTERN}(?:[<sep>]{_FIELD_PATTERN})*+\z", separator),
    )


def has_field_count(line: Column, count: int) -> Column:
    """Return true if the line has valid quoting and exactly ``count`` tab-separated fields."""
    return F.rlike(
        line,
        _build_pattern(
            rf"^{_FIELD_PATTERN}(?:[<sep>]{_FIELD_PATTERN}){{{count - 1}}}+\z", TAB
        ),
    )


def read_fields(line: Column, layout: FileLayout) -> Column:
    """Parse a line that passes ``has_field_count`` into a struct with the layout's all-string schema."""
    # Append an empty field because the CSV parser drops NUL characters from a quoted field at the end of a line.
    schema = struct_of({**layout.types, "_end": StringType()}).simpleString()
    return F.from_csv(
        F.concat(line, F.lit(TAB)), schema, {"sep": TAB, "quote": '"', "escape": '"'}
    )


def split_fields(line: Column, separator: Column | str = TAB) -> Column:
    """Split a line of unknown layout into unquoted fields, or return null if its quoting is invalid.

    Most lines have no embedded separators or quotes, so a fast path simply strips the quotes and splits.
    """
    is_plain = F.rlike(
        line,
        _build_pattern(
            rf"^{_PLAIN_FIELD_PATTERN}(?:[<sep>]{_PLAIN_FIELD_PATTERN})*+\z", separator
        ),
    )
    plain_fields = F.split(without(line, '"'), _build_pattern(r"\<sep>", separator))
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(separator), line),
        _build_pattern(f"[<sep>]({_FIELD_PATTERN})", separator),
        1,
    )
    return F.when(is_plain, plain_fields).when(
        has_valid_quotes(line, separator), F.transform(raw_fields, _unquote)
    )


def null_if_missing(field: Column) -> Column:
    return F.when(~field.isin(*NULL_TEXTS), field)


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
