"""Strict JSON object parsing that preserves the original text of numbers."""

from __future__ import annotations

import json
import sys
from json.scanner import py_make_scanner

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from erario.functions.columns import as_column, let
from erario.session import add_package_to_worker_path

# Spark's parser is limited to 1,000 digits, 1,000 levels of nesting and keys of 50,000 characters.
_MAX_NATIVE_PARSE_LENGTH = 1_000
_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[-+.\deE]*+)'

# Maps variant types to JSON types; unlisted types are numbers.
_VARIANT_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


class _RawNumber(str):
    """The original text of a JSON number."""


_PYTHON_TYPES = {
    str: "string",
    _RawNumber: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def json_entries(text: Column | str) -> Column:
    """Map each top-level key to its value's JSON ``type`` and, for a string or number, its ``text``.

    Returns null unless the input is exactly one valid object with no duplicate keys at any depth. Long inputs that
    Spark rejects may only have exceeded its parser limits, so they fall back to Python's parser, which has none.
    """
    text = as_column(text)
    add_package_to_worker_path(SparkSession.active())
    rejected_text = F.when(
        (F.length(text) > _MAX_NATIVE_PARSE_LENGTH) & _parse_top_level(text).isNull(),
        text,
    )
    fallback_entries = F.udf(
        _parse_entries_in_python,
        "map<string,struct<type:string,text:string>>",
        useArrow=False,
    )(rejected_text)
    quoted_values = F.try_parse_json(
        F.regexp_replace(text, _STRING_OR_NUMBER, '"$1$2"')
    ).cast("map<string,variant>")

    def build_entry(_key: Column, value: Column, quoted_value: Column) -> Column:
        value_text = F.when(
            F.schema_of_variant(quoted_value) == "STRING", quoted_value.cast("string")
        )
        return F.struct(_json_type(value).alias("type"), value_text.alias("text"))

    native_entries = let(
        _parse_top_level(text),
        lambda values: F.when(
            values.isNotNull(), F.map_zip_with(values, quoted_values, build_entry)
        ),
    )
    return F.coalesce(native_entries, fallback_entries)


def _parse_top_level(text: Column) -> Column:
    """Parse a JSON object as map<string,variant>.

    Spark's parser ignores trailing content, so the input is parsed as ``[text, hash of text]``. The hash acts
    as a sentinel: it is the second element only if the input is exactly one JSON value.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    validated = F.filter(
        F.array(wrapped),
        lambda pair: F.try_variant_get(pair, "$[1]", "bigint") == sentinel,
    )
    return F.try_variant_get(F.get(validated, 0), "$[0]", "map<string,variant>")


def _json_type(value: Column) -> Column:
    type_map = F.create_map(
        *(F.lit(type_name) for pair in _VARIANT_TYPES.items() for type_name in pair)
    )
    return F.coalesce(
        F.try_element_at(
            type_map, F.substring_index(F.schema_of_variant(value), "<", 1)
        ),
        F.lit("number"),
    )


def _parse_entries_in_python(
    text: str | None,
) -> dict[str, tuple[str, str | None]] | None:
    def raise_invalid(detail: object) -> None:
        raise ValueError(detail)

    def reject_duplicate_keys(pairs: list[tuple]) -> dict:
        return (
            dict(pairs)
            if len(dict(pairs)) == len(pairs)
            else raise_invalid("a key is repeated")
        )

    if text is None:
        return None
    decoder = json.JSONDecoder(
        object_pairs_hook=reject_duplicate_keys,
        parse_int=_RawNumber,
        parse_float=_RawNumber,
        parse_constant=raise_invalid,
    )
    # Unlike the C scanner, the pure-Python scanner supports nesting up to the recursion limit.
    decoder.scan_once, original_limit = (
        py_make_scanner(decoder),
        sys.getrecursionlimit(),
    )
    sys.setrecursionlimit(original_limit + 2 * (text.count("[") + text.count("{")))
    try:
        record = decoder.decode(text)
    except ValueError:
        return None
    finally:
        sys.setrecursionlimit(original_limit)
    if not isinstance(record, dict):
        return None
    text_by_key = {
        key: str(value) for key, value in record.items() if isinstance(value, str)
    }
    return {
        key: (_PYTHON_TYPES[type(value)], text_by_key.get(key))
        for key, value in record.items()
    }
