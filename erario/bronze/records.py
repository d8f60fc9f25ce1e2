"""Semi-structured ingestion: store one VARIANT record per line to tolerate added and reordered columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.delimited import null_if_missing, split_fields
from erario.functions.json_objects import json_entries
from erario.functions.parsing import parse_amount, parse_month
from erario.functions.text import ascii_lower
from erario.schemas import (
    AMOUNT_COLUMNS,
    BODY,
    BODY_TEXT,
    CODE,
    CURRENT_LAYOUT,
    CURRENT_TO_LEGACY_COLUMN,
    MINISTRY,
    MINISTRY_TEXT,
    MONTH,
    MONTH_TEXT,
    RAW_LOADED_AT,
    RECORD_ID,
)
from erario.sources.deliveries import extract_first_line, split_numbered_lines

RECORD = "record"


def parse_line_records(deliveries: DataFrame) -> DataFrame:
    """Return one (file_id, line_no, record) row per data line, with fields keyed by the lowercased header names.

    Lines with invalid quoting or a different field count than the header are dropped. Files whose
    header is empty, has invalid quoting or contains duplicate names produce no records.
    """
    header = F.col("header")
    keys = F.col("keys")
    fields = F.col("fields")
    files = deliveries.withColumn("header", extract_first_line())
    with_keys = files.select(
        "file_id",
        "conteudo",
        F.when(header != "", split_fields(ascii_lower(header))).alias("keys"),
    )
    with_keys = with_keys.withColumn(
        "keys", F.when(F.size(F.array_distinct(keys)) == F.size(keys), keys)
    )
    lines = (
        split_numbered_lines(with_keys)
        .filter(F.col("line_no") > 1)
        .withColumn("fields", split_fields(F.col("line")))
    )
    record = F.to_variant_object(
        F.map_from_arrays(keys, F.transform(fields, null_if_missing))
    )
    # Exploding zero or one record, instead of filtering, keeps Spark from splitting each line twice.
    records = F.when(F.array_size(fields) == F.array_size(keys), F.array(record))
    return lines.select("file_id", "line_no", F.explode(records).alias(RECORD))


def extract_record_fields(records: DataFrame, keys: list[str]) -> DataFrame:
    """Extract ``keys`` from each VARIANT record as strings, along with the record's non-null value count."""
    values = F.col("values")
    return records.withColumn(
        "values", F.col(RECORD).cast("map<string,string>")
    ).select(
        "file_id",
        "line_no",
        F.size(F.array_compact(F.map_values(values))).alias("n_values"),
        *(F.try_element_at(values, F.lit(key)).alias(key) for key in keys),
    )


def parse_typed_records(raw_records: DataFrame) -> DataFrame:
    """Parse each distinct JSON record of either layout into a typed row; ``readable`` is false if it is malformed.

    Strings are parsed as in the raw table. JSON numbers keep their numeric value as amounts, and
    integer codes are converted to strings. Missing keys and values of any other type become null.
    """
    entries = F.col("entries")
    values = {
        field: F.coalesce(
            *(
                F.try_element_at(entries, F.lit(key))
                for key in (field, CURRENT_TO_LEGACY_COLUMN.get(field, field))
            )
        )
        for field in CURRENT_LAYOUT.fields
    }
    # Wrap the expensive expression in a generator so Spark evaluates it once instead of inlining it at each use.
    records = _deduplicate_records(raw_records).withColumn(
        "entries", F.explode(F.array(json_entries("linha")))
    )
    text_fields = F.struct(
        F.coalesce(_text(CODE), _integer_digits(CODE)).alias(CODE),
        *(
            _text(field).alias(field)
            for field in (MONTH_TEXT, MINISTRY_TEXT, BODY_TEXT)
        ),
        *(_amount_text(amount).alias(amount) for amount in AMOUNT_COLUMNS),
    )
    readable = entries.isNotNull().alias("readable")
    extracted = records.withColumns(values).select(
        RECORD_ID, readable, F.inline(F.array(text_fields))
    )
    return extracted.select(
        RECORD_ID,
        "readable",
        CODE,
        parse_month(MONTH_TEXT).alias(MONTH),
        F.col(MINISTRY_TEXT).alias(MINISTRY),
        F.col(BODY_TEXT).alias(BODY),
        *(parse_amount(amount).alias(amount) for amount in AMOUNT_COLUMNS),
    )


def key_profile(raw_records: DataFrame) -> DataFrame:
    """Count readable records per top-level key and JSON type, with the first and last load time of each."""
    entry = F.explode(json_entries("linha")).alias("json_key", "value")
    entries = _deduplicate_records(raw_records).select(RAW_LOADED_AT, entry)
    return entries.groupBy("json_key", F.col("value.type").alias("json_type")).agg(
        F.count("*").alias("n_records"),
        F.min(RAW_LOADED_AT).alias("first_seen"),
        F.max(RAW_LOADED_AT).alias("last_seen"),
    )


def _deduplicate_records(raw_records: DataFrame) -> DataFrame:
    """Drop duplicate records. Records sharing an id are exact copies, so ``distinct`` is sufficient."""
    return raw_records.select(RECORD_ID, "linha", RAW_LOADED_AT).distinct()


def _written(column_name: str, json_type: str) -> Column:
    return F.when(F.col(column_name)["type"] == json_type, F.col(column_name)["text"])


def _text(column_name: str) -> Column:
    return F.trim(_written(column_name, "string"))


def _integer_digits(column_name: str) -> Column:
    digits = F.regexp_substr(_written(column_name, "number"), F.lit(r"^-?\d+\z"))
    return F.when(digits == "-0", "0").otherwise(digits)


def _amount_text(column_name: str) -> Column:
    """Return an amount string in the publisher's format, rewriting JSON numbers with a decimal comma."""
    with_comma = F.replace(_written(column_name, "number"), F.lit("."), F.lit(","))
    return F.coalesce(_written(column_name, "string"), with_comma)
