"""Builders for test rows and DataFrames. Unspecified fields use valid defaults."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession

from erario import schemas
from erario.session import create_small_dataframe
from erario.sources.deliveries import DeliveryTable, split_numbered_lines

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))
EARLIER, TONIGHT, TOMORROW = (datetime(2026, 4, day, 2) for day in (1, 16, 17))
HEADER = "\t".join(schemas.CURRENT_LAYOUT.fields)


def month_from_offset(offset: int, start_year: int = 2022) -> date:
    return date(start_year + offset // 12, offset % 12 + 1, 1)


def typed_row(
    code="1",
    month=JANUARY,
    *,
    ministry="M",
    body="B",
    committed=100,
    verified=None,
    paid=None,
    carried=None,
    carried_paid=None,
    loaded=EARLIER,
) -> tuple:
    raw_amounts = committed, verified, paid, carried, carried_paid
    amounts = [None if value is None else Decimal(value) for value in raw_amounts]
    return code, month, ministry, body, *amounts, loaded, loaded, "old.csv"


def make_raw_row(
    row_id: int,
    code="1",
    month="jan/25",
    *,
    ministry="M",
    body="B",
    paid=None,
    carried=None,
    file="new.csv",
    loaded=EARLIER,
) -> tuple:
    return (
        row_id,
        month,
        ministry,
        code,
        body,
        "100,00",
        None,
        paid,
        carried,
        None,
        file,
        loaded,
    )


def make_legacy_row(month="jan/20", *, ministry="M", body="B", paid=None) -> tuple:
    return month, ministry, body, "100,00", None, paid, None


def line(code="1", month="jan/25", *, ministry="M", body="B", paid="50,00") -> str:
    return "\t".join([month, ministry, code, body, "100,00", "", paid, "30,00", "NULL"])


def content(*lines: str) -> bytes:
    return "\n".join([HEADER, *lines, ""]).encode("latin-1")


def make_delivery(
    file_id: int, data: bytes, name: str | None = None, arrived: datetime = EARLIER
) -> tuple:
    return file_id, name or f"{file_id}.csv", arrived, data


def make_silver_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, list(rows), schemas.SILVER)


def make_bronze_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, list(rows), schemas.BRONZE)


def deliveries(spark: SparkSession, *rows: tuple) -> DeliveryTable:
    return DeliveryTable(create_small_dataframe(spark, rows, schemas.DELIVERIES))


def make_lines_df(spark: SparkSession, *contents: bytes) -> DataFrame:
    """Split the given file contents into numbered lines, assigning file IDs starting at 1."""
    return split_numbered_lines(
        deliveries(
            spark, *(make_delivery(n, data) for n, data in enumerate(contents, start=1))
        ).rows
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> dict:
    """Evaluate an expression on the ``value`` column and map each input value to its result."""
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    ).repartition(2)
    return dict(df.select("value", expression).collect())
