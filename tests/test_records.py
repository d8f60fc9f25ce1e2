"""Tests for semi-structured record parsing. The malformed JSON is synthetic."""

from decimal import Decimal

from erario import schemas
from erario.bronze.records import (
    RECORD,
    key_profile,
    parse_line_records,
    parse_typed_records,
)
from erario.schemas import CARRIED, CODE, PAID
from erario.session import create_small_dataframe
from tests.support.rows import EARLIER, deliveries, make_delivery


def read(spark, column: str, payloads) -> list:
    bronze_df = create_small_dataframe(
        spark,
        [(n, payload, EARLIER) for n, payload in enumerate(payloads)],
        schemas.BRONZE_JSON,
    )
    return [row[column] for row in sorted(parse_typed_records(bronze_df).collect())]


def test_record_must_be_single_json_object_without_duplicate_keys(spark):
    invalid = [
        '{"a":1}{"b":2}',
        '{"a":1},2',
        '{"a":1}]',
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        "1",
        '"x"',
    ]
    with_duplicate_keys = ['{"a":1,"\\u0061":2}', '{"a":{"b":1,"b":1}}']
    expected = {
        **dict.fromkeys([" {} ", '{"a":1,"A":2}'], True),
        **dict.fromkeys(invalid + with_duplicate_keys, False),
    }
    assert dict(zip(expected, read(spark, "readable", expected))) == expected


def test_brazilian_amount_format_applies_to_strings_but_not_json_numbers(spark):
    expected = {
        "1234.56": "1234.56",
        '"1234.56"': "123456",
        "-1.005": "-1.01",
        "1.005e0": "1.01",
        "12e2": "1200",
    }
    expected |= {
        "999999999999999999.99": "999999999999999999.99",
        "1e18": None,
        "true": None,
        "[1]": None,
    }
    expected |= {
        "1234567890123456.78e0": "1234567890123456.78",
        "1.00499999999999999999e0": "1.00",
    }
    expected |= {"1e999999999": None, "1e-999999999": "0"}
    paid = read(spark, PAID, [f'{{"valor_pago": {value}}}' for value in expected])
    assert paid == [value and Decimal(value) for value in expected.values()]


def test_code_accepts_only_strings_and_integers(spark):
    expected = {
        '" 007 "': "007",
        "26000": "26000",
        "1" * 45: "1" * 45,
        "26000.0": None,
        "26e3": None,
        "true": None,
    }
    assert read(
        spark, CODE, [f'{{"orgao_subordinado_cod": {value}}}' for value in expected]
    ) == list(expected.values())


def test_falls_back_to_legacy_key_only_when_current_key_is_absent(spark):
    payloads = [
        '{"valor_restos_pagar": 1}',
        '{"valor_restos_pagar": 1, "restos_a_pagar_inscritos": null}',
    ]
    assert read(spark, CARRIED, payloads) == [1, None]


def test_line_records_preserve_unexpected_columns(spark):
    files = deliveries(
        spark, make_delivery(1, "Função\tmes_ano\nSaúde\tNULL\n".encode("latin-1"))
    )
    assert parse_line_records(files.rows).first()[RECORD].toPython() == {
        "função": "Saúde",
        "mes_ano": None,
    }


def test_parses_valid_json_exceeding_spark_parser_limits(spark):
    oversized_fields = [
        f'"{"k" * 50_001}": 1',
        f'"deep": {"[" * 20_000}{"]" * 20_000}',
        f'"long": {"9" * 1001}',
    ]
    valid = [
        f'{{"valor_pago": 1.5{"0" * 1000}, {field}}}' for field in oversized_fields
    ]
    invalid = [
        valid[1][:-2] + "}",
        valid[2][:-1] + ', "long": 1}',
        valid[2] + "{}",
        f"[{valid[2]}]",
    ]
    assert read(spark, PAID, valid + invalid) == [Decimal("1.5")] * 3 + [None] * 4
    bronze_df = create_small_dataframe(
        spark,
        [(n, payload, EARLIER) for n, payload in enumerate(valid + invalid)],
        schemas.BRONZE_JSON,
    )
    assert sorted(row[:3] for row in key_profile(bronze_df).collect()) == [
        ("deep", "array", 1),
        ("k" * 50_001, "number", 1),
        ("long", "number", 1),
        ("valor_pago", "number", 3),
    ]
