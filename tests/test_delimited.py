"""Check line splitting against a character-by-character reference parser. The malformed lines are synthetic."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from erario.functions.delimited import has_field_count, read_fields, split_fields
from erario.schemas import FileLayout
from tests.support import brute_force
from tests.support.rows import evaluate_expression


def generate_all_lines(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


@pytest.mark.parametrize("separator", ["\t", ";", "|"])
def test_split_fields_matches_reference_for_all_short_lines(spark, separator):
    lines = generate_all_lines(f'a" {separator}', 7)
    actual = evaluate_expression(spark, split_fields(F.col("value"), separator), lines)
    assert [
        line for line in lines if actual[line] != brute_force.fields(line, separator)
    ] == []


def test_read_fields_preserves_all_characters(spark):
    lines = generate_all_lines('é"\t \\\r#\0', 5) + generate_all_lines('a"\t', 9)
    line_col = F.col("value")
    fields = read_fields(line_col, FileLayout({"a": None, "b": None}))
    actual = evaluate_expression(
        spark,
        F.when(has_field_count(line_col, 2), F.array(fields["a"], fields["b"])),
        lines,
    )

    def get_expected_fields(text: str) -> list[str] | None:
        parsed = brute_force.fields(text)
        return parsed if parsed and len(parsed) == 2 else None

    actual = {
        text: parsed and [field or "" for field in parsed]
        for text, parsed in actual.items()
    }
    assert [text for text in lines if actual[text] != get_expected_fields(text)] == []


def test_very_long_lines_are_not_truncated(spark):
    escaped_field = 'x""\t' * 200_000
    plain_fields = ["y"] * 200_000
    fields_by_line = {
        f'"{escaped_field}"\tz': [escaped_field.replace('""', '"'), "z"],
        "\t".join(plain_fields): plain_fields,
    }
    assert (
        evaluate_expression(spark, split_fields(F.col("value")), fields_by_line)
        == fields_by_line
    )
