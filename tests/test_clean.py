from erario.schemas import CODE, ROW_ID
from erario.silver.clean import nullify_blank_codes, clean_rows, rejected_rows
from tests.support.compare import assert_same_rows
from tests.support.rows import make_raw_row, make_bronze_df

ROWS = [
    make_raw_row(1, " 01 "),
    make_raw_row(2, "  "),
    make_raw_row(3, None, "13/25"),
    make_raw_row(4, None, None),
    make_raw_row(5, "1", " "),
]
EXPECTED_REJECTIONS = [(3, "missing_code"), (4, "missing_month"), (5, "bad_month")]


def test_every_row_is_either_cleaned_or_rejected(spark):
    raw_df = make_bronze_df(spark, ROWS)
    assert_same_rows(clean_rows(raw_df).select(ROW_ID, CODE), [(1, "01"), (2, "")])
    assert_same_rows(
        rejected_rows(raw_df).select(ROW_ID, "reason"), EXPECTED_REJECTIONS
    )


def test_nullified_blank_codes_are_rejected(spark):
    raw_df = nullify_blank_codes(make_bronze_df(spark, ROWS))
    assert_same_rows(clean_rows(raw_df).select(ROW_ID, CODE), [(1, "01")])
    assert_same_rows(
        rejected_rows(raw_df).select(ROW_ID, "reason"),
        [(2, "missing_code"), *EXPECTED_REJECTIONS],
    )
