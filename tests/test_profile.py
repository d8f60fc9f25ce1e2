import pytest
from pyspark.sql import functions as F

from erario.bronze.profile import column_profile, value_counts
from erario.schemas import CODE, PAID
from tests.support.compare import assert_same_rows
from tests.support.rows import make_raw_row, make_bronze_df

ROWS_PER_TASK = 200


@pytest.mark.parametrize("size", [2000, 8000])
def test_profile_partition_size_stays_bounded_as_table_grows(spark, size):
    raw_df = make_bronze_df(
        spark,
        [
            make_raw_row(n, str(n), paid=None if n % 2 else str(n % 10))
            for n in range(size)
        ],
    )
    partition_counts = (
        value_counts(raw_df, ROWS_PER_TASK)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 2 * ROWS_PER_TASK
    profile_df = column_profile(raw_df, ROWS_PER_TASK).filter(
        F.col("column_name").isin(CODE, PAID)
    )
    expected = [(CODE, size, 0, size), (PAID, size, size // 2, 5)]
    assert_same_rows(
        profile_df.select("column_name", "n_rows", "n_null", "n_distinct"), expected
    )
