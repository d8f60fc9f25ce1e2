from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from erario.sources import inputs
from tests.support.odd_tables import write_table

TABLES = {
    "files": inputs.DELIVERIES,
    "raw": inputs.BRONZE,
    "records": inputs.BRONZE_JSON,
    "legacy": inputs.BRONZE_LEGACY,
    "silver": inputs.SILVER,
}


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., DataFrame]:
    """Return a function that writes the given rows to each input table and runs a query on them."""

    def run_query(query: Callable, **rows_by_table: list[tuple]) -> DataFrame:
        for name, rows in rows_by_table.items():
            write_table(tmp_path, TABLES[name], rows)
        return query(spark, str(tmp_path))

    return run_query
