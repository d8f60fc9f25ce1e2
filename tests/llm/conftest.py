from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from erario.llm.tables import DOCUMENTS
from tests.llm.support import EDGE_CASE_ROWS, documents, add_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """Edge cases: null, empty and very long texts, null and duplicate IDs, duplicate rows, conflicting column names."""
    return add_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).coalesce(2)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir) -> dict[int, str]:
    return dict(DOCUMENTS.read(spark, sample_dir).select("doc_id", "text").collect())


@pytest.fixture(scope="session")
def large_sample_dir(sample_dir) -> str:
    return str(Path(sample_dir).with_name("sf0.1"))
