"""The input tables of a data folder, each stored as ``<name>.parquet`` (one file or a folder of files)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from erario import schemas

# By default a file stream ignores files over a week older than its newest file, which would skip backfills.
_MAX_FILE_AGE = "3650000d"


@dataclass(frozen=True)
class InputTable:
    name: str
    schema: StructType

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream that processes each file once, regardless of its modification time."""
        reader = spark.readStream.schema(self.schema).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream requires a folder or a glob; the braces make the path a glob, so a single file works too.
        return reader.parquet(f"{data_dir}/{{{self.name}}}.parquet")


DELIVERIES = InputTable("stage_files", schemas.DELIVERIES)
BRONZE = InputTable("despesas_bronze", schemas.BRONZE)
BRONZE_JSON = InputTable("despesas_bronze_json", schemas.BRONZE_JSON)
BRONZE_LEGACY = InputTable("despesas_bronze_legacy", schemas.BRONZE_LEGACY)
SILVER = InputTable("despesas_silver", schemas.SILVER)

ALL_TABLES = (DELIVERIES, BRONZE, BRONZE_JSON, BRONZE_LEGACY, SILVER)
