"""Table definitions for a warehouse stored under a single root directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from erario import schemas
from erario.schemas import MONTH, struct_of
from erario.session import new_scratch_path
from erario.sources.table import Partitioning, Snapshot, StoredTable

LOAD_NO = "load_no"
LOAD_DAY = "load_day"
SANDBOX_DATABASE = "erario_sandbox"

PARTITION_BY_LOAD = Partitioning(LOAD_NO)
PARTITION_BY_DAY = Partitioning(LOAD_DAY)
PARTITION_BY_MONTH = Partitioning(MONTH)
PARTITION_BY_YEAR = Partitioning(MONTH, F.year)

RAW_SCHEMA = StructType(
    [
        *schemas.BRONZE,
        StructField("file_id", LongType()),
        StructField(LOAD_NO, LongType()),
    ]
)
REJECTED_LINES_SCHEMA = struct_of(
    {
        "file_id": LongType(),
        schemas.SOURCE_FILE: StringType(),
        "line_no": LongType(),
        "reason": StringType(),
        "raw_line": StringType(),
        LOAD_NO: LongType(),
    }
)
SEEN_DELIVERIES_SCHEMA = struct_of(
    {
        "file_id": LongType(),
        "arquivo": StringType(),
        "checksum": StringType(),
        "recebido_em": TimestampNTZType(),
        "size_bytes": LongType(),
        LOAD_NO: LongType(),
    }
)
REJECTED_ROWS_SCHEMA = struct_of(
    {
        schemas.ROW_ID: LongType(),
        **dict.fromkeys(
            ("reason", schemas.MONTH_TEXT, schemas.CODE, schemas.SOURCE_FILE),
            StringType(),
        ),
        LOAD_NO: LongType(),
    }
)
WITHDRAWN_ROWS_SCHEMA = StructType([*RAW_SCHEMA, StructField(LOAD_DAY, DateType())])
WITHDRAWALS_SCHEMA = struct_of(
    {
        schemas.CODE: StringType(),
        MONTH: DateType(),
        **dict.fromkeys(("withdrawn_linha_id", "new_linha_id"), LongType()),
        "action": StringType(),
        **dict.fromkeys(("pago_antes", "pago_depois"), schemas.TOTAL_TYPE),
        LOAD_DAY: DateType(),
    }
)
BACKFILL_LOG_SCHEMA = struct_of(
    {
        LOAD_DAY: DateType(),
        **{
            f"rows_{outcome}": LongType()
            for outcome in ("read", "rejected", "superseded", "inserted", "updated")
        },
        "table_rows": LongType(),
        "total_pago": schemas.TOTAL_TYPE,
        LOAD_NO: LongType(),
    }
)

_PROVENANCE_FIELDS = [
    field for field in RAW_SCHEMA if field.name not in schemas.CURRENT_LAYOUT.fields
]
LEGACY_RAW_SCHEMA = StructType([*schemas.BRONZE_LEGACY, *_PROVENANCE_FIELDS])
LEGACY_SILVER_SCHEMA = struct_of(
    {
        schemas.LEGACY_MONTH: DateType(),
        **dict.fromkeys((schemas.MINISTRY, schemas.LEGACY_BODY), StringType()),
        **dict.fromkeys(schemas.LEGACY_AMOUNT_COLUMNS, schemas.AMOUNT_TYPE),
        schemas.LEGACY_LOADED_AT: TimestampNTZType(),
        **dict.fromkeys(("file_id", LOAD_NO), LongType()),
    }
)
LEGACY_GOLD_SCHEMA = struct_of(
    {
        schemas.LEGACY_MONTH: DateType(),
        schemas.MINISTRY: StringType(),
        **dict.fromkeys(schemas.LEGACY_TOTAL_COLUMNS, schemas.TOTAL_TYPE),
        **dict.fromkeys(("n_rows", "n_from_files"), LongType()),
        schemas.LEGACY_UPDATED_AT: TimestampNTZType(),
    }
)

_IMPORTED_VERSION = "imported_version"


@dataclass(frozen=True)
class LegacyTables:
    """Tables for the legacy seven-column layout, named after their ``Warehouse`` counterparts."""

    seen_deliveries: StoredTable
    rejected_lines: StoredTable
    raw: StoredTable
    silver: StoredTable
    gold: StoredTable


class Warehouse:
    """Raw, silver, gold and quarantine tables. Reports are registered in ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "erario"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.seen_deliveries = self.table(
            "seen_deliveries", SEEN_DELIVERIES_SCHEMA, PARTITION_BY_LOAD
        )
        self.rejected_lines = self.table(
            "rejected_lines", REJECTED_LINES_SCHEMA, PARTITION_BY_LOAD
        )
        self.raw = self.table("raw", RAW_SCHEMA, PARTITION_BY_LOAD)
        self.silver = self.table("silver", schemas.SILVER, PARTITION_BY_MONTH)
        self.gold = self.table("gold", schemas.GOLD, PARTITION_BY_YEAR)
        self.rejected_rows = self.table(
            "rejected_rows", REJECTED_ROWS_SCHEMA, PARTITION_BY_LOAD
        )
        self.withdrawn_rows = self.table(
            "withdrawn_rows", WITHDRAWN_ROWS_SCHEMA, PARTITION_BY_DAY
        )
        self.withdrawals = self.table(
            "withdrawals", WITHDRAWALS_SCHEMA, PARTITION_BY_DAY
        )
        self.backfill_log = self.table(
            "backfill_log", BACKFILL_LOG_SCHEMA, PARTITION_BY_LOAD
        )
        self.legacy = LegacyTables(
            self.table(
                "legacy_seen_deliveries", SEEN_DELIVERIES_SCHEMA, PARTITION_BY_LOAD
            ),
            self.table(
                "legacy_rejected_lines", REJECTED_LINES_SCHEMA, PARTITION_BY_LOAD
            ),
            self.table("legacy_raw", LEGACY_RAW_SCHEMA, PARTITION_BY_LOAD),
            self.table("legacy_silver", LEGACY_SILVER_SCHEMA, PARTITION_BY_LOAD),
            self.table(
                "legacy_gold", LEGACY_GOLD_SCHEMA, Partitioning(schemas.LEGACY_MONTH)
            ),
        )

    @classmethod
    def sandbox(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory, isolated from production tables."""
        return cls(spark, new_scratch_path(spark), SANDBOX_DATABASE)

    def table(
        self, name: str, schema: StructType, partitioning: Partitioning | None = None
    ) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/{name}", schema, partitioning)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read back the written snapshot."""
        table = self.table(name, df.schema)
        return table.read(at=table.replace(df))

    def import_raw(self, bronze_df: DataFrame) -> None:
        """Bootstrap the raw table from externally loaded rows, stored as load 0."""
        _import_as_load_zero(self.raw, bronze_df)

    def import_legacy_raw(self, legacy_df: DataFrame) -> None:
        """Bootstrap the legacy raw table as load 0. Legacy rows have no row ID or source file."""
        _import_as_load_zero(self.legacy.raw, legacy_df)

    def import_silver(self, silver_df: DataFrame) -> None:
        """Bootstrap the silver table from a copy of existing rows."""
        _require_empty(self.silver, "silver")
        marks = {_IMPORTED_VERSION: self.silver.snapshot().version + 1}
        self.silver.replace(
            silver_df, marks=marks, gather=self.silver.is_scattered(silver_df)
        )

    def imported_silver(self) -> Snapshot:
        """Return the silver snapshot from before any raw rows were merged. Its files are required for rollback."""
        return self.silver.snapshot(
            self.silver.snapshot().marks.get(_IMPORTED_VERSION, 0)
        )


def _import_as_load_zero(raw_table: StoredTable, df: DataFrame) -> None:
    _require_empty(raw_table, "raw")
    missing_columns = {
        name: F.lit(None) for name in raw_table.schema.names if name not in df.columns
    }
    raw_table.replace(df.withColumns({**missing_columns, LOAD_NO: F.lit(0)}), ["0"])


def _require_empty(table: StoredTable, name: str) -> None:
    if table.snapshot().folders:
        raise ValueError(
            f"the {name} table already has rows; an import only starts a table"
        )
