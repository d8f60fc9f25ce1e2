"""Register stored tables in the Spark catalog so that dashboards can query them."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame

from erario.sources.table import StoredTable
from erario.warehouse import Warehouse

_catalog_lock = threading.Lock()


def publish_table(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Overwrite the table ``<database>.<name>`` with ``df`` and return the written rows.

    The catalog entry points to the new files only after the write completes, so readers never see a partial table.
    """
    table = warehouse.table(name, df.schema)
    table.replace(df)
    return _register_table(warehouse, name, table)


def publish_copy(warehouse: Warehouse, name: str, source: StoredTable) -> DataFrame:
    """Publish a copy of ``source`` like ``publish_table``, rewriting the copy only if the source has changed."""
    target = warehouse.table(f"published_{name}", source.schema)
    changes = source.changes_unseen_by(target)
    if not target.snapshot().version or (changes and changes.partitions):
        target.replace(source.read(), marks=changes and changes.marks)
    return _register_table(warehouse, name, target)


def publish_view(warehouse: Warehouse, name: str, query: str) -> None:
    """Create a permanent view over published tables if it does not already exist."""
    with _catalog_lock:
        warehouse.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {get_qualified_name(warehouse, name)} AS {query}"
        )


def read_published_table(warehouse: Warehouse, name: str) -> DataFrame:
    return warehouse.spark.table(get_qualified_name(warehouse, name))


def get_qualified_name(warehouse: Warehouse, name: str) -> str:
    return f"`{warehouse.database}`.`{name}`"


def _register_table(warehouse: Warehouse, name: str, table: StoredTable) -> DataFrame:
    spark = warehouse.spark
    snapshot = table.snapshot()
    full_name = get_qualified_name(warehouse, name)
    df, (location,) = table.read(at=snapshot), table.locations(at=snapshot)
    with _catalog_lock:
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{warehouse.database}` LOCATION {_quote_sql_string(warehouse.root)}"
        )
        if spark.catalog.tableExists(full_name):
            if spark.catalog.getTable(full_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{full_name} exists and was not published from a warehouse"
                )
            if spark.table(full_name).dtypes != df.dtypes:
                # Dropping an external table removes its catalog entry but keeps its data files.
                spark.sql(f"DROP TABLE {full_name}")
        schema_ddl = ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {full_name} ({schema_ddl}) USING parquet LOCATION {_quote_sql_string(location)}"
        )
        spark.sql(f"ALTER TABLE {full_name} SET LOCATION {_quote_sql_string(location)}")
    return df


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
