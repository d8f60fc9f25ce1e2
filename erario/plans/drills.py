"""Inject failures into a sandbox warehouse to verify that a restart neither loses nor duplicates rows."""

from __future__ import annotations

import copy

from erario.sources.table import Snapshot, StoredTable
from erario.warehouse import Warehouse


class PlannedStop(RuntimeError):
    """The failure injected by a recovery drill."""


class _FailBeforeCommitTable(StoredTable):
    """A table that simulates a worst-case crash: after writing its data files but before committing them."""

    def commit(self, snapshot: Snapshot) -> Snapshot:
        raise PlannedStop(
            f"stopped before version {snapshot.version} of {self.path} took effect"
        )


def inject_commit_failure(warehouse: Warehouse, table_name: str) -> Warehouse:
    """Return a handle to the same warehouse on which every commit to ``table_name`` fails."""
    table: StoredTable = getattr(warehouse, table_name)
    failing_warehouse = copy.copy(warehouse)
    setattr(
        failing_warehouse,
        table_name,
        _FailBeforeCommitTable(
            table.spark, table.path, table.schema, table.partitioning
        ),
    )
    return failing_warehouse
