"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite Parquet files that it is reading, and an overwrite that fails halfway leaves
a table incomplete. Every write therefore goes to a new folder, and a versioned manifest then maps
each partition to its folder. Readers use the latest manifest. Nothing is ever deleted.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from erario.session import BROADCAST_ROW_LIMIT, PARQUET_CODEC
from erario.sources.folders import Folder
from erario.sources.places import PLACE, build_bitmasks, places, exclude_masked_rows

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Below this average row count per file, compacting the output is worth a shuffle.
MIN_ROWS_PER_FILE = 10_000
_UNPARTITIONED_LABEL = ""
_WRITE_ID = "write_id"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first; this write has no effect and can be retried."""


@dataclass(frozen=True)
class Partitioning:
    """Partition spec: a date or integer column, with an optional ``unit`` transform such as ``F.year``."""

    column: str
    unit: Callable[[str], Column] | None = None

    @property
    def name(self) -> str:
        return f"{self.column}_{self.unit.__name__}" if self.unit else self.column

    def value(self) -> Column:
        return (self.unit or F.col)(self.column)


def format_partition_label(value: object) -> str:
    """Format a date or integer partition value as Spark does in partition paths."""
    return NULL_PARTITION if value is None else str(value)


@dataclass(frozen=True)
class Snapshot:
    """One version of a table. ``marks`` are writer progress markers, committed atomically with the data."""

    version: int = 0
    folders: Mapping[str, str] = field(default_factory=dict)
    marks: Mapping[str, int] = field(default_factory=dict)

    def followed_by(
        self, folders: Mapping[str, str], marks: Mapping[str, int]
    ) -> Snapshot:
        return Snapshot(self.version + 1, dict(folders), {**self.marks, **marks})


@dataclass(frozen=True)
class Changes:
    """Partitions that were written or emptied, their current rows, and the progress markers for a consumer to commit."""

    partitions: list[str]
    rows: DataFrame
    marks: Mapping[str, int]


class StoredTable:
    """A versioned table with a declared schema. Partitions, if any, are identified by label."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.partitioning = partitioning
        self._given_path = path

    @cached_property
    def _root(self) -> Folder:
        return Folder(self.spark, self._given_path)

    @property
    def path(self) -> str:
        return self._root.path

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot for ``version``, defaulting to the latest. Version 0 is the empty table."""
        if version is None:
            version = self._newest_version()
        if version == 0:
            return Snapshot()
        return Snapshot(**json.loads(self._root.read_text(_get_manifest_path(version))))

    def locations(
        self, partitions: Collection[str] | None = None, at: Snapshot | None = None
    ) -> list[str]:
        folders = (at or self.snapshot()).folders
        labels = (
            folders if partitions is None else sorted(set(partitions) & set(folders))
        )
        return [f"{self.path}/data/{folders[label]}" for label in labels]

    def read(
        self, partitions: Collection[str] | None = None, at: Snapshot | None = None
    ) -> DataFrame:
        """Read the table or the given partitions. Later writes do not affect the returned DataFrame."""
        return self._scan(self.locations(partitions, at)).select(self.schema.names)

    def read_with_places(self, partitions: Collection[str], at: Snapshot) -> DataFrame:
        """Like ``read``, but include the row position columns (``PLACE``) that ``amend`` uses to identify rows."""
        locations = self.locations(partitions, at)
        position_columns = (
            places()
            if locations
            else [F.lit(None).cast("long").alias(name) for name in PLACE]
        )
        return self._scan(locations).select(*self.schema.names, *position_columns)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partition labels in ``df``. These are months, years or load numbers, so few enough to collect."""
        return [
            format_partition_label(value)
            for (value,) in df.select(self.partitioning.value()).distinct().collect()
        ]

    def is_scattered(self, df: DataFrame) -> bool:
        """Return whether writing ``df`` without a shuffle would produce many small files."""
        assignments_df = df.select(
            self.partitioning.value().alias("value"),
            F.spark_partition_id().alias("task"),
        )
        partition_stats = (
            assignments_df.groupBy("value", "task")
            .count()
            .groupBy("value")
            .agg(F.count("*"), F.sum("count"))
            .collect()
        )
        file_count, row_count = (
            sum(stats[index] for stats in partition_stats) for index in (1, 2)
        )
        return file_count > max(
            2 * len(partition_stats), row_count // MIN_ROWS_PER_FILE
        )

    def changes_unseen_by(self, consumer: StoredTable) -> Changes | None:
        """Return the changes since the last version that ``consumer`` processed, or None if it is up to date."""
        marker_key = f"{self.path.rsplit('/', 1)[-1]}_version"
        processed = self.snapshot(consumer.snapshot().marks.get(marker_key, 0))
        current = self.snapshot()
        if processed.version == current.version:
            return None
        labels = sorted(
            {label for label, _ in processed.folders.items() ^ current.folders.items()}
        )
        return Changes(
            labels, self.read(labels, current), {marker_key: current.version}
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        *,
        after: Snapshot | None = None,
        marks: Mapping[str, int] | None = None,
        gather: bool = True,
    ) -> Snapshot:
        """Overwrite ``partitions``, or the whole table by default, with ``df``.

        ``after`` is the snapshot that ``df`` was derived from; the commit fails if a newer version exists.
        With ``gather=False``, rebalancing is skipped and each task writes its rows without a shuffle.
        """
        after = after or self.snapshot()
        return self._store(
            self._laid_out(df, gather and _spans_multiple_partitions(partitions)),
            partitions,
            after,
            marks,
        )

    def amend(
        self,
        deletes_df: DataFrame,
        inserts_df: DataFrame,
        partitions: Collection[str],
        *,
        after: Snapshot,
        marks: Mapping[str, int] | None = None,
    ) -> Snapshot:
        """Rewrite ``partitions`` of snapshot ``after``, deleting the positions in ``deletes_df`` and adding ``inserts_df``.

        Retained rows are copied without a shuffle, unless the deletion bitmasks are too large to broadcast.
        """
        masks_df = build_bitmasks(deletes_df)
        can_broadcast = masks_df.count() <= BROADCAST_ROW_LIMIT
        retained_df = exclude_masked_rows(
            self.read_with_places(partitions, after),
            F.broadcast(masks_df) if can_broadcast else masks_df,
        )
        output_df = self._laid_out(retained_df, gather=not can_broadcast).union(
            self._laid_out(inserts_df, gather=_spans_multiple_partitions(partitions))
        )
        return self._store(output_df, partitions, after, marks)

    def mark(self, after: Snapshot, marks: Mapping[str, int]) -> Snapshot:
        """Commit progress markers without changing any data."""
        return self.commit(after.followed_by(after.folders, marks)) if marks else after

    def commit(self, snapshot: Snapshot) -> Snapshot:
        """Atomically publish the snapshot's manifest, making the write visible to readers."""
        try:
            self._root.create_text(
                _get_manifest_path(snapshot.version), json.dumps(vars(snapshot))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"version {snapshot.version} of {self.path} was written meanwhile"
            ) from error
        return snapshot

    def superseded_locations(self) -> list[str]:
        """List data folders unreferenced by the latest version, for a retention job to delete while no other job runs."""
        referenced = {
            folder.split("/")[0] for folder in self.snapshot().folders.values()
        }
        return [
            f"{self.path}/data/{name}"
            for name in self._root.names("data")
            if name not in referenced
        ]

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so even long histories need few probes."""
        upper_bound = 1
        while self._root.exists(_get_manifest_path(upper_bound)):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=lambda n: not self._root.exists(_get_manifest_path(n)),
            )
            - 1
        )

    def _scan(self, locations: list[str]) -> DataFrame:
        if not locations:
            null_columns = (
                f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
                for column in self.schema
            )
            return self.spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")
        schema = StructType([*self.schema, StructField(_WRITE_ID, StringType())])
        return (
            self.spark.read.schema(schema)
            .option("basePath", f"{self.path}/data")
            .parquet(*locations)
        )

    def _laid_out(self, df: DataFrame, gather: bool) -> DataFrame:
        df = df.select(
            [
                F.col(column.name).cast(column.dataType.simpleString())
                for column in self.schema
            ]
        )
        if self.partitioning is None:
            return df
        df = df.withColumn(self.partitioning.name, self.partitioning.value())
        # Rebalancing avoids small files and splits skewed partitions across tasks.
        return df.hint("rebalance", self.partitioning.name) if gather else df

    def _store(
        self,
        df: DataFrame,
        partitions: Collection[str] | None,
        after: Snapshot,
        marks: Mapping[str, int] | None,
    ) -> Snapshot:
        written_folders = self._write(df)
        retained_folders = {}
        if partitions is not None:
            if unexpected_partitions := written_folders.keys() - set(partitions):
                raise ValueError(
                    f"rows fall outside the partitions being replaced: {sorted(unexpected_partitions)}"
                )
            retained_folders = {
                label: folder
                for label, folder in after.folders.items()
                if label not in partitions
            }
        return self.commit(
            after.followed_by({**retained_folders, **written_folders}, marks or {})
        )

    def _write(self, df: DataFrame) -> dict[str, str]:
        folder = f"{_WRITE_ID}={uuid.uuid4().hex}"
        target_path = f"{self.path}/data/{folder}"
        if self.partitioning is None:
            df.write.parquet(target_path, compression=PARQUET_CODEC)
            return {_UNPARTITIONED_LABEL: folder}
        df.write.partitionBy(self.partitioning.name).parquet(
            target_path, compression=PARQUET_CODEC
        )
        return {
            name.split("=", 1)[1]: f"{folder}/{name}"
            for name in self._root.names(f"data/{folder}")
        }


def _spans_multiple_partitions(partitions: Collection[str] | None) -> bool:
    return partitions is None or len(partitions) > 1


def _get_manifest_path(version: int) -> str:
    return f"versions/{version}.json"
