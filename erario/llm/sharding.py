"""Split a corpus into shards of similar byte size using minimax contiguous partitioning.

Documents are sorted by the hash of their group key, which also randomises the corpus order, and a distributed running
total gives their byte offsets. A binary search finds the smallest capacity at which a greedy pass fits all groups
into the given number of shards.

The search does not collect every group to the driver. It uses a few thousand to compute lower and upper bounds on
how far a greedy pass gets, and fetches the groups around the split points only when those bounds are inconclusive.
The capacity is therefore exactly optimal, while the amount of data collected depends on the number of shards and is
almost independent of the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.columns import any_of
from erario.llm.columns import find_bucket_index, text_or_empty
from erario.operators.ranking import with_running_totals
from erario.session import materialize_with_size

RECORD_HEADER_BYTES = 8

_WINDOWS_PER_FETCH = 32


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    size: Column,
    group_key: Column,
    n_probes: int = 4096,
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its ``slot``, a consecutive zero-based index within the shard.

    Rows with the same ``group_key``, including null, share a shard. The largest shard is minimal for this row order.
    A shard is empty only if there are fewer groups than shards. A ``size`` that is null or below 1 counts as 1.
    Rows in a group are numbered in parallel, so groups can be any size. Each fetch collects about ``n_probes`` groups.
    """
    sized_df = docs.drop("shard", "slot").select(
        F.struct("*").alias("row"),
        F.xxhash64(group_key).alias("group"),
        F.greatest(size, F.lit(1)).alias("size"),
    )
    # Materialise so that range partition sampling does not reread the input and duplicate rows keep distinct ids.
    materialized_df = materialize_with_size(
        sized_df.withColumns(
            {"order": F.xxhash64("row.doc_id"), "tie": F.monotonically_increasing_id()}
        )
    )
    offsets_df = with_running_totals(
        materialized_df,
        {"end": F.col("size").cast("long"), "position": F.lit(1).cast("long")},
        {"group": F.asc, "order": F.asc, "tie": F.asc},
    )
    groups_df = offsets_df.groupBy("group").agg(
        F.min(F.col("end") - F.col("size")).alias("start"),
        F.max("end").alias("end"),
        (F.min("position") - 1).alias("rows_before"),
        F.max("position").alias("rows_through"),
    )
    cache = _GroupRangeCache(materialize_with_size(groups_df), n_shards, n_probes)
    first_rows = [
        cache.rows_before(offset) for offset in _find_minimax_offsets(cache, n_shards)
    ]
    shard = find_bucket_index(F.col("position") - 1, first_rows)
    return offsets_df.select("row", "position", shard.alias("shard")).select(
        "row.*",
        "shard",
        (F.col("position") - 1 - F.lit(first_rows)[F.col("shard")]).alias("slot"),
    )


def shard_documents(docs: DataFrame, n_shards: int) -> DataFrame:
    """Assign documents to shards balanced by record size, co-locating identical texts."""
    return assign_shards(docs, n_shards, record_size(), text_or_empty())


def record_size() -> Column:
    """Return the size in bytes of a document's UTF-8 text plus its length prefix."""
    return F.octet_length(text_or_empty()).cast("long") + RECORD_HEADER_BYTES


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new directory. Reading files in name order gives rows in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


class _GroupRangeCache:
    """A driver-side cache of the byte ranges of the groups fetched so far."""

    def __init__(self, groups_df: DataFrame, n_shards: int, n_probes: int):
        self._groups, self._probes = groups_df, n_probes
        self._end_of = {}
        self._rows_before = {0: 0}
        self._starts = []
        self.total = groups_df.agg(F.max("end")).first()[0] or 0
        # Preload one group per shard, since evenly spaced probes could find too few when one group is very large.
        self._learn(groups_df.orderBy("start").limit(n_shards))
        self.fetch([(0, self.total), (self.total - 1, self.total - 1)])

    def fetch(self, windows: Sequence[tuple[int, int]]) -> None:
        """Collect and cache the groups at evenly spaced offsets in each window, including its start offset."""
        start = F.col("start")
        last = F.col("end") - 1
        conditions = []
        for low, high in windows:
            step = (high - low) * len(windows) // self._probes + 1
            conditions.append(
                (last >= low) & (start <= high) & ((last - low) % step <= last - start)
            )
        self._learn(self._groups.filter(any_of(conditions)))

    def last_boundary(self, offset: int) -> tuple[int, int]:
        """Return lower and upper bounds on the last group boundary at or before ``offset``."""
        if offset >= self.total:
            return self.total, self.total
        start = self._starts[bisect_right(self._starts, offset) - 1]
        return (
            (start, start)
            if offset < self._end_of[start]
            else (self._end_of[start], offset)
        )

    def boundaries(self) -> list[int]:
        return sorted(self._rows_before)

    def rows_before(self, boundary: int) -> int:
        return self._rows_before[boundary]

    def _learn(self, groups_df: DataFrame) -> None:
        for group in groups_df.collect():
            self._end_of[group.start] = group.end
            self._rows_before |= {
                group.start: group.rows_before,
                group.end: group.rows_through,
            }
        self._starts = sorted(self._end_of)


def _find_minimax_offsets(cache: _GroupRangeCache, n_shards: int) -> list[int]:
    """Return the starting byte offset of each shard, minimising the size of the largest shard."""
    capacity = bisect_left(
        range(cache.total),
        True,
        key=lambda capacity: _is_feasible(cache, n_shards, capacity),
    )
    offsets = [0]
    while offsets[-1] < cache.total:
        offsets.append(cache.last_boundary(offsets[-1] + capacity)[0])
    return _rebalance_offsets(offsets, cache.boundaries(), n_shards)[:-1] or [0]


def _is_feasible(cache: _GroupRangeCache, n_shards: int, capacity: int) -> bool:
    """Check whether all groups fit into ``n_shards`` shards of the given capacity.

    Run worst-case and best-case greedy passes, fetching more groups until the two agree.
    """
    while True:
        lower = upper = 0
        unresolved_windows = []
        for _ in range(n_shards):
            window = lower + capacity, upper + capacity
            lower = cache.last_boundary(window[0])[0]
            upper = cache.last_boundary(window[1])[1]
            if lower < upper:
                unresolved_windows.append(window)
        if lower == cache.total or upper < cache.total:
            return lower == cache.total
        cache.fetch(unresolved_windows[:_WINDOWS_PER_FETCH])


def _rebalance_offsets(
    offsets: list[int], boundaries: list[int], n_shards: int
) -> list[int]:
    """Redistribute the spare capacity a greedy pass leaves in the last shards, without increasing the maximum size."""

    def find_split(low: int, high: int) -> int:
        upper_index = bisect_right(boundaries, (low + high) // 2)
        return min(
            boundaries[upper_index - 1 : upper_index + 1],
            key=lambda offset: abs(low + high - 2 * offset),
        )

    while len(offsets) <= n_shards:
        splits = [
            (high - low, mid)
            for low, high in pairwise(offsets)
            if low < (mid := find_split(low, high)) < high
        ]
        if not splits:
            break
        offsets = sorted([*offsets, max(splits)[1]])
    previous_offsets = None
    while offsets != previous_offsets:
        previous_offsets = list(offsets)
        for index in reversed(range(1, len(offsets) - 1)):
            offsets[index] = find_split(offsets[index - 1], offsets[index + 1])
    return offsets
