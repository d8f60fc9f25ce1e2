"""Packing documents into fixed-capacity training sequences using hierarchical best-fit bin packing.

Each partition packs its items with best-fit decreasing and emits the nearly full bins. Underfull bins from several
partitions then become the items of another best-fit round, repeated up a merge tree. Every tree node handles a
bounded number of items, and the item payloads are never shuffled during packing.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from erario.llm.batches import map_batches
from erario.llm.columns import with_column_computed_once
from erario.llm.tokens import ID_BYTES, Tokenizer
from erario.session import broadcast_if_small, materialize_with_size

_PLACEMENT_SCHEMA = (
    "node long, bin long, offset long, load long, underfull boolean, opens boolean"
)
_BIN_MOVE_SCHEMA = (
    "node long, item long, bin long, offset long, load long, underfull boolean"
)


@dataclass(frozen=True)
class PackingSettings:
    """Packing options. Bins below the ``full_from`` fill ratio are underfull, and ``fan_in`` nodes merge into one.

    A node packs about ``items_per_node`` items at once, or fewer if their size exceeds ``bytes_per_node``.
    """

    capacity: int = 1024
    full_from: float = 0.98
    fan_in: int = 16
    items_per_node: int = 100_000
    bytes_per_node: int = 128 << 20

    def __post_init__(self):
        if self.capacity < 1 or not 2 <= self.fan_in <= self.items_per_node:
            raise ValueError(
                "capacity must be positive, and fan_in between 2 and items_per_node"
            )


class Packing(NamedTuple):
    """Per-item packing result: the index of the first item in its bin, its offset, and the bin's final load."""

    opener: np.ndarray
    offset: np.ndarray
    load: np.ndarray


def chunk_documents(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and return its chunks as (doc_id, piece, start, length, ids) rows.

    Only documents longer than ``capacity`` are split. The first chunk holds the remainder and the others are full.
    Null or empty text yields one chunk containing only ``end_id``. Only ``doc_id`` and ``text`` are read.
    """
    token_ids = F.concat(
        tokenizer.encode_packed("text"), F.lit(end_id.to_bytes(ID_BYTES, "little"))
    )
    encoded = with_column_computed_once(docs.select("doc_id", "text"), "ids", token_ids)
    num_tokens = (F.octet_length("ids") / ID_BYTES).cast("int")
    last_chunk = F.floor((num_tokens - 1) / capacity).cast("int")
    stop = num_tokens - (last_chunk - F.col("piece")) * capacity
    start = F.greatest(stop - capacity, F.lit(0))
    return encoded.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), last_chunk))
    ).select(
        "doc_id",
        "piece",
        start.cast("long").alias("start"),
        (stop - start).cast("long").alias("length"),
        F.substring("ids", start * ID_BYTES + 1, (stop - start) * ID_BYTES).alias(
            "ids"
        ),
    )


def pack(items: DataFrame, settings: PackingSettings = PackingSettings()) -> DataFrame:
    """Assign each item a ``sequence_id`` and an ``offset`` within it. Sequences are filled contiguously from 0.

    Raises ValueError unless every ``length`` is between 1 and the capacity. Duplicate rows are separate items.
    Each level is materialized to shared storage, so recovery from executor loss cannot mix two different packings.
    """
    items = items.drop("sequence_id", "offset")
    materialized = materialize_with_size(items.select(F.struct("*").alias("item")))
    length = F.col("item.length")
    num_items, num_valid = materialized.agg(
        F.count("*"), F.count_if(length.between(1, settings.capacity))
    ).first()
    if num_valid < num_items:
        raise ValueError(
            f"{num_items - num_valid} items have no length between 1 and {settings.capacity}"
        )

    num_nodes = max(math.ceil(num_items / settings.items_per_node), 1)
    with_ids = materialized.coalesce(num_nodes).select(
        "item",
        length,
        F.spark_partition_id().cast("long").alias("node"),
        F.monotonically_increasing_id().alias("id"),
    )
    schema = StructType(
        [materialized.schema["item"], *StructType.fromDDL(_PLACEMENT_SCHEMA)]
    )
    placements = materialize_with_size(
        map_batches(with_ids, partial(_pack_partition, settings), schema)
    )
    bin_moves = _tree_merge_bins(
        placements.filter(F.col("opens") & F.col("underfull")), num_nodes, settings
    )
    return placements.join(
        broadcast_if_small(bin_moves, bin_moves.count()), "bin", "left"
    ).select(
        "item.*",
        F.coalesce("final_bin", "bin").alias("sequence_id"),
        (F.col("offset") + F.zeroifnull("shift")).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and the ordered ``doc_ids`` and ``offsets`` of its chunks."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> Packing:
    """Assign each item, longest first, to the bin with the least free space that still fits it."""
    bin_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        # Bit n is set if some bin has n free slots, so the lowest set bit at or above length is the best fit.
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return Packing(
        bin_ids,
        offsets,
        np.bincount(bin_ids, lengths, len(lengths)).astype(np.int64)[bin_ids],
    )


def _tree_merge_bins(
    bins: DataFrame, num_nodes: int, settings: PackingSettings
) -> DataFrame:
    """Recursively merge underfull bins, returning the ``final_bin`` and offset ``shift`` of each ``bin`` that moves."""
    num_parents = math.ceil(num_nodes / settings.fan_in)
    bin_items = bins.select(
        F.floor(F.col("node") / settings.fan_in).alias("node"),
        F.col("bin").alias("id"),
        "load",
    )
    partitioned = bin_items.repartitionById(
        num_parents, F.col("node").cast("int")
    ).sortWithinPartitions("id")
    merged = materialize_with_size(
        map_batches(partitioned, partial(_merge_bins, settings), _BIN_MOVE_SCHEMA)
    )
    if num_parents == 1:
        final_bin, shift = F.col("bin"), F.col("offset")
    else:
        still_underfull = merged.filter(
            (F.col("item") == F.col("bin")) & F.col("underfull")
        )
        merged = merged.join(
            _tree_merge_bins(still_underfull, num_parents, settings), "bin", "left"
        )
        final_bin = F.coalesce("final_bin", "bin")
        shift = F.col("offset") + F.zeroifnull("shift")
    moved = merged.filter(final_bin != F.col("item"))
    return moved.select(
        F.col("item").alias("bin"), final_bin.alias("final_bin"), shift.alias("shift")
    )


def _pack_partition(
    settings: PackingSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _split_partition(batches, settings):
        placements = _pack_node(table, table["length"].to_numpy(), settings)
        is_first_in_bin = placements["bin"] == table["id"].to_numpy()
        yield from pa.table(
            {
                "item": table["item"],
                "node": table["node"],
                **placements,
                "opens": is_first_in_bin,
            }
        ).to_batches()


def _merge_bins(
    settings: PackingSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _split_partition(batches, settings):
        placements = _pack_node(table, table["load"].to_numpy(), settings)
        yield from pa.table(
            {"node": table["node"], "item": table["id"], **placements}
        ).to_batches()


def _pack_node(
    table: pa.Table, lengths: np.ndarray, settings: PackingSettings
) -> dict[str, np.ndarray]:
    """Pack one node. Only its emptiest underfull bins are flagged for merging, to bound the parent's input size."""
    packing = best_fit_decreasing(lengths, settings.capacity)
    underfull = np.unique(
        packing.opener[packing.load < settings.full_from * settings.capacity]
    )
    emptiest_first = underfull[np.argsort(packing.load[underfull], kind="stable")]
    return {
        "bin": table["id"].to_numpy()[packing.opener],
        "offset": packing.offset,
        "load": packing.load,
        "underfull": np.isin(
            packing.opener, emptiest_first[: settings.items_per_node // settings.fan_in]
        ),
    }


def _split_partition(
    batches: Iterable[pa.RecordBatch], settings: PackingSettings
) -> Iterator[pa.Table]:
    """Buffer a partition into tables, flushing above ``2 * items_per_node`` rows or ``bytes_per_node`` bytes."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if (
            sum(map(len, buffer)) > 2 * settings.items_per_node
            or sum(b.nbytes for b in buffer) > settings.bytes_per_node
        ):
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
