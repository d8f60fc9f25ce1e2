import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from erario.llm.queries import shard_manifest
from erario.llm.sharding import assign_shards, shard_documents, write_shards
from erario.session import create_small_dataframe
from tests.llm.support import EDGE_CASE_ROWS, to_multiset


def assert_gapless_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def compute_min_capacity(sizes: list[int], num_shards: int) -> int:
    """Return the minimum possible size of the largest shard, using dynamic programming over all split points."""
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = np.array(
            [
                np.maximum(best[: n + 1], prefix_sums[n] - prefix_sums[: n + 1]).min()
                for n in range(len(prefix_sums))
            ]
        )
    return best[-1]


@pytest.mark.parametrize(
    ("shards", "probes", "hot_rows"), [(7, 8, 0), (24, 64, 0), (24, 64, 600), (1, 8, 0)]
)
def test_minimizes_largest_shard_size(spark, many_partitions, shards, probes, hot_rows):
    rng = random.Random(shards)
    records = [
        (n, rng.randrange(900), int(rng.paretovariate(2) * 50)) for n in range(1200)
    ]
    records += [(n, -1, 100) for n in range(1200, 1200 + hot_rows)]
    docs = create_small_dataframe(
        spark, records, "doc_id long, family long, bytes long"
    )
    sharded_df = assign_shards(docs, shards, F.col("bytes"), F.col("family"), probes)
    rows = sharded_df.orderBy(F.xxhash64("family"), "shard").collect()

    assert to_multiset(row[:3] for row in rows) == to_multiset(records)
    assert [row.shard for row in rows] == sorted(row.shard for row in rows)
    assert len({(row.family, row.shard) for row in rows}) == len(
        {row.family for row in rows}
    )
    assert_gapless_slots(rows)
    group_sizes, shard_sizes = Counter(), Counter()
    for row in rows:
        group_sizes[row.family] += row.bytes
        shard_sizes[row.shard] += row.bytes
    assert sorted(shard_sizes) == list(range(shards))
    assert max(shard_sizes.values()) == compute_min_capacity(
        list(group_sizes.values()), shards
    )


def test_sample_manifest_is_complete_and_balanced(spark, sample_dir, sample_texts):
    rows = shard_manifest(spark, sample_dir).collect()
    expected = [
        (n, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes")
        for n, text in sample_texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert len({(sample_texts[row.doc_id], row.shard) for row in rows}) == len(
        set(sample_texts.values())
    )
    assert_gapless_slots(rows)
    shard_sizes = [
        sum(row["size"] for row in rows if row.shard == shard) for shard in range(24)
    ]
    assert (
        0.75 * np.mean(shard_sizes)
        < min(shard_sizes)
        <= max(shard_sizes)
        < 1.15 * np.mean(shard_sizes)
    )


def test_edge_case_rows_are_sharded_and_written_in_slot_order(
    odd_docs, no_docs, tmp_path
):
    sharded_df = shard_documents(odd_docs, 24)
    assert sharded_df.columns == [*odd_docs.columns, "shard", "slot"]
    rows = sharded_df.collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(EDGE_CASE_ROWS)
    assert (
        len({(row.text or "", row.shard) for row in rows})
        == len({row.shard for row in rows})
        == 10
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    for folder in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for file in sorted(folder.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))
    assert shard_documents(no_docs, 24).collect() == []
