import math
import os
import random
import struct
import zlib
from pathlib import Path

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from erario.llm.packing import (
    PackingSettings,
    assemble_sequences,
    best_fit_decreasing,
    chunk_documents,
    pack,
)
from erario.llm.queries import packed_sequences, build_packing_plan
from erario.llm.tokens import Tokenizer
from erario.llm.vocabulary import Vocabulary
from erario.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_gapless_sequences,
    documents,
    to_multiset,
    add_conflicting_columns,
)

needs_vocabulary = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names the vocabularies"
)


def compute_expected_chunks(rows) -> list[tuple]:
    reference = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    reference.encode_special_tokens = True
    chunks = []
    for doc_id, text in rows:
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        stops = list(range(len(ids), 0, -1024))[::-1]
        for chunk_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            checksum = zlib.crc32(struct.pack(f"<{stop - start}I", *ids[start:stop]))
            chunks.append((doc_id, chunk_index, start, stop - start, checksum))
    return chunks


def pack_best_fit_reference(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=None
        )
        if best_fit_load is None:
            loads.append(length)
        else:
            loads[loads.index(best_fit_load)] += length
    return sorted(loads)


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=60))
def test_best_fit_bin_loads_match_reference(lengths):
    packing = best_fit_decreasing(np.array(lengths), 20)
    assert sorted(packing.load[np.unique(packing.opener)]) == pack_best_fit_reference(
        lengths, 20
    )


@needs_vocabulary
def test_sample_sequence_count_matches_global_best_fit(spark, sample_dir, sample_texts):
    chunks = packed_sequences(spark, sample_dir).collect()
    assert to_multiset(chunk[:5] for chunk in chunks) == to_multiset(
        compute_expected_chunks(sample_texts.items())
    )
    assert assert_gapless_sequences(chunks, 1024) == len(
        pack_best_fit_reference([chunk.length for chunk in chunks], 1024)
    )


@needs_vocabulary
def test_packs_all_edge_case_rows(odd_docs, no_docs):
    chunks = build_packing_plan(odd_docs).collect()
    assert to_multiset(chunk[:5] for chunk in chunks) == to_multiset(
        compute_expected_chunks(EDGE_CASE_ROWS)
    )
    assert_gapless_sequences(chunks, 1024)
    assert build_packing_plan(no_docs).collect() == []


def test_merges_underfilled_bins_across_multiple_levels(spark, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    items = add_conflicting_columns(
        create_small_dataframe(spark, [(3,)] * 64, "length long").repartition(8)
    )
    packed = pack(items, PackingSettings(capacity=200, fan_in=2, items_per_node=8))
    assert packed.columns == [*items.columns, "sequence_id", "offset"]
    assert packed.count() == 64
    assert assert_gapless_sequences(packed.collect(), 200) == 1


def test_multi_partition_packing_is_near_optimal(spark, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4m",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
        }
    )
    lengths = random.Random(1).choices(range(1, 70), k=4000)
    items = create_small_dataframe(
        spark, list(enumerate(lengths)), "n long, length long"
    ).repartition(3)
    packed = pack(
        items, PackingSettings(capacity=100, fan_in=4, items_per_node=300)
    ).collect()
    assert sorted(item[:2] for item in packed) == list(enumerate(lengths))
    assert assert_gapless_sequences(packed, 100) <= 1.01 * math.ceil(sum(lengths) / 100)


def test_splits_only_oversized_documents_and_assembles_token_ids(spark):
    byte_tokenizer = Tokenizer(
        spark, Vocabulary.from_ranks({bytes([byte]): byte for byte in range(256)})
    )
    chunks = chunk_documents(
        documents(spark, [(1, "abc"), (2, "defg"), (3, "hi")]),
        byte_tokenizer,
        4,
        ord("."),
    )
    sequences = assemble_sequences(pack(chunks, PackingSettings(capacity=4))).collect()
    assert sorted(
        (row.ids.decode("utf-32-le"), row.doc_ids, row.offsets) for row in sequences
    ) == [
        ("abc.", [1], [0]),
        ("efg.", [2], [0]),
        ("hi.d", [3, 2], [0, 3]),
    ]


@pytest.mark.parametrize("length", [None, 0, 1025])
def test_rejects_item_with_invalid_length(spark, length):
    with pytest.raises(ValueError, match="1 items"):
        pack(create_small_dataframe(spark, [(5,), (length,)], "length long"))
