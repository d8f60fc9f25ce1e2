import hashlib
import os
import struct
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from erario.llm.batches import RaggedArray, as_byte_view, lengths_to_offsets
from erario.llm.pieces import SPLIT_PATTERN, piece_offsets
from erario.llm.queries import token_round_trip
from erario.llm.tokens import Codec, Tokenizer
from erario.llm.transducer import END, Transducer
from erario.llm.utf8 import BatchDecoder, StreamDecoder
from erario.llm.vocabulary import Vocabulary, load_vocabulary
from erario.session import create_small_dataframe
from tests.llm.support import EDGE_CASE_ROWS, get_physical_plan, generate_text

RANKS_FILE = "byte_bpe_50k.tiktoken"
SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
EDGE_CASE_CHARS = "'stremvld S1²  \n\t\r\x1c\x85  .!-=é中🙂́"
TEXTS_STRATEGY = st.lists(
    st.text(EDGE_CASE_CHARS, max_size=40)
    | st.text(st.characters(exclude_categories=["Cn", "Cs"])),
    min_size=1,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names the vocabularies"
)


def build_tiktoken_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def both_encoders(name: str) -> tuple[Codec, tiktoken.Encoding]:
    return Codec(load_vocabulary(name)), build_tiktoken_encoding(load_vocabulary(name))


@settings(deadline=None, max_examples=500)
@given(TEXTS_STRATEGY)
def test_pretokenization_matches_split_pattern(texts):
    data = as_byte_view(pa.array(texts))
    pieces = [
        piece.tobytes().decode()
        for piece in RaggedArray(data.values, piece_offsets(data)).rows()
    ]
    assert pieces == [
        match for text in texts for match in regex.findall(SPLIT_PATTERN, text)
    ]


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
@settings(deadline=None, max_examples=200)
@given(TEXTS_STRATEGY)
def test_token_ids_match_tiktoken(name, texts):
    codec, reference = both_encoders(name)
    ids = codec.encode(pa.array(texts))
    assert [row.tolist() for row in ids.rows()] == list(
        map(reference.encode_ordinary, texts)
    )
    assert codec.decode(ids).to_pylist() == texts


def test_overlapping_equal_rank_merges_apply_leftmost_first_despite_state_eviction():
    merged_tokens = [
        b"aa",
        b"ab",
        b"bb",
        b"aaaa",
        b"ba",
        b"aaa",
        b"abab",
        b"aab",
        b"bbb",
    ]
    vocabulary = Vocabulary.from_ranks(
        {token: rank for rank, token in enumerate(SINGLE_BYTES + merged_tokens)}
    )
    words = [
        "".join(letters)
        for length in range(1, 11)
        for letters in product("ab", repeat=length)
    ] + ["aab" * 99]
    reference = build_tiktoken_encoding(vocabulary)
    bounded_transducer = Transducer(vocabulary, max_arcs=20)
    ids = bounded_transducer.encode(as_byte_view(pa.array(words)))
    assert [row.tolist() for row in ids.rows()] == list(
        map(reference.encode_ordinary, words)
    )
    long_word = "".join(words[:80])
    assert bounded_transducer.read(
        [*long_word.encode(), END]
    ).tolist() == reference.encode_ordinary(long_word)
    assert bounded_transducer.arc_count <= 20


def test_transducer_builds_states_lazily_and_emits_tokens_with_bounded_lookahead():
    transducer, (_, reference) = Transducer(load_vocabulary(RANKS_FILE)), both_encoders(
        RANKS_FILE
    )
    assert transducer.arc_count == 1
    transducer.read(b"ab" * 50_000)
    assert transducer.arc_count < 30
    word = regex.sub(r"\P{L}", "", generate_text(1, 2000))
    emitted_ids = transducer.read(word.encode()).tolist()
    expected_ids = reference.encode_ordinary(word)
    assert emitted_ids == expected_ids[: len(emitted_ids)]
    assert len(expected_ids) - len(emitted_ids) <= 5


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.integers(0, 15), max_size=12), min_size=1, max_size=4))
def test_decoders_replace_invalid_utf8_like_python(rows):
    # Include partial UTF-8 sequences and bytes that are never valid in UTF-8.
    tokens = [
        bytes.fromhex(h)
        for h in "61 c3 a9 e2 82 ac f0 9f 9982 ed a0 c0 ff c3a9 e0 ac61e2".split()
    ]
    expected = [
        b"".join(tokens[token] for token in row).decode(errors="replace")
        for row in rows
    ]
    ids = RaggedArray(
        np.array([token for row in rows for token in row], np.int32),
        lengths_to_offsets(list(map(len, rows))),
    )
    assert BatchDecoder(tokens).decode(ids).to_pylist() == expected
    decoder = StreamDecoder(tokens)
    assert [
        "".join(decoder.push([token]) for token in row) + decoder.finish()
        for row in rows
    ] == expected


def test_stream_decoder_buffers_incomplete_characters():
    decoder = StreamDecoder(SINGLE_BYTES)
    assert [decoder.push([byte]) for byte in "a🙂".encode()] == ["a", "", "", "", "🙂"]


def test_sample_digests_match_reference(spark, sample_dir, sample_texts):
    _, reference = both_encoders(RANKS_FILE)
    expected = []
    for doc_id, text in sample_texts.items():
        ids = reference.encode_ordinary(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    actual_df = token_round_trip(spark, sample_dir)
    assert get_physical_plan(actual_df).count("ArrowEvalPython") == 1
    assert sorted(actual_df.collect()) == sorted(expected)


def test_edge_case_rows_round_trip(spark, odd_docs, no_docs):
    tokenizer, (_, reference) = Tokenizer(
        spark, load_vocabulary(RANKS_FILE)
    ), both_encoders(RANKS_FILE)
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    ids = [row[0] for row in odd_docs.select(tokenizer.encode("text")).collect()]
    assert ids == list(map(reference.encode_ordinary, texts))
    ids_df = create_small_dataframe(
        spark, [(row,) for row in [*ids, None, [64, None, -1, 50256]]], "ids array<int>"
    ).coalesce(1)
    assert [row[0] for row in ids_df.select(tokenizer.decode("ids")).collect()] == [
        *texts,
        "",
        "a���",
    ]
    assert no_docs.select(tokenizer.round_trip("text")).collect() == []


def test_loads_same_vocabulary_from_both_formats_and_rejects_non_byte_level_tokenizers():
    assert load_vocabulary("byte_bpe_50k.json") == load_vocabulary(RANKS_FILE)
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary("word_bpe_49k.json")
