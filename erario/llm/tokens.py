"""Byte-level BPE encoding and decoding as Spark columns. No shuffle is needed.

Each task pre-tokenises a slice of texts into pieces, encodes each distinct piece once with the transducer, and gathers
the token ids with Arrow. The vocabulary is broadcast, and each worker reuses its transducer states across tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from erario.functions.columns import as_column
from erario.llm.batches import (
    RaggedArray,
    as_binary,
    as_lists,
    as_byte_view,
    apply_in_slices,
    lengths_to_offsets,
)
from erario.llm.pieces import piece_offsets
from erario.llm.transducer import Transducer
from erario.llm.utf8 import BatchDecoder
from erario.llm.vocabulary import Vocabulary

ID_BYTES = 4

# Larger than the slice size used elsewhere, because bigger slices have a smaller fraction of distinct pieces.
_SLICE_BYTES = 2 << 20


class Codec:
    """Per-worker state for encoding and decoding batches of texts."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    @cached_property
    def _transducer(self) -> Transducer:
        return Transducer(self._vocabulary)

    @cached_property
    def _decoder(self) -> BatchDecoder:
        return BatchDecoder(self._vocabulary.tokens)

    def encode(self, texts: pa.Array) -> RaggedArray:
        data = as_byte_view(texts)
        offsets = piece_offsets(data)
        pieces = as_binary(RaggedArray(data.values, offsets)).dictionary_encode()
        packed = as_byte_view(
            as_binary(self._transducer.encode(as_byte_view(pieces.dictionary))).take(
                pieces.indices
            )
        )
        return RaggedArray(
            packed.values.view(np.int32),
            packed.offsets[np.searchsorted(offsets, data.offsets)] // ID_BYTES,
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        return self._decoder.decode(ids)


class Tokenizer:
    """Column functions for encoding and decoding with one vocabulary. Special tokens are treated as ordinary text.

    A null text encodes to no token ids, and a null id array decodes to an empty string.
    """

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        self._codec = spark.sparkContext.broadcast(Codec(vocabulary))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as an array of token ids."""
        return self._on_text(
            text, "array<int>", lambda codec, texts: as_lists(codec.encode(texts))
        )

    def encode_packed(self, text: Column | str) -> Column:
        """Encode the text as packed little-endian uint32 token ids, the format that training jobs read."""
        return self._on_text(
            text, "binary", lambda codec, texts: as_binary(codec.encode(texts))
        )

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the packed ``ids`` and the ``decoded`` text, to verify that encoding is lossless."""
        return self._on_text(text, "ids binary, decoded string", _round_trip)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. Malformed characters and null or unknown ids each become U+FFFD."""
        broadcast_codec = self._codec

        def decode_batch(batch: pa.Array) -> pa.Array:
            flat_ids = batch.flatten().fill_null(-1).to_numpy()
            return broadcast_codec.value.decode(
                RaggedArray(
                    flat_ids, lengths_to_offsets(batch.value_lengths().to_numpy())
                )
            )

        return apply_in_slices(
            decode_batch,
            F.coalesce(as_column(ids), F.array().cast("array<int>")),
            "string",
        )

    def _on_text(
        self,
        text: Column | str,
        result_type: str,
        func: Callable[[Codec, pa.Array], pa.Array],
    ) -> Column:
        broadcast_codec = self._codec
        non_null_text = F.coalesce(as_column(text), F.lit(""))
        return apply_in_slices(
            lambda texts: func(broadcast_codec.value, texts),
            non_null_text,
            result_type,
            _SLICE_BYTES,
        )


def _round_trip(codec: Codec, texts: pa.Array) -> pa.Array:
    ids = codec.encode(texts)
    return pa.StructArray.from_arrays(
        [as_binary(ids), codec.decode(ids)], ["ids", "decoded"]
    )
