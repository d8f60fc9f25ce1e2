"""Compact MinHash fingerprints for estimating the Jaccard similarity of documents.

One-permutation MinHash (Li, Owen and Zhang, 2012) hashes each shingle once and keeps the minimum hash of each bin.
Each empty bin copies the first non-empty bin in its own random probe sequence (Shrivastava, "Optimal densification for
fast and accurate minwise hashing", 2017). Only the low bits of each bin are stored (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.columns import as_column
from erario.llm.batches import apply_in_slices, matrix_as_binary
from erario.llm.words import mix64, shingle_hashes

_EMPTY_BIN = np.iinfo(np.uint64).max
_DIGITS_PER_WORD = 8


@dataclass(frozen=True)
class FingerprintScheme:
    """MinHash configuration with ``bins`` values of ``bits`` bits each.

    The default fingerprint takes 128 bytes and has a standard error below 0.04.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.bins <= 0 or self.bins % 32:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and bins a positive multiple of 32"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of the full text as a lowercase hex string. The result is never null.

        Texts with the same shingles have the same fingerprint. A text shorter than the shingle size counts as one
        shingle, so null, empty and blank texts match each other but no other text.
        """
        return apply_in_slices(
            partial(_compute_fingerprints, self),
            F.coalesce(as_column(text), F.lit("")),
            "string",
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints, or return null if either is null.

        The estimate is corrected for random collisions in the stored bits of unrelated bins.
        """
        left, right = as_column(left), as_column(right)
        last_word_start = self.bins * self.bits // 4 - _DIGITS_PER_WORD + 1
        word_starts = F.sequence(
            F.lit(1), F.lit(last_word_start), F.lit(_DIGITS_PER_WORD)
        )
        xor_words = F.transform(
            word_starts,
            lambda pos: _extract_word(left, pos).bitwiseXOR(_extract_word(right, pos)),
        )
        mismatch_count = F.aggregate(
            xor_words,
            F.lit(0),
            lambda acc, xor_word: acc + self._changed_bins(xor_word),
        )
        similarity = 1 - mismatch_count / (self.bins * (1 - 2.0**-self.bits))
        return F.when(
            left.isNotNull() & right.isNotNull(), F.greatest(similarity, F.lit(0.0))
        )

    def _changed_bins(self, xor_word: Column) -> Column:
        mismatch_bits = xor_word
        for shift in range(1, self.bits):
            mismatch_bits = mismatch_bits.bitwiseOR(F.shiftright(xor_word, shift))
        low_bit_mask = sum(
            1 << bit for bit in range(0, 4 * _DIGITS_PER_WORD, self.bits)
        )
        return F.bit_count(mismatch_bits.bitwiseAND(F.lit(low_bit_mask)))


def with_fingerprint(
    docs: DataFrame, scheme: FingerprintScheme = FingerprintScheme()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, without a shuffle."""
    return docs.withColumn("fingerprint", scheme.fingerprint("text"))


def _extract_word(fingerprint: Column, start: Column) -> Column:
    return F.conv(F.substring(fingerprint, start, _DIGITS_PER_WORD), 16, 10).cast(
        "long"
    )


def _compute_fingerprints(scheme: FingerprintScheme, texts: pa.Array) -> pa.Array:
    shingles = shingle_hashes(texts, scheme.shingle_words)
    bin_indices = ((shingles.values >> 32) * scheme.bins >> 32).astype(np.int64)
    min_hashes = np.full(shingles.row_count * scheme.bins, _EMPTY_BIN, np.uint64)
    np.minimum.at(
        min_hashes, shingles.owners() * scheme.bins + bin_indices, shingles.values >> 1
    )
    # Salt with the bin index so that bins copied from the same source collide with another text's bins independently.
    salted_hashes = mix64(
        _densify(min_hashes.reshape(-1, scheme.bins))
        + np.arange(scheme.bins, dtype=np.uint64)
    )
    low_bits = np.unpackbits(salted_hashes.astype(np.uint8)[:, :, None], axis=2)[
        :, :, -scheme.bits :
    ]
    hex_digits = np.frombuffer(np.packbits(low_bits).tobytes().hex().encode(), np.uint8)
    return matrix_as_binary(hex_digits.reshape(len(texts), -1)).view(pa.string())


def _densify(min_hashes: np.ndarray) -> np.ndarray:
    is_filled = min_hashes != _EMPTY_BIN
    dense = min_hashes.copy()
    rows, empty_bins = np.nonzero(~is_filled)
    for probe_bins in _probe_orders(min_hashes.shape[1]):
        if not len(rows):
            break
        source_bins = probe_bins[empty_bins]
        found = is_filled[rows, source_bins]
        dense[rows[found], empty_bins[found]] = min_hashes[
            rows[found], source_bins[found]
        ]
        rows = rows[~found]
        empty_bins = empty_bins[~found]
    return dense


@cache
def _probe_orders(bins: int) -> np.ndarray:
    """Return a matrix whose row n holds the index that each empty bin probes on attempt n.

    Each column is a permutation of the bin indices, so no bin is probed twice and the search terminates.
    """
    return np.argsort(
        mix64(np.arange(bins * bins, dtype=np.uint64)).reshape(bins, bins), axis=0
    )
