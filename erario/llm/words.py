"""Vectorized 64-bit hashing of the words and word shingles in a batch of texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from erario.llm.batches import (
    RaggedArray,
    as_byte_view,
    lengths_to_offsets,
    concat_ranges,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a table that lowercases A-Z and maps separators to 0. A non-separator NUL maps to 0xFF, unused in UTF-8."""
    return bytes(
        0 if byte in separators else byte or 0xFF for byte in bytes(range(256)).lower()
    )


# Word character classes: anything except ASCII whitespace; or ASCII letters, digits and all non-ASCII bytes.
NON_SPACE = _build_translation_table(string.whitespace.encode())
ALPHANUMERIC = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


class TokenizedTexts:
    """A batch of texts, tokenized once for hashing either whole words or word prefixes."""

    def __init__(self, texts: pa.Array, alphabet: bytes):
        data, bounds = as_byte_view(texts)
        normalized = np.insert(data, bounds[:-1], ord(" ")).tobytes().translate(
            alphabet
        ) + bytes(8)
        in_word = np.frombuffer(normalized, np.uint8) != 0
        word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = word_bounds[::2].copy()
        self._lengths = word_bounds[1::2] - word_bounds[::2]
        self._offsets = np.searchsorted(self._starts, bounds + np.arange(len(bounds)))
        self._eight_from = np.ndarray(
            len(normalized) - 7, "<u8", normalized, strides=(1,)
        )

    def hashes(self) -> RaggedArray:
        starts, lengths = self._starts, self._lengths
        hashes = mix64(
            self._eight_from[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_words] - 1) // 8
        word = np.repeat(long_words, extra_block_counts)
        offset = 8 * concat_ranges(1, extra_block_counts)
        blocks = (
            self._eight_from[starts[word] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word] - offset, 8)]
        )
        np.add.at(hashes, word, mix64(mix64(blocks) + offset.astype(np.uint64)))
        return RaggedArray(hashes, self._offsets)

    def stems(self, size: int) -> RaggedArray:
        """Hash the first ``size`` bytes (at most 8) of each word, skipping shorter words."""
        word_indices = np.flatnonzero(self._lengths >= size)
        prefixes = self._eight_from[self._starts[word_indices]] & _LOW_BYTE_MASKS[size]
        return RaggedArray(
            mix64(prefixes), np.searchsorted(word_indices, self._offsets)
        )


def word_hashes(texts: pa.Array, alphabet: bytes) -> RaggedArray:
    """Return the hash of every word in each text, in order."""
    return TokenizedTexts(texts, alphabet).hashes()


def shingle_hashes(texts: pa.Array, width: int) -> RaggedArray:
    """Hash every shingle of ``width`` lowercased, whitespace-delimited words, including duplicates.

    A text with fewer words, or none, is padded to a single shingle, so no row is empty.
    """
    words = word_hashes(pc.utf8_lower(texts), NON_SPACE)
    padding = np.maximum(width - words.lengths, 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
    windows = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for position in range(width):
        windows *= GOLDEN_RATIO_64
        windows += padded[position : position + len(windows)]
    counts = words.lengths + padding - width + 1
    return RaggedArray(
        mix64(
            windows[
                concat_ranges(lengths_to_offsets(words.lengths + padding)[:-1], counts)
            ]
        ),
        lengths_to_offsets(counts),
    )


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct shingle hashes in ascending order."""
    shingles = shingle_hashes(texts, width)
    for row in shingles.rows():
        row.sort()
    is_first = np.ones(len(shingles.values), bool)
    is_first[1:] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.offsets[:-1]] = True
    unique_indices = np.flatnonzero(is_first)
    return RaggedArray(
        shingles.values[unique_indices],
        np.searchsorted(unique_indices, shingles.offsets),
    )
