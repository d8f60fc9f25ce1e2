"""Pre-tokenization: splitting texts into the pieces that byte-level BPE encodes independently."""

from __future__ import annotations

from functools import cache

import numpy as np
import regex

from erario.llm.batches import RaggedArray, concat_ranges

# The split pattern that the byte-level vocabularies were trained with, and its contraction suffixes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def piece_offsets(texts: RaggedArray) -> np.ndarray:
    """Return the start offset of each ``SPLIT_PATTERN`` match in concatenated UTF-8 texts, plus the final end offset.

    Whether a match starts at a character depends only on its neighbors, so the computation is vectorized
    and runs many times faster than a regex scan.
    """
    data, text_offsets = texts
    char_classes = _classify_bytes(data)
    is_space = char_classes == _SPACE
    is_text_start = np.zeros(len(data) + 3, bool)
    is_text_start[text_offsets] = True

    is_piece_start = np.zeros(len(data) + 1, bool)
    is_piece_start[1:-1] = (char_classes[1:] != char_classes[:-1]) & (
        data[:-1] != ord(" ")
    )
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_text_start[1 : len(data)]
    )
    while (is_continuation_byte := data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces -= is_continuation_byte
    is_piece_start[last_spaces] = is_piece_start[text_offsets] = True

    apostrophes = np.flatnonzero(data == ord("'"))
    apostrophes = apostrophes[is_piece_start[apostrophes]]
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_piece_start[matches + 1] = False
        is_piece_start[matches + 1 + len(suffix)] = True
    return np.flatnonzero(is_piece_start)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Map each byte to the class of the UTF-8 character it belongs to."""
    table = _build_char_class_table()
    char_classes = np.frombuffer(
        bytearray(data).translate(table[:256].tobytes()), np.uint8
    )
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    code_points = data[lead_positions] & (0x7F >> widths)
    for offset in range(1, widths.max(initial=0)):
        incomplete = np.flatnonzero(widths > offset)
        code_points[incomplete] = (
            code_points[incomplete] << 6
            | data[lead_positions[incomplete] + offset] & 0x3F
        )
    char_classes[concat_ranges(lead_positions, widths)] = np.repeat(
        table[code_points], widths
    )
    return char_classes


@cache
def _build_char_class_table() -> np.ndarray:
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    table = np.full(len(all_chars), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            table[match.start() : match.end()] = char_class
    return table
