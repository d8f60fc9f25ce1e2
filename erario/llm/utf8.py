"""Decode token ids to text with an incremental UTF-8 state machine. A token may end in the middle of a character."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

from erario.llm.batches import RaggedArray, as_binary, as_byte_view

REPLACEMENT = "�".encode()

READY, ONE_MORE, TWO_MORE, THREE_MORE, AFTER_E0, AFTER_ED, AFTER_F0, AFTER_F4 = (
    STATES
) = range(8)

# The well-formed byte sequences of the Unicode Standard, as (state, first byte, last byte, next state).
_TRANSITION_RANGES = (
    (READY, 0x00, 0x7F, READY),
    (READY, 0xC2, 0xDF, ONE_MORE),
    (READY, 0xE0, 0xE0, AFTER_E0),
    (READY, 0xE1, 0xEC, TWO_MORE),
    (READY, 0xED, 0xED, AFTER_ED),
    (READY, 0xEE, 0xEF, TWO_MORE),
    (READY, 0xF0, 0xF0, AFTER_F0),
    (READY, 0xF1, 0xF3, THREE_MORE),
    (READY, 0xF4, 0xF4, AFTER_F4),
    (ONE_MORE, 0x80, 0xBF, READY),
    (TWO_MORE, 0x80, 0xBF, ONE_MORE),
    (THREE_MORE, 0x80, 0xBF, TWO_MORE),
    (AFTER_E0, 0xA0, 0xBF, ONE_MORE),
    (AFTER_ED, 0x80, 0x9F, ONE_MORE),
    (AFTER_F0, 0x90, 0xBF, TWO_MORE),
    (AFTER_F4, 0x80, 0x8F, TWO_MORE),
)
_TRANSITIONS = {
    (state, byte): target
    for state, first, last, target in _TRANSITION_RANGES
    for byte in range(first, last + 1)
}


class StreamDecoder:
    """An incremental decoder. Incomplete characters are buffered; invalid sequences become U+FFFD."""

    def __init__(self, tokens: Sequence[bytes]):
        self._tokens = tokens
        self._state, self._held = READY, bytearray()

    def push(self, ids: Iterable[int]) -> str:
        """Decode ``ids`` and return the characters they complete. Unknown ids decode to U+FFFD."""
        output = bytearray()
        for token in ids:
            for byte in (
                self._tokens[token] if 0 <= token < len(self._tokens) else REPLACEMENT
            ):
                if (self._state, byte) not in _TRANSITIONS:
                    output += self.finish().encode()
                self._held += (
                    bytes([byte])
                    if (self._state, byte) in _TRANSITIONS
                    else REPLACEMENT
                )
                self._state = _TRANSITIONS.get((self._state, byte), READY)
                if self._state == READY:
                    output += self._held
                    self._held.clear()
        return output.decode()

    def finish(self) -> str:
        """Reset the decoder. Return U+FFFD if the input ended mid-character, otherwise an empty string."""
        is_incomplete = self._state != READY
        self._state, self._held = READY, bytearray()
        return REPLACEMENT.decode() * is_incomplete


class BatchDecoder:
    """A vectorized decoder that runs the UTF-8 state machine over many id lists, with one transition per token."""

    def __init__(self, tokens: Sequence[bytes]):
        self._tokens = [*tokens, REPLACEMENT]
        self._spellings = pa.array(self._tokens, pa.binary())
        ascii_row = [(READY, state != READY) for state in STATES]
        transitions = np.array(
            [
                (
                    ascii_row
                    if token.isascii()
                    else [_run_state_machine(s, token) for s in STATES]
                )
                for token in self._tokens
            ]
        )
        self._after = transitions[:, :, 0].astype(np.uint8)
        self._faulty = transitions[:, :, 1].astype(bool)
        self._is_fragment = (self._after[:, READY] != READY) | self._faulty[:, READY]

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of ids to a string. Only rows with invalid UTF-8 fall back to byte-by-byte decoding."""
        unknown_id = len(self._tokens) - 1
        valid_ids = RaggedArray(
            np.where(
                (ids.values >= 0) & (ids.values < unknown_id), ids.values, unknown_id
            ),
            ids.offsets,
        )
        token_bytes = as_byte_view(self._spellings.take(valid_ids.values))
        texts = as_binary(
            RaggedArray(token_bytes.values, token_bytes.offsets[ids.offsets])
        )
        invalid_rows = self._faulty_rows(valid_ids)
        if not len(invalid_rows):
            return texts.view(pa.string())
        repaired = texts.to_pylist()
        rows = valid_ids.rows()
        decoder = StreamDecoder(self._tokens)
        for row in invalid_rows:
            repaired[row] = decoder.push(rows[row].tolist()) + decoder.finish()
        return pa.array(repaired, pa.string())

    def _faulty_rows(self, ids: RaggedArray) -> np.ndarray:
        """Return the indices of the rows that contain invalid UTF-8.

        Tokens made of whole characters end in ``READY``, so state only propagates between adjacent fragments.
        A character has at most four bytes, so the states converge after a few passes over all fragments.
        """
        positions = np.flatnonzero(self._is_fragment[ids.values])
        fragments = ids.values[positions]
        rows = np.searchsorted(ids.offsets, positions, "right") - 1
        next_is_fragment = np.zeros(len(positions), bool)
        next_is_fragment[:-1] = (np.diff(positions) == 1) & (np.diff(rows) == 0)
        states = np.full(len(positions), READY, np.uint8)
        while True:
            next_states = self._after[fragments, states]
            propagated = np.roll(np.where(next_is_fragment, next_states, READY), 1)
            if (propagated == states).all():
                return np.unique(
                    rows[
                        self._faulty[fragments, states]
                        | (~next_is_fragment & (next_states != READY))
                    ]
                )
            states = propagated


def _run_state_machine(state: int, data: bytes) -> tuple[int, bool]:
    """Return the state after ``data`` and whether it was invalid. An unexpected byte is reprocessed from ``READY``."""
    is_invalid = False
    for byte in data:
        is_invalid |= (state, byte) not in _TRANSITIONS
        state = _TRANSITIONS.get((state, byte), _TRANSITIONS.get((READY, byte), READY))
    return state, is_invalid
