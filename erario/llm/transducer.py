"""Byte-pair encoding as a finite-state transducer that reads bytes and emits token ids.

A token sequence is the encoding of its bytes if and only if the same holds for every adjacent pair (Berglund,
Martens and van der Merwe, "Constructing a BPE tokenization DFA", 2024). A nondeterministic transducer can therefore
hypothesize token boundaries and prune any hypothesis with two adjacent tokens that would have merged. The subset
construction makes it deterministic: a state holds all active hypotheses, and a token is emitted as soon as they agree
on it. The merges bound how far the output lags behind the input. States are built lazily, as the input reaches them.
"""

from __future__ import annotations

import marshal
import math
from array import array
from collections.abc import Iterable
from itertools import chain

import numpy as np

from erario.llm.batches import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    chunk_bounds,
)
from erario.llm.vocabulary import Vocabulary

# A candidate tokenization: the prefix of the token being read, then the preceding complete tokens not yet emitted.
Hypothesis = tuple[bytes, *tuple[int, ...]]

# The end-of-piece symbol. Its arc flushes the pending tokens.
END = 256

_INITIAL_STATE = ((b"",),)
_SYMBOL_BITS = 9
_HASH_TABLE_SIZE = 4_194_301
_EMPTY_SLOT = -1
_BLOCK_BYTES = 1 << 17
_MAX_VECTORIZED_LENGTH = 64


class Transducer:
    """A lazily built deterministic transducer. Its cache is reset once it reaches ``max_arcs`` arcs."""

    def __init__(self, vocabulary: Vocabulary, max_arcs: int = 500_000):
        if max_arcs > _HASH_TABLE_SIZE // 2:
            raise ValueError(f"the table of arcs holds at most {_HASH_TABLE_SIZE // 2}")
        self._max_arcs = max_arcs
        self._halves = vocabulary.halves
        self._merged = {pair: token for token, pair in vocabulary.halves.items()}
        self._ids = {
            token_bytes: token for token, token_bytes in enumerate(vocabulary.tokens)
        }
        prefixes = (
            token_bytes[:length]
            for token_bytes in self._ids
            for length in range(1, len(token_bytes))
        )
        self._beginnings = {prefix: prefix for prefix in prefixes}
        self._start_afresh()

    @property
    def arc_count(self) -> int:
        return len(self._keys)

    def encode(self, pieces: RaggedArray) -> RaggedArray:
        """Encode the bytes of each piece as token ids."""
        blocks = [RaggedArray(np.empty(0, np.int32), np.zeros(1, np.int64))]
        for start, stop in chunk_bounds(pieces.offsets, _BLOCK_BYTES):
            if stop - start > 1:
                blocks.append(
                    self._encode_block(
                        RaggedArray(pieces.values, pieces.offsets[start : stop + 1])
                    )
                )
            else:
                ids = self.read(
                    chain(
                        pieces.values[
                            pieces.offsets[start] : pieces.offsets[stop]
                        ].tobytes(),
                        [END],
                    )
                )
                blocks.append(
                    RaggedArray(_as_int32_array(ids), np.array([0, len(ids)]))
                )
        lengths = np.concatenate([block.lengths for block in blocks])
        return RaggedArray(
            np.concatenate([block.values for block in blocks]),
            lengths_to_offsets(lengths),
        )

    def read(self, symbols: Iterable[int]) -> array:
        """Return the ids emitted while reading ``symbols`` from the initial state. Later input cannot change them."""
        state, output = 0, array("i")
        for symbol in symbols:
            if self.arc_count >= self._max_arcs:
                state = self._start_afresh(self._guesses(state))
            arc = self._arc(state << _SYMBOL_BITS | symbol)
            output += self._written[
                self._written_offsets[arc] : self._written_offsets[arc + 1]
            ]
            state = self._targets[arc]
        return output

    def _encode_block(self, pieces: RaggedArray) -> RaggedArray:
        """Encode many pieces with one vectorized step per byte position. The few long ones finish in a scalar loop."""
        if self.arc_count >= self._max_arcs:
            self._start_afresh()
        lengths = pieces.lengths
        states = np.zeros(pieces.row_count, np.int64)
        paths = RaggedArray(
            np.empty(lengths.sum() + len(lengths), np.int64),
            lengths_to_offsets(lengths + 1),
        )
        active = np.arange(pieces.row_count)
        for step in range(min(lengths.max(), _MAX_VECTORIZED_LENGTH)):
            active = active[lengths[active] > step]
            arcs = self._arcs(
                states[active] << _SYMBOL_BITS
                | pieces.values[pieces.offsets[active] + step]
            )
            paths.values[paths.offsets[active] + step] = arcs
            states[active] = _as_int32_array(self._targets)[arcs]
        for piece in np.flatnonzero(lengths > _MAX_VECTORIZED_LENGTH):
            for step in range(_MAX_VECTORIZED_LENGTH, lengths[piece]):
                arc = self._arc(
                    int(
                        states[piece] << _SYMBOL_BITS
                        | pieces.values[pieces.offsets[piece] + step]
                    )
                )
                paths.values[paths.offsets[piece] + step], states[piece] = (
                    arc,
                    self._targets[arc],
                )
        paths.values[paths.offsets[1:] - 1] = self._arcs(states << _SYMBOL_BITS | END)

        starts = _as_int32_array(self._written_offsets)[paths.values]
        counts = _as_int32_array(self._written_offsets)[paths.values + 1] - starts
        emitting_steps = np.flatnonzero(counts)
        ids = _as_int32_array(self._written)[
            concat_ranges(starts[emitting_steps], counts[emitting_steps])
        ]
        return RaggedArray(ids, lengths_to_offsets(counts)[paths.offsets])

    def _arcs(self, keys: np.ndarray) -> np.ndarray:
        """Vectorized ``_arc``. Most keys are found on the first probe of the hash table."""
        arcs = _as_int32_array(self._slots)[keys % _HASH_TABLE_SIZE]
        misses = np.flatnonzero(_as_int32_array(self._keys)[arcs] != keys)
        unique_keys, inverse = np.unique(keys[misses], return_inverse=True)
        arcs[misses] = np.array(
            [self._arc(key) for key in unique_keys.tolist()], np.int32
        )[inverse]
        return arcs

    def _arc(self, key: int) -> int:
        """Return the arc id for a packed (state, symbol) key, building the arc on first use."""
        slot = key % _HASH_TABLE_SIZE
        while (arc := self._slots[slot]) != _EMPTY_SLOT and self._keys[arc] != key:
            slot = (slot + 1) % _HASH_TABLE_SIZE
        if arc == _EMPTY_SLOT:
            arc = self._slots[slot] = self.arc_count
            state, symbol = divmod(key, 1 << _SYMBOL_BITS)
            previous = self._guesses(state)
            hypotheses = (
                previous[-1:]
                if symbol == END
                else self._advanced(previous, bytes([symbol]))
            )
            emitted = _common_token_prefix(hypotheses)
            if emitted:
                hypotheses = [
                    hypothesis[:1] + hypothesis[1 + len(emitted) :]
                    for hypothesis in hypotheses
                ]
            self._keys.append(key)
            self._targets.append(self._state_of(tuple(hypotheses)))
            self._written.extend(emitted)
            self._written_offsets.append(len(self._written))
        return arc

    def _state_of(self, hypotheses: tuple[Hypothesis, ...]) -> int:
        """Return the state id for ``hypotheses``, adding the state if it is new.

        Serialized states take a quarter of the memory. Marshal format 2 serializes equal values to equal bytes.
        """
        serialized = marshal.dumps(hypotheses, 2)
        state = self._state_numbers.setdefault(serialized, len(self._states))
        if state == len(self._states):
            self._states.append(serialized)
        return state

    def _guesses(self, state: int) -> tuple[Hypothesis, ...]:
        return marshal.loads(self._states[state])

    def _start_afresh(self, current: tuple[Hypothesis, ...] = _INITIAL_STATE) -> int:
        """Reset the cache to just the initial state and ``current``, and return the new id of ``current``."""
        self._states, self._state_numbers = [], {}
        self._keys, self._targets, self._written = array("i"), array("i"), array("i")
        self._slots, self._written_offsets = array(
            "i", [_EMPTY_SLOT]
        ) * _HASH_TABLE_SIZE, array("i", [0])
        self._arc(self._state_of(_INITIAL_STATE) << _SYMBOL_BITS | END)
        return self._state_of(current)

    def _advanced(
        self, hypotheses: tuple[Hypothesis, ...], byte: bytes
    ) -> list[Hypothesis]:
        """Return the hypotheses still active after ``byte``. Exactly one completes a token there, and it comes last."""
        in_progress, completed = [], []
        for hypothesis in hypotheses:
            prefix = hypothesis[0] + byte
            pending = hypothesis[1:]
            if prefix in self._beginnings:
                in_progress.append((self._beginnings[prefix], *pending))
            token = None if completed else self._ids.get(prefix)
            if token is not None and (
                not pending or self._stay_apart(pending[-1], token)
            ):
                completed.append((b"", *pending, token))
        return in_progress + completed

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge crosses the boundary between two tokens, either before or after they are formed.

        Merges are undone in reverse order. Each step exposes the pair that was at the boundary until the merge
        just undone. Merges of equal rank apply left to right.
        """
        if (left, right) in self._merged:
            return False
        while left in self._halves or right in self._halves:
            if right not in self._halves or (left in self._halves and left > right):
                max_conflicting_rank = left - 1
                left = self._halves[left][1]
            else:
                max_conflicting_rank = right
                right = self._halves[right][0]
            if self._merged.get((left, right), math.inf) <= max_conflicting_rank:
                return False
        return True


def _common_token_prefix(
    hypotheses: list[Hypothesis] | tuple[Hypothesis, ...],
) -> list[int]:
    prefix = []
    for tokens in list(zip(*hypotheses))[1:]:
        if tokens.count(tokens[0]) < len(hypotheses):
            break
        prefix.append(tokens[0])
    return prefix


def _as_int32_array(values: array) -> np.ndarray:
    return np.frombuffer(values, np.int32)
