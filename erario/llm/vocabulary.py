"""Load byte-level BPE vocabularies from public tokenizer files and derive their merge rules."""

from __future__ import annotations

import base64
import json
import math
import os
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

# Bytes that tokenizer JSON files store as the Latin-1 character of the same value. The rest map to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Vocabulary:
    """The bytes and merge pair of each token, indexed by id. Lower ids merge first."""

    tokens: tuple[bytes, ...]
    halves: dict[int, tuple[int, int]]

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        tokens = tuple(sorted(ranks, key=ranks.get))
        if [ranks[token] for token in tokens] != list(range(len(tokens))):
            raise ValueError("ranks must run from 0 without gaps")
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("every single byte must be a token")
        merges = {
            rank: pair
            for token, rank in ranks.items()
            if (pair := _find_last_merge(token, ranks))
        }
        if any(len(token) > 1 and rank not in merges for token, rank in ranks.items()):
            raise ValueError(
                "every longer token must result from merging its own bytes"
            )
        if any(
            part in merges and part > token
            for token, pair in merges.items()
            for part in pair
        ):
            raise ValueError(
                "a token must rank after the merged tokens that it is made of"
            )
        return cls(tokens, merges)


def load_vocabulary(filename: str, directory: str | None = None) -> Vocabulary:
    """Load a tiktoken rank file, or a Hugging Face tokenizers ``.json`` file excluding its special tokens.

    ``directory`` defaults to the TOKENIZER_DIR environment variable. Executors do not need access to it.
    """
    path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
    return (_parse_tokenizer_json if path.suffix == ".json" else _parse_tiktoken_ranks)(
        path.read_bytes()
    )


@lru_cache(maxsize=2)
def _parse_tiktoken_ranks(content: bytes) -> Vocabulary:
    lines = (line.split() for line in content.splitlines() if line.strip())
    return Vocabulary.from_ranks(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@lru_cache(maxsize=2)
def _parse_tokenizer_json(content: bytes) -> Vocabulary:
    config = json.loads(content)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or not is_byte_level
        or pre_tokenizer["add_prefix_space"]
    ):
        raise ValueError("not a plain byte-level BPE tokenizer")

    unprintable = (byte for byte in range(256) if byte not in _PRINTABLE)
    to_latin1 = dict(enumerate(unprintable, 0x100))
    ids = model["vocab"]
    special = {token["content"] for token in config["added_tokens"]}
    ranks = {
        token.translate(to_latin1).encode("latin-1"): rank
        for token, rank in ids.items()
        if token not in special
    }
    vocabulary = Vocabulary.from_ranks(ranks)
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    if [(ids[left], ids[right]) for left, right in merges] != [
        pair for _, pair in sorted(vocabulary.halves.items())
    ]:
        raise ValueError("the merges are not in the order of their tokens' ids")
    return vocabulary


def _find_last_merge(
    token: bytes, ranks: Mapping[bytes, int]
) -> tuple[int, int] | None:
    """Run BPE on a token's bytes and return the pair of ids that merge into it, or None if no merge produces it."""
    parts = [token[index : index + 1] for index in range(len(token))]
    while len(parts) > 2:
        rank, index = min(
            (ranks.get(a + b, math.inf), index)
            for index, (a, b) in enumerate(zip(parts, parts[1:]))
        )
        if rank == math.inf:
            return None
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else None
