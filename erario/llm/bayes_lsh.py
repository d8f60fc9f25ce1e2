"""Executor-side steps of the Jaccard join: sketch texts, prune each tile's candidate pairs, and verify the rest."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from erario.llm.batches import (
    SLICE_BYTES,
    RaggedArray,
    as_lists,
    as_byte_view,
    matrix_as_binary,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    chunk_bounds,
    rebatch_by_key,
)
from erario.llm.words import mix64, shingle_sets

_BANDS_PER_STEP = 5
_PAIR_BATCH_SIZE = 100_000


@dataclass(frozen=True)
class JoinSettings:
    """Match criteria and block size limits for the similarity join.

    ``tolerance`` is the posterior probability below which a pair is pruned. It also sets the number of bands by
    bounding the probability that a pair exactly at the threshold matches in fewer than ``min_shared_bands`` bands.
    A block holds about ``block_nodes`` nodes or ``block_shingles`` shingles, whichever limit is reached first.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-7
    band_size: int = 5
    min_shared_bands: int = 4
    block_nodes: int = 256
    block_shingles: int = 500_000

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.tolerance < 1):
            raise ValueError(
                "threshold and tolerance must lie strictly between 0 and 1"
            )

    @cached_property
    def bands(self) -> int:
        max_successes = self.min_shared_bands - 1
        band_match_prob = self.threshold**self.band_size
        return next(
            n
            for n in count(self.min_shared_bands)
            if _binomial_cdf(max_successes, n, band_match_prob) < self.tolerance
        )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_size

    @property
    def clique_similarity(self) -> float:
        """Jaccard distance obeys the triangle inequality, so two sets this similar to a third are always linked."""
        return (1 + self.threshold) / 2

    def blocks(self, node_count: Column, shingle_count: Column) -> Column:
        """Return the number of blocks needed for the given node and shingle counts."""
        return F.least(
            node_count,
            F.ceil(
                F.greatest(
                    node_count / self.block_nodes, shingle_count / self.block_shingles
                )
            ),
        )


class Links(NamedTuple):
    """Verified pairs, as row indices into a batch."""

    left: np.ndarray
    right: np.ndarray
    similarity: np.ndarray


# Converts a batch of tiles and their links into the task's output rows.
LinkReporter = Callable[[pa.RecordBatch, Links], pa.RecordBatch]


@cache
def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Return the minimum number of matches, out of ``compared`` MinHash values, for a pair to avoid pruning.

    With a uniform prior, the posterior similarity after m matches out of n is Beta(m + 1, n - m + 1). Its mass above
    the threshold equals the probability of at most m successes in n + 1 trials with p = threshold.
    """
    return bisect_left(
        range(compared),
        tolerance,
        key=lambda matches: _binomial_cdf(matches, compared + 1, threshold),
    )


def _binomial_cdf(successes: int, trials: int, probability: float) -> float:
    """Return the probability of at most ``successes`` successes in ``trials`` Bernoulli trials."""
    log_p = math.log(probability)
    log_q = math.log1p(-probability)
    return sum(
        math.exp(math.log(math.comb(trials, n)) + n * log_p + (trials - n) * log_q)
        for n in range(successes + 1)
    )


def sketch_texts(settings: JoinSettings, texts: pa.Array) -> pa.Array:
    """Compute the 128-bit digest, size and MinHash signature (16 bits per hash) of each text's shingle set."""
    shingles = shingle_sets(texts, settings.shingle_words)
    starts = shingles.offsets[:-1]
    digests = np.stack(
        [
            np.add.reduceat(values, starts)
            for values in (shingles.values, mix64(shingles.values))
        ],
        axis=1,
    )
    permuted = shingles.values.astype(np.uint32)
    min_hashes = np.empty((settings.hashes, shingles.row_count), np.uint32)
    for row, (mask, multiplier) in zip(
        min_hashes, mix64(np.arange(settings.hashes, dtype=np.uint64)).view("(2,)u4")
    ):
        permuted ^= mask
        permuted *= multiplier | 1
        np.minimum.reduceat(permuted, starts, out=row)
    signatures = mix64(min_hashes.T.astype(np.uint64)).astype(np.uint16)
    fields = [
        matrix_as_binary(digests),
        pa.array(shingles.lengths),
        matrix_as_binary(signatures),
    ]
    return pa.StructArray.from_arrays(fields, ["digest", "shingles", "signature"])


def near_their_centre(
    settings: JoinSettings, least: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the rows where the exact Jaccard similarity between ``text`` and ``centre`` is >= ``least``."""
    for batch in filter(len, batches):
        for start, stop in chunk_bounds(
            as_byte_view(batch["text"]).offsets, SLICE_BYTES
        ):
            chunk = batch[start:stop]
            _, first_indices, centre_indices = np.unique(
                chunk["core"].to_numpy(), return_index=True, return_inverse=True
            )
            text_shingles = shingle_sets(chunk["text"], settings.shingle_words)
            centre_shingles = shingle_sets(
                chunk["centre"].take(first_indices), settings.shingle_words
            )
            pairs = zip(
                text_shingles.rows(),
                map(centre_shingles.rows().__getitem__, centre_indices),
            )
            overlaps = np.array(
                [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
            )
            similarity = overlaps / (
                text_shingles.lengths
                + centre_shingles.lengths[centre_indices]
                - overlaps
            )
            yield chunk.select(["node", "core", "copies"]).filter(similarity >= least)


def prune_tiles(
    settings: JoinSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Prune each tile's pairs. Yield each remaining node's position (``seat``) and those of its later candidates."""
    for batch in rebatch_by_key(batches, "tile"):
        side, band, core = (batch[name].to_numpy() for name in ("side", "band", "core"))
        row_indices = np.arange(len(batch))
        signatures = (
            as_byte_view(batch["signature"])
            .values.view(np.uint16)
            .reshape(len(batch), settings.bands, -1)
        )
        tile_offsets = run_offsets(batch["tile"].to_numpy())
        tile_indices = np.repeat(
            np.arange(len(tile_offsets) - 1), np.diff(tile_offsets)
        )
        tile_start = tile_offsets[tile_indices]
        tile_stop = tile_offsets[tile_indices + 1]
        # A single-block tile pairs each row with all later rows; a two-block tile cross-joins its two blocks.
        second_block_start = (
            tile_start
            + np.bincount(tile_indices[side < 0], minlength=len(tile_offsets))[
                tile_indices
            ]
        )
        first_candidate = np.select(
            [side == 0, side < 0], [row_indices + 1, second_block_start], tile_stop
        )
        pair_counts = tile_stop - first_candidate

        candidate_pairs = []
        for low, high in chunk_bounds(
            lengths_to_offsets(pair_counts), _PAIR_BATCH_SIZE
        ):
            left = np.repeat(row_indices[low:high], pair_counts[low:high])
            right = concat_ranges(first_candidate[low:high], pair_counts[low:high])
            different_core = core[left] != core[right]
            candidate_pairs.append(
                _prune_pairs(
                    settings,
                    signatures,
                    band,
                    left[different_core],
                    right[different_core],
                )
            )
        left, right = map(np.concatenate, zip(*candidate_pairs))
        positions = (row_indices - tile_start).astype(np.int32)
        candidates = as_lists(
            RaggedArray(
                positions[right],
                lengths_to_offsets(np.bincount(left, minlength=len(batch))),
            )
        )
        output_batch = pa.record_batch(
            {
                "tile": batch["tile"],
                "seat": positions,
                "node": batch["node"],
                "partners": candidates,
            }
        )
        yield output_batch.take(np.union1d(left, right))


def _prune_pairs(
    settings: JoinSettings,
    signatures: np.ndarray,
    band: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that may still reach the threshold, excluding those already covered by an earlier band."""
    matches = np.zeros(len(left), np.int64)
    for start in range(0, settings.bands, _BANDS_PER_STEP):
        stop = min(start + _BANDS_PER_STEP, settings.bands)
        band_matches = (
            signatures[left, start:stop] == signatures[right, start:stop]
        ).sum(axis=2)
        matches += band_matches.sum(axis=1)
        shares_earlier_band = (
            (band_matches == settings.band_size)
            & (np.arange(start, stop) < band[left, None])
        ).any(axis=1)
        min_matches = least_matches(
            stop * settings.band_size, settings.threshold, settings.tolerance
        )
        is_candidate = (matches >= min_matches) & ~shares_earlier_band
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
    return left, right


def verify_tiles(
    settings: JoinSettings, report: LinkReporter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute exact Jaccard similarity for the candidate pairs and pass those meeting the threshold to ``report``."""
    for batch in rebatch_by_key(batches, "tile"):
        tile_offsets = run_offsets(batch["tile"].to_numpy())
        for start, stop in chunk_bounds(
            as_byte_view(batch["text"]).offsets[tile_offsets], SLICE_BYTES
        ):
            tiles = batch[tile_offsets[start] : tile_offsets[stop]]
            yield report(
                tiles,
                _verify_links(
                    settings,
                    tiles,
                    tile_offsets[start : stop + 1] - tile_offsets[start],
                ),
            )


def _verify_links(
    settings: JoinSettings, tiles: pa.RecordBatch, tile_offsets: np.ndarray
) -> Links:
    tile_keys = np.repeat(np.arange(len(tile_offsets) - 1) << 32, np.diff(tile_offsets))
    pair_counts = tiles["partners"].value_lengths().to_numpy()
    left = np.repeat(np.arange(len(tiles)), pair_counts)
    right = np.searchsorted(
        tile_keys + tiles["seat"].to_numpy(),
        tile_keys[left] + tiles["partners"].flatten().to_numpy(),
    )

    shingles = shingle_sets(tiles["text"], settings.shingle_words)
    encoded = pa.array(shingles.values).dictionary_encode()
    id_sets = RaggedArray(
        encoded.indices.to_numpy().astype(np.intp), shingles.offsets
    ).rows()
    sizes = shingles.lengths
    in_left = np.zeros(len(encoded.dictionary), np.int32)
    overlaps = RaggedArray(
        np.zeros(len(left), np.int64), lengths_to_offsets(pair_counts)
    )
    for left_ids, candidates, row_overlaps in zip(
        id_sets, RaggedArray(right, overlaps.offsets).rows(), overlaps.rows()
    ):
        if len(candidates):
            in_left[left_ids] = 1
            is_shared = in_left[
                np.concatenate(
                    [id_sets[candidate] for candidate in candidates.tolist()]
                )
            ]
            row_overlaps[:] = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1]
            )
            in_left[left_ids] = 0
    similarity = overlaps.values / (sizes[left] + sizes[right] - overlaps.values)
    is_match = similarity >= settings.threshold
    return Links(left[is_match], right[is_match], similarity[is_match])


def as_pairs(tiles: pa.RecordBatch, links: Links) -> pa.RecordBatch:
    node_ids = tiles["node"].to_numpy()
    return pa.record_batch(
        {
            "a": node_ids[links.left],
            "b": node_ids[links.right],
            "jaccard": links.similarity,
        }
    )


def as_stars(tiles: pa.RecordBatch, links: Links) -> pa.RecordBatch:
    """Return, per linked node in a tile, the minimum node id of its connected component and its linked doc count."""
    node_ids = tiles["node"].to_numpy()
    copies = tiles["copies"].to_numpy()
    src = np.concatenate([links.left, links.right])
    dst = np.concatenate([links.right, links.left])
    linked_counts = np.zeros(len(node_ids), np.int64)
    np.add.at(linked_counts, src, copies[dst])
    component_ids = node_ids.copy()
    while (component_ids[links.left] != component_ids[links.right]).any():
        np.minimum.at(component_ids, src, component_ids[dst])
    return pa.record_batch(
        {"node": node_ids, "hub": component_ids, "linked": linked_counts}
    ).filter(linked_counts > 0)
