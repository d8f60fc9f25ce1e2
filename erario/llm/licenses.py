"""License notice detection using a positional index of each template's rarest words.

The first pass computes the document frequency of every template word. The second pass looks up a document's rare
license words in the index, and each hit yields a candidate template and start position. The candidate is scored by
intersecting the postings of the template's other words with the document at their relative positions, and its key
phrases are verified by exact match. Neither pass shuffles document text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.batches import (
    SLICE_BYTES,
    RaggedArray,
    as_byte_view,
    apply_in_slices,
    map_batches,
    lengths_to_offsets,
    chunk_bounds,
)
from erario.llm.columns import unique_column_name, text_or_empty
from erario.llm.license_templates import TEMPLATES, LicenseTemplate
from erario.llm.words import ALPHANUMERIC, word_hashes

_SCAN_SCHEMA = "n_words long, notices array<struct<template int, label string, word long, score double>>"


class _CompiledTemplate(NamedTuple):
    """A template encoded as vocabulary ids, with the span of each key phrase and the position of the anchor.

    The anchor is the rarest word in the key phrases. Every match contains it, so the lookup has no false negatives.
    """

    label: str
    words: np.ndarray
    phrases: list[range]
    anchor: int
    not_before: np.ndarray


@dataclass(frozen=True, eq=False)
class LicenseIndex:
    """The hashed license vocabulary, its inverse document frequencies (IDF), and the compiled templates."""

    vocabulary: np.ndarray
    idf: np.ndarray
    entries: tuple[_CompiledTemplate, ...]


def build_index(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> LicenseIndex:
    """Build the index with IDF weights computed over all of ``docs``. Its size depends only on the templates."""
    template_texts = pa.array(
        [" ".join([template.text, *template.not_before]) for template in templates]
    )
    vocabulary = np.unique(word_hashes(template_texts, ALPHANUMERIC).values)
    partial_counts = map_batches(
        docs.select(text_or_empty().alias("text")),
        partial(_count_documents, vocabulary),
        "word long, documents long",
    )
    counts = np.zeros(len(vocabulary) + 1)
    for word_id, doc_count in partial_counts.groupBy("word").sum("documents").collect():
        counts[word_id] = doc_count
    idf = 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))
    return LicenseIndex(
        vocabulary,
        idf,
        tuple(_compile_template(template, vocabulary, idf) for template in templates),
    )


def with_license_notices(
    docs: DataFrame, index: LicenseIndex, min_score: float = 0.5, slack: int = 4
) -> DataFrame:
    """Add ``n_words`` and the ``notices`` found in the full text, ordered by position. Null or empty text has none.

    Each notice has its ``template`` index and ``label``, the zero-based ``word`` position of its first key phrase,
    and a ``score``: the IDF-weighted fraction of template words found within ``slack`` words of their expected
    position. Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased.
    """
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
    temp_col = unique_column_name(docs, "scan")
    scan = apply_in_slices(
        lambda texts: _scan(broadcast_index.value, texts, min_score, slack),
        text_or_empty(),
        _SCAN_SCHEMA,
    )
    output_cols = {field: F.col(temp_col)[field] for field in ("n_words", "notices")}
    return docs.withColumn(temp_col, scan).withColumns(output_cols).drop(temp_col)


class _Postings:
    """Positional postings for each license word in a batch. Positions are word offsets into the concatenated texts."""

    def __init__(self, word_ids: RaggedArray):
        positions = np.flatnonzero(word_ids.values >= 0)
        self._stride = len(word_ids.values) + 1
        self._keys = np.append(
            np.sort(word_ids.values[positions] * self._stride + positions),
            np.iinfo(np.int64).max,
        )

    def of(self, word_id: int) -> np.ndarray:
        low, high = np.searchsorted(
            self._keys, [word_id * self._stride, (word_id + 1) * self._stride]
        )
        return self._keys[low:high] - word_id * self._stride

    def any_in(self, word_id: int, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (
            self._keys[np.searchsorted(self._keys, word_id * self._stride + start)]
            < word_id * self._stride + stop
        )


def _encode_words(texts: pa.Array, vocabulary: np.ndarray) -> RaggedArray:
    """Map each word to its vocabulary id, or -1 if it is out of vocabulary."""
    hashes = word_hashes(texts, ALPHANUMERIC)
    word_ids = pc.index_in(hashes.values, pa.array(vocabulary)).fill_null(-1)
    return RaggedArray(word_ids.to_numpy().astype(np.int64), hashes.offsets)


def _count_documents(
    vocabulary: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each license word's document frequency in a partition. The last row holds the total document count."""
    counts = np.zeros(len(vocabulary) + 1, np.int64)
    for batch in batches:
        counts[-1] += len(batch)
        for start, stop in chunk_bounds(
            as_byte_view(batch["text"]).offsets, SLICE_BYTES
        ):
            word_ids = _encode_words(batch["text"][start:stop], vocabulary)
            doc_word_pairs = np.unique(
                (word_ids.owners() * len(counts) + word_ids.values)[
                    word_ids.values >= 0
                ]
            )
            counts += np.bincount(doc_word_pairs % len(counts), minlength=len(counts))
    yield pa.record_batch({"word": np.arange(len(counts)), "documents": counts})


def _compile_template(
    template: LicenseTemplate, vocabulary: np.ndarray, idf: np.ndarray
) -> _CompiledTemplate:
    texts = [
        template.text,
        " ".join(template.not_before),
        *(template.key_phrases or [template.text]),
    ]
    words, not_before, *key_phrases = _encode_words(pa.array(texts), vocabulary).rows()
    spans = []
    for phrase in key_phrases:
        starts = [
            start
            for start in range(len(words))
            if np.array_equal(words[start : start + len(phrase)], phrase)
        ]
        if not starts or not len(phrase):
            raise ValueError(
                f"a key phrase of {template.label} is not a part of its text"
            )
        spans.append(range(starts[0], starts[0] + len(phrase)))
    anchor = max(
        (position for span in spans for position in span),
        key=lambda position: idf[words[position]],
    )
    return _CompiledTemplate(template.label, words, spans, anchor, not_before)


def _scan(
    index: LicenseIndex, texts: pa.Array, min_score: float, slack: int
) -> pa.Array:
    word_ids = _encode_words(texts, index.vocabulary)
    postings = _Postings(word_ids)
    matches = [
        _match_template(template, index.idf, word_ids, postings, slack)
        for template in index.entries
    ]
    template_ids = np.repeat(
        np.arange(len(matches), dtype=np.int32),
        [len(positions) for positions, _ in matches],
    )
    positions, scores = map(np.concatenate, zip(*matches))
    order = np.lexsort((template_ids, positions))
    order = order[scores[order] >= min_score]

    doc_indices = np.searchsorted(word_ids.offsets, positions[order], "right") - 1
    labels = pa.array([template.label for template in index.entries]).take(
        template_ids[order]
    )
    fields = [
        template_ids[order],
        labels,
        positions[order] - word_ids.offsets[doc_indices],
        scores[order],
    ]
    notices = pa.ListArray.from_arrays(
        pa.array(
            lengths_to_offsets(np.bincount(doc_indices, minlength=len(texts))),
            pa.int32(),
        ),
        pa.StructArray.from_arrays(fields, ["template", "label", "word", "score"]),
    )
    return pa.StructArray.from_arrays(
        [word_ids.lengths, notices], ["n_words", "notices"]
    )


def _match_template(
    template: _CompiledTemplate,
    idf: np.ndarray,
    word_ids: RaggedArray,
    postings: _Postings,
    slack: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first key phrase's position and the score for each anchor hit where all key phrases match."""
    anchors = postings.of(template.words[template.anchor])
    if not len(anchors):
        return anchors, np.zeros(0)
    doc_indices = np.searchsorted(word_ids.offsets, anchors, "right") - 1
    origin = anchors - template.anchor
    doc_start = word_ids.offsets[doc_indices]
    doc_end = word_ids.offsets[doc_indices + 1]

    missing_idf = np.zeros(len(anchors))
    for position, word_id in enumerate(template.words):
        window = np.maximum(origin + position - slack, doc_start), np.minimum(
            origin + position + slack + 1, doc_end
        )
        missing_idf += idf[word_id] * ~postings.any_in(word_id, *window)

    def word_at(positions: np.ndarray) -> np.ndarray:
        return np.where(
            (positions >= doc_start) & (positions < doc_end),
            word_ids.values.take(positions, mode="clip"),
            -1,
        )

    starts = np.full((len(template.phrases), len(anchors)), -1)
    for phrase_starts, phrase in zip(starts, template.phrases):
        for shift in (
            [0]
            if template.anchor in phrase
            else sorted(range(-slack, slack + 1), key=abs, reverse=True)
        ):
            is_match = np.all(
                [
                    word_at(origin + shift + offset) == template.words[offset]
                    for offset in phrase
                ],
                axis=0,
            )
            if phrase is template.phrases[-1]:
                is_match &= ~np.isin(
                    word_at(origin + shift + phrase.stop), template.not_before
                )
            phrase_starts[is_match] = origin[is_match] + shift + phrase.start
    verified = (starts >= 0).all(axis=0)
    return starts[0, verified], 1 - missing_idf[verified] / idf[template.words].sum()
