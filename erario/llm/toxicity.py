"""A toxicity classifier: logistic regression on hashed word n-grams and skip-grams, trained by FTRL-proximal.

FTRL-proximal (McMahan et al., "Ad click prediction: a view from the trenches", 2013) uses per-feature learning rates
and keeps a weight at exactly zero until its accumulated gradient exceeds the L1 penalty. The algorithm is sequential,
so Spark trains one model per shard of the examples and averages their weights (Zinkevich et al., 2010).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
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
from erario.llm.labels import sample_labelled_texts
from erario.llm.words import ALPHANUMERIC, GOLDEN_RATIO_64, TokenizedTexts
from erario.session import materialize_with_size

# Word offsets relative to a feature's first word: unigrams, bigrams, and skip-grams that skip one or two words.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))

# Word prefixes of these byte lengths are also features, so the model generalizes to other forms of a word.
STEM_BYTES = (5, 7)

# Latin-1, general and CJK punctuation and spaces, treated as word separators like their ASCII equivalents.
_UNICODE_PUNCTUATION = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_INTERCEPT = -1
_PRIOR_TEXTS = 5
_PRIOR_WORDS = 100
_RATE_POWER, _RATE_SCALE = 0.75, 5
_PREFILTER_BITS = 20

# A sparse training example: (distinct column indices, values, label).
Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. ``alpha`` and ``beta`` control the learning rates, ``l1`` and ``l2`` regularization.

    Each epoch drops a ``dropout`` fraction of a text's features, so that a predictive word is still learned
    when it co-occurs with another that already predicts the label.

    Training uses at most ``max_examples`` labelled documents, in shards of about ``shard_bytes`` of text.
    A shard ignores features that occur in fewer than ``min_texts`` of its texts. The model keeps the ``max_weights``
    largest weights by magnitude, which bounds its broadcast size; the L1 penalty normally leaves far fewer.
    """

    alpha: float = 25.0
    beta: float = 0.1
    l1: float = 1.0
    l2: float = 0.0
    dropout: float = 0.3
    epochs: int = 20
    min_texts: int = 2
    max_examples: int = 50_000
    shard_bytes: int = 8 << 20
    max_weights: int = 500_000


class _SparseFeatures(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, sorted by text index."""

    text: np.ndarray
    feature: np.ndarray
    value: np.ndarray


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A logistic regression model, stored as its non-zero weights sorted by 32-bit feature hash."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        extracted = _extract_features(texts, self._screen)
        position = np.minimum(
            np.searchsorted(self.features, extracted.feature), len(self.features) - 1
        )
        terms = np.where(
            self.features[position] == extracted.feature,
            self.weights[position] * extracted.value,
            0,
        )
        return _sigmoid(self.intercept + np.bincount(extracted.text, terms, len(texts)))

    @cached_property
    def _screen(self) -> np.ndarray:
        """A prefilter on the leading bits of the model's feature hashes. It discards most features before counting."""
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.features >> (32 - _PREFILTER_BITS)] = True
        return prefilter


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Train a model on the texts that ``labels`` marks 1 (toxic) or 0. Examples are deduplicated first.

    The model does not depend on the order or partitioning of the rows. Without examples it scores every text 0.5.
    """
    examples = materialize_with_size(
        sample_labelled_texts(docs, labels, label_col, settings.max_examples).distinct()
    )
    text_bytes = examples.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = text_bytes // settings.shard_bytes + 1
    sharded = examples.repartitionById(
        num_shards, F.pmod(F.xxhash64("text"), F.lit(num_shards)).cast("int")
    )
    ordered = sharded.sortWithinPartitions(F.xxhash64("text", "label"))
    fitted = map_batches(
        ordered,
        partial(_fit_shard, settings),
        "feature long, weight double, examples long",
    )

    mean = F.sum(F.col("weight").cast("decimal(20,9)") * F.col("examples")).cast(
        "double"
    ) / max(examples.count(), 1)
    averaged = fitted.groupBy("feature").agg(mean.alias("weight"))
    ranked = averaged.orderBy(
        F.col("feature") != _INTERCEPT, F.abs("weight").desc(), "feature"
    )
    weights = dict(ranked.limit(settings.max_weights + 1).collect())
    intercept = weights.pop(_INTERCEPT, 0.0)
    features = sorted(weights)
    return ToxicityModel(
        np.array(features, np.uint32),
        np.array([weights[key] for key in features]),
        intercept,
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add each document's toxicity probability, without a shuffle. Texts with no words use only the intercept."""
    bc_model = docs.sparkSession.sparkContext.broadcast(model)
    score = apply_in_slices(
        lambda texts: pa.array(bc_model.value.probabilities(texts)),
        text_or_empty(),
        "double",
    )
    return docs.withColumn(output_col, score)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the documents that score below ``threshold``, with the schema unchanged."""
    score_col = unique_column_name(docs, "toxicity")
    return (
        with_toxicity(docs, model, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _extract_features(
    texts: pa.Array, prefilter: np.ndarray | None = None
) -> _SparseFeatures:
    """Extract hashed features, weighted by sublinear term frequency and normalized by word count to avoid length bias.

    Word counts are smoothed with a prior, so that one incidental word cannot get a short text classified as toxic.
    """
    words = TokenizedTexts(
        pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "),
        ALPHANUMERIC,
    )
    hashes = words.hashes()
    templates = [
        *((hashes, offsets) for offsets in NGRAM_OFFSETS),
        *((words.stems(size), (0,)) for size in STEM_BYTES),
    ]
    keys = [
        _ngram_keys(terms, offsets, seed, prefilter)
        for seed, (terms, offsets) in enumerate(templates)
    ]
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    text_indices = unique_keys >> 32
    rates = np.divide(
        counts, hashes.lengths[text_indices] + _PRIOR_WORDS, dtype=np.float32
    )
    return _SparseFeatures(
        text_indices, unique_keys.astype(np.uint32), _RATE_SCALE * rates**_RATE_POWER
    )


def _ngram_keys(
    terms: RaggedArray,
    offsets: tuple[int, ...],
    seed: int,
    prefilter: np.ndarray | None,
) -> np.ndarray:
    """Return one key per n-gram occurrence: the text index in the high 32 bits and the feature hash in the low 32."""
    text_indices = terms.owners()
    count = max(len(text_indices) - offsets[-1], 0)
    hashes = np.full(count, seed, np.uint64)
    for offset in offsets:
        hashes += terms.values[offset : offset + count]
        hashes *= GOLDEN_RATIO_64
    hashes = (hashes >> 32).view(np.int64)
    mask = text_indices[:count] == text_indices[offsets[-1] :]
    if prefilter is not None:
        mask &= prefilter[hashes >> (32 - _PREFILTER_BITS)]
    return text_indices[:count][mask] << 32 | hashes[mask]


def _fit_shard(
    settings: TrainingSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batches = list(filter(len, batches))
    if not batches:
        return
    labels = [label for batch in batches for label in batch["label"].to_pylist()]
    frequent, columns, values = _select_frequent_features(
        [batch["text"] for batch in batches], settings.min_texts
    )
    scale = _log_count_ratios(columns, np.array(labels), len(frequent))

    rows = list(
        zip(
            columns.rows(),
            RaggedArray(values * scale[columns.values], columns.offsets).rows(),
        )
    )
    weights = ftrl_proximal(
        _iter_training_examples(rows, labels, len(frequent), settings),
        len(frequent) + 1,
        settings,
    )
    weights[:-1] *= scale
    features = np.append(frequent.astype(np.int64), _INTERCEPT)
    fitted = pa.record_batch(
        {
            "feature": features,
            "weight": weights,
            "examples": np.full(len(weights), len(labels)),
        }
    )
    yield fitted.filter(weights != 0)


def _select_frequent_features(
    batches: list[pa.Array], min_texts: int
) -> tuple[np.ndarray, RaggedArray, np.ndarray]:
    """Return the features found in at least ``min_texts`` texts, each text's indices into them, and their values.

    Most features are too rare to keep, so extracting them twice uses much less memory than caching them all.
    """
    slices = [
        texts[start:stop]
        for texts in batches
        for start, stop in chunk_bounds(as_byte_view(texts).offsets, SLICE_BYTES)
    ]
    sorted_features = np.concatenate(
        [_extract_features(texts).feature for texts in slices]
    )
    sorted_features.sort()
    shifted = sorted_features[min_texts - 1 :]
    frequent = np.unique(shifted[shifted == sorted_features[: len(shifted)]])
    del sorted_features, shifted

    def vectorize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        extracted = _extract_features(texts)
        indices = (
            pc.index_in(extracted.feature, pa.array(frequent)).fill_null(-1).to_numpy()
        )
        mask = indices >= 0
        return (
            np.bincount(extracted.text[mask], minlength=len(texts)),
            indices[mask],
            extracted.value[mask],
        )

    lengths, columns, values = map(np.concatenate, zip(*map(vectorize, slices)))
    return frequent, RaggedArray(columns, lengths_to_offsets(lengths)), values


def _log_count_ratios(
    columns: RaggedArray, labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Return each feature's absolute log-odds ratio relative to the base rate.

    Scaling by it lets predictive words overcome the L1 penalty before merely common ones (Wang and Manning,
    "Baselines and bigrams", 2012). The scale is folded into the final weights.
    """
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    positives = np.bincount(
        columns.values[np.repeat(labels == 1, columns.lengths)], minlength=num_features
    )
    rate = (positives + _PRIOR_TEXTS * base_rate) / (
        np.bincount(columns.values, minlength=num_features) + _PRIOR_TEXTS
    )
    return np.abs(np.log(rate / (1 - rate)) - np.log(base_rate / (1 - base_rate)))


def _iter_training_examples(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: list[int],
    intercept_index: int,
    settings: TrainingSettings,
) -> Iterator[Example]:
    """Yield the examples for every epoch, with feature dropout applied and the intercept appended.

    Dropout is skipped when it would remove every strong feature, as the label would be attributed to the weak ones.
    """
    rng = np.random.default_rng(0)
    for _ in range(settings.epochs):
        for (columns, values), label in zip(rows, labels):
            keep_mask = rng.random(len(columns)) >= settings.dropout
            keep_mask |= 2 * values[keep_mask].max(initial=0) < values.max(initial=0)
            yield np.append(columns[keep_mask], intercept_index), np.append(
                values[keep_mask], 1.0
            ), label


def ftrl_proximal(
    examples: Iterable[Example], num_features: int, settings: TrainingSettings
) -> np.ndarray:
    """Run one FTRL-proximal update per example, in order, and return the final weights."""
    z = np.zeros(num_features)
    grad_sq_sums = np.zeros(num_features)

    def compute_weights(columns: np.ndarray | slice) -> np.ndarray:
        thresholded = np.clip(z[columns], -settings.l1, settings.l1) - z[columns]
        return thresholded / (
            (settings.beta + np.sqrt(grad_sq_sums[columns])) / settings.alpha
            + settings.l2
        )

    for columns, values, label in examples:
        weights = compute_weights(columns)
        gradient = (_sigmoid(weights @ values) - label) * values
        old_sums = grad_sq_sums[columns]
        new_sums = old_sums + gradient**2
        z[columns] += (
            gradient
            - (np.sqrt(new_sums) - np.sqrt(old_sums)) / settings.alpha * weights
        )
        grad_sq_sums[columns] = new_sums
    return compute_weights(slice(None))


def _sigmoid(logit: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.maximum(logit, -500)))
