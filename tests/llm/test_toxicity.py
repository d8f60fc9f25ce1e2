import math
import random
import zlib

import numpy as np
import pytest

from erario.llm.labels import sample_labelled_texts
from erario.llm.queries import toxicity_scores
from erario.llm.tables import LABELS
from erario.llm.toxicity import (
    TrainingSettings,
    drop_toxic,
    ftrl_proximal,
    train_toxicity,
    with_toxicity,
)
from erario.session import create_small_dataframe
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    generate_text,
    to_multiset,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def generate_comment(seed: int) -> str:
    """Generate a comment, 'toxic' for odd seeds. The classes differ only in the order of two non-adjacent words."""
    first, last = ("you", "fool") if seed % 2 else ("fool", "you")
    return f"{generate_text(seed, 10)} {first} filler{seed} {last} {generate_text(-seed - 1000, 10)}"


@pytest.fixture(scope="module")
def remarks(spark):
    docs = documents(spark, [(seed, generate_comment(seed)) for seed in range(600)])
    return docs, create_small_dataframe(
        spark, [(seed, seed % 2) for seed in range(400)], LABEL_SCHEMA
    )


def test_predicts_toxicity_of_held_out_documents(spark, large_sample_dir):
    rows = (
        toxicity_scores(spark, large_sample_dir)
        .join(LABELS.read(spark, large_sample_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        row.predicted == (row.score >= 0.7) and 0 <= row.score <= 1 for row in rows
    )
    assert np.mean([row.predicted for row in rows if row.held_out and row.toxic]) > 0.9
    assert (
        np.mean([row.predicted for row in rows if row.held_out and not row.toxic])
        < 0.01
    )


def test_sharded_training_learns_sparse_skip_gram_model_regardless_of_partitioning(
    remarks,
):
    docs, labels = remarks
    settings = TrainingSettings(shard_bytes=20_000)
    model = train_toxicity(docs, labels, settings=settings)
    assert len(model.weights) < 100
    assert all(
        (row.toxicity >= 0.7) == row.doc_id % 2
        for row in with_toxicity(docs, model).collect()
    )
    retrained_model = train_toxicity(
        docs.repartition(3), labels.repartition(5), settings=settings
    )
    assert (retrained_model.weights.tolist(), retrained_model.intercept) == (
        model.weights.tolist(),
        model.intercept,
    )


def test_flags_unseen_variants_of_toxic_word_but_not_long_clean_text(spark):
    def make_text(seed: int) -> str:
        """Generate a text, made 'toxic' for odd seeds by appending a synthetic insult with a unique suffix."""
        return generate_text(seed, 60) + f" dunderhead{seed}" * (seed % 2) * 2

    docs = documents(
        spark, [*((seed, make_text(seed)) for seed in range(200)), (200, LONG_TEXT)]
    )
    model = train_toxicity(
        docs,
        create_small_dataframe(
            spark, [(seed, seed % 2) for seed in range(100)], LABEL_SCHEMA
        ),
    )
    assert all(
        (row.toxicity >= 0.7) == row.doc_id % 2
        for row in with_toxicity(docs, model).collect()
    )


def test_ftrl_updates_match_published_algorithm():
    rng = random.Random(1)
    settings = TrainingSettings(alpha=0.5, beta=1, l1=0.8, l2=0.1)
    examples = [
        {feature: rng.random() for feature in rng.sample(range(12), 4)}
        for _ in range(40)
    ]
    labels = [int(0 in example or 1 in example) for example in examples]
    z, n = [0.0] * 12, [0.0] * 12

    def compute_weight(i: int) -> float:
        return (
            0
            if abs(z[i]) <= 0.8
            else -(z[i] - math.copysign(0.8, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)
        )

    for example, label in list(zip(examples, labels)) * 2:
        error = (
            1 / (1 + math.exp(-sum(compute_weight(i) * x for i, x in example.items())))
            - label
        )
        for i, x in example.items():
            z[i] += error * x - (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / 0.5 * compute_weight(i)
            n[i] += (error * x) ** 2
    sparse_examples = [
        (np.array(list(x)), np.array(list(x.values())), label)
        for x, label in zip(examples, labels)
    ]
    weights = ftrl_proximal(sparse_examples * 2, 12, settings)
    assert weights == pytest.approx([compute_weight(i) for i in range(12)])
    assert 0 < np.count_nonzero(weights) < 12


def test_toxicity_filter_preserves_clean_edge_case_rows(remarks, odd_docs, no_docs):
    docs, labels = remarks
    model = train_toxicity(docs, labels.filter("toxic = 0 or doc_id < 40"))
    filtered_df = drop_toxic(odd_docs, model, 0.7)
    assert filtered_df.columns == odd_docs.columns
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert to_multiset(filtered_df.select("doc_id", "text").collect()) == to_multiset(
        EDGE_CASE_ROWS
    )
    assert drop_toxic(no_docs, model, 0.7).collect() == []


def test_score_defaults_to_one_half_without_training_examples(spark, odd_docs):
    model = train_toxicity(
        odd_docs, create_small_dataframe(spark, [(None, 1), (4, None)], LABEL_SCHEMA)
    )
    assert [row.toxicity for row in with_toxicity(odd_docs, model).collect()] == [
        0.5
    ] * len(EDGE_CASE_ROWS)


def test_trains_on_blank_texts(spark, odd_docs):
    model = train_toxicity(
        odd_docs,
        create_small_dataframe(spark, [(1, 0), (2, 0), (3, 0), (3, 0)], LABEL_SCHEMA),
    )
    assert all(row.toxicity < 0.5 for row in with_toxicity(odd_docs, model).collect())


def test_sampling_caps_example_count_and_resolves_conflicting_labels_to_positive(
    spark, remarks
):
    docs, labels = remarks
    assert sample_labelled_texts(docs, labels, "toxic", 50).count() == 50
    conflicting_labels = create_small_dataframe(
        spark, [(2, 0), (2, 1), (3, 7)], LABEL_SCHEMA
    )
    assert sample_labelled_texts(docs, conflicting_labels, "toxic", 50).collect() == [
        (generate_comment(2), 1)
    ]
