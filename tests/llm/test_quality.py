import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from erario.llm.quality_classifier import (
    fit_discriminant,
    train_quality_classifier,
    with_quality_score,
)
from erario.llm.quality_rules import (
    BASE_COUNTS,
    DecisionList,
    Threshold,
    drop_low_quality,
    learn_rules,
    with_quality_verdict,
)
from erario.llm.queries import quality_rules, quality_scores, quality_verdicts
from erario.llm.tables import LABELS
from erario.session import create_small_dataframe
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    assert_native_without_shuffle,
    documents,
    generate_text,
    to_multiset,
)

LABEL_SCHEMA = "doc_id long, quality int"


def compute_expected_baseline(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(8)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        num_repeated,
        len(words) < 20 or 100 * num_repeated > 30 * len(words),
    )


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def test_sample_verdicts_match_baseline_and_labels(spark, sample_dir, sample_texts):
    verdicts = quality_verdicts(spark, sample_dir)
    assert_native_without_shuffle(verdicts)
    rows = verdicts.collect()
    assert to_multiset(row[:7] for row in rows) == to_multiset(
        compute_expected_baseline(*item) for item in sample_texts.items()
    )
    assert not any(row.kept for row in rows if row.base_failed)
    labels = dict(LABELS.read(spark, sample_dir).select("doc_id", "quality").collect())
    matches_label = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert np.mean(matches_label) > 0.99


def test_baseline_checks_handle_boundary_values_and_edge_case_rows(spark, odd_docs):
    repeated_passage = f"{make_numbered_words(0, 15)} {make_numbered_words(0, 15)}"
    boundary_texts = [
        make_numbered_words(0, 19),
        make_numbered_words(0, 20),
        f"{repeated_passage} {make_numbered_words(100, 170)}",
        f"{repeated_passage} {make_numbered_words(100, 169)}",
        "a " * 8,
        "a " * 9,
        "a b " * 30 + "c",
        "one\none\r\n\n \n \none\n<#> é|🙂",
    ]
    verdicts = with_quality_verdict(
        documents(spark, enumerate(boundary_texts)), DecisionList()
    ).collect()
    assert [row.kept for row in verdicts[:4]] == [False, True, True, False]
    assert [(row.doc_id, *row[2:8]) for row in verdicts] == [
        compute_expected_baseline(*item) for item in enumerate(boundary_texts)
    ]
    edge_case_df = with_quality_verdict(odd_docs, DecisionList()).select(
        "doc_id", *BASE_COUNTS, "base_failed"
    )
    assert to_multiset(edge_case_df.collect()) == to_multiset(
        compute_expected_baseline(*row) for row in EDGE_CASE_ROWS
    )


def test_sequential_covering_learns_conjunction_and_single_condition_rules(spark):
    def make_example(seed: int) -> tuple[str, int]:
        """Generate a labeled text: low quality if it has both uppercase and exclamation marks, or has symbols."""
        is_uppercase = seed % 2
        has_exclamations = seed // 2 % 2
        has_symbols = seed % 9 == 0
        text = generate_text(seed, 60).replace(
            " ", "!" * has_exclamations + "#" * has_symbols + " "
        )
        return text.upper() if is_uppercase else text, int(
            not (is_uppercase and has_exclamations or has_symbols)
        )

    examples = {seed: make_example(seed) for seed in range(600)}
    docs = documents(spark, [(seed, text) for seed, (text, _) in examples.items()])
    rules = learn_rules(
        docs,
        create_small_dataframe(
            spark, [(seed, examples[seed][1]) for seed in range(400)], LABEL_SCHEMA
        ),
    )
    assert 2 <= len(rules.rules) <= 4
    assert {len(rule) for rule in rules.rules} == {1, 2}
    held_out = with_quality_verdict(docs.filter("doc_id >= 400"), rules).collect()
    assert all(row.kept == examples[row.doc_id][1] for row in held_out)


def test_learned_rules_keep_clean_text_much_longer_than_training_examples(
    spark, large_sample_dir
):
    assert (
        drop_low_quality(
            documents(spark, [(1, LONG_TEXT)]), quality_rules(spark, large_sample_dir)
        ).count()
        == 1
    )


def test_reports_first_matching_rule_and_drops_rejected_rows(odd_docs, no_docs):
    rules = DecisionList(
        (
            (Threshold("mean_word_length", False, 0.5),),
            (Threshold("words_per_line", False, 1),),
        )
    )
    reasons = dict(
        with_quality_verdict(odd_docs, rules).select("doc_id", "rejected_by").collect()
    )
    assert (reasons[1], reasons[4], reasons[8]) == (
        "mean_word_length <= 0.5",
        "words_per_line <= 1",
        None,
    )
    filtered_df = drop_low_quality(odd_docs, rules)
    assert filtered_df.columns == odd_docs.columns
    expected = [
        (doc_id, text, "mine")
        for doc_id, text in [EDGE_CASE_ROWS[4], *EDGE_CASE_ROWS[7:]]
        if text
    ]
    assert to_multiset(
        filtered_df.select("doc_id", "text", "kept").collect()
    ) == to_multiset(expected)
    assert drop_low_quality(no_docs, rules).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1 / 2), ([(5, 1), (None, 0), (8, None), (99, 0)], 2 / 3)]
)
def test_training_without_negative_examples_gives_no_rules_and_constant_score(
    spark, odd_docs, no_docs, labels, score
):
    labels = create_small_dataframe(spark, labels, LABEL_SCHEMA)
    assert learn_rules(odd_docs, labels) == DecisionList()
    model = train_quality_classifier(odd_docs, labels)
    scored_df = with_quality_score(odd_docs, model)
    assert scored_df.columns == [*odd_docs.columns, "quality"]
    assert [row.quality for row in scored_df.collect()] == pytest.approx(
        [score] * len(EDGE_CASE_ROWS)
    )
    assert with_quality_score(no_docs, model).collect() == []


def test_discriminant_matches_gaussian_posterior(spark):
    rng = np.random.default_rng(1)
    classes = [
        rng.normal(size=(n, 3)) @ rng.normal(size=(3, 3)) + shift
        for n, shift in ((60, 0), (140, 1))
    ]
    rows = [
        (point.tolist(), label)
        for label, points in enumerate(classes)
        for point in points
    ]
    examples = create_small_dataframe(spark, rows, "features array<double>, label int")
    model = fit_discriminant(examples, 3, pooling=0.2, shrinkage=0.3)

    priors = np.array([61, 141]) / 202
    covariances = [np.cov(points.T, bias=True) for points in classes]
    pooled_cov = priors[0] * covariances[0] + priors[1] * covariances[1]
    densities = []
    for prior, points, covariance in zip(priors, classes, covariances):
        shrunk_cov = 0.7 * (0.8 * covariance + 0.2 * pooled_cov) + np.diag(
            0.3 * np.diag(pooled_cov) + 1e-4
        )
        centred = np.vstack(classes) - points.mean(axis=0)
        distances = (centred @ np.linalg.inv(shrunk_cov) * centred).sum(axis=1)
        densities.append(
            prior * np.exp(-distances / 2) / np.sqrt(np.linalg.det(shrunk_cov))
        )
    scores = [
        score
        for (score,) in examples.select(model.probability(F.col("features"))).collect()
    ]
    assert scores == pytest.approx(densities[1] / sum(densities))


def test_predicts_quality_of_held_out_documents(spark, large_sample_dir):
    scores = quality_scores(spark, large_sample_dir)
    assert_native_without_shuffle(scores)
    held_out = (
        scores.filter("held_out")
        .join(LABELS.read(spark, large_sample_dir), "doc_id")
        .collect()
    )
    assert all(
        row.predicted == (row.score >= 0.3) and 0 <= row.score <= 1 for row in held_out
    )
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in held_out if row.quality == label]
            )
            > 0.97
        )
