from statistics import mean

import pytest
from pyspark.sql import functions as F

from erario.llm.fingerprints import FingerprintScheme, with_fingerprint
from erario.session import create_small_dataframe
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    jaccard,
    get_physical_plan,
    generate_text,
    shingles,
    replace_random_words,
)


def compute_similarities(
    spark, scheme: FingerprintScheme, pairs: list[tuple]
) -> list[float]:
    docs = documents(
        spark, enumerate(text for pair in pairs for text in pair)
    ).coalesce(1)
    fingerprints = [row.fingerprint for row in with_fingerprint(docs, scheme).collect()]
    pairs_df = create_small_dataframe(
        spark, list(zip(fingerprints[::2], fingerprints[1::2])), "a string, b string"
    )
    return [
        similarity
        for (similarity,) in pairs_df.select(scheme.likeness("a", "b")).collect()
    ]


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize("words", [30, 2000], ids=["mostly_empty_bins", "full_bins"])
def test_similarity_is_unbiased_jaccard_estimate(spark, bits, words):
    pairs = [
        (
            text := generate_text(seed, words),
            replace_random_words(text, seed, words // 15),
        )
        for seed in range(100)
    ]
    estimates = compute_similarities(spark, FingerprintScheme(bits=bits), pairs)
    errors = [
        estimate - jaccard(shingles(a), shingles(b))
        for estimate, (a, b) in zip(estimates, pairs)
    ]
    assert abs(mean(errors)) < 0.02
    assert mean(map(abs, errors)) < (0.06 if bits == 1 else 0.04)


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    assert (
        max(
            compute_similarities(
                spark, FingerprintScheme(), [(f"a{n}", f"b{n}") for n in range(200)]
            )
        )
        < 0.1
    )


def test_similarity_uses_full_text_and_treats_blank_texts_as_identical(spark):
    half_changed = LONG_TEXT[: len(LONG_TEXT) // 2] + generate_text(1, 30_000)
    pairs = [
        (LONG_TEXT, half_changed),
        (LONG_TEXT, LONG_TEXT),
        (None, " \n"),
        ("", "word"),
    ]
    assert compute_similarities(spark, FingerprintScheme(), pairs) == pytest.approx(
        [1 / 3, 1, 1, 0], abs=0.1
    )


def test_fingerprint_depends_only_on_text(spark, odd_docs):
    fingerprinted_df = with_fingerprint(odd_docs)
    assert fingerprinted_df.columns == [*odd_docs.columns, "fingerprint"]
    assert "Exchange" not in get_physical_plan(fingerprinted_df)
    rows = fingerprinted_df.select("text", "fingerprint").collect()
    assert [len(fingerprint) for _, fingerprint in rows] == [256] * len(EDGE_CASE_ROWS)
    assert set(rows) == set(
        with_fingerprint(documents(spark, EDGE_CASE_ROWS[::-1]))
        .drop("doc_id")
        .collect()
    )


def test_handles_empty_input_and_null_fingerprints(spark, no_docs):
    assert with_fingerprint(no_docs).collect() == []
    null_similarity = FingerprintScheme().likeness(
        F.lit(None).cast("string"), F.lit("0" * 256)
    )
    assert spark.range(1).select(null_similarity).first()[0] is None
