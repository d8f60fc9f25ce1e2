import re

import pytest

from erario.llm.license_templates import TEMPLATES, LicenseTemplate
from erario.llm.licenses import build_index, with_license_notices
from erario.llm.queries import license_labels
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    generate_text,
    to_multiset,
)

BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def compute_expected_baseline(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def collect_license_notices(spark, texts: list[str]) -> list[list]:
    docs = documents(spark, enumerate(texts)).coalesce(1)
    return [
        row.notices for row in with_license_notices(docs, build_index(docs)).collect()
    ]


def test_sample_matches_baseline_and_has_additional_labels(
    spark, sample_dir, sample_texts
):
    result = license_labels(spark, sample_dir)
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("ArrowEvalPython") == 1
    )
    rows = result.collect()
    assert to_multiset(row[:6] for row in rows) == to_multiset(
        compute_expected_baseline(*item) for item in sample_texts.items()
    )
    assert {row.labels for row in rows} == {
        "",
        "apache-2.0",
        "cc-by,cc-by-nc",
        "gpl,gpl-3.0",
        "mit",
        "reserved",
    }
    assert all(row.score == bool(row.labels) for row in rows)


def test_edge_case_rows_match_baseline(spark, odd_docs, no_docs, tmp_path):
    texts = [
        "cc cc by CC-BY_cc\nby",
        "all rights",
        "reserved",
        "All rightsé reserved",
        f"{LONG_TEXT} cc by",
        "by",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    documents(spark, rows).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = license_labels(spark, str(tmp_path)).collect()
    assert to_multiset(row[:6] for row in actual) == to_multiset(
        compute_expected_baseline(*row) for row in rows
    )
    index = build_index(no_docs)
    assert with_license_notices(no_docs, index).collect() == []
    notices_df = with_license_notices(odd_docs, index)
    assert notices_df.columns == [*odd_docs.columns, "notices"]
    assert [row.n_words for row in notices_df.collect()] == [
        compute_expected_baseline(*row)[1] for row in EDGE_CASE_ROWS
    ]


def test_detects_every_template_embedded_in_other_text(spark):
    notices_per_doc = collect_license_notices(
        spark,
        [
            f"{generate_text(1, 30)}\n{template.text}\n{generate_text(2, 30)}"
            for template in TEMPLATES
        ],
    )
    for template_index, notices in enumerate(notices_per_doc):
        assert [
            notice.score for notice in notices if notice.template == template_index
        ] == [1]


def test_fuzzy_match_allows_rewording_but_requires_key_phrases_and_proximity(spark):
    reworded, wrong_version, scattered, specific = collect_license_notices(
        spark,
        [
            "Distributed under Apache License 2.0",
            "under the Apache License, Version 1.1",
            f"the Apache License {generate_text(3, 20)} Version 2.0",
            "CC BY-NC-SA 4.0",
        ],
    )
    assert [(notice.label, notice.word) for notice in reworded] == [("apache-2.0", 2)]
    assert 0.5 < reworded[0].score < 1
    assert wrong_version == scattered == []
    assert {notice.label for notice in specific} == {"cc-by", "cc-by-nc-sa"}


def test_anchor_is_template_word_with_lowest_corpus_frequency(spark):
    templates = [LicenseTemplate("made-up", "alpha beta gamma")]
    for texts, anchor in (
        (["alpha beta", "beta"], 2),
        (["gamma gamma beta", "beta", "gamma alpha alpha alpha"], 0),
    ):
        assert (
            build_index(documents(spark, enumerate(texts)), templates).entries[0].anchor
            == anchor
        )


def test_rejects_key_phrase_missing_from_template(no_docs):
    with pytest.raises(ValueError, match="key phrase"):
        build_index(no_docs, [LicenseTemplate("made-up", "alpha beta", ("gamma",))])
