import os
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from erario.llm.tables import DOCUMENTS, LABELS
from erario.session import materialize_with_size, create_small_dataframe
from tests.llm.support import (
    assert_gapless_sequences,
    cluster_by_brute_force,
    to_multiset,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names the vocabularies"
)


def collect_stage_results(spark, docs, data_dir: str) -> dict[str, list]:
    results, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_with_size(stage(spark, docs, data_dir))
        results[name] = docs.collect()
    return results


def test_each_stage_processes_previous_stage_output(spark, sample_dir, sample_texts):
    results = collect_stage_results(
        spark, DOCUMENTS.read(spark, sample_dir), sample_dir
    )
    ids = {name: {row.doc_id for row in rows} for name, rows in results.items()}
    labels = LABELS.read(spark, sample_dir).collect()
    low_quality = {row.doc_id for row in labels if not row.quality}
    toxic = {row.doc_id for row in labels if row.toxic}
    clean = (
        {row.doc_id for row in labels if len(sample_texts[row.doc_id].split()) >= 20}
        - low_quality
        - toxic
    )

    assert (
        set(sample_texts)
        > ids["quality_rules"]
        > ids["toxicity"]
        > ids["near_duplicates"]
    )
    assert len(low_quality & ids["quality_rules"]) <= 0.02 * len(low_quality)
    assert len(toxic & ids["toxicity"]) <= 0.25 * len(toxic)
    assert len(clean & ids["toxicity"]) >= 0.97 * len(clean)
    clusters = cluster_by_brute_force([row[:2] for row in results["toxicity"]])
    assert (
        ids["near_duplicates"]
        == ids["pii"]
        == ids["packing"]
        == {cluster_id for _, cluster_id, _ in clusters}
    )
    assert any(".example.com" in row.text for row in results["near_duplicates"])
    assert not any(
        re.search(r"\.example\.com", row.text) or row.n_chars != len(row.text)
        for row in results["pii"]
    )
    assert_gapless_sequences(results["packing"], 1024)
    pipeline_rows = corpus_pipeline.run(spark, sample_dir).collect()
    assert to_multiset(row[:5] for row in pipeline_rows) == to_multiset(
        row[:5] for row in results["packing"]
    )


def test_all_stages_handle_edge_case_rows(spark, sample_dir, odd_docs):
    docs = odd_docs.withColumn("n_chars", F.lit(None).cast("long"))
    results = collect_stage_results(spark, docs, sample_dir)
    assert to_multiset((row.doc_id,) for row in results["pii"]) == to_multiset(
        [(5,), (8,), (8,), (None,), (-(2**63),)]
    )


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    for table in (DOCUMENTS, LABELS):
        create_small_dataframe(spark, [], table.schema).write.parquet(
            str(tmp_path / f"{table.name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
