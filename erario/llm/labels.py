"""Labelled examples for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.llm.columns import text_or_empty
from erario.session import broadcast_if_small


def assign_fold(num_folds: int) -> Column:
    """Assign a fold, 0 to ``num_folds - 1``, from the CRC-32 of ``doc_id`` as a string so any tool can reproduce it."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def sample_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return the ``text`` and binary ``label`` for at most ``max_examples`` labelled ids, sampled by id hash.

    Null ids and labels other than 0 and 1 are dropped. An id with both labels is labelled 1.
    Capping the sample allows the labels to be broadcast, which avoids shuffling the corpus for the join.
    """
    valid_df = labels_df.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
    )
    deduplicated_df = valid_df.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )
    sampled_df = deduplicated_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts_df = docs_df.select("doc_id", text_or_empty().alias("text"))
    return texts_df.join(broadcast_if_small(sampled_df, max_examples), "doc_id").select(
        "text", "label"
    )
