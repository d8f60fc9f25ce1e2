"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. The two filters are
trained on the labelled documents in ``sf_dir``. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm import queries
from erario.llm.columns import text_or_empty
from erario.llm.near_duplicates import drop_near_duplicates
from erario.llm.pii import pseudonymise
from erario.llm.quality_rules import drop_low_quality
from erario.llm.tables import DOCUMENTS
from erario.llm.toxicity import drop_toxic
from erario.session import build_session, materialize_with_size


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base checks or the learned rules, including those with null or empty text."""
    return drop_low_quality(docs, queries.quality_rules(spark, sf_dir))


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts give the classifier no signal and are kept."""
    return drop_toxic(
        docs, queries.build_toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including repeated rows, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII and adjust ``n_chars`` by the change in length. All rows are kept and null text stays null."""
    n_chars = F.col("n_chars")
    text_length = F.length(text_or_empty())
    pseudonymised = pseudonymise(
        docs.withColumn("n_chars", n_chars - text_length),
        queries.get_pseudonym_secret(spark),
    )
    return pseudonymised.withColumn("n_chars", n_chars + text_length)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its sequence position. Null or empty text yields only the end token."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("pii", replace_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_with_size(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Filter, deduplicate, pseudonymise and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
