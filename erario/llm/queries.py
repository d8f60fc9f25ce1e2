"""Queries that run the corpus operators with production parameters on a directory of ``documents`` and ``labels``."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm.columns import text_or_empty
from erario.llm.labels import assign_fold
from erario.llm.license_templates import BASE_TEMPLATES
from erario.llm.licenses import build_index, with_license_notices
from erario.llm.near_duplicates import find_duplicate_classes
from erario.llm.packing import PackingSettings, chunk_documents, pack
from erario.llm.pii import with_pseudonyms
from erario.llm.quality_classifier import train_quality_classifier, with_quality_score
from erario.llm.quality_rules import (
    BASE_COUNTS,
    DecisionList,
    learn_rules,
    with_quality_verdict,
)
from erario.llm.sharding import assign_shards, record_size
from erario.llm.tables import DOCUMENTS, LABELS
from erario.llm.tokens import ID_BYTES, Tokenizer
from erario.llm.toxicity import ToxicityModel, train_toxicity, with_toxicity
from erario.llm.vocabulary import load_vocabulary

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT_ID = 2
NUM_SHARDS = 24

SECRET_CONFIG_KEY = "spark.erario.pseudonyms.secret"
# This value is public and provides no protection. It only makes trial runs reproducible.
_DEMO_SECRET = "trial"

_log = logging.getLogger(__name__)


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at 0.8 similarity on five-word shingles."""
    return find_duplicate_classes(DOCUMENTS.read(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    scored_df = with_toxicity(
        DOCUMENTS.read(spark, data_dir), build_toxicity_model(spark, data_dir), "score"
    )
    return _select_predictions(scored_df, _is_toxicity_holdout(), TOXICITY_THRESHOLD)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokenizer = Tokenizer(spark, load_vocabulary("byte_bpe_50k.tiktoken"))
    round_trip_df = DOCUMENTS.read(spark, data_dir).select(
        "doc_id", tokenizer.round_trip("text").alias("coded")
    )
    return round_trip_df.select(
        "doc_id",
        (F.octet_length("coded.ids") / ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_plan(DOCUMENTS.read(spark, data_dir))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, balancing shards by byte size and co-locating identical texts."""
    records_df = DOCUMENTS.read(spark, data_dir).select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    return assign_shards(
        records_df, NUM_SHARDS, F.col("size"), F.col("text_hash")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base statistics, whether it is kept, and the learnt rule that rejects it, if any."""
    verdicts_df = with_quality_verdict(
        DOCUMENTS.read(spark, data_dir), quality_rules(spark, data_dir)
    )
    return verdicts_df.select(
        "doc_id", *BASE_COUNTS, "base_failed", "kept", "rejected_by"
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text and the number of PII values replaced."""
    pseudonymised_df = with_pseudonyms(
        DOCUMENTS.read(spark, data_dir), get_pseudonym_secret(spark)
    )
    return pseudonymised_df.select(
        "doc_id", "text", F.size("pii_kinds").cast("long").alias("n_replaced")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, best score, and match positions for the three base templates."""
    docs = DOCUMENTS.read(spark, data_dir)
    notices = F.col("notices")
    base_notices = F.filter(
        notices, lambda notice: notice["template"] < len(BASE_TEMPLATES)
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return with_license_notices(docs, build_index(docs)).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices["word"]).alias("first_word"),
        F.array_max(base_notices["word"]).alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(notices).alias("labels"),
        F.coalesce(F.array_max(notices["score"]), F.lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = assign_fold(5) == 0
    model = train_quality_classifier(
        docs, LABELS.read(spark, data_dir).filter(~held_out)
    )
    return _select_predictions(
        with_quality_score(docs, model, "score"), held_out, QUALITY_THRESHOLD
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DecisionList:
    return learn_rules(DOCUMENTS.read(spark, data_dir), LABELS.read(spark, data_dir))


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    return train_toxicity(
        DOCUMENTS.read(spark, data_dir),
        LABELS.read(spark, data_dir).filter(~_is_toxicity_holdout()),
    )


def get_pseudonym_secret(spark: SparkSession) -> str:
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        _log.warning(
            "%s is not set, so anyone can reverse these pseudonyms", SECRET_CONFIG_KEY
        )
    return secret or _DEMO_SECRET


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenise, chunk and pack documents, replacing each chunk's token ids with their CRC32 checksum."""
    tokenizer = Tokenizer(docs.sparkSession, load_vocabulary("byte_bpe_50k.json"))
    chunks_df = chunk_documents(docs, tokenizer, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID)
    return pack(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        PackingSettings(SEQUENCE_LENGTH),
    )


def _is_toxicity_holdout() -> Column:
    return assign_fold(3) == 1


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
