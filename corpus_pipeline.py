"""A training corpus from raw documents: good, distinct, unleaked, free of personal data, and encoded.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. ``run`` stores every stage's result and reads it
again for the next one. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.decontamination import drop_leaked
from adpulse.llm.near_dedup import keep_one_of_each
from adpulse.llm.pieces import MODEL_FILE, encode_documents
from adpulse.llm.pii import redact_documents
from adpulse.llm.quality_classifier import keep_accepted
from adpulse.session import stored


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, with their source as site and language as section."""
    return keep_accepted(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), F.col("source"), F.col("lang"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def unleaked_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaked(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def redacted_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; n_chars follows the new text."""
    return redact_documents(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids with merge dropout; the model lies in the folder that TOKENIZER_DIR names."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unleaked_documents),
    ("personal data", redacted_documents),
    ("piece encoding", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
