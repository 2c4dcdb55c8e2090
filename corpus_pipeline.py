"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all that the stage
before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cadastro.llm import curriculum, queries, quality_rules, secret_scan, simhash
from cadastro.llm.rows import read
from cadastro.session import output_root


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace live secrets in the texts."""
    return secret_scan.redact_live(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out and repeat documents so that sources meet their weights, in training order."""
    return curriculum.in_training_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place documents in training sequences."""
    return queries.pack_texts(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, storing each stage's result for the next."""
    docs = read(spark, data_dir, "documents")
    folder = f"{output_root(spark)}/corpus-pipeline/{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES, 1):
        stored = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
