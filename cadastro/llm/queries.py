"""The text operators applied to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.llm import (
    byte_language,
    curriculum,
    importance,
    manifest,
    packing,
    page_text,
    permutation_index,
    quality_rules,
    rule_ensemble,
    secret_scan,
    simhash,
    toxicity,
)
from cadastro.llm.rows import read, row_key, word_count

#: A document is held out of training where this remainder of its id's checksum is 0.
FOLDS = 5
GOOD_SCORE = 0.3
TOXIC_SCORE = 0.5


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether it passes the quality rules."""
    return quality_rules.quality_verdicts(read(spark, data_dir, "documents")).drop("row_key")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in sequences of 2,048 words; near copies are kept apart.

    Documents are dealt by a hash first, so that each partition holds all
    sources even where the table is stored by source.
    """
    docs = read(spark, data_dir, "documents")
    copies = simhash.near_duplicates(docs).select("row_key", F.col("component").alias("cluster")).dropDuplicates(["row_key"])
    rows = docs.select(
        F.col("doc_id").alias("id"), word_count(F.col("text")).alias("size"), "source", row_key("doc_id", "text").alias("row_key")
    )
    dealt = rows.join(copies, "row_key").repartition("row_key").sortWithinPartitions("row_key")
    return packing.pack_documents(dealt).withColumnRenamed("id", "doc_id")


def pack_texts(docs: DataFrame) -> DataFrame:
    """Pack documents in their given order by their number of words, with equal texts as duplicate clusters."""
    rows = docs.select(
        F.col("doc_id").alias("id"), word_count(F.col("text")).alias("size"), "source", F.xxhash64("text").alias("cluster")
    )
    return packing.pack_documents(rows).withColumnRenamed("id", "doc_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones that aren't held out."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    scored = rule_ensemble.score_quality(docs, labels, _held_out())
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return byte_language.identify_languages(read(spark, data_dir, "documents"), _held_out())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read(spark, data_dir, "documents")).drop("row_key", "component", "is_first")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read(spark, data_dir, "embeddings")
    return permutation_index.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, 20)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the training mix uses each document, at which moments, and at which places of the training order."""
    return curriculum.with_places(curriculum.schedule(read(spark, data_dir, "documents"))).drop("row_key")


def found_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers and places of the secrets in every document.

    Assigned values, access keys and long hexadecimal strings are always
    listed; issued tokens and random strings where the corpus shows them to be
    live rather than copied examples.
    """
    found = secret_scan.scan(read(spark, data_dir, "documents"))
    kinds = secret_scan.KINDS[:3]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    every = F.filter("spans", lambda s: s["kind"].isin(*kinds) | s["live"])
    by_kind = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size(by_kind) - F.size(F.array_remove(by_kind, kind))).cast("long").alias(f"n_{kind}") for kind in kinds
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(every).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_pages(read(spark, data_dir, "pages"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark texts."""
    return importance.resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from toxic examples that aren't held out."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    scored = toxicity.score_toxicity(docs, labels, _held_out())
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the dataset's hash tree, and whether its proof holds.

    As a drill, half of the documents are checked without their line breaks:
    their proofs must fail wherever the text had any.
    """
    docs = read(spark, data_dir, "documents").select(*manifest.LEAF_COLUMNS)
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.lit(False))
    text = F.when(tampered, F.translate("text", "\n", "")).otherwise(F.col("text"))
    presented = manifest.leaf_digest("doc_id", "source", "lang", "n_chars", text)
    proved = manifest.prove_rows(docs.withColumn("presented", presented), kept=["presented"])
    return proved.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2("siblings", 256).alias("proof_sha256"),
        manifest.folded("presented").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
