"""Quality rules: simple text statistics, and perplexity bands per language."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastro.llm import ngram_model, word_model
from cadastro.llm.rows import free_name, row_key
from cadastro.operators.joins import broadcast_if_small
from cadastro.session import checkpoint_dir

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
#: Half the width of a language's bands, in standard deviations.
BAND = 4.0
#: Least standard deviation assumed, on the logarithmic scale of the bands, so that near-uniform languages keep their documents.
LEAST_SPREAD = 0.02

_SPACES = list(b" \t\n\v\f\r")
_SYMBOLS = list(b"#*$%&|<>")
_STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes], size: int = WINDOW) -> int:
    """Words inside windows of ``size`` words that occur twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    starts = np.fromiter((times[w] > 1 for w in windows), np.int32, len(windows))
    edges = np.zeros(len(words) + 1, np.int32)
    edges[: len(starts)] += starts
    edges[size : size + len(starts)] -= starts
    return int((np.cumsum(edges[:-1]) > 0).sum())


def text_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, lines equal to an earlier one, and repeated words."""
    words = text.split()
    each = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    code_points = len(text) - int(each[128:192].sum())
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        code_points - int(each[_SPACES].sum()),
        int(each[_SYMBOLS].sum()),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def score_texts(docs: DataFrame, id_column: str, text_column: str, lang_column: str) -> DataFrame:
    """One row per row of ``docs``: its id, a row key, statistics, log perplexity per byte, and how unusual its words are.

    The models are counted on every text of ``docs``.
    """
    texts, context = docs.select(text_column), docs.sparkSession.sparkContext
    model, words = context.broadcast(ngram_model.fit(texts)), context.broadcast(word_model.fit(texts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x or b"" for x in batch.column("data").to_pylist()]
            stats = np.array([text_statistics(x) for x in texts], np.int64).reshape(-1, len(_STATS))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("key"), batch.column("lang")]
                + [pa.array(stats[:, i]) for i in range(len(_STATS))]
                + [pa.array([len(x) for x in texts], pa.int64()), pa.array(model.value.score(texts))]
                + [pa.array([words.value.surprisal(x) for x in texts], pa.float64())],
                ["id", "key", "lang", *_STATS, "n_bytes", "log_perplexity", "log_rarity"],
            )

    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(
        F.col(id_column).alias("id"),
        row_key(id_column, text_column, lang_column).alias("key"),
        F.coalesce(F.col(lang_column).cast("string"), F.lit("")).alias("lang"),
        F.col(text_column).cast("binary").alias("data"),
    )
    counts = ", ".join(f"{name} long" for name in _STATS)
    scores = "n_bytes long, log_perplexity double, log_rarity double"
    return rows.mapInArrow(score, f"id {id_type}, key string, lang string, {counts}, {scores}")


def quality_verdicts(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", band: float = BAND
) -> DataFrame:
    """One row per row of ``docs`` with its statistics, perplexity, language band and verdict.

    A document fails the base rules with fewer than ``MIN_WORDS`` words or
    when over ``MAX_REPEAT_PERCENT`` percent of its words sit in repeated
    windows.  Of the others, each language has three bands: one of perplexity per
    byte, one of ``word_surprisal``, the negative log probability per word, and
    one of ``word_perplexity``, which tells how unusual whole words are in other
    texts.  The second shows words with symbols attached, which are long but easy
    to predict byte by byte; the third also shows texts that repeat a few signs
    among rare words, such as broken tables.  A band reaches from the median less to the median
    plus ``band`` robust standard deviations of the logarithm.  It widens for
    texts shorter than the language's median, whose means vary more.
    Documents outside any band are rejected.

    NULL text counts as empty and fails the base rules.  Documents without a
    language share one band.  Repeated rows each get the same verdict; an
    empty table gives an empty result.  Other columns are not read.
    """
    checkpoint_dir(docs.sparkSession)
    scored = score_texts(docs, id_column, text_column, lang_column)
    repeats = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    scored = scored.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repeats).checkpoint(eager=True)
    per_word = F.col("log_perplexity") * F.col("n_bytes") / F.greatest("n_words", F.lit(1))
    scored = scored.withColumn("log_surprisal", F.log(F.greatest(per_word, F.lit(1e-6))))

    def reach(quartiles: Column) -> Column:
        return F.greatest((quartiles[2] - quartiles[0]) / 1.349, F.lit(LEAST_SPREAD)) * (1 + 10 / F.col("n")) * band

    measures = ("log_perplexity", "log_surprisal", "log_rarity")
    quarters = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    bands = (
        scored.where(~F.col("base_failed"))
        .groupBy("lang")
        .agg(
            *[F.percentile_approx(m, quarters, 10_000).alias(f"{m}_quartiles") for m in measures],
            F.percentile_approx("n_bytes", 0.5).alias("usual_bytes"),
            F.count(F.lit(1)).alias("n"),
        )
        .select(
            "lang",
            "usual_bytes",
            *[F.col(f"{m}_quartiles")[1].alias(f"{m}_middle") for m in measures],
            *[reach(F.col(f"{m}_quartiles")).alias(f"{m}_reach") for m in measures],
        )
    )
    wider = F.sqrt(F.greatest(F.lit(1.0), F.col("usual_bytes") / F.greatest("n_bytes", F.lit(1))))
    lower = {m: F.col(f"{m}_middle") - F.col(f"{m}_reach") * wider for m in measures}
    upper = {m: F.col(f"{m}_middle") + F.col(f"{m}_reach") * wider for m in measures}
    usual = [F.col(m).between(lower[m], upper[m]) for m in measures]
    return scored.join(broadcast_if_small(bands), "lang", "left").select(
        F.col("id").alias(id_column),
        F.col("key").alias("row_key"),
        *_STATS,
        "base_failed",
        (~F.col("base_failed") & usual[0] & usual[1] & usual[2]).alias("kept"),
        F.exp("log_perplexity").alias("perplexity"),
        F.exp(lower["log_perplexity"]).alias("lower_perplexity"),
        F.exp(upper["log_perplexity"]).alias("upper_perplexity"),
        F.exp("log_surprisal").alias("word_surprisal"),
        F.exp(lower["log_surprisal"]).alias("lower_word_surprisal"),
        F.exp(upper["log_surprisal"]).alias("upper_word_surprisal"),
        F.exp("log_rarity").alias("word_perplexity"),
        F.exp(lower["log_rarity"]).alias("lower_word_perplexity"),
        F.exp(upper["log_rarity"]).alias("upper_word_perplexity"),
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with their columns as they were."""
    key = free_name(docs, "row_key")
    kept = quality_verdicts(docs).where("kept").select(F.col("row_key").alias(key))
    return docs.withColumn(key, row_key("doc_id", "text", "lang")).join(kept, key, "left_semi").drop(key)
