"""Toxicity scores learned from toxic examples and unlabelled text.

Few corpora have texts that somebody confirmed to be harmless, so the learner
gets toxic examples and a sample of the whole corpus.  That sample holds toxic
texts too; knowing their share, their part of the risk is taken off.  The
corrected risk of calling harmless text toxic can't really be negative: where
it falls below zero the model is fitting single examples, and steps back.

The model is linear over the distinct words of a text and their beginnings, and
over the logarithm of their number: long texts hold more words that look
suspicious by chance.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most toxic examples and most unlabelled documents that are learned from.
SAMPLE_TOXIC = 3000
SAMPLE_UNLABELLED = 9000
SAMPLE_PARTS = 32
#: Words and their beginnings of these lengths are hashed into so many features.
BEGINNINGS = (4, 5, 6, 7)
FEATURES = 1 << 18
#: A feature counts where its share differs between both samples by at least this
#: log ratio and this number of standard deviations.
LEAST_RATIO = 0.7
LEAST_DEVIATIONS = 2.0
STEPS = 120
CACHED_WORDS = 200_000

WORD = re.compile(r"[^\W_]+")


def features_of(word: str) -> list[int]:
    """Numbers of a lower-case word's features: itself and its beginnings."""
    parts = [word.encode(), *[b"^" + word[:n].encode() for n in BEGINNINGS if len(word) > n]]
    return [zlib.crc32(part) % FEATURES for part in parts]


def copy_sign(text: str | None) -> int:
    """A number that copies of a text share, slightly changed ones mostly too: the least hash of two words in a row."""
    words = WORD.findall((text or "").lower())
    return min((zlib.crc32(f"{a} {b}".encode()) for a, b in zip(words, words[1:])), default=0)


def distinct_words(text: str | None) -> set[str]:
    """The words of a text in lower case."""
    return set(WORD.findall((text or "").lower()))


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of features; a text's score is the logistic function of their sum."""

    weights: np.ndarray
    length_weight: float
    intercept: float

    def scores(self, totals: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Scores of texts by the summed weights and the number of their distinct words."""
        return 1 / (1 + np.exp(-np.clip(totals + self.length_weight * _length(words) + self.intercept, -30, 30)))


def _length(words: np.ndarray) -> np.ndarray:
    return np.maximum(np.log1p(words) - 4, 0)


def corrected_risk_slopes(totals: np.ndarray, toxic: np.ndarray, prior: float) -> np.ndarray:
    """Slope of the risk by each text's total, for the logistic loss.

    The risk is ``prior * loss(toxic as toxic)`` plus the harmless part,
    ``loss(unlabelled as harmless) - prior * loss(toxic as harmless)``.  A
    harmless part below zero is pushed up again instead.
    """
    chance = 1 / (1 + np.exp(-np.clip(totals, -30, 30)))
    as_harmless = np.logaddexp(0, totals)
    weight = np.where(toxic, -prior / toxic.sum(), 1 / (~toxic).sum())
    if (weight * as_harmless).sum() < 0:
        return -weight * chance
    return weight * chance + np.where(toxic, prior / toxic.sum(), 0) * (chance - 1)


def train(texts: list[np.ndarray], words: np.ndarray, toxic: np.ndarray, prior: float) -> ToxicityModel:
    """Fit the model to the features and numbers of distinct words of toxic (``toxic``) and unlabelled texts."""
    if not toxic.any() or toxic.all():
        return ToxicityModel(np.zeros(FEATURES, np.float32), 0.0, 4.0 if toxic.any() else -4.0)
    found, text = np.concatenate(texts).astype(np.int64), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    inside = toxic[text]
    counts = [np.bincount(found[side], minlength=FEATURES) for side in (inside, ~inside)]
    share = toxic.sum() / (~toxic).sum()
    ratio = np.log((counts[0] + 2) / (counts[1] * share + 2))
    deviations = np.abs(counts[0] - counts[1] * share) / np.sqrt(counts[1] * share + 1)
    ratio[(np.abs(ratio) < LEAST_RATIO) | (deviations < LEAST_DEVIATIONS) | (counts[0] + counts[1] < 3)] = 0
    used = ratio[found] != 0
    found, text = found[used], text[used]
    scale, length = ratio[found], _length(words)

    values = np.append(np.full(FEATURES, 0.3), [0.0, -1.0])  # the last two weigh the length and a constant
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        totals = np.bincount(text, weights=values[found] * scale, minlength=len(texts))
        totals += values[-2] * length + values[-1]
        slopes = corrected_risk_slopes(totals, toxic, prior)
        by_feature = np.bincount(found, weights=slopes[text] * scale, minlength=FEATURES) + 1e-4 * values[:-2]
        slope = np.append(by_feature, [slopes @ length, slopes.sum()])
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        values -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-5)
    return ToxicityModel((values[:-2] * ratio).astype(np.float32), float(values[-2]), float(values[-1]))


class _WordValues(dict):
    """What each word adds to a text's total, worked out once."""

    def __init__(self, weights: np.ndarray) -> None:
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = float(self.weights[features_of(word)].sum())
        return value


def _fit(docs: DataFrame, labels: DataFrame, held_out: Column, id_column: str, text_column: str, label_column: str) -> ToxicityModel:
    """Learn from bounded samples, chosen by a hash of the id, of documents that aren't held out."""
    learned = ~F.coalesce(held_out, F.lit(False))
    draw = F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) / 1_000_000
    by_id = labels.where(learned & F.col(id_column).isNotNull() & F.col(label_column).isin(0, 1))
    by_id = by_id.groupBy(id_column).agg(F.max(label_column).alias("label"))
    known = by_id.agg(F.count(F.lit(1)).alias("all"), F.count_if(F.col("label") == 1).alias("toxic")).first()
    if not known["toxic"]:
        return train([], np.zeros(0), np.zeros(0, bool), 0.0)
    share = min(1.0, SAMPLE_TOXIC / known["toxic"])
    examples = by_id.where((F.col("label") == 1) & (draw < share)).select(F.col(id_column).alias("id")).limit(2 * SAMPLE_TOXIC)

    rows = docs.where(learned).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), draw.alias("draw"))
    size = rows.count()
    unlabelled = rows.where(F.col("draw") < min(1.0, SAMPLE_UNLABELLED / max(size, 1))).limit(2 * SAMPLE_UNLABELLED)
    toxic = rows.join(F.broadcast(examples), "id").limit(2 * SAMPLE_TOXIC)
    sample = toxic.select("text", F.lit(True).alias("toxic")).union(unlabelled.select("text", F.lit(False).alias("toxic")))
    sample = sample.repartition(SAMPLE_PARTS)  # a limit leaves its rows in one task

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            words, signs = [distinct_words(t) for t in texts], pa.array([copy_sign(t) for t in texts], pa.int64())
            # A feature that several words share is listed for each of them.
            found = pa.array([[f for word in w for f in features_of(word)] for w in words], pa.list_(pa.int32()))
            sizes = pa.array([len(w) for w in words], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [found, sizes, batch.column("toxic"), signs], ["features", "words", "toxic", "sign"]
            )

    described = sample.mapInArrow(describe, "features array<int>, words int, toxic boolean, sign long")
    # Many copies of one text would make its rare words look telling.
    table = described.dropDuplicates(["toxic", "sign"]).toArrow()
    ends = np.cumsum(table.column("features").combine_chunks().value_lengths().to_numpy(zero_copy_only=False))
    flat = table.column("features").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    toxic_rows = table.column("toxic").to_numpy().astype(bool)
    return train(np.split(flat, ends[:-1]), table.column("words").to_numpy(), toxic_rows, known["toxic"] / known["all"])


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    held_out: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> DataFrame:
    """``id_column``, ``held_out`` and ``score`` (0 to 1) for every row of ``docs``.

    ``held_out`` is a condition on the id; rows that meet it are scored but
    never learned from.  Only ``labels`` of 1 serve as examples; those of 0
    only tell how common toxic text is.  Learning uses at most about
    ``SAMPLE_TOXIC`` examples and ``SAMPLE_UNLABELLED`` other documents.
    Whole texts are read.  NULL and wordless texts get the score of a text
    without any known word.  Without examples all scores are close to 0.
    Repeated rows give repeated results, an empty table an empty one.  Other
    columns are not read.
    """
    model = docs.sparkSession.sparkContext.broadcast(_fit(docs, labels, held_out, id_column, text_column, label_column))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = _WordValues(model.value.weights)
        for batch in batches:
            totals, sizes = np.zeros(len(batch)), np.zeros(len(batch))
            for i, text in enumerate(batch.column("text")):  # one text's words at a time are held
                words = distinct_words(text.as_py())
                totals[i], sizes[i] = math.fsum(map(values.__getitem__, words)), len(words)
            scores = pa.array(model.value.scores(totals, sizes))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("held_out"), scores], ["id", "held_out", "score"])

    rows = docs.select(
        F.col(id_column).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_column).alias("text")
    )
    id_type = docs.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(score, f"id {id_type}, held_out boolean, score double").withColumnRenamed("id", id_column)
