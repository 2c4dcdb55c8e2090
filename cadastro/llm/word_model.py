"""How usual words are: the continuation counts of a Kneser-Ney model of word pairs.

A word counts once for each different word that stands before it in a piece of
the corpus.  Copied texts repeat the same pairs, so they hardly make their words
look usual, however many copies a piece holds.  The counts of all pieces are
added up; telling pairs apart across pieces would shuffle more than the corpus
itself.  Every task then gets the words with a fixed least share of the counts,
which bounds their number by that share whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastro.llm.ngram_model import discounts
from cadastro.session import checkpoint_dir

#: Words with a smaller share of all counts are told apart no further, so the model holds at most ``1 / LEAST_SHARE`` words.
LEAST_SHARE = 2**-22
#: Words whose pairs a task tells apart at once.
PIECE = 1 << 21
#: An odd multiplier that tells a pair from its reverse.
TURN = np.uint64(0x9E3779B97F4A7C15)


def hashed_words(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word."""
    return hash_array(np.array(text.split(), object), categorize=False)


def words_before(words: np.ndarray) -> np.ndarray:
    """What stands before each word; 0 before the first."""
    return np.concatenate([np.zeros(min(1, len(words)), np.uint64), words[:-1]])


def continuations(words: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word once, and how many different words stand before it."""
    _, first = np.unique(words * TURN + before, return_index=True)
    return np.unique(words[first], return_counts=True)


def count_continuations(texts: DataFrame, piece: int = PIECE) -> DataFrame:
    """``word`` (its hash) and ``n``, the number of different words before it in each piece, added up.

    All texts of the first column count, whole.  A piece is the texts that one
    task reads until they have ``piece`` words, or all of them if they have fewer.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def rows() -> pa.RecordBatch:
            found, n = continuations(np.concatenate(held), np.concatenate([words_before(w) for w in held]))
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                held.append(hashed_words(text.as_py() or b""))
                size += len(held[-1])
                if size >= piece:
                    yield rows()
                    held, size = [], 0
        if size:
            yield rows()

    data = texts.select(F.col(texts.columns[0]).cast("binary").alias("data"))
    return data.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class WordModel:
    """Sorted hashes of the more usual words with their counts, and what is needed to turn counts into probabilities."""

    words: np.ndarray
    counts: np.ndarray
    total: int
    #: Amounts taken from counts of 0, 1, 2, and 3 or more.
    cuts: np.ndarray
    #: Probability of a word that no other text has, and of one too rare for the model.
    unseen: float
    rare: float

    def surprisal(self, text: bytes) -> float:
        """Mean negative log probability of a text's words, without the pairs that the text itself holds; 0 if it has no words."""
        words = hashed_words(text)
        if not len(words):
            return 0.0
        different, times = np.unique(words, return_counts=True)
        own = continuations(words, words_before(words))[1]
        p = np.full(len(different), self.rare)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, different), len(self.words) - 1)
            known = self.words[at] == different
            others = np.maximum(self.counts[at] - own, 0)
            p[known] = ((others - self.cuts[np.minimum(others, 3)]) / self.total + self.unseen)[known]
        return float(-(np.log(p) * times).sum() / len(words))


def fit(texts: DataFrame, least_share: float = LEAST_SHARE, piece: int = PIECE) -> WordModel:
    """Count all texts with Spark; only the words with ``least_share`` of the counts come to the driver."""
    checkpoint_dir(texts.sparkSession)
    counted = count_continuations(texts, piece).checkpoint(eager=True)
    often = [F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]
    *often, different, total = counted.agg(*often, F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not total:
        return WordModel(np.zeros(0, np.uint64), np.zeros(0, np.int64), 1, np.zeros(4), 1.0, 1.0)
    cuts = [0.0, *discounts(*often)]

    def cut(n: Column) -> Column:
        return F.element_at(F.array(*map(F.lit, cuts)), (F.least(n, F.lit(3)) + 1).cast("int"))

    usual = F.col("n") >= least_share * total
    others = F.col("n") - 1  # a rare word's text holds at least one of its pairs
    taken, rare = counted.agg(F.sum(cut(F.col("n"))), F.avg(F.when(~usual, others - cut(others)))).first()
    unseen = taken / total / different
    table = counted.where(usual).toArrow()
    words = table.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    return WordModel(words[order], table.column("n").to_numpy()[order], total, np.array(cuts), unseen, unseen + (rare or 0.0) / total)
