"""A modified Kneser-Ney model of byte n-grams, counted by Spark.

Symbols are bytes, so any language and script fits one model and its size has
a proven bound: n-grams of up to three bytes number at most 2**24, and longer
ones share ``2**HASH_BITS`` slots.  That makes the model small enough to hand
to every task, however large the corpus that it was counted on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastro.session import checkpoint_dir

ORDER = 4
HASH_BITS = 24
#: N-grams held at once by a task, which bounds its memory.
PIECE = 1 << 20
#: An odd multiplier near 2**31 / golden ratio; its products with 32-bit n-grams fit a signed 64-bit number.
SPREAD = 1327217885


def ngrams(data: bytes, order: int = ORDER) -> np.ndarray:
    """The n-gram that ends at each byte, packed into one number; line feeds stand before the text."""
    padded = np.frombuffer(b"\n" * (order - 1) + data, np.uint8).astype(np.uint32)
    packed = np.zeros(len(data), np.uint32)
    for i in range(order):
        packed = (packed << np.uint32(8)) | padded[i : i + len(data)]
    return packed


def pieces(texts: Iterable[bytes], order: int = ORDER) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """N-grams of many texts in pieces of bounded size, each with the number of the text it comes from.

    Short texts share a piece, and a long text is cut into several.
    """
    held, owners, size = [], [], 0
    for number, text in enumerate(texts):
        for start in range(0, len(text), PIECE):
            lead = min(start, order - 1)
            found = ngrams(text[start - lead : start + PIECE], order)[lead:]
            held.append(found)
            owners.append((number, len(found)))
            size += len(found)
            if size >= PIECE:
                yield np.concatenate(held), np.array(owners)
                held, owners, size = [], [], 0
    if held:
        yield np.concatenate(held), np.array(owners)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts: one row per n-gram and task, or per million distinct n-grams."""
    keys, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(counts)], ["gram", "n"])

    for batch in batches:
        for found, _ in pieces(x for x in batch.column(0).to_pylist() if x):
            new, times = np.unique(found, return_counts=True)
            merged, place = np.unique(np.concatenate([keys, new]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, times])).astype(np.int64)
            keys = merged
            if len(keys) > PIECE:
                yield rows()
                keys, counts = keys[:0], counts[:0]
    yield rows()


def count_ngrams(texts: DataFrame) -> DataFrame:
    """``gram``, ``n`` over every whole text of the first column of ``texts``."""
    data = texts.select(F.col(texts.columns[0]).cast("binary").alias("data"))
    return data.mapInArrow(_count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _slot(gram: Column, order: int, bits: int) -> Column:
    if order < 4:
        return gram
    return F.shiftright((gram * F.lit(SPREAD)).bitwiseAND(F.lit((1 << 32) - 1)), 32 - bits)


def slots(gram: np.ndarray, order: int, bits: int) -> np.ndarray:
    """Place of packed n-grams in the model's arrays: themselves up to three bytes, else a hash."""
    if order < 4:
        return gram
    return (gram * np.uint32(SPREAD)) >> np.uint32(32 - bits)


def discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Amounts taken from n-grams seen once, twice, and three times or more.

    They follow from how many n-grams were seen one to four times.  Where a
    small corpus leaves one of those numbers at zero, half the count is taken.
    """
    if not (n1 and n2 and n3):
        return [0.5, 1.0, 1.5]
    y = n1 / (n1 + 2 * n2)
    return [min(max(k - (k + 1) * y * after / n, 0.05), k) for k, n, after in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]


@dataclass
class NgramModel:
    """Sorted arrays: for each order the slots of seen n-grams with their log
    probability, and the slots of contexts with the log weight of backing off."""

    seen: dict[int, tuple[np.ndarray, np.ndarray]]
    contexts: dict[int, tuple[np.ndarray, np.ndarray]]
    order: int = ORDER
    bits: int = HASH_BITS

    @staticmethod
    def _find(table: tuple[np.ndarray, np.ndarray], slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, values = table
        if not len(keys):
            return np.zeros(len(slot), bool), np.zeros(len(slot), np.float32)
        at = np.minimum(np.searchsorted(keys, slot), len(keys) - 1)
        return keys[at] == slot, values[at]

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Log probability of each n-gram's last byte after the bytes before it."""
        found = np.zeros(len(grams), np.float32)
        left = np.arange(len(grams))
        for order in range(self.order, 0, -1):
            part = grams[left] & np.uint32((1 << (8 * order)) - 1)
            hit, value = self._find(self.seen[order], slots(part, order, self.bits))
            found[left[hit]] += value[hit]
            left, part = left[~hit], part[~hit]
            if not len(left):
                return found
            known, weight = self._find(self.contexts[order], part >> np.uint32(8))
            found[left[known]] += weight[known]
        found[left] -= np.float32(np.log(256))
        return found

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Mean negative log probability per byte, the logarithm of the perplexity; 0 for an empty text."""
        total = np.zeros(len(texts))
        for grams, owners in pieces(texts, self.order):
            ends = np.cumsum(owners[:, 1])
            sums = np.add.reduceat(self.log_probabilities(grams).astype(np.float64), ends - owners[:, 1])
            np.add.at(total, owners[:, 0], sums)
        return -total / np.maximum([len(x) for x in texts], 1)


def fit(texts: DataFrame, bits: int = HASH_BITS) -> NgramModel:
    """Count all texts and estimate the model with Spark; bring only the bounded arrays to the driver."""
    checkpoint_dir(texts.sparkSession)
    levels = {ORDER: count_ngrams(texts).checkpoint(eager=True)}
    for order in range(ORDER - 1, 0, -1):  # below the top, an n-gram counts the different bytes before it
        suffix = F.col("gram").bitwiseAND(F.lit((1 << (8 * order)) - 1)).alias("gram")
        levels[order] = levels[order + 1].groupBy(suffix).agg(F.count(F.lit(1)).alias("n"))
    seen, contexts, lower = {}, {}, None
    for order in range(1, ORDER + 1):
        level = levels[order]
        often = level.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()
        one, two, more = discounts(*often)
        cut = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        level = level.select("gram", "n", cut.alias("cut"), F.shiftright("gram", 8).alias("context"))
        weights = level.groupBy("context").agg(F.sum("n").alias("all"), (F.sum("cut") / F.sum("n")).alias("backoff"))
        rows = level.join(weights, "context")
        if lower is None:
            rows = rows.withColumn("p_lower", F.lit(1 / 256))
        else:
            rows = rows.withColumn("suffix", F.col("gram").bitwiseAND(F.lit((1 << (8 * (order - 1))) - 1)))
            rows = rows.join(lower.select(F.col("gram").alias("suffix"), F.col("p").alias("p_lower")), "suffix")
        p = (F.col("n") - F.col("cut")) / F.col("all") + F.col("backoff") * F.col("p_lower")
        lower = rows.select("gram", p.alias("p")).checkpoint(eager=True)
        by_slot = lower.groupBy(_slot(F.col("gram"), order, bits).alias("key")).agg(F.log(F.max("p")).alias("value"))
        seen[order] = _arrays(by_slot)
        contexts[order] = _arrays(weights.select(F.col("context").alias("key"), F.log("backoff").alias("value")))
    return NgramModel(seen, contexts, ORDER, bits)


def _arrays(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    rows = table.select("key", F.col("value").cast("float")).toArrow()
    keys = rows.column("key").to_numpy().astype(np.uint32)
    by_key = np.argsort(keys)
    return keys[by_key], rows.column("value").to_numpy()[by_key]
