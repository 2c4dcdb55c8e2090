"""Draw the documents that most resemble a target text collection.

Runs of one or two words are hashed into buckets, and both collections are
counted whole.  A document's weight is the mean log ratio of its buckets.  With
random noise of a Gumbel distribution added, the highest scores are a draw
without replacement in proportion to the weights.

The lowest score drawn is found by selection, not by sorting the corpus: each
partition names the median of what it still holds, and the median of these
medians, weighted by how much each partition holds, rules out at least a
quarter of the rest.  Only the winners are sorted.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastro.operators.ids import with_consecutive_ids
from cadastro.session import checkpoint_dir

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
#: A selection ends on the driver once so few keys are left.
SETTLED = 20_000

#: Runs of digits, letters and characters beyond ASCII, in UTF-8.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def text_buckets(text: bytes | None) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every word and of every two words in a row."""
    words = WORD.findall((text or b"").lower())
    single = list(map(zlib.crc32, words))
    after_space = map(zlib.crc32, repeat(b" "), single)
    pairs = list(map(zlib.crc32, words[1:], after_space))
    return len(words), np.array(single + pairs, np.int64) % BUCKETS


def bucket_counts(texts: DataFrame, text_column: str) -> np.ndarray:
    """How often each bucket occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                total += np.bincount(text_buckets(text)[1], minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    rows = texts.select(F.col(text_column).cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in both collections, rounded down."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def _medians(keys: DataFrame, above: tuple, below: tuple, pivot: tuple | None) -> list[tuple[bool, int, tuple]]:
    """For each partition and side of the pivot: whether it's the upper side, the number of keys there, their median."""
    names = keys.columns

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros((0, len(names)), np.int64)]
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)
            kept.append(rows[_after(rows, above) & ~_after(rows, below) & (rows != below).any(axis=1)])
        rows = np.concatenate(kept)
        upper = _after(rows, pivot) if pivot else np.zeros(len(rows), bool)
        lower = ~upper & (rows != pivot).any(axis=1) if pivot else ~upper
        found = [(side, part) for side, part in ((False, rows[lower]), (True, rows[upper])) if len(part)]
        columns = [pa.array([s for s, _ in found], pa.bool_()), pa.array([len(p) for _, p in found], pa.int64())]
        columns += [pa.array([p[len(p) // 2][i] for _, p in found], pa.int64()) for i in range(len(names))]
        yield pa.RecordBatch.from_arrays(columns, ["upper", "n", *names])

    schema = "upper boolean, n long, " + ", ".join(f"{name} long" for name in names)
    return [(r[0], r[1], tuple(r[2:])) for r in keys.mapInArrow(between, schema).collect()]


def _after(rows: np.ndarray, key: tuple) -> np.ndarray:
    """Which rows come after a key, comparing column by column."""
    later, same = np.zeros(len(rows), bool), np.ones(len(rows), bool)
    for column, value in zip(rows.T, key):
        later |= same & (column > value)
        same &= column == value
    return later


def last_selected(keys: DataFrame, count: int, settled: int = SETTLED) -> tuple | None:
    """The ``count``-th key in ascending order; ``None`` for 0.

    ``keys`` has columns of type long, no row twice, its partitions sorted and
    stored.  The driver gets two rows per partition and step, and ``settled``
    keys at the end.
    """
    if count < 1:
        return None
    limits = np.iinfo(np.int64)
    above, below = (limits.min,) * len(keys.columns), (limits.max,) * len(keys.columns)
    medians = _medians(keys, above, below, None)
    while sum(n for _, n, _ in medians) > settled:
        medians.sort(key=lambda m: m[2])
        passed = np.cumsum([n for _, n, _ in medians])
        pivot = medians[int(np.searchsorted(passed, passed[-1] / 2))][2]
        sides = _medians(keys, above, below, pivot)
        lower = sum(n for upper, n, _ in sides if not upper)
        if count == lower + 1:
            return pivot
        above, below = (above, pivot) if count <= lower else (pivot, below)
        count -= 0 if count <= lower else lower + 1
        medians = [m for m in sides if m[0] == (above == pivot)]
    rest = keys.where(_follows(keys.columns, above) & ~_follows(keys.columns, below)).collect()
    return sorted(tuple(r) for r in rest if tuple(r) != below)[count - 1]


def _follows(names: list[str], key: tuple) -> Column:
    return F.struct(*names) > F.struct(*[F.lit(v).cast("long").alias(n) for n, v in zip(names, key)])


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    seed: int = SEED,
    id_column: str = "doc_id",
    text_column: str = "text",
    target_column: str = "text",
    settled: int = SETTLED,
) -> DataFrame:
    """``id_column``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row of ``docs``.

    ``percent`` of the documents with at least ``LEAST_WORDS`` words are drawn
    and ranked from 1 by falling score, ties by rising id; ``rank`` is NULL
    for the others.  The noise depends only on ``seed`` and the id, so reruns
    agree.  Ids are whole numbers; a row without one gets noise as for an empty id and
    comes after its ties.  NULL texts have no features and weight 0.  Repeated
    rows are drawn one by one.  Empty tables are allowed.  Other columns are
    not read.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    gains = spark.sparkContext.broadcast(bucket_gains(bucket_counts(docs, text_column), bucket_counts(target, target_column)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                words, buckets = text_buckets(text)
                rows.append((words, len(buckets), int(gains.value[buckets].sum()) // max(len(buckets), 1)))
            numbers = [pa.array(column, pa.int64()) for column in (zip(*rows) if rows else ([], [], []))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *numbers], ["id", "words", "n_features", "weight"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    rows = texts.mapInArrow(weigh, "id long, words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    rows = rows.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    last = F.lit(np.iinfo(np.int64).max - 1)
    rows = rows.select(
        "*",
        (F.col("words") >= LEAST_WORDS).alias("eligible"),
        (-F.col("score")).alias("a"),
        F.coalesce("id", last).alias("b"),
        F.monotonically_increasing_id().alias("c"),
    )
    rows = rows.sortWithinPartitions("a", "b", "c").checkpoint(eager=True)
    keys = rows.where("eligible").select("a", "b", "c")
    cutoff = last_selected(keys, percent * keys.count() // 100, settled)
    drawn = F.col("eligible") & ~_follows(["a", "b", "c"], cutoff) if cutoff else F.lit(False)
    winners = with_consecutive_ids(rows.where(drawn), ["a", "b", "c"], "rank")
    others = rows.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return winners.unionByName(others).select(
        F.col("id").cast(docs.schema[id_column].dataType).alias(id_column), "n_features", "weight", "score", "rank"
    )
