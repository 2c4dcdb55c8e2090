"""Language identification with a small convolutional network over bytes.

Texts are cut into windows of fixed length.  Filters of several widths slide
over each window's bytes, each filter keeps its highest response, and a
softmax layer turns the responses into language probabilities.  The network is
trained in numpy on a bounded sample of labelled text and applied to every
window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: About so many labelled documents are sampled per language, and so many windows of each.
SAMPLE_DOCS = 1500
SAMPLE_WINDOWS = 3
EPOCHS = 8
BATCH = 64
UNKNOWN = "und"


def windows(text: bytes, size: int = WINDOW) -> np.ndarray:
    """All of a text as rows of ``size`` bytes, the last filled up with zeros."""
    count = max(1, -(-len(text) // size))
    return np.frombuffer(text.ljust(count * size, b"\0"), np.uint8).reshape(count, size)


@dataclass
class ByteNetwork:
    """One table of filter weights per width and offset: a byte's share in each filter's response."""

    languages: list[str]
    filters: dict[int, np.ndarray] = field(default_factory=dict)
    top: np.ndarray | None = None

    def responses(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest response of each filter in each window, and the place where it was found."""
        best, places = [], []
        for width, weights in self.filters.items():
            span = rows.shape[1] - width + 1
            total = weights[0][rows[:, :span]]
            for k in range(1, width):
                total += weights[k][rows[:, k : k + span]]
            best.append(total.max(axis=1))
            places.append(total)
        return np.concatenate(best, axis=1), places

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        found = [self._softmax(self.responses(rows[i : i + BATCH])[0]) for i in range(0, len(rows), BATCH)]
        return np.concatenate(found)

    def _softmax(self, best: np.ndarray) -> np.ndarray:
        scores = np.maximum(best, 0) @ self.top[:-1] + self.top[-1]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def train(rows: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 7) -> ByteNetwork:
    """Fit the network to windows and the numbers of their languages (Adam on cross-entropy)."""
    chance = np.random.default_rng(seed)
    net = ByteNetwork(languages)
    net.filters = {w: chance.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
    net.top = chance.normal(0, 0.1, (FILTERS * len(WIDTHS) + 1, len(languages))).astype(np.float32)
    parameters = [*net.filters.values(), net.top]
    means, squares = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    step = 0
    for _ in range(EPOCHS):
        order = chance.permutation(len(rows))
        for i in range(0, len(order), BATCH):
            batch, target = rows[order[i : i + BATCH]], labels[order[i : i + BATCH]]
            best, totals = net.responses(batch)
            error = net._softmax(best)
            error[np.arange(len(batch)), target] -= 1
            error /= len(batch)
            active = np.maximum(best, 0)
            slopes = [np.zeros_like(p) for p in parameters]
            slopes[-1][:-1] = active.T @ error
            slopes[-1][-1] = error.sum(axis=0)
            back = (error @ net.top[:-1].T) * (best > 0)
            for n, (width, total) in enumerate(zip(WIDTHS, totals)):
                place = total.argmax(axis=1)  # only the winning place of a filter learns
                part = back[:, n * FILTERS : (n + 1) * FILTERS]
                for k in range(width):
                    seen = np.take_along_axis(batch, place + k, axis=1)
                    np.add.at(slopes[n][k], (seen, np.arange(FILTERS)[None, :]), part)
            step += 1
            for p, slope, mean, square in zip(parameters, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                p -= 0.005 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


def _sample(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Windows spread over the whole texts of a bounded sample, chosen by a hash of the id, of each language."""
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return np.zeros((0, WINDOW), np.uint8), np.zeros(0, int), []
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, SAMPLE_DOCS / n))])
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    chosen = labelled.where(draw < share[F.col("lang")]).select("lang", "data")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, found = [], []
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("data").to_pylist()):
                rows = windows(text)
                for i in np.unique(np.linspace(0, len(rows) - 1, SAMPLE_WINDOWS).astype(int)):
                    langs.append(lang)
                    found.append(rows[i].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(found, pa.binary())], ["lang", "data"])

    table = chosen.mapInArrow(cut, "lang string, data binary").toArrow()
    rows = np.frombuffer(b"".join(table.column("data").to_pylist()), np.uint8).reshape(-1, WINDOW).copy()
    for i, row in enumerate(rows[::3]):  # some short texts
        row[16 + i * 37 % 200 :] = 0
    number = {lang: i for i, lang in enumerate(languages)}
    return rows, np.array([number[x] for x in table.column("lang").to_pylist()]), languages


def identify_languages(
    docs: DataFrame,
    held_out: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """``id_column``, ``held_out``, ``lang_pred`` and ``score`` for every row of ``docs``.

    ``held_out`` is a condition on the id; rows that meet it are never learned
    from.  The network learns from a sample of about ``SAMPLE_DOCS`` documents
    per language and reads only the text's bytes.  A text's probabilities are
    the mean over its windows, weighted by their length; ``score`` is that of
    the predicted language.  NULL texts and texts without a letter, and all
    texts where no row names a language, are ``und`` with score 0.  An empty
    table gives an empty result.  Other columns are not read.
    """
    text = F.col(text_column)
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col(lang_column).cast("string").alias("lang"),
        F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered"),
        text.cast("binary").alias("data"),
    )
    labelled = rows.where(~F.col("held_out") & F.col("lang").isNotNull() & F.col("lettered")).select("id", "lang", "data")
    net = docs.sparkSession.sparkContext.broadcast(train(*_sample(labelled)))

    def predict(texts: list[bytes]) -> tuple[list[str], list[float]]:
        cut = [windows(x) for x in texts]
        ends = np.cumsum([len(x) for x in cut])
        weights = np.full(ends[-1], WINDOW, np.float64)
        weights[ends - 1] = [len(x) - (len(c) - 1) * WINDOW for x, c in zip(texts, cut)]
        found = net.value.probabilities(np.concatenate(cut)) * weights[:, None]
        means = np.add.reduceat(found, np.concatenate([[0], ends[:-1]])) / [[len(x)] for x in texts]
        best = means.argmax(axis=1)
        return [net.value.languages[i] for i in best], means.max(axis=1).clip(0, 1).tolist()

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = np.flatnonzero(batch.column("lettered").to_numpy(zero_copy_only=False))
            langs, scores = [UNKNOWN] * len(batch), [0.0] * len(batch)
            texts = batch.column("data")
            if net.value.languages:
                for i in range(0, len(known), 64):
                    part = known[i : i + 64].tolist()
                    for place, lang, score in zip(part, *predict([texts[j].as_py() for j in part])):
                        langs[place], scores[place] = lang, score
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("held_out"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                ["id", "held_out", "lang_pred", "score"],
            )

    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"id {id_type}, held_out boolean, lang_pred string, score double"
    return rows.drop("lang").mapInArrow(label, schema).withColumnRenamed("id", id_column)
