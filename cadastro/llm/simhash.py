"""Near-duplicates by SimHash: fingerprints that differ in few bits.

Distinct fingerprints are dealt into tiles by their population count (number
of one bits).  Two fingerprints within a radius have population counts within
that radius too, so only tiles of near counts are brought together, and every
such pair of tiles is compared exactly with exclusive-or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastro.llm.rows import free_name, row_key
from cadastro.operators.components import connected_components
from cadastro.session import checkpoint_dir

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
#: Most fingerprints expected in a tile; population counts with more are dealt over several tiles.
TILE_ROWS = 1 << 18
#: Most fingerprints on each side of one numpy comparison.
BLOCK = 512
#: Fingerprints that are looked up together, where fewer have equal counts.
STRETCH = 32
_QUARTERS = [np.uint64(0xFFFF << shift) for shift in (0, 16, 32, 48)]


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, A-Z lower-cased; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, id_column: str, text_column: str, size: int = SHINGLE_WORDS) -> DataFrame:
    """``id``, ``key`` (of the row) and ``print``, the fingerprint as a signed number, per row of ``docs``."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x or b"", size) for x in batch.column("data").to_pylist()]
            signed = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("key"), signed], ["id", "key", "print"])

    rows = docs.select(
        F.col(id_column).alias("id"),
        row_key(id_column, text_column).alias("key"),
        F.col(text_column).cast("binary").alias("data"),
    )
    return rows.mapInArrow(prints, f"id {docs.schema[id_column].dataType.simpleString()}, key string, print long")


def _quarter_counts(x: np.ndarray) -> np.ndarray:
    return np.stack([np.bitwise_count(x & q) for q in _QUARTERS]).astype(np.int16)


def _near_places(a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Start and end of each stretch of ``a``, with the places in ``b`` that can hold fingerprints within the radius.

    The population counts of the four quarters differ by no more than the
    fingerprints do.  Both sides are in the order of these counts, and runs of
    equal counts that lie further apart in sum are skipped.
    """

    def runs(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = _quarter_counts(x)
        starts = np.flatnonzero(np.diff(counts, prepend=-1).any(axis=0))
        return starts, counts[:, starts]

    (starts, counts), (starts_b, counts_b) = runs(a), runs(b)
    lengths = np.diff(starts_b, append=len(b))
    # Short runs are looked up together.
    first = np.unique(starts // STRETCH, return_index=True)[1]
    low, high = np.minimum.reduceat(counts, first, axis=1), np.maximum.reduceat(counts, first, axis=1)
    for i, (start, end) in enumerate(zip(starts[first], np.append(starts[first[1:]], len(a)))):
        gap = np.maximum(counts_b - high[:, i : i + 1], low[:, i : i + 1] - counts_b).clip(0).sum(axis=0)
        places = np.flatnonzero(np.repeat(gap <= radius, lengths))
        for at in range(start, end, BLOCK):
            yield at, min(at + BLOCK, end), places


def _join_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of each linked pair; ``root`` points every member to its group's smallest."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while not np.array_equal(up := root[root], root):
            root = up
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def near_links(a: np.ndarray, b: np.ndarray | None, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of two tiles (or of one) within the radius.

    Every pair that can be within the radius is compared.  Links that close a
    circle are left out, so there are fewer links than fingerprints even where
    all are alike.
    """

    def in_order(x: np.ndarray) -> np.ndarray:
        return x[np.lexsort(_quarter_counts(x))]

    a = in_order(a)
    alone = b is None
    b = a if alone else in_order(b)
    both = a if alone else np.concatenate([a, b])
    shift = 0 if alone else len(a)
    root = np.arange(len(both))
    left, right, held = [], [], 0
    for start, end, places in _near_places(a, b, radius):
        if alone:
            # Earlier places have met this stretch.  A fingerprint also meets itself here, which links nothing.
            places = places[np.searchsorted(places, start) :]
        for i in range(0, len(places), BLOCK):
            others = places[i : i + BLOCK]
            close = np.bitwise_count(a[start:end, None] ^ b[others]) <= radius
            if close.any():
                m, n = np.nonzero(close)
                left.append(m + start)
                right.append(others[n] + shift)
                held += len(m)
                if held > 1 << 20:
                    root = _join_groups(root, np.concatenate(left), np.concatenate(right))
                    left, right, held = [], [], 0
    if held:
        root = _join_groups(root, np.concatenate(left), np.concatenate(right))
    linked = np.flatnonzero(root != np.arange(len(root)))
    return both[linked], both[root[linked]]


def link_fingerprints(prints: DataFrame, radius: int = RADIUS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (column ``print``) within ``radius`` bits."""
    ones = F.bit_count("print")
    largest = prints.groupBy(ones.alias("ones")).count().agg(F.max("count")).first()[0] or 0
    parts = -(-largest // tile_rows) or 1
    tile = ones * parts + F.pmod(F.xxhash64("print"), F.lit(parts))
    near = F.sequence(F.greatest(ones - radius, F.lit(0)) * parts, (F.least(ones + radius, F.lit(64)) + 1) * parts - 1)
    dealt = (
        prints.select("print", tile.cast("long").alias("tile"), F.explode(near.cast("array<long>")).alias("other"))
        .withColumn("low", F.least("tile", "other"))
        .withColumn("high", F.greatest("tile", "other"))
    )

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        values = rows.column("print").to_numpy().view(np.uint64)
        first, second = key[0].as_py(), key[1].as_py()
        low = rows.column("tile").to_numpy() == first
        if first == second:
            a, b = near_links(values, None, radius)
        elif low.all() or not low.any():
            a = b = values[:0]
        else:
            a, b = near_links(values[low], values[~low], radius)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return dealt.select("low", "high", "tile", "print").groupBy("low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    size: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``row_key``, ``fingerprint``, ``component_id`` and ``component``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id reachable over links, the row's own
    included.  NULL and wordless texts have fingerprint zero and are linked
    like any other.  Rows without an id are linked too; a component in which
    no row has an id has a NULL ``component_id``.  ``component`` tells all
    components apart, those without ids too, and is never NULL.  Repeated rows fall into one
    component; an empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    rows = add_fingerprints(docs, id_column, text_column, size).checkpoint(eager=True)
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")).alias("first")
    distinct = rows.groupBy("print").agg(first).checkpoint(eager=True)
    groups = connected_components(link_fingerprints(distinct.select("print"), radius))
    merged = distinct.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print")
    )
    smallest = merged.groupBy("component").agg(F.min("first").alias("first"))
    members = merged.select("print", "component").join(smallest, "component")
    return rows.join(members, "print").select(
        F.col("id").alias(id_column),
        F.col("key").alias("row_key"),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("first")["id"].alias("component_id"),
        "component",
        (F.col("key") == F.col("first")["key"]).alias("is_first"),
    )


def keep_one_of_each(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each component the row with the smallest id stays.

    Columns stay as they were; of exactly repeated rows one stays.
    """
    first = near_duplicates(docs, size=size, radius=radius).where("is_first").select(F.col("row_key").alias("_first"))
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, row_key("doc_id", "text"))
    return keyed.join(first.withColumnRenamed("_first", key), key, "left_semi").dropDuplicates([key]).drop(key)
