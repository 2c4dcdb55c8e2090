"""Approximate nearest neighbours with a permutation index.

A few vectors serve as pivots.  Every vector is represented by its nearest
pivots in order and posted under each of them with its place in that order.
Vectors that see the pivots in a similar order are near each other: a query
ranks the others by the footrule distance between the two orders, computed from
the postings of its own pivots, and reranks the best share by the exact
inner product.

The order of pivots tells angles, not lengths.  So each indexed vector gets one
more coordinate that brings all to the same length, while queries get 0 there:
the nearest by angle are then those with the largest inner product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 128
#: Nearest pivots kept per vector.
LISTED = 64
#: Share of the vectors that is reranked by default, and the least number of them.
RERANKED = 0.3
LEAST_RERANKED = 256
#: Vectors and queries that meet in one task.
BLOCK_ROWS = 8192
BLOCK_QUERIES = 2048


def usable(vector: Column) -> Column:
    """Whether a vector is present, finite throughout and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def of_equal_length(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more coordinate, so that the square of each length is ``longest``."""
    missing = np.maximum(longest - (vectors**2).sum(axis=1), 0)
    return np.column_stack([vectors, np.sqrt(missing)])


def pivot_orders(vectors: np.ndarray, pivots: np.ndarray, listed: int) -> np.ndarray:
    """Numbers of each vector's nearest pivots, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :listed]


def postings(orders: np.ndarray, pivots: int) -> np.ndarray:
    """One row per pivot: how far before the end of its list each vector has it, 0 where it is not listed."""
    listed = orders.shape[1]
    places = np.zeros((len(orders), pivots), np.int16)
    np.put_along_axis(places, orders, np.arange(listed, 0, -1, dtype=np.int16)[None, :], axis=1)
    return np.ascontiguousarray(places.T)


def rank_by_footrule(order: np.ndarray, posted: np.ndarray) -> np.ndarray:
    """A closeness that falls as the footrule distance to the query's order grows.

    With missing pivots placed at the end, the distance is a constant less
    twice the sum, over shared pivots, of the smaller of both places.
    """
    close = np.zeros(posted.shape[1], np.int16)
    for place, pivot in enumerate(order):
        close += np.minimum(posted[pivot], np.int16(len(order) - place))
    return close


def search_block(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    pivots: np.ndarray,
    longest: float,
    count: int,
    reranked: float = RERANKED,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest of a block's vectors for each query: query ids, vector ids and exact inner products."""
    by_id = np.argsort(ids, kind="stable")
    ids, vectors = ids[by_id], vectors[by_id]
    listed = min(LISTED, len(pivots))
    pivots = of_equal_length(pivots, longest)
    posted = postings(pivot_orders(of_equal_length(vectors, longest), pivots, listed), len(pivots))
    share = min(len(ids), max(LEAST_RERANKED, count + 1, int(np.ceil(reranked * len(ids)))))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for query_id, query, order in zip(query_ids, queries, pivot_orders(queries, pivots[:, :-1], listed)):
        close = rank_by_footrule(order, posted)
        least = np.partition(close, len(ids) - share)[len(ids) - share]
        ahead, level = np.flatnonzero(close > least), np.flatnonzero(close == least)
        rows = np.concatenate([ahead, level[: share - len(ahead)]])
        rows = rows[ids[rows] != query_id]
        scores = (vectors[rows] * query).sum(axis=1)
        best = np.lexsort([ids[rows], -scores])[:count]
        found.append((np.full(len(best), query_id), ids[rows[best]], scores[best]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    count: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    reranked: float = RERANKED,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``count`` nearest found for each query row.

    Nearness is the inner product in double precision; ties go to the smaller
    id.  A query's own id is no candidate.  Vectors that are NULL, zero, not
    finite, or of another length than most take no part, nor do rows without
    an id.  Rows that repeat an id and vector count once.  Every vector is
    indexed; the pivots are ``PIVOTS`` rows chosen by a hash of the vector.
    An empty table gives an empty result.

    ``reranked`` is the share of each block of vectors whose exact inner
    product is computed; with 1.0 the result is exact.
    """
    schema = "query_id long, vec_id long, score double"
    sound = vectors.where(F.col(id_column).isNotNull() & usable(F.col(vector_column)))
    rows = sound.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("v"), is_query.alias("asks")
    )
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    sizes = rows.groupBy(F.size("v").alias("size")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("asking"), F.max(square).alias("longest")
    )
    usual = sizes.orderBy(F.desc("n"), "size").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("v") == usual["size"])
    drawn = rows.select("v").distinct().orderBy(F.xxhash64("v")).limit(PIVOTS).toArrow()
    pivots = vectors.sparkSession.sparkContext.broadcast(_matrix(drawn.column("v")))

    row_blocks, query_blocks = -(-usual["n"] // BLOCK_ROWS), -(-usual["asking"] // BLOCK_QUERIES)
    place = F.xxhash64("id")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1)))

    def dealt(blocks: int) -> Column:
        return F.pmod(place, F.lit(max(blocks, 1))).cast("int")

    indexed = rows.distinct().select("id", "v", dealt(row_blocks).alias("r"), every(query_blocks).alias("q"))
    asking = rows.where("asks").distinct().select("id", "v", dealt(query_blocks).alias("q"), every(row_blocks).alias("r"))

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        if not len(queries) or not len(block):
            found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        else:
            sides = [(t.column("id").to_numpy(), _matrix(t.column("v"))) for t in (queries, block)]
            found = search_block(*sides[0], *sides[1], pivots.value, usual["longest"], count, reranked)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    found = asking.groupBy("r", "q").cogroup(indexed.groupBy("r", "q")).applyInArrow(search, schema)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )
