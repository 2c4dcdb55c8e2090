"""Connected components of a graph whose nodes are 64-bit numbers.

Every round, each node moves to the foremost node within two links of it,
where "foremost" follows a fresh hash order per round, and the graph is
contracted to the nodes that were moved to.  The hash order makes a constant
share of the nodes disappear even along a chain, so the number of rounds
grows with the logarithm of the longest chain.  All steps are joins and
aggregations with map-side combining, so a node with very many links is
never gathered in one place.  The contracted links are checkpointed each
round, which keeps lineage short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastro.session import checkpoint_dir


def _ranked(node: Column, turn: int) -> Column:
    """A node with its place in this round's order."""
    return F.struct(F.xxhash64(node, F.lit(turn)).alias("place"), node.alias("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``links`` (columns ``a``, ``b``).

    ``component`` is the smallest node reachable.  Rows with a NULL end and
    links of a node to itself carry no connection; nodes that appear in no
    other row are left out.  No links give no rows.
    """
    checkpoint_dir(links.sparkSession)
    forward = links.select("a", "b").where(F.col("a") != F.col("b"))
    edges = forward.union(forward.select("b", "a")).distinct().checkpoint(eager=True)
    moved = None
    turn = 0
    while not edges.isEmpty():
        near = edges.groupBy("a").agg(F.min(_ranked(F.col("b"), turn)).alias("best"))
        near = near.select("a", F.least("best", _ranked(F.col("a"), turn)).alias("best"))
        reach = edges.join(near.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("best").alias("far"))
        moves = reach.join(near, "a").select("a", F.least("far", "best")["node"].alias("to")).checkpoint(eager=True)
        if moved is None:
            moved = moves.select(F.col("a").alias("node"), "to")
        else:
            moved = (
                moved.withColumnRenamed("to", "a")
                .join(moves, "a", "left")
                .select("node", F.coalesce("to", "a").alias("to"))
                .checkpoint(eager=True)
            )
        edges = (
            edges.join(moves.withColumnRenamed("to", "a_to"), "a")
            .join(moves.select(F.col("a").alias("b"), F.col("to").alias("b_to")), "b")
            .where(F.col("a_to") != F.col("b_to"))
            .select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
            .distinct()
            .checkpoint(eager=True)
        )
        turn += 1
    if moved is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = moved.groupBy("to").agg(F.min("node").alias("component"))
    return moved.join(smallest, "to").select("node", "component")
