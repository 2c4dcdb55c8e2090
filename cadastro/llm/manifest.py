"""A dataset manifest that proves single rows: hash trees in append logs.

Every row becomes a leaf.  The leaves of one source, in order of their ids,
form a tree; the roots of all sources form another, whose root stands for the
whole dataset.  A row and the digests beside its path to the root prove that
the row belongs to the dataset unchanged.

Builders work on aligned blocks of leaves.  Each appends its nodes to a log in
the order in which they are completed, children before parents.  Where a node
lies in that log follows from its level and number alone, so a proof is read
from the log without storing any links.  The roots of the blocks are the leaves
of the next tier.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastro.operators.ids import with_consecutive_ids
from cadastro.operators.joins import broadcast_if_small
from cadastro.session import checkpoint_dir

ARITY = 3
#: Levels of the tree that one builder completes, and so the leaves of a block.
BLOCK_LEVELS = 7
#: Columns of a document that its leaf covers.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_DIGEST = 64


def leaf_digest(*values: str | Column) -> Column:
    """Digest of a row: SHA-256 over each value's length in bytes and text, ``-`` for NULL."""
    parts = []
    for value in values:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def height_of(leaves: int) -> int:
    """Levels above the leaves until a single node is left."""
    height = 0
    while leaves > 1:
        leaves, height = -(-leaves // ARITY), height + 1
    return height


def append_log(leaves: Sequence[str], height: int) -> list[str]:
    """The nodes of a tree in the order of their completion."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(height + 1)]

    def complete(level: int, digest: str) -> None:
        log.append(digest)
        waiting[level].append(digest)

    def close(level: int) -> None:
        joined = "".join(waiting[level])
        waiting[level].clear()
        complete(level + 1, hashlib.sha256(joined.encode()).hexdigest())

    for leaf in leaves:
        complete(0, leaf)
        for level in range(height):
            if len(waiting[level]) < ARITY:
                break
            close(level)
    for level in range(height):
        if waiting[level]:
            close(level)
    return log


def log_position(level: int, number: int, leaves: int) -> int:
    """Where the log holds a level's ``number``-th node: after the whole
    subtrees left of its last leaf, that leaf, and its own levels."""
    before = min((number + 1) * ARITY**level, leaves) - 1
    position = level
    while before:
        position, before = position + before, before // ARITY
    return position


def proof_steps(place: int, log: Sequence[str], leaves: int, height: int) -> tuple[str, list[int]]:
    """Digests beside a leaf's path, joined from the leaf up, and per level
    ``ARITY`` times the number of those before the path's node plus the number after it."""
    beside, turns = [], []
    for level in range(height):
        number, count = place // ARITY**level, -(-leaves // ARITY**level)
        first = number - number % ARITY
        others = [i for i in range(first, min(first + ARITY, count)) if i != number]
        beside += [log[log_position(level, i, leaves)] for i in others]
        turns.append(ARITY * (number - first) + len(others) - (number - first))
    return "".join(beside), turns


def folded(leaf: str | Column, siblings: str = "siblings", turns: str = "turns") -> Column:
    """The root that a leaf digest and its proof lead to."""
    start = F.struct((F.col(leaf) if isinstance(leaf, str) else leaf).alias("digest"), F.lit(1).alias("at"))

    def climb(state: Column, turn: Column) -> Column:
        before = F.floor(turn / ARITY).cast("int") * _DIGEST
        after = (turn % ARITY) * _DIGEST
        at = state["at"]
        run = F.concat(F.substr(F.col(siblings), at, before), state["digest"], F.substr(F.col(siblings), at + before, after))
        return F.struct(F.sha2(run, 256).alias("digest"), (at + before + after).alias("at"))

    return F.aggregate(turns, start, climb)["digest"]


_NODE = "tree long, leaves long, place long, digest string"
_PROOF = "siblings string, turns array<int>, root string"


def _block(levels: int) -> Column:
    return F.floor(F.col("place") / ARITY**levels).cast("long")


def _builder_shape(leaves: int, block: int, levels: int) -> tuple[int, int]:
    """Leaves and height of one block of a tree with so many leaves."""
    size = ARITY**levels
    return min(size, leaves - block * size), height_of(leaves) if leaves <= size else levels


def _build(nodes: DataFrame, levels: int) -> DataFrame:
    """One row per block: its log, and its root as a node of the next tier."""

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        leaves, block = table.column("leaves")[0].as_py(), table.column("block")[0].as_py()
        log = append_log(table.column("digest").to_pylist(), _builder_shape(leaves, block, levels)[1])
        row = {"tree": table.column("tree")[0].as_py(), "leaves": leaves, "place": block, "digest": log[-1], "log": "".join(log)}
        return pa.Table.from_pylist([row], pa.schema([(n, pa.int64()) for n in ("tree", "leaves", "place")] + [("digest", pa.string()), ("log", pa.string())]))

    rows = nodes.select("tree", "leaves", "place", "digest", _block(levels).alias("block"))
    return rows.groupBy("tree", "block").applyInArrow(build, f"{_NODE}, log string")


def _grow(nodes: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """Build trees tier by tier; the logs of all tiers, and each tree's root as ``tree, digest``."""
    tiers: list[DataFrame] = []
    tops: list[DataFrame] = []
    size = F.lit(ARITY**levels)
    while True:
        tiers.append(_build(nodes, levels).checkpoint(eager=True))
        tops.append(tiers[-1].where(F.col("leaves") <= size).select("tree", "digest"))
        nodes = tiers[-1].where(F.col("leaves") > size).select(
            "tree", F.ceil(F.col("leaves") / size).cast("long").alias("leaves"), "place", "digest"
        )
        if nodes.isEmpty():
            break
    roots = tops[0]
    for top in tops[1:]:
        roots = roots.union(top)
    return tiers, roots


def _prove(nodes: DataFrame, tiers: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with their proofs; ``above`` has the proof of each tree's root."""
    size = ARITY**levels
    upper = None
    for tier in range(len(tiers) - 1, -1, -1):
        logs = tiers[tier].withColumnRenamed("place", "block")
        whole = logs.where(F.col("leaves") <= size).join(above, "tree")
        if upper is not None:
            inner = logs.where(F.col("leaves") > size).join(upper.select("tree", F.col("place").alias("block"), "siblings", "turns", "root"), ["tree", "block"])
            whole = whole.unionByName(inner)
        below = nodes if tier == 0 else tiers[tier - 1].where(F.col("leaves") > size).select("tree", "place")
        upper = _extract(below, whole, levels)
    return upper


def _extract(nodes: DataFrame, logs: DataFrame, levels: int) -> DataFrame:
    """Read the proof of every node from the log of its block, followed by the block's own."""
    carried = [c for c in nodes.columns if c != "leaves"]

    def extract(rows: pa.Table, logs: pa.Table) -> pa.Table:
        siblings, turns, root = [], [], None
        for held in logs.to_pylist() if len(rows) else []:  # there is one log
            log = [held["log"][i : i + _DIGEST] for i in range(0, len(held["log"]), _DIGEST)]
            leaves, height = _builder_shape(held["leaves"], held["block"], levels)
            first, root = held["block"] * ARITY**levels, held["root"]
            for place in rows.column("place").to_pylist():
                beside, steps = proof_steps(place - first, log, leaves, height)
                siblings.append(beside + held["siblings"])
                turns.append(steps + held["turns"])
        proofs = [pa.array(siblings, pa.string()), pa.array(turns, pa.list_(pa.int32())), pa.array([root] * len(rows), pa.string())]
        return pa.table([*[rows.column(c) for c in carried], *proofs], [*carried, "siblings", "turns", "root"])

    logs = logs.select("tree", "block", "leaves", "log", "siblings", "turns", "root")
    keyed = nodes.select(*carried, _block(levels).alias("block"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema if f.name in carried)
    return keyed.groupBy("tree", "block").cogroup(logs.groupBy("tree", "block")).applyInArrow(extract, f"{schema}, {_PROOF}")


def prove_rows(
    docs: DataFrame,
    columns: Sequence[str] = LEAF_COLUMNS,
    tree_column: str = "source",
    id_column: str = "doc_id",
    kept: Sequence[str] = (),
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """A proof for every row of ``docs``: ``id_column``, the columns ``kept``,
    ``leaf``, ``subroot``, ``root``, ``siblings`` and ``turns``.

    ``root`` stands for the whole table, ``subroot`` for the rows that share
    ``tree_column``.  ``folded`` computes a root from a leaf, ``siblings`` and
    ``turns``.  NULL sources form a tree of their own, the first one; NULL ids
    come first in their tree; rows with equal ids are ordered by their leaf.
    A single leaf is its tree's root.  An empty table gives an empty result.
    Names in ``kept`` must differ from those of the result.  ``block_levels``
    sets how many leaves one builder takes, not the result.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(
        F.col(tree_column).cast("string").alias("source"),
        F.col(id_column).alias("id"),
        leaf_digest(*columns).alias("digest"),
        *[F.col(c).alias(f"kept_{i}") for i, c in enumerate(kept)],
    )
    order = [F.asc_nulls_first("source"), F.asc_nulls_first("id"), F.asc("digest")]
    placed = with_consecutive_ids(rows, order, "number", start=0)
    # A tree is named by the number of its first row, which also orders the trees.
    trees = placed.groupBy("source").agg(F.min("number").alias("tree"), F.count(F.lit(1)).alias("leaves")).checkpoint(eager=True)
    named = broadcast_if_small(trees.withColumnRenamed("source", "named"))
    nodes = placed.join(named, F.col("source").eqNullSafe(F.col("named"))).select(
        "tree", "leaves", (F.col("number") - F.col("tree")).alias("place"), "digest", "id", *[f"kept_{i}" for i in range(len(kept))]
    )
    tiers, subroots = _grow(nodes, block_levels)

    sources = with_consecutive_ids(subroots, ["tree"], "place", start=0)
    count = trees.count()
    tops = sources.select(
        F.lit(0).cast("long").alias("tree"), F.lit(count).cast("long").alias("leaves"), "place", "digest", F.col("tree").alias("source_tree")
    )
    top_tiers, roots = _grow(tops, block_levels)
    none = F.array().cast("array<int>")
    above = roots.select("tree", F.lit("").alias("siblings"), none.alias("turns"), F.col("digest").alias("root"))
    proved = _prove(tops, top_tiers, above, block_levels).select(
        F.col("source_tree").alias("tree"), F.col("digest").alias("subroot"), "siblings", "turns", "root"
    )
    proved = proved.checkpoint(eager=True)
    found = _prove(nodes, tiers, proved.drop("subroot"), block_levels).join(broadcast_if_small(proved.select("tree", "subroot")), "tree")
    return found.select(
        F.col("id").alias(id_column),
        *[F.col(f"kept_{i}").alias(name) for i, name in enumerate(kept)],
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        "siblings",
        "turns",
    )
