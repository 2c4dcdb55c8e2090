"""Mixing sources to target weights that change over the course of training.

Each source has a total of words to contribute and a schedule that says how
its weight changes from the start of training to the end.  The schedule's
integral is the source's cumulative demand for words.  Inverting it turns a
document's place in its source into the moment of training at which it is
due, and sorting by that moment gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastro.llm.rows import free_name, row_key, word_count
from cadastro.operators.ids import with_consecutive_ids

#: Weights of the sources in code point order, repeating.
WEIGHTS = (3, 1, 2)
#: How the weights change: from 1 - tilt times their mean at the start to 1 + tilt times at the end.
TILTS = (-0.5, 0.5, 0.0)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
#: Parts of a source whose sizes are summed first, so that no task walks through a whole source.
PARTS = 4096


def source_targets(sizes: DataFrame, share: float = TOTAL_SHARE, repeats: int = MOST_REPEATS) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with ``target`` and ``tilt``.

    The sources share ``share`` times all words by weight.  None gets more
    than ``repeats`` times its own; what it leaves goes to the others by
    weight.  Sources are taken by how soon they reach that limit: as long as
    the next one would exceed it, it gets the limit and leaves the division.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    number = F.row_number().over(in_order) - 1

    def pick(values: tuple) -> Column:
        return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (F.col("number") % len(values) + 1).cast("int"))

    limit = (F.col("source_size") * repeats).cast("double")
    rows = sizes.withColumn("number", number).select(
        "source", "source_size", limit.alias("limit"), pick(WEIGHTS).alias("weight"), pick(TILTS).alias("tilt"), "number"
    )
    soonest = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    before, after = soonest.rowsBetween(Window.unboundedPreceding, -1), soonest.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(after))
    shared_level = F.min(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.struct(F.col("limit") / F.col("weight"), "number", "level")))
    level = shared_level.over(everything)["level"]
    target = F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit")))
    return rows.select("source", "source_size", target.alias("target"), "tilt")


def due_at(words: Column, target: Column, tilt: Column) -> Column:
    """Moment of training, from 0 to 1, by which a source's demand reaches ``words`` of its ``target``.

    A weight that changes in a straight line has the integral
    ``(1 - tilt) * t + tilt * t**2``; this is its inverse.
    """
    part = F.coalesce(F.try_divide(words, target), F.lit(0.0))
    return 2 * part / ((1 - tilt) + F.sqrt(F.greatest((1 - tilt) * (1 - tilt) + 4 * tilt * part, F.lit(0.0))))


def schedule(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """One row per row of ``docs``: its size in words, its source's size and target, and when it is used.

    ``due`` lists a moment of training for each time the document is used.  A
    source's documents follow one another in hash order, pass after pass, and
    a document is used if its middle lies within the target, so a source's
    words miss the target by half a document at most.  NULL and empty texts
    have size 0.  A NULL source is a source of its own.  Repeated rows count
    each.  An empty table gives an empty result.  Other columns are not read.
    """
    key = row_key(id_column, text_column, source_column)
    rows = docs.select(
        F.col(id_column).alias("id"),
        key.alias("key"),
        F.pmod(F.xxhash64(key), F.lit(PARTS)).alias("part"),
        F.col(source_column).cast("string").alias("source"),
        word_count(F.col(text_column)).alias("size"),
    )
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("part_start", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")))
    parts = parts.alias("p").join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")))
    parts = parts.select(F.col("p.source").alias("of"), F.col("part").alias("in_part"), "part_start", "source_size", "target", "tilt")
    within = Window.partitionBy("source", "part").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in_part"))
    )
    middle = F.col("part_start") + F.col("start") + F.col("size") / 2
    passes = F.transform(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)), lambda n: middle + n * F.col("source_size"))
    used = F.filter(passes, lambda at: at <= F.col("target"))
    return placed.select(
        F.col("id").alias(id_column),
        F.col("key").alias("row_key"),
        "size",
        "source_size",
        "target",
        (F.size(used) * F.col("size")).cast("long").alias("taken"),
        F.transform(used, lambda at: due_at(at, F.col("target"), F.col("tilt"))).alias("due"),
    )


def with_places(scheduled: DataFrame) -> DataFrame:
    """A :func:`schedule` with ``places``: the position, from 1, of each use of a document in the training order."""
    row, place = free_name(scheduled, "row"), free_name(scheduled, "place")
    rows = with_consecutive_ids(scheduled, None, row)
    uses = rows.select(row, "row_key", F.explode("due").alias("moment"))
    ordered = with_consecutive_ids(uses, ["moment", "row_key", row], place)
    places = ordered.groupBy(row).agg(F.sort_array(F.collect_list(place)).alias("places"))
    unused = F.array().cast("array<bigint>")
    return rows.join(places, row, "left").withColumn("places", F.coalesce("places", unused)).drop(row)


def in_training_order(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as the mix uses them: some left out, some repeated, in order of the moment they are due."""
    key, due = free_name(docs, "row_key"), free_name(docs, "due")
    moment = free_name(docs, "moment")
    used = schedule(docs).select(F.col("row_key").alias(key), F.explode("due").alias(due))
    used = used.groupBy(key).agg(F.collect_list(due).alias(due))
    rows = docs.withColumn(key, row_key("doc_id", "text", "source")).join(used, key).dropDuplicates([key])
    rows = rows.select("*", F.explode(due).alias(moment))
    return (
        rows.repartitionByRange(moment, key)
        .sortWithinPartitions(moment, key)
        .select(*[f"`{c}`" for c in docs.columns])
    )
