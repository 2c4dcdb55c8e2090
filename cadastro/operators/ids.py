"""Consecutive ids for DataFrames of any size.

A global ``row_number()`` without a partition moves every row into one
task.  Instead, rows are range-partitioned on the order, sorted inside each
partition and written to the checkpoint folder, so that the position of each
row is fixed even if a task is retried.  Only one count per partition travels
to the driver; the running offsets are a table with one row per partition,
joined back by broadcast (its size is bounded by the partition count, not by
the data).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastro.session import checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _order_columns(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def with_consecutive_ids(
    df: DataFrame,
    order_by: Sequence[str | Column] | None,
    id_col: str = "id",
    start: int | Column = 1,
) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start, start + 1, ...`` in the
    given order (ties broken arbitrarily but consistently).

    With ``order_by=None`` any row may take any id: the rows are stored as
    they are, with no range shuffle or sort."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    if order_by is None:
        placed = df.checkpoint(eager=True)
    else:
        order = _order_columns(order_by)
        placed = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = placed.withColumn("_row_key", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_row_key", _ROW_BITS))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_offset")
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        id_col,
        (
            F.col("_offset")
            + (F.col("_row_key") - F.shiftleft(F.col("_part"), _ROW_BITS))
            + start_col
        ).cast("bigint"),
    )
    return numbered.drop("_row_key", "_part", "_offset")


def next_id(existing: DataFrame, id_col: str = "id") -> Column:
    """``max(id) + 1`` of a table, or 1 when it is empty, as a literal
    (one small aggregate action)."""
    top = existing.agg(F.max(id_col).alias("m")).first()["m"]
    return F.lit((top or 0) + 1)
