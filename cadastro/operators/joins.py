"""Broadcasting only sides whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold.  Catalog rows are well under 200 bytes, so
# this keeps a broadcast table to a few hundred megabytes at most.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows,
    else unchanged, so the join falls back to a shuffle join.  Meant for
    sides that are small by nature (one row per file or per source); the
    count runs on that side only."""
    return F.broadcast(df) if df.count() <= max_rows else df
