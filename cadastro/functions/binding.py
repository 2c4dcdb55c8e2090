"""Evaluate expensive columns exactly once per row.

Catalyst inlines a projected expression into every filter pushed below the
projection, so a filter on a cleaned column would parse and clean each
record a second time (once per reference).  Producing the columns through a
generator (``inline`` of a one-element array) gives the optimizer an
operator it does not push filters through: the columns are computed once
and later filters run on their values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_bound_columns(df: DataFrame, columns: dict[str, Column], keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``columns`` added (or replaced), each evaluated once per row."""
    keep = [c for c in (df.columns if keep is None else keep) if c not in columns]
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return df.select(*keep, F.inline(packed))
