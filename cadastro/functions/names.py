"""Name clean-up and first-name extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(name: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs, inner spaces,
    case and accents are kept, so they still tell persons apart."""
    return F.regexp_replace(name, r"^ +| +\z", "")


def first_word(name: Column) -> Column:
    """The name up to its first whitespace character that has anything after
    it.  A name without such whitespace stays whole, so a single trailing
    space is kept and a leading space gives ``''``."""
    return F.regexp_replace(name, r"(?s)\s.+\z", "")
