"""List and JSON-array helpers for the provenance lists of stored persons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_list(values: Column, ignore_nulls: bool = False) -> Column:
    """Distinct elements in ascending order.  One NULL is kept last when the
    list held any, unless ``ignore_nulls``.  An empty result, or a NULL
    list, gives NULL."""
    distinct = F.array_sort(F.array_distinct(values))
    if ignore_nulls:
        distinct = F.array_compact(distinct)
    return F.when(F.size(distinct) > 0, distinct)


def _json_array(json_text: Column) -> Column:
    # FAILFAST makes a value that is not an array fail the job instead of
    # silently turning into NULL.
    return F.from_json(json_text, "array<string>", {"mode": "FAILFAST"})


def unpack_json_texts(json_text: Column) -> Column:
    """A JSON array as a list of texts, in JSON order, repeats kept.

    Strings are unquoted, numbers and booleans keep their JSON text, JSON
    null is a NULL element.  An empty array or NULL gives NULL."""
    values = _json_array(json_text)
    return F.when(F.size(values) > 0, values)


def unpack_json_ints(json_text: Column) -> Column:
    """A JSON array as a list of integers; numeric strings convert, JSON null
    is a NULL element, an element that is not an integer fails the job.  An
    empty array or NULL gives NULL."""
    values = unpack_json_texts(json_text)
    # Under ANSI mode a strict cast raises on a non-integer element.
    return F.transform(values, lambda v: v.cast("bigint"))


def json_member(json_text: Column, key: str) -> Column:
    """JSON text of one top-level member of an object (NULL when absent)."""
    return F.get_json_object(json_text, f"$.{key}")
