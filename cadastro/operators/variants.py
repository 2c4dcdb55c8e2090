"""Individuals known under several spellings of their name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastro.operators.components import connected_components
from cadastro.operators.ids import with_consecutive_ids

_PLACEHOLDER_CPF = r"^(\d)\1{10}$"
_CPFS = 10**11


def merge_person_variants(persons: DataFrame) -> DataFrame:
    """One row per individual: resolved persons born on the same day that
    share a CPF, directly or through others, are the same one.

    CPFs of eleven equal digits link nobody.  The individual keeps the
    non-empty name with the highest source id (the first of equals), and
    lists the others in ``other_names``.
    """
    people = with_consecutive_ids(persons, None, "p").checkpoint(eager=True)
    claims = people.select("p", "birthdate", F.explode("vatid_cpfs").alias("cpf")).where(~F.col("cpf").rlike(_PLACEHOLDER_CPF))
    # A birth date with a CPF is a node of its own, numbered below zero.
    day = F.datediff("birthdate", F.lit("0001-01-01").cast("date")).cast("bigint")
    links = claims.select(F.col("p").alias("a"), (-1 - (day * _CPFS + F.col("cpf").cast("bigint"))).alias("b"))
    groups = connected_components(links).withColumnRenamed("node", "p")
    members = people.join(groups, "p", "left").withColumn("component", F.coalesce("component", "p"))
    preferred = F.min(F.struct(F.col("name") == "", -F.col("source_id"), F.col("name").alias("name")))

    def all_of(column: str):
        return F.array_sort(F.array_distinct(F.flatten(F.collect_set(column))))

    merged = members.groupBy("component", "birthdate").agg(
        preferred["name"].alias("name"),
        F.max("source_id").alias("source_id"),
        all_of("source_ids").alias("source_ids"),
        all_of("vatid_cpfs").alias("vatid_cpfs"),
        F.array_sort(F.collect_set("name")).alias("_names"),
    )
    others = F.array_except("_names", F.array("name")).alias("other_names")
    return merged.select("name", "birthdate", "source_id", "source_ids", "vatid_cpfs", others)
