"""Clusters of persons linked by shared CPFs (connected components).

Persons and CPFs form a graph: persons are numbered in (name, birthdate)
order, so the smallest number in a cluster is its smallest member, and a CPF
is the negative of its digits.  The number of rounds grows with the logarithm
of the longest chain of persons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastro.operators.components import connected_components
from cadastro.operators.ids import with_consecutive_ids
from cadastro.session import checkpoint_dir


def cpf_linked_clusters(persons: DataFrame) -> DataFrame:
    """Per person: the smallest (name, birthdate) member of its cluster and
    the cluster size.  A person sharing no CPF is a cluster of one."""
    checkpoint_dir(persons.sparkSession)
    people = with_consecutive_ids(persons.select("name", "birthdate", "vatid_cpfs"), ["name", "birthdate"], "p")
    people = people.checkpoint(eager=True)
    links = people.select(F.col("p").alias("a"), F.explode("vatid_cpfs").alias("cpf"))
    groups = connected_components(links.select("a", (-1 - F.col("cpf").cast("bigint")).alias("b")))
    members = people.select("p").join(groups.withColumnRenamed("node", "p"), "p", "left")
    members = members.withColumn("component", F.coalesce("component", "p"))
    firsts = members.groupBy("component").agg(F.min("p").alias("label"), F.count(F.lit(1)).alias("cluster_size"))
    labels = members.join(firsts, "component").select("p", "label", "cluster_size")
    smallest = people.select(
        F.col("p").alias("label"), F.col("name").alias("cluster_name"), F.col("birthdate").alias("cluster_birthdate")
    )
    return (
        labels.join(people.select("p", "name", "birthdate"), "p")
        .join(smallest, "label")
        .select(
            "name",
            "birthdate",
            "cluster_name",
            "cluster_birthdate",
            F.col("cluster_size").cast("bigint").alias("cluster_size"),
        )
    )
