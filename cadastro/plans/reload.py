"""A person table kept current when some files are published anew.

Below its folder, every load stores what each person's records in each file
said (``backing``), the resulting ``persons`` and, last of all, the sources it
read (``loaded``).  A source's newest load counts.  A load without its
``loaded`` part broke off and is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.operators.identity import PERSON_KEY, resolve_persons
from cadastro.operators.joins import broadcast_if_small
from cadastro.session import new_version, path_exists
from cadastro.sinks.files import write_parquet

_VALUES = ["source_id", "source_ids", "vatid_cpfs"]


def _loaded(spark: SparkSession, folder: str) -> DataFrame:
    """``source_id, load`` of every finished load."""
    if not path_exists(spark, f"{folder}/loaded"):
        return spark.createDataFrame([], "source_id BIGINT, load INT")
    return spark.read.schema("source_id BIGINT, load INT").parquet(f"{folder}/loaded")


def _backing(spark: SparkSession, folder: str, loaded: DataFrame) -> DataFrame:
    newest = loaded.groupBy("source_id").agg(F.max("load").alias("load"))
    stored = spark.read.schema("name STRING, birthdate DATE, cpf STRING, source_id BIGINT, load INT").parquet(f"{folder}/backing")
    return stored.join(broadcast_if_small(newest), ["source_id", "load"]).drop("load")


def load_sources(valid: DataFrame, sources: DataFrame, folder: str) -> DataFrame:
    """Bring the person table below ``folder`` up to date with the valid
    records of some sources (``source_id``), read anew or for the first time.

    Only persons named in an old or new version of these sources are resolved
    again.  Returns every person of the table before or after:
    ``name, birthdate``, the updated values (NULL when the person is gone) and
    ``change``: ``added``, ``removed``, ``changed`` or ``unchanged``.
    """
    spark = valid.sparkSession
    finished = _loaded(spark, folder)
    last = finished.agg(F.max("load")).first()[0]
    number = new_version(spark, f"{folder}/backing", "load=")
    fresh = write_parquet(valid.select(*PERSON_KEY, "cpf", "source_id").distinct(), f"{folder}/backing/load={number}")
    reloaded = sources.select(F.col("source_id").cast("bigint").alias("source_id")).distinct()
    current = _backing(spark, folder, finished.unionByName(reloaded.withColumn("load", F.lit(number))))
    if last is None:
        before = spark.createDataFrame([], resolve_persons(fresh).schema)
        after = resolve_persons(current)
    else:
        before = spark.read.parquet(f"{folder}/persons/load={last}")
        dropped = _backing(spark, folder, finished).join(broadcast_if_small(reloaded), "source_id", "left_semi")
        touched = dropped.select(*PERSON_KEY).union(fresh.select(*PERSON_KEY)).distinct().checkpoint(eager=True)
        again = resolve_persons(current.join(touched, PERSON_KEY, "left_semi"))
        after = before.join(touched, PERSON_KEY, "left_anti").unionByName(again)
    after = write_parquet(after, f"{folder}/persons/load={number}")
    write_parquet(reloaded, f"{folder}/loaded/load={number}")
    old, new = F.struct(*_VALUES).alias("old"), F.struct(*_VALUES).alias("new")
    both = before.select(*PERSON_KEY, old).join(after.select(*PERSON_KEY, new), PERSON_KEY, "full_outer")
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old") != F.col("new"), "changed")
        .otherwise("unchanged")
    )
    return both.select(*PERSON_KEY, *[F.col(f"new.{v}").alias(v) for v in _VALUES], change.alias("change"))
