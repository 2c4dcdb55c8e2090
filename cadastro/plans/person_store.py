"""A stored person table that grows by small merges.

Rows lie in buckets by a hash of name and birth date.  A merge reads only the
buckets in which its persons fall and writes only those that get new rows; the
others stay as they are and are taken over into the next version.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.operators import identity
from cadastro.session import new_version
from cadastro.sinks import versions

#: Persons that a bucket holds on average when the table is first stored.
BUCKET_ROWS = 500_000
LEAST_BUCKETS = 16
SCHEMA = "id BIGINT, source_id BIGINT, name STRING, vatid_cpf STRING, birthdate DATE, info STRING"


def _bucket(count: int) -> Column:
    return F.pmod(F.xxhash64(*identity.PERSON_KEY), F.lit(count)).cast("int")


def _write(spark: SparkSession, folder: str, rows: DataFrame, buckets: int) -> str:
    """Store rows by bucket in a folder of their own."""
    part = f"{folder}/part-{new_version(spark, folder, 'part-'):06d}"
    dealt = rows.withColumn("bucket", _bucket(buckets)).repartition(buckets, "bucket")
    dealt.write.mode("errorifexists").partitionBy("bucket").parquet(part)
    return part


def read_buckets(spark: SparkSession, stored: dict, wanted: Iterable[int] | None = None) -> DataFrame:
    """The persons of a stored version, or those of some buckets only."""
    chosen = None if wanted is None else {str(b) for b in wanted}
    parts: dict[str, list[str]] = {}
    for bucket, part in stored["parts"].items():
        if chosen is None or bucket in chosen:
            parts.setdefault(part, []).append(f"{part}/bucket={bucket}")
    rows = spark.createDataFrame([], SCHEMA)
    for folders in parts.values():
        rows = rows.unionByName(spark.read.schema(SCHEMA).parquet(*folders))
    return rows


def _held_buckets(rows: DataFrame, count: int) -> list[int]:
    return [r[0] for r in rows.select(_bucket(count)).distinct().collect()]


def _origin(registry: DataFrame) -> list[str]:
    """Tells one imported table from another: its size and the sum of its rows' hashes."""
    total = F.sum(F.xxhash64(*registry.columns).cast("decimal(38,0)"))
    return [str(v) for v in registry.agg(F.count(F.lit(1)), total).first()]


def merge_into_store(
    spark: SparkSession, folder: str, registry: DataFrame, persons: DataFrame, check: Callable[[DataFrame, DataFrame], None]
) -> DataFrame:
    """Merge resolved ``persons`` into the table stored in ``folder`` and return the whole table.

    Stored rows win and stay as they are; new ones get the next ids.  The
    first merge, or one after ``registry`` has changed, starts from
    ``registry``.  ``check`` sees the stored rows near the new ones and the
    new ones before anything is written.  A merge that adds nothing writes
    nothing.
    """
    origin, stored = _origin(registry), versions.latest(spark, folder)
    if stored is None or stored["origin"] != origin:
        new_rows, merged = identity.merge_new_persons(registry, persons)
        check(registry, new_rows)
        buckets = max(LEAST_BUCKETS, int(origin[0]) // BUCKET_ROWS)
        part = _write(spark, folder, merged, buckets)
        written = spark.read.parquet(part)
        top = written.agg(F.max("id")).first()[0] or 0
        parts = {str(r[0]): part for r in written.select("bucket").distinct().collect()}
        stored = {"origin": origin, "buckets": buckets, "top_id": top, "parts": parts}
        versions.publish(spark, folder, stored)
        return read_buckets(spark, stored)

    buckets = stored["buckets"]
    near = read_buckets(spark, stored, _held_buckets(persons, buckets))
    new_rows = identity.merge_new_persons(near, persons, F.lit(stored["top_id"] + 1))[0].checkpoint(eager=True)
    changed = _held_buckets(new_rows, buckets)
    if changed:
        check(near, new_rows)
        part = _write(spark, folder, read_buckets(spark, stored, changed).unionByName(new_rows), buckets)
        top = new_rows.agg(F.max("id")).first()[0]
        stored = {**stored, "top_id": top, "parts": {**stored["parts"], **{str(b): part for b in changed}}}
        versions.publish(spark, folder, stored)
    return read_buckets(spark, stored)
