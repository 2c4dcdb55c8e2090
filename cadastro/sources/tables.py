"""Reading the input tables of a candidate-registry load.

Every table is a Parquet dataset ``<data_dir>/<name>.parquet``.  Column
lists are explicit so that only the needed columns reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Input tables and the columns each job may need.
LISTING = "cand_files"
LINES = "cand_lines"
PERSONS = "person_registry"
SOURCES = "source_registry"
EXTRA_SOURCES = "extra_sources"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def read_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-folder listing: ``path``, ``modified_at``."""
    return read_table(spark, data_dir, LISTING).select("path", "modified_at")


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that has fewer splits than the cluster has cores.

    Parsing a record costs far more than reading it, so a small input held
    in a few Parquet row groups would otherwise be parsed by a few tasks
    while the other cores idle.  A large input already has many splits and
    is left as it is, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(2 * cores)
    return df


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw candidate records: ``line_id``, ``data_item``, ``raw``."""
    return spread_small_scan(read_table(spark, data_dir, LINES).select("line_id", "data_item", "raw"))


def read_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored person table with JSON ``info``."""
    return read_table(spark, data_dir, PERSONS).select(
        "id", "source_id", "name", "vatid_cpf", "birthdate", "info"
    )


def read_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored source catalog with JSON ``info``."""
    return read_table(spark, data_dir, SOURCES).select("id", "label", "info")


def read_extra_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-file sources waiting to be registered."""
    return read_table(spark, data_dir, EXTRA_SOURCES).select("label", "country", "authority", "name", "url")
