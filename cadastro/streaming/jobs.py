"""Streaming jobs over a data folder: the ``cand_lines`` table is read as a
stream (each Parquet file of it a unit of arrival), the catalog of
``cand_files`` is static.  Each job runs until the available records are
consumed and returns the stored result.  A job keeps its progress in a folder
of its own per data folder, so running it again reads only what is new."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadastro.plans.load import CandidateLoad
from cadastro.session import is_folder, job_dir, path_exists
from cadastro.sinks.files import write_parquet
from cadastro.sources.tables import LINES, table_path
from cadastro.streaming import candidate_stream as cs


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records as a stream, whether the table is one file or a folder of part files."""
    table = table_path(data_dir, LINES)
    if is_folder(spark, table):
        return cs.read_line_stream(spark, table)
    return cs.read_line_stream(spark, data_dir, file_glob=f"{LINES}.parquet")


def _stored_catalog(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """The file sources, stored once so that every batch, also after a restart, joins the same rows."""
    if path_exists(spark, f"{out}/source/_SUCCESS"):
        return spark.read.parquet(f"{out}/source")
    return write_parquet(CandidateLoad(spark, data_dir).file_sources(), f"{out}/source", mode="append")


def streaming_candidate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve persons from a stream of records; the current person table."""
    out = job_dir(spark, "person_stream", data_dir)
    cs.start_person_stream(_lines(spark, data_dir), _stored_catalog(spark, data_dir, out), out).awaitTermination()
    return cs.current_persons(spark, out)


def compacted_persons(spark: SparkSession, lines: DataFrame, data_dir: str, out: str, compact_every: int = 2) -> DataFrame:
    """Resolve persons from a stream of records, replacing the changes by a
    snapshot every few batches and once at the end; the last snapshot."""
    sources = _stored_catalog(spark, data_dir, out)
    cs.start_person_stream(lines, sources, out, compact_every=compact_every).awaitTermination()
    cs.compact_person_changes(spark, out)
    return cs.last_snapshot(spark, out)


def streaming_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts kept current over a stream of records."""
    out = job_dir(spark, "quality_stream", data_dir)
    cs.start_quality_stream(_lines(spark, data_dir), _stored_catalog(spark, data_dir, out), out).awaitTermination()
    return cs.current_quality(spark, out)


def streaming_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid records quarantined from a stream of records."""
    out = job_dir(spark, "reject_stream", data_dir)
    cs.start_reject_stream(_lines(spark, data_dir), _stored_catalog(spark, data_dir, out), out).awaitTermination()
    return cs.quarantined(spark, out)
