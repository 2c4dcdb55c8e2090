"""Streaming jobs: records arrive as several files, in two arrivals with a
restart in between; results must equal the batch jobs."""

import tempfile

import pytest
from pyspark.sql import functions as F

from cadastro.plans import jobs
from cadastro.plans.load import CandidateLoad
from cadastro.sinks.files import write_parquet
from cadastro.sources.tables import read_lines, read_listing
from cadastro.streaming import candidate_stream as cs
from cadastro.streaming import jobs as streaming_jobs
from tests.helpers import spark_rows

PIECES = 6


@pytest.fixture(scope="module")
def arrival(spark, medium):
    """The records cut into files by line_id range, newest years first."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = read_lines(spark, medium)
    year = F.regexp_extract("data_item", r"_(\d\d\d\d)", 1).cast("int")
    bucket = F.when(year >= 2010, 0).otherwise(1) * (PIECES // 2) + (F.col("line_id") % (PIECES // 2))
    pieces = []
    for i in range(PIECES):
        path = f"{root}/pieces/{i}"
        lines.where(bucket == i).coalesce(1).write.parquet(path)
        pieces.append(path)
    catalog = write_parquet(CandidateLoad(spark, medium).file_sources(), f"{root}/catalog")
    return root, pieces, catalog


def _feed(spark, pieces, folder):
    """Copy pieces into the arrival folder as files named in arrival order."""
    for i, piece in enumerate(pieces):
        spark.read.parquet(piece).coalesce(1).write.mode("overwrite").parquet(f"{folder}/_tmp{i}")
        for f in spark.sparkContext._jvm.java.io.File(f"{folder}/_tmp{i}").listFiles():
            if f.getName().endswith(".parquet"):
                f.renameTo(spark.sparkContext._jvm.java.io.File(f"{folder}/arrived-{piece.rsplit('/', 1)[-1]}.parquet"))


def _run(spark, start, arrival, out, first, second, reader_folder):
    root, pieces, catalog = arrival
    _feed(spark, pieces[:first], reader_folder)
    start(cs.read_line_stream(spark, reader_folder, "*.parquet", 1), catalog, out).awaitTermination()
    _feed(spark, pieces[first:second], reader_folder)
    start(cs.read_line_stream(spark, reader_folder, "*.parquet", 1), catalog, out).awaitTermination()
    # A rerun with nothing new must change nothing.
    start(cs.read_line_stream(spark, reader_folder, "*.parquet", 1), catalog, out).awaitTermination()


def test_person_stream_survives_restarts(spark, medium, arrival):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _run(spark, cs.start_person_stream, arrival, out + "/persons", 2, PIECES, out + "/in")
    assert spark_rows(cs.current_persons(spark, out + "/persons")) == spark_rows(jobs.resolve_persons(spark, medium))


def test_compaction_keeps_the_person_table(spark, medium, arrival):
    root, pieces, catalog = arrival
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = out + "/in"
    _feed(spark, pieces[:3], folder)
    cs.start_person_stream(cs.read_line_stream(spark, folder, "*.parquet", 1), catalog, out + "/p").awaitTermination()
    before = spark_rows(cs.current_persons(spark, out + "/p"))
    covered = cs.compact_person_changes(spark, out + "/p")
    assert covered is not None
    assert spark_rows(cs.current_persons(spark, out + "/p")) == before
    _feed(spark, pieces[3:], folder)
    cs.start_person_stream(cs.read_line_stream(spark, folder, "*.parquet", 1), catalog, out + "/p").awaitTermination()
    assert spark_rows(cs.current_persons(spark, out + "/p")) == spark_rows(jobs.resolve_persons(spark, medium))


def _store_change(spark, out, batch_id, names):
    # Made-up persons.
    rows = spark.createDataFrame([(n,) for n in names], "name STRING").selectExpr(
        "name", "DATE'1960-05-04' AS birthdate", "1L AS source_id", "array(1L) AS source_ids", "array('x') AS vatid_cpfs"
    )
    rows.write.parquet(f"{out}/changes/batch_id={batch_id}")


def test_compaction_leaves_covered_changes_unread(spark, tmp_path):
    out = str(tmp_path)
    _store_change(spark, out, 0, ["ANA"])
    assert cs.compact_person_changes(spark, out) == 0
    # Not a Parquet file, made for this test: reading the covered changes would fail.
    (tmp_path / "changes" / "batch_id=0" / "part-9.parquet").write_text("unreadable")
    assert cs.compact_person_changes(spark, out) == 0
    _store_change(spark, out, 1, ["RUI"])
    assert cs.compact_person_changes(spark, out) == 1
    assert sorted(r.name for r in cs.last_snapshot(spark, out).collect()) == ["ANA", "RUI"]


def test_batches_without_persons_need_no_snapshot(spark, tmp_path):
    out = str(tmp_path)
    _store_change(spark, out, 0, [])
    assert cs.compact_person_changes(spark, out) is None
    _store_change(spark, out, 9, ["ANA"])
    for batch_id in (10, 11):
        _store_change(spark, out, batch_id, [])
        assert cs.compact_person_changes(spark, out) == 9
    assert [r.name for r in cs.last_snapshot(spark, out).collect()] == ["ANA"]


def test_quality_stream_survives_restarts(spark, medium, arrival):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _run(spark, cs.start_quality_stream, arrival, out + "/quality", 3, PIECES, out + "/in")
    got = cs.current_quality(spark, out + "/quality").first()
    exact = jobs.quality_profile(spark, medium).first()
    for c in ["records", "valid_cpfs", "valid_birthdates", "valid_records", "distinct_cpfs"]:
        assert getattr(got, c) == getattr(exact, c), c


def test_reject_stream_survives_restarts(spark, medium, arrival):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _run(spark, cs.start_reject_stream, arrival, out + "/rejects", 4, PIECES, out + "/in")
    got = cs.quarantined(spark, out + "/rejects")
    assert got.count() == got.select("line_id").distinct().count()
    assert spark_rows(got) == spark_rows(jobs.rejected_records(spark, medium))


@pytest.fixture(scope="module")
def parted(spark, small):
    """The tables stored as folders of part files."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    read_lines(spark, small).repartition(3).write.parquet(f"{folder}/cand_lines.parquet")
    read_listing(spark, small).write.parquet(f"{folder}/cand_files.parquet")
    return folder


def test_person_stream_reads_a_table_of_several_files(spark, small, parted):
    got = streaming_jobs.streaming_candidate_load(spark, parted)
    assert spark_rows(got) == spark_rows(jobs.resolve_persons(spark, small))


def test_quality_stream_reads_a_table_of_several_files(spark, small, parted):
    got = streaming_jobs.streaming_quality_profile(spark, parted)
    assert spark_rows(got) == spark_rows(jobs.quality_profile(spark, small).select(*got.columns))


def test_reject_stream_reads_a_table_of_several_files(spark, small, parted):
    got = streaming_jobs.streaming_rejected_records(spark, parted)
    assert spark_rows(got) == spark_rows(jobs.rejected_records(spark, small))
