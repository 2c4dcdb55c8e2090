"""Merged spellings, named exports, file reloads, the yearly update and
compaction, each against the plain-Python load."""

import csv
import glob
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadastro.plans import jobs
from cadastro.plans.full_load import run_full_load, write_person_files
from cadastro.plans.load import CHECKED_FIELDS, CandidateLoad, LoadSettings
from cadastro.plans.reload import load_sources
from cadastro.sources import tables
from cadastro.streaming import candidate_stream as cs
from tests.brute import Load
from tests.helpers import spark_rows


@pytest.fixture(scope="module")
def plain(medium):
    return Load(medium)


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _individuals(persons):
    """Joins persons one by one with the groups they share a birth date and a CPF with."""
    groups = []
    for (name, born), p in persons.items():
        cpfs = {c for c in p["vatid_cpfs"] if len(set(c)) > 1}
        near = [g for g in groups if g["born"] == born and g["cpfs"] & cpfs]
        merged = {"born": born, "cpfs": cpfs, "rows": [(name, p)]}
        for g in near:
            merged["cpfs"] |= g["cpfs"]
            merged["rows"] += g["rows"]
            groups.remove(g)
        groups.append(merged)
    for g in groups:
        named = [(-p["source_id"], name) for name, p in g["rows"] if name]
        name = min(named)[1] if named else ""
        yield (
            name, g["born"], max(p["source_id"] for _, p in g["rows"]),
            tuple(sorted({s for _, p in g["rows"] for s in p["source_ids"]})),
            tuple(sorted({c for _, p in g["rows"] for c in p["vatid_cpfs"]})),
            tuple(sorted(n for n, _ in g["rows"] if n != name)),
        )


def test_merged_spellings(spark, medium, plain):
    assert spark_rows(jobs.merge_person_variants(spark, medium)) == sorted(_individuals(plain.persons), key=repr)


def test_named_person_files(spark, medium, plain):
    out = _folder()
    stored = run_full_load(spark, medium, out + "/load")
    records = write_person_files(stored.persons, stored.sources, out + "/csv").orderBy("file_name", "record_no").collect()
    files = {}
    for r in records:
        files[r.file_name] = files.get(r.file_name, "") + r.record + "\n"
    assert set(files) == {f"persons-src{s}.csv" for s in plain.by_id}
    assert {path.rsplit("/", 1)[1] for path in glob.glob(out + "/csv/*")} == set(files)
    for name, text in files.items():
        with open(f"{out}/csv/{name}", encoding="utf-8", newline="") as f:
            assert f.read() == text
        own = sorted(k for k, p in plain.persons.items() if f"persons-src{p['source_id']}.csv" == name)
        assert [tuple(row) for row in csv.reader(text.splitlines(True))][1:] == [(n, b.isoformat(), "") for n, b in own]


def test_reload_of_some_files(spark, medium, plain):
    folder = _folder() + "/table"
    load = CandidateLoad(spark, medium)
    hot = Counter(r["source_id"] for r in plain.valid).most_common(3)
    ids = [source for source, _ in hot]
    # Made-up older versions of three files: every name differs.
    older_name = F.when(F.col("source_id").isin(ids), F.concat(F.lit("X "), F.col("name"))).otherwise(F.col("name"))
    older = load.valid_of(load.staged(CHECKED_FIELDS).withColumn("name", older_name))
    first = load_sources(older, load.file_sources().select(F.col("id").alias("source_id")), folder)
    assert {r.change for r in first.select("change").distinct().collect()} == {"added"}
    fresh = CandidateLoad(spark, medium, LoadSettings(source_ids=tuple(ids))).valid()
    chosen = spark.createDataFrame([(i,) for i in ids], "source_id BIGINT")
    report = load_sources(fresh, chosen, folder)
    assert spark_rows(report.where("change != 'removed'").drop("change")) == plain.person_rows()
    removed = report.where("change = 'removed'")
    assert removed.count() > 0 and removed.where("source_id IS NOT NULL").isEmpty()
    again = load_sources(fresh, chosen, folder)
    assert {r.change for r in again.select("change").distinct().collect()} == {"unchanged"}


def test_compaction_between_batches(spark, medium, plain):
    out = _folder()
    lines = tables.read_lines(spark, medium).repartitionByRange(5, "line_id")
    lines.write.parquet(out + "/arrivals")
    sources = CandidateLoad(spark, medium).file_sources().checkpoint()
    stream = cs.read_line_stream(spark, out + "/arrivals", max_files_per_trigger=1)
    cs.start_person_stream(stream, sources, out + "/persons", compact_every=2).awaitTermination()
    assert len(glob.glob(out + "/persons/changes/batch_id=*")) == 1  # only the batch after the last snapshot
    assert spark_rows(cs.current_persons(spark, out + "/persons")) == plain.person_rows()
    cs.compact_person_changes(spark, out + "/persons")
    cs.compact_person_changes(spark, out + "/persons")
    assert spark_rows(cs.last_snapshot(spark, out + "/persons")) == plain.person_rows()
