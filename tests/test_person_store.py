"""Small merges touch few parts of the stored person table, and unfinished versions are never read."""

import datetime

import pytest
from pyspark.sql import functions as F

from cadastro.plans import jobs, person_store
from cadastro.session import OUTPUT_DIR_CONF, job_dir
from cadastro.sinks import files, versions
from tests.helpers import spark_rows

PERSONS = "source_id BIGINT, name STRING, birthdate DATE, source_ids ARRAY<BIGINT>, vatid_cpfs ARRAY<STRING>"
DAY = datetime.date(1960, 5, 4)


@pytest.fixture
def outputs(spark, tmp_path):
    spark.conf.set(OUTPUT_DIR_CONF, f"{tmp_path}/out")
    yield f"{tmp_path}/out"
    spark.conf.unset(OUTPUT_DIR_CONF)


def resolved(spark, *names):
    return spark.createDataFrame([(7, n, DAY, [7], []) for n in names], PERSONS)


def test_a_small_merge_rewrites_only_its_buckets(spark, tmp_path):
    rows = [(i, 1, f"P{i}", None, DAY if i % 9 else None, "{}") for i in range(1, 400)]
    registry = spark.createDataFrame([*rows, rows[3]], person_store.SCHEMA)  # with a repeated row
    folder, checked = f"{tmp_path}/store", []

    def merge(*names):
        return person_store.merge_into_store(spark, folder, registry, resolved(spark, *names), lambda old, new: checked.append(new.count()))

    first = merge("P5", "Ana")
    assert spark_rows(first.where("id < 400")) == spark_rows(registry)
    assert [(r.id, r["name"], r.source_id) for r in first.where("id >= 400").collect()] == [(400, "Ana", 7)]
    before = versions.latest(spark, folder)

    assert spark_rows(merge("P5", "Ana")) == spark_rows(first)
    assert versions.latest(spark, folder) == before  # nothing new, nothing written

    second = merge("Bia", "Ana", "P8")
    after = versions.latest(spark, folder)
    assert sorted(r.id for r in second.where("id >= 400").collect()) == [400, 401]
    assert len([b for b in after["parts"] if after["parts"][b] != before["parts"].get(b)]) == 1
    assert spark_rows(second.where("id < 401")) == spark_rows(first)
    assert checked == [1, 1]

    registry = registry.where("id > 10")  # another table: start anew
    assert merge().count() == registry.count()


def test_a_broken_rule_leaves_the_store_as_it_was(spark, tmp_path):
    registry = spark.createDataFrame([(1, 1, "P", None, DAY, "{}")], person_store.SCHEMA)
    folder = f"{tmp_path}/store"
    person_store.merge_into_store(spark, folder, registry, resolved(spark), lambda old, new: None)

    def refuse(old, new):
        raise ValueError("broken rule")

    with pytest.raises(ValueError):
        person_store.merge_into_store(spark, folder, registry, resolved(spark, "Ana"), refuse)
    assert person_store.read_buckets(spark, versions.latest(spark, folder)).count() == 1


def test_merge_job(spark, small, outputs):
    registry = spark.read.parquet(f"{small}/person_registry.parquet")
    merged = jobs.incremental_person_merge(spark, small)
    kept = merged.join(registry.select("id"), "id", "left_semi")
    assert spark_rows(kept.select(*registry.columns)) == spark_rows(registry)
    fresh = merged.join(registry.select("id"), "id", "left_anti")
    expected = jobs.append_ids(spark, small)
    assert spark_rows(fresh.select("name", "birthdate")) == spark_rows(expected.select("name", "birthdate"))
    assert spark_rows(fresh.select("id")) == spark_rows(expected.select("id"))
    assert fresh.where(F.col("vatid_cpf").isNotNull()).count() == 0
    assert spark_rows(jobs.incremental_person_merge(spark, small)) == spark_rows(merged)


def test_a_stopped_refresh_leaves_the_earlier_summaries(spark, small, outputs, monkeypatch):
    assert jobs.stored_summaries(spark, small) == {}
    jobs.summary_refresh(spark, small)
    before = versions.latest(spark, job_dir(spark, "summaries", small))
    write = files.write_parquet

    def stop_at_second(df, path, mode="errorifexists"):
        if path.endswith("source_counts"):
            raise RuntimeError("stopped")
        return write(df, path, mode)

    monkeypatch.setattr(files, "write_parquet", stop_at_second)
    with pytest.raises(RuntimeError):
        jobs.summary_refresh(spark, small)
    assert versions.latest(spark, job_dir(spark, "summaries", small)) == before
    monkeypatch.undo()
    spark.conf.set(OUTPUT_DIR_CONF, outputs)
    jobs.summary_refresh(spark, small)
    stored = jobs.stored_summaries(spark, small)
    assert {name: t.count() > 0 for name, t in stored.items()} == {"first_names": True, "source_counts": True}
    assert versions.latest(spark, job_dir(spark, "summaries", small)) != before
