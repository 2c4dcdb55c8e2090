"""Recovered records, the repaired registry and detected layouts against plain-Python readings."""

import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from cadastro.operators import recovery, staging
from cadastro.plans import full_load, jobs
from cadastro.session import latest_output_dir, new_output_dir
from tests import brute


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_recovered_records(spark, folder):
    load = brute.Load(folder)
    voters = defaultdict(set)
    for r in load.valid:
        voters[r["clean_name"], r["voter_id"]].add(r["birthdate"])
    expected = []
    for r in load.staged:
        if r["cpf"] and r["birthdate"]:
            continue
        name, born, voter = r["clean_name"], r["birthdate"], r["voter_id"] or ""
        dates = voters.get((name, voter), set()) if len(voter) == 12 and voter.isascii() and voter.isdigit() else set()
        match = (None, None, None)
        if name and born and (name, born) in load.persons:
            match = (name, born, "birthdate")
        elif name and len(dates) == 1:
            match = (name, *dates, "voter_id")
        expected.append((r["line_id"], r["source_id"], *match))
    found = [tuple(r) for r in jobs.recover_rejected_records(spark, folder).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_repaired_registry(spark, folder):
    known = set(pq.read_table(f"{folder}/source_registry.parquet").column("id").to_pylist())
    people, dropped = defaultdict(lambda: (set(), set(), set())), 0
    for r in pq.read_table(f"{folder}/person_registry.parquet").to_pylist():
        info = json.loads(r["info"] or "{}") or {}
        sources = {int(i) for i in info.get("source_ids") or [] if i is not None} | {r["source_id"]}
        if r["birthdate"] is None or not sources & known:
            dropped += 1
            continue
        ids, backed, cpfs = people[r["name"], r["birthdate"]]
        ids.add(r["id"])
        backed |= sources & known
        cpfs |= {c for c in info.get("vatid_cpfs") or [] if c is not None}
    listed = Counter(c for _, _, cpfs in people.values() for c in cpfs)
    expected = []
    for (name, born), (ids, backed, cpfs) in people.items():
        own = next(iter(cpfs)) if len(cpfs) == 1 else None
        own = own if own and listed[own] == 1 else None
        expected.append((min(ids), max(backed), name, own, born, sorted(backed), sorted(cpfs) or None))
    repaired = jobs.registry_repair(spark, folder).collect()
    assert sorted((*tuple(r)[:5], r.info.source_ids, r.info.vatid_cpfs) for r in repaired) == sorted(expected)
    stored = latest_output_dir(spark, "registry_repair", folder)
    assert spark.read.parquet(f"{stored}/quarantined").count() == dropped


def test_detected_layouts(spark, small):
    load = brute.Load(small)
    records, cpfs, dates = Counter(), defaultdict(Counter), defaultdict(Counter)
    for row in pq.read_table(f"{small}/cand_lines.parquet").to_pylist():
        source = load.sources.get(row["data_item"])
        if source:
            records[source["year"]] += 1
            for place, value in enumerate(brute.fields(row["raw"]), 1):
                cpfs[source["year"]][place] += brute.cpf(value) is not None
                dates[source["year"]][place] += brute.date(value) is not None

    def best(counts):
        place, n = min(counts.items(), key=lambda x: (-x[1], x[0]), default=(None, 0))
        return (place, n) if n else (None, 0)

    expected = sorted((year, n, *best(cpfs[year]), *best(dates[year])) for year, n in records.items())
    assert sorted(tuple(r) for r in jobs.detect_file_layouts(spark, small).collect()) == expected


def test_layouts_find_every_shape_of_date_and_cpf(spark):
    # Made-up fields: dates and CPFs in all accepted shapes, and values that only look alike.
    records = [
        ["x", " 010170", "529.982.247-25 "],
        ["1", "1JAN70", "CPF 52998224725"],
        ["", "01-JANEIRO-1970", "529982247250"],
        ["310270", "\t02/03/1980 ", "5 2 9 9 8 2 2 4 7 2 5"],
    ]
    scanned = spark.createDataFrame([("f.txt", fields) for fields in records], "data_item string, fields array<string>")
    sources = spark.sql("SELECT named_struct('data_item', 'f.txt', 'year', '1998') AS info")
    assert [tuple(r) for r in recovery.detect_layouts(scanned, sources, 2017).collect()] == [("1998", 4, 3, 3, 2, 3)]


def test_cleaning_is_short_enough_to_be_compiled(spark):
    """The JVM only interprets methods of 8,000 bytes or more."""
    staged = spark.range(1).selectExpr("id AS line_id", "id AS source_id", "'a' AS name", "string(id) AS cpf_raw", "'010170' AS birth_raw")
    code = spark._jvm.PythonSQLUtils.explainString(staging.clean_records(staged, 2017)._jdf.queryExecution(), "codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000


def test_later_results_stand_beside_earlier_ones(spark, small):
    first = jobs.summary_refresh(spark, small)
    stored = latest_output_dir(spark, "summaries", small)
    second = jobs.summary_refresh(spark, small)
    assert latest_output_dir(spark, "summaries", small) > stored
    assert new_output_dir(spark, "summaries", small) > latest_output_dir(spark, "summaries", small)
    assert sorted(first.collect()) == sorted(second.collect())


def test_corrected_load(spark, small):
    load = brute.Load(small)
    persons = defaultdict(lambda: (set(), set()))
    for row in pq.read_table(f"{small}/cand_lines.parquet").to_pylist():
        source = load.sources.get(row["data_item"])
        if not source:
            continue
        fields = brute.fields(row["raw"])
        born = brute.date(brute.at(fields, 26 if source["year"] == "1994" else 27), last_day=31)
        cpf = brute.cpf(brute.at(fields, 14))
        if born and cpf and len(set(cpf)) > 1:
            sources, cpfs = persons[brute.trim(brute.at(fields, 11)), born]
            sources.add(source["id"])
            cpfs.add(cpf)
    expected = [(*key, max(sources), sorted(sources), sorted(cpfs)) for key, (sources, cpfs) in persons.items()]
    assert sorted(tuple(r) for r in full_load.corrected_candidate_load(spark, small).collect()) == sorted(expected)


def test_only_named_sources_are_staged(spark, small):
    every = jobs.stage_records(spark, small)
    some = {r.source_id for r in every.select("source_id").distinct().limit(2).collect()}
    assert {r.source_id for r in jobs.stage_records(spark, small, some).collect()} == some
