"""The load and the reports built on it, against the brute-force reading."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadastro.plans import jobs
from tests.brute import Load
from tests.conftest import data_dir
from tests.helpers import spark_rows

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    folder = data_dir(request.param)
    return folder, Load(folder)


def test_staged_records(spark, case):
    folder, brute = case
    got = jobs.stage_records(spark, folder).collect()
    assert len(got) == len(brute.staged)
    expected = {s["line_id"]: s for s in brute.staged}
    for r in got:
        e = expected[r.line_id]
        assert r.source_id == e["source_id"]
        assert (r.name, r.cpf_raw, r.birth_raw, r.sex) == (e["name"], e["cpf_raw"], e["birth_raw"], e["sex"])


def test_valid_and_rejected_partition_the_staged_records(spark, case):
    folder, brute = case
    valid = {r.line_id: r for r in jobs.valid_records(spark, folder).collect()}
    rejected = {r.line_id: r.reason for r in jobs.rejected_records(spark, folder).collect()}
    assert not set(valid) & set(rejected)
    assert len(valid) + len(rejected) == len(brute.staged)
    for s in brute.staged:
        if s["cpf"] and s["birthdate"]:
            v = valid[s["line_id"]]
            assert (v.name, v.cpf, v.birthdate) == (s["clean_name"], s["cpf"], s["birthdate"])
        else:
            reason = "both" if not (s["cpf"] or s["birthdate"]) else ("cpf" if not s["cpf"] else "birthdate")
            assert rejected[s["line_id"]] == reason


def test_resolve_persons(spark, case):
    folder, brute = case
    assert spark_rows(jobs.resolve_persons(spark, folder)) == brute.person_rows()


def test_resolution_ignores_partitioning(spark, case):
    folder, _ = case
    base = spark_rows(jobs.resolve_persons(spark, folder))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = spark_rows(jobs.resolve_persons(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == base


def test_quality_profile(spark, case):
    folder, brute = case
    q = jobs.quality_profile(spark, folder).first()
    st = brute.staged
    assert q.records == len(st)
    assert q.valid_names == sum(1 for s in st if s["clean_name"])
    assert q.valid_cpfs == sum(1 for s in st if s["cpf"])
    assert q.valid_birthdates == sum(1 for s in st if s["birthdate"])
    assert q.valid_records == len(brute.valid)
    assert q.distinct_names == len({s["clean_name"] for s in st if s["clean_name"]})
    assert q.distinct_files == len({s["source_id"] for s in st})
    assert q.distinct_name_dates == len({(s["clean_name"], s["birthdate"]) for s in st if s["birthdate"]})
    assert q.distinct_cpfs == len({s["cpf"] for s in st if s["cpf"]})
    assert q.share_valid_cpf == pytest.approx(q.valid_cpfs / q.records)
    by_file = jobs.quality_profile_by_file(spark, folder).collect()
    assert len(by_file) == len(brute.sources)
    assert sum(r.records for r in by_file) == q.records
    assert sum(r.valid_records for r in by_file) == q.valid_records


def test_approximate_counts_within_two_percent(spark, case):
    folder, _ = case
    exact = jobs.quality_profile(spark, folder).first()
    approx = jobs.approx_quality_profile(spark, folder).first()
    assert approx.records == exact.records
    for a, e in [
        (approx.approx_distinct_names, exact.distinct_names),
        (approx.approx_distinct_name_dates, exact.distinct_name_dates),
        (approx.approx_distinct_cpfs, exact.distinct_cpfs),
    ]:
        assert abs(a - e) <= 0.02 * e


def test_approximate_counts_by_year(spark, case):
    folder, brute = case
    names, cpfs = {}, {}
    for s in brute.staged:
        year = brute.by_id[s["source_id"]]["year"]
        if s["clean_name"]:
            names.setdefault(year, set()).add(s["clean_name"])
        if s["cpf"]:
            cpfs.setdefault(year, set()).add(s["cpf"])
    for r in jobs.approx_distinct_names_by_year(spark, folder).collect():
        assert abs(r.approx_names - len(names.get(r.year, ()))) <= 0.02 * len(names.get(r.year, ()))
        assert abs(r.approx_cpfs - len(cpfs.get(r.year, ()))) <= 0.02 * len(cpfs.get(r.year, ()))


def test_birth_date_status_by_year(spark, case):
    from tests.brute import date, parts

    folder, brute = case
    expected = Counter()
    for s in brute.staged:
        year = brute.by_id[s["source_id"]]["year"]
        p = parts(s["birth_raw"])
        status = "wrong_shape" if p is None else "out_of_range" if p == [] else "parsed" if date(s["birth_raw"]) else "impossible"
        expected[(year, status)] += 1
    for r in jobs.birth_date_status_by_year(spark, folder).collect():
        assert r.parsed + r.out_of_range + r.impossible + r.wrong_shape == r.records
        for k in ["parsed", "out_of_range", "impossible", "wrong_shape"]:
            assert getattr(r, k) == expected[(r.year, k)]


def test_latest_record(spark, case):
    folder, brute = case
    got = {(r.name, r.birthdate): r for r in jobs.latest_record(spark, folder).collect()}
    assert len(got) == len(brute.groups)
    for key, group in brute.groups.items():
        best = max(group, key=lambda s: (s["source_id"], s["line_id"]))
        r = got[key]
        assert (r.line_id, r.source_id, r.cpf, r.voter_id, r.sex) == (
            best["line_id"], best["source_id"], best["cpf"], best["voter_id"], best["sex"]
        )


def test_cpf_reports(spark, case):
    folder, brute = case
    several = {(r.name, r.birthdate): r.cpf_count for r in jobs.persons_with_several_cpfs(spark, folder).collect()}
    assert several == {k: len(p["vatid_cpfs"]) for k, p in brute.persons.items() if len(p["vatid_cpfs"]) >= 2}
    claims = Counter(c for p in brute.persons.values() for c in p["vatid_cpfs"])
    shared = {r.cpf: r.persons for r in jobs.shared_cpf_report(spark, folder).collect()}
    assert shared == {c: n for c, n in claims.items() if n >= 2}
    status = {(r.name, r.birthdate): (r.cpf_status, r.vatid_cpf) for r in jobs.load_assign_cpf(spark, folder).collect()}
    for k, p in brute.persons.items():
        cpfs = p["vatid_cpfs"]
        if len(cpfs) >= 2:
            assert status[k] == ("multiple", None)
        elif claims[cpfs[0]] >= 2:
            assert status[k] == ("shared", None)
        else:
            assert status[k] == ("assigned", cpfs[0])
    assigned = [v for s, v in status.values() if s == "assigned"]
    assert len(assigned) == len(set(assigned))


def test_cpf_name_variants(spark, case):
    folder, brute = case
    groups = {}
    for s in brute.valid:
        groups.setdefault((s["cpf"], s["birthdate"]), []).append(s["clean_name"])
    expected = sorted(((c, d, tuple(sorted(set(n))), len(n)) for (c, d), n in groups.items() if len(set(n)) >= 2), key=repr)
    assert spark_rows(jobs.cpf_name_variants(spark, folder)) == expected


def test_cpf_linked_clusters(spark, case):
    folder, brute = case
    assert spark_rows(jobs.cpf_linked_clusters(spark, folder)) == brute.clusters()


def test_provenance_and_candidacies(spark, case):
    folder, brute = case
    prov = jobs.person_provenance(spark, folder).collect()
    assert len(prov) == sum(len(p["source_ids"]) for p in brute.persons.values())
    winners = Counter((r.name, r.birthdate) for r in prov if r.is_winner)
    assert set(winners.values()) == {1} and len(winners) == len(brute.persons)
    for r in prov:
        assert (r.data_item, r.year, r.state) == (
            brute.by_id[r.source_id]["data_item"], brute.by_id[r.source_id]["year"], brute.by_id[r.source_id]["state"]
        )
    expected = {}
    for k, p in brute.persons.items():
        years = sorted({brute.by_id[s]["year"] for s in p["source_ids"]})
        if len(years) >= 2:
            expected[k] = years
    got = {(r.name, r.birthdate): r.years for r in jobs.repeated_candidacies(spark, folder).collect()}
    assert got == expected


def test_first_name_and_source_counts_of_the_load(spark, case):
    from cadastro.functions.names import first_word

    folder, brute = case
    words = jobs.load_first_name_frequency(spark, folder).collect()
    assert sum(r.freq for r in words) == len(brute.persons)
    counts = jobs.load_source_frequency(spark, folder).collect()
    assert sum(r.n for r in counts) == sum(len(p["source_ids"]) for p in brute.persons.values())
    suspects = {r.word: r.reason for r in jobs.suspect_first_names(spark, folder).collect()}
    for r in words:
        has_digit = any(ch.isdigit() and ch.isascii() for ch in r.word)
        expected = "digit" if has_digit else ("rare" if r.freq <= 1 else None)
        assert suspects.get(r.word) == expected
    assert first_word is not None


def test_full_load_and_export(spark, case):
    folder, brute = case
    stored = jobs_full_load(spark, folder)
    persons = stored.collect()
    assert len(persons) == len(brute.persons)
    assert sorted(r.id for r in persons) == list(range(1, len(persons) + 1))
    for r in persons:
        p = brute.persons[(r.name, r.birthdate)]
        assert r.vatid_cpf is None
        assert (r.source_id, r.info.source_ids, r.info.vatid_cpfs) == (p["source_id"], p["source_ids"], p["vatid_cpfs"])


def jobs_full_load(spark, folder):
    from cadastro.plans.full_load import full_candidate_load

    return full_candidate_load(spark, folder)


def test_legacy_flagged_load_counts_every_record(spark, case):
    folder, brute = case
    flagged = jobs.legacy_flagged_load(spark, folder)
    assert flagged.count() == len(brute.staged)
    assert flagged.where(F.col("cpfcheck")).count() == sum(1 for s in brute.staged if s["cpf"])
    words = jobs.legacy_first_name_frequency(spark, folder).collect()
    assert sum(r.freq for r in words) == len(brute.staged)


def test_published_name_cpf_and_source_counts(spark, case):
    folder, brute = case
    claims = Counter(c for p in brute.persons.values() for c in p["vatid_cpfs"])
    expected = set()
    for (name, _), p in brute.persons.items():
        if len(p["vatid_cpfs"]) == 1 and claims[p["vatid_cpfs"][0]] == 1:
            for s in p["source_ids"]:
                expected.add((brute.by_id[s]["year"], name, p["vatid_cpfs"][0]))
    assert {tuple(r) for r in jobs.publish_name_cpf(spark, folder).collect()} == expected
    counts = {r.source_id: (r.persons, r.winners) for r in jobs.source_person_counts(spark, folder).collect()}
    assert len(counts) == len(brute.sources)
    for sid in brute.by_id:
        backed = sum(1 for p in brute.persons.values() if sid in p["source_ids"])
        won = sum(1 for p in brute.persons.values() if p["source_id"] == sid)
        assert counts[sid] == (backed, won)


def test_publishing_resolves_the_persons_once(spark, case, monkeypatch):
    folder, brute = case
    resolved, persons = spark.sparkContext.accumulator(0), jobs.CandidateLoad.persons
    counted = F.udf(lambda name: resolved.add(1) or name, "string").asNondeterministic()
    monkeypatch.setattr(jobs.CandidateLoad, "persons", lambda load: persons(load).withColumn("name", counted("name")))
    jobs.publish_name_cpf(spark, folder).collect()
    assert resolved.value == len(brute.persons)
