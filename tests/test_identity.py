"""Identity resolution on a hand-worked staged table, person merges, ids
and the table-rule check."""

import datetime

import pytest
from pyspark.sql import functions as F

from cadastro.operators import identity, reports, staging
from cadastro.operators.ids import with_consecutive_ids

D = datetime.date

# Made-up staged records: spelling and format variants of a few persons.
STAGED = [
    (1, 1, "OSEAS LIMA", "11144477735", "15/01/1970"),
    (2, 2, " OSEAS LIMA ", "111.444.777-35", "15-JAN-70"),
    (3, 3, "OSEAS LIMA", "#NULO#", "15/01/1970"),
    (4, 1, "0SEAS LIMA", "11144477735", "15011970"),
    (5, 1, "ANA REIS", "12345678909", "02/03/1980"),
    (6, 3, "ANA REIS", "11111111111", "02/03/1980"),
    (7, 2, "ANA", "00000000191", "29/02/1964"),
    (8, 2, "RUI PAZ", "22222222222", "31/01/1970"),
]


@pytest.fixture()
def staged(spark):
    return spark.createDataFrame(STAGED, "line_id long, source_id long, name string, cpf_raw string, birth_raw string")


def test_hand_worked_persons(spark, staged):
    persons = identity.resolve_persons(staging.valid_records(staged, 2017))
    got = sorted((r.name, r.birthdate, r.source_id, r.source_ids, r.vatid_cpfs) for r in persons.collect())
    assert got == [
        ("0SEAS LIMA", D(1970, 1, 15), 1, [1], ["11144477735"]),
        ("ANA", D(1964, 2, 29), 2, [2], ["00000000191"]),
        ("ANA REIS", D(1980, 3, 2), 3, [1, 3], ["11111111111", "12345678909"]),
        ("OSEAS LIMA", D(1970, 1, 15), 2, [1, 2], ["11144477735"]),
    ]
    status = {r.name: r.cpf_status for r in identity.assign_cpfs(persons, identity.PERSON_KEY).collect()}
    assert status == {"0SEAS LIMA": "shared", "ANA": "assigned", "ANA REIS": "multiple", "OSEAS LIMA": "shared"}
    words = {r.word: r.freq for r in reports.first_name_frequency(persons).collect()}
    assert words == {"0SEAS": 1, "ANA": 2, "OSEAS": 1}
    counts = {r.source_id: r.n for r in reports.source_counts(persons, "source_ids").collect()}
    assert counts == {1: 3, 2: 2, 3: 1}
    rejected = {r.line_id: r.reason for r in staging.rejected_records(staged, 2017).collect()}
    assert rejected == {3: "cpf", 8: "birthdate"}


def registry(spark, rows):
    return spark.createDataFrame(rows, "id long, source_id long, name string, vatid_cpf string, birthdate date, info string")


def test_merge_keeps_stored_rows_and_reruns_cleanly(spark, staged):
    persons = identity.resolve_persons(staging.valid_records(staged, 2017))
    # Made-up stored persons.
    stored = registry(spark, [(10, 2, "ANA", None, D(1964, 2, 29), '{"source_ids": [2], "vatid_cpfs": []}'),
                              (7, 4, "ZE", "1", None, None)])
    new_rows, merged = identity.merge_new_persons(stored, persons)
    rows = merged.collect()
    assert len(rows) == 5
    assert [tuple(r) for r in rows if r.id in (7, 10)] == [tuple(r) for r in stored.collect()]
    assert sorted(r.id for r in new_rows.collect()) == [11, 12, 13]
    _, again = identity.merge_new_persons(merged, persons)
    assert again.count() == merged.count()


def test_append_ids_start_from_one_when_empty(spark, staged):
    persons = identity.resolve_persons(staging.valid_records(staged, 2017))
    empty = registry(spark, [])
    assert sorted(r.id for r in identity.append_ids(empty, persons).collect()) == [1, 2, 3, 4]


def test_consecutive_ids_follow_the_order(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("k")).repartition(5)
    numbered = with_consecutive_ids(df, ["k"], "n", 100).collect()
    assert sorted((r.k, r.n) for r in numbered) == [(k, k + 100) for k in range(5000)]


def test_constraint_check_counts_every_rule(spark):
    # Made-up tables with one planted fault per rule.
    sources = spark.createDataFrame([(1, "a"), (1, "b"), (2, "b")], "id long, label string")
    persons = registry(
        spark,
        [
            (1, 1, "X", "5", D(1970, 1, 1), None),
            (1, 9, "X", "5", D(1970, 1, 1), None),
            (2, None, None, None, None, None),
            (3, 2, "Y", None, D(1970, 1, 1), None),
        ],
    )
    got = {(r.table_name, r.rule): r.violations for r in reports.check_constraints(sources, persons).collect()}
    assert got == {
        ("source", "primary_key_id"): 2,
        ("source", "unique_label"): 2,
        ("person", "primary_key_id"): 2,
        ("person", "not_null_source_id"): 1,
        ("person", "not_null_name"): 1,
        ("person", "not_null_birthdate"): 1,
        ("person", "unique_name_birthdate"): 2,
        ("person", "unique_vatid_cpf"): 2,
        ("person", "foreign_key_source_id"): 1,
    }
    with pytest.raises(reports.ConstraintViolation):
        reports.enforce_constraints(reports.check_constraints(sources, persons))


def test_unordered_ids_are_consecutive(spark):
    df = spark.range(0, 3000, numPartitions=6).select((F.col("id") * 31).alias("k"))
    ids = sorted(r.n for r in with_consecutive_ids(df, None, "n", 7).collect())
    assert ids == list(range(7, 3007))
