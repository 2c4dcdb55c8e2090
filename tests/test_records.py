"""The record parser against Python's csv module set to the same dialect
(a brute-force reading of every record), plus hand-built edge records."""

import csv

import pytest
from pyspark.sql import functions as F

from cadastro.functions.records import record_fields
from cadastro.operators.staging import CANDIDATE_LAYOUT, delimited_scan, pick_fields, select_positions
from cadastro.sources.tables import read_lines
from tests.conftest import data_dir


def python_fields(raw: bytes) -> list[str]:
    text = raw.decode("latin-1")
    if text.endswith("\r"):
        text = text[:-1]
    reader = csv.reader([text], delimiter=";", quotechar='"', skipinitialspace=True, escapechar="\\")
    return next(reader, [])


# Made-up records covering the dialect: quoted separators, doubled and
# escaped quotes, quoted line breaks, skipped spaces, CRLF ends, blanks.
EDGE_RECORDS = [
    b"a;b",
    b"",
    b"a;",
    b";a",
    b"a;;b",
    b'"x;y";"q""z";"e\\"f"',
    b'  "a b" ; c',
    b'ab"c;d',
    b'"abc"def;g',
    b'"a\nb";c\r',
    b"a\\;b;c",
    b'\\"abc";x',
    b'"JO\xc3O";"\xc7A"\r',
    b'"";"";""',
    b'";";"a;b";";"',
    b'"a\\";"b";"c"',
    b'"a";"b" ;"c"',
    b" ; ;",
]


def test_edge_records(spark):
    df = spark.createDataFrame([(r,) for r in EDGE_RECORDS], "raw binary")
    got = [r.f for r in df.select(record_fields(F.col("raw")).alias("f")).collect()]
    assert got == [python_fields(r) for r in EDGE_RECORDS]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_stored_record_parses_like_python_csv(spark, scale):
    lines = read_lines(spark, data_dir(scale))
    rows = delimited_scan(lines).join(lines.select("line_id", "raw"), "line_id").collect()
    assert rows
    for r in rows:
        assert r.fields == python_fields(bytes(r.raw)), r.line_id


def test_select_positions_tolerates_short_records(spark):
    df = spark.createDataFrame([(1, ["a", "b"]), (2, [])], "line_id long, fields array<string>")
    got = select_positions(df, [("x", 2), ("zero", 0), ("neg", -1), ("far", 9), ("again", 2)]).collect()
    assert [tuple(r)[1:] for r in got] == [("b", None, None, None, "b"), (None, None, None, None, None)]


def test_pick_fields_equals_select_positions(spark, medium):
    lines = read_lines(spark, medium)
    picked = pick_fields(lines.select("line_id", "raw"))
    full = select_positions(delimited_scan(lines).drop("data_item"), CANDIDATE_LAYOUT)
    assert sorted(picked.collect()) == sorted(full.collect())
