"""Column functions against hand-worked vectors."""

import datetime

import pytest
from pyspark.sql import functions as F

from cadastro.functions.cpf import valid_cpf
from cadastro.functions.dates import birth_date, birth_date_parts
from cadastro.functions.lists import normalize_list, unpack_json_ints, unpack_json_texts
from cadastro.functions.names import first_word, trim_spaces

CPF_CASES = [
    ("11144477735", "11144477735"),
    ("111.444.777-35", "11144477735"),
    ("12345678909", "12345678909"),
    ("00000000191", "00000000191"),
    ("00000000000", "00000000000"),
    ("11111111111", "11111111111"),
    ("11144477725", None),
    ("11144477736", None),
    ("191", None),
    ("111444777350", None),
    ("#NULO#", None),
    ("", None),
    (None, None),
]


def test_cpf_vectors(spark):
    df = spark.createDataFrame(CPF_CASES, "raw string, expected string")
    got = df.select("expected", valid_cpf(F.col("raw")).alias("cpf")).collect()
    assert [r.cpf for r in got] == [r.expected for r in got]


def test_cpf_can_reject_repeated_digits(spark):
    df = spark.createDataFrame([("00000000000",), ("11144477735",)], "raw string")
    got = [r.cpf for r in df.select(valid_cpf(F.col("raw"), reject_repeated=True).alias("cpf")).collect()]
    assert got == [None, "11144477735"]


D = datetime.date
DATE_CASES = [
    ("15/01/1970", [15, 1, 1970], D(1970, 1, 15)),
    ("15-01-1970", [15, 1, 1970], D(1970, 1, 15)),
    ("15011970", [15, 1, 1970], D(1970, 1, 15)),
    ("150170", [15, 1, 1970], D(1970, 1, 15)),
    (" 15/01-70 ", [15, 1, 1970], D(1970, 1, 15)),
    ("15-JANUARY-70", [15, 1, 1970], D(1970, 1, 15)),
    ("15-FEV-70", [15, 2, 1970], D(1970, 2, 15)),
    ("15/MARCO/1970", [15, 3, 1970], D(1970, 3, 15)),
    ("15dezembro1970", [15, 12, 1970], D(1970, 12, 15)),
    ("15/01/05", [15, 1, 1905], D(1905, 1, 15)),
    ("15/01/0970", [15, 1, 970], D(970, 1, 15)),
    ("15/01/2016", [15, 1, 2016], D(2016, 1, 15)),
    ("29/02/1964", [29, 2, 1964], D(1964, 2, 29)),
    ("29/02/1963", [29, 2, 1963], None),
    ("30/02/1970", [30, 2, 1970], None),
    ("15/01/0050", [15, 1, 50], None),
    ("31/01/1970", [], None),
    ("15/01/2017", [], None),
    ("00/01/1970", [], None),
    ("15/13/1970", [], None),
    ("15-FEB-70", [], None),
    ("19700115", [], None),
    ("5/1/1970", None, None),
    ("1970-01-15", None, None),
    ("15/MARÇO/1970", None, None),
    ("", None, None),
    ("#NULO#", None, None),
    (None, None, None),
]


def test_birth_date_vectors(spark):
    df = spark.createDataFrame(DATE_CASES, "raw string, parts array<int>, day date")
    got = df.select(
        "raw",
        "parts",
        "day",
        birth_date_parts(F.col("raw"), 2017).alias("got_parts"),
        birth_date(F.col("raw"), 2017).alias("got_day"),
    ).collect()
    for r in got:
        assert (r.got_parts, r.got_day) == (r.parts, r.day), r.raw


def test_day_31_can_be_allowed(spark):
    df = spark.createDataFrame([("31/01/1970",)], "raw string")
    assert df.select(birth_date(F.col("raw"), 2017, allow_day_31=True)).first()[0] == D(1970, 1, 31)


def test_first_word_and_trim(spark):
    cases = [
        ("JOÃO DA SILVA", "JOÃO", "JOÃO DA SILVA"),
        (" ANA", "", "ANA"),
        ("ANA ", "ANA ", "ANA"),
        ("ANA\tREIS", "ANA", "ANA\tREIS"),
        ("ANA\t", "ANA\t", "ANA\t"),
        ("  ANA  REIS  ", "", "ANA  REIS"),
        ("LINE\nBREAK X", "LINE", "LINE\nBREAK X"),
        (None, None, None),
    ]
    df = spark.createDataFrame(cases, "name string, word string, trimmed string")
    for r in df.select("word", "trimmed", first_word(F.col("name")).alias("w"), trim_spaces(F.col("name")).alias("t")).collect():
        assert (r.w, r.t) == (r.word, r.trimmed)


def test_normalize_list(spark):
    df = spark.createDataFrame(
        [([3, None, 1, 3, None],), ([],), (None,), ([None],), ([2, 1],)], "v array<int>"
    )
    got = df.select(normalize_list(F.col("v")).alias("a"), normalize_list(F.col("v"), True).alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [
        ([1, 3, None], [1, 3]),
        (None, None),
        (None, None),
        ([None], None),
        ([1, 2], [1, 2]),
    ]


def test_unpack_json(spark):
    df = spark.createDataFrame([('[1,"2",null]',), ("[]",), (None,), ('["a",1,true]',), ('["007"]',)], "j string")
    texts = [r.t for r in df.select(unpack_json_texts(F.col("j")).alias("t")).collect()]
    assert texts == [["1", "2", None], None, None, ["a", "1", "true"], ["007"]]
    ints = [r.i for r in df.limit(3).select(unpack_json_ints(F.col("j")).alias("i")).collect()]
    assert ints == [[1, 2, None], None, None]


@pytest.mark.parametrize("bad", ["[1.5]", '{"a":1}'])
def test_unpack_json_ints_fails_on_bad_values(spark, bad):
    df = spark.createDataFrame([(bad,)], "j string")
    with pytest.raises(Exception):
        df.select(unpack_json_ints(F.col("j"))).collect()
