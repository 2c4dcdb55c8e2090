"""CPF and birth-date rules on random raw values, against the plain-Python
reading of the same rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cadastro.functions.cpf import valid_cpf
from cadastro.functions.dates import birth_date, birth_date_parts
from tests import brute

MONTHS = ["JAN", "FEV", "MAR", "ABR", "MAI", "JUN", "JUL", "AGO", "SET", "OUT", "NOV", "DEZ", "FEB", "MARCO", "dezembro"]


@st.composite
def raw_dates(draw):
    day = draw(st.integers(0, 32))
    month = draw(st.one_of(st.integers(0, 13).map(lambda m: f"{m:02d}"), st.sampled_from(MONTHS)))
    year = draw(st.one_of(st.integers(0, 2030).map(lambda y: f"{y:04d}"), st.integers(0, 99).map(lambda y: f"{y:02d}")))
    sep1 = draw(st.sampled_from(["", "-", "/", "--", " "]))
    sep2 = draw(st.sampled_from(["", "-", "/", "."]))
    pad = draw(st.sampled_from(["", " ", "\t"]))
    return f"{pad}{day:02d}{sep1}{month}{sep2}{year}{pad}"


@st.composite
def raw_cpfs(draw):
    digits = draw(st.text(alphabet="0123456789", min_size=9, max_size=12))
    style = draw(st.sampled_from(["plain", "dots", "noise"]))
    if style == "dots" and len(digits) == 11:
        return f"{digits[:3]}.{digits[3:6]}.{digits[6:9]}-{digits[9:]}"
    if style == "noise":
        return "#" + digits + "x"
    return digits


def _with_valid_check_digits(base: str) -> str:
    n = [int(c) for c in base]
    for k in (9, 10):
        r = sum(n[i] * (k + 1 - i) for i in range(k)) % 11
        n.append(0 if r < 2 else 11 - r)
    return "".join(map(str, n))


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(raw_dates(), min_size=400, max_size=400))
def test_random_dates(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, raw string")
    rows = df.select("i", birth_date_parts(F.col("raw"), 2017).alias("p"), birth_date(F.col("raw"), 2017).alias("d")).collect()
    for r in rows:
        raw = values[r.i]
        assert (r.p, r.d) == (brute.parts(raw), brute.date(raw)), raw


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(raw_cpfs(), min_size=300, max_size=300), st.lists(st.text(alphabet="0123456789", min_size=9, max_size=9), min_size=100, max_size=100))
def test_random_cpfs(spark, values, bases):
    values = values + [_with_valid_check_digits(b) for b in bases]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, raw string")
    for r in df.select("i", valid_cpf(F.col("raw")).alias("c")).collect():
        assert r.c == brute.cpf(values[r.i]), values[r.i]
    assert all(r.c is not None for r in df.where(F.col("i") >= 300).select(valid_cpf(F.col("raw")).alias("c")).collect())
