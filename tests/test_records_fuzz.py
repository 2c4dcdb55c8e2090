"""Randomized records over the dialect's special characters, parsed by the
JVM tokenizer and by Python's csv module set to the same dialect."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cadastro.functions.records import record_fields
from tests.test_records import python_fields

# Made-up record text: separators, quotes, backslashes, spaces and accents.
ALPHABET = ['a', 'B', ';', '"', '\\', ' ', '\t', 'Ã', 'ç', '0']


@st.composite
def records(draw):
    return draw(st.text(alphabet=ALPHABET, min_size=0, max_size=40))


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(records(), min_size=300, max_size=300))
def test_random_records_parse_like_python_csv(spark, texts):
    raws = [t.encode("latin-1") for t in texts]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(raws)], "i int, raw binary")
    got = {r.i: r.f for r in df.select("i", record_fields(F.col("raw")).alias("f")).collect()}
    for i, raw in enumerate(raws):
        assert got[i] == python_fields(raw), raw
