"""Files split across tasks give the records of a reader that sees each file whole."""

import random
import tempfile
from itertools import product

import pytest
from pyspark.sql import functions as F

from cadastro.functions import records


@pytest.fixture
def tiny_splits(spark):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "7b")
    yield
    spark.conf.set(key, before)


def _quoted_lines(spark):
    # Made-up lines over the characters that matter, most of them badly quoted.
    lines = ['"' + "".join(c) + end for n in range(6) for c in product('";a\\', repeat=n) for end in ('"', '";"b"', '"\r')]
    return spark.createDataFrame([(line,) for line in lines], "line STRING")


def test_plainly_quoted_records_have_the_fields_of_the_tokenizer(spark):
    df = _quoted_lines(spark)
    tokens = F.transform(records._field_tokens(F.col("line"), records.CANDIDATE_DIALECT), lambda body: records.unescape_field(body))
    assert df.where(records.split_fields(F.col("line")) != tokens).collect() == []


def test_shortcut_for_plainly_quoted_lines(spark):
    df = _quoted_lines(spark)
    one_by_one = F.array(*[records.line_end_state(F.col("line"), s) for s in (records.AT_RECORD, records.IN_QUOTES, records.IN_TEXT)])
    assert df.where(records.line_end_states(F.col("line")) != one_by_one).collect() == []
