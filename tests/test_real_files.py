"""Reading real files: odd names, paths without a scheme, and records cut anywhere."""

import pytest
from pyspark.sql import functions as F

from cadastro.operators import reports
from cadastro.plans.full_load import store_load
from cadastro.session import path_exists
from cadastro.sources.archive import split_records

# Made-up records with a quoted line break, backslash escapes and a doubled quote.
RECORDS = [b'"a";"b\nc"', b'"d\\"e";f\\;g', b'"h""i";', b"", b"j\\;k"]


@pytest.mark.parametrize("size", range(1, 12))
@pytest.mark.parametrize("end", [b"\n", b"\r\n"])
def test_records_are_the_same_for_every_chunk_size(size, end):
    data = end.join(RECORDS) + end
    chunks = (data[i : i + size] for i in range(0, len(data), size))
    assert list(split_records(chunks, end)) == RECORDS


def test_a_file_may_end_in_a_backslash():
    assert list(split_records(iter([b"a;b\nc;\\"]), b"\n")) == [b"a;b", b"c;\\"]


@pytest.mark.parametrize("fault", ["label", "id", "source"])
def test_nothing_is_written_when_a_rule_is_broken(spark, tmp_path, fault):
    label = "same" if fault == "label" else "other"
    sources = spark.createDataFrame([(1, "same"), (2, label)], "id long, label string").withColumn("info", F.lit(None))
    second = (1 if fault == "id" else 2, 9 if fault == "source" else 2, "Bia")
    persons = spark.createDataFrame([(1, 1, "Ana"), second], "id long, source_id long, name string")
    persons = persons.withColumn("birthdate", F.current_date()).withColumn("vatid_cpf", F.lit(None).cast("string"))
    out = f"{tmp_path}/load"
    with pytest.raises(reports.ConstraintViolation):
        store_load(sources, persons, out)
    assert not path_exists(spark, out)
