"""Source catalog: listing, numbering, labels, registration and refresh."""

import datetime
from cadastro.plans import jobs
from cadastro.sources.tables import read_extra_sources, read_sources

T0 = datetime.datetime(2017, 3, 1)


def listing(spark, names):
    # Made-up drop-folder listings in the candidate-file naming scheme.
    return spark.createDataFrame([(f"/data/candidatos/{n}", T0) for n in names], "path string, modified_at timestamp")


def test_parse_drops_non_candidate_names(spark, medium):
    parsed = jobs.parse_file_names(spark, medium)
    names = {r.data_item for r in parsed.collect()}
    assert all(n.endswith(".txt") for n in names)
    assert "consulta_cand_2010_BR.TXT" not in names
