"""A load from real files follows the same settings as one from stored records."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from cadastro.plans.folder_load import load_folder
from cadastro.plans.full_load import CORRECTED, run_full_load
from cadastro.plans.load import DEFAULTS, CandidateLoad
from tests.helpers import spark_rows


@pytest.fixture(scope="module")
def drop_folder(small, tmp_path_factory):
    folder = tmp_path_factory.mktemp("drop")
    for path in pq.read_table(f"{small}/cand_files.parquet").column("path").to_pylist():
        (folder / path.rsplit("/", 1)[-1]).touch()
    for row in pq.read_table(f"{small}/cand_lines.parquet").sort_by("line_id").to_pylist():
        with open(folder / row["data_item"], "ab") as f:
            f.write(row["raw"] + b"\n")
    return str(folder)


@pytest.mark.parametrize("only_some", [False, True])
def test_settings_reach_real_files(spark, small, drop_folder, tmp_path, only_some):
    settings = CORRECTED
    if only_some:
        files = CandidateLoad(spark, small, DEFAULTS).file_sources().where("info.year IN ('1994', '2016')")
        settings = replace(CORRECTED, source_ids=tuple(r.id for r in files.collect()))
    columns = ["name", "birthdate", "source_id", "info"]
    stored = run_full_load(spark, small, f"{tmp_path}/stored", settings).persons
    from_files = load_folder(spark, drop_folder, f"{tmp_path}/files", settings)
    assert from_files.count() > 0
    assert spark_rows(from_files.select(*columns)) == spark_rows(stored.select(*columns))
