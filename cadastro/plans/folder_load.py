"""The candidate load read from a drop folder of real files.

listing (``list_files``) -> catalog -> records (``read_record_files``) ->
staged -> valid -> persons, then the same rule check, writes and summaries
as the load from stored records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.operators import identity
from cadastro.plans.full_load import store_load
from cadastro.plans.jobs import transcode_lines
from cadastro.plans.load import DEFAULTS, CandidateLoad, LoadSettings
from cadastro.sinks import files
from cadastro.sources.files import list_files, read_record_files


class FolderLoad(CandidateLoad):
    """The steps of a load whose listing and records come from a folder of real files."""

    def listing(self) -> DataFrame:
        return list_files(self.spark, self.data_dir)

    def lines(self) -> DataFrame:
        # Only files that the catalog knows and the settings ask for are opened.
        wanted = self.file_sources()
        if self.settings.source_ids is not None:
            wanted = wanted.where(F.col("id").isin(list(self.settings.source_ids)))
        names = wanted.select(F.col("info.data_item").alias("name"))
        paths = self.numbered_files().withColumn("name", F.regexp_replace("path", r"(?s)^.+/", ""))
        return read_record_files(self.spark, paths.join(names, "name", "left_semi").select("path"), self.settings.dialect)


def load_folder(spark: SparkSession, folder: str, out_dir: str, settings: LoadSettings = DEFAULTS) -> DataFrame:
    """Load the candidate files of ``folder`` by all of ``settings`` and store
    the source and person tables (and both summaries) under ``out_dir``;
    returns the stored person table."""
    load = FolderLoad(spark, folder, settings)
    sources = load.sources().checkpoint(eager=True)
    return store_load(sources, identity.stored_person_table(load.persons()), out_dir)[1]


def transcode_folder(spark: SparkSession, folder: str, out_dir: str, glob: str = "*") -> DataFrame:
    """Re-encode the ISO-8859-1 files of ``folder`` as UTF-8 text, one
    output file per input file with its records in order; returns the
    decoded records."""
    records = read_record_files(spark, list_files(spark, folder, glob))
    texts = transcode_lines(records)
    files.write_text_per_key(texts, out_dir, "data_item", "text", ["line_id"])
    return texts
