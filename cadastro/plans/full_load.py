"""The whole candidate load and the per-source person export.

``full_candidate_load`` runs listing -> catalog -> staged -> valid ->
persons, checks the table rules, writes the source and person tables and
refreshes the two summary tables.  ``export_persons_by_source`` writes one
CSV per file source holding the persons whose winning source it is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.functions.records import CANDIDATE_DIALECT, Dialect
from cadastro.operators import identity, reports, staging
from cadastro.operators.catalog import register_sources
from cadastro.operators.ids import with_consecutive_ids
from cadastro.operators.joins import broadcast_if_small
from cadastro.plans.load import DEFAULTS, CandidateLoad, LoadSettings
from cadastro.session import new_output_dir
from cadastro.sinks import files
from cadastro.sources.files import list_files, read_record_files

# Header of each per-source person export.
PERSON_EXPORT_HEADER = "name,birthdate,vatID_cpf"


def store_load(sources: DataFrame, persons: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Check every table rule, then store the source and person tables and
    both summaries under ``out``.  A violation raises
    :class:`cadastro.operators.reports.ConstraintViolation` before anything
    is written."""
    sources = sources.checkpoint(eager=True)
    reports.enforce_constraints(reports.check_constraints(sources, persons))
    stored_sources = files.write_parquet(sources, f"{out}/source")
    stored = files.write_parquet(persons, f"{out}/person")
    files.write_parquet(reports.first_name_frequency(stored), f"{out}/first_names")
    lists = stored.select(F.col("info.source_ids").alias("ids"))
    files.write_parquet(reports.source_counts(lists, "ids"), f"{out}/source_counts")
    return stored_sources, stored


@dataclass(frozen=True)
class StoredLoad:
    """Where one load stored its tables, and the stored tables."""

    folder: str
    sources: DataFrame
    persons: DataFrame


def run_full_load(spark: SparkSession, data_dir: str, out_dir: str | None = None, settings: LoadSettings = DEFAULTS) -> StoredLoad:
    """Run the whole load and store its tables under ``out_dir``.

    The table rules are checked on the rows about to be written; any
    violation raises :class:`cadastro.operators.reports.ConstraintViolation`
    and nothing is written.
    """
    out = out_dir or new_output_dir(spark, "load", data_dir)
    load = CandidateLoad(spark, data_dir, settings)
    # The ids step stores its ordered rows in the checkpoint folder, so the
    # rule check and the write read the same persons with the same ids.
    sources, stored = store_load(load.sources(), identity.stored_person_table(load.persons()), out)
    return StoredLoad(out, sources, stored)


def full_candidate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored person table of a whole load."""
    return run_full_load(spark, data_dir).persons


#: Files of 1994 have one field fewer before the birth date.  Births on a 31st
#: count, and CPFs of eleven equal digits are placeholders.
CORRECTED = LoadSettings(positions_by_year={"1994": {"birth_raw": 26}}, allow_day_31=True, reject_repeated_cpfs=True)


def corrected_candidate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole load with the older layout, births on a 31st and placeholder CPFs taken into account."""
    out = new_output_dir(spark, "corrected_load", data_dir)
    persons = run_full_load(spark, data_dir, out, CORRECTED).persons
    return persons.select("name", "birthdate", "source_id", "info.source_ids", "info.vatid_cpfs")


def export_persons_by_source(
    spark: SparkSession, persons: DataFrame, sources: DataFrame, out_dir: str, collation: str | None = None
) -> DataFrame:
    """One CSV with header per file source, holding the persons whose
    winning source it is, sorted by name then birth date.  Sources without
    persons get a header-only file.  Returns persons per file source.

    Names sort in binary (code point) order unless ``collation`` names a
    Spark collation such as ``"pt"``; it only orders the rows, it never
    changes which names are the same person."""
    file_sources = sources.select(F.col("id").alias("source_id"), F.col("info.data_item").alias("data_item")).where(
        F.col("data_item").isNotNull()
    )
    rows = persons.join(broadcast_if_small(file_sources.select("source_id")), "source_id", "left_semi").select(
        "source_id", "name", "birthdate", F.col("vatid_cpf").alias("vatID_cpf")
    )
    name_order = F.collate(F.col("name"), collation) if collation else F.col("name")
    files.write_csv_per_key(rows, out_dir, "source_id", [name_order, F.col("birthdate")])
    counts = rows.groupBy("source_id").agg(F.count(F.lit(1)).alias("persons"))
    per_source = file_sources.join(counts, "source_id", "left").select(
        F.col("source_id").cast("bigint").alias("source_id"),
        "data_item",
        F.coalesce(F.col("persons"), F.lit(0)).cast("bigint").alias("persons"),
    )
    per_source = per_source.checkpoint(eager=True)
    # The list of empty sources is bounded by the catalog, never by the data.
    for row in per_source.where(F.col("persons") == 0).select("source_id").collect():
        files.write_header_only(spark, f"{out_dir}/source_id={row.source_id}", PERSON_EXPORT_HEADER)
    return per_source


def person_export_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files, then export the persons as one CSV per source file."""
    stored = run_full_load(spark, data_dir)
    return export_persons_by_source(spark, stored.persons, stored.sources, f"{stored.folder}/persons_csv")


def write_person_files(persons: DataFrame, sources: DataFrame, folder: str) -> DataFrame:
    """One CSV per file source, ``persons-src<id>.csv``, with a header and the
    persons whose winning source it is, by name, then birth date.  Returns the
    written records: ``file_name, record_no, record``.

    The rows are ordered and numbered by many tasks; one task writes each file."""
    file_sources = sources.where(F.col("info.data_item").isNotNull()).select(F.col("id").alias("source_id")).distinct()
    rows = persons.join(broadcast_if_small(file_sources), "source_id", "left_semi").select(
        "source_id", "name", "birthdate", "vatid_cpf"
    )
    numbered = with_consecutive_ids(rows, ["source_id", "name", "birthdate"], "_n")
    firsts = numbered.groupBy("source_id").agg(F.min("_n").alias("_first"))
    body = numbered.join(broadcast_if_small(firsts), "source_id").select(
        "source_id",
        (F.col("_n") - F.col("_first") + 1).alias("record_no"),
        files.csv_record(F.col("name"), F.col("birthdate"), F.col("vatid_cpf")).alias("record"),
    )
    headers = file_sources.select("source_id", F.lit(0).cast("bigint"), F.lit(PERSON_EXPORT_HEADER))
    name = F.concat(F.lit("persons-src"), F.col("source_id").cast("string"), F.lit(".csv")).alias("file_name")
    records = headers.union(body).toDF("source_id", "record_no", "record").select(name, "record_no", "record")
    files.write_named_texts(records, folder)
    return records


def person_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files, then write the persons as CSV files with fixed names."""
    stored = run_full_load(spark, data_dir)
    return write_person_files(stored.persons, stored.sources, f"{stored.folder}/person_files")


@dataclass(frozen=True)
class PersonList:
    """Another authority's file of persons: where it lies, how it is written and how the catalog names it."""

    folder: str
    label: str
    country: str
    authority: str
    name: str
    url: str | None = None
    dialect: Dialect = CANDIDATE_DIALECT
    positions: tuple[tuple[str, int], ...] = (("name", 1), ("birth_raw", 2), ("cpf_raw", 3))


def load_with_person_list(
    spark: SparkSession, data_dir: str, listed: PersonList, out_dir: str, settings: LoadSettings = DEFAULTS
) -> DataFrame:
    """Load the candidate files and another authority's persons into one person
    table.  The list becomes the catalog's last source and keeps the same
    validity rules.  Returns the stored persons."""
    load = CandidateLoad(spark, data_dir, settings)
    entry = [(listed.label, listed.country, listed.authority, listed.name, listed.url)]
    extra = spark.createDataFrame(entry, "label STRING, country STRING, authority STRING, name STRING, url STRING")
    sources = register_sources(load.sources(), extra).checkpoint(eager=True)
    source_id = sources.where(F.col("label") == listed.label).first()["id"]
    records = read_record_files(spark, list_files(spark, listed.folder, "[!_.]*"), listed.dialect)
    staged = staging.pick_fields(records.select("line_id", "raw"), listed.positions, listed.dialect)
    valid = load.valid_of(staged.withColumn("source_id", F.lit(source_id).cast("bigint")))
    persons = identity.resolve_persons(load.valid().unionByName(valid))
    return store_load(sources, identity.stored_person_table(persons), out_dir)[1]
