"""The yearly registry update: catalog, persons, CPFs, summaries and exports,
each built on what the update before it stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.operators import catalog, identity, reports
from cadastro.operators.ids import next_id, with_consecutive_ids
from cadastro.plans.full_load import write_person_files
from cadastro.plans.load import CHECKED_FIELDS, DEFAULTS, CandidateLoad, LoadSettings
from cadastro.session import latest_output_dir, new_output_dir
from cadastro.sinks import files
from cadastro.sources import tables

_JOB = "yearly_update"


def _files_by_label(load: CandidateLoad, sources: DataFrame) -> DataFrame:
    """The load's file sources under the lowest id that bears their label."""
    ids = sources.groupBy("label").agg(F.min("id").alias("id"))
    return load.file_sources().drop("id").join(ids, "label")


def update_registry(
    spark: SparkSession, data_dir: str, sources: DataFrame, registry: DataFrame, out: str, settings: LoadSettings = DEFAULTS
) -> DataFrame:
    """Add the files' new sources and persons to a stored registry, assign
    CPFs over all of it, and store everything under ``out``.

    Stored persons keep their id, source, name and birth date.  The table rules
    are checked on the new rows before anything is written.  Returns the
    stored persons with ``cpf_status``.
    """
    load = CandidateLoad(spark, data_dir, settings)
    refreshed = catalog.refresh_catalog(
        sources, load.numbered_files(), settings.repo_url, settings.authority_name, settings.authority_url
    ).checkpoint(eager=True)
    staged = load.staged(CHECKED_FIELDS, _files_by_label(load, refreshed))
    resolved = identity.resolve_persons(load.valid_of(staged))
    fresh = with_consecutive_ids(identity.new_persons(registry, resolved), None, "id", next_id(registry)).select(
        "id", "source_id", "name", "birthdate", identity.person_info_json().alias("info"), F.col("vatid_cpfs").alias("cpfs"), F.lit(True).alias("_new")
    )
    stored = identity.registry_cpf_lists(registry).select("id", "source_id", "name", "birthdate", "info", "cpfs", F.lit(False).alias("_new"))
    people = identity.assign_cpfs(stored.unionByName(fresh), ["id", "name", "birthdate"], "cpfs").checkpoint(eager=True)

    added = people.where("_new").drop("_new")
    new_sources = refreshed.join(sources.select("id"), "id", "left_anti")
    reports.enforce_constraints(reports.check_constraints(refreshed, added).where(F.col("table_name") == "person"))
    reports.enforce_constraints(reports.check_constraints(new_sources, added).where(F.col("table_name") == "source"))
    reports.enforce_new_ids(registry, added)

    files.write_parquet(refreshed, f"{out}/source")
    columns = ["id", "source_id", "name", "vatid_cpf", "birthdate", "info", "cpf_status"]
    persons = files.write_parquet(people.select(*columns), f"{out}/person")
    files.write_parquet(reports.first_name_frequency(persons), f"{out}/first_names")
    files.write_parquet(reports.source_frequency(persons), f"{out}/source_counts")
    files.write_single_csv(catalog.flatten_sources(refreshed), f"{out}/sources_csv", ["source_id"])
    write_person_files(persons, refreshed, f"{out}/person_files")
    files.write_parquet(spark.range(1), f"{out}/finished")
    return persons


def yearly_registry_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the registry that the last update stored, or the data folder's own the first time."""
    last = latest_output_dir(spark, _JOB, data_dir, "finished/_SUCCESS")
    if last:
        sources, registry = spark.read.parquet(f"{last}/source"), spark.read.parquet(f"{last}/person")
    else:
        sources = catalog.parse_source_info(tables.read_sources(spark, data_dir))
        registry = tables.read_persons(spark, data_dir)
    persons = update_registry(spark, data_dir, sources, registry, new_output_dir(spark, _JOB, data_dir))
    return persons.select("id", "source_id", "name", "birthdate", "vatid_cpf", "cpf_status")
