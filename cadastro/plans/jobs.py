"""Runnable jobs: each takes a session and the folder holding the input
tables (``cand_files``, ``cand_lines``, ``person_registry``,
``source_registry``, ``extra_sources``) and returns a DataFrame.

Jobs that store tables or exports write them below
:func:`cadastro.session.output_root` and return the stored rows read back.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.functions import lists
from cadastro.functions.cpf import valid_cpf
from cadastro.functions.dates import birth_date, birth_date_parts
from cadastro.functions.records import decode_latin1, field_bodies
from cadastro.operators import catalog, clusters, identity, recovery, reports, staging, variants
from cadastro.operators.joins import broadcast_if_small
from cadastro.plans import person_store
from cadastro.plans.load import AS_OF_YEAR, CHECKED_FIELDS, CandidateLoad, LoadSettings
from cadastro.session import job_dir, new_output_dir
from cadastro.sinks import files, versions
from cadastro.sources import tables


# Catalog ------------------------------------------------------------------


def file_manifest(spark: SparkSession, data_dir: str, glob: str = catalog.CANDIDATE_GLOB) -> DataFrame:
    """Drop-folder paths whose base name matches the glob, in path order."""
    return catalog.file_manifest(tables.read_listing(spark, data_dir), glob)


def number_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate-glob file numbered from 1 in path order."""
    return CandidateLoad(spark, data_dir).numbered_files()


def parse_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered ``YEAR_UF.txt`` files split into year, state and base name."""
    return CandidateLoad(spark, data_dir).parsed_files()


def source_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the source table: one source per file plus the
    electoral authority."""
    sources = CandidateLoad(spark, data_dir).sources()
    return files.write_parquet(sources, new_output_dir(spark, "source", data_dir))


def register_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the non-file sources to the stored catalog under new ids."""
    return catalog.register_sources(tables.read_sources(spark, data_dir), tables.read_extra_sources(spark, data_dir))


def flatten_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat view of the stored catalog: id, URN, file name, based-on URL."""
    return catalog.flatten_sources(tables.read_sources(spark, data_dir))


def legacy_source_catalog_path_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older ``br;uf:tse:candidatos:year`` labels with the full path."""
    load = CandidateLoad(spark, data_dir)
    parsed = load.parsed_files().join(load.numbered_files(), "id")
    return catalog.legacy_catalog_path_style(parsed, load.settings.repo_url)


def legacy_source_catalog_file_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older ``br:tse:<file name>`` labels from the legacy file list."""
    file_list = catalog.legacy_file_list(tables.read_listing(spark, data_dir))
    return catalog.legacy_catalog_file_style(file_list)


def source_catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add newly arrived files to the stored catalog and store the result."""
    load = CandidateLoad(spark, data_dir)
    s = load.settings
    refreshed = catalog.refresh_catalog(
        tables.read_sources(spark, data_dir), load.numbered_files(), s.repo_url, s.authority_name, s.authority_url
    )
    return files.write_parquet(refreshed, new_output_dir(spark, "source", data_dir))


def source_catalog_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flat catalog of the files as one CSV with a header."""
    flat = catalog.flatten_sources(CandidateLoad(spark, data_dir).sources())
    out = new_output_dir(spark, "sources_csv", data_dir)
    files.write_single_csv(flat, out, ["source_id"])
    return flat


# Records ------------------------------------------------------------------


def delimited_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record parsed into its list of fields."""
    return staging.delimited_scan(tables.read_lines(spark, data_dir))


def select_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight load fields of every record, picked by position."""
    picked = staging.pick_fields(tables.read_lines(spark, data_dir).select("line_id", "raw"))
    return picked.select("line_id", *staging.STAGED_FIELDS)


def transcode_lines(lines: DataFrame) -> DataFrame:
    """Every record decoded from ISO-8859-1, every character kept."""
    return lines.select("line_id", "data_item", decode_latin1(F.col("raw")).alias("text"))


def transcode_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records decoded from ISO-8859-1, written as UTF-8 text per file."""
    texts = transcode_lines(tables.read_lines(spark, data_dir))
    files.write_text_per_key(texts, new_output_dir(spark, "utf8", data_dir), "data_item", "text", ["line_id"])
    return texts


def field_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per file and width (number of fields)."""
    lines = tables.read_lines(spark, data_dir)
    return (
        lines.select("data_item", F.size(field_bodies(staging.decoded_text(lines))).cast("int").alias("width"))
        .groupBy("data_item", "width")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records written more than once in the same file (same bytes)."""
    return staging.duplicate_records(tables.read_lines(spark, data_dir))


def stage_records(spark: SparkSession, data_dir: str, source_ids: Iterable[int] | None = None) -> DataFrame:
    """Records of catalogued files, or of some sources only, tagged with their source id."""
    settings = LoadSettings(source_ids=None if source_ids is None else tuple(source_ids))
    return CandidateLoad(spark, data_dir, settings).staged()


def validate_cpfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw and the checked CPF of every record."""
    picked = staging.pick_fields(tables.read_lines(spark, data_dir).select("line_id", "raw"), [("cpf_raw", 14)])
    return picked.select("line_id", "cpf_raw", valid_cpf(F.col("cpf_raw")).alias("cpf"))


def _birth_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.pick_fields(tables.read_lines(spark, data_dir).select("line_id", "raw"), [("birth_raw", 27)])


def split_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, month and year parts of every record's birth date."""
    return _birth_raw(spark, data_dir).select(
        "line_id", "birth_raw", birth_date_parts(F.col("birth_raw"), AS_OF_YEAR).alias("parts")
    )


def normalize_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's birth date normalized to a date (NULL if impossible)."""
    return _birth_raw(spark, data_dir).select(
        "line_id", "birth_raw", birth_date(F.col("birth_raw"), AS_OF_YEAR).alias("birthdate")
    )


def valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged records with a valid CPF and birth date."""
    return CandidateLoad(spark, data_dir).valid()


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged records dropped by validation, with the reason; stored as a
    quarantine table."""
    rejected = CandidateLoad(spark, data_dir).rejected()
    return files.write_parquet(rejected, new_output_dir(spark, "rejected", data_dir))


def legacy_flagged_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lossless legacy load with a CPF validity flag, stored as a table."""
    flagged = staging.flagged_load(CandidateLoad(spark, data_dir).staged())
    return files.write_parquet(flagged, new_output_dir(spark, "flagged", data_dir))


def legacy_first_name_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-name counts over every record of the lossless legacy load."""
    flagged = staging.flagged_load(CandidateLoad(spark, data_dir).staged())
    return reports.first_name_frequency(flagged, "fullname")


def legacy_consolidated_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy export: numbered file list and every record cut to five
    fields with its file number, both as headerless CSV."""
    listing = tables.read_listing(spark, data_dir)
    file_list = catalog.legacy_file_list(listing)
    lines = tables.read_lines(spark, data_dir)
    numbered = lines.join(
        broadcast_if_small(file_list.select(F.col("id").alias("source_id"), F.col("filename").alias("data_item"))), "data_item"
    )
    picked = staging.pick_fields(numbered.select("line_id", "source_id", "raw"), staging.LEGACY_LAYOUT)
    # Stored once, so that the export and the returned rows don't parse the records twice.
    extract = picked.select(*[n for n, _ in staging.LEGACY_LAYOUT], "source_id").checkpoint(eager=True)
    out = new_output_dir(spark, "legacy_extract", data_dir)
    files.write_csv(file_list.orderBy("id"), out + "/files")
    files.write_csv(extract, out + "/records")
    return extract


# Quality ------------------------------------------------------------------


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row data-quality profile of the staged records."""
    return reports.quality_profile(CandidateLoad(spark, data_dir).cleaned(CHECKED_FIELDS))


def quality_profile_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity counts per catalogued file, including files with no records."""
    load = CandidateLoad(spark, data_dir)
    return reports.quality_profile_by_file(load.cleaned(CHECKED_FIELDS), load.file_sources())


def approx_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct names, name-date pairs and CPFs."""
    return reports.approx_quality_profile(CandidateLoad(spark, data_dir).cleaned(CHECKED_FIELDS))


def _cleaned_with_year(load: CandidateLoad) -> DataFrame:
    return load.cleaned().join(broadcast_if_small(load.source_years()), "source_id")


def approx_distinct_names_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct names and valid CPFs per election year."""
    return reports.approx_distinct_names_by_year(_cleaned_with_year(CandidateLoad(spark, data_dir)))


def birth_date_status_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How staged birth dates parse, per election year of the file."""
    load = CandidateLoad(spark, data_dir)
    statuses = load.staged().join(broadcast_if_small(load.source_years()), "source_id").select(
        "year", staging.birth_date_status(F.col("birth_raw"), AS_OF_YEAR).alias("status")
    )
    return reports.birth_date_status_by_year(statuses)


# Persons ------------------------------------------------------------------


def resolve_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """One person per exact (trimmed name, birth date) with provenance."""
    return CandidateLoad(spark, data_dir).persons()


def latest_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each person key, the newest whole valid record."""
    load = CandidateLoad(spark, data_dir)
    extra = ["election_year", "state", "ballot_name", "voter_id", "sex"]
    cleaned = load.cleaned().where(F.col("cpf").isNotNull() & F.col("birthdate").isNotNull())
    valid = cleaned.select("line_id", "source_id", F.col("clean_name").alias("name"), "cpf", "birthdate", *extra)
    return identity.latest_record(valid, extra)


def persons_with_several_cpfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved persons backed by more than one valid CPF."""
    return identity.persons_with_several_cpfs(CandidateLoad(spark, data_dir).persons())


def shared_cpf_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid CPFs claimed by more than one resolved person."""
    return identity.shared_cpf_report(CandidateLoad(spark, data_dir).persons())


def cpf_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records sharing CPF and birth date under different names."""
    return identity.cpf_name_variants(CandidateLoad(spark, data_dir).valid())


def load_assign_cpf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign CPFs to the resolved persons and store the new snapshot."""
    # Stored first, as the assignment reads the persons twice.
    persons = CandidateLoad(spark, data_dir).persons().checkpoint(eager=True)
    assigned = identity.assign_cpfs(persons, identity.PERSON_KEY)
    stored = files.write_parquet(assigned, new_output_dir(spark, "person_cpf", data_dir))
    return stored.select("name", "birthdate", "vatid_cpf", "cpf_status")


def assign_cpf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign CPFs in the stored person table and store the new snapshot."""
    registry = identity.registry_cpf_lists(tables.read_persons(spark, data_dir))
    assigned = identity.assign_cpfs(registry.drop("vatid_cpf"), ["id"], "cpfs").drop("cpfs")
    stored = files.write_parquet(assigned, new_output_dir(spark, "person_cpf", data_dir))
    return stored.select("id", "vatid_cpf", "cpf_status")


def person_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each resolved person with the files, years and states backing it."""
    load = CandidateLoad(spark, data_dir)
    return identity.person_provenance(load.persons(), load.sources())


def repeated_candidacies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons who ran in several election years."""
    load = CandidateLoad(spark, data_dir)
    return identity.repeated_candidacies(load.persons(), load.file_sources())


def cpf_linked_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons grouped by chains of shared CPFs."""
    return clusters.cpf_linked_clusters(CandidateLoad(spark, data_dir).persons())


def append_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids for newly resolved persons, continuing after the stored maximum."""
    registry = tables.read_persons(spark, data_dir)
    numbered = identity.append_ids(registry, CandidateLoad(spark, data_dir).persons())
    return numbered.select("name", "birthdate", "id")


def incremental_person_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly resolved persons into the stored person table, which begins as the folder's registry."""
    load = CandidateLoad(spark, data_dir)

    def check(stored: DataFrame, new_rows: DataFrame) -> None:
        # The new rows' sources are numbered by the catalog of the files that were just loaded.
        reports.enforce_constraints(reports.check_constraints(load.sources(), new_rows))
        reports.enforce_new_ids(stored, new_rows)

    registry = tables.read_persons(spark, data_dir)
    return person_store.merge_into_store(spark, job_dir(spark, "person", data_dir), registry, load.persons(), check)


def registry_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored versus file-resolved persons: both, registry only, files only."""
    return identity.reconcile(tables.read_persons(spark, data_dir), CandidateLoad(spark, data_dir).persons())


# Registry lists and summaries --------------------------------------------


def unpack_json_ints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored person's JSON source-id list as integers."""
    registry = tables.read_persons(spark, data_dir)
    return registry.select("id", lists.unpack_json_ints(F.get_json_object("info", "$.source_ids")).alias("source_ids"))


def unpack_json_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored person's JSON CPF list as texts."""
    registry = tables.read_persons(spark, data_dir)
    return registry.select("id", lists.unpack_json_texts(F.get_json_object("info", "$.vatid_cpfs")).alias("vatid_cpfs"))


def normalize_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored person's source ids sorted and distinct, with and without
    a trailing NULL."""
    ids = unpack_json_ints(spark, data_dir)
    return ids.select(
        "id",
        lists.normalize_list(F.col("source_ids")).alias("source_ids"),
        lists.normalize_list(F.col("source_ids"), ignore_nulls=True).alias("source_ids_no_nulls"),
    )


def first_name_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored persons per first name."""
    return reports.first_name_frequency(tables.read_persons(spark, data_dir))


def load_first_name_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved persons per first name."""
    return reports.first_name_frequency(CandidateLoad(spark, data_dir).persons())


def suspect_first_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """First names of resolved persons that look like typing errors."""
    return reports.suspect_first_names(load_first_name_frequency(spark, data_dir))


def source_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored persons per contributing source."""
    return reports.source_frequency(tables.read_persons(spark, data_dir))


def labelled_source_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored persons per source with the source label, least used first."""
    freq = reports.source_frequency(tables.read_persons(spark, data_dir))
    return reports.labelled_source_frequency(freq, tables.read_sources(spark, data_dir))


def load_source_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved persons per contributing source, with the label."""
    load = CandidateLoad(spark, data_dir)
    counts = reports.source_counts(load.persons(), "source_ids")
    labels = load.sources().select(F.col("id").alias("source_id"), "label")
    return counts.join(broadcast_if_small(labels), "source_id", "left").select("source_id", "n", "label")


def summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute both summary tables of the person table; both new ones replace the earlier ones at once."""
    registry = tables.read_persons(spark, data_dir)
    out = new_output_dir(spark, "summaries", data_dir)
    names = files.write_parquet(reports.first_name_frequency(registry), out + "/first_names")
    sources = files.write_parquet(reports.source_frequency(registry), out + "/source_counts")
    versions.publish(spark, job_dir(spark, "summaries", data_dir), {"first_names": out + "/first_names", "source_counts": out + "/source_counts"})
    return names.select(F.lit("first_name").alias("summary"), F.col("word").alias("item"), F.col("freq").alias("n")).unionByName(
        sources.select(F.lit("source").alias("summary"), F.col("source_id").cast("string").alias("item"), "n")
    )


def stored_summaries(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The summary tables that the last finished refresh stored, by name; none before the first."""
    stored = versions.latest(spark, job_dir(spark, "summaries", data_dir)) or {}
    return {name: spark.read.parquet(path) for name, path in stored.items()}


def registry_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the source and person table rules."""
    return reports.check_constraints(tables.read_sources(spark, data_dir), tables.read_persons(spark, data_dir))


def publish_name_cpf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly name and CPF dataset, written as one CSV folder per year."""
    load = CandidateLoad(spark, data_dir)
    # Stored first, as the CPF assignment reads the persons twice.
    persons = load.persons().checkpoint(eager=True)
    published = identity.yearly_name_cpf(persons, load.file_sources()).checkpoint(eager=True)
    out = new_output_dir(spark, "name_cpf", data_dir)
    files.write_csv_per_key(published, out, "year", ["name", "vatID-CPF"], split_keys=True)
    return published


def source_person_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file source, persons it backs and persons it wins."""
    load = CandidateLoad(spark, data_dir)
    return identity.source_person_counts(load.persons(), load.file_sources())


# Recovery -----------------------------------------------------------------


def recover_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that validation drops, traced back to the persons they belong to."""
    return recovery.recover_rejected_records(CandidateLoad(spark, data_dir).staged(), AS_OF_YEAR)


def registry_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored person table made to keep its rules; rows beyond repair are stored apart."""
    sources = tables.read_sources(spark, data_dir)
    repaired, quarantined = recovery.repair_registry(tables.read_persons(spark, data_dir), sources)
    repaired = repaired.checkpoint(eager=True)
    checks = reports.check_constraints(sources, repaired)
    reports.enforce_constraints(checks.where(F.col("table_name") == "person"))
    out = new_output_dir(spark, "registry_repair", data_dir)
    files.write_parquet(quarantined, f"{out}/quarantined")
    return files.write_parquet(repaired, f"{out}/person")


def detect_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each election year's files hold the CPF and the birth date."""
    load = CandidateLoad(spark, data_dir)
    return recovery.detect_layouts(staging.delimited_scan(load.lines()), load.file_sources(), AS_OF_YEAR)


def merge_person_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved persons with the spellings of one individual merged; stored as a person table."""
    merged = variants.merge_person_variants(CandidateLoad(spark, data_dir).persons())
    return files.write_parquet(merged, new_output_dir(spark, "individuals", data_dir))
