"""The candidate load, composed from the operators.

Catalog:  listing -> file_manifest -> number_files -> parse_file_names
          -> source_catalog
Records:  cand_lines -> stage_records (broadcast catalog) -> clean
          -> valid_records -> resolve_persons

Each builder takes the input DataFrames and returns a lazy DataFrame, so
callers can reuse a step or store it.  Everything up to the person
aggregation is one scan-and-project stage; resolve_persons is the first
shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.functions.records import CANDIDATE_DIALECT, Dialect
from cadastro.operators import catalog, identity, staging
from cadastro.operators.joins import broadcast_if_small
from cadastro.sources import tables

# Birth years must be before this year.  Fixed so that loads of the same
# files give the same persons whatever the date they run.
AS_OF_YEAR = 2017


@dataclass(frozen=True)
class LoadSettings:
    """Parameters of a candidate load.

    ``positions`` gives the 1-based position of each field, and
    ``positions_by_year`` those that differ in an election year's files.
    ``source_ids`` limits the load to some sources.
    """

    glob: str = catalog.CANDIDATE_GLOB
    repo_url: str = catalog.DEFAULT_REPO_URL
    authority_name: str = catalog.DEFAULT_AUTHORITY_NAME
    authority_url: str = catalog.DEFAULT_AUTHORITY_URL
    as_of_year: int = AS_OF_YEAR
    positions: Mapping[str, int] = field(default_factory=lambda: dict(staging.CANDIDATE_LAYOUT))
    positions_by_year: Mapping[str, Mapping[str, int]] = field(default_factory=dict)
    source_ids: tuple[int, ...] | None = None
    allow_day_31: bool = False
    reject_repeated_cpfs: bool = False
    dialect: Dialect = CANDIDATE_DIALECT


DEFAULTS = LoadSettings()

# What validation reads of a record; other fields stay unparsed in loads that need only persons.
CHECKED_FIELDS = ("name", "cpf_raw", "birth_raw")


class CandidateLoad:
    """Lazy steps of one load over a data folder holding the input tables."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULTS):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self._numbered: DataFrame | None = None

    # Catalog -------------------------------------------------------------
    def listing(self) -> DataFrame:
        return tables.read_listing(self.spark, self.data_dir)

    def manifest(self) -> DataFrame:
        return catalog.file_manifest(self.listing(), self.settings.glob)

    def numbered_files(self) -> DataFrame:
        # The listing is numbered once per load and stored in the checkpoint
        # folder, so every later step reads the same small table.
        if self._numbered is None:
            self._numbered = catalog.number_files(self.manifest()).checkpoint(eager=True)
        return self._numbered

    def parsed_files(self) -> DataFrame:
        return catalog.parse_file_names(self.numbered_files())

    def file_sources(self) -> DataFrame:
        return catalog.file_sources(self.parsed_files(), self.settings.repo_url)

    def sources(self) -> DataFrame:
        s = self.settings
        return catalog.source_catalog(self.parsed_files(), s.repo_url, s.authority_name, s.authority_url)

    # Records -------------------------------------------------------------
    def lines(self) -> DataFrame:
        return tables.read_lines(self.spark, self.data_dir)

    def staged(self, fields: Sequence[str] = tuple(staging.STAGED_FIELDS), sources: DataFrame | None = None) -> DataFrame:
        """Records of catalogued files with the named fields only.

        ``sources`` are file sources under other ids than the catalog's own."""
        s = self.settings
        own = {(year, name): at for year, places in s.positions_by_year.items() for name, at in places.items() if name in fields}
        layout = [(name, s.positions[name]) for name in fields] + [(f"_{name}_{year}", at) for (year, name), at in own.items()]
        lines, sources = self.lines(), self.file_sources() if sources is None else sources
        if s.source_ids is not None:
            # A filter on the file names reaches the scan, so other files' records are not read.
            chosen = sources.where(F.col("id").isin(list(s.source_ids))).select("info.data_item").collect()
            lines = lines.where(F.col("data_item").isin([r.data_item for r in chosen]))
        records = staging.stage_records(lines, sources, s.source_ids, layout, s.dialect)
        if not own:
            return records
        years = sources.select(F.col("id").alias("source_id"), F.col("info.year").alias("year"))
        records = records.join(broadcast_if_small(years), "source_id")
        for year, name in own:
            records = records.withColumn(name, F.when(F.col("year") == year, F.col(f"_{name}_{year}")).otherwise(F.col(name)))
        return records.select("line_id", "source_id", *fields)

    def _rules(self) -> tuple[int, bool, bool]:
        return self.settings.as_of_year, self.settings.allow_day_31, self.settings.reject_repeated_cpfs

    def cleaned(self, fields: Sequence[str] = tuple(staging.STAGED_FIELDS)) -> DataFrame:
        return staging.clean_records(self.staged(fields), *self._rules())

    def valid_of(self, staged: DataFrame) -> DataFrame:
        """Staged records of any origin that keep this load's rules."""
        return staging.valid_records(staged, *self._rules())

    def valid(self) -> DataFrame:
        return self.valid_of(self.staged(CHECKED_FIELDS))

    def rejected(self) -> DataFrame:
        return staging.rejected_records(self.staged(CHECKED_FIELDS), *self._rules())

    def persons(self) -> DataFrame:
        return identity.resolve_persons(self.valid())

    def source_years(self) -> DataFrame:
        """``source_id, year`` of every file source."""
        return self.file_sources().select(F.col("id").alias("source_id"), F.col("info.year").alias("year"))
