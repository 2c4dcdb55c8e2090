"""Summaries and data-quality reports over staged records and persons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastro.functions.lists import unpack_json_ints
from cadastro.functions.names import first_word
from cadastro.operators.joins import broadcast_if_small

# Size of the approximate distinct-count sketches: 2**16 buckets, a relative
# standard error near 0.4%, so estimates stay well within 2% of the exact
# count.
APPROX_LG_K = 16


def first_name_frequency(people: DataFrame, name_col: str = "name") -> DataFrame:
    """Rows per first word of the name, ordered by word."""
    return (
        people.select(first_word(F.col(name_col)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("freq"))
        .orderBy("word")
    )


def suspect_first_names(freq: DataFrame, max_freq: int = 1) -> DataFrame:
    """First names that look like typing errors: with an ASCII digit
    (``digit``), or else seen at most ``max_freq`` times (``rare``)."""
    reason = F.when(F.col("word").rlike("[0-9]"), "digit").when(F.col("freq") <= max_freq, "rare")
    return freq.select("word", "freq", reason.alias("reason")).where(F.col("reason").isNotNull())


def registry_source_ids(registry: DataFrame) -> Column:
    """Distinct non-NULL source ids of a stored person's JSON info."""
    ids = unpack_json_ints(F.get_json_object("info", "$.source_ids"))
    return F.array_compact(F.array_distinct(F.coalesce(ids, F.array().cast("array<bigint>"))))


def source_counts(source_lists: DataFrame, list_col: str) -> DataFrame:
    """Rows listing each source id: ``source_id, n``.  Lists must be distinct."""
    return (
        source_lists.select(F.explode(list_col).alias("source_id"))
        .groupBy("source_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("source_id").cast("bigint").alias("source_id"), "n")
    )


def source_frequency(registry: DataFrame) -> DataFrame:
    """Stored persons per contributing source, most used first."""
    lists = registry.select(registry_source_ids(registry).alias("ids"))
    return source_counts(lists, "ids").orderBy(F.desc("n"), "source_id")


def labelled_source_frequency(freq: DataFrame, sources: DataFrame) -> DataFrame:
    """Source counts with the source label, least used first; ids missing
    from the catalog are left out.  The catalog is broadcast when small."""
    labels = sources.select(F.col("id").cast("bigint").alias("source_id"), "label")
    return freq.join(broadcast_if_small(labels), "source_id").select("source_id", "n", "label").orderBy("n", "source_id")


def quality_profile(cleaned: DataFrame) -> DataFrame:
    """One-row data-quality profile of cleaned staged records."""
    valid_name = F.col("clean_name") != ""
    has_cpf = F.col("cpf").isNotNull()
    has_date = F.col("birthdate").isNotNull()
    counts = cleaned.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(valid_name).alias("valid_names"),
        F.count_if(has_date).alias("valid_birthdates"),
        F.count_if(has_cpf).alias("valid_cpfs"),
        F.count_if(has_cpf & has_date).alias("valid_records"),
        F.count_distinct(F.when(valid_name, F.col("clean_name"))).alias("distinct_names"),
        F.count_distinct("source_id").alias("distinct_files"),
        F.count_distinct(F.when(has_date, F.col("clean_name")), F.col("birthdate")).alias("distinct_name_dates"),
        F.count_distinct("cpf").alias("distinct_cpfs"),
    )

    def share(c: str) -> Column:
        return F.try_divide(F.col(c).cast("double"), F.col("records").cast("double"))

    return counts.select(
        *[F.col(c).cast("bigint").alias(c) for c in ["records", "valid_names", "valid_birthdates", "valid_cpfs", "valid_records"]],
        share("valid_names").alias("share_valid_name"),
        share("valid_birthdates").alias("share_valid_birthdate"),
        share("valid_cpfs").alias("share_valid_cpf"),
        *[F.col(c).cast("bigint").alias(c) for c in ["distinct_names", "distinct_files", "distinct_name_dates", "distinct_cpfs"]],
    )


def approx_distinct(col: Column, lg_k: int = APPROX_LG_K) -> Column:
    """Approximate distinct count of non-NULL values (DataSketches HLL).

    The sketch is one binary aggregation buffer merged across partitions,
    so memory per group is fixed by ``lg_k`` whatever the data size."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def _name_date_key(name: Column, birthdate: Column) -> Column:
    # Length-prefixed, so distinct (name, date) pairs never share a key.
    key = F.concat(F.length(name).cast("string"), F.lit(":"), name, F.lit("|"), birthdate.cast("string"))
    return F.when(birthdate.isNotNull(), key)


def approx_quality_profile(cleaned: DataFrame, lg_k: int = APPROX_LG_K) -> DataFrame:
    """Record count with approximate distinct names, name-date pairs and
    CPFs, in one pass with a fixed-size sketch per column."""
    valid_name = F.col("clean_name") != ""
    return cleaned.agg(
        F.count(F.lit(1)).cast("double").alias("records"),
        approx_distinct(F.when(valid_name, F.col("clean_name")), lg_k).alias("approx_distinct_names"),
        approx_distinct(_name_date_key(F.col("clean_name"), F.col("birthdate")), lg_k).alias("approx_distinct_name_dates"),
        approx_distinct(F.col("cpf"), lg_k).alias("approx_distinct_cpfs"),
    )


def approx_distinct_names_by_year(cleaned_with_year: DataFrame, lg_k: int = APPROX_LG_K) -> DataFrame:
    """Per election year, approximate distinct names and valid CPFs."""
    valid_name = F.col("clean_name") != ""
    return cleaned_with_year.groupBy("year").agg(
        approx_distinct(F.when(valid_name, F.col("clean_name")), lg_k).alias("approx_names"),
        approx_distinct(F.col("cpf"), lg_k).alias("approx_cpfs"),
    )


def quality_profile_by_file(cleaned: DataFrame, file_sources: DataFrame) -> DataFrame:
    """Validity counts per catalogued file, zeros for files without records."""
    has_cpf = F.col("cpf").isNotNull()
    has_date = F.col("birthdate").isNotNull()
    per_source = cleaned.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(has_cpf).alias("valid_cpfs"),
        F.count_if(has_date).alias("valid_birthdates"),
        F.count_if(has_cpf & has_date).alias("valid_records"),
    )
    files = file_sources.select(F.col("id").alias("source_id"), F.col("info.data_item").alias("data_item")).where(
        F.col("data_item").isNotNull()
    )
    counts = ["records", "valid_cpfs", "valid_birthdates", "valid_records"]
    return files.join(per_source, "source_id", "left").select(
        F.col("source_id").cast("bigint").alias("source_id"),
        "data_item",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


def birth_date_status_by_year(statuses: DataFrame) -> DataFrame:
    """Per election year, how staged birth dates parse.  ``statuses`` has
    ``year`` and ``status`` columns."""
    kinds = ["parsed", "out_of_range", "impossible", "wrong_shape"]
    return statuses.groupBy("year").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        *[F.count_if(F.col("status") == k).cast("bigint").alias(k) for k in kinds],
    )


# Table rules of the stored source and person tables.
RULES = [
    ("source", "primary_key_id"),
    ("source", "unique_label"),
    ("person", "primary_key_id"),
    ("person", "not_null_source_id"),
    ("person", "not_null_name"),
    ("person", "not_null_birthdate"),
    ("person", "unique_name_birthdate"),
    ("person", "unique_vatid_cpf"),
    ("person", "foreign_key_source_id"),
]


class ConstraintViolation(RuntimeError):
    """Raised before a write when stored tables would break their rules."""


def _duplicated_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose non-NULL key occurs in more than one row (all counted)."""
    complete = df
    for k in keys:
        complete = complete.where(F.col(k).isNotNull())
    return complete.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("v")
    )


def check_constraints(sources: DataFrame, persons: DataFrame) -> DataFrame:
    """Violations per table rule, zeros included."""
    person_nulls = persons.agg(
        F.count_if(F.col("source_id").isNull()).alias("not_null_source_id"),
        F.count_if(F.col("name").isNull()).alias("not_null_name"),
        F.count_if(F.col("birthdate").isNull()).alias("not_null_birthdate"),
    )
    orphans = (
        persons.where(F.col("source_id").isNotNull())
        .join(sources.select(F.col("id").alias("source_id")), "source_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("v"))
    )
    parts = [
        _duplicated_rows(sources, ["id"]).select(F.lit("source").alias("table_name"), F.lit("primary_key_id").alias("rule"), "v"),
        _duplicated_rows(sources, ["label"]).select(F.lit("source"), F.lit("unique_label"), "v"),
        _duplicated_rows(persons, ["id"]).select(F.lit("person"), F.lit("primary_key_id"), "v"),
        person_nulls.select(F.lit("person"), F.lit("not_null_source_id"), F.col("not_null_source_id")),
        person_nulls.select(F.lit("person"), F.lit("not_null_name"), F.col("not_null_name")),
        person_nulls.select(F.lit("person"), F.lit("not_null_birthdate"), F.col("not_null_birthdate")),
        _duplicated_rows(persons, ["name", "birthdate"]).select(F.lit("person"), F.lit("unique_name_birthdate"), "v"),
        _duplicated_rows(persons, ["vatid_cpf"]).select(F.lit("person"), F.lit("unique_vatid_cpf"), "v"),
        orphans.select(F.lit("person"), F.lit("foreign_key_source_id"), "v"),
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.union(p)
    return result.select("table_name", "rule", F.col("v").cast("bigint").alias("violations"))


def enforce_constraints(violations: DataFrame) -> None:
    """Raise :class:`ConstraintViolation` when any rule is broken."""
    broken = violations.where(F.col("violations") > 0).collect()
    if broken:
        detail = ", ".join(f"{r.table_name}/{r.rule}={r.violations}" for r in broken)
        raise ConstraintViolation(f"table rules broken: {detail}")


def enforce_new_ids(stored: DataFrame, new_rows: DataFrame) -> None:
    """Raise :class:`ConstraintViolation` when a new row's id is already stored."""
    if not new_rows.join(stored.select("id"), "id", "left_semi").isEmpty():
        raise ConstraintViolation("table rules broken: person/primary_key_id repeats a stored id")
