"""Getting back what validation and broken table rules would lose."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastro.functions.binding import with_bound_columns
from cadastro.functions.cpf import cpf_digits, cpf_from_digits
from cadastro.functions.dates import date_from_numbers, date_tokens, numbers_from_tokens
from cadastro.operators.identity import PERSON_KEY, assign_cpfs, registry_cpf_lists
from cadastro.operators.joins import broadcast_if_small
from cadastro.operators.reports import registry_source_ids
from cadastro.operators.staging import clean_records


def recover_rejected_records(staged: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Each record without a valid CPF or birth date, with the person it belongs to.

    ``matched_by`` tells how: ``birthdate`` where name and birth date are a
    person's, else ``voter_id`` where valid records of that name and voter id
    all agree on one birth date, else NULL.  An empty name matches nobody.
    """
    cleaned = clean_records(staged, as_of_year).select(
        "line_id", "source_id", F.nullif("clean_name", F.lit("")).alias("name"), "birthdate", "cpf", "voter_id"
    )
    cleaned = cleaned.checkpoint(eager=True)  # every record is parsed once
    accepted = F.col("cpf").isNotNull() & F.col("birthdate").isNotNull()
    valid = cleaned.where(accepted & F.col("name").isNotNull())
    persons = valid.select("name", "birthdate").distinct().withColumn("known", F.lit(True))
    voters = (
        valid.where(F.col("voter_id").rlike(r"^[0-9]{12}\z"))
        .groupBy("name", "voter_id")
        .agg(F.min("birthdate").alias("voter_birthdate"), F.max("birthdate").alias("latest"))
        .where(F.col("voter_birthdate") == F.col("latest"))
        .drop("latest")
    )
    found = cleaned.where(~accepted).join(persons, ["name", "birthdate"], "left").join(voters, ["name", "voter_id"], "left")
    matched_by = F.when(F.col("known"), "birthdate").when(F.col("voter_birthdate").isNotNull(), "voter_id")
    return found.select(
        "line_id",
        "source_id",
        F.when(matched_by.isNotNull(), F.col("name")).alias("name"),
        F.when(F.col("known"), F.col("birthdate")).otherwise(F.col("voter_birthdate")).alias("birthdate"),
        matched_by.alias("matched_by"),
    )


def repair_registry(registry: DataFrame, sources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A stored person table made to keep its rules, and the rows set aside with their ``reason``.

    Rows without a birth date or without any catalogued source are set aside.
    The others are merged by exact name and birth date under their lowest id.
    A person gets a CPF when it is their only one and nobody else lists it.
    """
    listed = registry.withColumn("listed", F.array_compact(F.array_append(registry_source_ids(registry), F.col("source_id"))))
    known = (
        listed.select("id", F.explode("listed").alias("source"))
        .join(sources.select(F.col("id").alias("source")), "source", "left_semi")
        .groupBy("id")
        .agg(F.collect_set("source").alias("known"))
    )
    rows = registry_cpf_lists(registry).join(known, "id", "left")
    reason = F.when(F.col("birthdate").isNull(), "birthdate").when(F.col("known").isNull(), "source")
    rows = rows.withColumn("reason", reason).checkpoint(eager=True)

    def merged(column: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(column))))

    people = rows.where(F.col("reason").isNull()).groupBy(*PERSON_KEY)
    people = people.agg(F.min("id").alias("id"), merged("known").alias("source_ids"), merged("cpfs").alias("vatid_cpfs"))
    cpfs = F.when(F.size("vatid_cpfs") > 0, F.col("vatid_cpfs"))
    repaired = assign_cpfs(people, PERSON_KEY).select(
        "id",
        F.array_max("source_ids").alias("source_id"),
        "name",
        "vatid_cpf",
        "birthdate",
        F.struct("source_ids", cpfs.alias("vatid_cpfs")).alias("info"),
    )
    return repaired, rows.where(F.col("reason").isNotNull()).select(*registry.columns, "reason")


# Two digits at the start, or eleven in all.
_MAY_BE_DATE_OR_CPF = r"\A(?:\s*+\d\d|(?:[^0-9]*+[0-9]){11}+[^0-9]*+\z)"


def detect_layouts(scanned: DataFrame, sources: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Per election year, the positions that hold the most valid CPFs and birth dates.

    Every field of every record is tried.  Place 0 stands for the record
    itself, so that records without fields count too.
    """
    years = sources.select(F.col("info.data_item").alias("data_item"), F.col("info.year").alias("year"))
    places = F.posexplode(F.concat(F.array(F.lit("")), F.coalesce("fields", F.array().cast("array<string>"))))
    tried = scanned.join(broadcast_if_small(years.where(F.col("year").isNotNull())), "data_item").select(
        "year", places.alias("place", "value")
    )
    # Only values that may be a date or a CPF are examined; place 0 counts every record.
    possible = (F.length("value") >= 6) & F.col("value").rlike(_MAY_BE_DATE_OR_CPF)
    tried = tried.where((F.col("place") == 0) | possible)
    keep = ["year", "place"]
    bound = with_bound_columns(tried, {"_digits": cpf_digits(F.col("value")), "_tokens": date_tokens(F.col("value"))}, keep)
    numbers = dict(zip(["_day", "_month", "_year"], numbers_from_tokens(F.col("_tokens"))))
    bound = with_bound_columns(bound, {"_cpf": cpf_from_digits(F.col("_digits"))} | numbers, keep)
    counts = bound.groupBy("year", "place").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("_cpf").alias("cpfs"),
        F.count(date_from_numbers(F.col("_day"), F.col("_month"), F.col("_year"), as_of_year)).alias("dates"),
    )

    def best(kind: str) -> Column:
        return F.max(F.when(F.col(kind) > 0, F.struct(F.col(kind).alias("n"), (-F.col("place")).alias("before")))).alias(kind)

    top = counts.groupBy("year").agg(F.max("records").alias("records"), best("cpfs"), best("dates"))
    return top.select(
        "year",
        "records",
        (-F.col("cpfs.before")).alias("cpf_position"),
        F.coalesce("cpfs.n", F.lit(0)).cast("bigint").alias("valid_cpfs"),
        (-F.col("dates.before")).alias("birth_position"),
        F.coalesce("dates.n", F.lit(0)).cast("bigint").alias("valid_birthdates"),
    )
