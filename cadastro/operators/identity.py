"""Identity resolution: one person per exact (trimmed name, birth date).

Namesakes born on the same day merge, even with different CPFs, and any
difference in spelling, case or spacing splits a person; every aggregate
here is an ordinary hash aggregation with a map-side partial step, so a
person or CPF that backs a large share of the records is combined on the
map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastro.functions.lists import unpack_json_texts
from cadastro.operators.ids import next_id, with_consecutive_ids
from cadastro.operators.joins import broadcast_if_small

PERSON_KEY = ["name", "birthdate"]


def resolve_persons(valid: DataFrame) -> DataFrame:
    """One row per (name, birthdate): the highest source id, the sorted
    distinct source ids and the sorted distinct CPFs."""
    return valid.groupBy(*PERSON_KEY).agg(
        F.max("source_id").cast("bigint").alias("source_id"),
        F.array_sort(F.collect_set(F.col("source_id").cast("bigint"))).alias("source_ids"),
        F.array_sort(F.collect_set("cpf")).alias("vatid_cpfs"),
    )


def latest_record(valid_with_fields: DataFrame, fields: list[str]) -> DataFrame:
    """Per person key, the whole record with the highest source id, then the
    highest line id.

    Done as an aggregate ``max`` over a struct led by ``(source_id,
    line_id)`` rather than a window, so a very common key is reduced map-side
    instead of being sorted in one task.
    """
    newest = F.max(F.struct("source_id", "line_id", "cpf", *fields)).alias("_newest")
    return valid_with_fields.groupBy(*PERSON_KEY).agg(newest).select(
        *PERSON_KEY,
        F.col("_newest.line_id").alias("line_id"),
        F.col("_newest.source_id").alias("source_id"),
        F.col("_newest.cpf").alias("cpf"),
        *[F.col(f"_newest.{f}").alias(f) for f in fields],
    )


def persons_with_several_cpfs(persons: DataFrame) -> DataFrame:
    """Persons backed by two or more distinct valid CPFs."""
    return persons.where(F.size("vatid_cpfs") >= 2).select(
        *PERSON_KEY, F.size("vatid_cpfs").cast("int").alias("cpf_count"), "vatid_cpfs"
    )


def cpf_claims(persons: DataFrame) -> DataFrame:
    """How many persons list each CPF: ``cpf, persons``."""
    return (
        persons.select(F.explode("vatid_cpfs").alias("cpf"))
        .groupBy("cpf")
        .agg(F.count(F.lit(1)).alias("persons"))
    )


def shared_cpf_report(persons: DataFrame) -> DataFrame:
    """CPFs listed by two or more persons."""
    return cpf_claims(persons).where(F.col("persons") >= 2)


def cpf_name_variants(valid: DataFrame) -> DataFrame:
    """Groups of valid records with the same CPF and birth date but two or
    more distinct names: likely spelling variants of one person."""
    return (
        valid.groupBy("cpf", "birthdate")
        .agg(F.array_sort(F.collect_set("name")).alias("names"), F.count(F.lit(1)).alias("records"))
        .where(F.size("names") >= 2)
    )


def _cpf_status(cpf_list: Column, single_cpf_claims: Column) -> Column:
    return (
        F.when(F.size(cpf_list) >= 2, "multiple")
        .when(single_cpf_claims >= 2, "shared")
        .when(F.size(cpf_list) == 1, "assigned")
    )


def assign_cpfs(people: DataFrame, key: list[str], cpf_list: str = "vatid_cpfs") -> DataFrame:
    """Give each row its CPF when it lists exactly one and no other row lists
    it.  Adds ``cpf_status`` (``multiple``, ``shared``, ``assigned`` or NULL
    for none) and ``vatid_cpf`` (the CPF when ``assigned``).

    ``cpf_list`` must hold distinct, non-NULL CPFs."""
    claims = (
        people.select(F.explode(cpf_list).alias("_cpf"))
        .groupBy("_cpf")
        .agg(F.count(F.lit(1)).alias("_claims"))
    )
    # Rows without exactly one CPF join nothing; a key of their own spreads them over all tasks.
    own_key = F.concat(F.lit("none:"), F.xxhash64(*key).cast("string"))
    single = people.withColumn("_cpf", F.when(F.size(cpf_list) == 1, F.get(F.col(cpf_list), 0)).otherwise(own_key))
    joined = single.join(claims, "_cpf", "left")
    status = _cpf_status(F.col(cpf_list), F.col("_claims"))
    return joined.withColumn("cpf_status", status).withColumn(
        "vatid_cpf", F.when(F.col("cpf_status") == "assigned", F.col("_cpf"))
    ).drop("_cpf", "_claims")


def registry_cpf_lists(registry: DataFrame) -> DataFrame:
    """Stored persons with ``cpfs``: the distinct non-NULL CPFs of their JSON
    info (none for NULL info or a missing key)."""
    listed = unpack_json_texts(F.get_json_object("info", "$.vatid_cpfs"))
    cpfs = F.array_compact(F.array_distinct(F.coalesce(listed, F.array().cast("array<string>"))))
    return registry.withColumn("cpfs", cpfs)


def person_provenance(persons: DataFrame, sources: DataFrame) -> DataFrame:
    """One row per person and contributing source, with the source's file,
    year and state and whether it is the person's winning source."""
    catalog = sources.select(
        F.col("id").alias("source_id"),
        F.col("info.data_item").alias("data_item"),
        F.col("info.year").alias("year"),
        F.col("info.state").alias("state"),
    )
    exploded = persons.select(
        *PERSON_KEY, F.col("source_id").alias("_winner"), F.explode("source_ids").alias("source_id")
    )
    return exploded.join(broadcast_if_small(catalog), "source_id", "left").select(
        *PERSON_KEY,
        "source_id",
        "data_item",
        "year",
        "state",
        (F.col("source_id") == F.col("_winner")).alias("is_winner"),
    )


def repeated_candidacies(persons: DataFrame, sources: DataFrame) -> DataFrame:
    """Persons whose sources cover two or more election years."""
    years = sources.select(F.col("id").alias("source_id"), F.col("info.year").alias("year"))
    exploded = persons.select(*PERSON_KEY, F.explode("source_ids").alias("source_id"))
    return (
        exploded.join(broadcast_if_small(years), "source_id")
        .groupBy(*PERSON_KEY)
        .agg(F.array_sort(F.collect_set("year")).alias("years"))
        .where(F.size("years") >= 2)
        .select(*PERSON_KEY, "years", F.size("years").cast("int").alias("n_years"))
    )


def new_persons(registry: DataFrame, persons: DataFrame) -> DataFrame:
    """Resolved persons whose (name, birthdate) is not stored yet."""
    stored = registry.select(*PERSON_KEY).where(F.col("birthdate").isNotNull())
    return persons.join(stored, PERSON_KEY, "left_anti")


def append_ids(registry: DataFrame, persons: DataFrame, first_id: Column | None = None) -> DataFrame:
    """Ids for new persons, from ``first_id`` or else continuing after the highest stored id."""
    fresh = new_persons(registry, persons)
    return with_consecutive_ids(fresh, None, "id", next_id(registry) if first_id is None else first_id)


def person_info_json(source_ids: str = "source_ids", vatid_cpfs: str = "vatid_cpfs") -> Column:
    return F.to_json(F.struct(F.col(source_ids).alias("source_ids"), F.col(vatid_cpfs).alias("vatid_cpfs")))


def merge_new_persons(
    registry: DataFrame, persons: DataFrame, first_id: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Merge resolved persons into a stored person table.

    Stored rows win and stay as they are (their provenance is not extended);
    new persons are appended with fresh ids, a NULL CPF and JSON info.
    Returns ``(new_rows, merged)``.
    """
    numbered = append_ids(registry, persons, first_id)
    new_rows = numbered.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("source_id").cast("bigint").alias("source_id"),
        "name",
        F.lit(None).cast("string").alias("vatid_cpf"),
        "birthdate",
        person_info_json().alias("info"),
    )
    merged = registry.select(*new_rows.columns).unionByName(new_rows)
    return new_rows, merged


def reconcile(registry: DataFrame, persons: DataFrame) -> DataFrame:
    """Which person keys are stored, resolved from the files, or both."""
    stored = registry.where(F.col("birthdate").isNotNull()).select(*PERSON_KEY).distinct().withColumn("_s", F.lit(True))
    loaded = persons.select(*PERSON_KEY).distinct().withColumn("_f", F.lit(True))
    both = stored.join(loaded, PERSON_KEY, "full_outer")
    status = (
        F.when(F.col("_s") & F.col("_f"), "both")
        .when(F.col("_s"), "registry_only")
        .otherwise("files_only")
    )
    return both.select(*PERSON_KEY, status.alias("status"))


def stored_person_table(persons: DataFrame) -> DataFrame:
    """The person table of a first load: ids 1..N, NULL CPF and the
    provenance lists in ``info``."""
    numbered = with_consecutive_ids(persons, None, "id", 1)
    return numbered.select(
        "id",
        "source_id",
        "name",
        F.lit(None).cast("string").alias("vatid_cpf"),
        "birthdate",
        F.struct("source_ids", "vatid_cpfs").alias("info"),
    )


def yearly_name_cpf(persons: DataFrame, sources: DataFrame) -> DataFrame:
    """The published yearly dataset: per election year, the name and CPF of
    every person seen that year whose CPF could be assigned (exactly one
    CPF, listed by nobody else)."""
    assigned = assign_cpfs(persons, PERSON_KEY).where(F.col("cpf_status") == "assigned")
    years = sources.select(F.col("id").alias("source_id"), F.col("info.year").alias("year"))
    seen = assigned.select("name", "vatid_cpf", F.explode("source_ids").alias("source_id"))
    return (
        seen.join(broadcast_if_small(years), "source_id")
        .select("year", "name", F.col("vatid_cpf").alias("vatID-CPF"))
        .distinct()
    )


def source_person_counts(persons: DataFrame, sources: DataFrame) -> DataFrame:
    """Per file source: persons it backs and persons whose winning source it
    is (zeros included)."""
    backed = persons.select(F.explode("source_ids").alias("source_id")).groupBy("source_id").agg(
        F.count(F.lit(1)).alias("persons")
    )
    won = persons.groupBy("source_id").agg(F.count(F.lit(1)).alias("winners"))
    files = sources.select(
        F.col("id").alias("source_id"),
        F.col("info.data_item").alias("data_item"),
        F.col("info.year").alias("year"),
        F.col("info.state").alias("state"),
    ).where(F.col("data_item").isNotNull())
    return (
        files.join(backed, "source_id", "left")
        .join(won, "source_id", "left")
        .select(
            F.col("source_id").cast("bigint").alias("source_id"),
            "data_item",
            "year",
            "state",
            F.coalesce("persons", F.lit(0)).cast("bigint").alias("persons"),
            F.coalesce("winners", F.lit(0)).cast("bigint").alias("winners"),
        )
    )
