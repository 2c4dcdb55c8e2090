"""From raw records to staged, cleaned and validated candidate rows.

``stage_records`` tags every record of a catalogued file with its source id
and its picked fields; ``clean_records`` adds the trimmed name, the checked
CPF and the normalized birth date; ``valid_records`` keeps rows with both a
valid CPF and a valid birth date, and ``rejected_records`` says why the
others were dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastro.functions.binding import with_bound_columns
from cadastro.operators.joins import broadcast_if_small
from cadastro.functions.cpf import cpf_digits, cpf_from_digits, valid_cpf
from cadastro.functions.dates import birth_date_parts, date_from_numbers, date_from_parts, date_tokens, numbers_from_tokens
from cadastro.functions.names import trim_spaces
from cadastro.functions.records import (
    CANDIDATE_DIALECT,
    Dialect,
    decode_latin1,
    field_at,
    field_bodies,
    is_plain,
    joined_values,
    plain_values,
    split_fields,
    strip_line_end,
    unescape_field,
)

# The fields of a candidate record used by the load, with their 1-based
# positions in the electoral court's layout.
CANDIDATE_LAYOUT: list[tuple[str, int]] = [
    ("election_year", 3),
    ("state", 6),
    ("name", 11),
    ("cpf_raw", 14),
    ("birth_raw", 27),
    ("ballot_name", 15),
    ("voter_id", 28),
    ("sex", 31),
]
STAGED_FIELDS = [name for name, _ in CANDIDATE_LAYOUT]

# The five fields of the legacy extract (1-based positions).
LEGACY_LAYOUT: list[tuple[str, int]] = [
    ("election_year", 3),
    ("state", 6),
    ("name", 11),
    ("birth_raw", 27),
    ("voter_id", 28),
]


def decoded_text(lines: DataFrame) -> Column:
    """Decoded record text without its line end."""
    return strip_line_end(decode_latin1(F.col("raw")))


def delimited_scan(lines: DataFrame) -> DataFrame:
    """Every record as its list of fields: ``line_id, data_item, fields``."""
    return lines.select("line_id", "data_item", split_fields(decoded_text(lines)).alias("fields"))


def select_positions(records: DataFrame, layout: Sequence[tuple[str, int]], fields_col: str = "fields") -> DataFrame:
    """Pick fields by 1-based position into named columns.

    Positions may repeat; one beyond the record's width, or below 1, gives
    NULL, so short and blank records survive."""
    keep = [c for c in records.columns if c != fields_col]
    return records.select(*keep, *[field_at(F.col(fields_col), p).alias(n) for n, p in layout])


def pick_fields(
    lines: DataFrame, layout: Sequence[tuple[str, int]] = CANDIDATE_LAYOUT, dialect: Dialect = CANDIDATE_DIALECT
) -> DataFrame:
    """Parse raw records and keep only the picked fields.

    Equivalent to ``select_positions(delimited_scan(lines))`` but unquotes
    only the picked fields instead of every field of the record.
    """
    keep = [c for c in lines.columns if c != "raw"]
    text = with_bound_columns(lines, {"_text": F.decode(F.col("raw"), dialect.charset)}, keep)
    line = with_bound_columns(text, {"_line": strip_line_end(F.col("_text"))}, keep)
    joined = with_bound_columns(line, {"_joined": joined_values(F.col("_line"), dialect)}, [*keep, "_line"])
    told = with_bound_columns(joined, {"_plain": is_plain(F.col("_joined"), dialect)}, [*keep, "_line", "_joined"])
    # Nothing after the last picked field is cut off a plainly quoted record.
    last = max([1, *[p for _, p in layout]])
    cut = F.when(F.col("_plain"), plain_values(F.col("_joined"), last)).otherwise(field_bodies(F.col("_line"), dialect))
    bodies = with_bound_columns(told, {"_bodies": cut}, [*keep, "_plain"])
    # One expression for all fields, as one for each makes generated code too long to be compiled.
    chosen = F.array(*[field_at(F.col("_bodies"), p) for _, p in layout])
    unescaped = F.transform(chosen, lambda body: unescape_field(body, dialect))
    values = with_bound_columns(bodies, {"_values": F.when(F.col("_plain"), chosen).otherwise(unescaped)}, keep)
    return values.select(*keep, *[F.get("_values", i).alias(n) for i, (n, _) in enumerate(layout)])


def stage_records(
    lines: DataFrame,
    sources: DataFrame,
    source_ids: Iterable[int] | None = None,
    layout: Sequence[tuple[str, int]] = CANDIDATE_LAYOUT,
    dialect: Dialect = CANDIDATE_DIALECT,
) -> DataFrame:
    """Tag every record of a catalogued file with its source id and its
    picked fields.

    ``sources`` is the catalog with ``info.data_item``; records of files
    outside it are left out.  The catalog has one row per file, so it is
    broadcast; ``source_ids`` optionally limits the load to some sources.
    """
    files = sources.select(F.col("id").alias("source_id"), F.col("info.data_item").alias("data_item")).where(
        F.col("data_item").isNotNull()
    )
    if source_ids is not None:
        files = files.where(F.col("source_id").isin(list(source_ids)))
    tagged = lines.join(broadcast_if_small(files), "data_item")
    picked = pick_fields(tagged.select("line_id", "source_id", "raw"), layout, dialect)
    return picked.select("line_id", F.col("source_id").cast("bigint").alias("source_id"), *[n for n, _ in layout])


def clean_records(
    staged: DataFrame, as_of_year: int | None = None, allow_day_31: bool = False, reject_repeated: bool = False
) -> DataFrame:
    """Add ``clean_name`` (trimmed, NULL as ``''``), ``cpf`` and
    ``birthdate`` to staged records.

    ``allow_day_31`` accepts births on a 31st, and ``reject_repeated`` refuses
    CPFs of eleven equal digits.

    Each intermediate (CPF digits, date tokens, day, month and year) is bound
    once and read by the next step, so every regular expression runs once per
    record and the generated code stays short enough to be compiled.
    """
    keep = staged.columns
    step1 = with_bound_columns(
        staged,
        {
            "clean_name": F.coalesce(trim_spaces(F.col("name")), F.lit("")),
            "_digits": cpf_digits(F.col("cpf_raw")),
            "_tokens": date_tokens(F.col("birth_raw")),
        },
    )
    keep = keep + ["clean_name"]
    step2 = with_bound_columns(step1, {"cpf": cpf_from_digits(F.col("_digits"), reject_repeated)}, keep + ["_tokens"])
    keep = keep + ["cpf"]
    numbers = dict(zip(["_day", "_month", "_year"], numbers_from_tokens(F.col("_tokens"))))
    step3 = with_bound_columns(step2, numbers, keep)
    born = date_from_numbers(F.col("_day"), F.col("_month"), F.col("_year"), as_of_year, allow_day_31)
    return with_bound_columns(step3, {"birthdate": born}, keep)


def valid_records(
    staged: DataFrame, as_of_year: int | None = None, allow_day_31: bool = False, reject_repeated: bool = False
) -> DataFrame:
    """Staged records whose CPF and birth date are both valid.

    Columns ``line_id, source_id, name, cpf, birthdate``; repeated records
    stay separate rows and names are never validated.
    """
    cleaned = clean_records(staged, as_of_year, allow_day_31, reject_repeated)
    return cleaned.where(F.col("cpf").isNotNull() & F.col("birthdate").isNotNull()).select(
        "line_id", "source_id", F.col("clean_name").alias("name"), "cpf", "birthdate"
    )


def rejection_reason(cpf: Column, birthdate: Column) -> Column:
    return (
        F.when(cpf.isNull() & birthdate.isNull(), "both")
        .when(cpf.isNull(), "cpf")
        .when(birthdate.isNull(), "birthdate")
    )


def rejected_records(
    staged: DataFrame, as_of_year: int | None = None, allow_day_31: bool = False, reject_repeated: bool = False
) -> DataFrame:
    """Staged records dropped by validation, with the reason: ``cpf``,
    ``birthdate`` or ``both``."""
    cleaned = clean_records(staged, as_of_year, allow_day_31, reject_repeated)
    return (
        cleaned.select("line_id", "source_id", rejection_reason(F.col("cpf"), F.col("birthdate")).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def birth_date_status(raw: Column, as_of_year: int | None = None) -> Column:
    """How a raw birth date parses: ``parsed``, ``out_of_range``,
    ``impossible`` or ``wrong_shape``."""
    parts = birth_date_parts(raw, as_of_year)

    def status(p: Column) -> Column:
        return (
            F.when(p.isNull(), "wrong_shape")
            .when(F.size(p) == 0, "out_of_range")
            .when(date_from_parts(p).isNull(), "impossible")
            .otherwise("parsed")
        )

    return F.get(F.transform(F.array(parts), status), 0)


def flagged_load(staged: DataFrame) -> DataFrame:
    """Lossless legacy load: every staged record with its raw fields and a
    CPF validity flag, no filter or grouping."""
    return staged.select(
        "line_id",
        F.col("name").alias("fullname"),
        F.col("birth_raw").alias("bdate"),
        F.col("source_id").alias("fonte_id"),
        F.col("election_year").alias("year"),
        "state",
        F.col("cpf_raw").alias("cpf"),
        valid_cpf(F.col("cpf_raw")).isNotNull().alias("cpfcheck"),
    )


# Largest candidate table (in rows) that duplicate_records broadcasts; about
# 40 bytes per row, so at most a few hundred megabytes per executor.
DUPLICATE_BROADCAST_ROWS = 5_000_000


def duplicate_records(lines: DataFrame, broadcast_rows: int = DUPLICATE_BROADCAST_ROWS) -> DataFrame:
    """Records written more than once in the same file: ``data_item, text,
    copies, first_line_id``.

    Records are first grouped on a 64-bit hash and the length of their
    bytes, so only those 12 bytes and the file name cross the shuffle.  The
    candidate groups are stored and counted; when they are few enough they
    are broadcast to pick the repeated records where they lie, otherwise an
    ordinary join does it.  The candidates' bytes are then grouped exactly,
    so a hash collision never merges different records.
    """
    keyed = lines.select(
        "line_id",
        "data_item",
        "raw",
        F.xxhash64("data_item", "raw").alias("_h"),
        F.length("raw").alias("_n"),
    )
    candidates = (
        keyed.groupBy("data_item", "_h", "_n")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1)
        .select("data_item", "_h", "_n")
        .checkpoint(eager=True)
    )
    repeated = keyed.join(broadcast_if_small(candidates, broadcast_rows), ["data_item", "_h", "_n"], "left_semi")
    return (
        repeated.groupBy("data_item", "raw")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line_id"))
        .where(F.col("copies") > 1)
        .select("data_item", decode_latin1(F.col("raw")).alias("text"), "copies", "first_line_id")
    )
