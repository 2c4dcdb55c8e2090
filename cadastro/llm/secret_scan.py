"""Secret scan: find credentials in text and tell live ones from copied examples.

Patterns find candidates with their positions.  The corpus then shows how each
candidate is used: one that many owners or many repositories of one owner hold is
an example from a manual, while one that looks random and stays with a few is
treated as live.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastro.llm.rows import free_name, row_key
from cadastro.operators.joins import BROADCAST_MAX_ROWS
from cadastro.session import checkpoint_dir

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds of candidates in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "issued", "random")
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
#: Tokens whose first letters name the service that issued them, and signed web tokens.
ISSUED = r"(?:gh[opsur]_|glpat-|sk-|sk_live_|rk_live_|xox[abprs]-|AIza|eyJ)[A-Za-z0-9_.-]{16,}"
#: Long runs of letters and digits with lower case, upper case and digits mixed.
RANDOM = r"(?<![A-Za-z0-9+/_-])(?=[a-z+/_-]*[A-Z0-9])[A-Za-z0-9+/_-]{24,}"
LEAST_ASSIGNED = 12
#: A candidate held by so many different owners is a copied example.
EXAMPLE_OWNERS = 5
#: So is one held by so many repositories for each of its owners.
EXAMPLE_REPOSITORIES = 10
#: Distinct characters of a value that looks random.
RANDOM_CHARACTERS = 8
#: Spans whose places are added up one by one; longer lists are added up in parts of this size.
CHUNK = 300
REDACTED = "<secret>"

_SPAN = "struct<start:int,kind:int,end:int,value:string>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spans(text: Column, pattern: str, kind: str, value_group: int = 0) -> Column:
    """Matches of a pattern, leftmost first, with their places in code points.

    The text between matches and the matches themselves alternate, so adding
    up their lengths gives each match's place: first within chunks of matches,
    then over the chunks, so that long lists aren't copied at every step.
    """
    number = F.lit(KINDS.index(kind))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["between"])
        end = start + F.length(piece["found"])
        span = F.struct(start.alias("start"), number.alias("kind"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span.cast(_SPAN)).alias("spans"))

    def join(done: Column, chunk: Column) -> Column:
        moved = F.transform(
            chunk["spans"],
            lambda s: F.struct(
                (s["start"] + done["at"]).alias("start"), s["kind"].alias("kind"), (s["end"] + done["at"]).alias("end"), s["value"].alias("value")
            ),
        )
        return F.struct((done["at"] + chunk["at"]).alias("at"), F.concat(done["spans"], moved.cast(f"array<{_SPAN}>")).alias("spans"))

    def place(pieces: Column) -> Column:
        # The last piece is the text after the last match.
        chunks = F.sequence(F.lit(0), F.floor((F.size(pieces) - 2) / CHUNK).cast("int"))
        within = F.transform(chunks, lambda c: F.aggregate(_chunk(pieces, c), nothing, add))
        return F.aggregate(within, nothing, join)["spans"]

    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("between"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"),
    )
    return F.when(text.rlike(pattern), _once(pieces, place)).otherwise(nothing["spans"])


def _chunk(pieces: Column, number: Column) -> Column:
    return F.slice(pieces, number * CHUNK + 1, F.least(F.lit(CHUNK), F.size(pieces) - 1 - number * CHUNK))


def candidates(text: Column) -> Column:
    """All candidates of a text as an array of spans with ``start``, ``kind``, ``end`` and secret ``value``."""

    def mixed(span: Column) -> Column:
        value = span["value"]
        return value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9].*[0-9]")

    found = [
        F.filter(_spans(text, ASSIGNED, "assign", 2), lambda s: F.length(s["value"]) >= LEAST_ASSIGNED),
        _spans(text, ACCESS_KEY, "access"),
        _spans(text, HEX, "hex"),
        _spans(text, ISSUED, "issued"),
        F.filter(_spans(text, RANDOM, "random"), mixed),
    ]
    return F.array_sort(F.concat(*found))


def looks_secret(kind: Column, value: Column) -> Column:
    """Whether a candidate could be a credential by its looks.

    Tokens of known services are; assigned values and random strings need
    letters, digits and many distinct characters.  Hexadecimal strings on
    their own are checksums and commit ids.
    """
    varied = F.size(F.array_distinct(F.split(value, ""))) >= RANDOM_CHARACTERS
    random = value.rlike("[A-Za-z]") & value.rlike("[0-9]") & varied
    return F.when(kind.isin("access", "issued"), F.lit(True)).when(kind == "hex", F.lit(False)).otherwise(random)


def scan(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    owner_column: str = "source",
    repository_column: str = "doc_id",
    example_owners: int = EXAMPLE_OWNERS,
    example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``row_key``, and ``spans`` of candidates with a verdict.

    Each span has its ``start`` and ``end`` in code points, ``kind``, secret
    ``value``, the numbers of ``owners`` and ``repositories`` that hold the
    value anywhere in ``docs``, and ``live``: whether it looks like a secret,
    fewer than ``example_owners`` owners hold it, and fewer than
    ``example_repositories`` repositories for each of them.  NULL text counts as empty, a NULL
    owner or repository as one of its own.  Repeated rows give repeated
    results but do not add owners.  An empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(
        F.col(id_column).alias("id"),
        row_key(id_column, text_column, owner_column, repository_column).alias("key"),
        F.coalesce(F.col(owner_column).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository_column).cast("string"), F.lit("")).alias("repository"),
        candidates(F.coalesce(F.col(text_column), F.lit(""))).alias("found"),
    ).checkpoint(eager=True)
    holding = rows.where(F.size("found") > 0)
    each = holding.dropDuplicates(["key"]).select("key", "owner", "repository", F.explode("found").alias("span"))
    each = each.withColumn("hash", F.sha2(F.col("span")["value"], 256))
    # Counted step by step, so that a value copied everywhere is reduced before it is gathered.
    places = each.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("one"))
    by_owner = places.groupBy("hash", "owner").agg(F.count("one").alias("places"))
    by_repository = places.groupBy("hash", "repository").agg(F.lit(1).alias("one")).groupBy("hash")
    usage = (
        by_owner.groupBy("hash")
        .agg(F.count(F.lit(1)).alias("owners"))
        .join(by_repository.agg(F.count("one").alias("repositories")), "hash")
    )
    names = F.array(*[F.lit(k) for k in KINDS])
    judged = each.join(usage, "hash").select(
        "key",
        F.struct(
            F.col("span")["start"].alias("start"),
            F.col("span")["kind"].alias("order"),
            F.col("span")["end"].alias("end"),
            F.get(names, F.col("span")["kind"]).alias("kind"),
            F.col("span")["value"].alias("value"),
            "owners",
            "repositories",
            (
                looks_secret(F.get(names, F.col("span")["kind"]), F.col("span")["value"])
                & (F.col("owners") < example_owners)
                & (F.col("repositories") < example_repositories * F.col("owners"))
            ).alias("live"),
        ).alias("span"),
    )
    by_row = judged.groupBy("key").agg(F.array_sort(F.collect_list("span")).alias("spans"))
    none = F.array().cast(by_row.schema["spans"].dataType)
    return rows.join(by_row, "key", "left").select(
        F.col("id").alias(id_column), F.col("key").alias("row_key"), F.coalesce("spans", none).alias("spans")
    )


def _redacted(text: Column, secrets: Column) -> Column:
    """A text without the given places (``start``, ``end``; sorted, some may overlap)."""

    def cut(done: Column, secret: Column) -> Column:
        before = F.substr(text, done["at"] + 1, F.greatest(secret["start"] - done["at"], F.lit(0)))
        parts = F.when(
            secret["start"] >= done["at"], F.concat(done["parts"], F.array(before, F.lit(REDACTED)))
        ).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], secret["end"]).alias("at"), parts.alias("parts"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    done = F.aggregate(secrets, nothing, cut, lambda d: F.concat(F.array_join(d["parts"], ""), F.substr(text, d["at"] + 1, F.length(text))))
    return done


def redact_live(docs: DataFrame) -> DataFrame:
    """``docs`` with each live secret replaced by ``<secret>`` in ``text``, and ``n_chars`` brought up to date.

    Only the found places change: of an assignment its value.  Copied examples
    stay, as do all other columns and rows.
    """
    key, places = free_name(docs, "row_key"), free_name(docs, "places")
    live = F.transform(
        F.filter("spans", lambda s: s["live"]), lambda s: F.struct((s["end"] - F.length(s["value"])).alias("start"), s["end"].alias("end"))
    )
    found = scan(docs).select(F.col("row_key").alias(key), F.array_sort(live).alias(places)).where(F.size(places) > 0)
    found = found.dropDuplicates([key]).checkpoint(eager=True)
    size = found.agg(F.count(F.lit(1)) + F.coalesce(F.sum(F.size(places)), F.lit(0))).first()[0]
    if size <= BROADCAST_MAX_ROWS:  # then the texts needn't be shuffled
        found = F.broadcast(found)
    rows = docs.withColumn(key, row_key("doc_id", "text", "source", "doc_id")).join(found, key, "left")
    text = F.when(F.col(places).isNull(), F.col("text")).otherwise(_redacted(F.col("text"), F.col(places)))
    rows = rows.withColumn("text", text)
    length = F.when(F.col(places).isNull(), F.col("n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.withColumn("n_chars", length).select(*[f"`{c}`" for c in docs.columns])
