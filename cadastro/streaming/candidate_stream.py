"""Loading candidate records as they arrive (Structured Streaming).

Records stream in from a folder of Parquet files with the ``cand_lines``
columns; the drop-folder catalog is static and joined to every micro-batch
by broadcast.  Three streams are offered:

* persons: a stateful aggregation keyed by (name, birthdate) keeps every
  person's winning source, sources and CPFs in the state store; each batch
  appends the persons it changed to a change log, and the current person
  table is the newest version of each key in that log;
* quality counts: a stateful aggregation counts the records of every CPF, and
  each batch stores the counts it changed, so a batch costs the same however
  many came before;
* rejects: invalid records are appended to a quarantine table through the
  exactly-once file sink.

Progress lives in a checkpoint folder per stream, so a stopped stream
resumes at the first batch it had not committed.  Every per-batch write
overwrites the folder of its own batch id, so a batch replayed after a
failure leaves the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadastro.operators import staging
from cadastro.plans.load import AS_OF_YEAR
from cadastro.session import path_exists, versions

LINES_COLUMNS = "line_id BIGINT, data_item STRING, raw BINARY"


def read_line_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of raw records from the Parquet files of a folder."""
    reader = spark.readStream.schema(LINES_COLUMNS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(stream_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream_writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Persons -------------------------------------------------------------------


def _remove_own(spark: SparkSession, folders: list[str]) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for folder in folders:
        target = path(folder)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def start_person_stream(
    lines: DataFrame,
    file_sources: DataFrame,
    out_dir: str,
    as_of_year: int = AS_OF_YEAR,
    available_now: bool = True,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Keep the person table current while records arrive.

    After every ``compact_every`` batches the changes give way to a snapshot.
    Changes that this run stored are then removed; those of earlier runs stay
    on storage, where reads skip them."""
    valid = staging.valid_records(staging.stage_records(lines, file_sources), as_of_year)
    persons = valid.groupBy("name", "birthdate").agg(
        F.max("source_id").alias("source_id"),
        F.collect_set("source_id").alias("source_ids"),
        F.collect_set("cpf").alias("vatid_cpfs"),
    )

    own_batches: list[int] = []

    def store_changes(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out_dir}/changes/batch_id={batch_id}")
        own_batches.append(batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_person_changes(changed.sparkSession, out_dir)
            _remove_own(changed.sparkSession, [f"{out_dir}/changes/batch_id={b}" for b in own_batches])
            own_batches.clear()

    writer = persons.writeStream.outputMode("update").foreachBatch(store_changes)
    return _start(writer, f"{out_dir}/checkpoint", available_now)


_PERSON_COLUMNS = ["name", "birthdate", "source_id", "source_ids", "vatid_cpfs"]
_CHANGE_SCHEMA = (
    "name STRING, birthdate DATE, source_id BIGINT, source_ids ARRAY<BIGINT>, vatid_cpfs ARRAY<STRING>, batch_id BIGINT"
)


def _changes(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(_CHANGE_SCHEMA).parquet(f"{out_dir}/changes")


def _latest_snapshot(spark: SparkSession, out_dir: str) -> int | None:
    """Highest batch id covered by a complete snapshot, if any."""
    folder = f"{out_dir}/snapshots"
    if not path_exists(spark, folder):
        return None
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(name[len("upto="):]))
    return max(done) if done else None


def _newest_change(spark: SparkSession, out_dir: str, covered: int | None) -> int | None:
    """Highest id of a batch that changed persons after batch ``covered``, if any.

    The folders name their batches, so no more than a row of the newest is needed."""
    changes = _changes(spark, out_dir)
    for batch_id in reversed(versions(spark, f"{out_dir}/changes", "batch_id=")):
        if covered is not None and batch_id <= covered:
            return None
        if changes.where(F.col("batch_id") == batch_id).select("batch_id").head(1):
            return batch_id
    return None


def _versions(spark: SparkSession, out_dir: str, upto: int | None = None) -> DataFrame:
    changes = _changes(spark, out_dir)
    if upto is not None:
        changes = changes.where(F.col("batch_id") <= upto)
    snapshot = _latest_snapshot(spark, out_dir)
    if snapshot is not None and (upto is None or snapshot <= upto):
        stored = spark.read.parquet(f"{out_dir}/snapshots/upto={snapshot}").select(*_PERSON_COLUMNS)
        changes = changes.where(F.col("batch_id") > snapshot).unionByName(
            stored.withColumn("batch_id", F.lit(snapshot))
        )
    return changes


def current_persons(spark: SparkSession, out_dir: str, upto: int | None = None) -> DataFrame:
    """The person table as of the last committed batch (or batch ``upto``):
    the newest version of each (name, birthdate), read from the latest
    snapshot and the changes written after it."""
    newest = _versions(spark, out_dir, upto).groupBy("name", "birthdate").agg(
        F.max_by(F.struct("source_id", "source_ids", "vatid_cpfs"), F.col("batch_id")).alias("p")
    )
    return newest.select(
        "name",
        "birthdate",
        F.col("p.source_id").cast("bigint").alias("source_id"),
        F.array_sort(F.col("p.source_ids")).cast("array<bigint>").alias("source_ids"),
        F.array_sort(F.col("p.vatid_cpfs")).alias("vatid_cpfs"),
    )


def compact_person_changes(spark: SparkSession, out_dir: str) -> int | None:
    """Store the person table as of the newest stored batch as a snapshot, so
    later reads skip the changes up to it.  A snapshot counts once it is
    complete, so the table stays readable if this breaks off.  Returns the
    batch id covered, or None when no batch is stored yet."""
    if not path_exists(spark, f"{out_dir}/changes"):
        return None
    covered = _latest_snapshot(spark, out_dir)
    last = _newest_change(spark, out_dir, covered)
    if last is None:
        return covered
    current_persons(spark, out_dir, upto=last).write.mode("overwrite").parquet(f"{out_dir}/snapshots/upto={last}")
    return last


def last_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The persons of the newest complete snapshot, one row each."""
    covered = _latest_snapshot(spark, out_dir)
    if covered is None:
        return _changes(spark, out_dir).select(*_PERSON_COLUMNS).limit(0)
    return spark.read.parquet(f"{out_dir}/snapshots/upto={covered}").select(*_PERSON_COLUMNS)


# Quality counts --------------------------------------------------------------

_COUNT_SCHEMA = "cpf STRING, records BIGINT, valid_birthdates BIGINT, batch_id BIGINT"


def start_quality_stream(
    lines: DataFrame, file_sources: DataFrame, out_dir: str, as_of_year: int = AS_OF_YEAR, available_now: bool = True
) -> StreamingQuery:
    """Keep data-quality counts current while records arrive."""
    cleaned = staging.clean_records(staging.stage_records(lines, file_sources), as_of_year)
    # Records without a valid CPF form one group, summed up before the shuffle.
    counts = cleaned.groupBy("cpf").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("birthdate").isNotNull()).alias("valid_birthdates")
    )

    def store_counts(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out_dir}/counts/batch_id={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(store_counts)
    return _start(writer, f"{out_dir}/checkpoint", available_now)


def current_quality(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quality counts over every committed batch."""
    stored = spark.read.schema(_COUNT_SCHEMA).parquet(f"{out_dir}/counts")
    newest = stored.groupBy("cpf").agg(F.max_by(F.struct("records", "valid_birthdates"), "batch_id").alias("n"))
    has_cpf = F.col("cpf").isNotNull()
    totals = {
        "records": F.sum("n.records"),
        "valid_cpfs": F.sum(F.when(has_cpf, F.col("n.records"))),
        "valid_birthdates": F.sum("n.valid_birthdates"),
        "valid_records": F.sum(F.when(has_cpf, F.col("n.valid_birthdates"))),
        "distinct_cpfs": F.count("cpf"),
    }
    return newest.agg(*[F.coalesce(total, F.lit(0)).cast("bigint").alias(name) for name, total in totals.items()])


# Rejects ----------------------------------------------------------------------


def start_reject_stream(
    lines: DataFrame, file_sources: DataFrame, out_dir: str, as_of_year: int = AS_OF_YEAR, available_now: bool = True
) -> StreamingQuery:
    """Append invalid records to the quarantine table as they arrive."""
    rejected = staging.rejected_records(staging.stage_records(lines, file_sources), as_of_year)
    writer = rejected.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/rejected")
    return _start(writer, f"{out_dir}/checkpoint", available_now)


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records quarantined by committed batches."""
    return spark.read.parquet(f"{out_dir}/rejected").select("line_id", "source_id", "reason")
