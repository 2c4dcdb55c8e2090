"""Writers for the stored tables and the published CSV exports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.sources.storage import join_files

# CSV options for exports: quote only when needed, double quotes inside
# quotes, NULL as an empty field, and no trimming of values.
CSV_EXPORT_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "comment": "\u0001",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a table and return it read back, so later steps start from the
    stored files instead of recomputing the plan."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_single_csv(df: DataFrame, path: str, order_by: list[str], header: bool = True) -> None:
    """One CSV file holding the rows in order.  For small tables only, such
    as the source catalog: the sorted rows are gathered in one task."""
    (
        df.orderBy(*order_by)
        .coalesce(1)
        .write.mode("errorifexists")
        .options(**CSV_EXPORT_OPTIONS)
        .option("header", str(header).lower())
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Headerless (by default) CSV in as many files as partitions."""
    df.write.mode("errorifexists").options(**CSV_EXPORT_OPTIONS).option("header", str(header).lower()).csv(path)


def write_csv_per_key(
    df: DataFrame, path: str, key: str, order_within: list[str | Column], split_keys: bool = False
) -> None:
    """CSV with header in one folder per key value, rows in order.

    By default each key gets a single file, written by one task; the sort
    spills to disk, so a large key costs time, not memory.  With
    ``split_keys`` the rows are dealt by ranges of the whole order, so
    a large key is written by many tasks into consecutive files.
    """
    dealt = df.repartitionByRange(F.col(key), *order_within) if split_keys else df.repartition(key)
    (
        dealt.sortWithinPartitions(key, *order_within)
        .write.mode("errorifexists")
        .options(**CSV_EXPORT_OPTIONS)
        .option("header", "true")
        .partitionBy(key)
        .csv(path)
    )


def write_header_only(spark: SparkSession, folder: str, header: str) -> None:
    """A CSV file holding only a header line, through the Hadoop file system
    of the session (so it works on any shared storage)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(folder.rstrip("/") + "/part-00000-header.csv")
    fs = target.getFileSystem(conf)
    stream = fs.create(target, True)
    try:
        stream.write(bytearray((header + "\n").encode("utf-8")))
    finally:
        stream.close()


def csv_record(*values: Column) -> Column:
    """One CSV record: a text is quoted only when it is empty or holds a comma, a quote or a line break; NULL is nothing."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(F.when((text == "") | text.rlike('[,"\r\n]'), quoted).otherwise(text), F.lit(""))

    return F.concat_ws(",", *[field(v) for v in values])


def _join_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for parts, target in zip(batch["parts"], batch["target"]):
            join_files(list(parts), target, TaskContext.get().taskAttemptId())
        yield batch[["target"]]


def _storage(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _write_sorted_parts(rows: DataFrame, parts: str, key: str, text_col: str, order_within: list[str]) -> dict[str, list[str]]:
    """Text files below ``parts``, each with a range of the whole order, so a
    large key is sorted and written by many tasks.  Returns the files of every
    key's folder in order."""
    order = [key, *order_within]
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(key, text_col)
    dealt.write.mode("errorifexists").partitionBy(key).text(parts)
    fs, path = _storage(rows.sparkSession, parts)
    written: dict[str, list[str]] = {}
    for part in fs.globStatus(path(f"{parts}/{key}=*/part-*")):
        written.setdefault(part.getPath().getParent().getName(), []).append(part.getPath().toString())
    # Parts are numbered in the order of their ranges.
    return {folder: sorted(found, key=_part_number) for folder, found in written.items()}


def _join_all(spark: SparkSession, rows: list[tuple[list[str], str]]) -> None:
    """Copy files one after another into each target, one task per target."""
    if rows:
        named = spark.createDataFrame(rows, "parts ARRAY<STRING>, target STRING").repartition(len(rows))
        named.mapInPandas(_join_parts, "target STRING").collect()


def write_text_per_key(df: DataFrame, path: str, key: str, text_col: str, order_within: list[str]) -> None:
    """UTF-8 text, one line per row, in one file per key value.

    Many tasks sort and write a large key's rows; the sorted parts are then
    copied into its file and removed."""
    spark, parts = df.sparkSession, f"{path}-parts-{uuid.uuid4().hex}"
    fs, to_path = _storage(spark, path)
    if fs.exists(to_path(path)):
        raise FileExistsError(path)
    written = _write_sorted_parts(df, parts, key, text_col, order_within)
    for folder in ["", *written]:
        fs.mkdirs(to_path(f"{path}/{folder}".rstrip("/")))
    _join_all(spark, [(found, f"{path}/{folder}/part-00000.txt") for folder, found in written.items()])
    fs.delete(to_path(parts), True)


def write_named_texts(records: DataFrame, folder: str) -> None:
    """UTF-8 files directly in ``folder``: ``records`` has ``file_name`` (plain
    characters), ``record_no`` and ``record``.

    The rows are dealt by ranges of the whole order, so a large file is sorted
    and written by many tasks, below ``<folder>-parts``.  Tasks then copy the
    sorted parts one after another into the named files.
    """
    spark = records.sparkSession
    written = _write_sorted_parts(records, f"{folder}-parts", "file_name", "record", ["record_no"])
    fs, path = _storage(spark, folder)
    fs.mkdirs(path(folder))
    _join_all(spark, [(found, f"{folder}/{name.split('=', 1)[1]}") for name, found in written.items()])


def _part_number(path: str) -> tuple[int, str]:
    name = path.rsplit("/", 1)[-1]
    return int(name.split("-")[1]), name
