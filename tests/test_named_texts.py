"""Large files are sorted by many tasks and still come out whole and in order."""

from pathlib import Path

from cadastro.sinks import files
from cadastro.sinks.files import write_named_texts, write_text_per_key


def test_one_large_file_is_written_by_many_tasks(spark, tmp_path):
    rows = [("big.csv", i, f"line {i} é") for i in range(5000)] + [("small.csv", i, "x") for i in range(3)]
    table = spark.createDataFrame(rows, "file_name STRING, record_no BIGINT, record STRING").repartition(6, "record")
    adaptive = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(adaptive, "false")
    try:
        write_named_texts(table, f"{tmp_path}/out")
    finally:
        spark.conf.unset(adaptive)
    assert len(list(Path(f"{tmp_path}/out-parts/file_name=big.csv").glob("part-*"))) > 3
    written = {p.name: p.read_text(encoding="utf-8") for p in Path(f"{tmp_path}/out").iterdir() if not p.name.endswith(".crc")}
    expected = {"big.csv": "", "small.csv": ""}
    for name, _, line in rows:
        expected[name] += line + "\n"
    assert written == expected


def test_no_rows_give_an_empty_folder(spark, tmp_path):
    write_named_texts(spark.createDataFrame([], "file_name STRING, record_no BIGINT, record STRING"), f"{tmp_path}/out")
    assert list(Path(f"{tmp_path}/out").iterdir()) == []


def test_one_large_key_is_sorted_by_many_tasks(spark, tmp_path, monkeypatch):
    # Made-up rows: nearly all belong to one key, with a character that folder names escape.
    rows = [("big:1", i, f"line {i} Ç\r") for i in range(5000)] + [("small", i, "x") for i in range(3)]
    table = spark.createDataFrame(rows, "item STRING, n BIGINT, text STRING").repartition(6, "text")
    joined, join = [], files._join_all
    monkeypatch.setattr(files, "_join_all", lambda session, pairs: (joined.extend(pairs), join(session, pairs)))
    adaptive = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(adaptive, "false")
    try:
        write_text_per_key(table, f"{tmp_path}/out", "item", "text", ["n"])
    finally:
        spark.conf.unset(adaptive)
    assert max(len(parts) for parts, _ in joined) > 3
    written = {p.parent.name: p.read_bytes().decode() for p in Path(f"{tmp_path}/out").glob("*/*.txt")}
    assert written == {"item=big%3A1": "".join(f"line {i} Ç\r\n" for i in range(5000)), "item=small": "x\n" * 3}
    assert [p.name for p in tmp_path.iterdir()] == ["out"]
