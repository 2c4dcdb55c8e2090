"""Archive scan, record reports and file exports: round trips through the
written files."""

import csv
import re
import glob
import io
import tempfile
import zipfile
from collections import Counter

from pyspark.sql import functions as F

from cadastro.plans import jobs
from cadastro.plans.full_load import PERSON_EXPORT_HEADER, export_persons_by_source, run_full_load
from cadastro.sinks.files import write_single_csv, write_text_per_key
from cadastro.sources.archive import archive_scan, split_records
from cadastro.sources.tables import read_lines, read_table
from tests.brute import fields


def test_split_records_respects_quoted_line_ends():
    data = b'a;"x\r\ny"\r\n\r\n"q""\r";b\r\r\nlast'
    for size in (1, 3, 1000):
        chunks = [data[i:i + size] for i in range(0, len(data), size)]
        assert list(split_records(iter(chunks))) == [b'a;"x\r\ny"', b"", b'"q""\r";b\r', b"last"]


def test_archive_scan_equals_record_scan(spark, medium):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = read_lines(spark, medium).orderBy("line_id").collect()
    by_year = {}
    for r in lines:
        year = r.data_item.split("_")[2][:4]
        by_year.setdefault(year, {}).setdefault(r.data_item, []).append(bytes(r.raw))
    for year, members in by_year.items():
        with zipfile.ZipFile(f"{folder}/consulta_cand_{year}.zip", "w", zipfile.ZIP_DEFLATED) as zf:
            for name, raws in members.items():
                zf.writestr(name, b"".join(raw + b"\r\n" for raw in raws))
    got = {(r.member, r.record_no): r.fields for r in archive_scan(spark, folder).collect()}
    expected = {}
    for year, members in by_year.items():
        for name, raws in members.items():
            if name.endswith(".txt"):
                for i, raw in enumerate(raws, 1):
                    expected[(name, i)] = fields(raw)
    assert got == expected


def test_duplicate_lines_and_widths(spark, medium):
    lines = read_lines(spark, medium).collect()
    groups = {}
    for r in lines:
        groups.setdefault((r.data_item, bytes(r.raw)), []).append(r.line_id)
    expected = sorted(
        (item, raw.decode("latin-1"), len(ids), min(ids)) for (item, raw), ids in groups.items() if len(ids) > 1
    )
    got = sorted(tuple(r) for r in jobs.duplicate_lines(spark, medium).collect())
    assert got == expected
    widths = Counter((r.data_item, len(fields(bytes(r.raw)))) for r in lines)
    got_widths = {(r.data_item, r.width): r.records for r in jobs.field_width_profile(spark, medium).collect()}
    assert got_widths == dict(widths)


def test_transcoded_files_hold_the_records_in_order(spark, small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/utf8"
    texts = jobs.transcode_lines(read_lines(spark, small))
    write_text_per_key(texts, out, "data_item", "text", ["line_id"])
    lines = read_lines(spark, small).orderBy("line_id").collect()
    per_item = {}
    for r in lines:
        per_item.setdefault(r.data_item, []).append(bytes(r.raw).decode("latin-1"))
    for item, records in per_item.items():
        parts = sorted(glob.glob(f"{out}/data_item={item}/*.txt"))
        assert len(parts) == 1
        with open(parts[0], encoding="utf-8", newline="") as f:
            assert f.read() == "".join(t + "\n" for t in records)
    assert texts.count() == len(lines)


def test_source_export_is_one_ordered_csv(spark, small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/sources"
    flat = jobs.catalog.flatten_sources(jobs.CandidateLoad(spark, small).sources())
    write_single_csv(flat, folder, ["source_id"])
    parts = glob.glob(f"{folder}/*.csv")
    assert len(parts) == 1
    with open(parts[0], newline="") as f:
        rows = list(csv.reader(f))
    assert rows[0] == ["source_id", "urn", "data_item", "isBasedOnUrl"]
    ids = [int(r[0]) for r in rows[1:]]
    assert ids == sorted(ids) and len(ids) == flat.count()
    assert rows[-1][2] == ""


def test_person_export_writes_each_person_once(spark, small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stored = run_full_load(spark, small, out + "/load")
    counts = export_persons_by_source(spark, stored.persons, stored.sources, out + "/csv")
    per_source = {r.source_id: r.persons for r in counts.collect()}
    assert sum(per_source.values()) == stored.persons.count()
    written = 0
    for source_id, n in per_source.items():
        parts = glob.glob(f"{out}/csv/source_id={source_id}/*.csv")
        assert len(parts) == 1, source_id
        with open(parts[0], newline="") as f:
            text = f.read()
        rows = list(csv.reader(io.StringIO(text)))
        assert text.startswith(PERSON_EXPORT_HEADER + "\n")
        body = rows[1:]
        assert len(body) == n
        assert body == sorted(body, key=lambda r: (r[0].encode("utf-8"), r[1]))
        assert all(r[2] == "" for r in body)
        assert all(re.fullmatch(r"\d{4}-\d{2}-\d{2}", r[1]) for r in body)
        written += len(body)
    assert written == stored.persons.count()
    assert min(per_source.values()) == 0
    assert stored.persons.where(F.col("vatid_cpf").isNotNull()).count() == 0


def _write_candidate_folder(spark, folder, data_dir):
    """The stored records written back as one file per data item, records
    separated by LF (CRLF files keep their CR)."""
    import os

    os.makedirs(folder, exist_ok=True)
    per_item = {}
    for r in read_lines(spark, data_dir).orderBy("line_id").collect():
        per_item.setdefault(r.data_item, []).append(bytes(r.raw))
    for item, raws in per_item.items():
        with open(f"{folder}/{item}", "wb") as f:
            f.write(b"".join(raw + b"\n" for raw in raws))
    listed = read_table(spark, data_dir, "cand_files").collect()
    for r in listed:
        name = r.path.rsplit("/", 1)[-1]
        if name not in per_item:
            open(f"{folder}/{name}", "wb").close()
    return per_item


def test_duplicate_records_without_broadcast(spark, medium):
    from cadastro.operators.staging import duplicate_records

    lines = read_lines(spark, medium)
    assert sorted(tuple(r) for r in duplicate_records(lines, broadcast_rows=0).collect()) == sorted(
        tuple(r) for r in duplicate_records(lines).collect()
    )


def test_split_records_after_a_closing_quote():
    # Made-up bytes: a backslash right after a closing quote is literal, so the
    # line end that follows ends the record.
    assert list(split_records(iter([b'"a"\\\n"b"\n']), b"\n")) == [b'"a"\\', b'"b"']
    assert list(split_records(iter([b'"a"\\\r\n"b"\r\n']))) == [b'"a"\\', b'"b"']
    assert list(split_records(iter([b'a\\\nb\n']), b"\n")) == [b'a\\\nb']


def test_person_export_can_sort_by_portuguese_collation(spark):
    import datetime

    # Made-up persons and catalog.
    persons = spark.createDataFrame(
        [(1, 7, "ZÉ", None, datetime.date(1970, 1, 1)), (2, 7, "ÁLVARO", None, datetime.date(1960, 1, 1)),
         (3, 7, "ANA", None, datetime.date(1950, 1, 1))],
        "id long, source_id long, name string, vatid_cpf string, birthdate date",
    )
    sources = spark.createDataFrame([(7, ("f.txt",))], "id long, info struct<data_item: string>")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    export_persons_by_source(spark, persons, sources, out + "/bin")
    export_persons_by_source(spark, persons, sources, out + "/pt", collation="pt")

    def names(folder):
        (part,) = glob.glob(f"{folder}/source_id=7/*.csv")
        with open(part, newline="", encoding="utf-8") as f:
            return [r[0] for r in list(csv.reader(f))[1:]]

    assert names(out + "/bin") == ["ANA", "ZÉ", "ÁLVARO"]
    assert names(out + "/pt") == ["ÁLVARO", "ANA", "ZÉ"]


def test_transcode_folder_round_trip(spark):
    from cadastro.plans.folder_load import transcode_folder

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up Latin-1 records, one with a quoted line break.
    data = b'"JO\xc3O";"1"\r\n"A\nB";"\xc7"\r\n'
    with open(f"{folder}/in.txt", "wb") as f:
        f.write(data)
    out = folder + "/utf8"
    transcode_folder(spark, folder, out, "*.txt")
    (part,) = glob.glob(f"{out}/data_item=in.txt/*.txt")
    with open(part, encoding="utf-8", newline="") as f:
        assert f.read() == data.decode("latin-1")
