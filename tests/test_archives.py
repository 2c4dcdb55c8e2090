"""Zip archives are read member by member, whatever their size."""

import zipfile

import pytest

from cadastro.sources.archive import archive_records, archive_scan

# Made-up records with a quoted line break, an escape and a blank record.
RECORDS = [b'"a";"b\r\nc"', b"", b"\xe9;d\\;e"]


@pytest.fixture
def folder(tmp_path):
    for number in range(3):
        with zipfile.ZipFile(tmp_path / f"ação {number}.zip", "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr("notes.TXT", b"not;this")
            archive.writestr("empty.txt", b"")
            for member in range(number):
                archive.writestr(f"inner/part {member}.txt", b"\r\n".join(RECORDS * (member + 1)) + b"\r\n")
    (tmp_path / "other.dat").write_bytes(b"no archive")
    return str(tmp_path)


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_members_above_the_size_limit_of_whole_files(spark, folder, scheme):
    limit = "spark.sql.sources.binaryFile.maxLength"
    spark.conf.set(limit, "10")  # Spark's own reader would refuse these archives
    try:
        rows = archive_records(spark, scheme + folder).collect()
    finally:
        spark.conf.unset(limit)
    expected = {
        (f"ação {number}.zip", f"part {member}.txt", i): record
        for number in range(3)
        for member in range(number)
        for i, record in enumerate(RECORDS * (member + 1), 1)
    }
    assert {(r.archive, r.member, r.record_no): bytes(r.raw) for r in rows} == expected
    assert len(rows) == len(expected)


def test_each_member_has_its_own_task(spark, folder):
    assert archive_records(spark, folder).rdd.getNumPartitions() == 6
    parsed = archive_scan(spark, folder).where("archive = 'ação 1.zip'").orderBy("record_no").collect()
    assert [r.fields for r in parsed] == [["a", "b\r\nc"], [], ["é", "d;e"]]


def test_folder_without_archives(spark, tmp_path):
    assert archive_scan(spark, str(tmp_path)).count() == 0
