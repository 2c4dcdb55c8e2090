"""Reading candidate records straight out of zip archives of any size.

The directory at an archive's end says where its members are.  Each member is
then read from storage by a task of its own, which fetches only that part of
the archive, inflates it in chunks and cuts it into records at CR LF line ends
that are not inside a quoted field.  So memory stays bounded by the chunk size,
whatever the size of archive and member.  Fields are then parsed on the JVM by
the same expression as for stored records.
"""

from __future__ import annotations

import fnmatch
import re
import zipfile
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.functions.records import record_fields
from cadastro.session import checkpoint_dir
from cadastro.sources.files import list_files
from cadastro.sources.storage import CHUNK, open_on_storage

# One field of the candidate dialect on raw bytes: skipped leading spaces, an
# optional quoted part (""-doubled quotes, backslash escapes, literal ';' and
# line breaks) whose closing quote may be followed by one literal character,
# then an unquoted rest that stops at ';' or at the line end.
_QUOTED_CRLF = rb'(?:"(?:[^"\\]++|""|\\(?:.|\Z))*+(?:"(?:[^;\r]|\r(?!\n))?|\Z))?'
_QUOTED_LF = rb'(?:"(?:[^"\\]++|""|\\(?:.|\Z))*+(?:"[^;\n]?|\Z))?'
_RECORD_CRLF = re.compile(
    rb"( *+" + _QUOTED_CRLF + rb"(?:[^;\\\r]++|\r(?!\n)|\\.)*+(?:; *+" + _QUOTED_CRLF
    + rb"(?:[^;\\\r]++|\r(?!\n)|\\.)*+)*+)(\r\n|\Z)",
    re.DOTALL,
)
_RECORD_LF = re.compile(
    rb"( *+" + _QUOTED_LF + rb"(?:[^;\\\n]++|\\.)*+(?:; *+" + _QUOTED_LF + rb"(?:[^;\\\n]++|\\.)*+)*+)(\n|\Z)",
    re.DOTALL,
)

_BATCH = 20_000

ARCHIVE_SCHEMA = "archive STRING, member STRING, record_no BIGINT, raw BINARY"


def split_records(chunks: Iterator[bytes], line_end: bytes = b"\r\n") -> Iterator[bytes]:
    """Records of a file given as a stream of byte chunks, without their
    line ends (``\r\n`` or ``\n``); a line break inside a quoted field
    stays in its record."""
    _RECORD = _RECORD_CRLF if line_end == b"\r\n" else _RECORD_LF
    pending = b""
    for chunk in chunks:
        buffer = pending + chunk
        pos = 0
        while pos < len(buffer):
            m = _RECORD.match(buffer, pos)
            if not m or not m.group(2):  # reached the end of the buffer: the record may go on
                break
            yield m.group(1)
            pos = m.end()
        pending = buffer[pos:]
    pos = 0
    while pos < len(pending):
        m = _RECORD.match(pending, pos)
        if not m:  # the file ends within an escape: what is left is its last record
            yield pending[pos:]
            return
        yield m.group(1)
        pos = m.end() if m.end() > pos else len(pending)


def _list_members(member_glob: str):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                with open_on_storage(path) as file, zipfile.ZipFile(file) as archive:
                    names = [i.filename for i in archive.infolist() if not i.is_dir()]
                wanted = [n for n in names if fnmatch.fnmatchcase(n.rsplit("/", 1)[-1], member_glob)]
                yield pd.DataFrame({"path": [path] * len(wanted), "name": wanted}, dtype=object)

    return read


def _member_chunks(archive: zipfile.ZipFile, name: str) -> Iterator[bytes]:
    with archive.open(name) as member:
        while chunk := member.read(CHUNK):
            yield chunk


def _records_of_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, name in zip(batch["path"], batch["name"]):
            with open_on_storage(path) as file, zipfile.ZipFile(file) as archive:
                numbered = enumerate(split_records(_member_chunks(archive, name)), start=1)
                while rows := list(islice(numbered, _BATCH)):
                    records = pd.DataFrame(rows, columns=["record_no", "raw"])
                    yield records.assign(archive=path.rsplit("/", 1)[-1], member=name.rsplit("/", 1)[-1])


def archive_records(spark: SparkSession, folder: str, archive_glob: str = "*.zip", member_glob: str = "*.txt") -> DataFrame:
    """Raw records of the members matching ``member_glob`` (case-sensitive)
    in the zip archives of ``folder``: ``archive, member, record_no, raw``."""
    checkpoint_dir(spark)
    archives = list_files(spark, folder, archive_glob).select("path")
    listed = archives.repartition(max(1, archives.count())).mapInPandas(_list_members(member_glob), "path STRING, name STRING")
    members = listed.checkpoint(eager=True)
    # A member can only be inflated from its start, so each gets a task of its own.
    return members.repartition(max(1, members.count())).mapInPandas(_records_of_members, ARCHIVE_SCHEMA)


def archive_scan(spark: SparkSession, folder: str, archive_glob: str = "*.zip", member_glob: str = "*.txt") -> DataFrame:
    """Records of zipped candidate files parsed into fields:
    ``archive, member, record_no, fields``."""
    records = archive_records(spark, folder, archive_glob, member_glob)
    return records.select("archive", "member", "record_no", record_fields(F.col("raw")).alias("fields"))
