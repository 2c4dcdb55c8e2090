"""Versions of stored results that become visible at once.

A version may consist of several tables, and of files that earlier versions
wrote.  Its manifest, a small file written last, says which.  A run that stops
before it leaves the earlier version in force.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from cadastro.session import new_version, versions

_PREFIX = "manifest-"


def _storage(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def publish(spark: SparkSession, folder: str, content: dict) -> int:
    """Make ``content`` the newest version of ``folder`` and return its number.

    The manifest appears under its name complete or not at all; it's an error
    if another run has taken the same number meanwhile.
    """
    number = new_version(spark, folder, _PREFIX)
    fs, draft = _storage(spark, f"{folder}/draft-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(json.dumps(content).encode()))
    finally:
        stream.close()
    final = _storage(spark, f"{folder}/{_PREFIX}{number:06d}")[1]
    if fs.exists(final) or not fs.rename(draft, final):
        raise FileExistsError(f"another run published version {number} of {folder}")
    return number


def latest(spark: SparkSession, folder: str) -> dict | None:
    """What the newest finished version of ``folder`` consists of."""
    numbers = versions(spark, folder, _PREFIX)
    if not numbers:
        return None
    return json.loads(spark.read.text(f"{folder}/{_PREFIX}{numbers[-1]:06d}", wholetext=True).first()[0])
