"""Session-level settings: where jobs cut lineage and write their tables."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Setting naming the folder under which jobs write their output tables.  When
# it is unset, outputs go below the cluster's checkpoint folder.
OUTPUT_DIR_CONF = "spark.cadastro.outputDir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    It is read from the running context or ``spark.checkpoint.dir``.  Only a
    local session without one gets a fresh temporary folder; on a cluster a
    missing setting is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running cadastro jobs")
        configured = tempfile.mkdtemp(prefix="cadastro-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables, the same in every session with the same settings."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return shared.rstrip("/") + "/cadastro-output"


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The lasting folder of one job over one data folder."""
    return f"{output_root(spark)}/{job}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def versions(spark: SparkSession, folder: str, prefix: str = "v") -> list[int]:
    """The numbers of what is named ``<prefix><number>`` in a folder, in order."""
    if not path_exists(spark, folder):
        return []
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)
    numbers = [status.getPath().getName().removeprefix(prefix) for status in files]
    return sorted(int(number) for number in numbers if number.isdigit())


def new_version(spark: SparkSession, folder: str, prefix: str) -> int:
    """The number after the highest among the subfolders named ``<prefix><number>``."""
    return max(versions(spark, folder, prefix), default=0) + 1


def new_output_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The next version of a job's results; earlier versions are left as they are."""
    folder = job_dir(spark, job, data_dir)
    return f"{folder}/v{new_version(spark, folder, 'v'):06d}"


def latest_output_dir(spark: SparkSession, job: str, data_dir: str, holding: str = "") -> str | None:
    """The last version of a job's results, where later steps find them;
    ``holding`` names a file that a finished version has."""
    folder = job_dir(spark, job, data_dir)
    for version in reversed(versions(spark, folder)):
        if path_exists(spark, f"{folder}/v{version:06d}/{holding}".rstrip("/")):
            return f"{folder}/v{version:06d}"
    return None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported storage."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, on any Hadoop-supported storage."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(target) and fs.getFileStatus(target).isDirectory()
