"""Where jobs keep the tables they write when the caller names no location.

The location is the session's checkpoint directory (``spark.checkpoint.dir``),
a folder every executor can reach. Only a local-mode session without one gets
a fresh local folder, registered as its checkpoint directory; a cluster session
without one is an error, because a machine-local folder would not be shared.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Folders that ``fresh_store`` gave out in this process; only these may be discarded.
_given_out: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local mode if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "jobs store their tables there"
        )
    folder = tempfile.mkdtemp(prefix="loanbook-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_store(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run's datamart under the checkpoint root."""
    path = f"{checkpoint_root(spark)}/loanbook/{name}-{uuid.uuid4().hex}"
    _given_out.add(path)
    return path


def stored(frame: DataFrame, name: str) -> tuple[DataFrame, str]:
    """The same rows, written once to the shared folder and read back, and their path.

    Steps that follow neither repeat the work nor depend on the executors that did it.
    """
    path = fresh_store(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path), path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``fresh_store`` gave out in this process; any other path is an error."""
    if path not in _given_out:
        raise ValueError(f"{path} was not made by this run")
    folder, fs = _opened(spark, path)
    fs.delete(folder, True)
    _given_out.discard(path)


def layer_path(store: str, layer: str) -> str:
    """Path of one layer (``bronze``, ``silver``, ``gold``, ...) of a datamart."""
    return f"{store.rstrip('/')}/{layer}"


def _opened(spark: SparkSession, path: str):
    """The Hadoop path object of ``path`` and its file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the path's Hadoop file system.

    Works for any scheme the session can read (local, HDFS, object stores) and
    for patterns such as ``datamart/silver/*``.
    """
    hadoop_path, fs = _opened(spark, path)
    return bool(fs.globStatus(hadoop_path))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths of the files and folders that match a pattern such as ``datamart/*/*.csv``."""
    hadoop_path, fs = _opened(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(hadoop_path) or [])


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly below ``path``; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    hadoop_path, fs = _opened(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def data_folders(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """Folders at or below ``paths`` that hold visible, non-empty files, each with one of them.

    A path may also be such a file itself, named in full as by
    ``matching_paths``. Spark lists the files, and one per folder comes back,
    however many files the folders have.
    """
    if not paths:
        return {}
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths)).where("length > 0")
    folder = F.when(F.col("path").isin(*paths), F.col("path")).otherwise(F.regexp_replace("path", "/[^/]*$", ""))
    return {row["folder"]: row["file"] for row in files.groupBy(folder.alias("folder")).agg(F.min("path").alias("file")).collect()}


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file."""
    hadoop_path, fs = _opened(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hadoop_path), "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()
