"""Path helpers that work on any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under the folder `path`."""
    p, fs = _fs(spark, path)
    return [str(st.getPath().getName()) for st in fs.listStatus(p)]


def folder_bytes(spark: SparkSession, path: str) -> int:
    p, fs = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def remove_own_output(spark: SparkSession, path: str) -> None:
    """Delete a folder this process has just written itself (never call it on other paths)."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)


def shared_root(spark: SparkSession) -> str:
    """The session's shared storage for job state and outputs.

    The configured checkpoint folder when there is one (it must be shared by
    all nodes of the cluster), else the session's warehouse folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


# Version of the layout of job state; a change of layout starts jobs afresh.
STATE_LAYOUT = 3


def job_folder(spark: SparkSession, job: str, source: str, rules: object = None) -> str:
    """A stable folder for one job over one source and one set of rules, so a rerun resumes where it stopped.

    Results kept under other rules stay apart, since they would not fit together.
    """
    digest = hashlib.sha1(f"{os.path.normpath(source)}|{rules!r}".encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/procura/state-v{STATE_LAYOUT}/{job}/{digest}"
