"""Materialising shared intermediate results.

A job that reads one derived table several times computes it once. When the
session names a checkpoint folder (``spark.checkpoint.dir``, which must be on
storage all nodes share), the table is written there as Parquet and read back:
the lineage is cut, so a lost executor costs a re-read instead of a
re-derivation, and every reader scans only the columns it needs. Each call
writes its own new folder and never replaces an earlier one. Without a
checkpoint folder the table is persisted in executor memory and disk instead.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_folder(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, or None when none is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get().rstrip("/") if jdir.isDefined() else None


def materialize(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    root = checkpoint_folder(spark)
    if root is None:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    path = f"{root}/procura/tables/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
