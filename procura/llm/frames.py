"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.plans.storage import materialize

__all__ = ["materialize", "read_table", "hold_row", "hashed_share", "shuffles_released"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def hold_row(docs: DataFrame) -> DataFrame:
    """The input as one struct column `row`, so that working columns never clash with its names."""
    return docs.select(F.struct("*").alias("row"))


def hashed_share(doc_id: Column, parts: int) -> Column:
    """crc32 of the id written as text, modulo `parts`: a stable split of documents into folds."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query as soon as it has ended, not when they are collected as garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
