"""Streaming readers of the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procura.schemas import RAW_SCHEMAS
from procura.sources.paths import is_directory
from procura.sources.tables import table_path


def read_feed_stream(spark: SparkSession, folder: str, name: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table as a stream of appended files, with its declared schema.

    ``<folder>/<name>.parquet`` may be a folder that files are appended to, or a
    single file (read as a one-file stream).
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
