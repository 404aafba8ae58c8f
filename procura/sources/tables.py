"""Typed scans of the raw procurement feeds.

Each raw table lives at ``<folder>/<name>.parquet`` (a file or a folder of part
files) and is always read with its declared schema, so a drifting source fails
loudly instead of changing types silently. Scans are lazy: Catalyst prunes the
columns and pushes filters of whatever query uses them into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from procura.schemas import RAW_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass(frozen=True)
class RawTables:
    """The raw tables of one source folder, as lazy DataFrames."""

    material_categories: DataFrame
    price_benchmarks: DataFrame
    projects: DataFrame
    vendor_master: DataFrame
    vendor_ratings: DataFrame
    po_feed: DataFrame
    stock_counts: DataFrame
    quotations: DataFrame
    invoice_lines: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_SCHEMAS}


def load_raw_tables(spark: SparkSession, folder: str) -> RawTables:
    return RawTables(**{name: read_table(spark, folder, name) for name in RAW_SCHEMAS})
