"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps,
with the columns of the input; the last returns the packed pieces. Between
stages the documents are written as Parquet and read again, so a lost executor
costs one stage at most, and each stage works on all that its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procura.llm import decontamination, near_duplicates, packing, personal_data, quality
from procura.llm.frames import materialize, read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules together judge as not worth training on."""
    return quality.keep_good(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-identical texts."""
    return near_duplicates.drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of `<folder>/benchmark.parquet`."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def personal_data_masking(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask e-mail and network addresses, card and phone numbers in the texts."""
    return personal_data.mask_personal_data(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequence and offset of every piece of every document."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data masking", personal_data_masking),
    ("sequence packing", best_fit_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to `<folder>/documents.parquet`."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
