"""Newest version of each key in an append-only feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], newest_first: list[Column]) -> DataFrame:
    """One row per key: the first row in `newest_first` order.

    Expressed as ``row_number() = 1`` so that Spark plans a per-key group limit
    on the map side before the shuffle (only each partition's newest row per key
    crosses the network) and needs no hash map of whole rows. A key holds only
    its few versions, so a hot key elsewhere in the data cannot overload a task.
    """
    w = Window.partitionBy(*keys).orderBy(*newest_first)
    return df.withColumn("_version_rank", F.row_number().over(w)).filter(
        F.col("_version_rank") == 1).drop("_version_rank")
