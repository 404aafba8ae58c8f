"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(stored: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, as the column `name`.

    `stored` is a written table whose integer column `part` splits every group
    into a few parts, so that a group holding most rows is still numbered by
    several tasks. Rows are counted by group and part first; each part then starts
    where the one before it ends.
    """
    before = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy(*group, "part").agg(F.count(F.lit(1)).alias("_rows")) \
        .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    inside = F.row_number().over(Window.partitionBy(*group, "part").orderBy(*order)).cast("long") - 1
    return stored.withColumn("_at", inside).join(starts, [*group, "part"]) \
        .withColumn(name, F.col("_at") + F.col("_start")).drop("_at", "_start")
