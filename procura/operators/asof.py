"""The latest earlier record of each row: as-of joins by key and day.

Rows of one key are never paired with all of its records. The dates on which a
key has rows or records are put in order, at most one entry a day, and the latest
record is carried forward along them. Rows then fetch the entry of their own
day. So a key that holds most rows only has as many entries as the calendar has
days, and its rows are spread over those days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by_day(records: DataFrame, keys: list[str], day: str, chosen: Column) -> DataFrame:
    """One record for each key and day, as the struct column `latest`; `chosen` aggregates those of a day."""
    return records.where(F.col(day).isNotNull()).groupBy(*keys, F.col(day).alias("day")).agg(chosen.alias("latest"))


def most_recent(rows: DataFrame, by_day: DataFrame, keys: list[str], day: str) -> DataFrame:
    """Add to each row the record of its key with the latest day not after its own, or null.

    `rows` is read twice: pass a stored table if it is costly to compute. Null keys match nothing.
    """
    asked = rows.select(*keys, F.col(day).alias("day")).distinct().withColumn("asked", F.lit(True))
    so_far = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    carried = asked.join(by_day, [*keys, "day"], "full") \
        .withColumn("latest", F.last("latest", ignorenulls=True).over(so_far)).where("asked") \
        .select(*keys, F.col("day").alias(day), "latest")
    return rows.join(carried, [*keys, day], "left")
