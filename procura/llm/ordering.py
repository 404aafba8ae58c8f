"""Running sums within ordered groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.llm.frames import materialize


def in_ranges(stored: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Write the rows in ranges of `group` and `order`, with the number of the range as the column `part`.

    Ranges follow the order, so a group that holds most rows lies in many parts, one after another. The bounds are
    found by reading `stored` twice: pass a written table.
    """
    return materialize(stored.repartitionByRange(*group, *order).withColumn("part", F.spark_partition_id()))


def running_sums(ranged: DataFrame, group: list[str], order: list[str], sums: dict[str, Column]) -> DataFrame:
    """Add each sum over the rows of the group up to this one, and over the whole group as `<name>_all`.

    `ranged` comes from `in_ranges`. Every part is summed by itself and starts where the parts before it end, so
    no task reads a large group whole.
    """
    parts = ranged.groupBy(*group, "part").agg(*[F.sum(value).alias(name) for name, value in sums.items()])
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(*group, "part", *[F.sum(name).over(whole).alias(f"{name}_all") for name in sums],
                          *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_{name}") for name in sums])
    so_far = Window.partitionBy(*group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.withColumns({name: F.sum(value).over(so_far) for name, value in sums.items()}) \
        .join(starts, [*group, "part"]) \
        .withColumns({name: F.col(name) + F.col(f"_{name}") for name in sums}).drop(*[f"_{name}" for name in sums])
