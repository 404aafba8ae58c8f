"""Exact quantiles per group without gathering a group into one task.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group in
one buffer. Here a group's values are instead cut into bins whose width grows
with the value, so one extreme value does not push all others into one bin. Bin
sizes give each bin's rank offset, and only the few bins holding a wanted rank
are ranked, as distinct values with their counts. A hot group is therefore
spread over as many tasks as it has bins, and repeated values collapse before
any ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS_PER_DOUBLING = 1024


def value_bin(value: Column) -> Column:
    """Number of the value's bin; it never falls as the value grows."""
    size = F.floor(F.log2(F.abs(value).cast("double") + 1) * BINS_PER_DOUBLING)
    return F.when(value < 0, -size).otherwise(size).cast("int")


def exact_quartiles(df: DataFrame, key: str, value: str, probs=(0.25, 0.5, 0.75),
                    names=("q1", "median", "q3"), interpolate: bool = True) -> DataFrame:
    """Per key: count `n`, minimum `lo`, maximum `hi`, exact sum `total` and the
    linear-interpolation quantiles at 0-based position p * (n - 1), as doubles.
    Without `interpolate` they are the values at or right before that position.

    `df` must hold non-null values. One output row per key.
    """
    vals = df.select(F.col(key).alias("k"), F.col(value).alias("v"))
    # One row per key; the keys here are a bounded dimension (material categories).
    stats = vals.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"),
                                  F.max("v").alias("hi"), F.sum("v").alias("total"))
    counted = vals.groupBy("k", value_bin(F.col("v")).alias("b"), "v").agg(F.count(F.lit(1)).alias("c"))
    per_bin = counted.groupBy("k", "b").agg(F.sum("c").alias("bc"))
    before = Window.partitionBy("k").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bin.withColumn("off", F.coalesce(F.sum("bc").over(before), F.lit(0)))
    # Wanted ranks: floor and ceiling of each position.
    targets = stats.select(
        "k", F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(p).alias("p"))
                                 for i, p in enumerate(probs)])).alias("t"), "n"
    ).select("k", F.col("t.i").alias("i"),
             (F.col("t.p") * (F.col("n") - 1)).alias("pos"))
    ranks = targets.select("k", "i", "pos", F.explode(F.array(
        F.floor("pos").cast("long"), F.ceil("pos").cast("long"))).alias("r")).distinct()
    wanted = ranks.join(offsets, "k").filter(
        (F.col("r") >= F.col("off")) & (F.col("r") < F.col("off") + F.col("bc")))
    wanted_bins = wanted.select("k", "b").distinct()
    in_bins = counted.join(F.broadcast(wanted_bins), ["k", "b"])
    upto = Window.partitionBy("k", "b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    spans = in_bins.withColumn("cum", F.sum("c").over(upto))
    located = (wanted.join(spans, ["k", "b"])
               .filter((F.col("r") >= F.col("off") + F.col("cum") - F.col("c"))
                       & (F.col("r") < F.col("off") + F.col("cum")))
               .select("k", "i", "pos", "r", F.col("v").cast("double").alias("v")))
    per_target = located.groupBy("k", "i", "pos").agg(
        F.min_by("v", "r").alias("v_lo"), F.max_by("v", "r").alias("v_hi"))
    frac = F.col("pos") - F.floor("pos")
    quantile = F.col("v_lo") + frac * (F.col("v_hi") - F.col("v_lo")) if interpolate else F.col("v_lo")
    quantiles = per_target.groupBy("k").agg(*[
        F.max(F.when(F.col("i") == i, quantile)).alias(name) for i, name in enumerate(names)])
    return stats.join(quantiles, "k").withColumnRenamed("k", key)
