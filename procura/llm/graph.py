"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.frames import materialize


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Replace each link (node, other) by one from `other` to the node's smallest neighbour."""
    least = links.groupBy("node").agg(F.min("other").alias("least")) \
        .withColumn("least", F.least("node", "least"))
    return links.join(least, "node")


def components(links: DataFrame) -> DataFrame:
    """(node, class) for every node of the links (a, b); the class is its smallest node.

    Alternates two steps until nothing changes: every larger neighbour of a node
    is linked to the node's smallest neighbour, then every smaller one. Rounds
    grow with the logarithm of the longest chain. A node with very many links only
    adds to one minimum and to an ordinary join, which may be split.
    """
    links = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    state = None
    while True:
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _towards_smallest(both).where("other > node") \
            .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        small = _towards_smallest(large)
        links = materialize(small.select(F.col("other").alias("node"), F.col("least").alias("other"))
                            .union(small.select("node", F.col("least").alias("other")))
                            .where("node <> other").distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            roots = links.select("other", "other").distinct().toDF("node", "class")
            return links.toDF("node", "class").union(roots)
        state = now
