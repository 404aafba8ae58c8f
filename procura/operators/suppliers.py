"""Suppliers behind vendor registrations that share a name or a tax number."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.schemas import SUM_MONEY


def _comparable(value: Column) -> Column:
    """Lower case, without outer spaces and with single ones inside; null if nothing is left."""
    cleaned = F.trim(F.regexp_replace(F.lower(value), " +", " "))
    return F.when(cleaned != "", cleaned)


def linked_groups(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(id, group) for the ids of the links (a, b); the group is its smallest id.

    Each round joins every group to the smallest one it is linked with, then shortens the chains of groups that this
    gives, so long chains need few rounds. `store` writes intermediate tables.
    """
    links = store(links.where("a <> b").distinct())
    groups = store(links.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("group", F.col("id")))
    while True:
        of_a, of_b = groups.toDF("a", "group_a"), groups.toDF("b", "group_b")
        open_links = links.join(of_a, "a").join(of_b, "b").where("group_a <> group_b")
        moves = store(open_links.groupBy(F.greatest("group_a", "group_b").alias("group"))
                      .agg(F.min(F.least("group_a", "group_b")).alias("to")))
        if moves.isEmpty():
            return groups
        while True:  # a group that moves onto one that moves itself goes on with it
            further = moves.join(moves.toDF("to", "next"), "to", "left")
            if further.where("next IS NOT NULL").isEmpty():
                break
            moves = store(further.select("group", F.coalesce("next", "to").alias("to")))
        groups = store(groups.join(moves, "group", "left").select("id", F.coalesce("to", "group").alias("group")))


def consolidate_vendors(vendors: DataFrame, purchase_orders: DataFrame,
                        store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The supplier of every registration, with how many it has and what was ordered from all of them."""
    values = vendors.select("vendor_id", F.explode(F.array(
        F.struct(F.lit("name").alias("kind"), _comparable(F.col("name")).alias("value")),
        F.struct(F.lit("gstin").alias("kind"), _comparable(F.col("gstin")).alias("value")))).alias("v")) \
        .select("vendor_id", "v.*").where("value IS NOT NULL")
    # Linking all vendors of a value to its smallest one is enough to join them.
    first = values.groupBy("kind", "value").agg(F.min("vendor_id").alias("b"), F.max("vendor_id").alias("last")) \
        .where("b <> last").drop("last")
    links = values.join(first, ["kind", "value"]).select(F.col("vendor_id").alias("a"), "b")
    spend = purchase_orders.groupBy("vendor_id").agg(F.sum("total_value_inr").alias("spend"))
    members = store(vendors.select("vendor_id")
                    .join(linked_groups(links, store).toDF("vendor_id", "group"), "vendor_id", "left")
                    .join(spend, "vendor_id", "left")
                    .select("vendor_id", F.coalesce("group", "vendor_id").alias("supplier_id"), "spend"))
    suppliers = members.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast(SUM_MONEY).alias("supplier_spend_inr"))
    return members.join(suppliers, "supplier_id").select("vendor_id", "supplier_id", "registrations",
                                                         "supplier_spend_inr")


# Reference SQL (DuckDB dialect) over the raw tables and the model tables. Suppliers are found by following all links.
CONSOLIDATE_VENDORS_SQL = """
SELECT vendor_id, supplier_id, count(*) OVER (PARTITION BY supplier_id) AS registrations,
  CAST(sum(spend) OVER (PARTITION BY supplier_id) AS DECIMAL(38,2)) AS supplier_spend_inr
FROM (
  SELECT v.vendor_id, s.supplier_id, coalesce(o.spend, 0) AS spend
  FROM vendor_master v
  JOIN (
    WITH RECURSIVE named AS (
      SELECT vendor_id, 'n' || nullif(trim(regexp_replace(lower(name), ' +', ' ', 'g'), ' '), '') AS value
      FROM vendor_master
      UNION ALL SELECT vendor_id, 'g' || nullif(trim(regexp_replace(lower(gstin), ' +', ' ', 'g'), ' '), '')
      FROM vendor_master),
    reached AS (
      SELECT vendor_id, vendor_id AS other FROM vendor_master
      UNION SELECT r.vendor_id, b.vendor_id FROM reached r JOIN named a ON a.vendor_id = r.other
      JOIN named b ON a.value = b.value)
    SELECT vendor_id, min(other) AS supplier_id FROM reached GROUP BY vendor_id) s ON v.vendor_id = s.vendor_id
  LEFT JOIN (SELECT vendor_id, sum(total_value_inr) AS spend FROM purchase_orders GROUP BY vendor_id) o
    ON v.vendor_id = o.vendor_id)"""
