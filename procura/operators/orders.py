"""Purchase-order management reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura.functions.rounding import lakhs, mean_of, pct, sql_lakhs, sql_pct, sql_round_ratio

PO_SUMMARY_COLUMNS = [
    "total_pos", "on_time_deliveries", "on_time_pct", "three_way_pass", "three_way_match_pct",
    "amended_pos", "amended_pct", "avg_lead_time_days", "total_spend_inr", "total_value_lakhs",
]


def po_summary_sums(purchase_orders: DataFrame) -> DataFrame:
    """One row of additive order totals; po_summary's columns follow from them."""
    return purchase_orders.agg(
        F.count(F.lit(1)).alias("total_pos"),
        F.count_if(F.col("on_time") == 1).alias("on_time_deliveries"),
        F.count_if(F.col("three_way_match") == "Pass").alias("three_way_pass"),
        F.count_if(F.col("amended") == 1).alias("amended_pos"),
        F.sum(F.datediff("actual_date", "order_date")).alias("lead_days"),
        F.count("actual_date").alias("received"),
        F.sum("total_value_inr").alias("total_spend_inr"),
    )


def po_summary_from_sums(sums: DataFrame) -> DataFrame:
    n = F.col("total_pos")
    spend = F.col("total_spend_inr").cast(T.DecimalType(38, 2))
    return sums.select(
        n.cast("long").alias("total_pos"),
        F.col("on_time_deliveries").cast("long").alias("on_time_deliveries"),
        pct(F.col("on_time_deliveries"), n).alias("on_time_pct"),
        F.col("three_way_pass").cast("long").alias("three_way_pass"),
        pct(F.col("three_way_pass"), n).alias("three_way_match_pct"),
        F.col("amended_pos").cast("long").alias("amended_pos"),
        pct(F.col("amended_pos"), n).alias("amended_pct"),
        mean_of(F.col("lead_days"), F.col("received"), 1, precision=10).alias("avg_lead_time_days"),
        spend.alias("total_spend_inr"),
        lakhs(spend).alias("total_value_lakhs"),
    )


def po_summary(purchase_orders: DataFrame) -> DataFrame:
    """One-row order dashboard: on-time, three-way match and amendment counts and rates."""
    return po_summary_from_sums(po_summary_sums(purchase_orders))


def po_status_breakdown(purchase_orders: DataFrame) -> DataFrame:
    """Number and value of open and closed orders."""
    return purchase_orders.groupBy("status").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("total_value_inr").cast(T.DecimalType(38, 2)).alias("value_inr"))


def top_value_pos(purchase_orders: DataFrame, projects: DataFrame, vendors: DataFrame,
                  categories: DataFrame, n: int = 10) -> DataFrame:
    """The n highest-value orders whose project, vendor and category are all known.

    Eligibility is checked with key-only semi joins, the top n is taken per
    partition and merged (no global sort), and names are attached to n rows only.
    """
    eligible = (purchase_orders
                .join(projects.select("project_id"), "project_id", "left_semi")
                .join(vendors.select("vendor_id"), "vendor_id", "left_semi")
                .join(F.broadcast(categories.select("cat_id")), "cat_id", "left_semi"))
    top = eligible.orderBy(F.col("total_value_inr").desc(), F.col("po_id").asc()).limit(n)
    return (
        top.join(projects.select("project_id", F.col("name").alias("project")), "project_id")
        .join(vendors.select("vendor_id", F.col("name").alias("vendor")), "vendor_id")
        .join(F.broadcast(categories.select("cat_id", F.col("name").alias("category"))), "cat_id")
        .select("po_id", "project", "vendor", "category", "quantity", "unit", "unit_price_inr",
                "total_value_inr", "on_time", "three_way_match", "status")
    )


def amendments_by_category(purchase_orders: DataFrame, categories: DataFrame) -> DataFrame:
    """Amended orders and their mean value per category."""
    g = purchase_orders.filter(F.col("amended") == 1).groupBy("cat_id").agg(
        F.count(F.lit(1)).alias("amended_count"), F.sum("total_value_inr").alias("_v"))
    return g.join(F.broadcast(categories), "cat_id").select(
        "cat_id", F.col("name").alias("category"), "amended_count",
        mean_of(F.col("_v"), F.col("amended_count"), 2, total_scale=2).alias("avg_value_inr"))


# Reference SQL (DuckDB dialect) over the model tables.
AUDITED_COLUMNS = ["actual_date", "cat_id", "order_date", "project_id", "promised_lead_days", "quantity",
                   "unit_price_inr", "vendor_id"]


def order_change_history(po_feed: DataFrame) -> DataFrame:
    """One row per version of every order: what it changed and by how much the order's value moved.

    Versions count by feed_seq, whatever their time of arrival, and invalid ones are
    included. Dealing the feed out by order serves both dropping copies and the window.
    """
    versions = po_feed.select("po_id", "feed_seq", *AUDITED_COLUMNS).repartition("po_id") \
        .dropDuplicates(["po_id", "feed_seq"]) \
        .withColumn("value_inr", (F.col("quantity").cast(T.DecimalType(20, 0)) * F.col("unit_price_inr"))
                    .cast(T.DecimalType(38, 2)))
    order = Window.partitionBy("po_id").orderBy("feed_seq")
    number = F.row_number().over(order)
    changed = F.array(*[F.when((number > 1) & ~F.col(c).eqNullSafe(F.lag(c).over(order)), F.lit(c))
                        for c in AUDITED_COLUMNS])
    return versions.select(
        "po_id", "feed_seq", number.alias("version_no"), F.lead("feed_seq").over(order).alias("next_feed_seq"),
        "value_inr", (F.col("value_inr") - F.lag("value_inr").over(order)).cast(T.DecimalType(38, 2))
        .alias("value_change_inr"), F.array_compact(changed).alias("changed"))


PO_SUMMARY_SQL = f"""
SELECT count(*) AS total_pos,
  count(*) FILTER (WHERE on_time = 1) AS on_time_deliveries,
  {sql_pct("count(*) FILTER (WHERE on_time = 1)", "count(*)")} AS on_time_pct,
  count(*) FILTER (WHERE three_way_match = 'Pass') AS three_way_pass,
  {sql_pct("count(*) FILTER (WHERE three_way_match = 'Pass')", "count(*)")} AS three_way_match_pct,
  count(*) FILTER (WHERE amended = 1) AS amended_pos,
  {sql_pct("count(*) FILTER (WHERE amended = 1)", "count(*)")} AS amended_pct,
  {sql_round_ratio("sum(date_diff('day', order_date, actual_date))", "count(actual_date)", 1,
                   precision=10)} AS avg_lead_time_days,
  CAST(sum(total_value_inr) AS DECIMAL(38,2)) AS total_spend_inr,
  {sql_lakhs("sum(total_value_inr)")} AS total_value_lakhs
FROM purchase_orders"""

PO_STATUS_BREAKDOWN_SQL = """
SELECT status, count(*) AS count, CAST(sum(total_value_inr) AS DECIMAL(38,2)) AS value_inr
FROM purchase_orders GROUP BY status"""

TOP_VALUE_POS_SQL = """
SELECT o.po_id, p.name AS project, v.name AS vendor, c.name AS category, o.quantity, o.unit,
  o.unit_price_inr, o.total_value_inr, o.on_time, o.three_way_match, o.status
FROM purchase_orders o JOIN projects p ON o.project_id = p.project_id
JOIN vendor_master v ON o.vendor_id = v.vendor_id JOIN material_categories c ON o.cat_id = c.cat_id
ORDER BY o.total_value_inr DESC, o.po_id LIMIT 10"""

AMENDMENTS_BY_CATEGORY_SQL = f"""
SELECT o.cat_id, c.name AS category, count(*) AS amended_count,
  {sql_round_ratio("sum(o.total_value_inr)", "count(*)", 2, numer_scale=2)} AS avg_value_inr
FROM purchase_orders o JOIN material_categories c ON o.cat_id = c.cat_id
WHERE o.amended = 1 GROUP BY o.cat_id, c.name"""
