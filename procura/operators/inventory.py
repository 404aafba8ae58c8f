"""Inventory reports over goods receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.functions.rounding import mean_of, pct, sql_pct, sql_round_ratio


def inventory_sums(inventory: DataFrame) -> DataFrame:
    return inventory.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("accuracy_flag") == 1).alias("accurate_records"),
        F.count_if(F.col("replenish_alert") == 1).alias("replenish_alerts"))


def inventory_accuracy_from_sums(sums: DataFrame) -> DataFrame:
    return sums.select(
        F.col("total_records").cast("long").alias("total_records"),
        F.col("accurate_records").cast("long").alias("accurate_records"),
        pct(F.col("accurate_records"), F.col("total_records")).alias("inventory_accuracy_pct"),
        (F.col("total_records") - F.col("accurate_records")).cast("long").alias("mismatch_count"),
        F.col("replenish_alerts").cast("long").alias("replenish_alerts"))


def inventory_accuracy(inventory: DataFrame) -> DataFrame:
    """Share of receipts whose system stock equals the received quantity."""
    return inventory_accuracy_from_sums(inventory_sums(inventory))


def inventory_accuracy_by_category(inventory: DataFrame, categories: DataFrame) -> DataFrame:
    """Accuracy and replenishment alerts per material category."""
    g = inventory.groupBy("cat_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("accuracy_flag") == 1).alias("accurate"),
        F.count_if(F.col("replenish_alert") == 1).alias("replenish_alerts"))
    return g.join(F.broadcast(categories), "cat_id").select(
        "cat_id", F.col("name").alias("material_category"), "records", "accurate",
        pct(F.col("accurate"), F.col("records")).alias("accuracy_pct"), "replenish_alerts")


def inventory_flow_summary(inventory: DataFrame, projects: DataFrame,
                           categories: DataFrame) -> DataFrame:
    """Received, issued and balance quantities, mean cover and alerts per project and category."""
    g = inventory.groupBy("project_id", "cat_id").agg(
        F.sum("received_qty").alias("total_received"), F.sum("issued_qty").alias("total_issued"),
        F.sum("balance_qty").alias("balance_qty"), F.sum("days_of_cover").alias("_cover"),
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("replenish_alert") == 1).alias("replenish_alerts"))
    return (
        g.join(projects.select("project_id", F.col("name").alias("project")), "project_id")
        .join(F.broadcast(categories.select("cat_id", F.col("name").alias("category"))), "cat_id")
        .select("project_id", "project", "cat_id", "category",
                F.col("total_received").cast("long").alias("total_received"),
                F.col("total_issued").cast("long").alias("total_issued"),
                F.col("balance_qty").cast("long").alias("balance_qty"),
                mean_of(F.col("_cover"), F.col("_n"), 1, precision=10).alias("avg_days_of_cover"),
                F.col("replenish_alerts").cast("long").alias("replenish_alerts"))
    )


def replenishment_alerts(inventory: DataFrame, projects: DataFrame,
                         categories: DataFrame) -> DataFrame:
    """Receipts whose days of cover fell below the alert level."""
    return (
        inventory.filter(F.col("replenish_alert") == 1)
        .join(projects.select("project_id", F.col("name").alias("project")), "project_id")
        .join(F.broadcast(categories.select("cat_id", F.col("name").alias("material_category"))),
              "cat_id")
        .select("inv_id", "project", "material_category", "balance_qty", "unit", "days_of_cover",
                F.col("grn_date").alias("last_receipt_date"))
    )


# Reference SQL (DuckDB dialect) over the model tables.
INVENTORY_ACCURACY_SQL = f"""
SELECT count(*) AS total_records, count(*) FILTER (WHERE accuracy_flag = 1) AS accurate_records,
  {sql_pct("count(*) FILTER (WHERE accuracy_flag = 1)", "count(*)")} AS inventory_accuracy_pct,
  count(*) FILTER (WHERE accuracy_flag <> 1) AS mismatch_count,
  count(*) FILTER (WHERE replenish_alert = 1) AS replenish_alerts
FROM inventory"""

INVENTORY_ACCURACY_BY_CATEGORY_SQL = f"""
SELECT i.cat_id, c.name AS material_category, count(*) AS records,
  count(*) FILTER (WHERE i.accuracy_flag = 1) AS accurate,
  {sql_pct("count(*) FILTER (WHERE i.accuracy_flag = 1)", "count(*)")} AS accuracy_pct,
  count(*) FILTER (WHERE i.replenish_alert = 1) AS replenish_alerts
FROM inventory i JOIN material_categories c ON i.cat_id = c.cat_id
GROUP BY i.cat_id, c.name"""

INVENTORY_FLOW_SUMMARY_SQL = f"""
SELECT i.project_id, p.name AS project, i.cat_id, c.name AS category,
  CAST(sum(i.received_qty) AS BIGINT) AS total_received,
  CAST(sum(i.issued_qty) AS BIGINT) AS total_issued,
  CAST(sum(i.balance_qty) AS BIGINT) AS balance_qty,
  {sql_round_ratio("sum(i.days_of_cover)", "count(*)", 1, precision=10)} AS avg_days_of_cover,
  count(*) FILTER (WHERE i.replenish_alert = 1) AS replenish_alerts
FROM inventory i JOIN projects p ON i.project_id = p.project_id
JOIN material_categories c ON i.cat_id = c.cat_id
GROUP BY i.project_id, p.name, i.cat_id, c.name"""

REPLENISHMENT_ALERTS_SQL = """
SELECT i.inv_id, p.name AS project, c.name AS material_category, i.balance_qty, i.unit,
  i.days_of_cover, i.grn_date AS last_receipt_date
FROM inventory i JOIN projects p ON i.project_id = p.project_id
JOIN material_categories c ON i.cat_id = c.cat_id
WHERE i.replenish_alert = 1"""
