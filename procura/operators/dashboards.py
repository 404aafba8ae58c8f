"""Datasets behind the dashboard views: bands, matrices, timelines and the
per-category and per-project roll-ups that combine several reports.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura.config import ACCURACY_GREEN_FROM, ACCURACY_YELLOW_FROM, SAVING_THRESHOLD
from procura.functions.rounding import pct, round_ratio, sql_pct
from procura.operators.extracts import (
    EXTRACT_INVENTORY_FLOW_SQL,
    EXTRACT_VENDOR_PERFORMANCE_SQL,
    KNOWN_ORDERS_SQL,
    delivery_status,
)
from procura.operators.inventory import INVENTORY_ACCURACY_BY_CATEGORY_SQL
from procura.operators.planning import (
    LEAD_TIME_BY_CATEGORY_SQL,
    ON_TIME_BY_CATEGORY_SQL,
    lead_time_from_sums,
    on_time_by_category_from_counts,
)
from procura.operators.pricing import (
    AVERAGE_CATEGORY_SAVING_SQL,
    BENCHMARK_SAVINGS_SQL,
    PRICE_SPREAD_BY_CATEGORY_SQL,
    benchmark_savings_from_sums,
    price_spread_from_stats,
)


def saving_bands(price_spread: DataFrame, threshold: Decimal = SAVING_THRESHOLD) -> DataFrame:
    """Category saving (0 without a selection), a flag at or above the threshold, and the average.

    The average is taken over the spread itself, one row per material category
    (a fixed short list), so the unpartitioned window sees a handful of rows.
    """
    saving = F.coalesce(F.col("saving_vs_avg_pct"), F.lit(0)).cast(T.DecimalType(10, 1))
    everything = Window.partitionBy()
    average = round_ratio(F.sum(saving).over(everything), F.count(F.lit(1)).over(everything), 1,
                          numer_scale=1, precision=10)
    return price_spread.select(
        "cat_id", "material_category", saving.alias("saving_pct"),
        F.when(saving >= F.lit(threshold), 1).otherwise(0).alias("above_threshold"),
        average.alias("avg_saving_pct"))


def accuracy_bands(accuracy_by_category: DataFrame) -> DataFrame:
    """Traffic-light band of inventory accuracy per category."""
    a = F.col("accuracy_pct")
    return accuracy_by_category.select(
        "cat_id", "material_category", "accuracy_pct",
        F.when(a >= F.lit(ACCURACY_GREEN_FROM), "green").when(a >= F.lit(ACCURACY_YELLOW_FROM), "yellow")
        .otherwise("red").alias("band"),
        "replenish_alerts")


def delivery_status_by_category(known_orders: DataFrame) -> DataFrame:
    """Orders and share of the category per delivery status."""
    g = known_orders.groupBy("cat_id", "material_category", delivery_status().alias("delivery_status")) \
        .agg(F.count(F.lit(1)).alias("orders"))
    # The window runs over the aggregate: at most two rows per category.
    category_total = F.sum("orders").over(Window.partitionBy("cat_id"))
    return g.select("cat_id", "material_category", "delivery_status", "orders",
                    pct(F.col("orders"), category_total).alias("share_pct"))


def delay_timeline(known_orders: DataFrame) -> DataFrame:
    """Order count and total delay days per order date and delivery status."""
    return known_orders.groupBy("order_date", delivery_status().alias("delivery_status")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.datediff("actual_date", "promised_date")).cast("long").alias("total_delay_days"))


def vendor_score_matrix(vendor_performance: DataFrame) -> DataFrame:
    """Heat-map rows: one per vendor and criterion (delivery, quality, price)."""
    return vendor_performance.select(
        "vendor_id", "vendor_name", "category",
        F.explode(F.array(
            F.struct(F.lit("delivery").alias("criterion"), F.col("delivery_score").alias("score")),
            F.struct(F.lit("quality").alias("criterion"), F.col("quality_score").alias("score")),
            F.struct(F.lit("price").alias("criterion"), F.col("price_score").alias("score")),
        )).alias("m")).select("vendor_id", "vendor_name", "category", "m.criterion", "m.score")


def stock_flow_by_project(inventory_flow: DataFrame) -> DataFrame:
    """Received, issued and balance totals per project and unit (units are never mixed)."""
    return inventory_flow.groupBy("project_id", "project_name", "unit").agg(
        F.sum("received_qty").cast("long").alias("total_received"),
        F.sum("issued_qty").cast("long").alias("total_issued"),
        F.sum("balance_qty").cast("long").alias("balance_qty"))


def stock_health_matrix(inventory_flow: DataFrame) -> DataFrame:
    """Receipt counts per project and category in each stock-health band."""
    bands = [("Critical", "critical"), ("Low", "low"), ("Adequate", "adequate"), ("Surplus", "surplus")]
    return inventory_flow.groupBy("project_id", "project_name", "cat_id", "material_category").agg(
        *[F.count_if(F.col("stock_health") == label).alias(name) for label, name in bands])


def category_performance(categories: DataFrame, order_sums: DataFrame, accuracy: DataFrame,
                         price_stats: DataFrame) -> DataFrame:
    """One row per category combining delivery, lead time, accuracy and saving measures.

    Inputs are one aggregate over orders (planning.category_order_sums), one
    over receipts (inventory_accuracy_by_category) and one over quotes
    (pricing.category_price_stats); all joins are between rows per category.
    """
    on_time = on_time_by_category_from_counts(order_sums, categories)
    lead_time = lead_time_from_sums(order_sums, categories)
    spread = price_spread_from_stats(price_stats, categories)
    savings = benchmark_savings_from_sums(order_sums, price_stats, categories)
    return (
        categories.select("cat_id", F.col("name").alias("material_category"))
        .join(on_time.select("cat_id", "total_pos", "on_time_rate_pct"), "cat_id", "left")
        .join(lead_time.select("cat_id", "avg_delay_days"), "cat_id", "left")
        .join(accuracy.select("cat_id", "accuracy_pct", "replenish_alerts"), "cat_id", "left")
        .join(spread.select("cat_id", "saving_vs_avg_pct"), "cat_id", "left")
        .join(savings.select("cat_id", "cost_saving_pct"), "cat_id", "left")
        .select("cat_id", "material_category",
                F.coalesce(F.col("total_pos"), F.lit(0)).cast("long").alias("total_pos"),
                "on_time_rate_pct", "avg_delay_days", "accuracy_pct",
                F.coalesce(F.col("replenish_alerts"), F.lit(0)).cast("long").alias("replenish_alerts"),
                "saving_vs_avg_pct", "cost_saving_pct")
    )


def project_procurement_summary(projects: DataFrame, purchase_orders: DataFrame,
                                inventory: DataFrame) -> DataFrame:
    """One row per project: orders, open orders, spend, on-time rate, receipts and alerts."""
    orders = purchase_orders.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("po_count"),
        F.count_if(F.col("status") == "Open").alias("open_pos"),
        F.sum("total_value_inr").alias("_spend"),
        F.sum("on_time").alias("_on_time"))
    receipts = inventory.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count_if(F.col("replenish_alert") == 1).alias("replenish_alerts"))
    zero = F.lit(0).cast(T.DecimalType(38, 2))
    return (
        projects.join(orders, "project_id", "left").join(receipts, "project_id", "left")
        .select("project_id", F.col("name").alias("project_name"), "state",
                F.coalesce(F.col("po_count"), F.lit(0)).cast("long").alias("po_count"),
                F.coalesce(F.col("open_pos"), F.lit(0)).cast("long").alias("open_pos"),
                F.coalesce(F.col("_spend").cast(T.DecimalType(38, 2)), zero).alias("spend_inr"),
                pct(F.col("_on_time"), F.col("po_count")).alias("on_time_rate_pct"),
                F.coalesce(F.col("receipts"), F.lit(0)).cast("long").alias("receipts"),
                F.coalesce(F.col("replenish_alerts"), F.lit(0)).cast("long").alias("replenish_alerts"))
    )


# Reference SQL (DuckDB dialect) over the model tables.
def _sql_from(select: str, **subqueries: str) -> str:
    ctes = ", ".join(f"{name} AS ({body})" for name, body in subqueries.items())
    return f"SELECT * FROM (WITH {ctes} {select})"


SAVING_BANDS_SQL = _sql_from(
    f"""SELECT cat_id, material_category,
      CAST(coalesce(saving_vs_avg_pct, 0) AS DECIMAL(10,1)) AS saving_pct,
      CASE WHEN coalesce(saving_vs_avg_pct, 0) >= 15 THEN 1 ELSE 0 END AS above_threshold,
      (SELECT avg_saving_pct FROM average_saving) AS avg_saving_pct
    FROM spread""",
    spread=PRICE_SPREAD_BY_CATEGORY_SQL, average_saving=AVERAGE_CATEGORY_SAVING_SQL)

ACCURACY_BANDS_SQL = _sql_from(
    """SELECT cat_id, material_category, accuracy_pct,
      CASE WHEN accuracy_pct >= 96 THEN 'green' WHEN accuracy_pct >= 90 THEN 'yellow' ELSE 'red' END
        AS band, replenish_alerts
    FROM acc""", acc=INVENTORY_ACCURACY_BY_CATEGORY_SQL)

DELIVERY_STATUS_BY_CATEGORY_SQL = _sql_from(
    f"""SELECT cat_id, material_category, delivery_status, orders,
      {sql_pct("orders", "sum(orders) OVER (PARTITION BY cat_id)")} AS share_pct
    FROM (SELECT cat_id, material_category,
            CASE WHEN on_time = 1 THEN 'On Time' ELSE 'Delayed' END AS delivery_status,
            count(*) AS orders FROM known GROUP BY 1, 2, 3)""", known=KNOWN_ORDERS_SQL)

DELAY_TIMELINE_SQL = _sql_from(
    """SELECT order_date, CASE WHEN on_time = 1 THEN 'On Time' ELSE 'Delayed' END AS delivery_status,
      count(*) AS orders, CAST(sum(date_diff('day', promised_date, actual_date)) AS BIGINT)
        AS total_delay_days
    FROM known GROUP BY 1, 2""", known=KNOWN_ORDERS_SQL)

VENDOR_SCORE_MATRIX_SQL = _sql_from(
    """SELECT vendor_id, vendor_name, category, 'delivery' AS criterion, delivery_score AS score FROM vp
    UNION ALL SELECT vendor_id, vendor_name, category, 'quality', quality_score FROM vp
    UNION ALL SELECT vendor_id, vendor_name, category, 'price', price_score FROM vp""",
    vp=EXTRACT_VENDOR_PERFORMANCE_SQL)

STOCK_FLOW_BY_PROJECT_SQL = _sql_from(
    """SELECT project_id, project_name, unit, CAST(sum(received_qty) AS BIGINT) AS total_received,
      CAST(sum(issued_qty) AS BIGINT) AS total_issued, CAST(sum(balance_qty) AS BIGINT) AS balance_qty
    FROM flow GROUP BY project_id, project_name, unit""", flow=EXTRACT_INVENTORY_FLOW_SQL)

STOCK_HEALTH_MATRIX_SQL = _sql_from(
    """SELECT project_id, project_name, cat_id, material_category,
      count(*) FILTER (WHERE stock_health = 'Critical') AS critical,
      count(*) FILTER (WHERE stock_health = 'Low') AS low,
      count(*) FILTER (WHERE stock_health = 'Adequate') AS adequate,
      count(*) FILTER (WHERE stock_health = 'Surplus') AS surplus
    FROM flow GROUP BY project_id, project_name, cat_id, material_category""",
    flow=EXTRACT_INVENTORY_FLOW_SQL)

CATEGORY_PERFORMANCE_SQL = _sql_from(
    """SELECT c.cat_id, c.name AS material_category, CAST(coalesce(ot.total_pos, 0) AS BIGINT) AS total_pos,
      ot.on_time_rate_pct, lt.avg_delay_days, acc.accuracy_pct,
      CAST(coalesce(acc.replenish_alerts, 0) AS BIGINT) AS replenish_alerts,
      sp.saving_vs_avg_pct, bs.cost_saving_pct
    FROM material_categories c LEFT JOIN ot ON c.cat_id = ot.cat_id
    LEFT JOIN lt ON c.cat_id = lt.cat_id LEFT JOIN acc ON c.cat_id = acc.cat_id
    LEFT JOIN sp ON c.cat_id = sp.cat_id LEFT JOIN bs ON c.cat_id = bs.cat_id""",
    ot=ON_TIME_BY_CATEGORY_SQL, lt=LEAD_TIME_BY_CATEGORY_SQL, acc=INVENTORY_ACCURACY_BY_CATEGORY_SQL,
    sp=PRICE_SPREAD_BY_CATEGORY_SQL, bs=BENCHMARK_SAVINGS_SQL)

PROJECT_PROCUREMENT_SUMMARY_SQL = f"""
SELECT p.project_id, p.name AS project_name, p.state, CAST(coalesce(o.n, 0) AS BIGINT) AS po_count,
  CAST(coalesce(o.open_n, 0) AS BIGINT) AS open_pos,
  CAST(coalesce(o.spend, 0) AS DECIMAL(38,2)) AS spend_inr,
  {sql_pct("o.on_time", "o.n")} AS on_time_rate_pct,
  CAST(coalesce(i.n, 0) AS BIGINT) AS receipts, CAST(coalesce(i.alerts, 0) AS BIGINT) AS replenish_alerts
FROM projects p
LEFT JOIN (SELECT project_id, count(*) AS n, count(*) FILTER (WHERE status = 'Open') AS open_n,
                  sum(total_value_inr) AS spend, sum(on_time) AS on_time
           FROM purchase_orders GROUP BY project_id) o ON p.project_id = o.project_id
LEFT JOIN (SELECT project_id, count(*) AS n, count(*) FILTER (WHERE replenish_alert = 1) AS alerts
           FROM inventory GROUP BY project_id) i ON p.project_id = i.project_id"""
