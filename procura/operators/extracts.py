"""Flat extracts for the BI dashboards: one denormalised row per order, vendor,
receipt or quotation, plus the monthly trend.

Names come from dimension joins on ids; the material categories are broadcast
(a fixed list), while projects and vendors are joined by size: Spark broadcasts
them while they are small and otherwise shuffles, splitting the hot vendor's
partition with adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura.config import DEFAULT_RULES, InventoryRules, ValueBands
from procura.functions.rounding import (
    lakhs,
    pct,
    round_half_up,
    round_ratio,
    sql_lakhs,
    sql_pct,
    sql_round_ratio,
)
from procura.operators.pricing import category_price_stats


def known_orders(purchase_orders: DataFrame, projects: DataFrame, vendors: DataFrame,
                 categories: DataFrame) -> DataFrame:
    """Orders with project, vendor and category names, all three ids being known."""
    return (
        purchase_orders
        .join(projects.select("project_id", F.col("name").alias("project_name"),
                              F.col("state").alias("project_state")), "project_id")
        .join(vendors.select("vendor_id", F.col("name").alias("vendor_name"),
                             F.col("city").alias("vendor_city")), "vendor_id")
        .join(F.broadcast(categories.select("cat_id", F.col("name").alias("material_category"))),
              "cat_id")
    )


def delivery_status() -> F.Column:
    return F.when(F.col("on_time") == 1, "On Time").otherwise("Delayed")


def extract_procurement_status(purchase_orders: DataFrame, projects: DataFrame, vendors: DataFrame,
                               categories: DataFrame,
                               bands: ValueBands = DEFAULT_RULES.value_bands) -> DataFrame:
    """Every order with names, delay, value band and delivery status."""
    v = F.col("total_value_inr")
    return known_orders(purchase_orders, projects, vendors, categories).select(
        "po_id", "project_name", "project_state", "vendor_name", "vendor_city",
        "material_category", "order_date", "promised_date", "actual_date", "on_time",
        F.datediff("actual_date", "promised_date").alias("delay_days"),
        "quantity", "unit", "unit_price_inr", "total_value_inr",
        lakhs(v).alias("total_value_lakhs"),
        "three_way_match", "amended", "status",
        delivery_status().alias("delivery_status"),
        F.when(v >= F.lit(bands.high_from), "High Value")
        .when(v >= F.lit(bands.medium_from), "Medium Value").otherwise("Low Value")
        .alias("value_band"),
    )


def extract_vendor_performance(scorecards: DataFrame, categories: DataFrame, activity: DataFrame) -> DataFrame:
    """Vendor scorecards with actual spend and order count, zero for vendors without orders."""
    return (
        scorecards.join(F.broadcast(categories.select("cat_id", F.col("name").alias("category"))),
                        "cat_id")
        .join(activity, "vendor_id", "left")
        .select(
            "vendor_id", "vendor_name", "category", "city", "gstin_verified", "total_pos",
            round_half_up(F.col("on_time_rate") * F.lit(100), 1, 4).alias("on_time_pct"),
            "delivery_score", "price_score", "quality_score", "responsiveness",
            "composite_score", "status",
            F.coalesce(lakhs(F.col("_spend")), F.lit(0).cast(T.DecimalType(38, 2)))
            .alias("total_spend_lakhs"),
            F.coalesce(F.col("po_count"), F.lit(0)).cast("long").alias("actual_po_count"),
        )
    )


def stock_health(rules: InventoryRules = DEFAULT_RULES.inventory) -> F.Column:
    cover = F.col("days_of_cover")
    out = None
    for upper, label in rules.health_bands:
        out = F.when(cover <= upper, label) if out is None else out.when(cover <= upper, label)
    return out.otherwise(rules.health_above)


def inventory_flow_rows(inventory: DataFrame, projects: DataFrame, categories: DataFrame,
                        rules: InventoryRules = DEFAULT_RULES.inventory) -> DataFrame:
    """The inventory-flow extract plus the project and category ids behind it."""
    return (
        inventory
        .join(projects.select("project_id", F.col("name").alias("project_name"),
                              F.col("state").alias("project_state")), "project_id")
        .join(F.broadcast(categories.select("cat_id", F.col("name").alias("material_category"))),
              "cat_id")
        .select(
            "inv_id", "project_name", "project_state", "material_category", "grn_date",
            "received_qty", "system_qty", "issued_qty", "balance_qty", "unit", "days_of_cover",
            "accuracy_flag", "replenish_alert",
            F.when(F.col("accuracy_flag") == 1, "Accurate").otherwise("Mismatch")
            .alias("accuracy_status"),
            F.when(F.col("replenish_alert") == 1, "Replenish Now").otherwise("OK")
            .alias("replenish_status"),
            stock_health(rules).alias("stock_health"),
            pct(F.col("issued_qty"), F.col("received_qty"), precision=10).alias("utilisation_pct"),
            # kept for the project-level dashboards built on this extract
            "project_id", "cat_id",
        )
    )


INVENTORY_FLOW_COLUMNS = [
    "inv_id", "project_name", "project_state", "material_category", "grn_date", "received_qty",
    "system_qty", "issued_qty", "balance_qty", "unit", "days_of_cover", "accuracy_flag",
    "replenish_alert", "accuracy_status", "replenish_status", "stock_health", "utilisation_pct",
]


def benchmarked_quotes(quotes: DataFrame, vendors: DataFrame, categories: DataFrame) -> DataFrame:
    """Quotes of known vendors and categories, with names and the category price statistics.

    The statistics are one aggregate row per category broadcast back to the
    quotes, instead of a window that would sort each category in one task.
    """
    known = (quotes
             .join(vendors.select("vendor_id", F.col("name").alias("vendor_name"),
                                  F.col("city").alias("vendor_city")), "vendor_id")
             .join(F.broadcast(categories.select("cat_id", F.col("name").alias("material_category"),
                                                 "unit")), "cat_id"))
    stats = category_price_stats(known)
    return known.join(F.broadcast(stats), "cat_id", "left")


def price_benchmarking_rows(quotes: DataFrame, vendors: DataFrame,
                            categories: DataFrame) -> DataFrame:
    """The price-benchmarking extract plus the vendor and category ids behind it."""
    s, c, p = F.col("price_sum"), F.col("price_count"), F.col("quoted_price_inr")
    return benchmarked_quotes(quotes, vendors, categories).select(
        "quote_id", "material_category", "unit", "vendor_name", "vendor_city", "quoted_price_inr",
        "delivery_days", "payment_terms", "quality_score", "gst_compliant", "saving_vs_avg_pct",
        "selected",
        F.when(F.col("selected") == 1, "Selected").otherwise("Not Selected").alias("selection_status"),
        (s / c).cast("double").alias("avg_price_for_category"),
        F.col("price_max").cast(T.DecimalType(18, 2)).alias("max_price_for_category"),
        F.col("price_min").cast(T.DecimalType(18, 2)).alias("min_price_for_category"),
        round_ratio(F.lit(100) * (s - c * p), s, 1, numer_scale=2, denom_scale=2, precision=10)
        .alias("vs_avg_pct"),
        # kept for the vendor and category dashboards built on this extract
        "vendor_id", "cat_id",
    )


PRICE_BENCHMARKING_COLUMNS = [
    "quote_id", "material_category", "unit", "vendor_name", "vendor_city", "quoted_price_inr",
    "delivery_days", "payment_terms", "quality_score", "gst_compliant", "saving_vs_avg_pct",
    "selected", "selection_status", "avg_price_for_category", "max_price_for_category",
    "min_price_for_category", "vs_avg_pct",
]


def extract_monthly_trend(purchase_orders: DataFrame, categories: DataFrame,
                          projects: DataFrame) -> DataFrame:
    """Monthly count, quantity, value, on-time rate and amendments per category and project."""
    g = (purchase_orders
         .groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month"), "cat_id", "project_id")
         .agg(F.count(F.lit(1)).alias("po_count"), F.sum("quantity").alias("total_qty"),
              F.sum("total_value_inr").alias("_v"),
              F.count_if(F.col("on_time") == 1).alias("on_time_count"),
              F.count_if(F.col("amended") == 1).alias("amendments")))
    return (
        g.join(F.broadcast(categories.select("cat_id", F.col("name").alias("material_category"))),
               "cat_id")
        .join(projects.select("project_id", F.col("name").alias("project_name")), "project_id")
        .select("year_month", "cat_id", "material_category", "project_id", "project_name",
                "po_count", F.col("total_qty").cast("long").alias("total_qty"),
                F.col("_v").cast(T.DecimalType(38, 2)).alias("total_value_inr"),
                lakhs(F.col("_v")).alias("total_value_lakhs"),
                F.col("on_time_count").cast("long").alias("on_time_count"),
                pct(F.col("on_time_count"), F.col("po_count")).alias("on_time_pct"),
                F.col("amendments").cast("long").alias("amendments"))
    )


def extract_inventory_flow(inventory: DataFrame, projects: DataFrame, categories: DataFrame,
                           rules: InventoryRules = DEFAULT_RULES.inventory) -> DataFrame:
    """Receipts with accuracy, replenishment and stock-health labels and utilisation."""
    return inventory_flow_rows(inventory, projects, categories, rules).select(*INVENTORY_FLOW_COLUMNS)


def extract_price_benchmarking(quotes: DataFrame, vendors: DataFrame,
                               categories: DataFrame) -> DataFrame:
    """Every quote with its category's price statistics and its distance from the mean."""
    return price_benchmarking_rows(quotes, vendors, categories).select(*PRICE_BENCHMARKING_COLUMNS)


# Reference SQL (DuckDB dialect) over the model tables.
KNOWN_ORDERS_SQL = """
SELECT o.*, p.name AS project_name, p.state AS project_state, v.name AS vendor_name,
  v.city AS vendor_city, c.name AS material_category
FROM purchase_orders o JOIN projects p ON o.project_id = p.project_id
JOIN vendor_master v ON o.vendor_id = v.vendor_id JOIN material_categories c ON o.cat_id = c.cat_id"""

EXTRACT_PROCUREMENT_STATUS_SQL = f"""
SELECT po_id, project_name, project_state, vendor_name, vendor_city, material_category, order_date,
  promised_date, actual_date, on_time, CAST(date_diff('day', promised_date, actual_date) AS INTEGER)
  AS delay_days, quantity, unit, unit_price_inr, total_value_inr,
  {sql_lakhs("total_value_inr")} AS total_value_lakhs, three_way_match, amended, status,
  CASE WHEN on_time = 1 THEN 'On Time' ELSE 'Delayed' END AS delivery_status,
  CASE WHEN total_value_inr >= 500000 THEN 'High Value' WHEN total_value_inr >= 100000
       THEN 'Medium Value' ELSE 'Low Value' END AS value_band
FROM ({KNOWN_ORDERS_SQL})"""

EXTRACT_VENDOR_PERFORMANCE_SQL = f"""
SELECT s.vendor_id, s.vendor_name, c.name AS category, s.city, s.gstin_verified, s.total_pos,
  CAST(round(s.on_time_rate * 100, 1) AS DECIMAL(4,1)) AS on_time_pct, s.delivery_score,
  s.price_score, s.quality_score, s.responsiveness, s.composite_score, s.status,
  coalesce({sql_lakhs("o.spend")}, CAST(0 AS DECIMAL(38,2))) AS total_spend_lakhs,
  CAST(coalesce(o.n, 0) AS BIGINT) AS actual_po_count
FROM vendor_scorecards s JOIN material_categories c ON s.cat_id = c.cat_id
LEFT JOIN (SELECT vendor_id, count(*) AS n, sum(total_value_inr) AS spend FROM purchase_orders
           GROUP BY vendor_id) o ON s.vendor_id = o.vendor_id"""

EXTRACT_INVENTORY_FLOW_SQL = f"""
SELECT i.inv_id, p.name AS project_name, p.state AS project_state, c.name AS material_category,
  i.grn_date, i.received_qty, i.system_qty, i.issued_qty, i.balance_qty, i.unit, i.days_of_cover,
  i.accuracy_flag, i.replenish_alert,
  CASE WHEN i.accuracy_flag = 1 THEN 'Accurate' ELSE 'Mismatch' END AS accuracy_status,
  CASE WHEN i.replenish_alert = 1 THEN 'Replenish Now' ELSE 'OK' END AS replenish_status,
  CASE WHEN i.days_of_cover <= 3 THEN 'Critical' WHEN i.days_of_cover <= 7 THEN 'Low'
       WHEN i.days_of_cover <= 14 THEN 'Adequate' ELSE 'Surplus' END AS stock_health,
  {sql_pct("i.issued_qty", "i.received_qty", precision=10)} AS utilisation_pct,
  i.project_id, i.cat_id
FROM inventory i JOIN projects p ON i.project_id = p.project_id
JOIN material_categories c ON i.cat_id = c.cat_id"""

_KNOWN_QUOTES_SQL = """
SELECT q.*, v.name AS vendor_name, v.city AS vendor_city, c.name AS material_category, c.unit
FROM vendor_quotations q JOIN vendor_master v ON q.vendor_id = v.vendor_id
JOIN material_categories c ON q.cat_id = c.cat_id"""

EXTRACT_PRICE_BENCHMARKING_SQL = f"""
SELECT q.quote_id, q.material_category, q.unit, q.vendor_name, q.vendor_city, q.quoted_price_inr,
  q.delivery_days, q.payment_terms, q.quality_score, q.gst_compliant, q.saving_vs_avg_pct, q.selected,
  CASE WHEN q.selected = 1 THEN 'Selected' ELSE 'Not Selected' END AS selection_status,
  CAST(st.s AS DOUBLE) / st.n AS avg_price_for_category,
  st.mx AS max_price_for_category, st.mn AS min_price_for_category,
  {sql_round_ratio("100 * (st.s - st.n * q.quoted_price_inr)", "st.s", 1, numer_scale=2,
                   denom_scale=2, precision=10)} AS vs_avg_pct
FROM ({_KNOWN_QUOTES_SQL}) q
LEFT JOIN (SELECT cat_id, sum(quoted_price_inr) AS s, count(quoted_price_inr) AS n,
                  max(quoted_price_inr) AS mx, min(quoted_price_inr) AS mn
           FROM ({_KNOWN_QUOTES_SQL}) GROUP BY cat_id) st ON q.cat_id = st.cat_id"""

EXTRACT_MONTHLY_TREND_SQL = f"""
SELECT strftime(o.order_date, '%Y-%m') AS year_month, o.cat_id, c.name AS material_category,
  o.project_id, p.name AS project_name, count(*) AS po_count,
  CAST(sum(o.quantity) AS BIGINT) AS total_qty,
  CAST(sum(o.total_value_inr) AS DECIMAL(38,2)) AS total_value_inr,
  {sql_lakhs("sum(o.total_value_inr)")} AS total_value_lakhs,
  count(*) FILTER (WHERE o.on_time = 1) AS on_time_count,
  {sql_pct("count(*) FILTER (WHERE o.on_time = 1)", "count(*)")} AS on_time_pct,
  count(*) FILTER (WHERE o.amended = 1) AS amendments
FROM purchase_orders o JOIN material_categories c ON o.cat_id = c.cat_id
JOIN projects p ON o.project_id = p.project_id
GROUP BY 1, o.cat_id, c.name, o.project_id, p.name"""
