"""Demand of the coming months per site and material category."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTHS_AHEAD = 3


def monthly_demand(purchase_orders: DataFrame, until: dt.date) -> DataFrame:
    """Quantity ordered per site, category and month, of orders dated up to `until`."""
    return purchase_orders.where((F.col("order_date") <= F.lit(until)) & F.col("project_id").isNotNull()
                                 & F.col("cat_id").isNotNull()) \
        .groupBy("project_id", "cat_id", F.trunc("order_date", "month").alias("month")) \
        .agg(F.sum("quantity").alias("quantity"))


def forecast_category_demand(purchase_orders: DataFrame, until: dt.date,
                             store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What each site will order of each category in the three months after `until`, the last day of a month.

    A category's demand in a month is what it usually was in that month of earlier years, months without orders
    included. Each site keeps its share of it. `store` writes the monthly demand, which is read three times.
    """
    demand = store(monthly_demand(purchase_orders, until))
    first = demand.agg(F.min("month")).first()[0] or until.replace(day=1)
    past_months = 12 * (until.year - first.year) + until.month - first.month + 1

    usual = []
    for ahead in range(1, MONTHS_AHEAD + 1):
        years = (past_months - 1 + ahead) // 12  # how often this month has been seen
        month = F.add_months(F.trunc(F.lit(until), "month"), ahead)
        seen = F.sum(F.when(F.month("month") == F.month(month), F.col("quantity")).otherwise(0)) / max(years, 1)
        usual.append(F.struct(month.alias("month"), (seen if years else F.sum("quantity") / past_months).alias("usual")))
    categories = demand.groupBy("cat_id").agg(F.sum("quantity").alias("all_sites"), F.array(*usual).alias("usual"))
    sites = demand.groupBy("project_id", "cat_id").agg(F.sum("quantity").alias("quantity"))
    return sites.join(F.broadcast(categories), "cat_id") \
        .select("project_id", "cat_id", F.explode("usual").alias("next"), (F.col("quantity") / F.col("all_sites")).alias("share")) \
        .select("project_id", "cat_id", "next.month", (F.col("share") * F.col("next.usual")).alias("forecast_qty"))


# Reference SQL (DuckDB dialect) over the raw tables and the model tables.
FORECAST_CATEGORY_DEMAND_SQL = """
WITH past AS (SELECT * FROM purchase_orders
              WHERE order_date <= DATE '2025-01-31' AND project_id IS NOT NULL AND cat_id IS NOT NULL),
calendar AS (SELECT unnest(generate_series((SELECT date_trunc('month', min(order_date)) FROM past), DATE '2025-01-01',
                                           INTERVAL 1 MONTH)) AS past_month),
usual AS (
  SELECT c.cat_id, n.month, avg(coalesce(d.quantity, 0)) AS quantity
  FROM (SELECT DISTINCT cat_id FROM past) c
  CROSS JOIN (VALUES (DATE '2025-02-01'), (DATE '2025-03-01'), (DATE '2025-04-01')) n(month)
  JOIN calendar m ON month(m.past_month) = month(n.month)
  LEFT JOIN (SELECT cat_id, date_trunc('month', order_date) AS past_month, sum(quantity) AS quantity
             FROM past GROUP BY ALL) d ON d.cat_id = c.cat_id AND d.past_month = m.past_month
  GROUP BY c.cat_id, n.month)
SELECT s.project_id, s.cat_id, u.month,
  CAST(u.quantity * s.quantity / sum(s.quantity) OVER (PARTITION BY s.cat_id, u.month) AS DOUBLE) AS forecast_qty
FROM (SELECT project_id, cat_id, sum(quantity) AS quantity FROM past GROUP BY project_id, cat_id) s
JOIN usual u ON s.cat_id = u.cat_id"""
