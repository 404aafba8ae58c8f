"""How long deliveries take, and how likely open orders are to arrive late, learned from past deliveries.

Vendors differ in how often they are late, far more than sites, seasons or order
sizes do. An order's chance to be late is its vendor's late share, drawn towards
that of the order's category as far as the vendor's record is short. An order that
is still open shortly before its promised date is likelier to be late, since most
punctual ones would have arrived by then. How many still arrive so close to the
date is learned too.

Nothing that happened after the reporting date is used: later receipts count as
not yet received.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.config import DEFAULT_RULES, LatenessRules


def delivery_record(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Deliveries per vendor, category and days before the promised date; late ones have negative days.

    Counts orders received by `as_of` that were also promised by then. Of those promised later only the early ones
    are known yet.
    """
    day = F.lit(as_of)
    return orders.where((F.col("actual_date") <= day) & (F.col("promised_date") <= day)) \
        .groupBy("vendor_id", "cat_id", F.date_diff("promised_date", "actual_date").alias("days_early")) \
        .agg(F.count(F.lit(1)).alias("n"))


def _late_share(prior: Column | float, weight: int) -> Column:
    """Share of late deliveries, as if `weight` more had been late as often as `prior` says."""
    late = F.sum(F.when(F.col("days_early") < 0, F.col("n")).otherwise(0))
    return (late + F.lit(weight) * prior) / (F.sum("n") + F.lit(weight))


def _punctual_yet_to_come(record: DataFrame, days_left: Column) -> Column:
    """Share of punctual deliveries that arrive in the last `days_left` days before the promised date."""
    rows = record.where("days_early >= 0").groupBy("days_early").agg(F.sum("n").alias("n")) \
        .orderBy("days_early").collect()  # one row for each number of days that a vendor was early
    total, steps, so_far = sum(r["n"] for r in rows), [], 0
    for r in rows:
        so_far += r["n"]
        steps.append(F.struct(F.lit(r["days_early"]).alias("day"), F.lit(so_far / total).alias("share")))
    if not steps:
        return F.lit(1.0)
    known = F.filter(F.array(*steps), lambda step: step["day"] < days_left)
    return F.coalesce(F.array_max(F.transform(known, lambda step: step["share"])), F.lit(0.0))


def predict_late_deliveries(purchase_orders: DataFrame, as_of: dt.date, store: Callable[[DataFrame], DataFrame],
                            rules: LatenessRules = DEFAULT_RULES.lateness) -> DataFrame:
    """Every order placed by `as_of` and still open then, with its chance of missing the promised date.

    The chance is 1 once the date has come. Unknown vendors and categories get the share of their category or of all
    deliveries. `store` writes intermediate tables.
    """
    orders = store(purchase_orders.where(F.col("order_date") <= F.lit(as_of)).select(
        "po_id", "vendor_id", "cat_id", "promised_date", "actual_date", "status"))
    record = store(delivery_record(orders, as_of))
    overall = record.agg(F.coalesce(_late_share(0.5, 2), F.lit(0.5))).first()[0]
    categories = record.groupBy("cat_id").agg(_late_share(overall, rules.prior_orders).alias("category_share"))
    vendors = record.groupBy("vendor_id").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("days_early") < 0, F.col("n")).otherwise(0)).alias("late"))

    prior = F.coalesce("category_share", F.lit(overall))
    late = (F.coalesce("late", F.lit(0)) + F.lit(rules.prior_orders) * prior) \
        / (F.coalesce("n", F.lit(0)) + F.lit(rules.prior_orders))
    days_left = F.date_diff("promised_date", F.lit(as_of))
    # Of the orders like this one, those still open are all the late ones and some of the punctual ones.
    still_open = F.col("late_share") + (1 - F.col("late_share")) * _punctual_yet_to_come(record, days_left)
    return orders.where("status = 'Open'").join(vendors, "vendor_id", "left").join(categories, "cat_id", "left") \
        .withColumn("late_share", late) \
        .select("po_id", "vendor_id", "promised_date",
                F.when(days_left <= 0, 1.0).otherwise(F.col("late_share") / still_open).alias("late_probability"))


def delivery_time_curves(purchase_orders: DataFrame, as_of: dt.date) -> DataFrame:
    """For each vendor and number of days, the share of orders still undelivered then (Kaplan-Meier estimate).

    Orders still open at `as_of` count as undelivered for as long as they have waited.
    """
    day = F.lit(as_of)
    known = F.col("actual_date") <= day
    waits = purchase_orders.where(F.col("order_date") <= day).select(
        "vendor_id", F.date_diff(F.when(known, F.col("actual_date")).otherwise(day), "order_date").alias("days"),
        F.when(known, 1).otherwise(0).alias("received")) \
        .groupBy("vendor_id", "days").agg(F.count(F.lit(1)).alias("orders"), F.sum("received").alias("received"))
    # Now a vendor has one row for each number of days at most.
    by_days = Window.partitionBy("vendor_id").orderBy("days")
    longer = by_days.rowsBetween(0, Window.unboundedFollowing)
    return waits.withColumn("at_risk", F.sum("orders").over(longer)).where("received > 0").select(
        "vendor_id", "days", "at_risk", "received",
        F.product(1 - F.col("received") / F.col("at_risk")).over(by_days).alias("open_share"))


def overdue_orders(purchase_orders: DataFrame, today: dt.date) -> DataFrame:
    """Orders whose promised date passed before `today` without a receipt, those received late included."""
    actual, promised = F.col("actual_date"), F.col("promised_date")
    return purchase_orders.where((promised < F.lit(today)) & (actual.isNull() | (actual > promised))).select(
        "po_id", "vendor_id", "promised_date", "actual_date",
        F.date_diff(F.coalesce(actual, F.lit(today)), promised).alias("days_late"))


# Reference SQL (DuckDB dialect) over the raw tables and the model tables.
DELIVERY_TIME_CURVES_SQL = """
WITH waits AS (
  SELECT vendor_id, CAST(least(coalesce(actual_date, DATE '2025-04-30'), DATE '2025-04-30') - order_date AS INTEGER) AS days,
    actual_date IS NOT NULL AND actual_date <= DATE '2025-04-30' AS known
  FROM purchase_orders WHERE order_date <= DATE '2025-04-30'),
steps AS (
  SELECT vendor_id, days, count(*) FILTER (known) AS received,
    (SELECT count(*) FROM waits w WHERE w.vendor_id = s.vendor_id AND w.days >= s.days) AS at_risk
  FROM waits s GROUP BY vendor_id, days)
SELECT vendor_id, days, at_risk, received,
  product(1 - received / at_risk) OVER (PARTITION BY vendor_id ORDER BY days) AS open_share
FROM steps WHERE received > 0"""

OVERDUE_ORDERS_SQL = """
SELECT po_id, vendor_id, promised_date, actual_date,
  CAST(coalesce(actual_date, today) - promised_date AS INTEGER) AS days_late
FROM purchase_orders, (SELECT CAST(max(loaded_at) AS DATE) AS today FROM po_feed)
WHERE promised_date < today AND (actual_date IS NULL OR actual_date > promised_date)"""
