"""Why spend changed from one fiscal year to the next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.functions.rounding import round_ratio, sql_round_ratio
from procura.schemas import SUM_MONEY


def explain_spend_change(purchase_orders: DataFrame, year_start: dt.date) -> DataFrame:
    """The change in spend per category and vendor against the year before, split into its causes.

    What a vendor sold in both years is split into the effect of the quantity, at the old mean price, and that of the
    price. Vendors with orders in one of the years only came or went. The three effects add up to the change.
    """
    start = F.lit(year_start)
    years = purchase_orders.where((F.col("order_date") >= F.add_months(start, -12))
                                  & (F.col("order_date") < F.add_months(start, 12)))
    after = F.col("order_date") >= start
    sums = years.groupBy("cat_id", "vendor_id").agg(*[
        F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0)).alias(f"{name}_{year}")
        for year, when in (("before", ~after), ("after", after))
        for name, column in (("quantity", "quantity"), ("spend", "total_value_inr"))])
    both = (F.col("quantity_before") > 0) & (F.col("quantity_after") > 0)  # valid orders have a quantity above 0
    change = F.col("spend_after") - F.col("spend_before")
    more = (F.col("quantity_after") - F.col("quantity_before")).cast("decimal(19,0)")
    volume = round_ratio(more * F.col("spend_before").cast("decimal(18,2)"), F.col("quantity_before"), 2, numer_scale=2)
    zero = F.lit(0).cast(SUM_MONEY)
    return sums.withColumn("volume", F.when(both, volume).otherwise(zero)).select(
        "cat_id", "vendor_id", F.col("spend_before").cast(SUM_MONEY).alias("spend_before_inr"),
        F.col("spend_after").cast(SUM_MONEY).alias("spend_after_inr"),
        F.col("volume").cast(SUM_MONEY).alias("volume_effect_inr"),
        F.when(both, change - F.col("volume")).otherwise(zero).cast(SUM_MONEY).alias("price_effect_inr"),
        F.when(both, zero).otherwise(change).cast(SUM_MONEY).alias("vendor_effect_inr"))


# Reference SQL (DuckDB dialect) over the raw tables and the model tables.
EXPLAIN_SPEND_CHANGE_SQL = f"""
SELECT cat_id, vendor_id, CAST(b AS DECIMAL(38,2)) AS spend_before_inr, CAST(a AS DECIMAL(38,2)) AS spend_after_inr,
  CAST(volume AS DECIMAL(38,2)) AS volume_effect_inr,
  CAST(CASE WHEN qb > 0 AND qa > 0 THEN a - b - volume ELSE 0 END AS DECIMAL(38,2)) AS price_effect_inr,
  CAST(CASE WHEN qb > 0 AND qa > 0 THEN 0 ELSE a - b END AS DECIMAL(38,2)) AS vendor_effect_inr
FROM (
  SELECT *, CASE WHEN qb > 0 AND qa > 0 THEN {sql_round_ratio("(qa - qb) * b", "qb", 2, numer_scale=2)} ELSE 0 END AS volume
  FROM (
    SELECT cat_id, vendor_id,
      coalesce(sum(quantity) FILTER (order_date < DATE '2024-04-01'), 0) AS qb,
      coalesce(sum(quantity) FILTER (order_date >= DATE '2024-04-01'), 0) AS qa,
      coalesce(sum(total_value_inr) FILTER (order_date < DATE '2024-04-01'), 0) AS b,
      coalesce(sum(total_value_inr) FILTER (order_date >= DATE '2024-04-01'), 0) AS a
    FROM purchase_orders WHERE order_date BETWEEN DATE '2023-04-01' AND DATE '2025-03-31'
    GROUP BY cat_id, vendor_id))"""
