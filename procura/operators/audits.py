"""Audits of purchase orders: prices above the vendor's own quotes, mistyped prices, orders entered twice."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.config import DEFAULT_RULES, DuplicateRules
from procura.functions.rounding import round_ratio
from procura.operators.asof import latest_by_day, most_recent
from procura.operators.quantiles import exact_quartiles
from procura.schemas import MONEY, SUM_MONEY


def audit_order_prices(purchase_orders: DataFrame, quotations: DataFrame) -> DataFrame:
    """Each order beside what its vendor had last quoted for the category by the order date.

    Of quotes of one day the cheapest counts, then the smaller quote_id; copies of a quote change nothing. An order
    without an earlier quote keeps its row.
    """
    quotes = latest_by_day(quotations.where("quoted_price_inr IS NOT NULL"), ["vendor_id", "cat_id"], "quoted_on",
                           F.min(F.struct("quoted_price_inr", "quote_id", "quoted_on")))
    overcharge = F.col("quantity").cast("decimal(19,0)") * (F.col("unit_price_inr") - F.col("quoted_price_inr"))
    orders = purchase_orders.select("po_id", "vendor_id", "cat_id", "order_date", "unit_price_inr", "quantity")
    return most_recent(orders, quotes, ["vendor_id", "cat_id"], "order_date") \
        .select("po_id", "vendor_id", "order_date", "unit_price_inr", "latest.quote_id", "latest.quoted_on",
                "latest.quoted_price_inr", "quantity") \
        .withColumn("overcharge_inr", overcharge.cast(SUM_MONEY)).drop("quantity")


def correct_mistyped_prices(purchase_orders: DataFrame, quotations: DataFrame, vendors: DataFrame,
                            store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Prices whose decimal point is misplaced against the median order price of their category.

    Only rows in their vendor's own category count, since others may be another kind of goods. `store` writes the
    order prices, which are read several times.
    """
    own = vendors.select("vendor_id", "cat_id").where("cat_id IS NOT NULL")

    def prices(source: str, rows: DataFrame, key: str, price: str) -> DataFrame:
        return rows.select(F.lit(source).alias("source"), F.col(key).alias("id"), "vendor_id", "cat_id",
                           F.col(price).alias("price_inr")).where("price_inr > 0").join(own, ["vendor_id", "cat_id"], "semi")
    orders = store(prices("order", purchase_orders, "po_id", "unit_price_inr"))
    quotes = prices("quotation", quotations.dropDuplicates(["quote_id"]), "quote_id", "quoted_price_inr")
    typical = store(exact_quartiles(orders, "cat_id", "price_inr", (0.5,), ("typical",), interpolate=False)
                    .select("cat_id", F.col("typical").cast(MONEY).alias("typical_price_inr")))  # one row per category
    shift, price = F.col("shift"), F.col("price_inr")
    power = F.pow(F.lit(10.0), F.abs(shift)).cast("decimal(20,0)")
    corrected = F.when(shift > 0, price * power).otherwise(round_ratio(price, power, 2, numer_scale=2))
    return orders.union(quotes).join(F.broadcast(typical), "cat_id") \
        .withColumn("shift", F.round(F.log10(F.col("typical_price_inr") / price)).cast("int")).where("shift <> 0") \
        .select("source", "id", "cat_id", "price_inr", "typical_price_inr", "shift",
                corrected.cast(MONEY).alias("suggested_price_inr"))


def _home_cell(value: Column, tolerance: float) -> Column:
    return F.floor(value / (4 * tolerance))


def _cells_within(value: Column, below: float, above: float, tolerance: float) -> Column:
    """Cells that a partner's value may lie in; mostly one, since a cell is four tolerances wide."""
    return F.explode(F.sequence(_home_cell(value - below, tolerance), _home_cell(value + above, tolerance)))


def flag_duplicate_orders(purchase_orders: DataFrame, rules: DuplicateRules = DEFAULT_RULES.duplicates) -> DataFrame:
    """Pairs of orders for one vendor, site and category that nearly agree in date, quantity and price.

    Orders are compared within cells of date, price and quantity only. So a vendor with very many orders for one site
    neither lands in one task nor pairs orders that are far apart. `purchase_orders` is read twice.
    """
    same = ["vendor_id", "project_id", "cat_id", "price_sign"]
    slack = 1e-9  # logarithms are rounded; the exact limits are checked below
    price_step, quantity_step = (-math.log1p(-float(share)) + slack for share in (rules.price, rules.quantity))
    price, quantity, day = F.col("unit_price_inr"), F.col("quantity"), F.unix_date("order_date")
    log_price = F.when(price == 0, 0.0).otherwise(F.ln(F.abs(price).cast("double")))
    log_quantity = F.ln(quantity.cast("double"))
    orders = purchase_orders.select("po_id", *same[:3], F.signum(price).cast("int").alias("price_sign"), "order_date",
                                    "unit_price_inr", "quantity", "total_value_inr")
    first = orders.withColumns({"day_cell": _home_cell(day, rules.days), "price_cell": _home_cell(log_price, price_step),
                                "quantity_cell": _home_cell(log_quantity, quantity_step)}).drop("total_value_inr")
    # The second order is the later one, so only earlier days can hold its partner.
    second = orders.withColumn("day_cell", _cells_within(day, rules.days, 0, rules.days)) \
        .withColumn("price_cell", _cells_within(log_price, price_step, price_step, price_step)) \
        .withColumn("quantity_cell", _cells_within(log_quantity, quantity_step, quantity_step, quantity_step))
    pairs = first.alias("a").join(second.alias("b"), [*same, "day_cell", "price_cell", "quantity_cell"])

    def near(column: str, share) -> Column:
        a, b = F.col(f"a.{column}").cast("decimal(20,2)"), F.col(f"b.{column}").cast("decimal(20,2)")
        return F.abs(a - b) <= F.greatest(F.abs(a), F.abs(b)) * F.lit(share)
    apart = F.date_diff("b.order_date", "a.order_date")
    later = (apart > 0) | ((apart == 0) & (F.col("a.po_id") < F.col("b.po_id")))
    return pairs.where(later & (apart <= rules.days) & near("quantity", rules.quantity)
                       & near("unit_price_inr", rules.price)) \
        .select(F.col("a.po_id").alias("po_id"), F.col("b.po_id").alias("repeat_po_id"), "vendor_id",
                apart.alias("days_apart"), F.col("b.total_value_inr").alias("repeat_value_inr"))


# Reference SQL (DuckDB dialect) over the raw tables and the model tables.
AUDIT_ORDER_PRICES_SQL = """
SELECT o.po_id, o.vendor_id, o.order_date, o.unit_price_inr, b.q.quote_id, b.q.quoted_on, b.q.quoted_price_inr,
  CAST(o.quantity * (o.unit_price_inr - b.q.quoted_price_inr) AS DECIMAL(38,2)) AS overcharge_inr
FROM purchase_orders o LEFT JOIN (
  SELECT o.po_id, arg_min(q, (-epoch(q.quoted_on), q.quoted_price_inr, q.quote_id)) AS q
  FROM purchase_orders o JOIN quotations q
    ON q.vendor_id = o.vendor_id AND q.cat_id = o.cat_id AND q.quoted_on <= o.order_date
  WHERE q.quoted_price_inr IS NOT NULL GROUP BY o.po_id) b ON o.po_id = b.po_id"""

CORRECT_MISTYPED_PRICES_SQL = """
WITH prices AS (
  SELECT p.* FROM (
    SELECT 'order' AS source, po_id AS id, vendor_id, cat_id, unit_price_inr AS price_inr FROM purchase_orders
    UNION ALL SELECT 'quotation', quote_id, vendor_id, cat_id, quoted_price_inr FROM (SELECT DISTINCT * FROM quotations)) p
  JOIN vendor_master v ON p.vendor_id = v.vendor_id AND p.cat_id = v.cat_id WHERE p.price_inr > 0)
SELECT source, id, cat_id, price_inr, typical_price_inr, shift,
  CAST(CASE WHEN shift > 0 THEN price_inr * CAST(10 ** shift AS DECIMAL(10,0))
       ELSE round(CAST(price_inr AS DECIMAL(30,12)) * CAST(10.0 ** shift AS DECIMAL(8,7)), 2) END AS DECIMAL(18,2))
    AS suggested_price_inr
FROM (SELECT p.*, t.typical AS typical_price_inr, CAST(round(log10(t.typical / p.price_inr)) AS INTEGER) AS shift
      FROM prices p JOIN (SELECT cat_id, quantile_disc(price_inr, 0.5) AS typical FROM prices WHERE source = 'order'
                          GROUP BY cat_id) t ON p.cat_id = t.cat_id)
WHERE shift <> 0"""

FLAG_DUPLICATE_ORDERS_SQL = """
SELECT a.po_id, b.po_id AS repeat_po_id, a.vendor_id, CAST(b.order_date - a.order_date AS INTEGER) AS days_apart,
  b.total_value_inr AS repeat_value_inr
FROM purchase_orders a JOIN purchase_orders b
  ON a.vendor_id = b.vendor_id AND a.project_id = b.project_id AND a.cat_id = b.cat_id
WHERE (a.order_date < b.order_date OR a.order_date = b.order_date AND a.po_id < b.po_id)
  AND b.order_date - a.order_date <= 7
  AND 20 * abs(a.quantity - b.quantity) <= greatest(a.quantity, b.quantity)
  AND 100 * abs(a.unit_price_inr - b.unit_price_inr) <= greatest(abs(a.unit_price_inr), abs(b.unit_price_inr))"""
