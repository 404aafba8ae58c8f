"""Purchase proposals that restore the stock of what runs low."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.config import DEFAULT_RULES, InventoryRules
from procura.functions.rounding import sql_half_even_div
from procura.operators.derive import daily_usage
from procura.schemas import SUM_MONEY

TRUSTED = ("Preferred", "Approved")


def best_offers(scorecards: DataFrame, quotations: DataFrame) -> DataFrame:
    """For each category the trusted vendor with the best score that has a selected quote, and its newest price.

    `quotations` are evaluated ones with their `quoted_on`. Ties go to the smaller vendor_id; of quotes of one day the
    lower price counts, and quotes without a date are the oldest.
    """
    price = F.col("quoted_price_inr")
    newest = quotations.where("selected = 1 AND cat_id IS NOT NULL").groupBy("cat_id", "vendor_id") \
        .agg(F.max_by(price, F.struct("quoted_on", -price)).alias("unit_price_inr"))
    trusted = scorecards.where(F.col("status").isin(*TRUSTED)).select("vendor_id", "composite_score")
    return newest.join(trusted, "vendor_id").groupBy("cat_id").agg(
        F.min(F.struct((-F.col("composite_score")).alias("rank"), "vendor_id", "unit_price_inr")).alias("best")) \
        .select("cat_id", "best.vendor_id", "best.unit_price_inr")


def propose_reorders(inventory: DataFrame, scorecards: DataFrame, quotations: DataFrame,
                     rules: InventoryRules = DEFAULT_RULES.inventory) -> DataFrame:
    """What each site needs of each category, from whom and at what cost.

    The need fills the stock behind every replenishment alert up to `rules.reorder_days` of use. Where no trusted
    vendor has a selected quote, the need stays without a vendor.
    """
    missing = F.lit(rules.reorder_days) * daily_usage(rules) - F.col("balance_qty")
    needs = inventory.where("replenish_alert = 1").groupBy("project_id", "cat_id") \
        .agg(F.sum(missing).cast("long").alias("need_qty"))
    return needs.join(best_offers(scorecards, quotations), "cat_id", "left").select(
        "project_id", "cat_id", "need_qty", "vendor_id", "unit_price_inr",
        (F.col("need_qty").cast("decimal(19,0)") * F.col("unit_price_inr")).cast(SUM_MONEY).alias("cost_inr"))


# Reference SQL (DuckDB dialect) over the raw tables and the model tables.
PROPOSE_REORDERS_SQL = f"""
SELECT n.project_id, n.cat_id, n.need_qty, b.vendor_id, b.price AS unit_price_inr,
  CAST(n.need_qty * b.price AS DECIMAL(38,2)) AS cost_inr
FROM (SELECT project_id, cat_id,
        CAST(sum(14 * greatest(1, {sql_half_even_div("issued_qty", "30")}) - balance_qty) AS BIGINT) AS need_qty
      FROM inventory WHERE replenish_alert = 1 GROUP BY project_id, cat_id) n
LEFT JOIN (
  SELECT q.cat_id, q.vendor_id, q.quoted_price_inr AS price, row_number() OVER (
    PARTITION BY q.cat_id ORDER BY s.composite_score DESC, q.vendor_id, r.quoted_on DESC NULLS LAST,
    q.quoted_price_inr) AS place
  FROM vendor_quotations q JOIN quotations r ON q.quote_id = r.quote_id
  JOIN vendor_scorecards s ON q.vendor_id = s.vendor_id
  WHERE q.selected = 1 AND s.status IN ('Preferred', 'Approved')) b ON n.cat_id = b.cat_id AND b.place = 1"""
