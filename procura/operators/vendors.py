"""Vendor scorecard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura.functions.rounding import pct, round_half_up, round_ratio, sql_pct, sql_round_ratio


def _category_names(categories: DataFrame, alias: str = "category") -> DataFrame:
    # Material categories are a fixed short list, always safe to broadcast.
    return F.broadcast(categories.select("cat_id", F.col("name").alias(alias)))


def order_activity_by_vendor(purchase_orders: DataFrame) -> DataFrame:
    """Per vendor_id: orders, spend and on-time orders (partial aggregation absorbs hot vendors)."""
    return purchase_orders.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("po_count"),
        F.sum("total_value_inr").alias("_spend"),
        F.sum("on_time").alias("_on_time"))


def vendor_scorecard(scorecards: DataFrame, categories: DataFrame) -> DataFrame:
    """Scorecards with category names and on-time percentage."""
    return scorecards.join(_category_names(categories), "cat_id").select(
        "vendor_id", "vendor_name", "category", "city", "total_pos",
        round_half_up(F.col("on_time_rate") * F.lit(100), 1, 4).alias("on_time_pct"),
        "delivery_score", "price_score", "quality_score", "responsiveness", "composite_score",
        "status")


def vendors_under_review(scorecards: DataFrame, categories: DataFrame) -> DataFrame:
    """Vendors whose composite score puts them under review."""
    return scorecards.filter(F.col("status") == "Under Review").join(
        _category_names(categories), "cat_id").select(
        "vendor_id", "vendor_name", "category", "composite_score", "on_time_rate",
        "quality_score", "status")


def top_vendor_per_category(scorecards: DataFrame, categories: DataFrame) -> DataFrame:
    """Every vendor at its category's highest composite score; ties are all kept.

    The best score per category is a tiny aggregate joined back by broadcast,
    so no category's vendors are ever sorted together in one task.
    """
    scored = scorecards.filter(F.col("composite_score").isNotNull())
    best = scored.groupBy("cat_id").agg(F.max("composite_score").alias("composite_score"))
    return (
        scored.join(F.broadcast(best), ["cat_id", "composite_score"])
        .join(_category_names(categories), "cat_id")
        .select("cat_id", "category", "vendor_id", "vendor_name", "city", "composite_score",
                "status")
    )


def vendor_performance_vs_spend(scorecards: DataFrame, categories: DataFrame, activity: DataFrame) -> DataFrame:
    """Vendor score and status beside its actual orders, spend and on-time percentage."""
    return (
        scorecards.join(_category_names(categories), "cat_id")
        .join(activity, "vendor_id")
        .select("vendor_id", F.col("vendor_name").alias("vendor"), "category", "composite_score",
                "status", "po_count",
                F.col("_spend").cast(T.DecimalType(38, 2)).alias("total_spend_inr"),
                pct(F.col("_on_time"), F.col("po_count")).alias("actual_on_time_pct"))
    )


def vendor_status_distribution(scorecards: DataFrame) -> DataFrame:
    """Number of vendors in each scorecard status."""
    return scorecards.groupBy("status").agg(F.count(F.lit(1)).alias("count"))


def vendor_profile(scorecards: DataFrame, quotes: DataFrame, activity: DataFrame) -> DataFrame:
    """One row per vendor: scorecard, quotation activity and order activity."""
    quoting = quotes.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("_quotes"), F.sum("selected").alias("_selected"))
    zero = F.lit(0).cast(T.DecimalType(38, 2))
    return (
        scorecards.join(quoting, "vendor_id", "left").join(activity, "vendor_id", "left")
        .select("vendor_id", "vendor_name", "composite_score", "status",
                F.coalesce(F.col("_quotes"), F.lit(0)).cast("long").alias("total_quotes"),
                F.coalesce(F.col("_selected"), F.lit(0)).cast("long").alias("times_selected"),
                F.coalesce(F.col("po_count"), F.lit(0)).cast("long").alias("po_count"),
                F.coalesce(F.col("_spend").cast(T.DecimalType(38, 2)), zero).alias("total_spend_inr"),
                pct(F.col("_on_time"), F.col("po_count")).alias("on_time_pct"))
    )



def vendor_spend_concentration(purchase_orders: DataFrame) -> DataFrame:
    """ABC classes of vendors by their cumulative share of each category's spend.

    Class A holds the vendors that better ranks leave below 80% of the spend, B
    those below 95%, C the rest. Ties rank by vendor id. Vendors are ranked inside
    narrow bands of spend, and a running sum over the few bands of a category
    joins them up, so no task sorts a whole category.
    """
    spend = purchase_orders.groupBy("cat_id", "vendor_id").agg(
        F.sum("total_value_inr").cast("decimal(30,2)").alias("s")).where("s > 0") \
        .withColumn("band", F.floor(F.log2(F.col("s").cast("double")) * 16))
    better = Window.partitionBy("cat_id").orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = spend.groupBy("cat_id", "band").agg(F.count(F.lit(1)).alias("n"), F.sum("s").alias("sum")).select(
        F.col("cat_id").alias("c"), F.col("band").alias("b"), F.coalesce(F.sum("n").over(better), F.lit(0)).alias("ranks"),
        F.coalesce(F.sum("sum").over(better), F.lit(0)).alias("before"),
        F.sum("sum").over(Window.partitionBy("cat_id")).alias("total"))
    inside = Window.partitionBy("cat_id", "band").orderBy(F.desc("s"), "vendor_id")
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = spend.withColumn("place", F.row_number().over(inside)).withColumn("sum", F.sum("s").over(running)) \
        .join(bands, F.col("cat_id").eqNullSafe(F.col("c")) & (F.col("band") == F.col("b")))
    paise = [(F.col(c) * 100).cast("decimal(38,0)") for c in ("before", "sum", "s", "total")]
    up_to, total = paise[0] + paise[1], paise[3]
    ahead = (up_to - paise[2]) * 100
    return ranked.select(
        "cat_id", "vendor_id", F.col("s").cast("decimal(38,2)").alias("spend_inr"),
        (F.col("ranks") + F.col("place")).cast("long").alias("spend_rank"),
        round_ratio(up_to * 100, total, 2, precision=5).alias("cumulative_share_pct"),
        F.when(ahead < total * 80, "A").when(ahead < total * 95, "B").otherwise("C").alias("abc_class"))


# Reference SQL (DuckDB dialect) over the model tables.
_ON_TIME_PCT_SQL = "CAST(round(s.on_time_rate * 100, 1) AS DECIMAL(4,1))"

VENDOR_SCORECARD_SQL = f"""
SELECT s.vendor_id, s.vendor_name, c.name AS category, s.city, s.total_pos,
  {_ON_TIME_PCT_SQL} AS on_time_pct, s.delivery_score, s.price_score, s.quality_score,
  s.responsiveness, s.composite_score, s.status
FROM vendor_scorecards s JOIN material_categories c ON s.cat_id = c.cat_id"""

VENDORS_UNDER_REVIEW_SQL = """
SELECT s.vendor_id, s.vendor_name, c.name AS category, s.composite_score, s.on_time_rate,
  s.quality_score, s.status
FROM vendor_scorecards s JOIN material_categories c ON s.cat_id = c.cat_id
WHERE s.status = 'Under Review'"""

TOP_VENDOR_PER_CATEGORY_SQL = """
SELECT s.cat_id, c.name AS category, s.vendor_id, s.vendor_name, s.city, s.composite_score, s.status
FROM vendor_scorecards s JOIN material_categories c ON s.cat_id = c.cat_id
WHERE s.composite_score = (SELECT max(composite_score) FROM vendor_scorecards x
                           WHERE x.cat_id = s.cat_id)"""

_VENDOR_ORDERS_SQL = """
SELECT vendor_id, count(*) AS po_count, sum(total_value_inr) AS spend, sum(on_time) AS on_time
FROM purchase_orders GROUP BY vendor_id"""

VENDOR_PERFORMANCE_VS_SPEND_SQL = f"""
SELECT s.vendor_id, s.vendor_name AS vendor, c.name AS category, s.composite_score, s.status,
  o.po_count, CAST(o.spend AS DECIMAL(38,2)) AS total_spend_inr,
  {sql_pct("o.on_time", "o.po_count")} AS actual_on_time_pct
FROM vendor_scorecards s JOIN material_categories c ON s.cat_id = c.cat_id
JOIN ({_VENDOR_ORDERS_SQL}) o ON s.vendor_id = o.vendor_id"""

VENDOR_STATUS_DISTRIBUTION_SQL = """
SELECT status, count(*) AS count FROM vendor_scorecards GROUP BY status"""

VENDOR_PROFILE_SQL = f"""
SELECT s.vendor_id, s.vendor_name, s.composite_score, s.status,
  CAST(coalesce(q.n, 0) AS BIGINT) AS total_quotes, CAST(coalesce(q.sel, 0) AS BIGINT) AS times_selected,
  CAST(coalesce(o.po_count, 0) AS BIGINT) AS po_count,
  CAST(coalesce(o.spend, 0) AS DECIMAL(38,2)) AS total_spend_inr,
  {sql_pct("o.on_time", "o.po_count")} AS on_time_pct
FROM vendor_scorecards s
LEFT JOIN (SELECT vendor_id, count(*) AS n, sum(selected) AS sel FROM vendor_quotations
           GROUP BY vendor_id) q ON s.vendor_id = q.vendor_id
LEFT JOIN ({_VENDOR_ORDERS_SQL}) o ON s.vendor_id = o.vendor_id"""

VENDOR_SPEND_CONCENTRATION_SQL = f"""
SELECT cat_id, vendor_id, CAST(spend AS DECIMAL(38,2)) AS spend_inr, spend_rank,
  {sql_round_ratio("100 * up_to", "total", 2, numer_scale=2, denom_scale=2, precision=5)} AS cumulative_share_pct,
  CASE WHEN 100 * (up_to - spend) < 80 * total THEN 'A' WHEN 100 * (up_to - spend) < 95 * total THEN 'B'
       ELSE 'C' END AS abc_class
FROM (SELECT *, row_number() OVER w AS spend_rank, sum(spend) OVER w AS up_to,
        sum(spend) OVER (PARTITION BY cat_id) AS total
      FROM (SELECT cat_id, vendor_id, sum(total_value_inr) AS spend FROM purchase_orders GROUP BY cat_id, vendor_id)
      WHERE spend > 0
      WINDOW w AS (PARTITION BY cat_id ORDER BY spend DESC, vendor_id ROWS UNBOUNDED PRECEDING))"""
