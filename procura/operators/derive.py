"""Derivation of the procurement model from the raw feeds.

* purchase orders: the newest valid version of each order in the change feed,
  with promised date, on-time flag, value, unit and open/closed status;
* vendor quotations: tax compliance, saving against the benchmark midpoint and
  whether the quote qualifies for selection;
* inventory: the stock position of each closed order from its current count;
* vendor delivery statistics and weighted scorecards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura.config import DEFAULT_RULES, InventoryRules, QuotationRules, ScoringRules
from procura.functions.rounding import (
    round_half_up,
    round_ratio,
    sql_half_even_div,
    sql_round_ratio,
)
from procura.functions.text import normalise_match, normalise_payment_terms
from procura.operators.versions import latest_per_key

ORDER_FEED_COLUMNS = [
    "po_id", "feed_seq", "project_id", "vendor_id", "cat_id", "order_date",
    "promised_lead_days", "actual_date", "quantity", "unit_price_inr",
    "three_way_match", "amended",
]



def order_rule_failures() -> list[tuple[str, Column]]:
    """Each rule as (reason, condition that is true when the version fails it)."""
    return [
        ("bad_quantity", F.col("quantity").isNull() | (F.col("quantity") <= 0)),
        ("missing_price", F.col("unit_price_inr").isNull()),
        ("missing_lead_time", F.col("promised_lead_days").isNull()),
        ("received_before_order",
         F.coalesce(F.col("actual_date") < F.col("order_date"), F.lit(False))),
    ]


def is_valid_order() -> Column:
    fails = [cond for _, cond in order_rule_failures()]
    out = fails[0]
    for cond in fails[1:]:
        out = out | cond
    return ~out


def current_order_versions(po_feed: DataFrame) -> DataFrame:
    """The newest row (greatest feed_seq) of every po_id, valid or not."""
    return latest_per_key(po_feed, ["po_id"], [F.col("feed_seq").desc()])


def order_columns(versions: DataFrame, categories: DataFrame,
                  as_of: dt.date = DEFAULT_RULES.as_of) -> DataFrame:
    """Derived order columns of current order versions; invalid versions are dropped.

    Extra input columns (such as a change sign) are carried through after the
    order columns.
    """
    extra = [c for c in versions.columns if c not in ORDER_FEED_COLUMNS + ["loaded_at", "unit", "remarks"]]
    units = F.broadcast(categories.select("cat_id", F.col("unit").alias("_cat_unit")))
    promised = F.date_add(F.col("order_date"), F.col("promised_lead_days"))
    actual = F.col("actual_date")
    return (
        versions.filter(is_valid_order())
        .join(units, "cat_id", "left")
        .select(
            "po_id", "project_id", "vendor_id", "cat_id", "order_date",
            promised.alias("promised_date"),
            actual.alias("actual_date"),
            F.when(actual.isNotNull() & (actual <= promised), 1).otherwise(0).alias("on_time"),
            "quantity",
            F.col("_cat_unit").alias("unit"),
            "unit_price_inr",
            (F.col("quantity").cast(T.DecimalType(20, 0)) * F.col("unit_price_inr"))
            .cast(T.DecimalType(38, 2)).alias("total_value_inr"),
            normalise_match(F.col("three_way_match")).alias("three_way_match"),
            "amended",
            F.when(actual.isNotNull() & (actual <= F.lit(as_of)), "Closed")
            .otherwise("Open").alias("status"),
            *extra,
        )
    )


def derive_purchase_orders(po_feed: DataFrame, categories: DataFrame,
                           as_of: dt.date = DEFAULT_RULES.as_of) -> DataFrame:
    """Current state of each purchase order; orders whose newest version is invalid are left out."""
    current = current_order_versions(po_feed.select(*ORDER_FEED_COLUMNS))
    return order_columns(current, categories, as_of)


def quarantine_po_feed(po_feed: DataFrame) -> DataFrame:
    """One row per validation rule that the current version of an order fails."""
    current = current_order_versions(
        po_feed.select(*ORDER_FEED_COLUMNS, "loaded_at"))
    failures = F.array(*[
        F.when(cond, F.lit(reason)) for reason, cond in order_rule_failures()])
    return (
        current.select("po_id", "feed_seq", "loaded_at",
                       F.explode(F.array_compact(failures)).alias("reason"))
        .select("po_id", "reason", "feed_seq", "loaded_at")
    )


def evaluate_quotations(quotations: DataFrame, vendors: DataFrame, benchmarks: DataFrame,
                        rules: QuotationRules = DEFAULT_RULES.quotations, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per quote_id: payment terms, tax compliance, benchmark saving, selection, and the columns in `keep`."""
    # Rows sharing a quote_id are identical copies: keying the shuffle by quote_id
    # alone keeps one, hashing one column instead of whole rows.
    quotes = quotations.dropDuplicates(["quote_id"])
    certified = vendors.select("vendor_id", F.col("certified").alias("_certified"))
    bench = F.broadcast(benchmarks)  # one row per category, a fixed list
    price = F.col("quoted_price_inr")
    band = F.col("high_inr") + F.col("low_inr")
    compliant = F.when(F.col("_certified") == 1, 1).otherwise(F.coalesce(F.col("gst_declared"), F.lit(0)))
    limit = F.col("selected_inr") * (F.lit(1) + F.lit(rules.selection_tolerance))
    return (
        quotes.join(certified, "vendor_id", "left")
        .join(bench, "cat_id", "left")
        .withColumn("gst_compliant", compliant.cast("int"))
        .select(
            "quote_id", "vendor_id", "cat_id", "quoted_price_inr", "delivery_days",
            normalise_payment_terms(F.col("payment_terms"), rules.payment_terms).alias("payment_terms"),
            "quality_score", "gst_compliant",
            round_ratio(F.lit(100) * (band - F.lit(2) * price), band, 2,
                        numer_scale=2, denom_scale=2, precision=9).alias("saving_vs_avg_pct"),
            F.when((F.col("gst_compliant") == 1) & (price <= limit), 1).otherwise(0)
            .alias("selected"),
            *keep,
        )
    )


def current_stock_counts(stock_counts: DataFrame) -> DataFrame:
    """Per po_id, the latest count with an issued quantity (later count_id on a tie)."""
    counted = stock_counts.filter(F.col("issued_qty").isNotNull()).select(
        "po_id", "count_id", "counted_at", "system_qty", "issued_qty")
    return latest_per_key(counted, ["po_id"],
                          [F.col("counted_at").desc(), F.col("count_id").desc()])


def daily_usage(rules: InventoryRules = DEFAULT_RULES.inventory) -> Column:
    """Units used per day: the issued quantity spread over the usage period, at least 1."""
    dec = T.DecimalType(20, 0)
    issued = F.col("issued_qty").cast(dec)
    return F.greatest(F.lit(1).cast(dec), F.bround(issued / F.lit(rules.usage_days), 0).cast(dec))


def inventory_columns(receipts: DataFrame,
                      rules: InventoryRules = DEFAULT_RULES.inventory) -> DataFrame:
    """Stock position of closed orders already joined to their current count.

    Input columns: po_id, cat_id, project_id, actual_date, quantity, unit,
    system_qty, issued_qty (and any extra columns, carried through).
    """
    base = {"po_id", "cat_id", "project_id", "actual_date", "quantity", "unit",
            "system_qty", "issued_qty", "count_id", "counted_at"}
    extra = [c for c in receipts.columns if c not in base]
    dec = T.DecimalType(20, 0)
    usage = daily_usage(rules)
    raw_balance = F.col("system_qty") - F.col("issued_qty")
    raw_cover = F.bround(raw_balance.cast(dec) / usage, 0).cast("long")
    return receipts.select(
        F.concat(F.lit("INV-"), F.col("po_id")).alias("inv_id"),
        "po_id", "cat_id", "project_id",
        F.col("actual_date").alias("grn_date"),
        F.col("quantity").alias("received_qty"),
        "system_qty", "issued_qty",
        F.greatest(F.lit(0), raw_balance).cast("long").alias("balance_qty"),
        "unit",
        F.greatest(F.lit(0), raw_cover).cast("int").alias("days_of_cover"),
        F.when(F.col("quantity") == F.col("system_qty"), 1).otherwise(0).alias("accuracy_flag"),
        F.when(raw_cover < rules.alert_days, 1).otherwise(0).alias("replenish_alert"),
        *extra,
    )


def derive_inventory(purchase_orders: DataFrame, stock_counts: DataFrame,
                     rules: InventoryRules = DEFAULT_RULES.inventory) -> DataFrame:
    """One goods receipt per closed order that has a current count.

    Orders and counts are both keyed by po_id, so the join reuses the hash
    partitioning that picking the current version and count already produced.
    """
    closed = purchase_orders.filter(F.col("status") == "Closed").select(
        "po_id", "cat_id", "project_id", "actual_date", "quantity", "unit")
    counts = current_stock_counts(stock_counts).select("po_id", "system_qty", "issued_qty")
    return inventory_columns(closed.join(counts, "po_id"), rules)


def current_ratings(vendor_ratings: DataFrame) -> DataFrame:
    """Each vendor's newest review (latest rated_on); repeated reviews are copies."""
    return latest_per_key(vendor_ratings, ["vendor_id"], [F.col("rated_on").desc()])


def order_counts_by_vendor(purchase_orders: DataFrame) -> DataFrame:
    """Orders and on-time orders per vendor_id (partial aggregation absorbs hot vendors)."""
    return purchase_orders.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("on_time").alias("_on_time"))


def delivery_stats(vendors: DataFrame, vendor_counts: DataFrame, ratings: DataFrame) -> DataFrame:
    """Vendor delivery statistics from per-vendor order counts and current ratings."""
    has_orders = F.coalesce(F.col("_orders"), F.lit(0)) > 0
    rate = round_ratio(F.col("_on_time"), F.col("_orders"), 3, precision=4)
    return (
        vendors.select("vendor_id")
        .join(vendor_counts, "vendor_id", "left")
        .join(ratings.select("vendor_id", "prior_on_time_rate", "prior_delivery_score"),
              "vendor_id", "left")
        .select(
            "vendor_id",
            F.coalesce(F.col("_orders"), F.lit(0)).cast("long").alias("total_pos"),
            F.when(has_orders, rate).otherwise(F.col("prior_on_time_rate"))
            .cast(T.DecimalType(4, 3)).alias("on_time_rate"),
            F.when(has_orders, round_half_up(F.lit(10) * rate, 1, 4))
            .otherwise(F.col("prior_delivery_score"))
            .cast(T.DecimalType(4, 2)).alias("delivery_score"),
        )
    )


def vendor_delivery_stats(vendors: DataFrame, purchase_orders: DataFrame,
                          vendor_ratings: DataFrame) -> DataFrame:
    """Per vendor: orders, on-time rate and delivery score, else the rated history."""
    return delivery_stats(vendors, order_counts_by_vendor(purchase_orders),
                          current_ratings(vendor_ratings))


def scorecard_columns(vendors: DataFrame, stats: DataFrame, ratings: DataFrame,
                      rules: ScoringRules = DEFAULT_RULES.scoring) -> DataFrame:
    verified = F.coalesce(F.col("certified"), F.lit(0)).cast("int")
    gst = F.when(verified == 1, F.lit(rules.gst_verified_points)).otherwise(
        F.lit(rules.gst_unverified_points))
    composite = (
        F.lit(rules.price) * F.col("price_score")
        + F.lit(rules.delivery) * F.col("delivery_score")
        + F.lit(rules.quality) * F.col("quality_score")
        + F.lit(rules.responsiveness) * F.col("responsiveness")
        + F.lit(rules.gst) * gst
    )
    score = round_half_up(composite, 2, 4)
    return (
        vendors.join(stats, "vendor_id", "left")
        .join(ratings.select("vendor_id", "price_score", "quality_score", "responsiveness"),
              "vendor_id", "left")
        .withColumn("composite_score", score)
        .select(
            "vendor_id", F.col("name").alias("vendor_name"), "cat_id", "city",
            verified.alias("gstin_verified"), "total_pos", "on_time_rate", "delivery_score",
            "price_score", "quality_score", "responsiveness", "composite_score",
            F.when(F.col("composite_score") >= F.lit(rules.preferred_from), "Preferred")
            .when(F.col("composite_score") >= F.lit(rules.approved_from), "Approved")
            .otherwise("Under Review").alias("status"),
        )
    )


def score_vendors(vendors: DataFrame, purchase_orders: DataFrame, vendor_ratings: DataFrame,
                  rules: ScoringRules = DEFAULT_RULES.scoring) -> DataFrame:
    """Weighted vendor scorecard, one row per registered vendor."""
    ratings = current_ratings(vendor_ratings)
    stats = delivery_stats(vendors, order_counts_by_vendor(purchase_orders), ratings)
    return scorecard_columns(vendors, stats, ratings, rules)


# Reference SQL of the derived model (DuckDB dialect), one common table
# expression per model table, over the raw tables as views of the same names.
_BLANKS_SQL = "' ' || chr(9) || chr(13) || chr(10)"

CURRENT_ORDER_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY po_id ORDER BY feed_seq DESC) AS rn FROM po_feed
) WHERE rn = 1"""

PURCHASE_ORDERS_SQL = f"""
SELECT p.po_id, p.project_id, p.vendor_id, p.cat_id, p.order_date,
  CAST(p.order_date + p.promised_lead_days AS DATE) AS promised_date,
  p.actual_date,
  CASE WHEN p.actual_date IS NOT NULL AND p.actual_date <= p.order_date + p.promised_lead_days
       THEN 1 ELSE 0 END AS on_time,
  p.quantity, c.unit, p.unit_price_inr,
  CAST(p.quantity * p.unit_price_inr AS DECIMAL(38,2)) AS total_value_inr,
  CASE lower(trim(p.three_way_match, {_BLANKS_SQL})) WHEN 'pass' THEN 'Pass' WHEN 'fail' THEN 'Fail'
  END AS three_way_match,
  p.amended,
  CASE WHEN p.actual_date IS NOT NULL AND p.actual_date <= DATE '2025-04-30' THEN 'Closed'
       ELSE 'Open' END AS status
FROM current_order_versions p LEFT JOIN material_categories c ON p.cat_id = c.cat_id
WHERE p.quantity > 0 AND p.unit_price_inr IS NOT NULL AND p.promised_lead_days IS NOT NULL
  AND NOT coalesce(p.actual_date < p.order_date, false)"""

PO_QUARANTINE_SQL = """
SELECT po_id, reason, feed_seq, loaded_at FROM (
  SELECT po_id, 'bad_quantity' AS reason, feed_seq, loaded_at FROM current_order_versions
    WHERE quantity IS NULL OR quantity <= 0
  UNION ALL SELECT po_id, 'missing_price', feed_seq, loaded_at FROM current_order_versions
    WHERE unit_price_inr IS NULL
  UNION ALL SELECT po_id, 'missing_lead_time', feed_seq, loaded_at FROM current_order_versions
    WHERE promised_lead_days IS NULL
  UNION ALL SELECT po_id, 'received_before_order', feed_seq, loaded_at FROM current_order_versions
    WHERE actual_date < order_date)"""

_Q_COMPLIANT = "CASE WHEN v.certified = 1 THEN 1 ELSE coalesce(q.gst_declared, 0) END"

VENDOR_QUOTATIONS_SQL = f"""
SELECT q.quote_id, q.vendor_id, q.cat_id, q.quoted_price_inr, q.delivery_days,
  CASE lower(regexp_replace(q.payment_terms, '\\s+', '', 'g'))
    WHEN '30days' THEN '30 days' WHEN '45days' THEN '45 days' WHEN '60days' THEN '60 days'
    WHEN 'advance30%' THEN 'Advance 30%' END AS payment_terms,
  q.quality_score,
  {_Q_COMPLIANT} AS gst_compliant,
  {sql_round_ratio("100 * (b.high_inr + b.low_inr - 2 * q.quoted_price_inr)", "b.high_inr + b.low_inr",
                   2, numer_scale=2, denom_scale=2, precision=9)} AS saving_vs_avg_pct,
  CASE WHEN {_Q_COMPLIANT} = 1 AND q.quoted_price_inr <= b.selected_inr * 1.02 THEN 1 ELSE 0 END
    AS selected
FROM (SELECT DISTINCT quote_id, vendor_id, cat_id, quoted_price_inr, delivery_days, payment_terms,
             quality_score, gst_declared FROM quotations) q
LEFT JOIN vendor_master v ON q.vendor_id = v.vendor_id
LEFT JOIN price_benchmarks b ON q.cat_id = b.cat_id"""

CURRENT_STOCK_COUNTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY po_id ORDER BY counted_at DESC, count_id DESC) AS rn
  FROM stock_counts WHERE issued_qty IS NOT NULL
) WHERE rn = 1"""

INVENTORY_SQL = f"""
SELECT 'INV-' || po_id AS inv_id, po_id, cat_id, project_id, actual_date AS grn_date,
  quantity AS received_qty, system_qty, issued_qty,
  CAST(greatest(0, system_qty - issued_qty) AS BIGINT) AS balance_qty, unit,
  CAST(greatest(0, raw_cover) AS INTEGER) AS days_of_cover,
  CASE WHEN quantity = system_qty THEN 1 ELSE 0 END AS accuracy_flag,
  CASE WHEN raw_cover < 7 THEN 1 ELSE 0 END AS replenish_alert
FROM (
  SELECT *, {sql_half_even_div("system_qty - issued_qty", "usage")} AS raw_cover FROM (
    SELECT o.po_id, o.cat_id, o.project_id, o.actual_date, o.quantity, o.unit, c.system_qty,
      c.issued_qty, greatest(1, {sql_half_even_div("c.issued_qty", "30")}) AS usage
    FROM purchase_orders o JOIN current_stock_counts c ON o.po_id = c.po_id
    WHERE o.status = 'Closed'))"""

CURRENT_RATINGS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY vendor_id ORDER BY rated_on DESC) AS rn
  FROM vendor_ratings
) WHERE rn = 1"""

_RATE_SQL = sql_round_ratio("o.on_time", "o.n", 3, precision=4)

VENDOR_DELIVERY_STATS_SQL = f"""
SELECT v.vendor_id, CAST(coalesce(o.n, 0) AS BIGINT) AS total_pos,
  CAST(CASE WHEN coalesce(o.n, 0) > 0 THEN {_RATE_SQL} ELSE r.prior_on_time_rate END
       AS DECIMAL(4,3)) AS on_time_rate,
  CAST(CASE WHEN coalesce(o.n, 0) > 0 THEN round({_RATE_SQL} * 10, 1) ELSE r.prior_delivery_score END
       AS DECIMAL(4,2)) AS delivery_score
FROM vendor_master v
LEFT JOIN (SELECT vendor_id, count(*) AS n, sum(on_time) AS on_time FROM purchase_orders
           GROUP BY vendor_id) o ON v.vendor_id = o.vendor_id
LEFT JOIN current_ratings r ON v.vendor_id = r.vendor_id"""

VENDOR_SCORECARDS_SQL = """
SELECT vendor_id, vendor_name, cat_id, city, gstin_verified, total_pos, on_time_rate,
  delivery_score, price_score, quality_score, responsiveness, composite_score,
  CASE WHEN composite_score >= 8.00 THEN 'Preferred' WHEN composite_score >= 6.50 THEN 'Approved'
       ELSE 'Under Review' END AS status
FROM (
  SELECT v.vendor_id, v.name AS vendor_name, v.cat_id, v.city,
    CAST(coalesce(v.certified, 0) AS INTEGER) AS gstin_verified, d.total_pos, d.on_time_rate,
    d.delivery_score, r.price_score, r.quality_score, r.responsiveness,
    CAST(round(0.30 * r.price_score + 0.35 * d.delivery_score + 0.20 * r.quality_score
               + 0.10 * r.responsiveness
               + 0.05 * CASE WHEN coalesce(v.certified, 0) = 1 THEN 10 ELSE 5 END, 2)
         AS DECIMAL(4,2)) AS composite_score
  FROM vendor_master v
  JOIN vendor_delivery_stats d ON v.vendor_id = d.vendor_id
  LEFT JOIN current_ratings r ON v.vendor_id = r.vendor_id)"""

# Model tables in dependency order, as (name, defining query).
MODEL_SQL = (
    ("current_order_versions", CURRENT_ORDER_VERSIONS_SQL),
    ("purchase_orders", PURCHASE_ORDERS_SQL),
    ("po_quarantine", PO_QUARANTINE_SQL),
    ("vendor_quotations", VENDOR_QUOTATIONS_SQL),
    ("current_stock_counts", CURRENT_STOCK_COUNTS_SQL),
    ("inventory", INVENTORY_SQL),
    ("current_ratings", CURRENT_RATINGS_SQL),
    ("vendor_delivery_stats", VENDOR_DELIVERY_STATS_SQL),
    ("vendor_scorecards", VENDOR_SCORECARDS_SQL),
)


def with_model_sql(select: str) -> str:
    """A statement over the raw tables: the model tables as common table expressions, then `select`."""
    ctes = ",\n".join(f"{name} AS ({body}\n)" for name, body in MODEL_SQL)
    return f"WITH {ctes}\n{select}"
