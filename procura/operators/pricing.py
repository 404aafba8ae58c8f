"""Price benchmarking of vendor quotations.

Three distinct savings figures exist, positive meaning cheaper:
* a quote's saving against its category's benchmark midpoint (evaluate_quotations);
* a category's cheapest selected quote against the category's mean quote;
* a quote's distance from its category's mean quote (the price extract).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura.functions.rounding import mean_of, pct, round_ratio, sql_pct, sql_round_ratio
from procura.operators.quantiles import exact_quartiles

MONEY = T.DecimalType(18, 2)


def _priced(quotes: DataFrame) -> DataFrame:
    return quotes.filter(F.col("quoted_price_inr").isNotNull())


def category_price_stats(quotes: DataFrame) -> DataFrame:
    """Per cat_id: exact sum, count, max and min of the non-null quote prices."""
    return _priced(quotes).groupBy("cat_id").agg(
        F.sum("quoted_price_inr").alias("price_sum"),
        F.count(F.lit(1)).alias("price_count"),
        F.max("quoted_price_inr").alias("price_max"),
        F.min("quoted_price_inr").alias("price_min"),
        F.min(F.when(F.col("selected") == 1, F.col("quoted_price_inr"))).alias("selected_min"),
    )


def price_spread_from_stats(stats: DataFrame, categories: DataFrame) -> DataFrame:
    """Category spread columns from per-category price sums, counts and extremes."""
    s, c, sel = F.col("price_sum"), F.col("price_count"), F.col("selected_min")
    return stats.join(F.broadcast(categories), "cat_id").select(
        "cat_id", F.col("name").alias("material_category"), "unit",
        F.col("price_max").cast(MONEY).alias("highest_quote_inr"),
        F.col("price_min").cast(MONEY).alias("lowest_quote_inr"),
        mean_of(s, c, 2, total_scale=2, precision=18).alias("avg_quote_inr"),
        sel.cast(MONEY).alias("selected_price_inr"),
        round_ratio(F.lit(100) * (s - c * sel), s, 1, numer_scale=2, denom_scale=2,
                    precision=10).alias("saving_vs_avg_pct"),
    )


def price_spread_by_category(quotes: DataFrame, categories: DataFrame) -> DataFrame:
    """Highest, lowest, mean and cheapest selected quote per category, with its saving."""
    return price_spread_from_stats(category_price_stats(quotes), categories)


def vendor_quote_summary(quotes: DataFrame, vendors: DataFrame, categories: DataFrame) -> DataFrame:
    """Quotes, selections, mean price and mean quality per vendor and category."""
    g = quotes.groupBy("vendor_id", "cat_id").agg(
        F.count(F.lit(1)).alias("total_quotes"),
        F.coalesce(F.sum("selected"), F.lit(0)).cast("long").alias("times_selected"),
        F.sum("quoted_price_inr").alias("_price_sum"), F.count("quoted_price_inr").alias("_price_n"),
        F.sum("quality_score").alias("_q_sum"), F.count("quality_score").alias("_q_n"))
    return (
        g.join(vendors.select("vendor_id", F.col("name").alias("vendor_name")), "vendor_id")
        .join(F.broadcast(categories.select("cat_id", F.col("name").alias("category"))), "cat_id")
        .select(
            "vendor_id", "vendor_name", "cat_id", "category", "total_quotes", "times_selected",
            mean_of(F.col("_price_sum"), F.col("_price_n"), 2, total_scale=2, precision=18)
            .alias("avg_quoted_price"),
            mean_of(F.col("_q_sum"), F.col("_q_n"), 1, total_scale=2, precision=4)
            .alias("avg_quality_score"),
        )
    )


def benchmark_savings_from_sums(order_sums: DataFrame, price_stats: DataFrame,
                                categories: DataFrame) -> DataFrame:
    """Benchmark savings from per-category order sums (_qty, _spend) and quote price stats."""
    s, c = F.col("price_sum"), F.col("price_count")
    qs = F.col("_qty").cast(T.DecimalType(38, 0)) * s
    return (
        order_sums.select("cat_id", "_qty", "_spend")
        .join(price_stats.select("cat_id", "price_sum", "price_count"), "cat_id")
        .join(F.broadcast(categories), "cat_id")
        .select(
            "cat_id", F.col("name").alias("material_category"),
            mean_of(s, c, 2, total_scale=2, precision=18).alias("avg_market_price"),
            F.col("_spend").cast(T.DecimalType(38, 2)).alias("actual_spend_inr"),
            round_ratio(qs, c, 2, numer_scale=2).alias("would_have_spent_inr"),
            round_ratio(F.lit(100) * (qs - c * F.col("_spend")), qs, 1,
                        numer_scale=2, denom_scale=2, precision=10).alias("cost_saving_pct"),
        )
    )


def benchmark_savings(purchase_orders: DataFrame, quotes: DataFrame,
                      categories: DataFrame) -> DataFrame:
    """Actual order spend per category against the same quantities at the mean quote.

    Orders and quotes are each aggregated to one row per category before they
    meet, so every order counts once whatever the number of quotes. With Q the
    ordered quantity, A the spend, S and c the sum and count of quote prices:
    would-have-spent = Q*S/c and the saving is 100*(Q*S - c*A)/(Q*S), both exact.
    """
    orders = purchase_orders.groupBy("cat_id").agg(
        F.sum("quantity").alias("_qty"), F.sum("total_value_inr").alias("_spend"))
    return benchmark_savings_from_sums(orders, category_price_stats(quotes), categories)


def average_category_saving(price_spread: DataFrame) -> DataFrame:
    """Mean of the categories' rounded savings, a category without a selection counting as 0."""
    return price_spread.agg(
        round_ratio(F.sum(F.coalesce(F.col("saving_vs_avg_pct"), F.lit(0))), F.count(F.lit(1)), 1,
                    numer_scale=1, precision=10).alias("avg_saving_pct"))


def _distribution_base(price_quotes: DataFrame, categories: DataFrame) -> DataFrame:
    stats = _priced(price_quotes).groupBy("cat_id").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.min("quoted_price_inr").cast(MONEY).alias("min_price"),
        F.max("quoted_price_inr").cast(MONEY).alias("max_price"),
        (F.sum("quoted_price_inr") / F.count(F.lit(1))).cast("double").alias("mean_price"))
    return stats.join(F.broadcast(categories.select("cat_id", F.col("name").alias("material_category"))),
                      "cat_id")


_DISTRIBUTION_COLUMNS = ["cat_id", "material_category", "quotes", "min_price", "q1", "median", "q3",
                         "max_price", "mean_price"]


def price_distribution(price_quotes: DataFrame, categories: DataFrame) -> DataFrame:
    """Box-plot statistics per category with exact, linearly interpolated quartiles."""
    q = exact_quartiles(_priced(price_quotes), "cat_id", "quoted_price_inr")
    names = F.broadcast(categories.select("cat_id", F.col("name").alias("material_category")))
    return q.join(names, "cat_id").select(
        "cat_id", "material_category", F.col("n").alias("quotes"),
        F.col("lo").cast(MONEY).alias("min_price"), "q1", "median", "q3",
        F.col("hi").cast(MONEY).alias("max_price"),
        (F.col("total") / F.col("n")).cast("double").alias("mean_price"))


def price_distribution_approx(price_quotes: DataFrame, categories: DataFrame,
                              accuracy: int = 10000) -> DataFrame:
    """Box-plot statistics per category with approximate quartiles.

    Quartiles come from Spark's mergeable quantile sketch, whose buffer is
    bounded by `accuracy` whatever a category's volume; each returned value is
    an actual price whose rank is within quotes/accuracy of the exact position.
    """
    q = _priced(price_quotes).groupBy("cat_id").agg(
        F.percentile_approx("quoted_price_inr", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return _distribution_base(price_quotes, categories).join(q, "cat_id").select(
        "cat_id", "material_category", "quotes", "min_price",
        F.col("_q")[0].cast("double").alias("q1"), F.col("_q")[1].cast("double").alias("median"),
        F.col("_q")[2].cast("double").alias("q3"), "max_price", "mean_price")


def saving_by_vendor(price_quotes: DataFrame, vendors: DataFrame) -> DataFrame:
    """Exact mean benchmark saving of each vendor's quotes."""
    g = price_quotes.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.sum("saving_vs_avg_pct").alias("_s"), F.count("saving_vs_avg_pct").alias("_n"))
    return g.join(vendors.select("vendor_id", F.col("name").alias("vendor_name")), "vendor_id").select(
        "vendor_id", "vendor_name", "quotes",
        F.when(F.col("_n") > 0, (F.col("_s") / F.col("_n")).cast("double")).alias("avg_saving_vs_avg_pct"))


def payment_terms_mix(quotations: DataFrame, categories: DataFrame) -> DataFrame:
    """Quotes, mean price and share of the category per material category and payment term.

    Terms are the canonical ones of the evaluated quotations; a missing or
    unrecognised term is its own null row. The share divides by the category's
    quote count over the small aggregated result, never over the quotes.
    """
    g = quotations.groupBy("cat_id", "payment_terms").agg(
        F.count(F.lit(1)).alias("quotes"), F.sum("quoted_price_inr").alias("_sum"),
        F.count("quoted_price_inr").alias("_priced"))
    names = F.broadcast(categories.select("cat_id", F.col("name").alias("material_category")))
    per_category = Window.partitionBy("cat_id")
    return g.join(names, "cat_id", "left").select(
        "cat_id", "material_category", "payment_terms", F.col("quotes").cast("long"),
        mean_of(F.col("_sum"), F.col("_priced"), 2, total_scale=2, precision=18).alias("avg_quoted_price_inr"),
        pct(F.col("quotes"), F.sum("quotes").over(per_category)).alias("share_pct"))


# Reference SQL (DuckDB dialect) over the model tables.
PRICE_SPREAD_BY_CATEGORY_SQL = f"""
SELECT q.cat_id, c.name AS material_category, c.unit,
  max(q.quoted_price_inr) AS highest_quote_inr, min(q.quoted_price_inr) AS lowest_quote_inr,
  {sql_round_ratio("sum(q.quoted_price_inr)", "count(*)", 2, numer_scale=2, precision=18)} AS avg_quote_inr,
  min(q.quoted_price_inr) FILTER (WHERE q.selected = 1) AS selected_price_inr,
  {sql_round_ratio("100 * (sum(q.quoted_price_inr) - count(*) * min(q.quoted_price_inr) FILTER (WHERE q.selected = 1))",
                   "sum(q.quoted_price_inr)", 1, numer_scale=2, denom_scale=2, precision=10)}
    AS saving_vs_avg_pct
FROM vendor_quotations q JOIN material_categories c ON q.cat_id = c.cat_id
WHERE q.quoted_price_inr IS NOT NULL
GROUP BY q.cat_id, c.name, c.unit"""

VENDOR_QUOTE_SUMMARY_SQL = f"""
SELECT q.vendor_id, v.name AS vendor_name, q.cat_id, c.name AS category, count(*) AS total_quotes,
  CAST(coalesce(sum(q.selected), 0) AS BIGINT) AS times_selected,
  {sql_round_ratio("sum(q.quoted_price_inr)", "count(q.quoted_price_inr)", 2, numer_scale=2, precision=18)}
    AS avg_quoted_price,
  {sql_round_ratio("sum(q.quality_score)", "count(q.quality_score)", 1, numer_scale=2, precision=4)}
    AS avg_quality_score
FROM vendor_quotations q JOIN vendor_master v ON q.vendor_id = v.vendor_id
JOIN material_categories c ON q.cat_id = c.cat_id
GROUP BY q.vendor_id, v.name, q.cat_id, c.name"""

BENCHMARK_SAVINGS_SQL = f"""
SELECT o.cat_id, c.name AS material_category,
  {sql_round_ratio("p.s", "p.n", 2, numer_scale=2, precision=18)} AS avg_market_price,
  CAST(o.spend AS DECIMAL(38,2)) AS actual_spend_inr,
  {sql_round_ratio("o.qty * p.s", "p.n", 2, numer_scale=2)} AS would_have_spent_inr,
  {sql_round_ratio("100 * (o.qty * p.s - p.n * o.spend)", "o.qty * p.s", 1, numer_scale=2,
                   denom_scale=2, precision=10)} AS cost_saving_pct
FROM (SELECT cat_id, sum(quantity) AS qty, sum(total_value_inr) AS spend FROM purchase_orders
      GROUP BY cat_id) o
JOIN (SELECT cat_id, sum(quoted_price_inr) AS s, count(*) AS n FROM vendor_quotations
      WHERE quoted_price_inr IS NOT NULL GROUP BY cat_id) p ON o.cat_id = p.cat_id
JOIN material_categories c ON o.cat_id = c.cat_id"""

AVERAGE_CATEGORY_SAVING_SQL = f"""
SELECT {sql_round_ratio("sum(coalesce(saving_vs_avg_pct, 0))", "count(*)", 1, numer_scale=1,
                        precision=10)} AS avg_saving_pct
FROM ({PRICE_SPREAD_BY_CATEGORY_SQL})"""

# Quotes of the price-benchmarking extract: known vendor and category.
_PRICE_QUOTES_SQL = """
SELECT q.* FROM vendor_quotations q JOIN vendor_master v ON q.vendor_id = v.vendor_id
JOIN material_categories c ON q.cat_id = c.cat_id"""

PRICE_DISTRIBUTION_SQL = f"""
SELECT q.cat_id, c.name AS material_category, count(*) AS quotes,
  min(q.quoted_price_inr) AS min_price,
  quantile_cont(CAST(q.quoted_price_inr AS DOUBLE), 0.25) AS q1,
  quantile_cont(CAST(q.quoted_price_inr AS DOUBLE), 0.5) AS median,
  quantile_cont(CAST(q.quoted_price_inr AS DOUBLE), 0.75) AS q3,
  max(q.quoted_price_inr) AS max_price,
  CAST(sum(q.quoted_price_inr) AS DOUBLE) / count(*) AS mean_price
FROM ({_PRICE_QUOTES_SQL}) q JOIN material_categories c ON q.cat_id = c.cat_id
WHERE q.quoted_price_inr IS NOT NULL
GROUP BY q.cat_id, c.name"""

SAVING_BY_VENDOR_SQL = f"""
SELECT q.vendor_id, v.name AS vendor_name, count(*) AS quotes,
  CAST(sum(q.saving_vs_avg_pct) AS DOUBLE) / nullif(count(q.saving_vs_avg_pct), 0)
    AS avg_saving_vs_avg_pct
FROM ({_PRICE_QUOTES_SQL}) q JOIN vendor_master v ON q.vendor_id = v.vendor_id
GROUP BY q.vendor_id, v.name"""

PAYMENT_TERMS_MIX_SQL = f"""
SELECT q.cat_id, c.name AS material_category, q.payment_terms, CAST(count(*) AS BIGINT) AS quotes,
  {sql_round_ratio("sum(q.quoted_price_inr)", "count(q.quoted_price_inr)", 2, numer_scale=2, precision=18)}
    AS avg_quoted_price_inr,
  {sql_pct("count(*)", "sum(count(*)) OVER (PARTITION BY q.cat_id)")} AS share_pct
FROM vendor_quotations q LEFT JOIN material_categories c ON q.cat_id = c.cat_id
GROUP BY q.cat_id, c.name, q.payment_terms"""
