"""Procurement planning reports: on-time delivery, lead times and monthly activity.

All aggregate purchase orders by id first (partial aggregation on the map side)
and only then attach names from the small dimension tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura.functions.rounding import lakhs, mean_of, pct, sql_lakhs, sql_pct, sql_round_ratio

MONTH = "yyyy-MM"


def _on_time_counts(df: DataFrame, *keys: str) -> DataFrame:
    agg = [F.count(F.lit(1)).alias("total_pos"),
           F.coalesce(F.sum("on_time"), F.lit(0)).cast("long").alias("on_time_pos")]
    grouped = df.groupBy(*keys).agg(*agg) if keys else df.agg(*agg)
    return grouped.withColumn("on_time_rate_pct", pct(F.col("on_time_pos"), F.col("total_pos")))


def on_time_overall(purchase_orders: DataFrame) -> DataFrame:
    """One row: orders, on-time orders and the on-time rate (null without orders)."""
    return _on_time_counts(purchase_orders).select("total_pos", "on_time_pos", "on_time_rate_pct")


def category_order_sums(purchase_orders: DataFrame) -> DataFrame:
    """One aggregate over orders with every per-category order measure.

    On-time counts, lead-time sums and spend come from a single pass, so the
    reports combining them read the orders once.
    """
    return purchase_orders.filter(F.col("cat_id").isNotNull()).groupBy("cat_id").agg(
        F.count(F.lit(1)).alias("total_pos"),
        F.coalesce(F.sum("on_time"), F.lit(0)).cast("long").alias("on_time_pos"),
        F.sum(F.datediff("promised_date", "order_date")).alias("_promised"),
        F.count("actual_date").alias("_received"),
        F.sum(F.datediff("actual_date", "order_date")).alias("_actual"),
        F.sum(F.datediff("actual_date", "promised_date")).alias("_delay"),
        F.sum("quantity").alias("_qty"),
        F.sum("total_value_inr").alias("_spend"),
    ).withColumn("on_time_rate_pct", pct(F.col("on_time_pos"), F.col("total_pos")))


def on_time_by_category_from_counts(counts: DataFrame, categories: DataFrame) -> DataFrame:
    """Category rows from per-cat_id total_pos, on_time_pos and on_time_rate_pct."""
    return counts.join(F.broadcast(categories), "cat_id").select(
        "cat_id", F.col("name").alias("material_category"),
        F.col("total_pos").cast("long").alias("total_pos"),
        F.col("on_time_pos").cast("long").alias("on_time_pos"),
        "on_time_rate_pct",
        (F.col("on_time_target") * F.lit(100)).cast(T.DecimalType(4, 1)).alias("paper_target_pct"),
    )


def on_time_by_category(purchase_orders: DataFrame, categories: DataFrame) -> DataFrame:
    """On-time rate per material category beside the category's target."""
    counts = _on_time_counts(purchase_orders.filter(F.col("cat_id").isNotNull()), "cat_id")
    return on_time_by_category_from_counts(counts, categories)


def on_time_by_project(purchase_orders: DataFrame, projects: DataFrame) -> DataFrame:
    """On-time rate per project site, grouped by id so same-named sites stay apart."""
    counts = _on_time_counts(purchase_orders.filter(F.col("project_id").isNotNull()), "project_id")
    return counts.join(projects, "project_id").select(
        "project_id", F.col("name").alias("project_name"), "state", "total_pos", "on_time_pos",
        "on_time_rate_pct")


def lead_time_from_sums(sums: DataFrame, categories: DataFrame) -> DataFrame:
    """Category lead-time rows from category_order_sums."""
    return sums.join(F.broadcast(categories), "cat_id").select(
        "cat_id", F.col("name").alias("material_category"),
        mean_of(F.col("_promised"), F.col("total_pos"), 1, precision=10).alias("avg_promised_lead_days"),
        mean_of(F.col("_actual"), F.col("_received"), 1, precision=10).alias("avg_actual_lead_days"),
        mean_of(F.col("_delay"), F.col("_received"), 1, precision=10).alias("avg_delay_days"),
    )


def lead_time_by_category(purchase_orders: DataFrame, categories: DataFrame) -> DataFrame:
    """Mean promised and actual lead times and mean delay (negative when early) per category."""
    return lead_time_from_sums(category_order_sums(purchase_orders), categories)


def monthly_po_activity_from_sums(sums: DataFrame) -> DataFrame:
    """Month rows from per-month pos_raised and total_value_inr."""
    return sums.select(
        "month", F.col("pos_raised").cast("long").alias("pos_raised"),
        F.col("total_value_inr").cast(T.DecimalType(38, 2)).alias("total_value_inr"),
        lakhs(F.col("total_value_inr")).alias("value_lakhs"))


def monthly_po_activity(purchase_orders: DataFrame) -> DataFrame:
    """Orders raised and their value per calendar month of the order date."""
    return monthly_po_activity_from_sums(
        purchase_orders.groupBy(F.date_format("order_date", MONTH).alias("month"))
        .agg(F.count(F.lit(1)).alias("pos_raised"), F.sum("total_value_inr").alias("total_value_inr")))


def monthly_kpi_trend(purchase_orders: DataFrame) -> DataFrame:
    """Monthly on-time, three-way match and amendment rates with spend."""
    g = purchase_orders.groupBy(F.date_format("order_date", MONTH).alias("month")).agg(
        F.count(F.lit(1)).alias("total_pos"),
        F.sum("on_time").alias("_on_time"),
        F.count_if(F.col("three_way_match") == "Pass").alias("_pass"),
        F.sum("amended").alias("_amended"),
        F.sum("total_value_inr").alias("_spend"))
    return g.select(
        "month", "total_pos",
        pct(F.col("_on_time"), F.col("total_pos")).alias("on_time_pct"),
        pct(F.col("_pass"), F.col("total_pos")).alias("three_way_match_pct"),
        pct(F.col("_amended"), F.col("total_pos")).alias("amended_pct"),
        lakhs(F.col("_spend")).alias("spend_lakhs"),
    )


def open_order_backlog_by_month_end(purchase_orders: DataFrame,
                                    first_month_end: dt.date = dt.date(2023, 4, 30),
                                    last_month_end: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """Orders placed, still open, their value and those overdue at each month end.

    An order is open at month end e when order_date <= e and it was not received
    by e; overdue when also promised_date < e. Each order becomes a few
    start/stop events keyed by the first month end it affects, the events are
    summed per month end (a tiny result whatever the order volume), and a
    running total over the calendar gives the backlog. No order is repeated per
    month end.
    """
    me_order = F.last_day("order_date")
    me_received = F.last_day("actual_date")  # null while not received
    me_overdue = F.greatest(me_order, F.last_day(F.date_add("promised_date", 1)))
    value = F.col("total_value_inr")
    zero = F.lit(0).cast(T.DecimalType(38, 2))

    def ev(month_end, placed, open_, val, overdue):
        return F.struct(month_end.alias("month_end"), F.lit(placed).alias("placed"),
                        F.lit(open_).alias("open_pos"), val.alias("open_value_inr"),
                        F.lit(overdue).alias("overdue_pos"))

    events = F.array(
        ev(me_order, 1, 1, value, 0),
        ev(me_received, 0, -1, -value, 0),
        F.when(me_received.isNull() | (me_overdue < me_received), ev(me_overdue, 0, 0, zero, 1)),
        F.when(me_overdue < me_received, ev(me_received, 0, 0, zero, -1)),
    )
    first, last = F.lit(first_month_end), F.lit(last_month_end)
    deltas = (
        purchase_orders.select(F.explode(F.array_compact(events)).alias("e")).select("e.*")
        .filter(F.col("month_end").isNotNull() & (F.col("month_end") <= last))
        .withColumn("month_end", F.greatest(F.col("month_end"), first))
        .groupBy("month_end")
        .agg(F.sum("placed").alias("placed"), F.sum("open_pos").alias("open_pos"),
             F.sum("open_value_inr").alias("open_value_inr"), F.sum("overdue_pos").alias("overdue_pos"))
    )
    spark = purchase_orders.sparkSession
    calendar = spark.range(1).select(
        F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("m")
    ).select(F.last_day("m").alias("month_end"))
    running = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    # Both sides hold one row per month end of the calendar, a fixed handful.
    return (
        calendar.join(F.broadcast(deltas), "month_end", "left")
        .select(
            "month_end",
            F.coalesce(F.sum("placed").over(running), F.lit(0)).cast("long").alias("placed"),
            F.coalesce(F.sum("open_pos").over(running), F.lit(0)).cast("long").alias("open_pos"),
            F.coalesce(F.sum("open_value_inr").over(running), zero).cast(T.DecimalType(38, 2))
            .alias("open_value_inr"),
            F.coalesce(F.sum("overdue_pos").over(running), F.lit(0)).cast("long").alias("overdue_pos"),
        )
    )


def spend_by_state(purchase_orders: DataFrame, projects: DataFrame) -> DataFrame:
    """Orders, spend, on-time rate and open orders per project state.

    Orders are summed per project_id first (partial aggregation absorbs a hot
    project), and only the per-project sums take the project's state and are
    summed again per state. Orders of a site without a state, of an unknown
    project or without a project id all fall in the null-state row, so the
    state totals add up to all orders.
    """
    per_project = purchase_orders.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("on_time").alias("_on_time"),
        F.count_if(F.col("status") == "Open").alias("_open"),
        F.sum("total_value_inr").alias("_value"))
    g = per_project.join(projects.select("project_id", "state"), "project_id", "left").groupBy("state").agg(
        F.count("project_id").alias("projects"), F.sum("_n").alias("total_pos"),
        F.sum("_on_time").alias("on_time_pos"), F.sum("_open").alias("open_pos"),
        F.sum("_value").alias("total_value_inr"))
    return g.select(
        "state", F.col("projects").cast("long"), F.col("total_pos").cast("long"),
        F.col("on_time_pos").cast("long"), pct(F.col("on_time_pos"), F.col("total_pos")).alias("on_time_rate_pct"),
        F.col("open_pos").cast("long"), F.col("total_value_inr").cast(T.DecimalType(38, 2)),
        lakhs(F.col("total_value_inr")).alias("total_value_lakhs"))


# Reference SQL (DuckDB dialect) over the model tables.
def _ot_sql(n: str = "count(*)", ot: str = "sum(on_time)") -> str:
    return (f"CAST({n} AS BIGINT) AS total_pos, CAST(coalesce({ot}, 0) AS BIGINT) AS on_time_pos, "
            f"{sql_pct(f'coalesce({ot}, 0)', n)} AS on_time_rate_pct")


ON_TIME_OVERALL_SQL = f"SELECT {_ot_sql()} FROM purchase_orders"

ON_TIME_BY_CATEGORY_SQL = f"""
SELECT o.cat_id, c.name AS material_category, {_ot_sql()},
  CAST(c.on_time_target * 100 AS DECIMAL(4,1)) AS paper_target_pct
FROM purchase_orders o JOIN material_categories c ON o.cat_id = c.cat_id
GROUP BY o.cat_id, c.name, c.on_time_target"""

ON_TIME_BY_PROJECT_SQL = f"""
SELECT o.project_id, p.name AS project_name, p.state, {_ot_sql()}
FROM purchase_orders o JOIN projects p ON o.project_id = p.project_id
GROUP BY o.project_id, p.name, p.state"""

LEAD_TIME_BY_CATEGORY_SQL = f"""
SELECT o.cat_id, c.name AS material_category,
  {sql_round_ratio("sum(date_diff('day', o.order_date, o.promised_date))", "count(*)", 1, precision=10)}
    AS avg_promised_lead_days,
  {sql_round_ratio("sum(date_diff('day', o.order_date, o.actual_date))", "count(o.actual_date)", 1,
                   precision=10)} AS avg_actual_lead_days,
  {sql_round_ratio("sum(date_diff('day', o.promised_date, o.actual_date))", "count(o.actual_date)", 1,
                   precision=10)} AS avg_delay_days
FROM purchase_orders o JOIN material_categories c ON o.cat_id = c.cat_id
GROUP BY o.cat_id, c.name"""

MONTHLY_PO_ACTIVITY_SQL = f"""
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS pos_raised,
  CAST(sum(total_value_inr) AS DECIMAL(38,2)) AS total_value_inr,
  {sql_lakhs("sum(total_value_inr)")} AS value_lakhs
FROM purchase_orders GROUP BY 1"""

MONTHLY_KPI_TREND_SQL = f"""
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS total_pos,
  {sql_pct("sum(on_time)", "count(*)")} AS on_time_pct,
  {sql_pct("count(*) FILTER (WHERE three_way_match = 'Pass')", "count(*)")} AS three_way_match_pct,
  {sql_pct("sum(amended)", "count(*)")} AS amended_pct,
  {sql_lakhs("sum(total_value_inr)")} AS spend_lakhs
FROM purchase_orders GROUP BY 1"""

OPEN_ORDER_BACKLOG_BY_MONTH_END_SQL = """
SELECT e.month_end,
  count(o.po_id) FILTER (WHERE o.order_date <= e.month_end) AS placed,
  count(o.po_id) FILTER (WHERE o.order_date <= e.month_end
                         AND (o.actual_date IS NULL OR o.actual_date > e.month_end)) AS open_pos,
  CAST(coalesce(sum(o.total_value_inr) FILTER (WHERE o.order_date <= e.month_end
                         AND (o.actual_date IS NULL OR o.actual_date > e.month_end)), 0)
       AS DECIMAL(38,2)) AS open_value_inr,
  count(o.po_id) FILTER (WHERE o.order_date <= e.month_end
                         AND (o.actual_date IS NULL OR o.actual_date > e.month_end)
                         AND o.promised_date < e.month_end) AS overdue_pos
FROM (SELECT CAST(last_day(d) AS DATE) AS month_end
      FROM range(DATE '2023-04-01', DATE '2025-07-01', INTERVAL 1 MONTH) t(d)) e
LEFT JOIN purchase_orders o ON o.order_date <= e.month_end
GROUP BY e.month_end"""

SPEND_BY_STATE_SQL = f"""
SELECT p.state, CAST(count(o.project_id) AS BIGINT) AS projects, CAST(sum(o.n) AS BIGINT) AS total_pos,
  CAST(sum(o.on_time) AS BIGINT) AS on_time_pos, {sql_pct("sum(o.on_time)", "sum(o.n)")} AS on_time_rate_pct,
  CAST(sum(o.open) AS BIGINT) AS open_pos, CAST(sum(o.value) AS DECIMAL(38,2)) AS total_value_inr,
  {sql_lakhs("sum(o.value)")} AS total_value_lakhs
FROM (SELECT project_id, count(*) AS n, sum(on_time) AS on_time,
             count(*) FILTER (WHERE status = 'Open') AS open, sum(total_value_inr) AS value
      FROM purchase_orders GROUP BY project_id) o
LEFT JOIN projects p ON o.project_id = p.project_id
GROUP BY p.state"""
