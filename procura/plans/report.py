"""Console reports over the derived procurement model.

``procurement_report`` prints six sections -- orders, quotations, inventory,
vendor scorecards, KPI cards -- with text bar charts drawn from the small
aggregated results. ``analysis_sql_report`` runs the twenty-one labelled SQL
statements (1A to 6A) over the model's views and shows each result.

Every result is stored in full as Parquet in a new run folder, whose path is part of
the returned summary. What is printed is an excerpt: only those rows reach the Spark
driver. Derived tables that several results read are computed once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.config import DEFAULT_RULES, Rules
from procura.functions.rounding import sql_lakhs, sql_pct, sql_round_ratio
from procura.operators import dashboards, inventory, kpis, orders, planning, pricing, vendors
from procura.plans.model import ProcurementModel
from procura.plans.storage import materialize
from procura.sources.paths import job_folder
from procura.sources.runs import commit_run, new_run_id, run_folder
from procura.sources.sql import register_model_views

SHOW_ROWS = 20  # printed; the stored result has all rows


def _pct(part: str, whole: str) -> str:
    return sql_pct(part, whole, dialect="spark")


def _mean(total: str, n: str, places: int, scale: int = 0) -> str:
    return sql_round_ratio(total, n, places, numer_scale=scale, precision=18, dialect="spark")


# The labelled report statements over the model views: (label, title, Spark SQL).
ANALYSIS_STATEMENTS: list[tuple[str, str, str]] = [
    ("1A", "Overall on-time delivery rate", f"""
SELECT count(*) AS total_pos, coalesce(sum(on_time), 0) AS on_time_pos,
  {_pct("coalesce(sum(on_time), 0)", "count(*)")} AS on_time_rate_pct FROM purchase_orders"""),
    ("1B", "On-time delivery rate by material category", f"""
SELECT c.name AS material_category, count(*) AS total_pos, sum(o.on_time) AS on_time_pos,
  {_pct("sum(o.on_time)", "count(*)")} AS on_time_rate_pct,
  CAST(c.on_time_target * 100 AS DECIMAL(4,1)) AS paper_target_pct
FROM purchase_orders o JOIN material_categories c ON o.cat_id = c.cat_id
GROUP BY o.cat_id, c.name, c.on_time_target ORDER BY on_time_rate_pct DESC, o.cat_id"""),
    ("1C", "On-time delivery rate by project", f"""
SELECT p.name AS project_name, p.state, count(*) AS total_pos, sum(o.on_time) AS on_time_pos,
  {_pct("sum(o.on_time)", "count(*)")} AS on_time_rate_pct
FROM purchase_orders o JOIN projects p ON o.project_id = p.project_id
GROUP BY o.project_id, p.name, p.state ORDER BY on_time_rate_pct DESC, o.project_id"""),
    ("1D", "Promised and actual lead time by category", f"""
SELECT c.name AS material_category,
  {_mean("sum(datediff(o.promised_date, o.order_date))", "count(*)", 1)} AS avg_promised_lead_days,
  {_mean("sum(datediff(o.actual_date, o.order_date))", "count(o.actual_date)", 1)} AS avg_actual_lead_days,
  {_mean("sum(datediff(o.actual_date, o.promised_date))", "count(o.actual_date)", 1)} AS avg_delay_days
FROM purchase_orders o JOIN material_categories c ON o.cat_id = c.cat_id
GROUP BY o.cat_id, c.name ORDER BY avg_delay_days DESC NULLS LAST, o.cat_id"""),
    ("1E", "Monthly procurement activity", f"""
SELECT date_format(order_date, 'yyyy-MM') AS month, count(*) AS pos_raised,
  sum(total_value_inr) AS total_value_inr, {sql_lakhs("sum(total_value_inr)", dialect="spark")} AS value_lakhs
FROM purchase_orders GROUP BY 1 ORDER BY 1"""),
    ("2A", "Price spread per category", f"""
SELECT c.name AS material_category, c.unit, max(q.quoted_price_inr) AS highest_quote_inr,
  min(q.quoted_price_inr) AS lowest_quote_inr,
  {_mean("sum(q.quoted_price_inr)", "count(*)", 2, scale=2)} AS avg_quote_inr,
  min(CASE WHEN q.selected = 1 THEN q.quoted_price_inr END) AS selected_price_inr,
  round(100 * (1 - count(*) * min(CASE WHEN q.selected = 1 THEN q.quoted_price_inr END)
    / sum(q.quoted_price_inr)), 1) AS saving_vs_avg_pct
FROM vendor_quotations q JOIN material_categories c ON q.cat_id = c.cat_id
WHERE q.quoted_price_inr IS NOT NULL GROUP BY q.cat_id, c.name, c.unit ORDER BY q.cat_id"""),
    ("2B", "Quotations and selections per vendor", f"""
SELECT v.name AS vendor_name, c.name AS category, count(*) AS total_quotes,
  sum(q.selected) AS times_selected,
  {_mean("sum(q.quoted_price_inr)", "count(q.quoted_price_inr)", 2, scale=2)} AS avg_quoted_price,
  {_mean("sum(q.quality_score)", "count(q.quality_score)", 1, scale=2)} AS avg_quality_score
FROM vendor_quotations q JOIN vendors v ON q.vendor_id = v.vendor_id
JOIN material_categories c ON q.cat_id = c.cat_id
GROUP BY q.vendor_id, v.name, q.cat_id, c.name
ORDER BY times_selected DESC, avg_quoted_price ASC, q.vendor_id"""),
    ("2C", "Spend against the mean quoted price", """
SELECT c.name AS material_category, round(p.s / p.n, 2) AS avg_market_price, o.spend AS actual_spend_inr,
  CAST(o.qty * p.s / p.n AS DECIMAL(38,2)) AS would_have_spent_inr,
  round(100 * (1 - o.spend * p.n / (o.qty * p.s)), 1) AS cost_saving_pct
FROM (SELECT cat_id, sum(quantity) AS qty, sum(total_value_inr) AS spend FROM purchase_orders
      GROUP BY cat_id) o
JOIN (SELECT cat_id, sum(quoted_price_inr) AS s, count(*) AS n FROM vendor_quotations
      WHERE quoted_price_inr IS NOT NULL GROUP BY cat_id) p ON o.cat_id = p.cat_id
JOIN material_categories c ON o.cat_id = c.cat_id ORDER BY o.cat_id"""),
    ("3A", "Purchase-order summary", f"""
SELECT count(*) AS total_pos, count_if(on_time = 1) AS on_time_deliveries,
  {_pct("count_if(on_time = 1)", "count(*)")} AS on_time_pct,
  count_if(three_way_match = 'Pass') AS three_way_pass,
  {_pct("count_if(three_way_match = 'Pass')", "count(*)")} AS three_way_match_pct,
  count_if(amended = 1) AS amended_pos, {_pct("count_if(amended = 1)", "count(*)")} AS amended_pct,
  {_mean("sum(datediff(actual_date, order_date))", "count(actual_date)", 1)} AS avg_lead_time_days,
  sum(total_value_inr) AS total_spend_inr FROM purchase_orders"""),
    ("3B", "Open and closed orders", """
SELECT status, count(*) AS count, sum(total_value_inr) AS value_inr FROM purchase_orders
GROUP BY status ORDER BY status"""),
    ("3C", "Ten highest-value orders", """
SELECT o.po_id, p.name AS project, v.name AS vendor, c.name AS category, o.quantity, o.unit,
  o.unit_price_inr, o.total_value_inr, o.on_time, o.three_way_match, o.status
FROM purchase_orders o JOIN projects p ON o.project_id = p.project_id
JOIN vendors v ON o.vendor_id = v.vendor_id JOIN material_categories c ON o.cat_id = c.cat_id
ORDER BY o.total_value_inr DESC, o.po_id LIMIT 10"""),
    ("3D", "Amended orders by category", f"""
SELECT c.name AS category, count(*) AS amended_count,
  {_mean("sum(o.total_value_inr)", "count(*)", 2, scale=2)} AS avg_value_inr
FROM purchase_orders o JOIN material_categories c ON o.cat_id = c.cat_id
WHERE o.amended = 1 GROUP BY o.cat_id, c.name ORDER BY amended_count DESC, o.cat_id"""),
    ("4A", "Inventory accuracy", f"""
SELECT count(*) AS total_records, count_if(accuracy_flag = 1) AS accurate_records,
  {_pct("count_if(accuracy_flag = 1)", "count(*)")} AS inventory_accuracy_pct,
  count_if(accuracy_flag = 0) AS mismatch_count FROM inventory"""),
    ("4B", "Inventory accuracy by category", f"""
SELECT c.name AS material_category, count(*) AS records, count_if(i.accuracy_flag = 1) AS accurate,
  {_pct("count_if(i.accuracy_flag = 1)", "count(*)")} AS accuracy_pct,
  count_if(i.replenish_alert = 1) AS replenish_alerts
FROM inventory i JOIN material_categories c ON i.cat_id = c.cat_id
GROUP BY i.cat_id, c.name ORDER BY accuracy_pct, i.cat_id"""),
    ("4C", "Inventory flow by project and category", f"""
SELECT p.name AS project, c.name AS category, sum(i.received_qty) AS total_received,
  sum(i.issued_qty) AS total_issued, sum(i.balance_qty) AS balance_qty,
  {_mean("sum(i.days_of_cover)", "count(*)", 1)} AS avg_days_of_cover,
  count_if(i.replenish_alert = 1) AS replenish_alerts
FROM inventory i JOIN projects p ON i.project_id = p.project_id
JOIN material_categories c ON i.cat_id = c.cat_id
GROUP BY i.project_id, p.name, i.cat_id, c.name ORDER BY p.name, avg_days_of_cover, i.project_id, i.cat_id"""),
    ("4D", "Receipts needing replenishment", """
SELECT p.name AS project, c.name AS material_category, i.balance_qty, i.unit, i.days_of_cover,
  i.grn_date AS last_receipt_date
FROM inventory i JOIN projects p ON i.project_id = p.project_id
JOIN material_categories c ON i.cat_id = c.cat_id
WHERE i.replenish_alert = 1 ORDER BY i.days_of_cover, i.inv_id"""),
    ("5A", "Vendor scorecard", """
SELECT s.vendor_name, c.name AS category, s.city, s.total_pos,
  CAST(round(s.on_time_rate * 100, 1) AS DECIMAL(4,1)) AS on_time_pct, s.delivery_score,
  s.price_score, s.quality_score, s.responsiveness, s.composite_score, s.status
FROM vendor_scorecards s JOIN material_categories c ON s.cat_id = c.cat_id
ORDER BY s.composite_score DESC NULLS LAST, s.vendor_id"""),
    ("5B", "Vendors under review", """
SELECT s.vendor_name, c.name AS category, s.composite_score, s.on_time_rate, s.quality_score, s.status
FROM vendor_scorecards s JOIN material_categories c ON s.cat_id = c.cat_id
WHERE s.status = 'Under Review' ORDER BY s.composite_score NULLS FIRST, s.vendor_id"""),
    ("5C", "Best vendor per category", """
SELECT c.name AS category, s.vendor_name, s.city, s.composite_score, s.status
FROM vendor_scorecards s JOIN material_categories c ON s.cat_id = c.cat_id
JOIN (SELECT cat_id, max(composite_score) AS best FROM vendor_scorecards GROUP BY cat_id) b
  ON s.cat_id = b.cat_id AND s.composite_score = b.best
ORDER BY c.name, s.vendor_id"""),
    ("5D", "Vendor performance against spend", f"""
SELECT s.vendor_name AS vendor, c.name AS category, s.composite_score, s.status, o.n AS po_count,
  o.spend AS total_spend_inr, {_pct("o.on_time", "o.n")} AS actual_on_time_pct
FROM vendor_scorecards s JOIN material_categories c ON s.cat_id = c.cat_id
JOIN (SELECT vendor_id, count(*) AS n, sum(total_value_inr) AS spend, sum(on_time) AS on_time
      FROM purchase_orders GROUP BY vendor_id) o ON s.vendor_id = o.vendor_id
ORDER BY total_spend_inr DESC, s.vendor_id"""),
    ("6A", "Executive KPIs", "SELECT kpi, target, achieved, status FROM executive_kpis"),
]


def analysis_statements(model: ProcurementModel) -> list[tuple[str, str, DataFrame]]:
    """The labelled statements as DataFrames over the model's views."""
    spark = model.spark
    register_model_views(model)
    metrics = kpis.kpi_metrics(orders.po_summary(model.purchase_orders),
                               inventory.inventory_accuracy(model.inventory), model.vendors,
                               model.scorecards)
    kpis.executive_kpis(metrics).createOrReplaceTempView("executive_kpis")
    return [(label, title, spark.sql(sql)) for label, title, sql in ANALYSIS_STATEMENTS]


def _shared_model(spark: SparkSession, folder: str, rules: Rules) -> ProcurementModel:
    """The model with the tables that most results read computed once."""
    model = ProcurementModel.load(spark, folder, rules)
    for name in ("purchase_orders", "quotations", "inventory", "scorecards"):
        model.__dict__[name] = materialize(getattr(model, name))
    return model


def _store(df: DataFrame, path: str, title: str, show: bool) -> int:
    """Write a result in full, print its first rows and return how many it has."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)  # written, counted and shown: compute once
    try:
        df.write.mode("errorifexists").parquet(path)
        rows = df.count()
        if show:
            print(f"\n{title} ({rows} rows" + (f"; the first {SHOW_ROWS})" if rows > SHOW_ROWS else ")"))
            df.show(SHOW_ROWS, truncate=False)
        return rows
    finally:
        df.unpersist()


def analysis_sql_report(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES,
                        show: bool = True, target: str | None = None) -> DataFrame:
    """Run, store and show the labelled statements; returns (label, title, rows, path) per statement."""
    target, run, summary = target or job_folder(spark, "analysis_sql_report", folder), new_run_id(), []
    for label, title, df in analysis_statements(_shared_model(spark, folder, rules)):
        path = f"{run_folder(target, run)}/{label}"
        summary.append((label, title, _store(df, path, f"{label}. {title}", show), path))
    commit_run(spark, target, run)
    return spark.createDataFrame(summary, "label string, title string, rows bigint, path string")


def _bars(title: str, df: DataFrame, label: str, value: str, width: int = 40) -> None:
    """A text bar chart of a small aggregated result (one row per category)."""
    rows = df.select(label, value).collect()
    print(f"\n{title}")
    top = max([float(r[1]) for r in rows if r[1] is not None] or [1.0]) or 1.0
    for r in rows:
        v = float(r[1]) if r[1] is not None else 0.0
        print(f"  {str(r[0])[:32]:32s} {'#' * int(round(width * v / top)):{width}s} {r[1]}")


def report_sections(model: ProcurementModel) -> list[tuple[str, str, DataFrame]]:
    m = model
    po, cats = m.purchase_orders, m.categories
    metrics = kpis.kpi_metrics(orders.po_summary(po), inventory.inventory_accuracy(m.inventory),
                               m.vendors, m.scorecards, pricing.average_category_saving(m.price_spread))
    return [
        ("1", "Procurement planning: on-time delivery by category", planning.on_time_by_category(po, cats)),
        ("2", "Price benchmarking: spread and saving by category", dashboards.saving_bands(m.price_spread)),
        ("3", "Purchase orders: summary", orders.po_summary(po)),
        ("4", "Inventory: accuracy by category", dashboards.accuracy_bands(
            inventory.inventory_accuracy_by_category(m.inventory, cats))),
        ("5", "Vendor scorecards", vendors.vendor_scorecard(m.scorecards, cats)
         .orderBy(F.desc_nulls_last("composite_score"), "vendor_id")),
        ("5", "Vendor scorecards: status distribution", vendors.vendor_status_distribution(m.scorecards)),
        ("6", "KPI cards", kpis.kpi_cards(metrics)),
    ]


# Charts: the title's section, its label and its value column.
CHARTS = {
    "1": ("On-time rate %", "material_category", "on_time_rate_pct"),
    "2": ("Saving vs mean quote %", "material_category", "saving_pct"),
    "4": ("Inventory accuracy %", "material_category", "accuracy_pct"),
    "5": ("Vendors by status", "status", "count"),
}


def procurement_report(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES,
                       show: bool = True, target: str | None = None) -> DataFrame:
    """Store and print the six sections with text charts; returns (section, title, rows, path) per table."""
    target, run, summary = target or job_folder(spark, "procurement_report", folder), new_run_id(), []
    for place, (section, title, df) in enumerate(report_sections(_shared_model(spark, folder, rules))):
        path = f"{run_folder(target, run)}/{place + 1}"
        rows = _store(df, path, f"== {section}. {title} ==", show)
        chart = CHARTS.get(section)
        if show and chart and chart[2] in df.columns:
            _bars(chart[0], spark.read.parquet(path), *chart[1:])  # one row per category or status
        summary.append((section, title, rows, path))
    commit_run(spark, target, run)
    return spark.createDataFrame(summary, "section string, title string, rows bigint, path string")
