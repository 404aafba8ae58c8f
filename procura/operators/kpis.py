"""Executive KPI tables.

The metrics are computed once per input table -- one aggregate over orders, one
over receipts, one over scorecards -- and turned into (metric, value) rows. A
small table of rules then labels them three ways: the executive table of
display strings, the numeric KPI cards for the BI summary, and the comparison
with the figures originally reported.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura.config import PO_KPI_TARGETS
from procura.functions.rounding import pct, sql_pct
from procura.operators.inventory import INVENTORY_ACCURACY_SQL
from procura.operators.orders import PO_SUMMARY_SQL
from procura.operators.pricing import AVERAGE_CATEGORY_SAVING_SQL

VALUE = T.DecimalType(38, 2)

# Executive KPI rules: (kpi, target text, metric, test, threshold, pass label, fail label).
EXECUTIVE_RULES = [
    ("On-Time Material Availability %", "90%", "on_time", ">=", "90", "Exceeded", "Missed"),
    ("Three-Way Match Success %", "90%", "match", ">=", "90", "Met", "Missed"),
    ("Amended POs %", "<16%", "amended", "<=", "16", "Met", "Exceeded"),
    ("Inventory Accuracy %", "92%", "accuracy", ">=", "92", "Exceeded", "Missed"),
    ("Stock-Out Incidents", "<5", "stockouts", "<", "5", "Met", "Review"),
    ("Vendor Dashboard Coverage %", "80%", "coverage", ">=", "80", "Exceeded", "Missed"),
]

# KPI cards: (kpi_name, target, metric, unit, originally reported, test, pass, fail).
CARD_RULES = [
    ("On-Time Material Availability %", "90", "on_time", "%", "95", ">=", "Exceeded", "Missed"),
    ("Procurement Cost Optimisation %", "20", "cost", "%", "36", ">=", "Exceeded", "Missed"),
    ("POs Processed", "40", "orders", "count", "50", ">=", "Exceeded", "Missed"),
    ("Inventory Accuracy %", "92", "accuracy", "%", "96.8", ">=", "Exceeded", "Missed"),
    ("Three-Way Match Success %", "90", "match", "%", "94", ">=", "Exceeded", "Missed"),
    ("Stock-Out Incidents", "5", "stockouts", "count", "3", "<", "Met", "Review"),
    ("Total Procurement Spend (Lakhs)", "0", "spend", "INR L", "0", "info", "Informational",
     "Informational"),
    ("Amended POs %", "16", "amended", "%", "16", "<=", "Met", "Review"),
    ("Preferred Vendors %", "70", "preferred", "%", "100", ">=", "Exceeded", "Missed"),
    ("Vendor Dashboard Coverage %", "80", "coverage", "%", "100", ">=", "Exceeded", "Missed"),
]

# KPIs beside the originally reported figures: (kpi, target, reported, metric, shown as count).
REPORTED_RULES = [
    ("On-Time Material Availability", "90%", "95%", "on_time", False),
    ("Procurement Cost Optimisation", "20%", "36%", "cost", False),
    ("POs Processed (study period)", "40", "50", "orders", True),
    ("Inventory Accuracy", "92%", "96.8%", "accuracy", False),
    ("Three-Way Match Success", "90%", "94%", "match", False),
    ("Stock-Out Incidents", "<5", "3", "stockouts", True),
    ("Vendor Dashboard Coverage", "80%", "100%", "coverage", False),
]

EN_DASH = "–"


def _metric_rows(one_row: DataFrame, columns: dict[str, str]) -> DataFrame:
    """(metric, value) rows from named columns of a one-row frame."""
    return one_row.select(F.explode(F.array(*[
        F.struct(F.lit(metric).alias("metric"), F.col(col).cast(VALUE).alias("value"))
        for metric, col in columns.items()])).alias("m")).select("m.metric", "m.value")


def kpi_metrics(po_summary: DataFrame, inventory_accuracy: DataFrame, vendors: DataFrame,
                scorecards: DataFrame, average_saving: DataFrame | None = None) -> DataFrame:
    """All KPI metrics as (metric, value) rows, each input aggregated once."""
    parts = [
        _metric_rows(po_summary, {"on_time": "on_time_pct", "match": "three_way_match_pct",
                                  "amended": "amended_pct", "orders": "total_pos",
                                  "spend": "total_value_lakhs"}),
        _metric_rows(inventory_accuracy, {"accuracy": "inventory_accuracy_pct",
                                          "stockouts": "replenish_alerts"}),
    ]
    scored = scorecards.select("vendor_id", F.lit(1).alias("_scored"), "status")
    vendor_share = vendors.select("vendor_id").join(scored, "vendor_id", "left").agg(
        pct(F.count("_scored"), F.count(F.lit(1))).alias("coverage"),
        pct(F.count_if(F.col("status") == "Preferred"), F.count("_scored")).alias("preferred"))
    parts.append(_metric_rows(vendor_share, {"coverage": "coverage", "preferred": "preferred"}))
    if average_saving is not None:
        parts.append(_metric_rows(average_saving, {"cost": "avg_saving_pct"}))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _passes(test: F.Column, value: F.Column, threshold: F.Column) -> F.Column:
    return (F.when(test == ">=", value >= threshold).when(test == "<=", value <= threshold)
            .when(test == "<", value < threshold).when(test == "info", F.lit(True)))


def _rules(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    return F.broadcast(spark.createDataFrame(rows, ddl))


def executive_kpis(metrics: DataFrame) -> DataFrame:
    """Six KPI rows of display strings: target, achieved value and status."""
    rules = _rules(metrics.sparkSession, EXECUTIVE_RULES,
                   "kpi string, target string, metric string, test string, threshold string, "
                   "pass_label string, fail_label string")
    v = F.col("value")
    achieved = F.when(F.col("metric") == "stockouts", v.cast("long").cast("string")).otherwise(
        F.concat(v.cast(T.DecimalType(38, 1)).cast("string"), F.lit("%")))
    ok = F.coalesce(_passes(F.col("test"), v, F.col("threshold").cast(VALUE)), F.lit(False))
    return rules.join(metrics, "metric", "left").select(
        "kpi", "target", achieved.alias("achieved"),
        F.when(ok, F.col("pass_label")).otherwise(F.col("fail_label")).alias("status"))


def kpi_cards(metrics: DataFrame) -> DataFrame:
    """Ten numeric KPI cards with target, achieved, unit, status and reported figure."""
    rules = _rules(metrics.sparkSession, CARD_RULES,
                   "kpi_name string, target string, metric string, unit string, "
                   "paper_reported string, test string, pass_label string, fail_label string")
    target = F.col("target").cast(T.DecimalType(10, 1))
    ok = F.coalesce(_passes(F.col("test"), F.col("value"), target), F.lit(False))
    return rules.join(metrics, "metric", "left").select(
        "kpi_name", target.alias("target"), F.col("value").alias("achieved"), "unit",
        F.when(ok, F.col("pass_label")).otherwise(F.col("fail_label")).alias("status"),
        F.col("paper_reported").cast(T.DecimalType(10, 1)).alias("paper_reported"))


def kpi_vs_reported(metrics: DataFrame) -> DataFrame:
    """Seven KPIs as strings: target, originally reported figure and live value."""
    rules = _rules(metrics.sparkSession, REPORTED_RULES,
                   "kpi string, target string, paper string, metric string, is_count boolean")
    v = F.col("value")
    live = F.when(v.isNull(), F.lit(EN_DASH)).when(F.col("is_count"), v.cast("long").cast("string")) \
        .otherwise(F.concat(v.cast(T.DecimalType(38, 1)).cast("string"), F.lit("%")))
    return rules.join(metrics, "metric", "left").select("kpi", "target", "paper", live.alias("live"))


def po_kpi_vs_target(po_summary: DataFrame) -> DataFrame:
    """On-time, three-way match and amendment rates against their targets."""
    rows = _metric_rows(po_summary, {m: m for m, _, _ in PO_KPI_TARGETS})
    targets = _rules(po_summary.sparkSession,
                     [(m, str(t), lower) for m, t, lower in PO_KPI_TARGETS],
                     "metric string, target string, lower_is_better boolean")
    value = F.col("value").cast(T.DecimalType(4, 1))
    target = F.col("target").cast(T.DecimalType(4, 1))
    met = F.when(F.col("lower_is_better"), value <= target).otherwise(value >= target)
    return targets.join(rows, "metric", "left").select(
        "metric", value.alias("value"), target.alias("target"),
        F.when(F.coalesce(met, F.lit(False)), 1).otherwise(0).alias("met"))



# Reference SQL (DuckDB dialect) over the model tables.
def _values(rows: list[tuple]) -> str:
    def lit(v):
        if isinstance(v, bool):
            return "TRUE" if v else "FALSE"
        return "'" + str(v).replace("'", "''") + "'"
    return "VALUES " + ", ".join("(" + ", ".join(lit(v) for v in r) + ")" for r in rows)


KPI_METRICS_SQL = f"""
SELECT 'on_time' AS metric, CAST(on_time_pct AS DECIMAL(38,2)) AS value FROM po
UNION ALL SELECT 'match', three_way_match_pct FROM po
UNION ALL SELECT 'amended', amended_pct FROM po
UNION ALL SELECT 'orders', total_pos FROM po
UNION ALL SELECT 'spend', total_value_lakhs FROM po
UNION ALL SELECT 'accuracy', inventory_accuracy_pct FROM inv
UNION ALL SELECT 'stockouts', replenish_alerts FROM inv
UNION ALL SELECT 'coverage', {sql_pct("count(s.vendor_id)", "count(*)")}
  FROM vendor_master v LEFT JOIN vendor_scorecards s ON v.vendor_id = s.vendor_id
UNION ALL SELECT 'preferred', {sql_pct("count(*) FILTER (WHERE status = 'Preferred')", "count(*)")}
  FROM vendor_scorecards
UNION ALL SELECT 'cost', avg_saving_pct FROM saving"""


def _kpi_sql(select: str) -> str:
    return (f"SELECT * FROM (WITH po AS ({PO_SUMMARY_SQL}), inv AS ({INVENTORY_ACCURACY_SQL}), "
            f"saving AS ({AVERAGE_CATEGORY_SAVING_SQL}), metrics AS ({KPI_METRICS_SQL}) {select})")


EXECUTIVE_KPIS_SQL = _kpi_sql(f"""
SELECT r.kpi, r.target,
  CASE WHEN r.metric = 'stockouts' THEN CAST(CAST(m.value AS BIGINT) AS VARCHAR)
       ELSE CAST(CAST(m.value AS DECIMAL(38,1)) AS VARCHAR) || '%' END AS achieved,
  CASE WHEN coalesce(CASE r.test WHEN '>=' THEN m.value >= CAST(r.threshold AS DECIMAL(38,2))
                                 WHEN '<=' THEN m.value <= CAST(r.threshold AS DECIMAL(38,2))
                                 WHEN '<' THEN m.value < CAST(r.threshold AS DECIMAL(38,2)) END, false)
       THEN r.pass_label ELSE r.fail_label END AS status
FROM ({_values(EXECUTIVE_RULES)}) r(kpi, target, metric, test, threshold, pass_label, fail_label)
LEFT JOIN metrics m ON r.metric = m.metric""")

KPI_CARDS_SQL = _kpi_sql(f"""
SELECT r.kpi_name, CAST(r.target AS DECIMAL(10,1)) AS target, m.value AS achieved, r.unit,
  CASE WHEN coalesce(CASE r.test WHEN '>=' THEN m.value >= CAST(r.target AS DECIMAL(10,1))
                                 WHEN '<=' THEN m.value <= CAST(r.target AS DECIMAL(10,1))
                                 WHEN '<' THEN m.value < CAST(r.target AS DECIMAL(10,1))
                                 WHEN 'info' THEN true END, false)
       THEN r.pass_label ELSE r.fail_label END AS status,
  CAST(r.paper_reported AS DECIMAL(10,1)) AS paper_reported
FROM ({_values(CARD_RULES)}) r(kpi_name, target, metric, unit, paper_reported, test, pass_label,
                              fail_label)
LEFT JOIN metrics m ON r.metric = m.metric""")

KPI_VS_REPORTED_SQL = _kpi_sql(f"""
SELECT r.kpi, r.target, r.paper,
  CASE WHEN m.value IS NULL THEN '{EN_DASH}'
       WHEN r.is_count THEN CAST(CAST(m.value AS BIGINT) AS VARCHAR)
       ELSE CAST(CAST(m.value AS DECIMAL(38,1)) AS VARCHAR) || '%' END AS live
FROM ({_values(REPORTED_RULES)}) r(kpi, target, paper, metric, is_count)
LEFT JOIN metrics m ON r.metric = m.metric""")

PO_KPI_VS_TARGET_SQL = f"""
SELECT * FROM (WITH po AS ({PO_SUMMARY_SQL})
SELECT t.metric, m.value, CAST(t.target AS DECIMAL(4,1)) AS target,
  CASE WHEN coalesce(CASE WHEN t.lower_is_better THEN m.value <= CAST(t.target AS DECIMAL(4,1))
                          ELSE m.value >= CAST(t.target AS DECIMAL(4,1)) END, false)
       THEN 1 ELSE 0 END AS met
FROM ({_values([(m, str(t), lower) for m, t, lower in PO_KPI_TARGETS])}) t(metric, target, lower_is_better)
LEFT JOIN (SELECT 'on_time_pct' AS metric, on_time_pct AS value FROM po
           UNION ALL SELECT 'three_way_match_pct', three_way_match_pct FROM po
           UNION ALL SELECT 'amended_pct', amended_pct FROM po) m ON t.metric = m.metric)"""
