"""Full refresh of the procurement model.

Reads the raw feeds with their declared schemas, keeps the newest
version of each order, quarantines invalid orders with their reasons, derives
orders, quotations, inventory and scorecards, checks keys and references, and
writes the model tables.

Each run writes into its own folder ``<target>/runs/<run id>/`` and marks it
committed only after every table is written, so readers (``read_model``) keep
seeing the previous complete model while a run is in progress or after one
failed. The derived orders are written first and read back for the tables
built on them, which cuts their lineage and avoids deriving them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procura.config import DEFAULT_RULES, Rules
from procura.operators import derive, quality
from procura.sources.paths import job_folder
from procura.sources.runs import commit_run, latest_run, new_run_id, run_folder
from procura.sources.tables import load_raw_tables

MODEL_TABLES = ("purchase_orders", "vendor_quotations", "inventory", "vendor_scorecards", "vendors",
                "projects", "material_categories", "po_quarantine")


def build_model(spark: SparkSession, source: str, target: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Derive the model from the raw tables in `source` and write it under `target`."""
    raw = load_raw_tables(spark, source)
    run_id = new_run_id()
    run = run_folder(target, run_id)

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    orders = write("purchase_orders",
                   derive.derive_purchase_orders(raw.po_feed, raw.material_categories, rules.as_of))
    ratings = derive.current_ratings(raw.vendor_ratings)
    tables = {
        "purchase_orders": orders,
        "vendor_quotations": write("vendor_quotations", derive.evaluate_quotations(
            raw.quotations, raw.vendor_master, raw.price_benchmarks, rules.quotations)),
        "inventory": write("inventory", derive.derive_inventory(orders, raw.stock_counts, rules.inventory)),
        "vendor_scorecards": write("vendor_scorecards", derive.scorecard_columns(
            raw.vendor_master,
            derive.delivery_stats(raw.vendor_master, derive.order_counts_by_vendor(orders), ratings),
            ratings, rules.scoring)),
        "vendors": write("vendors", raw.vendor_master),
        "projects": write("projects", raw.projects),
        "material_categories": write("material_categories", raw.material_categories),
        "po_quarantine": write("po_quarantine", derive.quarantine_po_feed(raw.po_feed)),
    }
    write("constraint_report", quality.check_constraints(raw, orders))
    counts = [(name, tables[name].count()) for name in MODEL_TABLES]
    commit_run(spark, target, run_id)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def read_model(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The tables of the newest committed model under `target`."""
    run = latest_run(spark, target)
    if run is None:
        raise FileNotFoundError(f"no committed procurement model under {target}")
    return {name: spark.read.parquet(f"{run}/{name}") for name in MODEL_TABLES}


def build_procurement_model(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES,
                            target: str | None = None) -> DataFrame:
    """Full refresh from `folder`; by default into a model folder on the session's shared storage."""
    return build_model(spark, folder, target or job_folder(spark, "procurement_model", folder), rules)


