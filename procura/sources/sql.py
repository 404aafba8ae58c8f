"""Ad-hoc SQL over the procurement model.

The model tables are registered as temporary views -- purchase_orders,
vendor_quotations, inventory, vendor_scorecards, vendors, projects,
material_categories, price_benchmarks, po_quarantine -- and a read-only
statement runs with named parameters bound by Spark (``:name`` markers), never
pasted into the text.
"""

from __future__ import annotations

import datetime as dt
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from procura.config import DEFAULT_RULES, Rules


def register_model_views(model) -> list[str]:
    views = {
        "purchase_orders": model.purchase_orders,
        "vendor_quotations": model.quotations,
        "inventory": model.inventory,
        "vendor_scorecards": model.scorecards,
        "vendors": model.vendors,
        "projects": model.projects,
        "material_categories": model.categories,
        "price_benchmarks": model.raw.price_benchmarks,
        "po_quarantine": model.po_quarantine,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


_READ_ONLY_HEADS = {"select", "with", "values", "table", "from"}


def _check_read_only(statement: str) -> str:
    text = statement.strip().rstrip(";").strip()
    head = text.lstrip("(").split(None, 1)[0].lower() if text else ""
    if head not in _READ_ONLY_HEADS:
        raise ValueError("only read-only queries (SELECT, WITH, VALUES, TABLE, FROM) are accepted")
    if ";" in text:
        raise ValueError("one statement at a time")
    return text


def run_statement(spark: SparkSession, statement: str, params: dict[str, Any] | None = None) -> DataFrame:
    return spark.sql(_check_read_only(statement), args=params or {})


DEFAULT_STATEMENT = """
SELECT status, count(*) AS orders, sum(total_value_inr) AS value_inr
FROM purchase_orders
WHERE order_date >= :since
GROUP BY status"""

DEFAULT_PARAMS = {"since": dt.date(2023, 4, 1)}


def run_sql(spark: SparkSession, folder: str, statement: str = DEFAULT_STATEMENT,
            params: dict[str, Any] | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Run a read-only statement with bound parameters over the model derived from `folder`."""
    from procura.plans.model import ProcurementModel

    register_model_views(ProcurementModel.load(spark, folder, rules))
    return run_statement(spark, statement, DEFAULT_PARAMS if params is None else params)
