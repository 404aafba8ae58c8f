"""Writing the six BI extracts as CSV files.

The model tables the extracts share are materialised once, then each extract
is written and counted in the same pass; an empty extract writes nothing.
Every export writes a new run folder ``<target>/runs/<run id>/`` holding
``<extract>.csv`` per extract, committed once all are written: a rerun
replaces the extracts that readers see (``latest_export``) without deleting
the earlier files, and a failed run leaves the previous export readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procura.config import DEFAULT_RULES, Rules
from procura.operators import extracts, inventory, kpis, orders, pricing
from procura.plans.model import ProcurementModel
from procura.plans.storage import materialize
from procura.sources.csv import export_csv
from procura.sources.paths import job_folder
from procura.sources.runs import commit_run, latest_run, new_run_id, run_folder


class _Materialised(ProcurementModel):
    """A model whose shared tables are computed once for the export."""

    def __init__(self, base: ProcurementModel):
        super().__init__(base.raw, base.rules)
        self.__dict__["purchase_orders"] = materialize(base.purchase_orders)
        self.__dict__["quotations"] = materialize(base.quotations)
        self.__dict__["inventory"] = materialize(ProcurementModel.inventory.func(self))
        self.__dict__["scorecards"] = materialize(ProcurementModel.scorecards.func(self))


def bi_extracts(model: ProcurementModel) -> dict[str, DataFrame]:
    """The six extracts by file name."""
    m = _Materialised(model)
    metrics = kpis.kpi_metrics(orders.po_summary(m.purchase_orders), inventory.inventory_accuracy(m.inventory),
                               m.vendors, m.scorecards, pricing.average_category_saving(m.price_spread))
    return {
        "procurement_status": extracts.extract_procurement_status(
            m.purchase_orders, m.projects, m.vendors, m.categories, m.rules.value_bands),
        "vendor_performance": extracts.extract_vendor_performance(m.scorecards, m.categories, m.vendor_activity),
        "inventory_flow": extracts.extract_inventory_flow(m.inventory, m.projects, m.categories,
                                                          m.rules.inventory),
        "price_benchmarking": extracts.extract_price_benchmarking(m.quotations, m.vendors, m.categories),
        "kpi_summary": kpis.kpi_cards(metrics),
        "monthly_trend": extracts.extract_monthly_trend(m.purchase_orders, m.categories, m.projects),
    }


def export_extracts(model: ProcurementModel, target: str, single_file: bool = False) -> DataFrame:
    """Write each extract to ``<run>/<name>.csv`` of a new run under `target`; returns (extract, row_count)."""
    run_id = new_run_id()
    run = run_folder(target, run_id)
    counts = [(name, export_csv(df, f"{run}/{name}.csv", single_file))
              for name, df in bi_extracts(model).items()]
    commit_run(model.spark, target, run_id)
    return model.spark.createDataFrame(counts, "extract string, row_count bigint")


def latest_export(spark: SparkSession, target: str) -> str | None:
    """Folder of the newest complete export under `target` (holding ``<extract>.csv``), or None."""
    return latest_run(spark, target)


def export_bi_extracts(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES,
                       target: str | None = None, single_file: bool = False) -> DataFrame:
    """Export the BI extracts of `folder`; by default into a folder on the session's shared storage."""
    model = ProcurementModel.load(spark, folder, rules)
    return export_extracts(model, target or job_folder(spark, "bi_extracts", folder), single_file)


def export_procurement_status_csv(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES,
                                  target: str | None = None) -> DataFrame:
    """Export one result frame, the procurement-status extract, as a CSV file; returns its row count."""
    model = ProcurementModel.load(spark, folder, rules)
    df = extracts.extract_procurement_status(model.purchase_orders, model.projects, model.vendors,
                                             model.categories, rules.value_bands)
    target = target or job_folder(spark, "csv_export", folder)
    run_id = new_run_id()
    path = f"{run_folder(target, run_id)}/procurement_status.csv"
    rows = export_csv(df, path)
    commit_run(spark, target, run_id)
    return spark.createDataFrame([(path, rows)], "path string, row_count bigint")
