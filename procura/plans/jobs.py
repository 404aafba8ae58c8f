"""Report jobs: each reads the raw tables of a source folder and returns one DataFrame.

Every job has the signature ``job(spark, folder, rules=DEFAULT_RULES)`` and
builds a plan over the whole input. Jobs that read the derived orders several
times compute them once when called (see ``_shared_orders_model``); otherwise
nothing is computed until the caller acts on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procura.config import DEFAULT_RULES, Rules
from procura.operators import (
    audits,
    dashboards,
    demand,
    derive,
    extracts,
    inventory,
    invoices,
    kpis,
    lateness,
    orders,
    planning,
    pricing,
    quality,
    sourcing,
    spend,
    suppliers,
    vendors,
)
from procura.plans.model import ProcurementModel
from procura.plans.storage import materialize


def _model(spark: SparkSession, folder: str, rules: Rules) -> ProcurementModel:
    return ProcurementModel.load(spark, folder, rules)


def _shared_orders_model(spark: SparkSession, folder: str, rules: Rules) -> ProcurementModel:
    """A model whose derived orders are computed once, for jobs that read them several times.

    Each use of the orders needs other columns, so Catalyst prunes every use
    differently and cannot share one shuffle of the feed between them; without
    this each use would pick the newest versions from the whole feed again.
    """
    m = _model(spark, folder, rules)
    m.__dict__["purchase_orders"] = materialize(m.purchase_orders)
    return m


def _shared_activity_model(spark: SparkSession, folder: str, rules: Rules) -> ProcurementModel:
    """A model whose order sums per vendor are computed once, for reports that show them beside the scorecards."""
    m = _model(spark, folder, rules)
    m.__dict__["vendor_activity"] = materialize(m.vendor_activity)
    return m


# Derived model tables --------------------------------------------------------

def derive_purchase_orders(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _model(spark, folder, rules).purchase_orders


def evaluate_quotations(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _model(spark, folder, rules).quotations


def derive_inventory(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _model(spark, folder, rules).inventory


def vendor_delivery_stats(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _model(spark, folder, rules).delivery_stats


def score_vendors(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _model(spark, folder, rules).scorecards


def quarantine_po_feed(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _model(spark, folder, rules).po_quarantine


def check_constraints(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _model(spark, folder, rules)
    return quality.check_constraints(m.raw, m.purchase_orders)


# Procurement planning ---------------------------------------------------------

def on_time_overall(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return planning.on_time_overall(_model(spark, folder, rules).purchase_orders)


def on_time_by_category(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _model(spark, folder, rules)
    return planning.on_time_by_category(m.purchase_orders, m.categories)


def on_time_by_project(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _model(spark, folder, rules)
    return planning.on_time_by_project(m.purchase_orders, m.projects)


def lead_time_by_category(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _model(spark, folder, rules)
    return planning.lead_time_by_category(m.purchase_orders, m.categories)


def monthly_po_activity(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return planning.monthly_po_activity(_model(spark, folder, rules).purchase_orders)


def monthly_kpi_trend(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return planning.monthly_kpi_trend(_model(spark, folder, rules).purchase_orders)


def open_order_backlog_by_month_end(spark: SparkSession, folder: str,
                                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    return planning.open_order_backlog_by_month_end(_model(spark, folder, rules).purchase_orders)


def spend_by_state(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _model(spark, folder, rules)
    return planning.spend_by_state(m.purchase_orders, m.projects)


def order_change_history(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return orders.order_change_history(_model(spark, folder, rules).raw.po_feed)


def predict_late_deliveries(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return lateness.predict_late_deliveries(_model(spark, folder, rules).purchase_orders, rules.as_of, materialize,
                                            rules.lateness)


def delivery_time_curves(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return lateness.delivery_time_curves(_model(spark, folder, rules).purchase_orders, rules.as_of)


def forecast_category_demand(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return demand.forecast_category_demand(_model(spark, folder, rules).purchase_orders, rules.demand_until, materialize)


def explain_spend_change(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return spend.explain_spend_change(_model(spark, folder, rules).purchase_orders, rules.fiscal_year_start)


# Price benchmarking -----------------------------------------------------------

def price_spread_by_category(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _model(spark, folder, rules).price_spread


def vendor_quote_summary(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _model(spark, folder, rules)
    return pricing.vendor_quote_summary(m.quotations, m.vendors, m.categories)


def benchmark_savings(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _model(spark, folder, rules)
    return pricing.benchmark_savings(m.purchase_orders, m.quotations, m.categories)


def average_category_saving(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return pricing.average_category_saving(_model(spark, folder, rules).price_spread)


def payment_terms_mix(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _model(spark, folder, rules)
    return pricing.payment_terms_mix(m.quotations, m.categories)


def price_distribution(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _model(spark, folder, rules)
    return pricing.price_distribution(m.price_quotes, m.categories)


def price_distribution_approx(spark: SparkSession, folder: str,
                              rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _model(spark, folder, rules)
    return pricing.price_distribution_approx(m.price_quotes, m.categories)


def saving_by_vendor(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _model(spark, folder, rules)
    return pricing.saving_by_vendor(m.price_quotes, m.vendors)


def audit_order_prices(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _shared_orders_model(spark, folder, rules)
    return audits.audit_order_prices(m.purchase_orders, m.raw.quotations)


def correct_mistyped_prices(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _model(spark, folder, rules)
    return audits.correct_mistyped_prices(m.purchase_orders, m.raw.quotations, m.vendors, materialize)


# Purchase-order management ----------------------------------------------------

def po_summary(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return orders.po_summary(_model(spark, folder, rules).purchase_orders)


def po_status_breakdown(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return orders.po_status_breakdown(_model(spark, folder, rules).purchase_orders)


def top_value_pos(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES, n: int = 10) -> DataFrame:
    m = _model(spark, folder, rules)
    return orders.top_value_pos(m.purchase_orders, m.projects, m.vendors, m.categories, n)


def amendments_by_category(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _model(spark, folder, rules)
    return orders.amendments_by_category(m.purchase_orders, m.categories)


def flag_duplicate_orders(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return audits.flag_duplicate_orders(_shared_orders_model(spark, folder, rules).purchase_orders, rules.duplicates)


def reconcile_invoices(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _model(spark, folder, rules)
    return invoices.reconcile_invoices(m.purchase_orders, m.raw.stock_counts, m.raw.invoice_lines)


def schedule_payments(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _shared_orders_model(spark, folder, rules)
    matched = invoices.reconcile_invoices(m.purchase_orders, m.raw.stock_counts, m.raw.invoice_lines)
    payable = materialize(m.purchase_orders.join(matched.where("result = 'Pass'").select("po_id"), "po_id", "semi")
                          .select("po_id", "vendor_id", "order_date"))
    return invoices.schedule_payments(payable, m.raw.invoice_lines, m.dated_quotations)


# Inventory --------------------------------------------------------------------

def inventory_accuracy(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return inventory.inventory_accuracy(_model(spark, folder, rules).inventory)


def inventory_accuracy_by_category(spark: SparkSession, folder: str,
                                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _model(spark, folder, rules)
    return inventory.inventory_accuracy_by_category(m.inventory, m.categories)


def inventory_flow_summary(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _model(spark, folder, rules)
    return inventory.inventory_flow_summary(m.inventory, m.projects, m.categories)


def replenishment_alerts(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _model(spark, folder, rules)
    return inventory.replenishment_alerts(m.inventory, m.projects, m.categories)


def propose_reorders(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _shared_orders_model(spark, folder, rules)
    return sourcing.propose_reorders(m.inventory, m.scorecards, m.dated_quotations, rules.inventory)


# Vendor scorecards ------------------------------------------------------------

def vendor_scorecard(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _model(spark, folder, rules)
    return vendors.vendor_scorecard(m.scorecards, m.categories)


def vendors_under_review(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _model(spark, folder, rules)
    return vendors.vendors_under_review(m.scorecards, m.categories)


def top_vendor_per_category(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _model(spark, folder, rules)
    return vendors.top_vendor_per_category(m.scorecards, m.categories)


def vendor_performance_vs_spend(spark: SparkSession, folder: str,
                                rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _shared_activity_model(spark, folder, rules)
    return vendors.vendor_performance_vs_spend(m.scorecards, m.categories, m.vendor_activity)


def vendor_spend_concentration(spark: SparkSession, folder: str,
                               rules: Rules = DEFAULT_RULES) -> DataFrame:
    return vendors.vendor_spend_concentration(_model(spark, folder, rules).purchase_orders)


def vendor_status_distribution(spark: SparkSession, folder: str,
                               rules: Rules = DEFAULT_RULES) -> DataFrame:
    return vendors.vendor_status_distribution(_model(spark, folder, rules).scorecards)


def vendor_profile(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _shared_activity_model(spark, folder, rules)
    return vendors.vendor_profile(m.scorecards, m.quotations, m.vendor_activity)


def consolidate_vendors(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _model(spark, folder, rules)
    return suppliers.consolidate_vendors(m.vendors, m.purchase_orders, materialize)


# Executive KPIs ---------------------------------------------------------------

def kpi_metrics(m: ProcurementModel) -> DataFrame:
    return kpis.kpi_metrics(orders.po_summary(m.purchase_orders), inventory.inventory_accuracy(m.inventory),
                            m.vendors, m.scorecards, pricing.average_category_saving(m.price_spread))


def executive_kpis(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _shared_orders_model(spark, folder, rules)
    return kpis.executive_kpis(kpis.kpi_metrics(
        orders.po_summary(m.purchase_orders), inventory.inventory_accuracy(m.inventory),
        m.vendors, m.scorecards))


def kpi_cards(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return kpis.kpi_cards(kpi_metrics(_shared_orders_model(spark, folder, rules)))


def kpi_vs_reported(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return kpis.kpi_vs_reported(kpi_metrics(_shared_orders_model(spark, folder, rules)))


def po_kpi_vs_target(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return kpis.po_kpi_vs_target(orders.po_summary(_model(spark, folder, rules).purchase_orders))


# BI extracts --------------------------------------------------------------------

def extract_procurement_status(spark: SparkSession, folder: str,
                               rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _model(spark, folder, rules)
    return extracts.extract_procurement_status(m.purchase_orders, m.projects, m.vendors, m.categories,
                                               rules.value_bands)


def extract_vendor_performance(spark: SparkSession, folder: str,
                               rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _shared_activity_model(spark, folder, rules)
    return extracts.extract_vendor_performance(m.scorecards, m.categories, m.vendor_activity)


def extract_inventory_flow(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _model(spark, folder, rules)
    return extracts.extract_inventory_flow(m.inventory, m.projects, m.categories, rules.inventory)


def extract_price_benchmarking(spark: SparkSession, folder: str,
                               rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _model(spark, folder, rules)
    return extracts.extract_price_benchmarking(materialize(m.quotations), m.vendors, m.categories)


def extract_monthly_trend(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _model(spark, folder, rules)
    return extracts.extract_monthly_trend(m.purchase_orders, m.categories, m.projects)


# Dashboard datasets ---------------------------------------------------------------

def saving_bands(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return dashboards.saving_bands(_model(spark, folder, rules).price_spread)


def accuracy_bands(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _model(spark, folder, rules)
    return dashboards.accuracy_bands(inventory.inventory_accuracy_by_category(m.inventory, m.categories))


def delivery_status_by_category(spark: SparkSession, folder: str,
                                rules: Rules = DEFAULT_RULES) -> DataFrame:
    return dashboards.delivery_status_by_category(_model(spark, folder, rules).known_orders)


def delay_timeline(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return dashboards.delay_timeline(_model(spark, folder, rules).known_orders)


def vendor_score_matrix(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _shared_activity_model(spark, folder, rules)
    return dashboards.vendor_score_matrix(
        extracts.extract_vendor_performance(m.scorecards, m.categories, m.vendor_activity))


def stock_flow_by_project(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return dashboards.stock_flow_by_project(_model(spark, folder, rules).inventory_flow)


def stock_health_matrix(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return dashboards.stock_health_matrix(_model(spark, folder, rules).inventory_flow)


def category_performance(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _shared_orders_model(spark, folder, rules)
    return dashboards.category_performance(
        m.categories,
        materialize(planning.category_order_sums(m.purchase_orders)),
        inventory.inventory_accuracy_by_category(m.inventory, m.categories),
        materialize(pricing.category_price_stats(m.quotations)),
    )


def project_procurement_summary(spark: SparkSession, folder: str,
                                rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = _shared_orders_model(spark, folder, rules)
    return dashboards.project_procurement_summary(m.projects, m.purchase_orders, m.inventory)


__all__ = [name for name in dir() if not name.startswith("_") and name not in {
    "DataFrame", "SparkSession", "Rules", "DEFAULT_RULES", "ProcurementModel", "annotations",
    "audits", "dashboards", "demand", "derive", "extracts", "inventory", "invoices", "kpis", "lateness", "orders", "planning",
    "pricing", "quality", "sourcing", "spend", "suppliers", "vendors", "kpi_metrics", "materialize"}]
