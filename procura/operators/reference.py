"""Reference SQL of the batch reports, for checking them with an independent engine.

Each statement is self-contained DuckDB SQL over the raw tables
registered as views under their own names: the derived model tables come first
as common table expressions, then the report's own query.
"""

from __future__ import annotations

from procura.operators import (
    audits,
    dashboards,
    demand,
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
from procura.operators.derive import with_model_sql


def _model_table(name: str) -> str:
    return with_model_sql(f"SELECT * FROM {name}")


_REPORTS = {
    "check_constraints": quality.CHECK_CONSTRAINTS_SQL,
    "on_time_overall": planning.ON_TIME_OVERALL_SQL,
    "on_time_by_category": planning.ON_TIME_BY_CATEGORY_SQL,
    "on_time_by_project": planning.ON_TIME_BY_PROJECT_SQL,
    "lead_time_by_category": planning.LEAD_TIME_BY_CATEGORY_SQL,
    "monthly_po_activity": planning.MONTHLY_PO_ACTIVITY_SQL,
    "monthly_kpi_trend": planning.MONTHLY_KPI_TREND_SQL,
    "open_order_backlog_by_month_end": planning.OPEN_ORDER_BACKLOG_BY_MONTH_END_SQL,
    "spend_by_state": planning.SPEND_BY_STATE_SQL,
    "price_spread_by_category": pricing.PRICE_SPREAD_BY_CATEGORY_SQL,
    "vendor_quote_summary": pricing.VENDOR_QUOTE_SUMMARY_SQL,
    "benchmark_savings": pricing.BENCHMARK_SAVINGS_SQL,
    "average_category_saving": pricing.AVERAGE_CATEGORY_SAVING_SQL,
    "price_distribution": pricing.PRICE_DISTRIBUTION_SQL,
    "saving_by_vendor": pricing.SAVING_BY_VENDOR_SQL,
    "payment_terms_mix": pricing.PAYMENT_TERMS_MIX_SQL,
    "po_summary": orders.PO_SUMMARY_SQL,
    "po_status_breakdown": orders.PO_STATUS_BREAKDOWN_SQL,
    "top_value_pos": orders.TOP_VALUE_POS_SQL,
    "amendments_by_category": orders.AMENDMENTS_BY_CATEGORY_SQL,
    "inventory_accuracy": inventory.INVENTORY_ACCURACY_SQL,
    "inventory_accuracy_by_category": inventory.INVENTORY_ACCURACY_BY_CATEGORY_SQL,
    "inventory_flow_summary": inventory.INVENTORY_FLOW_SUMMARY_SQL,
    "replenishment_alerts": inventory.REPLENISHMENT_ALERTS_SQL,
    "vendor_scorecard": vendors.VENDOR_SCORECARD_SQL,
    "vendors_under_review": vendors.VENDORS_UNDER_REVIEW_SQL,
    "top_vendor_per_category": vendors.TOP_VENDOR_PER_CATEGORY_SQL,
    "vendor_performance_vs_spend": vendors.VENDOR_PERFORMANCE_VS_SPEND_SQL,
    "vendor_status_distribution": vendors.VENDOR_STATUS_DISTRIBUTION_SQL,
    "vendor_profile": vendors.VENDOR_PROFILE_SQL,
    "vendor_spend_concentration": vendors.VENDOR_SPEND_CONCENTRATION_SQL,
    "executive_kpis": kpis.EXECUTIVE_KPIS_SQL,
    "kpi_cards": kpis.KPI_CARDS_SQL,
    "kpi_vs_reported": kpis.KPI_VS_REPORTED_SQL,
    "po_kpi_vs_target": kpis.PO_KPI_VS_TARGET_SQL,
    "extract_procurement_status": extracts.EXTRACT_PROCUREMENT_STATUS_SQL,
    "extract_vendor_performance": extracts.EXTRACT_VENDOR_PERFORMANCE_SQL,
    "extract_inventory_flow": f"SELECT * EXCLUDE (project_id, cat_id) FROM ({extracts.EXTRACT_INVENTORY_FLOW_SQL})",
    "extract_price_benchmarking": extracts.EXTRACT_PRICE_BENCHMARKING_SQL,
    "extract_monthly_trend": extracts.EXTRACT_MONTHLY_TREND_SQL,
    "reconcile_invoices": invoices.RECONCILE_INVOICES_SQL,
    "schedule_payments": invoices.SCHEDULE_PAYMENTS_SQL,
    "delivery_time_curves": f"FROM ({lateness.DELIVERY_TIME_CURVES_SQL})",
    "forecast_category_demand": f"FROM ({demand.FORECAST_CATEGORY_DEMAND_SQL})",
    "explain_spend_change": spend.EXPLAIN_SPEND_CHANGE_SQL,
    "correct_mistyped_prices": f"FROM ({audits.CORRECT_MISTYPED_PRICES_SQL})",
    "flag_duplicate_orders": audits.FLAG_DUPLICATE_ORDERS_SQL,
    "audit_order_prices": audits.AUDIT_ORDER_PRICES_SQL,
    "consolidate_vendors": suppliers.CONSOLIDATE_VENDORS_SQL,
    "propose_reorders": sourcing.PROPOSE_REORDERS_SQL,
    "saving_bands": dashboards.SAVING_BANDS_SQL,
    "accuracy_bands": dashboards.ACCURACY_BANDS_SQL,
    "delivery_status_by_category": dashboards.DELIVERY_STATUS_BY_CATEGORY_SQL,
    "delay_timeline": dashboards.DELAY_TIMELINE_SQL,
    "vendor_score_matrix": dashboards.VENDOR_SCORE_MATRIX_SQL,
    "stock_flow_by_project": dashboards.STOCK_FLOW_BY_PROJECT_SQL,
    "stock_health_matrix": dashboards.STOCK_HEALTH_MATRIX_SQL,
    "category_performance": dashboards.CATEGORY_PERFORMANCE_SQL,
    "project_procurement_summary": dashboards.PROJECT_PROCUREMENT_SUMMARY_SQL,
}

REFERENCE_SQL: dict[str, str] = {
    "derive_purchase_orders": _model_table("purchase_orders"),
    "quarantine_po_feed": _model_table("po_quarantine"),
    "evaluate_quotations": _model_table("vendor_quotations"),
    "derive_inventory": _model_table("inventory"),
    "vendor_delivery_stats": _model_table("vendor_delivery_stats"),
    "score_vendors": _model_table("vendor_scorecards"),
    **{name: with_model_sql(sql) for name, sql in _REPORTS.items()},
}
