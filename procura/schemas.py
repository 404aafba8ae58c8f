"""Declared schemas of the raw feeds and of the derived procurement model.

Raw tables are always read with these schemas, never inferred. Money is
decimal(18,2) rupees, scores decimal(4,2) on 0-10, rates decimal(4,3) on 0-1 and
flags int 0/1.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
SUM_MONEY = T.DecimalType(38, 2)
SCORE = T.DecimalType(4, 2)
RATE = T.DecimalType(4, 3)
PCT = T.DecimalType(4, 1)
WIDE_1 = T.DecimalType(10, 1)
SAVING_2 = T.DecimalType(9, 2)


_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
          "date": T.DateType(), "timestamp": T.TimestampType(), "double": T.DoubleType(),
          "boolean": T.BooleanType()}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _TYPES[name]


def _struct(spec: str) -> T.StructType:
    """A schema from "name type, name type, ..." (decimal types written without spaces)."""
    fields = [f.split() for f in spec.split(", ")]
    return T.StructType([T.StructField(n, _type(t), True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "material_categories": _struct(
        "cat_id string, name string, unit string, lead_min int, lead_max int, "
        "on_time_target decimal(4,3)"),
    "price_benchmarks": _struct(
        "cat_id string, high_inr decimal(18,2), low_inr decimal(18,2), selected_inr decimal(18,2)"),
    "projects": _struct("project_id string, name string, state string, capacity_kw int"),
    "vendor_master": _struct(
        "vendor_id string, name string, cat_id string, city string, gstin string, certified int"),
    "vendor_ratings": _struct(
        "vendor_id string, rated_on date, price_score decimal(4,2), quality_score decimal(4,2), "
        "responsiveness decimal(4,2), prior_on_time_rate decimal(4,3), "
        "prior_delivery_score decimal(4,2)"),
    "po_feed": _struct(
        "po_id string, feed_seq bigint, project_id string, vendor_id string, cat_id string, "
        "order_date date, promised_lead_days int, actual_date date, quantity bigint, unit string, "
        "unit_price_inr decimal(18,2), three_way_match string, amended int, remarks string, "
        "loaded_at timestamp"),
    "stock_counts": _struct(
        "count_id bigint, po_id string, counted_at timestamp, system_qty bigint, issued_qty bigint"),
    "quotations": _struct(
        "quote_id string, vendor_id string, cat_id string, quoted_on date, "
        "quoted_price_inr decimal(18,2), delivery_days int, payment_terms string, "
        "quality_score decimal(4,2), gst_declared int"),
    "invoice_lines": _struct(
        "invoice_no bigint, line_no int, po_id string, invoiced_on date, quantity bigint, "
        "amount_inr decimal(18,2)"),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

PURCHASE_ORDERS = _struct(
    "po_id string, project_id string, vendor_id string, cat_id string, order_date date, "
    "promised_date date, actual_date date, on_time int, quantity bigint, unit string, "
    "unit_price_inr decimal(18,2), total_value_inr decimal(38,2), three_way_match string, "
    "amended int, status string")

VENDOR_QUOTATIONS = _struct(
    "quote_id string, vendor_id string, cat_id string, quoted_price_inr decimal(18,2), "
    "delivery_days int, payment_terms string, quality_score decimal(4,2), gst_compliant int, "
    "saving_vs_avg_pct decimal(9,2), selected int")

INVENTORY = _struct(
    "inv_id string, po_id string, cat_id string, project_id string, grn_date date, "
    "received_qty bigint, system_qty bigint, issued_qty bigint, balance_qty bigint, unit string, "
    "days_of_cover int, accuracy_flag int, replenish_alert int")

VENDOR_SCORECARDS = _struct(
    "vendor_id string, vendor_name string, cat_id string, city string, gstin_verified int, "
    "total_pos bigint, on_time_rate decimal(4,3), delivery_score decimal(4,2), "
    "price_score decimal(4,2), quality_score decimal(4,2), responsiveness decimal(4,2), "
    "composite_score decimal(4,2), status string")

PO_QUARANTINE = _struct("po_id string, reason string, feed_seq bigint, loaded_at timestamp")
