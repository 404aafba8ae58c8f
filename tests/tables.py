"""Small raw tables built row by row for rule tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from procura.schemas import RAW_SCHEMAS
from procura.sources.tables import RawTables

D = Decimal
LOADED = dt.datetime(2025, 5, 1, 12, 0, 0)

CATEGORIES = [
    ("MC01", "Panels & Mounts", "piece", 5, 10, D("0.950")),
    ("MC02", "LV/HT Cable", "meter", 3, 7, D("0.900")),
]
BENCHMARKS = [("MC01", D("8500.00"), D("5800.00"), D("6200.00")),
              ("MC02", D("120.00"), D("80.00"), D("100.00"))]
PROJECTS = [("PJ1", "Solar Park – North", "State A", 500), ("PJ2", "Solar Park – North", None, None)]
VENDORS = [("V1", "Alpha Metals", "MC01", "City A", "GST1", 1),
           ("V2", "Beta Cables", "MC02", "City B", None, 0)]


def order(po_id: str, seq: int, **kw) -> dict:
    row = dict(po_id=po_id, feed_seq=seq, project_id="PJ1", vendor_id="V1", cat_id="MC01",
               order_date=dt.date(2024, 1, 1), promised_lead_days=10,
               actual_date=dt.date(2024, 1, 8), quantity=10, unit="pcs",
               unit_price_inr=D("100.00"), three_way_match="Pass", amended=0, remarks=None,
               loaded_at=LOADED)
    row.update(kw)
    return row


def count(count_id: int, po_id: str, system_qty: int, issued_qty, counted_at=None) -> dict:
    return dict(count_id=count_id, po_id=po_id, counted_at=counted_at or dt.datetime(2025, 1, 1),
                system_qty=system_qty, issued_qty=issued_qty)


def quote(quote_id: str, vendor_id: str, cat_id: str, price, **kw) -> dict:
    row = dict(quote_id=quote_id, vendor_id=vendor_id, cat_id=cat_id, quoted_on=dt.date(2024, 2, 1),
               quoted_price_inr=price, delivery_days=10, payment_terms="30 days",
               quality_score=D("8.00"), gst_declared=1)
    row.update(kw)
    return row


def rating(vendor_id: str, rated_on=dt.date(2024, 6, 1), price=D("8.00"), quality=D("8.00"),
           responsiveness=D("8.00"), prior_rate=D("0.900"), prior_delivery=D("9.00")) -> dict:
    return dict(vendor_id=vendor_id, rated_on=rated_on, price_score=price, quality_score=quality,
                responsiveness=responsiveness, prior_on_time_rate=prior_rate,
                prior_delivery_score=prior_delivery)


def invoice(invoice_no: int, po_id: str, quantity, amount, **kw) -> dict:
    row = dict(invoice_no=invoice_no, line_no=1, po_id=po_id, invoiced_on=dt.date(2024, 2, 1), quantity=quantity,
               amount_inr=amount)
    row.update(kw)
    return row


def frame(spark: SparkSession, name: str, rows: list) -> DataFrame:
    schema = RAW_SCHEMAS[name]
    if rows and isinstance(rows[0], dict):
        rows = [tuple(r.get(f) for f in schema.fieldNames()) for r in rows]
    return spark.createDataFrame(rows, schema)


def raw(spark: SparkSession, *, po_feed=(), stock_counts=(), quotations=(), vendor_ratings=(), invoice_lines=(),
        categories=CATEGORIES, benchmarks=BENCHMARKS, projects=PROJECTS, vendors=VENDORS) -> RawTables:
    return RawTables(
        material_categories=frame(spark, "material_categories", list(categories)),
        price_benchmarks=frame(spark, "price_benchmarks", list(benchmarks)),
        projects=frame(spark, "projects", list(projects)),
        vendor_master=frame(spark, "vendor_master", list(vendors)),
        vendor_ratings=frame(spark, "vendor_ratings", list(vendor_ratings)),
        po_feed=frame(spark, "po_feed", list(po_feed)),
        stock_counts=frame(spark, "stock_counts", list(stock_counts)),
        quotations=frame(spark, "quotations", list(quotations)),
        invoice_lines=frame(spark, "invoice_lines", list(invoice_lines)),
    )
