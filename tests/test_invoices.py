"""Three-way match and payment calendar on hand-made documents (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from procura.operators import invoices
from procura.plans.model import ProcurementModel

from .tables import count, invoice, order, quote, raw


def _matched(spark, **feeds) -> dict[str, tuple]:
    m = ProcurementModel(raw(spark, **feeds))
    found = invoices.reconcile_invoices(m.purchase_orders, m.raw.stock_counts, m.raw.invoice_lines)
    return {r.po_id: tuple(r)[1:] for r in found.collect()}


def test_each_result_of_the_three_way_match(spark):
    """An order is 10 pieces at 100.00."""
    full = D("1000.00")
    found = _matched(spark, po_feed=[
        order("pass", 1, three_way_match="Fail"), order("open", 2, actual_date=None), order("unbilled", 3),
        order("over", 4), order("short", 5), order("uncounted", 6), order("credit", 7), order("gap", 8),
        order("invalid", 9, quantity=0)],
        stock_counts=[count(1, "pass", 9, None, dt.datetime(2025, 1, 1)), count(2, "pass", 10, None, dt.datetime(2025, 1, 2)),
                      count(3, "pass", 8, 1, dt.datetime(2024, 1, 2)), count(4, "over", 10, 0), count(5, "short", 9, 0),
                      count(7, "credit", 10, 0), count(8, "gap", 10, 0), count(9, "stray", 4, 0)],
        invoice_lines=[invoice(1, "pass", 4, D("400.00")), invoice(2, "pass", 6, D("600.00")),
                       invoice(2, "pass", 6, D("600.00")), invoice(3, "open", 10, full),
                       invoice(4, "over", 10, D("1000.01")), invoice(5, "short", 10, full), invoice(6, "uncounted", 10, full),
                       invoice(7, "credit", 12, D("1200.00")), invoice(7, "credit", -2, D("-200.00"), line_no=2),
                       invoice(8, "gap", None, full), invoice(9, "gap", 1, D("1.00")), invoice(10, "invalid", 1, full),
                       invoice(11, "stray", 1, D("5.00"))])
    assert found == {
        "pass": ("V1", 10, 10, 10, full, full, "Pass"),
        "open": ("V1", 10, None, 10, full, full, "Not Received"),
        "unbilled": ("V1", 10, None, None, full, None, "Not Invoiced"),
        "over": ("V1", 10, 10, 10, full, D("1000.01"), "Fail"),
        "short": ("V1", 10, 9, 10, full, full, "Fail"),
        "uncounted": ("V1", 10, None, 10, full, full, "Fail"),
        "credit": ("V1", 10, 10, 10, full, full, "Pass"),
        "gap": ("V1", 10, 10, None, full, D("1001.00"), "Fail"),
        "invalid": (None, None, None, 1, None, full, "No Order"),
        "stray": (None, None, 4, 1, None, D("5.00"), "No Order"),
    }


def test_documents_on_one_side_only(spark):
    assert _matched(spark) == {}
    assert _matched(spark, invoice_lines=[invoice(1, "x", 1, D("1.00"))])["x"][-1] == "No Order"
    assert _matched(spark, po_feed=[order("x", 1)])["x"][-1] == "Not Invoiced"


def test_payment_days_follow_the_terms_last_quoted(spark):
    ordered, billed = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    terms = [("advance", "advance 30%"), ("sixty", "60days"), ("unknown", "soon")]
    quotes = [quote(f"Q-{v}", v, "MC01", D("1.00"), quoted_on=dt.date(2023, 6, 1), payment_terms=t) for v, t in terms]
    quotes += [quote("Q-later", "sixty", "MC02", D("1.00"), quoted_on=dt.date(2024, 1, 2)),
               quote("Q-b", "tie", "MC01", D("1.00"), quoted_on=ordered, payment_terms="45 days"),
               quote("Q-a", "tie", "MC02", D("1.00"), quoted_on=ordered, payment_terms="30 days"),
               quote("Q-c", "tie", "MC02", D("1.00"), quoted_on=None, payment_terms="60 days")]
    m = ProcurementModel(raw(spark, quotations=quotes, po_feed=[
        order(v, i, vendor_id=v) for i, v in enumerate(["advance", "sixty", "unknown", "tie"])]))
    lines = [invoice(1, "advance", 10, D("1000.05")), invoice(1, "advance", 0, D("-0.05"), line_no=2),
             invoice(2, "sixty", 10, D("1000.00")), invoice(3, "unknown", 10, D("1000.00")),
             invoice(4, "tie", 5, D("500.00")), invoice(5, "tie", 5, D("500.00")), invoice(5, "tie", 5, D("500.00"))]
    found = invoices.schedule_payments(m.purchase_orders, raw(spark, invoice_lines=lines).invoice_lines, m.dated_quotations)
    assert {(r.vendor_id, r.due_on): (r.due_inr, r.invoices) for r in found.collect()} == {
        ("advance", ordered): (D("300.00"), 1),  # 300.02 of the first line, -0.02 of the credit
        ("advance", billed): (D("700.00"), 1),
        ("sixty", dt.date(2024, 4, 1)): (D("1000.00"), 1),
        ("unknown", None): (D("1000.00"), 1),
        ("tie", dt.date(2024, 3, 2)): (D("1000.00"), 2),
    }
