"""Goods receipts: current count, half-even rounding, floors, alerts and stock health."""

from __future__ import annotations

import datetime as dt

import pytest

from procura.operators import extracts
from procura.plans.model import ProcurementModel

from .tables import count, order, raw

# (received, system, issued) -> (balance, cover, alert, health)
CASES = [
    ((152, 152, 134), (18, 4, 1, "Low")),        # cover 4.5 rounds to even 4
    ((179, 179, 113), (66, 16, 0, "Surplus")),   # cover 16.5 rounds to even 16
    ((64, 64, 50), (14, 7, 0, "Low")),           # cover 7 is low without an alert
    ((52, 52, 38), (14, 14, 0, "Adequate")),     # top of the adequate band
    ((164, 166, 155), (11, 2, 1, "Critical")),   # mismatch; balance from the system count
    ((6, 6, 6), (0, 0, 1, "Critical")),          # usage floored at 1
    ((100, 100, 75), (25, 12, 0, "Adequate")),   # both roundings are ties
    ((10, 9, 10), (0, 0, 1, "Critical")),        # negative balance floored at 0
]


@pytest.fixture(scope="module")
def receipts(spark):
    orders = [order(f"P{i}", i, quantity=rec) for i, ((rec, _, _), _) in enumerate(CASES)]
    counts = [count(100 + i, f"P{i}", sys_, iss) for i, ((_, sys_, iss), _) in enumerate(CASES)]
    model = ProcurementModel(raw(spark, po_feed=orders, stock_counts=counts))
    flow = extracts.extract_inventory_flow(model.inventory, model.projects, model.categories)
    return {r.inv_id: r for r in flow.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_receipt_position(receipts, i):
    (received, system, _), (balance, cover, alert, health) = CASES[i]
    r = receipts[f"INV-P{i}"]
    assert (r.balance_qty, r.days_of_cover, r.replenish_alert, r.stock_health) == (balance, cover, alert, health)
    assert r.accuracy_flag == (1 if received == system else 0)


def test_current_count_and_open_orders(spark):
    orders = [order("K", 1, quantity=50), order("O", 2, actual_date=None),
              order("L", 3, order_date=dt.date(2025, 4, 25), actual_date=dt.date(2025, 5, 2))]
    counts = [count(1, "K", 50, 10, dt.datetime(2025, 1, 1)),
              count(3, "K", 49, 20, dt.datetime(2025, 2, 1)),
              count(2, "K", 48, 30, dt.datetime(2025, 2, 1)),      # same time, smaller id
              count(4, "K", 47, None, dt.datetime(2025, 3, 1)),    # no issued quantity: ignored
              count(5, "O", 10, 1), count(6, "L", 10, 1), count(7, "ZZ", 1, 1)]
    inv = ProcurementModel(raw(spark, po_feed=orders, stock_counts=counts)).inventory.collect()
    assert [(r.inv_id, r.system_qty, r.issued_qty) for r in inv] == [("INV-K", 49, 20)]
    assert inv[0].grn_date == dt.date(2024, 1, 8) and inv[0].received_qty == 50
