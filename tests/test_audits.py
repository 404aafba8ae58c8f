"""Order prices against earlier quotes, on hand-made rows (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal as D

from procura.operators import audits
from procura.plans.model import ProcurementModel
from procura.plans.storage import materialize

from .tables import order, quote, raw


def day(month: int, number: int = 1) -> dt.date:
    return dt.date(2024, month, number)


def test_the_latest_quote_by_the_order_date_counts(spark):
    quotes = [quote("Q1", "V1", "MC01", D("90.00"), quoted_on=day(1)),
              quote("Q3", "V1", "MC01", D("95.00"), quoted_on=day(3)), quote("Q2", "V1", "MC01", D("95.00"), quoted_on=day(3)),
              quote("Q0", "V1", "MC01", D("96.00"), quoted_on=day(3)), quote("Q4", "V1", "MC01", None, quoted_on=day(4)),
              quote("Q5", "V1", "MC01", D("1.00"), quoted_on=None), quote("Q6", "V1", "MC02", D("2.00"), quoted_on=day(1)),
              quote("Q7", "V1", None, D("3.00"), quoted_on=day(1)), quote("Q2", "V1", "MC01", D("95.00"), quoted_on=day(3))]
    dates = {"before": dt.date(2023, 12, 31), "same day": day(1), "between": day(2, 29), "tie": day(3), "long after": day(12)}
    orders = [order(name, i, order_date=on, actual_date=None) for i, (name, on) in enumerate(dates.items())]
    orders += [order("no category", 10, cat_id=None, order_date=day(5), actual_date=None),
               order("unknown vendor", 11, vendor_id="V9", order_date=day(5), actual_date=None),
               order("cheaper", 12, unit_price_inr=D("94.50"), order_date=day(3), actual_date=None)]
    m = ProcurementModel(raw(spark, po_feed=orders, quotations=quotes))
    found = {r.po_id: (r.quote_id, r.quoted_on, r.quoted_price_inr, r.overcharge_inr)
             for r in audits.audit_order_prices(m.purchase_orders, m.raw.quotations).collect()}
    none = (None, None, None, None)
    first, third = ("Q1", day(1), D("90.00"), D("100.00")), ("Q2", day(3), D("95.00"), D("50.00"))
    assert found == {"before": none, "same day": first, "between": first, "tie": third, "long after": third,
                     "no category": none, "unknown vendor": none,
                     "cheaper": ("Q2", day(3), D("95.00"), D("-5.00"))}


def test_misplaced_decimal_points_are_found_and_moved_back(spark):
    """The median order price is 17600.00; of two middle prices the lower one counts."""
    prices = {"low": D("17000.00"), "middle": D("17600.00"), "upper": D("17700.00"), "dear": D("1800000.00")}
    orders = [order(name, i, unit_price_inr=price) for i, (name, price) in enumerate(prices.items())]
    orders += [order("other category", 7, cat_id="MC02", unit_price_inr=D("1.00")),
               order("free", 8, unit_price_inr=D("0.00")), order("stranger", 9, vendor_id="V9", unit_price_inr=D("1.00"))]
    quotes = [quote("cheap", "V1", "MC01", D("175.55")), quote("cheap", "V1", "MC01", D("175.55")),
              quote("near", "V1", "MC01", D("55000.00")), quote("far", "V1", "MC01", D("56000.00")),
              quote("no orders", "V2", "MC02", D("1.00"))]
    m = ProcurementModel(raw(spark, po_feed=orders, quotations=quotes))
    found = audits.correct_mistyped_prices(m.purchase_orders, m.raw.quotations, m.vendors, materialize).collect()
    typical = prices["middle"]
    assert sorted(map(tuple, found)) == [
        ("order", "dear", "MC01", D("1800000.00"), typical, -2, D("18000.00")),
        ("quotation", "cheap", "MC01", D("175.55"), typical, 2, D("17555.00")),
        ("quotation", "far", "MC01", D("56000.00"), typical, -1, D("5600.00"))]


def test_orders_entered_twice_match_brute_force(spark):
    rng = random.Random(11)
    orders = [order(f"P{i:03}", i, order_date=day(1) + dt.timedelta(days=rng.randint(0, 40)), actual_date=None,
                    quantity=rng.choice([1, 2, 19, 20, 21, 100, 105, 106]), project_id=rng.choice(["PJ1", "PJ1", "PJ2", None]),
                    unit_price_inr=rng.choice([D("0.00"), D("99.00"), D("100.00"), D("100.01"), D("101.00"), D("-100.00"),
                                               D("0.01")]))
              for i in range(400)]
    kept = [o for o in orders if o["project_id"]]

    def alike(a: dict, b: dict) -> bool:
        prices, amounts = (a["unit_price_inr"], b["unit_price_inr"]), (a["quantity"], b["quantity"])
        return (a["project_id"] == b["project_id"] and (b["order_date"] - a["order_date"]).days <= 7
                and 20 * abs(amounts[0] - amounts[1]) <= max(amounts)
                and 100 * abs(prices[0] - prices[1]) <= max(map(abs, prices)))
    kept.sort(key=lambda o: (o["order_date"], o["po_id"]))
    expected = {(a["po_id"], b["po_id"], (b["order_date"] - a["order_date"]).days, b["quantity"] * b["unit_price_inr"])
                for a, b in itertools.combinations(kept, 2) if alike(a, b)}
    m = ProcurementModel(raw(spark, po_feed=orders))
    found = [(r.po_id, r.repeat_po_id, r.days_apart, r.repeat_value_inr)
             for r in audits.flag_duplicate_orders(m.purchase_orders).collect()]
    assert len(expected) > 100 and sorted(found) == sorted(expected)
