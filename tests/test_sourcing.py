"""Purchase proposals on hand-made rows (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from procura.operators import sourcing
from procura.plans.model import ProcurementModel

from .tables import count, order, quote, rating, raw

VENDORS = [(v, v, "MC01", None, None, 1) for v in ("V1", "V2", "V3", "V4", "V5")]


def test_needs_and_the_vendor_who_fills_them(spark):
    low = D("2.00")
    quotes = [quote("old", "V2", "MC01", D("6000.00"), quoted_on=dt.date(2024, 1, 1)),
              quote("new", "V2", "MC01", D("6100.00"), quoted_on=dt.date(2024, 3, 1)),
              quote("cheaper", "V2", "MC01", D("6050.00"), quoted_on=dt.date(2024, 3, 1)),
              quote("undated", "V2", "MC01", D("10.00"), quoted_on=None),
              quote("too dear", "V2", "MC01", D("9999.00"), quoted_on=dt.date(2024, 5, 1)),
              quote("tie", "V3", "MC01", D("1.00")), quote("not trusted", "V4", "MC01", D("1.00")),
              quote("other", "V4", "MC02", D("1.00"))]
    # No vendor has a delivery record of its own but V1, who receives all orders.
    ratings = [rating(v, prior_delivery=D("9.00")) for v in ("V2", "V3")] + [rating("V5", price=D("9.90"))]
    ratings += [rating("V4", price=low, quality=low, responsiveness=low, prior_delivery=low)]
    # 300 issued is 10 a day. A balance of 20 covers 2 days; 14 days need 120 more.
    m = ProcurementModel(raw(spark, vendors=VENDORS, quotations=quotes, vendor_ratings=ratings, po_feed=[
        order("a", 1), order("b", 2), order("enough", 3), order("c", 4, project_id=None), order("d", 5, cat_id="MC02"),
        order("e", 6, cat_id=None)],
        stock_counts=[count(1, "a", 320, 300), count(2, "b", 5, 10), count(3, "enough", 900, 300), count(4, "c", 1, 1),
                      count(5, "d", 1, 1), count(6, "e", 1, 1)]))
    found = sourcing.propose_reorders(m.inventory, m.scorecards, m.dated_quotations).collect()
    assert {(r.project_id, r.cat_id): tuple(r)[2:] for r in found} == {
        ("PJ1", "MC01"): (134, "V2", D("6050.00"), D("810700.00")),  # 120, and 14 for the one that is overdrawn
        (None, "MC01"): (14, "V2", D("6050.00"), D("84700.00")),
        ("PJ1", "MC02"): (14, None, None, None),
        ("PJ1", None): (14, None, None, None),
    }
