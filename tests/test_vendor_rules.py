"""Vendor delivery statistics and weighted scorecards."""

from __future__ import annotations

import datetime as dt

import pytest

from procura.operators import vendors as vendor_reports
from procura.plans.model import ProcurementModel

from .tables import D, order, rating, raw

# (price, delivery, quality, responsiveness, certified) -> (composite, status)
SCORES = [
    ((D("9.3"), D("10.0"), D("9.4"), D("9.4"), 1), (D("9.61"), "Preferred")),
    ((D("9.2"), D("10.0"), D("8.4"), D("7.9"), 0), (D("8.98"), "Preferred")),
    ((D("6.8"), D("5.0"), D("9.5"), D("6.1"), 1), (D("6.80"), "Approved")),
    ((D("9.0"), D("0.0"), D("8.6"), D("8.3"), 1), (D("5.75"), "Under Review")),
    ((D("9.1"), D("6.7"), D("8.0"), D("8.8"), 1), (D("8.06"), "Preferred")),  # exact 8.055
    ((D("8.0"), D("7.7"), D("8.0"), D("8.0"), 1), (D("8.00"), "Preferred")),  # 7.995 rounds up
]


@pytest.fixture(scope="module")
def cards(spark):
    vendors = [(f"V{i}", f"Vendor {i}", "MC01", "City", None, s[4]) for i, (s, _) in enumerate(SCORES)]
    ratings = [rating(f"V{i}", price=s[0], quality=s[2], responsiveness=s[3], prior_delivery=s[1])
               for i, (s, _) in enumerate(SCORES)]
    model = ProcurementModel(raw(spark, vendors=vendors, vendor_ratings=ratings))
    return {r.vendor_id: r for r in model.scorecards.collect()}


@pytest.mark.parametrize("i", range(len(SCORES)))
def test_composite_and_status(cards, i):
    composite, status = SCORES[i][1]
    assert (cards[f"V{i}"].composite_score, cards[f"V{i}"].status) == (composite, status)
    assert cards[f"V{i}"].total_pos == 0


def test_delivery_from_orders_latest_rating_and_missing_scores(spark):
    vendors = [("V1", "One", "MC01", "X", None, 1), ("V2", "Two", "MC01", "Y", None, None),
               ("V3", "Three", "MC01", "Z", None, 0)]
    orders = [order("a", 1, vendor_id="V1"), order("b", 2, vendor_id="V1"),
              order("c", 3, vendor_id="V1", actual_date=dt.date(2024, 3, 1))]
    ratings = [rating("V1", dt.date(2024, 1, 1), price=D("1.00")),
               rating("V1", dt.date(2024, 6, 1), price=D("9.00")),
               rating("V1", dt.date(2024, 6, 1), price=D("9.00")),
               rating("V2", price=None)]
    model = ProcurementModel(raw(spark, vendors=vendors, po_feed=orders, vendor_ratings=ratings))
    got = {r.vendor_id: r for r in model.scorecards.collect()}
    assert (got["V1"].total_pos, got["V1"].on_time_rate, got["V1"].delivery_score) == (3, D("0.667"), D("6.70"))
    assert got["V1"].price_score == D("9.00")
    assert got["V2"].composite_score is None and got["V2"].status == "Under Review"
    assert got["V2"].gstin_verified == 0
    assert got["V3"].on_time_rate is None and got["V3"].composite_score is None


def test_top_vendor_keeps_ties(spark):
    vendors = [("V1", "One", "MC01", "X", None, 1), ("V2", "Two", "MC01", "Y", None, 1),
               ("V3", "Three", "MC01", "Z", None, 1)]
    ratings = [rating("V1"), rating("V2"), rating("V3", price=D("5.00"))]
    model = ProcurementModel(raw(spark, vendors=vendors, vendor_ratings=ratings))
    top = vendor_reports.top_vendor_per_category(model.scorecards, model.categories)
    assert sorted(r.vendor_id for r in top.collect()) == ["V1", "V2"]
