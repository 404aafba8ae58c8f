"""Order derivation: newest version, validation, cut-off, on-time and labels."""

from __future__ import annotations

import datetime as dt

from procura.plans.model import ProcurementModel

from .tables import D, order, raw


def _orders(spark, rows):
    return {r.po_id: r for r in ProcurementModel(raw(spark, po_feed=rows)).purchase_orders.collect()}


def test_newest_version_wins_over_late_and_repeated_rows(spark):
    rows = [order("A", 1, quantity=5), order("A", 3, quantity=7), order("A", 3, quantity=7),
            order("A", 2, quantity=9, loaded_at=dt.datetime(2025, 6, 1))]
    got = _orders(spark, rows)
    assert list(got) == ["A"] and got["A"].quantity == 7
    assert got["A"].total_value_inr == D("700.00")


def test_invalid_newest_version_drops_order_and_is_quarantined(spark):
    rows = [order("B", 1), order("B", 2, quantity=0, unit_price_inr=None),
            order("C", 5, quantity=None), order("C", 4),
            order("E", 1, actual_date=dt.date(2023, 12, 31), promised_lead_days=None)]
    model = ProcurementModel(raw(spark, po_feed=rows))
    assert model.purchase_orders.count() == 0
    reasons = sorted((r.po_id, r.reason, r.feed_seq) for r in model.po_quarantine.collect())
    assert reasons == [("B", "bad_quantity", 2), ("B", "missing_price", 2), ("C", "bad_quantity", 5),
                       ("E", "missing_lead_time", 1), ("E", "received_before_order", 1)]


def test_older_invalid_versions_are_not_judged(spark):
    model = ProcurementModel(raw(spark, po_feed=[order("F", 1, quantity=-3), order("F", 2)]))
    assert model.po_quarantine.count() == 0
    assert model.purchase_orders.count() == 1


def test_status_at_cut_off_and_on_time(spark):
    as_of = dt.date(2025, 4, 30)
    rows = [order("on-cutoff", 1, order_date=dt.date(2025, 4, 20), actual_date=as_of),
            order("day-after", 2, order_date=dt.date(2025, 4, 20), actual_date=dt.date(2025, 5, 1)),
            order("never", 3, actual_date=None),
            order("late", 4, actual_date=dt.date(2024, 1, 12)),
            order("on-promise", 5, actual_date=dt.date(2024, 1, 11))]
    got = _orders(spark, rows)
    assert got["on-cutoff"].status == "Closed" and got["day-after"].status == "Open"
    assert got["never"].status == "Open" and got["never"].on_time == 0
    assert got["late"].on_time == 0 and got["on-promise"].on_time == 1
    assert got["on-promise"].promised_date == dt.date(2024, 1, 11)


def test_match_labels_and_unit_from_category(spark):
    rows = [order("p", 1, three_way_match=" pass"), order("f", 2, three_way_match="FAIL "),
            order("x", 3, three_way_match="maybe"), order("n", 4, three_way_match=None),
            order("u", 5, cat_id="MC99"), order("m", 6, cat_id=None)]
    got = _orders(spark, rows)
    assert got["p"].three_way_match == "Pass" and got["f"].three_way_match == "Fail"
    assert got["x"].three_way_match is None and got["n"].three_way_match is None
    assert got["p"].unit == "piece" and got["u"].unit is None and got["m"].unit is None
