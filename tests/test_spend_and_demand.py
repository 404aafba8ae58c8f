"""Spend changes, demand forecasts and delivery time curves on hand-made orders (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from procura.operators import demand, lateness, spend
from procura.plans import jobs
from procura.plans.model import ProcurementModel
from procura.plans.storage import materialize

from .conftest import sample
from .tables import order, raw


def _orders(spark, rows):
    return ProcurementModel(raw(spark, po_feed=rows)).purchase_orders


def test_spend_change_by_cause(spark):
    before, after = dt.date(2024, 3, 31), dt.date(2024, 4, 1)

    def placed(vendor, on, quantity, price, **kw):
        return order(f"{vendor}{on}{quantity}", 1, vendor_id=vendor, order_date=on, actual_date=None, quantity=quantity,
                     unit_price_inr=D(price), **kw)
    rows = [placed("both", before, 10, "100.00"), placed("both", after, 12, "110.00"),
            placed("gone", before, 1, "5.00"), placed("new", after, 2, "5.00", cat_id=None),
            placed("thirds", before, 3, "0.01"), placed("thirds", after, 4, "0.01"), placed("thirds", after, 1, "0.01"),
            placed("too early", dt.date(2023, 3, 31), 1, "1.00"), placed("too late", dt.date(2025, 4, 1), 1, "1.00")]
    found = {r.vendor_id: tuple(map(str, tuple(r)[2:])) for r in spend.explain_spend_change(_orders(spark, rows), after).collect()}
    assert found == {"both": ("1000.00", "1320.00", "200.00", "120.00", "0.00"),
                     "gone": ("5.00", "0.00", "0.00", "0.00", "-5.00"), "new": ("0.00", "10.00", "0.00", "0.00", "10.00"),
                     "thirds": ("0.03", "0.05", "0.02", "0.00", "0.00")}


def test_delivery_time_curve_counts_open_orders(spark):
    as_of = dt.date(2024, 6, 30)

    def waited(name, days, received=True, vendor="V1"):
        start = as_of - dt.timedelta(days=days)
        return order(name, 1, order_date=start, actual_date=start + dt.timedelta(days=days if received else 400), vendor_id=vendor)
    rows = [waited("a", 5), waited("b", 8), waited("c", 6, received=False), waited("open only", 3, False, "V2"),
            waited("same day", 0, vendor="V3"), waited("same day too", 0, vendor="V3"), waited("open since", 0, False, "V3")]
    found = sorted(map(tuple, lateness.delivery_time_curves(_orders(spark, rows), as_of).collect()))
    assert found == [("V1", 5, 3, 1, pytest.approx(2 / 3)), ("V1", 8, 1, 1, 0), ("V3", 0, 3, 2, pytest.approx(1 / 3))]


def test_demand_follows_the_season_and_the_share_of_the_site(spark):
    def placed(month, quantity, project="PJ1", **kw):
        return order(f"{month}{project}{quantity}", 1, order_date=month, actual_date=None, quantity=quantity, project_id=project, **kw)
    rows = [placed(dt.date(2023, 2, 10), 30), placed(dt.date(2023, 3, 31), 60), placed(dt.date(2024, 2, 1), 10, "PJ2"),
            placed(dt.date(2024, 2, 2), 20), placed(dt.date(2025, 1, 31), 80, "PJ2"), placed(dt.date(2025, 2, 1), 999),
            placed(dt.date(2024, 5, 1), 7, None), placed(dt.date(2024, 5, 1), 7, cat_id=None)]
    found = demand.forecast_category_demand(_orders(spark, rows), dt.date(2025, 1, 31), materialize).collect()
    # The category had 200 in all: usually 30 in February, 30 in March and nothing in April.
    usual = {dt.date(2025, 2, 1): 30, dt.date(2025, 3, 1): 30, dt.date(2025, 4, 1): 0}
    assert {(r.project_id, r.month): r.forecast_qty for r in found} == pytest.approx(
        {(site, month): share * n for month, n in usual.items() for site, share in (("PJ1", 110 / 200), ("PJ2", 90 / 200))})


def test_demand_of_a_month_never_seen_is_the_mean(spark):
    rows = [order("a", 1, order_date=dt.date(2024, 11, 5), actual_date=None, quantity=90)]
    found = demand.forecast_category_demand(_orders(spark, rows), dt.date(2025, 1, 31), materialize).collect()
    assert [r.forecast_qty for r in found] == [30, 30, 30]
    assert demand.forecast_category_demand(_orders(spark, []), dt.date(2025, 1, 31), materialize).count() == 0


def test_forecast_beats_the_same_month_of_the_year_before(spark):
    folder = sample("sf0.1")
    sums = demand.monthly_demand(jobs.derive_purchase_orders(spark, folder), dt.date(2025, 4, 30))
    known = {(r.project_id, r.cat_id, r.month): r.quantity for r in sums.collect()}
    errors: dict[str, list[float]] = {}
    for r in jobs.forecast_category_demand(spark, folder).collect():
        actual, year_before = (known.get((r.project_id, r.cat_id, m), 0) for m in (r.month, r.month.replace(year=r.month.year - 1)))
        sums_of_category = errors.setdefault(r.cat_id, [0, 0])
        sums_of_category[0] += abs(r.forecast_qty - actual)
        sums_of_category[1] += abs(year_before - actual)
    assert sum(ours / plain for ours, plain in errors.values()) / len(errors) < 0.85
