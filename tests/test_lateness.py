"""Predictions of late deliveries: on hand-made orders, without knowledge of the future, and on sample data."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from procura.config import LatenessRules
from procura.operators import derive, lateness
from procura.plans.model import ProcurementModel
from procura.plans.storage import materialize
from procura.sources.tables import load_raw_tables

from .conftest import sample
from .tables import order, raw

AS_OF = dt.date(2024, 6, 30)


def _scores(spark, orders, as_of=AS_OF) -> dict[str, float]:
    m = ProcurementModel(raw(spark, po_feed=orders))
    found = lateness.predict_late_deliveries(derive.derive_purchase_orders(m.raw.po_feed, m.categories, as_of), as_of,
                                             materialize, LatenessRules(prior_orders=2))
    return {r.po_id: r.late_probability for r in found.collect()}


def _delivered(name: str, n: int, late: int, **kw) -> list[dict]:
    """Orders promised after 10 days: `late` of them come after 11, the others on the day."""
    return [order(f"{name}{i}", i, actual_date=dt.date(2024, 1, 12 if i < late else 11), **kw) for i in range(n)]


def test_scores_follow_the_record_of_the_vendor(spark):
    def placed(name, **kw):
        return order(name, 0, order_date=dt.date(2024, 6, 29), actual_date=None, **kw)
    found = _scores(spark, _delivered("good", 8, 0, vendor_id="V1") + _delivered("bad", 8, 4, vendor_id="V2") + [
        placed("of good"), placed("of bad", vendor_id="V2"), placed("of new", vendor_id="V3", cat_id=None),
        placed("overdue", vendor_id="V1", promised_lead_days=0), placed("due today", promised_lead_days=1),
        order("future", 0, order_date=dt.date(2024, 7, 1), actual_date=None)])
    # 4 of 16 deliveries were late; with one late and one punctual more that is 5 of 18.
    overall = 5 / 18
    category = (4 + 2 * overall) / 18
    assert found == pytest.approx({"of good": 2 * category / 10, "of bad": (4 + 2 * category) / 10, "of new": overall,
                                   "overdue": 1, "due today": 1})


def test_orders_still_open_near_their_date_are_likelier_late(spark):
    early = [order(f"e{i}", i, actual_date=dt.date(2024, 1, 6)) for i in range(6)]  # 5 days before the promise
    orders = early + _delivered("d", 6, 3)
    left = {days: order(f"{days} left", 0, order_date=dt.date(2024, 6, 25), promised_lead_days=5 + days, actual_date=None)
            for days in (3, 5, 6)}
    found = _scores(spark, orders + list(left.values()))
    share = found["6 left"]
    assert found["5 left"] == found["3 left"] == pytest.approx(share / (share + (1 - share) * 3 / 9))


def test_without_any_delivery_all_scores_are_even(spark):
    assert _scores(spark, [order("a", 1, order_date=AS_OF, actual_date=None)]) == {"a": 0.5}
    assert _scores(spark, []) == {}


def test_later_receipts_change_nothing_and_scores_hold_up(spark):
    as_of = dt.date(2025, 4, 30)
    tables = load_raw_tables(spark, sample("sf0.1"))
    later = F.col("actual_date") > F.lit(as_of)
    hidden = tables.po_feed.withColumns({c: F.when(later, None).otherwise(F.col(c)) for c in ("three_way_match", "actual_date")})
    known, blind = (derive.derive_purchase_orders(feed, tables.material_categories, as_of)
                    for feed in (tables.po_feed, hidden))
    found = lateness.predict_late_deliveries(blind, as_of, materialize)
    assert found.exceptAll(lateness.predict_late_deliveries(known, as_of, materialize)).isEmpty()

    judged = found.where(F.col("promised_date") >= F.lit(as_of)).join(known.select("po_id", "on_time"), "po_id")
    rows = [(r.late_probability, r.on_time) for r in judged.collect()]
    late, punctual = ([p for p, on_time in rows if on_time == flag] for flag in (0, 1))
    pairs = sum((a > b) + (a == b) / 2 for a in late for b in punctual) / (len(late) * len(punctual))
    assert pairs > 0.7
    assert abs(sum(p for p, _ in rows) - len(late)) / len(rows) < 0.03
