"""Report edge cases: empty inputs, ties at the limit, same-named sites, bands, KPI thresholds."""

from __future__ import annotations

from decimal import Decimal

from procura.operators import extracts, kpis, orders, planning, quality
from procura.plans.model import ProcurementModel

from .tables import D, order, raw


def test_po_summary_without_orders_and_without_passes(spark):
    empty = orders.po_summary(ProcurementModel(raw(spark)).purchase_orders).first()
    assert (empty.total_pos, empty.on_time_deliveries, empty.three_way_pass) == (0, 0, 0)
    assert empty.on_time_pct is None and empty.total_spend_inr is None and empty.avg_lead_time_days is None
    rows = [order("a", 1, three_way_match="Fail"), order("b", 2, three_way_match=None)]
    s = orders.po_summary(ProcurementModel(raw(spark, po_feed=rows)).purchase_orders).first()
    assert (s.three_way_pass, s.three_way_match_pct, s.on_time_pct) == (0, D("0.0"), D("100.0"))


def test_top_value_tie_keeps_smaller_id(spark):
    rows = [order("b", 1), order("a", 2), order("c", 3, unit_price_inr=D("1.00")),
            order("z", 4, unit_price_inr=D("999.00"), vendor_id="UNKNOWN")]
    m = ProcurementModel(raw(spark, po_feed=rows))
    top = orders.top_value_pos(m.purchase_orders, m.projects, m.vendors, m.categories, n=1).collect()
    assert [r.po_id for r in top] == ["a"]


def test_same_named_projects_stay_apart(spark):
    rows = [order("a", 1, project_id="PJ1"), order("b", 2, project_id="PJ2"), order("c", 3, project_id=None)]
    m = ProcurementModel(raw(spark, po_feed=rows))
    got = planning.on_time_by_project(m.purchase_orders, m.projects).collect()
    assert sorted((r.project_id, r.project_name, r.total_pos) for r in got) == [
        ("PJ1", "Solar Park – North", 1), ("PJ2", "Solar Park – North", 1)]


def test_value_bands_and_delay(spark):
    rows = [order("low", 1, quantity=1, unit_price_inr=D("99999.99")),
            order("mid", 2, quantity=1, unit_price_inr=D("100000.00")),
            order("high", 3, quantity=2, unit_price_inr=D("250000.00"), actual_date=None)]
    m = ProcurementModel(raw(spark, po_feed=rows))
    got = {r.po_id: r for r in extracts.extract_procurement_status(
        m.purchase_orders, m.projects, m.vendors, m.categories).collect()}
    assert [got[k].value_band for k in ("low", "mid", "high")] == ["Low Value", "Medium Value", "High Value"]
    assert got["low"].delay_days == -3 and got["high"].delay_days is None
    assert got["high"].delivery_status == "Delayed" and got["low"].total_value_lakhs == D("1.00")


def _metrics(spark, **values):
    rows = [(k, None if v is None else Decimal(str(v))) for k, v in values.items()]
    return spark.createDataFrame(rows, "metric string, value decimal(38,2)")


def test_kpi_thresholds(spark):
    passing = _metrics(spark, on_time=90, match=90, amended=16.0, accuracy=92, stockouts=4, coverage=80,
                       cost=20, orders=40, spend=1.5, preferred=70)
    failing = _metrics(spark, on_time=89.9, match=None, amended=16.1, accuracy=91.9, stockouts=5,
                       coverage=79.9, cost=None, orders=39, spend=None, preferred=69.9)
    ok = {r.kpi: r for r in kpis.executive_kpis(passing).collect()}
    bad = {r.kpi: r for r in kpis.executive_kpis(failing).collect()}
    assert ok["Amended POs %"].status == "Met" and bad["Amended POs %"].status == "Exceeded"
    assert ok["Stock-Out Incidents"].achieved == "4" and ok["Stock-Out Incidents"].status == "Met"
    assert bad["Stock-Out Incidents"].status == "Review"
    assert ok["On-Time Material Availability %"].achieved == "90.0%"
    assert bad["Three-Way Match Success %"].achieved is None
    assert bad["Three-Way Match Success %"].status == "Missed"
    cards = {r.kpi_name: r for r in kpis.kpi_cards(failing).collect()}
    assert cards["Amended POs %"].status == "Review" and cards["Total Procurement Spend (Lakhs)"].status == "Informational"
    assert cards["Procurement Cost Optimisation %"].status == "Missed"
    live = {r.kpi: r.live for r in kpis.kpi_vs_reported(failing).collect()}
    assert live["Procurement Cost Optimisation"] == "–" and live["POs Processed (study period)"] == "39"


def test_constraints_find_planted_violations(spark):
    projects = [("PJ1", "A", None, None), ("PJ1", "A again", None, None), ("PJ2", "B", None, None)]
    vendors = [("V1", "One", "MC01", None, None, 1), ("V2", "Two", "MC77", None, None, 1)]
    rows = [order("a", 1), order("b", 2, project_id="PJX"), order("c", 3, vendor_id="V2", cat_id="MC01")]
    t = raw(spark, po_feed=rows, projects=projects, vendors=vendors)
    got = {r.constraint_name: r.violations for r in
           quality.check_constraints(t, ProcurementModel(t).purchase_orders).collect()}
    assert got["projects_pk"] == 1 and got["orders_project_fk"] == 1
    assert got["orders_vendor_category"] == 1 and got["vendors_category_fk"] == 1
    assert got["orders_vendor_fk"] == 0 and len(got) == 14


def test_spend_by_state_keeps_unknown_and_stateless_sites(spark):
    import datetime as dt

    rows = [order("a", 1), order("b", 2, actual_date=None),
            order("c", 3, project_id="PJ2", unit_price_inr=D("5.00")),
            order("d", 4, project_id="NOWHERE", actual_date=dt.date(2024, 3, 1)),
            order("e", 5, project_id=None)]
    m = ProcurementModel(raw(spark, po_feed=rows))
    got = {r.state: r for r in planning.spend_by_state(m.purchase_orders, m.projects).collect()}
    assert set(got) == {"State A", None}
    a, rest = got["State A"], got[None]
    assert (a.projects, a.total_pos, a.on_time_pos, a.open_pos) == (1, 2, 1, 1)
    assert a.on_time_rate_pct == D("50.0") and a.total_value_inr == D("2000.00")
    # PJ2 has no state; NOWHERE is not a known site (and d arrived late); e has no site at all.
    assert (rest.projects, rest.total_pos, rest.on_time_pos) == (2, 3, 2)
    assert rest.total_value_inr == D("2050.00") and rest.total_value_lakhs == D("0.02")


def test_payment_terms_mix_shares_add_up_per_category(spark):
    from procura.operators import pricing

    from .tables import quote

    quotes = [quote("q1", "V1", "MC01", D("100.00")), quote("q2", "V1", "MC01", D("200.00"), payment_terms=" 30Days"),
              quote("q3", "V1", "MC01", None, payment_terms="net 90"),
              quote("q4", "V2", "MC02", D("90.00"), payment_terms="Advance  30%")]
    m = ProcurementModel(raw(spark, quotations=quotes))
    got = {(r.cat_id, r.payment_terms): r for r in pricing.payment_terms_mix(m.quotations, m.categories).collect()}
    assert set(got) == {("MC01", "30 days"), ("MC01", None), ("MC02", "Advance 30%")}
    thirty = got[("MC01", "30 days")]
    assert (thirty.quotes, thirty.avg_quoted_price_inr, thirty.share_pct) == (2, D("150.00"), D("66.7"))
    unknown = got[("MC01", None)]
    assert (unknown.quotes, unknown.avg_quoted_price_inr, unknown.share_pct) == (1, None, D("33.3"))
    assert got[("MC02", "Advance 30%")].share_pct == D("100.0")
