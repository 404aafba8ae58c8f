"""Quotation evaluation, price spread, savings and exact quartiles."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from procura.operators import pricing
from procura.operators.quantiles import exact_quartiles, value_bin
from procura.plans.model import ProcurementModel

from .tables import BENCHMARKS, D, order, quote, raw


def test_benchmark_saving_selection_and_terms(spark):
    vendors = [("V1", "One", "MC01", "X", None, 1), ("V2", "Two", "MC02", "Y", None, 0)]
    bench = [BENCHMARKS[0], ("MC02", D("120.00"), D("80.00"), D("100.00"))]
    quotes = [quote("Q1", "V1", "MC01", D("6254.49"), payment_terms=" 45 days"),
              quote("Q2", "V2", "MC02", D("102.00"), payment_terms="30days"),
              quote("Q3", "V2", "MC02", D("102.01"), payment_terms="ADVANCE 30%"),
              quote("Q4", "V2", "MC02", D("90.00"), gst_declared=0, payment_terms="net 90"),
              quote("Q5", "V9", "MC02", None, gst_declared=None),
              quote("Q6", "V2", "MC99", D("1.00"))]
    model = ProcurementModel(raw(spark, vendors=vendors, benchmarks=bench, quotations=quotes + quotes[:1]))
    got = {r.quote_id: r for r in model.quotations.collect()}
    assert len(got) == 6
    assert (got["Q1"].saving_vs_avg_pct, got["Q1"].selected, got["Q1"].gst_compliant) == (D("12.52"), 1, 1)
    assert [got[q].selected for q in ("Q2", "Q3", "Q4", "Q5", "Q6")] == [1, 0, 0, 0, 0]
    assert [got[q].payment_terms for q in ("Q1", "Q2", "Q3", "Q4")] == ["45 days", "30 days", "Advance 30%", None]
    assert got["Q5"].gst_compliant == 0 and got["Q5"].saving_vs_avg_pct is None
    assert got["Q6"].saving_vs_avg_pct is None


def test_average_saving_counts_missing_selection_as_zero(spark):
    savings = [D("17.9"), D("17.9"), D("15.8"), D("8.7"), D("22.1"), None, None]
    spread = spark.createDataFrame([(f"C{i}", s) for i, s in enumerate(savings)],
                                   "cat_id string, saving_vs_avg_pct decimal(10,1)")
    assert pricing.average_category_saving(spread).first()[0] == D("11.8")
    empty = spark.createDataFrame([], "cat_id string, saving_vs_avg_pct decimal(10,1)")
    assert pricing.average_category_saving(empty).first()[0] is None


def test_benchmark_savings_counts_each_order_once(spark):
    orders = [order("o1", 1, quantity=10, unit_price_inr=D("90.00")),
              order("o2", 2, quantity=20, unit_price_inr=D("105.00"))]
    quotes = [quote(f"Q{p}", "V1", "MC01", D(p)) for p in ("100.00", "110.00", "120.00")]
    for extra in ([], quotes[:1]):
        model = ProcurementModel(raw(spark, po_feed=orders, quotations=quotes + extra))
        r = pricing.benchmark_savings(model.purchase_orders, model.quotations, model.categories).first()
        assert (r.actual_spend_inr, r.would_have_spent_inr, r.cost_saving_pct) == (D("3000.00"), D("3300.00"), D("9.1"))
        assert r.avg_market_price == D("110.00")


def _brute_quantile(values, p):
    s = sorted(values)
    pos = p * (len(s) - 1)
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    return float(s[lo]) + (pos - lo) * (float(s[hi]) - float(s[lo]))


def test_exact_quartiles_match_brute_force(spark):
    rnd = random.Random(7)
    rows = [("hot", D(rnd.randint(100, 100000)) / 100) for _ in range(3000)]      # a hot group
    rows += [("dup", D("5.00"))] * 50 + [("dup", D("7.50"))] * 3                  # heavy repeats
    rows += [("one", D("42.00"))] + [("two", D("1.00")), ("two", D("3.00"))]
    rows += [("skew", D("0.01"))] + [("skew", D(rnd.randint(5000, 5100))) for _ in range(200)]
    rows += [("signs", D(rnd.randint(-500, 500)) / 100) for _ in range(99)]
    df = spark.createDataFrame(rows, "k string, v decimal(18,2)")
    got = {r.k: r for r in exact_quartiles(df, "k", "v").collect()}
    for key in {k for k, _ in rows}:
        values = [v for k, v in rows if k == key]
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert getattr(got[key], name) == pytest.approx(_brute_quantile(values, p), abs=1e-9)
        assert got[key].n == len(values)


def test_extreme_price_leaves_the_others_in_many_bins(spark):
    prices = spark.createDataFrame([(D(n),) for n in (*range(1000, 2000), 10**15)], "v decimal(18,2)")
    bins = prices.groupBy(value_bin(F.col("v"))).count()
    assert bins.count() > 500 and bins.agg(F.max("count")).first()[0] <= 2


def test_approximate_quartiles_of_few_prices_are_actual_prices(spark):
    """With fewer prices than the accuracy, each quartile is the price at its rank."""
    prices = [D("5.00"), D("1.00"), D("4.00"), D("2.00"), D("3.00"), None]
    m = ProcurementModel(raw(spark, quotations=[quote(f"Q{i}", "V1", "MC01", p) for i, p in enumerate(prices)]))
    row, = pricing.price_distribution_approx(m.price_quotes, m.categories).collect()
    assert tuple(row) == ("MC01", "Panels & Mounts", 5, D("1.00"), 2.0, 3.0, 4.0, D("5.00"), 3.0)
