"""Printed reports keep their full results; CSV text and job state come back unchanged."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace
from decimal import Decimal

from procura.config import DEFAULT_RULES
from procura.operators import vendors
from procura.plans import report
from procura.sources import csv
from procura.sources.paths import job_folder
from tests.conftest import sample


def test_analysis_report_stores_every_row(spark, scratch_dir):
    rows = report.analysis_sql_report(spark, sample("sf0.001"), show=False, target=scratch_dir).collect()
    assert len(rows) == 21
    stored = {r.label: spark.read.parquet(r.path) for r in rows}
    assert max(r.rows for r in rows) > report.SHOW_ROWS
    assert all(stored[r.label].count() == r.rows for r in rows)
    assert "saving_vs_avg_pct" in stored["2A"].columns
    assert {"avg_market_price", "cost_saving_pct"} <= set(stored["2C"].columns)
    assert "avg_lead_time_days" in stored["3A"].columns


def test_procurement_report_has_the_scorecards(spark, scratch_dir):
    rows = report.procurement_report(spark, sample("sf0.001"), show=True, target=scratch_dir).collect()
    assert {r.section for r in rows} == set("123456")
    cards = next(r for r in rows if r.title == "Vendor scorecards")
    assert "composite_score" in spark.read.parquet(cards.path).columns and cards.rows > 0


def test_csv_keeps_spaces_empty_strings_and_nulls(spark, scratch_dir):
    df = spark.createDataFrame([(1, " lead"), (2, "trail "), (3, ""), (4, None), (5, 'a "b", c\nd')],
                               "n int, s string")
    path = os.path.join(scratch_dir, "text.csv")
    assert csv.export_csv(df, path) == 5
    assert sorted(csv.read_csv(spark, path, df.schema).collect()) == sorted(df.collect())


def test_state_folders_differ_by_rules(spark):
    other = replace(DEFAULT_RULES, as_of=dt.date(2024, 1, 1))
    assert job_folder(spark, "job", "/in", DEFAULT_RULES) == job_folder(spark, "job", "/in/", DEFAULT_RULES)
    assert job_folder(spark, "job", "/in", DEFAULT_RULES) != job_folder(spark, "job", "/in", other)


def test_spend_classes_by_hand(spark):
    orders = [("c", "v1", 60), ("c", "v2", 20), ("c", "v3", 10), ("c", "v4", 5), ("c", "v5", 5), ("c", "v6", 0),
              (None, "v9", 7)]
    df = spark.createDataFrame([(c, v, Decimal(s)) for c, v, s in orders],
                               "cat_id string, vendor_id string, total_value_inr decimal(18,2)")
    got = {(r.cat_id, r.vendor_id): (r.spend_rank, str(r.cumulative_share_pct), r.abc_class)
           for r in vendors.vendor_spend_concentration(df).collect()}
    # v3 starts where exactly 80% is held already, v5 where exactly 95% is; ties go to the smaller id.
    assert got == {("c", "v1"): (1, "60.00", "A"), ("c", "v2"): (2, "80.00", "A"), ("c", "v3"): (3, "90.00", "B"),
                   ("c", "v4"): (4, "95.00", "B"), ("c", "v5"): (5, "100.00", "C"), (None, "v9"): (1, "100.00", "A")}
