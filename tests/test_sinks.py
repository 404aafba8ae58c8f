"""Model build, CSV extracts and ad-hoc SQL."""

from __future__ import annotations

import os

import pytest

from procura.plans import build, export
from procura.plans.model import ProcurementModel
from procura.sources import csv, sql

from .conftest import sample
from .helpers import normalised


def test_csv_round_trip_and_empty_result(spark, scratch_dir):
    # Awkward text made up for the test: delimiters, quotes, a line break, non-ASCII.
    rows = [("a,b", 'say "hi"', "line\nbreak", "Solar – Park ₹"), (None, "plain", "x", "y")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    path = os.path.join(scratch_dir, "out.csv")
    assert csv.export_csv(df, path) == 2
    back = csv.read_csv(spark, path, df.schema)
    assert normalised(back.collect()) == normalised(rows)
    empty_path = os.path.join(scratch_dir, "empty.csv")
    assert csv.export_csv(df.limit(0), empty_path) == 0
    assert not os.path.exists(empty_path)


def test_money_is_never_written_in_exponent_form(spark, scratch_dir):
    df = spark.createDataFrame([(35113027.95, 0.00001)], "big double, small double")
    path = os.path.join(scratch_dir, "nums.csv")
    csv.export_csv(df, path, single_file=True)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    assert "E" not in text and "35113027.95" in text


def test_build_model_commits_runs(spark, scratch_dir):
    folder = sample("sf0.001")
    target = os.path.join(scratch_dir, "model")
    counts = {r.table_name: r.row_count for r in build.build_model(spark, folder, target).collect()}
    model = ProcurementModel.load(spark, folder)
    assert counts["purchase_orders"] == model.purchase_orders.count()
    assert counts["inventory"] == model.inventory.count()
    first = build.latest_run(spark, target)
    build.build_model(spark, folder, target)
    second = build.latest_run(spark, target)
    assert second != first
    tables = build.read_model(spark, target)
    assert normalised(tables["vendor_scorecards"].collect()) == normalised(model.scorecards.collect())


def test_bi_extracts_read_back(spark, scratch_dir):
    folder = sample("sf0.001")
    model = ProcurementModel.load(spark, folder)
    counts = {r.extract: r.row_count for r in export.export_extracts(model, scratch_dir).collect()}
    assert set(counts) == {"procurement_status", "vendor_performance", "inventory_flow",
                           "price_benchmarking", "kpi_summary", "monthly_trend"}
    extracts = export.bi_extracts(ProcurementModel.load(spark, folder))
    status = extracts["procurement_status"]
    first = export.latest_export(spark, scratch_dir)
    back = csv.read_csv(spark, os.path.join(first, "procurement_status.csv"), status.schema)
    assert counts["procurement_status"] == status.count()
    assert normalised(back.collect()) == normalised(status.collect())
    # A rerun becomes the export readers see; the earlier files stay untouched.
    export.export_extracts(model, scratch_dir)
    second = export.latest_export(spark, scratch_dir)
    assert second != first and os.path.isdir(os.path.join(first, "procurement_status.csv"))
    for name, df in extracts.items():
        path = os.path.join(second, f"{name}.csv")
        if counts[name] == 0:
            assert not os.path.exists(path)
        else:
            assert csv.read_csv(spark, path, df.schema).count() == counts[name]


def test_csv_export_never_writes_over_an_existing_path(spark, scratch_dir):
    df = spark.createDataFrame([("x",)], "a string")
    path = os.path.join(scratch_dir, "once.csv")
    assert csv.export_csv(df, path) == 1
    with pytest.raises(Exception):
        csv.export_csv(df, path)
    assert csv.read_csv(spark, path, df.schema).count() == 1


def test_run_sql_binds_parameters_and_refuses_writes(spark):
    folder = sample("sf0.001")
    df = sql.run_sql(spark, folder, "SELECT count(*) AS n FROM purchase_orders WHERE status = :s", {"s": "Open"})
    model = ProcurementModel.load(spark, folder)
    assert df.first().n == model.purchase_orders.filter("status = 'Open'").count()
    for statement in ("DROP TABLE purchase_orders", "SELECT 1; SELECT 2", "INSERT INTO projects VALUES (1)"):
        with pytest.raises(ValueError):
            sql.run_statement(spark, statement)
