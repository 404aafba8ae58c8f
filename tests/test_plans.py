"""Physical plans: built-in expressions only, no cartesian products, pruned scans."""

from __future__ import annotations

import re

import pytest

from procura.plans import jobs

from .conftest import sample

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")
PAIR_NODES = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(n for n in jobs.__all__))
def test_batch_plans_stay_in_the_jvm_and_never_pair_rows(spark, name):
    plan = _plan(getattr(jobs, name)(spark, sample("sf0.001")))
    assert not PYTHON_NODES.search(plan)
    if name != "open_order_backlog_by_month_end":
        assert not PAIR_NODES.search(plan)


def test_order_scan_is_pruned_and_limited_before_the_shuffle(spark):
    plan = _plan(jobs.on_time_by_category(spark, sample("sf0.001")))
    read_schema = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    feed_schema = [s for s in read_schema if "feed_seq" in s]
    assert feed_schema and all("remarks" not in s and "loaded_at" not in s for s in feed_schema)
    assert "WindowGroupLimit" in plan


def _reads(df) -> dict[str, int]:
    """How often the plan, as it ran, scans each raw table; results shared between branches count once."""
    df.collect()
    plan = _plan(df).split("== Initial Plan ==")[0]
    scans = re.findall(r"FileScan parquet .*?Location: [^\n]*?/(\w+)\.parquet", plan)
    return {table: scans.count(table) for table in set(scans)}


@pytest.mark.parametrize("name, tables", [
    ("check_constraints", {"quotations": 1, "stock_counts": 1, "po_feed": 2}),  # orders, and the ids that counts refer to
    ("vendor_performance_vs_spend", {}), ("extract_vendor_performance", {}), ("vendor_profile", {"quotations": 1}),
    ("extract_price_benchmarking", {}), ("category_performance", {"stock_counts": 1}),
])
def test_large_tables_are_read_once(spark, name, tables):
    """Feeds without a count here are aggregated or stored before the plan that this looks at."""
    reads = _reads(getattr(jobs, name)(spark, sample("sf0.001")))
    assert {t: reads.get(t, 0) for t in ("po_feed", "quotations", "stock_counts")} == {
        "po_feed": 0, "quotations": 0, "stock_counts": 0, **tables}
