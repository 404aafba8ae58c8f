"""Streaming jobs end equal to their batch counterparts, whatever the batches and restarts.

The order feed and stock counts are split into several files in arrival
order, with repeated rows and late stale versions added; the streams read one
file per trigger and are stopped and restarted between files.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from procura.operators import inventory as inventory_reports
from procura.operators import lateness, planning
from procura.operators.orders import po_summary
from procura.plans.model import ProcurementModel
from procura.schemas import RAW_TABLES
from procura.streaming import live

from .conftest import sample
from .helpers import normalised
from .tables import CATEGORIES, frame, order

PARTS = 4


def _split(table: pa.Table, order_by: str, parts: int) -> list[pa.Table]:
    table = table.sort_by(order_by)
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


@pytest.fixture(scope="module")
def feed_folder(tmp_path_factory):
    """A source folder whose feeds are folders of files; the last file repeats and replays old rows."""
    src = sample("sf0.001")
    out = tmp_path_factory.mktemp("feeds")
    for name in RAW_TABLES:
        if name in ("po_feed", "stock_counts"):
            continue
        pq.write_table(pq.read_table(f"{src}/{name}.parquet"), out / f"{name}.parquet")
    feed = pq.read_table(f"{src}/po_feed.parquet")
    counts = pq.read_table(f"{src}/stock_counts.parquet")
    for name, table, key in (("po_feed", feed, "loaded_at"), ("stock_counts", counts, "counted_at")):
        os.makedirs(out / f"{name}.parquet")
        pieces = _split(table, key, PARTS)
        # Replayed rows: repeated copies and old versions arriving again at the end.
        pieces.append(pa.concat_tables([pieces[0].slice(0, 200), pieces[1].slice(0, 50)]))
        for i, piece in enumerate(pieces):
            pq.write_table(piece, out / f"{name}.parquet" / f"part-{i:03d}.parquet")
            mtime = dt.datetime(2025, 1, 1).timestamp() + i
            os.utime(out / f"{name}.parquet" / f"part-{i:03d}.parquet", (mtime, mtime))
    return str(out)


def _run_in_steps(start, spark, folder, state, steps=3):
    """Run one file per trigger, stopping after each `availableNow` pass and restarting."""
    for _ in range(steps):
        q = start(spark, folder, state, trigger={"availableNow": True}, max_files_per_trigger=1)
        q.awaitTermination()
        assert q.exception() is None


def test_po_upsert_equals_batch(spark, feed_folder, tmp_path):
    state = str(tmp_path / "po")
    _run_in_steps(live.start_po_upsert, spark, feed_folder, state)
    got = live.read_upserted_orders(spark, state)
    expected = ProcurementModel.load(spark, feed_folder).purchase_orders
    assert normalised(got.select(*expected.columns).collect()) == normalised(expected.collect())


def test_inventory_upsert_equals_batch(spark, feed_folder, tmp_path):
    state = str(tmp_path / "inv")
    _run_in_steps(live.start_inventory_upsert, spark, feed_folder, state)
    got = live.read_inventory(spark, state)
    model = ProcurementModel.load(spark, feed_folder)
    expected = model.inventory
    assert normalised(got.select(*expected.columns).collect()) == normalised(expected.collect())
    alerts = inventory_reports.replenishment_alerts(got, model.projects, model.categories)
    batch_alerts = inventory_reports.replenishment_alerts(expected, model.projects, model.categories)
    assert normalised(alerts.collect()) == normalised(batch_alerts.collect())


@pytest.mark.parametrize("report, batch", [
    (live.ON_TIME_BY_CATEGORY, lambda m: planning.on_time_by_category(m.purchase_orders, m.categories)),
    (live.PO_SUMMARY, lambda m: po_summary(m.purchase_orders)),
    (live.MONTHLY_PO_ACTIVITY, lambda m: planning.monthly_po_activity(m.purchase_orders)),
    (live.VENDOR_SCORECARDS, lambda m: m.scorecards),
])
def test_streaming_report_equals_batch(spark, feed_folder, tmp_path, report, batch):
    state = str(tmp_path / report.name)
    _run_in_steps(report.start, spark, feed_folder, state)
    got = live.read_result(spark, state)
    expected = batch(ProcurementModel.load(spark, feed_folder))
    assert got.columns == expected.columns
    assert normalised(got.collect()) == normalised(expected.collect())


def test_price_spread_stream_counts_repeated_quotes_once(spark, tmp_path):
    src = sample("sf0.001")
    folder = tmp_path / "quotes"
    os.makedirs(folder / "quotations.parquet")
    for name in ("vendor_master", "price_benchmarks", "material_categories"):
        pq.write_table(pq.read_table(f"{src}/{name}.parquet"), folder / f"{name}.parquet")
    quotes = pq.read_table(f"{src}/quotations.parquet")
    pieces = _split(quotes, "quote_id", 3) + [quotes.slice(0, 40)]
    for i, piece in enumerate(pieces):
        pq.write_table(piece, folder / "quotations.parquet" / f"part-{i:03d}.parquet")
    state = str(tmp_path / "spread")
    _run_in_steps(live.start_price_spread_by_category, spark, str(folder), state, steps=2)
    got = live.read_result(spark, state)
    model = ProcurementModel.load(spark, src)
    assert normalised(got.collect()) == normalised(model.price_spread.collect())


def test_order_merge_is_idempotent_and_tombstones_block_stale_versions(spark, tmp_path):
    table = live.orders_table(spark, str(tmp_path))
    categories = frame(spark, "material_categories", CATEGORIES)

    batch_ids = iter(range(10))

    def apply(rows):
        batch_id = next(batch_ids)
        table.append(live.order_versions(frame(spark, "po_feed", rows), categories), batch_id)
        table.compact(batch_id)

    def current():
        return sorted((r.po_id, r.quantity) for r in live.read_upserted_orders(spark, str(tmp_path)).collect())

    apply([order("A", 2, quantity=5), order("B", 1, quantity=3)])
    apply([order("A", 2, quantity=5), order("B", 1, quantity=3)])  # the same micro-batch replayed
    assert current() == [("A", 5), ("B", 3)]
    apply([order("B", 4, quantity=None), order("A", 1, quantity=9)])  # B's newest is invalid; A's row is stale
    assert current() == [("A", 5)]
    apply([order("B", 3, quantity=7)])  # an older valid version of B arrives late
    assert current() == [("A", 5)]
    apply([order("B", 5, quantity=8)])
    assert current() == [("A", 5), ("B", 8)]


def _lose_last_commit(state_dir) -> None:
    """Forget the last committed batch, as after a failure between its work and its commit.

    Spark then re-runs that batch with the same offsets. Only files this test's own
    job wrote are removed: the commit marker and its checksum.
    """
    commits = state_dir / "checkpoint" / "commits"
    last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    (commits / f".{last.name}.crc").unlink(missing_ok=True)


def test_replayed_micro_batch_is_counted_once(spark, feed_folder, tmp_path):
    report = live.PO_SUMMARY
    state = str(tmp_path / "replay")
    _run_in_steps(report.start, spark, feed_folder, state, steps=2)
    _lose_last_commit(tmp_path / "replay")
    _run_in_steps(report.start, spark, feed_folder, state, steps=2)
    got = live.read_result(spark, state)
    expected = po_summary(ProcurementModel.load(spark, feed_folder).purchase_orders)
    assert normalised(got.collect()) == normalised(expected.collect())


def test_replayed_micro_batch_leaves_inventory_unchanged(spark, feed_folder, tmp_path):
    state = str(tmp_path / "inv-replay")
    _run_in_steps(live.start_inventory_upsert, spark, feed_folder, state, steps=2)
    _lose_last_commit(tmp_path / "inv-replay")
    _run_in_steps(live.start_inventory_upsert, spark, feed_folder, state, steps=2)
    got = live.read_inventory(spark, state)
    expected = ProcurementModel.load(spark, feed_folder).inventory
    assert normalised(got.collect()) == normalised(expected.collect())


@pytest.mark.parametrize("step", ["append", "batch", "compact"])
def test_failure_between_steps_loses_and_repeats_nothing(spark, feed_folder, tmp_path, monkeypatch, step):
    """The job fails once in its third micro-batch, before or after the orders are stored."""
    report, state = live.PO_SUMMARY, str(tmp_path / "state")
    original, calls = getattr(live.KeyedTable, step), []

    def failing(self, *args):
        calls.append(step)
        if len(calls) == 3:
            raise RuntimeError("stopped here")
        return original(self, *args)

    monkeypatch.setattr(live.KeyedTable, step, failing)
    stopped = report.start(spark, feed_folder, state, max_files_per_trigger=1)
    with pytest.raises(Exception, match="stopped here"):
        stopped.awaitTermination()
    _run_in_steps(report.start, spark, feed_folder, state, steps=1)
    model = ProcurementModel.load(spark, feed_folder)
    assert normalised(live.read_result(spark, state).collect()) == normalised(po_summary(model.purchase_orders).collect())
    got = live.read_upserted_orders(spark, state)
    assert normalised(got.collect()) == normalised(model.purchase_orders.collect())


def test_small_batch_writes_only_its_own_rows(spark, tmp_path):
    table = live.orders_table(spark, str(tmp_path))
    categories = frame(spark, "material_categories", CATEGORIES)
    many = [order(f"P{i}", i) for i in range(2000)]
    for batch_id, rows in enumerate([many, [order("P7", 5000, quantity=1)]]):
        table.append(live.order_versions(frame(spark, "po_feed", rows), categories), batch_id)
        table.compact(batch_id)
    assert table.batch(1).count() == 1
    assert not (tmp_path / "orders" / "compacted").exists()
    assert table.current().count() == 2000
    assert table.current().filter("po_id = 'P7'").first().quantity == 1


@pytest.mark.parametrize("files", [0, 1])
def test_feed_without_rows_equals_batch(spark, tmp_path, files):
    src, folder = sample("sf0.001"), tmp_path / "source"
    os.makedirs(folder / "po_feed.parquet")
    for name in RAW_TABLES:
        if name != "po_feed":
            pq.write_table(pq.read_table(f"{src}/{name}.parquet"), folder / f"{name}.parquet")
    if files:
        pq.write_table(pq.read_table(f"{src}/po_feed.parquet").slice(0, 0), folder / "po_feed.parquet" / "part-0.parquet")
    model = ProcurementModel.load(spark, str(folder))
    for report, expected in [(live.ON_TIME_BY_CATEGORY, planning.on_time_by_category(model.purchase_orders, model.categories)),
                             (live.MONTHLY_PO_ACTIVITY, planning.monthly_po_activity(model.purchase_orders)),
                             (live.PO_SUMMARY, po_summary(model.purchase_orders)),
                             (live.VENDOR_SCORECARDS, model.scorecards)]:
        got = report.run(spark, str(folder), state=str(tmp_path / report.name))
        assert normalised(got.collect()) == normalised(expected.collect())


def test_overdue_orders_equal_batch(spark, feed_folder, tmp_path):
    state = str(tmp_path / "overdue")
    _run_in_steps(live.start_overdue_orders, spark, feed_folder, state)
    today = max(row["loaded_at"] for row in pq.read_table(f"{feed_folder}/po_feed.parquet", columns=["loaded_at"]).to_pylist())
    expected = lateness.overdue_orders(ProcurementModel.load(spark, feed_folder).purchase_orders, today.date())
    assert expected.count() > 0
    assert normalised(live.read_result(spark, state).collect()) == normalised(expected.collect())


def test_alerts_come_with_time_and_go_with_late_receipts(spark, tmp_path):
    """Orders made up for the test: all are promised for 11 January."""
    folder, state = tmp_path / "feed", str(tmp_path / "state")
    frame(spark, "material_categories", CATEGORIES).write.parquet(str(folder / "material_categories.parquet"))

    def arrive(day: int, *rows: dict) -> dict[str, int]:
        at = dt.datetime(2024, 1, day, 23, 59)
        frame(spark, "po_feed", [{**row, "loaded_at": at} for row in rows]).coalesce(1) \
            .write.mode("append").parquet(str(folder / "po_feed.parquet"))
        live.start_overdue_orders(spark, str(folder), state).awaitTermination()
        return {r.po_id: r.days_late for r in live.read_result(spark, state).collect()}

    placed = [order(name, seq, actual_date=None) for seq, name in enumerate("abc", 1)]
    assert arrive(2, *placed) == {}
    assert arrive(11, order("d", 10, order_date=dt.date(2024, 1, 10), actual_date=None)) == {}
    assert arrive(13, order("d", 11, order_date=dt.date(2024, 1, 10), actual_date=None)) == {"a": 2, "b": 2, "c": 2}
    # One was received in time after all, one late; an old version of the first arrives again.
    assert arrive(14, order("a", 12, actual_date=dt.date(2024, 1, 11)), order("b", 13, actual_date=dt.date(2024, 1, 12)),
                  placed[0]) == {"b": 1, "c": 3}
    assert arrive(12, placed[0], placed[1]) == {"b": 1, "c": 3}
