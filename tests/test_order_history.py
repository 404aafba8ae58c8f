"""The audit trail of order versions, with expected values worked out by hand."""

from __future__ import annotations

from procura.operators.orders import order_change_history

from .tables import D, frame, order


def test_versions_changes_and_values(spark):
    rows = [order("A", 7, quantity=12, vendor_id=None), order("A", 3), order("A", 3),
            order("A", 9, quantity=None, vendor_id=None), order("B", 5)]
    got = {r.feed_seq: tuple(r) for r in order_change_history(frame(spark, "po_feed", rows)).collect()}
    assert got == {
        3: ("A", 3, 1, 7, D("1000.00"), None, []),
        7: ("A", 7, 2, 9, D("1200.00"), D("200.00"), ["quantity", "vendor_id"]),
        9: ("A", 9, 3, None, None, None, ["quantity"]),
        5: ("B", 5, 1, None, D("1000.00"), None, []),
    }
