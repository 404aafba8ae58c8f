"""Suppliers behind several registrations, on hand-made rows (all made up for the tests)."""

from __future__ import annotations

import random
from decimal import Decimal as D

import pytest

from procura.operators import suppliers
from procura.plans.model import ProcurementModel
from procura.plans.storage import materialize

from .tables import order, raw


def _suppliers(spark, vendors, orders=()) -> dict[str, tuple]:
    m = ProcurementModel(raw(spark, vendors=[(v, name, "MC01", None, gstin, 0) for v, name, gstin in vendors],
                             po_feed=list(orders)))
    found = suppliers.consolidate_vendors(m.vendors, m.purchase_orders, materialize)
    return {r.vendor_id: tuple(r)[1:] for r in found.collect()}


def test_registrations_are_linked_by_name_or_tax_number(spark):
    vendors = [("A", " Alpha  Metals ", "G1"), ("B", "ALPHA metals", "G2"), ("C", "Gamma", " g2 "),
               ("D", "G1", None), ("E", "", None), ("F", "  ", "  "), ("G", "alpha-metals", ""), ("H", "Eta", None)]
    orders = [order("1", 1, vendor_id="A"), order("2", 2, vendor_id="C"), order("3", 3, vendor_id="C", actual_date=None),
              order("4", 4, vendor_id="H"), order("5", 5, vendor_id="unknown")]
    found = _suppliers(spark, vendors, orders)
    joined, alone = ("A", 3, D("3000.00")), (1, D("0.00"))
    assert found == {"A": joined, "B": joined, "C": joined, "D": ("D", *alone), "E": ("E", *alone), "F": ("F", *alone),
                     "G": ("G", *alone), "H": ("H", 1, D("1000.00"))}


@pytest.mark.parametrize("order_of_ids", ["rising", "shuffled"])
def test_long_chains_are_one_group(spark, order_of_ids):
    ids = [f"{i:03}" for i in range(60)]
    if order_of_ids == "shuffled":
        random.Random(3).shuffle(ids)
    links = spark.createDataFrame(list(zip(ids, ids[1:])) + [("x", "y"), ("z", "z")], "a string, b string")
    found = dict(map(tuple, suppliers.linked_groups(links, materialize).collect()))
    assert found == {**{i: "000" for i in ids}, "x": "x", "y": "x"}
