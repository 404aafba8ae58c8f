"""Procurement analytics on Spark.

Turns the raw feeds of an engineering contractor's procurement systems (a change
feed of purchase orders, stock counts, vendor quotations, vendor ratings and the
master tables) into a procurement model -- current orders, evaluated quotations,
goods receipts, vendor scorecards -- and the reports, KPI tables, BI extracts and
continuously refreshed views built on it.

Every job is a composition of DataFrame operations, so Catalyst plans it and the
work is spread over the cluster; nothing is pulled through the Spark driver.
"""

__all__ = ["config", "schemas"]
