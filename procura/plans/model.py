"""The procurement model: raw feeds in, derived tables out, built lazily.

A ``ProcurementModel`` holds the raw tables of one source and derives each
model table the first time it is asked for. Every derived table is a lazy
DataFrame; jobs that reuse a table several times call ``materialize`` (see
``procura.plans.storage``) to compute it once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.config import DEFAULT_RULES, Rules
from procura.operators import derive, extracts, pricing, vendors
from procura.sources.tables import RawTables, load_raw_tables


class ProcurementModel:
    def __init__(self, raw: RawTables, rules: Rules = DEFAULT_RULES):
        self.raw = raw
        self.rules = rules

    @classmethod
    def load(cls, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> "ProcurementModel":
        return cls(load_raw_tables(spark, folder), rules)

    @property
    def spark(self) -> SparkSession:
        return self.raw.po_feed.sparkSession

    # Dimensions, as delivered.
    @property
    def categories(self) -> DataFrame:
        return self.raw.material_categories

    @property
    def projects(self) -> DataFrame:
        return self.raw.projects

    @property
    def vendors(self) -> DataFrame:
        return self.raw.vendor_master

    # Derived tables.
    @cached_property
    def purchase_orders(self) -> DataFrame:
        return derive.derive_purchase_orders(self.raw.po_feed, self.categories, self.rules.as_of)

    @cached_property
    def po_quarantine(self) -> DataFrame:
        return derive.quarantine_po_feed(self.raw.po_feed)

    @cached_property
    def quotations(self) -> DataFrame:
        return derive.evaluate_quotations(self.raw.quotations, self.vendors,
                                          self.raw.price_benchmarks, self.rules.quotations)

    @cached_property
    def dated_quotations(self) -> DataFrame:
        """Evaluated quotations with the day they were made."""
        return derive.evaluate_quotations(self.raw.quotations, self.vendors, self.raw.price_benchmarks,
                                          self.rules.quotations, keep=("quoted_on",))

    @cached_property
    def inventory(self) -> DataFrame:
        return derive.derive_inventory(self.purchase_orders, self.raw.stock_counts,
                                       self.rules.inventory)

    @cached_property
    def ratings(self) -> DataFrame:
        return derive.current_ratings(self.raw.vendor_ratings)

    @cached_property
    def vendor_activity(self) -> DataFrame:
        """Orders, spend and on-time orders per vendor: one small row each, for scorecards and reports beside them."""
        return vendors.order_activity_by_vendor(self.purchase_orders)

    @cached_property
    def delivery_stats(self) -> DataFrame:
        counts = self.vendor_activity.select("vendor_id", F.col("po_count").alias("_orders"), "_on_time")
        return derive.delivery_stats(self.vendors, counts, self.ratings)

    @cached_property
    def scorecards(self) -> DataFrame:
        return derive.scorecard_columns(self.vendors, self.delivery_stats, self.ratings,
                                        self.rules.scoring)

    # Shared intermediate results.
    @cached_property
    def known_orders(self) -> DataFrame:
        return extracts.known_orders(self.purchase_orders, self.projects, self.vendors,
                                     self.categories)

    @cached_property
    def price_spread(self) -> DataFrame:
        return pricing.price_spread_by_category(self.quotations, self.categories)

    @cached_property
    def price_quotes(self) -> DataFrame:
        """Quotes of known vendors and categories, as in the price-benchmarking extract."""
        return extracts.price_benchmarking_rows(self.quotations, self.vendors, self.categories)

    @cached_property
    def inventory_flow(self) -> DataFrame:
        return extracts.inventory_flow_rows(self.inventory, self.projects, self.categories,
                                            self.rules.inventory)
