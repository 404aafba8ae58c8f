"""Continuously refreshed reports and incrementally maintained model tables.

Each job is a Structured Streaming query:

* the orders and inventory tables are kept current by appending each
  micro-batch to keyed tables of the newest order versions, current stock counts
  and receipts (``procura.streaming.tables``);
* aggregate reports add the signed contributions of the orders a micro-batch
  changes to running sums over a small key space (categories, months, one
  summary row, vendors) and write the finished report after every trigger;
* overdue orders are listed anew after every trigger, by the stored order
  versions and the latest day the feed has reached;
* the quotation price spread deduplicates quote ids in Spark's streaming state
  and aggregates in complete mode.

State, offsets and outputs live under a job folder on shared storage, so a
stopped job resumes exactly where it left off. Each trigger writes its report
into a new folder ``<state>/results/<batch id>-<token>``; readers take the
newest complete one, and a job removes only the result folders it wrote itself
since it started. ``start_*`` functions return the
running query; the report functions run until the input available now has been
processed and return the refreshed result.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from procura.config import DEFAULT_RULES, Rules
from procura.operators import derive, lateness, planning, pricing
from procura.functions.rounding import pct
from procura.operators.derive import is_valid_order, order_columns
from procura.operators.inventory import replenishment_alerts
from procura.operators.orders import po_summary_from_sums
from procura.schemas import INVENTORY, PURCHASE_ORDERS, RAW_SCHEMAS
from procura.sources.paths import exists, job_folder, list_children, remove_own_output
from procura.sources.tables import read_table
from procura.streaming.sources import read_feed_stream
from procura.streaming.tables import KeyedTable, complete_folders

Trigger = dict


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(stream: DataFrame, mode: str, on_batch: Callable[[DataFrame, int], None], state: str,
           trigger: Trigger | None, name: str) -> StreamingQuery:
    return (stream.writeStream.outputMode(mode).foreachBatch(on_batch)
            .option("checkpointLocation", f"{state}/checkpoint").queryName(name)
            .trigger(**(trigger or {"availableNow": True})).start())


def _result_writer(spark: SparkSession, state: str) -> Callable[[DataFrame, int], None]:
    """Writes each trigger's report to a new folder, then drops the one this run wrote before."""
    token = uuid.uuid4().hex[:8]
    own: list[str] = []

    def write(result: DataFrame, batch_id: int) -> None:
        path = f"{state}/results/{batch_id:012d}-{token}"
        result.write.mode("errorifexists").parquet(path)
        for earlier in own:
            remove_own_output(spark, earlier)
        own[:] = [path]
    return write


def read_result(spark: SparkSession, state: str) -> DataFrame:
    """The newest complete report written by the streaming job with state folder `state`."""
    results = f"{state}/results"
    if exists(spark, results):
        for name in sorted(list_children(spark, results), reverse=True):
            if exists(spark, f"{results}/{name}/_SUCCESS"):
                return spark.read.parquet(f"{results}/{name}")
    raise FileNotFoundError(f"no finished result under {state}")


def _finish_batch(batch: DataFrame, batch_id: int, finish: Callable[[DataFrame], DataFrame],
                  write: Callable[[DataFrame, int], None]) -> None:
    """Compute the whole micro-batch once (every state partition commits), then finish and write it.

    The batch is the complete output of a streaming aggregation over a small
    key space, so caching it is cheap.
    """
    batch = batch.persist()
    try:
        batch.count()
        write(finish(batch), batch_id)
    finally:
        batch.unpersist()


# Stored order versions: the order columns, the version's feed_seq, and valid = 0
# for an order whose newest version fails validation (a tombstone with null
# order columns, so a late older version cannot bring the order back).
ORDER_VERSIONS = T.StructType(PURCHASE_ORDERS.fields + [
    T.StructField("feed_seq", T.LongType()), T.StructField("valid", T.IntegerType())])
# Stored current stock count of each order.
CURRENT_COUNTS = T.StructType([
    T.StructField("po_id", T.StringType()), T.StructField("count_id", T.LongType()),
    T.StructField("counted_at", T.TimestampType()), T.StructField("system_qty", T.LongType()),
    T.StructField("issued_qty", T.LongType())])
# Stored goods receipts: valid = 0 for an order that has none since that micro-batch.
RECEIPTS = T.StructType(INVENTORY.fields + [
    T.StructField("batch", T.LongType()), T.StructField("valid", T.IntegerType())])

# The latest arrival time that a feed has reached.
CLOCK = T.StructType([T.StructField("feed", T.StringType()), T.StructField("reached", T.TimestampType())])


def newest_order() -> list:
    return [F.col("feed_seq").desc()]


def newest_count() -> list:
    return [F.col("counted_at").desc(), F.col("count_id").desc()]


def newest_receipt() -> list:
    return [F.col("batch").desc()]


def orders_table(spark: SparkSession, state: str) -> KeyedTable:
    return KeyedTable(spark, f"{state}/orders", ORDER_VERSIONS, "po_id", newest_order)


def receipts_table(spark: SparkSession, state: str) -> KeyedTable:
    return KeyedTable(spark, f"{state}/inventory", RECEIPTS, "po_id", newest_receipt)


def order_versions(feed_rows: DataFrame, categories: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Order-version rows of po_feed rows: derived columns when valid, else a tombstone."""
    rows = feed_rows.select(*derive.ORDER_FEED_COLUMNS).withColumn("_seq", F.col("feed_seq"))
    valid = order_columns(rows, categories, rules.as_of).select(
        *PURCHASE_ORDERS.fieldNames(), F.col("_seq").alias("feed_seq"), F.lit(1).alias("valid"))
    dead = rows.filter(~is_valid_order()).select(
        "po_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in PURCHASE_ORDERS.fields[1:]],
        "feed_seq", F.lit(0).alias("valid"))
    return valid.unionByName(dead)


# Signed contributions of changed orders -------------------------------------------

def _s(col) -> F.Column:
    return F.sum(F.col("sign") * col)


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.col("sign")).otherwise(0))


def signed_changes(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Signed order rows of the orders whose version an arriving batch makes newer.

    `incoming` holds one order-version row per po_id (the batch's newest),
    `stored` the stored versions of the same orders. For each order whose new
    feed_seq is greater, the old version leaves with sign -1 and the new one
    enters with sign +1; tombstones (invalid versions) contribute nothing.
    Repeated rows and stale versions give no row at all.
    """
    both = incoming.withColumn("sign", F.lit(1)).unionByName(stored.withColumn("sign", F.lit(-1)))
    order = Window.partitionBy("po_id")
    new = F.max(F.when(F.col("sign") == 1, F.col("feed_seq"))).over(order)
    old = F.max(F.when(F.col("sign") == -1, F.col("feed_seq"))).over(order)
    return both.withColumn("_newer", old.isNull() | (new > old)) \
        .filter(F.col("_newer") & (F.col("valid") == 1)).drop("_newer")


class _Report:
    """A streaming report: signed sums per key over the current order versions.

    Each micro-batch stores its order versions, adds the signed contributions of
    the orders it changes to the running sums of the batch before, and writes the
    new sums to ``<state>/sums/<batch id>-<token>``. A replayed batch compares its
    orders with those stored before it, or finds its sums already written, so
    nothing is counted twice. Everything runs as built-in DataFrame operations.
    """

    def __init__(self, name: str, keys: Callable[[], list], sums: Callable[[], list],
                 finish: Callable[[SparkSession, str, DataFrame, Rules], DataFrame]):
        self.name, self.keys, self.sums, self.finish = name, keys, sums, finish

    def totals(self, changes: DataFrame) -> DataFrame:
        return changes.groupBy(*self.keys()).agg(*self.sums())

    def start(self, spark: SparkSession, folder: str, state: str, rules: Rules = DEFAULT_RULES,
              trigger: Trigger | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
        feed = read_feed_stream(spark, folder, "po_feed", max_files_per_trigger)
        categories = read_table(spark, folder, "material_categories")
        orders, sums_root = orders_table(spark, state), f"{state}/sums"
        write = _result_writer(spark, state)
        token = uuid.uuid4().hex[:8]
        own: list[str] = []

        def running_sums(batch_id: int) -> str:
            written = complete_folders(spark, sums_root, before=batch_id + 1)
            if batch_id in written:
                return written[batch_id]  # a replayed batch: its sums are already in
            incoming = orders.batch(batch_id)
            sums = self.totals(signed_changes(incoming, orders.current(before=batch_id, keys=incoming)))
            if written:
                n_keys = len(self.keys())
                key_names, sum_names = sums.columns[:n_keys], sums.columns[n_keys:]
                sums = spark.read.parquet(written[max(written)]).unionByName(sums) \
                    .groupBy(*key_names).agg(*[F.sum(c).alias(c) for c in sum_names])
            path = f"{sums_root}/{batch_id:012d}-{token}"
            sums.write.mode("errorifexists").parquet(path)
            for earlier_own in own[:-1]:  # the last one is what a replay of this batch adds to
                remove_own_output(spark, earlier_own)
            own[:] = [*own[-1:], path]
            return path

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            try:
                orders.append(order_versions(batch, categories, rules), batch_id)
            finally:
                batch.unpersist()
            write(self.finish(spark, folder, spark.read.parquet(running_sums(batch_id)), rules), batch_id)
            orders.compact(batch_id)
        return _start(feed.select(*derive.ORDER_FEED_COLUMNS), "append", on_batch, state, trigger, self.name)

    def run(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES,
            state: str | None = None) -> DataFrame:
        state = state or job_folder(spark, self.name, folder, rules)
        _run(self.start(spark, folder, state, rules))
        if exists(spark, f"{state}/results"):
            return read_result(spark, state)
        # No file has arrived yet: the report over no orders.
        none = spark.createDataFrame([], T.StructType(ORDER_VERSIONS.fields + [T.StructField("sign", T.IntegerType())]))
        return self.finish(spark, folder, self.totals(none), rules)


def _finish_on_time_by_category(spark, folder, sums, rules):
    counts = sums.filter(F.col("total_pos") > 0).withColumn(
        "on_time_rate_pct", pct(F.col("on_time_pos"), F.col("total_pos")))
    return planning.on_time_by_category_from_counts(
        counts, read_table(spark, folder, "material_categories"))


def _finish_monthly(spark, folder, sums, rules):
    return planning.monthly_po_activity_from_sums(sums.filter(F.col("pos_raised") > 0))


def _finish_po_summary(spark, folder, sums, rules):
    spend = F.when(F.col("total_pos") > 0, F.col("total_spend_inr"))
    counts = ["total_pos", "on_time_deliveries", "three_way_pass", "amended_pos", "received"]
    return po_summary_from_sums(sums.na.fill(0, counts).withColumn("total_spend_inr", spend))


def _finish_scorecards(spark, folder, sums, rules):
    vendors = read_table(spark, folder, "vendor_master")
    ratings = derive.current_ratings(read_table(spark, folder, "vendor_ratings"))
    counts = sums.filter(F.col("_orders") > 0)
    stats = derive.delivery_stats(vendors, counts, ratings)
    return derive.scorecard_columns(vendors, stats, ratings, rules.scoring)


ON_TIME_BY_CATEGORY = _Report(
    "stream_on_time_by_category", lambda: ["cat_id"],
    lambda: [F.sum("sign").alias("total_pos"), _s(F.col("on_time")).alias("on_time_pos")],
    _finish_on_time_by_category)

MONTHLY_PO_ACTIVITY = _Report(
    "stream_monthly_po_activity", lambda: [F.date_format("order_date", planning.MONTH).alias("month")],
    lambda: [F.sum("sign").alias("pos_raised"), _s(F.col("total_value_inr")).alias("total_value_inr")],
    _finish_monthly)

PO_SUMMARY = _Report(
    "stream_po_summary", lambda: [],
    lambda: [F.sum("sign").alias("total_pos"),
             _count_if(F.col("on_time") == 1).alias("on_time_deliveries"),
             _count_if(F.col("three_way_match") == "Pass").alias("three_way_pass"),
             _count_if(F.col("amended") == 1).alias("amended_pos"),
             _s(F.datediff("actual_date", "order_date")).alias("lead_days"),
             _count_if(F.col("actual_date").isNotNull()).alias("received"),
             _s(F.col("total_value_inr")).alias("total_spend_inr")],
    _finish_po_summary)

VENDOR_SCORECARDS = _Report(
    "stream_vendor_scorecards", lambda: ["vendor_id"],
    lambda: [F.sum("sign").alias("_orders"), _s(F.col("on_time")).alias("_on_time")],
    _finish_scorecards)


def stream_on_time_by_category(spark: SparkSession, folder: str,
                               rules: Rules = DEFAULT_RULES) -> DataFrame:
    """On-time rate per category, refreshed from the order feed stream."""
    return ON_TIME_BY_CATEGORY.run(spark, folder, rules)


def stream_monthly_po_activity(spark: SparkSession, folder: str,
                               rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Monthly order count and value, refreshed as orders (including late ones) arrive."""
    return MONTHLY_PO_ACTIVITY.run(spark, folder, rules)


def stream_po_summary(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One-row order dashboard, refreshed from the order feed stream."""
    return PO_SUMMARY.run(spark, folder, rules)


def stream_vendor_scorecards(spark: SparkSession, folder: str,
                             rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Vendor scorecards refreshed as orders arrive; vendor master and ratings read whole."""
    return VENDOR_SCORECARDS.run(spark, folder, rules)


# Quotations -------------------------------------------------------------------------

def start_price_spread_by_category(spark: SparkSession, folder: str, state: str,
                                   rules: Rules = DEFAULT_RULES, trigger: Trigger | None = None,
                                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    quotes = read_feed_stream(spark, folder, "quotations", max_files_per_trigger)
    vendors = read_table(spark, folder, "vendor_master")
    benchmarks = read_table(spark, folder, "price_benchmarks")
    categories = read_table(spark, folder, "material_categories")
    # Copies share a quote_id; the state store remembers the ids already counted.
    unique = quotes.dropDuplicates(["quote_id"])
    evaluated = derive.evaluate_quotations(unique, vendors, benchmarks, rules.quotations)
    stats = pricing.category_price_stats(evaluated)
    write = _result_writer(spark, state)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _finish_batch(batch, batch_id, lambda b: pricing.price_spread_from_stats(b, categories), write)
    return _start(stats, "complete", on_batch, state, trigger, "stream_price_spread_by_category")


def stream_price_spread_by_category(spark: SparkSession, folder: str,
                                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Category price spread and selected-price saving, refreshed as quotations arrive."""
    state = job_folder(spark, "stream_price_spread_by_category", folder, rules)
    _run(start_price_spread_by_category(spark, folder, state, rules))
    return read_result(spark, state)


# Incrementally maintained tables -------------------------------------------------------

def start_po_upsert(spark: SparkSession, folder: str, state: str, rules: Rules = DEFAULT_RULES,
                    trigger: Trigger | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the table ``<state>/orders`` equal to the derived orders of everything read so far.

    Each micro-batch is added to the stored versions, of which the newest
    feed_seq counts, with built-in operations only: no streaming state is needed
    because the table itself remembers each order's newest version.
    """
    feed = read_feed_stream(spark, folder, "po_feed", max_files_per_trigger)
    categories = read_table(spark, folder, "material_categories")
    orders = orders_table(spark, state)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            orders.append(order_versions(batch, categories, rules), batch_id)
        finally:
            batch.unpersist()
        orders.compact(batch_id)
    return _start(feed.select(*derive.ORDER_FEED_COLUMNS), "append", on_batch, state, trigger,
                  "incremental_po_upsert")


def read_upserted_orders(spark: SparkSession, state: str) -> DataFrame:
    """The current orders kept by ``start_po_upsert`` under `state`."""
    return orders_table(spark, state).current().filter(F.col("valid") == 1).select(*PURCHASE_ORDERS.fieldNames())


def incremental_po_upsert(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The orders table kept by streaming upserts, after the feed available now is read."""
    state = job_folder(spark, "incremental_po_upsert", folder, rules)
    _run(start_po_upsert(spark, folder, state, rules))
    return read_upserted_orders(spark, state)


def start_overdue_orders(spark: SparkSession, folder: str, state: str, rules: Rules = DEFAULT_RULES,
                         trigger: Trigger | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """List the overdue orders after every micro-batch, as of the latest day that the feed has reached.

    An order becomes overdue as other orders' rows move that day on, without a row of its own. Its newest version
    alone counts, so the alert goes when a newer or late row shows that the order was received in time.
    """
    feed = read_feed_stream(spark, folder, "po_feed", max_files_per_trigger)
    categories = read_table(spark, folder, "material_categories")
    orders = orders_table(spark, state)
    clock = KeyedTable(spark, f"{state}/clock", CLOCK, "feed", lambda: [F.col("reached").desc()])
    write = _result_writer(spark, state)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            orders.append(order_versions(batch, categories, rules), batch_id)
            clock.append(batch.groupBy(F.lit("po_feed").alias("feed")).agg(F.max("loaded_at").alias("reached")), batch_id)
        finally:
            batch.unpersist()
        reached = clock.current().select(F.unix_seconds("reached")).first()  # one row, whatever the feed's size
        if reached:
            today = dt.datetime.fromtimestamp(reached[0], dt.timezone.utc).date()
            write(lateness.overdue_orders(orders.current().where("valid = 1"), today), batch_id)
        for table in (orders, clock):
            table.compact(batch_id)
    return _start(feed.select(*derive.ORDER_FEED_COLUMNS, "loaded_at"), "append", on_batch, state, trigger,
                  "stream_overdue_orders")


def stream_overdue_orders(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Orders whose promised date has passed without a receipt, after the feed available now is read."""
    state = job_folder(spark, "stream_overdue_orders", folder, rules)
    _run(start_overdue_orders(spark, folder, state, rules))
    if exists(spark, f"{state}/results"):
        return read_result(spark, state)
    return lateness.overdue_orders(spark.createDataFrame([], PURCHASE_ORDERS), rules.as_of)  # nothing has arrived yet


def start_inventory_upsert(spark: SparkSession, folder: str, state: str,
                           rules: Rules = DEFAULT_RULES, trigger: Trigger | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``<state>/inventory`` equal to the goods receipts derived from everything read so far.

    Both feeds arrive in one stream. Each micro-batch adds its order versions
    and stock counts to keyed tables of the newest version and the current
    count per order, then re-derives the receipts of just the orders it touched
    and stores them, or marks those that no longer qualify. Every step is
    idempotent, so a replayed micro-batch changes nothing.
    """
    order_cols = derive.ORDER_FEED_COLUMNS
    count_cols = ["count_id", "counted_at", "system_qty", "issued_qty"]
    feed = read_feed_stream(spark, folder, "po_feed", max_files_per_trigger)
    counts = read_feed_stream(spark, folder, "stock_counts", max_files_per_trigger)
    orders_in = feed.select(F.lit("order").alias("kind"), *order_cols,
                            *[F.lit(None).cast(CURRENT_COUNTS[c].dataType).alias(c) for c in count_cols])
    counts_in = counts.select(F.lit("count").alias("kind"), "po_id",
                              *[F.lit(None).cast(RAW_SCHEMAS["po_feed"][c].dataType).alias(c)
                                for c in order_cols if c != "po_id"], *count_cols)
    categories = read_table(spark, folder, "material_categories")
    orders, receipts = orders_table(spark, state), receipts_table(spark, state)
    stock = KeyedTable(spark, f"{state}/counts", CURRENT_COUNTS, "po_id", newest_count)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            orders.append(order_versions(batch.filter(F.col("kind") == "order"), categories, rules), batch_id)
            stock.append(batch.filter((F.col("kind") == "count") & F.col("issued_qty").isNotNull()), batch_id)
            touched = batch.select("po_id").distinct()
            closed = orders.current(keys=touched).filter((F.col("valid") == 1) & (F.col("status") == "Closed")) \
                .select("po_id", "cat_id", "project_id", "actual_date", "quantity", "unit")
            counted = stock.current(keys=touched).select("po_id", "system_qty", "issued_qty")
            derived = derive.inventory_columns(closed.join(counted, "po_id"), rules.inventory)
            receipts.append(touched.join(derived, "po_id", "left").select(
                *INVENTORY.fieldNames(), F.lit(batch_id).cast("long").alias("batch"),
                F.col("inv_id").isNotNull().cast("int").alias("valid")), batch_id)
        finally:
            batch.unpersist()
        for table in (orders, stock, receipts):
            table.compact(batch_id)
    return _start(orders_in.unionByName(counts_in), "append", on_batch, state, trigger,
                  "incremental_inventory_upsert")


def incremental_inventory_upsert(spark: SparkSession, folder: str,
                                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The inventory table kept by streaming upserts, after both feeds available now are read."""
    state = job_folder(spark, "incremental_inventory_upsert", folder, rules)
    _run(start_inventory_upsert(spark, folder, state, rules))
    return read_inventory(spark, state)


def read_inventory(spark: SparkSession, state: str) -> DataFrame:
    """The current goods receipts kept by ``start_inventory_upsert`` under `state`."""
    return receipts_table(spark, state).current().filter(F.col("valid") == 1).select(*INVENTORY.fieldNames())


def stream_replenishment_alerts(spark: SparkSession, folder: str,
                                rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Receipts needing replenishment over the streaming-maintained inventory table."""
    inventory = incremental_inventory_upsert(spark, folder, rules)
    return replenishment_alerts(inventory, read_table(spark, folder, "projects"),
                                read_table(spark, folder, "material_categories"))
