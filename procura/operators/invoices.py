"""Supplier invoices: matched with orders and goods receipts, and scheduled for payment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.functions.rounding import round_half_up
from procura.operators.asof import latest_by_day, most_recent
from procura.operators.versions import latest_per_key
from procura.schemas import SUM_MONEY

ADVANCE = "Advance 30%"


def received_quantities(stock_counts: DataFrame) -> DataFrame:
    """Goods received per order: the stock system's quantity at the latest count (later count_id on a tie)."""
    newest_first = [F.col("counted_at").desc(), F.col("count_id").desc()]
    return latest_per_key(stock_counts.select("po_id", "counted_at", "count_id", "system_qty"), ["po_id"], newest_first) \
        .select("po_id", F.col("system_qty").alias("received_qty"))


def distinct_lines(invoice_lines: DataFrame) -> DataFrame:
    """Each invoice line once; lines sharing invoice_no and line_no are copies.

    Copies bill the same order, so one shuffle by order serves both this and sums per order.
    """
    return invoice_lines.repartition("po_id").dropDuplicates(["po_id", "invoice_no", "line_no"])


def _complete_sum(column: str) -> Column:
    """Sum over all rows, or null if any of them lacks the value."""
    return F.when(F.count(column) == F.count(F.lit(1)), F.sum(column))


def reconcile_invoices(purchase_orders: DataFrame, stock_counts: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Three-way match per order, computed from the order, its receipt and its invoice lines.

    Orders without invoices and invoices without an order keep their rows. Credit notes count as negative amounts.
    """
    billed = distinct_lines(invoice_lines).groupBy("po_id").agg(
        _complete_sum("quantity").alias("invoiced_qty"),
        _complete_sum("amount_inr").cast(SUM_MONEY).alias("invoiced_inr"), F.lit(True).alias("billed"))
    orders = purchase_orders.select("po_id", "vendor_id", F.col("quantity").alias("ordered_qty"),
                                    F.col("total_value_inr").alias("order_value_inr"), "actual_date",
                                    F.lit(True).alias("ordered"))
    same = (F.col("ordered_qty") == F.col("received_qty")) & (F.col("ordered_qty") == F.col("invoiced_qty")) \
        & (F.col("order_value_inr") == F.col("invoiced_inr"))
    result = F.when(F.col("ordered").isNull(), "No Order").when(F.col("actual_date").isNull(), "Not Received") \
        .when(F.col("billed").isNull(), "Not Invoiced").when(same, "Pass").otherwise("Fail")
    return orders.join(billed, "po_id", "full").join(received_quantities(stock_counts), "po_id", "left").select(
        "po_id", "vendor_id", "ordered_qty", "received_qty", "invoiced_qty", "order_value_inr", "invoiced_inr",
        result.alias("result"))


def schedule_payments(orders: DataFrame, invoice_lines: DataFrame, quotations: DataFrame) -> DataFrame:
    """What falls due per vendor and day for `orders`, those whose documents match.

    Their terms are those of the vendor's latest quotation by the order date: `quotations` are evaluated ones with
    their `quoted_on`. Without terms the due date is null.
    """
    terms = latest_by_day(quotations.where("payment_terms IS NOT NULL"), ["vendor_id"], "quoted_on",
                          F.min(F.struct("quote_id", "payment_terms")))
    with_terms = most_recent(orders, terms, ["vendor_id"], "order_date")
    lines = distinct_lines(invoice_lines).select("po_id", "invoice_no", "invoiced_on", "amount_inr") \
        .join(with_terms, "po_id")
    term, amount = F.col("latest.payment_terms"), F.col("amount_inr")
    days = F.regexp_extract(term, r"^(\d+) days$", 1).try_cast("int")
    advance = round_half_up(amount * F.lit(3) / F.lit(10), 2, 18)

    def part(due_on: Column, due: Column) -> Column:
        return F.struct(due_on.alias("due_on"), due.cast("decimal(18,2)").alias("due"))
    parts = F.when(term == ADVANCE, F.array(part(F.col("order_date"), advance),
                                            part(F.col("invoiced_on"), amount - advance))) \
        .otherwise(F.array(part(F.date_add("invoiced_on", days), amount)))
    # Invoices are counted after a grouping by invoice, so a vendor with very many is summed by many tasks first.
    by_invoice = lines.select("vendor_id", "invoice_no", F.explode(parts).alias("part")) \
        .groupBy("vendor_id", "part.due_on", "invoice_no").agg(F.sum("part.due").alias("due"))
    return by_invoice.groupBy("vendor_id", "due_on").agg(
        F.sum("due").cast(SUM_MONEY).alias("due_inr"), F.count(F.lit(1)).alias("invoices"))


# Reference SQL (DuckDB dialect) over the raw tables and the model tables.
RECONCILE_INVOICES_SQL = """
SELECT coalesce(o.po_id, l.po_id) AS po_id, o.vendor_id, o.quantity AS ordered_qty, c.system_qty AS received_qty,
  CAST(l.invoiced_qty AS BIGINT) AS invoiced_qty, o.total_value_inr AS order_value_inr, l.invoiced_inr,
  CASE WHEN o.po_id IS NULL THEN 'No Order' WHEN o.actual_date IS NULL THEN 'Not Received'
       WHEN l.po_id IS NULL THEN 'Not Invoiced'
       WHEN o.quantity = c.system_qty AND o.quantity = l.invoiced_qty AND o.total_value_inr = l.invoiced_inr THEN 'Pass'
       ELSE 'Fail' END AS result
FROM purchase_orders o
FULL JOIN (SELECT po_id, CASE WHEN count(quantity) = count(*) THEN sum(quantity) END AS invoiced_qty,
                  CASE WHEN count(amount_inr) = count(*) THEN sum(amount_inr) END AS invoiced_inr
           FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY po_id) l ON o.po_id = l.po_id
LEFT JOIN (SELECT po_id, arg_max(system_qty, (counted_at, count_id)) AS system_qty FROM stock_counts GROUP BY po_id) c
  ON coalesce(o.po_id, l.po_id) = c.po_id"""

SCHEDULE_PAYMENTS_SQL = f"""
SELECT vendor_id, due_on, CAST(sum(due) AS DECIMAL(38,2)) AS due_inr, count(DISTINCT invoice_no) AS invoices FROM (
  SELECT o.vendor_id, l.invoice_no, unnest(CASE
    WHEN o.payment_terms = '{ADVANCE}' THEN [
      {{'due_on': o.order_date, 'due': CAST(round(l.amount_inr * 0.3, 2) AS DECIMAL(18,2))}},
      {{'due_on': l.invoiced_on, 'due': CAST(l.amount_inr - round(l.amount_inr * 0.3, 2) AS DECIMAL(18,2))}}]
    ELSE [{{'due_on': CAST(l.invoiced_on + CAST(left(o.payment_terms, 2) AS INTEGER) AS DATE),
           'due': l.amount_inr}}] END, recursive := true)
  FROM (SELECT DISTINCT * FROM invoice_lines) l JOIN (
    SELECT p.po_id, p.vendor_id, p.order_date, (
      SELECT arg_min(q.payment_terms, (-epoch(d.quoted_on), q.quote_id))
      FROM vendor_quotations q JOIN quotations d ON q.quote_id = d.quote_id
      WHERE q.vendor_id = p.vendor_id AND d.quoted_on <= p.order_date AND q.payment_terms IS NOT NULL) AS payment_terms
    FROM purchase_orders p JOIN ({RECONCILE_INVOICES_SQL}) r ON p.po_id = r.po_id AND r.result = 'Pass') o
  ON l.po_id = o.po_id)
GROUP BY vendor_id, due_on"""
