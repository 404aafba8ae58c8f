"""Data-quality checks: key uniqueness and references across the raw feeds.

Parquet enforces no keys, so this job counts what a database would have
refused. All constraints of a table are counted in one pass over it, and each
becomes one (constraint, table, violations) row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.sources.tables import RawTables


def _report(counted: DataFrame, table: str, constraints: dict[str, Column]) -> DataFrame:
    """One row per constraint of a table, from one aggregate over it."""
    counts = counted.agg(*[violations.cast("long").alias(name) for name, violations in constraints.items()])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("constraint_name"), F.lit(table).alias("table_name"), F.col(name).alias("violations"))
        for name in constraints])).alias("row")).select("row.*")


def _by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key with the number of different rows that share it, `_n`; exact copies count once."""
    return df.repartition(key).distinct().groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), *[F.min(c).alias(c) for c in df.columns if c != key])


def _known(df: DataFrame, parent: DataFrame, column: str, mark: str, *more: Column) -> DataFrame:
    """Mark the rows whose `column` is found in its parent table."""
    return df.join(parent.select(column, *more, F.lit(True).alias(mark)).dropDuplicates([column]), column, "left")


def _repeated() -> Column:
    """Rows beyond the first of each key."""
    return F.coalesce(F.sum(F.col("_n") - 1), F.lit(0))


def _orphans(column: str, mark: str) -> Column:
    """Rows whose reference matches no parent row; null references nothing."""
    return F.count_if(F.col(column).isNotNull() & F.col(mark).isNull())


def check_constraints(raw: RawTables, purchase_orders: DataFrame) -> DataFrame:
    """One row per key or reference constraint with its number of offending rows."""
    cats, projects, vendors = raw.material_categories, raw.projects, raw.vendor_master
    orders = _known(_known(_known(purchase_orders.select("project_id", "vendor_id", "cat_id"), projects, "project_id", "_p"),
                           vendors, "vendor_id", "_v", F.col("cat_id").alias("_own")), cats, "cat_id", "_c")
    quotes = _known(_known(_by_key(raw.quotations, "quote_id"), vendors, "vendor_id", "_v"), cats, "cat_id", "_c")
    counts = _known(_by_key(raw.stock_counts, "count_id"), raw.po_feed, "po_id", "_o")
    ratings = _known(raw.vendor_ratings.select("vendor_id", "rated_on").distinct(), vendors, "vendor_id", "_v")
    reports = [
        _report(_by_key(projects, "project_id"), "projects", {"projects_pk": _repeated()}),
        _report(_by_key(cats, "cat_id"), "material_categories", {"categories_pk": _repeated()}),
        _report(_known(_by_key(vendors, "vendor_id"), cats, "cat_id", "_c"), "vendor_master",
                {"vendors_pk": _repeated(), "vendors_category_fk": _orphans("cat_id", "_c")}),
        _report(orders, "purchase_orders", {
            "orders_project_fk": _orphans("project_id", "_p"), "orders_vendor_fk": _orphans("vendor_id", "_v"),
            "orders_category_fk": _orphans("cat_id", "_c"),
            "orders_vendor_category": F.count_if(F.col("cat_id") != F.col("_own"))}),
        _report(quotes, "quotations", {"quotations_pk": _repeated(), "quotations_vendor_fk": _orphans("vendor_id", "_v"),
                                       "quotations_category_fk": _orphans("cat_id", "_c")}),
        _report(counts, "stock_counts", {"stock_counts_pk": _repeated(), "stock_counts_order_fk": _orphans("po_id", "_o")}),
        _report(ratings, "vendor_ratings", {"ratings_vendor_fk": _orphans("vendor_id", "_v")}),
    ]
    out = reports[0]
    for more in reports[1:]:
        out = out.union(more)
    return out


# Reference SQL (DuckDB dialect) over the raw tables and the model tables.
def _key_sql(name: str, table: str, key: str) -> str:
    return (f"SELECT '{name}' AS constraint_name, '{table}' AS table_name, "
            f"CAST(count(*) - count(DISTINCT {key}) AS BIGINT) AS violations "
            f"FROM (SELECT DISTINCT * FROM {table})")


def _fk_sql(name: str, table: str, child: str, fk: str, parent: str, pk: str) -> str:
    return (f"SELECT '{name}', '{table}', CAST(count(*) AS BIGINT) FROM ({child}) c "
            f"WHERE c.{fk} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = c.{fk})")


CHECK_CONSTRAINTS_SQL = "\nUNION ALL ".join([
    _key_sql("projects_pk", "projects", "project_id"),
    _key_sql("categories_pk", "material_categories", "cat_id"),
    _key_sql("vendors_pk", "vendor_master", "vendor_id"),
    _key_sql("quotations_pk", "quotations", "quote_id"),
    _key_sql("stock_counts_pk", "stock_counts", "count_id"),
    _fk_sql("orders_project_fk", "purchase_orders", "SELECT * FROM purchase_orders", "project_id",
            "projects", "project_id"),
    _fk_sql("orders_vendor_fk", "purchase_orders", "SELECT * FROM purchase_orders", "vendor_id",
            "vendor_master", "vendor_id"),
    _fk_sql("orders_category_fk", "purchase_orders", "SELECT * FROM purchase_orders", "cat_id",
            "material_categories", "cat_id"),
    "SELECT 'orders_vendor_category', 'purchase_orders', CAST(count(*) AS BIGINT) "
    "FROM purchase_orders o JOIN vendor_master v ON o.vendor_id = v.vendor_id "
    "WHERE v.cat_id IS NOT NULL AND o.cat_id <> v.cat_id",
    _fk_sql("vendors_category_fk", "vendor_master", "SELECT * FROM vendor_master", "cat_id",
            "material_categories", "cat_id"),
    _fk_sql("quotations_vendor_fk", "quotations",
            "SELECT DISTINCT quote_id, vendor_id FROM quotations", "vendor_id", "vendor_master",
            "vendor_id"),
    _fk_sql("quotations_category_fk", "quotations",
            "SELECT DISTINCT quote_id, cat_id FROM quotations", "cat_id", "material_categories",
            "cat_id"),
    _fk_sql("ratings_vendor_fk", "vendor_ratings",
            "SELECT DISTINCT vendor_id, rated_on FROM vendor_ratings", "vendor_id", "vendor_master",
            "vendor_id"),
    _fk_sql("stock_counts_order_fk", "stock_counts",
            "SELECT DISTINCT count_id, po_id FROM stock_counts", "po_id", "po_feed", "po_id"),
])
