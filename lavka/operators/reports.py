"""Sales and stock reports over the store.

Joins are inner and only those named: an order takes part in a report only when the
references that report uses resolve. Aggregating reports aggregate the order facts by
key first and join dimension names afterwards; the partial aggregate before each shuffle
absorbs hot products and the shared guest customer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lavka.functions.columns import full_name, midnight, money, month_start, report_line
from lavka.model import COMPLETED, LOW_STOCK_THRESHOLD, Store
from lavka.runtime import cut_lineage

RECENT_DAYS = 7
TOP_PRODUCTS = 3
LATEST_ORDERS = 5
# Orders looked at for each one wanted, as some name no customer, product or status.
TAKEN_PER_ORDER = 20


def _status_names(store: Store) -> DataFrame:
    return store.status.select(F.col("id").alias("status_id"), F.col("name").alias("status"))


def recent_orders(store: Store, as_of: dt.date, days: int = RECENT_DAYS) -> DataFrame:
    """Orders dated at or after midnight ``days`` before ``as_of`` (no upper bound), newest first.

    Columns: order_id, customer_name, product_name, quantity, date_order, status.
    """
    cutoff = midnight(as_of - dt.timedelta(days=days))
    orders = store.orders.where(F.col("date_order") >= cutoff)
    customers = store.customer.select(
        F.col("id").alias("customer_id"), full_name("first_name", "last_name").alias("customer_name"))
    products = store.product.select(F.col("id").alias("product_id"), F.col("description").alias("product_name"))
    return (
        orders.join(_status_names(store), "status_id")
        .join(products, "product_id")
        .join(customers, "customer_id")
        .select(F.col("id").alias("order_id"), "customer_name", "product_name", "quantity", "date_order", "status")
        .orderBy(F.col("date_order").desc(), F.col("order_id").desc())
    )


def product_totals(orders: DataFrame) -> DataFrame:
    """Units ordered per product id over all orders (NULL quantities ignored)."""
    return orders.groupBy("product_id").agg(F.sum("quantity").alias("total_ordered"))


def top_products(store: Store, n: int = TOP_PRODUCTS) -> DataFrame:
    """The ``n`` products with the most units ordered, any status; NULL totals rank first, then id."""
    totals = product_totals(store.orders)
    named = totals.join(store.product.select(F.col("id").alias("product_id"), "description"), "product_id")
    return (
        named.select(F.col("product_id").alias("id"), "description", "total_ordered")
        .orderBy(F.col("total_ordered").desc_nulls_first(), F.col("id").asc())
        .limit(n)
    )


def customer_spend(store: Store, statuses: Sequence[str] = COMPLETED) -> DataFrame:
    """Quantity times current price summed per customer over orders in ``statuses``, highest first.

    Orders are first summed per (customer, product) so the join with prices sees one row
    per pair, then priced and summed per customer; names are joined last.
    """
    wanted = store.status.where(F.col("name").isin(list(statuses))).select(F.col("id").alias("status_id"))
    counted = store.orders.join(wanted, "status_id", "left_semi")
    pairs = counted.groupBy("customer_id", "product_id").agg(F.sum("quantity").alias("units"))
    priced = pairs.join(store.product.select(F.col("id").alias("product_id"), "price"), "product_id")
    spend = priced.groupBy("customer_id").agg(F.sum(F.col("units") * F.col("price")).alias("spent"))
    customers = store.customer.select(
        F.col("id").alias("customer_id"), full_name("first_name", "last_name").alias("customer_name"))
    return (
        spend.join(customers, "customer_id")
        .select(F.col("customer_id").alias("id"), "customer_name", money(F.col("spent")).alias("total_spent"))
        .orderBy(F.col("total_spent").desc_nulls_first(), F.col("id").asc())
    )


def monthly_category_sales_exact(orders: DataFrame, product: DataFrame) -> DataFrame:
    """Unsorted (month, category) totals with revenue still as an exact decimal.

    Orders are pre-aggregated per (month, product); since a product has one current
    price, its revenue in a month is that price times the month's units.
    """
    per_product = orders.groupBy(month_start("date_order").alias("month"), "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("units"))
    priced = per_product.join(
        product.select(F.col("id").alias("product_id"), "category", "price"), "product_id")
    return priced.groupBy("month", "category").agg(
        F.sum("n").alias("orders_count"),
        F.sum("units").alias("total_quantity"),
        F.sum(F.col("units") * F.col("price")).alias("revenue"),
    )


def sales_order() -> list:
    """Newest month first (NULL month first), then highest revenue (NULL first), then category."""
    return [F.col("month").desc_nulls_first(), F.col("total_revenue").desc_nulls_first(),
            F.col("category").asc_nulls_last()]


def finish_monthly_sales(exact: DataFrame) -> DataFrame:
    return exact.select(
        "month", "category", "orders_count", "total_quantity", money(F.col("revenue")).alias("total_revenue"))


def monthly_category_sales(store: Store) -> DataFrame:
    """Order count, units and revenue per calendar month and raw category, any status."""
    return finish_monthly_sales(monthly_category_sales_exact(store.orders, store.product)).orderBy(*sales_order())


def low_stock_products(product: DataFrame, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Products with stock strictly below ``threshold`` (negative included, NULL not), lowest first."""
    return (
        product.where(F.col("quantity") < F.lit(threshold))
        .select("id", "description", "quantity", "category")
        .orderBy(F.col("quantity").asc(), F.col("id").asc())
    )


def latest_order() -> list:
    """Newest first with NULL dates first, then highest id."""
    return [F.col("date_order").desc_nulls_first(), F.col("id").desc()]


def latest_orders(store: Store, n: int = LATEST_ORDERS, newest_first: Iterable[DataFrame] | None = None) -> DataFrame:
    """The ``n`` newest orders whose customer, product and status resolve; NULL dates rank first.

    The newest orders are taken from the top first and then matched with the other tables; only
    if too many of them resolve to nothing, more are taken. ``newest_first`` may give the orders in
    parts of which each ranks wholly before the next; parts after the ``n``-th order are never read.
    """
    found, missing = None, n
    for part in [store.orders] if newest_first is None else newest_first:
        known = _latest_known(store, part, missing)
        found = known if found is None else found.unionByName(known)
        missing = n - found.count()
        if missing <= 0:
            break
    if found is None:
        found = store.orders.limit(0)
    customers = store.customer.select(F.col("id").alias("customer_id"), "first_name", "last_name")
    products = store.product.select(F.col("id").alias("product_id"), "description")
    return (
        found.join(_status_names(store), "status_id").join(products, "product_id").join(customers, "customer_id")
        .select("id", "date_order", "first_name", "last_name", "description", "quantity", "status")
        .orderBy(*latest_order()).limit(n)
    )


def _latest_known(store: Store, orders: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest of ``orders`` that resolve, written once."""
    taken = TAKEN_PER_ORDER * n
    while True:
        newest = cut_lineage(orders.orderBy(*latest_order()).limit(taken))
        known = newest
        for key, table in (("status_id", store.status), ("product_id", store.product), ("customer_id", store.customer)):
            known = known.join(table.select(F.col("id").alias(key)), key, "left_semi")
        known = cut_lineage(known.orderBy(*latest_order()).limit(n))
        if known.count() >= n or newest.count() < taken:
            return known
        taken *= 100


def order_report_lines(latest: DataFrame) -> DataFrame:
    """Render rows of :func:`latest_orders` as fixed-width report lines: (id, line)."""
    return latest.select(
        "id",
        report_line(F.col("id"), F.col("date_order"), F.col("first_name"), F.col("last_name"),
                    F.col("description"), F.col("quantity"), F.col("status")).alias("line"),
    )
