"""Bulk inserts, updates and deletes on the store tables.

Every change returns a :class:`~lavka.model.Change`: the whole new table and the rows it
inserted, matched or removed. Inputs are never modified; a change is a new DataFrame.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lavka.functions.columns import midnight, timestamp_literal
from lavka.model import (
    CANCELLED,
    CUSTOMER_SCHEMA,
    DELIVERED,
    ELECTRONICS,
    MONEY,
    ORDER_SCHEMA,
    PRODUCT_SCHEMA,
    REPRICE_FACTOR,
    SHIPPED,
    Change,
)
from lavka.operators.keys import assign_ids, max_id
from lavka.runtime import cut_lineage

ADVANCE_DAYS = 3
PURGE_YEARS = 1


def _columns(schema) -> list[str]:
    return [f.name for f in schema.fields]


def _insert(table: DataFrame, rows: DataFrame, order: list[Column], columns: list[str],
            first_id: int | None = None) -> Change:
    start = F.lit(first_id - 1) if first_id is not None else max_id(table)
    numbered = assign_ids(rows, order, start)
    new_rows = numbered.select(*columns)
    affected = numbered.select("src_seq", "id") if "src_seq" in numbered.columns else numbered.select("id")
    marked = _marks(table, F.lit(False), F.lit(True)).unionByName(_marks(new_rows, F.lit(True), F.lit(True)))
    return Change(table.unionByName(new_rows), affected, marked)


def _marks(df: DataFrame, hit: Column, keep: Column) -> DataFrame:
    return df.select(*df.columns, hit.alias("_hit"), keep.alias("_keep"))


# --- inserts ---------------------------------------------------------------------------------

def insert_products(product: DataFrame, rows: DataFrame, first_id: int | None = None) -> Change:
    """Add every row of ``rows`` as a new product, ids above the current maximum by (src_seq, arrived_at)."""
    order = [F.col("src_seq").asc()] + ([F.col("arrived_at").asc()] if "arrived_at" in rows.columns else [])
    return _insert(product, rows, order, _columns(PRODUCT_SCHEMA), first_id)


def insert_customers(customer: DataFrame, rows: DataFrame, first_id: int | None = None) -> Change:
    """Add every row of ``rows`` as a new customer; no validation and no de-duplication of people."""
    order = [F.col("src_seq").asc()] + ([F.col("arrived_at").asc()] if "arrived_at" in rows.columns else [])
    return _insert(customer, rows, order, _columns(CUSTOMER_SCHEMA), first_id)


def create_orders(orders: DataFrame, rows: DataFrame, now: dt.datetime | Column, first_id: int | None = None) -> Change:
    """Add one order per request row dated ``now``; ids follow (src_seq, arrived_at, quantity NULL first),
    then the other values.

    Stock is not touched.
    """
    stamp = now if isinstance(now, Column) else timestamp_literal(now)
    order = [F.col("src_seq").asc()]
    if "arrived_at" in rows.columns:
        order.append(F.col("arrived_at").asc())
    order.append(F.col("quantity").asc_nulls_first())
    # Rows still tied are ordered by their remaining values, NULLs first, so ids never
    # depend on how the rows happen to be partitioned.
    order += [F.col(c).asc_nulls_first() for c in ("product_id", "customer_id", "status_id", "requested_at")
              if c in rows.columns]
    return _insert(orders, rows.withColumn("date_order", stamp), order, _columns(ORDER_SCHEMA), first_id)


# --- updates ---------------------------------------------------------------------------------

def _overwrite(table: DataFrame, changes: DataFrame, key: str, columns: dict[str, Column]) -> Change:
    """Left-join ``changes`` (at most one row per ``key``) and take its values where matched.

    A match flag, not ``coalesce``, decides, so a NULL in a change overwrites.
    """
    tagged = changes.withColumn("_matched", F.lit(True))
    joined = table.join(tagged, table["id"] == tagged[key], "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    out = [
        F.when(matched, columns[name]).otherwise(table[name]).alias(name) if name in columns else table[name]
        for name in table.columns
    ]
    new_table = joined.select(*out)
    affected = table.join(changes.select(F.col(key).alias("id")), "id", "left_semi")
    marked = joined.select(*out, matched.alias("_hit"), F.lit(True).alias("_keep"))
    return Change(new_table, affected, marked)


def update_products(product: DataFrame, changes: DataFrame) -> Change:
    """Overwrite price and quantity of products named in ``changes[product_id, price, quantity]``.

    ``changes`` must hold at most one row per product_id; unknown ids change nothing.
    """
    c = changes.select(
        F.col("product_id").alias("_cid"), F.col("price").cast(MONEY).alias("_price"),
        F.col("quantity").cast("int").alias("_qty"))
    return _overwrite(product, c, "_cid", {"price": F.col("_price"), "quantity": F.col("_qty")})


def decrement_stock(product: DataFrame, amounts: DataFrame) -> Change:
    """Subtract summed ``amounts[product_id, amount]`` from stock; NULL amounts ignored, no floor."""
    totals = amounts.where(F.col("amount").isNotNull()).groupBy("product_id").agg(F.sum("amount").alias("_taken"))
    c = totals.select(F.col("product_id").alias("_cid"), "_taken")
    return _overwrite(product, c, "_cid", {"quantity": (F.col("quantity") - F.col("_taken")).cast("int")})


def reprice_category(product: DataFrame, category: str = ELECTRONICS, factor: Decimal = REPRICE_FACTOR) -> Change:
    """Multiply prices in exactly ``category`` by ``factor``, rounding half away from zero to cents.

    The product is exact decimal arithmetic; a result beyond decimal(12,2) fails the job.
    """
    if not isinstance(factor, Decimal):
        raise TypeError("factor must be a Decimal so money stays exact")
    match = F.coalesce(F.col("category") == F.lit(category), F.lit(False))
    new_price = (F.col("price") * F.lit(factor)).cast(MONEY)
    table = product.select(*[
        F.when(match, new_price).otherwise(F.col("price")).alias("price") if c == "price" else F.col(c)
        for c in product.columns
    ])
    return Change(table, product.where(match), _marks(table, match, F.lit(True)))


def status_id(status: DataFrame, name: str) -> Column:
    """Id of the status called exactly ``name``: NULL if none, an error if several rows carry it."""
    return status.where(F.col("name") == F.lit(name)).select("id").scalar()


def advance_order_status(orders: DataFrame, status: DataFrame, as_of: dt.date, days: int = ADVANCE_DAYS,
                         source: str = SHIPPED, target: str = DELIVERED) -> Change:
    """Move ``source`` orders dated before midnight ``days`` before ``as_of`` to ``target``."""
    cutoff = midnight(as_of - dt.timedelta(days=days))
    match = F.coalesce((F.col("status_id") == status_id(status, source)) & (F.col("date_order") < cutoff), F.lit(False))
    table = orders.select(*[
        F.when(match, status_id(status, target)).otherwise(F.col("status_id")).alias("status_id")
        if c == "status_id" else F.col(c)
        for c in orders.columns
    ])
    return Change(table, orders.where(match))


# --- deletes ---------------------------------------------------------------------------------

def delete_by_id(table: DataFrame, ids: DataFrame, key: str = "id") -> Change:
    """Remove rows whose id is in ``ids[key]``; repeats and unknown ids do nothing."""
    wanted = ids.where(F.col(key).isNotNull()).select(F.col(key).alias("id"))
    flagged = table.join(wanted.distinct().withColumn("_hit", F.lit(True)), "id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    marked = flagged.select(*table.columns, hit.alias("_hit"), (~hit).alias("_keep"))
    return Change(table.join(wanted, "id", "left_anti"), table.join(wanted, "id", "left_semi"), marked)


def delete_orders(orders: DataFrame, ids: DataFrame, key: str = "id") -> Change:
    """Remove orders by id; other orders are untouched."""
    return delete_by_id(orders, ids, key)


def delete_products(product: DataFrame, ids: DataFrame, key: str = "id") -> Change:
    """Remove products by id, without checking or touching orders that name them."""
    return delete_by_id(product, ids, key)


def delete_customers(customer: DataFrame, ids: DataFrame, key: str = "id") -> Change:
    """Remove customers by id, without checking or touching their orders."""
    return delete_by_id(customer, ids, key)


def delete_customers_without_orders(customer: DataFrame, orders: DataFrame) -> Change:
    """Remove customers with no order, with ``NOT IN`` semantics.

    One order with a NULL customer_id means nobody is removed; an empty order table means
    everybody is. The distinct buyer ids (NULL included, at most one row per customer) are
    aggregated inside each task before the shuffle and written once; they answer the NULL
    test and feed the anti and semi joins, instead of a null-aware anti join that would
    broadcast the order table.
    """
    buyers = cut_lineage(orders.select(F.col("customer_id").alias("id")).distinct())
    if not buyers.where(F.col("id").isNull()).isEmpty():
        return Change(customer, customer.where(F.lit(False)))
    return Change(customer.join(buyers, "id", "left_semi"), customer.join(buyers, "id", "left_anti"))


def purge_cancelled_orders(orders: DataFrame, status: DataFrame, as_of: dt.date, years: int = PURGE_YEARS,
                           name: str = CANCELLED) -> Change:
    """Remove ``name`` orders dated before midnight ``years`` calendar years before ``as_of``.

    Orders that an earlier change marked as removed stay so.
    """
    cutoff = midnight(shift_years(as_of, -years))
    match = F.coalesce((F.col("status_id") == status_id(status, name)) & (F.col("date_order") < cutoff), F.lit(False))
    left = F.col("_keep") if "_keep" in orders.columns else F.lit(True)
    return Change(orders.where(~match), orders.where(match), orders.withColumns({"_hit": match, "_keep": left & ~match}))


def shift_years(day: dt.date, years: int) -> dt.date:
    """Calendar-year shift; 29 February becomes 28 February in a common year."""
    try:
        return day.replace(year=day.year + years)
    except ValueError:
        return day.replace(year=day.year + years, day=28)
