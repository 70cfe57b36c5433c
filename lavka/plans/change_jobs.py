"""Single-change jobs over a store folder and its feeds, with their default parameters.

Each returns the whole resulting table. Date-dependent changes run for the day ``as_of``,
which the caller must name, since a wrong date would change or remove the wrong orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lavka.model import CUSTOMER, ORDERS, PRODUCT, STATUS
from lavka.operators import changes
from lavka.operators.feeds import latest_changes, without_ties
from lavka.runtime import now
from lavka.sources.store import read_feed, read_table


def insert_products_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every product request becomes a new product, copies included."""
    return changes.insert_products(read_table(spark, store_dir, PRODUCT), read_feed(spark, store_dir, "product_request")).table


def insert_customers_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every customer request becomes a new customer, copies included."""
    return changes.insert_customers(
        read_table(spark, store_dir, CUSTOMER), read_feed(spark, store_dir, "customer_request")).table


def create_orders_job(spark: SparkSession, store_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Every order request becomes an order dated at the run's timestamp (read once)."""
    return changes.create_orders(
        read_table(spark, store_dir, ORDERS), read_feed(spark, store_dir, "order_request"), at or now(spark)).table


def update_products_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Overwrite price and stock with each product's latest change; a tie on that time fails the job."""
    product = read_table(spark, store_dir, PRODUCT)
    latest, _ = latest_changes(read_feed(spark, store_dir, "product_update"))
    return changes.update_products(product, without_ties(latest, product)).table


def decrement_stock_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Subtract every stock-take row (repeats each count) from product stock."""
    takes = read_feed(spark, store_dir, "stock_take")
    return changes.decrement_stock(read_table(spark, store_dir, PRODUCT), takes).table


def reprice_category_job(spark: SparkSession, store_dir: str) -> DataFrame:
    return changes.reprice_category(read_table(spark, store_dir, PRODUCT)).table


def advance_order_status_job(spark: SparkSession, store_dir: str, as_of: dt.date) -> DataFrame:
    orders = read_table(spark, store_dir, ORDERS)
    return changes.advance_order_status(orders, read_table(spark, store_dir, STATUS), as_of).table


def delete_orders_job(spark: SparkSession, store_dir: str) -> DataFrame:
    requests = read_feed(spark, store_dir, "delete_request")
    return changes.delete_orders(read_table(spark, store_dir, ORDERS), requests, "order_id").table


def delete_products_job(spark: SparkSession, store_dir: str) -> DataFrame:
    requests = read_feed(spark, store_dir, "delete_request")
    return changes.delete_products(read_table(spark, store_dir, PRODUCT), requests, "product_id").table


def delete_customers_job(spark: SparkSession, store_dir: str) -> DataFrame:
    requests = read_feed(spark, store_dir, "delete_request")
    return changes.delete_customers(read_table(spark, store_dir, CUSTOMER), requests, "customer_id").table


def delete_customers_without_orders_job(spark: SparkSession, store_dir: str) -> DataFrame:
    return changes.delete_customers_without_orders(
        read_table(spark, store_dir, CUSTOMER), read_table(spark, store_dir, ORDERS)).table


def purge_cancelled_orders_job(spark: SparkSession, store_dir: str, as_of: dt.date) -> DataFrame:
    orders = read_table(spark, store_dir, ORDERS)
    return changes.purge_cancelled_orders(orders, read_table(spark, store_dir, STATUS), as_of).table
