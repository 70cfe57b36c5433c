"""Jobs that follow prices, stock and customers over time, and unify the catalogue's categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lavka.model import CUSTOMER, ORDERS, PRODUCT
from lavka.operators import persons, timeline
from lavka.runtime import new_run_dir
from lavka.sources.store import load_store, read_feed, read_table, write_snapshot


def freeze_order_prices_job(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the price of every order to ``out_dir`` (a new folder by default), where later repricing does not reach it."""
    out_dir = out_dir or new_run_dir(spark, "order-prices")
    prices = timeline.freeze_order_prices(load_store(spark, store_dir), read_feed(spark, store_dir, "product_update"))
    prices.write.mode("errorifexists").parquet(out_dir)
    return spark.read.schema(prices.schema).parquet(out_dir)


def price_period_sales_job(spark: SparkSession, store_dir: str) -> DataFrame:
    return timeline.price_period_sales(load_store(spark, store_dir), read_feed(spark, store_dir, "product_update"))


def stock_ledger_job(spark: SparkSession, store_dir: str) -> DataFrame:
    return timeline.stock_ledger(load_store(spark, store_dir), read_feed(spark, store_dir, "stock_take"),
                                 read_feed(spark, store_dir, "product_update"))


def allocate_stock_to_orders_job(spark: SparkSession, store_dir: str) -> DataFrame:
    return timeline.allocate_stock_to_orders(load_store(spark, store_dir))


def customer_retention_job(spark: SparkSession, store_dir: str) -> DataFrame:
    return timeline.customer_retention(load_store(spark, store_dir))


def unify_categories_job(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalogue with unified categories as a new snapshot and return it."""
    store = load_store(spark, store_dir)
    folder = write_snapshot(store.with_(product=timeline.unify_categories(store.product)),
                            out_dir or new_run_dir(spark, "categories"), tables=(PRODUCT,))
    return read_table(spark, folder, PRODUCT)


def merge_duplicate_customers_job(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write customers and orders with one customer per person as a new snapshot; returns what became of each customer."""
    merged, report = persons.merge_duplicate_customers(load_store(spark, store_dir))
    write_snapshot(merged, out_dir or new_run_dir(spark, "merged-customers"), tables=(CUSTOMER, ORDERS))
    return report
