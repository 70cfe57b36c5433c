"""A stored table of what customers spent, kept current with the nightly changes of the store.

Each run writes what it adds to the sums of the customers it touches. The run's log entry, which
appears last and whole, makes these rows, the new tables and the applied requests count together.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lavka.model import CUSTOMER, PRODUCT, STATUS, Store
from lavka.operators import changes
from lavka.operators.spend import changed_sums, customer_sums, spend_report
from lavka.plans.feed_jobs import applied_orders, apply_product_updates, ingest_order_requests, next_id, process_delete_requests
from lavka.plans.order_snapshot import replaced_orders, save_changed_months
from lavka.runtime import cut_lineage
from lavka.sources.months import MonthlyOrders
from lavka.sources.store import load_store, read_feed, read_table, write_snapshot

SUMS_FOLDER = "customer_sums"


def _new_run(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/run-{uuid.uuid4().hex}"


def _folder(version: str) -> str:
    """The folder of the run that saved an order version."""
    return version.rsplit("/", 1)[0]


def stored_sums(spark: SparkSession, state_dir: str) -> DataFrame:
    """What all finished runs added to the customers' sums."""
    return spark.read.parquet(*(f"{_folder(version)}/{SUMS_FOLDER}" for version in applied_orders(spark, state_dir).snapshots()))


def current_store(spark: SparkSession, store_dir: str, state_dir: str) -> Store:
    """The store as the newest finished run left it."""
    version = applied_orders(spark, state_dir).latest_snapshot()
    if version is None:
        raise FileNotFoundError(f"no stored customer spend in {state_dir}")
    tables = f"{_folder(version)}/store"
    return Store(product=read_table(spark, tables, PRODUCT), customer=read_table(spark, tables, CUSTOMER),
                 orders=MonthlyOrders.of_version(spark, version).read(), status=read_table(spark, store_dir, STATUS))


def read_customer_spend(spark: SparkSession, store_dir: str, state_dir: str) -> DataFrame:
    """The stored table as a report: ``id``, ``customer_name``, ``total_spent``."""
    return spend_report(stored_sums(spark, state_dir), current_store(spark, store_dir, state_dir).customer)


def start_customer_spend_table(spark: SparkSession, snapshot: str, state_dir: str) -> None:
    """Fill the stored table from a store whose orders are split by month."""
    log, run, store = applied_orders(spark, state_dir), _new_run(state_dir), load_store(spark, snapshot)
    if log.latest_snapshot() is not None:
        raise FileExistsError(f"{state_dir} already holds customer spend")
    write_snapshot(store, f"{run}/store", tables=(PRODUCT, CUSTOMER))
    customer_sums(store.orders, store.product, store.status).write.parquet(f"{run}/{SUMS_FOLDER}")
    log.commit(log.applied(), MonthlyOrders.of_store(spark, snapshot).save(run))


def refresh_customer_spend_table(spark: SparkSession, store_dir: str, state_dir: str, as_of: dt.date) -> DataFrame:
    """Load orders and prices, carry out deletions, deliver the orders due on ``as_of``, and update the table with them.

    Only customers whose sums change get new rows. Requests that a finished run turned into
    orders are skipped; prices, deletions and deliveries come out the same when repeated.
    """
    log = applied_orders(spark, state_dir)
    old = current_store(spark, store_dir, state_dir)
    fresh = read_feed(spark, store_dir, "order_request").join(log.applied().select("src_seq"), "src_seq", "left_anti")
    intake = ingest_order_requests(old, fresh, next_id(old.orders, log.applied(), "order_id"))
    repriced = cut_lineage(apply_product_updates(old.product, read_feed(spark, store_dir, "product_update")).product)
    requested = read_feed(spark, store_dir, "delete_request")
    left = process_delete_requests(old.with_(product=repriced, orders=old.orders.unionByName(intake.new_orders)), requested).store
    run = _new_run(state_dir)
    write_snapshot(left, f"{run}/store", tables=(PRODUCT, CUSTOMER))

    def upkeep(orders: DataFrame) -> DataFrame:
        return changes.advance_order_status(changes.delete_orders(orders, requested, "order_id").marked, old.status, as_of).table

    # Written once, as both the sums and the month files need the orders that differ.
    replaced = cut_lineage(replaced_orders(old.orders, upkeep))
    columns = old.orders.columns
    before = replaced.withColumn("status_id", F.col("_was")).select(columns)
    after = replaced.where("_keep").select(columns).unionByName(upkeep(intake.new_orders).where("_keep").select(columns))
    added = changed_sums(old, read_table(spark, f"{run}/store", PRODUCT), before, after)
    added.write.parquet(f"{run}/{SUMS_FOLDER}")
    _, version = save_changed_months(MonthlyOrders.of_version(spark, log.latest_snapshot()), replaced, intake.new_orders, upkeep, run)
    log.commit(intake.outcomes.where("order_id is not null"), version.save(run))
    return read_customer_spend(spark, store_dir, state_dir)
