"""The stored order table brought up to date month by month."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lavka.functions.columns import month_start
from lavka.model import CUSTOMER, PRODUCT, STATUS, Store
from lavka.operators import changes
from lavka.plans.feed_jobs import applied_orders, current_orders, ingest_order_requests, next_id
from lavka.runtime import cut_lineage, new_run_dir
from lavka.sources.months import order_month
from lavka.sources.store import read_feed, read_table


def update_order_snapshot(spark: SparkSession, store_dir: str, snapshot: str, as_of: dt.date, state_dir: str | None = None) -> DataFrame:
    """Apply intake, requested deletions and the upkeep of the day ``as_of`` to the orders in ``snapshot``.

    Returns one row per month with a difference: ``month``, ``added``, ``changed`` and ``removed``
    orders. Months that lose or change orders are written anew, months that only gain some get a
    folder more, and all others keep their files. The new version counts from the moment the
    run's log entry appears, which also holds the applied requests; a run that stopped before
    left nothing that a reader or its rerun would see.
    """
    state = state_dir or new_run_dir(spark, "order-snapshot")
    log = applied_orders(spark, state)
    table = current_orders(spark, snapshot, log)
    orders, status = table.read(), read_table(spark, store_dir, STATUS)
    store = Store(product=read_table(spark, store_dir, PRODUCT), customer=read_table(spark, store_dir, CUSTOMER), orders=orders, status=status)
    fresh = read_feed(spark, store_dir, "order_request").join(log.applied().select("src_seq"), "src_seq", "left_anti")
    intake = ingest_order_requests(store, fresh, next_id(orders, log.applied(), "order_id"))
    requested = read_feed(spark, store_dir, "delete_request")

    def kept_up(rows: DataFrame) -> DataFrame:
        left = changes.delete_orders(rows, requested, "order_id").marked
        return changes.purge_cancelled_orders(changes.advance_order_status(left, status, as_of).table, status, as_of).marked

    run = f"{state.rstrip('/')}/run-{uuid.uuid4().hex}"
    found, version = save_changed_months(table, replaced_orders(orders, kept_up), intake.new_orders, kept_up, run)
    log.commit(intake.outcomes.where(F.col("order_id").isNotNull()), version.save(run))
    return found


def replaced_orders(orders: DataFrame, upkeep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The orders that ``upkeep`` removes (``_keep`` is false) or changes, with their old status as ``_was``.

    ``upkeep`` may change the status of orders and marks in ``_keep`` which of them stay, each order by
    itself; it keeps other columns and all rows. So one pass over the orders tells old and new state.
    """
    return upkeep(orders.withColumn("_was", F.col("status_id"))).where(~F.col("_keep") | ~F.col("_was").eqNullSafe(F.col("status_id")))


def save_changed_months(table: MonthlyOrders, replaced: DataFrame, new_orders: DataFrame, upkeep: Callable[[DataFrame], DataFrame],
                        folder: str) -> tuple[DataFrame, MonthlyOrders]:
    """Add ``new_orders``, run ``upkeep`` over all orders and write the months that differ to ``folder``.

    ``replaced`` are the :func:`replaced_orders` of ``table``. Returns the count of changes by month
    and the new version, not saved yet.
    """
    def counts(orders: DataFrame, added: Column, changed: Column, removed: Column) -> DataFrame:
        return orders.select(month_start("date_order").alias("month"), added.alias("added"), changed.alias("changed"), removed.alias("removed"))

    none, kept = F.lit(0), F.col("_keep").cast("int")
    # Dates never change, so an order stays in its month.
    counted = counts(replaced, none, kept, 1 - kept).unionByName(counts(upkeep(new_orders), kept, none, none))
    found = cut_lineage(counted.groupBy("month").agg(*(F.sum(c).alias(c) for c in ("added", "changed", "removed")))
                        .where("added > 0 or changed > 0 or removed > 0"))

    # One row per month.
    touched = [r["month"] and r["month"].date() for r in found.where("changed > 0 or removed > 0").select("month").collect()]
    in_touched = order_month().isin([F.lit(m.isoformat()).cast("date") for m in touched if m])
    in_touched = F.coalesce(in_touched, F.lit(None in touched))
    rewritten = upkeep(table.read(touched).unionByName(new_orders.where(in_touched))).where("_keep") if touched else None
    version = table.changed(folder, upkeep(new_orders.where(~in_touched)).where("_keep"), rewritten, touched)
    return found, version
