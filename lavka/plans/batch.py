"""Ordered change batches applied as one unit, and deletion batches checked before they apply.

Spark has no transaction across Parquet tables, so a batch promises this instead: inputs
are never modified, each step works on the materialised result of the one before, the
result is validated after every step, and a failed or invalid step rejects the batch so
that nothing is written and the input tables are the outcome.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lavka.model import CUSTOMER, ORDERS, PRODUCT, Change, Store
from lavka.operators import changes
from lavka.operators.audit import key_faults
from lavka.operators.feeds import latest_changes, without_ties
from lavka.runtime import cut_lineage, new_run_dir, stored
from lavka.sources.store import load_store, read_feed, read_table, write_snapshot

_log = logging.getLogger(__name__)

COUNT_SCHEMA = StructType([StructField("step", StringType()), StructField("n_rows", LongType())])


@dataclass(frozen=True)
class Step:
    name: str
    apply: Callable[[DataFrame], Change]


@dataclass(frozen=True)
class BatchResult:
    table: DataFrame
    counts: DataFrame
    accepted: bool
    reason: str | None = None


def apply_batch(table: DataFrame, steps: Sequence[Step], name: str = PRODUCT) -> BatchResult:
    """Apply ``steps`` in order to ``table``; after each, ids must be non-NULL and unique.

    Each intermediate table is checkpointed, so a step, its validation and its matched-row
    count read one written copy instead of re-running all earlier steps; a change that
    marks its rows is counted while that copy is written. The counts are of rows each
    step inserted, matched or removed, on the state it saw.
    """
    spark = table.sparkSession
    current = table
    counts: list[tuple[str, int]] = []
    try:
        for step in steps:
            change = step.apply(current)
            if change.marked is not None:
                # One pass writes the step's rows and counts its hits on the way.
                seen = Observation()
                marked = cut_lineage(change.marked.observe(seen, F.count_if("_hit").alias("n")))
                n = seen.get["n"]
                after = marked.where("_keep").drop("_hit", "_keep")
            else:
                after = cut_lineage(change.table)
                n = change.affected.count()
            if not key_faults(after, name).isEmpty():
                return BatchResult(table, spark.createDataFrame(counts, COUNT_SCHEMA), False,
                                   f"step {step.name} left a NULL or repeated id")
            counts.append((step.name, n))
            current = after
    except (PySparkException, ValueError) as exc:  # data that a step cannot take rejects the whole batch
        return BatchResult(table, spark.createDataFrame(counts, COUNT_SCHEMA), False, f"{type(exc).__name__}: {exc}")
    return BatchResult(current, spark.createDataFrame(counts, COUNT_SCHEMA), True)


def catalogue_steps(spark: SparkSession, store_dir: str) -> list[Step]:
    """The catalogue batch over the feeds: insert, update, stock take, reprice, delete."""
    requests = read_feed(spark, store_dir, "product_request")
    updates, _ = latest_changes(read_feed(spark, store_dir, "product_update"))
    takes = read_feed(spark, store_dir, "stock_take")
    deletes = read_feed(spark, store_dir, "delete_request")
    return [
        Step("insert_products", lambda t: changes.insert_products(t, requests)),
        Step("update_products", lambda t: changes.update_products(t, without_ties(updates, t))),
        Step("decrement_stock", lambda t: changes.decrement_stock(t, takes)),
        Step("reprice_category", lambda t: changes.reprice_category(t)),
        Step("delete_products", lambda t: changes.delete_by_id(t, deletes, "product_id")),
    ]


def change_batch_job(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """The product table after the catalogue batch, or the input table if the batch was rejected.

    An accepted batch is written as a new product snapshot; a rejected one writes nothing.
    """
    result = apply_batch(read_table(spark, store_dir, PRODUCT), catalogue_steps(spark, store_dir))
    if result.accepted:
        store = load_store(spark, store_dir).with_(product=result.table)
        write_snapshot(store, out_dir or new_run_dir(spark, "catalogue-batch"), tables=(PRODUCT,))
    else:
        _log.warning("the catalogue batch was rejected: %s", result.reason)
    return result.table


def affected_row_counts_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Rows inserted, matched or removed by each step of the catalogue batch; a rejected batch is an error."""
    result = apply_batch(read_table(spark, store_dir, PRODUCT), catalogue_steps(spark, store_dir))
    if not result.accepted:
        raise ValueError(f"the catalogue batch was rejected: {result.reason}")
    return result.counts


# --- deletion batches ------------------------------------------------------------------------

@dataclass(frozen=True)
class Deletion:
    store: Store
    removed: DataFrame  # (table_name, id)


def delete_entries(store: Store, order_ids: DataFrame, product_ids: DataFrame, customer_ids: DataFrame) -> Deletion:
    """Delete orders, then products, then customers by the given ids (column ``id``); nothing cascades."""
    o = changes.delete_by_id(store.orders, order_ids)
    p = changes.delete_by_id(store.product, product_ids)
    c = changes.delete_by_id(store.customer, customer_ids)
    removed = (
        o.affected.select(F.lit(ORDERS).alias("table_name"), "id")
        .unionByName(p.affected.select(F.lit(PRODUCT).alias("table_name"), "id"))
        .unionByName(c.affected.select(F.lit(CUSTOMER).alias("table_name"), "id"))
    )
    return Deletion(store.with_(orders=o.table, product=p.table, customer=c.table), removed)


def requested_ids(requests: DataFrame, column: str) -> DataFrame:
    return requests.where(F.col(column).isNotNull()).select(F.col(column).alias("id")).distinct()


def delete_entries_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Rows removed by deleting the requested orders, products and customers, children first."""
    requests = read_feed(spark, store_dir, "delete_request")
    deletion = delete_entries(load_store(spark, store_dir), requested_ids(requests, "order_id"),
                              requested_ids(requests, "product_id"), requested_ids(requests, "customer_id"))
    return deletion.removed


@dataclass(frozen=True)
class CheckedDeletion:
    store: Store
    faults: DataFrame
    accepted: bool
    removed: DataFrame  # (table_name, id) of the rows that the deletion removes


def checked_delete_entries(store: Store, order_ids: DataFrame, product_ids: DataFrame,
                           customer_ids: DataFrame) -> CheckedDeletion:
    """Delete entries only if that introduces no fault; otherwise keep the store as it was.

    Deleting rows cannot create NULL or repeated ids, nor break a status reference, so the
    only new faults are remaining orders naming a removed product or customer. Those are
    found by semi-joining the remaining orders with the removed ids, which are at most as
    many as the requests. They are written first, so that Spark knows how few they are and
    broadcasts them instead of sorting the orders.
    """
    deletion = delete_entries(store, order_ids, product_ids, customer_ids)
    removed = stored(deletion.removed, "removed-entries")
    gone_products = removed.where(F.col("table_name") == PRODUCT).select(F.col("id").alias("product_id"))
    gone_customers = removed.where(F.col("table_name") == CUSTOMER).select(F.col("id").alias("customer_id"))
    left = deletion.store.orders
    faults = (
        left.join(gone_products, "product_id", "left_semi")
        .select(F.lit(ORDERS).alias("table_name"), F.lit("dangling_product").alias("rule"), "id")
        .unionByName(left.join(gone_customers, "customer_id", "left_semi")
                     .select(F.lit(ORDERS).alias("table_name"), F.lit("dangling_customer").alias("rule"), "id"))
        .distinct()
    )
    faults = cut_lineage(faults)
    accepted = faults.isEmpty()
    return CheckedDeletion(deletion.store if accepted else store, faults, accepted, removed)


def change_batch_rollback_job(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Faults the requested deletions would introduce; only a batch without faults is written."""
    requests = read_feed(spark, store_dir, "delete_request")
    checked = checked_delete_entries(load_store(spark, store_dir), requested_ids(requests, "order_id"),
                                     requested_ids(requests, "product_id"), requested_ids(requests, "customer_id"))
    if checked.accepted:
        write_snapshot(checked.store, out_dir or new_run_dir(spark, "deletion-batch"), tables=(ORDERS, PRODUCT, CUSTOMER))
    return checked.faults
