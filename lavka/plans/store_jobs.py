"""Store-wide jobs: integrity audit, nightly order upkeep, the maintenance script and the demo batch.

Status names are resolved once, before any change, so a missing or repeated status
fails the job before anything is written.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lavka.model import CANCELLED, CUSTOMER, DELIVERED, ORDERS, SHIPPED, Store
from lavka.operators import changes, reports
from lavka.operators.audit import integrity_faults
from lavka.plans.batch import COUNT_SCHEMA, checked_delete_entries
from lavka.plans.report_jobs import export_report
from lavka.runtime import cut_lineage, new_run_dir, now, stored
from lavka.sources.store import load_store, write_snapshot


def store_integrity_audit_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every key and reference fault of the store as it stands."""
    return integrity_faults(load_store(spark, store_dir))


def require_single_statuses(status: DataFrame, names: list[str]) -> None:
    """Fail unless each name is carried by at most one status row (checked on the bounded status table)."""
    repeated = status.where(F.col("name").isin(names)).groupBy("name").count().where(F.col("count") > 1)
    found = [r["name"] for r in repeated.limit(len(names)).collect()]
    if found:
        raise ValueError(f"status names carried by several rows: {found}")


# --- nightly order upkeep ---------------------------------------------------------------------

@dataclass(frozen=True)
class Housekeeping:
    store: Store
    actions: DataFrame  # table_name, id, action
    counts: dict[str, DataFrame]  # affected rows per step


def order_housekeeping(store: Store, as_of: dt.date) -> Housekeeping:
    """Advance old shipped orders, drop customers without orders, then purge old cancelled orders.

    Each step sees the one before; a customer whose last order is purged stays until the
    next run. The changed orders are one projection of the source, so later steps read that
    instead of a written copy.
    """
    require_single_statuses(store.status, [SHIPPED, DELIVERED, CANCELLED])
    advanced = changes.advance_order_status(store.orders, store.status, as_of)
    orders1 = advanced.table
    dropped = changes.delete_customers_without_orders(store.customer, orders1)
    purged = changes.purge_cancelled_orders(orders1, store.status, as_of)
    actions = (
        advanced.affected.select(F.lit(ORDERS).alias("table_name"), "id", F.lit("status_advanced").alias("action"))
        .unionByName(dropped.affected.select(F.lit(CUSTOMER).alias("table_name"), "id", F.lit("deleted").alias("action")))
        .unionByName(purged.affected.select(F.lit(ORDERS).alias("table_name"), "id", F.lit("deleted").alias("action")))
    )
    return Housekeeping(
        store.with_(orders=purged.table, customer=dropped.table),
        actions,
        {"advance_order_status": advanced.affected, "delete_customers_without_orders": dropped.affected,
         "purge_cancelled_orders": purged.affected},
    )


def order_housekeeping_job(spark: SparkSession, store_dir: str, as_of: dt.date, out_dir: str | None = None) -> DataFrame:
    """Nightly upkeep for the day ``as_of``; writes a new snapshot of orders and customers."""
    store = load_store(spark, store_dir)
    done = order_housekeeping(store, as_of)
    actions = cut_lineage(done.actions)
    write_snapshot(done.store, out_dir or new_run_dir(spark, "housekeeping"), tables=(ORDERS, CUSTOMER))
    return actions


def monthly_sales_after_housekeeping_job(spark: SparkSession, store_dir: str, as_of: dt.date) -> DataFrame:
    store = load_store(spark, store_dir)
    done = order_housekeeping(store, as_of)
    return reports.monthly_category_sales(done.store)


def purge_then_drop_idle_customers_job(spark: SparkSession, store_dir: str, as_of: dt.date) -> DataFrame:
    """Purge old cancelled orders, then remove customers left without any order."""
    store = load_store(spark, store_dir)
    purged = changes.purge_cancelled_orders(store.orders, store.status, as_of)
    return changes.delete_customers_without_orders(store.customer, purged.table).table


def customer_spend_after_reprice_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Customer spend once electronics are repriced: past orders follow the current price."""
    store = load_store(spark, store_dir)
    return reports.customer_spend(store.with_(product=changes.reprice_category(store.product).table))


# --- the maintenance script --------------------------------------------------------------------

SCRIPT_STOCK_PRODUCT = 1
SCRIPT_STOCK_UNITS = 5


def maintenance_script(store: Store, as_of: dt.date, out_dir: str) -> tuple[Store, DataFrame]:
    """Five reports, each written to its own folder, then the script's changes in order.

    Returns the changed store and (step, n_rows): rows a report returned or a change
    matched, on the state the step saw. Nothing is snapshotted here; the caller writes
    the store only after every step succeeded.
    """
    spark = store.product.sparkSession
    require_single_statuses(store.status, [SHIPPED, DELIVERED, CANCELLED])
    counts: list[tuple[str, int]] = []
    for name, df in [
        ("recent_orders", reports.recent_orders(store, as_of)),
        ("top_products", reports.top_products(store)),
        ("customer_spend", reports.customer_spend(store)),
        ("monthly_category_sales", reports.monthly_category_sales(store)),
        ("low_stock_products", reports.low_stock_products(store.product)),
    ]:
        df.write.mode("errorifexists").parquet(f"{out_dir}/reports/{name}")
        counts.append((name, spark.read.parquet(f"{out_dir}/reports/{name}").count()))
    take = spark.createDataFrame([(SCRIPT_STOCK_PRODUCT, SCRIPT_STOCK_UNITS)], "product_id bigint, amount int")
    stock = changes.decrement_stock(store.product, take)
    counts.append(("decrement_stock", stock.affected.count()))
    product1 = cut_lineage(stock.table)
    priced = changes.reprice_category(product1)
    counts.append(("reprice_category", priced.affected.count()))
    product2 = cut_lineage(priced.table)
    advanced = changes.advance_order_status(store.orders, store.status, as_of)
    counts.append(("advance_order_status", advanced.affected.count()))
    orders1 = advanced.table
    dropped = changes.delete_customers_without_orders(store.customer, orders1)
    counts.append(("delete_customers_without_orders", dropped.affected.count()))
    purged = changes.purge_cancelled_orders(orders1, store.status, as_of)
    counts.append(("purge_cancelled_orders", purged.affected.count()))
    new_store = store.with_(product=product2, orders=purged.table, customer=dropped.table)
    return new_store, spark.createDataFrame(counts, COUNT_SCHEMA)


def maintenance_script_job(spark: SparkSession, store_dir: str, as_of: dt.date, out_dir: str | None = None) -> DataFrame:
    """Run the maintenance script for the day ``as_of`` and save the changed store as a new snapshot."""
    out = out_dir or new_run_dir(spark, "maintenance")
    store = load_store(spark, store_dir)
    new_store, counts = maintenance_script(store, as_of, out)
    write_snapshot(new_store, f"{out}/snapshot")
    return counts


# --- the demo batch ----------------------------------------------------------------------------

# Made-up test product and customer added (and removed again) by the demo batch.
DEMO_PRODUCT = ("Тестовая мышь", Decimal("45.99"), 50, "Электроника")
DEMO_CUSTOMER = ("Иван", "Тестов", "+70000000000", "ivan.testov@example.com")
DEMO_ORDER_QUANTITY = 2
DEMO_ORDER_STATUS = 1
DEMO_PRODUCT_UPDATE = (1, Decimal("1099.99"), 25)


@dataclass(frozen=True)
class DemoResult:
    store: Store
    latest: DataFrame
    counts: DataFrame


def demo_change_batch(store: Store, at: dt.datetime) -> DemoResult:
    """Add a product, a customer and their order, read the five latest orders, update product 1,
    then delete the three new rows; every step sees the earlier ones.

    The deletion is checked like any deletion batch: if it would leave an order naming a
    deleted product or customer, the whole batch fails and the caller writes nothing.
    """
    spark = store.product.sparkSession
    counts: list[tuple[str, int]] = []
    prod_rows = spark.createDataFrame([(1,) + DEMO_PRODUCT],
                                      "src_seq bigint, description string, price decimal(12,2), quantity int, category string")
    p = changes.insert_products(store.product, prod_rows)
    product1, new_product = stored(p.table, "demo-products"), stored(p.affected, "demo-product")
    counts.append(("insert_products", new_product.count()))
    cust_rows = spark.createDataFrame([(1,) + DEMO_CUSTOMER],
                                      "src_seq bigint, first_name string, last_name string, phone string, email string")
    c = changes.insert_customers(store.customer, cust_rows)
    customer1, new_customer = stored(c.table, "demo-customers"), stored(c.affected, "demo-customer")
    counts.append(("insert_customers", new_customer.count()))
    order_rows = (
        new_product.select(F.lit(1).cast("bigint").alias("src_seq"), F.col("id").alias("product_id"))
        .join(new_customer.select(F.lit(1).cast("bigint").alias("src_seq"), F.col("id").alias("customer_id")), "src_seq")
        .select("src_seq", "product_id", "customer_id",
                F.lit(DEMO_ORDER_QUANTITY).alias("quantity"), F.lit(DEMO_ORDER_STATUS).cast("bigint").alias("status_id"))
    )
    o = changes.create_orders(store.orders, order_rows, at)
    orders1, new_order = stored(o.table, "demo-orders"), stored(o.affected, "demo-order")
    counts.append(("create_orders", new_order.count()))
    state = store.with_(product=product1, customer=customer1, orders=orders1)
    latest = cut_lineage(reports.latest_orders(state))
    counts.append(("latest_orders", latest.count()))
    update = spark.createDataFrame([DEMO_PRODUCT_UPDATE], "product_id bigint, price decimal(12,2), quantity int")
    u = changes.update_products(state.product, update)
    counts.append(("update_products", u.affected.count()))
    state = state.with_(product=stored(u.table, "demo-products"))
    checked = checked_delete_entries(state, new_order.select("id"), new_product.select("id"), new_customer.select("id"))
    if not checked.accepted:
        raise ValueError("the batch would leave orders naming a deleted product or customer")
    removed = checked.removed.groupBy("table_name").count().collect()
    counts += [(f"delete_{r['table_name']}", r["count"]) for r in sorted(removed, key=lambda r: r["table_name"])]
    return DemoResult(checked.store, latest, spark.createDataFrame(counts, COUNT_SCHEMA))


def demo_change_batch_job(spark: SparkSession, store_dir: str, out_dir: str | None = None,
                          at: dt.datetime | None = None) -> DataFrame:
    """The application's entry job as one unit: the store is written only after every step succeeded."""
    out = out_dir or new_run_dir(spark, "demo")
    result = demo_change_batch(load_store(spark, store_dir), at or now(spark))
    write_snapshot(result.store, f"{out}/snapshot")
    result.counts.write.mode("errorifexists").parquet(f"{out}/counts")
    lines = reports.order_report_lines(result.latest).join(
        result.latest.select("id", F.col("date_order").alias("_date")), "id")
    export_report(lines, f"{out}/report")
    return result.latest.orderBy(*reports.latest_order())
