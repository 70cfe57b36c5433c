"""Invariants of the changes, and plan properties that matter at scale."""

import datetime as dt
from pyspark.sql import functions as F

from lavka.operators import changes, reports
from lavka.plans import change_jobs, report_jobs
from lavka.sources.store import load_store
from tests.conftest import data_dir
from tests.edge import AS_OF, edge_store


def table(df):
    return sorted(tuple(r) for r in df.collect())


def test_insert_then_delete_restores(spark):
    store = load_store(spark, data_dir("odd"))
    rows = store.product.where(F.col("id") % 10 == 1).withColumn("src_seq", F.col("id")).drop("id")
    inserted = changes.insert_products(store.product, rows)
    restored = changes.delete_by_id(inserted.table, inserted.affected)
    assert table(restored.table) == table(store.product)


def test_kept_and_deleted_add_up(spark):
    store = load_store(spark, data_dir("odd"))
    change = changes.purge_cancelled_orders(store.orders, store.status, dt.date(2025, 1, 1))
    assert change.table.count() + change.affected.count() == store.orders.count()
    assert change.affected.count() > 0


def test_housekeeping_changes_are_idempotent(spark):
    store = edge_store(spark)
    once = changes.advance_order_status(store.orders, store.status, AS_OF).table
    assert table(changes.advance_order_status(once, store.status, AS_OF).table) == table(once)
    purged = changes.purge_cancelled_orders(store.orders, store.status, AS_OF).table
    assert table(changes.purge_cancelled_orders(purged, store.status, AS_OF).table) == table(purged)
    kept = changes.delete_customers_without_orders(store.customer, store.orders).table
    assert table(changes.delete_customers_without_orders(kept, store.orders).table) == table(kept)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_and_no_global_window(spark):
    d = data_dir("sf0.01")
    for job in (report_jobs.recent_orders_job, report_jobs.customer_spend_job, report_jobs.monthly_category_sales_job,
                report_jobs.top_products_job, change_jobs.update_products_job, change_jobs.decrement_stock_job,
                change_jobs.delete_customers_without_orders_job):
        plan = _plan(job(spark, d))
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
        assert "Window [" not in plan or "partitionBy" in plan


def test_time_filter_is_pushed_to_the_scan(spark):
    store = load_store(spark, data_dir("sf0.01"))
    plan = _plan(reports.recent_orders(store, dt.date(2025, 1, 1)))
    assert "GreaterThanOrEqual(date_order" in plan
