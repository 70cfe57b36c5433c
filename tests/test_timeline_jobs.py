"""Frozen prices, stock ledger, allocation, retention and unified categories against DuckDB and small cases."""

import datetime as dt
from decimal import Decimal

import pytest

from lavka.model import PRODUCT_UPDATE_SCHEMA, STOCK_TAKE_SCHEMA
from lavka.operators import timeline
from lavka.plans import timeline_jobs
from lavka.plans.sql import job_sql
from tests.compare import assert_same, duck, rows_of, sql_rows
from tests.conftest import data_dir
from tests.edge import edge_store

NAMES = ["freeze_order_prices", "price_period_sales", "stock_ledger", "allocate_stock_to_orders", "customer_retention", "unify_categories"]


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, name):
    d = data_dir("sf0.01")
    expected = sql_rows(duck(d), job_sql(name))
    assert expected
    assert_same(rows_of(getattr(timeline_jobs, f"{name}_job")(spark, d)), expected)


def test_changes_at_one_instant_and_to_null(spark):
    day = lambda n, hour=0: dt.datetime(2024, 1, n, hour)
    changes = [(1, Decimal("5.00"), 50, day(2)), (1, Decimal("5.00"), 50, day(2)), (1, None, None, day(4)),
               (1, Decimal("7.00"), 1, day(5)), (1, Decimal("8.00"), 1, day(5))]  # the last two contradict each other
    updates = spark.createDataFrame(changes, PRODUCT_UPDATE_SCHEMA)
    takes = spark.createDataFrame([(1, 2, day(1)), (1, 2, day(1)), (1, 3, day(2)), (1, 4, day(3)), (1, 1, day(5))], STOCK_TAKE_SCHEMA)
    store = edge_store(spark)
    store = store.with_(orders=store.orders.limit(0), product=store.product.where("id = 1"))
    ledger = {r.day.day: (r.units_taken, r.closing_stock) for r in timeline.stock_ledger(store, takes, updates).collect()}
    start = store.product.first().quantity
    assert ledger == {1: (2, start - 2), 2: (3, 47), 3: (4, 43), 4: (0, None), 5: (1, None)}
    assert {r.changed_at.day for r in timeline.clear_changes(updates).collect()} == {2, 4}


def test_unifying_twice_changes_nothing(spark):
    once = timeline.unify_categories(edge_store(spark).product)
    assert_same(rows_of(timeline.unify_categories(once)), rows_of(once))


def test_price_periods(spark):
    at = lambda day, hour=0: dt.datetime(2024, 1, day, hour)
    store = edge_store(spark)
    start = store.product.where("id = 1").first().price
    changes = [(1, start, 1, at(1)), (1, Decimal("5.00"), 1, at(2)), (1, Decimal("5.00"), 2, at(3)), (1, None, 1, at(3, 5)), (1, None, 2, at(9)),
               (99, Decimal("1.00"), 1, at(2))]  # the last names no product
    orders = spark.createDataFrame([(1, 1, at(1), 1), (2, 1, at(2), 2), (3, 1, at(3, 4), None), (4, 1, at(12), 8), (5, 1, None, 9), (6, 99, at(2), 9)],
                                   "id long, product_id long, date_order timestamp_ntz, quantity int")
    one = store.with_(orders=orders, product=store.product.where("id < 3"))
    found = timeline.price_period_sales(one, spark.createDataFrame(changes, PRODUCT_UPDATE_SCHEMA)).where("product_id = 1").orderBy("valid_from")
    assert [tuple(r)[1:] for r in found.collect()] == [
        (None, at(2), start, 1, 1), (at(2), at(3, 5), Decimal("5.00"), 2, 2), (at(3, 5), None, None, 1, 8)]
    untouched = timeline.price_period_sales(one, spark.createDataFrame([], PRODUCT_UPDATE_SCHEMA))
    assert sorted((r["product_id"], r["orders"], r["units"]) for r in untouched.collect()) == [(1, 4, 11), (2, 0, 0)]


def test_ledger_sorts_its_days_once(spark):
    """The days are most of the data; each further sort in the last stage holds them all in memory again."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        plan = timeline_jobs.stock_ledger_job(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, before)
    last_stage = plan.split("Exchange")[0]
    assert "Window" in last_stage
    assert last_stage.count("Sort [") == 1 and "Join" not in last_stage
