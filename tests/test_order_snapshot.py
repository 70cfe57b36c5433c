"""Month folders of the order table: which are written, which stay, and what readers see."""

import datetime as dt
import os
import tempfile

import pytest

from lavka.model import ORDERS, STORE_SCHEMAS
from lavka.operators import reports
from lavka.plans import report_jobs
from lavka.sources.months import MonthlyOrders
from lavka.sources.store import load_store, read_table, write_snapshot
from tests.compare import  rows_of
from tests.conftest import data_dir
from tests.edge import edge_store

AS_OF = dt.date(2025, 1, 1)


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def stored(spark, folder):
    return write_snapshot(load_store(spark, folder), f"{fresh()}/store")


def test_latest_orders_leave_old_months_unopened(spark):
    folder = data_dir("odd")
    snapshot = stored(spark, folder)
    assert rows_of(report_jobs.latest_orders_job(spark, snapshot)) == rows_of(report_jobs.latest_orders_job(spark, folder))
    opened = []

    def parts():
        for part in MonthlyOrders.of_store(spark, snapshot).newest_first():
            opened.append(part)
            yield part

    assert reports.latest_orders(load_store(spark, snapshot), newest_first=parts()).count() == 5
    assert len(opened) < len(MonthlyOrders.of_store(spark, snapshot).folders) / 2


def test_latest_orders_look_past_orders_that_name_nothing(spark):
    store = edge_store(spark)
    dangling = spark.range(1000, 1500).selectExpr("id", "999L as product_id", "1L as customer_id", "timestamp_ntz'2030-01-01' as date_order",
                                                  "1 as quantity", "1L as status_id").to(STORE_SCHEMAS[ORDERS])
    more = store.with_(orders=store.orders.unionByName(dangling))
    assert rows_of(reports.latest_orders(more)) == rows_of(reports.latest_orders(store))
    assert reports.latest_orders(store.with_(orders=dangling)).count() == 0
    assert reports.latest_orders(store, newest_first=[]).count() == 0


def test_an_empty_version(spark):
    empty = MonthlyOrders(spark, {})
    assert empty.read().count() == 0 and empty.changed(fresh(), read_table(spark, data_dir("odd"), ORDERS).limit(0)).read().count() == 0
