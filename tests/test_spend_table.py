"""The stored customer spend equals a full report after any changes, and only changed customers are written."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lavka.operators import reports, spend
from lavka.plans import spend_table
from lavka.sources.months import MonthlyOrders
from lavka.sources.store import load_store, write_snapshot
from tests.compare import assert_same, rows_of
from tests.conftest import data_dir
from tests.edge import edge_store, with_rows_counted

AS_OF = dt.date(2025, 1, 1)


def started(spark, folder):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spend_table.start_customer_spend_table(spark, write_snapshot(load_store(spark, folder), f"{scratch}/store"), f"{scratch}/state")
    return f"{scratch}/state"


def test_only_customers_with_changes_get_rows(spark):
    old = edge_store(spark)
    full = lambda store: rows_of(reports.customer_spend(store))
    sums = lambda store: spend.customer_sums(store.orders, store.product, store.status)
    assert_same(rows_of(spend.spend_report(sums(old), old.customer)), full(old))
    orders = old.orders.collect()
    paid = old.status.where("name = 'Оплачен'").first()["id"]
    for row in orders:
        one = old.orders.where(F.col("id") == row["id"])
        for replacing in (one.limit(0), one.withColumn("status_id", F.lit(paid)), one.withColumn("quantity", F.lit(None).cast("int"))):
            changed = spend.changed_sums(old, old.product, one, replacing)
            assert {r["customer_id"] for r in changed.collect()} <= {row["customer_id"]}
    gone, repriced = old.orders.where("id % 3 = 0"), old.product.where("id <> 2").withColumn(
        "price", F.when(F.col("id") == 1, Decimal("3.33")).when(F.col("id") != 3, F.col("price")).cast("decimal(12,2)"))
    new = old.with_(orders=old.orders.where("id % 3 <> 0"), product=repriced)
    changed = spend.changed_sums(old, repriced, gone, gone.limit(0))
    assert_same(rows_of(spend.spend_report(sums(old).unionByName(changed), new.customer)), full(new))
    assert spend.changed_sums(old, old.product, gone, gone).count() == 0


def test_nothing_stored_yet(spark):
    with pytest.raises(FileNotFoundError):
        spend_table.current_store(spark, data_dir("odd"), tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_stored_orders_are_read_once_for_each_use(spark, monkeypatch):
    folder = data_dir("odd")
    state, read, reads = started(spark, folder), MonthlyOrders.read, []
    stored = spend_table.current_store(spark, folder, state).orders.count()

    def counted(*args):
        df, rows_read = with_rows_counted(read(*args))
        reads.append(rows_read)
        return df

    monkeypatch.setattr(MonthlyOrders, "read", counted)
    spend_table.refresh_customer_spend_table(spark, folder, state, AS_OF)
    # For the highest id, what deletions touch, the orders that differ, new prices, and the months written anew.
    assert 0 < sum(r.value for r in reads) <= 5 * stored
