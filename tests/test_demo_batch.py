"""The demo batch as one unit on the hand-made store, and a rejected deletion batch."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from lavka.plans.batch import checked_delete_entries
from lavka.plans.store_jobs import demo_change_batch
from tests.edge import ORDER_ROWS, edge_store, with_rows_counted


def table(df):
    return sorted(tuple(r) for r in df.collect())


def test_demo_batch_changes_only_product_one(spark):
    store = edge_store(spark)
    result = demo_change_batch(store, dt.datetime(2024, 2, 29, 12, 0))
    assert [r.id for r in result.latest.collect()] == [8, 10, 9, 5, 3]
    before, after = table(store.product), table(result.store.product)
    assert [r for r in after if r[0] != 1] == [r for r in before if r[0] != 1]
    assert [r for r in after if r[0] == 1] == [(1, "Laptop", D("1099.99"), 25, "Электроника")]
    assert table(result.store.orders) == table(store.orders)
    assert table(result.store.customer) == table(store.customer)
    counts = dict((r.step, r.n_rows) for r in result.counts.collect())
    assert counts["insert_products"] == 1 and counts["update_products"] == 1 and counts["delete_product"] == 1


def test_rejected_deletion_keeps_tables(spark):
    store = edge_store(spark)
    none = spark.createDataFrame([], "id bigint")
    checked = checked_delete_entries(store, none, spark.createDataFrame([(1,)], "id bigint"), none)
    assert not checked.accepted
    assert sorted(r.id for r in checked.faults.collect()) == [1, 6, 7]
    assert table(checked.store.product) == table(store.product)


def test_accepted_deletion_applies(spark):
    store = edge_store(spark)
    none = spark.createDataFrame([], "id bigint")
    checked = checked_delete_entries(store, spark.createDataFrame([(2,)], "id bigint"),
                                     spark.createDataFrame([(6,)], "id bigint"), none)
    assert checked.accepted and checked.faults.count() == 0
    assert sorted(r.id for r in checked.store.orders.collect()) == [r[0] for r in ORDER_ROWS if r[0] != 2]
    assert checked.store.product.where(F.col("id") == 6).count() == 0


def test_demo_batch_on_store_tables(spark):
    from lavka.sources.store import load_store
    from tests.compare import duck, rows_of, sql_rows
    from tests.conftest import data_dir

    d = data_dir("odd")
    store = load_store(spark, d)
    result = demo_change_batch(store, dt.datetime(2030, 1, 1))
    expected = sql_rows(duck(d), """
        WITH p AS (SELECT id, description FROM product
                   UNION ALL SELECT (SELECT max(id) + 1 FROM product), 'Тестовая мышь'),
        c AS (SELECT id, first_name, last_name FROM shop_customer
              UNION ALL SELECT (SELECT max(id) + 1 FROM shop_customer), 'Иван', 'Тестов'),
        o AS (SELECT id, product_id, customer_id, date_order, quantity, status_id FROM shop_order
              UNION ALL SELECT (SELECT max(id) + 1 FROM shop_order), (SELECT max(id) + 1 FROM product),
                               (SELECT max(id) + 1 FROM shop_customer), TIMESTAMP '2030-01-01 00:00:00', 2, 1)
        SELECT o.id, o.date_order, c.first_name, c.last_name, p.description, o.quantity, s.name
        FROM o JOIN c ON o.customer_id = c.id JOIN p ON o.product_id = p.id JOIN order_status s ON o.status_id = s.id
        ORDER BY o.date_order DESC NULLS FIRST, o.id DESC LIMIT 5""")
    assert rows_of(result.latest) == expected
    before, after = table(store.product), table(result.store.product)
    assert [r for r in after if r[0] != 1] == [r for r in before if r[0] != 1]
    assert table(result.store.orders) == table(store.orders)
    assert table(result.store.customer) == table(store.customer)


def test_new_rows_are_deleted_without_sorting_the_orders(spark):
    store = edge_store(spark)
    result = demo_change_batch(store, dt.datetime(2024, 2, 29, 12, 0))
    plan = result.store.orders._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_checked_deletion_reads_the_orders_once_for_each_use(spark):
    orders = [*ORDER_ROWS, (10, None, None, None, None, None)]
    store = edge_store(spark, orders=orders)
    counted, rows_read = with_rows_counted(store.orders)
    ids = lambda *found: spark.createDataFrame([(i,) for i in found], "id bigint")
    checked = checked_delete_entries(store.with_(orders=counted), ids(2, 2, None, 99), ids(6), ids(None))
    # For the requested orders, and the remaining ones of a removed product and of a removed customer.
    assert checked.accepted and rows_read.value <= 3 * len(orders)
    assert table(checked.removed) == [("product", 6), ("shop_order", 2)]
    assert len(table(checked.store.orders)) == len(orders) - 1
