"""Reports and changes on the hand-made store: cutoffs, NULL ordering, rounding and lookups."""

import datetime as dt
from decimal import Decimal as D

import pytest

from lavka.operators import changes, reports
from tests.edge import AS_OF, ORDER_ROWS, STATUS_ROWS, edge_store, replace_order


def ids(df, col="id"):
    return [r[col] for r in df.collect()]


def test_recent_orders_cutoff_and_null_names(spark):
    out = reports.recent_orders(edge_store(spark), AS_OF).collect()
    assert [r.order_id for r in out] == [8, 9, 5, 3, 4, 1]
    assert {r.order_id for r in out if r.customer_name is None} == {8, 3, 4}


def test_top_products_ties_by_id(spark):
    out = [tuple(r) for r in reports.top_products(edge_store(spark)).collect()]
    assert out == [(2, "Cable", 11), (1, "Laptop", 4), (3, "Chair", 4)]


def test_customer_spend_null_first(spark):
    out = [tuple(r) for r in reports.customer_spend(edge_store(spark)).collect()]
    assert out == [(2, None, None), (1, "Anna Orlova", 2001.5), (3, "Anna Orlova", 80.0)]


def test_monthly_category_sales(spark):
    out = [(r.month.strftime("%Y-%m"), r.category, r.orders_count, r.total_quantity, r.total_revenue)
           for r in reports.monthly_category_sales(edge_store(spark)).collect()]
    assert out == [
        ("2024-03", "Furniture", 1, 1, None),
        ("2024-02", "Электроника", 3, 13, 2001.65),
        ("2024-02", "Furniture", 2, 4, 200.0),
        ("2024-02", None, 1, 4, 80.0),
        ("2023-02", "Электроника", 2, 2, 2000.0),
    ]


def test_low_stock(spark):
    assert ids(reports.low_stock_products(edge_store(spark).product)) == [4, 1, 3]


def test_latest_orders(spark):
    assert ids(reports.latest_orders(edge_store(spark))) == [8, 9, 5, 3, 4]


def test_latest_orders_null_date_first(spark):
    store = edge_store(spark, orders=replace_order(6, date_order=None))
    assert ids(reports.latest_orders(store)) == [6, 8, 9, 5, 3]


def test_report_lines_pad_and_print_null(spark):
    store = edge_store(spark)
    lines = dict((r.id, r.line) for r in reports.order_report_lines(reports.latest_orders(store)).collect())
    assert lines[8] == "8   | 2024-03-01 09:00:00 | Boris null      | Sample               | 1        | Оплачен"
    assert lines[9].startswith("9   | 2024-02-28 12:00:00 | Anna Orlova     | Cable ")


def test_decrement_stock_no_floor(spark):
    store = edge_store(spark)
    amounts = spark.createDataFrame([(1, 5)], "product_id bigint, amount int")
    out = {r.id: r.quantity for r in changes.decrement_stock(store.product, amounts).table.collect()}
    assert out[1] == -2 and out[5] is None and out[2] == 10


def test_reprice_rounds_half_away_from_zero(spark):
    out = {r.id: r.price for r in changes.reprice_category(edge_store(spark).product).table.collect()}
    assert out[1] == D("1100.00") and out[2] == D("0.17") and out[3] == D("50.00")


def test_reprice_needs_decimal(spark):
    with pytest.raises(TypeError):
        changes.reprice_category(edge_store(spark).product, factor=1.1)


def test_advance_status_only_before_cutoff(spark):
    store = edge_store(spark)
    change = changes.advance_order_status(store.orders, store.status, AS_OF)
    out = {r.id: r.status_id for r in change.table.collect()}
    assert out == {1: 2, 2: 4, 3: 3, 4: 4, 5: 4, 6: 5, 7: 5, 8: 2, 9: 1}
    assert ids(change.affected) == [4]


def test_advance_status_unknown_target_writes_null(spark):
    store = edge_store(spark, status=[s for s in STATUS_ROWS if s[0] != 4])
    out = {r.id: r.status_id for r in changes.advance_order_status(store.orders, store.status, AS_OF).table.collect()}
    assert out[4] is None and out[3] == 3


def test_advance_status_repeated_name_fails(spark):
    store = edge_store(spark, status=STATUS_ROWS + [(7, "Отгружен")])
    with pytest.raises(Exception, match="SCALAR_SUBQUERY_TOO_MANY_ROWS|more than one row"):
        changes.advance_order_status(store.orders, store.status, AS_OF).table.collect()


def test_customers_without_orders(spark):
    store = edge_store(spark)
    change = changes.delete_customers_without_orders(store.customer, store.orders)
    assert sorted(ids(change.affected)) == [5]
    assert sorted(ids(change.table)) == [1, 2, 3, 4]


def test_customers_without_orders_null_guard(spark):
    store = edge_store(spark, orders=replace_order(9, customer_id=None))
    change = changes.delete_customers_without_orders(store.customer, store.orders)
    assert ids(change.affected) == [] and sorted(ids(change.table)) == [1, 2, 3, 4, 5]


def test_customers_without_orders_empty_orders(spark):
    store = edge_store(spark, orders=[])
    change = changes.delete_customers_without_orders(store.customer, store.orders)
    assert sorted(ids(change.affected)) == [1, 2, 3, 4, 5] and ids(change.table) == []


def test_purge_calendar_year(spark):
    store = edge_store(spark)
    change = changes.purge_cancelled_orders(store.orders, store.status, AS_OF)
    assert ids(change.affected) == [6]
    after = changes.delete_customers_without_orders(store.customer, change.table)
    assert sorted(ids(after.affected)) == [4, 5]


def test_purge_null_date_or_missing_status(spark):
    store = edge_store(spark, orders=replace_order(6, date_order=None))
    assert ids(changes.purge_cancelled_orders(store.orders, store.status, AS_OF).affected) == []
    store = edge_store(spark, status=[s for s in STATUS_ROWS if s[0] != 5])
    assert changes.purge_cancelled_orders(store.orders, store.status, AS_OF).table.count() == len(ORDER_ROWS)


def test_recent_orders_drop_null_customer(spark):
    store = edge_store(spark, orders=replace_order(9, customer_id=None))
    assert 9 not in ids(reports.recent_orders(store, AS_OF), "order_id")


def test_create_orders_starts_at_one_on_empty_table(spark):
    store = edge_store(spark, orders=[])
    rows = spark.createDataFrame(
        [(20, 1, 1, 2, 1, None), (10, 2, 2, 1, 1, None)],
        "src_seq bigint, product_id bigint, customer_id bigint, quantity int, status_id bigint, arrived_at timestamp_ntz")
    change = changes.create_orders(store.orders, rows, dt.datetime(2024, 2, 29, 12, 0))
    out = {r.src_seq: r.id for r in change.affected.collect()}
    assert out == {10: 1, 20: 2}
    assert {r.date_order for r in change.table.collect()} == {dt.datetime(2024, 2, 29, 12, 0)}


def test_ids_do_not_depend_on_partitioning(spark):
    store = edge_store(spark)
    rows = spark.range(0, 500).selectExpr(
        "500 - id AS src_seq", "'p' AS description", "CAST(1 AS DECIMAL(12,2)) AS price",
        "CAST(1 AS INT) AS quantity", "'c' AS category")
    a = {r.src_seq: r.id for r in changes.insert_products(store.product, rows.repartition(7)).affected.collect()}
    b = {r.src_seq: r.id for r in changes.insert_products(store.product, rows.coalesce(1)).affected.collect()}
    assert a == b and a[1] == 7 and a[500] == 506


def test_wall_clock_micros_ignores_the_session_zone(spark):
    from pyspark.sql import functions as F

    from lavka.functions.columns import wall_clock_micros

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        # 02:30 does not exist on 2024-03-10 in New York; it must stay apart from 03:30.
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame(
            [(dt.datetime(2024, 3, 10, 2, 30),), (dt.datetime(2024, 3, 10, 3, 30),), (dt.datetime(1970, 1, 1, 0, 0, 0, 5),)],
            "t timestamp_ntz")
        got = [r[0] for r in df.select(wall_clock_micros("t")).collect()]
        base = (dt.date(2024, 3, 10) - dt.date(1970, 1, 1)).days * 86400 * 1_000_000
        assert got == [base + 9000 * 1_000_000, base + 12600 * 1_000_000, 5]
        assert df.select(F.countDistinct(wall_clock_micros("t"))).first()[0] == 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
