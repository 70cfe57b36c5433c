"""Single-change jobs against their DuckDB statements; whole resulting tables are compared."""

import datetime as dt
from functools import partial

import pytest

from lavka.plans import change_jobs
from tests.compare import assert_same, duck, rows_of, sql_rows
from tests.conftest import data_dir

# The date that the SQL statements name.
AS_OF = dt.date(2025, 1, 1)
JOBS = {
    "insert_products": change_jobs.insert_products_job,
    "insert_customers": change_jobs.insert_customers_job,
    "update_products": change_jobs.update_products_job,
    "decrement_stock": change_jobs.decrement_stock_job,
    "reprice_category": change_jobs.reprice_category_job,
    "advance_order_status": partial(change_jobs.advance_order_status_job, as_of=AS_OF),
    "purge_cancelled_orders": partial(change_jobs.purge_cancelled_orders_job, as_of=AS_OF),
    "delete_orders": change_jobs.delete_orders_job,
    "delete_products": change_jobs.delete_products_job,
    "delete_customers": change_jobs.delete_customers_job,
    "delete_customers_without_orders": change_jobs.delete_customers_without_orders_job,
}


def test_create_orders_with_a_fixed_clock(spark):
    d = data_dir("odd")
    at = dt.datetime(2025, 1, 1, 12, 0, 0)
    actual = rows_of(change_jobs.create_orders_job(spark, d, at))
    expected = sql_rows(duck(d), """
        SELECT id, product_id, customer_id, date_order, quantity, status_id FROM shop_order
        UNION ALL
        SELECT (SELECT coalesce(max(id), 0) FROM shop_order)
                   + row_number() OVER (ORDER BY src_seq, arrived_at, quantity NULLS FIRST, product_id NULLS FIRST,
                                                    customer_id NULLS FIRST, status_id NULLS FIRST, requested_at NULLS FIRST),
               product_id, customer_id, TIMESTAMP '2025-01-01 12:00:00', quantity, status_id
        FROM order_request""")
    assert_same(actual, expected)
