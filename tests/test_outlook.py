"""Order-status funnel and projected stock against DuckDB, and on the hand-made store."""

import pytest

from lavka.operators.outlook import order_status_funnel, projected_stock
from lavka.plans import report_jobs
from lavka.plans.sql import job_sql
from tests.compare import assert_same, duck, rows_of, sql_rows
from tests.conftest import data_dir
from tests.edge import edge_store


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["order_status_funnel", "projected_stock"])
def test_outlook_matches_sql(spark, folder, name):
    d = data_dir(folder)
    actual = rows_of(getattr(report_jobs, f"{name}_job")(spark, d))
    expected = sql_rows(duck(d), job_sql(name))
    assert expected
    assert_same(actual, expected, ordered=name == "projected_stock")


def test_projected_stock_on_edge_store(spark):
    rows = [tuple(r) for r in projected_stock(edge_store(spark)).collect()]
    # Laptop: 3 in stock, open Paid order of 2 -> 1; Chair 3: 9 in stock, Shipped 1 + 3 -> 5;
    # Cable: 10 in stock, New order of 1 -> 9; Chair 4: 0 in stock, nothing open -> 0.
    assert rows == [(4, "Chair", 0, 0, 0), (1, "Laptop", 3, 2, 1), (3, "Chair", 9, 4, 5), (2, "Cable", 10, 1, 9)]


def test_funnel_shares_add_up(spark):
    funnel = order_status_funnel(edge_store(spark)).collect()
    months = {}
    for r in funnel:
        months[r.month] = months.get(r.month, 0) + r.share
    assert all(abs(v - 1) < 1e-9 for v in months.values())
