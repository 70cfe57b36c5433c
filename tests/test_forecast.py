"""The demand forecast against what was really ordered afterwards, and on hand-made orders."""

import datetime as dt

import pytest

from lavka.model import ORDERS, PRODUCT
from lavka.operators.forecast import demand_forecast
from lavka.sources.store import read_table
from tests.conftest import data_dir
from tests.edge import edge_store

AS_OF = dt.date(2024, 12, 1)


@pytest.mark.parametrize("name,as_of", [("sf0.01", AS_OF), ("sf0.01", dt.date(2024, 6, 15)), ("odd", AS_OF)])
def test_better_than_repeating_the_last_period(spark, name, as_of):
    orders, product = (read_table(spark, data_dir(name), t) for t in (ORDERS, PRODUCT))
    forecast = {r["id"]: r["forecast_units"] for r in demand_forecast(orders, product, as_of).collect()}
    rows = orders.where("date_order is not null").selectExpr("product_id", "cast(date_order as date) as day", "coalesce(quantity, 0) as q").collect()
    sums = [dict.fromkeys(forecast, 0) for _ in range(2)]
    for r in rows:
        period = (r["day"] - as_of).days // 28 + 1
        if period in (0, 1) and r["product_id"] in forecast:
            sums[period][r["product_id"]] += r["q"]
    before, real = sums
    assert abs(sum(forecast.values()) - sum(real.values())) <= 0.15 * sum(real.values())
    error = lambda guess: sum(abs(guess[i] - real[i]) for i in real)
    assert error(forecast) <= 0.9 * error(before)
    assert len(forecast) == product.count() and min(forecast.values()) >= 0


def test_later_orders_change_nothing(spark):
    store = edge_store(spark)
    rows = lambda orders: sorted((r["id"], round(r["forecast_units"], 9)) for r in demand_forecast(orders, store.product, dt.date(2024, 2, 26)).collect())
    assert rows(store.orders) == rows(store.orders.where("date_order < '2024-02-26'"))
    assert rows(store.orders)[0][1] > 0
    assert rows(store.orders.limit(0)) == [(i, 0.0) for i in range(1, 7)]
