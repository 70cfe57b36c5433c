"""The set-based daily replay against a plain day-by-day replay written with pandas."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lavka.plans.replay import FEEDS, daily_feed_replay
from lavka.sources.store import load_store, read_feed
from tests.compare import assert_same, rows_of
from tests.conftest import data_dir


def _v(x):
    if x is None or (isinstance(x, float) and math.isnan(x)) or x is pd.NaT:
        return None
    if isinstance(x, pd.Timestamp):
        return x.to_pydatetime()
    return x


def _load(folder, name):
    df = pd.read_parquet(os.path.join(folder, f"{name}.parquet"))
    return [{k: _v(v) for k, v in row.items()} for row in df.astype(object).to_dict("records")]


def _firsts(rows):
    """Earliest arrival per src_seq; rows arriving together rank by their values, NULLs first."""
    def rank(r):
        rest = [k for k in r if k not in ("src_seq", "arrived_at")]
        return (r["arrived_at"], *[(r[k] is not None, r[k] if r[k] is not None else 0) for k in rest])

    seen, out = set(), []
    for r in sorted(rows, key=rank):
        if r["src_seq"] not in seen:
            seen.add(r["src_seq"])
            out.append(r)
    return out


def _distinct(rows, cols):
    return list({tuple(r[c] for c in cols): r for r in rows}.values())


def brute_force_replay(folder):
    """Apply each day's feeds in turn: inserts, orders, overwrites, stock takes, deletions."""
    products = {r["id"]: r for r in _load(folder, "product")}
    customers = {r["id"]: r for r in _load(folder, "shop_customer")}
    orders = {r["id"]: r for r in _load(folder, "shop_order")}
    statuses = {r["id"] for r in _load(folder, "order_status")}
    by_day = {}

    def put(kind, day, row):
        by_day.setdefault(day, {}).setdefault(kind, []).append(row)

    for r in _firsts(_load(folder, "product_request")):
        put("p", r["arrived_at"].date(), r)
    for r in _firsts(_load(folder, "customer_request")):
        put("c", r["arrived_at"].date(), r)
    for r in _firsts(_load(folder, "order_request")):
        put("o", r["arrived_at"].date(), r)
    for r in _distinct(_load(folder, "product_update"), ["product_id", "price", "quantity", "changed_at"]):
        put("u", r["changed_at"].date(), r)
    for r in _distinct(_load(folder, "stock_take"), ["product_id", "amount", "taken_at"]):
        put("s", r["taken_at"].date(), r)
    for r in _load(folder, "delete_request"):
        put("d", r["requested_at"].date(), r)
    next_p, next_c, next_o = max(products) + 1, max(customers) + 1, max(orders) + 1
    first_new_order = next_o
    for day in sorted(by_day):
        ev = by_day[day]
        for r in sorted(ev.get("p", []), key=lambda r: r["src_seq"]):
            products[next_p] = {"id": next_p, **{k: r[k] for k in ("description", "price", "quantity", "category")}}
            next_p += 1
        for r in sorted(ev.get("c", []), key=lambda r: r["src_seq"]):
            customers[next_c] = {"id": next_c, **{k: r[k] for k in ("first_name", "last_name", "phone", "email")}}
            next_c += 1
        for r in sorted(ev.get("o", []), key=lambda r: r["src_seq"]):
            ok = ((r["product_id"] is None or r["product_id"] in products)
                  and (r["customer_id"] is None or r["customer_id"] in customers)
                  and (r["status_id"] is None or r["status_id"] in statuses))
            if ok:
                orders[next_o] = {"id": next_o, "product_id": r["product_id"], "customer_id": r["customer_id"],
                                  "date_order": r["arrived_at"], "quantity": r["quantity"], "status_id": r["status_id"]}
                next_o += 1
        overwrites = {}
        for r in ev.get("u", []):
            if r["product_id"] in products:
                overwrites.setdefault(r["product_id"], []).append(r)
        for pid, rows in overwrites.items():
            top = max(r["changed_at"] for r in rows)
            values = {(r["price"], r["quantity"]) for r in rows if r["changed_at"] == top}
            if len(values) == 1:
                products[pid]["price"], products[pid]["quantity"] = next(iter(values))
        for r in ev.get("s", []):
            if r["product_id"] in products and r["amount"] is not None and products[r["product_id"]]["quantity"] is not None:
                products[r["product_id"]]["quantity"] -= r["amount"]
        for r in ev.get("d", []):
            orders.pop(r["order_id"], None)
            products.pop(r["product_id"], None)
            customers.pop(r["customer_id"], None)
    return products, customers, orders, next_o - first_new_order


def _rows(table, cols):
    out = []
    for r in table.values():
        row = []
        for c in cols:
            v = r[c]
            row.append(round(float(v), 6) if hasattr(v, "as_tuple") else v)
        out.append(tuple(row))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_matches_day_by_day(spark, folder):
    d = data_dir(folder)
    replay = daily_feed_replay(load_store(spark, d), {n: read_feed(spark, d, n) for n in FEEDS})
    products, customers, orders, accepted = brute_force_replay(d)
    p_cols = ["id", "description", "price", "quantity", "category"]
    assert_same(rows_of(replay.store.product.select(p_cols)), _rows(products, p_cols))
    c_cols = ["id", "first_name", "last_name", "phone", "email"]
    assert_same(rows_of(replay.store.customer.select(c_cols)), _rows(customers, c_cols))
    o_cols = ["id", "product_id", "customer_id", "date_order", "quantity", "status_id"]
    assert_same(rows_of(replay.store.orders.select(o_cols)), _rows(orders, o_cols))
    got = replay.report.where("event = 'order_accepted'").groupBy().sum("n_rows").first()[0]
    assert got == accepted


def test_stock_follows_the_days(spark):
    """Take 5, later overwrite to 25; overwrite to 10, tied overwrites a day later, then take 3. Made-up rows."""
    d = data_dir("odd")
    store = load_store(spark, d)
    store = store.with_(product=spark.createDataFrame([(1, "a", 1, 9, "c"), (2, "b", 1, 9, "c")], "id long, description string, price int, quantity int, category string")
                        .withColumn("price", F.col("price").cast("decimal(12,2)")))
    feeds = {n: read_feed(spark, d, n).limit(0) for n in FEEDS}
    at = lambda day: f"2024-01-0{day} 10:00:00"
    feeds["product_update"] = spark.createDataFrame(
        [(1, 1, 25, at(3)), (2, 1, 10, at(1)), (2, 1, 50, at(2)), (2, 1, 60, at(2))], "product_id long, price int, quantity int, changed_at string"
    ).selectExpr("product_id", "cast(price as decimal(12,2)) price", "quantity", "cast(changed_at as timestamp_ntz) changed_at")
    feeds["stock_take"] = spark.createDataFrame([(1, 5, at(1)), (2, 3, at(4))], "product_id long, amount int, taken_at string").selectExpr(
        "product_id", "amount", "cast(taken_at as timestamp_ntz) taken_at")
    assert {r["id"]: r["quantity"] for r in daily_feed_replay(store, feeds).store.product.collect()} == {1: 25, 2: 7}
