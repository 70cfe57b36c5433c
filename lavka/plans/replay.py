"""Replay every feed day by day against the store, as one set-based Spark job.

Each feed row belongs to a day: arrival for requests, ``changed_at`` for overwrites,
``taken_at`` for stock takes and ``requested_at`` for deletions. Within a day new
products and customers are inserted first, then orders are taken in, then overwrites
and stock takes apply, and deletions come last. Deletions follow the no-cascade rule:
an entity is removed by the first deletion request on or after the day it exists.

Running the days one after another would need a round of jobs per day. Instead every
entity gets a birth day (store rows exist from the start) and a death day, and every
event checks "alive on its day" through an equi-join on the id plus a day-range filter,
which gives the same result as the sequential replay.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lavka.model import CUSTOMER_SCHEMA, ORDER_SCHEMA, PRODUCT_SCHEMA, Store
from lavka.operators import changes
from lavka.operators.keys import assign_ids, max_id
from lavka.runtime import cut_lineage, new_run_dir
from lavka.sources.store import load_store, read_feed, write_snapshot

REPORT_COLUMNS = ["day", "event", "n_rows"]


@dataclass(frozen=True)
class Replay:
    store: Store
    report: DataFrame  # day, event, n_rows


def _first_per(rows: DataFrame, key: str, values: list[str]) -> DataFrame:
    """The earliest arriving row per ``key``; rows arriving together rank by their values, NULLs first."""
    first = F.min(F.struct(F.col("arrived_at"), *[F.col(c) for c in values]))
    return rows.groupBy(key).agg(first.alias("_f")).select(
        key, F.col("_f.arrived_at").alias("arrived_at"), *[F.col("_f")[c].alias(c) for c in values])


def _alive_on(day: Column, born: Column, died: Column) -> Column:
    """Alive during ``day``: born on or before it (store rows always), not deleted before it."""
    return (born.isNull() | (born <= day)) & (died.isNull() | (died >= day))


def _deaths(ids: DataFrame, requests: DataFrame, column: str) -> DataFrame:
    """Death day per id: the first deletion request day on or after its birth day."""
    asked = requests.where(F.col(column).isNotNull()).select(
        F.col(column).alias("id"), F.to_date("requested_at").alias("_rd"))
    hits = ids.select("id", "born").join(asked, "id").where(F.col("born").isNull() | (F.col("_rd") >= F.col("born")))
    return hits.groupBy("id").agg(F.min("_rd").alias("died"))


def _with_life(table: DataFrame, requests: DataFrame, column: str) -> DataFrame:
    return table.join(_deaths(table, requests, column), "id", "left")


def _overwrite_per_day(updates: DataFrame) -> DataFrame:
    """Each product's latest overwrite of each day, unless different ones share that time."""
    day = ["product_id", "_day"]
    newest = updates.groupBy(*day).agg(F.max("changed_at").alias("changed_at"))
    return (updates.join(newest, [*day, "changed_at"], "left_semi").groupBy(*day)
            .agg(F.count("*").alias("_n"), F.first("price").alias("price"), F.first("quantity").alias("quantity"))
            .where("_n = 1"))


def _event(df: DataFrame, day: Column, name: str) -> DataFrame:
    return df.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n_rows")).select(
        "day", F.lit(name).alias("event"), "n_rows")


def daily_feed_replay(store: Store, feeds: dict[str, DataFrame]) -> Replay:
    """The store after replaying ``feeds`` day by day, and a per-day count of each event."""
    deletes = feeds["delete_request"]
    p_cols = [f.name for f in PRODUCT_SCHEMA.fields if f.name != "id"]
    c_cols = [f.name for f in CUSTOMER_SCHEMA.fields if f.name != "id"]

    def insert(table: DataFrame, feed: DataFrame, cols: list[str]) -> DataFrame:
        firsts = _first_per(feed, "src_seq", cols).withColumn("born", F.to_date("arrived_at"))
        new = assign_ids(firsts, [F.col("born").asc(), F.col("src_seq").asc()], max_id(table))
        return table.withColumn("born", F.lit(None).cast("date")).unionByName(new.select("id", *cols, "born"))

    products = cut_lineage(_with_life(insert(store.product, feeds["product_request"], p_cols), deletes, "product_id"))
    customers = cut_lineage(_with_life(insert(store.customer, feeds["customer_request"], c_cols), deletes, "customer_id"))

    req_cols = ["product_id", "customer_id", "quantity", "status_id"]
    requests = _first_per(feeds["order_request"], "src_seq", req_cols).withColumn("day", F.to_date("arrived_at"))
    p_life = products.select(F.col("id").alias("product_id"), F.col("born").alias("_pb"), F.col("died").alias("_pd"),
                             F.lit(True).alias("_pk"))
    c_life = customers.select(F.col("id").alias("customer_id"), F.col("born").alias("_cb"), F.col("died").alias("_cd"),
                              F.lit(True).alias("_ck"))
    statuses = store.status.select(F.col("id").alias("status_id"), F.lit(True).alias("_s"))
    judged = (requests.join(p_life, "product_id", "left").join(c_life, "customer_id", "left")
              .join(statuses, "status_id", "left"))
    day = F.col("day")
    accepted_flag = (
        (F.col("product_id").isNull() | (F.col("_pk").isNotNull() & _alive_on(day, F.col("_pb"), F.col("_pd"))))
        & (F.col("customer_id").isNull() | (F.col("_ck").isNotNull() & _alive_on(day, F.col("_cb"), F.col("_cd"))))
        & (F.col("status_id").isNull() | F.col("_s").isNotNull())
    )
    judged = cut_lineage(judged.withColumn("_ok", accepted_flag))
    accepted = assign_ids(judged.where("_ok"), [day.asc(), F.col("src_seq").asc()], max_id(store.orders))
    new_orders = accepted.select("id", "product_id", "customer_id", F.col("arrived_at").alias("date_order"),
                                 "quantity", "status_id", F.col("day").alias("born"))
    orders = cut_lineage(_with_life(
        store.orders.withColumn("born", F.lit(None).cast("date")).unionByName(new_orders), deletes, "order_id"))

    def applied(feed: DataFrame, stamp: str) -> DataFrame:
        rows = feed.distinct().withColumn("_day", F.to_date(stamp))
        return rows.join(p_life, "product_id").where(_alive_on(F.col("_day"), F.col("_pb"), F.col("_pd"))).drop(
            "_pb", "_pd", "_pk")

    updates = cut_lineage(applied(feeds["product_update"].select("product_id", "price", "quantity", "changed_at"),
                                  "changed_at"))
    takes = cut_lineage(applied(feeds["stock_take"].select("product_id", "amount", "taken_at"), "taken_at"))
    # A day's overwrite replaces what earlier days left, so only the last one and the stock taken
    # from that day on still count. A day whose latest overwrites differ changes nothing.
    overwrites = _overwrite_per_day(updates).groupBy("product_id").agg(
        F.max("_day").alias("_since"), F.max_by(F.struct("price", "quantity"), "_day").alias("_v"))
    overwrites = cut_lineage(overwrites.select("product_id", "_since", "_v.price", "_v.quantity"))
    final_products = products.where(F.col("died").isNull()).select(*PRODUCT_SCHEMA.fieldNames())
    final_products = changes.update_products(final_products, overwrites.drop("_since")).table
    counted = takes.where(F.col("amount").isNotNull()).join(overwrites.select("product_id", "_since"), "product_id", "left").where(
        F.col("_since").isNull() | (F.col("_day") >= F.col("_since")))
    final_products = changes.decrement_stock(final_products, counted.select("product_id", "amount")).table

    report = (
        _event(products.where(F.col("born").isNotNull()), F.col("born"), "product_added")
        .unionByName(_event(customers.where(F.col("born").isNotNull()), F.col("born"), "customer_added"))
        .unionByName(_event(judged.where("_ok"), day, "order_accepted"))
        .unionByName(_event(judged.where(~F.col("_ok")), day, "order_rejected"))
        .unionByName(_event(updates, F.col("_day"), "product_update_applied"))
        .unionByName(_event(takes.where(F.col("amount").isNotNull()), F.col("_day"), "stock_take_applied"))
        .unionByName(_event(orders.where(F.col("died").isNotNull()), F.col("died"), "order_deleted"))
        .unionByName(_event(products.where(F.col("died").isNotNull()), F.col("died"), "product_deleted"))
        .unionByName(_event(customers.where(F.col("died").isNotNull()), F.col("died"), "customer_deleted"))
    )
    final = store.with_(
        product=final_products,
        customer=customers.where(F.col("died").isNull()).select(*CUSTOMER_SCHEMA.fieldNames()),
        orders=orders.where(F.col("died").isNull()).select(*ORDER_SCHEMA.fieldNames()),
    )
    return Replay(final, report)


FEEDS = ("product_request", "customer_request", "order_request", "product_update", "stock_take", "delete_request")


def daily_feed_replay_job(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay all feeds against the store, write the resulting store, and report events per day."""
    store = load_store(spark, store_dir)
    replay = daily_feed_replay(store, {name: read_feed(spark, store_dir, name) for name in FEEDS})
    out = out_dir or new_run_dir(spark, "replay")
    write_snapshot(replay.store, f"{out}/snapshot")
    replay.report.write.mode("errorifexists").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report").orderBy("day", "event")
