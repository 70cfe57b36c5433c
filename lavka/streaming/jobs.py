"""The streaming jobs: order intake, stock takes, product overwrites, daily request counts and
monthly category sales. Each takes the feed as a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lavka.functions.columns import month_start, wall_clock_micros
from lavka.model import (
    ORDER_REQUEST_SCHEMA,
    ORDER_SCHEMA,
    ORDERS,
    PRODUCT,
    PRODUCT_UPDATE_SCHEMA,
    STOCK_TAKE_SCHEMA,
)
from lavka.operators import changes
from lavka.operators.feeds import REQUEST_VALUES
from lavka.operators.keys import assign_ids, max_id
from lavka.operators.reports import finish_monthly_sales, sales_order
from lavka.runtime import cut_lineage
from lavka.sources.store import load_store, read_table
from lavka.streaming.common import (
    earlier_batches,
    latest_rows,
    read_stream,
    run_to_end,
    stream_session,
    write_batch,
)
from lavka.streaming.first_arrival import new_first_arrivals, seq_bucket

# How late a request may arrive after it was placed and still count in its own day.
REQUEST_LATENESS_DAYS = 7


# --- order intake ------------------------------------------------------------------------------

def _known_ids(table: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Ids of ``table`` among the batch's ``keys``: the bounded batch side is broadcast and the
    dimension is scanned without a shuffle."""
    wanted = keys.select(F.col(key).alias("id")).where(F.col("id").isNotNull()).distinct()
    return table.select("id").join(wanted, "id", "left_semi").select(F.col("id").alias(key)).withColumn(flag, F.lit(True))


def stream_order_intake(spark: SparkSession, source_dir: str, store_dir: str, out_dir: str) -> DataFrame:
    """Append incoming order requests to the order table as they arrive.

    The first arriving row per src_seq counts (a per-batch aggregate plus the seen-log of
    earlier batches); a request naming an unknown product, customer or status is
    quarantined; accepted ones become orders dated at their arrival, with ids above the
    starting order table's maximum. Returns (src_seq, outcome, order_id) for every
    request seen so far.
    """
    store = load_store(spark, store_dir)
    start = store.orders.agg(F.max("id").alias("m")).first()["m"] or 0
    stream = read_stream(spark, source_dir, ORDER_REQUEST_SCHEMA)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = cut_lineage(new_first_arrivals(batch, batch_id, out_dir, "src_seq", ["src_seq"] + REQUEST_VALUES,
                                              seq_bucket(), "bigint"))
        flagged = (
            rows.join(_known_ids(store.status, rows, "status_id", "_s"), "status_id", "left")
            .join(_known_ids(store.product, rows, "product_id", "_p"), "product_id", "left")
            .join(_known_ids(store.customer, rows, "customer_id", "_c"), "customer_id", "left")
        )

        def unknown(key: str, flag: str):
            return F.col(key).isNotNull() & F.col(flag).isNull()

        outcome = (F.when(unknown("product_id", "_p"), F.lit("unknown_product"))
                   .when(unknown("customer_id", "_c"), F.lit("unknown_customer"))
                   .when(unknown("status_id", "_s"), F.lit("unknown_status"))
                   .otherwise(F.lit("accepted")))
        judged = flagged.select("src_seq", outcome.alias("outcome"), *REQUEST_VALUES)
        before = earlier_batches(spark, out_dir, "orders", batch_id, "id bigint")
        base = F.greatest(F.lit(start).cast("bigint"), max_id(before))
        accepted = assign_ids(judged.where(F.col("outcome") == "accepted"),
                              [F.col("arrived_at").asc(), F.col("src_seq").asc()], base)
        write_batch(accepted.select("id", "product_id", "customer_id", F.col("arrived_at").alias("date_order"),
                                    "quantity", "status_id"), out_dir, "orders", batch_id)
        write_batch(judged.where(F.col("outcome") != "accepted"), out_dir, "quarantine", batch_id)
        result = judged.select("src_seq", "outcome").join(
            accepted.select("src_seq", F.col("id").alias("order_id")), "src_seq", "left")
        write_batch(result, out_dir, "outcomes", batch_id)

    run_to_end(stream, f"{out_dir}/checkpoint", sink)
    return spark.read.parquet(f"{out_dir}/outcomes").drop("batch_id")


def intake_orders(spark: SparkSession, store_dir: str, out_dir: str) -> DataFrame:
    """The order table with every order the intake stream appended so far."""
    return read_table(spark, store_dir, ORDERS).unionByName(
        spark.read.schema(ORDER_SCHEMA).parquet(f"{out_dir}/orders").select(*ORDER_SCHEMA.fieldNames()))


# --- stock takes -------------------------------------------------------------------------------

def stream_stock_takes(spark: SparkSession, source_dir: str, store_dir: str, out_dir: str) -> DataFrame:
    """Subtract stock-take messages from stock as they arrive, each distinct message once.

    Re-sent copies are equal in every column, so a message seen by an earlier batch is
    found in the applied-message log under its own month, and only the months a batch
    touches are read. Returns the current product table.
    """
    product = read_table(spark, store_dir, PRODUCT)
    stream = read_stream(spark, source_dir, STOCK_TAKE_SCHEMA)

    def sink(batch: DataFrame, batch_id: int) -> None:
        messages = cut_lineage(
            batch.select("product_id", "amount", "taken_at").distinct()
            .withColumn("month", F.trunc(F.to_date("taken_at"), "month")))
        # At most one value per calendar month: a bounded list that prunes the log's partitions.
        months = [r["month"] for r in messages.select("month").distinct().collect()]
        seen = earlier_batches(spark, out_dir, "applied", batch_id,
                               "product_id bigint, amount int, taken_at timestamp_ntz, month date")
        if months:
            seen = seen.where(F.col("month").isin(months))
        seen = seen.select("product_id", "amount", "taken_at", "month")
        fresh = messages.join(seen, [messages[c].eqNullSafe(seen[c]) for c in ("product_id", "amount", "taken_at", "month")],
                              "left_anti")
        known = _known_ids(product, fresh, "product_id", "_known")
        flagged = fresh.join(known, "product_id", "left")
        usable = flagged.where(F.col("amount").isNotNull() & F.col("_known").isNotNull()).drop("_known")
        write_batch(flagged.where(F.col("amount").isNull() | F.col("_known").isNull()).drop("_known"),
                    out_dir, "quarantine", batch_id)
        write_batch(usable.groupBy("product_id").agg(F.sum("amount").alias("taken")), out_dir, "deltas", batch_id)
        write_batch(fresh, out_dir, "applied", batch_id, partition_by="month")

    run_to_end(stream, f"{out_dir}/checkpoint", sink)
    return current_stock(spark, product, out_dir)


def current_stock(spark: SparkSession, product: DataFrame, out_dir: str) -> DataFrame:
    deltas = spark.read.parquet(f"{out_dir}/deltas").select("product_id", "taken")
    return changes.decrement_stock(product, deltas.withColumnRenamed("taken", "amount")).table


# --- product overwrites ------------------------------------------------------------------------

def latest_overwrites(stream: DataFrame) -> DataFrame:
    """Per product the latest overwrite so far, and whether different rows tie on its time.

    ``max(changed_at, price, quantity)`` and ``min(-changed_at, price, quantity)`` both
    pick the latest time; they disagree on the values exactly when different rows share
    it. Both are plain aggregates, so Spark's streaming state keeps one row per product.
    """
    micros = wall_clock_micros("changed_at")
    agg = stream.groupBy("product_id").agg(
        F.max(F.struct(micros.alias("t"), F.col("price"), F.col("quantity"))).alias("_hi"),
        F.min(F.struct((-micros).alias("t"), F.col("price"), F.col("quantity"))).alias("_lo"),
        F.max("changed_at").alias("changed_at"),
    )
    same = F.col("_hi.price").eqNullSafe(F.col("_lo.price")) & F.col("_hi.quantity").eqNullSafe(F.col("_lo.quantity"))
    return agg.select("product_id", F.col("_hi.price").alias("price"), F.col("_hi.quantity").alias("quantity"),
                      "changed_at", (~same).alias("conflict"))


def stream_product_updates(spark: SparkSession, source_dir: str, store_dir: str, out_dir: str,
                           state_partitions: int | None = None) -> DataFrame:
    """Keep prices and stock current from the overwrite feed; the latest change per product wins
    whatever its arrival order. Returns the current product table."""
    product = read_table(spark, store_dir, PRODUCT)
    latest = latest_overwrites(read_stream(stream_session(spark, state_partitions), source_dir, PRODUCT_UPDATE_SCHEMA))
    run_to_end(latest, f"{out_dir}/checkpoint", lambda b, i: write_batch(b, out_dir, "latest", i), "update")
    return current_products(spark, product, out_dir)


def current_products(spark: SparkSession, product: DataFrame, out_dir: str) -> DataFrame:
    latest = latest_rows(spark, out_dir, "latest", ["product_id"])
    if latest is None:
        return product
    usable = latest.where(~F.col("conflict"))
    return changes.update_products(product, usable).table


# --- daily request counts ----------------------------------------------------------------------

def stream_daily_order_requests(spark: SparkSession, source_dir: str, out_dir: str, lateness_days: int = REQUEST_LATENESS_DAYS,
                                state_partitions: int | None = None) -> DataFrame:
    """Requests and requested units per day of request time, first arrival per src_seq.

    Spark's streaming state holds the first arrival of each request placed within the last
    ``lateness_days``, counted from the newest request time; older days leave the state, and
    requests for them no longer count. Each batch writes only the requests it adds or corrects.
    Requests without a request time are left out.
    """
    requests = read_stream(stream_session(spark, state_partitions), source_dir, ORDER_REQUEST_SCHEMA)
    # The wall-clock time as an instant, since a watermark needs one.
    placed = requests.withColumn("placed", F.timestamp_micros(wall_clock_micros("requested_at")))
    values = ["arrived_at", *(c for c in REQUEST_VALUES if c != "arrived_at")]
    firsts = (placed.withWatermark("placed", f"{lateness_days} days").groupBy(F.window("placed", "1 day"), "src_seq")
              .agg(F.min(F.struct(*values)).alias("first")))
    run_to_end(firsts.select("src_seq", "first"), f"{out_dir}/checkpoint", lambda b, i: write_batch(b, out_dir, "firsts", i), "update")
    # A request sent again for another day has a row for each; the first arrival of all counts.
    first = spark.read.parquet(f"{out_dir}/firsts").groupBy("src_seq").agg(F.min("first").alias("first"))
    return first.groupBy(F.to_date("first.requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("first.quantity").alias("units")).orderBy("day")


# --- monthly category sales --------------------------------------------------------------------

def stream_monthly_category_sales(spark: SparkSession, source_dir: str, store_dir: str, out_dir: str,
                                  state_partitions: int | None = None) -> DataFrame:
    """Monthly category sales over the order table read as an append stream.

    Orders are joined with the catalogue as a static table and aggregated per (month,
    raw category) in Spark's streaming state; each batch writes the groups it updated.
    Returns the current table in report order.
    """
    session = stream_session(spark, state_partitions)
    product = read_table(session, store_dir, PRODUCT).select(F.col("id").alias("product_id"), "category", "price")
    orders = read_stream(session, source_dir, ORDER_SCHEMA)
    sales = orders.join(product, "product_id").groupBy(month_start("date_order").alias("month"), "category").agg(
        F.count(F.lit(1)).alias("orders_count"), F.sum("quantity").alias("total_quantity"),
        F.sum(F.col("quantity") * F.col("price")).alias("revenue"))
    run_to_end(sales, f"{out_dir}/checkpoint", lambda b, i: write_batch(b, out_dir, "sales", i), "update")
    return finish_monthly_sales(latest_rows(spark, out_dir, "sales", ["month", "category"])).orderBy(*sales_order())
