"""Order-flow and stock outlook reports.

Creating an order does not reserve stock, so the stock column alone overstates what can
be sold; these reports look at the orders still open.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lavka.functions.columns import month_start
from lavka.model import LOW_STOCK_THRESHOLD, NEW, PAID, SHIPPED, Store
# Statuses of orders that are placed but not yet delivered, cancelled or returned.
OPEN_STATUSES = (NEW, PAID, SHIPPED)


def order_status_funnel(store: Store) -> DataFrame:
    """Orders per calendar month and status name, with each status's share of the month.

    Orders are counted per (month, status id) inside each task before the shuffle; only
    then are the bounded status names joined. Orders whose status names no row are left
    out. Columns: month, status, orders_count, share.
    """
    counts = store.orders.groupBy(month_start("date_order").alias("month"), "status_id").agg(
        F.count(F.lit(1)).alias("orders_count"))
    names = store.status.select(F.col("id").alias("status_id"), F.col("name").alias("status"))
    named = counts.join(names, "status_id")
    # One small group per month: the month's status rows.
    month_total = F.sum("orders_count").over(Window.partitionBy("month"))
    return (
        named.select("month", "status", "orders_count", (F.col("orders_count") / month_total).alias("share"))
        .orderBy(F.col("month").desc_nulls_first(), F.col("orders_count").desc(), F.col("status").asc_nulls_last())
    )


def projected_stock(store: Store, threshold: int = LOW_STOCK_THRESHOLD,
                    open_statuses: Sequence[str] = OPEN_STATUSES) -> DataFrame:
    """Products whose stock minus units in open orders is below ``threshold``, lowest first.

    Units of open orders are summed per product before the join with the catalogue. A
    product without open orders has 0 open units; NULL stock gives no projection and is
    left out. Columns: id, description, quantity, open_units, projected_quantity.
    """
    wanted = store.status.where(F.col("name").isin(list(open_statuses))).select(F.col("id").alias("status_id"))
    open_units = (store.orders.join(wanted, "status_id", "left_semi").groupBy("product_id")
                  .agg(F.sum("quantity").alias("open_units")))
    joined = store.product.join(open_units.withColumnRenamed("product_id", "id"), "id", "left")
    units = F.coalesce(F.col("open_units"), F.lit(0)).cast("bigint")
    return (
        joined.select("id", "description", "quantity", units.alias("open_units"),
                      (F.col("quantity") - units).alias("projected_quantity"))
        .where(F.col("projected_quantity") < F.lit(threshold))
        .orderBy(F.col("projected_quantity").asc(), F.col("id").asc())
    )
