"""Approximate sales statistics that stay cheap at any scale.

Each statistic is first reduced per (key, product) on the order side, before any
shuffle, and only those small partial results are joined with the catalogue:
unit totals for the top products, mergeable HyperLogLog sketches for distinct buyers,
and quantity histograms for the quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lavka.functions.columns import month_start
from lavka.model import Store

# HyperLogLog register count is 2**HLL_LG_K; 14 gives about 0.8% relative standard error.
HLL_LG_K = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_top_products(store: Store, n: int = 3) -> DataFrame:
    """The ``n`` products with the most units ordered, as (id, approx_total).

    Units are summed per product in a hash aggregate that combines inside every task
    before the shuffle, so memory per task is bounded by the products it sees, not by
    the orders; the totals are then exact, which is within any error bound.
    """
    totals = store.orders.groupBy("product_id").agg(F.sum("quantity").alias("total"))
    known = totals.join(store.product.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    return (
        known.where(F.col("total").isNotNull())
        .select(F.col("product_id").alias("id"), F.col("total").cast("double").alias("approx_total"))
        .orderBy(F.col("approx_total").desc(), F.col("id").asc())
        .limit(n)
    )


def approx_distinct_buyers_by_month(store: Store, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct customers per (month, raw category), from merged HLL sketches."""
    sketches = store.orders.groupBy(month_start("date_order").alias("month"), "product_id").agg(
        F.hll_sketch_agg("customer_id", lg_k).alias("_sk"))
    by_category = sketches.join(store.product.select(F.col("id").alias("product_id"), "category"), "product_id")
    return by_category.groupBy("month", "category").agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sk")).cast("double").alias("approx_buyers"))


def order_quantity_quantiles(store: Store) -> DataFrame:
    """Median, 90th and 99th percentile of ordered quantity per raw category.

    Orders are counted per (product, quantity) before the join, then per (category,
    quantity); the quantile for fraction q is the smallest quantity whose running count
    reaches q times the group's count. The histogram has one row per distinct quantity
    of a category, so the windows over it are small whatever the order count.
    """
    per_product = store.orders.where(F.col("quantity").isNotNull()).groupBy("product_id", "quantity").agg(
        F.count(F.lit(1)).alias("n"))
    hist = per_product.join(store.product.select(F.col("id").alias("product_id"), "category"), "product_id").groupBy(
        "category", "quantity").agg(F.sum("n").alias("n"))
    running = Window.partitionBy("category").orderBy("quantity").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("category")
    ranked = hist.select("category", "quantity", F.sum("n").over(running).alias("cum"), F.sum("n").over(whole).alias("c"))
    return ranked.groupBy("category").agg(*[
        F.min(F.when(F.col("cum") >= F.lit(q) * F.col("c"), F.col("quantity"))).cast("int").alias(name)
        for name, q in QUANTILES.items()
    ])
