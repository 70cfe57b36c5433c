"""What customers spent, as sums that changes can be added to.

Spend is a sum over pairs of a counted order and its product, so new orders and prices add
their share and replaced ones take theirs off again; orders that stay as they were are not read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lavka.functions.columns import full_name, money
from lavka.model import COMPLETED, Store

# Of each customer: counted orders, those of them that have a value, and the sum of the values.
SUMS = ("orders", "valued", "spent")


def difference(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The distinct rows by ``columns`` that ``new`` has more often than ``old``, or less often, and by how many (``times``)."""
    signed = old.select(*columns, F.lit(-1).alias("times")).unionByName(new.select(*columns, F.lit(1).alias("times")))
    return signed.groupBy(*columns).agg(F.sum("times").alias("times")).where("times <> 0")


def customer_sums(orders: DataFrame, product: DataFrame, status: DataFrame, statuses: Sequence[str] = COMPLETED) -> DataFrame:
    """``customer_id`` and its ``SUMS`` over ``orders`` in ``statuses`` that name a product.

    A column ``times`` of ``orders`` or ``product`` says how often a row counts; negative rows are taken off.
    """
    def times(table: DataFrame):
        return F.col("times") if "times" in table.columns else F.lit(1)

    wanted = status.where(F.col("name").isin(list(statuses))).select(F.col("id").alias("status_id"))
    counted = orders.join(wanted, "status_id", "left_semi").where("customer_id is not null").select(
        "customer_id", "product_id", "quantity", times(orders).cast("long").alias("_order_times"))
    prices = product.select(F.col("id").alias("product_id"), "price", times(product).cast("long").alias("_price_times"))
    value = F.col("quantity") * F.col("price")
    n = F.col("_order_times") * F.col("_price_times")
    sums = counted.join(prices, "product_id").select("customer_id", n.alias("n"), value.alias("value")).groupBy("customer_id").agg(
        F.sum("n").alias("orders"), F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("valued"),
        F.coalesce(F.sum(F.col("n") * F.col("value")), F.lit(0)).cast("decimal(38,2)").alias("spent"))
    return _unlike_zero(sums)


def changed_sums(old: Store, product: DataFrame, replaced: DataFrame, replacing: DataFrame) -> DataFrame:
    """What to add to the sums of each customer when orders and products change.

    ``old`` is the store before and ``product`` the catalogue afterwards. ``replaced`` are the old
    orders that went or changed, ``replacing`` their new versions and all new orders.
    """
    moved = replaced.withColumn("times", F.lit(-1)).unionByName(replacing.withColumn("times", F.lit(1)))
    repriced = difference(old.product, product, ["id", "price"])
    return added_up(customer_sums(moved, product, old.status).unionByName(customer_sums(old.orders, repriced, old.status)))


def added_up(sums: DataFrame) -> DataFrame:
    """One row per customer; customers whose sums are all zero have none."""
    return _unlike_zero(sums.groupBy("customer_id").agg(*(F.sum(c).cast(sums.schema[c].dataType).alias(c) for c in SUMS)))


def _unlike_zero(sums: DataFrame) -> DataFrame:
    return sums.where("orders <> 0 or valued <> 0 or spent <> 0")


def spend_report(sums: DataFrame, customer: DataFrame) -> DataFrame:
    """The report of :func:`lavka.operators.reports.customer_spend` from sums, highest spend first."""
    names = customer.select(F.col("id").alias("customer_id"), full_name("first_name", "last_name").alias("customer_name"))
    total = F.when(F.col("valued") > 0, F.col("spent"))
    return (added_up(sums).where("orders > 0").join(names, "customer_id")
            .select(F.col("customer_id").alias("id"), "customer_name", money(total).alias("total_spent"))
            .orderBy(F.col("total_spent").desc_nulls_first(), F.col("id").asc()))
