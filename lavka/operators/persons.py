"""Customers who registered more than once, found by shared emails and phones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lavka.model import Store
from lavka.runtime import cut_lineage


def contact_values(customer: DataFrame) -> DataFrame:
    """``(id, value)`` for each customer's email, without case and outer spaces, and the digits of the phone."""
    email = F.concat(F.lit("email "), F.nullif(F.lower(F.trim("email")), F.lit("")))
    phone = F.concat(F.lit("phone "), F.nullif(F.regexp_replace("phone", "[^0-9]", ""), F.lit("")))
    return customer.where("id is not null").select("id", F.explode(F.array(email, phone)).alias("value")).where("value is not null").distinct()


def kept_ids(customer: DataFrame) -> DataFrame:
    """``(id, kept_id)``: the smallest id of each person, linked over any chain of shared values.

    Each customer repeatedly takes the smallest id known to anyone with the same email or phone,
    and then what that customer has taken, until nothing changes. A value that very many
    customers share is a grouped minimum, never a list.
    """
    values = cut_lineage(contact_values(customer))
    kept = cut_lineage(values.select("id", F.col("id").alias("kept_id")).distinct())
    while True:
        known = values.join(kept, "id")
        lowest = known.groupBy("value").agg(F.min("kept_id").alias("low"))
        nearer = values.join(lowest, "value").groupBy("id").agg(F.min("low").alias("low"))
        onward = nearer.select(F.col("id").alias("low"), F.col("low").alias("next"))
        found = cut_lineage(nearer.join(onward, "low").join(kept, "id").select(
            "id", F.least("low", "next").alias("kept_id"), (F.least("low", "next") < F.col("kept_id")).alias("moved")))
        kept = found.drop("moved")
        if found.where("moved").isEmpty():
            return kept


def merge_duplicate_customers(store: Store) -> tuple[Store, DataFrame]:
    """The store with one customer per person, and ``id``, ``kept_id`` and ``orders_moved`` per customer row.

    Orders move to the customer that stays, whose values do not change.
    """
    kept = kept_ids(store.customer)
    merged = kept.where("id <> kept_id")
    moved = (store.orders.groupBy(F.col("customer_id").alias("id")).agg(F.count(F.lit(1)).alias("n")).join(merged, "id").select("id", "n"))
    report = store.customer.select("id").join(kept, "id", "left").join(moved, "id", "left").select(
        "id", F.coalesce("kept_id", "id").alias("kept_id"), F.coalesce("n", F.lit(0)).alias("orders_moved"))
    renamed = store.orders.join(merged.withColumnRenamed("id", "customer_id"), "customer_id", "left").select(
        *(F.coalesce("kept_id", "customer_id").alias(c) if c == "customer_id" else c for c in store.orders.columns))
    return store.with_(customer=store.customer.join(merged, "id", "left_anti"), orders=renamed), report
