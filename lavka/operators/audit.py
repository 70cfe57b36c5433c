"""Key and reference checks of the store: missing or repeated ids, dangling references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lavka.model import CUSTOMER, ORDERS, PRODUCT, STATUS, Store
FAULT_COLUMNS = ["table_name", "rule", "id"]


def key_faults(table: DataFrame, name: str) -> DataFrame:
    """'null_id' per row without id and 'duplicate_id' per id held by two or more rows."""
    nulls = table.where(F.col("id").isNull()).select(
        F.lit(name).alias("table_name"), F.lit("null_id").alias("rule"), F.col("id"))
    repeated = (
        table.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(F.lit(name).alias("table_name"), F.lit("duplicate_id").alias("rule"), F.col("id"))
    )
    return nulls.unionByName(repeated)


def dangling_references(store: Store) -> DataFrame:
    """Orders whose non-NULL product, customer or status id names no row; one row per broken reference.

    The order table is passed once through two shuffle joins (product, customer) and a
    broadcast of the bounded status table, carrying existence flags, and each order emits
    one row per flag that fails.
    """
    def ids(df: DataFrame, key: str, flag: str) -> DataFrame:
        return df.where(F.col("id").isNotNull()).select(F.col("id").alias(key)).distinct().withColumn(flag, F.lit(True))

    flagged = (
        store.orders.select("id", "product_id", "customer_id", "status_id")
        .join(ids(store.status, "status_id", "_s"), "status_id", "left")
        .join(ids(store.product, "product_id", "_p"), "product_id", "left")
        .join(ids(store.customer, "customer_id", "_c"), "customer_id", "left")
    )

    def broken(key: str, flag: str, rule: str):
        return F.when(F.col(key).isNotNull() & F.col(flag).isNull(), F.lit(rule))

    rules = F.array_compact(F.array(
        broken("product_id", "_p", "dangling_product"),
        broken("customer_id", "_c", "dangling_customer"),
        broken("status_id", "_s", "dangling_status"),
    ))
    return flagged.select(F.lit(ORDERS).alias("table_name"), F.explode(rules).alias("rule"), F.col("id"))


def integrity_faults(store: Store) -> DataFrame:
    """Every key and reference fault of the store as (table_name, rule, id)."""
    out = dangling_references(store)
    for name in (ORDERS, PRODUCT, CUSTOMER, STATUS):
        out = out.unionByName(key_faults(store.table(name), name))
    return out
