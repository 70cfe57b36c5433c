"""A product holding a third of all orders: the star joins are split by adaptive execution
and the aggregates combine per task, with results unchanged."""

from pyspark.sql import functions as F

from lavka.model import CUSTOMER_SCHEMA, PRODUCT_SCHEMA, STATUS_SCHEMA, Store
from lavka.operators.audit import dangling_references
from lavka.operators.reports import top_products


def skewed_store(spark, n=60_000):
    # Made-up rows: product 1 takes every third order, the rest spread over 5,000 products.
    orders = spark.range(n).select(
        (F.col("id") + 1).alias("id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 5000 + 2).cast("bigint").alias("product_id"),
        (F.col("id") % 700 + 1).alias("customer_id"),
        F.lit("2024-01-01 00:00:00").cast("timestamp_ntz").alias("date_order"),
        F.lit(1).alias("quantity"),
        F.lit(2).cast("bigint").alias("status_id"),
    )
    product = spark.range(1, 5001).select(
        F.col("id"), F.concat(F.lit("p"), F.col("id").cast("string")).alias("description"),
        F.lit(1).cast("decimal(12,2)").alias("price"), F.lit(5).alias("quantity"), F.lit("c").alias("category"))
    customer = spark.range(1, 701).select(
        F.col("id"), F.lit("A").alias("first_name"), F.lit("B").alias("last_name"),
        F.lit(None).cast("string").alias("phone"), F.lit(None).cast("string").alias("email"))
    status = spark.createDataFrame([(2, "Оплачен")], STATUS_SCHEMA)
    return Store(product.select(*PRODUCT_SCHEMA.fieldNames()), customer.select(*CUSTOMER_SCHEMA.fieldNames()),
                 orders, status)


def test_hot_product_join_is_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        store = skewed_store(spark)
        broken = dangling_references(store)
        rows = broken.collect()
        plan = broken._jdf.queryExecution().executedPlan().toString()
        assert "isSkew=true" in plan or "skew=true" in plan
        # Product ids 2..5001 exist except 5001; only orders naming product 5001 dangle.
        assert {r.rule for r in rows} == {"dangling_product"}
        assert len(rows) == sum(1 for i in range(60_000) if i % 3 != 0 and i % 5000 + 2 == 5001)
        assert [tuple(r) for r in top_products(store, 1).collect()] == [(1, "p1", 20_000)]
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
