"""Approximate report jobs over a store folder."""

from pyspark.sql import DataFrame, SparkSession

from lavka.operators import sketches
from lavka.sources.store import load_store


def approx_top_products_job(spark: SparkSession, store_dir: str) -> DataFrame:
    return sketches.approx_top_products(load_store(spark, store_dir))


def approx_distinct_buyers_by_month_job(spark: SparkSession, store_dir: str) -> DataFrame:
    return sketches.approx_distinct_buyers_by_month(load_store(spark, store_dir))


def approx_order_quantity_quantiles_job(spark: SparkSession, store_dir: str) -> DataFrame:
    return sketches.order_quantity_quantiles(load_store(spark, store_dir))
