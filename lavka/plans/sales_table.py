"""A stored monthly category sales table, kept current by merging newly appended orders.

The table lives in a state folder with revenue kept as an exact decimal. A merge
recomputes only the calendar months that orders above the last merged id fall in
(back-dated orders included), from all orders of those months, and adds them as a new
version of those month partitions: ``monthly_sales/upto=<last merged id>/sales_month=...``.
Readers take each month from its newest version, so the table changes in place month by
month while nothing is ever deleted. The newest version number is the last merged id: a
merge that stopped before its write committed left no version, and its rerun recomputes
the same months; a rerun after a committed merge finds nothing new.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lavka.model import ORDERS, PRODUCT
from lavka.operators.reports import finish_monthly_sales, monthly_category_sales_exact, sales_order
from lavka.sources.paths import path_exists
from lavka.sources.store import read_orders_in_months, read_table

MONTH = "sales_month"
VERSION = "upto"


def _sales_path(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/monthly_sales"


def _write_version(sales: DataFrame, state_dir: str, last_id: int) -> None:
    path = f"{_sales_path(state_dir)}/{VERSION}={int(last_id)}"
    sales.withColumn(MONTH, F.to_date("month")).write.mode("errorifexists").partitionBy(MONTH).parquet(path)


def merged_up_to(spark: SparkSession, state_dir: str) -> int | None:
    """The last merged order id: the newest committed version, or None before the table exists."""
    if not path_exists(spark, _sales_path(state_dir)):
        return None
    return spark.read.parquet(_sales_path(state_dir)).agg(F.max(VERSION)).first()[0]


def build_sales_table(orders: DataFrame, product: DataFrame, state_dir: str, last_id: int) -> None:
    """Create the stored table from ``orders`` (those with id at or below ``last_id``)."""
    _write_version(monthly_category_sales_exact(orders.where(F.col("id") <= last_id), product), state_dir, last_id)


def read_sales_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current table: every month from its newest version, in report order."""
    stored = spark.read.parquet(_sales_path(state_dir))
    # One window per month over that month's category rows: small groups.
    newest = F.max(VERSION).over(Window.partitionBy(MONTH))
    current = stored.withColumn("_newest", newest).where(F.col(VERSION) == F.col("_newest"))
    return finish_monthly_sales(current.drop("_newest", VERSION, MONTH)).orderBy(*sales_order())


def merge_new_orders(orders: DataFrame, product: DataFrame, state_dir: str,
                     in_months: Callable[[list], DataFrame] | None = None) -> DataFrame:
    """Fold orders above the last merged id into the stored table; returns the table.

    ``in_months`` reads the orders of given months (for partition pruning); by default
    ``orders`` is filtered.
    """
    spark = orders.sparkSession
    last = merged_up_to(spark, state_dir)
    if last is None:
        raise FileNotFoundError(f"no stored sales table in {state_dir}")
    fresh = orders.where(F.col("id") > last)
    stats = fresh.agg(F.max("id").alias("m"), F.collect_set(F.trunc(F.to_date("date_order"), "month")).alias("months"),
                      F.max(F.col("date_order").isNull()).alias("undated")).first()
    if stats["m"] is not None:
        # At most one entry per calendar month: a bounded list.
        months = list(stats["months"]) + ([None] if stats["undated"] else [])
        if in_months is None:
            dated = [m for m in months if m is not None]
            wanted = F.trunc(F.to_date("date_order"), "month").isin(dated) if dated else F.lit(False)
            scope = orders.where(wanted | F.col("date_order").isNull() if None in months else wanted)
        else:
            scope = in_months(months)
        _write_version(monthly_category_sales_exact(scope, product), state_dir, stats["m"])
    return read_sales_table(spark, state_dir)


def refresh_monthly_sales_table(spark: SparkSession, store_dir: str, state_dir: str) -> DataFrame:
    """Merge the store's new orders into the sales table kept in ``state_dir``."""
    return merge_new_orders(read_table(spark, store_dir, ORDERS), read_table(spark, store_dir, PRODUCT), state_dir,
                            lambda months: read_orders_in_months(spark, store_dir, months))
