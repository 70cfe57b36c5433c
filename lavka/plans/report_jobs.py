"""Report jobs over a store folder, with their default parameters.

Time-bounded reports run for the day ``as_of``, by default today.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lavka.functions.columns import REPORT_HEADER, REPORT_RULE
from lavka.operators import reports
from lavka.operators.forecast import demand_forecast
from lavka.runtime import cut_lineage, new_run_dir, today
from lavka.sources.months import MonthlyOrders
from lavka.sources.store import load_snapshot, load_store, read_table, write_snapshot
from lavka.model import ORDERS, PRODUCT


def recent_orders_job(spark: SparkSession, store_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return reports.recent_orders(load_store(spark, store_dir), as_of or today(spark))


def top_products_job(spark: SparkSession, store_dir: str) -> DataFrame:
    return reports.top_products(load_store(spark, store_dir))


def customer_spend_job(spark: SparkSession, store_dir: str) -> DataFrame:
    return reports.customer_spend(load_store(spark, store_dir))


def monthly_category_sales_job(spark: SparkSession, store_dir: str) -> DataFrame:
    return reports.monthly_category_sales(load_store(spark, store_dir))


def low_stock_products_job(spark: SparkSession, store_dir: str) -> DataFrame:
    return reports.low_stock_products(read_table(spark, store_dir, PRODUCT))


def latest_orders_job(spark: SparkSession, store_dir: str) -> DataFrame:
    return reports.latest_orders(load_store(spark, store_dir), newest_first=MonthlyOrders.of_store(spark, store_dir).newest_first())


def export_report(lines: DataFrame, folder: str) -> str:
    """Write the order report as one text file: title, header and rule, then the lines in order.

    The report holds a bounded number of lines (the top-n of latest_orders), so it is
    written by a single task.
    """
    spark = lines.sparkSession
    head = spark.createDataFrame(
        [(-3, f"The {lines.count()} newest orders"), (-2, REPORT_HEADER), (-1, REPORT_RULE)], "pos int, value string")
    body = lines.select(
        (F.row_number().over(_report_order()) - 1).alias("pos"), F.col("line").alias("value"))
    head.unionByName(body).repartition(1).sortWithinPartitions("pos").select("value").write.mode(
        "errorifexists").text(folder)
    return folder


def _report_order():
    from pyspark.sql import Window

    # The report has at most n rows, so one ordered window over it is cheap.
    return Window.orderBy(F.col("_date").desc_nulls_first(), F.col("id").desc())


def order_report_lines_job(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Render the five latest orders as report lines and export them as a text report."""
    # Five rows, materialised once so the export and the result share one pass over the orders.
    latest = cut_lineage(reports.latest_orders(load_store(spark, store_dir)))
    lines = reports.order_report_lines(latest).join(latest.select("id", F.col("date_order").alias("_date")), "id")
    export_report(lines, out_dir or new_run_dir(spark, "order_report"))
    return lines.orderBy(F.col("_date").desc_nulls_first(), F.col("id").desc()).drop("_date")


def incremental_recent_orders_job(spark: SparkSession, store_dir: str, snapshot_dir: str | None = None,
                                  as_of: dt.date | None = None) -> DataFrame:
    """Recent orders from a month-partitioned snapshot, opening only months the cutoff reaches.

    Without ``snapshot_dir`` the store is first written as a snapshot in a new folder.
    """
    if snapshot_dir is None:
        snapshot_dir = write_snapshot(load_store(spark, store_dir), new_run_dir(spark, "snapshot"))
    day = as_of or today(spark)
    since = day - dt.timedelta(days=reports.RECENT_DAYS)
    store = load_snapshot(spark, snapshot_dir, since=since)
    return reports.recent_orders(store, day)


def order_status_funnel_job(spark: SparkSession, store_dir: str) -> DataFrame:
    from lavka.operators.outlook import order_status_funnel

    return order_status_funnel(load_store(spark, store_dir))


def projected_stock_job(spark: SparkSession, store_dir: str) -> DataFrame:
    from lavka.operators.outlook import projected_stock

    return projected_stock(load_store(spark, store_dir))


def demand_forecast_job(spark: SparkSession, store_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Units of every product expected in the four weeks from ``as_of`` on."""
    return demand_forecast(read_table(spark, store_dir, ORDERS), read_table(spark, store_dir, PRODUCT), as_of or today(spark))
