"""Reading the store with its fixed types and writing it as a month-partitioned snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lavka.runtime import new_run_dir
from lavka.sources.store import load_snapshot, load_store, read_orders, write_snapshot


def table_scan_job(spark: SparkSession, store_dir: str, since: dt.date | None = None) -> DataFrame:
    """The orders of a store folder with the store types; with ``since``, only those dated from it.

    All four tables are resolved, so a missing table or column fails the job.
    """
    load_store(spark, store_dir)
    return read_orders(spark, store_dir, since)


def table_sink_job(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the store as a new committed snapshot and read its orders back from it."""
    folder = write_snapshot(load_store(spark, store_dir), out_dir or new_run_dir(spark, "snapshot"))
    return load_snapshot(spark, folder).orders
