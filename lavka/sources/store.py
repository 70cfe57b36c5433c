"""The store as Parquet: typed loading, optional month pruning, and consistent snapshots.

A store folder holds ``product.parquet``, ``shop_customer.parquet``, ``shop_order.parquet``
and ``order_status.parquet``. Snapshots written here partition ``shop_order`` by the first
day of its month (``order_month``), so time-bounded reads skip whole months of files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lavka.functions.columns import midnight
from lavka.model import CUSTOMER, FEED_SCHEMAS, ORDERS, PRODUCT, STATUS, STORE_SCHEMAS, Store
from lavka.sources.paths import path_exists, write_marker

MONTH_COLUMN = "order_month"
COMMIT_MARKER = "_SNAPSHOT_COMMITTED"
# Files that a task of a snapshot has open at most; it sorts the rows of any further months.
OPEN_MONTHS = 50


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def typed(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema`` by name and cast every column; a missing column fails."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; found {df.columns}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one table of a store folder with its fixed types."""
    return typed(spark.read.parquet(table_path(folder, name)), schema or STORE_SCHEMAS[name])


def read_orders(spark: SparkSession, folder: str, since: dt.date | None = None) -> DataFrame:
    """Orders with the store types; with ``since``, only those dated at or after its midnight.

    On a month-partitioned snapshot the month filter prunes partitions before any file is
    opened; the exact cutoff is then applied to ``date_order`` (NULL dates never pass).
    """
    raw = spark.read.parquet(table_path(folder, ORDERS))
    if since is not None:
        if MONTH_COLUMN in raw.columns:
            raw = raw.where(F.col(MONTH_COLUMN) >= F.lit(since.replace(day=1).isoformat()).cast("date"))
        raw = raw.where(F.col("date_order") >= midnight(since))
    return typed(raw, STORE_SCHEMAS[ORDERS])


def read_orders_in_months(spark: SparkSession, folder: str, months: list[dt.date | None]) -> DataFrame:
    """Orders dated in the given calendar months (first days; None for undated orders).

    On a month-partitioned snapshot only those partitions are opened.
    """
    raw = spark.read.parquet(table_path(folder, ORDERS))
    dated = [m.isoformat() for m in months if m is not None]
    key = F.col(MONTH_COLUMN) if MONTH_COLUMN in raw.columns else F.trunc(F.to_date("date_order"), "month")
    wanted = key.isin([F.lit(m).cast("date") for m in dated]) if dated else F.lit(False)
    if None in months:
        wanted = wanted | F.col("date_order").isNull()
    return typed(raw.where(wanted), STORE_SCHEMAS[ORDERS])


def load_store(spark: SparkSession, folder: str, since: dt.date | None = None) -> Store:
    """Load the four store tables; ``since`` narrows only the orders (for reports, not changes)."""
    return Store(
        product=read_table(spark, folder, PRODUCT),
        customer=read_table(spark, folder, CUSTOMER),
        orders=read_orders(spark, folder, since),
        status=read_table(spark, folder, STATUS),
    )


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one incoming feed with its declared schema."""
    return read_table(spark, folder, name, FEED_SCHEMAS[name])


@contextmanager
def _months_open_at_once(spark: SparkSession) -> Iterator[None]:
    """Let each task write its few months side by side, so that it holds no sorted copy of its rows."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, str(OPEN_MONTHS))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def write_snapshot(store: Store, folder: str, tables: tuple[str, ...] = (PRODUCT, CUSTOMER, ORDERS, STATUS)) -> str:
    """Write ``tables`` of ``store`` as a new snapshot folder, committed after the last table.

    Jobs that change some tables write only those; the marker names the tables present.

    Fails when ``folder`` exists, so a snapshot is never overwritten and no table being
    read can be replaced. Orders are partitioned by calendar month of ``date_order``;
    NULL dates form their own partition. Readers should use a snapshot only once
    ``_SNAPSHOT_COMMITTED`` exists; a run that stopped half way leaves no marker and the
    rerun writes a new folder.
    """
    spark = store.product.sparkSession
    if path_exists(spark, folder):
        raise FileExistsError(f"snapshot folder already exists: {folder}")
    for name in tables:
        df = store.table(name)
        writer = df.write.mode("errorifexists")
        if name == ORDERS:
            df = df.withColumn(MONTH_COLUMN, F.trunc(F.to_date("date_order"), "month"))
            # Gather each month in few tasks, so that it becomes few files; large months are split again.
            writer = df.hint("rebalance", MONTH_COLUMN).write.mode("errorifexists").partitionBy(MONTH_COLUMN)
        with _months_open_at_once(spark):
            writer.parquet(table_path(folder, name))
    write_marker(spark, f"{folder.rstrip('/')}/{COMMIT_MARKER}", ",".join(tables))
    return folder


def is_committed(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder.rstrip('/')}/{COMMIT_MARKER}")


def load_snapshot(spark: SparkSession, folder: str, since: dt.date | None = None) -> Store:
    """Load a snapshot written by :func:`write_snapshot`; refuses one that was never committed."""
    if not is_committed(spark, folder):
        raise FileNotFoundError(f"no committed snapshot at {folder}")
    return load_store(spark, folder, since)
