"""The order table as folders of single months, and versions that name the folders in use.

A change writes new folders for the months it touches and then a small version file that lists
them beside the old folders of all other months. A month that only gains orders keeps its old
folders and gets one more. Readers open one version, so they see all of a change or nothing.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lavka.model import ORDER_SCHEMA, ORDERS
from lavka.sources.paths import read_marker, subfolders, write_marker
from lavka.sources.store import MONTH_COLUMN, table_path, typed

Month = dt.date | None
UNDATED = "__HIVE_DEFAULT_PARTITION__"


def order_month(date_order: str = "date_order"):
    """The first day of an order's month; NULL without a date."""
    return F.trunc(F.to_date(date_order), "month")


def _folders(spark: SparkSession, folder: str) -> dict[Month, list[str]]:
    """The month folders that a partitioned write left in ``folder``."""
    found = {}
    for path in subfolders(spark, folder):
        name, _, value = path.rsplit("/", 1)[1].partition("=")
        if name == MONTH_COLUMN:
            found[None if value == UNDATED else dt.date.fromisoformat(value)] = [path]
    return found


@dataclass(frozen=True)
class MonthlyOrders:
    """One version of the order table: the folders of every month (None: orders without a date).

    ``mixed`` holds folders that are not split by month, as a store may start with one.
    """

    spark: SparkSession
    folders: dict[Month, list[str]]
    mixed: tuple[str, ...] = ()

    @classmethod
    def of_store(cls, spark: SparkSession, folder: str) -> MonthlyOrders:
        """The orders of a store folder, split by month or not."""
        path = table_path(folder, ORDERS)
        found = _folders(spark, path)
        return cls(spark, found, () if found else (path,))

    @classmethod
    def of_version(cls, spark: SparkSession, path: str) -> MonthlyOrders:
        listed = json.loads(read_marker(spark, path))
        return cls(spark, {dt.date.fromisoformat(month) if month else None: folders for month, folders in listed["months"]}, tuple(listed["mixed"]))

    def save(self, folder: str) -> str:
        """Write this version as a new file in ``folder`` and return its path."""
        path = f"{folder.rstrip('/')}/version-{uuid.uuid4().hex}.json"
        months = [[month.isoformat() if month else None, folders] for month, folders in self.folders.items()]
        write_marker(self.spark, path, json.dumps({"months": months, "mixed": self.mixed}))
        return path

    def read(self, months: Iterable[Month] | None = None) -> DataFrame:
        """The orders of the given months, or all; other months' files are not opened."""
        if months is not None and self.mixed:
            raise ValueError("the orders are not split by month")
        wanted = self.folders if months is None else [m for m in months if m in self.folders]
        paths = [*self.mixed, *(path for month in wanted for path in self.folders[month])]
        if not paths:
            return self.spark.createDataFrame([], ORDER_SCHEMA)
        return typed(self.spark.read.parquet(*paths), ORDER_SCHEMA)

    def newest_first(self) -> Iterator[DataFrame]:
        """The orders in parts that rank one before the other: without a date, then from the newest month on."""
        if self.mixed:
            yield self.read()
            return
        for month in sorted(self.folders, key=lambda m: (m is not None, -(m or dt.date.min).toordinal())):
            yield self.read([month])

    def changed(self, folder: str, added: DataFrame, rewritten: DataFrame | None = None, months: Iterable[Month] = ()) -> MonthlyOrders:
        """The version with ``months`` replaced by ``rewritten`` and ``added`` put beside the others.

        New files go into new folders under ``folder``; nothing that exists is touched.
        """
        gone = set(months)
        if gone and self.mixed:
            raise ValueError("the orders are not split by month")
        folders = {month: list(paths) for month, paths in self.folders.items() if month not in gone}
        for orders in filter(lambda x: x is not None, (rewritten, added)):
            path = f"{folder.rstrip('/')}/orders-{uuid.uuid4().hex}"
            by_month = orders.select(*ORDER_SCHEMA.fieldNames()).withColumn(MONTH_COLUMN, order_month())
            # Each month in few tasks, so that it becomes few files; large months are split again.
            by_month.hint("rebalance", MONTH_COLUMN).write.partitionBy(MONTH_COLUMN).parquet(path)
            for month, paths in _folders(self.spark, path).items():
                folders.setdefault(month, []).extend(paths)
        return MonthlyOrders(self.spark, folders, self.mixed)
