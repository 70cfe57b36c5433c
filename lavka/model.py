"""Store schemas, domain values and the containers passed between jobs."""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)

PRODUCT_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("description", StringType()),
        StructField("price", MONEY),
        StructField("quantity", IntegerType()),
        StructField("category", StringType()),
    ]
)

CUSTOMER_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("phone", StringType()),
        StructField("email", StringType()),
    ]
)

ORDER_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("product_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("date_order", TimestampNTZType()),
        StructField("quantity", IntegerType()),
        StructField("status_id", LongType()),
    ]
)

STATUS_SCHEMA = StructType([StructField("id", LongType()), StructField("name", StringType())])

# Feeds consumed by the bulk jobs.
ORDER_REQUEST_SCHEMA = StructType(
    [
        StructField("src_seq", LongType()),
        StructField("product_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("quantity", IntegerType()),
        StructField("status_id", LongType()),
        StructField("requested_at", TimestampNTZType()),
        StructField("arrived_at", TimestampNTZType()),
    ]
)

PRODUCT_REQUEST_SCHEMA = StructType(
    [StructField("src_seq", LongType())]
    + [f for f in PRODUCT_SCHEMA.fields if f.name != "id"]
    + [StructField("arrived_at", TimestampNTZType())]
)

CUSTOMER_REQUEST_SCHEMA = StructType(
    [StructField("src_seq", LongType())]
    + [f for f in CUSTOMER_SCHEMA.fields if f.name != "id"]
    + [StructField("arrived_at", TimestampNTZType())]
)

PRODUCT_UPDATE_SCHEMA = StructType(
    [
        StructField("product_id", LongType()),
        StructField("price", MONEY),
        StructField("quantity", IntegerType()),
        StructField("changed_at", TimestampNTZType()),
    ]
)

STOCK_TAKE_SCHEMA = StructType(
    [
        StructField("product_id", LongType()),
        StructField("amount", IntegerType()),
        StructField("taken_at", TimestampNTZType()),
    ]
)

DELETE_REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("order_id", LongType()),
        StructField("product_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("requested_at", TimestampNTZType()),
    ]
)

# Table names on disk, as a store snapshot folder holds them.
PRODUCT = "product"
CUSTOMER = "shop_customer"
ORDERS = "shop_order"
STATUS = "order_status"

STORE_SCHEMAS = {
    PRODUCT: PRODUCT_SCHEMA,
    CUSTOMER: CUSTOMER_SCHEMA,
    ORDERS: ORDER_SCHEMA,
    STATUS: STATUS_SCHEMA,
}

FEED_SCHEMAS = {
    "order_request": ORDER_REQUEST_SCHEMA,
    "product_request": PRODUCT_REQUEST_SCHEMA,
    "customer_request": CUSTOMER_REQUEST_SCHEMA,
    "product_update": PRODUCT_UPDATE_SCHEMA,
    "stock_take": STOCK_TAKE_SCHEMA,
    "delete_request": DELETE_REQUEST_SCHEMA,
}

# Order status names, matched exactly: New, Paid, Shipped, Delivered,
# Cancelled (spelled with "е", not "ё") and Returned.
NEW = "Новый"
PAID = "Оплачен"
SHIPPED = "Отгружен"
DELIVERED = "Доставлен"
CANCELLED = "Отменен"
RETURNED = "Возврат"

# Statuses whose orders count as money spent.
COMPLETED = (PAID, DELIVERED)

# The category the price rise applies to ("Electronics") and its factor.
ELECTRONICS = "Электроника"
REPRICE_FACTOR = Decimal("1.10")

# Stock below this many units puts a product on the restock list.
LOW_STOCK_THRESHOLD = 10


@dataclass(frozen=True)
class Store:
    """The four store tables. Changing jobs return a new Store; inputs are never modified."""

    product: DataFrame
    customer: DataFrame
    orders: DataFrame
    status: DataFrame

    def with_(self, **tables: DataFrame) -> "Store":
        return replace(self, **tables)

    def table(self, name: str) -> DataFrame:
        return {PRODUCT: self.product, CUSTOMER: self.customer, ORDERS: self.orders, STATUS: self.status}[name]


@dataclass(frozen=True)
class Change:
    """Result of one change: the new table and the rows it inserted, matched or removed (both lazy).

    ``marked``, when given, is one table holding both: every row the change produces or
    removes, with ``_hit`` (inserted, matched or removed) and ``_keep`` (part of the new
    table). A batch materialises it once and counts the hits while writing it.
    """

    table: DataFrame
    affected: DataFrame
    marked: DataFrame | None = None
