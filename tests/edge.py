"""A small hand-made store whose rows sit on every cutoff and NULL rule."""

import datetime as dt
from decimal import Decimal as D

from lavka.model import CUSTOMER_SCHEMA, ORDER_SCHEMA, PRODUCT_SCHEMA, STATUS_SCHEMA, Store

AS_OF = dt.date(2024, 2, 29)
T = dt.datetime

STATUS_ROWS = [(1, "Новый"), (2, "Оплачен"), (3, "Отгружен"), (4, "Доставлен"), (5, "Отменен")]
PRODUCT_ROWS = [
    (1, "Laptop", D("1000.00"), 3, "Электроника"),
    (2, "Cable", D("0.15"), 10, "Электроника"),
    (3, "Chair", D("50.00"), 9, "Furniture"),
    (4, "Chair", D("20.00"), 0, None),
    (5, "Sample", None, None, "Furniture"),
    (6, "Lamp", D("5.00"), 40, "Furniture"),
]
# Invented people for the test.
CUSTOMER_ROWS = [
    (1, "Anna", "Orlova", "+01", "c1@example.com"),
    (2, "Boris", None, None, "c2@example.com"),
    (3, "Anna", "Orlova", "+03", "c3@example.com"),
    (4, "Dana", "Kim", "+04", None),
    (5, "Egor", "Lis", "+05", "c5@example.com"),
]
ORDER_ROWS = [
    (1, 1, 1, T(2024, 2, 22, 0, 0, 0), 2, 2),
    (2, 2, 1, T(2024, 2, 21, 23, 59, 59), 10, 4),
    (3, 3, 2, T(2024, 2, 26, 0, 0, 0), 1, 3),
    (4, 3, 2, T(2024, 2, 25, 23, 59, 59), 3, 3),
    (5, 4, 3, T(2024, 2, 26, 0, 0, 0), 4, 4),
    (6, 1, 4, T(2023, 2, 27, 23, 59, 59), 1, 5),
    (7, 1, 1, T(2023, 2, 28, 0, 0, 0), 1, 5),
    (8, 5, 2, T(2024, 3, 1, 9, 0, 0), 1, 2),
    (9, 2, 3, T(2024, 2, 28, 12, 0, 0), 1, 1),
]


def edge_store(spark, orders=None, status=None, product=None, customer=None) -> Store:
    return Store(
        product=spark.createDataFrame(PRODUCT_ROWS if product is None else product, PRODUCT_SCHEMA),
        customer=spark.createDataFrame(CUSTOMER_ROWS if customer is None else customer, CUSTOMER_SCHEMA),
        orders=spark.createDataFrame(ORDER_ROWS if orders is None else orders, ORDER_SCHEMA),
        status=spark.createDataFrame(STATUS_ROWS if status is None else status, STATUS_SCHEMA),
    )


def replace_order(i, **values):
    names = [f.name for f in ORDER_SCHEMA.fields]
    out = []
    for row in ORDER_ROWS:
        if row[0] == i:
            row = tuple(values.get(n, v) for n, v in zip(names, row))
        out.append(row)
    return out


def with_rows_counted(df):
    """``df``, and an accumulator of how many of its rows are read, each time they are."""
    read = df.sparkSession.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(counted, df.schema), read
