"""Orders, price changes and stock movements put in order of time.

A best seller can have a tenth of all orders, so nothing here sorts all events of a product in
one task: events are ordered within one product and day, and only the daily results, a few
hundred rows a product, are carried on from day to day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lavka.functions.columns import month_start
from lavka.model import NEW, PAID, Store
from lavka.runtime import cut_lineage


def _by_day() -> WindowSpec:
    return Window.partitionBy("product_id").orderBy("day")


def _earlier_days() -> WindowSpec:
    return _by_day().rowsBetween(Window.unboundedPreceding, -1)


def clear_changes(updates: DataFrame) -> DataFrame:
    """``product_id``, ``changed_at``, ``price`` and ``quantity`` of each change that no other contradicts.

    Equal rows count once; different changes of a product at the same instant are all left out.
    """
    return (updates.where("product_id is not null and changed_at is not null").distinct()
            .groupBy("product_id", "changed_at").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("price", "quantity")).alias("to"))
            .where("n = 1").select("product_id", "changed_at", "to.price", "to.quantity"))


def freeze_order_prices(store: Store, updates: DataFrame) -> DataFrame:
    """The price in force when each order was placed, and its amount at that price.

    A product starts at its catalogue price; each change holds from its instant on, also a
    change to NULL. An order without a date or a known product has no price. Columns: id,
    unit_price, amount.
    """
    orders = store.orders.select("id", "product_id", F.col("date_order").alias("at"), "quantity")
    placeable = F.col("product_id").isNotNull() & F.col("at").isNotNull()
    no_change = F.lit(None).cast("struct<price:decimal(12,2)>")
    events = orders.where(placeable).withColumn("to", no_change).withColumn("is_order", F.lit(True)).unionByName(
        clear_changes(updates).select(F.lit(None).cast("bigint").alias("id"), "product_id", F.col("changed_at").alias("at"),
                                      F.lit(None).cast("int").alias("quantity"), F.struct("price").alias("to"), F.lit(False).alias("is_order")))
    events = events.withColumn("day", F.to_date("at"))
    start = store.product.groupBy(F.col("id").alias("product_id")).agg(F.struct(F.max("price").alias("price")).alias("start"))
    opening = (events.groupBy("product_id", "day").agg(F.max_by("to", F.when(~F.col("is_order"), F.col("at"))).alias("closing"))
               .withColumn("carried", F.last("closing", ignorenulls=True).over(_earlier_days()))
               .join(start, "product_id").select("product_id", "day", F.coalesce("carried", "start").alias("opening")))
    # A change at the instant of an order comes first (false sorts before true).
    same_day = F.last("to", ignorenulls=True).over(Window.partitionBy("product_id", "day").orderBy("at", "is_order"))
    priced = (events.withColumn("changed", same_day).where("is_order").join(opening, ["product_id", "day"], "left")
              .select("id", "quantity", F.when(F.col("opening").isNotNull(), F.coalesce("changed", "opening"))["price"].alias("unit_price")))
    unplaced = orders.where(~placeable).select("id", "quantity", F.lit(None).cast("decimal(12,2)").alias("unit_price"))
    return priced.unionByName(unplaced).select("id", "unit_price", (F.col("quantity") * F.col("unit_price")).cast("decimal(23,2)").alias("amount"))


def _price_changes(product: DataFrame, updates: DataFrame) -> DataFrame:
    """``product_id``, ``day``, ``at`` and ``price`` of each change that gave a known product another price."""
    moves = clear_changes(updates).select("product_id", F.to_date("changed_at").alias("day"), F.col("changed_at").alias("at"), F.struct("price").alias("to"))
    start = product.select(F.col("id").alias("product_id"), F.struct("price").alias("start"))
    opening = (moves.groupBy("product_id", "day").agg(F.max_by("to", "at").alias("closing"))
               .withColumn("carried", F.last("closing", ignorenulls=True).over(_earlier_days()))
               .join(start, "product_id").select("product_id", "day", F.coalesce("carried", "start").alias("opening")))
    before = F.lag("to").over(Window.partitionBy("product_id", "day").orderBy("at"))
    return (moves.withColumn("before", before).join(opening, ["product_id", "day"])
            .where(~F.coalesce("before", "opening")["price"].eqNullSafe(F.col("to.price"))).select("product_id", "day", "at", "to.price"))


def price_period_sales(store: Store, updates: DataFrame) -> DataFrame:
    """Orders and units of every product in each period in which its price stayed the same.

    Prices hold as in :func:`freeze_order_prices`. The first period of a product has no
    ``valid_from`` and the last no ``valid_to``; periods without orders count 0. Orders without a
    date or a known product are left out. Columns: product_id, valid_from, valid_to, price, orders, units.
    """
    changed = cut_lineage(_price_changes(store.product, updates))
    in_day = Window.partitionBy("product_id", "day").orderBy("at")
    days = changed.groupBy("product_id", "day").agg(F.min("at").alias("first")).withColumn("next", F.lead("first").over(_by_day()))
    later = changed.withColumn("later", F.lead("at").over(in_day)).join(days, ["product_id", "day"]).select(
        "product_id", F.col("at").alias("valid_from"), F.coalesce("later", "next").alias("valid_to"), "price")
    first_change = changed.groupBy("product_id").agg(F.min("at").alias("valid_to"))
    periods = later.unionByName(store.product.select(F.col("id").alias("product_id"), "price", F.lit(None).cast("timestamp_ntz").alias("valid_from"))
                                .join(first_change, "product_id", "left"))

    orders = store.orders.where("product_id is not null and date_order is not null").select(
        "product_id", F.to_date("date_order").alias("day"), F.col("date_order").alias("at"), "quantity", F.lit(True).alias("is_order"))
    events = orders.unionByName(changed.drop("price").withColumn("is_order", F.lit(False)), allowMissingColumns=True)
    start = F.when(~F.col("is_order"), F.col("at"))
    carried = (events.groupBy("product_id", "day").agg(F.max(start).alias("newest"))
               .withColumn("carried", F.last("newest", ignorenulls=True).over(_earlier_days())).drop("newest"))
    # A change at the instant of an order comes first (false sorts before true).
    same_day = F.last(start, ignorenulls=True).over(Window.partitionBy("product_id", "day").orderBy("at", "is_order"))
    sold = (events.withColumn("same_day", same_day).where("is_order").join(carried, ["product_id", "day"])
            .groupBy(F.col("product_id").alias("_product"), F.coalesce("same_day", "carried").alias("_from"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units")))
    same = (F.col("product_id") == F.col("_product")) & F.col("valid_from").eqNullSafe(F.col("_from"))
    return periods.join(sold, same, "left").select("product_id", "valid_from", "valid_to", "price",
                                                   *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("orders", "units")))


def stock_ledger(store: Store, takes: DataFrame, updates: DataFrame) -> DataFrame:
    """Units ordered, units taken and closing stock per product and day on which anything happened.

    Takes subtract from stock and overwrites set it, at the same instant the overwrite first;
    orders never change it. Equal takes count once. Rows without a date or a known product are
    left out. Columns: product_id, day, units_ordered, units_taken, closing_stock.
    """
    changed = clear_changes(updates).groupBy("product_id", F.to_date("changed_at").alias("day")).agg(
        F.max_by("quantity", "changed_at").alias("set_to"), F.max("changed_at").alias("set_at"))
    taken = (takes.where("taken_at is not null").distinct().withColumn("day", F.to_date("taken_at"))
             .join(changed.select("product_id", "day", "set_at"), ["product_id", "day"], "left")
             .select("product_id", "day", F.col("amount").alias("taken"),
                     F.when(F.col("set_at").isNull() | (F.col("taken_at") >= F.col("set_at")), F.col("amount")).alias("since_set")))
    ordered = store.orders.select("product_id", F.to_date("date_order").alias("day"), F.col("quantity").alias("ordered"))
    touched = updates.select("product_id", F.to_date("changed_at").alias("day"))
    overwrites = changed.select("product_id", "day", "set_to", F.lit(True).alias("is_set"))
    # The stock at the start is an overwrite without a day, which sorts before all days of its product.
    start = store.product.select(F.col("id").alias("product_id"), F.lit(None).cast("date").alias("day"), F.col("quantity").alias("set_to"), F.lit(True).alias("is_set"))
    moves = ordered.unionByName(taken, allowMissingColumns=True).unionByName(overwrites, allowMissingColumns=True).unionByName(touched, allowMissingColumns=True)
    days = (moves.where("product_id is not null and day is not null").unionByName(start, allowMissingColumns=True).groupBy("product_id", "day")
            .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("ordered", "taken", "since_set")), F.max("set_to").alias("set_to"), F.max("is_set").alias("is_set")))
    # Both passes follow one order, so the days, most of the data here, are sorted once.
    so_far = _by_day().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = days.withColumn("moved", F.sum("since_set").over(so_far)).withColumn("known", F.first(F.col("day").isNull()).over(so_far))
    level = F.when(F.col("is_set"), F.struct((F.col("set_to") + F.col("moved") - F.col("since_set")).alias("quantity")))
    return (run.withColumn("level", F.last(level, ignorenulls=True).over(so_far)).where("known and day is not null")
            .select("product_id", "day", F.col("ordered").alias("units_ordered"), F.col("taken").alias("units_taken"),
                    (F.col("level.quantity") - F.col("moved")).alias("closing_stock")))


def allocate_stock_to_orders(store: Store, statuses: Sequence[str] = (NEW, PAID)) -> DataFrame:
    """Which waiting orders the stock at hand covers, the oldest first.

    An order that is not covered keeps its place in the queue. Undated orders come last, NULL
    units count as 0 and NULL stock covers nothing. Columns: id, product_id, units_before, covered.
    """
    wanted = store.status.where(F.col("name").isin(list(statuses))).select(F.col("id").alias("status_id"))
    waiting = store.orders.join(wanted, "status_id", "left_semi").select(
        "id", "product_id", "date_order", F.coalesce("quantity", F.lit(0)).alias("units"),
        F.coalesce(F.to_date("date_order"), F.lit("9999-12-31").cast("date")).alias("day"))
    earlier = waiting.groupBy("product_id", "day").agg(F.sum("units").alias("units")).select(
        "product_id", "day", F.coalesce(F.sum("units").over(_earlier_days()), F.lit(0)).alias("earlier"))
    queue = Window.partitionBy("product_id", "day").orderBy("date_order", "id", "units").rowsBetween(Window.unboundedPreceding, -1)
    placed = waiting.withColumn("same_day", F.coalesce(F.sum("units").over(queue), F.lit(0))).join(earlier, ["product_id", "day"])
    stock = store.product.select(F.col("id").alias("product_id"), "quantity")
    before = F.col("earlier") + F.col("same_day")
    return placed.join(stock, "product_id").select(
        "id", "product_id", before.alias("units_before"), F.coalesce(before + F.col("units") <= F.col("quantity"), F.lit(False)).alias("covered"))


def customer_retention(store: Store) -> DataFrame:
    """How many customers of each month of first order came back in each later month.

    Orders without a date or a known customer are left out. Columns: first_month, month, customers, share.
    """
    active = store.orders.where("date_order is not null").select("customer_id", month_start("date_order").alias("month")).distinct()
    known = active.join(store.customer.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    first = F.min("month").over(Window.partitionBy("customer_id"))
    counts = known.withColumn("first_month", first).groupBy("first_month", "month").agg(F.count(F.lit(1)).alias("customers"))
    # Everyone is active in their first month, so its count is the size of the group.
    everyone = F.max("customers").over(Window.partitionBy("first_month"))
    return counts.select("first_month", "month", "customers", (F.col("customers") / everyone).alias("share"))


def unify_categories(product: DataFrame) -> DataFrame:
    """``product`` with one spelling per category: the one that most of its products have.

    Spellings are the same category if they differ only in case and white space. Of equally
    frequent spellings the first by code points wins. NULL stays NULL.
    """
    same = F.lower(F.trim(F.regexp_replace("category", r"[ \t\r\n]+", " ")))
    spellings = product.where("category is not null").groupBy("category").agg(F.count(F.lit(1)).alias("n")).withColumn("same", same)
    best = spellings.groupBy("same").agg(F.min(F.struct(-F.col("n"), F.col("category").alias("best")))["best"].alias("best"))
    renamed = spellings.join(best, "same").select("category", "best")
    return product.join(renamed, "category", "left").select(
        *(F.col("best").alias("category") if c == "category" else c for c in product.columns))
