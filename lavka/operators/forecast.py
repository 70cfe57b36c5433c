"""Forecasts from past orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lavka.functions.columns import midnight

# Periods after which an order counts half: for a product's share of all demand, which changes
# slowly, and for the size of all demand.
SHARE_HALF_LIFE = 12.0
LEVEL_HALF_LIFE = 1.5
# Periods of its category's average demand that every product starts with.
CATEGORY_PERIODS = 0.1


def _periods(oldest: Column, half_life: float) -> Column:
    """The weights of the periods 0 to ``oldest``, summed."""
    fade = 0.5 ** (1 / half_life)
    return (1 - F.pow(F.lit(fade), oldest + 1)) / (1 - fade)


def demand_forecast(orders: DataFrame, product: DataFrame, as_of: dt.date, days: int = 28) -> DataFrame:
    """``(id, forecast_units)``: units of every product expected in the ``days`` from ``as_of`` on.

    The past is read in periods of ``days``, recent ones weighing more. A product's share of all
    demand comes from a long past, and is drawn towards the average of its category, so that one
    rare order does not count as a trend; the size of all demand comes from the last few periods.
    Orders of any status count, those dated on or after ``as_of`` or without a date never do.
    """
    past = orders.where(F.col("date_order") < midnight(as_of))
    age = F.floor((F.datediff(F.lit(as_of), F.to_date("date_order")) - 1) / days)
    units = F.coalesce("quantity", F.lit(0))
    sold = past.select("product_id", age.alias("age"), units.alias("units")).groupBy("product_id").agg(
        *(F.sum(F.col("units") * F.pow(F.lit(0.5), F.col("age") / half)).alias(name)
          for name, half in (("long", SHARE_HALF_LIFE), ("recent", LEVEL_HALF_LIFE))), F.max("age").alias("oldest"))
    known = product.select("id", "category").join(sold.withColumnRenamed("product_id", "id"), "id", "left")
    categories = known.groupBy("category").agg(F.sum("long").alias("all_long"), F.sum("recent").alias("all_recent"),
                                               F.max("oldest").alias("oldest"), F.count("*").alias("products"))
    # One row for the whole shop: its demand in a period, and the weight of all periods there are.
    oldest = F.max("oldest")
    shop = categories.agg(F.struct(
        (F.sum("all_recent") / _periods(oldest, LEVEL_HALF_LIFE)).alias("level"), F.sum("all_long").alias("total"),
        _periods(oldest, SHARE_HALF_LIFE).alias("periods")).alias("shop")).scalar()
    usual = categories.select(F.col("category").alias("_category"), (F.coalesce("all_long", F.lit(0.0)) / F.col("products")).alias("usual"))
    rows = known.join(usual, F.col("category").eqNullSafe(F.col("_category"))).withColumn("shop", shop)
    pull = CATEGORY_PERIODS / F.col("shop.periods")
    share = (F.coalesce("long", F.lit(0.0)) + F.col("usual") * pull) / (1 + pull) / F.nullif("shop.total", F.lit(0.0))
    return rows.select("id", F.greatest(F.coalesce(share * F.col("shop.level"), F.lit(0.0)), F.lit(0.0)).alias("forecast_units"))
