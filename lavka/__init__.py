"""lavka: a shop's sales reports and bulk table maintenance as Spark DataFrame jobs.

The store is four tables (``product``, ``shop_customer``, ``shop_order`` and
``order_status``) plus the raw feeds that bulk jobs consume. Every job is a
plain function from DataFrames to DataFrames, so Catalyst plans the whole
chain: filters reach the Parquet scan, aggregates run partially before each
shuffle, and joins are left to adaptive execution, which splits hot keys.
"""

from lavka.model import Change, Store

__all__ = ["Change", "Store"]
