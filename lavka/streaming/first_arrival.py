"""First arrival per request key across a stream, inside ``foreachBatch``.

Within a micro-batch the earliest ``arrived_at`` row of each key is taken with one
aggregate (rows arriving at the same instant rank by their values, NULLs first, as
Spark orders structs). Keys already passed on by earlier batches are recorded in a
seen-log partitioned by a coarse value such as a src_seq bucket; a batch reads
only the log partitions that can hold its keys, and its own log partition is written under its
batch id, so a replayed batch neither loses nor repeats a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lavka.streaming.common import earlier_batches, write_batch

# src_seq values per seen-log partition.
SEQ_BUCKET = 1_000_000


def seq_bucket(key: str = "src_seq") -> Column:
    return F.floor(F.col(key) / F.lit(SEQ_BUCKET))


def first_in_batch(batch: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The earliest arriving row per ``key`` within one micro-batch."""
    rest = [c for c in columns if c not in (key, "arrived_at")]
    first = F.min(F.struct(F.col("arrived_at"), *[F.col(c) for c in rest]))
    return batch.groupBy(key).agg(first.alias("_f")).select(key, *[F.col("_f")[c].alias(c) for c in ["arrived_at"] + rest])


def new_first_arrivals(batch: DataFrame, batch_id: int, out_dir: str, key: str, columns: list[str],
                       part: Column, part_type: str) -> DataFrame:
    """Rows of ``batch`` that are the first arrival of a key no earlier batch passed on.

    ``part`` assigns each row its seen-log partition. It follows from the key, so only
    partitions between the batch's smallest and largest are read.
    """
    spark = batch.sparkSession
    firsts = first_in_batch(batch, key, columns).withColumn("_part", part)
    seen = earlier_batches(spark, out_dir, "seen", batch_id, f"{key} bigint, _part {part_type}, batch_id int")
    low, high = firsts.agg(F.min("_part"), F.max("_part")).first()
    seen = seen.where(F.col("_part").between(low, high))
    fresh = firsts.join(seen.select(key), key, "left_anti")
    write_batch(fresh.select(key, "_part"), out_dir, "seen", batch_id, partition_by="_part")
    return fresh.drop("_part")
