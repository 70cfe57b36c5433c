"""What must stop a job or leave no trace. The rows are made up for the tests."""

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lavka.operators import changes
from lavka.plans import batch
from lavka.sources.runs import RunLog
from lavka.sources.store import load_store, write_snapshot
from lavka.streaming import common
from tests.compare import rows_of
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def product(spark):
    return spark.sql("SELECT id, 'x' description, cast(9999999999.00 as decimal(12,2)) price, 1 quantity, 'Электроника' category FROM range(1, 3)")


def updates(spark, *rows):
    return spark.createDataFrame([(i, q, dt.datetime(2024, 1, 1)) for i, q in rows], "product_id long, quantity int, changed_at timestamp_ntz").selectExpr(
        "product_id", "cast(1 as decimal(12,2)) price", "quantity", "changed_at")


def test_price_overflow_rejects_the_whole_batch(spark, product):
    take = spark.createDataFrame([(1, 1)], "product_id long, amount int")
    result = batch.apply_batch(product, [batch.Step("take", lambda t: changes.decrement_stock(t, take)),
                                         batch.Step("reprice", lambda t: changes.reprice_category(t))])
    assert not result.accepted and result.reason
    assert sorted(rows_of(result.table)) == sorted(rows_of(product))


def test_counts_of_a_rejected_batch_are_an_error(spark, monkeypatch):
    def repeat(table):
        return changes.Change(table.unionByName(table), table)

    monkeypatch.setattr(batch, "catalogue_steps", lambda *_: [batch.Step("repeat", repeat)])
    with pytest.raises(ValueError, match="repeat"):
        batch.affected_row_counts_job(spark, data_dir("odd"))


def test_a_half_written_run_does_not_count(spark):
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = RunLog(spark, state, StructType([StructField("src_seq", LongType())]))
    part = f"{state}/applied/_unfinished-run-1-x"
    spark.range(5).select(F.lit("lost").alias("snapshot"), F.col("id").alias("src_seq")).write.parquet(part)
    assert log.latest_snapshot() is None and log.applied().count() == 0
    log.commit(spark.range(3).withColumnRenamed("id", "src_seq"), "kept")
    assert log.latest_snapshot() == "kept" and log.applied().count() == 3


def test_a_half_written_stream_batch_is_written_again_whole(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(5).write.parquet(f"{folder}/rows/_unfinished-batch_id-0-x")
    for _ in range(2):  # the second time is a replay
        common.write_batch(spark.range(3), folder, "rows", 0)
    assert common.earlier_batches(spark, folder, "rows", 1, "id long").count() == 3


def test_a_snapshot_has_about_one_file_per_month(spark):
    store = load_store(spark, data_dir("sf0.01"))
    folder = write_snapshot(store.with_(orders=store.orders.repartition(16)), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/snapshot")
    months = glob.glob(os.path.join(folder, "shop_order.parquet", "order_month=*"))
    files = glob.glob(os.path.join(folder, "shop_order.parquet", "order_month=*", "*.parquet"))
    assert len(months) > 20 and len(files) <= 1.5 * len(months)


def test_an_order_from_the_future_purges_nothing_more(spark):
    store = load_store(spark, data_dir("odd"))
    late = store.orders.limit(1).withColumn("date_order", F.lit("2099-01-01").cast("timestamp_ntz"))
    day = dt.date(2025, 1, 1)
    kept = changes.purge_cancelled_orders(store.orders.unionByName(late), store.status, day).table
    assert kept.count() == changes.purge_cancelled_orders(store.orders, store.status, day).table.count() + 1
