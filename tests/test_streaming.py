"""Requests that are sent again in a later batch. The rows are made up for the test."""

import datetime as dt
import tempfile

from lavka.model import ORDER_REQUEST_SCHEMA
from lavka.streaming.jobs import stream_daily_order_requests


def test_a_request_sent_again_in_another_month_counts_once(spark):
    source, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))

    def arrive(*requests):
        rows = [{"src_seq": seq, "product_id": 1, "customer_id": 1, "quantity": units, "status_id": 1,
                 "requested_at": day, "arrived_at": day + dt.timedelta(hours=1)} for seq, units, day in requests]
        spark.createDataFrame([tuple(r[f.name] for f in ORDER_REQUEST_SCHEMA) for r in rows], ORDER_REQUEST_SCHEMA).write.mode("append").parquet(source)
        return [tuple(r) for r in stream_daily_order_requests(spark, source, out).collect()]

    january, february = dt.datetime(2024, 1, 31, 12), dt.datetime(2024, 2, 1, 12)
    assert arrive((1, 5, january), (2, 1, january)) == [(january.date(), 2, 6)]
    assert arrive((1, 7, february), (3, 2, february), (4, 4, january)) == [(january.date(), 3, 10), (february.date(), 1, 2)]
    # Days before the lateness bound are closed: request 6 comes too late, request 7 just in time.
    march, closed = dt.datetime(2024, 3, 20, 12), [(january.date(), 3, 10), (february.date(), 1, 2)]
    assert arrive((5, 1, march)) == [*closed, (march.date(), 1, 1)]
    week_before = march - dt.timedelta(days=7)
    assert arrive((6, 9, january), (7, 3, week_before)) == [*closed, (week_before.date(), 1, 3), (march.date(), 1, 1)]
