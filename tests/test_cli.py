"""The command-line runner writes a job's result where asked."""

import os
import tempfile

import pytest

from lavka.__main__ import JOBS, main
from tests.conftest import data_dir


def test_runner_writes_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "top")
    main(["top_products", data_dir("odd"), "--out", out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 3 and set(rows[0].asDict()) == {"id", "description", "total_ordered"}


def test_runner_knows_every_store_job():
    assert {"recent_orders", "change_batch", "daily_feed_replay", "projected_stock"} <= set(JOBS)


def test_jobs_that_delete_need_a_date():
    with pytest.raises(SystemExit):
        main(["purge_cancelled_orders", "store"])
