"""Store reading and snapshots, the sales-table merge, and the approximate reports' error bounds."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import DataFrameWriter

from lavka.model import ORDERS
from lavka.plans import sketch_jobs, store_io_jobs
from lavka.plans.sql import job_sql
from lavka.sources.store import load_snapshot, read_table, write_snapshot
from tests.compare import assert_same, duck, rows_of, sql_rows
from tests.conftest import data_dir
from tests.edge import ORDER_ROWS, edge_store


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_scan_and_sink_round_trip(spark, folder):
    d = data_dir(folder)
    expected = sql_rows(duck(d), job_sql("table_scan"))
    assert_same(rows_of(store_io_jobs.table_scan_job(spark, d)), expected)
    out = os.path.join(scratch(), "snap")
    back = store_io_jobs.table_sink_job(spark, d, out)
    assert back.schema == read_table(spark, d, ORDERS).schema
    assert_same(rows_of(back), expected)
    with pytest.raises(FileExistsError):
        store_io_jobs.table_sink_job(spark, d, out)


def test_table_scan_since_keeps_cutoff_and_drops_null_dates(spark):
    d = data_dir("odd")
    since = dt.date(2024, 6, 1)
    got = rows_of(store_io_jobs.table_scan_job(spark, d, since))
    want = sql_rows(duck(d), "SELECT * FROM shop_order WHERE date_order >= TIMESTAMP '2024-06-01 00:00:00'")
    assert_same(got, want)


def test_table_scan_fails_on_missing_table(spark):
    with pytest.raises(Exception):
        store_io_jobs.table_scan_job(spark, scratch())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_match_exact_ranks(spark, folder):
    d = data_dir(folder)
    got = rows_of(sketch_jobs.approx_order_quantity_quantiles_job(spark, d))
    assert_same(got, sql_rows(duck(d), job_sql("approx_order_quantity_quantiles")))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_buyers_within_five_percent(spark, folder):
    d = data_dir(folder)
    got = {(r[0], r[1]): r[2] for r in rows_of(sketch_jobs.approx_distinct_buyers_by_month_job(spark, d))}
    exact = {(r[0], r[1]): r[2] for r in sql_rows(duck(d), """
        SELECT CAST(date_trunc('month', o.date_order) AS TIMESTAMP), p.category, count(DISTINCT o.customer_id)
        FROM shop_order o JOIN product p ON o.product_id = p.id GROUP BY 1, 2""")}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_products_bounds(spark, folder):
    d = data_dir(folder)
    got = rows_of(sketch_jobs.approx_top_products_job(spark, d))
    exact = dict(sql_rows(duck(d), """
        SELECT p.id, SUM(o.quantity) FROM shop_order o JOIN product p ON o.product_id = p.id
        GROUP BY p.id HAVING SUM(o.quantity) IS NOT NULL ORDER BY 2 DESC"""))
    nth = sorted(exact.values(), reverse=True)[2]
    assert len(got) == 3 and len({i for i, _ in got}) == 3
    for i, approx in got:
        assert exact[i] >= 0.99 * nth and abs(approx - exact[i]) <= 0.01 * exact[i]


def test_order_report_file_has_title_header_rule_then_lines(spark):
    from lavka.functions.columns import REPORT_HEADER, REPORT_RULE
    from lavka.plans import report_jobs

    out = os.path.join(scratch(), "report")
    lines = [r.line for r in report_jobs.order_report_lines_job(spark, data_dir("odd"), out).collect()]
    text = [r.value for r in spark.read.text(out).collect()]
    assert text == ["The 5 newest orders", REPORT_HEADER, REPORT_RULE] + lines


def test_incremental_scan_prunes_months(spark):
    from lavka.plans import report_jobs

    d = data_dir("odd")
    df = report_jobs.incremental_recent_orders_job(spark, d)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in plan and "order_month#" in plan


@pytest.mark.parametrize("as_of", [dt.date(2024, 3, 3), dt.date(2024, 3, 8), dt.date(2024, 1, 1), dt.date(2025, 1, 1)])
def test_incremental_equals_full_for_any_cutoff(spark, as_of):
    from lavka.operators import reports
    from lavka.plans import report_jobs
    from lavka.sources.store import load_store, write_snapshot

    d = data_dir("odd")
    snap = write_snapshot(load_store(spark, d), os.path.join(scratch(), "snap"))
    got = rows_of(report_jobs.incremental_recent_orders_job(spark, d, snap, as_of))
    want = rows_of(reports.recent_orders(load_store(spark, d), as_of))
    assert got == want and got


def test_snapshots_are_written_without_a_sort(spark, monkeypatch):
    """A sort would hold all rows of a task at once, or spill them."""
    key, parquet, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, {}

    def watched(writer, path, *args, **kwargs):
        seen[os.path.basename(path)] = writer._df._jdf.queryExecution().optimizedPlan().toString(), int(spark.conf.get(key))
        return parquet(writer, path, *args, **kwargs)

    before, store = spark.conf.get(key), edge_store(spark, orders=[*ORDER_ROWS, (10, None, None, None, None, None)])
    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    folder = write_snapshot(store, f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/store")
    plan, open_at_once = seen["shop_order.parquet"]
    assert "Sort" not in plan and open_at_once > 1 and spark.conf.get(key) == before
    assert_same(rows_of(load_snapshot(spark, folder).orders), rows_of(store.orders))
