"""Run one job over a store folder: ``python -m lavka <job> <store folder> [--out <folder>]``.

The result is shown, or written as Parquet to ``--out``. The session comes from the
usual Spark configuration (``spark-submit --conf ...``); ``spark.checkpoint.dir`` must
name a folder shared by the cluster, or be given with ``--checkpoint-dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from lavka.plans import (
    batch,
    change_jobs,
    feed_jobs,
    replay,
    report_jobs,
    sketch_jobs,
    store_io_jobs,
    store_jobs,
    timeline_jobs,
)

JOBS = {
    "recent_orders": report_jobs.recent_orders_job,
    "top_products": report_jobs.top_products_job,
    "customer_spend": report_jobs.customer_spend_job,
    "monthly_category_sales": report_jobs.monthly_category_sales_job,
    "low_stock_products": report_jobs.low_stock_products_job,
    "latest_orders": report_jobs.latest_orders_job,
    "order_report_lines": report_jobs.order_report_lines_job,
    "incremental_recent_orders": report_jobs.incremental_recent_orders_job,
    "order_status_funnel": report_jobs.order_status_funnel_job,
    "demand_forecast": report_jobs.demand_forecast_job,
    "projected_stock": report_jobs.projected_stock_job,
    "freeze_order_prices": timeline_jobs.freeze_order_prices_job,
    "stock_ledger": timeline_jobs.stock_ledger_job,
    "allocate_stock_to_orders": timeline_jobs.allocate_stock_to_orders_job,
    "customer_retention": timeline_jobs.customer_retention_job,
    "unify_categories": timeline_jobs.unify_categories_job,
    "merge_duplicate_customers": timeline_jobs.merge_duplicate_customers_job,
    "insert_products": change_jobs.insert_products_job,
    "insert_customers": change_jobs.insert_customers_job,
    "create_orders": change_jobs.create_orders_job,
    "update_products": change_jobs.update_products_job,
    "decrement_stock": change_jobs.decrement_stock_job,
    "reprice_category": change_jobs.reprice_category_job,
    "advance_order_status": change_jobs.advance_order_status_job,
    "delete_orders": change_jobs.delete_orders_job,
    "delete_products": change_jobs.delete_products_job,
    "delete_customers": change_jobs.delete_customers_job,
    "delete_customers_without_orders": change_jobs.delete_customers_without_orders_job,
    "purge_cancelled_orders": change_jobs.purge_cancelled_orders_job,
    "store_integrity_audit": store_jobs.store_integrity_audit_job,
    "customer_spend_after_reprice": store_jobs.customer_spend_after_reprice_job,
    "order_housekeeping": store_jobs.order_housekeeping_job,
    "monthly_sales_after_housekeeping": store_jobs.monthly_sales_after_housekeeping_job,
    "purge_then_drop_idle_customers": store_jobs.purge_then_drop_idle_customers_job,
    "maintenance_script": store_jobs.maintenance_script_job,
    "demo_change_batch": store_jobs.demo_change_batch_job,
    "delete_entries": batch.delete_entries_job,
    "change_batch": batch.change_batch_job,
    "affected_row_counts": batch.affected_row_counts_job,
    "change_batch_rollback": batch.change_batch_rollback_job,
    "ingest_order_requests": feed_jobs.ingest_order_requests_job,
    "latest_orders_after_intake": feed_jobs.latest_orders_after_intake_job,
    "ingest_product_requests": feed_jobs.ingest_product_requests_job,
    "ingest_customer_requests": feed_jobs.ingest_customer_requests_job,
    "apply_product_updates": feed_jobs.apply_product_updates_job,
    "apply_stock_takes": feed_jobs.apply_stock_takes_job,
    "restock_list_after_stock_takes": feed_jobs.restock_list_after_stock_takes_job,
    "process_delete_requests": feed_jobs.process_delete_requests_job,
    "daily_feed_replay": replay.daily_feed_replay_job,
    "table_scan": store_io_jobs.table_scan_job,
    "table_sink": store_io_jobs.table_sink_job,
    "approx_top_products": sketch_jobs.approx_top_products_job,
    "approx_distinct_buyers_by_month": sketch_jobs.approx_distinct_buyers_by_month_job,
    "approx_order_quantity_quantiles": sketch_jobs.approx_order_quantity_quantiles_job,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lavka", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("store", help="store folder holding <table>.parquet for the store tables and feeds")
    parser.add_argument("--out", help="write the result as Parquet to this new folder instead of showing it")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints, when the session names none")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="the day (YYYY-MM-DD) that a date-dependent job runs for; "
                        "reports take today by default, jobs that change or delete rows need it")
    args = parser.parse_args(argv)
    day = inspect.signature(JOBS[args.job]).parameters.get("as_of")
    if args.as_of and day is None:
        parser.error(f"{args.job} does not depend on a date")
    if day is not None and day.default is day.empty and not args.as_of:
        parser.error(f"{args.job} needs --as-of")
    builder = SparkSession.builder.appName(f"lavka-{args.job}")
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = builder.getOrCreate()
    result = JOBS[args.job](spark, args.store, **({"as_of": args.as_of} if args.as_of else {}))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
