"""Predefined queries that stream an extract to completion and return the output table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.balances import UNBOUNDED
from tillhouse.queries.trial import BUSINESS_DATE, create_trial_warehouse
from tillhouse.sources.extracts import ExtractReader
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import feeds, totals


def stream_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders and return the incrementally updated revenue per store."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, totals.track_store_revenue, "store_orders"
    )
    return warehouse.read(totals.STORE_REVENUE)


def stream_top_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order lines and return the incrementally updated units sold per product."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, totals.track_product_sales, "order_items"
    )
    return warehouse.read(totals.PRODUCT_SALES)


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order lines and return revenue per store name and month, including late data."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, totals.track_monthly_revenue, "order_items"
    )
    return warehouse.read(totals.MONTHLY_REVENUE)


def stream_open_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders and payments and return the orders that are not fully paid."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, totals.track_open_balances, "store_orders", "payments"
    )
    return warehouse.read(totals.OPEN_BALANCES)


def stream_reserve_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check streamed sales and restocks against current stock and return each decision."""
    start_query = partial(feeds.reserve_stock, ceiling=UNBOUNDED)
    warehouse = _run_stream_to_completion(spark, data_dir, start_query, "work_requests")
    return warehouse.read(feeds.STOCK_DECISIONS).drop("change")


def stream_employee_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append streamed employee deletions to the audit log and return the log."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, feeds.audit_employee_deletions, "work_requests"
    )
    return warehouse.read("employee_audit")


def stream_customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream customer updates and return the latest per customer, regardless of arrival order."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, feeds.track_customer_updates, "work_requests"
    )
    return warehouse.read(feeds.LATEST_CUSTOMER_DETAILS)


def stream_load_payments(
    spark: SparkSession, data_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Stream uploaded rows and return the inserted payments with their source rows."""
    start_query = partial(feeds.load_payments, business_date=business_date)
    warehouse = _run_stream_to_completion(spark, data_dir, start_query, "sheet_rows")
    return warehouse.read("payments").join(
        warehouse.read(feeds.PAYMENT_SOURCES), "payment_id"
    )


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    start: Callable[..., StreamingQuery],
    *tables: str,
) -> Warehouse:
    warehouse = create_trial_warehouse(spark, data_dir)
    start(
        warehouse, *map(ExtractReader(spark, data_dir).stream, tables)
    ).awaitTermination()
    return warehouse
