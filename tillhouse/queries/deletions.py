"""Predefined queries that delete rows and return the outcome of each request."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import deletions as jobs
from tillhouse.queries.trial import BUSINESS_DATE, read_request_feed, run_job
from tillhouse.sources.requests import select_delete_requests, select_requests
from tillhouse.sources.warehouse import Receipt

_ITEM_COUNT_EXPR = "order_items_rows AS items_deleted"
_ITEM_PAYMENT_COUNT_EXPRS = (_ITEM_COUNT_EXPR, "payments_rows AS payments_deleted")
_ORDER_CASCADE_COUNT_EXPRS = (
    "store_orders_rows AS orders_deleted",
    *_ITEM_PAYMENT_COUNT_EXPRS,
)


def purge_inactive_customers(
    spark: SparkSession,
    data_dir: str,
    business_date: date = BUSINESS_DATE,
    cautious: bool = False,
) -> DataFrame:
    """Delete customers with no orders in the last two years, cascading to their orders."""
    result = run_job(
        spark, data_dir, jobs.purge_inactive_customers, business_date, cautious=cautious
    )
    return result.report("outcomes").selectExpr(
        "customer_id", "last_order_date", *_ORDER_CASCADE_COUNT_EXPRS
    )


def delete_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested orders, cascading to their line items and payments."""
    outcomes_df = _run_request_job(
        spark, data_dir, jobs.delete_orders, "delete_order"
    ).report("outcomes")
    return outcomes_df.selectExpr(
        "order_id", "outcome = 'deleted' AS deleted", *_ITEM_PAYMENT_COUNT_EXPRS
    )


def delete_customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested customers, except those with any orders."""
    result = _run_request_job(
        spark, data_dir, jobs.delete_customers_without_orders, "delete_customer"
    )
    return result.report("outcomes").select("customer_id", "outcome")


def delete_settled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested customers and their orders, except customers with an open order."""
    result = _run_request_job(
        spark, data_dir, jobs.delete_settled_customers, "delete_customer"
    )
    return result.report("outcomes").selectExpr(
        "customer_id", "outcome", *_ORDER_CASCADE_COUNT_EXPRS
    )


def delete_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested suppliers and their products, unless blocked by a shipment."""
    result = _run_request_job(spark, data_dir, jobs.delete_suppliers, "delete_supplier")
    return result.report("outcomes").selectExpr(
        "supplier_id",
        "outcome",
        "blocking_rows AS blocking_shipments",
        "products_rows AS products_deleted",
        _ITEM_COUNT_EXPR,
    )


def close_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested stores and null out references, unless blocked by reported sales."""
    result = _run_request_job(spark, data_dir, jobs.close_stores, "delete_store")
    return result.report("outcomes").selectExpr(
        "store_id",
        "outcome",
        "employees_rows AS employees_cleared",
        "store_orders_rows AS orders_cleared",
    )


def cascade_delete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete customers, orders, suppliers and products in one cascade; return all deleted rows."""
    tables = ("customers", "store_orders", "suppliers", "products")
    requests = select_delete_requests(read_request_feed(spark, data_dir), *tables)
    return run_job(spark, data_dir, jobs.cascade_deletes, requests).report("deleted")


def delete_employees_with_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested employees and return the audit log."""
    result = _run_request_job(
        spark, data_dir, jobs.delete_employees_with_audit, "delete_employee"
    )
    return result.read("employee_audit")


def _run_request_job(
    spark: SparkSession, data_dir: str, job: Callable[..., None], kind: str
) -> Receipt:
    return run_job(
        spark, data_dir, job, select_requests(read_request_feed(spark, data_dir), kind)
    )
