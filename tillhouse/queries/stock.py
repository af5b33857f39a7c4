"""Predefined queries for products and stock."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import stock as gate
from tillhouse.jobs import updates
from tillhouse.queries.trial import (
    read_request_feed,
    run_job,
    create_trial_warehouse,
    try_job,
)
from tillhouse.reports import lookups
from tillhouse.reports import stock as reports
from tillhouse.schema import ORDER_ITEMS
from tillhouse.sources.extracts import ExtractReader, read_extracts
from tillhouse.sources.requests import select_requests, select_deduplicated_requests
from tillhouse.sources.warehouse import Receipt


def products_in_category(
    spark: SparkSession, data_dir: str, category: str = "Electronics"
) -> DataFrame:
    """Return the products in a category with their list prices."""
    return lookups.products_in_category(
        ExtractReader(spark, data_dir).read("products"), category
    )


def look_up_product_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and stock level of each requested product."""
    requests = select_requests(read_request_feed(spark, data_dir), "get_stock")
    return lookups.product_stock(
        ExtractReader(spark, data_dir).read("products"), requests
    )


def daily_stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's daily stock balance, reconstructed from shipments and sales."""
    tables = read_extracts(
        spark, data_dir, "products", "shipments", "order_items", "store_orders"
    )
    return reports.daily_stock_ledger(*tables)


def reprice_category(
    spark: SparkSession, data_dir: str, category: str = "Electronics"
) -> DataFrame:
    """Increase a category's prices by 10% and return the old and new prices."""
    return try_job(spark, data_dir, updates.reprice_category, category).report("prices")


def apply_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add shipments to stock and return each product's stock before and after."""
    return try_job(spark, data_dir, updates.apply_shipments).report("stock")


def add_product_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the requested stock adjustments and return the outcome per product."""
    requests = select_deduplicated_requests(
        read_request_feed(spark, data_dir), "add_stock"
    )
    return run_job(spark, data_dir, updates.add_product_stock, requests).report("stock")


def reserve_stock_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit all order lines in a single transaction and report stock shortages."""
    return _submit_all_order_lines(spark, data_dir, gate.reserve_stock_batch).report(
        "stock"
    )


def reserve_stock_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit each order as a separate transaction and return its outcome."""
    return _submit_all_order_lines(
        spark, data_dir, gate.reserve_stock_per_order
    ).report("orders")


def reserve_stock_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit each order line separately and return its outcome and the remaining stock."""
    outcomes = _submit_all_order_lines(
        spark, data_dir, gate.reserve_stock_per_line
    ).report("lines")
    return outcomes.select("order_item_id", "product_id", "outcome", "stock_after")


def _submit_all_order_lines(
    spark: SparkSession, data_dir: str, job: Callable[..., None]
) -> Receipt:
    """Run a stock reservation job on the extracted order lines, with an empty target table."""
    lines = ExtractReader(spark, data_dir).read("order_items")
    return create_trial_warehouse(spark, data_dir, empty=[ORDER_ITEMS]).attempt(
        job.__name__, job, lines
    )
