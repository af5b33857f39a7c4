"""Predefined customer queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import customers as jobs
from tillhouse.models import lapse, recommendations, segments
from tillhouse.operators.joins import add_match_flag
from tillhouse.queries.trial import BUSINESS_DATE, read_request_feed, run_job
from tillhouse.reports import customers as reports
from tillhouse.reports import lookups
from tillhouse.schema import CUSTOMERS
from tillhouse.sources.extracts import ExtractReader, read_extracts
from tillhouse.sources.requests import select_requests, select_deduplicated_requests

# Models are trained on orders before this date, leaving one year of holdout data.
TRAINING_CUTOFF = date(2025, 1, 1)


def customer_orders_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join customers with their orders."""
    return reports.customer_orders(
        *_read_customers_and_orders(spark, data_dir), "inner"
    )


def customer_orders_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join customers with their orders, keeping customers who have never ordered."""
    return reports.customer_orders(*_read_customers_and_orders(spark, data_dir), "left")


def customer_orders_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right join customers with their orders, keeping orders that have no customer."""
    return reports.customer_orders(
        *_read_customers_and_orders(spark, data_dir), "right"
    )


def customer_orders_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join customers and orders as strings, with placeholders for unmatched rows."""
    joined_df = reports.customer_orders(
        *_read_customers_and_orders(spark, data_dir), "full"
    )
    return reports.fill_null_labels(joined_df)


def customer_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's all-time spending, in descending order."""
    return reports.customer_spending(*_read_customers_and_orders(spark, data_dir))


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who have never placed an order."""
    return reports.customers_without_orders(
        *_read_customers_and_orders(spark, data_dir)
    )


def customers_without_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with no open orders."""
    return reports.customers_without_open_orders(
        *_read_customers_and_orders(spark, data_dir)
    )


def inactive_customers(
    spark: SparkSession, data_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Return the customers a purge would delete, with their last order date."""
    return reports.inactive_customers(
        *_read_customers_and_orders(spark, data_dir), business_date
    )


def count_inactive_customers(
    spark: SparkSession, data_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Count the customers a purge would delete under the default and ``cautious`` criteria."""
    return reports.count_inactive_customers(
        *_read_customers_and_orders(spark, data_dir), business_date
    )


def people_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct customer and employee names, tagged by type."""
    return reports.people_directory(
        *read_extracts(spark, data_dir, "customers", "employees")
    )


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate accounts by normalized email or phone number."""
    return reports.duplicate_customer_groups(
        ExtractReader(spark, data_dir).read("customers")
    )


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders for the customers whose history was requested."""
    requests = select_requests(read_request_feed(spark, data_dir), "get_orders")
    return lookups.order_history(
        ExtractReader(spark, data_dir).read("store_orders"), requests
    )


def find_customers_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each customer lookup by id."""
    requests = select_deduplicated_requests(
        read_request_feed(spark, data_dir), "get_customer"
    )
    return lookups.find_customers_by_id(
        ExtractReader(spark, data_dir).read("customers"), requests
    )


def find_customers_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each customer search by name."""
    requests = select_deduplicated_requests(
        read_request_feed(spark, data_dir), "find_customer"
    )
    return lookups.find_customers_by_name(
        ExtractReader(spark, data_dir).read("customers"), requests
    )


def add_customers(spark: SparkSession, data_dir: str, id_floor: int = 0) -> DataFrame:
    """Insert the requested customers and return each request's outcome and new id."""
    requests = select_deduplicated_requests(
        read_request_feed(spark, data_dir), "add_customer"
    )
    result = run_job(spark, data_dir, jobs.add_customers, requests, id_floor)
    return result.report("requests").select("request_id", "outcome", "customer_id")


def update_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the requested updates and return all customers with an ``updated`` flag."""
    requests = select_deduplicated_requests(
        read_request_feed(spark, data_dir), "update_customer"
    )
    result = run_job(spark, data_dir, jobs.update_customers, requests)
    applied_df = result.report("requests").filter("outcome = 'updated'")
    return add_match_flag(
        result.read("customers"), applied_df, "customer_id", "updated"
    )


def merge_customer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply deletes, updates and inserts, and return the customers with lineage columns."""
    result = run_job(
        spark,
        data_dir,
        jobs.merge_customer_requests,
        read_request_feed(spark, data_dir),
    )
    applied_df = result.report("requests").filter("outcome IN ('updated', 'added')")
    stored_id_expr = "if(outcome = 'added', NULL, customer_id) AS stored_id"
    merged_df = result.read("customers").join(applied_df, "customer_id", "left")
    return merged_df.selectExpr(stored_id_expr, "request_id", *CUSTOMERS.columns)


def predict_customer_lapse(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return each customer's predicted and actual churn (no orders) in the year from ``cutoff``."""
    return lapse.predict_customer_lapse(
        *_read_customers_and_orders(spark, data_dir), cutoff
    )


def segment_customers(
    spark: SparkSession, data_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(
        *_read_customers_and_orders(spark, data_dir), business_date
    )


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten products per customer, excluding those they bought before ``cutoff``."""
    tables = read_extracts(
        spark, data_dir, "customers", "store_orders", "order_items", "products"
    )
    return recommendations.recommend_products(*tables, cutoff)


def _read_customers_and_orders(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_extracts(spark, data_dir, "customers", "store_orders")
