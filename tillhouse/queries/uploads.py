"""Predefined queries that validate and load uploaded spreadsheets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.jobs import batch_loads, file_loads, row_loads
from tillhouse.operators.sheets import filter_by_target
from tillhouse.queries.trial import BUSINESS_DATE, run_job, read_uploaded_sheets
from tillhouse.reports import uploads
from tillhouse.schema import ORDER_ITEMS
from tillhouse.sources.extracts import ExtractReader


def conform_cell_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each uploaded cell to its column's type and flag the failures."""
    return uploads.conform_cell_types(read_uploaded_sheets(spark, data_dir))


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required values that are missing from uploaded rows."""
    return uploads.check_required_values(read_uploaded_sheets(spark, data_dir))


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploaded amounts and quantities that are out of range."""
    return uploads.check_value_ranges(read_uploaded_sheets(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploaded rows whose primary key is missing, already stored or duplicated."""
    return uploads.check_primary_keys(
        read_uploaded_sheets(spark, data_dir), ExtractReader(spark, data_dir)
    )


def check_unique_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploaded emails and phone numbers that are not unique."""
    return uploads.check_unique_values(
        read_uploaded_sheets(spark, data_dir), ExtractReader(spark, data_dir)
    )


def apply_date_defaults(
    spark: SparkSession, data_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Return the resolved date and its source for each uploaded order, payment and shipment."""
    return uploads.apply_date_defaults(
        read_uploaded_sheets(spark, data_dir), business_date
    )


def upload_quality_report(
    spark: SparkSession, data_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Count the uploaded rows that violate each type of constraint, per target table."""
    return uploads.upload_quality_report(
        read_uploaded_sheets(spark, data_dir), business_date
    )


def append_rows(
    spark: SparkSession, data_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Append pending orders in batches and return each order's violations or stored values."""
    pending_orders = ExtractReader(spark, data_dir).read("pending_orders")
    job = batch_loads.append_batches
    result = run_job(
        spark, data_dir, job, "store_orders", pending_orders, business_date
    )
    outcomes = result.report("rows")
    appended = outcomes.filter("appended").join(result.read("store_orders"), "order_id")
    return outcomes.filter("NOT appended").unionByName(
        appended, allowMissingColumns=True
    )


def load_rows_if_absent(
    spark: SparkSession, data_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Insert uploaded rows not already in the master tables and return each row's outcome."""
    sheets = read_uploaded_sheets(spark, data_dir)
    result = run_job(
        spark, data_dir, row_loads.load_rows_if_absent, sheets, business_date
    )
    return result.report("outcomes").select(
        "row_id", "target_table", "row_key", "outcome"
    )


def load_uploaded_files(
    spark: SparkSession, data_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Load each uploaded file atomically, excluding order lines, and return its outcome."""
    sheets = read_uploaded_sheets(spark, data_dir).filter(
        col("target_table") != ORDER_ITEMS.name
    )
    result = run_job(spark, data_dir, file_loads.load_files, sheets, business_date)
    return result.report("files").select(
        "file_id", "target_table", "row_count", "outcome"
    )


def load_order_line_files(
    spark: SparkSession, data_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Load uploaded order lines, subject to stock availability, and return each file's outcome."""
    sheets = filter_by_target(read_uploaded_sheets(spark, data_dir), ORDER_ITEMS)
    result = run_job(spark, data_dir, file_loads.load_files, sheets, business_date)
    return result.report("files").select(
        "file_id", "row_count", "outcome", "units_reserved"
    )


def replace_shipments(
    spark: SparkSession, data_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Reload shipments from the uploaded delivery sheets and return the new table."""
    sheets = read_uploaded_sheets(spark, data_dir)
    result = run_job(
        spark, data_dir, row_loads.replace_shipments, sheets, business_date
    )
    return result.read("shipments")


def upsert_product_sheets(
    spark: SparkSession, data_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Upsert the uploaded price lists and return each product with its change type."""
    sheets = read_uploaded_sheets(spark, data_dir)
    result = run_job(
        spark, data_dir, row_loads.upsert_product_sheets, sheets, business_date
    )
    changes = result.report("changes").select("product_id", "change_type")
    merged = result.read("products").join(changes, "product_id", "left")
    return merged.fillna("unchanged", "change_type")
