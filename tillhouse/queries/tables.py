"""Predefined queries for table creation, clustering, auditing and maintenance."""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import repairs, tables
from tillhouse.plans import maintenance, nightly
from tillhouse.queries.trial import (
    BUSINESS_DATE,
    create_empty_warehouse,
    read_request_feed,
    run_job,
    create_trial_warehouse,
    read_uploaded_sheets,
)
from tillhouse.reports import audits
from tillhouse.schema import STORED_TABLES
from tillhouse.sources.extracts import ExtractReader
from tillhouse.sources.warehouse import Warehouse


def create_retail_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Create any tables missing from ``target`` using the extracts, and profile all columns.

    The job runs twice so that the profile demonstrates it is idempotent.
    """
    warehouse = Warehouse(spark, target) if target else create_empty_warehouse(spark)
    for _ in range(2):
        warehouse.apply(f"create_tables-{uuid4().hex}", tables.create_tables, data_dir)
    return audits.profile_columns(warehouse, STORED_TABLES)


def cluster_products_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products for lookups by name and return the rewritten table."""
    return run_job(spark, data_dir, tables.cluster_products_by_name).read("products")


def cluster_orders_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster orders for lookups by customer and date and return the rewritten table."""
    return run_job(spark, data_dir, tables.cluster_orders_by_customer).read(
        "store_orders"
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored foreign keys that have no matching parent row."""
    return audits.check_foreign_keys(ExtractReader(spark, data_dir))


def audit_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all constraint violations in the stored tables."""
    return audits.audit_stored_tables(ExtractReader(spark, data_dir))


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each table."""
    return audits.count_rows(ExtractReader(spark, data_dir))


def repair_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear orphaned foreign keys or quarantine their rows, and return each broken reference."""
    return run_job(spark, data_dir, repairs.repair_references).report("repairs")


def reload_master_tables(
    spark: SparkSession, data_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Reload the master tables from the uploaded sheets and return change counts per table."""
    warehouse = create_trial_warehouse(spark, data_dir)
    sheets = read_uploaded_sheets(spark, data_dir)
    run = maintenance.reload_master_tables(warehouse, sheets, business_date)
    return maintenance.summarize_reloads(run)


def run_data_updates(
    spark: SparkSession, data_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Apply price, salary and stock updates, and return each changed value before and after."""
    warehouse = create_trial_warehouse(spark, data_dir)
    feed = read_request_feed(spark, data_dir)
    shipments = ExtractReader(spark, data_dir).read("shipments")
    run = maintenance.run_data_updates(warehouse, feed, shipments, business_date)
    return maintenance.get_updated_cells(run)


def run_data_deletions(
    spark: SparkSession, data_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Purge customers, delete orders and reset the audit log, then return the row counts."""
    warehouse = create_trial_warehouse(spark, data_dir)
    feed = read_request_feed(spark, data_dir)
    run = maintenance.run_data_deletions(warehouse, feed, business_date)
    return maintenance.summarize_deletions(run)


def nightly_close(
    spark: SparkSession, data_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Run a year-end close on uploads and requests, and return the log of steps and table sizes."""
    sheets = read_uploaded_sheets(spark, data_dir)
    feed = read_request_feed(spark, data_dir)
    warehouse = create_trial_warehouse(spark, data_dir)
    return nightly.nightly_close(
        warehouse, sheets, feed, business_date, year_end=True
    ).log()
