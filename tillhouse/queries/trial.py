"""Shared helpers for the predefined queries: a default date and temporary trial warehouses."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.tables import attach_extracts
from tillhouse.schema import EXTRACTED_TABLES, Table
from tillhouse.scratch import get_checkpoint_dir
from tillhouse.sources.extracts import ExtractReader
from tillhouse.sources.filesystem import TemporaryFolder
from tillhouse.sources.warehouse import Receipt, Warehouse

# Default business date, which the queries treat as the current date.
BUSINESS_DATE = date(2026, 1, 1)


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a shared temporary directory that is deleted on exit."""
    temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    temp_dir.remove_at_exit()
    return Warehouse(spark, temp_dir.path)


def create_trial_warehouse(
    spark: SparkSession, data_dir: str, empty: Sequence[Table] = ()
) -> Warehouse:
    """Create a warehouse seeded from the extracts. Tables listed in ``empty`` start empty."""
    warehouse = create_empty_warehouse(spark)
    tables_to_attach = [table for table in EXTRACTED_TABLES if table not in empty]
    warehouse.apply("attach", attach_extracts, data_dir, tables_to_attach)
    return warehouse


def try_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., None],
    *args: Any,
    **kwargs: Any,
) -> Receipt:
    """Run a job in a trial warehouse. Its reports are available even if it is rejected."""
    return create_trial_warehouse(spark, data_dir).attempt(
        job.__name__, job, *args, **kwargs
    )


def run_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., None],
    *args: Any,
    **kwargs: Any,
) -> Receipt:
    """Run a job in a trial warehouse and raise if it is rejected."""
    return create_trial_warehouse(spark, data_dir).apply(
        job.__name__, job, *args, **kwargs
    )


def read_request_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extract of point-of-sale and back-office requests."""
    return ExtractReader(spark, data_dir).read("work_requests")


def read_uploaded_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extract of uploaded spreadsheet rows."""
    return ExtractReader(spark, data_dir).read("sheet_rows")
