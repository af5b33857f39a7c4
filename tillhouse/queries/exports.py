"""Predefined queries that export reports and read back the exported rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.jobs.exports import (
    CUSTOMER_SPENDING,
    EXPORTS,
    STORE_REVENUE,
    export_reports,
    read_export,
)
from tillhouse.operators.rows import union_all
from tillhouse.queries.trial import run_job
from tillhouse.sources.formats import FileFormat


def export_store_revenue(
    spark: SparkSession, data_dir: str, file_format: str = "xlsx"
) -> DataFrame:
    """Export all-time revenue per store."""
    result = run_job(spark, data_dir, export_reports, [STORE_REVENUE], [file_format])
    return read_export(result, STORE_REVENUE, file_format)


def export_customer_spending(
    spark: SparkSession, data_dir: str, file_format: str = "csv"
) -> DataFrame:
    """Export total spending per customer."""
    result = run_job(
        spark, data_dir, export_reports, [CUSTOMER_SPENDING], [file_format]
    )
    return read_export(result, CUSTOMER_SPENDING, file_format)


def export_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both reports in both formats and union the four results."""
    result = run_job(spark, data_dir, export_reports)
    return union_all(
        read_export(result, export, file_format)
        .select(lit(export.name), lit(file_format.value), "*")
        .toDF("report", "file_format", "entity_id", "entity_name", "amount")
        for export in EXPORTS
        for file_format in FileFormat
    )
