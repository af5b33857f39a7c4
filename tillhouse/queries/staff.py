"""Predefined employee queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import updates
from tillhouse.operators.joins import add_match_flag
from tillhouse.queries.trial import BUSINESS_DATE, read_request_feed, run_job, try_job
from tillhouse.reports import staff
from tillhouse.sources.extracts import ExtractReader
from tillhouse.sources.requests import select_requests


def employee_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's level in the hierarchy below a top-level manager."""
    return staff.employee_hierarchy(_read_employees(spark, data_dir))


def unreachable_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees excluded from the hierarchy, each with the broken manager reference."""
    return staff.unreachable_employees(_read_employees(spark, data_dir))


def manager_team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount and payroll to each manager."""
    return staff.manager_team_totals(_read_employees(spark, data_dir))


def hierarchy_after_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how the requested employee deletions would change the hierarchy."""
    delete_requests_df = select_requests(
        read_request_feed(spark, data_dir), "delete_employee"
    )
    return staff.hierarchy_after_deletions(
        _read_employees(spark, data_dir), delete_requests_df
    )


def employee_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of employees who report to the same manager."""
    return staff.employee_peers(_read_employees(spark, data_dir))


def team_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per employee, listing those who report to the same manager."""
    return staff.team_rosters(_read_employees(spark, data_dir))


def tenured_employees(
    spark: SparkSession, data_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Return employees with more than five years of service."""
    return staff.tenured_employees(_read_employees(spark, data_dir), business_date)


def backfill_hire_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing hire dates from the requested corrections and return all hire dates."""
    corrections = select_requests(read_request_feed(spark, data_dir), "set_hire_date")
    result = run_job(spark, data_dir, updates.backfill_hire_dates, corrections)
    hire_dates_df = result.read("employees").select("employee_id", "hire_date")
    return add_match_flag(
        hire_dates_df, result.report("backfilled"), "employee_id", "backfilled"
    )


def raise_tenured_salaries(
    spark: SparkSession, data_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Give tenured employees a 5% raise and return their old and new salaries."""
    result = try_job(spark, data_dir, updates.raise_tenured_salaries, business_date)
    return result.report("salaries")


def _read_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return ExtractReader(spark, data_dir).read("employees")
