"""Predefined sales and order queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import MONTHS
from tillhouse.jobs import row_loads, updates
from tillhouse.models import forecast
from tillhouse.queries.trial import BUSINESS_DATE, run_job
from tillhouse.reports import estimates, orders, sales
from tillhouse.reports.views import register_view
from tillhouse.sources.extracts import ExtractReader, read_extracts

_SALES_TABLES = ("stores", "store_orders", "order_items", "products")


def store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of all-time revenue per store, including those with no sales."""
    return register_view(ExtractReader(spark, data_dir), "store_revenue")


def top_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of units sold per product, in descending order."""
    return register_view(ExtractReader(spark, data_dir), "top_selling_products")


def monthly_sales_report(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int | str = 1
) -> DataFrame:
    """Return one month's revenue by store name, at the prices paid."""
    tables = read_extracts(spark, data_dir, "stores", "store_orders", "order_items")
    return sales.monthly_sales_report(*tables, year, month)


def monthly_sales_at_list_price(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int | str = "Jan"
) -> DataFrame:
    """Return one month's sales by store name, valued at current list prices."""
    tables = read_extracts(spark, data_dir, *_SALES_TABLES)
    return sales.monthly_sales_at_list_price(*tables, year, month)


def monthly_revenue_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue from order totals, prices paid and list prices per store and month."""
    return sales.monthly_revenue_measures(
        *read_extracts(spark, data_dir, *_SALES_TABLES)
    )


def monthly_sales_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload store-reported monthly sales and pivot the first quarter by store."""
    monthly_sales_df = ExtractReader(spark, data_dir).read("monthly_sales")
    result = run_job(
        spark,
        data_dir,
        row_loads.replace_rows,
        "monthly_sales",
        monthly_sales_df,
        enforce_rules=False,
    )
    return sales.monthly_sales_pivot(result.read("monthly_sales"))


def yearly_sales_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot all twelve months of reported sales per store as strings, with '0.00' if missing."""
    monthly_sales_df = ExtractReader(spark, data_dir).read("monthly_sales")
    return sales.format_pivot(sales.monthly_sales_pivot(monthly_sales_df, MONTHS))


def reported_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct month labels in the reported monthly sales."""
    return sales.reported_months(ExtractReader(spark, data_dir).read("monthly_sales"))


def refresh_monthly_sales(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Overwrite reported monthly sales with a year's actual order totals and return the table."""
    return run_job(spark, data_dir, updates.refresh_monthly_sales, year).read(
        "monthly_sales"
    )


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's top ten products by units sold."""
    return sales.top_products_per_store(*read_extracts(spark, data_dir, *_SALES_TABLES))


def category_supplier_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue per category and supplier, with subtotals and a grand total."""
    tables = read_extracts(spark, data_dir, "order_items", "products")
    return sales.category_supplier_revenue(*tables)


def orders_in_month(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int | str = 1
) -> DataFrame:
    """Return the orders included in the given month's reports."""
    return sales.orders_in_month(
        ExtractReader(spark, data_dir).read("store_orders"), year, month
    )


def order_activity(
    spark: SparkSession, data_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Return every order labeled active, plus an inactive row for each order over a year old."""
    return orders.order_activity(
        ExtractReader(spark, data_dir).read("store_orders"), business_date
    )


def count_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the line items in each order."""
    return orders.count_order_items(
        *read_extracts(spark, data_dir, "store_orders", "order_items")
    )


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's total against its line items and payments."""
    tables = read_extracts(spark, data_dir, "store_orders", "order_items", "payments")
    return orders.reconcile_order_totals(*tables)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return orders.products_bought_together(
        ExtractReader(spark, data_dir).read("order_items")
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per store and year, with totals across both dimensions."""
    return estimates.approx_active_customers(
        ExtractReader(spark, data_dir).read("store_orders")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per store."""
    tables = read_extracts(spark, data_dir, "store_orders", "stores")
    return estimates.approx_order_value_quantiles(*tables)


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that account for at least 0.5% of all units sold."""
    return estimates.approx_best_sellers(
        ExtractReader(spark, data_dir).read("order_items")
    )


def forecast_store_revenue(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Forecast a year's monthly revenue per store from earlier orders, alongside the actuals."""
    tables = read_extracts(spark, data_dir, "stores", "store_orders")
    return forecast.forecast_store_revenue(*tables, year)
