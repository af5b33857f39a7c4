"""Temporary views and table functions that expose reports to Spark SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports import sales
from tillhouse.schema import EXTRACTED_TABLES
from tillhouse.sources.extracts import TableProvider

VIEWS: dict[str, Callable[[TableProvider], DataFrame]] = {
    "store_revenue": lambda provider: sales.store_revenue(
        provider.read("stores"), provider.read("store_orders")
    ),
    "top_selling_products": lambda provider: sales.top_selling_products(
        provider.read("order_items"), provider.read("products")
    ),
}

TABLE_FUNCTIONS = (
    """
    CREATE OR REPLACE TEMPORARY FUNCTION order_history(wanted_customer BIGINT) RETURNS TABLE
    RETURN SELECT * FROM store_orders WHERE customer_id = wanted_customer
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION monthly_sales_report(in_year INT, in_month INT)
    RETURNS TABLE
    RETURN SELECT name AS store_name, CAST(sum(amount) AS DECIMAL(38,2)) AS monthly_revenue
    FROM (
        SELECT store_id, sum(price * quantity) AS amount
        FROM order_items JOIN store_orders USING (order_id)
        WHERE order_date BETWEEN make_date(in_year, in_month, 1)
            AND last_day(make_date(in_year, in_month, 1))
        GROUP BY store_id
    ) JOIN stores USING (store_id)
    GROUP BY name
    """,
)


def register_view(provider: TableProvider, name: str) -> DataFrame:
    """Create or replace the temporary view for one of ``VIEWS`` and return it as a DataFrame."""
    report_df = VIEWS[name](provider)
    report_df.createOrReplaceTempView(name)
    return report_df.sparkSession.table(name)


def register_all(spark: SparkSession, provider: TableProvider) -> None:
    """Register the tables, views and table functions. Call this again after the tables change."""
    for table in EXTRACTED_TABLES:
        provider.read(table.name).createOrReplaceTempView(table.name)
    for name in VIEWS:
        register_view(provider, name)
    for definition in TABLE_FUNCTIONS:
        spark.sql(definition)
