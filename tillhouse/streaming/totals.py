"""Streaming aggregations over orders, order items and payments.

Rows may arrive months late and must still be counted, so there is no watermark and state never
expires. The totals are independent of arrival order and batch boundaries. Each micro-batch
rewrites only the affected product or order partitions; store-level tables are small, so they are
overwritten in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import TOTAL_TYPE, line_amount, coalesce_zero, total
from tillhouse.jobs.partitions import merge_partitions
from tillhouse.operators.joins import filter_to_key_range
from tillhouse.operators.rows import upsert
from tillhouse.reports.sales import product_names, store_names
from tillhouse.schema import MONEY
from tillhouse.sources.warehouse import Step, Warehouse
from tillhouse.streaming.sink import create_output_tables, start_warehouse_stream

STORE_REVENUE = "live_store_revenue"
PRODUCT_SALES = "live_product_sales"
MONTHLY_REVENUE = "live_monthly_revenue"
OPEN_BALANCES = "open_balances"


def track_store_revenue(
    warehouse: Warehouse, orders: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain each store's order count and revenue in ``live_store_revenue``."""

    def initialize_totals(step: Step) -> None:
        zero_exprs = ["0L AS order_count", f"CAST(0 AS {TOTAL_TYPE}) AS total_revenue"]
        step.replace(
            STORE_REVENUE, store_names(step.read("stores")).selectExpr("*", *zero_exprs)
        )

    def upsert_totals(step: Step, updates_df: DataFrame) -> None:
        enriched_df = store_names(step.read("stores")).join(updates_df, "store_id")
        step.replace(
            STORE_REVENUE, upsert(step.read(STORE_REVENUE), enriched_df, "store_id")
        )

    warehouse.apply(f"{STORE_REVENUE}/setup", initialize_totals)
    totals_df = orders.groupBy("store_id").agg(
        count("*").alias("order_count"),
        coalesce_zero(total("total_amount")).alias("total_revenue"),
    )
    return start_warehouse_stream(
        warehouse, STORE_REVENUE, totals_df, upsert_totals, interval, "update"
    )


def track_product_sales(
    warehouse: Warehouse, items: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the line count and units sold for each product with sales in ``live_product_sales``."""

    def upsert_totals(step: Step, updates_df: DataFrame) -> None:
        key = "product_id"
        products_df = filter_to_key_range(step.read("products"), updates_df, key)
        enriched_df = product_names(products_df).join(updates_df, key)
        merge_partitions(
            step,
            PRODUCT_SALES,
            key,
            updates_df,
            lambda existing_df: upsert(existing_df, enriched_df, key),
        )

    schema = "product_id bigint, product_name string, line_count bigint, total_quantity_sold bigint"
    create_output_tables(warehouse, PRODUCT_SALES, {PRODUCT_SALES: schema})
    totals_df = items.groupBy("product_id").agg(
        count("*").alias("line_count"), F.sum("quantity").alias("total_quantity_sold")
    )
    return start_warehouse_stream(
        warehouse, PRODUCT_SALES, totals_df, upsert_totals, interval, "update"
    )


def track_monthly_revenue(
    warehouse: Warehouse, items: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain revenue at the prices paid, by store name and month, in ``live_monthly_revenue``.

    Line items are attributed to their order's month, so late data updates the correct month. Each
    micro-batch is pre-aggregated by order before the join to orders, then added to the totals.
    """

    def accumulate_revenue(step: Step, batch_df: DataFrame) -> None:
        order_totals_df = batch_df.groupBy("order_id").agg(
            F.sum(line_amount()).alias("amount")
        )
        orders_df = filter_to_key_range(step.read("store_orders"), batch_df, "order_id")
        store_totals_df = (
            order_totals_df.join(orders_df, "order_id")
            .groupBy("store_id", month_start("order_date"))
            .agg(total("amount").alias("monthly_revenue"))
        )
        enriched_df = store_totals_df.join(store_names(step.read("stores")), "store_id")
        step.replace(
            MONTHLY_REVENUE,
            step.read(MONTHLY_REVENUE)
            .unionByName(enriched_df.drop("store_id"))
            .groupBy("store_name", "month_start")
            .agg(total("monthly_revenue").alias("monthly_revenue")),
        )

    schema = f"store_name string, month_start date, monthly_revenue {TOTAL_TYPE}"
    create_output_tables(warehouse, MONTHLY_REVENUE, {MONTHLY_REVENUE: schema})
    line_items_df = items.select("order_id", "price", "quantity")
    return start_warehouse_stream(
        warehouse, MONTHLY_REVENUE, line_items_df, accumulate_revenue, interval
    )


def track_open_balances(
    warehouse: Warehouse,
    orders: DataFrame,
    payments: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain orders with an outstanding balance in ``open_balances``, removing fully paid ones.

    The streams are unioned and aggregated into one state row per order instead of being joined.
    A payment counts whether it arrives before or long after its order, and individual payments
    don't need to be kept in state.
    """

    def merge_balances(step: Step, updates_df: DataFrame) -> None:
        # Only rows with paid_amount < total_amount are kept, so the narrower cast is safe and the
        # subtraction preserves both decimal places.
        balance = col("total_amount") - col("paid_amount").cast("decimal(36,2)")
        outstanding_df = updates_df.filter("total_amount > paid_amount")
        outstanding_df = outstanding_df.withColumn("balance", balance.cast(TOTAL_TYPE))

        def apply_updates(existing_df: DataFrame) -> DataFrame:
            return existing_df.join(updates_df, "order_id", "left_anti").unionByName(
                outstanding_df
            )

        merge_partitions(step, OPEN_BALANCES, "order_id", updates_df, apply_updates)

    schema = (
        f"order_id bigint, customer_id bigint, total_amount {MONEY},"
        f" paid_amount {TOTAL_TYPE}, balance {TOTAL_TYPE}"
    )
    create_output_tables(warehouse, OPEN_BALANCES, {OPEN_BALANCES: schema})
    totals_df = (
        orders.select("order_id", "customer_id", "total_amount")
        .unionByName(
            payments.select("order_id", "amount").dropna(), allowMissingColumns=True
        )
        .groupBy("order_id")
        .agg(
            F.max("customer_id").alias("customer_id"),
            F.max("total_amount").alias("total_amount"),
            coalesce_zero(total("amount")).alias("paid_amount"),
        )
    )
    return start_warehouse_stream(
        warehouse, OPEN_BALANCES, totals_df, merge_balances, interval, "update"
    )
