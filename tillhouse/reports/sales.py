"""Revenue and best-seller reports.

Revenue has three measures, which are not guaranteed to agree: order totals, order lines at the
prices paid, and order lines at current list prices. Orders of every status are included. Facts
are aggregated before joining to dimension names, so a high-volume store or product reaches the
join as a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    element_at,
    grouping_id,
    lit,
    row_number,
    when,
)

from tillhouse.functions.dates import MONTHS, in_month, in_year, month_start
from tillhouse.functions.money import line_amount, coalesce_zero, total
from tillhouse.functions.text import label_missing
from tillhouse.operators.joins import salted_join, filter_to_key_range
from tillhouse.operators.lines import join_orders, join_products


def store_names(stores: DataFrame) -> DataFrame:
    """Select store_id and store_name."""
    return stores.selectExpr("store_id", "name AS store_name")


def product_names(products: DataFrame) -> DataFrame:
    """Select product_id and product_name."""
    return products.selectExpr("product_id", "name AS product_name")


def store_totals(stores: DataFrame, orders: DataFrame) -> DataFrame:
    """Return all-time order revenue per store, unsorted. Stores without orders get 0.00."""
    revenue = orders.groupBy("store_id").agg(
        total("total_amount").alias("total_revenue")
    )
    joined = store_names(stores).join(revenue, "store_id", "left")
    return joined.withColumn("total_revenue", coalesce_zero("total_revenue"))


def store_revenue(stores: DataFrame, orders: DataFrame) -> DataFrame:
    """Return all-time order revenue per store, highest first."""
    return store_totals(stores, orders).orderBy(desc("total_revenue"), "store_id")


def top_selling_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return units sold for every product with sales, highest first. No limit is applied."""
    units_sold = items.groupBy("product_id").agg(
        F.sum("quantity").alias("total_quantity_sold")
    )
    return (
        product_names(products)
        .join(units_sold, "product_id")
        .orderBy(desc_nulls_first("total_quantity_sold"), "product_id")
    )


def orders_in_month(orders: DataFrame, year: int, month: int | str) -> DataFrame:
    """Filter orders to one month, given as a number or a three-letter name."""
    return orders.filter(in_month("order_date", year, month))


def monthly_sales_report(
    stores: DataFrame, orders: DataFrame, items: DataFrame, year: int, month: int | str
) -> DataFrame:
    """Return one month's revenue at the prices paid, per store name, highest first.

    Stores with the same name are combined. Stores with no order lines that month are omitted.
    """
    month_orders = orders_in_month(orders, year, month).select("order_id", "store_id")
    revenue_by_store = (
        join_orders(filter_to_key_range(items, month_orders, "order_id"), month_orders)
        .groupBy("store_id")
        .agg(F.sum(line_amount()).alias("amount"))
    )
    return (
        revenue_by_store.join(store_names(stores), "store_id")
        .groupBy("store_name")
        .agg(total("amount").alias("monthly_revenue"))
        .orderBy(desc_nulls_first("monthly_revenue"), "store_name")
    )


def monthly_sales_at_list_price(
    stores: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    year: int,
    month: int | str,
) -> DataFrame:
    """Return one month's revenue at current list prices, per store name, sorted by name.

    Every store with an order that month is included, with 0.00 if no line can be priced.
    """
    month_orders = orders_in_month(orders, year, month).select("order_id", "store_id")
    units_sold = (
        join_orders(filter_to_key_range(items, month_orders, "order_id"), month_orders)
        .groupBy("store_id", "product_id")
        .agg(F.sum("quantity").alias("quantity"))
    )
    revenue_by_store = (
        units_sold.join(products.select("product_id", "price"), "product_id")
        .groupBy("store_id")
        .agg(F.sum(line_amount()).alias("amount"))
    )
    return (
        store_names(stores)
        .join(month_orders.select("store_id").distinct(), "store_id", "left_semi")
        .join(revenue_by_store, "store_id", "left")
        .groupBy("store_name")
        .agg(coalesce_zero(total("amount")).alias("monthly_sales"))
        .orderBy("store_name")
    )


def monthly_revenue_measures(
    stores: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the order count and all three revenue measures per store and month."""
    list_prices = products.selectExpr("product_id", "price AS list_price")
    revenue_by_order = (
        join_products(items, list_prices, "left")
        .groupBy("order_id")
        .agg(
            F.sum(line_amount()).alias("paid"),
            F.sum(line_amount("list_price")).alias("listed"),
        )
    )
    return (
        salted_join(
            orders, stores.select("store_id"), "store_id", "left_semi", "order_id"
        )
        .join(revenue_by_order, "order_id", "left")
        .groupBy("store_id", month_start("order_date"))
        .agg(
            count("*").alias("order_count"),
            coalesce_zero(total("total_amount")).alias("order_revenue"),
            coalesce_zero(total("paid")).alias("paid_price_revenue"),
            coalesce_zero(total("listed")).alias("list_price_revenue"),
        )
    )


def monthly_order_totals(stores: DataFrame, orders: DataFrame, year: int) -> DataFrame:
    """Return one year's order totals in the reported sales schema: store_id, month, total_sales."""
    month_name = element_at(lit(list(MONTHS)), col("month"))
    return (
        orders.filter(in_year("order_date", year))
        .groupBy("store_id", F.month("order_date").alias("month"))
        .agg(coalesce_zero(total("total_amount")).alias("total_sales"))
        .join(stores.select("store_id"), "store_id")
        .withColumn("month", month_name)
    )


def monthly_sales_pivot(
    monthly_sales: DataFrame, months: Sequence[str] = MONTHS[:3]
) -> DataFrame:
    """Pivot reported sales to one row per store and one column per month, matched by exact name.

    Values for the same store and month are summed. Cells with no data are null.
    """
    month_columns = [
        total(when(col("month") == month, col("total_sales"))).alias(month.lower())
        for month in months
    ]
    return (
        monthly_sales.groupBy("store_id")
        .agg(*month_columns)
        .orderBy(asc_nulls_last("store_id"))
    )


def format_pivot(pivot: DataFrame) -> DataFrame:
    """Format pivot values as two-decimal strings for display, replacing nulls with '0.00'."""
    return pivot.select(
        "store_id", *(label_missing(month, "0.00") for month in pivot.columns[1:])
    )


def reported_months(monthly_sales: DataFrame) -> DataFrame:
    """Return the distinct month labels reported by stores, to expose inconsistent spellings."""
    return monthly_sales.select("month").distinct().orderBy(asc_nulls_last("month"))


def top_products_per_store(
    stores: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    limit: int = 10,
) -> DataFrame:
    """Return each store's top products by units sold, breaking ties by lowest product_id."""
    items_with_quantity = items.filter("quantity IS NOT NULL")
    units_sold = (
        join_orders(items_with_quantity, orders.select("order_id", "store_id"))
        .groupBy("store_id", "product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    # Spark applies the rank limit in each map task, so a large store shuffles only its top rows.
    rank_window = Window.partitionBy("store_id").orderBy(desc("units"), "product_id")
    return (
        units_sold.join(product_names(products), "product_id")
        .withColumn("sales_rank", row_number().over(rank_window))
        .filter(col("sales_rank") <= limit)
        .join(stores.select("store_id"), "store_id")
        .select("store_id", "sales_rank", "product_id", "product_name", "units")
    )


def category_supplier_revenue(items: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up lines, units and revenue by category and supplier, with subtotals and a grand total."""
    product_totals = items.groupBy("product_id").agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum(line_amount()).alias("revenue"),
    )
    product_sales = product_totals.join(
        products.select("product_id", "category", "supplier_id"), "product_id"
    )
    # A rollup of empty input has no grand total, so always add a placeholder row with zero lines.
    placeholder_row = items.sparkSession.range(1).selectExpr("0L AS line_count")
    grain = element_at(
        lit(["supplier", "category", "total"]), bit_count(grouping_id()) + 1
    ).alias("grain")
    return (
        product_sales.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("category", "supplier_id")
        .agg(
            grain,
            F.sum("line_count").alias("line_count"),
            coalesce(F.sum("units"), lit(0)).alias("units"),
            coalesce_zero(total("revenue")).alias("revenue"),
        )
        .filter("line_count > 0 OR grain = 'total'")
        .select("grain", "category", "supplier_id", "line_count", "units", "revenue")
    )
