"""Skew-resistant joins from order lines, the largest table, to orders and products."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.joins import salted_join


def join_orders(
    lines_df: DataFrame, orders_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join order lines to a table with one row per order_id, salting very large orders."""
    return salted_join(lines_df, orders_df, "order_id", how, "order_item_id")


def join_products(
    lines_df: DataFrame,
    products_df: DataFrame,
    how: str = "inner",
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Join order lines to a table with one row per product_id, salting best-selling products."""
    return salted_join(
        lines_df, products_df, "product_id", how, "order_item_id", sampled
    )
