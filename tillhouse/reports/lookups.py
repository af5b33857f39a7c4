"""Lookups by key, name or category, for a single value or a batch of requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, min_by, struct

from tillhouse.operators.joins import prefiltered_left_join, salted_join
from tillhouse.schema import CUSTOMERS, STORE_ORDERS
from tillhouse.sources.requests import CUSTOMER_DETAIL_COLUMNS

LookupValues = DataFrame | Sequence[int] | Sequence[str] | int | str


def filter_by_values(df: DataFrame, column: str, values: LookupValues) -> DataFrame:
    """Return the rows whose ``column`` is in ``values``, without duplicating any row.

    A single value or short list becomes a filter that is pushed down to the scan. A DataFrame
    with that column, of any size, becomes a semi join. The first column of ``df`` must be its key.
    """
    if isinstance(values, DataFrame):
        distinct_values = values.select(column).distinct()
        matched = salted_join(
            df, distinct_values, column, "left_semi", spread_by=df.columns[0]
        )
        return matched.select(*df.columns)
    return df.filter(
        col(column).isin([values] if isinstance(values, int | str) else [*values])
    )


def products_in_category(products: DataFrame, category: str) -> DataFrame:
    """Return the id, name and price of products whose category matches exactly."""
    return filter_by_values(products, "category", category).select(
        "product_id", "name", "price"
    )


def product_stock(products: DataFrame, product_ids: LookupValues) -> DataFrame:
    """Return the id, name and current stock of the given products."""
    return filter_by_values(products, "product_id", product_ids).select(
        "product_id", "name", "stock"
    )


def order_history(orders: DataFrame, customer_ids: LookupValues) -> DataFrame:
    """Return all orders for the given customers."""
    return filter_by_values(orders, "customer_id", customer_ids).select(
        *STORE_ORDERS.columns
    )


def find_customers_by_id(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Return a ``found`` flag and customer details for each request (request_id, customer_id)."""
    lookup_keys = requests.select("request_id", "customer_id")
    results = prefiltered_left_join(
        lookup_keys, customers, "customer_id", "found", spread_by="request_id"
    )
    return results.select(
        "request_id", "customer_id", "found", *CUSTOMER_DETAIL_COLUMNS
    )


def find_customers_by_name(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the match count and the lowest-id match for each request (request_id, name)."""
    lookup_keys = requests.select("request_id", "name")
    first_match = min_by(struct(*CUSTOMERS.columns), "customer_id")
    matches_by_name = customers.groupBy("name").agg(
        count("*").alias("match_count"), first_match.alias("first")
    )
    results = prefiltered_left_join(
        lookup_keys, matches_by_name, "name", "found", "request_id"
    ).fillna(0, "match_count")
    return results.select("request_id", "match_count", "first.*")
