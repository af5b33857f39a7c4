"""Filter the point-of-sale and back-office request feed by request kind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

CUSTOMER_DETAIL_COLUMNS = ("name", "email", "phone", "city")

# The argument columns used by each kind of request.
ARGUMENTS_BY_KIND = {
    "order_line": ("product_id", "quantity"),
    "add_stock": ("product_id", "quantity"),
    "add_customer": CUSTOMER_DETAIL_COLUMNS,
    "update_customer": ("customer_id", *CUSTOMER_DETAIL_COLUMNS),
    "delete_customer": ("customer_id",),
    "get_customer": ("customer_id",),
    "get_orders": ("customer_id",),
    "find_customer": ("name",),
    "get_stock": ("product_id",),
    "set_hire_date": ("employee_id", "hire_date"),
    "delete_employee": ("employee_id",),
    "delete_order": ("order_id",),
    "delete_product": ("product_id",),
    "delete_store": ("store_id",),
    "delete_supplier": ("supplier_id",),
}
DELETE_KIND_BY_TABLE = {
    "customers": "delete_customer",
    "employees": "delete_employee",
    "store_orders": "delete_order",
    "products": "delete_product",
    "stores": "delete_store",
    "suppliers": "delete_supplier",
}


def select_requests(feed_df: DataFrame, *kinds: str) -> DataFrame:
    """Select request_id, requested_at, kind and the argument columns for the given ``kinds``.

    Duplicate deliveries are kept. This suits callers that later take distinct ids or
    deduplicate by key anyway.
    """
    argument_columns = dict.fromkeys(
        name for kind in kinds for name in ARGUMENTS_BY_KIND[kind]
    )
    return feed_df.filter(col("kind").isin(*kinds)).select(
        "request_id", "requested_at", "kind", *argument_columns
    )


def select_deduplicated_requests(feed_df: DataFrame, *kinds: str) -> DataFrame:
    """Like ``select_requests``, but with duplicate deliveries removed."""
    return select_requests(feed_df, *kinds).distinct()


def select_delete_requests(feed_df: DataFrame, *tables: str) -> dict[str, DataFrame]:
    """Return the delete requests for each of ``tables``, including duplicate deliveries."""
    return {
        table: select_requests(feed_df, DELETE_KIND_BY_TABLE[table]) for table in tables
    }
