"""Reports on customer orders, spending and inactivity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat,
    count,
    desc,
    explode,
    lit,
)

from tillhouse.functions.dates import subtract_years
from tillhouse.functions.money import coalesce_zero, total
from tillhouse.functions.text import digits, fold, label_missing
from tillhouse.operators.joins import salted_join, without
from tillhouse.operators.links import connected_groups
from tillhouse.scratch import materialize

INACTIVE_AFTER_YEARS = 2
# An order is open if its status is non-null and not exactly 'completed'.
OPEN_ORDER_CONDITION = "order_status != 'completed'"

# Display labels for the nulls in an outer join of customers and orders.
NULL_LABELS = {
    "customer_id": "No Customer",
    "customer_name": "N/A",
    "order_id": "No Order",
    "order_date": "N/A",
    "total_amount": "0.00",
}


def customer_orders(
    customers: DataFrame, orders: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join customers to their orders with an 'inner', 'left', 'right' or 'full' join.

    customer_id comes from ``customers``, so it is null for an order with an unknown customer.
    A right join is sorted by order_id; the others by customer_id, then order_id, with nulls last.
    Customers without orders are added by an anti join, because Spark can't split a skewed key on
    the nullable side of an outer join.
    """
    if how not in ("inner", "left", "right", "full"):
        raise ValueError(f"unknown join {how!r}")
    names = customers.selectExpr(
        "customer_id", "customer_id AS known_id", "name AS customer_name"
    )
    join_type = "left" if how in ("right", "full") else "inner"
    joined = salted_join(orders, names, "customer_id", join_type, spread_by="order_id")
    if how in ("left", "full"):
        joined = joined.unionByName(
            without(names, orders, "customer_id"), allowMissingColumns=True
        )
    sort_columns = ["order_id"] if how == "right" else ["customer_id", "order_id"]
    return joined.selectExpr(
        "known_id AS customer_id",
        "customer_name",
        "order_id",
        "order_date",
        "total_amount",
    ).orderBy(*map(asc_nulls_last, sort_columns))


def fill_null_labels(joined: DataFrame) -> DataFrame:
    """Format the output of ``customer_orders`` as strings, replacing nulls with display labels."""
    return joined.select(
        *(label_missing(name, label) for name, label in NULL_LABELS.items())
    )


def customer_totals(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return all-time spending per customer, unsorted. Customers without orders get 0.00."""
    spending = orders.groupBy("customer_id").agg(
        total("total_amount").alias("total_spending")
    )
    return (
        customers.selectExpr("customer_id", "name AS customer_name")
        .join(spending, "customer_id", "left")
        .withColumn("total_spending", coalesce_zero("total_spending"))
    )


def customer_spending(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return all-time spending per customer, highest first."""
    return customer_totals(customers, orders).orderBy(
        desc("total_spending"), "customer_id"
    )


def people_directory(customers: DataFrame, employees: DataFrame) -> DataFrame:
    """Return the distinct customer and employee names, each tagged with its type."""
    customer_names = customers.selectExpr("name", "'Customer' AS type")
    return customer_names.unionByName(
        employees.selectExpr("name", "'Employee' AS type")
    ).distinct()


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the customers that have no orders."""
    return without(customers, orders, "customer_id")


def customers_without_open_orders(
    customers: DataFrame,
    orders: DataFrame,
    open_condition: Column | str = OPEN_ORDER_CONDITION,
) -> DataFrame:
    """Return the customers that have no order matching ``open_condition``."""
    return without(customers, orders.filter(open_condition), "customer_id")


def inactive_customers(
    customers: DataFrame,
    orders: DataFrame,
    business_date: date,
    years: int = INACTIVE_AFTER_YEARS,
    strict: bool = False,
) -> DataFrame:
    """Return customer_id and last_order_date for customers with no order in the last ``years``.

    Customers who never ordered are included. A recent order with a null customer_id could belong
    to anyone, so ``strict`` mode follows SQL ``NOT IN`` semantics and returns no rows if one exists.
    """
    cutoff = subtract_years(business_date, years)
    last_orders = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date")
    )
    inactive = (
        customers.select("customer_id")
        .join(last_orders, "customer_id", "left")
        .filter(col("last_order_date").isNull() | (col("last_order_date") < cutoff))
    )
    anonymous_orders = orders.filter(
        col("customer_id").isNull() & (col("order_date") >= cutoff)
    )
    return inactive.limit(0) if strict and not anonymous_orders.isEmpty() else inactive


def count_inactive_customers(
    customers: DataFrame,
    orders: DataFrame,
    business_date: date,
    years: int = INACTIVE_AFTER_YEARS,
) -> DataFrame:
    """Return one row counting the customers eligible for a purge, in default and strict mode."""
    recent_orders = orders.filter(
        col("order_date") >= subtract_years(business_date, years)
    )
    order_counts = (
        recent_orders.selectExpr("customer_id", "1 AS orders")
        .unionByName(customers.selectExpr("customer_id", "0 AS orders"))
        .groupBy("customer_id")
        .agg(F.sum("orders").alias("orders"))
    )
    return order_counts.selectExpr(
        "count_if(customer_id IS NOT NULL AND orders > 0) AS recent_customers",
        "coalesce(sum(orders) FILTER (WHERE customer_id IS NULL), 0) AS recent_anonymous_orders",
        "count_if(orders = 0) AS inactive_customers",
    ).selectExpr(
        "*", "if(recent_anonymous_orders > 0, 0, inactive_customers) AS inactive_strict"
    )


def duplicate_customer_groups(customers: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by the same normalized email or phone number.

    Each account is linked only to the lowest id sharing a contact with it, rather than pairwise,
    so even a placeholder address used by a third of all accounts adds just one edge per account.
    """
    # Prefix each value with its type so an email can't match a phone number with the same digits.
    contact_keys = array(
        concat(lit("e"), fold("email")), concat(lit("p"), digits("phone"))
    )
    contacts = customers.select("customer_id", explode(contact_keys).alias("contact"))
    contacts = materialize(contacts.filter("length(contact) > 1"))
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("customer_id").alias("lowest_id"), count("*").alias("accounts"))
        .filter("accounts > 1")
    )
    edges = salted_join(
        contacts, shared_contacts, "contact", "inner", spread_by="customer_id"
    )
    groups = connected_groups(edges.selectExpr("customer_id AS a", "lowest_id AS b"))
    group_sizes = groups.groupBy("group_id").agg(count("*").alias("group_size"))
    groups_with_size = salted_join(
        groups, group_sizes, "group_id", "inner", spread_by="node"
    )
    return groups_with_size.selectExpr("node AS customer_id", "group_id", "group_size")
