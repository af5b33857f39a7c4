"""Order-level reports and market basket analysis."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    when,
)

from tillhouse.functions.dates import subtract_years
from tillhouse.functions.money import line_amount, coalesce_zero
from tillhouse.operators.joins import salted_join
from tillhouse.operators.pairs import unordered_pairs
from tillhouse.scratch import materialize
from tillhouse.session import get_task_count_for_rows

# A product's membership in the unexpanded baskets must fit in a single 64-bit mask.
_MAX_UNEXPANDED_BASKETS = 62


def order_activity(orders: DataFrame, business_date: date) -> DataFrame:
    """Return an 'Active' row for every order, plus an 'Inactive' row if it is over a year old."""
    is_old = col("order_date") < subtract_years(business_date, 1)
    statuses = when(is_old, lit(["Active", "Inactive"])).otherwise(lit(["Active"]))
    return orders.select(
        "order_id", "order_date", explode(statuses).alias("order_status")
    )


def count_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the number of lines in each order, or 0 if it has none."""
    counts = items.groupBy("order_id").agg(count("*").alias("item_count"))
    return (
        orders.select("order_id")
        .join(counts, "order_id", "left")
        .fillna(0, "item_count")
    )


def reconcile_order_totals(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compare each order's total with the sum of its lines and the sum of its payments."""
    line_totals = items.groupBy("order_id").agg(
        F.sum(line_amount()).alias("items_amount")
    )
    payment_totals = payments.groupBy("order_id").agg(
        F.sum("amount").alias("paid_amount")
    )
    due = col("total_amount")
    paid = col("paid_amount")
    payment_state = (
        when(due.isNull(), "no_total")
        .when(paid == due, "settled")
        .when(paid == 0, "unpaid")
        .when(paid < due, "underpaid")
        .otherwise("overpaid")
    )
    return (
        orders.select("order_id", "total_amount")
        .join(line_totals, "order_id", "left")
        .join(payment_totals, "order_id", "left")
        .withColumns(
            {name: coalesce_zero(name) for name in ("items_amount", "paid_amount")}
        )
        .withColumn("items_match", due.eqNullSafe(col("items_amount")))
        .withColumn("payment_state", payment_state)
    )


def products_bought_together(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return the product pairs that co-occur in at least ``min_orders`` orders, with their lift.

    All baskets are counted, but the largest are never expanded into pairs. A qualifying pair must
    appear in at least one basket outside the ``min_orders - 1`` largest, so it is generated there
    and the unexpanded baskets only add to its count. Infrequent products are pruned before
    pairing. The partition count scales with the number of lines and pairs to bound task size.
    """
    lines = items.select("order_id", "product_id").dropna()
    # Range partitioning colocates a typical basket while still splitting a very large one.
    lines = lines.repartitionByRange(
        get_task_count_for_rows(items.sparkSession, items.count()), *lines.columns
    )
    basket_items = materialize(lines.distinct())
    basket_sizes = materialize(basket_items.groupBy("order_id").count())
    baskets_by_size = basket_sizes.orderBy(desc("count"), "order_id")
    unexpanded_ids = [
        row.order_id
        for row in baskets_by_size.take(min(min_orders - 1, _MAX_UNEXPANDED_BASKETS))
    ]
    bit_position = array_position(
        lit(unexpanded_ids).cast("array<bigint>"), col("order_id")
    )
    basket_items = basket_items.withColumn("spared_place", bit_position.cast("int"))
    unexpanded_mask = expr(
        "bit_or(if(spared_place > 0, shiftleft(1L, spared_place), 0L))"
    )
    frequent_products = materialize(
        basket_items.groupBy("product_id")
        .agg(count("*").alias("orders"), unexpanded_mask.alias("in_spared"))
        .filter(col("orders") >= min_orders)
    )

    items_to_expand = basket_items.filter("spared_place = 0")
    candidate_items = salted_join(
        items_to_expand, frequent_products, "product_id", "inner", "order_id"
    )
    candidate_items = materialize(
        candidate_items.select("order_id", "product_id", "in_spared")
    )
    pairs = materialize(
        _count_pairs(candidate_items).filter(col("orders_together") >= min_orders)
    )
    for side, other_side in ("ab", "ba"):
        order_counts = frequent_products.selectExpr(
            f"product_id AS product_{side}", f"orders AS orders_{side}"
        )
        pairs = salted_join(
            pairs, order_counts, f"product_{side}", "inner", f"product_{other_side}"
        )
    lift = f"double(orders_together) * {basket_sizes.count()} / (double(orders_a) * orders_b)"
    return pairs.selectExpr(
        "product_a",
        "product_b",
        "orders_together",
        "orders_a",
        "orders_b",
        f"{lift} AS lift",
    )


def _count_pairs(basket_items: DataFrame) -> DataFrame:
    """Count each pair's co-occurrences in ``basket_items`` and in the unexpanded baskets."""
    basket_sizes = basket_items.groupBy("order_id").count()
    pair_count = basket_sizes.selectExpr(
        "coalesce(sum(count * (count - 1) div 2), 0)"
    ).first()[0]
    # Repartition first: most pairs occur once, so map-side aggregation would only buffer them all.
    return (
        unordered_pairs(basket_items, "order_id", "product_id")
        .selectExpr(
            "least(member.product_id, partner.product_id) AS product_a",
            "greatest(member.product_id, partner.product_id) AS product_b",
            "bit_count(member.in_spared & partner.in_spared) AS spared",
        )
        .repartition(
            get_task_count_for_rows(basket_items.sparkSession, pair_count),
            "product_a",
            "product_b",
        )
        .groupBy("product_a", "product_b")
        .agg(expr("count(*) + max(spared) AS orders_together"))
    )
