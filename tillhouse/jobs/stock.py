"""Stock reservation: accept an order line only if enough stock is available, then deduct it.

The jobs differ in their unit of atomicity: the whole batch, an order or a single line. A quantity
equal to the available stock is accepted. A line with no product, or whose product has null
(untracked) stock, is never short and reserves nothing. Invalid lines never reserve stock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    max_by,
    when,
)

from tillhouse.jobs.applied import mark_applied, filter_unapplied_requests
from tillhouse.jobs.partitions import merge_partitions
from tillhouse.operators.admission import find_rejected_tickets
from tillhouse.operators.balances import apply_movements
from tillhouse.operators.joins import add_match_flag, prefiltered_left_join, salted_join
from tillhouse.operators.lines import join_orders, join_products
from tillhouse.operators.ordering import with_running_total
from tillhouse.operators.rows import overwrite_column
from tillhouse.schema import MAX_STOCK, ORDER_ITEMS
from tillhouse.scratch import materialize
from tillhouse.sources.extracts import TableProvider
from tillhouse.sources.warehouse import Refused, Step


def get_tracked_stock(provider: TableProvider) -> DataFrame:
    """Return product_id and stock for products with tracked (non-null) stock."""
    return provider.read("products").select("product_id", "stock").dropna()


def decrement_stock(step: Step, reserved_df: DataFrame) -> None:
    """Reduce the products' stock by ``admitted`` (product_id, quantity)."""
    products_df = step.read("products")
    totals_df = reserved_df.groupBy("product_id").agg(F.sum("quantity").alias("taken"))
    remaining_stock = (col("stock") - coalesce("taken", lit(0))).cast("int")
    updated_df = products_df.join(totals_df, "product_id", "left").withColumn(
        "stock", remaining_stock
    )
    step.replace("products", updated_df.select(*products_df.columns))


def reserve_stock_batch(step: Step, lines: DataFrame) -> None:
    """Append ``lines`` atomically, rejecting the batch if any line is invalid or short of stock.

    The ``stock`` report has one row per product and shows the first line that exceeds its stock.
    """
    validated_df = materialize(
        _validate_order_lines(step, lines).select(
            "order_item_id", "product_id", "quantity", "valid"
        )
    )
    totals_df = materialize(
        validated_df.groupBy("product_id").agg(
            F.sum(when(col("valid"), col("quantity"))).alias("demand"),
            count_if(~col("valid")).alias("invalid_lines"),
        )
    )
    shortages_df = materialize(
        get_tracked_stock(step).join(totals_df, "product_id").filter("demand > stock")
    )
    is_accepted = (
        shortages_df.isEmpty() and totals_df.filter("invalid_lines > 0").isEmpty()
    )

    shortage_stock_df = shortages_df.select("product_id", "stock")
    shortage_lines_df = materialize(
        join_products(validated_df.filter("valid"), shortage_stock_df)
    )
    first_shortage_df = (
        with_running_total(
            shortage_lines_df, "product_id", "order_item_id", "quantity", "needed"
        )
        .filter("needed > stock")
        .groupBy("product_id")
        .agg(F.min("order_item_id").alias("first_short_item_id"))
    )
    closing_stock = col("stock") - col("demand") if is_accepted else col("stock")
    step.report(
        "stock",
        step.read("products")
        .join(totals_df, "product_id", "left")
        .fillna(0, ["demand", "invalid_lines"])
        .join(first_shortage_df, "product_id", "left")
        .select(
            "product_id",
            col("stock").alias("opening_stock"),
            "demand",
            "invalid_lines",
            "first_short_item_id",
            lit(is_accepted).alias("batch_accepted"),
            closing_stock.cast("int").alias("closing_stock"),
        ),
    )
    if not is_accepted:
        raise Refused("some lines are invalid or short of stock")
    step.append("order_items", lines)
    decrement_stock(step, totals_df.withColumnRenamed("demand", "quantity"))


def reserve_stock_per_order(step: Step, lines: DataFrame) -> None:
    """Reserve stock for stored orders by ascending order_id, taking all their ``lines`` or none.

    A rejected order reserves nothing, so its stock stays available to later orders. The ``orders``
    report gives each order's outcome ('invalid', 'short' or 'admitted') and units_reserved.
    Lines without a stored order are ignored.
    """
    demand_df = materialize(
        _validate_order_lines(step, lines)
        .filter("order_id IS NOT NULL AND NOT orphaned")
        .groupBy("order_id", "product_id")
        .agg(
            F.sum("quantity").alias("amount"),
            F.max("stock").alias("capacity"),
            bool_and("valid").alias("valid"),
        )
    )
    invalid_orders_df = materialize(
        demand_df.filter("NOT valid").select("order_id").distinct()
    )
    tracked_demand_df = demand_df.dropna(subset="capacity")
    valid_demand_df = salted_join(
        tracked_demand_df,
        invalid_orders_df,
        "order_id",
        "left_anti",
        spread_by="product_id",
    )
    short_orders_df = find_rejected_tickets(valid_demand_df, "order_id", "product_id")
    order_totals_df = demand_df.groupBy("order_id").agg(
        bool_and("valid").alias("valid"),
        F.sum(when(col("capacity").isNotNull(), col("amount"))).alias("units"),
    )
    orders_df = (
        step.read("store_orders")
        .select("order_id")
        .join(order_totals_df, "order_id", "left")
    )
    outcome = (
        when(~col("valid"), "invalid").when(col("short"), "short").otherwise("admitted")
    )
    units_reserved = expr("if(outcome = 'admitted', coalesce(units, 0), 0)")
    outcomes_df = step.record(
        "orders",
        add_match_flag(orders_df, short_orders_df, "order_id", "short")
        .withColumn("outcome", outcome)
        .select("order_id", "outcome", units_reserved.alias("units_reserved")),
    )
    admitted_df = outcomes_df.filter("outcome = 'admitted'")
    step.append("order_items", join_orders(lines, admitted_df, "left_semi"))
    reserved_df = salted_join(
        demand_df, admitted_df, "order_id", "left_semi", spread_by="product_id"
    )
    decrement_stock(step, reserved_df.withColumnRenamed("amount", "quantity"))


def reserve_stock_per_line(step: Step, lines: DataFrame) -> None:
    """Reserve stock for each line by ascending order_item_id, and append the admitted lines.

    A rejected line reserves nothing, so a later, smaller line can still succeed. The ``lines``
    report gives each line's outcome ('invalid', 'short' or 'admitted') and stock_after; the
    ``refused`` report holds the lines that weren't admitted.
    """
    validated_df = materialize(
        _validate_order_lines(step, lines).select(
            *ORDER_ITEMS.columns, "stock", "valid"
        )
    )
    needs_stock_check = col("valid") & col("stock").isNotNull()
    movements_df = validated_df.filter(needs_stock_check).selectExpr(
        *ORDER_ITEMS.columns, "-bigint(quantity) AS change", "stock AS opening"
    )
    checked_df = apply_movements(
        movements_df, "product_id", "order_item_id"
    ).selectExpr(
        *ORDER_ITEMS.columns,
        "if(applied, 'admitted', 'short') AS outcome",
        "int(balance) AS stock_after",
    )
    unchecked_df = validated_df.filter(~needs_stock_check).selectExpr(
        *ORDER_ITEMS.columns, "if(valid, 'admitted', 'invalid') AS outcome"
    )
    outcomes_df = step.record(
        "lines", checked_df.unionByName(unchecked_df, allowMissingColumns=True)
    )
    admitted_df = outcomes_df.filter("outcome = 'admitted'")
    step.report(
        "refused", outcomes_df.filter("outcome != 'admitted'").drop("stock_after")
    )
    step.append("order_items", admitted_df)
    decrement_stock(step, admitted_df)


def apply_stock_requests(step: Step, requests: DataFrame) -> None:
    """Apply sales and restocks to the products in request order. Reports ``decisions``.

    Requests already applied by a batch job or a stream are skipped.
    """
    unapplied_df = filter_unapplied_requests(step, requests)
    decisions_df = step.record(
        "decisions", resolve_stock_requests(step.read("products"), unapplied_df)
    )
    set_stock(step, get_closing_stock(decisions_df))
    mark_applied(step, decisions_df)


def set_stock(step: Step, stock_df: DataFrame) -> None:
    """Update stock for the products in ``stock_df``, rewriting only the affected partitions."""

    def overwrite_stock(products_df: DataFrame) -> DataFrame:
        return overwrite_column(products_df, stock_df, "product_id", "stock")

    merge_partitions(step, "products", "product_id", stock_df, overwrite_stock)


def resolve_stock_requests(
    stock_df: DataFrame, requests: DataFrame, ceiling: int = MAX_STOCK
) -> DataFrame:
    """Evaluate distinct 'order_line' and 'add_stock' requests against stock, in request_id order.

    Returns request_id, kind, product_id, the signed change, outcome and stock_after. A request is
    'invalid' if it has no quantity, has an unknown product or sells less than one unit; 'refused'
    if it would take the stock below zero or above ``ceiling``; and 'applied' otherwise.
    """
    is_valid = expr(
        "quantity IS NOT NULL AND (kind != 'order_line' OR quantity >= 1)"
        " AND (product_id IS NULL OR found)"
    )
    stock_delta = expr("if(kind = 'order_line', -bigint(quantity), quantity)")
    request_columns = ["request_id", "kind", "product_id"]
    stock_df = stock_df.select("product_id", "stock")
    validated_df = materialize(
        prefiltered_left_join(
            requests, stock_df, "product_id", "found", spread_by="request_id"
        ).select(
            *request_columns,
            stock_delta.alias("change"),
            col("stock").alias("opening"),
            is_valid.alias("valid"),
        )
    )
    needs_stock_check = col("valid") & col("opening").isNotNull()
    checked_df = apply_movements(
        validated_df.filter(needs_stock_check), "product_id", "request_id", ceiling
    ).selectExpr(
        *request_columns,
        "change",
        "if(applied, 'applied', 'refused') AS outcome",
        "balance AS stock_after",
    )
    unchecked_df = validated_df.filter(~needs_stock_check).selectExpr(
        *request_columns, "change", "if(valid, 'applied', 'invalid') AS outcome"
    )
    return checked_df.unionByName(unchecked_df, allowMissingColumns=True)


def get_closing_stock(decisions_df: DataFrame) -> DataFrame:
    """Return product_id and the latest stock for each tracked product in ``decisions_df``."""
    latest_stock = max_by("stock_after", "request_id").alias("stock")
    return (
        decisions_df.dropna(subset="stock_after")
        .groupBy("product_id")
        .agg(latest_stock)
    )


def _validate_order_lines(provider: TableProvider, lines: DataFrame) -> DataFrame:
    """Add the product's ``stock`` and the ``valid`` and ``orphaned`` flags to each line.

    Nearly every line references an existing order. Finding the few missing orders from the ids
    alone avoids shuffling the lines by order_id.
    """
    order_ids_df = lines.select("order_id").dropna().distinct()
    missing_orders_df = materialize(
        order_ids_df.join(provider.read("store_orders"), "order_id", "anti")
    )
    flagged_df = join_orders(
        lines, missing_orders_df.withColumn("orphaned", lit(True)), "left"
    )
    products_df = provider.read("products").selectExpr(
        "product_id", "stock", "true AS product_found"
    )
    is_valid = expr(
        "(quantity >= 1 AND coalesce(price >= 0, true) AND NOT orphaned"
        " AND (product_id IS NULL OR product_found)) IS TRUE"
    )
    joined_df = join_products(
        flagged_df.fillna(False, "orphaned"), products_df, "left", sampled=lines
    )
    return joined_df.withColumn("valid", is_valid)
