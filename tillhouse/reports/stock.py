"""Stock ledger and reconciliation reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tillhouse.operators.lines import join_orders


def daily_stock_ledger(
    products_df: DataFrame,
    shipments_df: DataFrame,
    items_df: DataFrame,
    orders_df: DataFrame,
) -> DataFrame:
    """Return units received and sold per product and day, with the end-of-day balance.

    Sales are never rejected here, so a negative balance means the product was oversold. Movements
    are aggregated by day first, so even the busiest product has at most one row per calendar day.
    """
    items_with_quantity_df = items_df.filter("quantity IS NOT NULL")
    sales_df = join_orders(
        items_with_quantity_df, orders_df.select("order_id", "order_date")
    ).selectExpr(
        "product_id", "order_date AS ledger_date", "0 AS received", "quantity AS sold"
    )
    receipts_df = shipments_df.filter("shipment_date IS NOT NULL").selectExpr(
        "product_id",
        "shipment_date AS ledger_date",
        "quantity AS received",
        "0 AS sold",
    )
    cumulative_window = (
        Window.partitionBy("product_id")
        .orderBy("ledger_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    balance = col("stock") + F.sum(col("received") - col("sold")).over(
        cumulative_window
    )
    return (
        sales_df.unionByName(receipts_df)
        .groupBy("product_id", "ledger_date")
        .agg(F.sum("received").alias("received"), F.sum("sold").alias("sold"))
        .join(products_df.select("product_id", "stock"), "product_id")
        .select(
            "product_id", "ledger_date", "received", "sold", balance.alias("balance")
        )
    )


def reconcile_stock(
    before_df: DataFrame,
    after_df: DataFrame,
    decisions_df: DataFrame,
    restocks_df: DataFrame,
) -> DataFrame:
    """Reconcile stock movements between two snapshots of the products table.

    ``decisions_df`` is the stock stream's output, and ``restocks_df`` is a batch restock report.
    Closing stock is read from ``after_df`` rather than computed, so it shows whether the stream
    and the batch job updated the same balance.
    """
    changes_df = decisions_df.select("product_id", "kind", "change", "outcome").union(
        restocks_df.select("product_id", lit("shipment"), "net_quantity", "outcome")
    )

    def sum_accepted_units(kind: str) -> Column:
        is_accepted = (col("kind") == kind) & col("outcome").isin(
            "applied", "untracked"
        )
        return F.sum(when(is_accepted, col("change")))

    measures = {
        "units_sold": -sum_accepted_units("order_line"),
        "units_added": sum_accepted_units("add_stock"),
        "units_shipped": sum_accepted_units("shipment"),
        "refused_changes": count_if(col("outcome") == "refused"),
    }
    totals_df = changes_df.groupBy("product_id").agg(
        *(measures[name].alias(name) for name in measures)
    )
    return (
        before_df.selectExpr("product_id", "stock AS opening_stock")
        .join(totals_df, "product_id", "left")
        .fillna(0, list(measures))
        .join(after_df.selectExpr("product_id", "stock AS closing_stock"), "product_id")
    )
