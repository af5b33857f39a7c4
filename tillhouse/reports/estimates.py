"""Approximate aggregates from fixed-size, mergeable sketches, avoiding a full shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    year,
)

from tillhouse.operators.heavy_hitters import find_heavy_hitters
from tillhouse.schema import MONEY

# 2**15 buckets give a standard error of about 0.6%.
DISTINCT_SKETCH_BITS = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_active_customers(orders: DataFrame) -> DataFrame:
    """Estimate distinct customers per store and year. A null store or year marks a total.

    HyperLogLog sketches are built once and merged for the totals, so a customer who shops in
    several stores or years is counted once. The grand total is returned even for empty input.
    """
    sketches = (
        orders.filter("customer_id IS NOT NULL AND store_id IS NOT NULL")
        .groupBy("store_id", year("order_date").alias("order_year"))
        .agg(hll_sketch_agg("customer_id", DISTINCT_SKETCH_BITS).alias("buyers"))
    )
    null_row = orders.sparkSession.range(1).select(*[lit(None)] * len(sketches.columns))
    approx_customers = hll_sketch_estimate(hll_union_agg("buyers")).alias(
        "approx_customers"
    )
    include_row = expr("count(buyers) > 0 OR grouping_id() = 3 AS listed")
    totals = (
        sketches.union(null_row)
        .cube("store_id", "order_year")
        .agg(approx_customers, include_row)
    )
    return totals.filter("listed").drop("listed")


def approx_order_value_quantiles(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 order total per store, without interpolating values."""
    cents = (col("total_amount") * 100).cast("bigint")
    quantiles = percentile_approx(cents, list(QUANTILES.values()), QUANTILE_ACCURACY)
    quantile_columns = [
        (col("cents")[index].cast("decimal(12,0)") / 100).cast(MONEY).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return (
        orders.filter("total_amount IS NOT NULL")
        .groupBy("store_id")
        .agg(count("*").alias("order_count"), quantiles.alias("cents"))
        .join(stores.select("store_id"), "store_id")
        .select("store_id", "order_count", *quantile_columns)
    )


def approx_best_sellers(
    items: DataFrame, share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Return products with at least ``share`` of total units sold, within ``error`` of that total."""
    sold_items = items.filter("product_id IS NOT NULL AND quantity > 0")
    return find_heavy_hitters(sold_items, "product_id", "quantity", share, error).toDF(
        "product_id", "approx_units", "total_units"
    )
