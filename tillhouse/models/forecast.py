"""Forecast monthly revenue per store for a given year."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, make_date, posexplode

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import coalesce_zero, total
from tillhouse.scratch import materialize

# Weight of each year relative to the next when computing a store's share of chain revenue.
YEARLY_DECAY = 0.6
# Fraction of last year's growth that is expected to repeat.
GROWTH_DAMPING = 0.5
# The further growth exceeds this, the more likely it was a one-off, such as the chain's launch.
TYPICAL_GROWTH = 0.3


def forecast_store_revenue(
    stores: DataFrame, orders: DataFrame, year: int
) -> DataFrame:
    """Return forecast and actual revenue per store and month of ``year``, fitted on prior years.

    A single store's monthly revenue is too noisy to estimate seasonality or trend. Both are fitted
    at chain level, and the forecast is allocated to stores by recency-weighted revenue share.
    """
    monthly_revenue = materialize(
        orders.filter(col("order_date") <= date(year, 12, 31))
        .groupBy("store_id", month_start("order_date"))
        .agg(total("total_amount").alias("revenue"))
        .join(stores.select("store_id"), "store_id")
    )
    history = monthly_revenue.select(
        "store_id",
        (year - 1 - F.year("month_start")).alias("years_back"),
        F.month("month_start").alias("month"),
        greatest(col("revenue").cast("double"), lit(0.0)).alias("revenue"),
    ).filter("years_back >= 0")

    chain_rows = (
        history.groupBy("years_back", "month").sum("revenue").collect()
    )  # One row per month.
    chain_revenue = np.zeros(
        (max([1, *(row.years_back for row in chain_rows)]) + 1, 12)
    )
    for years_back, month, revenue in chain_rows:
        chain_revenue[years_back, month - 1] = revenue
    chain_weight = chain_revenue.sum(axis=1) @ YEARLY_DECAY ** np.arange(
        len(chain_revenue)
    )
    forecast_per_weight = _forecast_chain_revenue(chain_revenue) / (chain_weight or 1)

    store_weight = F.sum(col("revenue") * F.pow(lit(YEARLY_DECAY), "years_back"))
    return (
        stores.select("store_id")
        .join(
            history.groupBy("store_id").agg(store_weight.alias("weight")),
            "store_id",
            "left",
        )
        .select(
            "*", posexplode(lit(forecast_per_weight.tolist())).alias("index", "rate")
        )
        .withColumn("month_start", make_date(lit(year), col("index") + 1, lit(1)))
        .join(monthly_revenue, ["store_id", "month_start"], "left")
        .select(
            "store_id",
            "month_start",
            coalesce_zero("revenue").alias("actual_revenue"),
            coalesce(col("weight") * col("rate"), lit(0.0)).alias("forecast_revenue"),
        )
    )


def _forecast_chain_revenue(chain_revenue: np.ndarray) -> np.ndarray:
    """Forecast the chain's next twelve months from its revenue by year (latest first) and month.

    Each month with revenue is modelled as a yearly level times a seasonal factor, and the two are
    fitted alternately. Calendar months with no observations get the median seasonal factor.
    """
    has_revenue = chain_revenue > 0
    if not has_revenue[0].any():
        return np.zeros(12)
    seasonality = np.ones(12)
    epsilon = np.finfo(float).tiny
    for _ in range(100):
        levels = chain_revenue.sum(axis=1) / (has_revenue @ seasonality + epsilon)
        seasonality = chain_revenue.sum(axis=0) / (levels @ has_revenue + epsilon)
    seasonality[seasonality == 0] = np.median(seasonality[seasonality > 0])
    log_growth = np.log(levels[0] / (levels[1] or levels[0]))
    # Scale by the fraction of months with revenue in both years: less overlap means less certainty.
    damping = (
        GROWTH_DAMPING
        * has_revenue[:2].all(axis=0).mean()
        / (1 + (log_growth / TYPICAL_GROWTH) ** 2)
    )
    return levels[0] * np.exp(damping * log_growth) * seasonality
