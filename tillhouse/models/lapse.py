"""Predict each customer's lapse risk: the probability of no orders in the coming year.

Each customer orders at a constant individual rate until they churn permanently at a random time.
Rates are gamma-distributed, and all customers share one daily churn rate (a Pareto/NBD model;
Schmittlein et al., 1987). The three parameters are fitted to every customer's full history. No
holdout year is needed for labels, so the model can be trained on a history of any length.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import date
from itertools import pairwise
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    datediff,
    floor,
    least,
    lit,
    log2,
    mean,
    try_divide,
    when,
)

from tillhouse.scratch import materialize

# Prior for the shape and time scale of the order rates, and for the daily churn rate. It carries
# about as much weight in the fit as one customer.
PRIOR = np.array([1.0, 180.0, 0.001])

# Fractions of an inactive period used to integrate numerically over possible churn times.
_INTEGRATION_GRID = [(step / 8) ** 2 for step in range(9)]
_HISTORY_COLUMNS = ("repeats", "days_since_order", "days_known")
# Histories within about 20% of each other on all three features are binned and fitted by their mean.
_CELLS_PER_DOUBLING = 4


def predict_customer_lapse(
    customers: DataFrame, orders: DataFrame, cutoff: date
) -> DataFrame:
    """Score each customer who ordered before ``cutoff`` with the ``risk`` of no orders for a year.

    ``lapsed`` is the observed outcome, for evaluating the scores.
    """
    histories = materialize(_build_customer_histories(customers, orders, cutoff))
    shape, scale, churn_rate = _fit_parameters(histories).tolist()
    repeats, recency, tenure = map(col, _HISTORY_COLUMNS)
    posterior_params = shape + repeats, scale + tenure - recency
    p_active, p_churned = _no_order_probabilities(
        *posterior_params, churn_rate, recency
    )
    p_lapse_if_active = sum(
        _no_order_probabilities(shape + repeats, scale + tenure, churn_rate, 365)
    )
    risk = least(
        try_divide(p_churned + p_active * p_lapse_if_active, p_churned + p_active),
        lit(1.0),
    ).alias("risk")
    return histories.select("customer_id", "days_since_order", "lapsed", risk)


def _no_order_probabilities(
    shape: Any, scale: Any, churn_rate: float, days: Any
) -> tuple[Any, Any]:
    """Return P(no order, active) and P(no order, churned) over ``days``, for columns or arrays."""

    def p_survival(fraction: float) -> Any:
        return math.e ** (-churn_rate * fraction * days)

    def p_no_order(fraction: float) -> Any:
        return (scale / (scale + fraction * days)) ** shape

    p_churned = sum(
        (p_survival(a) - p_survival(b)) * p_no_order((a + b) / 2)
        for a, b in pairwise(_INTEGRATION_GRID)
    )
    return p_survival(1) * p_no_order(1), p_churned


def _build_customer_histories(
    customers: DataFrame, orders: DataFrame, cutoff: date
) -> DataFrame:
    """Return each customer's features as of ``cutoff`` and the next year's ``lapsed`` label."""
    as_of_date = lit(cutoff)
    order_ages = orders.select(
        "customer_id", datediff(as_of_date, "order_date").alias("age")
    )
    past_order_age = when(col("age") > 0, col("age"))
    in_next_year = col("age").between(
        1 - datediff(add_months(as_of_date, 12), as_of_date), 0
    )
    return (
        order_ages.groupBy("customer_id")
        .agg(
            F.min(past_order_age).alias("days_since_order"),
            F.max(past_order_age).alias("days_known"),
            (F.count(past_order_age) - 1).alias("repeats"),
            (~bool_or(in_next_year)).alias("lapsed"),
        )
        .filter("repeats >= 0")
        .join(customers.select("customer_id"), "customer_id")
    )


def _fit_parameters(histories: DataFrame) -> np.ndarray:
    bin_keys = (
        floor(log2(col(name) + 1) * _CELLS_PER_DOUBLING) for name in _HISTORY_COLUMNS
    )
    bins = histories.groupBy(*bin_keys).agg(F.count("*"), *map(mean, _HISTORY_COLUMNS))
    bin_stats = np.array(sorted(bins.collect()), float).reshape(
        -1, 7
    )  # One row per bin.
    customer_counts, repeats, recency, tenure = bin_stats[:, 3:].T
    unique_repeats, inverse_index = np.unique(repeats, return_inverse=True)

    def log_posterior(log_ratios: np.ndarray) -> float:
        shape, scale, churn_rate = PRIOR * np.exp(log_ratios)
        active_days = tenure - recency
        log_rising_factorial = np.array(
            [
                math.lgamma(shape + count) - math.lgamma(shape)
                for count in unique_repeats
            ]
        )
        log_p_orders = (
            log_rising_factorial[inverse_index]
            + shape * np.log(scale)
            - (shape + repeats) * np.log(scale + active_days)
        )
        log_p_no_order = np.log(
            sum(
                _no_order_probabilities(
                    shape + repeats, scale + active_days, churn_rate, recency
                ),
                1e-300,
            )
        )
        return (
            customer_counts * (log_p_orders - churn_rate * active_days + log_p_no_order)
        ).sum() - log_ratios @ log_ratios / 2

    return PRIOR * np.exp(_maximise(log_posterior, np.zeros(len(PRIOR))))


def _maximise(
    objective: Callable[[np.ndarray], float], point: np.ndarray
) -> np.ndarray:
    """Maximise ``objective`` by Newton's method with finite differences and backtracking."""
    deltas = 1e-3 * np.eye(len(point))

    def gradient(x: np.ndarray) -> np.ndarray:
        return (
            np.array([objective(x + delta) - objective(x - delta) for delta in deltas])
            / 2e-3
        )

    for _ in range(100):
        eigenvalues, eigenvectors = np.linalg.eigh(
            [(gradient(point + d) - gradient(point - d)) / 2e-3 for d in deltas]
        )
        step = eigenvectors @ (
            gradient(point) @ eigenvectors / np.maximum(np.abs(eigenvalues), 1)
        )
        step /= max(np.abs(step).max(), 1)
        while not objective(point + step) > objective(point) + 1e-6:
            step /= 2
            if np.abs(step).max() < 1e-6:
                return point
        point = point + step
    return point
