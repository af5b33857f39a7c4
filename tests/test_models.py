"""Test the models against simple baselines on a holdout year and check the sketches' error bounds."""

import re
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.support.tables import (
    TODAY,
    assert_same_rows,
    create_df,
    collect_rows,
    run_duckdb_query,
)
from tillhouse.models import forecast, lapse, recommendations, segments
from tillhouse.operators.heavy_hitters import find_heavy_hitters
from tillhouse.queries import customers as customer_queries
from tillhouse.queries import sales as sales_queries
from tillhouse.reports.estimates import approx_active_customers
from tillhouse.sources.extracts import read_extracts

CUTOFF = date(2025, 1, 1)
PURCHASES_SQL = """
    SELECT DISTINCT customer_id, product_id
    FROM order_items JOIN products USING (product_id)
    JOIN store_orders USING (order_id) JOIN customers USING (customer_id)
"""


@pytest.fixture(scope="module")
def history_dir(data_root):
    return str(data_root / "sf0.01")


def compute_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    rank_sum = pd.Series(scores).rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def test_lapse_model_beats_recency_baseline_and_is_calibrated(spark, history_dir):
    scored_df = customer_queries.predict_customer_lapse(spark, history_dir).cache()
    _, expected_rows = run_duckdb_query(
        history_dir,
        """SELECT customer_id,
            DATE '2025-01-01' - max(order_date) FILTER (year(order_date) < 2025) AS days,
            count(*) FILTER (year(order_date) = 2025) = 0
        FROM store_orders JOIN customers USING (customer_id) GROUP BY 1 HAVING days IS NOT NULL""",
    )
    assert_same_rows(scored_df.drop("risk"), expected_rows)
    scored_pdf = scored_df.toPandas()
    assert scored_pdf.risk.between(0, 1).all()
    recency_auc = compute_auc(scored_pdf.days_since_order, scored_pdf.lapsed)
    assert compute_auc(scored_pdf.risk, scored_pdf.lapsed) > recency_auc
    assert ((scored_pdf.risk - scored_pdf.lapsed) ** 2).mean() < scored_pdf.lapsed.var(
        ddof=0
    )


@pytest.mark.parametrize("first_day", ["2023-12-01", "2024-01-01", "2024-03-01"])
def test_lapse_model_trains_on_short_history(spark, data_root, first_day):
    customers, orders = read_extracts(
        spark, data_root / "sf0.1", "customers", "store_orders"
    )
    recent_orders = orders.where(f"order_date >= '{first_day}'")
    scored_pdf = lapse.predict_customer_lapse(
        customers, recent_orders, CUTOFF
    ).toPandas()
    recency_auc = compute_auc(scored_pdf.days_since_order, scored_pdf.lapsed)
    assert compute_auc(scored_pdf.risk, scored_pdf.lapsed) > recency_auc - 0.01
    assert ((scored_pdf.risk - scored_pdf.lapsed) ** 2).mean() < scored_pdf.lapsed.var(
        ddof=0
    )


def test_forecast_learns_seasonality_from_partial_year(spark, data_root):
    stores, orders = read_extracts(spark, data_root / "sf0.1", "stores", "store_orders")
    recent_orders = orders.where("order_date >= '2024-02-01'")
    forecast_pdf = forecast.forecast_store_revenue(
        stores, recent_orders, 2025
    ).toPandas()
    yearly_revenue = (
        recent_orders.where("year(order_date) = 2024")
        .groupBy("store_id")
        .sum("total_amount")
    )
    baseline = (
        forecast_pdf.store_id.map(dict(collect_rows(yearly_revenue)))
        .astype(float)
        .fillna(0)
        / 12
    )
    actual = forecast_pdf.actual_revenue.astype(float)
    assert (forecast_pdf.forecast_revenue - actual).abs().sum() < 0.97 * (
        baseline - actual
    ).abs().sum()


def test_forecast_uses_full_order_history(spark):
    stores = create_df(spark, "stores", [(1,)])

    def forecast_december(years):
        months = [date(year, month, 1) for year in years for month in range(1, 13)]
        rows = [
            (0, 1, 1, day, 100 + 200 * (day.month == 12 and day.year < 2016))
            for day in months
        ]
        forecast_df = forecast.forecast_store_revenue(
            stores, create_df(spark, "store_orders", rows), 2025
        )
        return forecast_df.orderBy("month_start").tail(1)[0].forecast_revenue

    assert (
        forecast_december(range(2020, 2025)) == pytest.approx(100)
        and forecast_december(range(2010, 2025)) > 150
    )


def test_forecast_beats_prior_year_monthly_average(spark, history_dir):
    forecast_pdf = sales_queries.forecast_store_revenue(spark, history_dir).toPandas()
    _, store_revenue = run_duckdb_query(
        history_dir,
        """SELECT store_id, coalesce(sum(total_amount) FILTER (year(order_date) = 2024), 0) / 12,
            coalesce(sum(total_amount) FILTER (year(order_date) = 2025), 0)
        FROM stores LEFT JOIN store_orders USING (store_id) GROUP BY 1""",
    )
    assert len(forecast_pdf) == 12 * len(store_revenue)
    assert dict(forecast_pdf.groupby("store_id").actual_revenue.sum()) == {
        s: a for s, _, a in store_revenue
    }
    assert (forecast_pdf.forecast_revenue >= 0).all()
    actual = forecast_pdf.actual_revenue.astype(float)
    baseline = forecast_pdf.store_id.map(
        {store: monthly_avg for store, monthly_avg, _ in store_revenue}
    )
    assert (forecast_pdf.forecast_revenue - actual).abs().sum() < (
        baseline - actual
    ).abs().sum()


def test_segments_have_lower_inertia_than_spending_quintiles(spark, history_dir):
    segments_pdf = customer_queries.segment_customers(spark, history_dir).toPandas()
    segments_pdf = segments_pdf.sort_values(["total_spending", "customer_id"])
    features = np.log1p(
        segments_pdf[list(segments.RFM_COLUMNS)].astype(float).clip(lower=0).to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def squared_distances(labels):
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    indices = np.arange(len(segments_pdf))
    clusters = segments_pdf.segment.to_numpy()
    quintiles = indices * 5 // len(segments_pdf)
    assert set(clusters) == set(range(5))
    assert (squared_distances(clusters).argmin(axis=1) == clusters).mean() >= 0.97
    assert (
        squared_distances(clusters)[indices, clusters].sum()
        < squared_distances(quintiles)[indices, quintiles].sum()
    )


def test_recommendations_beat_popularity_baseline(spark, history_dir):
    recs = collect_rows(customer_queries.recommend_products(spark, history_dir))
    _, train_pairs = run_duckdb_query(
        history_dir, f"{PURCHASES_SQL} WHERE year(order_date) < 2025"
    )
    holdout_pairs = set(
        run_duckdb_query(history_dir, f"{PURCHASES_SQL} WHERE year(order_date) = 2025")[
            1
        ]
    )
    products_by_customer = defaultdict(set)
    for customer, product in train_pairs:
        products_by_customer[customer].add(product)
    assert sorted(rec[:2] for rec in recs) == [
        (c, r) for c in sorted(products_by_customer) for r in range(1, 11)
    ]
    recommended_pairs = {(customer, product) for customer, _, product in recs}
    assert len(recommended_pairs) == len(recs) and recommended_pairs.isdisjoint(
        train_pairs
    )

    buyer_counts = Counter(product for _, product in train_pairs)
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_pairs = {
        (customer, product)
        for customer, purchased in products_by_customer.items()
        for product in [
            p for p in popular_products[: len(purchased) + 10] if p not in purchased
        ][:10]
    }
    assert len(recommended_pairs & holdout_pairs) > 1.2 * len(
        baseline_pairs & holdout_pairs
    )


def test_recommendations_fall_back_to_unsold_products_until_exhausted(spark):
    customers = create_df(spark, "customers", [(1,), (2,), (3,)])
    products = create_df(spark, "products", [(key, "p", "Toys") for key in range(14)])
    orders = create_df(
        spark, "store_orders", [(key, key, 1, date(2024, 5, 5)) for key in (1, 2)]
    )
    items = create_df(
        spark, "order_items", [(key, 1, key) for key in range(11)] + [(99, 2, 0)]
    )
    recs = collect_rows(
        recommendations.recommend_products(customers, orders, items, products, CUTOFF)
    )
    assert {product for customer, _, product in recs if customer == 1} == {11, 12, 13}
    assert {product for customer, _, product in recs if customer == 2} == set(
        range(1, 11)
    )


def test_high_volume_customer_gets_recommendations_from_preferred_category(spark):
    customers = create_df(spark, "customers", [(key,) for key in range(6)])
    product_rows = [(key, "p", "Toys" if key < 60 else "Food") for key in range(400)]
    orders = create_df(
        spark, "store_orders", [(key, key, 1, date(2024, 5, 5)) for key in range(6)]
    )
    purchases = [range(45), range(60), *[range(60, 400)] * 2]
    item_rows = [
        (0, customer, product)
        for customer, purchased in enumerate(purchases)
        for product in purchased
    ]
    tables = create_df(spark, "order_items", item_rows), create_df(
        spark, "products", product_rows
    )
    recs = collect_rows(
        recommendations.recommend_products(customers, orders, *tables, CUTOFF)
    )
    assert (
        sum(45 <= product < 60 for customer, _, product in recs if customer == 0) == 10
    )


def test_recommendations_avoid_product_id_shuffle_and_are_independent_of_task_count(
    spark, capsys, monkeypatch
):
    customers = create_df(spark, "customers", [(key,) for key in range(30)])
    products = create_df(
        spark, "products", [(key, "p", f"c{key % 3}") for key in range(90)]
    )
    orders = create_df(
        spark, "store_orders", [(key, key, 1, date(2024, 5, 5)) for key in range(30)]
    )
    item_rows = [
        (0, customer, (customer + i**2) % 90)
        for customer in range(30)
        for i in range(customer + 1)
    ]
    tables = customers, orders, create_df(spark, "order_items", item_rows), products
    recs_df = recommendations.recommend_products(*tables, CUTOFF)
    recs_df.explain()
    assert not re.search(
        r"Exchange hashpartitioning\([^)]*product_id", capsys.readouterr().out
    )
    monkeypatch.setattr("tillhouse.session.ROWS_PER_TASK", 200)
    assert_same_rows(
        recommendations.recommend_products(*tables, CUTOFF), collect_rows(recs_df)
    )


def test_models_do_not_leak_data_after_cutoff(spark, data_root):
    table_names = ("customers", "stores", "store_orders", "order_items", "products")
    customers, stores, orders, items, products = read_extracts(
        spark, data_root / "sf0.001", *table_names
    )
    models = [
        lambda orders_df: lapse.predict_customer_lapse(
            customers, orders_df, CUTOFF
        ).drop("lapsed"),
        lambda orders_df: forecast.forecast_store_revenue(stores, orders_df, 2025).drop(
            "actual_revenue"
        ),
        lambda orders_df: recommendations.recommend_products(
            customers, orders_df, items, products, CUTOFF
        ),
    ]
    for model in models:
        assert_same_rows(
            model(orders), collect_rows(model(orders.where("year(order_date) < 2025")))
        )


def test_models_handle_single_order(spark):
    customers = create_df(spark, "customers", [(1,)])
    stores = create_df(spark, "stores", [(1,)])
    orders = create_df(spark, "store_orders", [(1, 1, 1, date(2024, 12, 31), None)])
    scored_df = lapse.predict_customer_lapse(customers, orders, CUTOFF)
    [(*observed_values, risk)] = collect_rows(scored_df)
    assert observed_values == [1, 1, True] and 0 < risk < 1
    assert collect_rows(segments.segment_customers(customers, orders, TODAY)) == [
        (1, 366, 1, 0, 0)
    ]
    forecast_df = forecast.forecast_store_revenue(stores, orders, 2025)
    assert collect_rows(forecast_df, "forecast_revenue") == [(0.0,)] * 12


def test_approx_active_customers_is_within_error_bound(spark, history_dir):
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(
            sales_queries.approx_active_customers(spark, history_dir)
        )
    }
    _, exact_counts = run_duckdb_query(
        history_dir,
        """SELECT store_id, year(order_date) AS y, count(DISTINCT customer_id) FROM store_orders
        WHERE customer_id IS NOT NULL AND store_id IS NOT NULL GROUP BY CUBE (store_id, y)""",
    )
    assert len(estimates) == len(exact_counts)
    assert all(
        abs(estimates[store, year] - n) <= max(1, 0.03 * n)
        for store, year, n in exact_counts
    )


def test_approx_active_customers_returns_zero_grand_total_without_customers(spark):
    anonymous_orders = create_df(spark, "store_orders", [(1, None, 1, TODAY)])
    assert collect_rows(approx_active_customers(anonymous_orders)) == [(None, None, 0)]


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    _, sorted_totals = run_duckdb_query(
        data_dir,
        """SELECT store_id, list(total_amount ORDER BY total_amount)
        FROM store_orders JOIN stores USING (store_id) WHERE total_amount IS NOT NULL GROUP BY 1""",
    )
    estimates = {
        row[0]: row
        for row in collect_rows(
            sales_queries.approx_order_value_quantiles(spark, data_dir)
        )
    }
    assert len(estimates) == len(sorted_totals)
    for store, totals in sorted_totals:
        _, count, *quantiles = estimates[store]
        assert count == len(totals)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [rank for rank, total in enumerate(totals, 1) if total == value]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.01 * count + 1
            )


def test_approx_best_sellers_finds_products_above_share_threshold(spark, data_dir):
    _, units_sold = run_duckdb_query(
        data_dir,
        """SELECT product_id, sum(quantity) FROM order_items
        WHERE product_id IS NOT NULL AND quantity > 0 GROUP BY 1""",
    )
    assert_heavy_hitters(
        sales_queries.approx_best_sellers(spark, data_dir),
        dict(units_sold),
        0.005,
        0.0005,
    )


def test_heavy_hitters_error_bounds_hold_when_sketch_exceeds_capacity(spark):
    rng = np.random.default_rng(3)
    rows = list(zip(rng.zipf(1.3, 5000).tolist(), rng.integers(1, 9, 5000).tolist()))
    weights = Counter()
    for key, weight in rows:
        weights[key] += weight
    result_df = find_heavy_hitters(
        spark.createDataFrame(rows, "k bigint, w int"), "k", "w", 0.05, 0.02
    )
    assert_heavy_hitters(result_df, weights, 0.05, 0.02)


def assert_heavy_hitters(result_df, weights, min_share, max_error):
    total = sum(weights.values())
    result_rows = collect_rows(result_df)
    expected_keys = {
        key for key, weight in weights.items() if weight >= min_share * total
    }
    assert expected_keys <= {key for key, *_ in result_rows}
    for key, estimate, reported_total in result_rows:
        assert reported_total == total
        assert (
            (min_share - max_error) * total
            <= estimate
            <= weights[key]
            <= estimate + max_error * total
        )
