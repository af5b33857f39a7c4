"""Test report options that the predefined queries don't use."""

from collections import Counter
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support.tables import TODAY, assert_same_rows, create_df, collect_rows
from tillhouse.functions.dates import parse_month
from tillhouse.queries import sales as sales_queries
from tillhouse.reports import customers, lookups, orders, sales, staff, views
from tillhouse.sources.extracts import ExtractReader


def test_parse_month_accepts_numbers_and_case_insensitive_abbreviations():
    assert [parse_month(month) for month in (1, "02", "MAR", " dec ")] == [1, 2, 3, 12]
    for month in (0, 13, "March", ""):
        with pytest.raises(ValueError):
            parse_month(month)


def test_december_filter_ends_at_year_boundary(spark):
    order_dates = [
        date(2024, 11, 30),
        date(2024, 12, 1),
        date(2024, 12, 31),
        date(2025, 1, 1),
    ]
    orders_df = create_df(
        spark, "store_orders", [(key, 1, 1, day) for key, day in enumerate(order_dates)]
    )
    assert_same_rows(
        sales.orders_in_month(orders_df, 2024, "Dec").select("order_id"), [(1,), (2,)]
    )


def test_tenure_cutoff_on_leap_day_is_february_28(spark):
    employees = [
        (day, "n", "r", None, None, None, date(2019, 2, day)) for day in (27, 28)
    ]
    tenured_df = staff.tenured_employees(
        create_df(spark, "employees", employees), date(2024, 2, 29)
    )
    assert collect_rows(tenured_df, "employee_id") == [(27,)]


def test_lookups_accept_scalar_list_or_dataframe(spark):
    products_df = create_df(
        spark, "products", [(key, "Kite", "Toys", None, 10 * key) for key in range(4)]
    )
    ids_df = spark.createDataFrame([(1,), (1,), (None,), (9,)], "product_id bigint")
    for requested_ids, expected_ids in [
        (0, [0]),
        ([2, 3, 9], [2, 3]),
        ([], []),
        (ids_df, [1]),
    ]:
        assert_same_rows(
            lookups.product_stock(products_df, requested_ids),
            [(k, "Kite", 10 * k) for k in expected_ids],
        )


def test_open_order_predicate_is_configurable(spark):
    customers_df = create_df(spark, "customers", [(1,), (2,)])
    orders_df = create_df(
        spark,
        "store_orders",
        [(1, 1, 1, TODAY, None, "cancelled"), (2, 2, 1, TODAY, None, "placed")],
    )
    result_df = customers.customers_without_open_orders(
        customers_df, orders_df, col("order_status") == "placed"
    )
    assert collect_rows(result_df, "customer_id") == [(1,)]


def test_large_basket_is_counted_without_exploding_into_pairs(spark):
    large_basket_df = spark.range(200_000).selectExpr(
        "0L AS order_id", "id AS product_id"
    )
    small_baskets_df = spark.createDataFrame(
        [(o, p) for o in (1, 2) for p in (5, 6)], large_basket_df.schema
    )
    assert collect_rows(
        orders.products_bought_together(large_basket_df.union(small_baskets_df))
    ) == [(5, 6, 3, 3, 3, 1.0)]


def test_pair_counting_scales_partition_count_not_partition_size(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.session.ROWS_PER_TASK", 500, raising=False)
    items_df = spark.range(120).selectExpr(
        "0L AS order_id", "id AS product_id", "0L AS in_spared"
    )
    items_df = items_df.withColumn("orders", lit(1))
    pair_counts = collect_rows(
        orders._count_pairs(items_df).withColumn("task", spark_partition_id())
    )
    assert sorted(row[:2] for row in pair_counts) == list(combinations(range(120), 2))
    assert max(Counter(row[-1] for row in pair_counts).values()) < 600


def test_sql_views_and_functions_match_dataframe_reports(spark, awkward_dir):
    reader = ExtractReader(spark, awkward_dir)
    for _ in range(2):
        views.register_all(spark, reader)
    expected_by_source = {
        "store_revenue": sales.store_revenue(
            reader.read("stores"), reader.read("store_orders")
        ),
        "order_history(1)": lookups.order_history(reader.read("store_orders"), 1),
        "monthly_sales_report(2024, 2)": sales_queries.monthly_sales_report(
            spark, awkward_dir, 2024, 2
        ),
    }
    for source, expected_df in expected_by_source.items():
        assert_same_rows(
            spark.sql(f"SELECT * FROM {source}"), collect_rows(expected_df)
        )
