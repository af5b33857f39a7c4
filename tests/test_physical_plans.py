"""Test the physical plan properties that let jobs scale to large, skewed tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from tests.support.tables import TODAY
from tillhouse.operators.cascade import apply_delete_impact, compute_delete_impact
from tillhouse.operators.joins import matching, salted_join, without
from tillhouse.operators.mentions import VALUE_COLUMNS, with_stored_count
from tillhouse.operators.sheets import parse_sheet_rows
from tillhouse.queries.catalogue import discover_queries
from tillhouse.queries.trial import read_uploaded_sheets
from tillhouse.reports.customers import customer_orders
from tillhouse.schema import CUSTOMERS, KEYED_TABLES
from tillhouse.sources.extracts import ExtractReader

# The JVM does not JIT-compile methods whose bytecode exceeds this size; it interprets them.
MAX_COMPILED_METHOD_BYTES = 8000

PLAIN_REPORTS = """
    store_revenue top_selling_products monthly_sales_report monthly_sales_at_list_price
    monthly_revenue_measures top_products_per_store category_supplier_revenue order_activity
    reconcile_order_totals customer_orders_full count_inactive_customers daily_stock_ledger
    find_customers_by_name check_foreign_keys conform_cell_types upload_quality_report
    employee_peers products_bought_together approx_active_customers
""".split()


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def query_plan(spark, awkward_dir, plan_of, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 999,
        }
    )
    return lambda name: plan_of(discover_queries()[name](spark, awkward_dir))


@pytest.fixture
def hot_orders(spark, configure):
    """Return skewed orders (one customer has a third) and configure Spark to treat them as large."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB",
        }
    )
    return spark.range(0, 90_000, 1, 8).selectExpr(
        "xxhash64(id) AS order_id",
        "if(id % 3 = 0, 7, id) AS customer_id",
        "current_date() AS order_date",
        "1.00 AS total_amount",
    )


@pytest.mark.parametrize("name", PLAIN_REPORTS)
def test_reports_avoid_forced_broadcasts_nested_loops_and_python_udfs(query_plan, name):
    assert not re.search("Broadcast|Cartesian|Python|Arrow|Pandas", query_plan(name))


def test_monthly_report_pushes_down_filters_and_prunes_columns(query_plan):
    plan = query_plan("monthly_sales_report")
    assert (
        "GreaterThanOrEqual(order_date,2024-01-01), LessThan(order_date,2024-02-01)"
        in plan
    )
    assert re.search(
        r"GreaterThanOrEqual\(order_id,-?\d+\), LessThanOrEqual\(order_id,", plan
    )
    assert "struct<order_id:bigint,store_id:bigint,order_date:date>" in plan


def test_ranking_applies_window_group_limit_before_shuffle(query_plan):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial", query_plan("top_products_per_store")
    )


def test_type_conversion_for_all_tables_uses_one_scan_and_no_shuffle(query_plan):
    plan = query_plan("conform_cell_types")
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_generated_conversion_code_is_within_jit_limit(spark, awkward_dir, capsys):
    parse_sheet_rows(
        read_uploaded_sheets(spark, awkward_dir), KEYED_TABLES, TODAY
    ).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


@pytest.mark.parametrize("join", [matching, without])
def test_hot_key_is_salted_in_join_between_aggregations_on_same_key(
    hot_orders, plan_of, join
):
    order_counts_df = (
        hot_orders.where("customer_id < 50000").groupBy("customer_id").count()
    )
    joined_df = join(hot_orders, order_counts_df, "customer_id", spread_by="order_id")
    aggregated_df = joined_df.groupBy("customer_id").agg(
        F.max(xxhash64("*")).alias("digest")
    )
    assert re.search(r"hashpartitioning\(customer_id#\w+, salt", plan_of(aggregated_df))
    assert get_max_rows_per_task(joined_df) < 10_000


def test_join_key_filter_is_pushed_down_to_both_sides(
    spark, awkward_dir, plan_of, query_plan
):
    assert query_plan("customers_without_orders").count("Exchange") == 2
    customers_df = discover_queries()["customers_without_orders"](spark, awkward_dir)
    assert (
        plan_of(customers_df.where("customer_id = 7")).count("EqualTo(customer_id,7)")
        == 2
    )


def test_cascade_delete_shuffles_order_items_once_without_listing_their_keys(
    spark, awkward_dir, plan_of, query_plan
):
    reader = ExtractReader(spark, awkward_dir)
    impact = compute_delete_impact(
        reader, {CUSTOMERS: reader.read("customers").where("customer_id < 9")}
    )
    assert set(impact.doomed) == {"customers", "store_orders"}
    plan = plan_of(apply_delete_impact(reader, impact)["order_items"])
    assert plan.count("Exchange") == 2 and plan.count("order_items.parquet") == 1


def test_upload_lookup_pushes_down_typed_key_range(
    spark, awkward_dir, plan_of, query_plan
):
    lookup_df = spark.createDataFrame(
        [("store_orders", key, "") for key in (5, 9)], VALUE_COLUMNS
    )
    plan = plan_of(with_stored_count(lookup_df, ExtractReader(spark, awkward_dir)))
    assert "GreaterThanOrEqual(order_id,5), LessThanOrEqual(order_id,9)" in plan
    assert plan.count("FileScan") == 1


def test_stored_keys_are_shuffled_as_one_typed_column(
    spark, awkward_dir, plan_of, query_plan
):
    reader = ExtractReader(spark, awkward_dir)
    stored_ids = {row.order_id for row in reader.read("store_orders").collect()}
    keys = [
        min(stored_ids),
        min(stored_ids),
        max(stored_ids),
        min(set(range(len(stored_ids) + 1)) - stored_ids),
    ]
    lookup_df = spark.createDataFrame(
        [("store_orders", key, "") for key in keys], VALUE_COLUMNS
    )
    counts_df = with_stored_count(lookup_df, reader)
    assert re.search(r"hashpartitioning\(order_id#\w+, \d+\)", plan_of(counts_df))
    expected = [("store_orders", key, "", int(key in stored_ids)) for key in keys]
    assert sorted(map(tuple, counts_df.collect())) == sorted(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_distributes_hot_and_null_keys_without_aqe(
    spark, hot_orders, configure, how
):
    configure({"spark.sql.adaptive.enabled": False})
    nullable_customer_id = when(col("order_id") % 4 != 0, col("customer_id"))
    orders_df = hot_orders.withColumn("customer_id", nullable_customer_id)
    customers_df = spark.range(50_000).selectExpr("id AS customer_id", "'name' AS name")
    joined_df = salted_join(
        orders_df, customers_df, "customer_id", how, spread_by="order_id"
    )
    expected_df = orders_df.join(customers_df, "customer_id", how)
    assert joined_df.toArrow().sort_by("order_id") == expected_df.toArrow().sort_by(
        "order_id"
    )
    assert get_max_rows_per_task(joined_df) < 10_000


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_customer_orders_salts_hot_key_for_every_join_type(
    spark, hot_orders, plan_of, how
):
    customers_df = spark.range(50_000).selectExpr("id AS customer_id", "'name' AS name")
    joined_df = customer_orders(customers_df, hot_orders, how)
    assert re.search(r"hashpartitioning\(customer_id#\w+, salt", plan_of(joined_df))
    assert get_max_rows_per_task(joined_df) < 10_000


@pytest.mark.parametrize(
    "threshold, salted", [("10MB", False), ("1k", True), ("-1", True)]
)
def test_salting_is_skipped_below_broadcast_threshold(
    spark, tmp_path, configure, plan_of, threshold, salted
):
    customers_path = str(tmp_path / "all customers")
    spark.range(5000).toDF("customer_id").write.parquet(customers_path)
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    orders_df = spark.range(100).selectExpr("id AS order_id", "7L AS customer_id")
    joined_df = salted_join(
        orders_df,
        spark.read.parquet(customers_path),
        "customer_id",
        "inner",
        "order_id",
    )
    assert ("salt#" in plan_of(joined_df)) == salted
    assert joined_df.count() == 100


def get_max_rows_per_task(df):
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(Counter(partition_ids.to_pylist()).values())
