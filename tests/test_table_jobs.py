"""Tests for creating, copying, altering and clustering tables."""

from datetime import date
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tests.support.tables import (
    TODAY,
    assert_same_rows,
    create_df,
    load_extracts,
    collect_rows,
)
from tillhouse import schema
from tillhouse.jobs import tables
from tillhouse.queries.tables import create_retail_tables
from tillhouse.sources.warehouse import Step, Warehouse


def test_create_tables_adds_missing_tables_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    Warehouse(spark, str(tmp_path)).apply(
        "part", tables.create_tables, awkward_dir, [schema.STORES]
    )
    create_retail_tables(spark, awkward_dir, str(tmp_path))
    data = load_extracts(awkward_dir) | {"employee_audit": []}
    expected = [
        (table.name, name, position, len(rows), sum(row[name] is None for row in rows))
        for table in schema.STORED_TABLES
        for rows in [data[table.name]]
        for position, name in enumerate(table.columns, 1)
    ]
    assert_same_rows(create_retail_tables(spark, awkward_dir, str(tmp_path)), expected)
    warehouse = Warehouse(spark, str(tmp_path))
    for table in schema.STORED_TABLES:
        assert warehouse.read(table.name).dtypes == [
            (f.name, f.type) for f in table.fields
        ]


def test_add_column_is_idempotent_and_null_for_existing_rows(spark, warehouse_with):
    warehouse = warehouse_with()
    employees_df = create_df(
        spark, "employees", [(1, "a", "b"), (2, "c", "d", None, None, None, TODAY)]
    )
    warehouse.apply(
        "old",
        Step.replace,
        "employees",
        employees_df.filter("employee_id = 1").drop("hire_date"),
    )
    warehouse.apply(
        "add", tables.add_column_if_absent, "employees", "hire_date", "date"
    )
    warehouse.apply(
        "new", Step.append, "employees", employees_df.filter("employee_id = 2")
    )
    warehouse.apply(
        "again", tables.add_column_if_absent, "employees", "HIRE_DATE", "date"
    )
    assert_same_rows(warehouse.read("employees"), collect_rows(employees_df))
    warehouse.apply("compact", tables.compact_table, "employees")
    assert len(warehouse.read("employees").inputFiles()) == 1
    assert_same_rows(warehouse.read("employees"), collect_rows(employees_df))


def test_truncate_preserves_schema_and_allows_appends(spark, warehouse_with):
    warehouse = warehouse_with()
    audit_df = create_df(spark, "employee_audit", [(1, 10), (2, 20)])
    warehouse.apply("log", Step.append, "employee_audit", audit_df)
    for label, row_count in [("reset", 2), ("again", 0)]:
        result = warehouse.apply(label, tables.truncate_table, "employee_audit")
        assert result.figures == {"rows_before": row_count}
    warehouse.apply("log more", Step.append, "employee_audit", audit_df)
    assert_same_rows(warehouse.read("employee_audit"), collect_rows(audit_df))


def test_clustered_files_are_sorted_disjoint_and_split_skewed_keys(
    warehouse_with, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    orders = [
        (i, [7, 7, 7, None, i][i % 5], 1, date(2025, 1, 1 + i % 3)) for i in range(500)
    ]
    products = [
        (i, ["b", "B", " a", "é", "😀", "～"][i % 6], "Toys") for i in range(200)
    ]
    warehouse = warehouse_with(store_orders=orders, products=products)
    warehouse.apply("first", tables.cluster_for_lookups)
    warehouse.apply("second", tables.cluster_for_lookups)

    sort_keys = {
        "store_orders": lambda row: (
            row["customer_id"] is None,
            row["customer_id"] or 0,
            row["order_date"],
        ),
        "products": lambda row: row["name"].encode(),
    }
    for (table, sort_key), row_count in zip(sort_keys.items(), (500, 200)):
        paths = sorted(warehouse.read(table).inputFiles())
        keys_per_file = [
            list(map(sort_key, pq.read_table(path).to_pylist())) for path in paths
        ]
        assert (
            sum(map(len, keys_per_file)) == row_count
            and max(map(len, keys_per_file)) < row_count / 2
        )
        assert all(keys == sorted(keys) for keys in keys_per_file)
        assert all(
            prev_keys[-1] <= next_keys[0]
            for prev_keys, next_keys in pairwise(keys_per_file)
        )
