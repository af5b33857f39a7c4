"""Test the table state after each deletion job."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from tests.support.tables import (
    DEFAULT_REQUEST_TIME,
    TODAY,
    assert_same_rows,
    make_request,
    create_df,
    collect_rows,
)
from tillhouse.jobs import deletions
from tillhouse.jobs.repairs import get_quarantine_table_name, repair_references
from tillhouse.jobs.row_loads import replace_rows
from tillhouse.jobs.tables import truncate_table
from tillhouse.queries.trial import read_request_feed, create_trial_warehouse
from tillhouse.reports.audits import check_foreign_keys
from tillhouse.schema import EMPLOYEES, table_named
from tillhouse.sources.requests import DELETE_KIND_BY_TABLE, select_delete_requests

SEED_TABLES = {
    "stores": [(1,), (2,)],
    "employees": [
        (1, "Boss", "r", 1),
        (2, "Goes", "r", 1, None, 1),
        (3, "Stays", "r", 2, None, 1),
    ],
    "customers": [(1,), (2,), (3,)],
    "suppliers": [(1,), (2,)],
    "products": [
        (key, "p", "c", None, 5, supplier_id)
        for key, supplier_id in [(1, 1), (2, 2), (3, 2)]
    ],
    "store_orders": [
        (1, 1, 1, date(2023, 12, 31), None, "completed"),
        (2, 2, 2, date(2024, 1, 1), None, "placed"),
        (3, None, 1, TODAY),
    ],
    "order_items": [(1, 1, 1), (2, 1, 2), (3, 2, 1), (4, 3, 3)],
    "payments": [(1, 1), (2, 2)],
    "shipments": [(1, 2, 5)],
    "monthly_sales": [(2, None, None)],
}


@pytest.fixture
def warehouse(warehouse_with):
    return warehouse_with(**SEED_TABLES)


def create_keys_df(spark, column, *keys):
    return spark.createDataFrame(
        [(key,) for key in (*keys, *keys, None, 99)], f"{column} bigint"
    )


def get_deleted_keys(warehouse):
    """Return the keys deleted from each changed table, asserting that no orphans remain."""
    assert check_foreign_keys(warehouse).isEmpty()
    deleted_keys = {
        name: {row[0] for row in SEED_TABLES[name]}
        - {row[0] for row in collect_rows(warehouse.read(name))}
        for name in warehouse.entry.changed
    }
    assert all(
        warehouse.read(name).columns == table_named(name).columns
        for name in deleted_keys
    )
    return deleted_keys


ORDER_ONE_KEYS = {"store_orders": {1}, "order_items": {1, 2}, "payments": {1}}


@pytest.mark.parametrize(
    "job, column, keys, expected",
    [
        (deletions.delete_orders, "order_id", [1], ORDER_ONE_KEYS),
        (
            deletions.delete_customers_without_orders,
            "customer_id",
            [1, 2, 3],
            {"customers": {3}},
        ),
        (
            deletions.delete_settled_customers,
            "customer_id",
            [1, 2, 3],
            {"customers": {1, 3}, **ORDER_ONE_KEYS},
        ),
        (
            deletions.delete_suppliers,
            "supplier_id",
            [1, 2],
            {"suppliers": {1}, "products": {1}, "order_items": {1, 3}},
        ),
    ],
)
def test_deletes_cascade_and_rewrite_only_affected_tables(
    spark, warehouse, job, column, keys, expected
):
    warehouse.apply("delete", job, create_keys_df(spark, column, *keys))
    assert get_deleted_keys(warehouse) == expected


def test_close_stores_sets_foreign_keys_to_null_and_keeps_child_rows(spark, warehouse):
    warehouse.apply(
        "close", deletions.close_stores, create_keys_df(spark, "store_id", 1, 2)
    )
    assert get_deleted_keys(warehouse) == {
        "stores": {1},
        "employees": set(),
        "store_orders": set(),
    }
    order_store_pairs = collect_rows(
        warehouse.read("store_orders"), "order_id", "store_id"
    )
    assert dict(order_store_pairs) == {1: None, 2: 2, 3: None}


def test_multi_table_cascade_reports_blocked_deletes(spark, warehouse):
    requests = {
        "customers": create_keys_df(spark, "customer_id", 1),
        "suppliers": create_keys_df(spark, "supplier_id", 1, 2),
        "products": create_keys_df(spark, "product_id", 2, 3),
    }
    result = warehouse.apply("delete", deletions.cascade_deletes, requests)
    assert_same_rows(
        result.report("refused"), [("suppliers", 2, 1), ("products", 2, 1)]
    )
    other_deleted_keys = {
        "customers": {1},
        "suppliers": {1},
        "products": {1, 3},
        "order_items": {1, 2, 3, 4},
    }
    assert get_deleted_keys(warehouse) == ORDER_ONE_KEYS | other_deleted_keys


def test_deleting_from_all_tables_creates_no_new_orphans(spark, awkward_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    trial_warehouse = create_trial_warehouse(spark, awkward_dir)
    orphans_before = Counter(collect_rows(check_foreign_keys(trial_warehouse)))
    requests = select_delete_requests(
        read_request_feed(spark, awkward_dir), *DELETE_KIND_BY_TABLE
    )
    result = trial_warehouse.apply("delete", deletions.cascade_deletes, requests)
    dependent_tables = {"order_items", "payments", "employee_audit"}
    assert set(result.entry.changed) == {*DELETE_KIND_BY_TABLE, *dependent_tables}
    assert Counter(collect_rows(check_foreign_keys(trial_warehouse))) <= orphans_before


def test_purge_keeps_customers_active_on_cutoff_date_and_supports_cautious_mode(
    warehouse,
):
    purge_job = deletions.purge_inactive_customers
    cautious_result = warehouse.apply("cautious", purge_job, TODAY, cautious=True)
    assert cautious_result.figures == {"customers_purged": 0}
    assert warehouse.apply("plain", purge_job, TODAY).figures == {"customers_purged": 2}
    assert get_deleted_keys(warehouse) == {"customers": {1, 3}, **ORDER_ONE_KEYS}
    assert warehouse.apply("again", purge_job, TODAY).figures == {"customers_purged": 0}


def test_employee_delete_audits_prior_state_once_and_clears_manager_references(
    spark, warehouse
):
    def delete_employees(label, *employee_ids):
        requests = [
            make_request(n, "delete_employee", employee_id=key)
            for n, key in enumerate(employee_ids)
        ]
        warehouse.apply(
            label,
            deletions.delete_employees_with_audit,
            create_df(spark, "work_requests", requests),
        )

    delete_employees("first", 2, 1, 2)
    assert collect_rows(warehouse.read("employees"), "employee_id", "manager_id") == [
        (3, None)
    ]
    delete_employees("second", 1, 3)
    assert_same_rows(
        warehouse.read("employee_audit").select(
            "audit_id", "name", "manager_id", "deleted_at"
        ),
        [
            (1, "Goes", 1, DEFAULT_REQUEST_TIME),
            (2, "Boss", None, DEFAULT_REQUEST_TIME),
            (3, "Stays", None, DEFAULT_REQUEST_TIME),
        ],
    )


def test_deleted_at_defaults_to_now_and_audit_ids_continue_after_truncate(
    spark, warehouse
):
    delete_job = deletions.delete_employees_with_audit
    warehouse.apply("first", delete_job, create_keys_df(spark, "employee_id", 2))
    warehouse.apply("reset", truncate_table, "employee_audit")
    warehouse.apply("second", delete_job, create_keys_df(spark, "employee_id", 3))
    [audit_row] = warehouse.read("employee_audit").collect()
    assert (audit_row.audit_id, audit_row.employee_id) == (2, 3)
    assert abs(datetime.now() - audit_row.deleted_at) < timedelta(days=1)


def test_all_employee_delete_paths_are_audited(spark, warehouse):
    warehouse.apply(
        "one", deletions.delete_rows, EMPLOYEES, create_keys_df(spark, "employee_id", 1)
    )
    requests = {"employees": create_keys_df(spark, "employee_id", 2)}
    warehouse.apply("two", deletions.cascade_deletes, requests)
    warehouse.apply(
        "rest", replace_rows, "employees", create_df(spark, "employees", [])
    )
    audit_df = warehouse.read("employee_audit").select("audit_id", "employee_id")
    assert_same_rows(audit_df, [(1, 1), (2, 2), (3, 3)])


def test_reload_that_would_orphan_a_shipment_is_rejected(spark, warehouse):
    result = warehouse.attempt(
        "reload", replace_rows, "products", create_df(spark, "products", [])
    )
    assert collect_rows(result.report("blocked")) == [("products", 2, 1)]
    assert result.refusal and warehouse.read("products").count() == 3


def test_repair_keeps_or_quarantines_every_row_and_is_idempotent(spark, awkward_dir):
    trial_warehouse = create_trial_warehouse(spark, awkward_dir)
    rows_before = {
        name: collect_rows(trial_warehouse.read(name))
        for name in ("order_items", "monthly_sales")
    }
    trial_warehouse.apply("repair", repair_references)
    for name, rows in rows_before.items():
        quarantined_df = trial_warehouse.read(get_quarantine_table_name(name)).drop(
            "reason"
        )
        assert_same_rows(trial_warehouse.read(name).union(quarantined_df), rows)
    rerun_result = trial_warehouse.apply("again", repair_references)
    assert rerun_result.report("repairs").isEmpty() and not rerun_result.entry.changed
