"""Test that multi-step runs stop and resume idempotently."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support.tables import (
    TODAY,
    assert_same_rows,
    make_request,
    create_df,
    collect_rows,
    make_upload_rows,
)
from tillhouse.jobs import deletions, exports, row_loads, updates
from tillhouse.jobs.exports import STORE_REVENUE, read_export
from tillhouse.plans import maintenance
from tillhouse.plans.nightly import nightly_close
from tillhouse.reports.audits import audit_stored_tables
from tillhouse.sources.warehouse import Step, Warehouse


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def interrupted(spark, monkeypatch):
    """Provide a helper that fails a run at a given job, then reopens the warehouse and reruns it."""

    def fail_and_resume(warehouse, module, job_name, start_run):
        def raise_failure(*args, **kwargs):
            raise SimulatedFailure

        with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
            patch.setattr(module, job_name, raise_failure)
            start_run(warehouse)
        return start_run(Warehouse(spark, warehouse.root))

    return fail_and_resume


def test_update_run_adds_hire_date_column_and_resumes(
    spark, warehouse_with, interrupted
):
    warehouse = warehouse_with(
        products=[(1, "Radio", "Electronics", "10.00", 1)],
        employees=[(1, "n", "r", None, "100.00")],
    )
    warehouse.apply(
        "old", Step.replace, "employees", warehouse.read("employees").drop("hire_date")
    )
    requests_df = create_df(
        spark,
        "work_requests",
        [make_request(1, "set_hire_date", employee_id=1, hire_date=date(2001, 2, 3))],
    )
    shipments_df = create_df(spark, "shipments", [(1, 1, 4)])
    run = interrupted(
        warehouse,
        updates,
        "apply_shipments",
        lambda w: maintenance.run_data_updates(w, requests_df, shipments_df, TODAY),
    )
    assert_same_rows(
        maintenance.get_updated_cells(run),
        [
            ("products", 1, "price", "10.00", "11.00"),
            ("products", 1, "stock", "1", "5"),
            ("employees", 1, "salary", "100.00", "105.00"),
            ("employees", 1, "hire_date", None, "2001-02-03"),
        ],
    )


def test_update_run_stops_at_rejected_step(spark, warehouse_with):
    warehouse = warehouse_with(
        products=[(1, "Radio", "Electronics", "10.00", 1)],
        employees=[(1, "n", "r", None, "99999999.99")],
    )
    requests_df = create_df(
        spark,
        "work_requests",
        [make_request(1, "set_hire_date", employee_id=1, hire_date=date(2001, 2, 3))],
    )
    run = maintenance.run_data_updates(
        warehouse, requests_df, create_df(spark, "shipments", [(1, 1, 4)]), TODAY
    )
    assert list(run.refusals) == ["raise"]
    assert collect_rows(maintenance.get_updated_cells(run)) == [
        ("products", 1, "price", "10.00", "11.00")
    ]


def test_deletion_run_resumes_with_same_row_counts(spark, warehouse_with, interrupted):
    warehouse = warehouse_with(
        customers=[(1,), (2,)],
        store_orders=[
            (1, 1, None, date(2021, 1, 1)),
            (2, 2, None, TODAY),
            (3, None, None, TODAY),
        ],
        order_items=[(1, 1), (2, 2), (3, 2)],
    )
    warehouse.apply(
        "log",
        Step.append,
        "employee_audit",
        create_df(spark, "employee_audit", [(1, 1)]),
    )
    requests_df = create_df(
        spark,
        "work_requests",
        [make_request(key, "delete_order", order_id=key) for key in (1, 2)],
    )
    run = interrupted(
        warehouse,
        deletions,
        "delete_orders",
        lambda w: maintenance.run_data_deletions(w, requests_df, TODAY),
    )
    assert_same_rows(
        maintenance.summarize_deletions(run),
        [
            ("customers", 2, 1, 0, 1),
            ("store_orders", 3, 1, 1, 1),
            ("order_items", 3, 1, 2, 0),
            ("payments", 0, 0, 0, 0),
        ],
    )
    assert run.warehouse.read("employee_audit").isEmpty()


def test_nightly_close_applies_steps_in_order_exactly_once(
    spark, warehouse_with, interrupted
):
    # The customers and their contact details are synthetic test data.
    warehouse = warehouse_with(
        customers=[(50, "Dormant", "d@example.test", "1", "York")],
        employees=[
            (1, "Boss", "r", None, "100.00"),
            (2, "Clerk", "r", None, "100.00", 1),
        ],
    )
    sheets_df = create_df(
        spark,
        "sheet_rows",
        make_upload_rows(
            1, "order_items", "order_item_id,order_id,product_id,quantity", "1,1,1,8"
        )
        + make_upload_rows(2, "shipments", "shipment_id,product_id,quantity", "1,1,10")
        + make_upload_rows(
            3, "store_orders", "order_id,store_id,total_amount", "1,1,30", "2,1,5"
        )
        + make_upload_rows(
            4,
            "products",
            "product_id,name,category,price,stock",
            "1,Radio,Electronics,10,2",
        )
        + make_upload_rows(5, "stores", "store_id,name,location", "1,Quay,Dock"),
    )
    requests_df = create_df(
        spark,
        "work_requests",
        [
            make_request(1, "order_line", product_id=1, quantity=5),
            *[make_request(2, "order_line", product_id=1, quantity=3)] * 2,
            make_request(
                3,
                "add_customer",
                name="New",
                email="n@example.test",
                phone="2",
                city="Hull",
            ),
            make_request(4, "set_hire_date", employee_id=2, hire_date=date(2001, 1, 1)),
            make_request(5, "delete_employee", employee_id=1),
            make_request(6, "delete_order", order_id=2),
            make_request(7, "delete_product", product_id=1),
        ],
    )
    run = interrupted(
        warehouse,
        deletions,
        "cascade_deletes",
        lambda w: nightly_close(w, sheets_df, requests_df, TODAY, year_end=True),
    )
    final_warehouse = run.warehouse
    assert collect_rows(final_warehouse.read("products"), "price", "stock") == [(11, 1)]
    assert collect_rows(final_warehouse.read("customers"), "customer_id", "name") == [
        (51, "New")
    ]
    employees = collect_rows(
        final_warehouse.read("employees"), "name", "salary", "manager_id"
    )
    assert employees == [("Clerk", 105, None)]
    assert collect_rows(final_warehouse.read("employee_audit"), "name") == [("Boss",)]
    assert collect_rows(read_export(final_warehouse, STORE_REVENUE, "xlsx")) == [
        (1, "Quay", Decimal(30))
    ]
    assert audit_stored_tables(final_warehouse).isEmpty()
    log_rows = collect_rows(run.log(), "step", "status", "table_name", "rows_after")
    assert {status for _, status, _, _ in log_rows} == {"applied"}
    assert ("deletes", "applied", "store_orders", 1) in log_rows


def test_rejected_step_is_not_retried_and_redelivered_requests_are_ignored(
    spark, warehouse_with, interrupted
):
    max_price_product = (1, "Gem", "Electronics", "99999999.99")
    regular_product = (2, "Radio", "Electronics", "10.00", 10)
    requests = [
        make_request(1, "delete_product", product_id=1),
        make_request(2, "order_line", product_id=2, quantity=3),
    ]
    inputs = create_df(spark, "sheet_rows", []), create_df(
        spark, "work_requests", requests
    )

    def run_nightly_close(warehouse):
        return nightly_close(warehouse, *inputs, TODAY, year_end=True)

    run = interrupted(
        warehouse_with(products=[max_price_product, regular_product]),
        exports,
        "export_reports",
        run_nightly_close,
    )
    assert list(run.refusals) == ["reprice"]
    assert run.receipts["reprice"].report("prices").count() == 2
    assert collect_rows(run.warehouse.read("products"), "price", "stock") == [(10, 7)]
    run.warehouse.apply(
        "relist",
        Step.append,
        "products",
        create_df(spark, "products", [max_price_product]),
    )
    nightly_close(run.warehouse, *inputs, date(2026, 1, 2))
    assert dict(
        collect_rows(run.warehouse.read("products"), "product_id", "stock")
    ) == {1: None, 2: 7}


def test_reload_applies_on_delete_rules_and_resumes(spark, warehouse_with, interrupted):
    warehouse = warehouse_with(
        stores=[(1,)],
        employees=[(1, "Boss", "r", 1), (2, "Clerk", "r", 1, None, 1)],
        customers=[(1, "Ada", "a@example.test", "1", "York")],  # Synthetic test data.
        suppliers=[(1,)],
        products=[(1, "p", "c", None, 5, 1), (2, "p", "c")],
        store_orders=[(1, 1, 1, TODAY), (2, None, 1, TODAY), (3, 777, 777, TODAY)],
        order_items=[(1, 1, 2), (2, 2, 1), (3, 3, 2)],
        shipments=[(1, 2, 5)],
    )
    sheets_df = create_df(
        spark,
        "sheet_rows",
        make_upload_rows(
            1, "stores", "store_id,name,location", "1,Quay,Dock", "2,Mill,Lane", "3,,"
        )
        + make_upload_rows(
            2, "employees", "employee_id,name,role,manager_id", "2,New,r,", "3,Lost,r,1"
        )
        + make_upload_rows(
            3,
            "customers",
            "customer_id,name,email,phone,city",
            "1,A,a@example.test,1,York",
        )
        + make_upload_rows(4, "products", "product_id,name,category", "9,Kite,Toys"),
    )
    maintenance.reload_master_tables(
        warehouse, sheets_df, TODAY, ["employees", "stores"]
    )
    run = interrupted(
        warehouse,
        row_loads,
        "vacate_table",
        lambda w: maintenance.reload_master_tables(w, sheets_df, TODAY),
    )
    assert_same_rows(
        maintenance.summarize_reloads(run),
        [
            ("stores", "reloaded", 1, 1, 2, 2),
            ("employees", "reloaded", 2, 2, 1, 1),
            ("suppliers", "reloaded", 1, 1, 0, 0),
            ("customers", "reloaded", 1, 1, 1, 1),
            ("products", "refused", 2, 1, 0, 1),
            ("store_orders", None, 3, 1, 0, 2),
            ("order_items", None, 3, 2, 0, 1),
            ("payments", None, 0, 0, 0, 0),
            ("shipments", None, 1, 0, 0, 1),
            ("monthly_sales", None, 0, 0, 0, 0),
            ("employee_audit", None, 0, 0, 2, 2),
        ],
    )
    order_store_ids = collect_rows(
        run.warehouse.read("store_orders"), "order_id", "store_id"
    )
    assert dict(order_store_ids) == {2: None, 3: 777}
    assert collect_rows(run.receipts["employees"].report("quarantine"), "outcome") == [
        ("orphan",)
    ]
