"""Tests for the output of the load jobs. All customers, contact details and invalid cells are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import brute_force
from tests.support.tables import (
    TODAY,
    assert_same_rows,
    create_df,
    load_extracts,
    collect_rows,
    make_upload_rows,
)
from tillhouse import schema
from tillhouse.jobs import batch_loads, file_loads, row_loads
from tillhouse.queries.trial import create_trial_warehouse, read_uploaded_sheets
from tillhouse.reports.audits import audit_stored_tables
from tillhouse.reports.uploads import conform_cell_types
from tillhouse.sources.warehouse import Refused

CUSTOMER = (1, "Ada", "ada@example.test", "555-1", "Leeds")
CUSTOMER_HEADER = "customer_id,name,email,phone,city"


def test_cell_conversion_accepts_only_supported_formats(spark):
    cases = {
        ("total_amount", " 12.345 "): ("12.35", None),
        ("total_amount", "-0.004"): ("0.00", None),
        ("total_amount", "0.004" + "9" * 60): ("0.00", None),
        ("total_amount", "99999999.995"): (None, "overflow"),
        ("total_amount", "1e3"): (None, "unparsable"),
        ("order_id", "007.0"): ("7", None),
        ("order_id", "-9223372036854775808"): ("-9223372036854775808", None),
        ("order_id", "9223372036854775808"): (None, "overflow"),
        ("order_id", "7\n"): (None, "unparsable"),
        ("order_id", " "): (None, "unparsable"),
        ("order_id", ""): (None, None),
        ("order_date", "45658"): ("2025-01-01", None),
        ("order_date", "0000-01-01"): (None, "unparsable"),
        ("order_date", "2025-02-29"): (None, "unparsable"),
        ("order_status", " as typed "): (" as typed ", None),
    }
    rows = [
        row
        for n, case in enumerate(cases)
        for row in make_upload_rows(n, "store_orders", *case)
    ]
    converted_df = conform_cell_types(create_df(spark, "sheet_rows", rows)).orderBy(
        "row_id"
    )
    assert collect_rows(converted_df, "value_text", "problem") == list(cases.values())


def test_file_load_appends_to_target_tables_and_decrements_stock_once(
    spark, awkward_dir
):
    tables = load_extracts(awkward_dir)
    warehouse = create_trial_warehouse(spark, awkward_dir)
    expected_results = list(brute_force.load_files(tables, tables["sheet_rows"]))
    for _ in range(2):
        warehouse.apply(
            "load",
            file_loads.load_files,
            read_uploaded_sheets(spark, awkward_dir),
            TODAY,
        )
    products_by_id = {
        row["product_id"]: row for row in tables["products"] if row["stock"] is not None
    }
    for _, target_table, *_, appended_rows in expected_results:
        tables.setdefault(target_table, []).extend(appended_rows)
        for item in appended_rows if target_table == "order_items" else []:
            if item["product_id"] in products_by_id:
                products_by_id[item["product_id"]]["stock"] -= item["quantity"]
    for table in schema.KEYED_TABLES:
        assert_same_rows(
            warehouse.read(table.name), [tuple(r.values()) for r in tables[table.name]]
        )


def test_new_rows_are_inserted_once_and_invalid_rows_quarantined(spark, warehouse_with):
    warehouse = warehouse_with(customers=[CUSTOMER])
    employee_rows = [
        "10,a,r,5,11",
        "11,b,r,,10",
        "12,c,r,99,",
        "13,d,r,,12",
        "14,e,r,,13",
        "15,f,r,,15",
    ]
    customer_rows = [
        "1,Other,o@example.test,2,York",
        "2,Bo,ada@example.test,3,York",
        "3,Cy,c@example.test,4,York",
    ]
    sheets_df = create_df(
        spark,
        "sheet_rows",
        make_upload_rows(
            1, "employees", "employee_id,name,role,store_id,manager_id", *employee_rows
        )
        + make_upload_rows(
            2,
            "stores",
            "store_id,name,location",
            "5,First,Quay",
            "5,Second,Quay",
            "6,,Quay",
        )
        + make_upload_rows(3, "customers", CUSTOMER_HEADER, *customer_rows)
        + make_upload_rows(4, "store_orders", "order_id,customer_id", "1,2", "2,3"),
    )
    with pytest.raises(Refused):
        warehouse.apply(
            "strict", row_loads.load_rows_if_absent, sheets_df, TODAY, strict=True
        )
    assert collect_rows(warehouse.read("stores")) == []

    result = warehouse.apply("first", row_loads.load_rows_if_absent, sheets_df, TODAY)
    assert dict(collect_rows(result.report("quarantine"), "row_id", "outcome")) == {
        **dict.fromkeys([1002, 1003, 1004, 4000], "orphan"),
        2002: "invalid",
        3001: "conflict",
    }
    warehouse.apply("second", row_loads.load_rows_if_absent, sheets_df, TODAY)
    assert collect_rows(warehouse.read("stores")) == [(5, "First", "Quay", None)]
    assert_same_rows(
        warehouse.read("employees").select("employee_id"), [(10,), (11,), (15,)]
    )
    assert_same_rows(
        warehouse.read("customers"),
        [CUSTOMER, (3, "Cy", "c@example.test", "4", "York")],
    )
    assert collect_rows(warehouse.read("store_orders")) == [
        (2, 3, None, TODAY, None, None)
    ]


def test_shipments_are_replaced_unless_strict_validation_fails(spark, warehouse_with):
    existing_row = (1, None, 99, None)
    warehouse = warehouse_with(products=[(1, "p", "c")], shipments=[existing_row])
    rows = make_upload_rows(
        1,
        "shipments",
        "shipment_id,product_id,quantity",
        "1,1,-4",
        "1,1,5",
        "2,9,1",
        "3,1,",
    )
    sheets_df = create_df(spark, "sheet_rows", rows)
    with pytest.raises(Refused):
        warehouse.apply(
            "strict", row_loads.replace_shipments, sheets_df, TODAY, strict=True
        )
    assert collect_rows(warehouse.read("shipments")) == [existing_row]
    result = warehouse.apply("lenient", row_loads.replace_shipments, sheets_df, TODAY)
    assert collect_rows(warehouse.read("shipments")) == [(1, 1, -4, TODAY)]
    expected_reasons = {
        1001: "repeat",
        1002: "orphan: product_id",
        1003: "missing_value: quantity",
    }
    assert (
        dict(collect_rows(result.report("quarantine"), "row_id", "reason"))
        == expected_reasons
    )


def test_product_upsert_updates_only_supplied_columns_and_is_idempotent(
    spark, warehouse_with
):
    warehouse = warehouse_with(products=[(1, "Kite", "Toys", "5.00", 8)])
    rows = make_upload_rows(
        1,
        "products",
        "product_id,name,category,price",
        "1,Kite,Toys,",
        "2,Top,Toys,1",
        "2,Top,Toys,-1",
    )
    sheets_df = create_df(spark, "sheet_rows", rows)
    first_result = warehouse.apply(
        "first", row_loads.upsert_product_sheets, sheets_df, TODAY
    )
    assert collect_rows(first_result.report("quarantine"), "row_id", "reason") == [
        (1002, "out_of_range: price")
    ]
    second_result = warehouse.apply(
        "second", row_loads.upsert_product_sheets, sheets_df, TODAY
    )
    assert collect_rows(second_result.report("changes")) == []
    expected = [(1, "Kite", "Toys", None, 8, None), (2, "Top", "Toys", 1, None, None)]
    assert_same_rows(warehouse.read("products"), expected)


def test_append_applies_defaults_and_casts_to_table_schema(spark, warehouse_with):
    warehouse = warehouse_with()
    source_df = spark.createDataFrame(
        [("7", "1.005")], "ORDER_ID string, total_amount string"
    )
    warehouse.apply("append", row_loads.append_rows, "store_orders", source_df, TODAY)
    assert collect_rows(warehouse.read("store_orders")) == [
        (7, None, None, TODAY, Decimal("1.01"), None)
    ]
    with pytest.raises(ValueError, match="not distinct columns"):
        warehouse.apply("typo", row_loads.append_rows, "stores", source_df, TODAY)


def test_any_constraint_violation_rejects_entire_append(spark, warehouse_with):
    warehouse = warehouse_with(store_orders=[(1, None, None, TODAY)])
    order_date = date(2025, 1, 1)
    source_df = spark.createDataFrame(
        [
            (1, None, order_date, None),
            (2, 9, order_date, "-1"),
            (3, None, None, "much"),
            (4, None, order_date, "1"),
        ],
        "order_id int, customer_id int, order_date date, total_amount string",
    )
    result = warehouse.attempt(
        "append", row_loads.append_rows, "store_orders", source_df, TODAY
    )
    assert result.refusal and warehouse.read("store_orders").count() == 1
    assert_same_rows(
        result.report("violations").drop("table_name"),
        [
            ("duplicate", "order_id", 1),
            ("orphan", "customer_id", 2),
            ("out_of_range", "total_amount", 2),
            ("missing_value", "order_date", 3),
            ("unconvertible", "total_amount", 3),
        ],
    )


def test_insert_if_absent_skips_duplicate_keys_but_rejects_duplicate_email(
    spark, warehouse_with
):
    def insert_customers(label, *rows):
        source_df = spark.createDataFrame(rows, f"position int, {schema.CUSTOMERS.ddl}")
        job = row_loads.insert_if_absent
        return warehouse.attempt(label, job, "customers", source_df, "position", TODAY)

    warehouse = warehouse_with(customers=[CUSTOMER])
    first_row = (2, "Bo", "b@example.test", "2", "York")
    later_row = (2, "Cy", "c@example.test", "3", "Ely")
    for label in ("once", "twice"):
        assert not insert_customers(
            label, (3, *later_row), (1, *first_row), (2, 1, *later_row[1:])
        ).refusal
    assert insert_customers(
        "taken email", (1, 3, "Di", CUSTOMER[2], "4", "Hull")
    ).refusal
    assert_same_rows(warehouse.read("customers"), [CUSTOMER, first_row])


def test_append_validates_order_items_against_stock(spark, warehouse_with):
    warehouse = warehouse_with(products=[(1, "Kite", "Toys", None, 5)])
    for item_id, expect_rejected in [(1, False), (2, True)]:
        item_df = create_df(spark, "order_items", [(item_id, None, 1, 3)])
        result = warehouse.attempt(
            f"line {item_id}", row_loads.append_rows, "order_items", item_df, TODAY
        )
        assert bool(result.refusal) == expect_rejected
    assert collect_rows(warehouse.read("products"), "stock") == [(2,)]


def test_order_item_batches_are_validated_against_stock_in_order(spark, warehouse_with):
    warehouse = warehouse_with(products=[(1, "Kite", "Toys", None, 10)])
    rows = [
        (1, 1, 1, 1, 6),
        (2, 2, 2, 1, 5),
        (3, 3, 2, 1, 4),
        (4, 4, 2, 9, 0),
        (5, 5, 7, 1, None),
    ]
    schema_ddl = (
        "row_id int, batch_id int, order_item_id int, Product_Id int, quantity int"
    )
    source_df = spark.createDataFrame(rows, schema_ddl)
    result = warehouse.apply(
        "load", batch_loads.append_batches, "order_items", source_df, TODAY
    )
    assert dict(collect_rows(result.report("rows"), "row_id", "violations")) == {
        1: "",
        2: "short_stock",
        3: "",
        4: "stored_key,unknown_product,low_quantity",
        5: "missing_quantity",
    }
    assert dict(
        collect_rows(warehouse.read("order_items"), "order_item_id", "quantity")
    ) == {1: 6, 2: 4}
    assert collect_rows(warehouse.read("products"), "stock") == [(0,)]
    with pytest.raises(ValueError, match="not distinct columns"):
        warehouse.apply(
            "other", batch_loads.append_batches, "payments", source_df, TODAY
        )


def test_reload_is_rejected_on_constraint_violation(spark, warehouse_with):
    warehouse = warehouse_with(
        stores=[(1, "Quay", "")], monthly_sales=[(1, "Jan", "1.00")]
    )
    for store_id, expected_month in [(9, "Jan"), (1, "Feb")]:
        sales_df = create_df(spark, "monthly_sales", [(store_id, "Feb", "2.00")])
        warehouse.attempt("reload", row_loads.replace_rows, "monthly_sales", sales_df)
        assert collect_rows(warehouse.read("monthly_sales"), "store_id", "month") == [
            (1, expected_month)
        ]


def test_audit_reports_exactly_the_seeded_violations(warehouse_with):
    warehouse = warehouse_with(
        stores=[(1, "Quay", ""), (1, "Mill", ""), (None, "Dock", "")],
        customers=[CUSTOMER, (2, None, CUSTOMER[2], "5" * 21, "York")],
        products=[
            (1, "Kite", "Toys", "-0.01", None, 9),
            (2, "Top", "Toys", None, 0, None),
        ],
        monthly_sales=[(1, None, "-5.00"), (4, "Jan", None)],
    )
    assert_same_rows(
        audit_stored_tables(warehouse),
        [
            *[("stores", "duplicate", "store_id", 1)] * 2,
            ("stores", "missing_value", "store_id", None),
            ("customers", "duplicate", "email", 1),
            ("customers", "duplicate", "email", 2),
            ("customers", "missing_value", "name", 2),
            ("customers", "too_long", "phone", 2),
            ("products", "out_of_range", "price", 1),
            ("products", "orphan", "supplier_id", 1),
            ("monthly_sales", "orphan", "store_id", None),
        ],
    )
