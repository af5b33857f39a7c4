"""Tests for the update, stock and customer jobs. All contact details are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support.tables import (
    TODAY,
    assert_same_rows,
    make_request,
    create_df,
    collect_rows,
)
from tillhouse.jobs import customers, stock, tables, updates


def make_product(product_id, price=None, units=None, category="Electronics"):
    return (product_id, "Radio", category, price, units)


def make_customer_details(email, phone):
    return {
        "name": "Ada",
        "email": f"{email}@example.test",
        "phone": phone,
        "city": "Leeds",
    }


def read_column_by_key(warehouse, table, column):
    df = warehouse.read(table)
    return dict(collect_rows(df, df.columns[0], column))


def test_reprice_rounds_half_up_and_is_idempotent(warehouse_with):
    warehouse = warehouse_with(
        products=[
            make_product(1, "0.15"),
            make_product(2),
            make_product(3, "1.00", category="electronics"),
        ]
    )
    for _ in range(2):
        warehouse.apply("reprice", updates.reprice_category)
    assert read_column_by_key(warehouse, "products", "price") == {
        1: Decimal("0.17"),
        2: None,
        3: 1,
    }


@pytest.mark.parametrize("price", ["99999999.99", "-1.00", "-0.01"])
def test_out_of_range_price_is_reported_and_nothing_is_written(warehouse_with, price):
    warehouse = warehouse_with(
        products=[make_product(1, "1.00"), make_product(2, price)]
    )
    result = warehouse.attempt("reprice", updates.reprice_category)
    assert result.refusal and result.report("prices").count() == 2
    assert read_column_by_key(warehouse, "products", "price") == {
        1: 1,
        2: Decimal(price),
    }


def test_changes_only_allows_unchanged_negative_stock(warehouse_with):
    warehouse = warehouse_with(products=[make_product(1, units=-2)])
    assert warehouse.attempt("restock", updates.apply_shipments).refusal
    assert not warehouse.attempt(
        "restock", updates.apply_shipments, changes_only=True
    ).refusal


def test_tenure_excludes_anniversary_and_uses_backfilled_dates(spark, warehouse_with):
    hire_dates = {1: date(2020, 12, 31), 2: date(2021, 1, 1), 3: None, 4: None}
    warehouse = warehouse_with(
        employees=[
            (key, "n", "r", None, "1.90", None, hire_date)
            for key, hire_date in hire_dates.items()
        ]
    )
    corrections = [(2, date(2000, 1, 1)), (3, None), (3, date(2010, 1, 1)), (3, TODAY)]
    requests = [
        make_request(n, "set_hire_date", employee_id=key, hire_date=hire_date)
        for n, (key, hire_date) in enumerate(corrections)
    ]
    warehouse.apply(
        "raise",
        updates.raise_tenured_salaries,
        TODAY,
        corrections=create_df(spark, "work_requests", requests),
    )
    assert read_column_by_key(warehouse, "employees", "salary") == {
        1: 2,
        2: Decimal("1.90"),
        3: 2,
        4: Decimal("1.90"),
    }
    assert read_column_by_key(warehouse, "employees", "hire_date") == {
        **hire_dates,
        3: date(2010, 1, 1),
    }


@pytest.mark.parametrize(
    "last, expected", [(4, 17), (-13, 0), (-14, 10), (2**31 - 1, 10)]
)
def test_shipments_are_summed_unless_stock_goes_out_of_range(
    warehouse_with, last, expected
):
    warehouse = warehouse_with(
        products=[make_product(1, units=10), make_product(2)],
        shipments=[(1, 1, 3), (2, 1, last), (3, 2, 5)],
    )
    warehouse.attempt("restock", updates.apply_shipments)
    assert read_column_by_key(warehouse, "products", "stock") == {1: expected, 2: None}


def test_stock_adjustments_are_rejected_per_product(spark, warehouse_with):
    warehouse = warehouse_with(
        products=[make_product(1, units=5), make_product(2, units=5)]
    )
    adjustments = [(1, -6), (2, -9), (2, 4), (2, None)]
    requests = [
        make_request(n, "add_stock", product_id=key, quantity=units)
        for n, (key, units) in enumerate(adjustments)
    ]
    result = warehouse.apply(
        "adjust", updates.add_product_stock, create_df(spark, "work_requests", requests)
    )
    assert read_column_by_key(warehouse, "products", "stock") == {1: 5, 2: 0}
    assert collect_rows(result.report("refused"), "request_id") == [(3,)]


@pytest.mark.parametrize(
    "gate, quantities, admitted, left",
    [
        (stock.reserve_stock_batch, [6, 4], [0, 1], 0),
        (stock.reserve_stock_batch, [6, 7, 3], [], 10),
        (stock.reserve_stock_batch, [6, None], [], 10),
        (stock.reserve_stock_per_order, [6, 7, 3, 1, 9], [2, 3], 6),
        (stock.reserve_stock_per_line, [6, 7, 3, 1, 1], [0, 2, 3], 0),
    ],
)
def test_stock_is_decremented_only_for_accepted_lines(
    spark, warehouse_with, gate, quantities, admitted, left
):
    warehouse = warehouse_with(
        products=[make_product(1, units=10), make_product(2)],
        store_orders=[(key, 1, 1, TODAY) for key in range(3)],
    )
    order_items_df = create_df(
        spark,
        "order_items",
        [(n, n // 2, 1, units) for n, units in enumerate(quantities)],
    )
    for _ in range(2):
        warehouse.attempt("reserve", gate, order_items_df)
    assert sorted(read_column_by_key(warehouse, "order_items", "quantity")) == admitted
    assert read_column_by_key(warehouse, "products", "stock") == {1: left, 2: None}


def test_rejected_insert_reserves_no_unique_keys_and_ids_start_above_floor(
    spark, warehouse_with
):
    warehouse = warehouse_with(
        customers=[{"customer_id": 5, **make_customer_details("a", "1")}]
    )
    contacts = [("b", "1"), ("b", "2"), ("c", "2"), ("c", "3")]
    requests_df = create_df(
        spark,
        "work_requests",
        [
            make_request(n, "add_customer", **make_customer_details(*c))
            for n, c in enumerate(contacts)
        ],
    )
    warehouse.apply("add", customers.add_customers, requests_df, id_floor=100)
    warehouse.apply("add under another label", customers.add_customers, requests_df)
    assert read_column_by_key(warehouse, "customers", "phone") == {
        5: "1",
        101: "2",
        102: "3",
    }

    warehouse.apply("delete everyone", tables.truncate_table, "customers")
    warehouse.apply("add again", customers.add_customers, requests_df)
    assert read_column_by_key(warehouse, "customers", "phone") == {103: "1", 104: "2"}


def test_merge_reports_outcome_for_every_customer_request(spark, warehouse_with):
    existing_customers = [
        {"customer_id": key, **make_customer_details(f"old{key}", f"{key}")}
        for key in range(1, 5)
    ]
    warehouse = warehouse_with(
        customers=existing_customers, store_orders=[(1, 1, 1, TODAY)]
    )
    requests_by_outcome = {
        "has_orders": ("delete_customer", 1, {}),
        "deleted": ("delete_customer", 4, {}),
        "unknown": ("update_customer", 4, make_customer_details("x", "7")),
        "invalid": ("update_customer", 1, make_customer_details("x", None)),
        "taken": ("update_customer", 1, make_customer_details("x", "2")),
        "superseded": ("update_customer", 2, make_customer_details("y", "8")),
        "updated": ("update_customer", 2, make_customer_details("old4", "9")),
        "conflict": ("update_customer", 3, make_customer_details("z", "9")),
        "added": ("add_customer", None, make_customer_details("old2", "4")),
    }
    requests = [
        make_request(n, kind, customer_id=key, **details)
        for n, (kind, key, details) in enumerate(requests_by_outcome.values())
    ]
    result = warehouse.apply(
        "merge",
        customers.merge_customer_requests,
        create_df(spark, "work_requests", requests),
    )
    assert_same_rows(
        result.report("requests").select("request_id", "outcome"),
        enumerate(requests_by_outcome),
    )
    assert sorted(collect_rows(result.report("refused"), "request_id")) == [
        (0,),
        (2,),
        (3,),
        (4,),
        (7,),
    ]
    assert read_column_by_key(warehouse, "customers", "phone") == {
        1: "1",
        2: "9",
        3: "3",
        5: "4",
    }
