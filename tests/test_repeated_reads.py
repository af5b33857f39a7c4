"""Test that jobs avoid redundant scans of large tables and handle edge-case rows consistently."""

import pytest
from py4j.protocol import Py4JJavaError

from tests.support.tables import (
    TODAY,
    assert_same_rows,
    create_df,
    collect_rows,
    make_upload_rows,
)
from tillhouse.jobs.repairs import get_quarantine_table_name, repair_references
from tillhouse.jobs.row_loads import reload_from_sheets
from tillhouse.jobs.stock import reserve_stock_per_line
from tillhouse.operators.balances import apply_movements
from tillhouse.reports.audits import check_foreign_keys
from tillhouse.scratch import materialize
from tillhouse.sources.extracts import ExtractReader

LARGE_ROW_COUNT = 20_000


@pytest.fixture
def rows_read(spark):
    """Provide a helper that calls a function and returns its result and Spark input row count."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_input_records(stage_id):
        try:
            return jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        except Py4JJavaError as error:
            # In long sessions the status store evicts skipped stages early; they read no rows.
            if "No stage with id" not in str(error):
                raise
            return 0

    def measure(func, *args):
        first_stage_id = jvm_context.dagScheduler().nextStageId()
        result = func(*args)
        jvm_context.listenerBus().waitUntilEmpty()
        input_records = sum(
            map(
                get_input_records,
                range(first_stage_id, jvm_context.dagScheduler().nextStageId()),
            )
        )
        assert input_records > 0
        return result, input_records

    return measure


@pytest.fixture
def reload(spark):
    def attempt_reload(warehouse, table, sheets=()):
        sheets = create_df(spark, "sheet_rows", sheets)
        return warehouse.attempt("reload", reload_from_sheets, table, sheets, TODAY)

    return attempt_reload


def test_blocked_reload_does_not_scan_order_items(warehouse_with, reload, rows_read):
    warehouse = warehouse_with(
        products=[(1,), (2,)],
        shipments=[(1, 2, 5)],
        order_items=[(item_id, None, 1) for item_id in range(LARGE_ROW_COUNT)],
    )
    receipt, input_records = rows_read(reload, warehouse, "products")
    assert collect_rows(receipt.report("blocked")) == [("products", 2, 1)]
    assert input_records < LARGE_ROW_COUNT


def test_reload_scans_order_items_only_to_rewrite_them(
    warehouse_with, reload, rows_read
):
    warehouse = warehouse_with(
        customers=[(1,)],
        store_orders=[(0, 1), (1, None)],
        order_items=[(item_id, item_id % 2) for item_id in range(LARGE_ROW_COUNT)],
    )
    receipt, input_records = rows_read(reload, warehouse, "customers")
    assert receipt.read("order_items").count() == LARGE_ROW_COUNT // 2
    assert input_records < 2 * LARGE_ROW_COUNT


def test_reload_skips_lookups_in_truncated_table(warehouse_with, reload, rows_read):
    # The contact details are synthetic test data.
    warehouse = warehouse_with(
        customers=[(n, "c", f"e{n}", f"p{n}") for n in range(LARGE_ROW_COUNT)]
    )
    sheets = make_upload_rows(
        1, "customers", "customer_id,name,email,phone,city", "5,Ada,e5,p5,York"
    )
    receipt, input_records = rows_read(reload, warehouse, "customers", sheets)
    assert collect_rows(receipt.read("customers")) == [(5, "Ada", "e5", "p5", "York")]
    assert input_records < 2 * LARGE_ROW_COUNT


def test_reload_finds_reference_at_end_of_table_and_rewrites_only_affected_tables(
    warehouse_with, reload
):
    retained_items = [(item_id, 2) for item_id in range(500)] + [
        (500, None),
        (501, 777),
    ]
    warehouse = warehouse_with(
        customers=[(1,), (1,), (None,)],
        store_orders=[(1, 1), (1, None), (2, 777), (None, 1)],
        order_items=[*retained_items, (502, 1), (502, 1)],
        payments=[(1, 2), (2, None), (3, 777)],
    )
    receipt = reload(warehouse, "customers")
    assert set(receipt.entry.changed) == {"customers", "store_orders", "order_items"}
    assert_same_rows(
        receipt.read("order_items").select("order_item_id", "order_id"), retained_items
    )
    assert_same_rows(receipt.read("store_orders").select("order_id"), [(2,), (None,)])


def test_shortfall_search_scans_only_nearby_movements(spark, configure, rows_read):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    # Each account's balance is too low for its second-to-last movement but exactly covers the last.
    change_expr = "if(id % 100 = 99, -1L, -2L) AS change"
    columns = "id div 100 AS account", "id AS position", change_expr, "197 AS opening"
    movements_df = materialize(spark.range(LARGE_ROW_COUNT).selectExpr(*columns))
    rows, input_records = rows_read(
        lambda: apply_movements(movements_df, "account", "position").collect()
    )
    assert sorted(row.position for row in rows if not row.applied) == [
        *range(98, LARGE_ROW_COUNT, 100)
    ]
    assert len(rows) == LARGE_ROW_COUNT and input_records < 5 * LARGE_ROW_COUNT


def test_reservation_rejects_duplicate_lines_together_at_shortfall_and_admits_null_ids(
    spark, warehouse_with
):
    warehouse = warehouse_with(products=[(1, "p", "c", None, 10), (2, "p", "c")])
    duplicate_lines = [(1, None, 1, 2), (2, None, 1, 4)] * 2
    unique_lines = [
        (None, None, 1, 1),
        (3, None, 1, 1),
        (4, None, None, 9),
        (5, None, 2, 9),
        (6, None, 1),
    ]
    lines_df = create_df(spark, "order_items", duplicate_lines + unique_lines)
    outcomes_df = warehouse.apply("gate", reserve_stock_per_line, lines_df).report(
        "lines"
    )
    assert_same_rows(
        outcomes_df.select("order_item_id", "outcome", "stock_after"),
        [
            (None, "admitted", 9),
            (1, "admitted", 7),
            (1, "admitted", 5),
            (2, "short", 1),
            (2, "short", 1),
            (3, "admitted", 0),
            (4, "admitted", None),
            (5, "admitted", None),
            (6, "invalid", None),
        ],
    )


def test_repair_scans_table_once_for_all_missing_ids(warehouse_with, rows_read):
    warehouse = warehouse_with(
        stores=[(1,)],
        customers=[(1,)],
        store_orders=[
            (order_id, 1 if order_id else 777, 1) for order_id in range(LARGE_ROW_COUNT)
        ],
        order_items=[(1, 1)],
        payments=[(1, 1)],
    )
    receipt, input_records = rows_read(warehouse.apply, "repair", repair_references)
    expected_repair = ("store_orders", 0, "customer_id", 777, False, "quarantined")
    assert collect_rows(receipt.report("repairs")) == [expected_repair]
    assert input_records < 7 * LARGE_ROW_COUNT


def test_repair_keeps_null_foreign_keys_and_reports_duplicate_rows(warehouse_with):
    warehouse = warehouse_with(
        stores=[(1,), (1,), (None,)],
        customers=[(2,)],
        store_orders=[(1, 2, 2), (2, None, None), (None, 1, 1)],
        monthly_sales=[(2, "Jan"), (2, "Jan"), (None, "Jan"), (1, "Jan")],
    )
    receipt = warehouse.apply("repair", repair_references)
    assert_same_rows(
        receipt.report("repairs"),
        [
            ("store_orders", 1, "store_id", 2, False, "cleared"),
            ("store_orders", None, "customer_id", 1, False, "quarantined"),
            *[("monthly_sales", None, "store_id", 2, False, "quarantined")] * 2,
        ],
    )
    trailing_nulls = (None, None, None)
    assert_same_rows(
        receipt.read("store_orders"),
        [(1, 2, None, *trailing_nulls), (2, None, None, *trailing_nulls)],
    )
    quarantined_df = receipt.read(get_quarantine_table_name("store_orders"))
    assert collect_rows(quarantined_df) == [
        (None, 1, 1, *trailing_nulls, "orphan: customer_id")
    ]
    assert_same_rows(
        receipt.read("monthly_sales"), [(None, "Jan", None), (1, "Jan", None)]
    )


def test_distinct_id_audit_finds_all_foreign_key_violations(spark, awkward_dir):
    reader = ExtractReader(spark, awkward_dir)
    expected = set(collect_rows(check_foreign_keys(reader).drop("row_key")))
    assert expected
    assert_same_rows(check_foreign_keys(reader, per_row=False), expected)
