"""Nightly close pipeline: apply pending uploads and requests in dependency order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillhouse.jobs import customers, deletions, exports, file_loads, stock, updates
from tillhouse.jobs.applied import mark_applied, filter_unapplied_requests
from tillhouse.plans.run import Run
from tillhouse.reports import lookups
from tillhouse.sources.requests import (
    select_delete_requests,
    select_requests,
    select_deduplicated_requests,
)
from tillhouse.sources.warehouse import Receipt, Step, Warehouse

# Files load in stages because they may reference rows loaded earlier in the same run.
_PARENT_TABLES = ("stores", "suppliers", "customers")
_CHILD_TABLES = ("employees", "products", "store_orders")
_ORDER_LINE_TABLES = ("order_items",)

_STOCK_REQUEST_KINDS = ("order_line", "add_stock")


def nightly_close(
    warehouse: Warehouse,
    sheets: DataFrame,
    feed: DataFrame,
    business_date: date,
    year_end: bool = False,
) -> Run:
    """Apply one night's uploaded ``sheets`` and request ``feed``, then refresh the exports.

    Parent tables load first, and new shipments are added to stock before order lines consume it.
    Requests are applied next, with deletes last, and lookups run against the final table state.
    A ``year_end`` close also reprices products, raises tenured salaries and purges inactive
    customers, except those added during this run.

    To resume an interrupted run, call it again with the same arguments; completed steps are
    skipped. A rejected update changes nothing, does not block other steps and is not retried; it
    appears in ``Run.log``. Requests already processed by an earlier close have no effect.
    """
    run = Run(warehouse, f"close-{business_date}")
    _load_files(run, sheets, business_date)

    run.apply(
        "stock_requests",
        stock.apply_stock_requests,
        select_deduplicated_requests(feed, *_STOCK_REQUEST_KINDS),
    )
    pending_df = filter_unapplied_requests(
        run.before, feed.filter(~col("kind").isin(*_STOCK_REQUEST_KINDS))
    )
    run.apply("customer_requests", customers.merge_customer_requests, pending_df)
    run.apply(
        "hire_dates",
        updates.backfill_hire_dates,
        select_requests(pending_df, "set_hire_date"),
    )
    if year_end:
        run.settle("reprice", updates.reprice_category)
        run.settle("raise", updates.raise_tenured_salaries, business_date)

    employee_deletes_df = select_requests(pending_df, "delete_employee")
    run.apply("leavers", deletions.delete_employees_with_audit, employee_deletes_df)
    delete_requests_df = select_delete_requests(
        pending_df, "store_orders", "products", "suppliers", "stores"
    )
    run.apply("deletes", deletions.cascade_deletes, delete_requests_df)
    if year_end:
        existing_customers_df = run.before.read("customers")
        new_customers_df = warehouse.read("customers").join(
            existing_customers_df, "customer_id", "left_anti"
        )
        run.apply(
            "purge",
            deletions.purge_inactive_customers,
            business_date,
            spared=new_customers_df,
        )

    run.apply("requests_done", mark_applied, pending_df)
    run.apply("lookups", _process_lookup_requests, feed)
    run.apply("exports", exports.export_reports)
    return run


def _load_files(run: Run, sheets: DataFrame, business_date: date) -> None:
    def load_stage(step: str, condition: Column) -> Receipt:
        return run.apply(
            step, file_loads.load_files, sheets.filter(condition), business_date
        )

    target = col("target_table")
    load_stage("load_parents", target.isin(*_PARENT_TABLES))
    load_stage("load_children", target.isin(*_CHILD_TABLES))
    others_result = load_stage(
        "load_others",
        ~target.isin(*_PARENT_TABLES, *_CHILD_TABLES, *_ORDER_LINE_TABLES),
    )
    shipment_rows_df = others_result.report("rows").filter(target == "shipments")
    new_shipments_df = others_result.read("shipments").join(
        shipment_rows_df, col("shipment_id") == col("row_key"), "left_semi"
    )
    run.apply("restock", updates.add_product_stock, new_shipments_df)
    load_stage("load_order_lines", target.isin(*_ORDER_LINE_TABLES))


def _process_lookup_requests(step: Step, feed: DataFrame) -> None:
    """Write one report per read-only request kind, named after that kind."""
    handlers = {
        "get_customer": (lookups.find_customers_by_id, "customers"),
        "find_customer": (lookups.find_customers_by_name, "customers"),
        "get_orders": (lookups.order_history, "store_orders"),
        "get_stock": (lookups.product_stock, "products"),
    }
    for kind, (handler, table) in handlers.items():
        step.report(
            kind, handler(step.read(table), select_deduplicated_requests(feed, kind))
        )
