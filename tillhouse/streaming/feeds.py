"""Streaming jobs that process requests and uploads with the same rules as the batch jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.jobs.applied import mark_applied, filter_unapplied_requests
from tillhouse.jobs.customers import UPDATE_ORDER, has_valid_details
from tillhouse.jobs.deletions import log_leavers
from tillhouse.jobs.partitions import merge_partitions
from tillhouse.jobs.row_loads import quarantined
from tillhouse.jobs.stock import get_closing_stock, resolve_stock_requests, set_stock
from tillhouse.operators.joins import (
    prefiltered_left_join,
    filter_to_key_range,
    without,
)
from tillhouse.operators.rows import first_per_key, last_per_key, upsert
from tillhouse.operators.sheets import filter_by_target, validate_sheet_rows
from tillhouse.schema import CUSTOMERS, MAX_STOCK, PAYMENTS, SHEET_ROWS
from tillhouse.scratch import materialize
from tillhouse.sources.requests import select_requests
from tillhouse.sources.warehouse import Step, Warehouse
from tillhouse.streaming.sink import create_output_tables, start_warehouse_stream

SURPLUS_STOCK = "surplus_stock"
STOCK_DECISIONS = "stock_decisions"
LATEST_CUSTOMER_DETAILS = "latest_customer_details"
REJECTED_UPDATES = "refused_customer_updates"
PAYMENT_SOURCES = "payment_sources"
REJECTED_PAYMENTS = "refused_payment_rows"


def reserve_stock(
    warehouse: Warehouse,
    feed: DataFrame,
    interval: str | None = None,
    ceiling: int = MAX_STOCK,
) -> StreamingQuery:
    """Resolve sales and restocks against current stock, and append to ``stock_decisions``.

    Each micro-batch updates stock in the products table atomically with its decisions, so
    streaming and batch jobs share one source of truth. Unlike per-key streaming state, a table
    also lets a hot product be processed by multiple tasks. Redelivered requests are deduplicated.

    A restock that would take stock above ``ceiling`` is rejected. If ``ceiling`` exceeds the stock
    column's maximum, the overflow is stored in ``surplus_stock``.
    """
    track_surplus = ceiling > MAX_STOCK

    def apply_stock_requests(step: Step, batch_df: DataFrame) -> None:
        stock_df = _read_pruned_table(step, "products", batch_df, "product_id")
        if track_surplus:
            stock_df = stock_df.join(step.read(SURPLUS_STOCK), "product_id", "left")
            stock_df = stock_df.selectExpr(
                "product_id", "stock + coalesce(units, 0) AS stock"
            )
        pending_df = filter_unapplied_requests(step, batch_df).distinct()
        decisions_df = materialize(
            resolve_stock_requests(stock_df, pending_df, ceiling)
        )
        step.append(STOCK_DECISIONS, decisions_df)
        mark_applied(step, decisions_df)
        closing_stock_df = get_closing_stock(decisions_df)
        set_stock(
            step,
            closing_stock_df.selectExpr(
                "product_id", f"least(stock, {MAX_STOCK}) AS stock"
            ),
        )
        if track_surplus:
            surplus_df = closing_stock_df.selectExpr(
                "product_id", f"stock - {MAX_STOCK} AS units"
            )
            surplus_df = upsert(step.read(SURPLUS_STOCK), surplus_df, "product_id")
            step.replace(SURPLUS_STOCK, surplus_df.filter("units > 0"))

    output_schemas = {
        SURPLUS_STOCK: "product_id bigint, units bigint",
        STOCK_DECISIONS: (
            "request_id bigint, kind string, product_id bigint, change bigint, outcome string,"
            " stock_after bigint"
        ),
    }
    create_output_tables(warehouse, STOCK_DECISIONS, output_schemas)
    requests_df = select_requests(feed, "order_line", "add_stock")
    return start_warehouse_stream(
        warehouse, STOCK_DECISIONS, requests_df, apply_stock_requests, interval
    )


def audit_employee_deletions(
    warehouse: Warehouse, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append a row to ``employee_audit`` for each existing employee's first delete request."""

    def log_deletions(step: Step, batch_df: DataFrame) -> None:
        audit_df = _read_pruned_table(step, "employee_audit", batch_df, "employee_id")
        log_leavers(
            step, without(batch_df, audit_df, "employee_id", spread_by="request_id")
        )

    requests_df = select_requests(feed, "delete_employee")
    return start_warehouse_stream(
        warehouse, "employee_audit", requests_df, log_deletions, interval
    )


def track_customer_updates(
    warehouse: Warehouse, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert each existing customer's latest requested details into ``latest_customer_details``.

    An older request never overwrites a newer one, regardless of arrival order. Requests with a
    missing or overlong value are deduplicated and appended to ``refused_customer_updates``.
    """

    def merge_updates(step: Step, batch_df: DataFrame) -> None:
        key = "customer_id"
        latest_df = last_per_key(
            batch_df.filter(has_valid_details()), key, UPDATE_ORDER
        )
        accepted_df = materialize(
            latest_df.join(
                _read_pruned_table(step, "customers", batch_df, key), key, "semi"
            )
        )

        def merge_latest(existing_df: DataFrame) -> DataFrame:
            return last_per_key(existing_df.unionByName(accepted_df), key, UPDATE_ORDER)

        merge_partitions(step, LATEST_CUSTOMER_DETAILS, key, accepted_df, merge_latest)
        rejected_df = batch_df.filter(~has_valid_details()).distinct()
        already_rejected_df = _read_pruned_table(
            step, REJECTED_UPDATES, batch_df, "request_id"
        )
        step.append(
            REJECTED_UPDATES,
            rejected_df.join(already_rejected_df, "request_id", "left_anti"),
        )

    schema = f"{CUSTOMERS.ddl}, request_id bigint, requested_at timestamp_ntz"
    create_output_tables(
        warehouse,
        LATEST_CUSTOMER_DETAILS,
        {LATEST_CUSTOMER_DETAILS: schema, REJECTED_UPDATES: schema},
    )
    requests_df = select_requests(feed, "update_customer").select(
        *CUSTOMERS.columns, *UPDATE_ORDER
    )
    return start_warehouse_stream(
        warehouse, LATEST_CUSTOMER_DETAILS, requests_df, merge_updates, interval
    )


def load_payments(
    warehouse: Warehouse,
    sheets: DataFrame,
    business_date: date | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append uploaded payment rows to ``payments``, deduplicating on payment_id.

    The first valid row for each ID is inserted, and its row_id is recorded in ``payment_sources``.
    Malformed and orphaned rows are quarantined in ``refused_payment_rows`` with a reason. Sheets
    without dates default to ``business_date``, or to the batch's processing date if that is unset.
    """

    def insert_payments(step: Step, batch_df: DataFrame) -> None:
        validated_df = validate_sheet_rows(
            batch_df, PAYMENTS, step, business_date or date.today()
        )
        valid_df = validated_df.filter("reason IS NULL").select(
            *PAYMENTS.columns, "row_id"
        )
        deduped_df = first_per_key(valid_df, "payment_id", "row_id")
        existing_ids_df = _read_pruned_table(
            step, "payments", valid_df, "payment_id"
        ).select("payment_id")
        new_df = materialize(
            prefiltered_left_join(
                deduped_df, existing_ids_df, "payment_id", "found"
            ).filter("NOT found")
        )
        step.append("payments", new_df)
        step.append(PAYMENT_SOURCES, new_df)
        step.append(
            REJECTED_PAYMENTS,
            quarantined(batch_df, validated_df.filter("reason IS NOT NULL")),
        )

    output_schemas = {
        PAYMENT_SOURCES: "payment_id bigint, row_id bigint",
        REJECTED_PAYMENTS: f"{SHEET_ROWS.ddl}, reason string",
    }
    create_output_tables(warehouse, PAYMENT_SOURCES, output_schemas)
    return start_warehouse_stream(
        warehouse,
        PAYMENT_SOURCES,
        filter_by_target(sheets, PAYMENTS),
        insert_payments,
        interval,
    )


def _read_pruned_table(
    step: Step, table: str, batch_df: DataFrame, key: str
) -> DataFrame:
    """Read a table, filtered to the key range of ``batch_df``."""
    return filter_to_key_range(step.read(table), batch_df, key)
