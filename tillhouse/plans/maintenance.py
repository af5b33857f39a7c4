"""Periodic maintenance pipelines: updates, deletions and master table reloads."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from tillhouse.jobs import deletions, row_loads, tables, updates
from tillhouse.operators.rows import diff_cells, union_all
from tillhouse.plans.run import Run
from tillhouse.reports.audits import count_rows
from tillhouse.schema import (
    CUSTOMERS,
    DATE,
    EMPLOYEES,
    ORDER_ITEMS,
    PAYMENTS,
    PRODUCTS,
    STORE_ORDERS,
    STORED_TABLES,
    Table,
    table_named,
)
from tillhouse.sources.requests import select_requests
from tillhouse.sources.warehouse import Warehouse

RELOADED_TABLES = ("stores", "employees", "suppliers", "customers", "products")

_PURGED_TABLES = (CUSTOMERS, STORE_ORDERS, ORDER_ITEMS, PAYMENTS)


def run_data_updates(
    warehouse: Warehouse, feed: DataFrame, shipments: DataFrame, business_date: date
) -> Run:
    """Reprice electronics, backfill hire dates, raise tenured salaries and apply ``shipments``.

    The run stops at the first rejected step. Rerunning it for the same date applies only the
    remaining steps. Use ``get_updated_cells`` to list the changes.
    """
    run = Run(warehouse, f"updates-{business_date}")
    if not run.attempt("reprice", updates.reprice_category, changes_only=True):
        return run
    run.apply(
        "add_hire_date", tables.add_column_if_absent, "employees", "hire_date", DATE
    )
    corrections = select_requests(feed, "set_hire_date")
    raise_salaries = partial(updates.raise_tenured_salaries, corrections=corrections)
    if not run.attempt("raise", raise_salaries, business_date, changes_only=True):
        return run
    run.apply(
        "shipments", row_loads.replace_rows, "shipments", shipments, enforce_rules=False
    )
    run.attempt("restock", updates.apply_shipments, changes_only=True)
    return run


def get_updated_cells(run: Run) -> DataFrame:
    """Return the product and employee cells that differ between the start and end of a run."""
    *_, final_snapshot = run.receipts.values()
    return union_all(
        diff_cells(
            run.before.read(table.name), final_snapshot.read(table.name), table.key
        ).select(lit(table.name).alias("table_name"), "*")
        for table in (PRODUCTS, EMPLOYEES)
    )


def run_data_deletions(
    warehouse: Warehouse, feed: DataFrame, business_date: date
) -> Run:
    """Purge inactive customers, delete the requested orders and truncate the employee audit log.

    Rerunning it for the same date applies only the remaining steps. Use ``summarize_deletions``
    to get the deleted row counts.
    """
    run = Run(warehouse, f"deletions-{business_date}")
    run.apply("purge", deletions.purge_inactive_customers, business_date)
    run.apply("orders", deletions.delete_orders, select_requests(feed, "delete_order"))
    run.apply("audit_log", tables.truncate_table, "employee_audit")
    return run


def summarize_deletions(run: Run) -> DataFrame:
    """Return row counts per table: before the run, purged, deleted on request, and after."""

    def count_deleted_rows(
        step: str, root_table: Table, count_column: str
    ) -> DataFrame:
        outcomes_df = run.receipts[step].report("outcomes")
        root_count_expr = f"bigint(outcome = 'deleted') AS {root_table.name}_rows"
        counts_df = outcomes_df.selectExpr("*", root_count_expr)
        columns = [
            f"{t.name}_rows"
            for t in _PURGED_TABLES
            if f"{t.name}_rows" in counts_df.columns
        ]
        totals_df = counts_df.agg(
            *(F.sum(column).alias(column.removesuffix("_rows")) for column in columns)
        )
        return totals_df.unpivot([], None, "table_name", count_column)

    return (
        count_rows(run.receipts["orders"], _PURGED_TABLES)
        .join(
            count_deleted_rows("purge", CUSTOMERS, "rows_purged"), "table_name", "left"
        )
        .join(
            count_deleted_rows("orders", STORE_ORDERS, "rows_deleted"),
            "table_name",
            "left",
        )
        .fillna(0)
        .selectExpr(
            "table_name",
            "rows_purged + rows_deleted + row_count AS rows_before",
            "rows_purged",
            "rows_deleted",
            "row_count AS rows_after",
        )
    )


def reload_master_tables(
    warehouse: Warehouse,
    sheets: DataFrame,
    business_date: date,
    table_names: Iterable[str] = RELOADED_TABLES,
) -> Run:
    """Truncate and reload the given master tables from uploaded ``sheets``, parent tables first.

    Each reload sees the result of the previous one and enforces all ON DELETE rules. A blocked
    reload changes nothing and does not stop the others. Use ``summarize_reloads`` for a summary.
    """
    selected_tables = {
        table_named(name, row_loads.MASTER_TABLES) for name in table_names
    }
    run = Run(warehouse, f"reload-{business_date}")
    for table in filter(selected_tables.__contains__, row_loads.MASTER_TABLES):
        run.settle(
            table.name, row_loads.reload_from_sheets, table.name, sheets, business_date
        )
    return run


def summarize_reloads(run: Run) -> DataFrame:
    """Return each table's reload outcome and row counts: before, deleted, inserted and after."""
    *_, final_snapshot = run.before, *run.receipts.values()
    table_name, rows_before, rows_after = map(
        col, ("table_name", "rows_before", "rows_after")
    )
    outcome = when(table_name.isin([*run.refusals]), "refused").when(
        table_name.isin([*run.receipts]), "reloaded"
    )
    # Parent tables are reloaded first, so later cascades never delete from a reloaded table.
    # Of the other tables, only the audit log can gain rows.
    row_increase = greatest(rows_after - rows_before, lit(0))
    rows_inserted = when(outcome == "reloaded", rows_after).otherwise(row_increase)
    return (
        count_rows(run.before, STORED_TABLES)
        .toDF("table_name", "rows_before")
        .join(
            count_rows(final_snapshot, STORED_TABLES).toDF("table_name", "rows_after"),
            "table_name",
        )
        .select(
            table_name,
            outcome.alias("outcome"),
            rows_before,
            (rows_before + rows_inserted - rows_after).alias("rows_deleted"),
            rows_inserted.alias("rows_inserted"),
            rows_after,
        )
    )
