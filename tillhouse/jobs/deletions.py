"""Delete rows and cascade the deletes to their dependent rows.

Requests may contain duplicate keys or keys that match no row. Each requested row is handled
independently, so a refused or blocked row doesn't affect the others. Deleting order lines does not
restore stock. Every job that deletes an employee records the deletion in the audit table.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, localtimestamp, min_by, when

from tillhouse.operators.cascade import (
    DeleteImpact,
    find_affected_references,
    apply_delete_impact,
    compute_delete_impact,
)
from tillhouse.operators.joins import matching, prefiltered_left_join, intersect_keys
from tillhouse.operators.ordering import assign_sequential_keys, get_max_key
from tillhouse.operators.rows import mark_rejected, union_all
from tillhouse.reports.customers import (
    INACTIVE_AFTER_YEARS,
    OPEN_ORDER_CONDITION,
    inactive_customers,
)
from tillhouse.schema import (
    CUSTOMERS,
    EMPLOYEE_AUDIT,
    EMPLOYEES,
    KEYED_TABLES,
    RESTRICT,
    STORE_ORDERS,
    STORES,
    SUPPLIERS,
    Table,
    table_named,
)
from tillhouse.scratch import materialize, materialize_all
from tillhouse.sources.extracts import TableProvider
from tillhouse.sources.warehouse import Refused, Step


def delete_rows(
    step: Step, table: Table, requests: DataFrame, protected: DataFrame | None = None
) -> DataFrame:
    """Cascade-delete the rows whose key is in ``requests`` and not in ``protected``.

    Returns the deleted keys. The ``outcomes`` report has one row per requested key: its outcome
    ('unknown', 'refused' if protected, 'blocked' or 'deleted'), the number of blocking_rows that
    prevent the delete, and ``<table>_rows``: how many rows of each dependent table were deleted or
    had their foreign key set to null.
    """
    key = table.key
    requested_keys_df = requests.select(key).dropna().distinct()
    validated_df = prefiltered_left_join(
        requested_keys_df, step.read(table.name).select(key), key, "found"
    ).select(key, when(~col("found"), "unknown").alias("outcome"))
    if protected is not None:
        validated_df = mark_rejected(
            validated_df,
            intersect_keys(protected, requested_keys_df, key),
            key,
            "refused",
        )
    deleted_df = _delete_eligible_keys(step, table, materialize(validated_df))
    if table == EMPLOYEES:
        log_leavers(
            step, requests if protected is None else matching(requests, deleted_df, key)
        )
    return deleted_df


def delete_orders(step: Step, requests: DataFrame) -> None:
    """Delete orders with their lines and payments, and verify that no orphaned lines remain."""
    deleted_df = delete_rows(step, STORE_ORDERS, requests)
    step.forbid(
        "lines of a deleted order",
        lambda snapshot: intersect_keys(
            snapshot.read("order_items"), deleted_df, "order_id"
        ),
    )


def delete_customers_without_orders(step: Step, requests: DataFrame) -> None:
    """Delete the requested customers, rejecting any who have orders."""
    delete_rows(step, CUSTOMERS, requests, protected=step.read("store_orders"))


def delete_settled_customers(
    step: Step, requests: DataFrame, open_if: Column | str = OPEN_ORDER_CONDITION
) -> None:
    """Delete the requested customers and their orders, rejecting any who have an open order."""
    delete_rows(
        step, CUSTOMERS, requests, protected=step.read("store_orders").filter(open_if)
    )


def delete_suppliers(step: Step, requests: DataFrame) -> None:
    """Delete suppliers, cascading to products and order lines. Shipments block the delete."""
    delete_rows(step, SUPPLIERS, requests)


def close_stores(step: Step, requests: DataFrame) -> None:
    """Delete stores and null their employees' and orders' store. Reported sales block the delete."""
    delete_rows(step, STORES, requests)


def purge_inactive_customers(
    step: Step,
    business_date: date,
    years: int = INACTIVE_AFTER_YEARS,
    cautious: bool = False,
    spared: DataFrame | None = None,
) -> None:
    """Delete customers with no orders in the last ``years`` years, along with their older orders.

    If ``cautious``, nothing is deleted when any recent order has no customer. Customers in
    ``spared`` are always retained. Reports ``outcomes`` as ``delete_rows`` does, plus each
    last_order_date, records the ``customers_purged`` count, and verifies against the written
    tables that no customers eligible for purging remain.
    """

    def find_purge_candidates(provider: TableProvider) -> DataFrame:
        inactive_df = inactive_customers(
            provider.read("customers"),
            provider.read("store_orders"),
            business_date,
            years,
            cautious,
        )
        return (
            inactive_df
            if spared is None
            else inactive_df.join(spared, "customer_id", "left_anti")
        )

    candidates_df = materialize(
        find_purge_candidates(step).withColumn("outcome", lit(None).cast("string"))
    )
    step.note(
        customers_purged=_delete_eligible_keys(step, CUSTOMERS, candidates_df).count()
    )
    step.forbid("inactive customers", find_purge_candidates)


def cascade_deletes(step: Step, requests: Mapping[str, DataFrame]) -> None:
    """Delete from several tables in one cascade; ``requests`` maps table names to keys to delete.

    Each table is rewritten at most once, even if several cascade paths reach it. The ``deleted``
    report lists every deleted row, and ``refused`` lists the requested rows blocked by a reference.
    """
    tables = [table_named(name, KEYED_TABLES) for name in requests]
    existing_key_dfs = [
        matching(step.read(t.name).select(t.key), requests[t.name], t.key)
        for t in tables
    ]
    impact = compute_delete_impact(
        step, dict(zip(tables, materialize_all(*existing_key_dfs))), list_all=True
    )
    step.report(
        "refused", impact.blocked.toDF("table_name", "row_key", "blocking_rows")
    )
    deleted_dfs = (
        df.select(lit(name), "row_key") for name, df in impact.doomed.items()
    )
    all_deleted_df = union_all(df.toDF("table_name", "row_key") for df in deleted_dfs)
    step.report("deleted", all_deleted_df.distinct())
    _apply_delete_impact(step, impact)
    if EMPLOYEES in tables:
        log_leavers(step, requests[EMPLOYEES.name])


def vacate_table(step: Step, table: Table) -> None:
    """Cascade a delete of every row in ``table`` to the other tables, ahead of a full reload.

    If a reference blocks any of the deletes, the step is rejected; see the ``blocked`` report.
    """
    if not any(find_affected_references(table)):
        return
    keys_df = step.read(table.name).select(table.key)
    impact = compute_delete_impact(step, {table: keys_df}, all_or_nothing=True)
    if not impact.doomed:
        step.report(
            "blocked", impact.blocked.toDF("table_name", "row_key", "blocking_rows")
        )
        raise Refused(f"some rows of {table.name} are still needed")
    for name, df in apply_delete_impact(step, impact, skip=table.name).items():
        step.replace(name, df)
    if table == EMPLOYEES:
        log_leavers(step, keys_df)


def delete_employees_with_audit(step: Step, requests: DataFrame) -> None:
    """Delete employees, log each in the audit table, and null their direct reports' manager."""
    delete_rows(step, EMPLOYEES, requests)


def log_leavers(step: Step, requests: DataFrame) -> None:
    """Append each requested employee's stored row to the audit table, dated by their first request.

    Requests with only employee_ids use the current timestamp. Audit ids increase monotonically,
    even after the audit table is truncated.
    """
    if "request_id" not in requests.columns:
        default_columns = {
            "request_id": col("employee_id"),
            "requested_at": localtimestamp(),
        }
        requests = requests.withColumns(default_columns)
    first_requests_df = requests.groupBy("employee_id").agg(
        F.min("request_id").alias("request_id"),
        min_by("requested_at", "request_id").alias("deleted_at"),
    )
    audit_df = materialize(
        step.read("employees").join(first_requests_df, "employee_id")
    )
    audit_table = EMPLOYEE_AUDIT.name
    max_id = get_max_key(
        step.read(audit_table), "audit_id", step.highest_issued_id(audit_table)
    )
    step.append(
        audit_table, assign_sequential_keys(audit_df, "request_id", "audit_id", max_id)
    )
    step.issue_ids(audit_table, max_id + audit_df.count())


def _delete_eligible_keys(
    step: Step, table: Table, candidates_df: DataFrame
) -> DataFrame:
    """Delete the unblocked keys in ``candidates_df`` whose outcome is null, and return them."""
    impact = compute_delete_impact(
        step, {table: candidates_df.filter("outcome IS NULL")}
    )
    _, effects_df, blocked_df = impact
    dependents_df = effects_df.filter(
        "table_name != origin_table OR column_name IS NOT NULL"
    )
    count_exprs = {
        f"{child.name}_rows": F.sum(when(col("table_name") == child.name, col("rows")))
        for child, field in find_affected_references(table)
        if field.on_delete != RESTRICT
    }
    key = col("origin_key").alias(table.key)
    outcomes_df = candidates_df.join(
        blocked_df.select(key, "blocking_rows"), table.key, "left"
    )
    if count_exprs:
        affected_counts_df = dependents_df.groupBy(key).agg(
            *(count_exprs[name].alias(name) for name in count_exprs)
        )
        outcomes_df = outcomes_df.join(affected_counts_df, table.key, "left")
    outcome = expr("coalesce(outcome, if(blocking_rows > 0, 'blocked', 'deleted'))")
    outcomes_df = outcomes_df.withColumn("outcome", outcome).fillna(
        0, ["blocking_rows", *count_exprs]
    )
    step.report("outcomes", outcomes_df)
    _apply_delete_impact(step, impact)
    return candidates_df.filter("outcome IS NULL").join(
        blocked_df.select(key), table.key, "left_anti"
    )


def _apply_delete_impact(step: Step, impact: DeleteImpact) -> None:
    for name, df in apply_delete_impact(step, impact).items():
        step.replace(name, df)
