"""Load jobs that validate per row or per batch, regardless of each row's source file."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    expr,
    lit,
    struct,
    substring_index,
    when,
)

from tillhouse.jobs.deletions import vacate_table
from tillhouse.jobs.stock import reserve_stock_batch
from tillhouse.operators.integrity import (
    apply_defaults,
    cast_to_schema,
    find_insert_violations,
    find_stored_violations,
)
from tillhouse.operators.joins import prefiltered_left_join, salted_join
from tillhouse.operators.links import ROOT, resolve_parent_chains
from tillhouse.operators.mentions import (
    VALUE_COLUMNS,
    extract_key_values,
    with_stored_count,
)
from tillhouse.operators.rows import (
    first_per_key,
    last_per_key,
    find_later_duplicates,
    mark_rejected,
    upsert,
)
from tillhouse.operators.sheets import (
    filter_by_target,
    validate_sheet_rows,
    parse_sheet_rows,
    select_table_rows,
)
from tillhouse.schema import (
    CUSTOMERS,
    EMPLOYEES,
    ID,
    KEYED_TABLES,
    ORDER_ITEMS,
    PRODUCTS,
    SHIPMENTS,
    STORE_ORDERS,
    STORED_TABLES,
    STORES,
    SUPPLIERS,
    Table,
    table_named,
)
from tillhouse.scratch import materialize
from tillhouse.sources.warehouse import Refused, Step

MASTER_TABLES = (STORES, EMPLOYEES, SUPPLIERS, CUSTOMERS, PRODUCTS, STORE_ORDERS)

_REJECTED_CONDITION = "outcome IN ('invalid', 'conflict', 'orphan')"


def append_rows(step: Step, table: str, rows: DataFrame, business_date: date) -> None:
    """Append a DataFrame by column name, rejecting the batch on any constraint violation.

    Violations are listed in the ``violations`` report. Omitted columns take their default or null.
    Order lines must also pass the stock availability check.
    """
    table_def = table_named(table, STORED_TABLES)
    rows = materialize(apply_defaults(rows, table_def, business_date))
    if not step.record(
        "violations", find_insert_violations(rows, table_def, step)
    ).isEmpty():
        raise Refused(f"some rows break the rules of {table}")
    if table_def == ORDER_ITEMS:
        reserve_stock_batch(step, cast_to_schema(rows, table_def))
    else:
        step.append(table, cast_to_schema(rows, table_def))


def insert_if_absent(
    step: Step, table: str, rows: DataFrame, order: str, business_date: date
) -> None:
    """Like ``append_rows``, but skip existing keys and keep the lowest ``order`` row per key.

    This makes the load idempotent. Any other violation, such as a duplicate email, still rejects
    the batch.
    """
    key = table_named(table, KEYED_TABLES).key
    keyed_df = rows.withColumn("row_key", col(key).try_cast(ID))
    flagged_df = prefiltered_left_join(
        keyed_df, step.read(table).select(key).toDF("row_key"), "row_key", "found"
    )
    new_rows_df = first_per_key(flagged_df.filter("NOT found"), "row_key", order)
    append_rows(
        step, table, new_rows_df.select(rows.drop(order).columns), business_date
    )


def replace_rows(
    step: Step, table: str, rows: DataFrame, enforce_rules: bool = True
) -> None:
    """Delete all rows of a table and reload it from ``rows``, which must have its columns.

    Delete rules apply even to keys that are reinserted: the delete cascades, nulls out references,
    logs deleted employees, and is rejected if a row is still required by a reference.
    """
    table_def = table_named(table, STORED_TABLES)
    vacate_table(step, table_def)
    step.replace(table, rows.select(*table_def.columns).to(step.read(table).schema))
    if enforce_rules:
        step.forbid(
            "rows that break a rule",
            lambda new_state: find_stored_violations(table_def, new_state),
        )


def load_rows_if_absent(
    step: Step, sheets: DataFrame, business_date: date, strict: bool = False
) -> None:
    """Insert sheet rows missing from the master tables, keeping the first row for each new key.

    The ``outcomes`` report assigns each row the first matching outcome: 'invalid', 'stored' (key
    already exists), 'repeat' (an earlier row has the same key), 'conflict' (email or phone already
    exists or appears in an earlier row), 'orphan' (references a row that is neither stored nor
    inserted) or 'inserted'. Invalid, conflicting and orphaned rows go to ``quarantine``; if
    ``strict``, any such row rejects the whole load.
    """
    sheets = filter_by_target(sheets, *MASTER_TABLES)
    classified_df = _classify_new_rows(step, sheets, MASTER_TABLES, business_date)
    if strict and not classified_df.filter(_REJECTED_CONDITION).isEmpty():
        raise Refused("some rows are invalid, conflicting or orphaned")
    for table in MASTER_TABLES:
        step.append(
            table.name,
            select_table_rows(classified_df.filter("outcome = 'inserted'"), table),
        )


def reload_from_sheets(
    step: Step, table: str, sheets: DataFrame, business_date: date
) -> None:
    """Clear a master table like ``replace_rows``, then load it like ``load_rows_if_absent``."""
    table_def = table_named(table, MASTER_TABLES)
    vacate_table(step, table_def)
    incoming_df = materialize(filter_by_target(sheets, table_def))
    classified_df = _classify_new_rows(
        step, incoming_df, [table_def], business_date, table
    )
    step.replace(
        table,
        select_table_rows(classified_df.filter("outcome = 'inserted'"), table_def),
    )


def _classify_new_rows(
    step: Step,
    sheets: DataFrame,
    tables: Sequence[Table],
    business_date: date,
    truncated_table: str | None = None,
) -> DataFrame:
    """Report and return the parsed rows with their outcomes, treating ``truncated_table`` as empty.

    Outcomes are computed on a narrow DataFrame of the rows' primary, unique and foreign key values.
    """
    raw_df = sheets.select("row_id", "target_table", "header", "cells")
    rows = materialize(
        parse_sheet_rows(raw_df, tables, business_date).drop("names", "faults")
    )
    key_values_df = extract_key_values(
        rows.filter("reason IS NULL"), tables, "row_id", "target_table"
    )
    needs_lookup = ~substring_index("domain", ".", 1).eqNullSafe(truncated_table)
    counts_df = with_stored_count(key_values_df.filter(needs_lookup), step, "row_id")
    if truncated_table:
        counts_df = counts_df.unionByName(
            key_values_df.filter(~needs_lookup).selectExpr("*", "0L stored_count")
        )
    key_values_df = materialize(
        counts_df.select(
            "row_id",
            *VALUE_COLUMNS,
            expr(
                "if(offered, if(domain = target_table, 'key', 'contact'), 'link') AS role"
            ),
            (col("stored_count") > 0).alias("stored"),
        )
    )
    # Unique values must not be stored or used by an earlier row. A duplicate key excludes its row.
    keys_df = key_values_df.filter("role = 'key'")
    first_keys_df = (
        keys_df.filter("NOT stored")
        .groupBy(VALUE_COLUMNS)
        .agg(F.min("row_id").alias("row_id"))
    )
    contacts_df = key_values_df.filter("role = 'contact'").join(
        first_keys_df, "row_id", "left_semi"
    )
    conflicts_df = contacts_df.filter("stored").unionByName(
        find_later_duplicates(contacts_df, VALUE_COLUMNS, "row_id")
    )
    candidates_df = materialize(
        mark_rejected(
            _with_null_outcome(first_keys_df), conflicts_df, "row_id", "conflict"
        )
    )
    references_df = key_values_df.filter("role = 'link' AND NOT stored")
    outcomes_df = _resolve_references(candidates_df, references_df).union(
        keys_df.filter("stored").select("row_id", lit("stored"))
    )
    outcome = expr("coalesce(outcome, if(reason IS NULL, 'repeat', 'invalid'))")
    classified_df = step.record(
        "outcomes",
        rows.join(outcomes_df, "row_id", "left").withColumn("outcome", outcome),
    )
    rejected_df = classified_df.filter(_REJECTED_CONDITION).select(
        "row_id", "outcome", "reason"
    )
    step.report("quarantine", sheets.join(rejected_df, "row_id"))
    return classified_df


def _resolve_references(
    candidates_df: DataFrame, references_df: DataFrame
) -> DataFrame:
    """Return each candidate's row_id and outcome, given the references to rows not yet stored.

    A reference resolves if it points to a candidate with a null outcome. New employees may report
    to other new employees, so they are also orphans if a reference higher up their management
    chain is unresolved. A chain that ends at a stored manager or forms a cycle is valid.
    """
    targets_df = candidates_df.filter("outcome IS NULL").selectExpr(
        *VALUE_COLUMNS, "row_id AS named"
    )
    nodes_df = materialize(
        salted_join(
            references_df, targets_df, VALUE_COLUMNS, "left", spread_by="row_id"
        )
        .groupBy(col("row_id").alias("node"))
        .agg(
            expr("bool_or(named IS NULL) AS dangling"),
            F.max(when(col("domain") == EMPLOYEES.name, col("named"))).alias("parent"),
        )
    )
    # Rows with dangling references are the only roots, so a chain that reaches a root is orphaned.
    chains_df = nodes_df.filter("dangling OR parent IS NOT NULL")
    resolved_df = resolve_parent_chains(
        chains_df.selectExpr("node", "if(dangling, NULL, parent) AS parent")
    )
    return candidates_df.join(
        resolved_df.withColumnRenamed("node", "row_id"), "row_id", "left"
    ).selectExpr(
        "row_id",
        f"coalesce(outcome, if(ending = '{ROOT}', 'orphan', 'inserted')) AS outcome",
    )


def _with_null_outcome(rows: DataFrame) -> DataFrame:
    return rows.withColumn("outcome", lit(None).cast("string"))


def replace_shipments(
    step: Step, sheets: DataFrame, business_date: date, strict: bool = False
) -> None:
    """Overwrite the shipments table with the uploaded delivery sheets.

    Keeps the first valid row per shipment_id. Invalid and duplicate rows go to ``quarantine`` with
    a reason; if ``strict``, any such row rejects the whole load.
    """
    rows = validate_sheet_rows(sheets, SHIPMENTS, step, business_date)
    valid_df = rows.filter("reason IS NULL")
    duplicates_df = find_later_duplicates(valid_df, SHIPMENTS.key, "row_id").withColumn(
        "reason", lit("repeat")
    )
    rejected_df = rows.filter("reason IS NOT NULL").unionByName(duplicates_df)
    step.report("quarantine", quarantined(sheets, rejected_df))
    if strict and not rejected_df.isEmpty():
        raise Refused("some shipment rows break a rule")
    deduplicated_df = first_per_key(
        valid_df.select(*SHIPMENTS.columns, "row_id"), SHIPMENTS.key, "row_id"
    )
    step.replace("shipments", deduplicated_df.drop("row_id"))


def upsert_product_sheets(step: Step, sheets: DataFrame, business_date: date) -> None:
    """Upsert uploaded price lists into products, using the last valid row for each product.

    Only the columns in that row's header are overwritten, and blank cells become null. The
    ``changes`` report lists the products that were 'inserted' or 'updated', excluding no-op
    updates. Invalid rows go to ``quarantine``.
    """
    rows = validate_sheet_rows(sheets, PRODUCTS, step, business_date)
    step.report("quarantine", quarantined(sheets, rows.filter("reason IS NOT NULL")))
    key, *attributes = PRODUCTS.columns
    products_df = step.read("products")
    latest_df = materialize(last_per_key(rows.filter("reason IS NULL"), key, "row_id"))
    existing_df = products_df.join(latest_df, key, "left_semi").select(
        key, struct(*attributes).alias("old")
    )
    merged_columns = {
        name: when(array_contains("names", name), col(name)).otherwise(
            col(f"old.{name}")
        )
        for name in attributes
    }
    change_type = when(col("old").isNull(), "inserted").when(
        ~col("old").eqNullSafe(struct(*attributes)), "updated"
    )
    changes_df = step.record(
        "changes",
        latest_df.join(existing_df, key, "left")
        .withColumns(merged_columns)
        .select(*PRODUCTS.columns, change_type.alias("change_type"))
        .dropna(subset="change_type"),
    )
    step.replace("products", upsert(products_df, changes_df.drop("change_type"), key))


def quarantined(sheets: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the original sheet rows for ``rejected_df`` (row_id, reason), for correction."""
    return sheets.join(rejected_df.select("row_id", "reason"), "row_id")
