"""Append typed rows in atomic batches and report every constraint violation."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from tillhouse.jobs.stock import decrement_stock, get_tracked_stock
from tillhouse.operators.admission import find_rejected_tickets
from tillhouse.operators.integrity import apply_defaults
from tillhouse.operators.joins import add_match_flag, salted_join, without
from tillhouse.operators.mentions import (
    VALUE_COLUMNS,
    get_key_domain,
    key_value_sql,
    with_stored_count,
)
from tillhouse.operators.ordering import with_running_total
from tillhouse.operators.rows import union_all
from tillhouse.schema import KEYED_TABLES, MONEY, ORDER_ITEMS, Field, Table, table_named
from tillhouse.scratch import materialize
from tillhouse.sources.warehouse import Step

_ROW_KEY = ["row_id", "batch_id"]
# Violations are sorted by kind in this order, then by column position.
_VIOLATION_KINDS = "missing stored repeated unknown negative low long overflow unconvertible short".split()


def append_batches(
    step: Step, table: str, rows: DataFrame, business_date: date
) -> None:
    """Append ``rows`` (row_id, batch_id, values by column name) in batch_id order.

    Omitted columns get their default or null, money is rounded to cents, and a column that is not
    in the table schema is an error. Order lines are also checked against available stock. A batch
    with any violation is rejected and reserves no keys or stock, so a corrected copy can load.

    The ``rows`` report contains each row's ids, its key, whether it was ``appended``, and its
    ``violations``, such as "stored_key,unknown_store,negative_amount". A key also counts as stored
    if an earlier appended batch contains it, and as repeated if it is duplicated within its batch.
    """
    table_def = table_named(table, KEYED_TABLES)
    needs_stock_check = table_def == ORDER_ITEMS
    validation_def = table_def.requiring("quantity") if needs_stock_check else table_def
    typed_df = materialize(
        apply_defaults(rows, table_def, business_date, keep=_ROW_KEY).select(
            *_ROW_KEY,
            *(col(field.name).try_cast(field.type) for field in table_def.fields),
            array_compact(array(*_build_row_violations(validation_def))).alias(
                "faults"
            ),
        )
    )
    key_values_df = _explode_key_values(typed_df, table_def)
    violations_df = materialize(
        _find_key_violations(step, key_values_df).union(
            typed_df.select(*_ROW_KEY, explode("faults"))
        )
    )
    new_keys_df = key_values_df.filter("offered")
    claims_df = new_keys_df.selectExpr(
        "batch_id", *VALUE_COLUMNS, "1L AS amount", "1L AS capacity"
    )
    if needs_stock_check:
        demand_df = _compute_stock_demand(step, typed_df)
        claims_df = claims_df.unionByName(demand_df.drop("product_id"))
    conflicts_df = find_rejected_tickets(
        without(claims_df, violations_df, "batch_id", VALUE_COLUMNS),
        "batch_id",
        VALUE_COLUMNS,
    )
    rejected_df = materialize(
        violations_df.select("batch_id").union(conflicts_df).distinct()
    )

    key_owners_df = without(new_keys_df, rejected_df, "batch_id", "row_id").selectExpr(
        *VALUE_COLUMNS, "batch_id AS owner"
    )
    duplicates_df = salted_join(
        new_keys_df, key_owners_df, VALUE_COLUMNS, "inner", "row_id"
    ).filter("owner < batch_id")
    violation_dfs = [
        violations_df,
        duplicates_df.select(*_ROW_KEY, _build_key_violation("stored").alias("fault")),
    ]
    if needs_stock_check:
        violation_dfs.append(
            _find_insufficient_stock_lines(typed_df, demand_df, rejected_df)
        )
        decrement_stock(step, without(typed_df, rejected_df, "batch_id", "row_id"))
    violations_agg = array_join(sort_array(collect_set("fault"))["name"], ",").alias(
        "violations"
    )
    step.report(
        "rows",
        add_match_flag(typed_df, rejected_df, "batch_id", "refused", spread_by="row_id")
        .join(
            union_all(violation_dfs).groupBy("row_id").agg(violations_agg),
            "row_id",
            "left",
        )
        .selectExpr(
            *_ROW_KEY,
            table_def.key,
            "nvl(violations, '') violations",
            "NOT refused appended",
        ),
    )
    step.append(table, without(typed_df, rejected_df, "batch_id", "row_id"))


def _get_column_label(table: Table, field: Field) -> str:
    """Return the label used for a column in violation names."""
    if field.name == table.key:
        return "key"
    return "amount" if field.type == MONEY else field.name.removesuffix("_id")


def _build_violation(kind: str, position: Column, name: Column) -> Column:
    rank = lit(_VIOLATION_KINDS.index(kind))
    return struct(rank.alias("rank"), position.alias("place"), name.alias("name"))


def _build_row_violations(table: Table) -> Iterator[Column]:
    """Yield a violation expression for each row-level check, null when the check passes."""
    for position, field in enumerate(table.fields):
        raw_value = col(field.name)
        label = _get_column_label(table, field)
        typed_value = raw_value.try_cast(field.type)
        numeric_value = raw_value.cast("string").try_cast("double")
        cast_failed = raw_value.isNotNull() & typed_value.isNull()
        checks = {
            "overflow": cast_failed & numeric_value.isNotNull(),
            "unconvertible": cast_failed & numeric_value.isNull(),
        }
        if field.required:
            checks[f"missing_{label}"] = raw_value.isNull()
        if field.minimum is not None:
            below_minimum = coalesce(
                typed_value < field.minimum, numeric_value < field.minimum
            )
            checks[f"{'low' if field.minimum else 'negative'}_{label}"] = below_minimum
        if field.max_length is not None:
            checks[f"long_{label}"] = length(typed_value) > field.max_length
        for name, is_violated in checks.items():
            yield when(
                is_violated,
                _build_violation(name.partition("_")[0], lit(position), lit(name)),
            )


def _explode_key_values(typed_df: DataFrame, table: Table) -> DataFrame:
    struct_exprs = (
        f"struct({key_value_sql(table, field, field.name)}, {field.unique} AS offered,"
        f" {position} AS place, '{_get_column_label(table, field)}' AS subject)"
        for position, field in enumerate(table.fields)
        if get_key_domain(table, field)
    )
    return typed_df.selectExpr(
        *_ROW_KEY, f"inline(array({', '.join(struct_exprs)}))"
    ).dropna(subset=VALUE_COLUMNS)


def _build_key_violation(kind: str) -> Column:
    return _build_violation(kind, col("place"), concat(lit(f"{kind}_"), "subject"))


def _find_key_violations(step: Step, key_values_df: DataFrame) -> DataFrame:
    """Return the unique and foreign key violations that don't depend on other batches.

    A manager reference may point to a stored row or to a row in the same batch.
    """
    batch_counts_df = key_values_df.groupBy("batch_id", *VALUE_COLUMNS).agg(
        count_if("offered").alias("offers")
    )
    counts_df = with_stored_count(materialize(batch_counts_df), step, "batch_id")
    invalid_keys_df = counts_df.filter("offers + stored_count != 1")
    checks = {
        "stored": "offered AND stored_count > 0",
        "repeated": "offered AND offers > 1",
        "unknown": "offers + stored_count = 0",
    }
    violations = array(
        *(when(expr(checks[kind]), _build_key_violation(kind)) for kind in checks)
    )
    joined_df = salted_join(
        key_values_df, invalid_keys_df, ["batch_id", *VALUE_COLUMNS], "inner", "row_id"
    )
    return joined_df.select(
        *_ROW_KEY, explode(array_compact(violations)).alias("fault")
    )


def _compute_stock_demand(step: Step, lines_df: DataFrame) -> DataFrame:
    """Return the quantity each batch needs of each product with tracked stock."""
    quantities_df = (
        lines_df.filter("quantity > 0")
        .groupBy("batch_id", "product_id")
        .sum("quantity")
    )
    with_stock_df = salted_join(
        quantities_df, get_tracked_stock(step), "product_id", "inner", "batch_id"
    )
    return materialize(
        with_stock_df.selectExpr(
            "batch_id",
            "product_id",
            "'stock' AS domain",
            "product_id AS number",
            "'' AS text",
            "`sum(quantity)` AS amount",
            "stock AS capacity",
        )
    )


def _find_insufficient_stock_lines(
    lines_df: DataFrame, demand_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Return lines whose batch needs more of the product than earlier appended batches left."""
    flagged_df = add_match_flag(
        demand_df, rejected_df, "batch_id", "refused", spread_by="product_id"
    )
    consumption_df = flagged_df.withColumn("taken", expr("if(refused, 0, amount)"))
    shortages_df = with_running_total(
        consumption_df, "product_id", "batch_id", "taken", "gone"
    )
    shortages_df = shortages_df.filter("refused AND gone + amount > capacity")
    violation = _build_violation("short", lit(0), lit("short_stock")).alias("fault")
    return salted_join(
        lines_df, shortages_df, ["batch_id", "product_id"], "semi", "row_id"
    ).select(*_ROW_KEY, violation)
