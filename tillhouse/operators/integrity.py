"""Validate typed rows against their table's constraints.

Each violation is a row of (table_name, rule, column_name, row_key).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    length,
    lit,
    localtimestamp,
    struct,
    when,
)

from tillhouse.operators.joins import matching, salted_join
from tillhouse.operators.rows import union_all
from tillhouse.schema import ID, TIMESTAMP, Field, Table, table_named
from tillhouse.sources.extracts import TableProvider


def row_key(table: Table) -> Column:
    """Return the primary key column aliased as ``row_key``, or null if the table has none."""
    return (col(table.key) if table.key else lit(None)).try_cast(ID).alias("row_key")


def apply_defaults(
    df: DataFrame, table: Table, business_date: date, keep: Sequence[str] = ()
) -> DataFrame:
    """Project ``df`` onto the table's columns, filling missing columns with their default or null.

    Dates default to ``business_date`` and timestamps to now, but explicit nulls are preserved.
    Column names are case-insensitive. An unknown or duplicate column raises ``ValueError``,
    unless it is a passthrough column listed in ``keep``.
    """
    input_columns = [name.lower() for name in df.columns if name not in keep]
    if len(set(input_columns) & set(table.columns)) != len(input_columns):
        raise ValueError(f"{df.columns} are not distinct columns of {table.name}")

    def column_or_default(field: Field) -> Column:
        today = localtimestamp() if field.type == TIMESTAMP else lit(business_date)
        default = today if field.defaults_to_today else lit(None).cast(field.type)
        return (col(field.name) if field.name in input_columns else default).alias(
            field.name
        )

    return df.select(*keep, *map(column_or_default, table.fields))


def cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast the table's columns to their declared types; values that fail to cast become null."""
    return df.select(
        *(col(f.name).try_cast(f.type).alias(f.name) for f in table.fields)
    )


def find_value_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return row-level violations, such as 'unconvertible' and 'missing_value'."""

    def check_field(field: Field) -> Column:
        raw_value = col(field.name)
        typed_value = raw_value.try_cast(field.type)
        rule = when(raw_value.isNotNull() & typed_value.isNull(), "unconvertible")
        if field.required:
            rule = rule.when(raw_value.isNull(), "missing_value")
        if field.max_length is not None:
            rule = rule.when(length(typed_value) > field.max_length, "too_long")
        if field.minimum is not None:
            rule = rule.when(typed_value < field.minimum, "out_of_range")
        return struct(rule.alias("rule"), lit(field.name).alias("column_name"))

    check_results = inline(array(*map(check_field, table.fields)))
    return df.select(
        lit(table.name).alias("table_name"), check_results, row_key(table)
    ).dropna(subset="rule")


def find_duplicate_rows(
    df: DataFrame, column: str, beside: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose ``column`` value is duplicated in ``df`` or already exists in ``beside``."""
    values_df = df.select(column)
    if beside is not None:
        values_df = values_df.unionByName(
            matching(beside.select(column), values_df, column)
        )
    duplicates_df = values_df.groupBy(column).count().filter("count > 1")
    return salted_join(df, duplicates_df, column, "left_semi", spread_by=df.columns[:2])


def find_orphan_rows(df: DataFrame, field: Field, parent_df: DataFrame) -> DataFrame:
    """Return the rows whose foreign key ``field`` is non-null and has no match in ``parent_df``."""
    parent_keys_df = parent_df.select(table_named(field.parent).key).toDF(field.name)
    referencing_df = df.filter(col(field.name).isNotNull())
    spread_by = next((name for name in df.columns if name != field.name), None)
    return salted_join(
        referencing_df, parent_keys_df, field.name, "left_anti", spread_by
    )


def find_stored_violations(table: Table, provider: TableProvider) -> DataFrame:
    """Return all constraint violations in the stored rows of ``table``."""
    return _find_violations(provider.read(table.name), table, provider, beside=None)


def find_insert_violations(
    df: DataFrame, table: Table, provider: TableProvider
) -> DataFrame:
    """Return the violations that inserting ``df``, with any column types, into ``table`` would cause."""
    return _find_violations(df, table, provider, beside=provider.read(table.name))


def _find_violations(
    df: DataFrame, table: Table, provider: TableProvider, beside: DataFrame | None
) -> DataFrame:
    def to_violations(invalid_df: DataFrame, rule: str, field: Field) -> DataFrame:
        labels = {"table_name": table.name, "rule": rule, "column_name": field.name}
        return invalid_df.select(
            *(lit(v).alias(k) for k, v in labels.items()), row_key(table)
        )

    typed_df = cast_to_schema(df, table)
    violation_dfs = [find_value_violations(df, table)]
    for field in table.fields:
        if field.unique:
            violation_dfs.append(
                to_violations(
                    find_duplicate_rows(typed_df, field.name, beside),
                    "duplicate",
                    field,
                )
            )
        if field.parent:
            orphans_df = find_orphan_rows(typed_df, field, provider.read(field.parent))
            if field.parent == table.name and beside is not None:
                orphans_df = find_orphan_rows(
                    orphans_df, field, typed_df.select(table.key).distinct()
                )
            violation_dfs.append(to_violations(orphans_df, "orphan", field))
    return union_all(violation_dfs)
