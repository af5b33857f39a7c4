"""Data quality audits for stored tables, since the underlying files enforce no constraints."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.operators.integrity import (
    find_orphan_rows,
    row_key,
    find_stored_violations,
)
from tillhouse.operators.rows import union_all
from tillhouse.schema import EXTRACTED_TABLES, Field, Table
from tillhouse.sources.extracts import TableProvider


def check_foreign_keys(stored: TableProvider, per_row: bool = True) -> DataFrame:
    """Return orphaned foreign keys as table_name, column_name, row_key and missing_id.

    If ``per_row`` is false, each missing id is listed once per column, without a row_key. Only
    distinct ids are then shuffled, which avoids key skew.
    """

    def find_orphans(table: Table, field: Field) -> DataFrame:
        df = stored.read(table.name)
        child_df = df if per_row else df.select(field.name).distinct()
        return find_orphan_rows(child_df, field, stored.read(field.parent)).select(
            lit(table.name).alias("table_name"),
            lit(field.name).alias("column_name"),
            *([row_key(table)] if per_row else []),
            col(field.name).alias("missing_id"),
        )

    return union_all(
        find_orphans(table, field)
        for table in EXTRACTED_TABLES
        for field in table.foreign_keys
    )


def audit_stored_tables(
    stored: TableProvider, tables: Iterable[Table] = EXTRACTED_TABLES
) -> DataFrame:
    """Return all primary key, uniqueness, length, range, not-null and foreign key violations."""
    return union_all(find_stored_violations(table, stored) for table in tables)


def count_rows(
    stored: TableProvider, tables: Iterable[Table] = EXTRACTED_TABLES
) -> DataFrame:
    """Return the row count of each table."""
    return union_all(
        stored.read(table.name).selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS row_count"
        )
        for table in tables
    )


def profile_columns(stored: TableProvider, tables: Iterable[Table]) -> DataFrame:
    """Return the position, table row count and null count for each column of each table."""

    def profile_table(table: Table) -> DataFrame:
        df = stored.read(table.name)
        struct_exprs = ", ".join(
            f"named_struct('column_name', '{name}', 'column_position', {position},"
            f" 'row_count', count(*), 'null_count', count(*) - count(`{name}`))"
            for position, name in enumerate(df.columns, 1)
        )
        stats_df = df.selectExpr(f"array({struct_exprs}) AS entries")
        return stats_df.selectExpr(f"'{table.name}' AS table_name", "inline(entries)")

    return union_all(map(profile_table, tables))
