"""Compute and apply the referential actions (CASCADE, SET NULL, RESTRICT) of a delete.

Deletes from parent tables are resolved first, as narrow key lists. The large leaf tables of a
cascade need no such list: their references are counted in a narrow scan, and their rows are then
joined once to the deleted parent keys, with hot keys salted.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillhouse.operators.integrity import row_key
from tillhouse.operators.joins import has_matching_key, add_match_flag, salted_join
from tillhouse.operators.rows import empty_dataframe, union_all
from tillhouse.schema import (
    CASCADE,
    RESTRICT,
    SET_NULL,
    STORED_TABLES,
    Field,
    Table,
    table_named,
)
from tillhouse.scratch import materialize
from tillhouse.sources.extracts import TableProvider

_ORIGIN_COLUMNS = ["origin_table", "origin_key"]
_BLOCKED_SCHEMA = "origin_table string, origin_key bigint, blocking_rows bigint"


class DeleteImpact(NamedTuple):
    """The impact of a set of deletes. Each requested row is an origin: (origin_table, origin_key)."""

    # Rows to delete, by table: one per unblocked origin and ``row_key``, including the origin's own.
    doomed: dict[str, DataFrame]
    # Per origin, table_name and column_name: the number of ``rows`` that reference a deleted row.
    # Rows in ``doomed`` are counted under a null column_name. None for all-or-nothing deletes.
    effects: DataFrame | None
    # Origins blocked by RESTRICT, with their ``blocking_rows`` count. None of their rows are deleted.
    blocked: DataFrame


def find_affected_references(parent: Table) -> Iterator[tuple[Table, Field]]:
    """Yield each (table, foreign key) affected by a delete from ``parent``, directly or by cascade."""
    for child in STORED_TABLES:
        for field in child.foreign_keys:
            if field.parent == parent.name:
                yield child, field
                if field.on_delete == CASCADE:
                    yield from find_affected_references(child)


def compute_delete_impact(
    provider: TableProvider,
    keys_by_table: Mapping[Table, DataFrame],
    list_all: bool = False,
    all_or_nothing: bool = False,
) -> DeleteImpact:
    """Compute the impact of deleting the given keys, which must be distinct and exist in their table.

    Parent tables are resolved first, so a blocked origin is filtered out before it reaches the
    large leaf tables of the cascade. Keys of leaf tables are listed only with ``list_all``.

    With ``all_or_nothing``, a single blocked origin leaves ``doomed`` empty. There are no
    per-origin outcomes in that mode, so the leaf tables are neither counted nor listed.
    """
    deletes: dict[str, DataFrame] = {}
    for table in STORED_TABLES:
        if table in keys_by_table or any(find_affected_references(table)):
            delete_dfs = (
                [_build_origin_rows(table, keys_by_table[table])]
                if table in keys_by_table
                else []
            )
            delete_dfs += map(
                materialize,
                _find_referencing_rows(provider, table, deletes, CASCADE).values(),
            )
            if delete_dfs:
                deletes[table.name] = union_all(delete_dfs)

    blocked_df = _find_blocked_origins(provider, deletes)
    if all_or_nothing:
        return DeleteImpact(deletes if blocked_df.isEmpty() else {}, None, blocked_df)
    for name in deletes.keys() & {
        name for table in keys_by_table for name in _tables_retained_if_blocked(table)
    }:
        deletes[name] = salted_join(
            deletes[name], blocked_df, _ORIGIN_COLUMNS, "left_anti", "row_key"
        )

    effect_dfs = []
    for table in STORED_TABLES:
        if list_all and table.name not in deletes:
            if delete_dfs := _find_referencing_rows(
                provider, table, deletes, CASCADE
            ).values():
                deletes[table.name] = materialize(union_all(delete_dfs))
        affected_by_column = _find_referencing_rows(provider, table, deletes, SET_NULL)
        if table.name in deletes:
            affected_by_column[None] = deletes[table.name]
        else:
            affected_by_column |= _find_referencing_rows(
                provider, table, deletes, CASCADE
            )
        for column, affected_df in affected_by_column.items():
            labels = {
                "table_name": lit(table.name),
                "column_name": lit(column).cast("string"),
            }
            effect_dfs.append(affected_df.select(_ORIGIN_COLUMNS).withColumns(labels))
    counts_df = (
        union_all(effect_dfs)
        .groupBy(effect_dfs[0].columns)
        .agg(count("*").alias("rows"))
    )
    return DeleteImpact(deletes, materialize(counts_df), blocked_df)


def apply_delete_impact(
    provider: TableProvider, impact: DeleteImpact, skip: str | None = None
) -> dict[str, DataFrame]:
    """Return the updated contents of each affected table, except the one named by ``skip``."""
    updated_tables: dict[str, DataFrame] = {}
    for name, column in _find_affected_columns(provider, impact, skip):
        table = table_named(name)
        df = updated_tables[name] if name in updated_tables else provider.read(name)
        if column is None:
            deleted_keys_df = impact.doomed[name].select("row_key").toDF(table.key)
            df = df.join(deleted_keys_df, table.key, "left_anti")
        else:
            field = table.fields[table.columns.index(column)]
            deleted_keys_df = impact.doomed[field.parent].select("row_key").toDF(column)
            if field.on_delete == CASCADE:
                df = salted_join(
                    df, deleted_keys_df, column, "left_anti", spread_by=table.key
                )
            else:
                df = add_match_flag(
                    df, deleted_keys_df.distinct(), column, "gone", spread_by=table.key
                )
                df = df.withColumn(column, when(~col("gone"), col(column)))
        updated_tables[name] = df.select(*provider.read(name).columns)
    return updated_tables


def _find_affected_columns(
    provider: TableProvider, impact: DeleteImpact, skip: str | None
) -> list[tuple[str, str | None]]:
    """List each (table, column) referencing a deleted row, and (table, None) if it has rows in ``doomed``."""
    if impact.effects is not None:
        # Safe to collect: at most one row per declared table and foreign key.
        effect_rows = (
            impact.effects.select("table_name", "column_name").distinct().collect()
        )
        return [(name, column) for name, column in effect_rows if name != skip]
    affected_columns = []
    for table in STORED_TABLES:
        if table.name == skip:
            continue
        has_key_list = table.name in impact.doomed
        if has_key_list and not impact.doomed[table.name].isEmpty():
            affected_columns.append((table.name, None))
        actions = [SET_NULL] if has_key_list else [SET_NULL, CASCADE]
        for field in table.foreign_keys:
            if field.on_delete in actions and field.parent in impact.doomed:
                deleted_keys_df = (
                    impact.doomed[field.parent].select("row_key").toDF(field.name)
                )
                if has_matching_key(
                    provider.read(table.name), deleted_keys_df, field.name
                ):
                    affected_columns.append((table.name, field.name))
    return affected_columns


def _find_referencing_rows(
    provider: TableProvider, table: Table, deletes: Mapping[str, DataFrame], action: str
) -> dict[str, DataFrame]:
    """Return the rows referencing a deleted row, per foreign key with the given ON DELETE action."""
    referencing_by_column = {}
    for field in table.foreign_keys:
        if field.on_delete == action and field.parent in deletes:
            child_df = provider.read(table.name).select(row_key(table), field.name)
            parent_df = deletes[field.parent].withColumnRenamed("row_key", field.name)
            joined_df = salted_join(
                child_df, parent_df, field.name, "inner", spread_by="row_key"
            )
            referencing_by_column[field.name] = joined_df.select(
                *_ORIGIN_COLUMNS, "row_key"
            )
    return referencing_by_column


def _find_blocked_origins(
    provider: TableProvider, deletes: Mapping[str, DataFrame]
) -> DataFrame:
    blocking_dfs = [
        provider.read(table.name)
        .groupBy(col(field.name).alias("row_key"))
        .count()
        .join(deletes[field.parent], "row_key")
        for table in STORED_TABLES
        for field in table.foreign_keys
        if field.on_delete == RESTRICT and field.parent in deletes
    ]
    if not blocking_dfs:
        return empty_dataframe(provider.spark, _BLOCKED_SCHEMA)
    counts_df = (
        union_all(blocking_dfs)
        .groupBy(_ORIGIN_COLUMNS)
        .agg(F.sum("count").alias("blocking_rows"))
    )
    return materialize(counts_df)


def _tables_retained_if_blocked(origin: Table) -> list[str]:
    """Return the tables that retain rows if a delete from ``origin`` is blocked; empty if it can't be."""
    references = list(find_affected_references(origin))
    if all(field.on_delete != RESTRICT for _, field in references):
        return []
    return [
        origin.name,
        *(child.name for child, field in references if field.on_delete == CASCADE),
    ]


def _build_origin_rows(table: Table, keys_df: DataFrame) -> DataFrame:
    return keys_df.select(lit(table.name), table.key, table.key).toDF(
        *_ORIGIN_COLUMNS, "row_key"
    )
