"""Restore referential integrity across tables that were extracted independently."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillhouse.operators.integrity import row_key
from tillhouse.operators.joins import salted_join
from tillhouse.operators.rows import union_all
from tillhouse.reports.audits import check_foreign_keys
from tillhouse.schema import EXTRACTED_TABLES, SET_NULL, Field, Table, table_named
from tillhouse.scratch import materialize, materialize_all
from tillhouse.sources.warehouse import Step


def get_quarantine_table_name(table: str) -> str:
    """Return the name of the table that holds ``table``'s quarantined rows and their ``reason``."""
    return f"quarantined_{table}"


def repair_references(step: Step) -> None:
    """Repair foreign keys that reference a missing parent by nulling them or quarantining the row.

    Broken ON DELETE SET NULL foreign keys are set to null. Any other broken foreign key quarantines
    its row, which cascades to the rows that reference it. The ``repairs`` report lists each broken
    reference: table_name, row_key, column_name, parent_id, parent_stored and the ``action`` taken.
    """
    foreign_keys = [
        (table, field) for table in EXTRACTED_TABLES for field in table.foreign_keys
    ]
    missing_ids = _find_missing_parent_ids(
        step, sorted({field.parent for _, field in foreign_keys})
    )
    quarantined_ids: dict[str, DataFrame] = {}
    repair_dfs = []
    for table in dict.fromkeys(
        table for table, _ in foreign_keys
    ):  # Parent tables come first.
        broken_ids = {field: missing_ids[field.parent] for field in table.foreign_keys}
        for field in table.foreign_keys:
            if field.parent in quarantined_ids:
                broken_ids[field] = broken_ids[field].union(
                    quarantined_ids[field.parent]
                )
        flagged_df = _flag_broken_references(step.read(table.name), broken_ids)
        affected_df = materialize(
            flagged_df.filter("affected").drop(
                "affected", *map(_get_flag_column_name, broken_ids)
            )
        )
        repair_dfs.append(
            affected_df.select(
                lit(table.name).alias("table_name"),
                row_key(table),
                inline("breaks"),
                expr("if(goes, 'quarantined', 'cleared') AS action"),
            )
        )
        if not affected_df.isEmpty():
            quarantined_ids[table.name] = affected_df.filter("goes").select(
                row_key(table), lit(True)
            )
            _quarantine_and_rewrite(step, table, flagged_df, affected_df.filter("goes"))
    step.report("repairs", union_all(repair_dfs))
    step.forbid("a broken reference", partial(check_foreign_keys, per_row=False))


def _find_missing_parent_ids(
    step: Step, parent_tables: list[str]
) -> dict[str, DataFrame]:
    """Return the distinct ids that are referenced but not stored, keyed by parent table.

    Each table is scanned once for both its foreign keys and its primary keys, and each id is
    tagged with its parent's index in ``parent_tables``.
    """

    def extract_ids(table: Table) -> DataFrame:
        key_columns = [
            (field.parent, field.name, False) for field in table.foreign_keys
        ]
        if table.name in parent_tables:
            key_columns.append((table.name, table.key, True))
        structs_sql = ", ".join(
            f"struct({parent_tables.index(parent)} AS parent, {name} AS id, {is_stored} AS stored)"
            for parent, name, is_stored in key_columns
        )
        return step.read(table.name).selectExpr(f"inline(array({structs_sql}))")

    ids_df = union_all(map(extract_ids, EXTRACTED_TABLES)).filter("id IS NOT NULL")
    missing_df = materialize(
        ids_df.groupBy("parent", "id")
        .agg(bool_or("stored").alias("stored"))
        .filter("NOT stored")
    )
    # Materialize each parent's ids separately so small sets can be broadcast even if others are large.
    per_parent_dfs = (
        missing_df.filter(col("parent") == index).drop("parent")
        for index in range(len(parent_tables))
    )
    return dict(zip(parent_tables, materialize_all(*per_parent_dfs)))


def _get_flag_column_name(field: Field) -> str:
    """Return the name of the column flagging whether a broken reference's parent was stored.

    The flag is null if the reference is valid.
    """
    return f"{field.name}_stored"


def _flag_broken_references(
    df: DataFrame, broken_ids: dict[Field, DataFrame]
) -> DataFrame:
    """Flag each foreign key whose value is in ``broken_ids`` and add row-level summary columns.

    ``affected`` is true if any reference is broken, ``breaks`` lists the broken references, and
    ``goes`` is true if the row must be quarantined.
    """
    columns = df.columns
    violations = []
    is_affected = lit(False)
    should_quarantine = lit(False)
    flagged_df = df
    for field, ids_df in broken_ids.items():
        flag_column = _get_flag_column_name(field)
        ids_df = ids_df.toDF(field.name, flag_column)
        flagged_df = salted_join(
            flagged_df, ids_df, field.name, "left", columns, sampled=df
        )
        struct_fields_sql = f"'{field.name}' column_name, {field.name} parent_id, {flag_column} parent_stored"
        violations.append(
            when(isnotnull(flag_column), expr(f"struct({struct_fields_sql})"))
        )
        is_affected |= isnotnull(flag_column)
        if field.on_delete != SET_NULL:
            should_quarantine |= isnotnull(flag_column)
    summary_columns = {
        "affected": is_affected,
        "breaks": array_compact(array(*violations)),
        "goes": should_quarantine,
    }
    return flagged_df.select(
        *columns, *map(_get_flag_column_name, broken_ids)
    ).withColumns(summary_columns)


def _quarantine_and_rewrite(
    step: Step, table: Table, flagged_df: DataFrame, quarantined_df: DataFrame
) -> None:
    repaired_columns = {
        field.name: when(isnull(_get_flag_column_name(field)), col(field.name))
        for field in table.foreign_keys
    }
    repaired_df = flagged_df.filter("NOT goes").withColumns(repaired_columns)
    step.replace(table.name, repaired_df.select(*step.read(table.name).columns))
    reason = expr("'orphan: ' || array_join(breaks.column_name, ',')")
    quarantined_df = quarantined_df.withColumn("reason", reason).drop("breaks", "goes")
    step.create(
        get_quarantine_table_name(table.name),
        quarantined_df.schema.toNullable().toDDL(),
    )
    step.append(get_quarantine_table_name(table.name), quarantined_df)
