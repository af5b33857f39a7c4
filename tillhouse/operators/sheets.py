"""Parse and validate uploaded sheet rows (target_table, header, cells) into typed rows.

Header names are matched to columns ignoring ASCII case and surrounding spaces. If a name is
duplicated, the first occurrence is used. Null, empty and missing cells are read as null. Columns
missing from the header are null too, except dates with a default, which use the business date.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    from_json,
    lit,
    transform,
    when,
)

from tillhouse.functions.cells import case_when_sql, cast_error_sql, cast_cell_sql
from tillhouse.functions.text import fold
from tillhouse.operators.joins import prefiltered_left_join, filter_to_key_range
from tillhouse.schema import DATE, INT, KEYED_TABLES, MONEY, Field, Table, table_named
from tillhouse.scratch import materialize
from tillhouse.sources.extracts import TableProvider

# Row-level validation failures. A row with none of these is well-formed.
VIOLATION_TYPES = ("bad_header", "unconvertible", "missing_value", "out_of_range")

_RULE_SCHEMA = "struct<name: string, type: string, max_length: int, minimum: int, defaults_to_today: boolean>"


def filter_by_target(sheets: DataFrame, *tables: Table) -> DataFrame:
    """Return the rows whose target_table exactly matches one of ``tables``."""
    return sheets.filter(col("target_table").isin([table.name for table in tables]))


def explode_sheet_cells(
    sheets: DataFrame, field_filter: Callable[[Field], bool] | None = None
) -> DataFrame:
    """Explode rows that target a keyed table into one row per column matching ``field_filter``.

    Returns row_id, target_table, column_name, the column's ``rule``, ``named`` (whether the column
    is in the header), the raw ``cell`` (null if blank), and either the cast ``value`` as a string
    or the cast error in ``problem``.
    """
    fields_by_table = {
        table: list(filter(field_filter, table.fields)) for table in KEYED_TABLES
    }
    rules = {
        table.name: list(map(asdict, fields))
        for table, fields in fields_by_table.items()
        if fields
    }
    dtypes = sorted(
        {field.type for fields in fields_by_table.values() for field in fields}
    )
    cast_exprs = {
        dtype: f"string({cast_cell_sql('cell', dtype, 'rule.max_length')})"
        for dtype in dtypes
    }
    error_expr = case_when_sql(
        "rule.type", {dtype: cast_error_sql("cell", dtype) for dtype in dtypes}
    )
    rules_by_target = from_json(
        lit(json.dumps(rules)), f"map<string, array<{_RULE_SCHEMA}>>"
    )
    return (
        _normalize_sheets(filter_by_target(sheets, *map(table_named, rules)))
        .withColumn("rule", explode(rules_by_target[col("target_table")]))
        .selectExpr("*", "int(array_position(names, rule.name)) AS position")
        .selectExpr(
            "row_id",
            "target_table",
            "rule.name AS column_name",
            "rule",
            "position > 0 AS named",
            "get(texts, position) AS cell",
        )
        .selectExpr("*", f"{case_when_sql('rule.type', cast_exprs)} AS value")
        .selectExpr(
            "*",
            f"if(cell IS NOT NULL AND value IS NULL, {error_expr}, NULL) AS problem",
        )
    )


def parse_sheet_rows(
    sheets: DataFrame, tables: Sequence[Table], business_date: date
) -> DataFrame:
    """Cast and validate sheet rows for all ``tables`` in a single scan, without a shuffle.

    Replaces header and cells with the normalized header ``names``, the typed slot columns that
    ``select_table_rows`` maps to table columns, ``row_key``, ``faults`` and ``reason``. ``faults``
    holds a "type: column" entry for each failed check and null for each passed one. ``reason`` is
    the first violation, and is null if and only if the row is well-formed.

    Materialize the result before filtering on these columns, or Spark casts the cells twice.
    """
    layouts = [get_fields_by_slot(table) for table in tables]
    slot_types = {
        name: field.type for layout in layouts for name, field in layout.items()
    }
    slots = [
        _Slot(name, slot_types[name], [layout.get(name) for layout in layouts])
        for name in slot_types
    ]
    violation_exprs = [_header_violation_sql(slots), *(slot.fault() for slot in slots)]
    coalesce_args = ", ".join(
        f"get(faults, {index})" for index in range(len(violation_exprs))
    )
    targets = ", ".join(repr(table.name) for table in tables)
    passthrough_columns = [
        name for name in sheets.columns if name not in ("header", "cells")
    ]
    return (
        _normalize_sheets(sheets)
        .selectExpr(
            "*", f"int(array_position(array({targets}), target_table)) - 1 AS target"
        )
        .selectExpr("*", *(f"{slot.position()} AS {slot.name}_at" for slot in slots))
        .selectExpr(
            "*", *(f"get(texts, {slot.name}_at) AS {slot.name}_cell" for slot in slots)
        )
        .selectExpr(
            "*", *(f"{slot.value(business_date)} AS {slot.name}" for slot in slots)
        )
        .selectExpr(
            *passthrough_columns,
            "target",
            "names",
            *slot_types,
            f"array({', '.join(violation_exprs)}) AS faults",
        )
        .selectExpr(
            "* EXCEPT (target)",
            f"{slots[0].name} AS row_key",
            f"if(target < 0, 'unknown_table', coalesce({coalesce_args})) AS reason",
        )
    )


def select_table_rows(
    parsed_df: DataFrame, table: Table, *extra_columns: str
) -> DataFrame:
    """Filter ``parse_sheet_rows`` output to ``table``; select its columns and ``extra_columns``."""
    columns = [
        f"{slot} AS {field.name}" for slot, field in get_fields_by_slot(table).items()
    ]
    return filter_by_target(parsed_df, table).selectExpr(*columns, *extra_columns)


def validate_sheet_rows(
    sheets: DataFrame, table: Table, provider: TableProvider, business_date: date
) -> DataFrame:
    """Validate the rows for ``table``; return its columns plus row_id, ``names`` and ``reason``.

    ``reason`` is null if the row is well-formed and every foreign key is either null or present
    in its parent table.
    """
    rows_df = parse_sheet_rows(filter_by_target(sheets, table), [table], business_date)
    rows_df = materialize(
        select_table_rows(rows_df, table, "row_id", "names", "reason")
    )
    for field in table.foreign_keys:
        parent_keys_df = (
            provider.read(field.parent)
            .select(table_named(field.parent).key)
            .toDF(field.name)
        )
        orphan_reason = when(
            col(field.name).isNotNull() & ~col("found"), f"orphan: {field.name}"
        )
        parent_keys_df = filter_to_key_range(parent_keys_df, rows_df, field.name)
        validated_df = prefiltered_left_join(
            rows_df, parent_keys_df, field.name, "found", spread_by="row_id"
        )
        validated_df = validated_df.withColumn(
            "reason", coalesce("reason", orphan_reason)
        )
        rows_df = materialize(validated_df.select(rows_df.columns))
    return rows_df


def get_fields_by_slot(table: Table) -> dict[str, Field]:
    """Map slot names to a table's fields, e.g. "bigint_0" to its first id column.

    A slot is a typed intermediate column. All tables share ten slots, which keeps the generated
    code small enough for the JVM to compile. Casting each of their thirty columns separately is
    four times slower.
    """
    type_counters = defaultdict(count)
    return {
        f"{f.type.partition('(')[0]}_{next(type_counters[f.type])}": f
        for f in table.fields
    }


@dataclass(frozen=True)
class _Slot:
    """SQL expression builder for one slot. ``fields`` holds its field per target table, or None."""

    name: str
    kind: str
    fields: list[Field | None]

    def rule(self, attribute: str) -> str:
        values = (getattr(field, attribute, None) for field in self.fields)
        return f"get(array({', '.join('NULL' if v is None else repr(v) for v in values)}), target)"

    def position(self) -> str:
        return f"int(array_position(names, {self.rule('name')}))"

    def value(self, business_date: date) -> str:
        cast_expr = cast_cell_sql(
            f"{self.name}_cell", self.kind, self.rule("max_length")
        )
        use_default = f"{self.name}_at = 0 AND {self.rule('defaults_to_today')}"
        return (
            f"if({use_default}, DATE '{business_date}', {cast_expr})"
            if self.kind == DATE
            else cast_expr
        )

    def fault(self) -> str:
        below_minimum = (
            f"{self.name} < {self.rule('minimum')}"
            if self.kind in (INT, MONEY)
            else "false"
        )
        return (
            f"CASE WHEN {self.name} IS NOT NULL THEN if({below_minimum}, 'out_of_range: ', NULL)"
            f" WHEN {self.name}_cell IS NOT NULL THEN 'unconvertible: '"
            f" WHEN {self.rule('required')} THEN 'missing_value: ' END || {self.rule('name')}"
        )


def _header_violation_sql(slots: list[_Slot]) -> str:
    """Build SQL that reports header entries not mapped to a slot, or null if there are none."""
    positions = [f"{slot.name}_at" for slot in slots]
    matched_count = " + ".join(f"if({position} > 0, 1, 0)" for position in positions)
    unmatched_names = (
        f"filter(names, (name, i) -> (i + 1 IN ({', '.join(positions)})) IS NOT TRUE)"
    )
    return f"if({matched_count} = size(names), NULL, 'bad_header: ' || array_join({unmatched_names}, ',', '?'))"


def _normalize_sheets(sheets: DataFrame) -> DataFrame:
    """Add ``names`` (the normalized header) and ``texts`` (1-indexed cells, null if blank)."""
    texts = expr(
        "array_prepend(transform(cells, cell -> if(cell = '', NULL, cell)), NULL)"
    )
    return sheets.withColumns({"names": transform("header", fold), "texts": texts})
