"""Unpivot the primary keys, unique values and foreign keys of uploaded rows into one narrow table.

In that format, a single join checks all of them against the stored data for every target table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.functions.cells import case_when_sql
from tillhouse.operators.joins import matching, salted_join
from tillhouse.operators.rows import union_all
from tillhouse.operators.sheets import get_fields_by_slot
from tillhouse.schema import ID, Field, Table, table_named
from tillhouse.sources.extracts import TableProvider

# IDs are encoded in ``number`` with an empty ``text``; strings in ``text`` with ``number`` 0.
VALUE_COLUMNS = ["domain", "number", "text"]


def get_key_domain(table: Table, field: Field) -> str | None:
    """Return the key domain that a column must be unique in or references, or None if it has none.

    The domain is the table name for a primary key, and "table.column" for other unique columns.
    """
    if field.unique:
        return table.name if field.name == table.key else f"{table.name}.{field.name}"
    return field.parent


def key_value_sql(table: Table, field: Field, value_sql: str) -> str:
    """Build the SQL for a field's ``VALUE_COLUMNS``. A null field gives a null number or text."""
    number_sql, text_sql = (value_sql, "''") if field.type == ID else ("0L", value_sql)
    return f"'{get_key_domain(table, field)}' AS domain, {number_sql} AS number, {text_sql} AS text"


def extract_key_values(
    df: DataFrame, tables: Iterable[Table], *passthrough_cols: str
) -> DataFrame:
    """Return one row per primary key, unique value or foreign key in ``parse_sheet_rows`` output.

    The result has ``passthrough_cols``, ``VALUE_COLUMNS`` and ``offered``, which is true if the
    row defines the value and false if it references it.
    """

    def build_key_array_sql(table: Table) -> str:
        entries = (
            f"struct({key_value_sql(table, field, slot)}, {field.unique} AS offered)"
            for slot, field in get_fields_by_slot(table).items()
            if get_key_domain(table, field)
        )
        return f"array({', '.join(entries)})"

    case_sql = case_when_sql(
        "target_table", {table.name: build_key_array_sql(table) for table in tables}
    )
    return df.selectExpr(*passthrough_cols, f"inline({case_sql})").dropna(
        subset=VALUE_COLUMNS
    )


def with_stored_count(
    values_df: DataFrame, provider: TableProvider, spread_by: str | None = None
) -> DataFrame:
    """Add ``stored_count``: the number of stored rows that hold each key value in ``values_df``.

    Only the domains present in ``values_df`` are read, and each one's min/max range is pushed down
    to the scan, so an upload of new IDs skips most of a large table. The remaining rows are joined
    on a single column of its native type, and only the matches are expanded to ``VALUE_COLUMNS``.
    """

    def count_domain_matches(domain: str, *all_bounds: int | str) -> DataFrame:
        table_name, _, column = domain.partition(".")
        table = table_named(table_name)
        field = table.fields[table.columns.index(column or table.key)]
        value_col, bounds = (
            ("number", all_bounds[:2]) if field.type == ID else ("text", all_bounds[2:])
        )
        requested_df = values_df.filter(col("domain") == domain).select(
            col(value_col).alias(field.name)
        )
        stored_df = (
            provider.read(table_name)
            .select(field.name)
            .filter(col(field.name).between(*bounds))
        )
        matches_df = (
            matching(stored_df, requested_df, field.name).groupBy(field.name).count()
        )
        struct_sql = f"struct({key_value_sql(table, field, field.name)}, count AS stored_count) AS value"
        return matches_df.selectExpr(struct_sql).select("value.*")

    bound_exprs = (
        agg_fn(value_col)
        for value_col in VALUE_COLUMNS[1:]
        for agg_fn in (F.min, F.max)
    )
    domain_bounds = (
        values_df.groupBy("domain").agg(*bound_exprs).collect()
    )  # One row per unique column.
    empty_df = values_df.selectExpr(*VALUE_COLUMNS, "0L AS stored_count").limit(0)
    counts_df = union_all(
        [empty_df, *(count_domain_matches(*row) for row in domain_bounds)]
    )
    # The join sorts much faster with a high-cardinality leading key, so the domain goes last.
    joined_df = salted_join(
        values_df, counts_df, [*VALUE_COLUMNS[1:], VALUE_COLUMNS[0]], "left", spread_by
    )
    return joined_df.select(
        *VALUE_COLUMNS, *joined_df.drop(*VALUE_COLUMNS).columns
    ).fillna(0, "stored_count")
