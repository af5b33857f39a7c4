"""Jobs that create, copy, alter, truncate, compact and cluster tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql.functions import asc_nulls_last, col, lit

from tillhouse.schema import EXTRACTED_TABLES, STORED_TABLES, Table, table_named
from tillhouse.sources.database import Database
from tillhouse.sources.extracts import ExtractReader
from tillhouse.sources.filesystem import Folder
from tillhouse.sources.warehouse import Step


def create_tables(
    step: Step, source: str | None = None, tables: Iterable[Table] = STORED_TABLES
) -> None:
    """Create missing tables, either as copies of the extracts in ``source`` or empty."""
    for table in tables:
        if source and table in EXTRACTED_TABLES and not step.has(table.name):
            step.replace(table.name, ExtractReader(step.spark, source).read(table.name))
        else:
            step.create(table.name, table.ddl)


def attach_extracts(
    step: Step, source: str, tables: Sequence[Table] = EXTRACTED_TABLES
) -> None:
    """Like ``create_tables``, but ``tables`` reference the extracts in place, without copying."""
    for table in STORED_TABLES:
        if table in tables and not step.has(table.name):
            extract_dir = Folder(
                step.spark, ExtractReader(step.spark, source).path(table.name)
            )
            step.attach(table.name, table.ddl, extract_dir.path)
        else:
            step.create(table.name, table.ddl)


def copy_from_database(
    step: Step,
    database: Database,
    table: str,
    slices: int = 8,
    source_table: str | None = None,
    source_key: str | None = None,
) -> None:
    """Overwrite ``table`` from a relational database, reading over ``slices`` connections.

    Set ``source_table`` and ``source_key`` if the database uses different names. Optional columns
    missing from the source, such as hire_date, are filled with null.
    """
    table_def = table_named(table, STORED_TABLES)
    key = source_key or table_def.columns[0]
    df = database.read(step.spark, source_table or table, key, slices)
    source_columns = {name.lower() for name in df.columns}
    missing_columns = [
        f.name
        for f in table_def.fields
        if f.name not in source_columns and not f.required
    ]
    df = df.withColumns(dict.fromkeys(missing_columns, lit(None)))
    step.replace(
        table, df.select(*(col(f.name).cast(f.type) for f in table_def.fields))
    )


def add_column_if_absent(step: Step, table: str, column: str, kind: str) -> None:
    """Append a nullable column unless one with that name already exists (case-insensitive)."""
    if column.lower() not in (name.lower() for name in step.read(table).columns):
        step.add_column(table, column, kind)


def truncate_table(step: Step, table: str) -> None:
    """Remove all rows from a table, keeping its schema. Records the ``rows_before`` count."""
    df = step.read(table)
    step.note(rows_before=df.count())
    step.replace(table, df.limit(0))


def compact_table(step: Step, table: str) -> None:
    """Rewrite a table to compact the small files left by repeated appends."""
    step.replace(table, step.read(table).hint("rebalance"))


def cluster_table(step: Step, table: str, columns: Sequence[str]) -> None:
    """Rewrite a keyed table as sorted files, range-partitioned by ``columns`` with nulls last.

    Lookups can then use Parquet statistics to skip most files and pages, much like an index. The
    primary key breaks ties, so a heavily skewed value is spread over adjacent files.
    """
    sort_keys = [asc_nulls_last(name) for name in (*columns, table_named(table).key)]
    step.replace(
        table,
        step.read(table)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys),
    )


def cluster_products_by_name(step: Step) -> None:
    """Cluster the products table for lookups by name."""
    cluster_table(step, "products", ["name"])


def cluster_orders_by_customer(step: Step) -> None:
    """Cluster the orders table for lookups by customer and date."""
    cluster_table(step, "store_orders", ["customer_id", "order_date"])


def cluster_for_lookups(step: Step) -> None:
    """Cluster both the products and orders tables."""
    cluster_products_by_name(step)
    cluster_orders_by_customer(step)
