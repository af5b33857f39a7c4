"""Helpers for converting small test tables between Python, Parquet, Spark and DuckDB."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse import schema

TODAY = date(2026, 1, 1)
DEFAULT_REQUEST_TIME = datetime(2025, 12, 31, 12)
ALL_TABLES = schema.EXTRACTED_TABLES + schema.FEEDS

_ARROW_TYPES = {
    schema.ID: pa.int64(),
    schema.INT: pa.int32(),
    schema.MONEY: pa.decimal128(10, 2),
    schema.UNROUNDED_MONEY: pa.decimal128(14, 4),
    schema.TEXT: pa.string(),
    schema.DATE: pa.date32(),
    schema.TIMESTAMP: pa.timestamp("us"),
    schema.TEXT_LIST: pa.list_(pa.string()),
}


def create_arrow_table(table_name, rows):
    """Build an Arrow table from tuples or dicts. Missing values are null; money may be strings."""
    table = schema.table_named(table_name)
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]

    def build_column(field):
        values = [record.get(field.name) for record in records]
        if field.type in (schema.MONEY, schema.UNROUNDED_MONEY):
            values = [None if value is None else Decimal(value) for value in values]
        return pa.array(values, _ARROW_TYPES[field.type])

    return pa.table({field.name: build_column(field) for field in table.fields})


def create_df(spark, table_name, rows):
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), schema.table_named(table_name).ddl
    )


def write_extracts(folder, **tables):
    """Write a Parquet extract for every table; omitted tables are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for table in ALL_TABLES:
        arrow_table = create_arrow_table(table.name, tables.get(table.name, []))
        pq.write_table(arrow_table, f"{folder}/{table.name}.parquet")
    return str(folder)


def load_extracts(folder):
    """Read every extract in a folder as a list of dicts, keyed by table name."""
    return {
        t.name: pq.read_table(f"{folder}/{t.name}.parquet").to_pylist()
        for t in ALL_TABLES
    }


def make_request(request_id, kind, requested_at=DEFAULT_REQUEST_TIME, **arguments):
    """Build one row of the request feed."""
    return {
        "request_id": request_id,
        "requested_at": requested_at,
        "kind": kind,
        **arguments,
    }


def make_upload_rows(file_id, target_table, header, *rows):
    """Build the sheet rows of one uploaded file from comma-separated header and row strings."""
    return [
        (
            file_id * 1000 + index,
            file_id,
            target_table,
            DEFAULT_REQUEST_TIME,
            header.split(","),
            row.split(","),
        )
        for index, row in enumerate(rows)
    ]


def run_duckdb_query(folder, sql):
    """Run a DuckDB query over a folder of extracts and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
                table.name
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], list(
            map(_round_floats, result.fetchall())
        )


def collect_rows(df, *columns):
    """Collect a DataFrame's rows as tuples, preserving row order."""
    return [
        _round_floats(row) for row in (df.select(*columns) if columns else df).collect()
    ]


def assert_same_rows(df, expected):
    """Assert that a DataFrame contains exactly the expected tuples, in any order."""
    actual_counts = Counter(collect_rows(df))
    expected_counts = Counter(expected)
    unexpected = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {unexpected}; missing: {missing}"


def _round_floats(row):
    return tuple(
        round(value, 9) if isinstance(value, float) else value for value in row
    )
