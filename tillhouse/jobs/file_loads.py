"""Load files atomically: either all of a file's rows are appended, or none are.

Files are processed in order. A rejected file reserves no keys or stock, so a corrected copy can
load, while a second copy of a loaded file is a duplicate. Both jobs write two reports:

``files``
    Each file's row_count, units_reserved, a reason, and the first outcome that applies:
    'unknown_table'; 'invalid' (a row is malformed); 'orphan' (a foreign key matches no previously
    stored row, nor, for a manager, a row in the same file); 'duplicate' (a key, email or phone is
    already stored, repeated in the file or in an earlier loaded file); 'short' (its order lines
    exceed a product's remaining stock); or 'loaded'.
``rows``
    The source file of each appended row_key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, lit, when

from tillhouse.jobs.stock import decrement_stock, get_tracked_stock
from tillhouse.operators.admission import find_rejected_tickets
from tillhouse.operators.joins import salted_join
from tillhouse.operators.mentions import (
    VALUE_COLUMNS,
    extract_key_values,
    with_stored_count,
)
from tillhouse.operators.rows import empty_dataframe, mark_rejected
from tillhouse.operators.sheets import parse_sheet_rows, select_table_rows
from tillhouse.schema import KEYED_TABLES, ORDER_ITEMS, Table, table_named
from tillhouse.scratch import materialize
from tillhouse.sources.csv_files import read_csv_rows
from tillhouse.sources.formats import FileFormat
from tillhouse.sources.warehouse import Step
from tillhouse.sources.workbooks import read_workbook_rows

_FILE_KEY = ["file_id", "target_table"]
_DEMAND_SCHEMA = (
    "product_id bigint, file_id bigint, target_table string, quantity bigint, stock int"
)
# The stock check needs a quantity on every order line, even though the column is nullable.
_TARGET_TABLES = tuple(
    t.requiring("quantity") if t == ORDER_ITEMS else t for t in KEYED_TABLES
)


def load_files(step: Step, sheets: DataFrame, business_date: date) -> None:
    """Append uploaded sheets to their target tables, in file_id order."""
    rows_df = parse_sheet_rows(
        sheets.select(*_FILE_KEY, "header", "cells"), _TARGET_TABLES, business_date
    )
    _load(step, rows_df.withColumn("is_row", lit(True)), _TARGET_TABLES)


def ingest_folder(
    step: Step,
    folder: str,
    table: str,
    file_format: str,
    business_date: date,
    line_breaks: bool = True,
) -> None:
    """Append a folder's CSV files, or its workbooks' first sheets, to ``table``, in name order.

    Each file is parsed using its own header and gets one row, with its file_name, in the ``files``
    report. That includes files that are empty, unreadable or have no data rows. If no CSV field
    contains a newline, set ``line_breaks`` to False so large files can be split across tasks.
    """
    table_def = table_named(table, _TARGET_TABLES)
    spark = step.spark
    if FileFormat.parse(file_format) is FileFormat.XLSX:
        sheets = read_workbook_rows(spark, folder)
    else:
        sheets = read_csv_rows(spark, folder, line_breaks)
    sheets = sheets.withColumns(
        {"target_table": lit(table), "is_row": isnotnull("cells")}
    )
    rows_df = parse_sheet_rows(sheets, [table_def], business_date)
    reason = expr("coalesce(error, if(is_row, reason, faults[0]))")
    _load(
        step,
        rows_df.withColumn("reason", reason).drop("error"),
        [table_def],
        "file_name",
    )


def _load(
    step: Step, rows_df: DataFrame, tables: Sequence[Table], *metadata_columns: str
) -> None:
    """Validate each file in ``rows_df``, from ``parse_sheet_rows``, and append the accepted files.

    A row whose ``is_row`` is false is only a placeholder for its file. ``metadata_columns`` are
    additional file-level columns to include in the ``files`` report.
    """
    rows_df = materialize(rows_df.drop("names", "faults"))
    valid_df = rows_df.filter("reason IS NULL AND is_row")
    # Only read and append to the tables targeted by a valid row (nine at most).
    target_names = [
        row[0] for row in valid_df.select("target_table").distinct().collect()
    ]
    target_tables = [table_named(name) for name in target_names or [tables[0].name]]

    insert_count = count_if("offered").alias("offers")
    key_counts_df = materialize(
        extract_key_values(valid_df, target_tables, *_FILE_KEY)
        .groupBy(*_FILE_KEY, *VALUE_COLUMNS)
        .agg(insert_count)
    )
    files_df = materialize(
        _validate_files(
            rows_df, with_stored_count(key_counts_df, step, "file_id"), metadata_columns
        )
    )
    demand_df = _compute_stock_demand(step, valid_df, target_tables)
    files_df = _resolve_file_conflicts(
        files_df, key_counts_df.filter("offers > 0"), demand_df
    )
    files_df = step.record("files", files_df)

    loaded_files_df = files_df.filter("outcome = 'loaded'")
    accepted_rows_df = salted_join(
        valid_df, loaded_files_df, _FILE_KEY, "left_semi", spread_by="row_key"
    )
    step.report("rows", accepted_rows_df.select(*_FILE_KEY, "row_key"))
    if ORDER_ITEMS in target_tables:
        decrement_stock(
            step,
            salted_join(
                demand_df, loaded_files_df, _FILE_KEY, "left_semi", "product_id"
            ),
        )
    for table in target_tables:
        step.append(table.name, select_table_rows(accepted_rows_df, table))


def _validate_files(
    rows_df: DataFrame, key_counts_df: DataFrame, metadata_columns: Sequence[str]
) -> DataFrame:
    """Return one row per file, with an outcome and reason if it fails regardless of other files."""
    insert_count = col("offers")
    stored_count = col("stored_count")
    key_violations_df = key_counts_df.groupBy(*_FILE_KEY).agg(
        F.min(when(insert_count + stored_count == 0, col("domain"))).alias("orphan"),
        F.min(
            when((insert_count > 0) & (insert_count + stored_count > 1), col("domain"))
        ).alias("duplicate"),
    )
    outcome = (
        when(col("fault") == "unknown_table", "unknown_table")
        .when(col("fault").isNotNull(), "invalid")
        .when(col("orphan").isNotNull(), "orphan")
        .when(col("duplicate").isNotNull(), "duplicate")
    )
    reason = expr("coalesce(fault, 'orphan: ' || orphan, 'duplicate: ' || duplicate)")
    return (
        rows_df.groupBy(*_FILE_KEY, *metadata_columns)
        .agg(count_if("is_row").alias("row_count"), F.min("reason").alias("fault"))
        .join(key_violations_df, _FILE_KEY, "left")
        .select(
            *_FILE_KEY,
            *metadata_columns,
            "row_count",
            outcome.alias("outcome"),
            reason.alias("reason"),
        )
    )


def _compute_stock_demand(
    step: Step, rows_df: DataFrame, target_tables: list[Table]
) -> DataFrame:
    """Return the ``quantity`` each file needs of each product with tracked ``stock``."""
    if ORDER_ITEMS not in target_tables:
        return empty_dataframe(step.spark, _DEMAND_SCHEMA)
    lines_df = select_table_rows(rows_df, ORDER_ITEMS, *_FILE_KEY)
    quantities_df = lines_df.groupBy(*_FILE_KEY, "product_id").agg(
        F.sum("quantity").alias("quantity")
    )
    return materialize(
        salted_join(
            quantities_df, get_tracked_stock(step), "product_id", "inner", "file_id"
        )
    )


def _resolve_file_conflicts(
    files_df: DataFrame, new_keys_df: DataFrame, demand_df: DataFrame
) -> DataFrame:
    """Resolve unique key and stock conflicts between the files that passed validation."""
    key_claims_df = new_keys_df.selectExpr(
        *_FILE_KEY, *VALUE_COLUMNS, "1L AS amount", "1L AS capacity"
    )
    stock_claims_df = demand_df.selectExpr(
        *_FILE_KEY,
        "'stock' AS domain",
        "product_id AS number",
        "'' AS text",
        "quantity AS amount",
        "stock AS capacity",
    )
    claims_df = key_claims_df.unionByName(stock_claims_df)
    pending_files_df = files_df.filter("outcome IS NULL")
    claims_df = salted_join(
        claims_df, pending_files_df, _FILE_KEY, "left_semi", spread_by=VALUE_COLUMNS
    )
    rejected_df = materialize(
        find_rejected_tickets(claims_df, _FILE_KEY, VALUE_COLUMNS)
    )
    loaded_files_df = pending_files_df.join(rejected_df, _FILE_KEY, "left_anti")

    # Only order lines need stock; a rejected order line file is 'short' unless it has a key conflict.
    is_order_items = col("target_table") == ORDER_ITEMS.name
    line_keys_df = new_keys_df.filter(is_order_items)
    key_owners_df = salted_join(
        line_keys_df, loaded_files_df, _FILE_KEY, "left_semi", spread_by=VALUE_COLUMNS
    )
    key_owners_df = key_owners_df.selectExpr(*VALUE_COLUMNS, "file_id AS owner")
    key_conflicts_df = salted_join(
        line_keys_df, key_owners_df, VALUE_COLUMNS, "inner", "file_id"
    ).filter("owner < file_id")
    duplicates_df = rejected_df.filter(~is_order_items).unionByName(
        key_conflicts_df.select(*_FILE_KEY)
    )
    files_df = mark_rejected(
        mark_rejected(files_df, duplicates_df, _FILE_KEY, "duplicate"),
        rejected_df,
        _FILE_KEY,
        "short",
    )

    units_df = demand_df.groupBy(*_FILE_KEY).agg(F.sum("quantity").alias("units"))
    reason_map_sql = "map('duplicate', 'duplicate: an earlier file', 'short', 'short: not enough stock')"
    return files_df.join(units_df, _FILE_KEY, "left").selectExpr(
        "* EXCEPT (outcome, reason, units)",
        "coalesce(outcome, 'loaded') AS outcome",
        f"coalesce(reason, try_element_at({reason_map_sql}, outcome)) AS reason",
        "if(outcome IS NULL, coalesce(units, 0), 0) AS units_reserved",
    )
