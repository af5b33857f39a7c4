"""Data quality checks for uploaded sheet rows. Each tests one rule, independently of the rest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    when,
)

from tillhouse.operators.joins import salted_join
from tillhouse.operators.mentions import VALUE_COLUMNS, with_stored_count
from tillhouse.operators.sheets import (
    VIOLATION_TYPES,
    filter_by_target,
    parse_sheet_rows,
    explode_sheet_cells,
)
from tillhouse.schema import ID, KEYED_TABLES, Field
from tillhouse.scratch import materialize
from tillhouse.sources.extracts import TableProvider

_CELL_KEYS = ("row_id", "target_table", "column_name")


def conform_cell_types(sheets_df: DataFrame) -> DataFrame:
    """Return the converted value or conversion error for each cell under a known header."""
    return (
        explode_sheet_cells(sheets_df)
        .filter("named")
        .selectExpr(*_CELL_KEYS, "value AS value_text", "problem")
    )


def check_required_values(sheets_df: DataFrame) -> DataFrame:
    """Find required columns that are 'blank', or 'omitted' from the header with no default."""
    return (
        explode_sheet_cells(sheets_df, lambda field: field.required)
        .filter("cell IS NULL AND (named OR NOT rule.defaults_to_today)")
        .selectExpr(*_CELL_KEYS, "if(named, 'blank', 'omitted') AS problem")
    )


def check_value_ranges(sheets_df: DataFrame) -> DataFrame:
    """Find negative monetary amounts, negative stock and order quantities below 1.

    Monetary amounts are rounded to cents before the comparison.
    """
    return (
        explode_sheet_cells(sheets_df, lambda field: field.minimum is not None)
        .withColumn("bad_value", col("value").cast("decimal(12,2)"))
        .filter("bad_value < rule.minimum")
        .select(*_CELL_KEYS, "bad_value")
    )


def apply_date_defaults(sheets_df: DataFrame, business_date: date) -> DataFrame:
    """Return the date and date source for each order, payment or shipment row.

    The date defaults to ``business_date`` only if the sheet has no date column. A blank cell
    stays null.
    """
    is_omitted = ~col("named")
    row_date = when(is_omitted, lit(business_date)).otherwise(col("value").cast("date"))
    date_source = (
        when(is_omitted, "default")
        .when(col("cell").isNull(), "blank")
        .otherwise(coalesce("problem", lit("given")))
    )
    return explode_sheet_cells(sheets_df, lambda field: field.defaults_to_today).select(
        "row_id",
        "target_table",
        row_date.alias("row_date"),
        date_source.alias("date_source"),
    )


def check_primary_keys(sheets_df: DataFrame, provider: TableProvider) -> DataFrame:
    """Find rows whose primary key is 'missing', already 'stored', or 'repeated' in any upload."""
    key_cells_df = explode_sheet_cells(
        sheets_df, lambda field: field.unique and field.type == ID
    )
    keys_df = materialize(
        key_cells_df.selectExpr(
            "row_id", "target_table AS domain", "bigint(value) number", "'' AS text"
        )
    )
    conflicts_df = _find_uniqueness_conflicts(keys_df.dropna(), provider).withColumn(
        "problem", expr("if(stored_count > 0, 'stored', 'repeated')")
    )
    missing_keys_df = keys_df.filter("number IS NULL").withColumn(
        "problem", lit("missing")
    )
    return conflicts_df.unionByName(
        missing_keys_df, allowMissingColumns=True
    ).selectExpr("row_id", "domain AS target_table", "number AS row_key", "problem")


def check_unique_values(sheets_df: DataFrame, provider: TableProvider) -> DataFrame:
    """Find duplicate emails and phone numbers, with their stored and uploaded counts."""

    def is_unique_contact_field(field: Field) -> bool:
        return field.unique and field.type != ID

    contact_values_df = materialize(
        explode_sheet_cells(sheets_df, is_unique_contact_field)
        .filter("cell IS NOT NULL")
        .selectExpr(
            *_CELL_KEYS, "target_table || '.' || column_name AS domain", "cell AS text"
        )
        .withColumn("number", lit(0).cast(ID))
    )
    conflicts_df = _find_uniqueness_conflicts(contact_values_df, provider)
    return conflicts_df.selectExpr(
        *_CELL_KEYS, "text AS cell_text", "stored_count", "sheet_count"
    )


def upload_quality_report(sheets_df: DataFrame, business_date: date) -> DataFrame:
    """Count well-formed rows and rows with each type of row-level violation, per target table."""
    count_exprs = {
        "row_count": F.count("*"),
        **{
            f"{kind}_rows": count_if(array_contains("kinds", kind))
            for kind in VIOLATION_TYPES
        },
        "well_formed_rows": count_if(col("kinds").isNull()),
    }
    violation_types_sql = "transform(faults, fault -> substring_index(fault, ':', 1))"
    return (
        parse_sheet_rows(
            filter_by_target(sheets_df, *KEYED_TABLES), KEYED_TABLES, business_date
        )
        .selectExpr(
            "target_table",
            "file_id",
            f"if(reason IS NULL, NULL, {violation_types_sql}) AS kinds",
        )
        .groupBy("target_table", "file_id")
        .agg(*(count.alias(name) for name, count in count_exprs.items()))
        .groupBy("target_table")
        .agg(
            F.count("*").alias("file_count"),
            *(F.sum(name).alias(name) for name in count_exprs),
        )
    )


def _find_uniqueness_conflicts(
    values_df: DataFrame, provider: TableProvider
) -> DataFrame:
    """Return rows whose ``VALUE_COLUMNS`` match a stored value or another uploaded row."""
    upload_counts_df = values_df.groupBy(VALUE_COLUMNS).agg(
        F.count("*").alias("sheet_count")
    )
    duplicate_counts_df = with_stored_count(upload_counts_df, provider).filter(
        "stored_count + sheet_count > 1"
    )
    return salted_join(
        values_df, duplicate_counts_df, VALUE_COLUMNS, "inner", spread_by="row_id"
    )
