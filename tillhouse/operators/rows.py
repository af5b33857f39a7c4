"""Helpers to deduplicate, upsert and diff rows by key."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.operators.joins import Keys, add_match_flag, as_key_list, salted_join


def empty_dataframe(spark: SparkSession, ddl: str) -> DataFrame:
    """Create an empty DataFrame with the given DDL schema."""
    fields = StructType.fromDDL(ddl).fields
    return spark.range(0).select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in fields)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def first_per_key(df: DataFrame, keys: Keys, order_by: Keys) -> DataFrame:
    """Return the first row per key by ``order_by``. Each map task shuffles only one row per key."""
    return _select_row_per_key(min_by, df, as_key_list(keys), as_key_list(order_by))


def last_per_key(df: DataFrame, keys: Keys, order_by: Keys) -> DataFrame:
    """Return the last row per key by ``order_by``. Each map task shuffles only one row per key."""
    return _select_row_per_key(max_by, df, as_key_list(keys), as_key_list(order_by))


def find_later_duplicates(df: DataFrame, keys: Keys, order_by: str) -> DataFrame:
    """Return the rows whose key also appears on a row with a lower ``order_by`` value."""
    duplicate_keys_df = (
        df.groupBy(*as_key_list(keys))
        .agg(F.min(order_by).alias("earliest"), F.max(order_by).alias("latest"))
        .filter("earliest < latest")
    )
    duplicates_df = salted_join(
        df, duplicate_keys_df, keys, "inner", spread_by=order_by
    )
    return duplicates_df.filter(col(order_by) > col("earliest")).select(*df.columns)


def mark_rejected(
    df: DataFrame,
    rejected_df: DataFrame,
    keys: Keys,
    outcome: str,
    spread_by: Keys | None = None,
) -> DataFrame:
    """Set ``outcome`` on the rows whose key is in ``rejected_df``, unless they already have one."""
    rejected_df = rejected_df.select(*as_key_list(keys)).distinct()
    flagged_df = add_match_flag(df, rejected_df, keys, "offends", spread_by)
    new_outcome = coalesce("outcome", when(col("offends"), outcome))
    return flagged_df.withColumn("outcome", new_outcome).select(*df.columns)


def upsert(target_df: DataFrame, updates_df: DataFrame, keys: Keys) -> DataFrame:
    """Merge ``updates_df`` into ``target_df`` by key, replacing matches and inserting new rows."""
    return target_df.join(updates_df, as_key_list(keys), "left_anti").unionByName(
        updates_df
    )


def overwrite_column(
    target_df: DataFrame, updates_df: DataFrame, key: str, column: str
) -> DataFrame:
    """Overwrite ``column`` for the keys in ``updates_df`` (key, column), even with null values."""
    data_type = target_df.schema[column].dataType
    patch_df = updates_df.select(
        key, struct(col(column).cast(data_type).alias("value")).alias("patch")
    )
    new_value = when(col("patch").isNotNull(), col("patch.value")).otherwise(
        col(column)
    )
    return (
        target_df.join(patch_df, key, "left")
        .withColumn(column, new_value)
        .select(*target_df.columns)
    )


def diff_cells(before_df: DataFrame, after_df: DataFrame, key: str) -> DataFrame:
    """Return one row per changed cell: row_key, column_name, and old_value and new_value as strings.

    A row or column missing from one side is treated as null on that side.
    """
    columns = [
        name
        for name in dict.fromkeys(before_df.columns + after_df.columns)
        if name != key
    ]

    def column_or_null(alias: str, df: DataFrame, name: str) -> Column:
        return col(f"{alias}.{name}") if name in df.columns else lit(None)

    def diff_column(name: str) -> Column:
        old = column_or_null("old", before_df, name)
        new = column_or_null("new", after_df, name)
        change_struct = struct(
            lit(name).alias("column_name"),
            old.cast("string").alias("old_value"),
            new.cast("string").alias("new_value"),
        )
        return when(~old.eqNullSafe(new), change_struct)

    joined_df = before_df.alias("old").join(after_df.alias("new"), key, "full")
    changes = inline(array(*map(diff_column, columns)))
    return joined_df.select(col(key).alias("row_key"), changes).dropna(
        subset="column_name"
    )


def _select_row_per_key(
    agg_fn: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
) -> DataFrame:
    non_key_cols = [name for name in df.columns if name not in keys]
    selected_row = agg_fn(struct(*non_key_cols), struct(*order_by)).alias("chosen")
    return (
        df.groupBy(*keys)
        .agg(selected_row)
        .select(*keys, "chosen.*")
        .select(*df.columns)
    )
