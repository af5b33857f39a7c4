"""Running totals and sequential IDs in arrival order, without sorting a whole key in one task.

The order column is range-partitioned at its quantiles into roughly one slice per cluster task.
Window functions run within each slice, and only one subtotal per slice is carried forward.
These operators read their input more than once, so pass a table or a materialized DataFrame.
"""

from __future__ import annotations

import json
import math
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, greatest, lit

from tillhouse.operators.joins import Keys, as_key_list
from tillhouse.session import get_default_task_count

SLICE_COLUMN = "slice"


def with_range_slices(
    df: DataFrame, order_by: str, num_slices: int | None = None
) -> DataFrame:
    """Add ``slice``: the index of the row's quantile bucket on the numeric ``order_by`` column."""
    num_slices = num_slices or get_default_task_count(df.sparkSession)
    probabilities = [index / num_slices for index in range(1, num_slices + 1)]
    boundaries = sorted(
        set(df.approxQuantile(order_by, probabilities, 0.1 / num_slices))
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol=order_by,
        outputCol=SLICE_COLUMN,
    )
    return bucketizer.transform(df).select(
        *df.columns, col(SLICE_COLUMN).cast("int").alias(SLICE_COLUMN)
    )


def with_running_total(
    df: DataFrame, keys: Keys, order_by: str, amount_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the cumulative sum of ``amount_col`` per key, including the current row.

    ``order_by`` must be unique within a key, and neither it nor the keys may be null.
    """
    partition_cols = [*as_key_list(keys), SLICE_COLUMN]
    sliced_df = with_range_slices(df, order_by)
    preceding_slices_window = (
        Window.partitionBy(*as_key_list(keys))
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        sliced_df.groupBy(*partition_cols)
        .agg(F.sum(amount_col).alias("subtotal"))
        .select(
            *partition_cols,
            F.sum("subtotal").over(preceding_slices_window).alias("carried"),
        )
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = coalesce("carried", lit(0)) + F.sum(amount_col).over(running_window)
    return sliced_df.join(offsets_df, partition_cols).select(
        *df.columns, running_total.alias(output_col)
    )


def assign_sequential_keys(
    df: DataFrame, order_by: Keys, key: str, start_after: int
) -> DataFrame:
    """Add ``key``: consecutive IDs starting at ``start_after + 1``, in ``order_by`` order.

    The sort key must be unique, and its first column must be numeric and nearly unique.
    """
    sliced_df = with_range_slices(df, as_key_list(order_by)[0])
    slice_sizes = dict(
        sliced_df.groupBy(SLICE_COLUMN).count().collect()
    )  # One row per slice.
    preceding_sizes = (
        slice_sizes.get(index, 0) for index in range(max(slice_sizes, default=0))
    )
    offsets = list(accumulate(preceding_sizes, initial=start_after))
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[col(SLICE_COLUMN)]
    row_number = F.row_number().over(
        Window.partitionBy(SLICE_COLUMN).orderBy(*as_key_list(order_by))
    )
    return sliced_df.select((offset + row_number).alias(key), *df.columns)


def get_max_key(df: DataFrame, key: str, floor: int = 0) -> int:
    """Return the maximum of ``key``, or ``floor`` if that is higher or ``df`` is empty."""
    return df.agg(greatest(F.max(key), lit(floor))).first()[0]
