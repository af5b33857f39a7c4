"""Merge changes into a large table by rewriting only the affected partitions.

The table is stored as partitioned Parquet. Ranges of consecutive ids share a partition, because
ids are assigned in arrival order and a batch tends to touch recent ones. A merge rewrites only the
partitions containing the changed keys, plus any rows that another job has left unpartitioned.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod

from tillhouse.operators.rows import empty_dataframe
from tillhouse.session import get_default_task_count
from tillhouse.sources.filesystem import Folder
from tillhouse.sources.warehouse import Step

IDS_PER_RANGE = 256


def merge_partitions(
    step: Step,
    table: str,
    key: str,
    changes_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the partitions containing the ``key`` values in ``changes_df`` using ``merge_fn``."""
    spark = step.spark
    num_partitions = 2 * get_default_task_count(step.spark)
    partition_column = f"part_of_{num_partitions}"
    partition_expr = pmod(expr(f"{key} div {IDS_PER_RANGE}"), lit(num_partitions))
    affected_partitions = {
        str(row[0]) for row in changes_df.select(partition_expr).distinct().collect()
    }  # At most one row per partition.
    if not affected_partitions:
        return
    schema, folders = (
        step.entry.tables[table][field] for field in ("schema", "folders")
    )
    partition_by_folder = {
        folder: folder.partition(f"/{partition_column}=")[2] for folder in folders
    }
    unchanged_folders = [
        folder
        for folder in folders
        if partition_by_folder[folder]
        and partition_by_folder[folder] not in affected_partitions
    ]
    stale_folders = sorted(set(folders) - set(unchanged_folders))
    existing_df = (
        spark.read.schema(schema).parquet(*stale_folders)
        if stale_folders
        else empty_dataframe(spark, schema)
    )
    target = Folder(spark, f"{step.folder}/tables/{table}")
    merged_df = (
        merge_fn(existing_df)
        .to(existing_df.schema)
        .withColumn(partition_column, partition_expr)
    )
    merged_df.hint("rebalance", partition_column).write.partitionBy(
        partition_column
    ).parquet(target.path)
    written_folders = (
        f"{target.path}/{name}" for name in target.names(f"{partition_column}=*")
    )
    step.attach(table, schema, *unchanged_folders, *written_folders)
