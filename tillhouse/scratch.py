"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import map_concurrently
from tillhouse.sources.filesystem import TemporaryFolder

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark_context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return spark_context.getCheckpointDir()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete everything ``materialize`` writes inside the block when the block exits.

    Yields a ``materialize`` bound to the enclosing scope, for results needed after the block.
    """
    outer_context = copy_context()
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _scope.set(folder)
    try:
        yield partial(outer_context.run, materialize)
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute ``frame`` once, write it to shared storage as Parquet, and read it back.

    This truncates the lineage like a checkpoint. Parquet also allows column pruning and gives the
    planner accurate size statistics, so the result is broadcast if and only if it is small.
    Outside a ``scratch_scope``, the files are kept until the application exits. The result is
    read with ``spark``, which defaults to the DataFrame's own session.
    """
    spark = spark or frame.sparkSession
    folder = _scope.get()
    if folder is None:
        folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
        folder.remove_at_exit()
    path = f"{folder.path}/{uuid4().hex}"
    frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return map_concurrently(dfs[0].sparkSession, materialize, dfs)
