"""Read a folder of spreadsheet files, reporting empty or malformed files rather than skipping."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.session import get_default_task_count
from tillhouse.sources.filesystem import Folder, open_input_file

Cells = list[str | None]
# Yields a file's header, followed by the rows that start within the given byte range.
Decoder = Callable[[pa.NativeFile, int, int], Iterator[Cells]]

_BATCH_ROWS = 10_000
_SPLIT_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_ROW_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "header": pa.list_(pa.string()),
        "cells": pa.list_(pa.string()),
        "error": pa.string(),
    }
)


class MalformedFileError(Exception):
    """Raised when a file cannot be parsed in the format indicated by its extension."""


def read_sheet_files(
    spark: SparkSession,
    path: str,
    suffix: str,
    decode: Decoder,
    split_bytes: int | None = None,
) -> DataFrame:
    """Read the data rows of a folder's files as file_id, file_name, header, cells and error.

    File ids are assigned in name order, and every file yields at least one row. A file with no
    data rows yields a row with null cells. A file that fails to decode ends with a row that has
    null cells and ``error`` set. Each file is decoded by one task unless ``split_bytes`` is given.
    """
    folder = Folder(spark, path)
    base_path = folder.path

    def read_split(
        file_id: int, file_name: str, start: int, end: int
    ) -> Iterator[tuple]:
        header, cells, error = None, None, None
        try:
            with open_input_file(f"{base_path}/{file_name}") as file:
                rows = decode(file, start, end) if file.size() else iter([])
                if (header := next(rows, None)) is None:
                    raise MalformedFileError("the file is empty")
                for cells in rows:
                    yield file_id, file_name, header, cells, None
        except MalformedFileError as exc:
            error = f"unreadable: {exc}"
        if error or cells is None:
            yield file_id, file_name, header or [], None, error

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_per_split = (
            read_split(**split) for batch in batches for split in batch.to_pylist()
        )
        for chunk in batched(chain.from_iterable(rows_per_split), _BATCH_ROWS):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=_ROW_SCHEMA)

    splits = [
        dict(
            zip(
                _SPLIT_SCHEMA.names,
                (file_id, name, start, start + (split_bytes or size)),
            )
        )
        for file_id, (name, size) in enumerate(folder.files(suffix).items())
        for start in (range(0, size, split_bytes) if size and split_bytes else [0])
    ]
    splits.sort(
        key=lambda split: split["start"] - split["end"]
    )  # Assign round-robin, largest first.
    splits_table = pa.Table.from_pylist(splits, _SPLIT_SCHEMA)
    splits_table = splits_table.append_column(
        "turn", pa.array(range(len(splits)), pa.int32())
    )
    splits_df = spark.createDataFrame(splits_table).repartitionById(
        get_default_task_count(spark), "turn"
    )
    return splits_df.drop("turn").mapInArrow(
        read_partition, from_arrow_schema(_ROW_SCHEMA)
    )
