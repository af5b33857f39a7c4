"""Read and write folders of XLSX workbooks on the executors."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from io import BytesIO
from itertools import chain, islice
from xml.etree.ElementTree import ParseError
from zipfile import BadZipFile

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, get, raise_error, when
from pyspark.sql.types import StructType

from tillhouse.sources.filesystem import Folder, task_output
from tillhouse.sources.sheet_files import Cells, MalformedFileError, read_sheet_files
from tillhouse.sources.xlsx import (
    MAX_SHEET_ROWS,
    validate_sheet_name,
    read_first_sheet,
    write_sheet,
)

_CORRUPT_WORKBOOK_ERRORS = (
    BadZipFile,
    zlib.error,
    EOFError,
    ParseError,
    LookupError,
    ValueError,
)


def read_workbook_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the first sheet of each workbook, using the ``read_sheet_files`` output schema."""
    return read_sheet_files(spark, folder, ".xlsx", _decode_workbook)


def read_workbooks(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_workbooks``, mapping columns to ``schema`` by position."""
    error_message = concat_ws(": ", "file_name", "error")
    cells = when(col("error").isNull(), col("cells")).otherwise(
        raise_error(error_message)
    )
    raw_df = read_workbook_rows(spark, folder).filter(
        "cells IS NOT NULL OR error IS NOT NULL"
    )
    return raw_df.select(
        *(
            get(cells, i).cast(field.dataType).alias(field.name)
            for i, field in enumerate(schema)
        )
    )


def write_workbooks(
    df: DataFrame,
    folder: str,
    sheet_name: str,
    rows_per_sheet: int = MAX_SHEET_ROWS - 1,
) -> int:
    """Write ``df`` to a new folder of workbooks, each with a header, and return the row count.

    Each partition streams to its own workbooks, rolling over to a new file when a sheet is full.
    Reading the files in name order preserves the row order of a sorted DataFrame.
    """
    validate_sheet_name(sheet_name)
    if not 0 < rows_per_sheet < MAX_SHEET_ROWS:
        raise ValueError(f"a sheet holds a header and 1 to {MAX_SHEET_ROWS - 1} rows")
    destination = Folder(df.sparkSession, folder)
    if destination.names():
        raise FileExistsError(f"{destination.path} is not empty")
    path, header = destination.path, df.columns

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path_prefix = f"{path}/part-{TaskContext.get().partitionId():06d}"
        rows = (
            row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))
        )
        for file_index, first_row in enumerate(rows):
            sheet_rows = chain([header, first_row], islice(rows, rows_per_sheet - 1))
            with task_output(f"{path_prefix}-{file_index:04d}.xlsx") as target:
                rows_written = write_sheet(target, sheet_name, sheet_rows)
            yield pa.record_batch({"rows": [rows_written - 1]})

    return (
        df.mapInArrow(write_partition, "rows bigint").agg(F.sum("rows")).first()[0] or 0
    )


def _decode_workbook(file: pa.NativeFile, start: int, end: int) -> Iterator[Cells]:
    content = BytesIO(file.read_at(end - start, start))
    try:
        rows = read_first_sheet(content)
        for header in islice(rows, 1):
            while (
                header and header[-1] is None
            ):  # Drop trailing cells that are formatted but empty.
                header.pop()
            yield header
        yield from rows
    except _CORRUPT_WORKBOOK_ERRORS as error:
        raise MalformedFileError(error) from error
