"""Read and write folders of standard CSV files: UTF-8, a header row, quotes escaped by doubling."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

from pyarrow import NativeFile
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.session import get_conf_bytes
from tillhouse.sources.sheet_files import Cells, MalformedFileError, read_sheet_files

# By default, Spark trims whitespace, escapes quotes with a backslash and drops quoted NULs.
CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MAX_FIELD_SIZE = 2**31 - 1


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new folder. Reading the files in name order preserves its sort order."""
    df.write.options(**CSV_OPTIONS, header=True, emptyValue='""', lineSep="\n").csv(
        folder
    )


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``. An empty field is null, and ``""`` is an empty string."""
    # Spark reads any string equal to nullValue as null, so use a sentinel that never occurs.
    options = {
        "header": True,
        "multiLine": True,
        "nullValue": uuid4().hex,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**CSV_OPTIONS, **options).csv(folder)


def read_csv_rows(
    spark: SparkSession, folder: str, multiline: bool = True
) -> DataFrame:
    """Read each CSV file's rows with that file's header, in the ``read_sheet_files`` schema.

    If ``multiline`` is true, fields may contain line breaks, so one task must parse each file from
    the start. Otherwise, large files are split. Spark's CSV reader is unsuitable for uploads: it
    skips some file names, alters line breaks inside quotes, and masks invalid UTF-8.
    """
    split_bytes = (
        None
        if multiline
        else get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    )
    return read_sheet_files(spark, folder, ".csv", _decode_csv, split_bytes)


def _decode_csv(file: NativeFile, start: int, end: int) -> Iterator[Cells]:
    stream = io.BufferedReader(file, 1 << 20)
    if start == 0 and end >= file.size():
        lines = io.TextIOWrapper(stream, "utf-8-sig", newline="")
    else:
        lines = _iter_split_lines(stream, start, end)
    csv.field_size_limit(_MAX_FIELD_SIZE)
    try:
        for cells in filter(None, csv.reader(lines, strict=True)):
            yield [cell or None for cell in cells]
    except (csv.Error, UnicodeDecodeError) as error:
        raise MalformedFileError(
            error if isinstance(error, csv.Error) else "not UTF-8"
        ) from error


def _iter_split_lines(stream: io.BufferedReader, start: int, end: int) -> Iterator[str]:
    yield next(chain(filter(bytes.strip, stream), [b""])).decode("utf-8-sig")
    if start > stream.tell():
        stream.seek(start - 1)
        stream.readline()
    position = stream.tell()
    while position < end and (line := stream.readline()):
        position += len(line)
        yield line.decode()
