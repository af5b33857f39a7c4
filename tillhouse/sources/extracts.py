"""Read a folder of Parquet extracts, with one ``<table>.parquet`` file or folder per table."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import table_named


class TableProvider(Protocol):
    """Interface for reading tables by name from extracts, a warehouse or a warehouse step."""

    spark: SparkSession

    def read(self, table: str) -> DataFrame: ...


@dataclass(frozen=True)
class ExtractReader:
    """Reads extracts with their declared schemas instead of using schema inference."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(table_named(table).ddl).parquet(self.path(table))

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an extract as a file stream, oldest file first, including files added later."""
        reader = self.spark.readStream.schema(table_named(table).ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream rejects a single file path, so use a glob that matches a file or a folder.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")


def read_extracts(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """Read several extracts from one folder, in the order given."""
    reader = ExtractReader(spark, folder)
    return [reader.read(table) for table in tables]
