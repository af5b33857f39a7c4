"""Parquet tables that jobs update in labelled, atomic steps.

Spark can't overwrite a table that it is reading, and updates such as salary raises or restocks
are not idempotent. Each job therefore writes its outputs to new folders, then commits a small
journal file listing the folders that make up each table::

    <root>/data/<step>/...                  ordinary Parquet folders
    <root>/journal/<number>-<label>.json    written last

A job that fails before the commit leaves the tables unchanged, and a committed label is never
reapplied. This module never deletes data. A warehouse supports one writer application at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from threading import RLock
from typing import Any, TypedDict
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.rows import empty_dataframe
from tillhouse.scratch import scratch_scope
from tillhouse.session import map_concurrently
from tillhouse.sources.filesystem import Folder


class Refused(Exception):
    """Raised when a step would violate a constraint. No table changes are committed."""


class TableLocation(TypedDict):
    """The Parquet folders that hold a table, and the schema to read them with."""

    schema: str
    folders: list[str]


@dataclass
class JournalEntry:
    """The state of all tables and exports after a step, plus that step's reports and metrics."""

    tables: dict[str, TableLocation] = field(default_factory=dict)
    exports: dict[str, str] = field(default_factory=dict)
    issued_ids: dict[str, int] = field(default_factory=dict)
    changed: list[str] = field(default_factory=list)
    reports: dict[str, TableLocation] = field(default_factory=dict)
    figures: dict[str, int] = field(default_factory=dict)

    def successor(self) -> JournalEntry:
        """Return the next step's initial entry, copying only tables, exports and issued IDs."""
        return JournalEntry(
            dict(self.tables), dict(self.exports), dict(self.issued_ids)
        )


def _build_location(df: DataFrame, *folders: str) -> TableLocation:
    schema = ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
    return TableLocation(schema=schema, folders=list(folders))


def _read(
    spark: SparkSession, locations: dict[str, TableLocation], name: str
) -> DataFrame:
    if name not in locations:
        raise LookupError(f"{name!r} is not one of {sorted(locations)}")
    schema = locations[name]["schema"]
    folders = locations[name]["folders"]
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else empty_dataframe(spark, schema)
    )


class Snapshot:
    """A view of the tables and exports as of one journal entry."""

    def __init__(self, spark: SparkSession, entry: JournalEntry) -> None:
        self.spark = spark
        self.entry = entry

    def has(self, table: str) -> bool:
        return table in self.entry.tables

    def read(self, table: str) -> DataFrame:
        return _read(self.spark, self.entry.tables, table)

    def highest_issued_id(self, table: str) -> int:
        return self.entry.issued_ids.get(table, 0)

    def export_folder(self, name: str) -> str | None:
        """Return the folder containing an export's current files, or None if there are none."""
        return self.entry.exports.get(name)


class Receipt(Snapshot):
    """The snapshot after a step, with its reports, metrics and rejection reason, if any."""

    def __init__(
        self,
        spark: SparkSession,
        entry: JournalEntry,
        rejection_reason: str | None = None,
    ) -> None:
        super().__init__(spark, entry)
        self.refusal = rejection_reason
        self.figures = entry.figures

    @property
    def status(self) -> str:
        return f"refused: {self.refusal}" if self.refusal else "applied"

    def report(self, name: str) -> DataFrame:
        return _read(self.spark, self.entry.reports, name)


class Step(Snapshot):
    """A job's transaction context: reads see the pre-step snapshot and table writes are staged."""

    def __init__(
        self, spark: SparkSession, base_entry: JournalEntry, root: str, name: str
    ) -> None:
        super().__init__(spark, base_entry)
        self.after = base_entry.successor()
        self.root = root
        self.folder = f"{root}/data/{name}"
        self._table_writes: list[tuple[DataFrame, str]] = []
        self._report_writes: list[tuple[DataFrame, str]] = []
        self._checks: list[tuple[str, Callable[[Snapshot], DataFrame]]] = []

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, creating it if it doesn't exist."""
        self._set(table, _build_location(df, self._stage(table, df)))

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df``, conformed to the table's schema, without rewriting existing rows."""
        location = self.after.tables[table]
        folder = self._stage(table, df.to(StructType.fromDDL(location["schema"])))
        self.after.tables[table] = TableLocation(
            location, folders=[*location["folders"], folder]
        )
        if table not in self.after.changed:
            self.after.changed.append(table)

    def create(self, table: str, schema: str) -> None:
        """Create an empty table if it doesn't already exist."""
        if not self.has(table):
            self._set(table, TableLocation(schema=schema, folders=[]))

    def attach(self, table: str, schema: str, *paths: str) -> None:
        """Register existing Parquet files as a table without copying or modifying them."""
        self._set(table, TableLocation(schema=schema, folders=list(paths)))

    def add_column(self, table: str, column: str, data_type: str) -> None:
        """Append a nullable column without rewriting files. Existing rows read it as null."""
        location = self.entry.tables[table]
        schema = f"{location['schema']}, `{column}` {data_type}"
        self._set(table, TableLocation(schema=schema, folders=location["folders"]))
        _read(
            self.spark, self.after.tables, table
        )  # Fail fast on an invalid name or type.

    def report(self, name: str, df: DataFrame) -> None:
        """Stage ``df`` as a report in the step result, written even if the step is rejected."""
        folder = f"{self.folder}/reports/{name}"
        self._report_writes.append((df, folder))
        self.after.reports[name] = _build_location(df, folder)

    def record(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report immediately and read it back for reuse within the job."""
        folder = f"{self.folder}/reports/{name}"
        df.write.parquet(folder)
        self.after.reports[name] = _build_location(df, folder)
        return _read(self.spark, self.after.reports, name)

    def issue_ids(self, table: str, max_id: int) -> None:
        """Record the table's ID high-water mark, which persists even if that row is deleted."""
        self.after.issued_ids[table] = max_id

    def note(self, **metrics: int) -> None:
        """Record named metrics in the step result."""
        self.after.figures.update(metrics)

    def forbid(
        self, description: str, find_violations: Callable[[Snapshot], DataFrame]
    ) -> None:
        """Add a post-write check that rejects the step if ``find_violations`` returns any rows."""
        self._checks.append((description, find_violations))

    def run(self, job: Callable[..., None], *args: Any, **kwargs: Any) -> Receipt:
        """Run the job, write its staged outputs and evaluate its checks.

        If the job raises ``Refused``, only its reports are written.
        """
        with scratch_scope(self.spark):
            try:
                job(self, *args, **kwargs)
            except Refused as error:
                self._write(self._report_writes)
                return self._refused(str(error))
            self._write(self._table_writes + self._report_writes)
            result = Receipt(self.spark, self.after)
            for description, find_violations in self._checks:
                if not find_violations(result).isEmpty():
                    return self._refused(f"the new tables would hold {description}")
            return result

    def _refused(self, reason: str) -> Receipt:
        unchanged_entry = self.entry.successor()
        unchanged_entry.reports = self.after.reports
        return Receipt(self.spark, unchanged_entry, reason or "refused")

    def _stage(self, table: str, df: DataFrame) -> str:
        folder = f"{self.folder}/tables/{table}-{len(self._table_writes)}"
        self._table_writes.append((df, folder))
        return folder

    def _set(self, table: str, location: TableLocation) -> None:
        if table in self.after.changed:
            raise ValueError(
                f"this would discard the step's earlier change to {table!r}"
            )
        self.after.tables[table] = location
        self.after.changed.append(table)

    def _write(self, writes: list[tuple[DataFrame, str]]) -> None:
        map_concurrently(
            self.spark, lambda write: write[0].write.parquet(write[1]), writes
        )


class Warehouse(Snapshot):
    """The latest snapshot of the tables under ``root``, with methods to apply new steps."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = Folder(spark, root).path
        self._journal = Folder(spark, f"{self.root}/journal")
        self._lock = RLock()
        file_names = self._journal.names("*.json")
        labels = (
            unquote(name.partition("-")[2].removesuffix(".json")) for name in file_names
        )
        self._files = dict(zip(labels, file_names))
        super().__init__(
            spark, self._load(file_names[-1]) if file_names else JournalEntry()
        )

    @property
    def labels(self) -> list[str]:
        """The labels of the applied steps, oldest first."""
        return list(self._files)

    def receipt(self, label: str) -> Receipt:
        """Return the result of a previously applied step."""
        return Receipt(self.spark, self._load(self._files[label]))

    def unused_folders(self) -> list[str]:
        """List past step folders that no current table references. Old step results still may."""
        table_folders = [
            folder
            for table in self.entry.tables.values()
            for folder in table["folders"]
        ]
        in_use = {folder.rpartition("/tables/")[0] for folder in table_folders}
        data_folder = Folder(self.spark, f"{self.root}/data")
        past_steps = (
            name
            for name in data_folder.names()
            if int(name.partition("-")[0]) < len(self._files)
        )
        return sorted({f"{data_folder.path}/{name}" for name in past_steps} - in_use)

    def apply(
        self, label: str, job: Callable[..., None], *args: Any, **kwargs: Any
    ) -> Receipt:
        """Run ``job(step, ...)`` unless ``label`` was already applied. Raise if it is rejected."""
        result = self.attempt(label, job, *args, **kwargs)
        if result.refusal:
            report_paths = [
                location["folders"][0] for location in result.entry.reports.values()
            ]
            raise Refused(f"{label}: {result.refusal}; reports: {report_paths}")
        return result

    def attempt(
        self, label: str, job: Callable[..., None], *args: Any, **kwargs: Any
    ) -> Receipt:
        """Like ``apply``, but return a rejection in the result. A rejected label can be retried."""
        with self._lock:
            if label in self._files:
                return self.receipt(label)
            version = f"{len(self._files):010d}"
            step = Step(
                self.spark, self.entry, self.root, f"{version}-{uuid4().hex[:12]}"
            )
            result = step.run(job, *args, **kwargs)
            if not result.refusal:
                self._commit(version, label, result.entry)
            return result

    def _commit(self, version: str, label: str, entry: JournalEntry) -> None:
        if self._journal.names(f"{version}-*.json"):
            raise RuntimeError(
                f"another application changed {self.root}; open it again and retry"
            )
        name = f"{version}-{quote(label, safe='')}.json"
        self._journal.publish_text(name, json.dumps(asdict(entry), indent=1))
        self._files[label] = name
        self.entry = entry

    def _load(self, name: str) -> JournalEntry:
        return JournalEntry(**json.loads(self._journal.read_text(name)))
