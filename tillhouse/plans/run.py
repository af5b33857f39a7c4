"""Execution and tracking of a named, resumable sequence of warehouse steps."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.operators.rows import union_all
from tillhouse.reports.audits import count_rows
from tillhouse.schema import table_named
from tillhouse.scratch import materialize
from tillhouse.sources.warehouse import Receipt, Snapshot, Step, Warehouse


class Run:
    """A pipeline run. Steps are labeled "<run>/<step>", so a rerun skips completed steps.

    ``before`` is the warehouse snapshot from when the run first started, even after a restart.
    """

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.warehouse = warehouse
        self.name = name
        self.before: Snapshot = warehouse.apply(f"{name}/start", _mark_start)
        self.receipts: dict[str, Receipt] = {}

    @property
    def refusals(self) -> dict[str, str]:
        """The rejection reason for each rejected step, keyed by step name."""
        return {
            step: result.refusal
            for step, result in self.receipts.items()
            if result.refusal
        }

    def apply(
        self, step: str, job: Callable[..., None], *args: Any, **kwargs: Any
    ) -> Receipt:
        """Run a step, raising if it is rejected."""
        self.receipts[step] = self.warehouse.apply(
            f"{self.name}/{step}", job, *args, **kwargs
        )
        return self.receipts[step]

    def attempt(
        self, step: str, job: Callable[..., None], *args: Any, **kwargs: Any
    ) -> bool:
        """Run a step and return whether it was applied. A rejected step is retried on restart."""
        self.receipts[step] = self.warehouse.attempt(
            f"{self.name}/{step}", job, *args, **kwargs
        )
        return not self.receipts[step].refusal

    def settle(
        self, step: str, job: Callable[..., None], *args: Any, **kwargs: Any
    ) -> None:
        """Run a step and persist any rejection, so that it is not retried on restart.

        Later steps run regardless of the outcome, so a retry would apply this one out of order.
        """
        label = f"{self.name}/{step}/refused"
        if label in self.warehouse.labels:
            saved_result = self.warehouse.receipt(label)
            reason = saved_result.report("refusal").first()[0]
            self.receipts[step] = Receipt(
                saved_result.spark, saved_result.entry, reason
            )
        elif not self.attempt(step, job, *args, **kwargs):
            self.warehouse.apply(label, _record_rejection, self.receipts[step])

    def log(self) -> DataFrame:
        """Return step_number, step, status, table_name and rows_after per step and table written.

        A step that wrote no tables has a single row with null table_name and rows_after.
        """
        step_logs = (
            _count_written_tables(result).select(
                lit(step_number).alias("step_number"),
                lit(step).alias("step"),
                lit(result.status).alias("status"),
                "*",
            )
            for step_number, (step, result) in enumerate(self.receipts.items(), 1)
        )
        return materialize(union_all(step_logs)).orderBy("step_number", "table_name")


def _count_written_tables(result: Receipt) -> DataFrame:
    if not result.entry.changed:
        return result.spark.sql(
            "SELECT string(NULL) AS table_name, bigint(NULL) AS rows_after"
        )
    written_tables = map(table_named, result.entry.changed)
    return count_rows(result, written_tables).withColumnRenamed(
        "row_count", "rows_after"
    )


def _mark_start(step: Step) -> None:
    """Do nothing; the step's journal entry records the initial table state."""


def _record_rejection(step: Step, refused: Receipt) -> None:
    step.after.reports.update(refused.entry.reports)
    step.report(
        "refusal", step.spark.range(1).select(lit(refused.refusal).alias("reason"))
    )
