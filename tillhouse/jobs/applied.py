"""Track applied request IDs for deduplication, since the feed may redeliver a request later."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.joins import filter_to_key_range
from tillhouse.schema import APPLIED_REQUESTS
from tillhouse.sources.warehouse import Snapshot, Step


def filter_unapplied_requests(snapshot: Snapshot, requests: DataFrame) -> DataFrame:
    """Return the rows of ``requests`` that no earlier step has applied."""
    if not snapshot.has(APPLIED_REQUESTS.name):
        return requests
    applied_df = filter_to_key_range(
        snapshot.read(APPLIED_REQUESTS.name), requests, "request_id"
    )
    return requests.join(applied_df, "request_id", "left_anti")


def mark_applied(step: Step, requests: DataFrame) -> None:
    """Record ``requests`` as applied. The caller must ensure none of them is already recorded."""
    step.create(APPLIED_REQUESTS.name, APPLIED_REQUESTS.ddl)
    step.append(APPLIED_REQUESTS.name, requests.select("request_id").distinct())
