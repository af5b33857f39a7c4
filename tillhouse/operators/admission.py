"""FIFO, all-or-nothing allocation of limited resources.

Tickets are processed in queue order. Each claims amounts of several resources and either gets all
of them or none, leaving the capacity for later tickets. For example, an order claims product
stock, a new customer claims an email and a phone number, and an uploaded file claims its row keys.

Resources with enough capacity for all their claims cannot cause a rejection and are filtered out.
The remaining claims are range-partitioned by queue position into task-sized chunks (the ``piece``
column), which are processed in parallel.

A chunk does not know how much the earlier chunks will consume, but it has a lower and an upper
bound. A ticket that fits under both is admitted, one that fits under neither is rejected, and the
rest stay open for the next pass, which coalesces adjacent chunks that have become small. Every
pass resolves at least the first open chunk. The result is exact.

If a pass resolves little more than that, the tickets form dependency chains. Only then is it worth
computing their conflict groups (connected components), which are independent and so each have
their own first chunk.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    from_json,
    least,
    lit,
    pmod,
)

from tillhouse.operators.joins import Keys, as_key_list, salted_join
from tillhouse.operators.links import connected_groups
from tillhouse.operators.ordering import SLICE_COLUMN, with_range_slices
from tillhouse.operators.rows import union_all
from tillhouse.scratch import materialize
from tillhouse.session import get_default_task_count, get_task_count_for_rows

# Lower bound on the target number of claims per task.
MIN_CLAIMS_PER_TASK = 2000
# A pass has stalled if it leaves more than this fraction of its claims open.
_STALL_RATIO = 0.9


def find_rejected_tickets(
    claims: DataFrame,
    ticket_keys: Keys,
    resource_keys: Keys,
    least_share: int = MIN_CLAIMS_PER_TASK,
) -> DataFrame:
    """Return the distinct ``ticket_keys`` of the rejected tickets.

    ``claims`` has one row per ticket and resource, without nulls: a positive ``amount`` and the
    resource's ``capacity``. Tickets that share a resource must differ in their first key column,
    which is their integer queue position. ``claims`` is read more than once.
    """
    queue = ClaimQueue(as_key_list(ticket_keys), as_key_list(resource_keys))
    contested = materialize(queue.contested(claims))
    open_count = contested.count()
    if not open_count:
        return contested.select(*queue.ticket)
    chunk_size = _claims_per_task(contested, open_count, least_share)
    num_tasks = (open_count - 1) // chunk_size + 1
    pending = queue.in_slices(contested, num_tasks)
    rejected_dfs = []
    is_grouped = False
    while True:
        processed = materialize(queue.serve(pending, num_tasks))
        rejected_dfs.append(
            processed.where("verdict = 'refused'").select(*queue.ticket)
        )
        chunk_counts_df = processed.groupBy("piece").agg(
            expr("count_if(verdict = 'open')")
        )
        open_by_chunk = dict(chunk_counts_df.collect())  # At most one row per task.
        open_count, previous_open_count = sum(open_by_chunk.values()), open_count
        if not open_count:
            return union_all(rejected_dfs).distinct()
        # Skip the stall check on the first pass: with nothing allocated yet, it can reject few tickets.
        if (
            not is_grouped
            and len(rejected_dfs) > 1
            and open_count > _STALL_RATIO * previous_open_count
        ):
            contested = materialize(
                queue.contested(materialize(queue.still_open(processed)))
            )
            pending = materialize(queue.in_pieces(contested, chunk_size))
            is_grouped = True
        else:
            pending = processed.withColumn(
                "piece", _coalesced_chunk_id(open_by_chunk, chunk_size)
            )


def _claims_per_task(claims: DataFrame, size: int, least_share: int) -> int:
    """Return the target number of claims per task, given ``size`` claims in total."""
    return max(
        size // get_task_count_for_rows(claims.sparkSession, size) + 1, least_share
    )


def _coalesced_chunk_id(open_by_chunk: dict[int, int], chunk_size: int) -> Column:
    """Return new chunk IDs, merging adjacent chunks whose open claims fit in ``chunk_size``."""
    new_ids, new_id, merged_count = [], 0, 0
    for chunk_id in range(max(open_by_chunk) + 1):
        open_count = open_by_chunk.get(chunk_id, 0)
        if merged_count and merged_count + open_count > chunk_size:
            new_id, merged_count = new_id + 1, 0
        new_ids.append(new_id)
        merged_count += open_count
    return from_json(lit(json.dumps(new_ids)), "array<bigint>")[
        col("piece").cast("int")
    ]


@dataclass(frozen=True)
class ClaimQueue:
    """Allocation steps over a table of claims whose ``verdict`` is 'open', 'admitted' or 'refused'."""

    ticket: list[str]
    resource: list[str]

    def contested(self, claims: DataFrame) -> DataFrame:
        """Return the claims on oversubscribed resources, with each resource's ``first`` ticket."""
        claims = claims.selectExpr(
            *self.ticket,
            *self.resource,
            "bigint(amount) amount",
            "bigint(capacity) capacity",
        )
        oversubscribed = (
            claims.groupBy(*self.resource)
            .agg(
                F.min(self.ticket[0]).alias("first"),
                expr("sum(amount) > max(capacity) scarce"),
            )
            .where("scarce")
            .selectExpr(*self.resource, "first", "'open' AS verdict")
        )
        return salted_join(claims, oversubscribed, self.resource, "inner", self.ticket)

    def still_open(self, processed: DataFrame) -> DataFrame:
        """Return the open claims, with the admitted amounts deducted from ``capacity``."""
        admitted = processed.where("verdict = 'admitted'")
        allocated = admitted.groupBy(*self.resource).agg(F.sum("amount").alias("taken"))
        pending = processed.where("verdict = 'open'")
        pending = salted_join(pending, allocated, self.resource, "left", self.ticket)
        return pending.withColumn("capacity", expr("capacity - coalesce(taken, 0)"))

    def in_slices(self, claims: DataFrame, count: int) -> DataFrame:
        """Like ``in_pieces``, but treat all claims as one group of about ``count`` chunks."""
        chunk_id = least(col(SLICE_COLUMN), lit(count - 1)).cast("bigint")
        sliced = with_range_slices(claims, self.ticket[0], count)
        return sliced.withColumns({"group_id": lit(0), "piece": chunk_id}).drop(
            "first", SLICE_COLUMN
        )

    def in_pieces(self, claims: DataFrame, least_share: int) -> DataFrame:
        """Replace ``first`` with the claim's conflict ``group_id`` and its chunk (``piece``) in it."""
        position_col = self.ticket[0]
        chunk_size = _claims_per_task(claims, claims.count(), least_share)
        groups = connected_groups(claims.select(position_col, "first").toDF("a", "b"))
        grouped = salted_join(
            with_range_slices(claims, position_col),
            groups.toDF(position_col, "group_id"),
            position_col,
            "left",
            self.resource,
        ).withColumn("group_id", coalesce("group_id", position_col))
        running_count = F.sum("count").over(
            Window.partitionBy("group_id").orderBy(SLICE_COLUMN)
        )
        chunk_id = floor((running_count - col("count") / 2) / chunk_size).alias("piece")
        chunks = (
            grouped.groupBy("group_id", SLICE_COLUMN)
            .count()
            .select("group_id", SLICE_COLUMN, chunk_id)
        )
        return grouped.join(chunks, ["group_id", SLICE_COLUMN]).drop(
            "first", SLICE_COLUMN
        )

    def serve(self, claims: DataFrame, num_tasks: int | None = None) -> DataFrame:
        """Run one pass, evaluating the open claims against the capacity left by the admitted ones.

        A ticket admitted out of order left enough capacity for every open claim before it, so
        deducting its amount early does not affect them.
        """
        pool_keys = [*self.resource, "piece"]
        num_tasks = num_tasks or get_default_task_count(claims.sparkSession)
        resource_window = Window.partitionBy(*self.resource)
        admitted_amount = expr("sum(if(verdict = 'admitted', amount, 0))")
        open_amount = expr("sum(if(verdict = 'open', amount, 0))")
        bounds = claims.groupBy(*pool_keys).agg(
            F.sum(admitted_amount).over(resource_window).alias("taken"),
            (
                F.sum(open_amount).over(resource_window.orderBy("piece")) - open_amount
            ).alias("ahead"),
        )
        pending = claims.where("verdict = 'open'").join(bounds, pool_keys)
        partition_id = pmod(F.hash("group_id") + col("piece"), lit(num_tasks)).cast(
            "int"
        )
        ticket_keys, columns = self.ticket, claims.columns

        def decide_partition(pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values(ticket_keys, ignore_index=True)
            ticket_ids, pool_ids = (
                pdf.groupby(keys, sort=False).ngroup()
                for keys in (ticket_keys, pool_keys)
            )
            verdicts = _decide_claims(
                ticket_ids, pool_ids, pdf.amount, pdf.capacity, pdf.ahead
            )
            return pdf.assign(verdict=verdicts)[columns]

        return (
            pending.withColumns(
                {"capacity": expr("capacity - taken"), "task": partition_id}
            )
            .repartitionById(num_tasks, "task")
            .groupBy("task")
            .applyInPandas(decide_partition, claims.schema.toNullable())
        )


def _decide_claims(
    ticket_ids: pd.Series,
    pool_ids: pd.Series,
    amounts: pd.Series,
    capacity: pd.Series,
    prior_demand: pd.Series,
) -> pd.Series:
    """Return a verdict for each claim, evaluated in queue order.

    A pool is one resource within one chunk. Earlier chunks may consume up to ``prior_demand`` of
    its ``capacity``.
    """
    demand = prior_demand + amounts.groupby(pool_ids).cumsum()
    is_guaranteed = (demand <= capacity).groupby(ticket_ids).transform("all")
    capacity = capacity - (amounts * is_guaranteed).groupby(pool_ids).transform("sum")
    is_undecided = ~is_guaranteed & (amounts <= capacity).groupby(ticket_ids).transform(
        "all"
    )

    # Only tickets that depend on the verdict of a preceding ticket are processed sequentially.
    columns = (
        series[is_undecided].tolist()
        for series in (ticket_ids, pool_ids, amounts, capacity, capacity - prior_demand)
    )
    claims = list(zip(*columns))
    max_available, min_available = (
        {claim[1]: claim[bound_index] for claim in claims} for bound_index in (3, 4)
    )
    verdicts = {}
    for ticket_id, ticket_claims in groupby(claims, itemgetter(0)):
        requested = [claim[1:3] for claim in ticket_claims]
        if all(amount <= max_available[pool_id] for pool_id, amount in requested):
            is_admitted = all(
                amount <= min_available[pool_id] for pool_id, amount in requested
            )
            verdicts[ticket_id] = "admitted" if is_admitted else "open"
            for pool_id, amount in requested:
                min_available[pool_id] -= amount
                max_available[pool_id] -= amount * is_admitted
    return (
        ticket_ids.map(pd.Series(verdicts, dtype="string"))
        .fillna("refused")
        .mask(is_guaranteed, "admitted")
    )
