"""Running balances that reject any movement that would take them below zero or above a ceiling.

This is not a running sum: a rejected movement leaves the balance unchanged, so a later, smaller
one may be applied. From 10, the movements -6, -7, -3 end at 1. However, a running sum is correct
up to an account's first rejection, and if no movement could be applied after that, the rest are
rejected in bulk. Both cases are handled in the JVM. Only the remaining rows are sorted by account
and scanned in batches, carrying the balance as state. Leading withdrawals that the opening balance
covers are excluded from the search for the first rejection.

A hot account, too large for one task, is split into slices that are scanned in parallel from
estimated starting balances. Each scan also yields the range of starting balances for which its
results are valid. Propagating balances through these summaries corrects the estimates, and only
slices that now start outside their range are rescanned. The first of those has an exact start, so
the final result is always exact. A balance that reaches zero no longer depends on its starting
value, so this usually converges in two or three passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, min_by, when

from tillhouse.operators.joins import salted_join
from tillhouse.operators.ordering import (
    SLICE_COLUMN,
    with_running_total,
    with_range_slices,
)
from tillhouse.scratch import materialize
from tillhouse.session import get_default_task_count

# An account with fewer movements than this is never worth slicing.
HOT_ACCOUNT_THRESHOLD = 100_000

UNBOUNDED = 2**61


def apply_movements(
    movements: DataFrame,
    account_col: str,
    order_col: str,
    ceiling: int = UNBOUNDED,
    busy_moves: int = HOT_ACCOUNT_THRESHOLD,
) -> DataFrame:
    """Add an ``applied`` flag and the account's resulting ``balance`` to each movement.

    Each row needs an integer ``account_col``, an ``order_col`` that is unique within the account,
    a signed ``change`` and the account's ``opening`` balance, none of them null. ``movements`` is
    read more than once.
    """
    hot_accounts = _find_hot_accounts(movements, account_col, busy_moves)
    is_hot = col(account_col).isin(hot_accounts)
    with_balances = materialize(
        _add_running_balances(
            movements.filter(~is_hot), account_col, order_col, ceiling
        )
    )
    safe = with_balances.filter("safe").selectExpr(
        *movements.columns, "true AS applied", "balance"
    )
    unchecked = with_balances.filter("NOT safe").drop("safe")
    if hot_accounts:
        hot_totals = with_running_total(
            movements.filter(is_hot), account_col, order_col, "change", "net"
        )
        unchecked = unchecked.union(
            hot_totals.selectExpr(*movements.columns, "opening + net AS balance")
        )
    unchecked = materialize(unchecked)
    rejection_position = when(~col("balance").between(0, ceiling), col(order_col))
    last_valid_balance = min_by(expr("balance - change"), rejection_position)
    needs_scan = (last_valid_balance + F.max("change") >= 0) & (
        last_valid_balance + F.min("change") <= ceiling
    )
    first_rejections = materialize(
        unchecked.groupBy(account_col)
        .agg(
            F.min(rejection_position).alias("stop"),
            last_valid_balance.alias("left"),
            needs_scan.alias("hopeful"),
        )
        .filter("stop IS NOT NULL")
    )
    with_rejections = salted_join(
        unchecked, first_rejections, account_col, "left", spread_by=order_col
    )
    applied = coalesce(col(order_col) < col("stop"), lit(True))
    balance = when(applied, col("balance")).otherwise(col("left"))
    resolved = safe.union(
        with_rejections.filter(applied | ~col("hopeful")).select(
            *movements.columns, applied.alias("applied"), balance.alias("balance")
        )
    )
    if first_rejections.filter("hopeful").isEmpty():
        return resolved
    unresolved = with_rejections.filter(~applied & col("hopeful")).select(
        *movements.columns, "left"
    )
    scan_input = unresolved.filter(~is_hot).withColumns(
        {SLICE_COLUMN: lit(0), "start": col("left")}
    )
    if hot_accounts:
        sliced = with_range_slices(materialize(unresolved.filter(is_hot)), order_col)
        start_balances = _compute_slice_start_balances(
            sliced, account_col, order_col, ceiling
        )
        scan_input = scan_input.unionByName(
            sliced.join(start_balances, [account_col, SLICE_COLUMN])
        )
    return resolved.union(
        _apply_movements_by_slice(scan_input, account_col, order_col, ceiling).select(
            *resolved.columns
        )
    )


def _find_hot_accounts(
    movements: DataFrame, account_col: str, busy_moves: int
) -> list[int]:
    """Return the accounts whose row count exceeds both ``busy_moves`` and the per-task average."""
    num_tasks = get_default_task_count(movements.sparkSession)
    counts = movements.rollup(account_col).count().filter(col("count") > busy_moves)
    # Fewer than num_tasks accounts can exceed that average. The null account is the rollup total.
    top_counts = dict(counts.orderBy(desc("count")).take(num_tasks + 1))
    rows_per_task = top_counts.pop(None, 0) // num_tasks
    return [
        account_id
        for account_id, row_count in top_counts.items()
        if row_count > rows_per_task
    ]


def _add_running_balances(
    movements: DataFrame, account_col: str, order_col: str, ceiling: int
) -> DataFrame:
    """Add the running ``balance`` assuming no rejections, and a ``safe`` flag.

    A row is safe if all movements up to it are withdrawals that the opening balance covers.
    """
    account_window = Window.partitionBy(account_col).orderBy(order_col)
    rows_window = account_window.rowsBetween(Window.unboundedPreceding, 0)
    # Use a range frame so that movements tied on the order column are all safe or all unsafe.
    range_window = account_window.rangeBetween(Window.unboundedPreceding, 0)
    is_safe = (
        (F.max("change").over(range_window) <= 0)
        & (
            F.min("opening").over(range_window) + F.sum("change").over(range_window)
            >= 0
        )
        & (F.max("opening").over(range_window) <= ceiling)
    )
    balance = col("opening") + F.sum("change").over(rows_window)
    return movements.withColumns({"balance": balance, "safe": is_safe})


def _compute_slice_start_balances(
    sliced: DataFrame, account_col: str, order_col: str, ceiling: int
) -> DataFrame:
    """Return the exact starting balance of every slice.

    Each slice is summarised by its ``net`` change, valid for any start from ``low`` to ``high``.
    """
    movements = sliced.select(account_col, SLICE_COLUMN, "left", order_col, "change")
    group_keys = [account_col, SLICE_COLUMN, "left"]
    summaries = movements.groupBy(*group_keys).agg(
        F.sum("change").alias("net"),
        (-F.sum("change")).alias("low"),
        (ceiling - F.sum("change")).alias("high"),
        lit(False).alias("scanned"),
    )
    is_exact = col("scanned") & col("start").between(col("low"), col("high"))
    applied = col("applied")
    change = col("change")
    attempted_balance = when(applied, col("balance")).otherwise(col("balance") + change)
    # The start at which this movement would end at zero. Starting `ceiling` higher ends at the ceiling.
    start_for_zero = col("start") - attempted_balance
    min_start = when(applied, start_for_zero).when(
        attempted_balance > ceiling, start_for_zero + ceiling + 1
    )
    max_start = when(applied, start_for_zero + ceiling).when(
        attempted_balance < 0, start_for_zero - 1
    )
    while True:
        schema = summaries.withColumn("start", col("net")).schema.toNullable()
        propagated = materialize(
            summaries.groupBy(account_col).applyInArrow(
                _propagate_start_balances, schema
            )
        )
        stale = propagated.filter(~is_exact).select(account_col, SLICE_COLUMN, "start")
        if stale.isEmpty():
            return propagated.select(account_col, SLICE_COLUMN, "start")
        rescanned = (
            _apply_movements_by_slice(
                movements.join(stale, [account_col, SLICE_COLUMN]),
                account_col,
                order_col,
                ceiling,
            )
            .groupBy(*group_keys)
            .agg(
                F.sum(when(applied, change).otherwise(0)).alias("net"),
                F.max(min_start.otherwise(-UNBOUNDED)).alias("low"),
                F.min(max_start.otherwise(UNBOUNDED)).alias("high"),
                lit(True).alias("scanned"),
            )
        )
        summaries = propagated.filter(is_exact).drop("start").unionByName(rescanned)


def _propagate_start_balances(summaries: pa.Table) -> pa.Table:
    """Add the ``start`` balance to one account's slice summaries (at most one row per task)."""
    summaries = summaries.sort_by(SLICE_COLUMN)
    start_balances = [summaries["left"][0].as_py()]
    for summary in summaries.select(["low", "high", "net"]).to_pylist():
        start_balances.append(
            min(max(start_balances[-1], summary["low"]), summary["high"])
            + summary["net"]
        )
    return summaries.append_column("start", pa.array(start_balances[:-1], pa.int64()))


def _apply_movements_by_slice(
    movements: DataFrame, account_col: str, order_col: str, ceiling: int
) -> DataFrame:
    """Apply the movements of each (account, slice) in order, from its ``start`` balance."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_balance = None, 0
        for batch in batches:
            accounts = batch[account_col].to_numpy()
            slices = batch[SLICE_COLUMN].to_numpy()
            key_changed = (accounts[1:] != accounts[:-1]) | (slices[1:] != slices[:-1])
            run_offsets = np.flatnonzero(np.append(True, key_changed))
            start_balances = batch["start"].to_numpy()[run_offsets]
            if (accounts[0], slices[0]) == last_key:
                start_balances[0] = last_balance
            applied, balances = _apply_movement_runs(
                batch["change"].to_numpy(), run_offsets, start_balances, ceiling
            )
            last_key = (accounts[-1], slices[-1])
            last_balance = balances[-1]
            with_applied = batch.append_column("applied", pa.array(applied))
            yield with_applied.append_column("balance", pa.array(balances))

    schema = (
        movements.schema.toNullable().add("applied", "boolean").add("balance", "long")
    )
    partitioned = movements.repartition(
        get_default_task_count(movements.sparkSession), account_col, SLICE_COLUMN
    )
    return partitioned.sortWithinPartitions(
        account_col, SLICE_COLUMN, order_col
    ).mapInArrow(scan_partition, schema)


def _apply_movement_runs(
    changes: np.ndarray,
    run_offsets: np.ndarray,
    start_balances: np.ndarray,
    ceiling: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Apply contiguous runs of movements that begin at ``run_offsets`` with ``start_balances``."""
    run_lengths = np.diff(run_offsets, append=len(changes))

    def compute_balances(applied: np.ndarray) -> np.ndarray:
        running_sums = np.cumsum(changes * applied, dtype=np.int64)
        return running_sums + np.repeat(
            start_balances - np.append(0, running_sums)[run_offsets], run_lengths
        )

    def apply_change(balance: int, change: int) -> int:
        return balance + change if 0 <= balance + change <= ceiling else balance

    # A withdrawal that exceeds the starting balance plus all prior deposits is always rejected.
    applied = compute_balances(changes > 0) + np.minimum(changes, 0) >= 0
    balances = compute_balances(applied)
    out_of_bounds = applied & ((balances < 0) | (balances > ceiling))
    # The remaining sums are correct up to a run's first rejection; only iterate over the rest.
    for run in np.flatnonzero(np.logical_or.reduceat(out_of_bounds, run_offsets)):
        run_indices = np.arange(run_offsets[run], run_offsets[run] + run_lengths[run])
        tail_indices = run_indices[
            applied[run_indices] & np.logical_or.accumulate(out_of_bounds[run_indices])
        ]
        prior_balance = int(balances[tail_indices[0]] - changes[tail_indices[0]])
        tail_balances = np.fromiter(
            accumulate(
                changes[tail_indices].tolist(), apply_change, initial=prior_balance
            ),
            np.int64,
        )
        attempted_balances = tail_balances[:-1] + changes[tail_indices]
        applied[tail_indices] = (attempted_balances >= 0) & (
            attempted_balances <= ceiling
        )
    return applied, compute_balances(applied)
