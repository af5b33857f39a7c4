"""Approximate heavy-hitter detection that avoids shuffling every key."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.scratch import materialize


def find_heavy_hitters(
    df: DataFrame, key: str, weight_col: str, min_share: float, epsilon: float
) -> DataFrame:
    """Return ``key``, ``estimate`` and the exact ``total`` for keys with at least ``min_share`` of it.

    Keys must be non-null integers and weights must be positive. Estimates never overcount, and
    undercount by at most ``epsilon * total``; no key below ``min_share - epsilon`` is reported.
    Each task builds a mergeable Misra-Gries summary, so it emits at most ``1 / epsilon`` rows.
    """
    max_counters = math.ceil(1 / epsilon)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys = np.empty(0, np.int64)
        sums = np.empty(0, np.int64)
        total = 0
        for batch in batches:
            weights = np.concatenate([sums, batch[weight_col].to_numpy()])
            total += int(weights[len(sums) :].sum())
            keys, key_indices = np.unique(
                np.append(keys, batch[key].to_numpy()), return_inverse=True
            )
            sums = np.zeros(len(keys), np.int64)
            np.add.at(sums, key_indices, weights)
            if len(keys) > max_counters:
                sums -= np.partition(sums, -max_counters - 1)[-max_counters - 1]
                keys, sums = keys[sums > 0], sums[sums > 0]
        # Emit the partition's exact total as an extra row with a null key.
        columns = [[*keys.tolist(), None], [*sums.tolist(), total]]
        yield pa.record_batch(
            [pa.array(c, pa.int64()) for c in columns], [key, "estimate"]
        )

    summaries_df = df.select(key, weight_col).mapInArrow(
        summarize_partition, f"{key} bigint, estimate bigint"
    )
    merged_df = materialize(
        summaries_df.groupBy(key).agg(F.sum("estimate").alias("estimate"))
    )
    total = merged_df.filter(col(key).isNull()).agg(F.sum("estimate")).first()[0] or 0
    is_heavy_hitter = col(key).isNotNull() & (
        col("estimate") >= (min_share - epsilon) * total
    )
    return merged_df.filter(is_heavy_hitter).withColumn(
        "total", lit(total).cast("bigint")
    )
