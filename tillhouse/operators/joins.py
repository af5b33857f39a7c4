"""Skew-resistant many-to-one joins.

Unique or nearly unique keys use a plain join. Where a join key may be skewed, the caller passes
``spread_by`` columns, which are hashed into a salt that spreads the hot keys across all tasks.

No broadcast hints are used. Spark broadcasts a side only if its size is below the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when, xxhash64

from tillhouse.session import get_broadcast_threshold, get_default_task_count
from tillhouse.sources.filesystem import total_size_exceeds

Keys = str | Sequence[str]

# Keys with at least this fraction of the rows are salted, so there are at most 50 hot keys.
HOT_KEY_FRACTION = 0.02
# Fraction of rows sampled to detect hot keys. Missing one causes skew but never changes results.
_SAMPLE_FRACTION = 0.01
# Number of keys to probe before falling back to a full join to find a shared key.
_INITIAL_PROBE_KEYS = 100


def as_key_list(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Keys,
    how: str,
    spread_by: Keys | None,
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has few rows per key, salting any hot keys.

    Only the lookup rows for hot keys are replicated. Detecting hot keys scans the join keys of
    ``rows``, or of ``sampled``, which can be passed if it has the same keys and is cheaper to read.
    The scan is skipped if the lookup table's files are small enough for it to be broadcast.
    """
    spark = rows.sparkSession
    join_keys = as_key_list(on)
    if not spread_by or not total_size_exceeds(
        spark, lookup_df.inputFiles(), get_broadcast_threshold(spark)
    ):
        return rows.join(lookup_df, join_keys, how)
    key_hash = xxhash64(
        *(col(key).try_cast(rows.schema[key].dataType) for key in join_keys)
    )
    sample_df = (
        (rows if sampled is None else sampled)
        .select(*join_keys)
        .sample(_SAMPLE_FRACTION, seed=0)
    )
    is_hot = key_hash.isin(
        sample_df.select(key_hash.alias("key"))
        .freqItems(["key"], HOT_KEY_FRACTION)
        .first()[0]
    )
    num_salts = 4 * get_default_task_count(spark)
    row_salt = when(
        is_hot, pmod(F.hash(*as_key_list(spread_by)), lit(num_salts))
    ).otherwise(0)
    exploded_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    rows, lookup_df = rows.withColumn("salt", row_salt), lookup_df.withColumn(
        "salt", exploded_salts
    )
    return rows.join(lookup_df, [*join_keys, "salt"], how).drop("salt")


def filter_to_key_range(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Filter ``rows`` to the min/max range of ``key`` in ``others``.

    Rows outside that range cannot match. IDs increase in arrival order, so before a join to one
    month or batch, predicate pushdown lets the Parquet scan skip most of a large table instead
    of shuffling it.
    """
    min_key, max_key = others.agg(F.min(key), F.max(key)).first()
    return rows.filter(col(key).between(lit(min_key), lit(max_key)))


def matching(
    rows: DataFrame, others: DataFrame, on: Keys, spread_by: Keys | None = None
) -> DataFrame:
    """Left semi join: return the rows whose key exists in ``others``, which may have duplicates."""
    return salted_join(
        rows, others.select(*as_key_list(on)).distinct(), on, "left_semi", spread_by
    )


def without(
    rows: DataFrame, others: DataFrame, on: Keys, spread_by: Keys | None = None
) -> DataFrame:
    """Left anti join: return the rows whose key is not in ``others``. Null keys never match."""
    return salted_join(
        rows, others.select(*as_key_list(on)).distinct(), on, "left_anti", spread_by
    )


def intersect_keys(rows: DataFrame, others: DataFrame, on: Keys) -> DataFrame:
    """Return the distinct keys of the large table ``rows`` that also exist in ``others``."""
    return matching(rows.select(*as_key_list(on)).distinct(), others, on)


def has_matching_key(rows: DataFrame, others: DataFrame, key: str) -> bool:
    """Return whether any key of the large table ``rows`` exists in ``others``.

    One match is enough, so the full join runs only if probing the first few keys finds none.
    """
    probe_keys = [
        row[key] for row in rows.select(key).dropna().take(_INITIAL_PROBE_KEYS)
    ]
    if not others.filter(col(key).isin(probe_keys)).isEmpty():
        return True
    return not intersect_keys(rows, others, key).isEmpty()


def add_match_flag(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Keys,
    flag_col: str,
    spread_by: Keys | None = None,
) -> DataFrame:
    """Add a boolean ``flag_col``: whether the key exists in ``lookup_df``, which has one row per key."""
    flagged_keys_df = lookup_df.select(*as_key_list(on), lit(True).alias(flag_col))
    joined_df = salted_join(rows, flagged_keys_df, on, "left", spread_by)
    return joined_df.withColumn(flag_col, col(flag_col).isNotNull())


def prefiltered_left_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Keys,
    flag_col: str,
    spread_by: Keys | None = None,
) -> DataFrame:
    """Left join and mark matches in ``flag_col``. Use this when ``rows`` is the smaller side.

    ``lookup_df`` is first semi-joined to ``rows``, so a small batch doesn't shuffle all of it.
    """
    filtered_df = matching(lookup_df, rows, on).withColumn(flag_col, lit(True))
    joined_df = salted_join(rows, filtered_df, on, "left", spread_by)
    return joined_df.withColumn(flag_col, col(flag_col).isNotNull())
