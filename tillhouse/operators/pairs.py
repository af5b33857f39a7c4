"""Tiled self-joins that generate the pairs within each group, for pairwise reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import salted_join
from tillhouse.scratch import materialize
from tillhouse.session import get_default_task_count, get_task_count_for_rows

TILE_SIZE = 256


def with_partners(
    members_df: DataFrame, group_col: str, key: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``group_col``, a ``member`` struct, and an array of ``partners`` from the same group.

    Across all of a member's rows, the partners cover its whole group, including itself. Large groups
    are hashed by ``key`` into tiles of about ``tile_size`` rows, and each tile pair is processed
    independently, so no task holds a whole group. ``members_df`` is read more than once.
    """
    tile_pairs_df = _build_tile_pairs(
        members_df, group_col, key, tile_size, upper_half=False
    )
    return tile_pairs_df.selectExpr(group_col, "explode(members) AS member", "partners")


def unordered_pairs(
    members_df: DataFrame, group_col: str, key: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each pair of distinct members within a group once, as ``member`` and ``partner``."""
    tile_pairs_df = _build_tile_pairs(
        members_df, group_col, key, tile_size, upper_half=True
    )
    exploded_df = tile_pairs_df.selectExpr(
        "posexplode(members) AS (place, member)", "partners", "diagonal"
    )
    return exploded_df.selectExpr(
        "member",
        "explode(if(diagonal, slice(partners, 1, place), partners)) AS partner",
    )


def _build_tile_pairs(
    members_df: DataFrame, group_col: str, key: str, tile_size: int, upper_half: bool
) -> DataFrame:
    """Return each group's tile pairs as ``members`` and ``partners``; ``diagonal`` marks self-pairs."""
    member_struct = struct(*(name for name in members_df.columns if name != group_col))
    member_list = sort_array(collect_list(member_struct)).alias("members")
    tile_count = ceil(count("*") / tile_size).alias("tiles")
    large_groups_df = materialize(
        members_df.groupBy(group_col).agg(tile_count).filter("tiles > 1")
    )
    small_groups_df = salted_join(
        members_df, large_groups_df, group_col, "left_anti", spread_by=key
    )
    # Map-side aggregation doesn't shrink the data for collect_list, so repartition first.
    small_groups_df = small_groups_df.repartition(
        get_task_count_for_rows(members_df.sparkSession, members_df.count()), group_col
    )
    tile_pairs_df = (
        small_groups_df.groupBy(group_col)
        .agg(member_list)
        .selectExpr("*", "members partners", "true diagonal")
    )
    if not large_groups_df.isEmpty():
        tiles_df = materialize(
            salted_join(members_df, large_groups_df, group_col, "inner", spread_by=key)
            .groupBy(
                group_col, "tiles", pmod(xxhash64(key), col("tiles")).alias("tile")
            )
            .agg(member_list)
        )
        tile_ids_sql = "explode(sequence(0L, tiles - 1))"
        left_df = tiles_df.selectExpr(
            group_col, "tile AS i", f"{tile_ids_sql} AS j", "members"
        )
        right_df = tiles_df.selectExpr(
            group_col, f"{tile_ids_sql} AS i", "tile AS j", "members AS partners"
        )
        if upper_half:
            left_df = left_df.filter("i <= j")
            right_df = right_df.filter("i <= j")
        # An explicit partition count stops AQE coalescing these few, high-fan-out rows into one task.
        join_keys = [group_col, "i", "j"]
        num_partitions = get_default_task_count(members_df.sparkSession)
        joined_df = left_df.repartition(num_partitions, *join_keys).join(
            right_df.repartition(num_partitions, *join_keys), join_keys
        )
        tile_pairs_df = tile_pairs_df.unionByName(
            joined_df.selectExpr("* EXCEPT (i, j)", "i = j AS diagonal")
        )
    return tile_pairs_df
