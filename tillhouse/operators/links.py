"""Traverse parent-child hierarchies of any depth using pointer jumping.

Each iteration advances a node's pointer to its pointer's pointer several times, so the number of
iterations is logarithmic in the depth. The state is always one row per node, and paths are never
enumerated. A parent with very many children is a hot join key and is salted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit, posexplode, when

from tillhouse.operators.joins import add_match_flag, matching, salted_join
from tillhouse.operators.rows import union_all
from tillhouse.scratch import materialize

# How a parent chain ends: at a node with no parent, at an ID that doesn't exist, or in a cycle.
ROOT = "root"
MISSING = "missing"
CYCLE = "ring"

# Each iteration multiplies the distance covered by this factor, using STRIDE - 1 joins.
STRIDE = 4

_BATCHES_PER_CHUNK = 50


def resolve_parent_chains(edges_df: DataFrame) -> DataFrame:
    """Follow each parent chain in ``edges_df`` (node, parent), which has one row per node, to its end.

    Returns node, ``ending``, ``target`` (the root or the missing ID) and the ``distance`` to it.
    Target and distance are undefined for a chain that leads into a cycle.
    """
    is_root = col("parent").isNull()
    frontier_df = edges_df.select(
        "node",
        when(is_root, ROOT).alias("ending"),
        coalesce("parent", "node").alias("target"),
        when(is_root, 0).otherwise(1).cast("bigint").alias("distance"),
    )
    resolved_dfs, max_hops = [], 1
    while True:
        pointers_df = union_all([*resolved_dfs, frontier_df]).toDF(
            "via", "next_ending", "next_target", "further"
        )
        resolved_dfs.append(frontier_df.filter("ending IS NOT NULL"))
        frontier_df = frontier_df.filter("ending IS NULL")
        for _ in range(STRIDE - 1):
            frontier_df = _jump_pointers(frontier_df, pointers_df)
        frontier_df = materialize(frontier_df)
        max_hops = max_hops * STRIDE
        # A longer chain would have a node at the greatest distance this iteration can resolve.
        # If there is none, every unresolved chain leads into a cycle.
        if frontier_df.filter(
            col("ending").isNotNull() & (col("distance") == max_hops - 1)
        ).isEmpty():
            return union_all([*resolved_dfs, frontier_df.fillna(CYCLE, "ending")])


def _jump_pointers(frontier_df: DataFrame, pointers_df: DataFrame) -> DataFrame:
    # A resolved node joins on its own ID rather than its root, which would be a hot key.
    join_key = expr("if(ending IS NULL, target, node)")
    frontier_df = frontier_df.withColumn("via", join_key)
    return salted_join(
        frontier_df, pointers_df, "via", "left", spread_by="node"
    ).selectExpr(
        "node",
        f"coalesce(ending, if(next_target IS NULL, '{MISSING}', next_ending)) AS ending",
        "if(ending IS NULL, coalesce(next_target, target), target) AS target",
        "if(ending IS NULL, distance + coalesce(further, 0), distance) AS distance",
    )


def find_cycles(edges_df: DataFrame) -> DataFrame:
    """Identify the cycle each node of ``edges_df`` (node, parent) leads into; all must lead into one.

    Returns node, ``ring_id`` (the lowest node in the cycle) and ``in_ring`` (whether the node is
    part of the cycle). The candidates start as all parent nodes, and each iteration keeps only
    those that another candidate's pointer lands on. At convergence, only cycle members remain.
    """
    parents_df = materialize(_filter_referenced_nodes(edges_df))
    candidates_df = parents_df
    count = parents_df.count()
    previous_count = None
    while count != previous_count:
        pointers_df = candidates_df.toDF("parent", "next_parent")
        for _ in range(STRIDE - 1):
            candidates_df = salted_join(
                candidates_df, pointers_df, "parent", "inner", "node"
            ).selectExpr("node", "next_parent AS parent")
        candidates_df = materialize(_filter_referenced_nodes(candidates_df))
        count, previous_count = candidates_df.count(), count
    components_df = materialize(
        parents_df.join(
            connected_groups(parents_df.toDF("a", "b")), "node", "left"
        ).selectExpr("node", "coalesce(group_id, node) AS group_id")
    )
    cycle_ids_df = (
        components_df.join(candidates_df, "node")
        .groupBy("group_id")
        .agg(F.min("node").alias("ring_id"))
    )
    parent_cycles_df = salted_join(
        components_df, cycle_ids_df, "group_id", "inner", "node"
    )
    parent_cycles_df = parent_cycles_df.selectExpr("node AS parent", "ring_id")
    labeled_df = salted_join(
        edges_df, parent_cycles_df, "parent", "inner", "node"
    ).select("node", "ring_id")
    return add_match_flag(labeled_df, candidates_df, "node", "in_ring")


def _filter_referenced_nodes(edges_df: DataFrame) -> DataFrame:
    return matching(edges_df, edges_df.selectExpr("parent AS node"), "node")


def aggregate_subtrees(forest_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` over each node of ``forest_df`` (node, parent, ...) and its descendants.

    Also returns ``height``, the longest path down to a leaf. Every chain must end at a root.
    Each node holds the totals of the top ``span`` levels of its subtree and propagates them to its
    ancestors one, two and three spans up. Sums are partially aggregated before the shuffle.
    """
    totals_df = forest_df.select(
        "node", "parent", lit(0).cast("bigint").alias("height"), *measures
    )
    span = 1
    while not totals_df.filter("parent IS NOT NULL").isEmpty():
        pointers_df = totals_df.selectExpr(
            "node AS parent", "parent AS next_parent"
        ).dropna()
        ancestors_df = totals_df.withColumn("receivers", array("node"))
        for _ in range(STRIDE - 1):
            ancestors_df = (
                salted_join(ancestors_df, pointers_df, "parent", "left", "node")
                .withColumn("receivers", expr("concat(receivers, array(parent))"))
                .drop("parent")
                .withColumnRenamed("next_parent", "parent")
            )
        contributions_df = ancestors_df.select(
            posexplode("receivers").alias("spans", "node"),
            "parent",
            "height",
            *measures,
        )
        totals_df = materialize(
            contributions_df.dropna(subset="node")
            .groupBy("node")
            .agg(
                F.max(when(col("spans") == 0, col("parent"))).alias("parent"),
                F.max(col("height") + col("spans").cast("bigint") * span).alias(
                    "height"
                ),
                *(F.sum(measure).alias(measure) for measure in measures),
            )
        )
        span *= STRIDE
    return totals_df.drop("parent")


def connected_groups(pairs: DataFrame) -> DataFrame:
    """Compute the connected components of the edge list ``pairs`` (a, b).

    Returns node and ``group_id``, the lowest node in its component. Nodes with only self-loops are
    omitted. In each iteration, every task first reduces its local edges to star graphs. If the
    stars disagree across tasks, each node is linked to its lowest neighbor, the links are resolved
    to their roots, and each tree is contracted into one node for the next iteration. The number
    of nodes that still have a neighbor halves at least every two iterations.
    """
    contractions = []
    while True:
        stars_df = materialize(
            _normalize_edges(pairs).mapInArrow(
                _find_local_components, "a bigint, b bigint"
            )
        )
        parents_df = stars_df.groupBy("a").agg(
            F.min("b").alias("parent"), F.max("b").alias("highest")
        )
        parents_df = materialize(parents_df.withColumnRenamed("a", "node"))
        if parents_df.filter("parent < highest").isEmpty():
            break
        contractions.append(
            resolve_parent_chains(parents_df.filter("parent < node")).select(
                "node", "target"
            )
        )
        pairs = _relabel_nodes(
            _relabel_nodes(stars_df, "a", contractions[-1]), "b", contractions[-1]
        )
    components_df = parents_df.selectExpr("node", "parent AS target")
    for contraction_df in reversed(contractions):
        components_df = materialize(
            _relabel_nodes(contraction_df, "target", components_df).unionByName(
                components_df
            )
        )
    roots_df = components_df.select("target", "target").distinct()
    return (
        components_df.filter("target < node").union(roots_df).toDF("node", "group_id")
    )


def _normalize_edges(pairs: DataFrame) -> DataFrame:
    endpoint_exprs = "bigint(greatest(a, b)) AS a", "bigint(least(a, b)) AS b"
    return pairs.filter("a != b").selectExpr(*endpoint_exprs).distinct()


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest node connected to it within each chunk of edge batches."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = np.hstack(
            [[batch["a"].to_numpy(), batch["b"].to_numpy()] for batch in chunk]
        )
        nodes, edges = np.unique(edges, return_inverse=True)
        edges = edges.reshape(2, -1)
        labels = np.arange(len(nodes))
        while edges.size:
            np.minimum.at(labels, edges.max(axis=0), edges.min(axis=0))
            while (labels[labels] != labels).any():
                labels = labels[labels]
            edges = labels[edges[:, labels[edges[0]] != labels[edges[1]]]]
        yield pa.record_batch({"a": nodes, "b": nodes[labels]})


def _relabel_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    joined_df = salted_join(
        df, mapping_df.toDF(column, "new_name"), column, "left", df.columns
    )
    return joined_df.withColumn(column, coalesce("new_name", column)).select(df.columns)
