"""Approximate nearest neighbour search by inner product, using a sharded Vamana graph index.

Vectors are hash-partitioned by id into shards of bounded size, and one task builds each shard's
graph. A shard holds vectors of similar norm, and an extra coordinate maps them onto a sphere,
where maximizing inner product is equivalent to minimizing distance. Each block of queries runs a
beam search on every shard. Candidates are rescored in double precision and merged into the top k.

Edge cases: a vector is excluded if it is null, empty or zero, contains a null or non-finite value,
or has no id. Duplicate ids are resolved by keeping the greatest vector. A query only matches
vectors of the same dimension. Identical vectors in a shard share one node, and ties go to the
lower id. Empty input gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges
from tillhouse.llm.frames import deduplicate_by_key
from tillhouse.llm.vamana import BATCH_SIZE, Graph, GraphParams, build_graph
from tillhouse.operators.joins import salted_join
from tillhouse.scratch import materialize

SHARD_SIZE = 16_384
QUERIES_PER_BLOCK = 32_768
SEARCH_BEAM_WIDTH = 256

_SHARD_KEY = ["dims", "band", "part"]
_NODES_SCHEMA = (
    "dims int, band int, part bigint, node bigint, vec_ids array<bigint>, vector array<double>,"
    " edges array<int>, entry boolean"
)
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class GraphIndex(NamedTuple):
    """The graph ``nodes``, and the shard count (``parts``) for each dimension and norm band."""

    nodes: DataFrame
    bands: DataFrame


def build_index(
    embeddings: DataFrame,
    params: GraphParams = GraphParams(),
    shard_size: int = SHARD_SIZE,
) -> GraphIndex:
    """Build a graph index over the valid rows of ``embeddings`` (vec_id, embedding)."""
    scaled_sq_norm = (
        "aggregate(vector, 0D, (total, x) -> total + (x / peak) * (x / peak))"
    )
    vectors = _filter_valid_embeddings(embeddings).selectExpr(
        "vec_id",
        "vector",
        f"struct(dims, int(round(2 * log2(peak) + log2({scaled_sq_norm}))) AS band) AS kind",
    )
    num_shards = ceil(count("*") / shard_size).alias("parts")
    bands = materialize(vectors.groupBy("kind").agg(num_shards))
    shards = (
        salted_join(vectors, bands, "kind", "inner", spread_by="vec_id")
        .selectExpr(
            "kind.*", "pmod(xxhash64(vec_id), parts) AS part", "vec_id", "vector"
        )
        .groupBy(*_SHARD_KEY)
    )
    nodes = materialize(
        shards.applyInArrow(lambda shard: _build_shard(shard, params), _NODES_SCHEMA)
    )
    return GraphIndex(nodes, bands.select("kind.*", "parts"))


def search_index(
    index: GraphIndex,
    queries: DataFrame,
    k: int,
    beam: int = SEARCH_BEAM_WIDTH,
    exclude_self: bool = True,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return query_id, 1-based rank, vec_id and score for ``queries`` (vec_id, embedding)."""
    valid_queries = _filter_valid_embeddings(queries).select("vec_id", "vector", "dims")
    num_blocks = max(math.ceil(valid_queries.count() / queries_per_block), 1)
    shard_queries = (
        salted_join(valid_queries, index.bands, "dims", "inner", spread_by="vec_id")
        .withColumn("part", expr("explode(sequence(0L, parts - 1))"))
        .withColumn("block", pmod(xxhash64("vec_id", lit(1)), lit(num_blocks)))
    )
    replicated_nodes = index.nodes.withColumn(
        "block", expr(f"explode(sequence(0L, {num_blocks - 1}))")
    )

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(
            shard.sort_by("node"), block, k, max(beam, k + 1), exclude_self
        )

    candidates = (
        replicated_nodes.groupBy(*_SHARD_KEY, "block")
        .cogroup(shard_queries.groupBy(*_SHARD_KEY, "block"))
        .applyInArrow(search_block, "query_id bigint, vec_id bigint, score double")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        col("vec_id").cast("bigint"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    return (
        deduplicate_by_key(vectors, "vec_id", "vector")
        .withColumn("dims", size("vector"))
        .withColumn("peak", greatest(array_max("vector"), -array_min("vector")))
        .filter(
            "peak > 0 AND peak < double('inf') AND NOT exists(vector, x -> x IS NULL)"
        )
    )


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _to_list_array(values: np.ndarray, lengths: np.ndarray | None = None) -> pa.Array:
    """Build an Arrow list array from matrix rows, or from flat values split by ``lengths``."""
    lengths = np.full(len(values), values.shape[1]) if lengths is None else lengths
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values.ravel()
    )


def _augment_to_unit_norm(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors uniformly into the unit ball and append a coordinate to give them unit norm."""
    scaled = vectors / np.abs(vectors).max()
    sq_norms = (scaled**2).sum(axis=1, keepdims=True)
    augmented = np.hstack([scaled, np.sqrt(sq_norms.max() - sq_norms)])
    return (augmented / np.sqrt(sq_norms.max())).astype(np.float32)


def _normalize_queries(queries: np.ndarray) -> np.ndarray:
    scaled = np.pad(
        queries / np.abs(queries).max(axis=1, keepdims=True), [(0, 0), (0, 1)]
    )
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _build_shard(shard: pa.Table, params: GraphParams) -> pa.Table:
    vectors, row_to_node = np.unique(
        _to_matrix(shard["vector"]), axis=0, return_inverse=True
    )
    vec_ids = shard["vec_id"].to_numpy()
    nodes = np.arange(len(vectors))
    graph = build_graph(_augment_to_unit_norm(vectors), params)
    return pa.table(
        {
            **{name: shard[name][: len(nodes)] for name in _SHARD_KEY},
            "node": nodes,
            "vec_ids": _to_list_array(
                vec_ids[np.lexsort((vec_ids, row_to_node))], np.bincount(row_to_node)
            ),
            "vector": _to_list_array(vectors),
            "edges": _to_list_array(graph.edges),
            "entry": np.isin(nodes, graph.entries),
        }
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, beam: int, exclude_self: bool
) -> pa.Table:
    if not len(block):
        return _SEARCH_RESULT_SCHEMA.empty_table()
    vectors = _to_matrix(shard["vector"])
    members = shard["vec_ids"].combine_chunks()
    graph = Graph(
        _augment_to_unit_norm(vectors),
        _to_matrix(shard["edges"]),
        np.flatnonzero(shard["entry"]),
    )
    member_ids = members.values.to_numpy()
    member_offsets = members.offsets.to_numpy()
    # Identical vectors have the same score, so only a node's lowest ids can reach the top k.
    candidates_per_node = np.append(np.minimum(np.diff(member_offsets), k + 1), 0)
    results = []
    for start in range(0, len(block), BATCH_SIZE):
        batch = block.slice(start, BATCH_SIZE)
        queries, query_ids = _to_matrix(batch["vector"]), batch["vec_id"].to_numpy()
        nodes, _ = graph.search(_normalize_queries(queries), beam)
        exact_scores = [
            (vectors.take(node_ids, axis=0, mode="clip") * queries).sum(axis=1)
            for node_ids in nodes.T
        ]
        counts = candidates_per_node[nodes.ravel()]
        rows = np.repeat(np.arange(nodes.size) // beam, counts)
        scores = np.repeat(np.column_stack(exact_scores).ravel(), counts)
        vec_ids = member_ids[concat_ranges(member_offsets[nodes.ravel()], counts)]
        order = np.lexsort((vec_ids, -scores, rows))
        if exclude_self:
            order = order[vec_ids[order] != query_ids[rows[order]]]
        top_k = order[np.arange(len(order)) - rows[order].searchsorted(rows[order]) < k]
        results.append(
            pa.record_batch(
                [query_ids[rows[top_k]], vec_ids[top_k], scores[top_k]],
                _SEARCH_RESULT_SCHEMA,
            )
        )
    return pa.Table.from_batches(results)
