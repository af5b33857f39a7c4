"""Tests for graph-based nearest neighbour search against exact inner-product search."""

import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support.tables import assert_same_rows
from tillhouse.llm.neighbours import build_index, search_index
from tillhouse.llm.queries import nearest_embeddings
from tillhouse.llm.vamana import GraphParams, build_graph

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(result, vectors, k):
    """Compute recall@k with every twentieth vector as a query. Ids must be row indices."""
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in result.orderBy("rank").collect():
        neighbours_by_query[query_id].append((-score, vec_id))
        assert rank == len(neighbours_by_query[query_id])
        assert score == pytest.approx(vectors[query_id] @ vectors[vec_id])
    assert sorted(neighbours_by_query) == list(range(0, len(vectors), 20))
    hits = 0
    for query_id, ranked in neighbours_by_query.items():
        assert len(ranked) == k and ranked == sorted(ranked)
        exact_ranking = [
            row
            for row in np.argsort(-vectors @ vectors[query_id], kind="stable")
            if row != query_id
        ]
        hits += len(set(exact_ranking[:k]) & {vec_id for _, vec_id in ranked})
    return hits / (k * len(neighbours_by_query))


def test_recall_on_sample_data(spark, data_root):
    table = pq.read_table(data_root / "sf0.1/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert (
        compute_recall(nearest_embeddings(spark, str(data_root / "sf0.1")), vectors, 20)
        > 0.98
    )


def test_recall_across_shards_with_skewed_norms_and_duplicate_vectors(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 16)) * rng.lognormal(0, 0.4, (3000, 1))
    vectors[::3] = vectors[0]
    embeddings = spark.createDataFrame(
        list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA
    )
    index = build_index(
        embeddings, GraphParams(degree=12, build_beam=24), shard_size=400
    )
    assert index.nodes.selectExpr("sum(size(vec_ids))").first()[0] == len(vectors)
    result = search_index(
        index, embeddings.filter("vec_id % 20 = 0"), 10, beam=24, queries_per_block=60
    )
    assert compute_recall(result, vectors, 10) > 0.95


def test_strict_pruning_keeps_one_edge_per_direction_and_higher_alpha_adds_long_edges():
    angles = np.linspace(0, 2, 400)
    arc = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    strict, relaxed = (
        build_graph(arc, GraphParams(8, 32, alpha)) for alpha in (1.0, 2.0)
    )
    assert (strict.edges < 400).sum() < 5 * 400 < (relaxed.edges < 400).sum()
    for graph, beam in [(strict, 16), (relaxed, 4)]:
        assert (graph.search(arc, beam)[0][:, 0] == np.arange(400)).all()


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_vectors = [
        [1.0, 0.0],
        [2.0, 5.0],
        [2.0, -5.0],
        [2.0, 5.0],
        [-1e-200, 0.0],
        [1.0] * 5000,
    ]
    rows = [
        *enumerate(valid_vectors),
        *enumerate(invalid_vectors, 10),
        (None, [9.0, 9.0]),
        (1, [1.0, 5.0]),
    ]
    embeddings = with_conflicting_columns(
        spark.createDataFrame(rows * 2, EMBEDDINGS_SCHEMA), "vector dims rank part"
    )
    result = search_index(
        build_index(embeddings), embeddings.filter("vec_id NOT IN (1, 2, 3, 4)"), 9
    )
    assert_same_rows(
        result, [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, 2.0), (0, 4, 4, 0.0)]
    )


def test_empty_input_returns_empty_result(spark):
    empty_df = spark.createDataFrame([], EMBEDDINGS_SCHEMA)
    assert search_index(build_index(empty_df), empty_df, 5).isEmpty()
