"""Tests for the block-max index (against dense dot products) and k-NN toxicity voting.

The toxic words are synthetic.
"""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    LABELS_SCHEMA,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import collect_rows
from tillhouse.llm.block_max import BlockMaxIndex, Postings
from tillhouse.llm.terms import count_all_terms
from tillhouse.llm.toxicity import TrainingLimits, score_toxicity, train_toxicity_model

TOXIC_WORDS = ["zwack", "blorgish", "quomp", "gwyvx"]


def generate_toxic_text(seed):
    return f"{TOXIC_WORDS[seed % 4]} {generate_text(seed, 200)} {TOXIC_WORDS[seed // 4 % 4]}!"


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_index_returns_exact_top_k_and_breaks_ties_by_lowest_row(block_size):
    rng = np.random.default_rng(block_size)
    vectors = rng.integers(1, 4, (600, 30)) * (
        rng.random((600, 30)) < 1 / np.arange(2, 32)
    )
    postings = Postings(*vectors.nonzero(), vectors[vectors > 0].astype(float))
    index = BlockMaxIndex(postings, 30, block_size)
    for query in vectors[:150]:
        dot_products = vectors @ query
        expected_rows = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:9]
            if dot_products[row]
        ]
        rows, scores = index.nearest(np.flatnonzero(query), query[query > 0], 9)
        assert (rows.tolist(), scores.tolist()) == (
            expected_rows,
            dot_products[expected_rows].tolist(),
        )


def test_terms_include_words_stems_and_repeated_stems():
    counts, vocabulary = count_all_terms(
        pa.array([None, "“ÉCOLE”… écoles, a-a", "..."])
    )
    assert set(counts.rows) == {1}
    term_counts = dict(zip(vocabulary.take(counts.terms).to_pylist(), counts.weights))
    assert term_counts == {"école": 1, "écoles": 1, "a": 2, "écol-": 2, "écol--": 1}


def test_flags_unseen_toxic_documents_with_evidence_but_not_edge_cases(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 200))
        for n in range(100, 700)
    ]
    rows += [
        (1000, f"{generate_text(0, 30_000)} ZWACKS and Quomping"),
        *make_edge_case_rows(),
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(100, 600)] + [
        (None, 1),
        (601, None),
        (100, 0),
    ]
    documents = with_conflicting_columns(
        create_documents_df(spark, rows), "label score terms reserved"
    )
    model = train_toxicity_model(
        documents, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    scored = score_toxicity(documents, model).collect()
    assert [row.doc_id for row in scored] == [row[0] for row in rows]
    flagged = [row for row in scored if row.score >= 0.5]
    assert [row.doc_id for row in flagged] == [*range(100, 700, 5), 1000]
    for row in flagged:
        assert row.terms and len(row.evidence) == 3
        assert all(
            100 < neighbour.doc_id < 600 and 0 < neighbour.cosine < 1.001
            for neighbour in row.evidence
        )
    term_index = model.vocabulary.to_pylist().index("zwack")
    doc_freq = sum("zwack" in (text or "") for _, text in rows)
    assert model.idf[term_index] == pytest.approx(
        1 + np.log((1 + len(rows)) / (1 + doc_freq))
    )


def test_model_respects_training_limits(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 20))
        for n in range(300)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(300)], LABELS_SCHEMA
    )
    model = train_toxicity_model(
        create_documents_df(spark, rows), labels, limits=TrainingLimits(200, 3, 10)
    )
    assert len(model.doc_ids) == 200 and 0 < len(model.vocabulary) <= 3
    all_terms = np.arange(len(model.vocabulary))
    assert len(model.index.nearest(all_terms, np.ones(len(all_terms)), 99)[0]) < 10


@pytest.mark.parametrize("rows", [[], [(1, "some words")]])
def test_scores_default_to_one_half_without_labels(spark, rows):
    documents = create_documents_df(spark, rows)
    model = train_toxicity_model(documents, spark.createDataFrame([], LABELS_SCHEMA))
    assert collect_rows(score_toxicity(documents, model)) == [
        (row[0], 0.5, [], []) for row in rows
    ]
