"""Tests for near-duplicate grouping against a brute-force comparison of shingle sets."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    get_texts_by_id,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support.tables import assert_same_rows, collect_rows
from tillhouse.llm.minhash import (
    MinHashConfig,
    find_block_edges,
    build_shingle_sets,
    compute_signatures,
)
from tillhouse.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups


def brute_force_near_dedup(rows):
    shingles = {}
    for doc_id, text in get_texts_by_id(rows).items():
        words = tokenize_words((text or "").encode().lower().decode())
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        } - {()}
    roots = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 75 * len(
            shingles[left] | shingles[right]
        ):
            min_root, max_root = sorted([roots[left], roots[right]])
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_no_edges_are_lost_when_similar_documents_span_many_blocks(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = Random(4)

    def make_variant(seed, num_edits):
        words = generate_text(seed, 100).split()
        for _ in range(num_edits):
            words[rng.randrange(100)] = f"edit{rng.randrange(10**6)}"
        return " ".join(words)

    texts = [
        make_variant(n % 3 // 2, rng.choice([1, 2, 2, 3, 3, 4])) for n in range(240)
    ]
    texts += [make_variant(2 + n // 3, 2) for n in range(90)]
    texts += [make_numbered_words(12 * step, 12 * step + 100) for step in range(60)]
    rows = list(zip(rng.sample(range(-999, 999), 450), texts + texts[:60]))
    groups = find_near_duplicate_groups(
        create_documents_df(spark, rows), block_weight=12_000
    )
    assert_same_rows(groups, brute_force_near_dedup(rows))


def test_handles_edge_cases_short_texts_and_threshold_ties(spark):
    rows = [
        *make_edge_case_rows(),
        (10, "ONE"),
        (11, "É x"),
        (12, "é\nX"),
        (13, "É  X"),
        (14, " "),
    ]
    rows += [
        (20, make_numbered_words(0, 104)),
        (21, make_numbered_words(0, 79)),
        (22, make_numbered_words(26, 104)),
    ]
    rows += [(30, generate_text(1, 59_000))]
    assert_same_rows(
        find_near_duplicate_groups(create_documents_df(spark, rows)),
        brute_force_near_dedup(rows),
    )


def test_filter_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [(3, "a b"), (3, "a b"), (4, "A B"), (5, None), (6, None)]
    documents = with_conflicting_columns(
        create_documents_df(spark, rows), "kept count digest row rank component"
    )
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns
    assert sorted(collect_rows(deduped_df, "doc_id", "kept")) == [
        (3, "own"),
        (5, "own"),
        (6, "own"),
    ]


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_signature_matches_at_threshold_follow_binomial_distribution():
    texts = [
        make_numbered_words(200 * n, 200 * n + length)
        for n in range(2000)
        for length in (104, 79)
    ]
    signatures = compute_signatures(*build_shingle_sets(pa.array(texts), 5), 128)
    matches = (signatures[0::2] == signatures[1::2]).sum(axis=1)
    assert matches.mean() == pytest.approx(96, abs=0.5)
    assert matches.std() == pytest.approx(np.sqrt(24), rel=0.1)
    assert matches.min() > MinHashConfig().min_matches


def test_near_duplicate_group_yields_only_spanning_tree_edges():
    ids = list(range(300))
    texts = [f"{make_numbered_words(0, 60)} own{doc_id}" for doc_id in ids]
    block = pa.table(
        {"doc_id": ids, "component": ids, "resident": [True] * 300, "text": texts}
    )
    assert find_block_edges(block, MinHashConfig()).to_pydict() == {
        "a": ids[1:],
        "b": [0] * 299,
    }
