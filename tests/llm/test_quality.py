"""Tests for text statistics, boosted trees and risk-controlled quality rules on synthetic text."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support.tables import collect_rows
from tillhouse.llm.boosting import BoostingParams, fit_forest
from tillhouse.llm.quality_classifier import (
    drop_low_quality,
    score_quality,
    train_quality_classifier,
)
from tillhouse.llm.quality_rules import RiskBound, binomial_cdf, apply_quality_rules
from tillhouse.llm.statistics import compute_text_counts

FRAGMENTS = ["a ", "a ", "a b c d ", "é# ", "\n", "\r\n", " ", "\x0b", "<😀>"]


def counted_by_hand(text):
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_distinct_words": len(set(words)),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_doubled_words": sum(
            word == next_word for word, next_word in zip(words, words[1:])
        ),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
    }


def generate_low_quality_text(seed):
    return generate_text(seed, 60).replace(" ", "### ")


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS)
        | st.lists(st.sampled_from(FRAGMENTS), min_size=9).map("".join),
        min_size=1,
    )
)
def test_text_counts_match_reference_implementation(texts):
    counts = compute_text_counts(pa.array(["sliced off", *texts], pa.string())[1:])
    for row, expected in enumerate(map(counted_by_hand, texts)):
        assert {name: counts[name][row] for name in expected} == expected


def test_forest_learns_interaction_and_vectorized_predict_matches_tree_traversal():
    samples = np.random.default_rng(0).normal(size=(4000, 3))
    labels = (samples[:, 0] * samples[:, 1] > 0).astype(int)
    forest = fit_forest(samples[:3000], labels[:3000], BoostingParams(feature_share=1))
    probabilities = forest.predict(samples[3000:])
    assert ((probabilities > 0.5) == labels[3000:]).mean() > 0.97
    for sample, probability in zip(samples[3000:3020], probabilities):
        margin = forest.baseline
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + math.exp(-margin)))


def test_classifier_drops_unseen_low_quality_documents_and_scores_edge_cases(spark):
    rows = [
        (n, generate_low_quality_text(n) if n % 4 == 0 else generate_text(n, 60))
        for n in range(100, 300)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(100, 200)] + [
        (None, 1),
        (201, None),
        (101, 0),
    ]
    documents = with_conflicting_columns(
        create_documents_df(spark, rows + make_edge_case_rows()),
        "label score n_words c0",
    )
    model = train_quality_classifier(
        documents, spark.createDataFrame(labels, LABELS_SCHEMA), 80
    )
    scores = collect_rows(score_quality(documents, model))
    assert [doc_id for doc_id, _ in scores] == [
        doc_id for doc_id, _ in rows + make_edge_case_rows()
    ]
    assert (
        all(0 <= score <= 1 for _, score in scores)
        and dict(scores)[-3] == dict(scores)[-2]
    )
    filtered_df = drop_low_quality(documents, model)
    assert filtered_df.columns == documents.columns
    retained_ids = [
        row[0] for row in collect_rows(filtered_df.filter("doc_id BETWEEN 100 AND 299"))
    ]
    assert retained_ids == [n for n in range(100, 300) if n % 4]


@pytest.mark.parametrize("rows", [[], [(1, "some words")]])
def test_scores_default_to_one_half_without_labels(spark, rows):
    documents = create_documents_df(spark, rows)
    model = train_quality_classifier(
        documents, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert collect_rows(score_quality(documents, model)) == [
        (doc_id, 0.5) for doc_id, _ in rows
    ]


@pytest.mark.parametrize(
    "successes, trials", [(0, 1), (0, 90), (3, 200), (40, 900), (7, 7)]
)
def test_binomial_cdf_matches_sum_of_pmf(successes, trials):
    pmf_values = (
        math.comb(trials, n) * 0.05**n * 0.95 ** (trials - n)
        for n in range(successes + 1)
    )
    assert binomial_cdf(successes, trials, 0.05) == pytest.approx(
        sum(pmf_values), rel=1e-9
    )


def test_rules_apply_only_to_strata_that_meet_risk_bound(spark):
    rng = Random(1)
    # In "code", 10% of the good documents look low quality. "rare" has too few labels.
    strata = {"en": (400, 0), None: (400, 0), "code": (200, 0.1), "rare": (30, 0)}
    doc_specs = [
        (lang, label, not label or rng.random() < noise_rate)
        for lang, (size, noise_rate) in strata.items()
        for label in (0, 1)
        for _ in range(size)
    ]
    rows = [
        (n, generate_low_quality_text(n) if is_noisy else generate_text(n, 60), lang)
        for n, (lang, _, is_noisy) in enumerate(doc_specs)
    ]
    labels = spark.createDataFrame(
        [(n, label) for n, (_, label, _) in enumerate(doc_specs)], LABELS_SCHEMA
    )
    result = apply_quality_rules(
        create_documents_df(spark, rows), labels, guarantee=RiskBound(0.05, 0.9)
    )
    drop_counts = Counter(
        doc_specs[n][:2]
        for (n,) in collect_rows(result.verdicts.filter("NOT kept"), "doc_id")
    )
    assert (
        drop_counts["en", 0] == drop_counts[None, 0] == 400
        and drop_counts["rare", 0] == 0
    )
    assert all(
        drop_counts[lang, 1] <= 0.05 * size for lang, (size, _) in strata.items()
    )
    for p_values, num_passed in collect_rows(result.strata, "p_values", "cleared"):
        assert [*(p_value <= 0.1 / 4 for p_value in p_values), False].index(
            False
        ) == num_passed


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_only_base_rules_apply_with_insufficient_labels(spark, rows):
    documents = with_conflicting_columns(
        create_documents_df(spark, rows), "stratum label n_words kept cleared"
    )
    labels = spark.createDataFrame(
        [(2**62, 1), (4, 0), (None, 1), (70, None)], LABELS_SCHEMA
    )
    verdicts = apply_quality_rules(documents, labels).verdicts
    expected = [(doc_id, len(tokenize_words(text)) >= 20) for doc_id, text in rows]
    assert Counter(collect_rows(verdicts, "doc_id", "kept")) == Counter(expected)
