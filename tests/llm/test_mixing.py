"""Tests for source mixing: targets against iterative redistribution, and sampled copy counts."""

from collections import Counter

import pytest

from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support.tables import assert_same_rows, collect_rows
from tillhouse.llm.mixing import (
    MixConfig,
    allocate_copies,
    compute_document_sizes,
    mix_sources,
    compute_sampling_rates,
)

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"


def compute_expected_targets(sizes, weights, volume, max_rate):
    targets, budget = {}, volume * sum(sizes.values())
    while pending := [name for name in sizes if name not in targets and weights[name]]:
        scale = (budget - sum(targets.values())) / sum(
            weights[name] for name in pending
        )
        capped = {
            n: max_rate * sizes[n]
            for n in pending
            if weights[n] * scale > max_rate * sizes[n]
        }
        targets |= capped or {name: weights[name] * scale for name in pending}
    return dict.fromkeys(sizes, 0) | targets


@pytest.mark.parametrize("volume", [0.2, 1.5, 9])
@pytest.mark.parametrize("named", [False, True])
def test_excess_over_rate_cap_is_redistributed(spark, volume, named):
    sizes = {
        "": 30,
        "B": 10,
        "a": 5000,
        "z": 0,
        "é": 700,
        "￿": 20,
        "😀": 900,
        None: 300,
    }
    weights = dict(zip(sizes, [0, 1, 2, 3, 0.5, 2, 0, 4] if named else [3, 1, 2] * 3))
    config_weights = (
        {name: weight for name, weight in weights.items() if weight}
        if named
        else (3, 1, 2)
    )
    sizes_df = spark.createDataFrame(
        [(0, *source) for source in sizes.items()], SIZES_SCHEMA
    )
    targets = dict(
        collect_rows(
            compute_sampling_rates(sizes_df, MixConfig(config_weights, volume, 2)),
            "source",
            "target",
        )
    )
    assert targets == pytest.approx(compute_expected_targets(sizes, weights, volume, 2))


def test_copy_counts_match_sampling_rate_regardless_of_partitioning(spark, configure):
    sizes_df = spark.range(9000).selectExpr(
        "id doc_id", "if(id % 3 = 0, 'a', 'b') source", "1L size"
    )
    config = MixConfig({"a": 3, "b": 1})
    allocations = collect_rows(allocate_copies(sizes_df, config))
    counts = Counter((row[1], row[-1]) for row in allocations)
    expected = {("a", 2): 2250, ("a", 3): 750, ("b", 0): 3750, ("b", 1): 2250}
    assert counts == pytest.approx(expected, rel=0.1)
    assert set(
        collect_rows(allocate_copies(sizes_df, MixConfig({"a": 3, "b": 1}, seed=1)))
    ) != set(allocations)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert_same_rows(allocate_copies(sizes_df.repartition(7), config), allocations)


def test_edge_case_rows_are_sized_and_upsampled_with_all_columns(spark):
    documents = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows()),
        "size rate copies row target source_key col",
    )
    expected_sizes = [
        (doc_id, None, len(tokenize_words(text)))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(compute_document_sizes(documents), expected_sizes)
    mixed_df = mix_sources(documents, MixConfig([1], volume=2))
    assert mixed_df.columns == documents.columns
    assert_same_rows(mixed_df, collect_rows(documents) * 2)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    assert mix_sources(create_documents_df(spark, rows), MixConfig([1])).isEmpty()


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixConfig({"a": -1})
