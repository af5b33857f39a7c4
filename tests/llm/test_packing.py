"""Tests for encoding against the reference tokenizer, and packing against a naive first fit."""

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, collect_rows
from tillhouse.llm import queries, tokens
from tillhouse.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)

FRAGMENTS = [
    *" \n\r\t\x0b\x1c\x85\xa0   　'.aé1あ😀",
    "'s",
    "Z, ",
    "a.\n",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return queries.load_bpe_encoder(end_id=1)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def decode_id_bytes(id_bytes):
    return np.frombuffer(id_bytes, "<u4").tolist()


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encode_texts(encoder, texts) == [[*plain_ids(text), 1] for text in texts]


def test_encoding_is_correct_after_word_cache_reset(encoder, plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 50)
    for text in (generate_text(seed, 40, 99) for seed in range(9)):
        assert encode_texts(encoder, [text]) == [[*plain_ids(text), 1]]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for text in EDGE_CASE_TEXTS
    ]
    assert encode_texts(tokens.Encoder(tokenizer_path, 7), EDGE_CASE_TEXTS) == expected


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 12)))
def test_tournament_tree_first_fit_matches_linear_search(lengths):
    bin_loads, expected = [0] * len(lengths), {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + lengths[item] <= 12
        )
        expected[item] = bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += lengths[item]
    assert (
        dict(enumerate(zip(*first_fit_decreasing(np.array(lengths, int), 12))))
        == expected
    )


def test_every_token_is_packed_exactly_once_without_gaps(spark, plain_ids):
    documents = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows()),
        "copy group draw count length",
    )
    segments = pack_documents(
        documents, queries.load_bpe_encoder(1), 512, group_bytes=99_000
    ).cache()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(segments, 9, 512).collect()
    }
    tokens_by_copy = defaultdict(list)
    sequence_lengths = Counter()
    for segment in segments.orderBy("start").collect():
        ids, doc_tokens = (
            decode_id_bytes(segment.ids),
            tokens_by_copy[segment.doc_id, segment.copy],
        )
        assert len(ids) == segment.length and segment.start in (0, len(doc_tokens))
        assert (
            decode_id_bytes(sequences[segment.sequence_id].ids)[segment.offset :][
                : segment.length
            ]
            == ids
        )
        doc_tokens += ids
        sequence_lengths[segment.sequence_id] += segment.length
    expected = [
        (doc_id, [*plain_ids(text), 1]) for doc_id, text in make_edge_case_rows()
    ]
    assert sorted(tokens_by_copy.pop((70, 0))) == sorted(
        sum((ids for doc_id, ids in expected if doc_id == 70), [])
    )
    assert Counter((key[0], *ids) for key, ids in tokens_by_copy.items()) == Counter(
        (doc_id, *ids) for doc_id, ids in expected if doc_id != 70
    )
    for sequence_id, num_tokens in sequence_lengths.items():
        assert decode_id_bytes(sequences[sequence_id].ids)[num_tokens:] == [9] * (
            512 - num_tokens
        )


def test_sample_data_packs_densely_regardless_of_partitioning(
    spark, sample_dir, configure
):
    segments = collect_rows(queries.packed_pieces(spark, sample_dir))
    assert sum(segment[2] for segment in segments) > 0.98 * 2048 * len(
        {segment[5] for segment in segments}
    )
    configure({"spark.sql.shuffle.partitions": 7})
    assert_same_rows(queries.packed_pieces(spark, sample_dir), segments)


def test_packing_plan_has_single_shuffle(spark, sample_dir, capsys):
    queries.packed_pieces(spark, sample_dir).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_empty_input_returns_no_segments(spark):
    assert pack_documents(
        create_documents_df(spark, []), queries.load_bpe_encoder(1)
    ).isEmpty()
