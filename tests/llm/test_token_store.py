"""Tests for the perfect hash function and token store round trips."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    get_texts_by_id,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, collect_rows
from tillhouse.llm import perfect_hash, queries
from tillhouse.llm.token_store import TokenStore, write_token_store


@pytest.mark.parametrize("size", [1, 2, 3, 4, 17, 1000, 200_000])
def test_perfect_hash_maps_n_keys_to_n_distinct_slots(size):
    keys = np.arange(size, dtype=np.uint64) << 20
    pilots = perfect_hash.find_pilots(keys)
    slots = perfect_hash.get_slots(
        keys, pilots[perfect_hash.get_buckets(keys, size)], size
    )
    assert (np.sort(slots) == np.arange(size)).all()


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        perfect_hash.find_pilots(np.array([5, 5], np.uint64))


def test_shards_store_tokens_in_order_and_support_lookup_by_key(
    spark, tmp_path, plain_ids
):
    rows = [
        *make_edge_case_rows(),
        (-(2**63), "low"),
        *((n, generate_text(n, n % 9)) for n in range(100, 400)),
    ]
    documents = with_conflicting_columns(
        create_documents_df(spark, rows), "slice shard offset length fingerprint"
    )
    store_dir = tmp_path / "token store"
    write_token_store(
        documents, str(store_dir), queries.load_bpe_encoder(0), keys_per_index=40
    )
    expected = {
        doc_id: [*plain_ids(text), 0] for doc_id, text in get_texts_by_id(rows).items()
    }
    shards = [
        np.fromfile(path, "<u2") for path in sorted(store_dir.glob("shard-*.bin"))
    ]
    assert sum(len(ids) > 0 for ids in shards) > 1
    assert np.concatenate(shards).tolist() == sum(expected.values(), [])

    store = TokenStore.open(spark, str(store_dir))
    offsets = accumulate(map(len, expected.values()), initial=0)
    assert collect_rows(store.fetch(store.keys(spark)).orderBy("doc_id")) == [
        (doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, ids), offset in zip(expected.items(), offsets)
    ]
    assert store.get(70).tolist() == expected[70] and store.get(71) is None
    lookup_keys = spark.createDataFrame(
        [(None,), (70,), (70,), *zip(range(500, 900))], "doc_id bigint"
    )
    assert collect_rows(store.fetch(lookup_keys), "doc_id") == [(70,), (70,)]
    with pytest.raises(FileExistsError):
        write_token_store(documents, str(store_dir), queries.load_bpe_encoder(0))


def test_large_token_ids_are_stored_as_uint32(spark, tmp_path):
    store = write_token_store(
        create_documents_df(spark, [(1, "")]),
        str(tmp_path),
        queries.load_bpe_encoder(70_000),
    )
    assert store.get(1).tolist() == [70_000]


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = write_token_store(
        create_documents_df(spark, []), str(tmp_path), queries.load_bpe_encoder(0)
    )
    assert store.fetch(store.keys(spark)).isEmpty() and store.get(0) is None


def test_sample_data_round_trips_with_matching_checksums(spark, sample_dir, plain_ids):
    offset, expected = 0, []
    for row in (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array([*plain_ids(row["text"]), 0], "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_same_rows(queries.stored_tokens(spark, sample_dir), expected)
