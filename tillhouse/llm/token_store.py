"""Store token ids in raw binary shards, with constant-time lookup by document id.

A store is a folder with the following contents. All numbers are little-endian.

* ``shard-N.bin``: raw token ids, in ascending doc_id order across the shards. Each id takes two
  bytes if the vocabulary allows, and four otherwise.
* ``index-N.mph``: the pilots of a minimal perfect hash function over one hash partition of the
  doc ids, followed by one slot per document: its fingerprint, shard, length and offset.
  Fingerprints map one-to-one to doc ids, so lookups have no false positives.
* ``listing``: a Parquet table of the documents, used to enumerate the stored doc ids.
* ``manifest.json``: the sizes of these files. It is written last and marks the store complete.

A lookup takes three range reads regardless of the store's size: pilot, slot and token ids.

Edge cases: a null or empty text is stored as just the end token, and texts may be of any length.
Rows with a null doc_id are dropped, and duplicate doc ids keep the maximum text. An empty
table produces an empty store. Other columns are ignored.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from tillhouse.llm import perfect_hash
from tillhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    find_run_offsets,
    mix64,
    iter_text_chunks,
)
from tillhouse.llm.frames import deduplicate_by_key, require_empty_folder, workspace
from tillhouse.llm.tokens import TOKEN_ID_DTYPE, Encoder
from tillhouse.operators.ordering import SLICE_COLUMN, with_range_slices
from tillhouse.session import get_default_task_count
from tillhouse.sources.filesystem import Folder, open_input_file, task_output

KEYS_PER_INDEX = 1_000_000

_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<u4"), ("length", "<u4"), ("offset", "<i8")]
)
_INDEX_ENTRY_SCHEMA = (
    "doc_id bigint, fingerprint bigint, shard int, offset bigint, length bigint"
)
_FETCH_RESULT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_IDS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class TokenStore:
    """A store on disk, with each shard's token offset and each index partition's key count."""

    folder: str
    id_type: str
    shard_starts: list[int]
    index_sizes: list[int]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TokenStore:
        folder = Folder(spark, path)
        return cls(folder.path, **json.loads(folder.read_text("manifest.json")))

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return all doc ids, partitioned and sorted so a fetch reads each shard sequentially."""
        listing_df = spark.read.schema(_INDEX_ENTRY_SCHEMA).parquet(
            f"{self.folder}/listing"
        )
        partitioned_df = listing_df.repartitionById(len(self.shard_starts), "shard")
        return partitioned_df.select("doc_id").sortWithinPartitions("doc_id")

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Look up each row's doc_id without a shuffle. Null and unknown doc ids are dropped.

        Returns doc_id, ``start`` (the token count of all preceding documents), n_tokens, and the
        token ``ids`` as little-endian unsigned 32-bit integers.
        """

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from self._read(batch["doc_id"].drop_null().to_numpy())

        return keys_df.select(col("doc_id").cast("bigint")).mapInArrow(
            fetch_partition, _FETCH_RESULT_SCHEMA
        )

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if not found. Needs no Spark session."""
        batch = next(self._read(np.array([doc_id], np.int64)), None)
        return (
            None
            if batch is None
            else np.frombuffer(batch["ids"][0].as_py(), TOKEN_ID_DTYPE)
        )

    def _read(self, doc_ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        doc_ids, slots = self._locate(np.sort(doc_ids))
        bytes_per_id = np.dtype(self.id_type).itemsize
        lengths = slots["length"].astype(np.int64)
        batch_bounds = find_run_offsets(
            slots["shard"] + lengths_to_offsets(lengths)[:-1] // _IDS_PER_BATCH
        )
        for rows in map(slice, batch_bounds[:-1], batch_bounds[1:]):
            shard = slots["shard"][rows.start]
            offsets = slots["offset"][rows]
            with open_input_file(_shard_path(self.folder, shard)) as file:
                raw_bytes = _read_byte_ranges(
                    file, offsets * bytes_per_id, lengths[rows] * bytes_per_id
                )
            token_ids = np.frombuffer(raw_bytes, self.id_type).astype(TOKEN_ID_DTYPE)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[rows],
                    "start": self.shard_starts[shard] + offsets,
                    "n_tokens": lengths[rows],
                    "ids": to_binary_array(
                        token_ids, lengths_to_offsets(lengths[rows])
                    ),
                }
            )

    def _locate(self, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``doc_ids`` that exist in the store, and their index slots."""
        fingerprints = mix64(doc_ids)
        partitions = fingerprints.view(np.int64) % len(self.index_sizes)
        slots = np.zeros(len(doc_ids), _SLOT_DTYPE)
        pilot_dtype = perfect_hash.PILOT_DTYPE
        for partition in np.unique(partitions):
            num_keys = self.index_sizes[partition]
            lookup_keys = fingerprints[partitions == partition]
            if num_keys:
                with open_input_file(_index_path(self.folder, partition)) as file:
                    pilots = _read_records(
                        file,
                        0,
                        perfect_hash.get_buckets(lookup_keys, num_keys),
                        pilot_dtype,
                    )
                    slots_offset = (
                        perfect_hash.pilot_count(num_keys) * pilot_dtype.itemsize
                    )
                    slot_indices = perfect_hash.get_slots(lookup_keys, pilots, num_keys)
                    slots[partitions == partition] = _read_records(
                        file, slots_offset, slot_indices, _SLOT_DTYPE
                    )
        is_stored = (slots["fingerprint"] == fingerprints) & (slots["length"] > 0)
        return doc_ids[is_stored], slots[is_stored]


def write_token_store(
    documents: DataFrame,
    path: str,
    encoder: Encoder,
    keys_per_index: int = KEYS_PER_INDEX,
) -> TokenStore:
    """Tokenize ``documents`` into a new store at ``path``, writing one shard per task.

    Writes are idempotent: a file's id range fixes its name and content, so a retry overwrites it.
    """
    spark = documents.sparkSession
    folder = require_empty_folder(spark, path)
    output_path = folder.path
    num_shards = get_default_task_count(spark) + 1
    id_type = "<u2" if encoder.highest_id() < 1 << 16 else "<u4"

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        with task_output(_shard_path(output_path, shard)) as file:
            for chunk in iter_text_chunks(batches):
                token_ids, offsets = encoder.encode(chunk["text"])
                file.write(token_ids.astype(id_type).tobytes())
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "fingerprint": mix64(chunk["doc_id"].to_numpy()).view(np.int64),
                        "shard": np.full(len(chunk), shard, np.int32),
                        "offset": tokens_written + offsets[:-1],
                        "length": np.diff(offsets),
                    }
                )
                tokens_written += len(token_ids)

    def write_index(entries: pa.Table) -> pa.Table:
        partition = entries["part"][0].as_py()
        with task_output(_index_path(output_path, partition)) as file:
            file.write(_serialize_index(entries))
        return pa.table({"part": [partition], "size": [len(entries)]})

    with workspace(spark):
        texts_df = documents.select(col("doc_id").cast("bigint"), "text")
        sliced_df = with_range_slices(
            deduplicate_by_key(texts_df, "doc_id", "text"), "doc_id"
        )
        sorted_df = sliced_df.repartitionById(
            num_shards, SLICE_COLUMN
        ).sortWithinPartitions("doc_id")
        sorted_df.mapInArrow(write_shard, _INDEX_ENTRY_SCHEMA).write.parquet(
            f"{output_path}/listing"
        )

        listing_df = spark.read.schema(_INDEX_ENTRY_SCHEMA).parquet(
            f"{output_path}/listing"
        )
        shard_sizes = dict(
            listing_df.groupBy("shard").sum("length").collect()
        )  # One row per shard.
        num_partitions = max(
            math.ceil(listing_df.count() / keys_per_index),
            get_default_task_count(spark),
        )
        by_partition = listing_df.withColumn(
            "part", pmod("fingerprint", lit(num_partitions))
        ).groupBy("part")
        index_sizes = dict(
            by_partition.applyInArrow(write_index, "part bigint, size bigint").collect()
        )

    manifest = {
        "id_type": id_type,
        "shard_starts": lengths_to_offsets(
            [shard_sizes.get(n, 0) for n in range(num_shards)]
        )[:-1].tolist(),
        "index_sizes": [
            index_sizes.get(partition, 0) for partition in range(num_partitions)
        ],
    }
    folder.publish_text("manifest.json", json.dumps(manifest))
    return TokenStore.open(spark, output_path)


def _serialize_index(entries: pa.Table) -> bytes:
    fingerprints = entries["fingerprint"].to_numpy().view(np.uint64)
    num_keys = len(entries)
    pilots = perfect_hash.find_pilots(fingerprints)
    key_pilots = pilots[perfect_hash.get_buckets(fingerprints, num_keys)]
    slot_indices = perfect_hash.get_slots(fingerprints, key_pilots, num_keys)
    slots = np.zeros(num_keys, _SLOT_DTYPE)
    for field in _SLOT_DTYPE.names:
        slots[field][slot_indices] = entries[field].to_numpy()
    return pilots.tobytes() + slots.tobytes()


def _read_records(
    file: pa.NativeFile, base_offset: int, indices: np.ndarray, dtype: np.dtype
) -> np.ndarray:
    sizes = np.full(len(indices), dtype.itemsize)
    return np.frombuffer(
        _read_byte_ranges(file, base_offset + indices * dtype.itemsize, sizes), dtype
    )


def _read_byte_ranges(
    file: pa.NativeFile, starts: np.ndarray, sizes: np.ndarray
) -> bytes:
    """Read multiple byte ranges, coalescing contiguous ranges into a single request."""
    offsets = lengths_to_offsets(sizes)
    run_offsets = find_run_offsets(starts - offsets[:-1])
    requests = zip(
        np.diff(offsets[run_offsets]).tolist(), starts[run_offsets[:-1]].tolist()
    )
    return b"".join(file.read_at(size, start) for size, start in requests)


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.bin"


def _index_path(folder: str, partition: int) -> str:
    return f"{folder}/index-{partition:06d}.mph"
