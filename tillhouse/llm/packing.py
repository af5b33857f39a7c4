"""Pack documents into fixed-length training sequences with little padding.

Documents are hash-partitioned into groups of bounded size, and each group is tokenized and packed
independently. A document is split only if it exceeds the sequence length, into full-length pieces
and a remainder. Pieces are placed by first-fit decreasing, using a tournament tree over the
sequences' free space.

Edge cases: a null or empty text yields one piece containing the end token, and texts may be of any
length. Every row is packed, including rows without an id. Duplicate rows are numbered in ``copy``
and assigned to groups independently. Pieces of equal length are placed in hash order, so the result
doesn't depend on partitioning. Empty input gives no pieces. Other columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    iter_text_chunks,
)
from tillhouse.llm.frames import has_duplicate_keys
from tillhouse.llm.tokens import TOKEN_ID_DTYPE, Encoder
from tillhouse.session import get_default_task_count

SEQUENCE_LENGTH = 2048
GROUP_BYTES = 4 << 20

_BYTES_PER_ROW = 128
_PIECES_SCHEMA = (
    "doc_id bigint, copy bigint, start bigint, length bigint, doc_tokens bigint,"
    " sequence_id bigint, offset bigint, ids binary"
)


def pack_documents(
    documents: DataFrame,
    encoder: Encoder,
    sequence_length: int = SEQUENCE_LENGTH,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Return one row per packed piece, shuffling the texts only once if ids are unique.

    A piece holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, and is
    placed at ``offset`` in its sequence. ``ids`` are little-endian unsigned 32-bit integers. The
    upper 32 bits of ``sequence_id`` identify the group. Groups hold about ``group_bytes`` of text.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one id")
    texts = documents.select(col("doc_id").cast("bigint"), "text").fillna("", "text")
    total_bytes = (
        texts.agg(F.sum(octet_length("text") + _BYTES_PER_ROW)).first()[0] or 1
    )
    hashed = _enumerate_copies(texts).withColumn(
        "draw", xxhash64("doc_id", "copy", "text", lit(seed))
    )
    num_groups = math.ceil(total_bytes / group_bytes)
    hashed = hashed.withColumn("group", pmod("draw", lit(num_groups)).cast("int"))

    def pack(group: pa.Table) -> pa.Table:
        return _pack_group(group.sort_by("draw"), encoder, sequence_length)

    partitioned = hashed.repartitionById(
        get_default_task_count(documents.sparkSession), "group"
    )
    return partitioned.groupBy("group").applyInArrow(pack, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return sequence_id, the padded ``ids``, and the ``lengths`` of the pieces for masking."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    padded = rpad(concatenated, sequence_length * TOKEN_ID_DTYPE.itemsize, padding)
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return sequences.select(
        "sequence_id", padded.alias("ids"), col("parts.length").alias("lengths")
    )


def first_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, longest first, to the first bin that fits. Return bins and offsets.

    The tree's leaves store each bin's free space and internal nodes store the maximum of their
    children, so one root-to-leaf traversal finds the first bin that fits.
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins[item], offsets[item] = node - num_leaves, capacity - free_space[node]
        free_space[node] -= length
        while node > 1:
            node //= 2
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _enumerate_copies(texts: DataFrame) -> DataFrame:
    if not has_duplicate_keys(texts, "doc_id"):
        return texts.withColumn("copy", lit(0).cast("bigint"))
    copy_counts = texts.groupBy("doc_id", "text").count()
    return copy_counts.selectExpr(
        "doc_id", "text", "explode(sequence(0L, count - 1)) AS copy"
    )


def _pack_group(group: pa.Table, encoder: Encoder, capacity: int) -> pa.Table:
    encoded = [
        encoder.encode(chunk["text"]) for chunk in iter_text_chunks(group.to_batches())
    ]
    token_ids = np.concatenate([chunk_ids for chunk_ids, _ in encoded])
    token_counts = np.concatenate([np.diff(offsets) for _, offsets in encoded])
    piece_counts = -(-token_counts // capacity)
    rows = get_parent_indices(piece_counts)
    starts = concat_ranges(np.zeros_like(token_counts), piece_counts) * capacity
    lengths = np.minimum(token_counts[rows] - starts, capacity)
    bins, offsets = first_fit_decreasing(lengths, capacity)
    return pa.table(
        {
            "doc_id": group["doc_id"].take(rows),
            "copy": group["copy"].take(rows),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[rows],
            "sequence_id": (group["group"][0].as_py() << 32) + bins,
            "offset": offsets,
            "ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
        }
    )
