"""Shingle sets, MinHash signatures, and the inverted-index join within a block of documents."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    mix64,
    split_words,
    iter_text_chunks,
    to_utf8_buffer,
    hash_windows,
)

# Bytes of text per chunk, sized so that its shingles stay in CPU cache across all permutations.
SKETCH_BYTES = 1 << 18


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for MinHash near-duplicate detection.

    Two texts match if the Jaccard similarity of their ``width``-word shingles is at least
    ``percent`` percent. ``coordinates`` is the signature length. The false negative probability is
    below ``miss_chance`` for a pair exactly at the threshold, and far lower for more similar pairs.
    """

    width: int = 5
    percent: int = 75
    coordinates: int = 128
    miss_chance: float = 1e-7

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100 or self.min_matches < 1:
            raise ValueError(
                "the width, the percentage or the number of coordinates is too low"
            )

    @property
    def min_matches(self) -> int:
        """The number of signature coordinates that must match before two sets are compared."""
        n, p = self.coordinates, self.percent / 100
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(tail < self.miss_chance for tail in accumulate(binomial_pmf))


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, and the per-text offsets."""
    words = split_words(*to_utf8_buffer(pc.ascii_lower(texts)))
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Pad non-empty texts with fewer than ``width`` words to one full shingle.
    lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    starts = lengths_to_offsets(lengths)[:-1]
    padded = np.zeros(lengths.sum(), np.uint64)
    padded[concat_ranges(starts, words.counts)] = hashes[words.ids]
    counts = np.maximum(lengths - width + 1, 0)
    shingles = hash_windows(padded, width)[concat_ranges(starts, counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first)[offsets]


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_perm: int
) -> np.ndarray:
    """Return one signature per non-empty set. Each value is hashed together with its coordinate."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    multipliers = mix64(np.arange(num_perm)) | 1
    minima = np.empty((num_perm, len(starts)), np.uint64)
    permuted = np.empty_like(shingles)
    for row, multiplier in zip(minima, multipliers):
        np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), starts, out=row
        )
    return np.ascontiguousarray(mix64(minima.T ^ multipliers)).view(np.int64)


def compute_sketches(chunk: pa.RecordBatch, config: MinHashConfig) -> pa.RecordBatch:
    """Return each doc_id with the size, 128-bit digest and MinHash signature of its shingle set."""
    shingles, offsets = build_shingle_sets(chunk["text"], config.width)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end]) for start, end in pairwise(offsets)
    ]
    values = compute_signatures(shingles, offsets, config.coordinates).ravel()
    list_offsets = lengths_to_offsets(
        (np.diff(offsets) > 0) * config.coordinates
    ).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_shingles": np.diff(offsets),
            "digest": pa.array(digests, pa.binary()),
            "signature": pa.ListArray.from_arrays(list_offsets, values),
        }
    )


def find_block_edges(block: pa.Table, config: MinHashConfig) -> pa.Table:
    """Return edges (a, b) between components by probing an index of the ``resident`` documents.

    Documents already known to be connected are not compared, and only a spanning forest of the
    edges is returned, so a group of near duplicates costs one verification per document.
    """
    block = block.sort_by([("resident", "descending"), ("doc_id", "ascending")])
    index = _BlockIndex(block, config)
    components, component_idx = np.unique(
        block["component"].to_numpy(), return_inverse=True
    )
    roots = np.arange(len(components))
    for probe in range(len(block)):
        counts = index.prefix_counts(probe)
        ranked_candidates = np.argsort(-counts, kind="stable")[
            : np.count_nonzero(counts)
        ]
        for candidates in np.split(ranked_candidates, [1]):
            candidates = candidates[
                roots[component_idx[candidates]] != roots[component_idx[probe]]
            ]
            if len(candidates):
                matches = index.skip_merge(probe, candidates, counts[candidates])
                to_merge = roots[
                    component_idx[np.append(index.confirmed(probe, matches), probe)]
                ]
                roots[np.isin(roots, to_merge)] = to_merge.min()
    is_merged = roots != np.arange(len(components))
    return pa.table({"a": components[is_merged], "b": components[roots[is_merged]]})


class _BlockIndex:
    """Inverted index of a block's ``resident`` documents, keyed by (coordinate, value)."""

    _LISTS_PER_STEP = 24

    def __init__(self, block: pa.Table, config: MinHashConfig) -> None:
        chunks = iter_text_chunks(block.to_batches(), SKETCH_BYTES)
        sets = [build_shingle_sets(chunk["text"], config.width) for chunk in chunks]
        self._percent = config.percent
        self._needed = config.min_matches
        self._sizes = np.concatenate([np.diff(offsets) for _, offsets in sets])
        self._set_starts = lengths_to_offsets(self._sizes)
        self._shingles = _dictionary_encode(
            np.concatenate([shingles for shingles, _ in sets])
        )
        self._marks = np.zeros(len(self._shingles), bool)

        signatures = np.concatenate(
            [compute_signatures(*chunk_sets, config.coordinates) for chunk_sets in sets]
        )
        list_ids = _dictionary_encode(signatures.ravel()).reshape(signatures.shape)
        indexed = list_ids[: pc.sum(block["resident"]).as_py()]
        self._postings = np.sort(
            indexed << 32 | np.arange(len(indexed))[:, None], axis=None
        )
        self._lengths = np.bincount(indexed.ravel(), minlength=list_ids.size)
        self._list_starts = lengths_to_offsets(self._lengths)
        by_length = np.take_along_axis(
            list_ids, self._lengths[list_ids].argsort(axis=1), axis=1
        )
        prefix_length = config.coordinates - self._needed + 1
        self._prefixes, self._long_lists = np.hsplit(by_length, [prefix_length])

    def prefix_counts(self, probe: int) -> np.ndarray:
        """Count collisions with each earlier indexed document in the probe's shortest lists.

        A document that appears in none of these posting lists cannot match.
        """
        list_ids = self._prefixes[probe]
        entries = self._postings[
            concat_ranges(self._list_starts[list_ids], self._lengths[list_ids])
        ]
        return np.bincount(entries & 0xFFFFFFFF)[:probe]

    def skip_merge(
        self, probe: int, candidates: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the candidates with enough collisions after also counting the long posting lists.

        The long lists are binary searched rather than scanned, and a candidate is pruned as soon
        as the remaining lists cannot bring it up to the match threshold.
        """
        pending = self._long_lists[probe]
        while len(pending) and len(candidates):
            list_ids = pending[: self._LISTS_PER_STEP]
            pending = pending[self._LISTS_PER_STEP :]
            keys = list_ids[:, None] << 32 | candidates
            found = (
                self._postings.take(self._postings.searchsorted(keys), mode="clip")
                == keys
            )
            counts = counts + found.sum(axis=0)
            can_match = counts + len(pending) >= self._needed
            candidates = candidates[can_match]
            counts = counts[can_match]
        return candidates

    def confirmed(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to the probe meets the threshold."""
        probe_set = self._shingles[
            self._set_starts[probe] : self._set_starts[probe + 1]
        ]
        sizes = self._sizes[candidates]
        self._marks[probe_set] = True
        hits = self._marks[
            self._shingles[concat_ranges(self._set_starts[candidates], sizes)]
        ]
        self._marks[probe_set] = False
        overlap = np.add.reduceat(hits, lengths_to_offsets(sizes)[:-1], dtype=np.int64)
        return candidates[
            100 * overlap >= self._percent * (sizes + len(probe_set) - overlap)
        ]


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
