"""Minimal perfect hashing using hash and displace (Belazzougui et al., 2009).

Keys are hashed into buckets of average size two, and each bucket stores one *pilot*. A non-negative
pilot seeds a second hash that maps the bucket's keys to slots without collisions. A negative pilot
directly encodes the slot of a single-key bucket. These fill the remaining free slots, so n keys use
exactly n slots. Unknown keys also map to a slot, so slots store fingerprints to detect them.
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, mix64

PILOT_DTYPE = np.dtype("<i4")


def pilot_count(num_keys: int) -> int:
    """Return the number of pilots needed for ``num_keys`` keys."""
    return num_keys // 2 + 1


def get_buckets(fingerprints: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each fingerprint's bucket, which is also the index of its pilot."""
    return (mix64(fingerprints) % np.uint64(pilot_count(num_keys))).astype(np.int64)


def get_slots(
    fingerprints: np.ndarray, pilots: np.ndarray, num_keys: int
) -> np.ndarray:
    """Return the slot of each fingerprint, given the pilot of its bucket."""
    hashed = mix64(fingerprints ^ mix64(pilots)) % np.uint64(num_keys)
    return np.where(pilots < 0, ~pilots, hashed.astype(np.int64))


def find_pilots(fingerprints: np.ndarray) -> np.ndarray:
    """Find pilots for distinct unsigned fingerprints, vectorized over buckets of equal size."""
    num_keys = len(fingerprints)
    if len(np.unique(fingerprints)) < num_keys:
        raise ValueError("a perfect hash function needs distinct keys")
    buckets = get_buckets(fingerprints, num_keys)
    keys_by_bucket = fingerprints[np.argsort(buckets)]
    bucket_sizes = np.bincount(buckets, minlength=pilot_count(num_keys))
    bucket_offsets = lengths_to_offsets(bucket_sizes)
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    occupied = np.zeros(num_keys, bool)
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        while len(pending):
            bucket_keys = keys_by_bucket[
                bucket_offsets[pending, None] + np.arange(bucket_size)
            ]
            slots = get_slots(bucket_keys, pilots[pending, None], num_keys)
            is_first_occurrence = np.zeros(slots.shape, bool)
            is_first_occurrence.flat[np.unique(slots, return_index=True)[1]] = True
            placed = (is_first_occurrence & ~occupied[slots]).all(axis=1)
            occupied[slots[placed]] = True
            pending = pending[~placed]
            pilots[pending] += 1
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
