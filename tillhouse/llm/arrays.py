"""Array helpers for code that runs inside a task, on one bounded chunk of rows at a time.

Lists of varying length are held flat: one array of values, and one of lengths or offsets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into chunks of about ``limit`` bytes of ``text``. No text is ever cut."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_offsets(lengths_to_offsets(sizes)[:-1] // limit)
        ):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive lists starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal neighbours in ``values``."""
    starts = np.ones(len(values) + 1, bool)
    starts[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(starts)


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each value of some consecutive lists, the number of its list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions in several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers one to one."""
    values = values.astype(np.uint64) + GOLDEN_GAMMA
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Turn log-odds into probabilities, without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some texts and their offsets. A null text is empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of ``data`` between consecutive ``offsets``, without copying them."""
    bounds = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, bounds, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space: a blank, or tab to carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class TokenizedTexts(NamedTuple):
    """All words of some texts, as positions in their vocabulary, and how many each text has."""

    ids: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray) -> TokenizedTexts:
    """Split texts at ASCII white space."""
    solid = ~is_space(data)
    follows_gap = np.concatenate([[True], ~solid])
    follows_gap[offsets] = True
    first = solid & follows_gap[:-1]
    letters = data[solid]
    bounds = np.append(np.flatnonzero(first[solid]), len(letters))
    encoded = to_binary_array(letters, bounds).dictionary_encode()
    counts = np.diff(np.searchsorted(np.flatnonzero(first), offsets))
    return TokenizedTexts(encoded.indices.to_numpy(), encoded.dictionary, counts)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each ``width`` consecutive ``hashes``, by the position of the first."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.zeros(count, np.uint64)
    for step in range(width):
        combined *= GOLDEN_GAMMA
        combined += hashes[step : step + count]
    return mix64(combined)
